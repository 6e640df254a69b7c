"""Load landed files into the append-only raw tables, deduplicating by file name.

The raw tables are the source of truth for what has been loaded. A load interrupted at any point can
therefore be rerun with the same or additional files without losing or duplicating documents.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.feeds import FEEDS, validate_feed_name
from quotemill.operators.changes import union_labelled
from quotemill.operators.partitioning import ensure_parallelism
from quotemill.plans import ingest
from quotemill.session import map_concurrently, run_concurrently
from quotemill.sources.raw import read_documents_by_name
from quotemill.sources.scratch import ScratchSpace
from quotemill.sources.stored import create_empty_df
from quotemill.sources.tables import RAW_SCHEMA
from quotemill.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

StatusCounts = dict[tuple[str, str], int]


@dataclass(frozen=True)
class LoadResult:
    """The ``added`` documents labelled by feed, the logged file ``outcomes``, and status counts."""

    added: DataFrame
    outcomes: DataFrame
    counts: StatusCounts


@dataclass(frozen=True)
class LoadBatch:
    """A batch of incoming files for ``feeds`` whose load ``outcomes`` have been determined."""

    warehouse: Warehouse
    feeds: Sequence[str]
    offers: DataFrame
    outcomes: DataFrame
    counts: StatusCounts

    def store(self) -> DataFrame:
        """Append the new documents to the raw tables and return them as stored."""
        new_files = ingest.offers_with_status(
            self.offers, self.outcomes, ingest.INSERTED
        )

        def append_feed(feed: str) -> DataFrame:
            if (feed, ingest.INSERTED) not in self.counts:
                return create_empty_df(self.warehouse.spark, RAW_SCHEMA)
            table = self.warehouse.raw[feed]
            feed_files = new_files.filter(F.col("feed") == feed)
            return table.append(
                ingest.to_raw_documents(feed_files, table.greatest_id())
            )

        return union_labelled(
            map_concurrently(self.warehouse.spark, append_feed, self.feeds), "feed"
        )

    def record(self) -> DataFrame:
        """Quarantine malformed files, write the load log, and return the logged outcomes."""
        load_log = self.warehouse.load_log
        return run_concurrently(
            load_log.spark, lambda: load_log.append(self.outcomes), self._set_aside
        )[0]

    def _set_aside(self) -> None:
        if all(status != ingest.MALFORMED for _, status in self.counts):
            return
        quarantine = self.warehouse.malformed_files
        malformed = ingest.offers_with_status(
            self.offers, self.outcomes, ingest.MALFORMED
        )
        to_quarantine = ingest.distinct_texts(malformed)
        if quarantine.exists():
            to_quarantine = to_quarantine.join(
                quarantine.read(), ingest.TEXT_KEY, "left_anti"
            )
        quarantine.append(to_quarantine)


@contextmanager
def begin_load(
    warehouse: Warehouse,
    offers: DataFrame,
    feeds: Sequence[str] = FEEDS,
    settled: DataFrame | None = None,
) -> Iterator[LoadBatch]:
    """Determine and report the outcome of each incoming file in ``offers`` without storing it.

    Files outside ``feeds`` are left for a load that includes their feed. ``settled`` holds
    additional files whose content is not needed, as their rejection reason (``refusal``) is known.
    """
    tables = {feed: warehouse.raw[validate_feed_name(feed)] for feed in feeds}
    for table in tables.values():
        table.adopt_stopped_append()
    if len(tables) < len(FEEDS):
        offers = offers.filter(F.col("feed").isin(*feeds))
    validated = ingest.validate_offers(ensure_parallelism(offers, "offer_id"))
    if settled is not None:
        validated = validated.union(settled.select(validated.columns))
    with ScratchSpace(warehouse.spark) as scratch:
        validated = scratch.keep("screened", validated)
        existing_documents = read_documents_by_name(
            tables, ingest.loadable_names(validated)
        )
        outcomes = scratch.keep(
            "outcomes", ingest.load_outcomes(validated, existing_documents)
        )
        yield LoadBatch(warehouse, feeds, offers, outcomes, report_outcomes(outcomes))


def load_offers(
    warehouse: Warehouse,
    offers: DataFrame,
    feeds: Sequence[str] = FEEDS,
    settled: DataFrame | None = None,
) -> LoadResult:
    """Load incoming files for ``feeds``, quarantining malformed ones without failing the load."""
    with begin_load(warehouse, offers, feeds, settled) as batch:
        return LoadResult(batch.store(), batch.record(), batch.counts)


def load_feed(warehouse: Warehouse, feed: str, offers: DataFrame) -> LoadResult:
    """Load incoming files for one feed. Raise ``ValueError`` if the feed is unknown."""
    return load_offers(warehouse, offers, [feed])


def audit_incoming_files(
    warehouse: Warehouse, offers: DataFrame, stored: DataFrame
) -> DataFrame:
    """Compare incoming files with the ``stored`` documents of the same name and write the results.

    Counts of changed and unreadable files are logged. Stored documents are not modified.
    """
    audit = warehouse.file_audit.replace(ingest.compare_with_stored(offers, stored))
    failures = audit.filter(F.col("verdict").isin(ingest.CHANGED, ingest.UNREADABLE))
    for feed, status, count in sorted(
        failures.groupBy("feed", "verdict").count().collect()
    ):
        logger.warning(
            "feed %s: %d files are %s since they were loaded", feed, count, status
        )
    return audit


def report_outcomes(outcomes: DataFrame) -> StatusCounts:
    """Log and return file counts by feed and status. Unknown feed folders count as ``other``."""
    feed_label = F.when(F.col("feed").isin(*FEEDS), F.col("feed")).otherwise("other")
    count_rows = outcomes.groupBy(feed_label, "status").count().collect()
    counts = {(feed, status): count for feed, status, count in sorted(count_rows)}
    for (feed, status), count in counts.items():
        level = logging.WARNING if status == ingest.MALFORMED else logging.INFO
        logger.log(level, "feed %s: %d files with status %s", feed, count, status)
    return counts
