"""Incremental loads from landing folders.

Every run records an outcome for every file, regardless of its age, size or name. A file whose size
and modification time are unchanged since the last run is not read again: it is reported as skipped
or as still malformed. Each run therefore reads only new and modified files.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.feeds import FEEDS
from quotemill.jobs.load import LoadResult, load_offers
from quotemill.operators.changes import union_labelled
from quotemill.plans import ingest
from quotemill.session import map_concurrently
from quotemill.sources import landing
from quotemill.sources.scratch import ScratchSpace
from quotemill.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def load_zone(
    warehouse: Warehouse,
    root: str,
    feeds: Sequence[str] = FEEDS,
    now: datetime | None = None,
) -> LoadResult:
    """Load ``feeds`` from each market's folders under ``root``. Warn if there are no files."""
    return _load_from_folders(
        warehouse,
        root,
        landing.list_landing_folders(warehouse.spark, root, feeds),
        feeds,
        now,
    )


def load_folder(
    warehouse: Warehouse,
    feed: str,
    folder: str,
    market_id: int,
    now: datetime | None = None,
) -> LoadResult:
    """Load each JSON file in ``folder`` as one document. Warn if there are no files."""
    folders = landing.build_single_folder_listing(warehouse.spark, feed, market_id)
    return _load_from_folders(warehouse, folder, folders, [feed], now)


def _load_from_folders(
    warehouse: Warehouse,
    root: str,
    folders: DataFrame,
    feeds: Sequence[str],
    now: datetime | None,
) -> LoadResult:
    seen_tables = {feed: warehouse.seen_files(root, feed) for feed in feeds}
    seen_files = union_labelled(
        {feed: table.read() for feed, table in seen_tables.items()}, "feed"
    )
    join_keys = ["feed", *landing.FILE_VERSION_COLUMNS]
    listing = landing.list_files(folders, root).join(seen_files, join_keys, "left")
    offer_columns = {
        "offer_id": F.monotonically_increasing_id(),
        "offered_at": F.lit(now or datetime.now(UTC)),
        "refusal": F.when(ingest.has_valid_path(), F.col("refusal")).otherwise(
            ingest.IGNORED
        ),
    }
    with ScratchSpace(warehouse.spark) as scratch:
        listing = scratch.keep("listing", listing.withColumns(offer_columns))
        _warn_unrecognized_folders(listing, root)
        files = listing.filter(F.isnotnull("file_name"))
        is_rejected = F.isnotnull("refusal")
        # Read each file only once, so the loader stores exactly the content it validated.
        offers = scratch.keep(
            "offers", landing.read_files(files.filter(~is_rejected), root)
        )
        result = load_offers(
            warehouse, offers, feeds, settled=files.filter(is_rejected)
        )

        file_statuses = files.join(
            result.outcomes.select("offer_id", "status"), "offer_id"
        )
        is_malformed = F.col("status") == ingest.MALFORMED
        rejection_reason = (
            F.when(is_malformed, ingest.MALFORMED)
            .otherwise(ingest.SKIPPED)
            .alias("refusal")
        )

        def update_seen_files(feed: str) -> None:
            feed_files = file_statuses.filter(
                (F.col("feed") == feed) & ingest.has_valid_path()
            )
            seen_tables[feed].replace(
                feed_files.select(*landing.FILE_VERSION_COLUMNS, rejection_reason)
            )

        map_concurrently(warehouse.spark, update_seen_files, feeds)
    return result


def _warn_unrecognized_folders(listing: DataFrame, root: str) -> None:
    file_count, empty_folder_count, unmatched_file_count = listing.agg(
        F.count("file_name"),
        F.count_if(F.isnull("file_name")),
        F.count_if(F.isnull("market_id") & F.isnotnull("file_name")),
    ).first()
    if not file_count:
        logger.warning("no files to load in %s", root)
    elif empty_folder_count:
        logger.warning(
            "no files to load in %d of the folders under %s", empty_folder_count, root
        )
    if unmatched_file_count:
        logger.warning(
            "%d files under %s lie in a folder that names no market",
            unmatched_file_count,
            root,
        )
