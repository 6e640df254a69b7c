"""The scheduled pipeline: load, stage, rebuild the marts, run the critical checks, flag anomalies.

Each step either appends missing data or overwrites a whole table, so a run interrupted at any point
can be recovered by rerunning it. Scheduling and retries are left to the orchestrator.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame

from quotemill.feeds import FEEDS
from quotemill.jobs import quality
from quotemill.jobs.folders import load_zone
from quotemill.jobs.land import land_pulls
from quotemill.jobs.marts import rebuild_daily_rates, rebuild_daily_spreads
from quotemill.operators.checks import ERROR
from quotemill.plans.quality import markets_with_documents, filter_used_or_failing
from quotemill.plans.staging import stage_rates
from quotemill.session import map_concurrently
from quotemill.sources.scratch import ScratchSpace
from quotemill.sources.stored import create_single_partition_df
from quotemill.sources.tables import partition_for_parsing
from quotemill.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Loads the files for the given feeds; raises if any feed's files are inaccessible.
Loader = Callable[[Sequence[str]], object]


@dataclass(frozen=True)
class RunReport:
    """The result of a run: feeds that failed to load, with their errors, and failed checks."""

    failed_feeds: Mapping[str, Exception]
    findings: list[quality.CheckFailure]

    @property
    def failed(self) -> bool:
        """Whether a critical check failed. An unavailable feed only makes the run incomplete."""
        return any(failure.status == ERROR for failure in self.findings)

    @property
    def status(self) -> str:
        """The status written to the run log: failed, incomplete or succeeded."""
        return (
            "failed"
            if self.failed
            else "incomplete" if self.failed_feeds else "succeeded"
        )


def refresh(
    warehouse: Warehouse,
    loader: Loader,
    as_of: date,
    calculated_at: datetime,
    *,
    strict: bool = False,
) -> RunReport:
    """Run the full pipeline, using ``loader`` to load the feeds.

    Failed critical checks mark the report as ``failed``, but do not drop rows or skip steps.
    """
    failed_feeds = load_all_feeds(warehouse, loader)
    raw = warehouse.rate_documents()
    check_results = rebuild_and_check(
        warehouse, raw, as_of, calculated_at, strict=strict
    )
    report = RunReport(failed_feeds, quality.findings(check_results))
    if report.failed:
        logger.error("the run as of %s failed its critical checks", as_of)
    run_record = {
        "calculated_at": calculated_at,
        "as_of": as_of,
        "status": report.status,
    }
    warehouse.run_log.append(create_single_partition_df(warehouse.spark, [run_record]))
    return report


def bootstrap(
    warehouse: Warehouse,
    pulls: DataFrame,
    landing_zone: str,
    as_of: date,
    now: datetime,
) -> RunReport:
    """Initialize a warehouse by landing the feed responses and refreshing from those files.

    Ensures that all four raw tables exist. Rerunning it does not duplicate documents.
    """
    land_pulls(warehouse, pulls, landing_zone)
    map_concurrently(warehouse.spark, lambda feed: warehouse.raw[feed].create(), FEEDS)
    return refresh(
        warehouse, partial(load_zone, warehouse, landing_zone, now=now), as_of, now
    )


def load_all_feeds(warehouse: Warehouse, loader: Loader) -> dict[str, Exception]:
    """Load all feeds and return the errors by feed. Unloaded files are left for the next run.

    Feeds are loaded in a single pass. If that fails, each is retried individually so that one
    failing feed does not block the others.
    """

    def try_load_feed(feed: str) -> Exception | None:
        try:
            loader([feed])
        except Exception as error:
            logger.error("feed %s was not loaded: %s", feed, error)
            return error
        return None

    try:
        loader(FEEDS)
        return {}
    except Exception as error:
        logger.warning(
            "loading the feeds one by one, as their joint load failed: %s", error
        )
    retry_results = map_concurrently(warehouse.spark, try_load_feed, FEEDS)
    errors = {feed: error for feed, error in retry_results.items() if error is not None}
    if errors:
        now = datetime.now(UTC)
        failures = [
            {"feed": feed, "failed_at": now, "error": str(errors[feed])}
            for feed in errors
        ]
        warehouse.failed_loads.append(
            create_single_partition_df(warehouse.spark, failures)
        )
    return errors


def rebuild_and_check(
    warehouse: Warehouse,
    raw: Mapping[str, DataFrame],
    as_of: date,
    calculated_at: datetime,
    *,
    strict: bool = False,
) -> DataFrame:
    """Overwrite both marts, the anomalies and the quality report; return the report as stored.

    The staged rows needed by the marts and checks are persisted to shared storage, so documents
    are parsed only once. Strict mode persists all rows, which forces every value to be parsed.
    """
    parsed = stage_rates(partition_for_parsing(raw), strict=strict)
    if not strict:
        parsed = filter_used_or_failing(parsed)
    with ScratchSpace(warehouse.spark) as scratch:
        staged = map_concurrently(
            warehouse.spark, lambda feed: scratch.keep(feed, parsed[feed]), parsed
        )
        rebuild_daily_rates(warehouse, staged, as_of)
        rebuild_daily_spreads(warehouse, calculated_at, strict=strict)
        return quality.run_all_checks(warehouse, staged, markets_with_documents(raw))
