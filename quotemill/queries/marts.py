"""Queries that build the daily marts from raw JSON and read from them."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.feeds import RATE_FEEDS
from quotemill.jobs import marts as jobs
from quotemill.jobs import quality
from quotemill.jobs.merge import merge_daily_rates
from quotemill.jobs.refresh import rebuild_and_check
from quotemill.plans import dashboard, lineage, marts, replay
from quotemill.queries import inputs
from quotemill.queries.inputs import AS_OF
from quotemill.sources.scratch import materialize
from quotemill.sources.tables import read_raw
from quotemill.sources.warehouse import Warehouse


def daily_rates_mart(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Rebuild the daily rates mart: one row per market and day, with three rate columns.

    Feeds do not publish on weekends or holidays, so rates are forward-filled for up to three days
    and flagged as filled.
    """
    return _warehouse_with_daily_rates(spark, data_dir, as_of).daily_rates.read()


def daily_spreads_mart(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    calculated_at: datetime | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Rebuild the daily rates, then the percentage spread of the parallel over the official rate.

    This is the library's main output. An official rate of zero yields a null spread, or fails the
    job if ``strict`` is set.
    """
    warehouse = _warehouse_with_daily_rates(spark, data_dir, as_of)
    run_timestamp = calculated_at or inputs.end_of_day(as_of)
    return jobs.rebuild_daily_spreads(warehouse, run_timestamp, strict=strict)


def spread_anomalies(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return days whose spread is more than two sample standard deviations from the market's mean.

    Anomalies may be real events or bad data, so they are stored and logged without failing the job.
    """
    spreads = marts.daily_spreads(_compute_daily_rates(spark, data_dir, as_of))
    return quality.flag_anomalies(Warehouse.of_session(spark), spreads)


def quality_report(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, *, gate: bool = False
) -> DataFrame:
    """Rebuild the marts and write the results of the 22 data quality checks for each market.

    If ``gate`` is set, a check with status error raises ``QualityError``; warnings are only logged.
    """
    raw = read_raw(spark, data_dir, RATE_FEEDS)
    report = rebuild_and_check(
        Warehouse.of_session(spark), raw, as_of, inputs.end_of_day(as_of)
    )
    if gate:
        quality.enforce_quality_gate(quality.findings(report))
    return report


def replay_marts_as_of(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = inputs.start_of_day(date(2026, 5, 1)),
    as_of: date = AS_OF,
) -> DataFrame:
    """Return the point-in-time spreads from just before ``cutoff`` alongside the current spreads.

    Use this to reproduce a past report after restatements or late-arriving files. The current
    marts are not modified.
    """
    warehouse = Warehouse.of_session(spark)
    return jobs.replay_spreads(
        warehouse, inputs.documents(spark, data_dir), cutoff, as_of
    )


def replay_warning_history(
    spark: SparkSession,
    data_dir: str,
    first_run: date = date(2026, 1, 1),
    last_run: date = AS_OF,
) -> DataFrame:
    """Report which daily runs flagged each day's spread, using the documents available to each run.

    Anomaly bounds shift and values are restated, so a later run can raise or clear a warning.
    """
    staged = inputs.read_staged_rates(spark, data_dir, "official", "parallel")
    versions = materialize(replay.spread_versions(staged, first_run, last_run))
    return replay.warning_history(versions, last_run)


def incremental_rates_merge(
    spark: SparkSession,
    data_dir: str,
    stored_as_of: date = date(2026, 6, 21),
    as_of: date = AS_OF,
) -> DataFrame:
    """Incrementally upsert the daily rates from new documents and return the changed rows.

    If the target table does not exist, it is first built as of ``stored_as_of``. The result
    matches a full rebuild without reparsing old documents.
    """
    warehouse = Warehouse.of_session(spark)
    raw = inputs.documents(spark, data_dir)
    is_new = F.col("ingested_at") >= inputs.start_of_day(
        stored_as_of + timedelta(days=1)
    )
    initial_batch = {feed: documents.filter(~is_new) for feed, documents in raw.items()}
    incremental_batch = {
        feed: documents.filter(is_new) for feed, documents in raw.items()
    }
    if not warehouse.merged.bookmark.exists():
        merge_daily_rates(warehouse, initial_batch, stored_as_of)
    return merge_daily_rates(warehouse, incremental_batch, as_of)


def dashboard_rate_lines(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return chart points for the official and parallel rates from the daily rates mart.

    The output is in long format, one row per line and day, as charting tools expect.
    """
    return dashboard.rate_lines(_read_or_build_rates(spark, data_dir, as_of))


def dashboard_spread_line(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return chart points for the spread from the daily spreads mart.

    A point is flagged when either of its two rates was forward-filled.
    """
    return dashboard.spread_line(_read_or_build_spreads(spark, data_dir, as_of))


def dashboard_fix_line(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return chart points for the second currency's fix rate from the daily rates mart."""
    return dashboard.fix_line(_read_or_build_rates(spark, data_dir, as_of))


def dashboard_quality_table(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the dashboard's daily table, with each rate labelled real, filled or missing.

    ``position`` numbers the rows by descending date, for pagination.
    """
    return dashboard.summary_table(_read_or_build_spreads(spark, data_dir, as_of))


def fill_coverage(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Count the published, forward-filled and missing days per market, rate and month.

    A high share of filled days indicates that a smooth chart line is based on few observations.
    """
    return dashboard.fill_coverage(_compute_daily_rates(spark, data_dir, as_of))


def rate_lineage(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return the source date, source file and ingestion time of every daily rate.

    Use this to trace a suspect dashboard value back to its raw document.
    """
    return lineage.rate_sources(
        marts.observations(inputs.read_staged_rates(spark, data_dir)), as_of
    )


def stale_rate_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a late-arriving older file overwrote a value from a newer pull.

    The marts keep the most recently ingested value, so a backfill can revert a correction. These
    days need review.
    """
    return lineage.stale_overrides(
        marts.rate_reports(inputs.read_staged_rates(spark, data_dir))
    )


def cross_rates(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Compute the price of the second currency in the first as a cross rate via the dollar.

    No feed quotes this pair directly. It is computed at both the official and parallel rates.
    """
    return marts.cross_rates(_compute_daily_rates(spark, data_dir, as_of))


def fix_interbank_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage spread of the second currency's interbank rate over its fix rate.

    Only published days are included; no forward fill is applied.
    """
    return marts.fix_interbank_spread(
        **inputs.read_staged_rates(spark, data_dir, "series")
    )


def official_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the daily official rate between the two sources that report it.

    The match tolerance is 0.5%. A larger difference suggests a typo or a lag in one source.
    """
    return marts.reconcile_official_rates(
        **inputs.read_staged_rates(spark, data_dir, "official", "parallel")
    )


def _compute_daily_rates(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    return marts.daily_rates(
        marts.observations(inputs.read_staged_rates(spark, data_dir)), as_of
    )


def _warehouse_with_daily_rates(
    spark: SparkSession, data_dir: str, as_of: date
) -> Warehouse:
    warehouse = Warehouse.of_session(spark)
    jobs.rebuild_daily_rates(
        warehouse, inputs.read_staged_rates(spark, data_dir), as_of
    )
    return warehouse


def _read_or_build_rates(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    """Read the daily rates mart through ``as_of``, building it only if it does not exist."""
    warehouse = Warehouse.of_session(spark)
    if not warehouse.daily_rates.exists():
        return daily_rates_mart(spark, data_dir, as_of)
    return warehouse.daily_rates.read().filter(F.col("fecha") <= as_of)


def _read_or_build_spreads(
    spark: SparkSession, data_dir: str, as_of: date
) -> DataFrame:
    """Read the daily spreads mart through ``as_of``, building only the marts that are missing."""
    warehouse = Warehouse.of_session(spark)
    if not warehouse.daily_rates.exists():
        jobs.rebuild_daily_rates(
            warehouse, inputs.read_staged_rates(spark, data_dir), as_of
        )
    if not warehouse.daily_spreads.exists():
        jobs.rebuild_daily_spreads(warehouse, inputs.end_of_day(as_of))
    return warehouse.daily_spreads.read().filter(F.col("fecha") <= as_of)
