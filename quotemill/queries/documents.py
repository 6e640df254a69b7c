"""Queries over the raw JSON documents."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from quotemill.feeds import FEEDS, LOOKBACK_DAYS, LOOKBACK_FEEDS
from quotemill.jobs.views import create_staging_view
from quotemill.operators.changes import union_labelled
from quotemill.operators.shapes import profile_json_paths
from quotemill.plans import catalog, payloads, pulls, recovery, staging
from quotemill.queries import inputs
from quotemill.sources.scratch import materialize
from quotemill.sources.tables import read_raw, read_table
from quotemill.sources.warehouse import Warehouse

# Per-feed JSON fragments matching documents in which a rate used by the daily table has no value.
MISSING_RATE_FRAGMENTS = {
    "parallel": '[{"casa":"blue","venta":null}]',
    "series": '{"bmx":{"series":[{"idSerie":"SF60653","datos":[{"dato":"N/E"}]}]}}',
}


def stage_official(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Return one typed row per official rate in the raw JSON.

    The feed provides only a date, so the timestamp is set to that day's close of business. With
    ``strict``, an unparseable value fails the job instead of becoming null.
    """
    return _staging_view(spark, data_dir, "official", strict)


def stage_parallel(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Return one typed row per quote in the raw parallel-market JSON.

    Each quote has its own timestamp, from which the UTC date is derived. With ``strict``, an
    unparseable value fails the job instead of becoming null.
    """
    return _staging_view(spark, data_dir, "parallel", strict)


def stage_series(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Return one typed row per series value in the raw JSON of the second currency (MXN).

    Dates are in day-first format and interpreted as local midnight. With ``strict``, an
    unparseable value fails the job instead of becoming null.
    """
    return _staging_view(spark, data_dir, "series", strict)


def staging_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw text of dates and prices that staging could not parse.

    Non-strict staging silently converts them to null; this records each value and its source.
    """
    rejects_df = staging.rejected_values(inputs.documents(spark, data_dir))
    return Warehouse.of_session(spark).rejected_values.replace(rejects_df)


def recover_other_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover values from documents with legacy schemas, which staging skips.

    The raw layer retains the documents, so nothing is refetched. Results go to a separate table.
    """
    recovered_df = recovery.recovered_values(inputs.documents(spark, data_dir))
    return Warehouse.of_session(spark).recovered_values.replace(recovered_df)


def payload_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records in each raw document.

    An empty or truncated list in a feed response raises no error anywhere else.
    """
    return payloads.record_counts(inputs.documents(spark, data_dir, *FEEDS))


def payload_shape_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile schema drift: each feed's JSON paths, value types and first and last seen times.

    Staging uses a fixed schema and ignores other fields, so a renamed field shows up here first.
    """
    documents_df = union_labelled(inputs.documents(spark, data_dir, *FEEDS), "feed")
    return profile_json_paths(documents_df, "feed", "raw_payload", "ingested_at")


def payload_search(
    spark: SparkSession,
    data_dir: str,
    fragments: Mapping[str, str] = MISSING_RATE_FRAGMENTS,
) -> DataFrame:
    """Find raw documents that contain the JSON fragment given for their feed.

    Use it to trace a value to its source files. By default it searches for rates with no value.
    """
    return payloads.search(read_raw(spark, data_dir, fragments), fragments)


def unchanged_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive files, in pull order, with identical payloads.

    A long run means that the feed has stalled or is polled more often than it updates.
    """
    return payloads.unchanged_runs(read_raw(spark, data_dir))


def feed_freshness(
    spark: SparkSession,
    data_dir: str,
    now: datetime = inputs.start_of_day(inputs.AS_OF),
) -> DataFrame:
    """Report each feed of every listed market as fresh, stale or never loaded.

    Forward filling can mask an outage for days. A feed is stale if it has no document in the 72
    hours before ``now``.
    """
    markets_df = read_table(spark, data_dir, "markets")
    return payloads.freshness(read_raw(spark, data_dir), markets_df, now)


def load_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's pull-to-load latency by month.

    A file is late if it missed a run. Marts use the latest load, so it can overwrite a correction.
    """
    return pulls.load_delays(read_raw(spark, data_dir))


def backfill_requests(
    spark: SparkSession,
    data_dir: str,
    as_of: date = inputs.AS_OF,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return the date ranges to backfill for the two daily feeds because no pull covered them.

    Each pull refetches the last week, which covers short outages. Longer ones leave a lasting gap.
    """
    raw = inputs.documents(spark, data_dir, *LOOKBACK_FEEDS)
    return pulls.find_coverage_gaps(raw, as_of, lookback_days)


def catalog_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lookup table of each market's current variables.

    Error responses and empty lists are skipped, so a bad pull does not empty the table.
    """
    snapshots_df = catalog.parse_snapshots(read_table(spark, data_dir, "raw_catalog"))
    return Warehouse.of_session(spark).catalog.replace(
        catalog.current_variables(snapshots_df)
    )


def catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return additions, removals and description changes between consecutive catalog snapshots.

    A variable that is removed or redefined can silently break downstream reports.
    """
    snapshots_df = catalog.parse_snapshots(
        inputs.documents(spark, data_dir, "catalog")["catalog"]
    )
    return catalog.variable_changes(materialize(snapshots_df))


def _staging_view(
    spark: SparkSession, data_dir: str, feed: str, strict: bool
) -> DataFrame:
    """Return the staged rows and create the temp view ``stage_<feed>``, which picks up new data."""
    create_staging_view(spark, feed, f"{data_dir}/raw_{feed}.parquet", strict=strict)
    return staging.MODELS[feed](
        inputs.documents(spark, data_dir, feed)[feed], strict=strict
    )
