"""Queries for landing, loading and the scheduled refresh, plus two failure simulations."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.jobs.land import land_pulls
from quotemill.jobs.load import (
    audit_incoming_files,
    begin_load,
    load_offers,
    report_outcomes,
)
from quotemill.jobs.quality import read_report
from quotemill.jobs.refresh import bootstrap, refresh
from quotemill.operators.changes import union_labelled
from quotemill.operators.partitioning import ensure_parallelism
from quotemill.plans import ingest
from quotemill.plans.quality import with_check_results
from quotemill.queries import inputs
from quotemill.queries.inputs import AS_OF
from quotemill.sources.raw import read_documents_by_name, filter_documents_by_name
from quotemill.sources.scratch import ScratchSpace, materialize
from quotemill.sources.tables import read_raw, read_table
from quotemill.sources.warehouse import IMPORTED, Warehouse


def land_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write successful feed responses to landing files named by pull time, to the second.

    Returns a listing of the files, which are the source of truth for rebuilding everything
    downstream. Failed pulls go to a separate table.
    """
    warehouse = Warehouse.of_session(spark)
    pulls_df = read_table(spark, data_dir, "feed_pulls")
    return land_pulls(warehouse, pulls_df, f"{warehouse.root}/landing_zone")


def pull_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feed outages, with one row per run of consecutive failed pulls.

    A single failure is noise, but a long outage permanently loses intraday quotes.
    ``recovered_at`` is null for an ongoing outage.
    """
    pulls_df = read_table(spark, data_dir, "feed_pulls")
    return ingest.find_outages(materialize(ingest.classify_pulls(pulls_df)))


def load_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new files to the raw tables and return the inserted rows.

    Every run receives all files, so file names that are already loaded are skipped. The load
    writes to copies of the input tables and leaves the originals unchanged.
    """
    warehouse = inputs.create_temp_warehouse(spark, data_dir)
    return load_offers(warehouse, inputs.offers(spark, data_dir)).added.drop("id")


def load_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every incoming file as inserted, skipped, error or ignored.

    Use it to debug a file that is on disk but missing from the marts. Outcomes are appended to the
    load log; no documents are stored.
    """
    incoming_df = ensure_parallelism(inputs.offers(spark, data_dir), "offer_id")
    with ScratchSpace(spark) as scratch:
        validated_df = scratch.keep("screened", ingest.validate_offers(incoming_df))
        existing_df = filter_documents_by_name(
            read_raw(spark, data_dir), ingest.loadable_names(validated_df)
        )
        outcomes_df = Warehouse.of_session(spark).load_log.append(
            ingest.load_outcomes(validated_df, existing_df)
        )
    report_outcomes(outcomes_df)
    return outcomes_df.drop("offered_at", "file_bytes")


def audit_changed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each resubmitted file with its stored document.

    The loader deduplicates by file name, not content, so a modified file would go undetected.
    """
    incoming_df = inputs.offers(spark, data_dir)
    existing_df = filter_documents_by_name(
        read_raw(spark, data_dir), _with_source_file(incoming_df)
    )
    return audit_incoming_files(Warehouse.of_session(spark), incoming_df, existing_df)


def raw_document_lookup(
    spark: SparkSession,
    data_dir: str,
    loaded_from: datetime = datetime(2026, 6, 21, 12, tzinfo=UTC),
    loaded_before: datetime = datetime(2026, 6, 28, 12, tzinfo=UTC),
) -> DataFrame:
    """Look up stored documents by load time and by incoming file name.

    The raw tables are partitioned for both lookups, so irrelevant months are pruned.
    """
    tables = inputs.create_temp_warehouse(spark, data_dir).raw
    time_matches = {
        feed: tables[feed].loaded_between(loaded_from, loaded_before) for feed in tables
    }
    matches_by_lookup = {
        "load_time": union_labelled(time_matches, "feed"),
        "file_name": read_documents_by_name(
            tables, _with_source_file(inputs.offers(spark, data_dir))
        ),
    }
    return union_labelled(matches_by_lookup, "found_by").withColumnRenamed(
        "id", "raw_id"
    )


def load_resume_after_stop(
    spark: SparkSession,
    data_dir: str,
    stopped_at: datetime = inputs.start_of_day(AS_OF),
) -> DataFrame:
    """Show that a load interrupted after storing its documents can be safely restarted.

    The first attempt loads files submitted before ``stopped_at`` and never writes its log. The
    second receives all files and relies only on the raw tables, which also supply the counts.
    """
    incoming_df = inputs.offers(spark, data_dir)
    warehouse = inputs.create_temp_warehouse(spark, data_dir)
    with begin_load(
        warehouse, incoming_df.filter(F.col("offered_at") < stopped_at)
    ) as interrupted_load:
        interrupted_load.store()

    restarted_warehouse = Warehouse(spark, warehouse.root)
    versions_at_restart = restarted_warehouse.raw_versions()
    first_attempt_inserts = restarted_warehouse.raw_added_since(IMPORTED)
    load_offers(restarted_warehouse, incoming_df)
    return ingest.document_counts(
        {
            "documents": restarted_warehouse.read_raw(),
            "added_first": first_attempt_inserts,
            "added_second": restarted_warehouse.raw_added_since(versions_at_restart),
        }
    )


def scheduled_refresh(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Run the refresh scheduled every two hours, from loading new files to checking spreads.

    Returns each daily spread with its anomaly flag and its market's worst check status. A failed
    check marks the run as failed in the run log but does not filter out any rows.
    """
    warehouse = inputs.create_temp_warehouse(spark, data_dir)
    load_feeds = partial(load_offers, warehouse, inputs.offers(spark, data_dir))
    refresh(warehouse, load_feeds, as_of, inputs.end_of_day(as_of))
    return _read_checked_spreads(warehouse)


def bootstrap_from_pulls(
    spark: SparkSession, data_dir: str, now: datetime = inputs.end_of_day(AS_OF)
) -> DataFrame:
    """Bootstrap a warehouse using only feed responses, from landing files to checking spreads.

    Returns the same columns as ``scheduled_refresh``, plus each market's document count.
    """
    warehouse = Warehouse.of_session(spark)
    pulls_df = read_table(spark, data_dir, "feed_pulls")
    bootstrap(
        warehouse,
        pulls_df,
        f"{warehouse.root}/landing_zone",
        now.astimezone(UTC).date(),
        now,
    )
    by_market = union_labelled(warehouse.read_raw(), "feed").groupBy("market_id")
    document_counts_df = by_market.agg(F.count("*").alias("documents"))
    return _read_checked_spreads(warehouse).join(document_counts_df, "market_id")


def refresh_with_feed_down(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, down: str = "parallel"
) -> DataFrame:
    """Show that the marts still build when the feed named by ``down`` is unavailable.

    Its rate is forward-filled from earlier documents until it expires, and its files are deferred
    to the next run. The failure is logged and recorded in ``failed_loads``.
    """
    warehouse = inputs.create_temp_warehouse(spark, data_dir)

    def load_feeds(feeds: Sequence[str]) -> None:
        if down in feeds:
            raise ConnectionError(f"the files of feed {down} cannot be reached")
        load_offers(warehouse, inputs.offers(spark, data_dir), feeds)

    refresh(warehouse, load_feeds, as_of, inputs.end_of_day(as_of))
    return warehouse.daily_rates.read()


def _with_source_file(incoming_df: DataFrame) -> DataFrame:
    return incoming_df.withColumnRenamed("file_name", "source_file")


def _read_checked_spreads(warehouse: Warehouse) -> DataFrame:
    spreads_df = warehouse.daily_spreads.read().drop("calculated_at")
    return with_check_results(
        spreads_df, warehouse.spread_anomalies.read(), read_report(warehouse)
    )
