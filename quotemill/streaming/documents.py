"""Streaming queries that ingest files and incrementally update the marts from raw documents."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quotemill.jobs.folders import load_zone
from quotemill.jobs.load import load_offers
from quotemill.jobs.merge import revising
from quotemill.operators.changes import union_labelled
from quotemill.operators.latest import latest_by
from quotemill.operators.partitioning import ensure_parallelism
from quotemill.operators.runs import merge_sessions, build_partial_sessions
from quotemill.plans import marts, staging
from quotemill.plans.payloads import FEED_KEY, MAX_SILENCE
from quotemill.plans.quotes import filter_identified
from quotemill.sources.warehouse import Warehouse
from quotemill.streaming.batches import MicroBatch, start


def load_files(
    warehouse: Warehouse, files_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Load files in micro-batches. Each file name is loaded once, even after checkpoint loss."""
    return start(
        warehouse,
        "load_files",
        files_df,
        lambda batch: load_offers(warehouse, batch.rows),
        every,
    )


def watch_landing_zone(warehouse: Warehouse, root: str, every: str) -> StreamingQuery:
    """Load from the landing zone at the interval ``every``, using a rate source as a timer.

    A file source processes each path only once, so it would never pick up a corrected file.
    """
    timer_df = (
        warehouse.spark.readStream.format("rate").option("numPartitions", 1).load()
    )
    return start(
        warehouse, "landing_zone", timer_df, lambda _: load_zone(warehouse, root), every
    )


def maintain_latest_quotes(
    warehouse: Warehouse, snapshots_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert the most recently ingested quote per market, type and day into ``latest_quotes``."""
    table = warehouse.latest_quotes
    order_cols = ["ingested_at", "source_file", "venta", "compra", "fecha_utc"]
    columns = [*table.key, "compra", "venta", "fecha_utc", "ingested_at", "source_file"]

    def get_latest_quotes(df: DataFrame) -> DataFrame:
        return latest_by(
            df.select(columns), ["market_id", "fecha_local", "casa"], order_cols
        )

    def process_batch(batch: MicroBatch) -> None:
        quotes_df = staging.stage_parallel(ensure_parallelism(batch.rows, "id"))
        batch.merge(
            table, filter_identified(get_latest_quotes(quotes_df)), get_latest_quotes
        )

    return start(warehouse, "latest_quotes", snapshots_df, process_batch, every)


def maintain_daily_spreads(
    warehouse: Warehouse,
    raw_dfs: Mapping[str, DataFrame],
    as_of: date | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``live_spreads`` as the spreads mart over all documents seen so far.

    Each batch is one idempotent merge that recomputes only the days it can affect. If ``as_of`` is
    None, the calendar ends on the UTC date on which the batch runs.
    """
    table = warehouse.live_spreads

    def process_batch(batch: MicroBatch) -> None:
        as_of_date = as_of or datetime.now(UTC).date()
        updates_df = marts.newest_reports(batch.rows)
        with revising(
            warehouse.live_merged, [table], updates_df, as_of_date
        ) as revision:
            revision.write(table, marts.daily_spreads(revision.rates))

    reports_df = marts.rate_reports(staging.stage_rates(raw_dfs))
    return start(warehouse, "daily_spreads", reports_df, process_batch, every)


def maintain_feed_sessions(
    warehouse: Warehouse, raw_dfs: Mapping[str, DataFrame], every: str | None = None
) -> StreamingQuery:
    """Sessionize each feed's loads into ``feed_sessions``, merging in late-arriving documents."""
    table = warehouse.feed_sessions

    def process_batch(batch: MicroBatch) -> None:
        partials_df = build_partial_sessions(
            batch.rows, FEED_KEY, "ingested_at", MAX_SILENCE
        )
        groups_df = batch.rows.select(*FEED_KEY).distinct()
        if not batch.is_first:
            existing_df = table.read_matching(groups_df, FEED_KEY).withColumnRenamed(
                "documents", "events"
            )
            partials_df = partials_df.unionByName(existing_df)
        sessions_df = merge_sessions(partials_df, FEED_KEY, MAX_SILENCE)
        batch.revise(
            table, sessions_df.withColumnRenamed("events", "documents"), groups_df
        )

    loads_df = union_labelled(raw_dfs, "feed").select(*FEED_KEY, "ingested_at")
    return start(warehouse, "feed_sessions", loads_df, process_batch, every)
