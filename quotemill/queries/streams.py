"""Streaming queries that run until all available input has been processed.

``files_per_batch`` limits the files per micro-batch. By default, all available files form one batch.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.feeds import RATE_FEEDS
from quotemill.operators.changes import union_labelled
from quotemill.queries import inputs
from quotemill.queries.inputs import AS_OF
from quotemill.sources.tables import stream_table
from quotemill.sources.warehouse import IMPORTED, Warehouse
from quotemill.streaming import documents, quotes
from quotemill.streaming.batches import await_queries


def stream_load_files(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Load each micro-batch of landing files and list the documents added.

    Files are deduplicated against the raw tables, so restarting from scratch is idempotent.
    """
    warehouse = inputs.create_temp_warehouse(spark, data_dir)
    landing_stream = stream_table(spark, data_dir, "landing_files", files_per_batch)
    await_queries(documents.load_files(warehouse, landing_stream))
    payload_length = F.char_length("raw_payload").cast("bigint").alias("payload_length")
    return union_labelled(warehouse.raw_added_since(IMPORTED), "feed").select(
        "feed", "market_id", "source_file", "ingested_at", payload_length
    )


def stream_latest_quotes(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Maintain a table of each day's latest quotes from the raw snapshots.

    Quotes are ranked by ingestion time, so documents may arrive out of order.
    """
    warehouse = Warehouse.of_session(spark)
    snapshot_stream = stream_table(spark, data_dir, "raw_parallel", files_per_batch)
    await_queries(documents.maintain_latest_quotes(warehouse, snapshot_stream))
    return warehouse.latest_quotes.read()


def stream_daily_spreads(
    spark: SparkSession,
    data_dir: str,
    files_per_batch: int | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Maintain a live table of daily spreads as raw documents arrive.

    The table matches a full rebuild after every batch, so rows may also be updated or deleted.
    """
    warehouse = Warehouse.of_session(spark)
    await_queries(
        documents.maintain_daily_spreads(
            warehouse, _read_raw_streams(spark, data_dir, files_per_batch), as_of
        )
    )
    return warehouse.live_spreads.read()


def stream_feed_sessions(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Sessionize each feed's loads, starting a new session after a gap of over 72 hours.

    A gap between sessions is an outage, unless a late-arriving document merges them.
    """
    warehouse = Warehouse.of_session(spark)
    await_queries(
        documents.maintain_feed_sessions(
            warehouse, _read_raw_streams(spark, data_dir, files_per_batch)
        )
    )
    return warehouse.feed_sessions.read()


def stream_new_ticks(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Deduplicate the quote stream, emitting the first occurrence of each quote.

    Consumers receive changes rather than snapshots. A corrected price counts as a new tick.
    """
    warehouse = Warehouse.of_session(spark)
    await_queries(
        quotes.append_new_ticks(
            warehouse, _read_quote_stream(spark, data_dir, files_per_batch)
        )
    )
    return warehouse.ticks.read()


def stream_two_hour_bars(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Maintain two-hour OHLC bars of the sell price for each quote type.

    Bars are never finalized: a quote that arrives days late still updates its bar.
    """
    warehouse = Warehouse.of_session(spark)
    await_queries(
        quotes.keep_bars(
            warehouse, _read_quote_stream(spark, data_dir, files_per_batch)
        )
    )
    return quotes.read_bars(warehouse)


def stream_check_counts(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Count quotes that fail data quality checks in each two-hour ingestion window.

    This surfaces bad loads before the next rebuild. Invalid rows are stored for inspection.
    """
    warehouse = Warehouse.of_session(spark)
    await_queries(
        quotes.check_quotes(
            warehouse, _read_quote_stream(spark, data_dir, files_per_batch)
        )
    )
    return warehouse.check_counts.read()


def stream_spread_alerts(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Alert when a pull's spread is over two standard deviations from its market's prior mean.

    Requires at least 20 earlier pulls. Each alert is written exactly once.
    """
    warehouse = Warehouse.of_session(spark)
    await_queries(
        quotes.raise_spread_alerts(
            warehouse, _read_quote_stream(spark, data_dir, files_per_batch)
        )
    )
    return warehouse.spread_alerts.read()


def _read_quote_stream(
    spark: SparkSession, data_dir: str, files_per_batch: int | None
) -> DataFrame:
    return stream_table(spark, data_dir, "quote_history", files_per_batch)


def _read_raw_streams(
    spark: SparkSession, data_dir: str, files_per_batch: int | None
) -> dict[str, DataFrame]:
    return {
        feed: stream_table(spark, data_dir, f"raw_{feed}", files_per_batch)
        for feed in RATE_FEEDS
    }
