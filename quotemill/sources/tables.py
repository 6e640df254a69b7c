"""Input table readers. Each table is a ``<table>.parquet`` file or directory in the data directory.

Schemas are explicit, so neither batch nor streaming reads need a schema inference job.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from quotemill.feeds import FEEDS
from quotemill.operators.partitioning import ensure_parallelism

RAW_SCHEMA = "id bigint, market_id bigint, source_file string, ingested_at timestamp, raw_payload string"

SCHEMAS = {
    "markets": "market_id bigint, nombre string, zone_name string",
    "feed_pulls": (
        "pull_id bigint, market_id bigint, feed string, fetched_at timestamp, http_status int, "
        "body string"
    ),
    "landing_files": (
        "offer_id bigint, market_id bigint, feed string, file_name string, offered_at timestamp, "
        "file_text string"
    ),
    **{f"raw_{feed}": RAW_SCHEMA for feed in FEEDS},
    "quote_history": (
        "raw_id bigint, market_id bigint, ingested_at timestamp, casa string, "
        "compra decimal(12,4), venta decimal(12,4), fecha_utc timestamp"
    ),
    "series_info": "series_id bigint, market_id bigint, titulo string, close_minute int",
    "series_history": (
        "raw_id bigint, series_id bigint, ingested_at timestamp, fecha_local date, "
        "valor decimal(12,4)"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``name`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_raw(
    spark: SparkSession, data_dir: str, feeds: Iterable[str] = FEEDS
) -> dict[str, DataFrame]:
    """Read the raw tables for ``feeds``, keyed by feed."""
    return {feed: read_table(spark, data_dir, f"raw_{feed}") for feed in feeds}


def partition_for_parsing(raw_dfs: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Repartition raw table scans as needed so that payload parsing uses every core."""
    return {feed: ensure_parallelism(df, "id") for feed, df in raw_dfs.items()}


def create_file_stream_reader(spark: SparkSession, schema: str) -> DataStreamReader:
    """Create a stream reader that accepts files of any age.

    By default, Spark ignores files more than a week older than the newest one.
    """
    return spark.readStream.schema(schema).option("maxFileAge", "1000000d")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the input table ``name`` as a file stream, oldest file first."""
    reader = create_file_stream_reader(spark, SCHEMAS[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source rejects a literal path to a single file, but accepts a glob that matches it.
    return reader.parquet(f"{data_dir}/{name}.{{parquet}}")
