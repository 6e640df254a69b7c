"""Append-only raw document tables, partitioned for lookups by ingestion time and file name.

Each feed is stored as a standard partitioned Parquet table that any Spark session can read::

    raw/official/write=00000007-append-9c1f02ab/loaded=2026-06-01/stamped=2026-05-01/

``loaded`` is the ingestion month. ``stamped`` is the month of ``stamp``, the timestamp in the
source file name. Files store ``stamp`` and are sorted by it, so statistics allow data skipping.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotemill.functions.clock import utc_month
from quotemill.functions.readers import read_file_stamp
from quotemill.operators.changes import union_labelled
from quotemill.operators.recent import rows_at
from quotemill.sources.filesystem import create_empty_file, matching_paths
from quotemill.sources.stored import (
    APPEND,
    Table,
    create_empty_df,
    create_partitioned_writer,
)
from quotemill.sources.tables import RAW_SCHEMA, create_file_stream_reader

COLUMNS = ["id", "market_id", "source_file", "ingested_at", "raw_payload"]

_FILE_SCHEMA = f"{RAW_SCHEMA}, stamp timestamp"
_TABLE_SCHEMA = f"{_FILE_SCHEMA}, loaded date, stamped date"
_DOCUMENT_KEY_COLUMNS = ["feed", "market_id", "source_file"]
_MAX_ID_MARKER_PREFIX = "_greatest-id_"


class RawTable(Table):
    """An append-only table of one feed's raw documents."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, schema=RAW_SCHEMA)

    def create(self) -> None:
        """Write an empty file if the table has none, so other readers can infer its schema."""
        if not self._partitions().inputFiles():
            folder = self._next_folder(APPEND)
            empty_df = create_empty_df(self.spark, _FILE_SCHEMA)
            empty_df.write.parquet(f"{folder}/loaded=1970-01-01/stamped=1970-01-01")
            create_empty_file(self.spark, f"{folder}/_SUCCESS")

    def loaded_between(self, start: datetime, end: datetime | None = None) -> DataFrame:
        """Return documents ingested in ``[start, end)``, pruning other months' partitions."""
        ingested_at = F.col("ingested_at")
        month = F.col("loaded")
        in_range = (ingested_at >= start) & (
            month >= start.astimezone(UTC).date().replace(day=1)
        )
        if end is not None:
            in_range &= (ingested_at < end) & (month <= end.astimezone(UTC).date())
        return self._partitions().filter(in_range).select(COLUMNS)

    def stamped_in(self, months: list[date]) -> DataFrame:
        """Return documents whose file timestamp falls in ``months``, including ``stamp``."""
        return (
            self._partitions()
            .filter(F.col("stamped").isin(months))
            .select(*COLUMNS, "stamp")
        )

    def greatest_id(self) -> int:
        """Return the maximum id, or 0 if the table is empty.

        The result is cached in a marker file in the latest write, so no write is scanned twice.
        """
        max_id, unscanned_paths = 0, []
        for write in reversed(self._writes()):
            if markers := matching_paths(
                self.spark, f"{write.path}/{_MAX_ID_MARKER_PREFIX}*"
            ):
                max_id = int(markers[0].rpartition(_MAX_ID_MARKER_PREFIX)[2])
                break
            unscanned_paths.append(write.path)
        if unscanned_paths:
            max_id = max(
                max_id, self._scan(unscanned_paths).agg(F.max("id")).first()[0] or 0
            )
            create_empty_file(
                self.spark, f"{unscanned_paths[0]}/{_MAX_ID_MARKER_PREFIX}{max_id}"
            )
        return max_id

    def stream(self) -> DataFrame:
        """Return the appended documents as a streaming DataFrame."""
        path_glob = f"{self.path}/*-{APPEND}-*/loaded=*/stamped=*"
        return create_file_stream_reader(self.spark, RAW_SCHEMA).parquet(path_glob)

    def adopt_stopped_append(self) -> None:
        """Commit the files already written by an interrupted append.

        A stream or view may have read them, so rewriting them would produce duplicates. Intended
        for writers that then append only the rows missing from the table.
        """
        uncommitted_glob = f"{self.path}/write={self.version() + 1:08d}-{APPEND}-*"
        for folder in matching_paths(self.spark, uncommitted_glob):
            create_empty_file(self.spark, f"{folder}/_SUCCESS")

    def _write(self, df: DataFrame, folder: str) -> DataFrame:
        partition_columns = {
            "loaded": utc_month(F.col("ingested_at")),
            "stamped": utc_month(F.col("stamp")),
        }
        output_df = _with_file_timestamp(df.select(COLUMNS)).withColumns(
            partition_columns
        )
        create_partitioned_writer(output_df, list(partition_columns), "stamp").parquet(
            folder
        )
        return self._scan([folder])

    def _scan(self, paths: list[str], schema: StructType | None = None) -> DataFrame:
        return self._partitions(paths).select(COLUMNS)

    def _partitions(self, paths: list[str] | None = None) -> DataFrame:
        if paths is None:
            paths = [write.path for write in self._live_writes()]
        if not paths:
            return create_empty_df(self.spark, _TABLE_SCHEMA)
        return (
            self.spark.read.schema(_TABLE_SCHEMA)
            .option("basePath", self.path)
            .parquet(*paths)
        )


def read_documents_by_name(
    tables: Mapping[str, RawTable], keys_df: DataFrame
) -> DataFrame:
    """Return documents matching ``keys_df`` on ``feed``, ``market_id`` and ``source_file``.

    The result includes ``feed``. Only the monthly partitions covering the requested file
    timestamps are read, and existing rows are filtered without being shuffled.
    """
    lookup_df = _with_file_timestamp(keys_df.select(_DOCUMENT_KEY_COLUMNS))
    months = lookup_df.select(utc_month(F.col("stamp"))).distinct().collect()
    candidate_dfs = {
        feed: table.stamped_in([month for (month,) in months])
        for feed, table in tables.items()
    }
    return rows_at(union_labelled(candidate_dfs, "feed"), lookup_df, "stamp").drop(
        "stamp"
    )


def filter_documents_by_name(
    raw_dfs: Mapping[str, DataFrame], keys_df: DataFrame
) -> DataFrame:
    """Filter external raw tables like ``read_documents_by_name``, but scan every file name."""
    documents_df = _with_file_timestamp(union_labelled(raw_dfs, "feed"))
    return rows_at(
        documents_df,
        _with_file_timestamp(keys_df.select(_DOCUMENT_KEY_COLUMNS)),
        "stamp",
    ).drop("stamp")


def _with_file_timestamp(files_df: DataFrame) -> DataFrame:
    """Add a ``stamp`` column parsed from ``source_file``, defaulting to the Unix epoch."""
    timestamp = F.coalesce(
        F.expr(read_file_stamp("source_file")), F.timestamp_seconds(F.lit(0))
    )
    return files_df.withColumn("stamp", timestamp)
