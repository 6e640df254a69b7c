"""A versioned table, stored as one numbered subdirectory per Parquet write.

In-place writes are not safe to retry. An overwrite deletes the old rows before the new ones exist,
and a killed append leaves task output behind that the next append also commits. Instead, each
write goes to a new subdirectory and is committed once Spark writes its ``_SUCCESS`` marker::

    daily_rates/write=00000001-full-9c1f02ab/                     full snapshot
    daily_rates/write=00000002-months-52d0e7c4/month=2026-06-01/  rewritten month partition

As a result, writes are atomic, a DataFrame is a snapshot of the table at the time it was read, and
no files are ever deleted. Only one application may write to a table at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotemill.functions.clock import utc_month
from quotemill.operators.changes import DELETE
from quotemill.operators.recent import rows_at, rows_except, rows_since
from quotemill.sources.filesystem import create_directory, matching_paths
from quotemill.sources.scratch import cached

FULL, APPEND, MONTHS = "full", "append", "months"
WRITE_OPTIONS = {
    "compression": "zstd",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}

_COMMITTED_WRITE_PATTERN = re.compile(
    rf"(?P<path>.*/write=(?P<number>\d+)-(?P<kind>{FULL}|{APPEND}|{MONTHS})"
    r"(?:-batch(?P<batch_id>\d+))?-[0-9a-f]+)/_SUCCESS"
)


class CommittedWrite(NamedTuple):
    """Metadata of a committed write, parsed from its directory name."""

    number: int
    path: str
    kind: str
    batch_id: int | None


class Table:
    """A versioned Parquet table in the warehouse.

    Use ``upsert`` for a table with a primary ``key`` (unique, non-null columns) and ``append`` for
    one without. If ``schema`` is set, the table reads as empty before its first write. If ``time``
    is set, each file is sorted by that column to enable data skipping on time ranges.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        key: Sequence[str] = (),
        schema: StructType | str | None = None,
        time: str | None = None,
    ) -> None:
        self.path = path
        self.key = list(key)
        self.time = time
        self.spark = spark
        self._schema = schema
        self._known: list[CommittedWrite] = []

    def exists(self) -> bool:
        """Return whether the table has any committed writes."""
        return bool(self._writes())

    def version(self) -> int:
        """Return the number of the latest committed write, or 0 if there is none."""
        return max((write.number for write in self._writes()), default=0)

    def last_batch_id(self) -> int | None:
        """Return the ID of the last micro-batch that wrote to the table, if any."""
        batch_ids = [
            write.batch_id for write in self._writes() if write.batch_id is not None
        ]
        return batch_ids[-1] if batch_ids else None

    def read(self) -> DataFrame:
        """Read the current snapshot, scanning each file once and using no joins."""
        writes = self._live_writes()
        df = self._scan([write.path for write in writes if write.kind != MONTHS])
        if not (month_paths := self._rewritten_months(writes)):
            return df
        unchanged_df = df.filter(~self._month(df).isin(*month_paths))
        return unchanged_df.unionByName(
            self._scan(list(month_paths.values()), df.schema)
        )

    def read_matching(self, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
        """Read the rows that match ``keys_df`` on the columns ``on``, a subset of the table key."""
        df = self.read()
        if self.time in on:
            return rows_at(df, keys_df.select(*on), self.time)
        return df.join(keys_df, list(on), "left_semi").select(df.columns)

    def read_since(self, start_times_df: DataFrame) -> DataFrame:
        """Read the rows of each group in ``start_times_df`` from its ``time`` value onward."""
        return rows_since(self.read(), start_times_df, self.time)

    def appended_after(self, version: int) -> DataFrame:
        """Read the rows appended after ``version``, without opening older files."""
        newer_writes = [write for write in self._writes() if write.number > version]
        return self._scan(
            [write.path for write in newer_writes if write.kind == APPEND]
        )

    def replace(self, df: DataFrame, *, batch_id: int | None = None) -> DataFrame:
        """Overwrite the table with ``df`` and return a scan of the written rows."""
        return self._write(df, self._next_folder(FULL, batch_id))

    def append(self, df: DataFrame, *, batch_id: int | None = None) -> DataFrame:
        """Append ``df`` and return a scan of the written rows."""
        if self.key:
            raise ValueError(f"{self.path} has a key; use upsert")
        return self._write(df, self._next_folder(APPEND, batch_id))

    def upsert(
        self, df: DataFrame, *, deleted: str | None = None, batch_id: int | None = None
    ) -> None:
        """Upsert ``df`` by key. If ``time`` is set, only the affected months are rewritten.

        ``deleted`` names an extra boolean column that flags the keys to delete.
        """
        if not self.key:
            raise ValueError(f"{self.path} has no key; use append")
        with cached(df):
            upserts_df = (
                df if deleted is None else df.filter(~F.col(deleted)).drop(deleted)
            )
            if not self.exists():
                self.replace(upserts_df, batch_id=batch_id)
            elif self.time is None:
                unchanged_df = self.read().join(df, self.key, "left_anti")
                self.replace(
                    upserts_df.unionByName(unchanged_df).hint("rebalance"),
                    batch_id=batch_id,
                )
            else:
                self._rewrite_months(df.select(self.key), upserts_df, batch_id)

    def apply(self, changes_df: DataFrame, *, batch_id: int | None = None) -> None:
        """Apply the inserts, updates and deletes produced by ``diff_rows``."""
        flagged_df = changes_df.withColumn("change", F.col("change") == DELETE)
        self.upsert(flagged_df, deleted="change", batch_id=batch_id)

    def plain_folder(self) -> str:
        """Return one plain Parquet directory holding the whole table, compacting if needed."""
        if len(self._live_writes()) != 1:
            self.replace(self.read(), batch_id=self.last_batch_id())
        return self._live_writes()[0].path

    def superseded_folders(self) -> list[str]:
        """List the directories that new readers no longer use, for a retention job to delete."""
        self._known = []
        live_writes = self._live_writes()
        live_paths = self._rewritten_months(live_writes).values()
        stale_paths = [
            path for path in self._month_folders(live_writes) if path not in live_paths
        ]
        return [
            write.path for write in self._writes() if write not in live_writes
        ] + stale_paths

    def _next_folder(self, kind: str, batch_id: int | None = None) -> str:
        suffix = "" if batch_id is None else f"-batch{batch_id}"
        return f"{self.path}/write={self.version() + 1:08d}-{kind}{suffix}-{uuid.uuid4().hex[:8]}"

    def _write(self, df: DataFrame, path: str) -> DataFrame:
        sorted_df = df if self.time is None else df.sortWithinPartitions(self.time)
        sorted_df.write.options(**WRITE_OPTIONS).parquet(path)
        self._schema = df.schema
        return self._scan([path])

    def _rewrite_months(
        self, keys_df: DataFrame, upserts_df: DataFrame, batch_id: int | None
    ) -> None:
        month_col = self._month(keys_df)
        months = sorted(
            month for (month,) in keys_df.select(month_col).distinct().collect()
        )
        if not months:
            return
        # Unlike the month filter, this loose lower bound can be pushed down to Parquet statistics.
        lower_bound = F.date_sub(F.array_min(F.lit(months).cast("array<date>")), 1)
        existing_df = self.read().filter(
            (F.col(self.time) >= lower_bound) & month_col.isin(*months)
        )
        df = (
            rows_except(existing_df, keys_df, self.time)
            .unionByName(upserts_df)
            .withColumn("month", month_col)
        )

        path = self._next_folder(MONTHS, batch_id)
        for month in months:
            # Spark writes no file for a now-empty month, but it must still count as rewritten.
            create_directory(self.spark, f"{path}/month={month}")
        create_partitioned_writer(df, ["month"], self.time).mode("append").parquet(path)

    def _month(self, df: DataFrame) -> Column:
        time_col = F.col(self.time)
        is_date = dict(df.dtypes)[self.time] == "date"
        return (F.trunc(time_col, "month") if is_date else utc_month(time_col)).cast(
            "string"
        )

    def _writes(self) -> list[CommittedWrite]:
        """Return the committed writes. After one full listing, check only the last and next."""
        writes = self._known
        while writes:
            last_write = writes[-1]
            recent_writes = self._listed(
                f"{{{last_write.number:08d},{last_write.number + 1:08d}}}"
            )
            if last_write not in recent_writes:
                break
            if last_write == recent_writes[-1]:
                return writes
            self._known = writes = (
                writes + recent_writes[recent_writes.index(last_write) + 1 :]
            )
        self._known = writes = self._listed("*")
        return writes

    def _listed(self, version_glob: str) -> list[CommittedWrite]:
        markers = matching_paths(
            self.spark, f"{self.path}/write={version_glob}-*/_SUCCESS"
        )
        writes = []
        for match in filter(None, map(_COMMITTED_WRITE_PATTERN.fullmatch, markers)):
            batch_id = None if match["batch_id"] is None else int(match["batch_id"])
            writes.append(
                CommittedWrite(
                    int(match["number"]), match["path"], match["kind"], batch_id
                )
            )
        return sorted(writes)

    def _live_writes(self) -> list[CommittedWrite]:
        writes = self._writes()
        start = max(
            (i for i, write in enumerate(writes) if write.kind == FULL), default=0
        )
        return writes[start:]

    def _month_folders(self, writes: list[CommittedWrite]) -> list[str]:
        committed_paths = {write.path for write in writes if write.kind == MONTHS}
        paths = (
            matching_paths(self.spark, f"{self.path}/*/month=*")
            if committed_paths
            else []
        )
        return sorted(
            path for path in paths if path.rpartition("/")[0] in committed_paths
        )

    def _rewritten_months(self, writes: list[CommittedWrite]) -> dict[str, str]:
        """Map each month rewritten by ``writes`` to its latest partition directory."""
        return {path.rpartition("=")[2]: path for path in self._month_folders(writes)}

    def _scan(self, paths: list[str], schema: StructType | None = None) -> DataFrame:
        schema = schema or self._schema
        if schema is None:
            if not paths:
                raise FileNotFoundError(f"nothing to read in the table at {self.path}")
            return self.spark.read.parquet(*paths)
        if not paths:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)


def create_partitioned_writer(
    df: DataFrame, partition_cols: Sequence[str], sort_col: str
) -> DataFrameWriter:
    """Return a partitioned writer that produces evenly sized files sorted by ``sort_col``."""
    sorted_df = df.hint("rebalance", *partition_cols).sortWithinPartitions(
        *partition_cols, sort_col
    )
    return sorted_df.write.options(**WRITE_OPTIONS).partitionBy(*partition_cols)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return spark.createDataFrame([], schema).filter(F.lit(False))


def create_single_partition_df(
    spark: SparkSession, records: list[dict[str, Any]]
) -> DataFrame:
    """Create a DataFrame from a few ``records``, such as log entries, that writes as one file."""
    return spark.createDataFrame(pa.Table.from_pylist(records)).coalesce(1)
