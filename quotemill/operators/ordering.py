"""Skew-tolerant window functions.

A window sends all rows of a key to one task. That is fine for daily data, but ticks, pulls and
documents are unbounded, and one market may account for a third of them. ``Ordering`` detects
skewed keys from a small sample and range-partitions them into blocks of consecutive rows. The
window then runs per block, and state is carried across block boundaries through a table with one
row per block. When no key is skewed, the plan is a regular window.

Sampling only affects how balanced the blocks are. Results do not depend on the boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quotemill.operators.partitioning import task_count

BLOCK_ROWS_SETTING = "spark.quotemill.minBlockRows"
_MIN_BLOCK_ROWS = 50_000
_BLOCKS_PER_TASK = 4
_SAMPLES_PER_BLOCK = 32

# Caps both broadcast tables: the boundaries and the carry-over state (at most two rows per boundary).
_MAX_BOUNDARIES = 65_536


@dataclass(frozen=True)
class Scan:
    """A window function decomposed into four steps so that it can run block by block."""

    within_block: Callable[[WindowSpec], Column]
    block_summary: Callable[[Column], Column]
    across_blocks: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def lag(value: Column) -> Scan:
    """Build a scan for the previous row's ``value``, which is null in a key's first row."""
    return _offset_scan(value, F.lag, F.max_by)


def lead(value: Column) -> Scan:
    """Build a scan for the next row's ``value``, which is null in a key's last row."""
    return _offset_scan(value, F.lead, F.min_by)


def last_non_null(value: Column) -> Scan:
    """Build a scan for the latest non-null ``value`` up to and including the current row."""
    return Scan(
        lambda window: F.last(value, ignorenulls=True).over(
            _cumulative_window(window, 0)
        ),
        lambda sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
        lambda summary, window: F.last(summary, ignorenulls=True).over(
            _cumulative_window(window, -1)
        ),
        F.coalesce,
    )


def running_sum(value: Column) -> Scan:
    """Build a scan for the sum of ``value`` through the current row, treating nulls as zero."""
    return Scan(
        lambda window: F.sum(value).over(_cumulative_window(window, 0)),
        lambda _: F.sum(value),
        lambda summary, window: F.sum(summary).over(_cumulative_window(window, -1)),
        lambda local, carry: F.coalesce(local, F.lit(0)) + F.coalesce(carry, F.lit(0)),
    )


class Ordering:
    """A window partitioned on ``by`` and sorted ascending on ``order``.

    ``order`` must be unique within a key. The constructor eagerly counts and samples ``source_df``,
    which can be any cheap DataFrame with at least as many rows per key as those scanned later, such
    as the table before deduplication.
    """

    def __init__(
        self, source_df: DataFrame, by: Sequence[str], order: Sequence[str]
    ) -> None:
        self.by = list(by)
        self.order = list(order)
        self.cuts = self._choose_cuts(source_df.select(*by, *order))

    def in_blocks(self, df: DataFrame) -> DataFrame:
        """Add a ``_block`` index: the number of the key's boundaries at or before each row."""
        return (
            self._searched(df, "left")
            if self.cuts
            else df.withColumn("_block", F.lit(0))
        )

    def scan(self, df: DataFrame, **scans: Scan) -> DataFrame:
        """Add one column to ``df`` for each of ``scans``."""
        if not self.cuts:
            window = Window.partitionBy(*self.by).orderBy(*self.order)
            return _with_scans(df, scans, window, lambda _: F.lit(None))
        block_keys = [*self.by, "_block"]
        joined_df = self.in_blocks(df).join(
            F.broadcast(self._carries(df, scans)), block_keys, "left"
        )
        window = Window.partitionBy(*block_keys).orderBy(*self.order)
        scanned_df = _with_scans(
            joined_df, scans, window, lambda name: F.col(f"_carried_{name}")
        )
        return scanned_df.select(*df.columns, *scans)

    def _choose_cuts(self, source_df: DataFrame) -> pa.Table | None:
        """Choose every nth sampled row of a key as a block boundary, so small keys get none."""
        spark = source_df.sparkSession
        total_rows = source_df.count()
        num_blocks = min(task_count(spark) * _BLOCKS_PER_TASK, _MAX_BOUNDARIES // 2)
        min_block_rows = int(spark.conf.get(BLOCK_ROWS_SETTING, str(_MIN_BLOCK_ROWS)))
        block_rows = max(total_rows // num_blocks, min_block_rows)
        if total_rows <= block_rows:
            return None
        step = min(_SAMPLES_PER_BLOCK, block_rows)
        sample_df = source_df.sample(step / block_rows, seed=0).dropna(subset=self.by)
        rank = F.row_number().over(Window.partitionBy(*self.by).orderBy(*self.order))
        boundaries_df = sample_df.withColumn("_rank", rank).filter(
            F.col("_rank") % step == 0
        )
        return boundaries_df.limit(_MAX_BOUNDARIES).toArrow()

    def _searched(self, df: DataFrame, join_type: str) -> DataFrame:
        """Assign each row to a block by binary search over its key's boundaries."""
        block = F.col("_block")
        sort_key = F.struct(*self.order)
        grouped_boundaries = df.sparkSession.createDataFrame(self.cuts).groupBy(
            *self.by
        )
        boundaries_df = grouped_boundaries.agg(
            F.sort_array(F.collect_list(sort_key)).alias("_cuts")
        )
        assigned_df = df.join(
            F.broadcast(boundaries_df), self.by, join_type
        ).withColumn("_block", F.lit(0))
        for power in reversed(range(len(self.cuts).bit_length())):
            reached_boundary = F.get("_cuts", block + (2**power - 1)) <= sort_key
            assigned_df = assigned_df.withColumn(
                "_block", block + F.when(reached_boundary, 2**power).otherwise(0)
            )
        # The explode is an optimization barrier. Without it, Catalyst traces a join on the block
        # through every step above, doubling the size of the expression each time.
        return assigned_df.drop("_cuts").withColumn("_block", F.explode(F.array(block)))

    def _carries(self, df: DataFrame, scans: dict[str, Scan]) -> DataFrame:
        """Compute the carry-over state each block of a skewed key needs from its other blocks.

        The filters are pushed down to the file scan, so the other keys are not recomputed.
        """
        for name in self.by:
            df = df.filter(F.col(name).isin(self.cuts[name].unique().to_pylist()))
        sort_key = F.struct(*self.order)
        summaries_df = (
            self._searched(df, "inner")
            .groupBy(*self.by, "_block")
            .agg(
                *(
                    scan.block_summary(sort_key).alias(name)
                    for name, scan in scans.items()
                )
            )
        )
        window = Window.partitionBy(*self.by).orderBy("_block")
        carry_cols = (
            scan.across_blocks(F.col(name), window).alias(f"_carried_{name}")
            for name, scan in scans.items()
        )
        return summaries_df.select(*self.by, "_block", *carry_cols)


def _with_scans(
    df: DataFrame,
    scans: dict[str, Scan],
    window: WindowSpec,
    get_carry: Callable[[str], Column],
) -> DataFrame:
    return df.withColumns(
        {
            name: scan.combine(scan.within_block(window), get_carry(name))
            for name, scan in scans.items()
        }
    )


def _offset_scan(
    value: Column,
    offset_fn: Callable[[Column], Column],
    summary_fn: Callable[[Column, Column], Column],
) -> Scan:
    """Build a lag or lead scan, using a struct to distinguish a null value from a missing row."""
    wrapped = F.struct(value.alias("value"))
    return Scan(
        lambda window: offset_fn(wrapped).over(window),
        lambda sort_key: summary_fn(wrapped, sort_key),
        lambda summary, window: offset_fn(summary).over(window),
        lambda local, carry: F.coalesce(local, carry)["value"],
    )


def _cumulative_window(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)
