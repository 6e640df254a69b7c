"""Gaps-and-islands operators: runs of equal values and gap-based sessionization."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quotemill.functions.clock import to_micros, micros_between, time_bucket_index
from quotemill.operators.ordering import Ordering, lag


def mark_run_starts(df: DataFrame, ordering: Ordering, value_col: str) -> DataFrame:
    """Add ``starts_run``, which is true in a key's first row and wherever ``value_col`` changes.

    The comparison is null-safe: null equals only null.
    """
    value_struct = F.struct(value_col)
    with_previous = ordering.scan(df, _before=lag(value_struct))
    return with_previous.withColumn(
        "starts_run", ~F.col("_before").eqNullSafe(value_struct)
    ).drop("_before")


def find_equal_runs(
    df: DataFrame, ordering: Ordering, value_col: str, min_length: int = 1
) -> DataFrame:
    """Return one row per maximal run of a key's consecutive rows with the same ``value_col``.

    ``first`` and ``last`` hold the order columns of the run's endpoints. Runs are collapsed within
    each block, and only each block's two boundary runs are merged across blocks.
    """
    position = F.struct(*ordering.order)
    value_struct = F.struct(value_col)
    unit_runs = ordering.in_blocks(df).withColumns(
        {"first": position, "length": F.lit(1)}
    )
    block_window = Window.partitionBy(*ordering.by, "_block").orderBy(*ordering.order)
    is_repeat = F.lag(value_struct).over(block_window) == value_struct
    runs = _merge_adjacent_runs(unit_runs, block_window, is_repeat)
    if ordering.cuts:
        is_interior = ~F.col("_is_first") & ~F.col("_is_last")
        candidates = runs.filter(~is_interior | (F.col("length") >= min_length))
        regrouped = candidates.withColumn(
            "_block", F.when(is_interior, F.col("_block"))
        )
        runs = _merge_adjacent_runs(
            regrouped, block_window, F.col("_is_first") & is_repeat
        )
    qualifying_runs = runs.filter(F.col("length") >= min_length)
    return qualifying_runs.select(
        *ordering.by, value_col, "first", position.alias("last"), "length"
    )


def _merge_adjacent_runs(
    partial_runs: DataFrame, window: WindowSpec, continues_run: Column
) -> DataFrame:
    """Merge partial runs into their predecessors where ``continues_run``, keeping the last row."""
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    run_start = F.struct("first", (F.col("_reached") - F.col("length")).alias("before"))
    marked = partial_runs.withColumns(
        {
            "_opens": ~F.coalesce(continues_run, F.lit(False)),
            "_reached": F.sum("length").over(running_window),
        }
    ).withColumns(
        {
            "_opening": F.last(
                F.when(F.col("_opens"), run_start), ignorenulls=True
            ).over(running_window),
            "_next_opens": F.lead("_opens").over(window),
        }
    )
    return marked.filter(F.coalesce("_next_opens", F.lit(True))).withColumns(
        {
            "first": F.col("_opening.first"),
            "length": F.col("_reached") - F.col("_opening.before"),
            "_is_first": F.col("_opening.before") == 0,
            "_is_last": F.col("_next_opens").isNull(),
        }
    )


def build_partial_sessions(
    events: DataFrame, key_cols: Sequence[str], time_col: str, gap: timedelta
) -> DataFrame:
    """Pre-aggregate events for ``merge_sessions``, one row per key and ``gap``-wide time bucket.

    Events in the same bucket cannot be more than ``gap`` apart, so an aggregation does most of
    the work and the time range bounds the number of rows left for a hot key.
    """
    buckets = events.groupBy(
        *key_cols, time_bucket_index(F.col(time_col), gap).alias("_slot")
    )
    return buckets.agg(
        F.min(time_col).alias("session_start"),
        F.max(time_col).alias("session_end"),
        F.count("*").alias("events"),
    ).drop("_slot")


def merge_sessions(
    partial_sessions: DataFrame, key_cols: Sequence[str], gap: timedelta
) -> DataFrame:
    """Merge each key's partial sessions that overlap or are at most ``gap`` apart."""
    window = Window.partitionBy(*key_cols).orderBy("session_start", "session_end")
    previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    exceeds_gap = micros_between(previous_end, F.col("session_start")) > to_micros(gap)
    with_session_id = partial_sessions.withColumn(
        "_after_pause", exceeds_gap
    ).withColumn("_session", F.count_if("_after_pause").over(window))
    sessions = with_session_id.groupBy(*key_cols, "_session").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("events").alias("events"),
    )
    return sessions.drop("_session")
