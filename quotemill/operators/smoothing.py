"""Exponential smoothing of daily series using only window functions."""

from __future__ import annotations

from collections.abc import Sequence
from math import log10

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.operators.calendar import so_far

_LARGEST_WEIGHT_DIGITS = 30


def with_ewma(
    df: DataFrame,
    key_cols: Sequence[str],
    date_col: str,
    value: Column,
    *,
    decay: float,
    name: str,
) -> DataFrame:
    """Add the exponentially weighted moving average of ``value`` as column ``name``.

    The average starts at ``value``, then follows ``decay * previous + (1 - decay) * value``.
    This recurrence unrolls to a running sum with weights that grow like ``decay ** -n``. To avoid
    overflow, the sum restarts in fixed-length segments, each carrying over the final values of
    the earlier segments. No history is truncated.
    """
    if not 0 < decay < 1:
        raise ValueError(f"decay must lie strictly between 0 and 1, got {decay}")
    segment_length = max(1, int(_LARGEST_WEIGHT_DIGITS / -log10(decay)))
    window = Window.partitionBy(*key_cols).orderBy(date_col)
    step = F.col("_step")
    offset = F.col("_step") % segment_length

    weight = F.when(step == 0, 1.0).otherwise(1 - decay)
    scaled_sum = F.sum(weight * value * F.pow(decay, -offset)).over(
        so_far([*key_cols, "_stretch"], date_col)
    )
    segment_ends = F.collect_list(
        F.when(offset == segment_length - 1, F.col("_own"))
    ).over(window.rowsBetween(Window.unboundedPreceding, -1))
    carryover = F.aggregate(
        "_ends", F.lit(0.0), lambda acc, x: acc * decay**segment_length + x
    )
    return (
        df.withColumn("_step", F.row_number().over(window) - 1)
        .withColumn("_stretch", step - offset)
        .withColumn("_own", scaled_sum * F.pow(decay, offset))
        .withColumn("_ends", segment_ends)
        .select(
            *df.columns,
            (F.col("_own") + carryover * F.pow(decay, offset + 1)).alias(name),
        )
    )
