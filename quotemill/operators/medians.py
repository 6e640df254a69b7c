"""Exact medians of small arrays and of percentages with two decimal places."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.binding import let
from quotemill.functions.moments import to_hundredths


def median_of(values: Column) -> Column:
    """Return the median of an array of non-null doubles, or null if the array is empty."""

    def compute_median(sorted_values: Column) -> Column:
        size = F.size(sorted_values)
        lower, upper = (
            F.get(sorted_values, F.shiftright(count, 1)) for count in (size - 1, size)
        )
        return (lower + upper) / 2

    return let(F.sort_array(values), compute_median)


def distribution_summary(
    df: DataFrame, by: Sequence[str], value_col: str, **conditions: Column
) -> DataFrame:
    """Compute the ``count``, ``least``, ``greatest`` and ``median`` of a non-null column per key.

    Each of ``conditions`` adds a column counting the rows that match it. Rows are aggregated by
    value before sorting, so the window processes a key's histogram rather than its raw rows.
    """
    histogram_df = df.groupBy(*by, value_col).agg(
        F.count("*").alias("_tally"),
        *(F.count_if(condition).alias(name) for name, condition in conditions.items()),
    )
    cumulative_window = Window.partitionBy(*by).orderBy(value_col)
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    midpoint_offset = 2 * F.sum("_tally").over(cumulative_window) - F.sum(
        "_tally"
    ).over(full_window)
    lower_median = F.min(F.when(F.col("_lead") >= 0, F.col(value_col)))
    upper_median = F.min(F.when(F.col("_lead") > 0, F.col(value_col)))
    return (
        histogram_df.withColumn("_lead", midpoint_offset)
        .groupBy(*by)
        .agg(
            F.sum("_tally").alias("count"),
            F.min(value_col).alias("least"),
            F.max(value_col).alias("greatest"),
            ((lower_median + upper_median) / 2).cast("decimal(21,3)").alias("median"),
            *(F.sum(name).alias(name) for name in conditions),
        )
    )


def with_median_and_mad(
    daily_df: DataFrame, by: Sequence[str], value_col: str
) -> DataFrame:
    """Add each key's ``median`` and ``mad`` (median absolute deviation).

    Both are in hundredths, where halves and quarters are represented exactly. Intended for one row
    per key and day, since each key is processed by a single task.
    """
    window = Window.partitionBy(*by)
    scaled_value = to_hundredths(F.col(value_col))
    median_df = daily_df.withColumn("median", F.median(scaled_value).over(window))
    return median_df.withColumn(
        "mad", F.median(F.abs(scaled_value - F.col("median"))).over(window)
    )
