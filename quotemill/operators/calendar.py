"""Calendar expansion, forward fill and gap detection for daily series.

The input has at most one row per key and day, so window sizes are bounded by the date range, no
matter how often a key was pulled. There is no date spine join: after the only shuffle, each row is
exploded into the days up to the next row.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def so_far(by: Sequence[str], day_col: str) -> WindowSpec:
    """Return a cumulative window over each key, up to and including the current row."""
    return (
        Window.partitionBy(*by)
        .orderBy(day_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def expand_to_calendar(
    df: DataFrame, by: Sequence[str], day_col: str, end: date
) -> DataFrame:
    """Return one row per key and day, from the key's first row through ``end``.

    Missing days repeat the most recent earlier row. ``row_day`` is that source row's date.
    """
    spans_df = df.filter(F.col(day_col) <= end).withColumns(
        {"row_day": F.col(day_col), "_until": _day_before_next(by, day_col, end)}
    )
    return spans_df.withColumn(
        day_col, F.explode(F.sequence("row_day", "_until"))
    ).drop("_until")


def forward_fill(
    df: DataFrame,
    by: Sequence[str],
    day_col: str,
    value_cols: Sequence[str],
    *,
    end: date,
    max_gap: int | None,
) -> DataFrame:
    """Expand each key to daily rows and forward-fill ``value_cols`` for up to ``max_gap`` days.

    ``<value>_day`` is the date the output value was observed, or null if there is none.
    ``first_day`` is the key's earliest date. If ``max_gap`` is None, values never expire.
    """
    if max_gap is not None and max_gap < 0:
        raise ValueError(f"max_gap must not be negative, got {max_gap}")
    window = so_far(by, day_col)
    window_cols = {"first_day": F.first(day_col).over(window)}
    filled_cols = {}
    for value_col in value_cols:
        observation = F.when(F.col(value_col).isNotNull(), F.struct(day_col, value_col))
        window_cols[value_col] = F.last(observation, ignorenulls=True).over(window)
        last_known = F.col(value_col)
        is_fresh = (
            F.lit(True)
            if max_gap is None
            else F.datediff(day_col, last_known[day_col]) <= max_gap
        )
        filled_cols[value_col] = F.when(is_fresh, last_known[value_col])
        filled_cols[f"{value_col}_day"] = F.when(is_fresh, last_known[day_col])
    in_range_df = df.filter(F.col(day_col) <= end)
    return (
        expand_to_calendar(in_range_df.withColumns(window_cols), by, day_col, end)
        .withColumns(filled_cols)
        .drop("row_day")
    )


def find_gaps(
    df: DataFrame, by: Sequence[str], day_col: str, value_col: str, end: date
) -> DataFrame:
    """Return each key's maximal runs of consecutive days without a value, through ``end``.

    ``kind`` is leading if the gap starts the key's calendar, else trailing if it ends it, else
    inner. Gaps are derived from the observed days, without generating rows for the missing ones.
    """
    has_value = F.col(value_col).isNotNull()
    boundaries_df = (
        df.filter(F.col(day_col) <= end)
        .withColumn(
            "_is_first", F.col(day_col) == F.first(day_col).over(so_far(by, day_col))
        )
        .filter(has_value | F.col("_is_first"))
    )
    last_day = _day_before_next(by, day_col, end)
    kind = (
        F.when(~has_value, "leading")
        .when(last_day == end, "trailing")
        .otherwise("inner")
    )
    gaps_df = boundaries_df.select(
        *by,
        F.date_add(day_col, has_value.cast("int")).alias("first_day"),
        last_day.alias("last_day"),
        kind.alias("kind"),
    )
    gap_days = F.datediff("last_day", "first_day") + 1
    return gaps_df.filter(gap_days > 0).select(
        *by, "first_day", "last_day", gap_days.alias("days"), "kind"
    )


def _day_before_next(by: Sequence[str], day_col: str, end: date) -> Column:
    next_day = F.lead(day_col).over(Window.partitionBy(*by).orderBy(day_col))
    return F.coalesce(F.date_sub(next_day, 1), F.lit(end))
