"""As-of values: forward fill for irregularly spaced tick data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.clock import to_micros, micros_between
from quotemill.operators.ordering import Ordering, last_non_null


def forward_fill_ticks(
    ticks_df: DataFrame,
    ordering: Ordering,
    value_cols: Sequence[str],
    tolerance: timedelta,
) -> DataFrame:
    """Forward-fill nulls in ``value_cols`` per key, using values no older than ``tolerance``.

    The first order column is the tick timestamp. ``<value>_at`` is when the output value was
    observed, or null if there is none. Age is measured from that time, so filling never resets it.
    """
    timestamp_col = ordering.order[0]
    scans = {
        f"_last_{value_col}": last_non_null(
            F.when(F.col(value_col).isNotNull(), F.struct(timestamp_col, value_col))
        )
        for value_col in value_cols
    }
    filled_cols = {}
    for value_col, scan_col in zip(value_cols, scans):
        last_known = F.col(scan_col)
        is_fresh = micros_between(
            last_known[timestamp_col], F.col(timestamp_col)
        ) <= to_micros(tolerance)
        filled_cols[value_col] = F.when(is_fresh, last_known[value_col])
        filled_cols[f"{value_col}_at"] = F.when(is_fresh, last_known[timestamp_col])
    return ordering.scan(ticks_df, **scans).withColumns(filled_cols).drop(*scans)
