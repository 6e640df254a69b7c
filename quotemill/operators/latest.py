"""Deduplication to the latest record per key.

Both operators are plain aggregations, so each task reduces a key to one row before the shuffle
and heavily duplicated keys do not cause skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row for each key according to ``order``, with nulls ranked lowest.

    The remaining columns break ties, so the result does not depend on the order of the input.
    ``aggregates`` are additional columns computed over all rows of the key.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order)]
    latest_df = df.groupBy(*keys).agg(
        F.max(F.struct(*order, *other_cols)).alias("_winner"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    output_cols = (name if name in keys else f"_winner.{name}" for name in df.columns)
    return latest_df.select(*output_cols, *aggregates)


def pivot_latest(
    df: DataFrame,
    keys: Sequence[str],
    *,
    on: str,
    labels: Sequence[str],
    order: Sequence[str],
    value: str,
) -> DataFrame:
    """Pivot ``on`` into one column per label, holding the latest ``value`` for each key.

    Rows are ranked by ``order`` and then by value. The latest is used even if its value is null.
    """
    sort_key = F.struct(*order, value)
    return df.groupBy(*keys).agg(
        *(
            F.max(F.when(F.col(on) == label, sort_key))[value].alias(label)
            for label in labels
        )
    )
