"""Unions and row-level diffs of DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_labelled(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union ``dfs``, prepending a ``label_col`` column with the name of each row's source."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def diff_rows(old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the changed rows, with the columns of ``new_df`` and a ``change`` column.

    ``change`` is insert, update or delete. Deleted rows have only their key columns populated.
    Values are compared with null-safe equality.
    """
    values = F.struct(*(name for name in new_df.columns if name not in keys))
    before, after = F.col("_before"), F.col("_after")
    joined_df = old_df.select(*keys, values.alias("_before")).join(
        new_df.select(*keys, values.alias("_after")), list(keys), "full"
    )
    change_type = (
        F.when(before.isNull(), INSERT).when(after.isNull(), DELETE).otherwise(UPDATE)
    )
    changes_df = joined_df.filter(~before.eqNullSafe(after))
    return changes_df.select(*keys, "_after.*", change_type.alias("change")).select(
        *new_df.columns, "change"
    )
