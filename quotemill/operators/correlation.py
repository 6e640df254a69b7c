"""Correlation matrices of daily series, computed with tiled matrix multiplication.

A self-join on day would shuffle one row per pair and day. Instead, each series is collected into
one row, each group is hash-partitioned into tiles of a fixed target size, and a task multiplies
the matrices of two tiles. This distributes groups of any size across the cluster, and only the
pairs in the result are materialized as rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.operators.partitioning import repartition_across_tasks, join_dimension
from quotemill.session import register_module_by_value

register_module_by_value(__name__)

_RESULT_SCHEMA = (
    "member_a bigint, member_b bigint, group bigint, days bigint, correlation double"
)

# A sum of squared deviations (SSD) below this fraction of the raw sum of squares has lost too much
# precision to catastrophic cancellation.
_CANCELLATION_THRESHOLD = 1e-6


def correlate_within_groups(
    values_df: DataFrame, members_df: DataFrame, *, min_days: int, tile_size: int = 256
) -> DataFrame:
    """Compute Pearson correlations for pairs in a group that share at least ``min_days`` days.

    ``values_df`` has one ``value`` per ``member`` and ``day``; ``members_df`` maps each member to
    its ``group``. The correlation is null when either member is constant on the overlapping days.
    """
    point = F.struct(F.unix_date("day").alias("day"), "value")
    series_df = (
        values_df.groupBy("member")
        .agg(F.collect_list(point).alias("points"))
        .filter(F.size("points") >= min_days)
    )
    tile_counts_df = members_df.groupBy("group").agg(
        F.ceil(F.count("*") / tile_size).alias("tiles")
    )
    joined_df = join_dimension(
        members_df, tile_counts_df.filter(F.col("tiles") > 1), ["group"]
    ).fillna(1, ["tiles"])
    tiled_df = joined_df.withColumn("tile", F.pmod(F.xxhash64("member"), "tiles"))
    replicated_df = series_df.join(tiled_df, "member").withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    )
    keyed_df = replicated_df.select(
        "group",
        F.least("tile", "other").alias("low"),
        F.greatest("tile", "other").alias("high"),
        "tile",
        "member",
        "points",
    )
    tile_pairs = repartition_across_tasks(keyed_df, "group", "low", "high").groupBy(
        "group", "low", "high"
    )
    return tile_pairs.applyInArrow(
        lambda key, table: _correlate_tiles(key, table, min_days), _RESULT_SCHEMA
    )


def _correlate_tiles(
    key: tuple[pa.Scalar, ...], table: pa.Table, min_days: int
) -> pa.Table:
    group, low_tile, high_tile = (part.as_py() for part in key)
    members = table["member"].to_numpy()
    tiles = table["tile"].to_numpy()
    values, mask = _to_dense_matrices(table["points"].combine_chunks())
    left = np.flatnonzero(tiles == low_tile)
    right = np.flatnonzero(tiles == high_tile)

    num_days = mask[left] @ mask[right].T
    has_min_days = num_days >= max(min_days, 1)
    pair_indices = np.nonzero(
        np.triu(has_min_days, 1) if low_tile == high_tile else has_min_days
    )
    a = left[pair_indices[0]]
    b = right[pair_indices[1]]
    num_days = num_days[pair_indices]

    def sum_products(left_matrix: np.ndarray, right_matrix: np.ndarray) -> np.ndarray:
        return (left_matrix[left] @ right_matrix[right].T)[pair_indices]

    sum_a = sum_products(values, mask)
    sum_b = sum_products(mask, values)
    sum_sq_a = sum_products(values**2, mask)
    sum_sq_b = sum_products(mask, values**2)
    ssd_a = sum_sq_a - sum_a**2 / num_days
    ssd_b = sum_sq_b - sum_b**2 / num_days
    is_unstable = (ssd_a <= _CANCELLATION_THRESHOLD * sum_sq_a) | (
        ssd_b <= _CANCELLATION_THRESHOLD * sum_sq_b
    )
    denominator = np.sqrt(np.where(is_unstable, np.nan, ssd_a * ssd_b))
    correlation = (
        sum_products(values, values) - sum_a * sum_b / num_days
    ) / denominator
    for pair in np.flatnonzero(is_unstable & (sum_sq_a > 0) & (sum_sq_b > 0)):
        overlap = (mask[a[pair]] * mask[b[pair]]) > 0
        correlation[pair] = _pearson(values[a[pair], overlap], values[b[pair], overlap])

    return pa.table(
        {
            "member_a": np.minimum(members[a], members[b]),
            "member_b": np.maximum(members[a], members[b]),
            "group": np.full(len(num_days), group, dtype=np.int64),
            "days": num_days.astype(np.int64),
            "correlation": pa.array(
                correlation.clip(-1, 1), mask=np.isnan(correlation)
            ),
        }
    )


def _to_dense_matrices(series: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a member-by-day value matrix and presence mask, both zero for missing values."""
    points = series.flatten()
    member_indices = np.repeat(
        np.arange(len(series)), series.value_lengths().to_numpy()
    )
    days, day_indices = np.unique(points.field("day").to_numpy(), return_inverse=True)
    values, mask = np.zeros((2, len(series), len(days)))
    values[member_indices, day_indices] = points.field("value").to_numpy()
    mask[member_indices, day_indices] = 1
    return values, mask


def _pearson(x: np.ndarray, y: np.ndarray) -> float:
    if np.ptp(x) == 0 or np.ptp(y) == 0:
        return np.nan
    return np.corrcoef(x, y)[0, 1]
