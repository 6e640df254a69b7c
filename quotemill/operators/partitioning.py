"""Partitioning helpers for parallelizing small scans and handling skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BROADCAST_ROWS_SETTING = "spark.quotemill.maxBroadcastRows"
_BROADCAST_ROWS = 1_000_000
_MAX_SALTS = 2_000


def task_count(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    setting = spark.conf.get("spark.sql.shuffle.partitions")
    num_partitions = int(setting) if setting.isdigit() else 0
    return max(num_partitions, spark.sparkContext.defaultParallelism)


def max_broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum row count for broadcasting a narrow table."""
    return int(spark.conf.get(BROADCAST_ROWS_SETTING, str(_BROADCAST_ROWS)))


def repartition_across_tasks(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` across all tasks, for work that is compute-heavy for its data size.

    Without an explicit count, Spark would coalesce the partitions by size into a few slow tasks.
    """
    return df.repartition(task_count(df.sparkSession), *keys)


def ensure_parallelism(scan_df: DataFrame, unique_col: str) -> DataFrame:
    """Repartition a file scan that has too few input splits to use all cores.

    JSON compresses so well that even a small file can take seconds to parse. Large tables already
    have enough splits and are returned unchanged, without a shuffle.
    """
    num_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    if scan_df.rdd.getNumPartitions() >= num_cores:
        return scan_df
    return scan_df.repartition(num_cores, unique_col)


def join_dimension(
    fact_df: DataFrame,
    dim_df: DataFrame,
    join_keys: Sequence[str],
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Left-join a narrow dimension table to ``fact_df``, handling skewed join keys.

    The dimension is counted first and broadcast only if it is small. Otherwise the hot keys (no
    more than the task count) are salted: their fact rows are spread across all tasks, and only
    their dimension rows are replicated. Pass ``keys_from`` to detect hot keys from a DataFrame that
    has the same keys as ``fact_df`` but is cheaper to compute.
    """
    spark = fact_df.sparkSession
    if dim_df.count() <= max_broadcast_rows(spark):
        return fact_df.join(F.broadcast(dim_df), list(join_keys), "left")

    num_salts = min(task_count(spark), _MAX_SALTS)
    key_hash = F.xxhash64(*join_keys)
    keys_df = (fact_df if keys_from is None else keys_from).select(
        key_hash.alias("key")
    )
    hot_keys = keys_df.freqItems(["key"], support=1 / num_salts).first()[0]
    num_replicas = F.when(key_hash.isin(hot_keys), num_salts).otherwise(1)
    replicated_df = dim_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_replicas - 1))
    )
    # Use a deterministic salt: a retried task must send each row to the same partition as before.
    salt = F.pmod(F.xxhash64(F.spark_partition_id(), *fact_df.columns), num_replicas)
    return (
        fact_df.withColumn("_salt", salt)
        .join(replicated_df, [*join_keys, "_salt"], "left")
        .drop("_salt")
    )
