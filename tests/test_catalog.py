"""Tests for partitioning snapshot diffs over a long catalog history. The payloads are synthetic."""

from __future__ import annotations

import json
from collections import Counter

from pyspark.sql import functions as F

from quotemill.plans import catalog
from quotemill.sources.tables import RAW_SCHEMA
from tests.helpers import make_arrow_table, rows


def history(spark, n_snapshots, market=1):
    """Build ten-variable snapshots for one market, each changing the first variable's description."""

    def make_payload(version):
        descriptions = enumerate([f"wording {version}", *["steady"] * 9])
        return json.dumps(
            {
                "results": [
                    {"idVariable": n, "descripcion": text} for n, text in descriptions
                ]
            }
        )

    records = [
        (n, market, "variables.json", "2026-06-01", make_payload(n))
        for n in range(n_snapshots)
    ]
    return catalog.parse_snapshots(
        spark.createDataFrame(make_arrow_table(RAW_SCHEMA, records))
    )


def count_max_partition_rows(df):
    return max(Counter(rows(df.select(F.spark_partition_id().alias("task")))).values())


def test_single_market_is_distributed_across_partitions(spark):
    changes_df = catalog.variable_changes(history(spark, 400))
    assert rows(
        changes_df, "raw_id", "id_variable", "old_descripcion", "new_descripcion"
    ) == [(n, 0, f"wording {n - 1}", f"wording {n}") for n in range(1, 400)]
    assert count_max_partition_rows(changes_df) < 150


def test_partition_size_stays_bounded_as_history_grows(spark):
    for n_snapshots in (100, 1_000):
        changes_df = catalog.variable_changes(
            history(spark, n_snapshots), entries_per_task=250
        )
        assert count_max_partition_rows(changes_df) < 50


def test_duplicate_snapshots_with_null_market_are_compared_once(spark):
    snapshots_df = history(spark, 3, market=None)
    changes_df = catalog.variable_changes(snapshots_df.union(snapshots_df))
    assert rows(changes_df, "raw_id", "market_id") == [(1, None), (2, None)]
    assert rows(catalog.variable_changes(snapshots_df.limit(0))) == []
