"""Large-star/small-star algorithm (Kiveris et al., "Connected Components in MapReduce").

Every step aggregates or joins materialised tables. Adjacency lists are never collected, and Spark
can split the skewed partitions caused by high-degree nodes.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.sources.scratch import ScratchSpace


def connected_components(
    edges_df: DataFrame, scratch: ScratchSpace, name: str
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots have no row.

    ``edges_df`` has the same columns, with the larger endpoint as ``node``. Each iteration is written
    to ``scratch`` under ``name``. The iteration count is logarithmic in the longest path's length.
    """
    node = F.col("node")
    root = F.col("root")
    min_node = F.col("least")
    for iteration in count():
        edges_df = scratch.keep(f"{name}-links-{iteration}", edges_df.distinct())
        endpoints_df = edges_df.select(
            F.explode(F.array(node, root)).alias("end"), root
        )
        node_stats_df = endpoints_df.groupBy("end").agg(
            F.min(root).alias("least"), F.count("*").alias("degree")
        )
        node_stats_df = scratch.keep(f"{name}-around-{iteration}", node_stats_df)
        if node_stats_df.filter(
            (min_node < F.col("end")) & (F.col("degree") > 1)
        ).isEmpty():
            return edges_df

        # Reconnect each node's larger neighbours, then its smaller ones, to its neighbourhood minimum.
        large_star_df = edges_df.join(node_stats_df, root == F.col("end")).select(
            node, min_node.alias("root")
        )
        large_star_df = scratch.keep(
            f"{name}-moved-{iteration}", large_star_df.distinct()
        )
        min_roots_df = large_star_df.groupBy(node).agg(F.min(root).alias("least"))
        min_roots_df = scratch.keep(f"{name}-lowest-{iteration}", min_roots_df)
        larger_node = F.when(root == min_node, node).otherwise(root)
        edges_df = large_star_df.join(min_roots_df, "node").select(
            larger_node.alias("node"), min_node.alias("root")
        )
