"""Deterministic, size-limited sampling of labelled texts for training classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.llm.columns import text_or_empty

MAX_LABELS = 256
_HASH_RANGE = 1 << 62


def sample_labelled_texts(
    documents: DataFrame,
    labels: DataFrame,
    *,
    label: str,
    max_rows: int,
    max_bytes: int,
    per_label: bool = False,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Sample up to ``max_rows`` labelled texts totalling at most ``max_bytes``.

    With ``per_label``, the limits apply to each label, and up to ``MAX_LABELS`` labels are allowed.
    Keys are sampled by hash before any text is shuffled, and texts are never truncated. Null labels
    are dropped, and a duplicate or null key counts once for each of its labels.

    Returns the columns ``label``, ``text`` and ``position``. ``position`` is a hash of the label
    and text, giving a sort order that is independent of keys and partitioning.
    """
    key_hash = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(_HASH_RANGE)).alias(
        "draw"
    )
    stratum = (F.xxhash64(label) if per_label else F.lit(0).cast("long")).alias(
        "stratum"
    )
    labelled_df = labels.filter(F.col(label).isNotNull())
    candidates_df = labelled_df.select(
        key_hash, stratum, F.col(label).alias("label")
    ).distinct()

    sizes = candidates_df.groupBy("stratum").count().take(MAX_LABELS + 1)
    if len(sizes) > MAX_LABELS:
        raise ValueError(f"{label} has more than {MAX_LABELS} values")
    # Pre-filter by hash so the window functions see about 2 * max_rows rows per stratum at any scale.
    cutoffs = {
        stratum_id: min(_HASH_RANGE, _HASH_RANGE * (2 * max_rows + 20) // size)
        for stratum_id, size in sizes
    }
    cutoff_map = F.map_from_arrays(
        *(
            F.lit(list(items)).cast("array<long>")
            for items in (cutoffs, cutoffs.values())
        )
    )
    stratum_window = Window.partitionBy("stratum").orderBy("draw", "label")
    sampled_keys_df = (
        candidates_df.filter(F.col("draw") < cutoff_map[F.col("stratum")])
        .withColumn("rank", F.row_number().over(stratum_window))
        .filter(F.col("rank") <= max_rows)
    )
    return (
        documents.select(key_hash, text_or_empty(text).alias("text"))
        .join(F.broadcast(sampled_keys_df), "draw")
        .groupBy("stratum", "draw", "label")
        .agg(F.max("text").alias("text"))
        .filter(F.octet_length("text") <= max_bytes)
        .withColumn("bytes", F.sum(F.octet_length("text")).over(stratum_window))
        .filter(F.col("bytes") <= max_bytes)
        .select("label", "text", F.xxhash64("label", "text").alias("position"))
    )
