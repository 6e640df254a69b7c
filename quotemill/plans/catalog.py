"""Current state and change history of each market's variable catalog.

A *snapshot* is a catalog document with at least one entry. If several of its entries share an id,
the last one is used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.documents import digest, parse_document
from quotemill.functions.readers import read_int
from quotemill.operators.latest import latest_by
from quotemill.operators.ordering import Ordering, lead, lag
from quotemill.operators.partitioning import task_count

CATALOG_SCHEMA = "struct<results:array<struct<idVariable:string, descripcion:string, categoria:string>>>"
_SNAPSHOT_ORDER = ["ingested_at", "source_file", "id"]
_ENTRIES_PER_TASK = 250_000


def parse_snapshots(raw: DataFrame) -> DataFrame:
    """Parse the non-empty catalog documents. The generator stops the filter from reparsing them."""
    payload = F.col("raw_payload")
    results = F.inline(F.array(F.expr(parse_document("raw_payload", CATALOG_SCHEMA))))
    parsed = raw.select(
        "market_id", *_SNAPSHOT_ORDER, digest(payload).alias("digest"), results
    )
    return parsed.filter(F.size("results") > 0)


def current_variables(snapshots: DataFrame) -> DataFrame:
    """Return the variables in each market's latest snapshot."""
    latest = latest_by(snapshots.drop("digest"), ["market_id"], _SNAPSHOT_ORDER)
    variables = latest_by(
        _explode_entries(latest), ["market_id", "id_variable"], ["position"]
    )
    text_cols = ("entry.descripcion", "entry.categoria")
    return variables.select(
        "market_id", "id_variable", *text_cols, "source_file", "ingested_at"
    )


def variable_changes(
    snapshots: DataFrame, entries_per_task: int = _ENTRIES_PER_TASK
) -> DataFrame:
    """Return additions, removals and description changes between a market's consecutive snapshots.

    Work is partitioned by snapshot pair rather than by market, with one task per
    ``entries_per_task`` entries, so a longer history yields more tasks instead of larger ones. By
    default Spark would size partitions by compressed bytes, a fraction of what a sort needs.
    """
    num_entries = snapshots.agg(F.sum(F.size("results.idVariable"))).first()[0] or 0
    num_partitions = max(
        task_count(snapshots.sparkSession), -(-num_entries // entries_per_task)
    )
    keyed_results = snapshots.select(_snapshot_key(), "results").repartition(
        num_partitions, "heading"
    )
    paired = (
        keyed_results.join(
            _pair_snapshots(snapshots.drop("results")).hint("shuffle_hash"), "heading"
        )
        .select("heading.market_id", "heading.id", "later", "results")
        .repartition(num_partitions, "later")
    )

    is_new = F.col("later.id") == F.col("id")
    entry = F.struct("position", "entry.descripcion")
    variables = (
        _explode_entries(paired)
        .groupBy("market_id", "later", "id_variable")
        .agg(
            F.max(F.when(~is_new, entry)).alias("old"),
            F.max(F.when(is_new, entry)).alias("new"),
        )
    )
    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(~old["descripcion"].eqNullSafe(new["descripcion"]), "changed")
    )
    return variables.filter(change_type.isNotNull()).select(
        "market_id",
        "later.source_file",
        "id_variable",
        change_type.alias("change"),
        old["descripcion"].alias("old_descripcion"),
        new["descripcion"].alias("new_descripcion"),
        F.col("later.id").alias("raw_id"),
    )


def _pair_snapshots(snapshots: DataFrame) -> DataFrame:
    """Map each snapshot's key (``heading``) to the ``later`` side of every pair it belongs to.

    A snapshot is the new side when paired with its predecessor and the old side when paired with
    its successor. Pairs with identical payloads, the common case, are skipped.
    """
    snapshot_ref = F.struct("id", "source_file", "digest")
    ordering = Ordering(snapshots, ["market_id"], _SNAPSHOT_ORDER)
    with_neighbors = ordering.scan(
        snapshots, before=lag(F.col("digest")), after=lead(snapshot_ref)
    )
    pair_keys = F.array(
        F.when(
            F.col("after.digest") != F.col("digest"),
            F.struct("after.id", "after.source_file"),
        ),
        F.when(F.col("before") != F.col("digest"), F.struct("id", "source_file")),
    )
    return with_neighbors.select(
        _snapshot_key(), F.explode(pair_keys).alias("later")
    ).dropna(subset="later")


def _snapshot_key() -> Column:
    """Build a snapshot's join key. Using a struct lets keys match even when a field is null."""
    return F.struct("market_id", *_SNAPSHOT_ORDER, "digest").alias("heading")


def _explode_entries(snapshots: DataFrame) -> DataFrame:
    """Return one row per ``entry`` with a parseable id, along with its ``position``."""
    entries = snapshots.select("*", F.posexplode("results").alias("position", "entry"))
    with_id = entries.withColumn("id_variable", F.expr(read_int("entry.idVariable")))
    return with_id.filter(F.col("id_variable").isNotNull()).drop("results")
