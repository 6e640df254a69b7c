"""Profile raw documents by size, structure, content and load frequency.

``raw_tables`` maps feed names to raw tables, and every result begins with the ``feed`` column.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.clock import micros_between, micros_to_seconds
from quotemill.functions.documents import (
    allow_duplicate_keys,
    contains_fragment,
    digest,
    parse_document,
)
from quotemill.operators.changes import union_labelled
from quotemill.operators.ordering import Ordering, lag
from quotemill.operators.runs import find_equal_runs

FEED_KEY = ["feed", "market_id"]
MAX_SILENCE = timedelta(hours=72)

# Minimal schemas that locate each feed's records. Fields are omitted, as records are only counted.
_RECORDS_SCHEMA = "array<struct<>>"
_COUNT_SCHEMAS = {
    "official": f"struct<results:array<struct<detalle:{_RECORDS_SCHEMA}>>>",
    "parallel": _RECORDS_SCHEMA,
    "series": f"struct<bmx:struct<series:array<struct<datos:{_RECORDS_SCHEMA}>>>>",
    "catalog": f"struct<results:{_RECORDS_SCHEMA}>",
}


def record_counts(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the ``records`` in each document and, for the series feed, the number of series."""
    outline = F.col("outline")
    series = outline["bmx"]["series"]
    count_exprs = {
        "official": _length(F.get(outline["results"], 0)["detalle"]),
        "parallel": _length(outline),
        "series": _length(F.flatten(F.array_compact(series["datos"]))),
        "catalog": _length(outline["results"]),
    }
    counts_by_feed = {}
    for feed, documents in raw_tables.items():
        series_count = (
            _length(series) if feed == "series" else F.lit(None).cast("bigint")
        )
        parsed = F.expr(parse_document("raw_payload", _COUNT_SCHEMAS[feed]))
        counts_by_feed[feed] = documents.withColumn("outline", parsed).select(
            F.col("id").alias("raw_id"),
            "market_id",
            "source_file",
            count_exprs[feed].alias("records"),
            series_count.alias("series_count"),
        )
    return union_labelled(counts_by_feed, "feed")


def search(
    raw_tables: Mapping[str, DataFrame], fragments: Mapping[str, str]
) -> DataFrame:
    """Find the documents that contain the JSON fragment given for their feed."""
    matches_by_feed = {}
    for feed, fragment in fragments.items():
        allow_duplicate_keys(raw_tables[feed].sparkSession)
        matches = raw_tables[feed].filter(contains_fragment("raw_payload", fragment))
        matches_by_feed[feed] = matches.withColumnRenamed("id", "raw_id").drop(
            "raw_payload"
        )
    return union_labelled(matches_by_feed, "feed")


def unchanged_runs(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find runs of two or more consecutive documents with identical payloads, in file name order.

    Only a digest of each payload is shuffled.
    """
    payload = F.col("raw_payload")
    fingerprint = F.struct(
        digest(payload).alias("digest"), F.char_length(payload).alias("characters")
    )
    documents = union_labelled(raw_tables, "feed").withColumn("content", fingerprint)
    by_file_name = Ordering(documents, FEED_KEY, ["source_file", "id"])
    return find_equal_runs(documents, by_file_name, "content", min_length=2).select(
        *FEED_KEY,
        F.col("first.source_file").alias("first_file"),
        F.col("last.source_file").alias("last_file"),
        F.col("length").alias("documents"),
        F.col("content.characters").cast("bigint").alias("payload_length"),
        F.col("first.id").alias("first_id"),
    )


def freshness(
    raw_tables: Mapping[str, DataFrame],
    markets: DataFrame,
    now: datetime,
    stale_after: timedelta = MAX_SILENCE,
) -> DataFrame:
    """Report the last load, longest gap between loads and status per listed market and feed."""
    documents = union_labelled(raw_tables, "feed")
    by_load_time = Ordering(documents, FEED_KEY, ["ingested_at"])
    loads = documents.groupBy(*FEED_KEY, "ingested_at").count()
    gap_micros = micros_between(F.col("load_before"), F.col("ingested_at"))
    max_gap_seconds = F.coalesce(micros_to_seconds(F.max(gap_micros)), F.lit(0))
    load_stats = (
        by_load_time.scan(loads, load_before=lag(F.col("ingested_at")))
        .groupBy(*FEED_KEY)
        .agg(
            F.sum("count").alias("documents"),
            F.max("ingested_at").alias("last_loaded"),
            F.when(F.sum("count") > 1, max_gap_seconds).alias("longest_silence_s"),
        )
    )
    expected_feeds = markets.select(
        "market_id", F.explode(F.lit(list(raw_tables))).alias("feed")
    )
    status = (
        F.when(F.col("last_loaded").isNull(), "never")
        .when(F.col("last_loaded") < now - stale_after, "stale")
        .otherwise("fresh")
    )
    joined = expected_feeds.join(load_stats, ["market_id", "feed"], "left")
    return joined.fillna(0, ["documents"]).withColumn("status", status)


def _length(array: Column) -> Column:
    return F.coalesce(F.array_size(array), F.lit(0)).cast("bigint")
