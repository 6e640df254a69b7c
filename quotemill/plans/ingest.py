"""Determine which pulls land as files and which files are loaded into the raw tables.

An *offer* is a file submitted for loading.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.feeds import FEEDS, FILE_STEMS
from quotemill.functions.clock import utc_day, format_utc_timestamp
from quotemill.functions.documents import digest, is_json
from quotemill.operators.changes import union_labelled
from quotemill.operators.latest import latest_by
from quotemill.operators.ordering import Ordering, lead, last_non_null
from quotemill.operators.shapes import count_leaf_differences

INSERTED = "inserted"
SKIPPED = "skipped"
MALFORMED = "error"
IGNORED = "ignored"
IDENTICAL = "identical"
EQUIVALENT = "equivalent"
CHANGED = "changed"
UNREADABLE = "unreadable"
OFFER_COLUMNS = [
    "offer_id",
    "market_id",
    "feed",
    "file_name",
    "offered_at",
    "file_bytes",
]
FILE_KEY = ["feed", "market_id", "file_name"]
TEXT_KEY = [*FILE_KEY, "digest"]

# HTTP statuses that indicate an overloaded feed, where a retry may succeed.
_RETRYABLE_STATUSES = (429, 500, 502, 503, 504)


def pull_failure_reason() -> Column:
    """Return the reason a pull failed, or null if it succeeded."""
    return (
        F.when(~F.col("feed").isin(*FEEDS), "unknown_feed")
        .when(F.col("http_status").isNull(), "no_answer")
        .when(F.col("http_status") >= 400, "http_error")
        .when(~F.expr(is_json("body")), "malformed_body")
    )


def classify_pulls(pulls: DataFrame) -> DataFrame:
    """Add each pull's failure ``reason`` (null on success) and drop the response body."""
    return pulls.withColumn("reason", pull_failure_reason()).drop("body")


def find_outages(classified_pulls: DataFrame) -> DataFrame:
    """Return one row per run of a feed's failed pulls, with ``recovered_at`` null if ongoing.

    ``retryable_pulls`` counts the pulls that got no response or a retryable HTTP status.
    """
    key_cols = ["market_id", "feed"]
    order_cols = ["fetched_at", "pull_id"]
    pulls = classified_pulls.filter(F.col("feed").isin(*FEEDS))
    has_failed = F.col("reason").isNotNull()
    status = F.col("http_status")
    annotated = Ordering(pulls, key_cols, order_cols).scan(
        pulls,
        last_success=last_non_null(F.when(~has_failed, F.col("pull_id"))),
        next_pull=lead(F.col("fetched_at")),
    )
    failure_runs = annotated.filter(has_failed).groupBy(*key_cols, "last_success")
    return failure_runs.agg(
        F.min("fetched_at").alias("first_failure"),
        F.max("fetched_at").alias("last_failure"),
        F.count("*").alias("failed_pulls"),
        F.count_if(status.isNull() | status.isin(*_RETRYABLE_STATUSES)).alias(
            "retryable_pulls"
        ),
        F.max_by("next_pull", F.struct(*order_cols)).alias("recovered_at"),
    ).drop("last_success")


def deduplicate_pulls(pulls: DataFrame) -> DataFrame:
    """Return one row per file to land (with ``body``) and one per failed pull (with ``reason``).

    File name timestamps have one-second resolution, so only the latest pull within a second is
    kept and the others are counted as ``overwritten``.
    """
    stems = F.map_from_arrays(F.lit(list(FILE_STEMS)), F.lit(list(FILE_STEMS.values())))
    file_name = F.format_string(
        "%s_%s.json", stems[F.col("feed")], format_utc_timestamp(F.col("fetched_at"))
    )
    is_success = F.col("reason").isNull()
    classified_pulls = pulls.withColumn("reason", pull_failure_reason()).withColumns(
        {
            "file_name": F.when(is_success, file_name),
            "body": F.when(is_success, F.col("body")),
            "failure": F.when(~is_success, F.col("pull_id")),
        }
    )
    key_cols = [*FILE_KEY, "failure"]
    order_cols = ["fetched_at", "pull_id"]
    return latest_by(
        classified_pulls, key_cols, order_cols, overwritten=F.count("*") - 1
    ).drop("failure")


def landed_files(deduplicated: DataFrame) -> DataFrame:
    """Select the landed files from the output of ``deduplicate_pulls``."""
    snapshot_date = utc_day(F.col("fetched_at")).alias("snapshot_date")
    landed = deduplicated.filter(F.col("reason").isNull())
    return landed.select(
        "market_id", "feed", "file_name", "pull_id", snapshot_date, "overwritten"
    )


def failed_pulls(deduplicated: DataFrame) -> DataFrame:
    """Select the failed pulls and their ``reason`` from the output of ``deduplicate_pulls``."""
    return deduplicated.filter(F.col("reason").isNotNull()).drop(
        "body", "file_name", "overwritten"
    )


def has_valid_path() -> Column:
    """Check whether an offer is a JSON file in the directory of a market and a known feed."""
    is_known = F.col("market_id").isNotNull() & F.col("feed").isin(*FEEDS)
    return is_known & F.col("file_name").endswith(".json")


def validate_offers(offers: DataFrame) -> DataFrame:
    """Add a rejection reason (``refusal``) to invalid offers and drop the file contents.

    If the ``file_bytes`` column is missing, it is computed from the contents.
    """
    rejection_reason = F.when(~has_valid_path(), IGNORED).when(
        ~F.expr(is_json("file_text")), MALFORMED
    )
    if "file_bytes" not in offers.columns:
        offers = offers.withColumn(
            "file_bytes", F.octet_length("file_text").cast("bigint")
        )
    return offers.select(*OFFER_COLUMNS, rejection_reason.alias("refusal"))


def loadable_names(validated: DataFrame) -> DataFrame:
    """Return the feed, market_id and source_file of each valid offer, already loaded or not."""
    loadable = validated.filter(F.col("refusal").isNull())
    return loadable.select("feed", "market_id", F.col("file_name").alias("source_file"))


def load_outcomes(validated: DataFrame, existing_files: DataFrame) -> DataFrame:
    """Assign a load ``status`` to each validated offer, given the files already loaded.

    The earliest valid offer of a file name not yet in its table is inserted; all other valid
    offers are skipped. Offers are deduplicated by file key before any join and joined back on
    ``offer_id``, so a repeatedly offered file does not become a hot key.
    """
    first_offers = (
        validated.filter(F.col("refusal").isNull())
        .groupBy(*FILE_KEY)
        .agg(F.min(F.struct("offered_at", "offer_id"))["offer_id"].alias("offer_id"))
    )
    new_files = first_offers.join(
        existing_files.withColumnRenamed("source_file", "file_name"),
        FILE_KEY,
        "left_anti",
    )
    inserts = new_files.select("offer_id", F.lit(INSERTED).alias("new"))
    status = F.coalesce("refusal", "new", F.lit(SKIPPED))
    return validated.join(inserts, "offer_id", "left").select(
        *OFFER_COLUMNS, status.alias("status")
    )


def compare_with_stored(offers: DataFrame, stored: DataFrame) -> DataFrame:
    """Compare each offer's contents with every ``stored`` document that has the same file key.

    ``verdict`` is identical, unreadable, equivalent or changed, and ``differences`` counts the
    differing leaves. Only the few pairs of valid, non-identical payloads are diffed.
    """
    offered_text = F.col("file_text")
    stored_text = F.col("raw_payload")
    pairs = offers.join(stored.withColumnRenamed("source_file", "file_name"), FILE_KEY)
    both_valid = F.expr(f"{is_json('file_text')} AND {is_json('raw_payload')}")
    initial_verdict = F.when(offered_text == stored_text, IDENTICAL).when(
        ~both_valid, UNREADABLE
    )
    verdict = F.col("verdict")
    diff_count = F.col("differences")
    differences = count_leaf_differences(
        *(F.when(verdict.isNull(), text) for text in (offered_text, stored_text))
    )
    compared = pairs.withColumn("verdict", initial_verdict).withColumn(
        "differences", differences
    )
    return compared.select(
        "offer_id",
        F.col("id").alias("raw_id"),
        *FILE_KEY,
        F.coalesce(
            verdict, F.when(diff_count == 0, EQUIVALENT).otherwise(CHANGED)
        ).alias("verdict"),
        F.when(verdict == IDENTICAL, 0).otherwise(diff_count).alias("differences"),
    )


def offers_with_status(
    offers: DataFrame, outcomes: DataFrame, status: str
) -> DataFrame:
    """Return the offers whose outcome is ``status``, including their file contents."""
    return offers.join(
        outcomes.filter(F.col("status") == status), "offer_id", "left_semi"
    )


def distinct_texts(offers: DataFrame) -> DataFrame:
    """Deduplicate offers by file key and content digest, keeping the earliest ``offered_at``."""
    return (
        offers.withColumn("digest", digest(F.coalesce("file_text", F.lit(""))))
        .groupBy(*TEXT_KEY)
        .agg(
            F.min("offered_at").alias("offered_at"),
            F.max("file_text").alias("file_text"),
        )
    )


def to_raw_documents(offers: DataFrame, max_id: int) -> DataFrame:
    """Convert ``offers`` to the raw table schema, assigning ids greater than ``max_id``."""
    return offers.select(
        (max_id + 1 + F.monotonically_increasing_id()).alias("id"),
        "market_id",
        F.col("file_name").alias("source_file"),
        F.col("offered_at").alias("ingested_at"),
        F.col("file_text").alias("raw_payload"),
    )


def document_counts(parts: Mapping[str, Mapping[str, DataFrame]]) -> DataFrame:
    """Per feed and market, count the documents in each raw table part and find the last file."""
    by_part = {
        part: union_labelled(raw_tables, "feed") for part, raw_tables in parts.items()
    }
    return (
        union_labelled(by_part, "part")
        .groupBy("feed", "market_id")
        .agg(
            *(F.count_if(F.col("part") == part).alias(part) for part in parts),
            F.max("source_file").alias("last_file"),
        )
    )
