"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last preserve the input columns, including any extra ones. Empty input produces empty
output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from quotemill.llm.digests import ids_crc32
from quotemill.llm.language_id import drop_rejected_languages, fit_languages
from quotemill.llm.near_duplicates import drop_near_duplicates
from quotemill.llm.packing import pack
from quotemill.llm.quality_rules import drop_low_quality, fit_line_model
from quotemill.llm.queries import SEQUENCE_LENGTH, chunk_documents
from quotemill.llm.secret_scan import redact_secrets
from quotemill.llm.tables import read_table
from quotemill.operators.partitioning import ensure_parallelism
from quotemill.session import session_builder
from quotemill.sources.scratch import ScratchSpace


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, too short, repetitive or mostly boilerplate."""
    return drop_low_quality(
        docs, fit_line_model(docs, read_table(spark, sf_dir, "labels"))
    )


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages labeled in ``lang``."""
    return drop_rejected_languages(docs, fit_languages(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate cluster (80% five-word shingle similarity)."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact plaintext and encoded credentials and update ``n_chars``. No rows are dropped."""
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's chunks with their token ids and positions in the packed sequences.

    Null text yields only the end-of-document token. Duplicate rows are each packed.
    """
    return pack(chunk_documents(docs), SEQUENCE_LENGTH).withColumn(
        "ids_crc32", ids_crc32("ids")
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("language_id", filter_languages),
    ("near_dedup", deduplicate),
    ("secret_scans", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is materialized in the shared scratch directory, so losing an executor does
    not recompute earlier stages. The scratch tables exist for the lifetime of the application.
    """
    scratch = ScratchSpace(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = scratch.keep(
            name, stage(spark, ensure_parallelism(docs, "doc_id"), sf_dir)
        )
    return docs


def main() -> None:
    """Pack the documents in a data directory and write the chunks as Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the result")
    options = parser.parse_args()
    run(session_builder().getOrCreate(), options.data_dir).write.parquet(options.output)


if __name__ == "__main__":
    main()
