"""Small test corpora, with synthetic prose generated from syllables."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import frame

SYLLABLES = {
    "north": "sk vi ol fj ur nd ha rk ø".split(),
    "south": "ma ri co la pe na ci o é".split(),
    "east": "жа ко ли ст во ра не".split(),
}

# Edge cases: null, no words, ASCII and non-ASCII whitespace, and multibyte characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "A\xa0b\u2003C\x1c\x85d",
    "a\x00 a\x00\x00 a",
    "İstanbul ΣΟΦΟΣ Straße \u212a",
    "😀 漢字 e\u0301\n\n😀 漢字 e\u0301\r\n😀 漢字 e\u0301",
    "w" * 70_000,
]


def prose(seed: int, sentences: int = 8, language: str = "south") -> str:
    """Generate synthetic text with one ten-word sentence per line."""
    rng = Random(seed)

    def generate_word() -> str:
        return "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))

    lines = (
        " ".join(generate_word() for _ in range(10)).capitalize() + "."
        for _ in range(sentences)
    )
    return "\n".join(lines)


def make_long_text() -> str:
    """Generate a text that exceeds the slice size."""
    return prose(0, 25_000)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential ids starting at 0."""
    return make_documents_df(spark, enumerate(texts))


def make_documents_df(spark: SparkSession, records: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` records."""
    return frame(spark, "doc_id bigint, text string", records)


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add a literal column for each of ``names``, plus one whose name needs quoting."""
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in (*names, "odd.`name"))
    )


def read_sample_table(data_dir: str, name: str) -> pa.Table:
    """Read a sample table from Parquet."""
    return pq.read_table(f"{data_dir}/{name}.parquet")


def read_sample_texts(data_dir: str) -> dict[int, str | None]:
    """Return the sample document texts, keyed and ordered by ``doc_id``."""
    table = read_sample_table(data_dir, "documents").sort_by("doc_id")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def run_sql(sql: str, **tables: pa.Table) -> pa.Table:
    """Run ``sql`` against ``tables`` in DuckDB and return the result."""
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()
