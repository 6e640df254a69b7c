"""Test retries in operators that write intermediate tables by failing each input task once."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark import TaskContext

from quotemill.llm.language_model import score_texts, train_language_model
from quotemill.llm.near_duplicates import near_duplicate_classes
from quotemill.llm.neighbours import build_index, nearest_neighbours
from quotemill.llm.packing import pack
from quotemill.sources.scratch import CHECKPOINT_DIR_CONFIG_KEY, materialize
from tests.helpers import rows
from tests.llm import corpus

OPERATORS = {
    "near duplicates": near_duplicate_classes,
    "language model": lambda df: score_texts(df, train_language_model(df, bits=8)),
    "neighbours": lambda df: nearest_neighbours(
        build_index(df, rows_per_shard=25), df, 3
    ),
    "packing": lambda df: pack(df.select("doc_id", "length"), 100),
}


@pytest.fixture(scope="module")
def table(spark):
    vectors = np.random.default_rng(1).normal(size=(60, 4)).tolist()
    records = [
        (n, f"{corpus.prose(n % 20)} w{n % 40}", n, vectors[n], n + 1)
        for n in range(60)
    ]
    schema = (
        "doc_id long, text string, vec_id long, embedding array<double>, length long"
    )
    return materialize(spark.createDataFrame(records, schema).coalesce(2))


@pytest.mark.parametrize("name", OPERATORS)
def test_task_failure_after_last_row_does_not_change_results(spark, table, name):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a failure that is made up for the test")

    result_df = OPERATORS[name](table.mapInArrow(fail_first_attempt, table.schema))
    assert rows(result_df) == [
        pytest.approx(row, rel=1e-4) for row in rows(OPERATORS[name](table))
    ]
    assert all(
        spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY) in path
        for path in result_df.inputFiles()
    )
