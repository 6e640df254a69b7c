"""Test that streams match batch results regardless of micro-batch boundaries and restarts."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from quotemill.queries import streams, streams_sql
from quotemill.sources.tables import RAW_SCHEMA
from quotemill.sources.warehouse import Warehouse
from quotemill.streaming import batches, documents, quotes
from tests.helpers import (
    make_arrow_table,
    assert_same_table,
    official,
    parallel,
    rows,
    run_sql,
)

BATCHES = 3
THIRTY_DAYS_SECONDS = 30 * 24 * 60 * 60
ORDER_DEPENDENT_QUERIES = [
    "stream_load_files",
    "stream_new_ticks",
    "stream_spread_alerts",
]
ORDER_INDEPENDENT_QUERIES = [
    "stream_latest_quotes",
    "stream_daily_spreads",
    "stream_feed_sessions",
    "stream_two_hour_bars",
    "stream_check_counts",
]
ARRIVAL_ORDER_COLUMNS = {
    "landing_files": ["offered_at", "offer_id"],
    "quote_history": ["ingested_at", "raw_id"],
}


def write_batches(folder, tables):
    folder.mkdir(parents=True)
    for index, table in enumerate(tables):
        pq.write_table(table, folder / f"{index}.parquet")
        os.utime(folder / f"{index}.parquet", (index + 1, index + 1))


def split_into_batches(source_dir, target_dir, sort_by_arrival):
    for path in Path(source_dir).iterdir():
        table = pq.read_table(path)
        offsets = [len(table) * part // BATCHES for part in range(BATCHES + 1)]
        if sort_by_arrival and path.stem in ARRIVAL_ORDER_COLUMNS:
            table = table.sort_by(
                [(name, "ascending") for name in ARRIVAL_ORDER_COLUMNS[path.stem]]
            )
            arrival_keys = table.select(ARRIVAL_ORDER_COLUMNS[path.stem]).to_pylist()
            offsets[1:-1] = [
                arrival_keys.index(arrival_keys[offset]) for offset in offsets[1:-1]
            ]
        write_batches(
            target_dir / path.name, [table[a:b] for a, b in zip(offsets, offsets[1:])]
        )
    return str(target_dir)


def inject_failure_after_batch(patch, batch_id):
    """Fail each stream after it writes the given batch, before Spark commits the checkpoint."""

    def start_with_failure(warehouse, name, stream, handle, every):
        def handle_and_fail(batch):
            handle(batch)
            if batch.id == batch_id:
                raise RuntimeError("stopped by the test")

        return batches.start(warehouse, name, stream, handle_and_fail, every)

    for module in (documents, quotes):
        patch.setattr(module, "start", start_with_failure)


@pytest.mark.usefixtures("lasting_warehouse")
@pytest.mark.parametrize("name", ORDER_DEPENDENT_QUERIES + ORDER_INDEPENDENT_QUERIES)
def test_restart_preserves_exactly_once_results(
    spark, rough_dir, tmp_path, monkeypatch, name
):
    data_dir = split_into_batches(
        rough_dir, tmp_path / "input", name in ORDER_DEPENDENT_QUERIES
    )
    query = getattr(streams, name)
    with monkeypatch.context() as patch:
        inject_failure_after_batch(patch, 1)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            query(spark, data_dir, files_per_batch=1)
    result_df = query(spark, data_dir, files_per_batch=1)
    assert_same_table(
        result_df.toArrow(), run_sql(getattr(streams_sql, name.upper()), rough_dir)
    )


@pytest.mark.usefixtures("lasting_warehouse")
@pytest.mark.parametrize("name", ORDER_DEPENDENT_QUERIES + ORDER_INDEPENDENT_QUERIES)
def test_reads_late_file_thirty_days_older_than_last_batch(
    spark, rough_dir, tmp_path, name
):
    data_dir = split_into_batches(
        rough_dir, tmp_path / "input", name in ORDER_DEPENDENT_QUERIES
    )
    query, hidden_files = getattr(streams, name), []
    # The loader reads its raw tables as initial state, not as streaming sources.
    for table_dir in Path(data_dir).glob(
        "landing_*" if name == "stream_load_files" else "*"
    ):
        *early_files, late_file = sorted(table_dir.iterdir())
        hidden_files.append((late_file.rename(table_dir / "_not_yet"), late_file))
        for path in early_files:
            os.utime(path, (THIRTY_DAYS_SECONDS + BATCHES,) * 2)
    query(spark, data_dir)
    for path, original_path in hidden_files:
        path.rename(original_path)
    result_df = query(spark, data_dir)
    assert_same_table(
        result_df.toArrow(), run_sql(getattr(streams_sql, name.upper()), rough_dir)
    )


def test_checkpoint_loss_does_not_double_count(
    spark, rough_dir, lasting_warehouse, tmp_path, monkeypatch
):
    bars = rows(streams.stream_two_hour_bars(spark, rough_dir))
    loaded = rows(streams.stream_load_files(spark, rough_dir))
    versions = lasting_warehouse.raw_versions()
    assert bars and loaded

    monkeypatch.setattr(
        Warehouse, "progress_folder", lambda _, name: str(tmp_path / name)
    )
    assert rows(streams.stream_two_hour_bars(spark, rough_dir)) == bars
    assert rows(streams.stream_load_files(spark, rough_dir)) == loaded
    assert lasting_warehouse.raw_versions() == versions
    assert lasting_warehouse.load_log.version() == 2


def test_daily_spreads_keep_early_arrivals_and_drop_days_with_retracted_rates(
    spark, tmp_path
):
    def write_feed_batches(feed, *payloads):
        records = [
            (n, 1, f"{n}.json", f"2026-06-2{n}", text)
            for n, text in enumerate(payloads)
        ]
        tables = [make_arrow_table(RAW_SCHEMA, [record]) for record in records]
        write_batches(tmp_path / f"raw_{feed}.parquet", tables)

    initial = {"2026-06-28": 90, "2026-06-29": 95}
    restated = {"2026-06-28": None, "2026-06-29": 100}
    write_feed_batches("official", "null", official(initial), official(restated))
    write_feed_batches("parallel", parallel("2026-06-28", blue=150))
    write_feed_batches("series", "null")
    spreads_df = streams.stream_daily_spreads(spark, str(tmp_path), files_per_batch=1)
    assert rows(spreads_df, "fecha", "spread_arg_pct") == [
        ("2026-06-29", 50),
        ("2026-06-30", 50),
    ]
