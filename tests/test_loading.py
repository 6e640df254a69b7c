"""Test landing, loading and end-to-end pipeline runs. The malformed files are synthetic."""

from __future__ import annotations

from datetime import UTC, date, datetime
from functools import partial

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from quotemill.jobs import quality
from quotemill.jobs.folders import load_folder
from quotemill.jobs.land import land_pulls
from quotemill.jobs.load import load_feed, load_offers
from quotemill.jobs.refresh import load_all_feeds, refresh
from quotemill.queries.loading import land_snapshots
from quotemill.sources.landing import write_documents
from quotemill.sources.stored import WRITE_OPTIONS
from quotemill.sources.tables import SCHEMAS
from quotemill.streaming.batches import await_queries
from quotemill.streaming.documents import maintain_feed_sessions
from tests.helpers import frame, official, parallel, make_raw_table, rows

NOW = datetime(2026, 6, 2, 12, tzinfo=UTC)


def offers(spark, *files):
    records = [
        (n, 1, feed, name, "2026-06-02", text)
        for n, (feed, name, text) in enumerate(files)
    ]
    return frame(spark, SCHEMAS["landing_files"], records)


def test_landing_is_idempotent(spark, warehouse, tmp_path):
    records = [
        (2, 7, "parallel", "2026-06-01 10:00:00.1", 200, '["first"]'),
        (1, 7, "parallel", "2026-06-01 10:00:00.9", 200, '["último"]'),
        (3, 7, "parallel", "2026-06-01 10:00:00.95", 503, "{}"),
        (4, 7, "official", "2026-06-01 10:00:00", 200, "<html>"),
    ]
    zone = tmp_path / "landing zone"
    for _ in range(2):
        landed_df = land_pulls(
            warehouse, frame(spark, SCHEMAS["feed_pulls"], records), str(zone)
        )
        assert rows(landed_df, "pull_id", "overwritten") == [(1, 1)]
        assert {
            path: path.read_bytes() for path in zone.rglob("*") if path.is_file()
        } == {
            zone / "7/parallel/cotizaciones_20260601_100000.json": '["último"]'.encode()
        }
    failures = rows(warehouse.failed_pulls.read(), "pull_id", "reason")
    assert failures == [(3, "http_error"), (4, "malformed_body")]


def test_landing_scans_and_shuffles_response_bodies_once(
    spark, sample_dir, written_plans
):
    land_snapshots(spark, sample_dir)
    (plan,) = (plan for plan in written_plans if "body" in plan)
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)


def test_task_retries_do_not_duplicate_files_or_documents(spark, warehouse, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is lost")

    def inject_task_failure(df):
        return df.mapInArrow(fail_first_attempt, df.schema)

    file_names = [f"{i}.json" for i in range(8)]
    files_df = offers(spark, *(("series", name, "{}") for name in file_names))
    written_df = write_documents(
        files_df.withColumnRenamed("file_text", "body"), str(tmp_path / "zone")
    )
    assert inject_task_failure(written_df).count() == len(file_names)
    assert (
        sorted(path.name for path in (tmp_path / "zone/1/series").iterdir())
        == file_names
    )

    load_offers(warehouse, inject_task_failure(files_df))
    stored_df = warehouse.raw["series"].read()
    assert rows(stored_df, "source_file") == list(zip(file_names))
    assert len(set(rows(stored_df, "id"))) == len(file_names)


def test_load_folder_deduplicates_by_name_and_quarantines_malformed_files(
    warehouse, tmp_path
):
    folder = tmp_path / "files"
    folder.mkdir()
    text = '{\r\n  "título": 1\n}\n'
    files = {
        "a b.json": text.encode(),
        "b.json": b"{",
        "c.json": b'"\xff"',
        "d.txt": b"{}",
    }
    for name, content in files.items():
        (folder / name).write_bytes(content)

    def load_and_count():
        counts = load_folder(warehouse, "official", str(folder), 7, NOW).counts
        return {status: count for (_, status), count in counts.items()}

    assert load_and_count() == {"inserted": 1, "error": 2, "ignored": 1}
    (folder / "a b.json").write_text("[]")
    (folder / "b.json").write_text("{}")
    assert load_and_count() == {"inserted": 1, "skipped": 1, "error": 1, "ignored": 1}

    stored_df = warehouse.raw["official"].read()
    assert rows(stored_df.drop("id")) == [
        (7, "a b.json", "2026-06-02 12:00", text),
        (7, "b.json", "2026-06-02 12:00", "{}"),
    ]
    assert len(set(rows(stored_df, "id"))) == 2
    assert rows(warehouse.malformed_files.read(), "file_name") == [
        ("b.json",),
        ("c.json",),
    ]
    assert warehouse.load_log.read().count() == 8


@pytest.mark.parametrize("name", ["missing", "empty"])
def test_missing_or_empty_folder_only_logs_warning(warehouse, tmp_path, caplog, name):
    (tmp_path / "empty").mkdir()
    result = load_folder(warehouse, "series", str(tmp_path / name), 1)
    assert (result.counts, rows(result.added)) == ({}, [])
    assert "no files to load" in caplog.text


def test_rejects_unknown_feed(spark, warehouse):
    with pytest.raises(ValueError, match="unknown feed 'Official'"):
        load_feed(warehouse, "Official", offers(spark))


def test_feed_failure_does_not_block_other_feeds(spark, warehouse, tmp_path):
    files_df = offers(spark, ("official", "a.json", "{}"), ("parallel", "b.json", "[]"))
    files_df.write.parquet(str(tmp_path / "offers"))
    text_col = F.when(F.col("feed") == "parallel", F.raise_error("bad disk")).otherwise(
        "{}"
    )
    failing_df = spark.read.parquet(str(tmp_path / "offers")).withColumn(
        "file_text", text_col
    )

    load_fn = partial(load_offers, warehouse, failing_df)
    assert list(load_all_feeds(warehouse, load_fn)) == ["parallel"]
    assert rows(warehouse.failed_loads.read(), "feed") == [("parallel",)]
    assert warehouse.raw["official"].read().count() == 1
    assert rows(load_offers(warehouse, files_df).added, "feed") == [("parallel",)]


def test_refresh_recovers_from_interrupted_run_and_reports_failed_checks(
    spark, warehouse, monkeypatch
):
    files_df = offers(
        spark,
        ("official", "a.json", official({"2026-06-01": 100})),
        ("parallel", "b.json", parallel("2026-06-01", blue=150, turista=170)),
    )

    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(quality, "run_critical_checks", interrupt)
        refresh(
            warehouse, partial(load_offers, warehouse, files_df), date(2026, 6, 2), NOW
        )
    assert warehouse.anomaly_report.exists()

    report = refresh(
        warehouse, partial(load_offers, warehouse, files_df), date(2026, 6, 2), NOW
    )
    assert report.failed and not report.failed_feeds
    assert report.findings == [
        ("error", "stage_parallel", "casa", "accepted_values", 1, 1)
    ]
    assert warehouse.raw["official"].read().count() == 1
    assert rows(warehouse.daily_spreads.read(), "spread_arg_pct") == [(50,), (50,)]
    assert quality.read_report(warehouse).count() == 22
    assert rows(warehouse.run_log.read()) == [
        ("2026-06-02 12:00", "2026-06-02", "failed")
    ]


def test_quality_gate_raises_on_errors_but_not_warnings():
    warning = quality.CheckFailure(
        "warn", "daily_spreads_mart", "spread_arg_pct", "within_bounds", 1, 2
    )
    quality.enforce_quality_gate([warning])
    with pytest.raises(quality.QualityError, match="2 failures in 1 markets"):
        quality.enforce_quality_gate([warning._replace(status="error")])


def test_every_null_check_is_reported_even_without_failures(spark, warehouse):
    quotes_df = frame(
        spark, SCHEMAS["quote_history"], [(1, 1, "2026-06-01", "", None, 0, None)] * 2
    )
    failure_counts = quality.quarantine_null_quotes(warehouse, quotes_df)
    assert failure_counts == {"casa": 0, "fecha_utc": 2, "venta": 0, "compra": 2}
    assert warehouse.rejected_quotes.read().count() == 4


def test_load_interrupted_during_commit_is_streamed_exactly_once(
    spark, warehouse, monkeypatch
):
    table = warehouse.raw["series"]

    def count_streamed_documents():
        await_queries(maintain_feed_sessions(warehouse, {"series": table.stream()}))
        return rows(warehouse.feed_sessions.read(), "documents")

    with monkeypatch.context() as patch:
        patch.setitem(
            WRITE_OPTIONS, "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        table.append(make_raw_table(spark, (1, "a.json", "2026-06-02", "{}")))
    assert not table.exists()
    assert count_streamed_documents() == [(1,)]

    load_offers(
        warehouse, offers(spark, ("series", "a.json", "{}"), ("series", "b.json", "{}"))
    )
    assert rows(table.read(), "source_file") == [("a.json",), ("b.json",)]
    assert count_streamed_documents() == [(2,)]
