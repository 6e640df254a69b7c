"""Test table storage and scratch space."""

from __future__ import annotations

import re
from datetime import UTC, datetime
from pathlib import Path

import pytest

from quotemill.jobs.load import load_offers
from quotemill.sources.filesystem import matching_paths
from quotemill.sources.raw import read_documents_by_name
from quotemill.sources.scratch import CHECKPOINT_DIR_CONFIG_KEY, ScratchSpace
from quotemill.sources.stored import Table
from quotemill.sources.tables import SCHEMAS
from tests.helpers import frame, get_physical_plan, make_raw_table, rows

SCHEMA = "key int, x string"


def test_write_without_success_marker_is_ignored(spark, tmp_path):
    table = Table(spark, str(tmp_path), schema=SCHEMA)
    assert rows(table.read()) == []
    table.append(frame(spark, SCHEMA, [(1, "kept")]))
    uncommitted_writer = frame(spark, SCHEMA, [(2, "lost")]).write
    uncommitted_writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    uncommitted_writer.parquet(str(tmp_path / "write=00000002-append-0123abcd"))
    table.append(frame(spark, SCHEMA, [(3, "added")]))
    assert rows(table.read()) == [(1, "kept"), (3, "added")]
    assert rows(table.appended_after(1)) == [(3, "added")]


def test_reader_keeps_snapshot_when_table_is_replaced(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    snapshot_df = table.replace(frame(spark, SCHEMA, [(1, "old")]))
    table.replace(frame(spark, SCHEMA, [(2, "new")]))
    assert rows(snapshot_df) == [(1, "old")]
    assert rows(Table(spark, str(tmp_path)).read()) == [(2, "new")]
    assert rows(spark.read.parquet(*table.superseded_folders())) == [(1, "old")]


def test_table_detects_external_commits_without_full_relisting(
    spark, tmp_path, monkeypatch
):
    def commit_write(version):
        (folder := tmp_path / f"write={version:08d}-append-0123abcd").mkdir()
        (folder / "_SUCCESS").touch()
        return folder / "_SUCCESS"

    def spy_matching_paths(session, pattern):
        listed_paths.extend(paths := matching_paths(session, pattern))
        return paths

    table = Table(spark, str(tmp_path))
    listed_paths = []
    markers = list(map(commit_write, range(1, 100)))
    assert table.version() == 99
    monkeypatch.setattr("quotemill.sources.stored.matching_paths", spy_matching_paths)
    markers += map(commit_write, (100, 101))
    assert table.version() == table.version() == 101
    assert len(listed_paths) < 10
    markers[-1].unlink()
    assert table.version() == 100


def test_upserts_apply_in_order(spark, tmp_path):
    table = Table(spark, str(tmp_path), key=["key"])

    def upsert(batch_id, *records):
        changes_df = frame(spark, f"{SCHEMA}, gone boolean", records)
        table.upsert(changes_df, deleted="gone", batch_id=batch_id)

    upsert(0, (1, "a", False), (2, "b", False), (9, None, True))
    upsert(1, (1, None, True), (2, "c", False), (3, "d", False))
    upsert(2, (1, "e", False), (3, None, True))
    assert rows(table.read()) == [(1, "e"), (2, "c")]
    keys_df = frame(spark, "key int", [(1,), (3,), (9,)])
    assert rows(table.read_matching(keys_df, ["key"])) == [(1, "e")]

    upsert(3, (2, None, False))
    assert len(table.superseded_folders()) == 3
    assert rows(spark.read.parquet(table.plain_folder())) == [(1, "e"), (2, None)]
    assert table.last_batch_id() == 3


def test_upsert_writes_only_affected_month_partitions(spark, tmp_path):
    table = Table(spark, str(tmp_path), key=["day"], time="day")

    def upsert(*records):
        files_before = set(tmp_path.rglob("*.parquet"))
        table.upsert(
            frame(spark, "day date, x int, gone boolean", records), deleted="gone"
        )
        return {
            path.parent.name for path in set(tmp_path.rglob("*.parquet")) ^ files_before
        }

    days = ["2026-01-31", "2026-02-01", "2026-02-28", "2026-03-01"]
    upsert(*((day, 0, False) for day in days))
    for value in range(1, 4):
        assert upsert(("2026-02-01", value, False)) == {"month=2026-02-01"}
    assert upsert(("2026-03-01", None, True), ("2026-04-09", 9, False)) == {
        "month=2026-04-01"
    }

    current_df = Table(spark, str(tmp_path), key=["day"], time="day").read()
    assert rows(current_df) == [*zip(days, (0, 3, 0)), ("2026-04-09", 9)]
    assert "Join" not in get_physical_plan(current_df)
    assert len(table.superseded_folders()) == 2


def test_raw_document_lookups_prune_month_partitions(spark, warehouse):
    table = warehouse.raw["series"]
    old, late, new = (f"a_2026{day}_120000.json" for day in ("0105", "0205", "0605"))
    table.append(
        make_raw_table(spark, (1, old, "2026-01-05", "1"), (1, late, "2026-06-05", "2"))
    )
    table.append(
        make_raw_table(
            spark, (1, new, "2026-06-06", "3"), (1, "x.json", "2026-06-07", "4")
        )
    )
    for january_file in Path(table.path).glob("*/loaded=2026-01-01/*/*.parquet"):
        january_file.write_text("spoiled for the test, so that opening it fails")

    june_df = table.loaded_between(
        *(datetime(2026, 6, day, tzinfo=UTC) for day in (5, 7))
    )
    assert rows(june_df, "source_file") == [(late,), (new,)]
    lookup_keys = [
        ("series", 1, name) for name in (late, late, "x.json", "unknown.json")
    ]
    names_df = frame(
        spark, "feed string, market_id bigint, source_file string", lookup_keys
    )
    assert rows(read_documents_by_name(warehouse.raw, names_df), "raw_payload") == [
        ("2",),
        ("4",),
    ]


def test_load_prunes_filename_lookup_and_does_not_scan_existing_ids(
    spark, warehouse, written_plans
):
    table = warehouse.raw["series"]

    def load(*days):
        names = (f"a_2026{day}_120000.json" for day in days)
        files = [
            (n, 1, "series", name, "2026-06-09", "{}") for n, name in enumerate(names)
        ]
        return load_offers(warehouse, frame(spark, SCHEMAS["landing_files"], files))

    ids = [rows(load(day).added, "id") for day in ("0105", "0205")]
    for january_file in Path(table.path).glob("*/*/stamped=2026-01-01/*.parquet"):
        january_file.write_text("spoiled for the test, so that opening it fails")
    result = load("0205", "0605")
    assert result.counts == {("series", "inserted"): 1, ("series", "skipped"): 1}
    assert ids[0] < ids[1] < rows(result.added, "id")
    assert any(
        re.search(r"PartitionFilters: \[stamped", plan) for plan in written_plans
    )


def test_table_rejects_unsupported_write_mode(spark, tmp_path):
    df = frame(spark, SCHEMA, [(1, "a")])
    with pytest.raises(ValueError, match="use upsert"):
        Table(spark, str(tmp_path), key=["key"]).append(df)
    with pytest.raises(ValueError, match="use append"):
        Table(spark, str(tmp_path)).upsert(df)


def test_scratch_space_uses_checkpoint_dir_and_cleans_up(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY))
    paths_before = set(checkpoint_dir.iterdir())
    with ScratchSpace(spark) as scratch:
        materialized_df = scratch.keep("numbers", spark.range(2))
        assert rows(materialized_df) == [(0,), (1,)]
        assert all(str(checkpoint_dir) in path for path in materialized_df.inputFiles())
    assert set(checkpoint_dir.iterdir()) == paths_before
