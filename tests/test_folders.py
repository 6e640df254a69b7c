"""Test repeated loads from on-disk landing directories. The malformed files are synthetic."""

from __future__ import annotations

import os
import time

from quotemill.jobs.folders import load_zone
from quotemill.streaming.documents import watch_landing_zone
from tests.helpers import rows


def put(base_dir, files):
    for name, text in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_text(text)


def outcomes(warehouse, zone):
    return dict(rows(load_zone(warehouse, str(zone)).outcomes, "file_name", "status"))


def test_every_file_gets_a_status_regardless_of_name_size_or_age(
    warehouse, tmp_path, caplog
):
    zone = tmp_path / "zone"
    edge_case_names = ["_b.json", ".c.json", "d e:%20*[1]=ñ.json", "old.json"]
    put(zone, {f"7/series/{name}": "{}" for name in edge_case_names})
    put(
        zone,
        {
            "7/series/empty.json": "",
            "7/series/f.JSON": "{}",
            "spare/series/g.json": "{}",
        },
    )
    os.utime(zone / "7/series/old.json", (1, 1))
    not_loaded = {"empty.json": "error", "f.JSON": "ignored", "g.json": "ignored"}

    assert (
        outcomes(warehouse, zone)
        == dict.fromkeys(edge_case_names, "inserted") | not_loaded
    )
    assert (
        outcomes(warehouse, zone)
        == dict.fromkeys(edge_case_names, "skipped") | not_loaded
    )
    assert rows(warehouse.raw["series"].read(), "source_file") == sorted(
        zip(edge_case_names)
    )
    assert "names no market" in caplog.text


def test_loads_corrected_files_without_rereading_unchanged_files(warehouse, tmp_path):
    zone = tmp_path / "zone"
    initial_files = {
        "cut.json": "[1",
        "empty.json": "",
        "same.json": "[3]",
        "spoilt.json": "[4]",
    }
    put(zone / "1/parallel", initial_files)
    assert list(outcomes(warehouse, zone).values()) == [
        "error",
        "error",
        "inserted",
        "inserted",
    ]

    skipped_path = zone / "1/parallel/same.json"
    mtime_ns = skipped_path.stat().st_mtime_ns
    put(zone / "1/parallel", dict(zip(initial_files, ["[]", "[2]", "]]]", "["])))
    os.utime(skipped_path, ns=(mtime_ns, mtime_ns))
    assert list(outcomes(warehouse, zone).values()) == [
        "inserted",
        "inserted",
        "skipped",
        "error",
    ]
    stored_rows = rows(warehouse.raw["parallel"].read(), "source_file", "raw_payload")
    assert stored_rows == list(zip(initial_files, ["[]", "[2]", "[3]", "[4]"]))


def test_landing_zone_stream_loads_corrected_file(warehouse, tmp_path):
    def wait_for_table(table):
        deadline = time.monotonic() + 120
        while not table.exists() and query.isActive and time.monotonic() < deadline:
            time.sleep(0.2)

    put(tmp_path / "zone", {"1/series/a.json": "{"})
    query = watch_landing_zone(warehouse, str(tmp_path / "zone"), "1 second")
    try:
        wait_for_table(warehouse.malformed_files)
        put(tmp_path / "zone", {"1/series/a.json": "{}"})
        wait_for_table(warehouse.raw["series"])
    finally:
        query.stop()
    assert rows(warehouse.raw["series"].read(), "source_file") == [("a.json",)]
