"""End-to-end tests that run CLI commands in sequence, as an operator would."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from quotemill import cli
from quotemill.sources.tables import SCHEMAS
from tests.helpers import (
    make_arrow_table,
    fix,
    official,
    parallel,
    make_raw_table,
    rows,
)


def run(*args):
    return cli.main([str(arg) for arg in args])


@pytest.fixture
def landing_zone(warehouse, tmp_path):
    payloads = {
        "official": official({"2026-06-01": 100}),
        "parallel": parallel("2026-06-01", blue=150, oficial=101),
        "series": fix({"2026-06-01": "17.5"}),
    }
    pulls = [
        (n, 1, feed, "2026-06-01 20:00", 200, payloads[feed])
        for n, feed in enumerate(payloads)
    ]
    pq.write_table(
        make_arrow_table(SCHEMAS["feed_pulls"], pulls), tmp_path / "pulls.parquet"
    )
    assert (
        run("land", warehouse.root, tmp_path / "pulls.parquet", tmp_path / "zone")
        == cli.OK
    )
    return tmp_path / "zone"


def test_ingests_feed_pulls_and_publishes_mart(spark, warehouse, landing_zone, capsys):
    root = warehouse.root
    as_of_arg = "--as-of=2026-06-02"
    assert run("refresh", root, landing_zone, as_of_arg, "--strict") == cli.OK
    assert rows(warehouse.daily_spreads.read(), "spread_arg_pct") == [(50,), (50,)]

    (landing_zone / "1/parallel/later.json").write_text(
        parallel("2026-06-02", blue=160, azul=1)
    )
    assert run("load", root, "parallel", landing_zone) == cli.OK
    assert run("merge", root, as_of_arg) == cli.OK
    assert run("check", root, "--only=anomalies") == cli.OK
    assert run("check", root, "--only=critical") == cli.CHECKS_FAILED
    assert run("replay", root, "2026-06-01", as_of_arg) == cli.OK
    assert run("publish", root, "rates") == cli.OK
    assert rows(spark.table("rates.daily_spreads"), "spread_arg_pct") == [(50,), (60,)]

    join_query = (
        "SELECT casa FROM stage_parallel JOIN daily_rates ON fecha = fecha_local"
    )
    assert run("sql", root, join_query) == cli.OK
    assert "azul" in capsys.readouterr().out


def test_check_with_loaded_since_skips_earlier_documents(spark, warehouse):
    invalid_doc = (1, "a.json", "2026-06-01 20:00", official({"2026-06-01": None}))
    valid_doc = (1, "b.json", "2026-06-02 20:00", official({"2026-06-02": 100}))
    warehouse.raw["official"].append(make_raw_table(spark, invalid_doc, valid_doc))
    assert run("merge", warehouse.root, "--as-of=2026-06-02") == cli.OK
    assert run("check", warehouse.root, "--only=critical") == cli.CHECKS_FAILED
    full_report = rows(warehouse.critical_report.read())

    check_args = ("check", warehouse.root, "--only=critical", "--loaded-since")
    assert run(*check_args, "2026-06-01T20:00") == cli.CHECKS_FAILED
    assert run(*check_args, "2026-06-02") == cli.OK
    assert rows(warehouse.critical_report.read()) == full_report
    partial_report = rows(warehouse.partial_report.read(), "status", "loaded_since")
    assert set(partial_report) == {("pass", "2026-06-02 00:00")}


def test_refresh_builds_marts_and_reports_unavailable_feed(warehouse, landing_zone):
    feed_dir = landing_zone / "1/parallel"
    backup_dir = feed_dir.rename(landing_zone / "1/elsewhere")
    feed_dir.symlink_to(feed_dir)
    refresh_args = ("refresh", warehouse.root, landing_zone, "--as-of=2026-06-01")
    assert run(*refresh_args) == cli.FEED_DOWN
    assert rows(warehouse.failed_loads.read(), "feed") == [("parallel",)]
    assert rows(warehouse.daily_rates.read(), "bcra_oficial", "dolar_blue") == [
        (100, None)
    ]

    feed_dir.unlink()
    backup_dir.rename(feed_dir)
    assert run(*refresh_args) == cli.OK
    assert rows(warehouse.daily_rates.read(), "bcra_oficial", "dolar_blue") == [
        (100, 150)
    ]
    assert rows(warehouse.run_log.read(), "status") == [("incomplete",), ("succeeded",)]


def test_rebuild_after_bootstrap_updates_only_marts(
    spark, warehouse, landing_zone, tmp_path
):
    bootstrap_args = (
        "bootstrap",
        warehouse.root,
        tmp_path / "pulls.parquet",
        tmp_path / "other zone",
    )
    assert run(*bootstrap_args, "--as-of=2026-06-03") == cli.OK
    assert all(table.exists() for table in warehouse.raw.values())
    non_mart_tables = [
        *warehouse.raw.values(),
        warehouse.critical_report,
        warehouse.load_log,
    ]
    versions = [table.version() for table in non_mart_tables]

    changes_path = str(tmp_path / "changes")
    assert (
        run("rebuild", warehouse.root, "--as-of=2026-06-02", "--output", changes_path)
        == cli.OK
    )
    assert rows(spark.read.parquet(changes_path)) == [
        (mart, 1, 3, 2, 0, 1, 0, "2026-06-01", "2026-06-02")
        for mart in ("daily_rates_mart", "daily_spreads_mart")
    ]
    assert run("views", warehouse.root, "--namespace=typed") == cli.OK
    assert rows(spark.table("typed.stage_series"), "valor") == [(17.5,)]
    assert [table.version() for table in non_mart_tables] == versions


def test_streams_incrementally_ingest_landing_files_into_ticks(warehouse, landing_zone):
    def run_streams():
        assert (
            run("stream", warehouse.root, "files", "--landing-zone", landing_zone)
            == cli.OK
        )
        assert run("stream", warehouse.root, "new-ticks") == cli.OK
        return rows(warehouse.ticks.read(), "casa", "venta")

    assert run_streams() == [("blue", 150), ("oficial", 101)]
    corrected_payload = parallel("2026-06-01", blue=155, oficial=101)
    (landing_zone / "1/parallel/corrected.json").write_text(corrected_payload)
    assert run_streams() == [("blue", 150), ("blue", 155), ("oficial", 101)]


def test_query_accepts_parameters_and_writes_parquet(spark, sample_dir, tmp_path):
    query_args = (
        "--set=as_of=2026-03-10",
        "--set=lookback_days=1",
        f"--output={tmp_path}/out",
    )
    assert run("query", "lookback_window", sample_dir, *query_args) == cli.OK
    days = rows(spark.read.parquet(f"{tmp_path}/out"), "fecha_local", "days_back")
    assert set(days) == {("2026-03-09", 1), ("2026-03-10", 0)}
    with pytest.raises(SystemExit, match="not 'days'"):
        run("query", "lookback_window", sample_dir, "--set=days=1")


def test_unknown_feed_raises_usage_error(tmp_path, capsys):
    with pytest.raises(SystemExit):
        run("load", tmp_path, "legacy", tmp_path)
    assert "invalid choice: 'legacy'" in capsys.readouterr().err
