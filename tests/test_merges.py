"""Test that incremental merges match a full rebuild and recompute only the affected dates."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from quotemill.jobs.merge import revising
from quotemill.operators.recent import rows_at, rows_except, rows_since
from quotemill.plans import marts
from quotemill.sources.warehouse import Warehouse
from tests.helpers import frame, get_physical_plan, rows

REPORT_SCHEMA = (
    "market_id bigint, fecha date, rate string, ingested_at timestamp, source_file string, "
    "value decimal(12,4)"
)


def day(offset):
    return date(2026, 1, 1) + timedelta(days=offset)


def observed(spark, reports):
    """Build observations from (market, day offset, rate, load day offset, value) tuples."""
    records = [
        (m, day(d), rate, day(load_day), "a.json", value)
        for m, d, rate, load_day, value in reports
    ]
    report = F.struct("ingested_at", "source_file", "value")
    rate_cols = (
        F.when(F.col("rate") == rate, report).alias(rate) for rate in marts.FLAGS
    )
    return marts.newest_reports(
        frame(spark, REPORT_SCHEMA, records).select(*marts.DAY_KEY, *rate_cols)
    )


def merge(warehouse, reports, as_of_offset):
    """Merge reports after a simulated job restart and return the recomputed (market, date) keys."""
    restarted = Warehouse(warehouse.spark, warehouse.root)
    rates = restarted.daily_rates
    spreads = restarted.daily_spreads
    updates_df = observed(warehouse.spark, reports)
    with revising(
        restarted.merged, [rates, spreads], updates_df, day(as_of_offset)
    ) as revision:
        revision.write(rates, revision.rates)
        revision.write(spreads, marts.daily_spreads(revision.rates))
        return rows(revision.rates, *marts.DAY_KEY)


def assert_matches_full_rebuild(warehouse, reports, as_of_offset):
    expected_rates = marts.daily_rates(
        observed(warehouse.spark, reports), day(as_of_offset)
    )
    assert rows(warehouse.daily_rates.read()) == rows(expected_rates)
    assert rows(warehouse.daily_spreads.read()) == rows(
        marts.daily_spreads(expected_rates)
    )


def test_merge_matches_full_rebuild_with_late_reports_nulls_and_changing_as_of_date(
    warehouse,
):
    rng, all_reports = Random(3), []
    for load_day, as_of_offset in enumerate((12, 12, 19, 15, 26)):
        reports = [
            (market, rng.randrange(24), rate, load_day, rng.choice((None, 0, 5, 6, 7)))
            for market in range(300)
            for rate in rng.choices(list(marts.FLAGS), k=rng.choice((0, 1, 1, 6)))
        ]
        all_reports += reports
        merge(warehouse, reports, as_of_offset)
        assert_matches_full_rebuild(warehouse, all_reports, as_of_offset)


def test_merge_recomputes_only_affected_dates(warehouse):
    history = [
        (market, offset, "bcra_oficial", 0, 5)
        for market in (1, 2)
        for offset in range(99)
    ]
    assert len(merge(warehouse, history, 100)) == 202

    corrections = [(1, 98, "bcra_oficial", 1, 6)]
    affected_keys = [(1, 98), (1, 99), (1, 100), (1, 101), (2, 101)]
    assert merge(warehouse, corrections, 101) == [
        (market, str(day(n))) for market, n in affected_keys
    ]
    assert merge(warehouse, [], 101) == []
    assert_matches_full_rebuild(warehouse, history + corrections, 101)


def test_merge_recovers_from_interrupted_write_or_external_overwrite(spark, warehouse):
    rates = warehouse.daily_rates
    spreads = warehouse.daily_spreads
    history = [(1, 5, "bcra_oficial", 0, 5)]
    late_reports = [(1, 1, "bcra_oficial", 1, 4)]
    merge(warehouse, history, 9)
    interrupted_merge = revising(
        warehouse.merged, [rates, spreads], observed(spark, late_reports), day(20)
    )
    with pytest.raises(InterruptedError), interrupted_merge as revision:
        revision.write(rates, revision.rates)
        raise InterruptedError
    merge(warehouse, late_reports, 9)
    assert_matches_full_rebuild(warehouse, history + late_reports, 9)

    rates.replace(rates.read().filter(F.col("fecha") <= day(3)))
    merge(warehouse, [], 10)
    assert_matches_full_rebuild(warehouse, history + late_reports, 10)


@pytest.mark.usefixtures("broadcast_limit")
@pytest.mark.parametrize("broadcast_limit", [0, 2, 100], indirect=True)
def test_filters_old_and_recent_rows_consistently(spark):
    def make_timestamp(hours):
        return f"{datetime(2026, 1, 1, tzinfo=UTC) + timedelta(hours=hours):%F %R}"

    schema = "key string, at timestamp"
    records = sorted(
        (key, make_timestamp(hours)) for key in "abcde" for hours in range(0, 200, 5)
    )
    ts_by_key = {
        "a": make_timestamp(5),
        "b": make_timestamp(61),
        "c": make_timestamp(150),
        "d": make_timestamp(155),
    }
    history_df = frame(spark, schema, records)
    keys_df = frame(
        spark,
        schema,
        [*ts_by_key.items(), ("unknown", make_timestamp(190)), ("e", None)],
    )
    assert rows(rows_at(history_df, keys_df, "at")) == sorted(
        ts_by_key.items() & records
    )
    assert rows(rows_except(history_df, keys_df, "at")) == sorted(
        records - ts_by_key.items()
    )
    expected_since = [
        (key, ts) for key, ts in records if key in ts_by_key and ts >= ts_by_key[key]
    ]
    assert rows(rows_since(history_df, keys_df, "at")) == expected_since
    assert rows(rows_at(history_df, keys_df.limit(0), "at")) == []


@pytest.mark.usefixtures("broadcast_limit")
@pytest.mark.parametrize("broadcast_limit", [1], indirect=True)
def test_single_late_row_does_not_widen_recent_scan_range(spark, tmp_path):
    schema = "key int, fecha date"
    path = str(tmp_path / "history")
    frame(spark, schema, [(1, day(offset)) for offset in range(50)]).write.parquet(path)
    start_dates_df = frame(spark, schema, [(1, day(2)), (2, day(45)), (3, day(46))])
    plan = get_physical_plan(
        rows_since(spark.read.parquet(path), start_dates_df, "fecha")
    )
    old_scan, recent_scan = (line for line in plan.splitlines() if "FileScan" in line)
    assert f">= {day(2)}" in old_scan
    assert f">= {day(45)}" in recent_scan


def test_rows_at_handles_dates_beyond_year_9999(spark):
    dates_df = spark.sql(
        "VALUES (1, DATE '+10000-01-01'), (2, DATE '1582-10-10') AS days(key, fecha)"
    )
    assert rows(rows_at(dates_df, dates_df, "fecha"), "key") == [(1,), (2,)]
