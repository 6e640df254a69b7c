"""Test load delays, coverage gaps and restatements on data small enough to verify by hand."""

from __future__ import annotations

from datetime import date

from quotemill.plans import pulls, series
from quotemill.sources.tables import SCHEMAS
from tests.helpers import frame, official, make_raw_table, rows


def test_file_is_late_when_load_delay_exceeds_run_interval(spark):
    raw_df = make_raw_table(
        spark,
        (1, "a_20260531_230000.json", "2026-06-01 01:00:00.9", "{}"),
        (1, "a_20260601_000000.json", "2026-06-01 02:00:01", "{}"),
        (1, "by hand.json", "2026-06-02", "{}"),
        (2, "by hand.json", "2026-06-02", "{}"),
    )
    assert rows(pulls.load_delays({"series": raw_df}).drop("feed")) == [
        (1, "2026-06-01", 3, 1, 1, 7200.5, 7201),
        (2, "2026-06-01", 1, 1, 0, None, None),
    ]


def test_coverage_gaps_include_only_days_outside_all_lookback_windows(spark):
    payload = official({"2026-05-01": 10})
    responses = {
        "0501": payload,
        "0509": payload,
        "0512": official({}),
        "0518": payload,
        "0720": payload,
    }
    documents = [
        (1, f"a_2026{day}_120000.json", "2026-06-01", responses[day])
        for day in responses
    ]
    raw = {
        "official": make_raw_table(
            spark, *documents, (2, "by hand.json", "2026-06-01", payload)
        )
    }
    assert rows(pulls.find_coverage_gaps(raw, date(2026, 6, 10)).drop("feed")) == [
        (1, "2026-05-10", "2026-05-10", 1),
        (1, "2026-05-19", "2026-06-02", 15),
    ]


def test_restatement_ages_classifies_changes_and_ignores_duplicates(spark):
    loads = {"01 10": 100, "01 12": 100, "02 10": 90, "02 12": None, "05 10": 95}
    records = [
        (1, 7, f"2026-06-{day_hour}:00", "2026-06-01", value)
        for day_hour, value in loads.items()
    ]
    history_df = frame(spark, SCHEMAS["series_history"], records * 2)
    assert rows(series.restatement_ages(history_df)) == [
        (7, 1, 1, 1, 0, 10),
        (7, 4, 0, 0, 1, None),
    ]
