"""Boundary tests for the models, using rows at and just beyond each threshold."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import functions as F

from quotemill.operators.runs import merge_sessions, build_partial_sessions
from quotemill.plans import payloads, quotes, series, spreads, volatility
from quotemill.sources.tables import SCHEMAS
from tests.helpers import frame, make_raw_table, rows

START = "2026-06-01"
AT_72_HOURS = "2026-06-04"
JUST_BEYOND = "2026-06-04 00:00:00.000001"


def june_date(day):
    return date(2026, 6, 1) + timedelta(days=day - 1)


def quote_history(spark, *ticks):
    records = [
        (1, 1, "2026-06-30", casa, None, sell_price, ts)
        for casa, ts, sell_price in ticks
    ]
    return frame(spark, SCHEMAS["quote_history"], records)


def day_values(spark, values):
    records = [(1, june_date(day), value) for day, value in values.items()]
    return frame(spark, "series_id bigint, fecha date, valor decimal(12,4)", records)


def make_daily_spreads_df(spark, *markets):
    records = [
        (n, june_date(day), spread)
        for n, days in enumerate(markets)
        for day, spread in dict(days).items()
    ]
    return frame(
        spark, "market_id bigint, fecha date, spread_pct decimal(20,2)", records
    )


def test_freshness_with_zero_one_and_simultaneous_documents(spark):
    load_times = {
        2: ["2026-06-01"],
        3: ["2026-05-31 23:59:59.999999"] * 2,
        4: ["2026-06-02 00:00:00.5", "2026-06-02 00:00:02.4", "2026-06-02 00:00:02.4"],
    }
    raw_df = make_raw_table(
        spark,
        *((market, "f", ts, "") for market in load_times for ts in load_times[market]),
    )
    markets_df = frame(spark, "market_id bigint", zip(range(1, 5)))
    report_df = payloads.freshness(
        {"series": raw_df}, markets_df, datetime(2026, 6, 4, tzinfo=UTC)
    )
    assert rows(report_df, "market_id", "documents", "longest_silence_s", "status") == [
        (1, 0, None, "never"),
        (2, 1, None, "fresh"),
        (3, 2, 0, "stale"),
        (4, 3, 1, "fresh"),
    ]


def test_forward_fill_expires_72_hours_after_last_observed_price(spark):
    null_ticks = [("blue", ts, None) for ts in (AT_72_HOURS, JUST_BEYOND)]
    ticks_df = quote_history(spark, ("blue", START, 5), *null_ticks)
    filled = rows(
        quotes.forward_fill_prices(ticks_df), "fecha_utc", "venta", "venta_is_filled"
    )
    assert [tick[1:] for tick in filled] == [(5, False), (5, True), (None, False)]


def test_official_quote_is_valid_for_72_hours_inclusive(spark):
    blue_ticks = [
        ("blue", ts, 150) for ts in ("2026-05-31", START, AT_72_HOURS, JUST_BEYOND)
    ]
    ticks_df = quote_history(
        spark, ("oficial", START, 100), ("oficial", "2026-06-02", None), *blue_ticks
    )
    spread_rows = rows(quotes.intraday_spreads(ticks_df), "fecha_utc", "spread_pct")
    assert [spread for _, spread in spread_rows] == [None, 50, 50, None]


def test_session_gap_is_inclusive(spark):
    records = [(1, START), (1, AT_72_HOURS), (2, START), (2, JUST_BEYOND)]
    gap = timedelta(hours=72)
    partial_sessions_df = build_partial_sessions(
        frame(spark, "key int, at timestamp", records), ["key"], "at", gap
    )
    assert rows(merge_sessions(partial_sessions_df, ["key"], gap), "key", "events") == [
        (1, 2),
        (2, 1),
        (2, 1),
    ]


def test_series_without_values_has_single_leading_gap(spark):
    gaps_df = series.missing_day_runs(
        day_values(spark, {1: None, 3: None, 9: 5}), june_date(6)
    )
    assert rows(gaps_df) == [(1, "2026-06-01", "2026-06-06", 6, "leading", 6)]


def test_month_over_month_change_requires_consecutive_months(spark):
    monthly_df = series.monthly_summary(day_values(spark, {1: 0, 40: 2, 70: 3, 130: 6}))
    assert [change for _, change in rows(monthly_df, "month", "change_pct")] == [
        None,
        None,
        50,
        None,
    ]


def test_constant_growth_rate_has_zero_volatility_and_no_jumps(spark):
    daily_df = day_values(spark, {day: f"{3**day}e-4" for day in range(1, 24)})
    assert (
        rows(volatility.rolling_volatility(daily_df), "volatility")
        == [(None,)] * 19 + [(0,)] * 3
    )
    assert rows(volatility.detect_jumps(daily_df)) == []


def test_trailing_window_spans_30_calendar_days_and_requires_10_values(spark):
    daily_df = make_daily_spreads_df(
        spark, dict.fromkeys(range(1, 11), 7.1) | {31: 7.11, 33: 99}
    )
    anomalies_df = spreads.trailing_anomalies(daily_df).filter(
        F.col("fecha") > june_date(10)
    )
    assert rows(anomalies_df, "fecha", "history_days", "sigma", "is_anomaly") == [
        ("2026-07-01", 10, 0, True),
        ("2026-07-03", 9, None, False),
    ]


def test_top_moves_span_at_most_four_days_and_break_ties_by_lowest_market_id(spark):
    moves_df = spreads.top_moves(
        make_daily_spreads_df(spark, {1: 10, 5: 5}, {1: 0, 2: 5, 7: 99})
    )
    assert rows(moves_df, "position", "market_id", "move_points") == [
        (1, 0, -5),
        (2, 1, 5),
    ]


def test_mean_reversion_has_no_half_life_for_trend_and_skips_constant_series(spark):
    trend = ((day, day / 10) for day in range(11))
    constant = ((day, 0.1) for day in range(11))
    fits_df = spreads.fit_mean_reversion(make_daily_spreads_df(spark, trend, constant))
    assert rows(fits_df, "market_id", "pairs", "slope", "half_life_days") == [
        (0, 10, 1, None)
    ]
