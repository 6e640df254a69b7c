"""Test queries on small inputs with hand-computed results. The malformed payloads are synthetic."""

from __future__ import annotations

from datetime import date
from math import log, sqrt

import pyarrow.parquet as pq
import pytest
from pytest import approx

from quotemill.queries import (
    documents,
    loading,
    marts,
    quotes,
    series,
    spreads,
    streams,
)
from quotemill.sources.tables import SCHEMAS
from tests.helpers import make_arrow_table, fix, official, parallel, rows


@pytest.fixture
def tables(tmp_path):
    """Return a function that writes all input tables, leaving unspecified ones empty.

    Raw tables are passed as lists of payloads, ingested one per day.
    """

    def write_tables(**records_by_table):
        for name, schema in SCHEMAS.items():
            records = records_by_table.get(name, [])
            if name.startswith("raw_"):
                records = [
                    (n, 1, f"{n}.json", june_date(n), text)
                    for n, text in enumerate(records, 1)
                ]
            pq.write_table(
                make_arrow_table(schema, records), tmp_path / f"{name}.parquet"
            )
        return str(tmp_path)

    return write_tables


@pytest.fixture
def three_days(tables):
    """Write raw inputs that produce these daily rates for June 28-30.

    Official: 100, forward-filled, 120.
    Parallel: missing, 150, forward-filled.
    Fix: 30, forward-filled, forward-filled.
    """
    return tables(
        raw_official=[
            official({june_date(28): 90}),
            official({june_date(28): 100, june_date(30): 120}),
        ],
        raw_parallel=[
            parallel(june_date(29), blue=150, oficial=7),
            parallel(june_date(28), oficial=100.5),
        ],
        raw_series=[fix({june_date(28): "30"})],
    )


def june_date(day):
    return f"2026-06-{day:02d}"


def make_quote(casa, sell, quoted_at="2026-06-01 12:00", buy=None, pull=1, market=1):
    return pull, market, june_date(pull), casa, buy, sell, quoted_at


def daily_spreads(*spread_pcts):
    return [
        make_quote(casa, price, june_date(day), pull=day)
        for day, spread_pct in enumerate(spread_pcts, 1)
        for casa, price in (("oficial", 100), ("blue", 100 + spread_pct))
    ]


def test_dashboard_reads_stored_marts_without_modifying_them(
    spark, three_days, lasting_warehouse
):
    marts.daily_spreads_mart(spark, three_days)
    missing_dir = f"{three_days}/missing"
    assert rows(marts.dashboard_rate_lines(spark, missing_dir)) == [
        (1, june_date(28), "oficial", 100, False),
        (1, june_date(29), "blue", 150, False),
        (1, june_date(29), "oficial", 100, True),
        (1, june_date(30), "blue", 150, True),
        (1, june_date(30), "oficial", 120, False),
    ]
    points = rows(marts.dashboard_spread_line(spark, missing_dir))
    assert points == [(1, june_date(29), 50, True), (1, june_date(30), 25, True)]
    points = rows(marts.dashboard_fix_line(spark, missing_dir, date(2026, 6, 29)))
    assert points == [(1, june_date(28), 30, False), (1, june_date(29), 30, True)]
    assert rows(marts.dashboard_quality_table(spark, missing_dir)) == [
        (1, june_date(28), 3, 100, None, None, 30, "real", "missing", "real"),
        (1, june_date(29), 2, 100, 150, 50, 30, "filled", "real", "filled"),
        (1, june_date(30), 1, 120, 150, 25, 30, "real", "filled", "filled"),
    ]
    assert (
        lasting_warehouse.daily_rates.version()
        == lasting_warehouse.daily_spreads.version()
        == 1
    )


def test_cross_rates(spark, three_days):
    assert rows(marts.cross_rates(spark, three_days)) == [
        (1, june_date(28), 3.3333, None, False),
        (1, june_date(29), 3.3333, 5, True),
        (1, june_date(30), 4, 5, True),
    ]


def test_fill_coverage(spark, three_days):
    assert rows(marts.fill_coverage(spark, three_days)) == [
        (1, june_date(1), "bcra_oficial", 3, 2, 1, 0),
        (1, june_date(1), "dolar_blue", 3, 1, 1, 1),
        (1, june_date(1), "mxn_fix", 3, 1, 2, 0),
    ]


def test_rate_lineage(spark, three_days):
    last_day_df = marts.rate_lineage(spark, three_days).filter("fecha = '2026-06-30'")
    assert rows(last_day_df, "rate", "valor", "source_day", "source_file") == [
        ("bcra_oficial", 120, june_date(30), "2.json"),
        ("dolar_blue", 150, june_date(29), "1.json"),
        ("mxn_fix", 30, june_date(28), "1.json"),
    ]


def test_official_reconciliation(spark, three_days):
    assert rows(marts.official_reconciliation(spark, three_days)) == [
        (1, june_date(28), 100, 100.5, 0.5, "match"),
        (1, june_date(29), None, 7, None, "quoted_only"),
        (1, june_date(30), 120, None, None, "official_only"),
    ]


def test_fix_interbank_spread(spark, tables):
    interbank = fix(
        {june_date(1): "16.1", june_date(2): "5", june_date(3): "6"}
    ).replace("SF60653", "SF46410")
    data_dir = tables(
        raw_series=[
            fix({june_date(1): "16", june_date(2): "0", june_date(4): "N/E"}),
            interbank,
        ]
    )
    assert rows(marts.fix_interbank_spread(spark, data_dir)) == [
        (1, june_date(1), 16, 16.1, 0.63),
        (1, june_date(2), 0, 5, None),
        (1, june_date(3), None, 6, None),
    ]


def test_warning_is_raised_cleared_by_restatement_and_raised_again(spark, tables):
    # A single outlier among n otherwise equal values has a z-score of (n - 1) / sqrt(n),
    # which exceeds 2 for n >= 6.
    snapshots = [
        (1, 110),
        (2, 190),
        (3, 110),
        (4, 110),
        (5, 110),
        (6, 110),
        (2, 110),
        (2, 180),
    ]
    data_dir = tables(
        raw_official=[official({june_date(day): 100 for day in range(1, 10)})],
        raw_parallel=[parallel(june_date(day), blue=price) for day, price in snapshots],
    )
    history_df = marts.replay_warning_history(
        spark, data_dir, date(2026, 6, 1), date(2026, 6, 9)
    )
    assert rows(history_df) == [
        (1, june_date(2), june_date(6), june_date(9), 3, 2, 90, True)
    ]


def test_catalog_current_and_changes(spark, tables):
    def make_catalog(*entries):
        results = (
            f'{{"idVariable": {key}, "descripcion": "{text}"}}' for key, text in entries
        )
        return f'{{"results": [{", ".join(results)}]}}'

    updated = make_catalog(('"2"', "b"), (2, "B"), (3, "c"), ('"x"', "d"))
    data_dir = tables(
        raw_catalog=[make_catalog((1, "a"), (2, "b")), updated, make_catalog()]
    )
    current_df = documents.catalog_current(spark, data_dir)
    assert rows(current_df, "id_variable", "descripcion") == [(2, "B"), (3, "c")]
    assert rows(documents.catalog_changes(spark, data_dir)) == [
        (1, "2.json", 1, "removed", "a", None, 2),
        (1, "2.json", 2, "changed", "b", "B", 2),
        (1, "2.json", 3, "added", None, "c", 2),
    ]


def test_record_counts(spark, tables):
    data_dir = tables(
        raw_official=['{"results": [{"detalle": [null, {}]}, {"detalle": [{}]}]}'],
        raw_parallel=["[1, 1, 1]", '{"casa": "blue"}'],
        raw_series=['{"bmx": {"series": [{"datos": [{}, {}]}, {}, {"datos": [{}]}]}}'],
        raw_catalog=['{"results": [{}'],
    )
    counts_df = documents.payload_record_counts(spark, data_dir)
    assert rows(counts_df, "feed", "records", "series_count") == [
        ("catalog", 0, None),
        ("official", 2, None),
        ("parallel", 0, None),
        ("parallel", 3, None),
        ("series", 3, 3),
    ]


def test_recovers_records_from_alternate_layouts(spark, tables):
    rate = '{"fecha": "2026-06-01", "valor": 1, "valor": 2.5}'
    official_results = [
        rate,
        f'{{"detalle": {rate}}}',
        '{"fecha": null}',
        '{"fecha": 1, "detalle": null}',
    ]
    data_dir = tables(
        raw_official=[f'{{"results": [{result}]}}' for result in official_results],
        raw_parallel=[
            f'{{"cotizaciones": {parallel(june_date(2), blue=3)}}}',
            '{"casa": null}',
            "{}",
        ],
        raw_series=[
            f"[7, {fix({june_date(3): 'N/E'})}]",
            fix({june_date(4): "1"}),
            "[{",
        ],
    )
    assert rows(documents.recover_other_layouts(spark, data_dir).drop("market_id")) == [
        ("official", 1, "flat", None, june_date(1), 2.5),
        ("official", 2, "single", None, june_date(1), 2.5),
        ("official", 3, "flat", None, None, None),
        ("parallel", 1, "wrapped", "blue", june_date(2), 3),
        ("parallel", 2, "single", None, None, None),
        ("series", 1, "wrapped", "SF60653", june_date(3), None),
    ]


def test_audit_distinguishes_changed_files_from_equivalent_json(spark, tables):
    stored = '{"a": [1.5, "é"], "b": {}}'
    verdicts = {
        stored: ("identical", 0),
        '{"b": 0, "b": {}, "a": [15.0e-1, "\\u00e9"]}': ("equivalent", 0),
        '{"a": ["1.5", "é", null], "b": []}': ("changed", 3),
        '{"a": [1.50000000000000000001, "é"], "b": {"c": true}}': ("changed", 3),
        '{"a": {"0": 1.5, "1": "é"}, "b": {}}': ("changed", 4),
        stored[:-1]: ("unreadable", None),
        None: ("unreadable", None),
    }
    files = [
        (n, 1, "series", "1.json", june_date(2), text)
        for n, text in enumerate(verdicts)
    ]
    audit_df = loading.audit_changed_files(
        spark, tables(raw_series=[stored], landing_files=files)
    )
    expected = [(n, *verdict) for n, verdict in enumerate(verdicts.values())]
    assert rows(audit_df, "offer_id", "verdict", "differences") == expected


def test_pull_outages(spark, tables):
    responses = [(200, "{}"), (503, "{}"), (200, "<html>"), (200, "{}"), (None, None)]
    pulls = [
        (n, 1, "series", june_date(n), *response)
        for n, response in enumerate(responses, 1)
    ]
    outages_df = loading.pull_outages(spark, tables(feed_pulls=pulls))
    assert rows(
        outages_df, "first_failure", "failed_pulls", "retryable_pulls", "recovered_at"
    ) == [
        ("2026-06-02 00:00", 2, 1, "2026-06-04 00:00"),
        ("2026-06-05 00:00", 1, 1, None),
    ]


def test_fill_error_by_age(spark, tables):
    records = [
        (1, 1, june_date(9), june_date(day), value)
        for day, value in {1: 50, 2: 100, 3: 100}.items()
    ]
    errors_df = series.fill_error_by_age(spark, tables(series_history=records))
    assert rows(errors_df) == [(1, 1, 2, 1, 25, 50), (1, 2, 1, 1, 50, 50)]


def test_value_versions_and_duplicate_keys(spark, tables):
    pulls = [(1, 5), (2, 5), (2, 5), (3, None), (4, 5), (4, None)]
    data_dir = tables(
        series_history=[
            (pull, 1, june_date(pull), june_date(1), value) for pull, value in pulls
        ]
    )
    assert rows(
        series.series_value_versions(spark, data_dir), "version", "valor", "valid_to"
    ) == [
        (1, 5, "2026-06-03 00:00"),
        (2, None, "2026-06-04 00:00"),
        (3, 5, None),
    ]
    assert rows(series.check_duplicate_keys(spark, data_dir)) == [
        (2, 1, june_date(1), 2, 1, 5, 5, False),
        (4, 1, june_date(1), 2, 2, 5, 5, True),
    ]


def test_quote_type_spreads(spark, tables):
    prices = {"oficial": 300, "blue": 400, "bolsa": 400, "cripto": 299, "turista": 900}
    data_dir = tables(quote_history=[make_quote(*item) for item in prices.items()])
    ranked = rows(
        quotes.quote_type_spreads(spark, data_dir), "casa", "spread_pct", "spread_rank"
    )
    assert ranked == [("blue", 33.33, 1), ("bolsa", 33.33, 1), ("cripto", -0.33, 3)]


def test_local_day_prices(spark, tables):
    evening_quotes = [
        make_quote("blue", 1, "2026-06-01 23:00"),
        make_quote("blue", 2, "2026-06-02 02:59", pull=2),
    ]
    data_dir = tables(
        markets=[(1, "Sur", "America/Argentina/Buenos_Aires")],
        quote_history=[
            *evening_quotes,
            make_quote("blue", 3, "2026-06-02 02:59", market=2),
        ],
    )
    assert rows(quotes.local_day_prices(spark, data_dir)) == [
        (1, "blue", june_date(1), 2, 2, 1),
        (2, "blue", june_date(2), 3, 1, 0),
    ]


def test_margins_and_bars(spark, tables):
    ticks = [
        ("10:00", 100, 98),
        ("10:00", 100, 98),
        ("11:00", 200, 202.5),
        ("12:00", 50, None),
    ]
    history = [
        make_quote("blue", sell, f"2026-06-01 {time}", buy) for time, sell, buy in ticks
    ]
    data_dir = tables(quote_history=history)
    margins = rows(quotes.buy_sell_margins(spark, data_dir))
    assert margins == [(1, "blue", june_date(1), 2, 1, -1.25, 2, 0.375)]
    (bar,) = rows(quotes.daily_quote_bars(spark, data_dir))
    assert bar == (
        1,
        "blue",
        june_date(1),
        3,
        100,
        50,
        50,
        200,
        approx(sqrt(5) * log(2)),
    )


def test_accepted_values(spark, tables):
    history = [make_quote(casa, 1) for casa in ("blue", None, "", "Blue", "Blue")]
    data_dir = tables(quote_history=[*history, make_quote("Blue", 1, pull=3, market=2)])
    assert rows(quotes.check_accepted_values(spark, data_dir)) == [
        ("", 1, 1, "2026-06-01 00:00", "2026-06-01 00:00"),
        ("Blue", 3, 2, "2026-06-01 00:00", "2026-06-03 00:00"),
    ]


def test_anomaly_episodes(spark, tables):
    # The mean is 1.5 and the standard deviation is 17.5.
    data_dir = tables(quote_history=daily_spreads(40, 50, -54, *[0] * 21))
    assert rows(spreads.anomaly_episodes(spark, data_dir)) == [
        (1, june_date(1), june_date(2), "high", 2, 50),
        (1, june_date(3), june_date(3), "low", 1, -54),
    ]


def test_robust_anomalies(spark, tables):
    data_dir = tables(quote_history=daily_spreads(1, 2, 4, 20))
    anomalies = rows(spreads.robust_spread_anomalies(spark, data_dir))
    assert anomalies == [(1, june_date(4), 20, 3, 1.5, approx(17 / (1.4826 * 1.5)))]


def test_spread_alerts(spark, tables):
    data_dir = tables(quote_history=daily_spreads(*[9, 11] * 10, 13, 12))
    alerts = rows(streams.stream_spread_alerts(spark, data_dir))
    assert alerts == [(1, 21, "2026-06-21 00:00", 13, 20, 10, approx(sqrt(20 / 19)))]
