"""Test column expressions with boundary values and edge cases."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta
from itertools import product
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from quotemill.functions import clock, readers
from quotemill.functions.documents import (
    allow_duplicate_keys,
    contains_fragment,
    is_json,
)
from quotemill.functions.prices import percent_change
from tests.helpers import evaluate


def assert_maps(spark, build_expr, expected):
    expr = build_expr("text")
    column = F.expr(expr) if isinstance(expr, str) else expr
    results = evaluate(spark, column, "text string", zip(expected))
    assert dict(zip(expected, results)) == expected


def generate_string_combinations(*parts):
    return ["".join(combination) for combination in product(*parts)]


YEARS = ["0000", "0001", "1582", "1900", "2024", "2026", "9999"]
TWO_DIGIT_STRINGS = [f"{number:02}" for number in range(33)]
BOUNDARY_INPUTS = {
    readers.read_price: generate_string_combinations(
        ["", "-"],
        ["0", "007", "9" * 7, "99999998", "9" * 8, "100000000"],
        ["", ".5", ".99995", "." + "9" * 20, "." + "0" * 20, "." + "9" * 60, "e9"],
    ),
    readers.read_iso_date: generate_string_combinations(
        YEARS, "-", TWO_DIGIT_STRINGS[:14], "-", TWO_DIGIT_STRINGS
    ),
    readers.read_day_first_date: generate_string_combinations(
        TWO_DIGIT_STRINGS, "/", TWO_DIGIT_STRINGS[:14], "/", YEARS
    ),
    readers.read_instant: generate_string_combinations(
        ["0001-01-01T", "2026-02-29T", "2026-09-27T", "9999-12-31T"],
        ["00:00", "02:30", "23:59", "23:60", "24:00"],
        ["", ":59", ":60", ":00.5", ":59.999999999", ".5"],
        ["", "Z", "+14:59", "-14:59", "-00:00", "+19:00", "+01:60"],
    ),
}


@pytest.mark.parametrize("reader", BOUNDARY_INPUTS)
def test_strings_matching_valid_pattern_are_parseable(spark, reader):
    matches_pattern = F.col("text").rlike(rf"\A{readers.get_valid_pattern(reader)}\z")
    is_unparseable = F.when(
        matches_pattern, F.expr(readers.is_unparseable("text", reader))
    )
    results = evaluate(
        spark, is_unparseable, "text string", zip(BOUNDARY_INPUTS[reader])
    )
    assert set(results) == {None, False}


def test_parses_prices(spark):
    valid = {" 17.5 ": 17.5, "+.5": 0.5, "5.": 5, "-1.5e+2": -150, "1e-9": 0}
    rounded = {"1.00005": 1.0001, "-1.00005": -1.0001, "99999999.99994": 99999999.9999}
    invalid = [
        "99999999.99995",
        "17,50",
        "",
        "N/E",
        "NaN",
        "1e999999999",
        "1 2",
        "١٢",
        None,
    ]
    assert_maps(spark, readers.read_price, valid | rounded | dict.fromkeys(invalid))


def test_parses_prices_with_extreme_exponents(spark):
    zeros = dict.fromkeys(
        ["0e50", "1e-99999", "-0.0E+99999999999", "1e-99999999999"], 0
    )
    scaled = {f"0.{'0' * 10_000}25e10002": 25, "5e-5": 0.0001, "1e99999999999": None}
    assert_maps(spark, readers.read_price, zeros | scaled)


def test_parses_integers(spark):
    invalid = dict.fromkeys(["2147483648", "4.5", "cuatro", ""])
    assert_maps(spark, readers.read_int, {"4": 4, " -7 ": -7} | invalid)


def test_parses_iso_dates(spark):
    invalid = dict.fromkeys(
        ["2026-02-29", "2026-6-1", "2026", "2026-06-01T10:00", "0000-01-01"]
    )
    assert_maps(spark, readers.read_iso_date, {"2024-02-29": "2024-02-29"} | invalid)


def test_parses_day_first_dates(spark):
    valid = {"1/6/2026": "2026-06-01", "26/06/2026": "2026-06-26"}
    invalid = dict.fromkeys(
        ["31/02/2026", "2026/06/01", "1/6/26", "1/6/2026 ", "6/13/2026"]
    )
    assert_maps(spark, readers.read_day_first_date, valid | invalid)


def test_parses_timestamps(spark):
    valid = {
        "2026-06-26T18:00:00.000Z": "2026-06-26 18:00",
        "2026-06-26T22:30:00-03:00": "2026-06-27 01:30",
        "2026-06-26T18:00:00.25": "2026-06-26 18:00:00.250000",
        "2026-06-26T18:05+0100": "2026-06-26 17:05",
    }
    invalid = dict.fromkeys(
        ["2026-06-26", "2026-06-31T10:00:00Z", "2026-06-26T25:00:00", "now"]
    )
    assert_maps(spark, readers.read_instant, valid | invalid)


def test_parses_file_name_timestamps(spark):
    valid = {"tipo_cambio_20260601_235959.json": "2026-06-01 23:59:59"}
    out_of_range = ["a_20260231_100000.json", "a_20260601_250000.json"]
    unmatched = ["a_20260601_100000.json.tmp", "a.json", "2026-06-01T10:00:00Z", None]
    assert_maps(
        spark, readers.read_file_stamp, valid | dict.fromkeys(out_of_range + unmatched)
    )


def test_json_validity(spark):
    # The malformed inputs are synthetic.
    valid = [
        "null",
        " 1 ",
        '"a"',
        '{"a": 1, "a": 2}',
        "[\n]",
        "1e400",
        '"it\'s \\u00e9"',
    ]
    malformed = ["", " ", '{"a":', "{} {}", "1]", "1}", '1, "b": 2', "[1] x", None]
    nonstandard = [
        "{'a': 1}",
        "NaN",
        "[Infinity]",
        "[1,]",
        "01",
        '"a\tb"',
        '"\\x"',
        "{a: 1}",
        "/**/1",
    ]
    expected = dict.fromkeys(valid, True) | dict.fromkeys(
        malformed + nonstandard, False
    )
    assert_maps(spark, is_json, expected)


def test_json_validation_handles_deep_nesting_and_large_values(spark):
    valid = ["[" * 50_000 + "]" * 50_000, "9" * 1001, '{"a":' * 1200 + "1" + "}" * 1200]
    malformed = [
        "[" * 1200 + "]" * 1199,
        "[" * 1200 + "1,]" + "]" * 1199,
        "1, 2",
        '1], "a": [2',
    ]
    assert_maps(
        spark, is_json, dict.fromkeys(valid, True) | dict.fromkeys(malformed, False)
    )
    large_json_df = spark.range(1).selectExpr(
        """'"' || repeat('a', 21000000 + int(id)) || '"' AS t"""
    )
    assert large_json_df.filter(is_json("t")).count() == 1


@pytest.mark.parametrize(
    ("fragment", "containing", "others"),
    [
        (
            '[{"casa": "blue", "venta": null}]',
            ['[1, {"venta": null, "x": 2, "casa": "\\u0062lue"}]'],
            ['[{"casa": "blue"}, {"venta": null}]', '{"casa": "blue", "venta": null}'],
        ),
        (
            '{"a": 1.50}',
            ['{"a": 1.5}', '{"a": 15e-1}'],
            ['{"a": "1.5"}', '{"a": [1.5]}'],
        ),
        (
            '{"a": true}',
            ['{"a": 0, "a": true}'],
            ['{"a": true, "a": 0}', '{"a": true} x'],
        ),
        ("[[2], 1]", ["[1, 1, [3, 2]]"], ["[1, 2]", "[[2]]"]),
        ("[1]", ["[" * 1200 + "]" * 1199 + ", 1]"], ["[" * 1200 + "1" + "]" * 1200]),
        ("{}", ['{"a": 1}'], ["[]", "null"]),
    ],
)
def test_json_containment(spark, fragment, containing, others):
    allow_duplicate_keys(spark)
    expected = dict.fromkeys(containing, True) | dict.fromkeys(others, False)
    assert_maps(spark, lambda col_name: contains_fragment(col_name, fragment), expected)


def test_only_iana_names_are_valid_timezones(spark):
    valid = ["America/Havana", "UTC", "Etc/GMT+3"]
    invalid = [
        "america/havana",
        "America/Nowhere",
        "+03:00",
        "PST",
        "UTC+1",
        " UTC",
        "",
        None,
    ]
    expected = dict(zip(valid, valid)) | dict.fromkeys(invalid)
    assert_maps(spark, lambda _: clock.valid_timezone_or_null("text"), expected)


def test_converts_local_time_to_utc_across_dst_transitions(spark):
    zones = [
        "America/Havana",
        "America/Santiago",
        "Europe/Madrid",
        "Australia/Lord_Howe",
    ]
    days = [date(2025, 1, 1) + timedelta(days=offset) for offset in range(365)]
    cases = [
        (d, minute, zone)
        for zone in zones
        for d in days
        for minute in (0, 105, 135, 1410)
    ]

    def resolve_to_latest_utc(day, minute, zone):
        local_dt = datetime(
            *day.timetuple()[:3], *divmod(minute, 60), tzinfo=ZoneInfo(zone)
        )
        return f"{max(local_dt.replace(fold=fold).astimezone(UTC) for fold in (0, 1)):%F %R}"

    utc_timestamp = F.expr(clock.wall_clock_to_utc("day", "minute", "zone"))
    results = evaluate(spark, utc_timestamp, "day date, minute int, zone string", cases)
    assert results == [resolve_to_latest_utc(*case) for case in cases]


def test_dates_and_formatted_timestamps_use_utc(spark):
    timestamps = [("2026-06-30 23:59:59.999999",), ("1969-12-31 23:59:59.5",)]
    dates = evaluate(spark, clock.utc_day(F.col("at")), "at timestamp", timestamps)
    formatted = evaluate(
        spark, clock.format_utc_timestamp(F.col("at")), "at timestamp", timestamps
    )
    assert dates == ["2026-06-30", "1969-12-31"]
    assert formatted == ["20260630_235959", "19691231_235959"]


def test_spreads_round_half_away_from_zero(spark):
    cases = [
        (102.345, 100),
        (97.655, 100),
        (5, 0),
        (None, 1),
        (-3, -2),
        (99999999, "0.0001"),
    ]
    spread = percent_change(F.col("price"), F.col("base"))
    results = evaluate(spark, spread, "price decimal(12,4), base decimal(12,4)", cases)
    assert results == [2.35, -2.35, None, None, 50, 99999998999900]
