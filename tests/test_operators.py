"""Test the generic operators against brute-force reference implementations in plain Python."""

from __future__ import annotations

import statistics
from datetime import date, timedelta
from itertools import accumulate, combinations, groupby
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quotemill.operators import checks, outliers
from quotemill.operators.calendar import forward_fill
from quotemill.operators.changes import diff_rows
from quotemill.operators.correlation import correlate_within_groups
from quotemill.operators.latest import latest_by
from quotemill.operators.ordering import Ordering, lead, last_non_null, lag, running_sum
from quotemill.operators.partitioning import join_dimension
from quotemill.operators.runs import find_equal_runs
from quotemill.operators.smoothing import with_ewma
from tests.helpers import frame, get_physical_plan, rows


def day(offset):
    return date(2026, 1, 1) + timedelta(days=offset)


def make_daily_df(spark, **histories):
    records = [
        (key, day(n), x)
        for key, values in histories.items()
        for n, x in enumerate(values)
    ]
    return frame(spark, "key string, day date, x decimal(20,2)", records)


def test_latest_by_returns_whole_row_and_aggregates_before_shuffle(spark):
    records = [("a", 2, None, 1), ("a", 1, 9, 9), ("b", 1, None, 5), ("b", 1, 3, 0)]
    df = frame(spark, "key string, at int, x int, y int", records * 2)
    latest_df = latest_by(df, ["key"], ["at"], copies=F.count("*"))
    assert "partial_max" in get_physical_plan(latest_df)
    assert rows(latest_df) == [("a", 2, None, 1, 4), ("b", 1, 3, 0, 4)]


@pytest.mark.usefixtures("as_if_huge")
def test_block_scan_of_skewed_key_matches_single_window(spark):
    rng = Random(1)
    histories = {
        key: [rng.randrange(9) if rng.random() < 0.02 else None for _ in range(length)]
        for key, length in {None: 100, 1: 1500, 2: 1, 3: 5}.items()
    }
    records = [
        (key, at, x) for key, values in histories.items() for at, x in enumerate(values)
    ]
    df = frame(spark, "key int, at int, x int", rng.sample(records, len(records)))
    ordering = Ordering(df, ["key"], ["at"])
    x = F.col("x")
    assert set(ordering.cuts["key"].to_pylist()) == {1}
    assert len(ordering.cuts) > 8

    expected = []
    for values in histories.values():
        filled = accumulate(
            values, lambda last, value: last if value is None else value
        )
        sums = accumulate(value or 0 for value in values)
        expected += zip([None, *values], [*values[1:], None], filled, sums)
    scanned_df = ordering.scan(
        df, a=lag(x), b=lead(x), c=last_non_null(x), d=running_sum(x)
    )
    assert rows(scanned_df) == [
        record + scans for record, scans in zip(records, expected)
    ]


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("min_length", [1, 3])
def test_find_equal_runs_merges_runs_across_blocks(spark, min_length):
    rng = Random(7)
    lengths = [1, 1, 2, 3] * 40 + [700] + [1, 2, 40] * 10
    values = [x for length in lengths for x in [rng.choice([None, 1, 2])] * length]
    df = frame(
        spark, "key int, at int, x int", [(1, *pair) for pair in enumerate(values)]
    )
    runs_df = find_equal_runs(df, Ordering(df, ["key"], ["at"]), "x", min_length)
    spans = [
        (list(run), x) for x, run in groupby(range(len(values)), values.__getitem__)
    ]
    expected = [
        (span[0], span[-1], len(span), x)
        for span, x in spans
        if len(span) >= min_length
    ]
    assert (
        rows(runs_df.selectExpr("first.at AS a", "last.at AS b", "length", "x"))
        == expected
    )


def test_scan_handles_large_number_of_block_boundaries(spark):
    df = spark.range(0, 100_000, 1000).select(
        F.lit(1).alias("key"), F.col("id").alias("at")
    )
    ordering = Ordering(df, ["key"], ["at"])
    ordering.cuts = pa.table({"key": [1] * 60_000, "at": range(60_000)})
    scanned_df = ordering.scan(df, before=lag(F.col("at")))
    assert (
        rows(scanned_df.selectExpr("at - before AS step")) == [(None,)] + [(1000,)] * 99
    )


def test_scan_uses_plain_window_without_skew(spark):
    df = frame(spark, "key int, at int", [(1, 1), (1, 2)])
    scanned_df = Ordering(df, ["key"], ["at"]).scan(df, before=lag(F.col("at")))
    assert "Join" not in get_physical_plan(scanned_df)


@pytest.mark.usefixtures("as_if_huge")
def test_large_dimension_uses_salted_join(spark):
    fact_df = spark.range(600).select(
        "id", F.greatest(F.col("id") - 200, F.lit(0)).alias("key")
    )
    dim_df = spark.range(300).select(
        F.col("id").alias("key"), (-F.col("id")).alias("label")
    )
    joined_df = join_dimension(fact_df, dim_df, ["key"])
    assert "_salt" in get_physical_plan(joined_df)
    expected = [(n, -max(n - 200, 0) if n < 500 else None) for n in range(600)]
    assert rows(joined_df, "id", "label") == expected


@pytest.mark.parametrize(
    ("max_gap", "expected"),
    [(0, [None, 1, None, None]), (1, [None, 1, 1, None]), (None, [None, 1, 1, 1])],
)
def test_forward_fill_respects_max_gap(spark, max_gap, expected):
    df = make_daily_df(spark, a=[None, 1, None, None, 9], b=[None]).filter(
        F.col("day") != day(2)
    )
    filled_df = forward_fill(df, ["key"], "day", ["x"], end=day(3), max_gap=max_gap)
    assert [x for _, _, x in rows(filled_df, "key", "day", "x")] == expected + [
        None
    ] * 4


def test_boundary_values_and_constant_series_are_not_outliers(spark):
    df = make_daily_df(
        spark,
        on_bound=[0.1] * 7 + [0.3, -0.1],
        beyond=[0.1] * 8 + [0.3, -0.1],
        constant=[33.33] * 7,
        single=[5],
        huge=[0] * 9 + [99999999999999.99],
    )
    flagged_df = outliers.with_sigma_test(df, ["key"], "x", 2).filter(
        "side IS NOT NULL"
    )
    assert rows(flagged_df, "key", "side") == [
        ("beyond", "high"),
        ("beyond", "low"),
        ("huge", "high"),
    ]


def test_sigma_clip_iterates_until_convergence(spark):
    values, passes = [0, 1] * 5 + [3**power for power in range(2, 25)], 0
    df = make_daily_df(spark, a=values)
    while True:
        mean, sigma = statistics.mean(values), statistics.stdev(values)
        inliers = [x for x in values if abs(x - mean) <= 2 * sigma]
        if inliers == values:
            break
        values, passes = inliers, passes + 1
    assert passes > 20
    expected = (
        "a",
        passes,
        len(values),
        33 - len(values),
        pytest.approx(mean),
        pytest.approx(sigma),
    )
    assert rows(outliers.sigma_clip(df, ["key"], "x", 2)) == [expected]


def test_detect_level_shifts_ignores_single_spike(spark):
    df = make_daily_df(
        spark, typo=[50, 50, 5000, 50, 50], shift=[50, 70, 70, 71, 71, 50, 50, 50]
    )
    assert rows(
        outliers.detect_level_shifts(df, ["key"], "day", "x", outliers.CusumConfig())
    ) == [
        ("shift", "2026-01-04", "up", 50, 71),
        ("shift", "2026-01-08", "down", 71, 50),
    ]


def test_ewma_matches_recursive_formula_on_long_series(spark):
    rng = Random(2)
    values = [1000] + [0] * 400 + [rng.randrange(100) for _ in range(1200)]
    x = F.col("x").cast("double")
    ewma_df = with_ewma(
        make_daily_df(spark, a=values), ["key"], "day", x, decay=0.5, name="smooth"
    )
    expected = list(accumulate(values, lambda acc, value: (acc + value) / 2))
    assert [s for _, s in rows(ewma_df, "day", "smooth")] == pytest.approx(
        expected, 1e-9, 0
    )


def test_correlations_match_reference_across_tiles(spark):
    rng = Random(3)
    histories = {
        m: {n: rng.random() for n in rng.sample(range(30), 18)} for m in range(12)
    }
    histories[0] = dict.fromkeys(range(30), 0.1)
    histories[1] = {n: 1000 + x / 1000 for n, x in histories[2].items()}
    records = [
        (m, day(n), x) for m, history in histories.items() for n, x in history.items()
    ]
    values_df = frame(spark, "member bigint, day date, value double", records)
    members_df = frame(
        spark, "member bigint, group bigint", [(m, m // 10) for m in histories]
    )

    expected = []
    for a, b in combinations(histories, 2):
        common_days = sorted(histories[a].keys() & histories[b].keys())
        if a // 10 == b // 10 and len(common_days) >= 11:
            pair = ([histories[member][n] for n in common_days] for member in (a, b))
            correlation = (
                pytest.approx(statistics.correlation(*pair), abs=1e-8) if a else None
            )
            expected.append((a, b, a // 10, len(common_days), correlation))
    assert (
        rows(correlate_within_groups(values_df, members_df, min_days=11, tile_size=3))
        == expected
    )


def test_checks_count_null_rows_invalid_values_and_duplicates(spark):
    records = [
        (1, "a"),
        (1, "x"),
        (1, "x"),
        (1, "x"),
        (1, "A"),
        (1, None),
        (1, None),
        (2, "a"),
    ]
    suite = checks.Suite(
        "model",
        frame(spark, "market int, kind string", records),
        [
            checks.not_null("kind", severity=checks.WARN),
            checks.unique("kind"),
            checks.accepted_values("kind", ["a"]),
        ],
    )
    report_df = checks.run_checks(
        [suite], frame(spark, "market int", [(1,), (2,), (3,)])
    )
    assert rows(report_df.filter("market = 1"), "test", "failures", "status") == [
        ("accepted_values", 2, "error"),
        ("not_null", 2, "warn"),
        ("unique", 1, "error"),
    ]
    assert rows(report_df.filter("market > 1"), "status") == [("pass",)] * 6


def test_diff_rows_uses_null_safe_equality(spark):
    old_df = frame(spark, "key int, x int", [(1, None), (2, None), (3, 3)])
    new_df = frame(spark, "key int, x int", [(1, None), (2, 2), (4, None)])
    assert rows(diff_rows(old_df, new_df, ["key"])) == [
        (2, 2, "update"),
        (3, None, "delete"),
        (4, None, "insert"),
    ]
