"""Test approximations and models against exact values, known parameters and holdout data."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from datetime import date, datetime, timedelta
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotemill.learning import forecast, suspicion
from quotemill.learning.clusters import k_means
from quotemill.learning.garch import fit_garch
from quotemill.queries import inputs, quotes, quotes_sql, series, spreads, spreads_sql
from quotemill.queries.inputs_sql import DAY_VALUES_CTE
from quotemill.sources.scratch import ScratchSpace
from quotemill.sources.tables import SCHEMAS
from tests.helpers import assert_same_table, frame, rows, run_sql


@pytest.fixture(params=["sample_dir", "rough_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def within_cluster_sum_of_squares(points, labels):
    clusters = (points[labels == label] for label in set(labels))
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = (
        run_sql(quotes_sql.EXACT_DISTINCT_TICKS, data_dir).sort_by("period").to_pylist()
    )
    expected = [
        (period, count, *(pytest.approx(n, rel=0.05, abs=2) for n in distinct_counts))
        for period, count, *distinct_counts in map(dict.values, exact)
    ]
    assert rows(quotes.approx_distinct_ticks(spark, data_dir)) == expected


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    exact = (
        run_sql(spreads_sql.MONTHLY_PULL_SPREADS, data_dir).sort_by("month").to_pylist()
    )
    estimates = sorted(spreads.approx_spread_quantiles(spark, data_dir).collect())
    for (month, pull_count, *quantiles), expected in zip(estimates, exact, strict=True):
        assert (month, pull_count) == (expected["month"], len(expected["spreads"]))
        assert quantiles == sorted(quantiles)
        for prob, value in zip((0.05, 0.5, 0.95, 0.99), quantiles):
            assert (
                bisect_left(expected["spreads"], value)
                <= (prob + 0.005) * pull_count + 1
            )
            assert (
                bisect_right(expected["spreads"], value)
                >= (prob - 0.005) * pull_count - 1
            )


def test_every_holdout_day_has_a_finite_forecast(spark, data_dir):
    forecasts = spreads.spread_forecast(spark, data_dir).toArrow()
    expected = run_sql(spreads_sql.HELD_OUT_SPREADS, data_dir)
    assert_same_table(forecasts.drop_columns("forecast_pct"), expected)
    assert np.isfinite(forecasts["forecast_pct"].to_numpy()).all()


def test_forecast_beats_naive_baseline_with_and_without_outliers(spark, data_root):
    forecasts = spreads.spread_forecast(spark, str(data_root / "sf0.1"))
    outlier_markets = forecasts.where("abs(actual_pct - previous_pct) >= 50").select(
        "market_id"
    )
    for eval_df in (
        forecasts,
        forecasts.join(outlier_markets, "market_id", "left_anti"),
    ):
        metrics = forecast.evaluate_forecasts(eval_df)
        assert metrics.days > 2000
        assert metrics.model_error <= 0.9 * metrics.repeat_error


def test_saved_forecast_model_has_no_lookahead_leakage(spark, sample_dir, warehouse):
    spreads_df = inputs.read_day_spreads(spark, sample_dir)
    fitted_model = forecast.SpreadModel.fit(forecast.build_examples(spreads_df))
    fitted_model.save(warehouse.forecast_model)
    loaded_model = forecast.SpreadModel.load(warehouse.forecast_model)

    def collect_forecasts(model, df):
        examples_df = forecast.build_examples(df).where(
            F.col("fecha") <= date(2026, 6, 10)
        )
        return rows(model.forecast(examples_df), "market_id", "fecha", "forecast_pct")

    shock = F.when(F.col("fecha") >= date(2026, 6, 10), 25).otherwise(0)
    shocked_df = spreads_df.withColumn("spread_pct", F.col("spread_pct") + shock)
    assert collect_forecasts(loaded_model, shocked_df) == collect_forecasts(
        fitted_model, spreads_df
    )


def test_clusters_cover_all_markets_and_centroids_match_means(spark, data_dir):
    clustered = spreads.market_spread_clusters(spark, data_dir).toArrow()
    profiles = run_sql(spreads_sql.SPREAD_PROFILES, data_dir)
    assert_same_table(clustered.select(profiles.column_names), profiles)
    markets = clustered.to_pandas()
    features = ["median_spread", "mad"]
    assert set(markets["cluster"]) == set(
        range(min(4, len(markets.drop_duplicates(features))))
    )
    means = markets.groupby("cluster")[features].transform("mean")
    assert np.allclose(means, markets[["center_median", "center_mad"]])


def test_k_means_matches_brute_force_optimum(spark):
    points = np.random.default_rng(4).exponential(10, (7, 2))
    df = frame(
        spark, "n int, x double, y double", [(n, *p) for n, p in enumerate(points)]
    )
    labels = np.array(
        [label for _, label in rows(k_means(df, ["x", "y"], 3), "n", "cluster")]
    )
    min_cost = min(
        within_cluster_sum_of_squares(points, np.array(assignment))
        for assignment in product(range(3), repeat=7)
    )
    assert within_cluster_sum_of_squares(points, labels) == pytest.approx(min_cost)


def test_k_means_isolates_single_outlier_across_many_partitions(spark):
    x = F.when(F.col("id") == 0, 1e5).otherwise(F.col("id") % 3 * 50 + F.randn(1))
    points = spark.range(0, 9001, 1, 40).select(x.alias("x"), F.randn(2).alias("y"))
    cluster_sizes = k_means(points, ["x", "y"], 4).groupBy("cluster").count()
    assert rows(cluster_sizes, "count") == [(1,), (3000,), (3000,), (3000,)]


@pytest.mark.parametrize(
    ("values", "clusters"), [([], 0), ([0.1] * 3, 1), ([0.1, 0.1, 0.7], 2)]
)
def test_cluster_count_is_capped_at_distinct_point_count(spark, values, clusters):
    clustered = k_means(frame(spark, "x double", zip(values)), ["x"], 4)
    assert set(rows(clustered, "cluster")) == set(zip(range(clusters)))


def collect_garch_fits(spark, *price_histories):
    records = [
        (series_id, date(2015, 1, 1) + timedelta(days=n), f"{price:.4f}")
        for series_id, prices in enumerate(price_histories)
        for n, price in enumerate(prices)
    ]
    prices_df = frame(
        spark, "series_id bigint, fecha date, valor decimal(12,4)", records
    )
    return sorted(fit_garch(prices_df).collect())


def test_garch_recovers_known_parameters_despite_an_outlier(spark):
    omega, alpha, beta = 2e-6, 0.12, 0.83
    variance = omega / (1 - alpha - beta)
    prices = [1000.0]
    for shock in np.random.default_rng(5).standard_normal(4000):
        log_return = shock * variance**0.5
        prices.append(prices[-1] * np.exp(log_return))
        variance = omega + alpha * log_return**2 + beta * variance
    prices_with_outlier = [*prices[:100], 10 * prices[100], *prices[101:]]
    for fit in collect_garch_fits(spark, prices, prices_with_outlier):
        assert fit.returns == 4000
        assert (fit.alpha, fit.beta) == pytest.approx((alpha, beta), abs=0.03)
        assert fit.forecast_volatility == pytest.approx(
            (252 * variance) ** 0.5, rel=0.1
        )


def test_garch_handles_constant_and_short_series(spark):
    pegged, short, shortest = collect_garch_fits(
        spark, [7] * 50, [1, 1.1, 1.2], [1, 1.1], [5]
    )
    assert (pegged.returns, pegged.forecast_volatility, pegged.log_likelihood) == (
        49,
        0,
        None,
    )
    assert (short.returns, shortest.returns) == (2, 1)
    for fit in (short, shortest):
        assert fit.alpha > 0 and 0.05 < fit.forecast_volatility / 252**0.5 < 0.2


def test_garch_forecast_increases_with_last_return(spark):
    prices = list(100 * np.exp(np.random.default_rng(7).normal(0, 0.002, 200).cumsum()))
    fits = collect_garch_fits(
        spark, *([*prices, prices[-1] * factor] for factor in (1, 1.5, 3.9, 5))
    )
    forecasts = [fit.forecast_volatility for fit in fits]
    assert forecasts == sorted(forecasts)
    assert forecasts[-1] > 30 * forecasts[0]


def test_garch_fits_are_stationary_and_use_every_return(spark, data_dir):
    fits = series.garch_volatility_fit(spark, data_dir).toArrow()
    counts_sql = f"""
        WITH {DAY_VALUES_CTE} SELECT series_id, count(*) - 1 AS returns
        FROM day_values WHERE valor > 0 GROUP BY ALL HAVING count(*) > 1
    """
    assert_same_table(
        fits.select(["series_id", "returns"]), run_sql(counts_sql, data_dir)
    )
    fits = fits.to_pandas()
    assert np.isfinite(fits["forecast_volatility"]).all()
    assert (fits["alpha"] + fits["beta"]).between(0, 1, inclusive="neither").all()


def test_unsupervised_model_detects_typos_in_holdout_ticks(spark):
    # Inject synthetic typos: a misplaced decimal point, a zero and a flipped sign.
    rng, records = np.random.default_rng(6), []
    typos = {
        (50, "blue"): 10,
        (900, "blue"): 10,
        (930, "oficial"): 0,
        (960, "bolsa"): -1,
    }
    for pull_id, base_rate in enumerate(
        1000 * np.exp(rng.normal(0, 0.002, 1000).cumsum())
    ):
        ts = datetime(2026, 1, 1) + timedelta(hours=4 * pull_id)
        for casa, premium in {"oficial": 1, "bolsa": 1.3, "blue": 1.4}.items():
            sell = base_rate * premium * rng.normal(1, 0.003)
            buy = sell * rng.normal(0.98, 0.002)
            reported_sell = sell * typos.get((pull_id, casa), 1)
            records.append(
                (pull_id, 1, ts, casa, f"{buy:.2f}", f"{reported_sell:.2f}", ts)
            )
    history_df = frame(spark, SCHEMAS["quote_history"], records)
    features_df = suspicion.tick_features(history_df, ScratchSpace(spark))
    is_holdout = F.expr("fecha_utc >= TIMESTAMP '2026-05-15 00:00:00Z'")
    model = suspicion.train(features_df.where(~is_holdout))
    ranked = (
        suspicion.score(features_df.where(is_holdout), model)
        .sort(F.desc("score"))
        .collect()
    )
    assert all(
        tick.is_suspicious and not 500 < tick.venta < 2000 for tick in ranked[:3]
    )
    assert sum(tick.is_suspicious for tick in ranked[3:]) <= 0.02 * len(ranked)


def test_every_priced_tick_has_one_finite_score(spark, data_dir):
    scored = quotes.learned_quote_anomalies(spark, data_dir).toArrow()
    priced_ticks_sql = f"""
        SELECT market_id, casa, fecha_utc, venta FROM ({quotes_sql.FILL_TICK_GAPS})
        WHERE venta IS NOT NULL AND NOT venta_is_filled
    """
    expected = run_sql(priced_ticks_sql, data_dir)
    assert_same_table(scored.select(expected.column_names), expected)
    assert np.isfinite(scored["score"].to_numpy()).all()
