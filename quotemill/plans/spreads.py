"""Statistics and anomaly detection for the spread of the parallel over the official quote.

``spreads`` is the output of ``day_spreads``: one row per market and day, so the size of a market's
window partition is bounded by the date range.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quotemill.functions.clock import utc_month
from quotemill.functions.moments import Moments, scaled_covariance
from quotemill.functions.prices import percent_change
from quotemill.operators import outliers
from quotemill.operators.medians import with_median_and_mad
from quotemill.plans.marts import DAY_KEY, SIGMAS
from quotemill.plans.quotes import day_prices

MARKET_KEY = ["market_id"]
_SPREAD_QUOTE_TYPES = ("blue", "oficial")
_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def day_spreads(quotes: DataFrame) -> DataFrame:
    """Compute ``spread_pct`` for each market and day that has both prices."""
    prices = day_prices(
        quotes.filter(F.col("casa").isin(*_SPREAD_QUOTE_TYPES)), _SPREAD_QUOTE_TYPES
    )
    return _with_spread(prices).select(*DAY_KEY, "spread_pct")


def pull_spreads(quotes: DataFrame) -> DataFrame:
    """Compute ``spread_pct`` for each pull, using its maximum sell price for each quote type."""
    key_cols = ["market_id", "raw_id", "ingested_at"]
    prices = (
        quotes.filter(F.col("casa").isin(*_SPREAD_QUOTE_TYPES))
        .groupBy(*key_cols)
        .agg(
            *(
                F.max(F.when(F.col("casa") == casa, F.col("venta"))).alias(casa)
                for casa in _SPREAD_QUOTE_TYPES
            )
        )
    )
    return _with_spread(prices).select(*key_cols, "spread_pct")


def summarise_spreads(spreads: DataFrame, sigmas: float = SIGMAS) -> DataFrame:
    """Compute each market's min, max, mean, standard deviation and anomaly check bounds."""
    moments = Moments.named("history")
    totals = spreads.groupBy(*MARKET_KEY).agg(
        F.min("spread_pct").alias("min_spread"),
        F.max("spread_pct").alias("max_spread"),
        *Moments.of(F.col("spread_pct")).summed().aliased("history"),
    )
    return totals.select(
        "market_id",
        moments.count.alias("days"),
        "min_spread",
        "max_spread",
        moments.mean.alias("media"),
        moments.sigma.alias("sigma"),
    ).withColumns(
        {
            "lower_bound": F.col("media") - sigmas * F.col("sigma"),
            "upper_bound": F.col("media") + sigmas * F.col("sigma"),
        }
    )


def trailing_anomalies(
    spreads: DataFrame,
    sigmas: float = SIGMAS,
    window_days: int = 30,
    min_days: int = 10,
) -> DataFrame:
    """Test every spread against a trailing window of earlier days, avoiding look-ahead bias."""
    return outliers.with_trailing_sigma_test(
        spreads,
        MARKET_KEY,
        "fecha",
        "spread_pct",
        sigmas=sigmas,
        window_days=window_days,
        min_days=min_days,
    )


def robust_anomalies(spreads: DataFrame, sigmas: float = SIGMAS) -> DataFrame:
    """Find outliers relative to the market's median, which is robust to a single mistyped price."""
    anomalies = outliers.find_robust_outliers(spreads, MARKET_KEY, "spread_pct", sigmas)
    return anomalies.withColumnRenamed("median", "median_spread")


def clipped_bounds(spreads: DataFrame, sigmas: float = SIGMAS) -> DataFrame:
    """Compute each market's normal range from its sigma-clipped mean and standard deviation."""
    return outliers.sigma_clip(spreads, MARKET_KEY, "spread_pct", sigmas)


def level_shifts(
    spreads: DataFrame, config: outliers.CusumConfig = outliers.CusumConfig()
) -> DataFrame:
    """Detect the days on which a market's spread had a persistent level shift, using CUSUM."""
    return outliers.detect_level_shifts(
        spreads, MARKET_KEY, "fecha", "spread_pct", config
    )


def anomaly_episodes(spreads: DataFrame, sigmas: float = SIGMAS) -> DataFrame:
    """Return one row per run of consecutive anomalies on the same side (high or low)."""
    flagged = outliers.with_sigma_test(spreads, MARKET_KEY, "spread_pct", sigmas)
    side_changed = ~F.col("side").eqNullSafe(F.lag("side").over(_market_window()))
    peak = F.when(F.col("side") == "high", F.max("spread_pct")).otherwise(
        F.min("spread_pct")
    )
    episodes = (
        flagged.withColumn("turns", side_changed)
        .withColumn("run", F.count_if("turns").over(_market_window()))
        .filter(F.col("side").isNotNull())
        .groupBy("market_id", "run", "side")
        .agg(
            F.min("fecha").alias("first_day"),
            F.max("fecha").alias("last_day"),
            F.count("*").alias("days"),
            peak.alias("peak_spread"),
        )
    )
    return episodes.select(
        "market_id", "first_day", "last_day", "side", "days", "peak_spread"
    )


def top_moves(spreads: DataFrame, top_n: int = 10, max_gap_days: int = 4) -> DataFrame:
    """Return each month's ``top_n`` largest changes between consecutive spreads, across markets.

    Spark applies the limit in every task before the shuffle, so no task receives a whole month.
    """
    moves = (
        _with_previous(spreads)
        .filter(F.col("days_since") <= max_gap_days)
        .withColumn("month", F.trunc("fecha", "month"))
        .withColumn("move_points", F.col("spread_pct") - F.col("previous_pct"))
    )
    rank_window = Window.partitionBy("month").orderBy(
        F.abs("move_points").desc(), *DAY_KEY
    )
    ranked = moves.withColumn("position", F.row_number().over(rank_window))
    return ranked.filter(F.col("position") <= top_n).select(
        "month", "position", *DAY_KEY, "spread_pct", "previous_pct", "move_points"
    )


def monthly_quantiles(pulls: DataFrame) -> DataFrame:
    """Compute approximate quantiles of per-pull spreads by load month, across all markets."""
    estimates = F.percentile_approx(
        "spread_pct", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    # The sketch stores doubles, so clamp to the month's min and max in case of rounding error.
    quantiles = (
        F.greatest(
            F.min("spread_pct"), F.least(F.max("spread_pct"), estimates[i])
        ).alias(name)
        for i, name in enumerate(_QUANTILES)
    )
    month = utc_month(F.col("ingested_at")).alias("month")
    return pulls.groupBy(month).agg(F.count("*").alias("pulls"), *quantiles)


def fit_mean_reversion(spreads: DataFrame, min_pairs: int = 10) -> DataFrame:
    """Fit an AR(1) model to each market's daily spreads by least squares.

    A slope between 0 and 1 means that the spread reverts to ``long_run_spread`` with a half-life of
    ``half_life_days``. The sums are exact, so a slope of exactly 0 or 1 is detected reliably.
    """
    previous = Moments.of(F.col("previous_pct"))
    current = Moments.of(F.col("spread_pct"))
    sums = (
        _with_previous(spreads)
        .filter(F.col("days_since") == 1)
        .groupBy(*MARKET_KEY)
        .agg(
            *previous.summed().aliased("x"),
            *current.summed().aliased("y"),
            F.sum(previous.total * current.total).alias("products"),
        )
    )
    x = Moments.named("x")
    y = Moments.named("y")
    slope = F.col("slope")
    is_mean_reverting = (slope > 0) & (slope < 1)
    return (
        sums.filter((x.count >= min_pairs) & (x.scatter > 0))
        .withColumn(
            "slope",
            scaled_covariance(x.count, x.total, y.total, F.col("products")) / x.scatter,
        )
        .withColumn("intercept", y.mean - slope * x.mean)
        .select("market_id", x.count.alias("pairs"), "intercept", "slope")
        .withColumn(
            "long_run_spread",
            F.when(is_mean_reverting, F.col("intercept") / (1 - slope)),
        )
        .withColumn(
            "half_life_days", F.when(is_mean_reverting, log(0.5) / F.log(slope))
        )
    )


def profiles(spreads: DataFrame, min_days: int = 10) -> DataFrame:
    """Compute each market's ``median_spread`` and median absolute deviation (``mad``)."""
    return (
        with_median_and_mad(spreads, MARKET_KEY, "spread_pct")
        .groupBy("market_id", "median", "mad")
        .count()
        .filter(F.col("count") >= min_days)
        .select(
            "market_id",
            (F.col("median") / 100).alias("median_spread"),
            (F.col("mad") / 100).alias("mad"),
        )
    )


def _with_spread(prices: DataFrame) -> DataFrame:
    blue, official = F.col("blue"), F.col("oficial")
    valid_prices = prices.filter(blue.isNotNull() & (official != 0))
    return valid_prices.withColumn("spread_pct", percent_change(blue, official))


def _market_window() -> WindowSpec:
    return Window.partitionBy(*MARKET_KEY).orderBy("fecha")


def _with_previous(spreads: DataFrame) -> DataFrame:
    lag_cols: dict[str, Column] = {
        "previous_pct": F.lag("spread_pct").over(_market_window()),
        "days_since": F.datediff("fecha", F.lag("fecha").over(_market_window())),
    }
    return spreads.withColumns(lag_cols)
