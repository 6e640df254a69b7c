"""Log returns, volatility and correlations of daily series."""

from __future__ import annotations

from math import sqrt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.prices import TRADING_DAYS, log_return
from quotemill.operators.correlation import correlate_within_groups
from quotemill.operators.smoothing import with_ewma
from quotemill.plans.marts import SIGMAS
from quotemill.plans.series import SERIES_KEY


def returns(daily_df: DataFrame) -> DataFrame:
    """Compute ``log_return`` between consecutive positive values per series, across any gap."""
    date_window = Window.partitionBy(*SERIES_KEY).orderBy("fecha")
    lagged_df = daily_df.filter(F.col("valor") > 0).withColumns(
        {
            f"previous_{name}": F.lag(name).over(date_window)
            for name in ("fecha", "valor")
        }
    )
    return lagged_df.filter(F.col("previous_valor").isNotNull()).withColumn(
        "log_return", log_return(F.col("valor"), F.col("previous_valor"))
    )


def rolling_volatility(daily_df: DataFrame, window: int = 20) -> DataFrame:
    """Compute the annualised sample stddev of the last ``window`` returns, or null if fewer."""
    date_window = Window.partitionBy(*SERIES_KEY).orderBy("fecha")
    stddev = F.stddev_samp("log_return").over(date_window.rowsBetween(1 - window, 0))
    volatility = F.when(
        F.row_number().over(date_window) >= window, stddev * sqrt(TRADING_DAYS)
    )
    return returns(daily_df).select(
        "series_id", "fecha", "log_return", volatility.alias("volatility")
    )


def ewma_volatility(daily_df: DataFrame, decay: float = 0.94) -> DataFrame:
    """Compute annualised volatility from the EWMA of squared returns."""
    squared_return = F.col("log_return") * F.col("log_return")
    variance_df = with_ewma(
        returns(daily_df),
        SERIES_KEY,
        "fecha",
        squared_return,
        decay=decay,
        name="variance",
    )
    volatility = F.sqrt(TRADING_DAYS * F.col("variance"))
    return variance_df.select("series_id", "fecha", volatility.alias("volatility"))


def detect_jumps(
    daily_df: DataFrame, sigmas: float = SIGMAS, min_returns: int = 20
) -> DataFrame:
    """Find days whose return has an absolute z-score above ``sigmas`` within its series."""
    series_window = Window.partitionBy(*SERIES_KEY)
    demeaned_return = F.col("log_return") - F.avg("log_return").over(series_window)
    z_score = F.try_divide(
        demeaned_return, F.stddev_samp("log_return").over(series_window)
    )
    has_min_returns = F.count("*").over(series_window) >= min_returns
    scored_df = returns(daily_df).withColumn("score", F.when(has_min_returns, z_score))
    return scored_df.filter(F.abs("score") > sigmas).select(
        "series_id", "fecha", "valor", "previous_valor", "score"
    )


def market_correlations(
    daily_df: DataFrame, series_info_df: DataFrame, min_days: int = 20
) -> DataFrame:
    """Compute pairwise correlations of one-day returns between the series in each market."""
    one_day_returns_df = returns(daily_df).filter(
        F.datediff("fecha", "previous_fecha") == 1
    )
    pairs_df = correlate_within_groups(
        one_day_returns_df.select("series_id", "fecha", "log_return").toDF(
            "member", "day", "value"
        ),
        series_info_df.select("series_id", "market_id").toDF("member", "group"),
        min_days=min_days,
    )
    return pairs_df.toDF(
        "series_a", "series_b", "market_id", "days", "correlation"
    ).withColumn("correlation", F.round("correlation", 6))
