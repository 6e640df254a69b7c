"""Queries on the spread between the parallel and official quotes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.jobs.models import backtest_forecast
from quotemill.learning.clusters import k_means
from quotemill.plans import spreads
from quotemill.queries import inputs
from quotemill.sources.warehouse import Warehouse


def spread_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min, max, mean, standard deviation and two-sigma bounds of daily spreads.

    There is one row per market. The bounds show where alerts would trigger.
    """
    return spreads.summarise_spreads(inputs.read_day_spreads(spark, data_dir))


def trailing_spread_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every daily spread with an anomaly flag based on the preceding 30 days.

    There is no look-ahead, so the flag matches that day's alert and later days cannot change it.
    """
    return spreads.trailing_anomalies(inputs.read_day_spreads(spark, data_dir))


def robust_spread_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily spreads that are outliers relative to their market's median.

    Uses the median absolute deviation (MAD), because a single bad value can inflate the standard
    deviation enough to mask other outliers.
    """
    return spreads.robust_anomalies(inputs.read_day_spreads(spark, data_dir))


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each market's consecutive high or low spread anomalies into one row per episode.

    A ten-day episode then produces one alert instead of ten.
    """
    return spreads.anomaly_episodes(inputs.read_day_spreads(spark, data_dir))


def top_spread_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest absolute spread changes per month across all markets.

    Consecutive observations may be up to four days apart, to allow for long weekends.
    """
    return spreads.top_moves(inputs.read_day_spreads(spark, data_dir))


def clipped_spread_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's mean spread and standard deviation after iterative sigma clipping.

    Outliers widen the bounds used to detect them, so clipping repeats until none remain.
    """
    return spreads.clipped_bounds(inputs.read_day_spreads(spark, data_dir))


def spread_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which CUSUM detects a level shift in a market's spread.

    Deviations must accumulate over several days, which distinguishes a devaluation from a spike.
    """
    return spreads.level_shifts(inputs.read_day_spreads(spark, data_dir))


def approx_spread_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return four approximate quantiles of the per-pull spreads for each month.

    A quantile sketch avoids a sort and is accurate enough for setting thresholds.
    """
    return spreads.monthly_quantiles(
        spreads.pull_spreads(inputs.quotes(spark, data_dir))
    )


def spread_reversion_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate mean reversion per market by regressing each day's spread on the previous day's.

    The half-life is the expected number of days for a deviation from the mean to halve.
    """
    return spreads.fit_mean_reversion(inputs.read_day_spreads(spark, data_dir))


def spread_forecast(
    spark: SparkSession, data_dir: str, held_out_from: date = date(2026, 6, 1)
) -> DataFrame:
    """Forecast spreads from ``held_out_from`` onwards with a model trained on earlier days.

    Saves the model and its error, along with the error of a naive last-value baseline.
    """
    warehouse = Warehouse.of_session(spark)
    return backtest_forecast(
        warehouse, inputs.read_day_spreads(spark, data_dir), held_out_from
    )


def market_spread_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 4
) -> DataFrame:
    """Cluster markets with k-means on the median and MAD of their spreads.

    Alert thresholds can then be tuned per cluster. Markets need at least ten daily spreads.
    """
    profiles_df = spreads.profiles(inputs.read_day_spreads(spark, data_dir))
    clustered_df = k_means(profiles_df, ["median_spread", "mad"], clusters)
    center_columns = {
        "center_median": F.col("center")[0],
        "center_mad": F.col("center")[1],
    }
    return clustered_df.withColumns(center_columns).drop("center")
