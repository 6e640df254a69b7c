"""Queries over the daily series."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotemill.feeds import LOOKBACK_DAYS
from quotemill.learning.garch import fit_garch
from quotemill.plans import quality, series, volatility
from quotemill.plans.marts import MAX_GAP_DAYS
from quotemill.queries import inputs
from quotemill.queries.inputs import AS_OF
from quotemill.sources.tables import read_table
from quotemill.sources.warehouse import Warehouse


def latest_series_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each series and day, with the number of copies received.

    Every pull refetches the last week. The most recently ingested record is kept even if its value
    is null, which retracts the earlier value.
    """
    return series.latest_values(inputs.series_history(spark, data_dir))


def calendar_spine(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Build a date spine for each series through ``as_of``, including unpublished days.

    ``state`` distinguishes days received without a value (blank) from days never received (absent).
    """
    return series.build_calendar(inputs.day_values(spark, data_dir), as_of)


def fill_unlimited(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Forward-fill each daily series with no limit on gap length.

    ``gap_days`` is the age of the value, so consumers can apply their own limit. Days that share
    an observation have the same ``island`` number.
    """
    return series.forward_fill_unbounded(inputs.day_values(spark, data_dir), as_of)


def fill_limited(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, max_gap: int = MAX_GAP_DAYS
) -> DataFrame:
    """Forward-fill each daily series for at most ``max_gap`` days.

    This covers weekends without hiding longer closures. ``source_day`` is the value's source date.
    """
    return series.fill_limited(inputs.day_values(spark, data_dir), as_of, max_gap)


def missing_day_runs(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return one row per gap of consecutive missing days in each series.

    ``unfilled_days`` counts the days that still need a backfill after a three-day forward fill.
    """
    return series.missing_day_runs(inputs.day_values(spark, data_dir), as_of)


def fill_error_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the forward-fill error of each series at lags of one to seven days.

    Published values are compared with what a fill would have produced, to help choose a gap limit.
    """
    return series.fill_errors(inputs.day_values(spark, data_dir))


def lookback_window(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return the current values in the lookback window that a pull on ``as_of`` would refetch.

    These values can still be restated. ``pulls`` counts how many times each has been delivered.
    """
    return series.lookback_window(
        inputs.series_history(spark, data_dir), as_of, lookback_days
    )


def local_close_to_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the UTC closing timestamp for each series and published day.

    Comparing days across markets requires a common time zone. The timestamp is null when the
    closing time or time zone is unknown.
    """
    return series.closing_instants(
        inputs.series_history(spark, data_dir),
        read_table(spark, data_dir, "series_info"),
        read_table(spark, data_dir, "markets"),
    )


def check_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate dates within a single pull of a series.

    Exact duplicates are harmless. A ``conflict`` means the values differ and a tie-break chose one.
    """
    return quality.find_duplicate_days(inputs.series_history(spark, data_dir))


def series_value_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the value history of each series and day, with validity intervals in ingestion time.

    This SCD Type 2 table supports point-in-time queries.
    """
    versions = series.value_versions(inputs.series_history(spark, data_dir))
    return Warehouse.of_session(spark).value_versions.replace(versions)


def restatements_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the restatements in each series by the age of the restated day.

    This shows how long values stay provisional, and so how long the lookback window must be.
    """
    return series.restatement_ages(inputs.series_history(spark, data_dir))


def monthly_series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the first, last, minimum, maximum and mean value per series and month.

    The change is close-to-close and is computed only between consecutive months.
    """
    return series.monthly_summary(inputs.day_values(spark, data_dir))


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily log returns and annualised volatility over a rolling window of 20 returns.

    Only published, positive values are used, as forward-filled values would understate volatility.
    """
    return volatility.rolling_volatility(inputs.day_values(spark, data_dir))


def ewma_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annualised EWMA volatility for each day, with a decay factor of 0.94.

    It reacts faster than a rolling window and avoids the jump when a shock leaves the window.
    """
    return volatility.ewma_volatility(inputs.day_values(spark, data_dir))


def series_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find returns more than two standard deviations from their series' mean return.

    A misplaced decimal point appears as two consecutive jumps. Series with fewer than 20 returns
    are skipped.
    """
    return volatility.detect_jumps(inputs.day_values(spark, data_dir))


def series_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations of one-day returns between the series of a market.

    A pair needs at least 20 overlapping returns. Highly correlated series can be used to
    cross-check each other.
    """
    series_info = read_table(spark, data_dir, "series_info")
    return volatility.market_correlations(
        inputs.day_values(spark, data_dir), series_info
    )


def garch_volatility_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH(1,1) model per series and forecast next-day volatility.

    Unlike a moving average, it also estimates how quickly volatility decays after a shock.
    """
    return fit_garch(inputs.day_values(spark, data_dir))
