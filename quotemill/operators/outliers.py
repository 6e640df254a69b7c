"""Outlier and level-shift detection for daily percentage series.

Every operator expects at most one row per key and day, with a non-null ``value_col`` that has two
decimal places. The date range therefore bounds the size of each window and collected series.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.binding import let
from quotemill.functions.moments import Moments, from_hundredths, to_hundredths
from quotemill.operators.medians import with_median_and_mad
from quotemill.operators.partitioning import repartition_across_tasks

# Scale factor from median absolute deviation (MAD) to sigma for normal data, in ten-thousandths.
_SIGMA_PER_MAD = 14_826


def with_sigma_test(
    daily_df: DataFrame, by: Sequence[str], value_col: str, sigmas: float
) -> DataFrame:
    """Flag outliers by z-score against each key's full history, including the current day.

    Adds ``media`` (the mean), ``sigma`` and ``side``. ``side`` is high or low when the value is
    strictly more than ``sigmas`` sample standard deviations from the mean, and null otherwise.
    """
    value = F.col(value_col)
    key_moments = Moments.of(value).summed(Window.partitionBy(*by))
    history = Moments.named("_history")
    side = F.when(history.is_below(value), "high").otherwise("low")
    return daily_df.withColumns(key_moments.columns("_history")).select(
        *daily_df.columns,
        history.mean.alias("media"),
        history.sigma.alias("sigma"),
        F.when(history.excludes(value, sigmas), side).alias("side"),
    )


def with_trailing_sigma_test(
    daily_df: DataFrame,
    by: Sequence[str],
    day_col: str,
    value_col: str,
    *,
    sigmas: float,
    window_days: int,
    min_days: int,
) -> DataFrame:
    """Flag outliers by z-score against the preceding ``window_days`` calendar days.

    Adds ``history_days``, ``media`` (the mean), ``sigma`` and ``is_anomaly``. With fewer than
    ``min_days`` values in the window, the statistics are null and the day is not flagged.
    """
    value = F.col(value_col)
    window = Window.partitionBy(*by).orderBy("_day_number")
    prior_moments, expired_moments = (
        Moments.named("_own").summed(
            window.rangeBetween(Window.unboundedPreceding, -lag_days)
        )
        for lag_days in (1, window_days + 1)
    )
    history = Moments.named("_history")
    has_min_days = history.count >= min_days
    is_anomaly = F.coalesce(
        has_min_days & history.excludes(value, sigmas), F.lit(False)
    )
    return (
        daily_df.withColumns(
            {"_day_number": F.unix_date(day_col), **Moments.of(value).columns("_own")}
        )
        .withColumns((prior_moments - expired_moments).columns("_history"))
        .select(
            *daily_df.columns,
            history.count.alias("history_days"),
            F.when(has_min_days, history.mean).alias("media"),
            F.when(has_min_days, history.sigma).alias("sigma"),
            is_anomaly.alias("is_anomaly"),
        )
    )


def find_robust_outliers(
    daily_df: DataFrame, by: Sequence[str], value_col: str, sigmas: float
) -> DataFrame:
    """Return the days whose absolute modified z-score within their key exceeds ``sigmas``.

    Adds ``median``, ``mad`` and the signed ``score``. Keys with a MAD of zero produce no rows.
    """
    deviation = (to_hundredths(F.col(value_col)) - F.col("median")) * 10_000
    robust_sigma = F.col("mad") * _SIGMA_PER_MAD
    return (
        with_median_and_mad(daily_df, by, value_col)
        .filter((robust_sigma > 0) & (F.abs(deviation) > robust_sigma * sigmas))
        .withColumns(
            {
                "median": F.col("median") / 100,
                "mad": F.col("mad") / 100,
                "score": deviation / robust_sigma,
            }
        )
    )


def sigma_clip(
    daily_df: DataFrame, by: Sequence[str], value_col: str, sigmas: float
) -> DataFrame:
    """Apply iterative sigma clipping to each key until no outliers remain.

    Returns one row per key with the number of ``rounds`` that removed values, the ``kept`` and
    ``removed`` day counts, and the ``media`` (mean) and ``sigma`` of the remaining values. Each key
    iterates to convergence within its task, so the whole loop needs only one shuffle.
    """

    def clip(state: Column, _: Column) -> Column:
        remaining = state["kept"]
        inliers = let(
            Moments.of_array(remaining),
            lambda sums: F.filter(
                remaining, lambda x: ~Moments.unpacked(sums).excludes(x, sigmas)
            ),
        )
        next_state = _clip_state(inliers, F.size(remaining), state["passes"] + 1)
        return F.when(F.size(remaining) == state["size_before"], state).otherwise(
            next_state
        )

    values = F.col("_values")
    series_df = (
        repartition_across_tasks(daily_df, *by)
        .groupBy(*by)
        .agg(F.collect_list(value_col).alias("_values"))
    )
    # Every pass except the last removes at least one value, so n values need at most n + 1 passes.
    passes = F.sequence(F.lit(0), F.size(values))
    final_state = F.aggregate(passes, _clip_state(values, F.lit(-1), F.lit(0)), clip)
    clipped_df = series_df.select(
        *by, F.size(values).alias("_days"), final_state.alias("_final")
    )
    inlier_moments = Moments.unpacked(F.col("_sums"))
    return clipped_df.withColumn(
        "_sums", Moments.of_array(F.col("_final.kept"))
    ).select(
        *by,
        (F.col("_final.passes") - 1).alias("rounds"),
        inlier_moments.count.alias("kept"),
        (F.col("_days") - inlier_moments.count).alias("removed"),
        inlier_moments.mean.alias("media"),
        inlier_moments.sigma.alias("sigma"),
    )


def _clip_state(inliers: Column, size_before: Column, passes: Column) -> Column:
    return F.struct(
        inliers.alias("kept"), size_before.alias("size_before"), passes.alias("passes")
    )


@dataclass(frozen=True)
class CusumConfig:
    """Settings for a two-sided cumulative sum (CUSUM) detector, in percentage points.

    Each day's deviation from the level is capped at ``limit``, so a single typo does not trigger a
    shift. ``slack`` is the daily noise allowance. A shift is detected when either sum exceeds
    ``threshold``.
    """

    limit: Decimal = Decimal(10)
    slack: Decimal = Decimal(3)
    threshold: Decimal = Decimal(20)


def detect_level_shifts(
    daily_df: DataFrame,
    by: Sequence[str],
    day_col: str,
    value_col: str,
    config: CusumConfig,
) -> DataFrame:
    """Return each key's CUSUM change points, with ``direction``, ``old_level`` and ``new_level``.

    The level starts at the first value. A shift sets it to that day's value and resets both sums.
    Each day therefore depends on all earlier days, so the series is processed in date order.
    """
    limit, slack, threshold = (
        to_hundredths(F.lit(setting))
        for setting in (config.limit, config.slack, config.threshold)
    )
    zero = F.lit(0).cast("bigint")

    def update_state(state: Column, observation: Column) -> Column:
        deviation = F.greatest(
            -limit, F.least(limit, observation["units"] - state["level"])
        )
        upper_sum = F.greatest(zero, state["up"] + deviation - slack)
        lower_sum = F.greatest(zero, state["down"] - deviation - slack)
        shift = F.struct(
            observation[day_col].alias("day"),
            F.when(upper_sum > threshold, "up").otherwise("down").alias("direction"),
            state["level"].alias("old"),
            observation["units"].alias("new"),
        )
        reset_state = _cusum_state(
            observation["units"], zero, zero, F.array_append(state["shifts"], shift)
        )
        accumulated_state = _cusum_state(
            state["level"], upper_sum, lower_sum, state["shifts"]
        )
        return F.when(
            F.greatest(upper_sum, lower_sum) > threshold, reset_state
        ).otherwise(accumulated_state)

    point = F.struct(day_col, to_hundredths(F.col(value_col)).alias("units"))
    series_df = daily_df.groupBy(*by).agg(
        F.sort_array(F.collect_list(point)).alias("_history")
    )
    empty_shifts = F.array().cast(
        "array<struct<day:date,direction:string,old:bigint,new:bigint>>"
    )
    initial_state = _cusum_state(
        F.col("_history")[0]["units"], zero, zero, empty_shifts
    )
    shifts_df = series_df.select(
        *by, F.inline(F.aggregate("_history", initial_state, update_state)["shifts"])
    )
    return shifts_df.select(
        *by,
        F.col("day").alias(day_col),
        "direction",
        from_hundredths(F.col("old")).alias("old_level"),
        from_hundredths(F.col("new")).alias("new_level"),
    )


def _cusum_state(
    level: Column, upper_sum: Column, lower_sum: Column, shifts: Column
) -> Column:
    return F.struct(
        level.alias("level"),
        upper_sum.alias("up"),
        lower_sum.alias("down"),
        shifts.alias("shifts"),
    )
