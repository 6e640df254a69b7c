"""Deduplicate overlapping pulls into daily series, then build calendars and monthly summaries.

``history`` has one row per value returned by a pull; ``days`` is the output of ``day_values``.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.feeds import LOOKBACK_DAYS
from quotemill.functions.clock import DAY, MINUTE, utc_day, wall_clock_to_utc
from quotemill.functions.prices import percent_change, to_ten_thousandths
from quotemill.functions.readers import PRICE_TYPE
from quotemill.operators.calendar import (
    forward_fill,
    find_gaps,
    expand_to_calendar,
    so_far,
)
from quotemill.operators.latest import latest_by
from quotemill.operators.ordering import Ordering, lead, lag, running_sum
from quotemill.operators.partitioning import join_dimension
from quotemill.operators.runs import mark_run_starts
from quotemill.plans.markets import market_zones
from quotemill.plans.marts import MAX_GAP_DAYS

SERIES_KEY = ["series_id"]
_SERIES_DAY_KEY = ["series_id", "fecha_local"]
_LOAD_ORDER = ["ingested_at", "raw_id", "valor"]


def latest_values(history: DataFrame) -> DataFrame:
    """Return the latest row per series and day, even if its value is null, with the row count."""
    latest = latest_by(
        _dated(history), _SERIES_DAY_KEY, _LOAD_ORDER, copies=F.count("*")
    )
    return latest.select(*_SERIES_DAY_KEY, "valor", "ingested_at", "raw_id", "copies")


def day_values(history: DataFrame) -> DataFrame:
    """Return one ``valor`` per series and published day ``fecha``."""
    return latest_values(history).select(
        "series_id", F.col("fecha_local").alias("fecha"), "valor"
    )


def build_calendar(days: DataFrame, as_of: date) -> DataFrame:
    """Expand each series to every day through ``as_of``, labelled observed, blank or absent."""
    is_published = F.col("fecha") == F.col("row_day")
    value = F.when(is_published, F.col("valor"))
    state = (
        F.when(~is_published, "absent")
        .when(value.isNull(), "blank")
        .otherwise("observed")
    )
    return expand_to_calendar(days, SERIES_KEY, "fecha", as_of).select(
        "series_id", "fecha", value.alias("valor"), state.alias("state")
    )


def forward_fill_unbounded(days: DataFrame, as_of: date) -> DataFrame:
    """Forward-fill with no gap limit, adding each value's ``island`` number and age in days."""
    with_island = days.withColumn(
        "island", F.count("valor").over(so_far(SERIES_KEY, "fecha"))
    )
    filled = forward_fill(
        with_island, SERIES_KEY, "fecha", ["valor"], end=as_of, max_gap=None
    )
    gap_days = F.datediff("fecha", F.coalesce("valor_day", "first_day"))
    return filled.select(
        "series_id", "fecha", "valor", "island", gap_days.alias("gap_days")
    )


def fill_limited(
    days: DataFrame, as_of: date, max_gap: int = MAX_GAP_DAYS
) -> DataFrame:
    """Forward-fill values for at most ``max_gap`` days, flagging only the filled rows."""
    filled = forward_fill(
        days, SERIES_KEY, "fecha", ["valor"], end=as_of, max_gap=max_gap
    )
    is_filled = F.coalesce(F.col("valor_day") < F.col("fecha"), F.lit(False))
    return filled.select(
        "series_id",
        "fecha",
        "valor",
        F.col("valor_day").alias("source_day"),
        is_filled.alias("is_filled"),
    )


def missing_day_runs(
    days: DataFrame, as_of: date, max_gap: int = MAX_GAP_DAYS
) -> DataFrame:
    """Find runs of days without a value and count the days in each that cannot be filled."""
    fillable_days = F.when(F.col("kind") == "leading", 0).otherwise(max_gap)
    gaps = find_gaps(days, SERIES_KEY, "fecha", "valor", as_of)
    return gaps.withColumn(
        "unfilled_days", F.greatest(F.col("days") - fillable_days, F.lit(0))
    )


def fill_errors(days: DataFrame, max_age: int = 7, tolerance_pct: int = 1) -> DataFrame:
    """Measure forward-fill error by value age, backtesting on days whose actual value is known.

    Returns one row per series and ``age_days``, with the mean and maximum percentage error.
    ``days_off`` counts the errors above ``tolerance_pct`` and is robust to a few mistyped values.
    """
    window = Window.partitionBy(*SERIES_KEY).orderBy("fecha")
    point = F.struct("fecha", "units")
    lagged_points = F.array(
        *(F.lag(point, offset).over(window) for offset in range(1, max_age + 1))
    )
    error_pct = 100 * F.abs(F.col("carried.units") - F.col("units")) / F.col("units")
    comparisons = (
        days.filter(F.col("valor") > 0)
        .withColumn("units", to_ten_thousandths(F.col("valor")))
        .withColumn("earlier", lagged_points)
        .withColumn("carried", F.explode("earlier"))
        .withColumn("age_days", F.datediff("fecha", "carried.fecha"))
        .filter(F.col("age_days") <= max_age)
    )
    return comparisons.groupBy(*SERIES_KEY, "age_days").agg(
        F.count("*").alias("days"),
        F.count_if(error_pct > tolerance_pct).alias("days_off"),
        F.avg(error_pct).alias("mean_error_pct"),
        F.max(error_pct).alias("max_error_pct"),
    )


def lookback_window(
    history: DataFrame, as_of: date, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return the days covered by a pull on ``as_of``, with their pull count and first load time."""
    in_lookback = F.col("fecha_local").between(
        as_of - timedelta(days=lookback_days), as_of
    )
    return (
        _dated(history)
        .filter(in_lookback)
        .groupBy(*_SERIES_DAY_KEY)
        .agg(
            F.max(F.struct(*_LOAD_ORDER))["valor"].alias("valor"),
            F.datediff(F.lit(as_of), "fecha_local").alias("days_back"),
            F.count_distinct("raw_id").alias("pulls"),
            F.min("ingested_at").alias("first_seen"),
        )
    )


def closing_instants(
    history: DataFrame, series_info: DataFrame, markets: DataFrame
) -> DataFrame:
    """Convert each published day's closing time from the market's time zone to a UTC timestamp."""
    valid_series = series_info.filter(
        F.col("close_minute").between(0, DAY // MINUTE - 1)
    )
    close_times = join_dimension(valid_series, market_zones(markets), ["market_id"])
    close_utc = F.expr(wall_clock_to_utc("fecha_local", "close_minute", "zone"))
    published = (
        _dated(history)
        .select(*_SERIES_DAY_KEY)
        .distinct()
        .join(close_times, "series_id", "left")
    )
    return published.select(*_SERIES_DAY_KEY, close_utc.alias("close_utc"))


def value_versions(history: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per series and day, with version numbers and validity ranges."""
    by_load_time = Ordering(history, _SERIES_DAY_KEY, ["ingested_at"])
    changes = mark_run_starts(
        _latest_values_per_load(history), by_load_time, "valor"
    ).filter("starts_run")
    versions = by_load_time.scan(
        changes, version=running_sum(F.lit(1)), valid_to=lead(F.col("ingested_at"))
    )
    return versions.select(
        *_SERIES_DAY_KEY,
        F.col("version").cast("int"),
        "valor",
        F.col("ingested_at").alias("valid_from"),
        "valid_to",
    )


def restatement_ages(history: DataFrame) -> DataFrame:
    """Count restatements per series by ``age_days``, the age of the restated day at load time.

    ``withdrawn`` counts changes to null, ``supplied`` changes from null, and ``corrected`` the
    rest. ``max_change_pct`` is the largest absolute percentage correction.
    """
    by_load_time = Ordering(history, _SERIES_DAY_KEY, ["ingested_at"])
    old, new = F.col("before.valor"), F.col("valor")
    age = F.datediff(utc_day(F.col("ingested_at")), "fecha_local")
    return (
        by_load_time.scan(
            _latest_values_per_load(history), before=lag(F.struct("valor"))
        )
        .filter(F.col("before").isNotNull() & ~old.eqNullSafe(new))
        .groupBy(*SERIES_KEY, age.alias("age_days"))
        .agg(
            F.count_if(old != new).alias("corrected"),
            F.count_if(new.isNull()).alias("withdrawn"),
            F.count_if(old.isNull()).alias("supplied"),
            F.max(F.abs(percent_change(new, old))).alias("max_change_pct"),
        )
    )


def monthly_summary(days: DataFrame) -> DataFrame:
    """Compute monthly OHLC and mean values, and the month-over-month change in the close."""
    monthly_stats = (
        days.filter(F.col("valor").isNotNull())
        .repartition(*SERIES_KEY)
        .groupBy("series_id", F.trunc("fecha", "month").alias("month"))
        .agg(
            F.count("*").alias("days"),
            F.min_by("valor", "fecha").alias("open_valor"),
            F.max_by("valor", "fecha").alias("close_valor"),
            F.min("valor").alias("low_valor"),
            F.max("valor").alias("high_valor"),
            F.round(F.avg("valor"), 4).cast(PRICE_TYPE).alias("mean_valor"),
        )
    )
    window = Window.partitionBy(*SERIES_KEY).orderBy("month")
    is_adjacent = F.lag("month").over(window) == F.add_months("month", -1)
    previous_close = F.when(is_adjacent, F.lag("close_valor").over(window))
    return monthly_stats.withColumn(
        "change_pct", percent_change(F.col("close_valor"), previous_close)
    )


def _latest_values_per_load(history: DataFrame) -> DataFrame:
    """Deduplicate to one value per series, day and load time."""
    return latest_by(
        _dated(history), [*_SERIES_DAY_KEY, "ingested_at"], ["raw_id", "valor"]
    )


def _dated(history: DataFrame) -> DataFrame:
    return history.filter(
        F.col("series_id").isNotNull() & F.col("fecha_local").isNotNull()
    )
