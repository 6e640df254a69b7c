"""Incrementally recompute each market's trailing date range that new reports can affect.

A day's rates depend on the observations for that day and the few before it, and on the start date
of the market's calendar. Given each market's ``first_day``, older observations need not be read.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.clock import DAY
from quotemill.plans.marts import MAX_GAP_DAYS, daily_rates


def first_days(observations: DataFrame) -> DataFrame:
    """Return each market's ``first_day`` with an official report, even if its value is null."""
    official = observations.filter(F.col("bcra_oficial").isNotNull())
    return earliest(official.select("market_id", F.col("fecha").alias("first_day")))


def earliest(candidates: DataFrame) -> DataFrame:
    """Return the minimum ``first_day`` for each market."""
    return candidates.groupBy("market_id").agg(F.min("first_day").alias("first_day"))


def find_recompute_ranges(
    calendars: DataFrame, updates: DataFrame, stored_as_of: date, as_of: date
) -> DataFrame:
    """Return the ``first_days`` of affected markets, with ``since`` as the date to recompute from.

    ``since`` is a market's earliest date in ``updates``. If the as-of date changes in either
    direction, it is capped at the day after the earlier as-of date. It never precedes ``first_day``.
    """
    updated_markets = updates.groupBy("market_id").agg(F.min("fecha").alias("since"))
    if stored_as_of == as_of:
        ranges = calendars.join(updated_markets, "market_id")
    else:
        since = F.least("since", F.lit(min(stored_as_of, as_of) + DAY))
        ranges = calendars.join(updated_markets, "market_id", "left").withColumn(
            "since", since
        )
    return ranges.withColumn("since", F.greatest("since", "first_day"))


def start_days(ranges: DataFrame, lookback_days: int = 0) -> DataFrame:
    """Return the start date of each recompute range, minus ``lookback_days``, as ``fecha``."""
    return ranges.select("market_id", F.date_sub("since", lookback_days).alias("fecha"))


def recompute_rates(
    recent: DataFrame, ranges: DataFrame, as_of: date, max_gap: int = MAX_GAP_DAYS
) -> DataFrame:
    """Recompute daily rates for ``ranges`` from observations starting ``max_gap`` days earlier.

    A null-valued official report on the day before that is a placeholder for all older history.
    """
    schema = recent.schema["bcra_oficial"].dataType
    null_report = F.struct(
        *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    )
    has_history = F.datediff("since", "first_day") > max_gap
    placeholders = start_days(ranges.filter(has_history), max_gap + 1).withColumn(
        "bcra_oficial", null_report
    )
    rates = daily_rates(
        recent.unionByName(placeholders, allowMissingColumns=True), as_of, max_gap
    )
    with_start = rates.join(ranges, "market_id")
    return with_start.filter(F.col("fecha") >= F.col("since")).select(rates.columns)
