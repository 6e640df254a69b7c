"""Replay every daily run's spread warnings without rebuilding the marts for each run.

A day's spread changes only in the few runs that load a report for it, so it is tracked as a short
version history. A market's mean and standard deviation are updated from the deltas between versions.
Every window and join works at day and run grain, so its size is bounded by the date range.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.clock import utc_day
from quotemill.functions.moments import Moments
from quotemill.functions.prices import percent_change
from quotemill.operators.calendar import so_far
from quotemill.plans.marts import (
    DAY_KEY,
    MAX_GAP_DAYS,
    SIGMAS,
    newest_reports,
    rate_reports,
)

_RATES = ("bcra_oficial", "dolar_blue")


def spread_versions(
    staged: Mapping[str, DataFrame], first_run: date, last_run: date
) -> DataFrame:
    """Return every ``spread`` version per market and day, valid from ``run`` through ``until``.

    ``replaced`` holds the previous spread. A run sees the documents loaded on or before its date.
    """
    reports = rate_reports(staged, _RATES)
    load_day = utc_day(F.coalesce(*(F.col(rate)["ingested_at"] for rate in _RATES)))
    latest = newest_reports(
        reports.withColumn("run", F.greatest(load_day, F.lit(first_run))), "run"
    )

    # A report applies only once an official report for the same or an earlier day has been loaded.
    market_window = Window.partitionBy("market_id").orderBy("fecha")
    first_official_run = F.min(F.when(F.isnotnull("bcra_oficial"), F.col("run"))).over(
        market_window
    )
    ages = list(range(MAX_GAP_DAYS + 1))
    expanded = (
        latest.withColumn("opened", first_official_run)
        .filter(F.isnotnull("opened"))
        .withColumn("age", F.explode(F.lit(ages)))
        .withColumn("fecha", F.date_add("fecha", "age"))
        .withColumn("run", F.greatest("run", "opened", "fecha"))
        .filter(F.col("run") <= last_run)
    )

    run_window = Window.partitionBy(*DAY_KEY).orderBy("run")

    def resolve_rate(rate: str) -> Column:
        latest_by_age = (
            F.max(F.when(F.col("age") == age, F.col(rate))).over(run_window)
            for age in ages
        )
        return F.coalesce(*(report["value"] for report in latest_by_age))

    spread = percent_change(resolve_rate("dolar_blue"), resolve_rate("bcra_oficial"))
    return (
        expanded.select(*DAY_KEY, "run", spread.alias("spread"))
        .withColumn("replaced", F.lag("spread").over(run_window))
        .filter(~F.col("spread").eqNullSafe(F.col("replaced")))
        .withColumn("until", _run_before_next(DAY_KEY, last_run))
    )


def warning_history(
    versions: DataFrame, last_run: date, sigmas: float = SIGMAS
) -> DataFrame:
    """Summarise each flagged day's warnings: run range, episode count and whether still active."""
    delta = (
        Moments.of(F.col("spread")).or_zero() - Moments.of(F.col("replaced")).or_zero()
    )
    moments = Moments.named("market")
    market_stats = (
        versions.groupBy("market_id", "run")
        .agg(*delta.summed().aliased("market"))
        .select(
            "market_id",
            F.col("run").alias("state_from"),
            _run_before_next(["market_id"], last_run).alias("state_until"),
            *moments.summed(so_far(["market_id"], "run")).aliased("market"),
        )
    )
    start = F.greatest("run", "state_from")
    end = F.least("until", "state_until")
    warning_intervals = (
        versions.join(market_stats, "market_id")
        .filter((start <= end) & moments.excludes(F.col("spread"), sigmas))
        .select(*DAY_KEY, "spread", start.alias("start"), end.alias("end"))
    )
    previous_end = F.lag("end").over(Window.partitionBy(*DAY_KEY).orderBy("start"))
    return (
        warning_intervals.withColumn(
            "raised", ~F.datediff("start", previous_end).eqNullSafe(1)
        )
        .groupBy(*DAY_KEY)
        .agg(
            F.min("start").alias("first_run"),
            F.max("end").alias("last_run"),
            F.sum(F.datediff("end", "start") + 1).alias("runs"),
            F.count_if("raised").alias("spells"),
            F.min_by("spread", "start").alias("first_spread_pct"),
            (F.max("end") == last_run).alias("standing"),
        )
    )


def _run_before_next(key_cols: list[str], last_run: date) -> Column:
    next_run = F.lead("run").over(Window.partitionBy(*key_cols).orderBy("run"))
    return F.coalesce(F.date_sub(next_run, 1), F.lit(last_run))
