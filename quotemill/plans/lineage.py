"""Trace the rates in the daily table back to their source files."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.operators.calendar import forward_fill
from quotemill.plans.marts import (
    DAY_KEY,
    FLAGS,
    MAX_GAP_DAYS,
    aggregate_by_day,
    since_first_official_day,
)


def rate_sources(
    observations_df: DataFrame, as_of: date, max_gap: int = MAX_GAP_DAYS
) -> DataFrame:
    """Return one row per value in the daily table, with its source date, file and load time."""
    non_null_reports = {
        rate: F.when(F.col(f"{rate}.value").isNotNull(), F.col(rate)) for rate in FLAGS
    }
    daily = since_first_official_day(observations_df).withColumns(non_null_reports)
    filled = forward_fill(
        daily, ["market_id"], "fecha", list(FLAGS), end=as_of, max_gap=max_gap
    )

    def build_source_struct(rate: str) -> Column:
        return F.struct(
            F.lit(rate).alias("rate"),
            F.col(f"{rate}.value").alias("valor"),
            F.col(f"{rate}_day").alias("source_day"),
            f"{rate}.source_file",
            f"{rate}.ingested_at",
        )

    sources = filled.select(
        *DAY_KEY, F.inline(F.array(*map(build_source_struct, FLAGS)))
    )
    return sources.filter(F.col("valor").isNotNull())


def stale_overrides(reports: DataFrame) -> DataFrame:
    """Find the days on which a late-arriving older file overrode the value from a newer pull.

    The marts pick values by load time, while file names sort by pull time.
    """

    def get_latest_reports(rate: str) -> Column:
        by_file_name = F.struct(f"{rate}.source_file", f"{rate}.value")
        return F.struct(
            F.lit(rate).alias("rate"),
            F.max(rate).alias("loaded"),
            F.max(by_file_name).alias("pulled"),
        )

    daily = aggregate_by_day(
        reports, DAY_KEY, F.array(*map(get_latest_reports, FLAGS)).alias("rates")
    )
    candidates = daily.select(*DAY_KEY, F.inline("rates"))
    return candidates.filter(
        ~F.col("loaded.value").eqNullSafe(F.col("pulled.value"))
    ).select(
        *DAY_KEY,
        "rate",
        F.col("loaded.value").alias("stale_valor"),
        F.col("loaded.source_file").alias("stale_file"),
        F.col("pulled.value").alias("newest_valor"),
        F.col("pulled.source_file").alias("newest_file"),
    )
