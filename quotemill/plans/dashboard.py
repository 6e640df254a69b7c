"""Dashboard queries over the daily rates and spreads marts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.plans.marts import DAY_KEY, FLAGS

REAL = "real"
FILLED = "filled"
MISSING = "missing"


def provenance(rate: str) -> Column:
    """Label a day's ``rate`` as real, filled or missing. Nulls are missing whatever their flag."""
    return (
        F.when(F.col(rate).isNull(), MISSING)
        .when(F.col(FLAGS[rate]), FILLED)
        .otherwise(REAL)
    )


def rate_lines(rates: DataFrame) -> DataFrame:
    """Unpivot the official and parallel rates into two series for a line chart."""
    points = (
        F.struct(
            F.lit(line).alias("line"),
            F.col(rate).alias("valor"),
            F.col(FLAGS[rate]).alias("is_filled"),
        )
        for line, rate in {"oficial": "bcra_oficial", "blue": "dolar_blue"}.items()
    )
    return rates.select(*DAY_KEY, F.inline(F.array(*points))).filter(
        F.col("valor").isNotNull()
    )


def spread_line(spreads: DataFrame) -> DataFrame:
    """Return the daily spread, flagged where either input rate was forward-filled."""
    is_filled = F.col("bcra_is_filled") | F.col("dolar_blue_is_filled")
    non_null = spreads.filter(F.col("spread_arg_pct").isNotNull())
    return non_null.select(*DAY_KEY, "spread_arg_pct", is_filled.alias("is_filled"))


def fix_line(rates: DataFrame) -> DataFrame:
    """Return the second currency's daily fix rate."""
    return rates.filter(F.col("mxn_fix").isNotNull()).select(
        *DAY_KEY, "mxn_fix", "mxn_is_filled"
    )


def summary_table(spreads: DataFrame) -> DataFrame:
    """Return each market's daily rows, ranked latest first, with the provenance of every rate."""
    latest_first = Window.partitionBy("market_id").orderBy(F.desc("fecha"))
    return spreads.select(
        *DAY_KEY,
        F.row_number().over(latest_first).alias("position"),
        "bcra_oficial",
        "dolar_blue",
        "spread_arg_pct",
        "mxn_fix",
        provenance("bcra_oficial").alias("bcra_label"),
        provenance("dolar_blue").alias("blue_label"),
        provenance("mxn_fix").alias("mxn_label"),
    )


def fill_coverage(rates: DataFrame) -> DataFrame:
    """Count real, filled and missing days per market, month and rate."""

    def count_days(rate: str) -> Column:
        label = provenance(rate)
        counts = (
            F.count_if(label == kind).alias(f"{kind}_days")
            for kind in (REAL, FILLED, MISSING)
        )
        return F.struct(F.lit(rate).alias("rate"), F.count("*").alias("days"), *counts)

    by_month = rates.groupBy("market_id", F.trunc("fecha", "month").alias("month"))
    monthly_counts = by_month.agg(F.array(*map(count_days, FLAGS)).alias("tallies"))
    return monthly_counts.select("market_id", "month", F.inline("tallies"))
