"""Data quality checks for staged rows, marts and quote tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.feeds import FIX_SERIES, INTERBANK_SERIES, OFFICIAL_SOURCE, QUOTE_TYPES
from quotemill.operators.changes import union_all
from quotemill.operators.checks import (
    WARN,
    Check,
    Suite,
    accepted_values,
    fails_any,
    expect_no_rows,
    not_null,
    repeated_keys,
    unique,
    worst_status,
)
from quotemill.plans.marts import DAY_KEY, is_daily_rate


def staging_checks() -> dict[str, list[Check]]:
    """Return the sixteen staging checks, keyed by feed. All are blocking."""
    return {
        "official": [
            *map(not_null, ("raw_id", "fecha_local", "fecha_utc", "valor", "fuente")),
            accepted_values("fuente", [OFFICIAL_SOURCE]),
        ],
        "parallel": [not_null("raw_id"), *critical_quote_checks().values()],
        "series": [
            *map(not_null, ("raw_id", "id_serie", "fecha_local", "valor")),
            accepted_values("id_serie", [FIX_SERIES, INTERBANK_SERIES]),
        ],
    }


def staging_suites(staged: Mapping[str, DataFrame]) -> list[Suite]:
    """Build a suite of ``staging_checks`` for each staged feed."""
    checks = staging_checks()
    return [Suite(f"stage_{feed}", df, checks[feed]) for feed, df in staged.items()]


def filter_used_or_failing(staged: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Keep staged rows that feed the marts or fail a check. Other rows affect neither result."""
    checks = staging_checks()
    return {
        feed: df.filter(is_daily_rate(feed) | fails_any(checks[feed]))
        for feed, df in staged.items()
    }


def mart_suites(rates: DataFrame, spreads: DataFrame) -> list[Suite]:
    """Build the five mart checks: unique, non-null dates, plus a warning for missing spreads."""
    date_checks = [not_null("fecha"), unique("fecha")]
    has_both_rates = F.col("dolar_blue").isNotNull() & F.col("bcra_oficial").isNotNull()
    spread_check = not_null("spread_arg_pct", where=has_both_rates, severity=WARN)
    return [
        Suite("daily_rates_mart", rates, date_checks),
        Suite("daily_spreads_mart", spreads, [*date_checks, spread_check]),
    ]


def anomaly_suite(anomalies: DataFrame) -> Suite:
    """Build the suite that warns about anomalous spreads."""
    bounds_check = expect_no_rows("within_bounds", "spread_arg_pct", severity=WARN)
    return Suite("daily_spreads_mart", anomalies, [bounds_check])


def markets_with_documents(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Return the markets to report on, including those whose documents produce no rows."""
    return union_all(
        documents.select("market_id") for documents in raw.values()
    ).distinct()


def with_check_results(
    spreads: DataFrame, anomalies: DataFrame, report: DataFrame
) -> DataFrame:
    """Add an anomaly flag and the market's worst check status to each daily spread."""
    flags = anomalies.select(*DAY_KEY, F.lit(True).alias("is_anomaly"))
    statuses = report.groupBy("market_id").agg(
        worst_status(F.col("status")).alias("check_status")
    )
    flagged_spreads = spreads.join(flags, DAY_KEY, "left").fillna(False, ["is_anomaly"])
    return flagged_spreads.join(statuses, "market_id", "left")


def critical_quote_checks() -> dict[str, Check]:
    """Return the blocking quote checks, keyed by failure reason."""
    return {
        "null_casa": not_null("casa"),
        "null_fecha_utc": not_null("fecha_utc"),
        "null_venta": not_null("venta"),
        "unknown_casa": accepted_values("casa", QUOTE_TYPES),
    }


def quote_null_checks() -> list[Check]:
    """Return the not-null checks for quotes. A sell price without a buy price is only a warning."""
    return [
        *map(not_null, ("casa", "fecha_utc", "venta")),
        not_null("compra", where=F.col("venta").isNotNull(), severity=WARN),
    ]


def unknown_quote_types(quotes: DataFrame) -> DataFrame:
    """Return each unknown quote type with its row and market counts and first and last load time."""
    return (
        quotes.filter(accepted_values("casa", QUOTE_TYPES).selects)
        .groupBy("casa")
        .agg(
            F.count("*").alias("failures"),
            F.count_distinct("market_id").alias("market_count"),
            F.min("ingested_at").alias("first_seen"),
            F.max("ingested_at").alias("last_seen"),
        )
    )


def find_duplicate_days(history: DataFrame) -> DataFrame:
    """Find duplicate days per pull and series, setting ``conflict`` when their values differ."""
    duplicates = repeated_keys(history, ["raw_id", "series_id", "fecha_local"], "valor")
    return duplicates.withColumn("conflict", F.col("distinct_values") > 1)
