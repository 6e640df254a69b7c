"""Date helpers and input readers shared by the queries."""

from __future__ import annotations

from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from quotemill.feeds import RATE_FEEDS
from quotemill.plans import series, spreads, staging
from quotemill.sources.tables import partition_for_parsing, read_raw, read_table
from quotemill.sources.warehouse import Warehouse

# Default as-of date, which the queries treat as the current date.
AS_OF = date(2026, 6, 30)


def start_of_day(day: date) -> datetime:
    """Return 00:00:00 UTC on ``day``."""
    return datetime.combine(day, time.min, UTC)


def end_of_day(day: date) -> datetime:
    """Return 23:59:59 UTC on ``day``."""
    return datetime.combine(day, time(23, 59, 59), UTC)


def quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quote history across all pulls."""
    return read_table(spark, data_dir, "quote_history")


def read_day_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each market's daily spread from the quote history."""
    return spreads.day_spreads(quotes(spark, data_dir))


def series_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the daily series values across all pulls."""
    return read_table(spark, data_dir, "series_history")


def day_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value for each series and date."""
    return series.day_values(series_history(spark, data_dir))


def documents(spark: SparkSession, data_dir: str, *feeds: str) -> dict[str, DataFrame]:
    """Read the raw tables for ``feeds`` (default: all rate feeds), partitioned for parsing."""
    return partition_for_parsing(read_raw(spark, data_dir, feeds or RATE_FEEDS))


def read_staged_rates(
    spark: SparkSession, data_dir: str, *feeds: str
) -> dict[str, DataFrame]:
    """Return the staged rates for ``feeds`` (default: all rate feeds)."""
    return staging.stage_rates(documents(spark, data_dir, *feeds))


def offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the incoming files submitted to the loader across all runs."""
    return read_table(spark, data_dir, "landing_files")


def create_temp_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a temporary warehouse seeded with copies of the four raw tables."""
    return Warehouse.of_session(spark).import_raw(read_raw(spark, data_dir))
