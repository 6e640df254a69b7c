"""Queries over the intraday quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotemill.jobs.models import score_ticks
from quotemill.jobs.quality import quarantine_null_quotes
from quotemill.plans import quality, quotes
from quotemill.queries import inputs
from quotemill.sources.tables import read_table
from quotemill.sources.warehouse import Warehouse


def latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently ingested quote for each market, quote type and UTC day.

    All columns come from the same row, so buy and sell prices from different pulls are never mixed.
    """
    return quotes.latest_quotes(inputs.quotes(spark, data_dir))


def pivot_quote_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot prices to one row per market and day, with a column for each of the seven quote types.

    The wide format makes types easy to compare. A type with no price that day is null.
    """
    return quotes.day_prices(inputs.quotes(spark, data_dir))


def quote_type_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily spread over the official quote for each of the six other quote types.

    Rank 1 is the day's highest spread, the most expensive way to buy dollars.
    """
    return quotes.type_spreads(inputs.quotes(spark, data_dir))


def local_day_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily prices in each market's time zone, so evening quotes keep their local date.

    ``moved`` counts quotes whose local and UTC dates differ. Unknown time zones fall back to UTC.
    """
    markets = read_table(spark, data_dir, "markets")
    return quotes.local_day_prices(inputs.quotes(spark, data_dir), markets)


def fill_tick_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every tick, forward-filling null buy and sell prices from the previous 72 hours.

    This is the daily forward fill adapted to irregular timestamps. It handles series of any length.
    """
    return quotes.forward_fill_prices(inputs.quotes(spark, data_dir))


def intraday_spread_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spread at every ``blue`` tick using an as-of join to the official price.

    The two update at different times, so each tick is matched to the latest official tick within
    the previous 72 hours.
    """
    return quotes.intraday_spreads(inputs.quotes(spark, data_dir))


def daily_quote_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily OHLC bars of the sell price for each quote type.

    Realised volatility aggregates tick-to-tick returns, capturing moves that a daily price hides.
    """
    return quotes.daily_bars(inputs.quotes(spark, data_dir))


def buy_sell_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the bid-ask margin as a percentage of the sell price, per quote type and month.

    A wide margin signals low liquidity. ``crossed`` counts suspect ticks whose buy price exceeds
    their sell price.
    """
    return quotes.monthly_margins(inputs.quotes(spark, data_dir))


def approx_distinct_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct tick and market counts per month and overall.

    Comparing with the ``quotes`` count shows duplication across pulls without shuffling the rows.
    """
    return quotes.distinct_tick_estimates(inputs.quotes(spark, data_dir))


def check_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine quotes that fail not-null checks, with one row per violation.

    The failure count for each rule is logged, and the quarantined rows help diagnose the cause.
    """
    warehouse = Warehouse.of_session(spark)
    quarantine_null_quotes(warehouse, inputs.quotes(spark, data_dir))
    return warehouse.rejected_quotes.read()


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each quote type that is not one of the seven accepted values.

    The models match types exactly, so these rows are silently dropped. How often and how widely a
    value occurs helps distinguish a typo from a new type.
    """
    return quality.unknown_quote_types(inputs.quotes(spark, data_dir))


def learned_quote_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for every tick relative to typical ticks of its quote type.

    No fixed threshold suits all types, so the model learns the typical jump, margin and distance
    from the data. The model is saved for scoring later quotes.
    """
    return score_ticks(Warehouse.of_session(spark), inputs.quotes(spark, data_dir))
