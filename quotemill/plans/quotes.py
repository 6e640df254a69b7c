"""Derive ticks, day prices and bars from repeated snapshots of intraday quotes.

``quotes`` has one row per quote per pull. A *tick* is the latest version of a quote, keyed by
market, type and timestamp. A *day price* is the most recently loaded sell price for a UTC day.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.feeds import QUOTE_TYPES
from quotemill.functions.clock import local_day, utc_day, utc_month
from quotemill.functions.prices import log_return, percent_of, percent_change
from quotemill.operators.asof import forward_fill_ticks
from quotemill.operators.latest import latest_by, pivot_latest
from quotemill.operators.medians import distribution_summary
from quotemill.operators.ordering import Ordering, lag
from quotemill.operators.partitioning import join_dimension
from quotemill.plans.markets import market_zones

QUOTE_SERIES = ["market_id", "casa"]
MAX_AGE = timedelta(hours=72)
_LOAD_ORDER = ["ingested_at", "raw_id"]

# 2**14 registers give distinct counts a standard error of 0.8%, using 16 KB per sketch.
_SKETCH_BITS = 14
_SKETCHES_PER_MONTH = 512


def filter_identified(quotes: DataFrame) -> DataFrame:
    """Keep quotes with a non-null type and timestamp."""
    return quotes.filter(F.col("casa").isNotNull() & F.col("fecha_utc").isNotNull())


def with_day(quotes: DataFrame) -> DataFrame:
    """Apply ``filter_identified`` and add the UTC date as ``fecha``."""
    return filter_identified(quotes).withColumn("fecha", utc_day(F.col("fecha_utc")))


def quote_group_key(time_col: str) -> list[str]:
    """Return the quote grouping key, with the string column last to speed up Spark's sort."""
    return ["market_id", time_col, "casa"]


def ticks(quotes: DataFrame) -> DataFrame:
    """Deduplicate quotes, keeping the latest version of each."""
    order_cols = [*_LOAD_ORDER, "venta", "compra"]
    latest = latest_by(
        filter_identified(quotes), quote_group_key("fecha_utc"), order_cols
    )
    return latest.select(*QUOTE_SERIES, "fecha_utc", "compra", "venta")


def latest_quotes(quotes: DataFrame) -> DataFrame:
    """Return the most recently loaded row for each market, type and UTC day."""
    order_cols = [*_LOAD_ORDER, "venta", "compra", "fecha_utc"]
    latest = latest_by(with_day(quotes), quote_group_key("fecha"), order_cols)
    return latest.select(
        *QUOTE_SERIES, "fecha", "compra", "venta", "fecha_utc", *_LOAD_ORDER
    )


def day_prices(
    quotes: DataFrame, quote_types: Sequence[str] = QUOTE_TYPES
) -> DataFrame:
    """Pivot day prices to one column per quote type, for each market and day with any quote."""
    return _pivot_sell_prices(with_day(quotes), "fecha", quote_types)


def type_spreads(quotes: DataFrame) -> DataFrame:
    """Compute each parallel type's spread over the official quote, ranked per market and day."""
    prices = day_prices(quotes.filter(F.col("casa").isin(*QUOTE_TYPES)))
    parallel_prices = (
        F.struct(F.lit(casa).alias("casa"), F.col(casa).alias("venta"))
        for casa in QUOTE_TYPES
        if casa != "oficial"
    )
    # Unlike unpivot, inline keeps the partitioning by day, so the ranking needs no second shuffle.
    unpivoted = prices.select(
        "market_id", "fecha", "oficial", F.inline(F.array(*parallel_prices))
    )
    spreads = unpivoted.filter(F.col("venta").isNotNull()).select(
        "market_id",
        "fecha",
        "casa",
        "venta",
        "oficial",
        percent_change(F.col("venta"), F.col("oficial")).alias("spread_pct"),
    )
    rank_window = Window.partitionBy("market_id", "fecha").orderBy(
        F.desc_nulls_last("spread_pct")
    )
    rank = F.when(F.col("spread_pct").isNotNull(), F.rank().over(rank_window))
    return spreads.withColumn("spread_rank", rank)


def local_day_prices(quotes: DataFrame, markets: DataFrame) -> DataFrame:
    """Compute day prices by market-local date. ``moved`` counts quotes whose UTC date differs."""
    with_zone = join_dimension(
        filter_identified(quotes).drop("compra"), market_zones(markets), ["market_id"]
    )
    ts = F.col("fecha_utc")
    localised = with_zone.withColumn(
        "fecha_local", local_day(ts, F.coalesce("zone", F.lit("UTC")))
    )
    prices = localised.groupBy(*quote_group_key("fecha_local")).agg(
        F.max(F.struct(*_LOAD_ORDER, "venta"))["venta"].alias("venta"),
        F.count("*").alias("quotes"),
        F.count_if(utc_day(ts) != F.col("fecha_local")).alias("moved"),
    )
    return prices.select(*QUOTE_SERIES, "fecha_local", "venta", "quotes", "moved")


def forward_fill_prices(quotes: DataFrame, max_age: timedelta = MAX_AGE) -> DataFrame:
    """Forward-fill missing tick prices for up to ``max_age`` and flag the filled values."""
    price_cols = ["compra", "venta"]
    by_time = Ordering(quotes, QUOTE_SERIES, ["fecha_utc"])
    filled = forward_fill_ticks(ticks(quotes), by_time, price_cols, max_age)
    flags = {
        f"{name}_is_filled": F.coalesce(
            F.col(f"{name}_at") < F.col("fecha_utc"), F.lit(False)
        )
        for name in price_cols
    }
    return filled.withColumns(flags).select(
        *QUOTE_SERIES, "fecha_utc", *price_cols, *flags
    )


def intraday_spreads(quotes: DataFrame, max_age: timedelta = MAX_AGE) -> DataFrame:
    """Compute each parallel tick's spread over the official quote as of its timestamp.

    This gives as-of join semantics without a join: both types are pivoted onto one timeline per
    market, and the official price is forward-filled.
    """
    quote_types = ["blue", "oficial"]
    pair_quotes = filter_identified(quotes).filter(F.col("casa").isin(*quote_types))
    by_time = Ordering(pair_quotes, ["market_id"], ["fecha_utc"])
    pivoted = _pivot_sell_prices(pair_quotes, "fecha_utc", quote_types)
    filled = forward_fill_ticks(pivoted, by_time, ["oficial"], max_age)
    spread = percent_change(F.col("blue"), F.col("oficial"))
    return filled.filter(F.col("blue").isNotNull()).select(
        "market_id",
        "fecha_utc",
        "blue",
        "oficial",
        "oficial_at",
        spread.alias("spread_pct"),
    )


def daily_bars(quotes: DataFrame) -> DataFrame:
    """Compute daily OHLC bars and realised volatility from sell prices."""
    key_cols = [*QUOTE_SERIES, "fecha"]
    by_time = Ordering(with_day(quotes), key_cols, ["fecha_utc"])
    valid_ticks = with_day(ticks(quotes)).filter(F.col("venta") > 0)
    tick_return = log_return(F.col("venta"), F.col("before"))
    return (
        by_time.scan(valid_ticks, before=lag(F.col("venta")))
        .groupBy(*key_cols)
        .agg(
            F.count("*").alias("ticks"),
            F.min_by("venta", "fecha_utc").alias("open_venta"),
            F.max_by("venta", "fecha_utc").alias("close_venta"),
            F.min("venta").alias("low_venta"),
            F.max("venta").alias("high_venta"),
            F.sqrt(F.sum(tick_return * tick_return)).alias("realized_volatility"),
        )
    )


def monthly_margins(quotes: DataFrame) -> DataFrame:
    """Summarise the buy-sell margin, as a percentage of sell price, per market, type and month."""
    buy, sell = F.col("compra"), F.col("venta")
    key_cols = [*QUOTE_SERIES, "month"]
    margins = (
        ticks(quotes)
        .filter((buy > 0) & (sell > 0))
        .withColumn("month", utc_month(F.col("fecha_utc")))
        .withColumn("margin", percent_of(sell - buy, sell))
    )
    return distribution_summary(margins, key_cols, "margin", crossed=buy > sell).select(
        *key_cols,
        F.col("count").alias("ticks"),
        "crossed",
        F.col("least").alias("min_margin"),
        F.col("greatest").alias("max_margin"),
        F.col("median").alias("median_margin"),
    )


def distinct_tick_estimates(quotes: DataFrame) -> DataFrame:
    """Estimate distinct tick and market counts per load month and overall (period ``all``).

    A single scan builds HyperLogLog sketches. These are merged in two stages, so that no task
    receives a sketch from every other task. The second stage also produces the overall total.
    """
    sketch_inputs = {
        "distinct_ticks": F.xxhash64(*QUOTE_SERIES, "fecha_utc"),
        "distinct_markets": F.col("market_id"),
    }
    sketches = (
        filter_identified(quotes)
        .withColumn("salt", F.spark_partition_id() % _SKETCHES_PER_MONTH)
        .groupBy(utc_month(F.col("ingested_at")).alias("month"), "salt")
        .agg(
            F.count("*").alias("quotes"),
            *(
                F.hll_sketch_agg(col, _SKETCH_BITS).alias(name)
                for name, col in sketch_inputs.items()
            ),
        )
    )
    month = F.format_string("%04d-%02d", F.year("month"), F.month("month"))
    period_sketches = sketches.withColumn(
        "period", F.explode(F.array(month, F.lit("all")))
    )
    return period_sketches.groupBy("period").agg(
        F.sum("quotes").alias("quotes"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in sketch_inputs
        ),
    )


def _pivot_sell_prices(
    quotes: DataFrame, time_col: str, quote_types: Sequence[str]
) -> DataFrame:
    key_cols = ["market_id", time_col]
    return pivot_latest(
        quotes,
        key_cols,
        on="casa",
        labels=quote_types,
        order=_LOAD_ORDER,
        value="venta",
    )
