"""Streaming queries over typed quotes: new ticks, OHLC bars, quality checks and spread alerts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotemill.feeds import RUN_PERIOD
from quotemill.functions.clock import time_bucket_start
from quotemill.functions.moments import Moments
from quotemill.operators.checks import ERROR, PASS, fails_any
from quotemill.operators.ordering import Ordering, running_sum
from quotemill.operators.partitioning import join_dimension
from quotemill.plans.marts import SIGMAS
from quotemill.plans.quality import critical_quote_checks
from quotemill.plans.quotes import QUOTE_SERIES, quote_group_key, filter_identified
from quotemill.plans.spreads import MARKET_KEY, pull_spreads
from quotemill.sources.scratch import cached
from quotemill.sources.warehouse import Warehouse
from quotemill.streaming.batches import MicroBatch, start


def append_new_ticks(
    warehouse: Warehouse, quotes: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Deduplicate quotes across batches and append each first occurrence to ``ticks``.

    A corrected price counts as a new quote. The stream must be ordered by ingestion time.
    """
    tick_key = [*QUOTE_SERIES, "fecha_utc"]
    dedup_key = [*tick_key, "compra", "venta"]

    def process_batch(batch: MicroBatch) -> None:
        ticks_df = batch.rows.groupBy(*dedup_key).agg(
            F.min("ingested_at").alias("first_seen")
        )
        if batch.is_first:
            batch.append(warehouse.ticks, ticks_df)
            return
        with cached(ticks_df):
            existing_df = warehouse.ticks.read_matching(ticks_df, tick_key).alias(
                "known"
            )
            is_duplicate = [
                F.expr(f"seen.{name} <=> known.{name}") for name in dedup_key
            ]
            batch.append(
                warehouse.ticks,
                ticks_df.alias("seen").join(existing_df, is_duplicate, "left_anti"),
            )

    return start(
        warehouse, "new_ticks", filter_identified(quotes), process_batch, every
    )


def keep_bars(
    warehouse: Warehouse,
    quotes: DataFrame,
    every: str | None = None,
    width: timedelta = RUN_PERIOD,
) -> StreamingQuery:
    """Maintain OHLC bars per market, type and event-time window; read them with ``read_bars``.

    Each bar stores its opening and closing quotes so that late-arriving quotes can replace them.
    """
    table = warehouse.bars

    def merge_bars(bars_df: DataFrame) -> DataFrame:
        merged_df = bars_df.groupBy(*quote_group_key("window_start")).agg(
            F.sum("quotes").alias("quotes"),
            F.min("opening").alias("opening"),
            F.max("closing").alias("closing"),
            F.min("low_venta").alias("low_venta"),
            F.max("high_venta").alias("high_venta"),
        )
        return merged_df.select(bars_df.columns)

    def process_batch(batch: MicroBatch) -> None:
        batch.merge(table, merge_bars(batch.rows), merge_bars)

    quote = F.struct("fecha_utc", "ingested_at", "venta")
    single_quote_bars_df = (
        filter_identified(quotes)
        .filter(F.col("venta").isNotNull())
        .select(
            *QUOTE_SERIES,
            time_bucket_start(F.col("fecha_utc"), width).alias("window_start"),
            F.lit(1).alias("quotes"),
            quote.alias("opening"),
            quote.alias("closing"),
            F.col("venta").alias("low_venta"),
            F.col("venta").alias("high_venta"),
        )
    )
    return start(warehouse, "bars", single_quote_bars_df, process_batch, every)


def read_bars(warehouse: Warehouse) -> DataFrame:
    """Read the OHLC bars that ``keep_bars`` has written so far."""
    return warehouse.bars.read().select(
        *warehouse.bars.key,
        "quotes",
        F.col("opening.venta").alias("open_venta"),
        F.col("closing.venta").alias("close_venta"),
        "low_venta",
        "high_venta",
    )


def check_quotes(
    warehouse: Warehouse, quotes: DataFrame, every: str | None = None
) -> list[StreamingQuery]:
    """Count check failures per two-hour run in ``check_counts`` and quarantine ``failing_quotes``.

    The counts grow by only twelve rows a day, so Spark's state store can retain them indefinitely.
    """
    checks = critical_quote_checks()
    is_failing = fails_any(list(checks.values()))
    run_window = F.window("ingested_at", f"{RUN_PERIOD.total_seconds():.0f} seconds")
    counts_df = quotes.groupBy(run_window).agg(
        F.count("*").alias("quotes"),
        *(F.count_if(check.selects).alias(name) for name, check in checks.items()),
        F.count_if(is_failing).alias("failed"),
    )
    status = F.when(F.col("failed") > 0, ERROR).otherwise(PASS).alias("status")
    window_start = F.col("window.start").alias("window_start")
    report_df = counts_df.select(window_start, "quotes", *checks, "failed", status)

    def update_counts(batch: MicroBatch) -> None:
        with cached(batch.rows) as df:
            # Force evaluation so that the state store advances even if the write is skipped.
            df.count()
            batch.upsert(warehouse.check_counts, df)

    def quarantine(batch: MicroBatch) -> None:
        batch.append(warehouse.failing_quotes, batch.rows)

    return [
        start(warehouse, "check_counts", report_df, update_counts, every),
        start(
            warehouse, "failing_quotes", quotes.filter(is_failing), quarantine, every
        ),
    ]


def raise_spread_alerts(
    warehouse: Warehouse,
    quotes: DataFrame,
    every: str | None = None,
    sigmas: float = SIGMAS,
    min_pulls: int = 20,
) -> StreamingQuery:
    """Append to ``spread_alerts`` each pull whose spread is an outlier in its market's history.

    The stream must be ordered by ingestion time and must not split a pull across batches. Each
    market's history is stored as three exact sums in ``spread_history``. Within a batch, running
    sums are computed in blocks so that a skewed market is not processed by a single task.
    """
    past = Moments.named("past")
    running = Moments.named("so_far")
    spread = F.col("spread_pct")
    current = Moments.of(spread)

    def sum_moments(df: DataFrame) -> DataFrame:
        return df.groupBy(*MARKET_KEY).agg(*past.summed().aliased("past"))

    def process_batch(batch: MicroBatch) -> None:
        with cached(pull_spreads(batch.rows)) as pulls_df:
            batch_moments_df = sum_moments(
                pulls_df.withColumns(current.columns("past"))
            )
            ordering = Ordering(pulls_df, MARKET_KEY, ["ingested_at", "raw_id"])
            sums = {
                name: running_sum(col)
                for name, col in current.columns("so_far").items()
            }
            stats_df, history = ordering.scan(pulls_df, **sums), running - current
            if not batch.is_first:
                existing_df = warehouse.spread_history.read_matching(
                    batch_moments_df, MARKET_KEY
                )
                stats_df, history = (
                    join_dimension(stats_df, existing_df, MARKET_KEY),
                    history + past.or_zero(),
                )
            stats_df = stats_df.select(*pulls_df.columns, *history.aliased("past"))
            is_alert = (past.count >= min_pulls) & past.excludes(spread, sigmas)
            alerts_df = stats_df.filter(is_alert).select(
                *pulls_df.columns,
                past.count.alias("history_pulls"),
                past.mean.alias("media"),
                past.sigma.alias("sigma"),
            )
            # Write alerts first, so a replayed batch never alerts on history that includes itself.
            batch.append(warehouse.spread_alerts, alerts_df)
            batch.merge(warehouse.spread_history, batch_moments_df, sum_moments)

    return start(
        warehouse,
        "spread_alerts",
        quotes.drop("compra", "fecha_utc"),
        process_batch,
        every,
    )
