"""Load latency and coverage of raw documents, based on the pull timestamps in their file names.

``raw`` maps feed names to raw tables. Both models reduce documents to days or months in their first
aggregation, so a very frequently pulled market does not cause skew.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.feeds import LOOKBACK_DAYS, RUN_PERIOD
from quotemill.functions.clock import SECOND, utc_day, utc_month
from quotemill.functions.readers import read_file_stamp
from quotemill.operators.changes import union_labelled
from quotemill.plans.payloads import FEED_KEY, record_counts


def load_delays(
    raw: Mapping[str, DataFrame], allowed_delay: timedelta = RUN_PERIOD
) -> DataFrame:
    """Summarise the pull-to-load delay in seconds per feed, market and load month.

    ``late`` counts files delayed by more than ``allowed_delay``. ``unstamped`` counts files with
    no valid timestamp in their name.
    """
    delay = F.col("delay")
    pulled_at = F.expr(read_file_stamp("source_file"))
    return (
        union_labelled(raw, "feed")
        .withColumn("delay", F.unix_seconds("ingested_at") - F.unix_seconds(pulled_at))
        .groupBy(*FEED_KEY, utc_month(F.col("ingested_at")).alias("month"))
        .agg(
            F.count("*").alias("documents"),
            F.count_if(delay.isNull()).alias("unstamped"),
            F.count_if(delay > allowed_delay // SECOND).alias("late"),
            F.avg(delay).alias("mean_delay_s"),
            F.max(delay).alias("max_delay_s"),
        )
    )


def find_coverage_gaps(
    raw: Mapping[str, DataFrame], as_of: date, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Find date ranges between a feed's pulls that no lookback covers, even one run on ``as_of``.

    Only pulls that returned records count. Each covers its UTC day and ``lookback_days`` before it.
    """
    pull_days = (
        record_counts(raw)
        .groupBy(
            *FEED_KEY, utc_day(F.expr(read_file_stamp("source_file"))).alias("day")
        )
        .agg(F.max("records").alias("records"))
        .filter((F.col("records") > 0) & (F.col("day") <= as_of))
    )
    next_pull = F.lead("day").over(Window.partitionBy(*FEED_KEY).orderBy("day"))
    gaps = pull_days.select(
        *FEED_KEY,
        F.date_add("day", 1).alias("first_day"),
        F.date_sub(F.coalesce(next_pull, F.lit(as_of)), lookback_days + 1).alias(
            "last_day"
        ),
    )
    return gaps.withColumn("days", F.datediff("last_day", "first_day") + 1).filter(
        "days > 0"
    )
