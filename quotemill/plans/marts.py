"""Daily marts for each market, and other daily comparisons between its feeds.

Staged rows are first reduced to *observations*: one row per market and day, with the latest report
of each rate. That single aggregation deduplicates all overlapping pulls. Downstream row counts are
bounded by the date range, and observations from separate loads merge without reparsing any JSON.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.feeds import FIX_SERIES, INTERBANK_SERIES
from quotemill.functions.prices import percent_change
from quotemill.operators.calendar import forward_fill, so_far
from quotemill.operators.changes import union_all
from quotemill.operators.outliers import with_sigma_test

DAY_KEY = ["market_id", "fecha"]
MAX_GAP_DAYS = 3
SIGMAS = 2

# Maps each of the daily table's three rates to the flag that marks its forward-filled days.
FLAGS = {
    "bcra_oficial": "bcra_is_filled",
    "dolar_blue": "dolar_blue_is_filled",
    "mxn_fix": "mxn_is_filled",
}
_RATE_SOURCES = {
    "bcra_oficial": ("official", "valor"),
    "dolar_blue": ("parallel", "venta"),
    "mxn_fix": ("series", "valor"),
}


def is_daily_rate(feed: str) -> Column:
    """Check whether a staged row of ``feed`` reports one of the daily table's rates."""
    if feed == "parallel":
        return F.col("casa") == "blue"
    return F.col("id_serie") == FIX_SERIES if feed == "series" else F.lit(True)


def rate_reports(
    staged: Mapping[str, DataFrame], rate_cols: Sequence[str] = (*FLAGS,)
) -> DataFrame:
    """Union the staged reports for the daily table's ``rate_cols``, with one column per rate."""
    return union_all(
        _build_reports(staged[feed].filter(is_daily_rate(feed)), value_col, rate)
        for rate, (feed, value_col) in _RATE_SOURCES.items()
        if rate in rate_cols
    )


def newest_reports(reports: DataFrame, *also_by: str) -> DataFrame:
    """Return the latest report of each rate per market and day, even if its value is null.

    The resulting observations have the input's schema, so they can be merged with further reports.
    """
    key_cols = [*DAY_KEY, *also_by]
    rate_cols = [name for name in reports.columns if name not in key_cols]
    return aggregate_by_day(
        reports, key_cols, *(F.max(rate).alias(rate) for rate in rate_cols)
    )


def aggregate_by_day(
    reports: DataFrame, key_cols: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Aggregate the reports that have a non-null date.

    Null dates are dropped after aggregating. Otherwise Catalyst would push the date filter below
    the staging projection, and every date would be parsed twice.
    """
    grouped = reports.groupBy(*key_cols).agg(
        *agg_exprs, F.count("fecha").alias("_dated")
    )
    return grouped.filter("_dated > 0").drop("_dated")


def observations(staged: Mapping[str, DataFrame]) -> DataFrame:
    """Build the observations for the three daily rates."""
    return newest_reports(rate_reports(staged))


def since_first_official_day(observations_df: DataFrame) -> DataFrame:
    """Keep observations from each market's first official report on, even if its value is null."""
    has_started = F.count("bcra_oficial").over(so_far(["market_id"], "fecha")) > 0
    return (
        observations_df.withColumn("_has_begun", has_started)
        .filter("_has_begun")
        .drop("_has_begun")
    )


def daily_rates(
    observations_df: DataFrame, as_of: date, max_gap: int = MAX_GAP_DAYS
) -> DataFrame:
    """Return one row per market and day, from the market's first official day through ``as_of``.

    Rates are forward-filled for up to ``max_gap`` days and flagged. A rate that is missing at the
    start of the date range is flagged for the same period, although its value stays null.
    """
    daily = _values(since_first_official_day(observations_df), *FLAGS)
    filled = forward_fill(
        daily, ["market_id"], "fecha", list(FLAGS), end=as_of, max_gap=max_gap
    )
    in_initial_period = F.datediff("fecha", "first_day") <= max_gap
    flags = (
        F.coalesce(F.col(f"{rate}_day") < F.col("fecha"), in_initial_period).alias(flag)
        for rate, flag in FLAGS.items()
    )
    return filled.select(*DAY_KEY, *FLAGS, *flags)


def daily_spreads(rates: DataFrame, *, strict: bool = False) -> DataFrame:
    """Compute the parallel-over-official percentage spread for days with an official or fix rate.

    A zero official rate gives a null spread, or fails the job if ``strict``.
    """
    spread = percent_change(F.col("dolar_blue"), F.col("bcra_oficial"), strict=strict)
    return rates.dropna(how="all", subset=["bcra_oficial", "mxn_fix"]).select(
        *DAY_KEY,
        "bcra_oficial",
        "dolar_blue",
        spread.alias("spread_arg_pct"),
        "mxn_fix",
        *FLAGS.values(),
    )


def spread_anomalies(spreads: DataFrame, sigmas: float = SIGMAS) -> DataFrame:
    """Find days whose spread is more than ``sigmas`` standard deviations from the market's mean."""
    non_null = spreads.select(*DAY_KEY, "spread_arg_pct").filter(
        F.col("spread_arg_pct").isNotNull()
    )
    flagged = with_sigma_test(non_null, ["market_id"], "spread_arg_pct", sigmas)
    margin = sigmas * F.col("sigma")
    bounds = {
        "upper_bound": F.col("media") + margin,
        "lower_bound": F.col("media") - margin,
    }
    return flagged.filter(F.col("side").isNotNull()).drop("side").withColumns(bounds)


def split_observations_at(
    staged: Mapping[str, DataFrame], cutoff: datetime
) -> DataFrame:
    """Build observations separately for loads before ``cutoff`` (``is_early``) and the rest."""
    loaded_at = F.coalesce(*(F.col(rate)["ingested_at"] for rate in FLAGS))
    flagged = rate_reports(staged).withColumn("is_early", loaded_at < cutoff)
    return newest_reports(flagged, "is_early")


def replayed_spreads(
    split_observations: DataFrame, as_of: date, now: date
) -> DataFrame:
    """Rebuild the spreads at ``as_of`` from early observations and compare with current spreads."""
    historical = daily_spreads(
        daily_rates(split_observations.filter("is_early").drop("is_early"), as_of)
    )
    current = daily_spreads(
        daily_rates(newest_reports(split_observations.drop("is_early")), now)
    )
    current_spreads = current.select(
        *DAY_KEY, F.col("spread_arg_pct").alias("current_spread_pct")
    )
    has_changed = ~F.col("spread_arg_pct").eqNullSafe(F.col("current_spread_pct"))
    return historical.join(current_spreads, DAY_KEY, "left").withColumn(
        "changed", has_changed
    )


def changes_by_market(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Summarize row counts and differences per market between two versions of a daily table."""
    values = F.struct(*(name for name in new_df.columns if name not in DAY_KEY))
    before, after = F.col("before"), F.col("after")
    joined = old_df.select(*DAY_KEY, values.alias("before")).join(
        new_df.select(*DAY_KEY, values.alias("after")), DAY_KEY, "full"
    )
    new_date = F.when(after.isNotNull(), F.col("fecha"))
    return joined.groupBy("market_id").agg(
        F.count(before).alias("rows_before"),
        F.count(after).alias("rows_after"),
        F.count_if(before.isNull()).alias("added"),
        F.count_if(after.isNull()).alias("removed"),
        F.count_if(before != after).alias("changed"),
        F.min(new_date).alias("first_day"),
        F.max(new_date).alias("last_day"),
    )


def cross_rates(rates: DataFrame) -> DataFrame:
    """Price the second currency in units of the first, at the official and parallel rates."""

    def compute_cross_rate(rate: str, output_col: str) -> Column:
        return (
            F.round(F.try_divide(rate, "mxn_fix"), 4)
            .cast("decimal(20,4)")
            .alias(output_col)
        )

    fill_flags = (F.col(rate).isNotNull() & F.col(flag) for rate, flag in FLAGS.items())
    priced = rates.dropna(how="all", subset=["bcra_oficial", "dolar_blue"])
    return priced.filter(F.col("mxn_fix") > 0).select(
        *DAY_KEY,
        compute_cross_rate("bcra_oficial", "cross_oficial"),
        compute_cross_rate("dolar_blue", "cross_blue"),
        F.greatest(*fill_flags).alias("is_filled"),
    )


def fix_interbank_spread(series: DataFrame) -> DataFrame:
    """Compute the second currency's interbank-over-fix percentage spread on published days."""
    series_ids = {"mxn_fix": FIX_SERIES, "mxn_interbank": INTERBANK_SERIES}
    series_id = F.col("id_serie")
    report = F.col("report")
    selected_series = series.filter(series_id.isin(*series_ids.values()))
    reports = _build_reports(selected_series, "valor", "report", "id_serie").select(
        *DAY_KEY,
        *(
            F.when(series_id == series_ids[rate], report).alias(rate)
            for rate in series_ids
        ),
    )
    daily = _values(newest_reports(reports), *series_ids).dropna(
        how="all", subset=list(series_ids)
    )
    return daily.withColumn(
        "spread_pct", percent_change(F.col("mxn_interbank"), F.col("mxn_fix"))
    )


def reconcile_official_rates(
    official: DataFrame, parallel: DataFrame, tolerance: Decimal = Decimal("0.005")
) -> DataFrame:
    """Compare the official feed's rate with the official quote in the parallel feed, day by day.

    The two match when they differ by at most ``tolerance``, as a fraction of the official rate.
    """
    rate_cols = ["bcra_oficial", "quoted_oficial"]
    published, quoted = map(F.col, rate_cols)
    reports = union_all(
        [
            _build_reports(official, "valor", "bcra_oficial"),
            _build_reports(
                parallel.filter(F.col("casa") == "oficial"), "venta", "quoted_oficial"
            ),
        ]
    )
    status = (
        F.when(quoted.isNull(), "official_only")
        .when(published.isNull(), "quoted_only")
        .when(F.abs(quoted - published) <= F.abs(published) * tolerance, "match")
        .otherwise("mismatch")
    )
    daily = _values(newest_reports(reports), *rate_cols).dropna(
        how="all", subset=rate_cols
    )
    return daily.withColumns({"difference": quoted - published, "status": status})


def _build_reports(
    staged: DataFrame, value_col: str, rate: str, *extra_cols: str
) -> DataFrame:
    """Wrap each value in a report struct that sorts by load time, then file name, then value."""
    report = F.struct("ingested_at", "source_file", F.col(value_col).alias("value"))
    local_date = F.col("fecha_local").alias("fecha")
    return staged.select("market_id", local_date, report.alias(rate), *extra_cols)


def _values(observations_df: DataFrame, *rate_cols: str) -> DataFrame:
    return observations_df.select(
        *DAY_KEY, *(F.col(rate)["value"].alias(rate) for rate in rate_cols)
    )
