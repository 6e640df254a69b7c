"""Test the daily marts' business rules with documents small enough to verify manually."""

from __future__ import annotations

from datetime import UTC, date, datetime

import pytest
from pyspark.errors import SparkRuntimeException

from quotemill.feeds import RATE_FEEDS
from quotemill.jobs import marts as jobs
from quotemill.jobs.merge import catch_up_daily_rates, merge_daily_rates
from quotemill.jobs.views import publish_marts
from quotemill.plans import lineage, marts
from quotemill.plans.staging import stage_rates
from tests.helpers import fix, official, parallel, make_raw_table, rows

NOW = datetime(2026, 6, 30, 12, tzinfo=UTC)


def june_date(day):
    return date(2026, 6, day)


def loaded(payload, ingested_at="2026-06-20", source_file="a.json", market=1):
    return market, source_file, ingested_at, payload


def feeds(spark, **documents):
    return {
        feed: make_raw_table(spark, *documents.get(feed, ())) for feed in RATE_FEEDS
    }


def daily_rates(spark, as_of, **documents):
    return marts.daily_rates(
        marts.observations(stage_rates(feeds(spark, **documents))), as_of
    )


def test_rate_is_forward_filled_for_three_days(spark):
    rates_df = daily_rates(
        spark, june_date(6), official=[loaded(official({"2026-06-01": 10}))]
    )
    assert rows(
        rates_df, "fecha", "bcra_oficial", "bcra_is_filled", "mxn_fix", "mxn_is_filled"
    ) == [
        ("2026-06-01", 10, False, None, True),
        ("2026-06-02", 10, True, None, True),
        ("2026-06-03", 10, True, None, True),
        ("2026-06-04", 10, True, None, True),
        ("2026-06-05", None, False, None, False),
        ("2026-06-06", None, False, None, False),
    ]


def test_latest_load_takes_precedence_even_with_null_or_stale_file(spark):
    documents = [
        loaded(
            official({"2026-06-01": 10, "2026-06-02": 11}), "2026-06-02", "new.json"
        ),
        loaded(
            official({"2026-06-01": 9, "2026-06-02": None}), "2026-06-09", "late.json"
        ),
    ]
    rates_df = daily_rates(spark, june_date(2), official=documents)
    assert rows(rates_df, "bcra_oficial", "bcra_is_filled") == [(9, False), (9, True)]

    reports_df = marts.rate_reports(stage_rates(feeds(spark, official=documents)))
    assert rows(lineage.stale_overrides(reports_df).drop("market_id", "rate")) == [
        ("2026-06-01", 9, "late.json", 10, "new.json"),
        ("2026-06-02", None, "late.json", 11, "new.json"),
    ]


def test_date_spine_starts_at_first_official_feed_date(spark):
    rates_df = daily_rates(
        spark,
        june_date(3),
        official=[loaded(official({"2026-06-03": None, "2026-06-04": 5}))],
        series=[
            loaded(fix({"2026-06-02": "17"})),
            loaded(fix({"2026-06-03": "18"}), market=2),
        ],
    )
    assert rows(rates_df) == [(1, "2026-06-03", None, None, None, True, True, True)]


def test_day_with_only_parallel_rate_has_no_spread_row(spark):
    rates_df = daily_rates(
        spark,
        june_date(5),
        official=[loaded(official({"2026-06-01": 100}))],
        parallel=[loaded(parallel("2026-06-04", blue=150, Blue=999))],
    )
    assert rows(marts.daily_spreads(rates_df), "fecha", "spread_arg_pct")[-2:] == [
        ("2026-06-03", None),
        ("2026-06-04", 50),
    ]


def test_zero_official_rate_raises_only_in_strict_mode(spark, warehouse):
    raw_feeds = feeds(
        spark,
        official=[loaded(official({"2026-06-01": 0}))],
        parallel=[loaded(parallel("2026-06-01", blue=150))],
    )
    jobs.rebuild_daily_rates(warehouse, stage_rates(raw_feeds), june_date(1))
    lenient_rows = rows(
        jobs.rebuild_daily_spreads(warehouse, NOW), "spread_arg_pct", "calculated_at"
    )
    assert lenient_rows == [(None, "2026-06-30 12:00")]
    with pytest.raises(SparkRuntimeException, match="zero rate"):
        jobs.rebuild_daily_spreads(warehouse, NOW, strict=True)
    assert warehouse.daily_spreads.read().count() == 1


def test_rebuild_replaces_table_and_published_view(spark, warehouse):
    def rebuild_and_count(**documents):
        jobs.rebuild_daily_rates(
            warehouse, stage_rates(feeds(spark, **documents)), june_date(2)
        )
        jobs.rebuild_daily_spreads(warehouse, NOW)
        publish_marts(warehouse, "dashboard")
        return spark.table("dashboard.daily_spreads").count()

    assert rebuild_and_count(official=[loaded(official({"2026-06-01": 1}))]) == 2
    assert rebuild_and_count(series=[loaded(fix({"2026-06-01": "17"}))]) == 0


def test_incremental_merges_match_full_rebuild_and_are_idempotent(spark, warehouse):
    def merge(as_of):
        return rows(
            catch_up_daily_rates(warehouse, as_of), "fecha", "bcra_oficial", "change"
        )

    table = warehouse.raw["official"]
    table.append(
        make_raw_table(spark, loaded(official({"2026-06-02": 1, "2026-06-03": 2})))
    )
    assert len(merge(june_date(4))) == 3

    late_payload = official({"2026-06-01": 7, "2026-06-03": 3})
    table.append(make_raw_table(spark, loaded(late_payload, "2026-06-21", "b.json")))
    assert merge(june_date(5)) == [
        ("2026-06-01", 7, "insert"),
        ("2026-06-03", 3, "update"),
        ("2026-06-04", 3, "update"),
        ("2026-06-05", 3, "insert"),
    ]
    assert merge(june_date(5)) == []
    assert (
        rows(merge_daily_rates(warehouse, warehouse.rate_documents(), june_date(5)))
        == []
    )

    observations_df = marts.observations(stage_rates(warehouse.rate_documents()))
    assert rows(warehouse.daily_rates.read()) == rows(
        marts.daily_rates(observations_df, june_date(5))
    )


def test_replay_uses_only_documents_before_cutoff_and_does_not_modify_marts(
    spark, warehouse
):
    raw_feeds = feeds(
        spark,
        official=[
            loaded(official({"2026-06-01": 100}), "2026-06-01 23:59:59"),
            loaded(official({"2026-06-01": 75}), "2026-06-02", "b.json"),
        ],
        parallel=[loaded(parallel("2026-06-01", blue=150), "2026-06-01 16:00")],
    )
    replayed_df = jobs.replay_spreads(
        warehouse, raw_feeds, datetime(2026, 6, 2, tzinfo=UTC), june_date(9)
    )
    columns = ("fecha", "spread_arg_pct", "current_spread_pct", "changed")
    assert rows(replayed_df, *columns) == [("2026-06-01", 50, 100, True)]
    assert not warehouse.daily_spreads.exists()
