"""Test the built-in queries against their reference SQL."""

from __future__ import annotations

from importlib import import_module
from pathlib import Path

import pytest

from quotemill.queries.listing import all_queries
from quotemill.sources.tables import SCHEMAS
from tests.helpers import assert_same_table, get_physical_plan, run_sql

QUERIES = all_queries()
SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(import_module(f"{query.__module__}_sql"), name.upper(), None))
}
UNSCALABLE_PLAN_NODES = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "SinglePartition",
    "BatchEvalPython",
)


def test_only_approximate_and_model_queries_lack_reference_sql():
    assert set(QUERIES) - set(SQL) == {
        "approx_distinct_ticks",
        "approx_spread_quantiles",
        "garch_volatility_fit",
        "learned_quote_anomalies",
        "market_spread_clusters",
        "spread_forecast",
    }


def test_every_query_is_documented():
    text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in QUERIES if f"`{name}`" not in text] == []


@pytest.mark.parametrize(
    ("name", "shuffles", "pushed", "absent"),
    [
        ("fill_limited", 2, "IsNotNull(fecha_local)", "Join"),
        ("quote_type_spreads", 1, "In(casa", "compra"),
        ("trailing_spread_anomalies", 2, "In(casa, [blue,oficial])", "compra"),
        ("buy_sell_margins", 3, "IsNotNull(casa)", "Join"),
    ],
)
def test_plans_push_down_filters_and_limit_shuffles(
    spark, sample_dir, name, shuffles, pushed, absent
):
    plan = get_physical_plan(QUERIES[name](spark, sample_dir))
    assert plan.count("Exchange") == shuffles
    assert pushed in plan.split("PushedFilters")[1]
    assert absent not in plan


@pytest.mark.parametrize(
    "name",
    [
        "buy_sell_margins",
        "daily_quote_bars",
        "feed_freshness",
        "fill_limited",
        "fill_tick_gaps",
        "intraday_spread_asof",
        "spread_statistics",
    ],
)
def test_partial_aggregation_runs_before_first_shuffle(spark, sample_dir, name):
    first_stage = get_physical_plan(QUERIES[name](spark, sample_dir)).split("Exchange")[
        -1
    ]
    assert "partial_" in first_stage


@pytest.mark.parametrize("name", SQL)
def test_matches_sql_with_scalable_plan_on_sample_data(
    spark, sample_dir, written_plans, name
):
    result_df = QUERIES[name](spark, sample_dir)
    plans = "".join([*written_plans, get_physical_plan(result_df)])
    assert [node for node in UNSCALABLE_PLAN_NODES if node in plans] == []
    expected = run_sql(SQL[name], sample_dir)
    assert len(expected) > 0
    assert_same_table(result_df.toArrow(), expected)


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("name", SQL)
def test_matches_sql_on_dirty_data_with_skew_handling(spark, rough_dir, name):
    assert_same_table(
        QUERIES[name](spark, rough_dir).toArrow(), run_sql(SQL[name], rough_dir)
    )


@pytest.mark.usefixtures("broadcast_limit")
@pytest.mark.parametrize("broadcast_limit", [20], indirect=True)
@pytest.mark.parametrize("name", ["load_outcomes", "incremental_rates_merge"])
def test_matches_sql_when_new_data_exceeds_broadcast_limit(spark, sample_dir, name):
    assert_same_table(
        QUERIES[name](spark, sample_dir).toArrow(), run_sql(SQL[name], sample_dir)
    )


@pytest.mark.parametrize(
    "name", [n for n in QUERIES if n not in SQL or n.startswith("stream_")]
)
def test_models_and_streams_handle_empty_input(spark, rough_dir, tmp_path, name):
    for table in SCHEMAS:
        (tmp_path / f"{table}.parquet").mkdir()
    result = QUERIES[name](spark, str(tmp_path)).toArrow()
    assert len(result) == 0
    if name in SQL:
        assert_same_table(result, run_sql(SQL[name], rough_dir)[:0])
