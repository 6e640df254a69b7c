"""Expose warehouse tables as views for SQL users and dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotemill.feeds import RATE_FEEDS
from quotemill.plans import staging
from quotemill.sources.filesystem import qualify_path
from quotemill.sources.stored import Table
from quotemill.sources.warehouse import Warehouse


def publish_staging_views(
    warehouse: Warehouse, namespace: str = "staging", *, strict: bool = False
) -> None:
    """Publish ``stage_official``, ``stage_parallel`` and ``stage_series`` in ``namespace``.

    The views are plain SQL over the raw table folders and are not materialized. Any session sharing
    the catalog can query them, and they reflect rows appended by any writer.
    """
    warehouse.spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(namespace)}")
    for feed in RATE_FEEDS:
        warehouse.raw[feed].create()
        create_staging_view(
            warehouse.spark, feed, warehouse.raw[feed].path, namespace, strict=strict
        )


def create_staging_view(
    spark: SparkSession,
    feed: str,
    path: str,
    namespace: str | None = None,
    *,
    strict: bool = False,
) -> None:
    """Create the ``stage_<feed>`` view, which reads raw documents from ``path`` at query time."""
    name = f"stage_{feed}"
    view_clause = (
        f"TEMPORARY VIEW {name}"
        if namespace is None
        else f"VIEW {_quote_identifier(namespace)}.{name}"
    )
    query = staging.model_sql(feed, _parquet_table_ref(spark, path), strict=strict)
    spark.sql(f"CREATE OR REPLACE {view_clause} AS {query}")


def register_temp_views(warehouse: Warehouse) -> None:
    """Register ``stage_<feed>``, ``raw_<feed>`` and all other existing tables as temporary views."""
    for feed, documents in warehouse.read_raw().items():
        documents.createOrReplaceTempView(f"raw_{feed}")
        if feed in staging.MODELS:
            staging.MODELS[feed](documents).createOrReplaceTempView(f"stage_{feed}")
    for name, table in vars(warehouse).items():
        if isinstance(table, Table) and table.exists():
            table.read().createOrReplaceTempView(name)


def publish_marts(warehouse: Warehouse, database: str) -> None:
    """Point the ``daily_rates`` and ``daily_spreads`` views in ``database`` at the current marts.

    The views are stored in the session's catalog and read plain Parquet, so consumers do not need
    this library. Each swap is atomic: a dashboard sees the old or the new table, never a mixture.
    """
    spark = warehouse.spark
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}")
    tables = {
        "daily_rates": warehouse.daily_rates,
        "daily_spreads": warehouse.daily_spreads,
    }
    for name, table in tables.items():
        table_ref = _parquet_table_ref(spark, table.plain_folder())
        spark.sql(
            f"CREATE OR REPLACE VIEW {_quote_identifier(database)}.{name} AS SELECT * FROM {table_ref}"
        )


def summarize_staging_views(
    spark: SparkSession, namespace: str = "staging"
) -> DataFrame:
    """Return the published views' row count, day count and value sum per ``model`` and market."""
    views = {
        feed: spark.table(f"{_quote_identifier(namespace)}.stage_{feed}")
        for feed in RATE_FEEDS
    }
    return staging.totals(views)


def _parquet_table_ref(spark: SparkSession, path: str) -> str:
    return f"parquet.{_quote_identifier(qualify_path(spark, path))}"


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
