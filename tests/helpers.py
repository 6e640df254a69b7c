"""Helpers for building small test inputs and comparing results.

Rows are plain tuples, with decimals as numbers, and dates and UTC timestamps as ISO strings.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal
from math import isclose
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotemill.sources.tables import RAW_SCHEMA, SCHEMAS


def make_arrow_table(schema: str, records: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from ``records`` and a DDL ``schema``."""
    arrow_schema, records = to_arrow_schema(StructType.fromDDL(schema)), list(records)
    columns = []
    for i, field in enumerate(arrow_schema):
        values = pa.array(
            [None if r[i] is None else str(r[i]) for r in records], pa.string()
        )
        if pa.types.is_timestamp(field.type):
            values = values.cast(pa.timestamp("us"))
        columns.append(values.cast(field.type))
    return pa.table(columns, schema=arrow_schema)


def frame(spark: SparkSession, schema: str, records: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``records`` and a DDL ``schema``."""
    return spark.createDataFrame(make_arrow_table(schema, records), schema)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``df`` as sorted tuples, optionally selecting only ``columns``."""
    table = (df.select(*columns) if columns else df).toArrow()
    return [tuple(map(_normalize_value, row)) for row in _sorted_rows(table)]


def evaluate(
    spark: SparkSession, expression: Column, schema: str, records: Iterable[tuple]
) -> list[Any]:
    """Evaluate ``expression`` for each record, preserving input order."""
    indexed_df = frame(
        spark, f"n int, {schema}", [(n, *row) for n, row in enumerate(records)]
    )
    return [
        value for _, value in rows(indexed_df.select("n", expression.alias("result")))
    ]


def make_raw_table(
    spark: SparkSession, *documents: tuple[int, str, str, str]
) -> DataFrame:
    """Build a raw table from (market ID, file name, ingestion time, payload) tuples."""
    return frame(
        spark, RAW_SCHEMA, [(n, *document) for n, document in enumerate(documents, 1)]
    )


def official(values: Mapping[str, Any]) -> str:
    """Build an official feed payload from values keyed by ISO date."""
    entries = [{"fecha": day, "valor": value} for day, value in values.items()]
    return json.dumps({"results": [{"idVariable": 4, "detalle": entries}]}, indent=2)


def parallel(day: str, **prices: Any) -> str:
    """Build a parallel feed payload from sell prices keyed by quote type."""
    updated = {"fechaActualizacion": f"{day}T15:00:00.000Z"}
    quotes = [
        {"casa": casa, "compra": 1, "venta": sell} | updated
        for casa, sell in prices.items()
    ]
    return json.dumps(quotes, indent=2)


def fix(values: Mapping[str, Any]) -> str:
    """Build a series feed payload containing only the FIX rate, from values keyed by ISO date."""
    entries = [
        {"fecha": "/".join(day.split("-")[::-1]), "dato": v}
        for day, v in values.items()
    ]
    return json.dumps(
        {"bmx": {"series": [{"idSerie": "SF60653", "datos": entries}]}}, indent=2
    )


def run_sql(sql: str, data_dir: Path | str) -> pa.Table:
    """Run ``sql`` in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'; SET threads = 2")
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            if path.exists():
                connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    assert _fields(actual) == _fields(
        expected
    ), f"{_fields(actual)} != {_fields(expected)}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    return df._jdf.queryExecution().executedPlan().toString()


def _fields(table: pa.Table) -> list[str]:
    return [f"{field.name} {field.type}".split("[")[0] for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = (
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    )
    return sorted(
        zip(*(column.to_pylist() for column in columns)), key=_nulls_first_key
    )


def _nulls_first_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]


def _normalize_value(value: Any) -> Any:
    if isinstance(value, datetime):
        return str(value).removesuffix(":00")
    if isinstance(value, date):
        return str(value)
    return float(value) if isinstance(value, Decimal) else value


def _values_match(got: Any, wanted: Any) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
