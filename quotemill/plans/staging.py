"""Staging models: flatten raw JSON documents into one typed row per value.

Each payload is parsed once with an explicit schema of string leaf fields, then cast. None of the
models shuffle, so they also work on streaming DataFrames. An unparseable value becomes null and
its row is kept; with ``strict`` the job fails with an error that names the source file.

A model is a chain of SQL projections, so it can back either a DataFrame or a catalog view.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill import feeds
from quotemill.functions.clock import utc_day_sql, wall_clock_to_utc
from quotemill.functions.documents import (
    may_violate_patterns,
    may_have_nested_value,
    may_lose_precision,
    parse_document,
)
from quotemill.functions.readers import (
    Parser,
    is_unparseable,
    read_day_first_date,
    read_instant,
    read_int,
    read_iso_date,
    read_price,
    make_strict,
    get_valid_pattern,
)
from quotemill.operators.changes import union_labelled

Projection = tuple[str, ...]


@dataclass(frozen=True)
class Layout:
    """A feed's JSON schema, field parsers and staged output columns.

    ``path`` is the path to the outer array. If its elements hold the values in a nested array,
    ``inner`` is that array's key. ``columns`` are expressions over the typed fields.
    """

    schema: str
    readers: Mapping[str, Parser]
    columns: Projection
    path: tuple[str, ...] = ()
    inner: str | None = None
    first_only: bool = False


_OFFICIAL_CLOSE_UTC = wall_clock_to_utc(
    "fecha", feeds.OFFICIAL_CLOSE_MINUTE, f"'{feeds.OFFICIAL_ZONE}'"
)
_SERIES_MIDNIGHT_UTC = wall_clock_to_utc("fecha", 0, f"'{feeds.SERIES_ZONE}'")
_UPDATE_TIME_EXPRS = (
    "fechaActualizacion AS fecha_utc",
    f"{utc_day_sql('fechaActualizacion')} AS fecha_local",
)

OFFICIAL_LAYOUT = Layout(
    "struct<results:array<struct<"
    "idVariable:string, detalle:array<struct<fecha:string, valor:string>>>>>",
    {"idVariable": read_int, "fecha": read_iso_date, "valor": read_price},
    (
        "idVariable AS id_variable",
        "fecha AS fecha_local",
        f"{_OFFICIAL_CLOSE_UTC} AS fecha_utc",
        "valor",
        "'ARS' AS moneda",
        f"'{feeds.OFFICIAL_SOURCE}' AS fuente",
    ),
    path=("results",),
    inner="detalle",
    first_only=True,
)
PARALLEL_LAYOUT = Layout(
    "array<struct<"
    "casa:string, nombre:string, compra:string, venta:string, fechaActualizacion:string>>",
    {"compra": read_price, "venta": read_price, "fechaActualizacion": read_instant},
    ("casa", "nombre", "compra", "venta", *_UPDATE_TIME_EXPRS, "'ARS' AS moneda"),
)
SELL_PRICES_LAYOUT = Layout(
    "array<struct<casa:string, venta:string, fechaActualizacion:string>>",
    {"venta": read_price, "fechaActualizacion": read_instant},
    ("casa", "venta", *_UPDATE_TIME_EXPRS),
)
SERIES_LAYOUT = Layout(
    "struct<bmx:struct<series:array<struct<"
    "idSerie:string, titulo:string, datos:array<struct<fecha:string, dato:string>>>>>>",
    {"fecha": read_day_first_date, "dato": read_price},
    (
        "idSerie AS id_serie",
        "titulo",
        "fecha AS fecha_local",
        f"{_SERIES_MIDNIGHT_UTC} AS fecha_utc",
        "dato AS valor",
        "'MXN' AS moneda",
    ),
    path=("bmx", "series"),
    inner="datos",
)

_LAYOUTS = {
    "official": OFFICIAL_LAYOUT,
    "parallel": PARALLEL_LAYOUT,
    "series": SERIES_LAYOUT,
}
_LINEAGE_COLUMNS = ("raw_id", "market_id", "source_file", "ingested_at")
_PAYLOAD_COLUMN = "raw_payload"


def stage_official(raw: DataFrame, *, strict: bool = False) -> DataFrame:
    """Stage the official rates in each document's first result, timestamped at the local close."""
    return _apply_projections(raw, _model(OFFICIAL_LAYOUT, strict))


def stage_parallel(raw: DataFrame, *, strict: bool = False) -> DataFrame:
    """Stage the buy and sell prices of every quote in each snapshot, dated in UTC."""
    return _apply_projections(raw, _model(PARALLEL_LAYOUT, strict))


def stage_series(raw: DataFrame, *, strict: bool = False) -> DataFrame:
    """Stage the values of every series in each document, timestamped at local midnight."""
    return _apply_projections(raw, _model(SERIES_LAYOUT, strict))


MODELS = {
    "official": stage_official,
    "parallel": stage_parallel,
    "series": stage_series,
}


def model_sql(feed: str, raw_table: str, *, strict: bool = False) -> str:
    """Return the staging model for ``feed`` as a Spark SQL query over ``raw_table``."""
    query = f"SELECT * FROM {raw_table}"
    for projection in _model(_LAYOUTS[feed], strict):
        query = f"SELECT {', '.join(projection)} FROM ({query})"
    return query


def stage_rates(
    raw: Mapping[str, DataFrame], *, strict: bool = False
) -> dict[str, DataFrame]:
    """Stage the given rate feeds for the marts and their quality checks.

    Catalyst prunes unused columns but not the JSON parse schema. Quote names and buy prices, a
    quarter of the work, are therefore omitted unless ``strict`` needs to validate them.
    """
    layouts = _LAYOUTS if strict else _LAYOUTS | {"parallel": SELL_PRICES_LAYOUT}
    return {
        feed: _apply_projections(raw[feed], _model(layouts[feed], strict))
        for feed in raw
    }


def to_quote_history(parallel_df: DataFrame) -> DataFrame:
    """Convert parallel-market snapshots to the quote history used by the intraday models."""
    columns = (
        "raw_id",
        "market_id",
        "ingested_at",
        "casa",
        "compra",
        "venta",
        "fecha_utc",
    )
    return stage_parallel(parallel_df).select(*columns)


def totals(staged: Mapping[str, DataFrame]) -> DataFrame:
    """Return row count, document count, date range and value sum per ``model`` and market."""
    dfs_by_model = {
        f"stage_{feed}": df.withColumnRenamed("venta", "valor")
        for feed, df in staged.items()
    }
    return (
        union_labelled(dfs_by_model, "model")
        .groupBy("model", "market_id")
        .agg(
            F.count("*").alias("staged_rows"),
            F.count_distinct("raw_id").alias("documents"),
            F.min("fecha_local").alias("first_day"),
            F.max("fecha_local").alias("last_day"),
            F.sum("valor").alias("value_sum"),
        )
    )


def rejected_values(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Return the raw text of non-null dates and prices that fail to parse, counted per document.

    Documents are not parsed if a check on their raw text shows that all such values are valid.
    """
    rejects_by_feed = {}
    for feed, raw_df in raw.items():
        layout = _LAYOUTS[feed]
        parsers = {
            key: parser
            for key, parser in layout.readers.items()
            if parser is not read_int
        }
        patterns = {key: get_valid_pattern(parser) for key, parser in parsers.items()}
        candidates_df = raw_df.filter(may_violate_patterns(_PAYLOAD_COLUMN, patterns))
        may_be_nested = may_have_nested_value(_PAYLOAD_COLUMN, parsers)
        document_expr = parse_document(
            _PAYLOAD_COLUMN, layout.schema, quote_if="true", verbatim_if=may_be_nested
        )
        reject_exprs = ", ".join(
            f"if({is_unparseable(key, parser)}, struct('{key}' AS field, {key} AS raw_text), NULL)"
            for key, parser in parsers.items()
        )
        reject_projection = ("raw_id", "market_id", f"inline(array({reject_exprs}))")
        rejects_by_feed[feed] = _apply_projections(
            candidates_df,
            [*_unnest_projections(layout, document_expr), reject_projection],
        )
    return (
        union_labelled(rejects_by_feed, "feed")
        .filter(F.col("field").isNotNull())
        .groupBy("feed", "raw_id", "market_id", "field", "raw_text")
        .agg(F.count("*").alias("occurrences"))
    )


def _model(layout: Layout, strict: bool) -> list[Projection]:
    source_expr = "format_string('%s of market %d', source_file, market_id)"
    cast_exprs = (
        f"{(make_strict(parser, source_expr) if strict else parser)(key)} AS {key}"
        for key, parser in layout.readers.items()
    )
    document_expr = parse_document(
        _PAYLOAD_COLUMN, layout.schema, quote_if=may_lose_precision(_PAYLOAD_COLUMN)
    )
    return [
        *_unnest_projections(layout, document_expr),
        (f"* EXCEPT ({', '.join(layout.readers)})", *cast_exprs),
        (*_LINEAGE_COLUMNS, *layout.columns),
    ]


def _unnest_projections(layout: Layout, document_expr: str) -> list[Projection]:
    """Build projections that yield a row per innermost element and a string column per field."""
    array_expr = ".".join([document_expr, *layout.path])
    if layout.first_only:
        array_expr = f"slice({array_expr}, 1, 1)"
    outer = ("id AS raw_id", *_LINEAGE_COLUMNS[1:], f"inline({array_expr})")
    return [outer, ("*", f"inline({layout.inner})")] if layout.inner else [outer]


def _apply_projections(raw: DataFrame, projections: Iterable[Projection]) -> DataFrame:
    for projection in projections:
        raw = raw.selectExpr(*projection)
    return raw
