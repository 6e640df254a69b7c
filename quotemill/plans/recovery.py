"""Recover values from documents with alternative layouts that staging skips.

A cheap prefilter selects the few candidate documents. Only those are parsed without a schema.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from quotemill.functions.clock import utc_day_sql
from quotemill.functions.documents import allow_duplicate_keys, verbatim_variant
from quotemill.functions.readers import (
    read_day_first_date,
    read_instant,
    read_iso_date,
    read_price,
)
from quotemill.operators.changes import union_labelled
from quotemill.plans.staging import SERIES_LAYOUT


class _RecoveryRule(NamedTuple):
    """Recovery SQL for a feed: ``suspect`` prefilters payloads and ``day`` parses a record's date.

    ``records`` maps each layout to SQL that extracts an array of (item, day, value) from the
    VARIANT ``root``, or null if the layout does not match. The first matching layout is used.
    """

    suspect: str
    records: Mapping[str, str]
    day: str


def _at(path: str, data_type: str) -> str:
    return f"try_variant_get(root, '${path}', '{data_type}')"


def _singleton_array_sql(record_sql: str) -> str:
    return f"nvl2({record_sql}, array({record_sql}), NULL)"


def _rate_records_sql(rates_sql: str) -> str:
    return f"transform({rates_sql}, rate -> (NULL, rate.fecha, rate.valor))"


_MAX_LAYOUT_DEPTH = 7
_RECORDS_SCHEMA = "array<struct<item:string, fecha:string, valor:string>>"
_RATE_SCHEMA = "struct<fecha:string, valor:string>"
_QUOTE_SCHEMA = "struct<casa:string, fechaActualizacion:string, venta:string>"
_ROOT_MEMBERS = _at("", "map<string,variant>")
_RESULT_MEMBERS = _at(".results[0]", "map<string,variant>")
_SHALLOW_PARSE_SQL = "from_json(raw_payload, 'results array<struct<detalle:string>>')"

_RECOVERY_RULES = {
    "official": _RecoveryRule(
        f"startswith(get({_SHALLOW_PARSE_SQL}.results, 0).detalle, '[') IS NOT TRUE",
        {
            "flat": f"""CASE WHEN map_contains_key({_RESULT_MEMBERS}, 'fecha')
                AND NOT map_contains_key({_RESULT_MEMBERS}, 'detalle')
                THEN {_rate_records_sql(_singleton_array_sql(_at(".results[0]", _RATE_SCHEMA)))} END""",
            "single": _rate_records_sql(
                _singleton_array_sql(_at(".results[0].detalle", _RATE_SCHEMA))
            ),
        },
        read_iso_date("fecha"),
    ),
    "parallel": _RecoveryRule(
        r"rlike(raw_payload, r'\A\s*+\{')",
        {
            "wrapped": _at(".cotizaciones", f"array<{_QUOTE_SCHEMA}>"),
            "single": f"""CASE WHEN map_contains_key({_ROOT_MEMBERS}, 'casa')
                THEN {_singleton_array_sql(_at("", _QUOTE_SCHEMA))} END""",
        },
        utc_day_sql(read_instant("fecha")),
    ),
    "series": _RecoveryRule(
        r"rlike(raw_payload, r'\A\s*+\[')",
        {
            "wrapped": f"""flatten(array_compact(transform(
                flatten(array_compact({_at("", f"array<{SERIES_LAYOUT.schema}>")}.bmx.series)),
                one -> transform(one.datos, point -> (one.idSerie, point.fecha, point.dato))
            )))""",
        },
        read_day_first_date("fecha"),
    ),
}


def recovered_values(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per record in an alternative ``layout``, cast to the staging types."""
    recovered = {}
    for feed, documents in raw.items():
        rule = _RECOVERY_RULES[feed]
        layouts_sql = ", ".join(
            f"struct('{layout}' AS layout, CAST({records_sql} AS {_RECORDS_SCHEMA}) AS records)"
            for layout, records_sql in rule.records.items()
        )
        matches_sql = (
            f"filter(array({layouts_sql}), reading -> reading.records IS NOT NULL)"
        )
        root_sql = verbatim_variant("raw_payload", _MAX_LAYOUT_DEPTH)
        allow_duplicate_keys(documents.sparkSession)
        recovered[feed] = (
            documents.filter(rule.suspect)
            .selectExpr("id AS raw_id", "market_id", f"{root_sql} AS root")
            .selectExpr("raw_id", "market_id", f"inline(slice({matches_sql}, 1, 1))")
            .selectExpr("raw_id", "market_id", "layout", "inline(records)")
            .selectExpr(
                "* EXCEPT (fecha, valor)",
                f"{rule.day} AS fecha_local",
                f"{read_price('valor')} AS valor",
            )
        )
    return union_labelled(recovered, "feed")
