"""Test flattening and type casting of raw documents. The malformed payloads are synthetic."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from quotemill.jobs.views import publish_staging_views
from quotemill.operators.shapes import profile_json_paths
from quotemill.plans import staging
from quotemill.queries import documents
from quotemill.sources.tables import RAW_SCHEMA, read_raw
from quotemill.sources.warehouse import Warehouse
from tests.helpers import (
    make_arrow_table,
    fix,
    frame,
    official,
    parallel,
    get_physical_plan,
    make_raw_table,
    rows,
)


def payloads(spark, *texts):
    return make_raw_table(
        spark, *((1, f"{n}.json", "2026-06-01", text) for n, text in enumerate(texts))
    )


def test_official_rates_are_timestamped_at_local_close(spark):
    staged_df = staging.stage_official(
        payloads(spark, official({"2026-06-29": 1250.5}))
    )
    assert rows(
        staged_df.drop("ingested_at", "source_file", "raw_id", "market_id")
    ) == [
        (4, "2026-06-29", "2026-06-29 21:00", 1250.5, "ARS", "bcra_oficial_minorista")
    ]


def test_series_timestamps_respect_historical_dst(spark):
    staged_df = staging.stage_series(
        payloads(spark, fix({"2022-06-29": "20", "2026-06-29": "17.5"}))
    )
    assert rows(staged_df, "fecha_utc") == [
        ("2022-06-29 05:00",),
        ("2026-06-29 06:00",),
    ]


def test_stage_official_reads_only_first_result(spark):
    texts = (
        '{"results": [{"detalle": [{"valor": 1}]}, {"detalle": [{"valor": 2}]}]}',
        '{"results": [null, {"detalle": [{"valor": 3}]}]}',
    )
    assert rows(staging.stage_official(payloads(spark, *texts)), "valor") == [(1,)]


def test_missing_empty_or_malformed_array_yields_no_rows(spark):
    texts = (
        '{"casa": "blue"}',
        "null",
        "[]",
        '[{"casa": "blue"}',
        '[{"casa": "blue"}] []',
        "",
    )
    assert rows(staging.stage_parallel(payloads(spark, *texts))) == []


def test_non_object_elements_yield_null_rows_without_dropping_siblings(spark):
    text = '[{"casa": "a"}, null, 5, [{"casa": "x"}], "{\\"casa\\": \\"y\\"}", {"casa": "b"}]'
    staged_df = staging.stage_parallel(payloads(spark, text))
    assert rows(staged_df, "casa") == [(None,)] * 4 + [("a",), ("b",)]


def test_duplicate_json_keys_use_last_value(spark):
    texts = ('[{"venta": 1, "venta": 2}]', '[{"venta": 3, "venta": null}]')
    irregular = '[{"venta": 4, "venta": 5}, false]'
    staged_df = staging.stage_parallel(payloads(spark, *texts, irregular))
    assert rows(staged_df, "raw_id", "venta") == [(1, 2), (2, None), (3, None), (3, 5)]


def test_high_precision_numbers_are_rounded_exactly(spark):
    plain = '[{"compra": 1.00004999999999999999, "venta": 1.00005}]'
    scientific = '[{"compra": 100004.999999999999999e-5, "venta": 100005e-5}]'
    staged_df = staging.stage_parallel(payloads(spark, plain, scientific))
    assert rows(staged_df, "compra", "venta") == [(1, 1.0001)] * 2


def test_strict_mode_error_reports_value_and_source_file(spark):
    valid_df = payloads(spark, official({"2026-06-01": None}))
    assert rows(staging.stage_official(valid_df, strict=True), "valor") == [(None,)]
    invalid_df = payloads(spark, official({"2026-06-01": "N/E"}))
    with pytest.raises(SparkRuntimeException, match="'N/E' in 0.json of market 1"):
        staging.stage_official(invalid_df, strict=True).collect()


def test_rejected_values_preserve_raw_text(spark):
    text = '[{"compra": 1.50e+12, "venta": " x "}, {"compra": 0, "venta": " x "}, {"venta": null}]'
    rejected_df = staging.rejected_values({"parallel": payloads(spark, text)})
    assert rows(rejected_df, "field", "raw_text", "occurrences") == [
        ("compra", "1.50e+12", 1),
        ("venta", " x ", 2),
    ]


def test_nested_rejected_values_preserve_raw_text(spark):
    nested = [
        '{"venta": 5, "x": 1.50}',
        "[1,\n 2.50]",
        '["]\\"", {}]',
        "[" * 1200 + "]" * 1200,
    ]
    text = (
        "[" + ", ".join(f'{{"compra": 1, "venta": {value}}}' for value in nested) + "]"
    )
    rejected_df = staging.rejected_values({"parallel": payloads(spark, text)})
    assert rows(rejected_df, "raw_text") == sorted(zip(nested))


@pytest.mark.parametrize("feed", staging.MODELS)
def test_rejected_values_filters_documents_before_parsing(spark, sample_dir, feed):
    plan = get_physical_plan(
        staging.rejected_values(read_raw(spark, sample_dir, [feed]))
    )
    assert "+- Filter" in plan[plan.rindex("from_json") :]


def test_single_rejected_value_is_detected_regardless_of_formatting(spark):
    cases = {
        '"venta"\t\r\n :\n"x"': "x",
        r'"vent\u0061": "x"': "x",
        r'"venta": "1\"2"': '1"2',
        '"venta": "null"': "null",
        '"venta": ""': "",
        '"venta": "1,5"': "1,5",
        '"venta": 1e9': "1e9",
        '"venta": 100000000': "100000000",
        '"venta": 99999999.99995': "99999999.99995",
        '"venta": 1, "venta": true': "true",
        '"venta": true, "venta": 1': None,
        '"other": {"venta": "x"}': None,
        r'"venta": "\u0031"': None,
        '"fechaActualizacion": "2024-02-29T10:00Z"': None,
        '"fechaActualizacion": "2026-02-29T10:00Z"': "2026-02-29T10:00Z",
        '"fechaActualizacion": "2026-02-28T10:00Z "': "2026-02-28T10:00Z ",
    }
    raw_df = payloads(spark, *(f'[{{"venta": 2.5}}, {{{member}}}]' for member in cases))
    expected = [
        (n, text) for n, text in enumerate(cases.values(), 1) if text is not None
    ]
    assert (
        rows(staging.rejected_values({"parallel": raw_df}), "raw_id", "raw_text")
        == expected
    )


def test_rejected_values_counts_duplicate_rows_and_keeps_null_keys(spark):
    invalid = official({"2026-06-01": "N/E"})
    valid = official({"2026-06-01": 1})
    records = [(1, 1, invalid), (1, 1, invalid), (1, 1, valid), (None, None, invalid)]
    records += [(2, 1, None), (3, 1, ""), (4, 1, invalid[:-1])]
    raw_df = frame(
        spark,
        RAW_SCHEMA,
        [(key, market, None, None, text) for key, market, text in records],
    )
    assert rows(staging.rejected_values({"official": raw_df})) == [
        ("official", None, None, "valor", "N/E", 1),
        ("official", 1, 1, "valor", "N/E", 2),
    ]
    assert rows(staging.rejected_values({"official": raw_df.limit(0)})) == []


def test_values_exceeding_parser_limits_do_not_drop_rows(spark):
    deeply_nested = "[" * 5000 + "]" * 5000
    members = (
        f'"compra": {"9" * 1001}',
        f'"compra": {deeply_nested}',
        f'"extra": {deeply_nested}',
    )
    texts = (f'[{{{member}, "venta": 2.5}}, {{"venta": 3}}]' for member in members)
    staged_df = staging.stage_parallel(payloads(spark, *texts))
    assert rows(staged_df, "compra", "venta") == [(None, 2.5)] * 3 + [(None, 3)] * 3


def test_id_parsing_is_consistent_for_regular_and_irregular_documents(spark):
    texts = (
        f'{{"results": [{{"idVariable": {number}, "detalle": [{element}]}}]}}'
        for number in ("4", "4.0")
        for element in ("{}", "false")
    )
    staged_df = staging.stage_official(payloads(spark, *texts))
    assert rows(staged_df, "raw_id", "id_variable") == [
        (1, 4),
        (2, 4),
        (3, None),
        (4, None),
    ]


def test_json_profile_preserves_special_keys_and_deep_nesting(spark):
    raw_df = payloads(spark, '{"a:1, \\"2" : -1.5e3}', "[" * 1200 + "]" * 1200)
    profile = rows(
        profile_json_paths(raw_df, "source_file", "raw_payload", "ingested_at"),
        "path",
        "kind",
    )
    levels = [("$" + "[]" * depth, "array") for depth in range(1200)]
    assert profile == sorted([("$", "object"), ('$.a:1, "2', "number"), *levels])


def test_json_profile_counts_types_at_every_depth(spark):
    raw_df = payloads(spark, '{"a": 1, "a": [[true, "1"], {}], "": null}', "[NaN]")
    profile_df = profile_json_paths(raw_df, "source_file", "raw_payload", "ingested_at")
    assert rows(profile_df, "path", "kind", "occurrences") == [
        ("$", "object", 1),
        ("$.", "null", 1),
        ("$.a", "array", 1),
        ("$.a[]", "array", 1),
        ("$.a[]", "object", 1),
        ("$.a[][]", "boolean", 1),
        ("$.a[][]", "string", 1),
    ]


def test_filter_does_not_duplicate_json_parsing(spark, sample_dir):
    staged_df = documents.stage_parallel(spark, sample_dir)
    filtered_plan = get_physical_plan(staged_df.filter("casa = 'blue' AND venta > 0"))
    assert filtered_plan.count("from_json") == get_physical_plan(staged_df).count(
        "from_json"
    )


def test_published_views_reflect_appends_across_sessions(spark, warehouse):
    publish_staging_views(warehouse)
    reader = spark.newSession()
    writer = Warehouse(spark, warehouse.root).raw["parallel"]
    assert rows(reader.table("staging.stage_parallel")) == []

    irregular = '[{"casa": "bolsa", "venta": 1, "venta": 8}, 5]'
    writer.append(payloads(spark, parallel("2026-06-01", blue=7), irregular))
    staged_df = reader.table("staging.stage_parallel")
    assert rows(staged_df, "casa", "venta") == [(None, None), ("blue", 7), ("bolsa", 8)]
    assert rows(staged_df) == rows(staging.stage_parallel(writer.read()))

    versions = warehouse.raw_versions()
    publish_staging_views(warehouse)
    assert warehouse.raw_versions() == versions


def test_input_table_view_picks_up_new_files(spark, tmp_path):
    table_dir = tmp_path / "raw_parallel.parquet"
    table_dir.mkdir()

    def add_file(price):
        document = (
            price,
            1,
            f"{price}.json",
            "2026-06-01",
            parallel("2026-06-01", blue=price),
        )
        pq.write_table(
            make_arrow_table(RAW_SCHEMA, [document]), table_dir / f"{price}.parquet"
        )

    add_file(1)
    documents.stage_parallel(spark, str(tmp_path))
    add_file(2)
    assert rows(spark.table("stage_parallel"), "venta") == [(1,), (2,)]
