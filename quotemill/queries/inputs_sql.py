"""DuckDB expressions and CTEs shared by the reference queries.

The SQL favours readability and easy verification over speed: it uses plain spines, joins and
full-partition windows where the Spark plans use optimised equivalents.
"""

from __future__ import annotations

TODAY = "DATE '2026-06-30'"
FEEDS = "('official', 'parallel', 'series', 'catalog')"
QUOTE_TYPES = (
    "('oficial', 'blue', 'bolsa', 'contadoconliqui', 'mayorista', 'cripto', 'tarjeta')"
)


def utc_day(timestamp: str) -> str:
    """Return the UTC date of a timestamp, regardless of the connection's time zone."""
    return f"CAST({timestamp} AT TIME ZONE 'UTC' AS DATE)"


def month_of(day: str) -> str:
    """Truncate a date to the first day of its month."""
    return f"CAST(date_trunc('month', {day}) AS DATE)"


def exact_divide(dividend: str, divisor: str, scale: int, precision: int = 20) -> str:
    """Divide exactly, rounding half away from zero. DuckDB would divide decimals as doubles."""
    numerator, denominator = (
        f"CAST(abs({operand}) * 10000::HUGEINT AS HUGEINT)"
        for operand in (dividend, divisor)
    )
    unscaled = f"(2 * {numerator} * {10**scale} + {denominator}) // (2 * nullif({denominator}, 0))"
    signed = (
        f"CAST(sign({dividend}) * sign({divisor}) * ({unscaled}) AS DECIMAL(30, 0))"
    )
    return f"CAST({signed} * {10**-scale:.{scale}f} AS DECIMAL({precision}, {scale}))"


def percent_over(price: str, base: str) -> str:
    """Return the percent change from ``base`` to ``price``, or null if ``base`` is zero."""
    return exact_divide(f"100 * ({price} - {base})", base, 2)


def member(json_object: str, key: str) -> str:
    """Extract the JSON value for ``key``, using the last duplicate key (``->`` uses the first)."""
    position = f"list_position(list_reverse(json_keys({json_object})), '{key}')"
    return f"json_extract({json_object}, '$.*')[-{position}]"


def member_text(json_object: str, key: str) -> str:
    """Extract the value for ``key`` as a string, or null if it is missing or JSON null."""
    return f"json_extract_string({member(json_object, key)}, '$')"


def json_elements(json_array: str) -> str:
    """Extract the elements of a JSON array as a list; other JSON types give an empty list."""
    return f"json_extract({json_array}, '$[*]')"


def is_json(text: str) -> str:
    """Check for valid RFC 8259 JSON. DuckDB also accepts NaN, Infinity and trailing commas."""
    without_strings = rf"""regexp_replace({text}, '"(\\.|[^"\\])*"', '""', 'g')"""
    extension_pattern = r"'(?i)nan|inf|,\s*[\]}]'"
    uses_extensions = f"regexp_matches({without_strings}, {extension_pattern})"
    return f"coalesce(json_valid({text}) AND NOT {uses_extensions}, false)"


def try_parse_json(text: str) -> str:
    """Parse a string as JSON, returning null if it is malformed."""
    return f"CASE WHEN {is_json(text)} THEN TRY_CAST({text} AS JSON) END"


def price(text: str) -> str:
    """Cast a string to a decimal price, returning null on invalid input or overflow."""
    pattern = r"'\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*'"
    return f"CASE WHEN regexp_full_match({text}, {pattern}) THEN TRY_CAST({text} AS DECIMAL(12,4)) END"


def try_cast_int(text: str) -> str:
    """Cast a string to a 32-bit integer, returning null on invalid input or overflow."""
    pattern = r"'\s*[+-]?\d+\s*'"
    return f"CASE WHEN regexp_full_match({text}, {pattern}) THEN TRY_CAST({text} AS INTEGER) END"


STORED_DOCUMENTS = """
    SELECT 'official' AS feed, * FROM raw_official
    UNION ALL SELECT 'parallel', * FROM raw_parallel
    UNION ALL SELECT 'series', * FROM raw_series
    UNION ALL SELECT 'catalog', * FROM raw_catalog
"""

RAW_CTE = f"raw AS ({STORED_DOCUMENTS})"

# The three staging models over ``raw``. Each keeps the raw strings alongside the typed values.
STAGING_CTES = rf"""
payloads AS (
    SELECT feed, id AS raw_id, market_id, source_file, ingested_at, {try_parse_json("raw_payload")} AS root
    FROM raw WHERE feed <> 'catalog'
),
official_results AS (
    SELECT * EXCLUDE (root), {json_elements(member("root", "results"))}[1] AS result
    FROM payloads WHERE feed = 'official'
),
official_items AS (
    SELECT * EXCLUDE (result), {member_text("result", "idVariable")} AS id_text,
        unnest({json_elements(member("result", "detalle"))}) AS item
    FROM official_results
),
staged_official AS (
    SELECT * EXCLUDE (item),
        {member_text("item", "fecha")} AS fecha_text,
        {member_text("item", "valor")} AS valor_text,
        {try_cast_int("id_text")} AS id_variable,
        CASE WHEN regexp_full_match(fecha_text, '\d{{4}}-\d\d-\d\d')
            THEN TRY_CAST(fecha_text AS DATE) END AS fecha_local,
        (fecha_local + TIME '18:00') AT TIME ZONE 'America/Argentina/Buenos_Aires' AS fecha_utc,
        {price("valor_text")} AS valor,
        'ARS' AS moneda,
        'bcra_oficial_minorista' AS fuente
    FROM official_items
),
parallel_items AS (
    SELECT * EXCLUDE (root), unnest({json_elements("root")}) AS item
    FROM payloads WHERE feed = 'parallel'
),
staged_parallel AS (
    SELECT * EXCLUDE (item),
        {member_text("item", "casa")} AS casa,
        {member_text("item", "nombre")} AS nombre,
        {member_text("item", "compra")} AS compra_text,
        {member_text("item", "venta")} AS venta_text,
        {member_text("item", "fechaActualizacion")} AS fecha_text,
        {price("compra_text")} AS compra,
        {price("venta_text")} AS venta,
        CASE
            WHEN regexp_full_match(fecha_text, '\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?')
            THEN TRY_CAST(fecha_text || 'Z' AS TIMESTAMPTZ)
            WHEN regexp_full_match(fecha_text, '\d{{4}}-\d\d-\d\dT[\d:.]+(Z|[+-][\d:]+)')
            THEN TRY_CAST(fecha_text AS TIMESTAMPTZ)
        END AS fecha_utc,
        {utc_day("fecha_utc")} AS fecha_local,
        'ARS' AS moneda
    FROM parallel_items
),
series_entries AS (
    SELECT * EXCLUDE (root), unnest({json_elements(member(member("root", "bmx"), "series"))}) AS entry
    FROM payloads WHERE feed = 'series'
),
series_items AS (
    SELECT * EXCLUDE (entry),
        {member_text("entry", "idSerie")} AS id_serie,
        {member_text("entry", "titulo")} AS titulo,
        unnest({json_elements(member("entry", "datos"))}) AS item
    FROM series_entries
),
staged_series AS (
    SELECT * EXCLUDE (item),
        {member_text("item", "fecha")} AS fecha_text,
        {member_text("item", "dato")} AS dato_text,
        CASE WHEN regexp_full_match(fecha_text, '\d\d?/\d\d?/\d{{4}}')
            THEN CAST(try_strptime(fecha_text, '%d/%m/%Y') AS DATE) END AS fecha_local,
        CAST(fecha_local AS TIMESTAMP) AT TIME ZONE 'America/Mexico_City' AS fecha_utc,
        {price("dato_text")} AS valor,
        'MXN' AS moneda
    FROM series_items
)"""

DAY_VALUES_CTE = """
day_values AS (
    SELECT series_id, fecha_local AS fecha, valor
    FROM series_history
    WHERE series_id IS NOT NULL AND fecha_local IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY series_id, fecha_local
        ORDER BY ingested_at DESC, raw_id DESC, valor DESC NULLS LAST
    ) = 1
)"""

DAY_PRICES_CTES = f"""
day_prices AS (
    SELECT market_id, casa, {utc_day("fecha_utc")} AS fecha, venta
    FROM quote_history
    WHERE casa IS NOT NULL AND fecha_utc IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY market_id, casa, fecha
        ORDER BY ingested_at DESC, raw_id DESC, venta DESC NULLS LAST
    ) = 1
)"""

PULL_SPREADS_CTES = f"""
pull_prices AS (
    SELECT market_id, raw_id, ingested_at,
        max(venta) FILTER (casa = 'blue') AS blue,
        max(venta) FILTER (casa = 'oficial') AS oficial
    FROM quote_history GROUP BY ALL
),
pull_spreads AS (
    SELECT market_id, raw_id, ingested_at, {percent_over("blue", "oficial")} AS spread_pct
    FROM pull_prices WHERE blue IS NOT NULL AND oficial <> 0
)"""
