"""DuckDB reference SQL for the raw document queries."""

from __future__ import annotations

from quotemill.queries.inputs_sql import (
    RAW_CTE,
    STAGING_CTES,
    STORED_DOCUMENTS,
    TODAY,
    json_elements,
    member,
    member_text,
    month_of,
    try_parse_json,
    utc_day,
    try_cast_int,
)

STAGE_OFFICIAL = f"""
WITH {RAW_CTE}, {STAGING_CTES}
SELECT raw_id, market_id, source_file, ingested_at, id_variable, fecha_local, fecha_utc, valor,
    moneda, fuente
FROM staged_official
"""

STAGE_PARALLEL = f"""
WITH {RAW_CTE}, {STAGING_CTES}
SELECT raw_id, market_id, source_file, ingested_at, casa, nombre, compra, venta, fecha_utc,
    fecha_local, moneda
FROM staged_parallel
"""

STAGE_SERIES = f"""
WITH {RAW_CTE}, {STAGING_CTES}
SELECT raw_id, market_id, source_file, ingested_at, id_serie, titulo, fecha_local, fecha_utc,
    valor, moneda
FROM staged_series
"""

STAGING_REJECTS = f"""
WITH {RAW_CTE}, {STAGING_CTES},
untyped (feed, raw_id, market_id, field, raw_text) AS (
    SELECT feed, raw_id, market_id, 'fecha', fecha_text
    FROM staged_official WHERE fecha_local IS NULL
    UNION ALL SELECT feed, raw_id, market_id, 'valor', valor_text
    FROM staged_official WHERE valor IS NULL
    UNION ALL SELECT feed, raw_id, market_id, 'compra', compra_text
    FROM staged_parallel WHERE compra IS NULL
    UNION ALL SELECT feed, raw_id, market_id, 'venta', venta_text
    FROM staged_parallel WHERE venta IS NULL
    UNION ALL SELECT feed, raw_id, market_id, 'fechaActualizacion', fecha_text
    FROM staged_parallel WHERE fecha_utc IS NULL
    UNION ALL SELECT feed, raw_id, market_id, 'fecha', fecha_text
    FROM staged_series WHERE fecha_local IS NULL
    UNION ALL SELECT feed, raw_id, market_id, 'dato', dato_text
    FROM staged_series WHERE valor IS NULL
)
SELECT *, count(*) AS occurrences FROM untyped WHERE raw_text IS NOT NULL GROUP BY ALL
"""

PAYLOAD_RECORD_COUNTS = f"""
WITH {RAW_CTE},
roots AS (SELECT *, {try_parse_json("raw_payload")} AS root FROM raw),
outlines AS (
    SELECT *,
        {json_elements(member("root", "results"))} AS results,
        {json_elements(member(member("root", "bmx"), "series"))} AS entries
    FROM roots
)
SELECT feed, id AS raw_id, market_id, source_file,
    CAST(coalesce(CASE feed
        WHEN 'official' THEN len({json_elements(member("results[1]", "detalle"))})
        WHEN 'parallel' THEN len({json_elements("root")})
        WHEN 'series' THEN list_sum([len({json_elements(member("one", "datos"))}) FOR one IN entries])
        ELSE len(results)
    END, 0) AS BIGINT) AS records,
    CASE WHEN feed = 'series' THEN coalesce(len(entries), 0) END AS series_count
FROM outlines
"""

PAYLOAD_SHAPE_DRIFT = f"""
WITH RECURSIVE {RAW_CTE},
nodes AS (
    SELECT feed, id, ingested_at, '$' AS path, {try_parse_json("raw_payload")} AS node FROM raw
    UNION ALL
    SELECT feed, id, ingested_at, path || child.step, child.node
    FROM (
        SELECT feed, id, ingested_at, path, unnest(list_concat(
            [{{'step': '[]', 'node': item}} FOR item IN {json_elements("node")}],
            [{{
                'step': '.' || name,
                'node': (node -> '$.*')[-list_position(list_reverse(json_keys(node)), name)]
            }} FOR name IN list_distinct(json_keys(node))]
        )) AS child
        FROM nodes
    )
)
SELECT feed, path,
    CASE json_type(node)
        WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number'
    END AS kind,
    count(*) AS occurrences, count(DISTINCT id) AS documents,
    min(ingested_at) AS first_seen, max(ingested_at) AS last_seen
FROM nodes WHERE node IS NOT NULL GROUP BY ALL
"""

PAYLOAD_SEARCH = f"""
WITH {RAW_CTE}, {STAGING_CTES}
SELECT feed, raw_id, market_id, source_file, ingested_at
FROM parallel_items
WHERE {member_text("item", "casa")} = 'blue' AND json_type({member("item", "venta")}) = 'NULL'
UNION
SELECT feed, raw_id, market_id, source_file, ingested_at
FROM staged_series WHERE id_serie = 'SF60653' AND dato_text = 'N/E'
"""

UNCHANGED_SNAPSHOTS = f"""
WITH {RAW_CTE},
numbered AS (
    SELECT *,
        row_number() OVER (PARTITION BY feed, market_id ORDER BY source_file, id)
        - row_number() OVER (PARTITION BY feed, market_id, raw_payload ORDER BY source_file, id)
        AS run
    FROM raw
)
SELECT feed, market_id, min(source_file) AS first_file, max(source_file) AS last_file,
    count(*) AS documents, length(raw_payload) AS payload_length,
    first(id ORDER BY source_file, id) AS first_id
FROM numbered GROUP BY feed, market_id, raw_payload, run HAVING count(*) > 1
"""

FEED_FRESHNESS = f"""
WITH {RAW_CTE},
silences AS (
    SELECT feed, market_id, ingested_at,
        epoch_us(ingested_at)
        - lag(epoch_us(ingested_at)) OVER (PARTITION BY feed, market_id ORDER BY ingested_at)
        AS silence
    FROM raw
),
expected AS (
    SELECT market_id, unnest(['official', 'parallel', 'series', 'catalog']) AS feed FROM markets
)
SELECT market_id, feed, count(ingested_at) AS documents, max(ingested_at) AS last_loaded,
    max(silence) // 1000000 AS longest_silence_s,
    CASE
        WHEN max(ingested_at) IS NULL THEN 'never'
        WHEN max(ingested_at) < TIMESTAMPTZ '2026-06-27 00:00:00Z' THEN 'stale'
        ELSE 'fresh'
    END AS status
FROM expected LEFT JOIN silences USING (market_id, feed)
GROUP BY market_id, feed
"""

_PULLED_AT = r"""
try_strptime(regexp_extract(source_file, '_(\d{8}_\d{6})\.json$', 1), '%Y%m%d_%H%M%S')
"""

LOAD_DELAYS = f"""
WITH {RAW_CTE},
delays AS (
    SELECT feed, market_id, {month_of(utc_day("ingested_at"))} AS month,
        (epoch_us(date_trunc('second', ingested_at)) - epoch_us({_PULLED_AT})) // 1000000 AS delay
    FROM raw
)
SELECT feed, market_id, month, count(*) AS documents, count(*) - count(delay) AS unstamped,
    count(*) FILTER (delay > 7200) AS late, avg(delay) AS mean_delay_s, max(delay) AS max_delay_s
FROM delays GROUP BY feed, market_id, month
"""

BACKFILL_REQUESTS = f"""
WITH pulls AS (
    SELECT DISTINCT feed, market_id, CAST({_PULLED_AT} AS DATE) AS pulled_on
    FROM ({PAYLOAD_RECORD_COUNTS})
    WHERE feed IN ('official', 'series') AND records > 0 AND pulled_on <= {TODAY}
),
uncovered AS (
    SELECT feed, market_id,
        first_pull + CAST(unnest(generate_series(0, {TODAY} - 8 - first_pull)) AS INTEGER) AS fecha
    FROM (SELECT feed, market_id, min(pulled_on) AS first_pull FROM pulls GROUP BY ALL)
    EXCEPT
    SELECT feed, market_id, pulled_on - CAST(unnest(generate_series(0, 7)) AS INTEGER) FROM pulls
),
spans AS (
    SELECT *, fecha - CAST(row_number() OVER by_day AS INTEGER) AS span
    FROM uncovered WINDOW by_day AS (PARTITION BY feed, market_id ORDER BY fecha)
)
SELECT feed, market_id, min(fecha) AS first_day, max(fecha) AS last_day,
    CAST(count(*) AS INTEGER) AS days
FROM spans GROUP BY feed, market_id, span
"""

_CATALOG_CTES = f"""
listings AS (
    SELECT *, {try_parse_json("raw_payload")} AS root, {json_elements(member("root", "results"))} AS results
    FROM raw_catalog
),
catalogs AS (
    SELECT id, market_id, source_file, ingested_at, results,
        row_number() OVER (PARTITION BY market_id ORDER BY ingested_at, source_file, id) AS edition,
        count(*) OVER (PARTITION BY market_id) AS editions
    FROM listings WHERE len(results) > 0
),
entries AS (
    SELECT market_id, edition, unnest(results) AS entry, generate_subscripts(results, 1) AS place
    FROM catalogs
),
variables AS (
    SELECT market_id, edition,
        {member_text("entry", "idVariable")} AS id_text,
        {try_cast_int("id_text")} AS id_variable,
        {member_text("entry", "descripcion")} AS descripcion,
        {member_text("entry", "categoria")} AS categoria
    FROM entries WHERE id_variable IS NOT NULL
    QUALIFY place = max(place) OVER (PARTITION BY market_id, edition, id_variable)
)"""

CATALOG_CURRENT = f"""
WITH {_CATALOG_CTES}
SELECT market_id, id_variable, descripcion, categoria, source_file, ingested_at
FROM variables JOIN catalogs USING (market_id, edition) WHERE edition = editions
"""

CATALOG_CHANGES = f"""
WITH {_CATALOG_CTES},
earlier AS (SELECT * REPLACE (edition + 1 AS edition) FROM variables),
compared AS (
    SELECT market_id, edition, id_variable,
        CASE
            WHEN earlier.id_text IS NULL THEN 'added'
            WHEN variables.id_text IS NULL THEN 'removed'
            WHEN earlier.descripcion IS DISTINCT FROM variables.descripcion THEN 'changed'
        END AS change,
        earlier.descripcion AS old_descripcion, variables.descripcion AS new_descripcion
    FROM earlier FULL JOIN variables USING (market_id, edition, id_variable)
)
SELECT market_id, source_file, id_variable, change, old_descripcion, new_descripcion, id AS raw_id
FROM compared JOIN catalogs USING (market_id, edition) WHERE edition > 1 AND change IS NOT NULL
"""

_RESULT = f"""{json_elements(member("root", "results"))}[1]"""

# Reshape each record to the schema that staging expects, so the same staging CTEs apply.
_NORMALISED_DOCUMENTS = f"""
WITH roots AS (
    SELECT *, {try_parse_json("raw_payload")} AS root, {_RESULT} AS result,
        {member("result", "detalle")} AS detalle, {member("root", "cotizaciones")} AS quotes
    FROM ({STORED_DOCUMENTS})
),
repacked AS (
    SELECT feed, id, market_id, ingested_at, unnest(CASE
        WHEN feed = 'official' AND 'fecha' IN json_keys(result)
            AND NOT list_contains(json_keys(result), 'detalle')
        THEN [('flat', '{{"results": [{{"detalle": [' || result || ']}}]}}')]
        WHEN feed = 'official' AND json_type(detalle) = 'OBJECT'
        THEN [('single', '{{"results": [{{"detalle": [' || detalle || ']}}]}}')]
        WHEN feed = 'parallel' AND json_type(quotes) = 'ARRAY' THEN [('wrapped', '' || quotes)]
        WHEN feed = 'parallel' AND 'casa' IN json_keys(root) THEN [('single', '[' || root || ']')]
        WHEN feed = 'series' THEN [('wrapped', '' || one) FOR one IN {json_elements("root")}]
    END) AS found
    FROM roots
)
SELECT * EXCLUDE (found), found[1] AS source_file, found[2] AS raw_payload FROM repacked
"""

RECOVER_OTHER_LAYOUTS = f"""
WITH raw AS ({_NORMALISED_DOCUMENTS}), {STAGING_CTES}
SELECT 'official' AS feed, raw_id, market_id, source_file AS layout, NULL AS item,
    fecha_local, valor
FROM staged_official
UNION ALL
SELECT 'parallel', raw_id, market_id, source_file, casa, fecha_local, venta FROM staged_parallel
UNION ALL
SELECT 'series', raw_id, market_id, source_file, id_serie, fecha_local, valor FROM staged_series
"""
