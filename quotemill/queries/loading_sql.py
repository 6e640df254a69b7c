"""DuckDB reference SQL for the landing, loading and scheduled refresh queries."""

from __future__ import annotations

from quotemill.queries.inputs_sql import FEEDS, STORED_DOCUMENTS, is_json, utc_day
from quotemill.queries.marts_sql import marts

LAND_SNAPSHOTS = f"""
SELECT market_id, feed,
    CASE feed WHEN 'parallel' THEN 'cotizaciones' WHEN 'catalog' THEN 'variables'
        ELSE 'tipo_cambio' END
    || strftime(fetched_at AT TIME ZONE 'UTC', '_%Y%m%d_%H%M%S.json') AS file_name,
    last(pull_id ORDER BY fetched_at, pull_id) AS pull_id,
    {utc_day("fetched_at")} AS snapshot_date,
    count(*) - 1 AS overwritten
FROM feed_pulls
WHERE feed IN {FEEDS} AND http_status < 400 AND {is_json("body")}
GROUP BY ALL
"""

PULL_OUTAGES = f"""
WITH judged AS (
    SELECT *, coalesce(http_status < 400 AND {is_json("body")}, false) AS has_landed
    FROM feed_pulls WHERE feed IN {FEEDS}
),
spells AS (
    SELECT *, count(*) FILTER (has_landed) OVER (
        PARTITION BY market_id, feed ORDER BY fetched_at DESC, pull_id DESC
    ) AS spell
    FROM judged
)
SELECT market_id, feed,
    min(fetched_at) FILTER (NOT has_landed) AS first_failure,
    max(fetched_at) FILTER (NOT has_landed) AS last_failure,
    count(*) FILTER (NOT has_landed) AS failed_pulls,
    count(*) FILTER (http_status IS NULL OR http_status IN (429, 500, 502, 503, 504))
    AS retryable_pulls,
    max(fetched_at) FILTER (has_landed) AS recovered_at
FROM spells GROUP BY market_id, feed, spell HAVING failed_pulls > 0
"""

_OUTCOME_CTES = f"""
loaded AS ({STORED_DOCUMENTS}),
screened AS (
    SELECT *,
        CASE
            WHEN feed NOT IN {FEEDS} OR NOT ends_with(file_name, '.json') THEN 'ignored'
            WHEN NOT {is_json("file_text")} THEN 'error'
            WHEN (feed, market_id, file_name) IN (SELECT (feed, market_id, source_file) FROM loaded)
            THEN 'skipped'
        END AS refusal
    FROM landing_files
),
outcomes AS (
    SELECT *,
        row_number() OVER (
            PARTITION BY feed, market_id, file_name, refusal ORDER BY offered_at, offer_id
        ) AS turn,
        coalesce(refusal, CASE WHEN turn = 1 THEN 'inserted' ELSE 'skipped' END) AS status
    FROM screened
),
added AS (
    SELECT feed, offer_id AS id, market_id, file_name AS source_file, offered_at AS ingested_at,
        file_text AS raw_payload
    FROM outcomes WHERE status = 'inserted'
)"""

LOAD_OUTCOMES = f"""
WITH {_OUTCOME_CTES} SELECT offer_id, market_id, feed, file_name, status FROM outcomes
"""

LOAD_RAW_FILES = f"WITH {_OUTCOME_CTES} SELECT * EXCLUDE (id) FROM added"

LOAD_RESUME_AFTER_STOP = f"""
WITH {_OUTCOME_CTES},
attempts AS (
    SELECT *, 0 AS attempt FROM loaded
    UNION ALL
    SELECT *, CASE WHEN ingested_at < TIMESTAMPTZ '2026-06-30 00:00:00Z' THEN 1 ELSE 2 END
    FROM added
)
SELECT feed, market_id, count(*) AS documents,
    count(*) FILTER (attempt = 1) AS added_first, count(*) FILTER (attempt = 2) AS added_second,
    max(source_file) AS last_file
FROM attempts GROUP BY ALL
"""

_DOCUMENTS_AFTER_LOAD = (
    f"WITH {_OUTCOME_CTES} SELECT * FROM loaded UNION ALL SELECT * FROM added"
)

_CHECKED_SPREADS_CTES = """
worst AS (
    SELECT market_id,
        arg_max(status, list_position(['pass', 'warn', 'error'], status)) AS check_status
    FROM report GROUP BY ALL
),
checked AS (
    SELECT daily_spreads.*, anomalies.sigma IS NOT NULL AS is_anomaly, check_status
    FROM daily_spreads LEFT JOIN anomalies USING (market_id, fecha) JOIN worst USING (market_id)
)"""

SCHEDULED_REFRESH = f"WITH {marts(_DOCUMENTS_AFTER_LOAD)}, {_CHECKED_SPREADS_CTES} SELECT * FROM checked"

_LANDED_DOCUMENTS = f"""
    SELECT feed, pull_id AS id, market_id, file_name AS source_file,
        TIMESTAMPTZ '2026-06-30 23:59:59Z' AS ingested_at, body AS raw_payload
    FROM ({LAND_SNAPSHOTS}) JOIN feed_pulls USING (pull_id, market_id, feed)
"""

BOOTSTRAP_FROM_PULLS = f"""
WITH {marts(_LANDED_DOCUMENTS)}, {_CHECKED_SPREADS_CTES}
SELECT * FROM checked
JOIN (SELECT market_id, count(*) AS documents FROM raw GROUP BY ALL) USING (market_id)
"""

RAW_DOCUMENT_LOOKUP = f"""
WITH raw AS (SELECT * RENAME (id AS raw_id) FROM ({STORED_DOCUMENTS}))
SELECT 'load_time' AS found_by, * FROM raw
WHERE ingested_at >= TIMESTAMPTZ '2026-06-21 12:00:00Z'
    AND ingested_at < TIMESTAMPTZ '2026-06-28 12:00:00Z'
UNION ALL
SELECT 'file_name', * FROM raw
WHERE (feed, market_id, source_file) IN (SELECT (feed, market_id, file_name) FROM landing_files)
"""

AUDIT_CHANGED_FILES = f"""
WITH RECURSIVE pairs AS (
    SELECT offer_id, id AS raw_id, feed, market_id, file_name, file_text, raw_payload,
        CASE
            WHEN file_text = raw_payload THEN 'identical'
            WHEN NOT ({is_json("file_text")} AND {is_json("raw_payload")}) THEN 'unreadable'
        END AS plain
    FROM landing_files JOIN (SELECT *, source_file AS file_name FROM ({STORED_DOCUMENTS}))
    USING (feed, market_id, file_name)
),
nodes(offer_id, raw_id, address, node) AS (
    SELECT offer_id, raw_id, '$', TRY_CAST(unnest([file_text, raw_payload]) AS JSON)
    FROM pairs WHERE plain IS NULL
    UNION ALL
    SELECT offer_id, raw_id, address || coalesce('.' || to_json(keys[place]), '[' || place), child
    FROM (
        SELECT *, unnest(children) AS child, generate_subscripts(children, 1) AS place
        FROM (
            SELECT *, json_keys(node) AS keys,
                json_extract(node, '$.*') || json_extract(node, '$[*]') AS children
            FROM nodes
        )
    )
    WHERE NOT coalesce(list_contains(keys[place + 1:], keys[place]), false)
),
leaves AS (
    SELECT *,
        CASE WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(CAST(node AS DOUBLE) + 0 AS VARCHAR) ELSE CAST(json(node) AS VARCHAR)
        END AS leaf
    FROM nodes WHERE len(json_keys(node)) + json_array_length(node) = 0
),
differing AS (
    SELECT offer_id, raw_id, address FROM leaves
    GROUP BY ALL HAVING count(*) = 1 OR min(leaf) <> max(leaf)
)
SELECT offer_id, raw_id, feed, market_id, file_name,
    coalesce(plain, if(count(address) = 0, 'equivalent', 'changed')) AS verdict,
    if(plain = 'unreadable', NULL, count(address)) AS differences
FROM pairs LEFT JOIN differing USING (offer_id, raw_id)
GROUP BY offer_id, raw_id, feed, market_id, file_name, plain
"""

_DOCUMENTS_WITH_PARALLEL_DOWN = f"{_DOCUMENTS_AFTER_LOAD} WHERE feed <> 'parallel'"

REFRESH_WITH_FEED_DOWN = (
    f"WITH {marts(_DOCUMENTS_WITH_PARALLEL_DOWN)} SELECT * FROM daily_rates"
)
