"""DuckDB SQL reference queries for the streaming output tables after all input is processed."""

from __future__ import annotations

from quotemill.queries.inputs_sql import (
    PULL_SPREADS_CTES,
    QUOTE_TYPES,
    RAW_CTE,
    STAGING_CTES,
)
from quotemill.queries.loading_sql import LOAD_RAW_FILES
from quotemill.queries.marts_sql import DAILY_SPREADS

STREAM_LOAD_FILES = f"""
SELECT * EXCLUDE (raw_payload), length(raw_payload) AS payload_length FROM ({LOAD_RAW_FILES})
"""

STREAM_LATEST_QUOTES = f"""
WITH {RAW_CTE}, {STAGING_CTES}
SELECT market_id, casa, fecha_local, compra, venta, fecha_utc, ingested_at, source_file
FROM staged_parallel WHERE casa IS NOT NULL AND fecha_local IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY market_id, casa, fecha_local
    ORDER BY ingested_at DESC, source_file DESC, venta DESC NULLS LAST, compra DESC NULLS LAST,
        fecha_utc DESC
) = 1
"""

STREAM_DAILY_SPREADS = DAILY_SPREADS

STREAM_FEED_SESSIONS = f"""
WITH {RAW_CTE},
pauses AS (
    SELECT feed, market_id, ingested_at,
        lag(ingested_at) OVER (PARTITION BY feed, market_id ORDER BY ingested_at)
        + INTERVAL 72 HOURS < ingested_at AS after_pause
    FROM raw WHERE feed <> 'catalog'
),
numbered AS (
    SELECT *,
        count(*) FILTER (after_pause) OVER (PARTITION BY feed, market_id ORDER BY ingested_at)
        AS spell
    FROM pauses
)
SELECT feed, market_id, min(ingested_at) AS session_start, max(ingested_at) AS session_end,
    count(*) AS documents
FROM numbered GROUP BY feed, market_id, spell
"""

STREAM_NEW_TICKS = """
SELECT market_id, casa, fecha_utc, compra, venta, min(ingested_at) AS first_seen
FROM quote_history WHERE casa IS NOT NULL AND fecha_utc IS NOT NULL GROUP BY ALL
"""


def _two_hour_window(timestamp: str) -> str:
    return f"time_bucket(INTERVAL 2 HOURS, {timestamp} AT TIME ZONE 'UTC') AT TIME ZONE 'UTC'"


STREAM_TWO_HOUR_BARS = f"""
SELECT market_id, casa, {_two_hour_window("fecha_utc")} AS window_start, count(*) AS quotes,
    first(venta ORDER BY fecha_utc, ingested_at, venta) AS open_venta,
    last(venta ORDER BY fecha_utc, ingested_at, venta) AS close_venta,
    min(venta) AS low_venta, max(venta) AS high_venta
FROM quote_history WHERE casa IS NOT NULL AND fecha_utc IS NOT NULL AND venta IS NOT NULL
GROUP BY ALL
"""

STREAM_CHECK_COUNTS = f"""
SELECT {_two_hour_window("ingested_at")} AS window_start, count(*) AS quotes,
    quotes - count(casa) AS null_casa,
    quotes - count(fecha_utc) AS null_fecha_utc,
    quotes - count(venta) AS null_venta,
    count(*) FILTER (casa NOT IN {QUOTE_TYPES}) AS unknown_casa,
    quotes - count(venta) FILTER (casa IN {QUOTE_TYPES} AND fecha_utc IS NOT NULL) AS failed,
    CASE WHEN failed > 0 THEN 'error' ELSE 'pass' END AS status
FROM quote_history GROUP BY window_start
"""

STREAM_SPREAD_ALERTS = f"""
WITH {PULL_SPREADS_CTES}
SELECT *, count(*) OVER past AS history_pulls, avg(spread_pct) OVER past AS media,
    stddev_samp(spread_pct) OVER past AS sigma
FROM pull_spreads
WINDOW past AS (
    PARTITION BY market_id ORDER BY ingested_at, raw_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY history_pulls >= 20 AND abs(spread_pct - media) > 2 * sigma + 1e-9
"""
