"""DuckDB SQL reference queries for the daily series."""

from __future__ import annotations

from quotemill.queries.inputs_sql import (
    DAY_VALUES_CTE,
    TODAY,
    month_of,
    percent_over,
    exact_divide,
    utc_day,
)

_ORDER_BY_INGESTION = "ORDER BY ingested_at, raw_id, valor NULLS FIRST"

LATEST_SERIES_VALUES = f"""
SELECT series_id, fecha_local, last(valor {_ORDER_BY_INGESTION}) AS valor, max(ingested_at) AS ingested_at,
    last(raw_id {_ORDER_BY_INGESTION}) AS raw_id, count(*) AS copies
FROM series_history WHERE series_id IS NOT NULL AND fecha_local IS NOT NULL
GROUP BY series_id, fecha_local
"""

_CALENDAR_CTES = f"""
{DAY_VALUES_CTE},
spine AS (
    SELECT series_id, first_day,
        first_day + CAST(unnest(generate_series(0, {TODAY} - first_day)) AS INTEGER) AS fecha
    FROM (SELECT series_id, min(fecha) AS first_day FROM day_values GROUP BY ALL)
),
calendar AS (
    SELECT spine.*, valor, day_values.fecha IS NOT NULL AS is_published,
        count(valor) OVER so_far AS island,
        last(valor IGNORE NULLS) OVER so_far AS known_valor,
        max(spine.fecha) FILTER (valor IS NOT NULL) OVER so_far AS known_day
    FROM spine LEFT JOIN day_values
        ON day_values.series_id = spine.series_id AND day_values.fecha = spine.fecha
    WINDOW so_far AS (PARTITION BY spine.series_id ORDER BY spine.fecha)
)"""

CALENDAR_SPINE = f"""
WITH {_CALENDAR_CTES}
SELECT series_id, fecha, valor,
    CASE WHEN valor IS NOT NULL THEN 'observed' WHEN is_published THEN 'blank' ELSE 'absent' END
    AS state
FROM calendar
"""

FILL_UNLIMITED = f"""
WITH {_CALENDAR_CTES}
SELECT series_id, fecha, known_valor AS valor, island,
    CAST(fecha - coalesce(known_day, first_day) AS INTEGER) AS gap_days
FROM calendar
"""

FILL_LIMITED = f"""
WITH {_CALENDAR_CTES}
SELECT series_id, fecha,
    CASE WHEN fecha - known_day <= 3 THEN known_valor END AS valor,
    CASE WHEN fecha - known_day <= 3 THEN known_day END AS source_day,
    coalesce(fecha - known_day BETWEEN 1 AND 3, false) AS is_filled
FROM calendar
"""

MISSING_DAY_RUNS = f"""
WITH {_CALENDAR_CTES}
SELECT series_id, min(fecha) AS first_day, max(fecha) AS last_day,
    CAST(count(*) AS INTEGER) AS days,
    CASE WHEN island = 0 THEN 'leading' WHEN max(fecha) = {TODAY} THEN 'trailing' ELSE 'inner' END
    AS kind,
    CAST(count(*) FILTER (island = 0 OR fecha - known_day > 3) AS INTEGER) AS unfilled_days
FROM calendar WHERE valor IS NULL GROUP BY series_id, island
"""

FILL_ERROR_BY_AGE = f"""
WITH {DAY_VALUES_CTE},
trials AS (
    SELECT series_id, CAST(actual.fecha - carried.fecha AS INTEGER) AS age_days, actual.valor,
        abs(carried.valor - actual.valor) AS miss
    FROM day_values AS actual JOIN day_values AS carried USING (series_id)
    WHERE actual.valor > 0 AND carried.valor > 0 AND actual.fecha - carried.fecha BETWEEN 1 AND 7
)
SELECT series_id, age_days, count(*) AS days, count(*) FILTER (100 * miss > valor) AS days_off,
    avg(100 * miss / valor) AS mean_error_pct, max(100 * miss / valor) AS max_error_pct
FROM trials GROUP BY ALL
"""

LOOKBACK_WINDOW = f"""
SELECT series_id, fecha_local, last(valor {_ORDER_BY_INGESTION}) AS valor,
    CAST({TODAY} - fecha_local AS INTEGER) AS days_back, count(DISTINCT raw_id) AS pulls,
    min(ingested_at) AS first_seen
FROM series_history WHERE series_id IS NOT NULL AND {TODAY} - fecha_local BETWEEN 0 AND 7
GROUP BY series_id, fecha_local
"""

LOCAL_CLOSE_TO_UTC = """
WITH clocks AS (
    SELECT series_id, close_minute, zone_name FROM series_info JOIN markets USING (market_id)
    WHERE close_minute BETWEEN 0 AND 1439 AND zone_name IN (SELECT name FROM pg_timezone_names())
)
SELECT DISTINCT series_id, fecha_local,
    (fecha_local + to_minutes(close_minute)) AT TIME ZONE zone_name AS close_utc
FROM series_history LEFT JOIN clocks USING (series_id)
WHERE series_id IS NOT NULL AND fecha_local IS NOT NULL
"""

CHECK_DUPLICATE_KEYS = """
SELECT raw_id, series_id, fecha_local, count(*) AS copies,
    count(DISTINCT [valor]) AS distinct_values, min(valor) AS min_valor, max(valor) AS max_valor,
    distinct_values > 1 AS conflict
FROM series_history WHERE series_id IS NOT NULL AND fecha_local IS NOT NULL
GROUP BY raw_id, series_id, fecha_local HAVING count(*) > 1
"""

SERIES_VALUE_VERSIONS = f"""
WITH loads AS (
    SELECT series_id, fecha_local, ingested_at, last(valor {_ORDER_BY_INGESTION}) AS valor
    FROM series_history WHERE series_id IS NOT NULL AND fecha_local IS NOT NULL
    GROUP BY series_id, fecha_local, ingested_at
),
restatements AS (
    SELECT * FROM loads
    WINDOW by_load AS (PARTITION BY series_id, fecha_local ORDER BY ingested_at)
    QUALIFY row_number() OVER by_load = 1 OR valor IS DISTINCT FROM lag(valor) OVER by_load
)
SELECT series_id, fecha_local, CAST(row_number() OVER in_turn AS INTEGER) AS version, valor,
    ingested_at AS valid_from, lead(ingested_at) OVER in_turn AS valid_to
FROM restatements WINDOW in_turn AS (PARTITION BY series_id, fecha_local ORDER BY ingested_at)
"""

RESTATEMENTS_BY_AGE = f"""
WITH changes AS (
    SELECT series_id, CAST({utc_day("valid_from")} - fecha_local AS INTEGER) AS age_days, valor,
        lag(valor) OVER (PARTITION BY series_id, fecha_local ORDER BY version) AS old_valor
    FROM ({SERIES_VALUE_VERSIONS}) QUALIFY version > 1
)
SELECT series_id, age_days, count(valor + old_valor) AS corrected,
    count(*) - count(valor) AS withdrawn, count(*) - count(old_valor) AS supplied,
    max(abs({percent_over("valor", "old_valor")})) AS max_change_pct
FROM changes GROUP BY series_id, age_days
"""

MONTHLY_SERIES_SUMMARY = f"""
WITH {DAY_VALUES_CTE},
months AS (
    SELECT series_id, {month_of("fecha")} AS month, count(*) AS days,
        arg_min(valor, fecha) AS open_valor, arg_max(valor, fecha) AS close_valor,
        min(valor) AS low_valor, max(valor) AS high_valor,
        {exact_divide("sum(valor)", "count(*)", 4, 12)} AS mean_valor
    FROM day_values WHERE valor IS NOT NULL GROUP BY 1, 2
)
SELECT months.*, {percent_over("months.close_valor", "earlier.close_valor")} AS change_pct
FROM months LEFT JOIN months AS earlier
    ON earlier.series_id = months.series_id AND earlier.month + INTERVAL 1 MONTH = months.month
"""

_RETURNS_CTES = f"""
{DAY_VALUES_CTE},
steps AS (
    SELECT *, lag(valor) OVER by_day AS previous_valor, fecha - lag(fecha) OVER by_day AS days_since
    FROM day_values WHERE valor > 0 WINDOW by_day AS (PARTITION BY series_id ORDER BY fecha)
),
log_returns AS (
    SELECT *, ln((valor * 10000) / (previous_valor * 10000)) AS log_return,
        row_number() OVER (PARTITION BY series_id ORDER BY fecha) AS step
    FROM steps WHERE previous_valor IS NOT NULL
)"""

ROLLING_VOLATILITY = f"""
WITH {_RETURNS_CTES}
SELECT series_id, fecha, log_return,
    CASE WHEN step >= 20 THEN sqrt(252) * stddev_samp(log_return) OVER recent END AS volatility
FROM log_returns WINDOW recent AS (PARTITION BY series_id ORDER BY fecha ROWS 19 PRECEDING)
"""

EWMA_VOLATILITY = f"""
WITH {_RETURNS_CTES}
SELECT series_id, fecha,
    sqrt(252 * list_reduce(
        list(log_return ** 2) OVER (PARTITION BY series_id ORDER BY fecha),
        lambda smoothed, square: 0.94 * smoothed + 0.06 * square
    )) AS volatility
FROM log_returns
"""

SERIES_JUMPS = f"""
WITH {_RETURNS_CTES}
SELECT series_id, fecha, valor, previous_valor,
    (log_return - avg(log_return) OVER whole) / nullif(stddev_samp(log_return) OVER whole, 0)
    AS score
FROM log_returns WINDOW whole AS (PARTITION BY series_id)
QUALIFY count(*) OVER whole >= 20 AND abs(score) > 2
"""

SERIES_CORRELATIONS = f"""
WITH {_RETURNS_CTES},
overnight AS (
    SELECT series_id, market_id, fecha, log_return
    FROM log_returns JOIN series_info USING (series_id) WHERE days_since = 1
)
SELECT a.series_id AS series_a, b.series_id AS series_b, market_id, count(*) AS days,
    CASE WHEN min(a.log_return) < max(a.log_return) AND min(b.log_return) < max(b.log_return)
        THEN round(corr(a.log_return, b.log_return), 6) END AS correlation
FROM overnight AS a JOIN overnight AS b USING (market_id, fecha)
WHERE a.series_id < b.series_id GROUP BY 1, 2, 3 HAVING count(*) >= 20
"""
