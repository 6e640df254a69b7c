"""DuckDB reference SQL for the intraday quote queries."""

from __future__ import annotations

from quotemill.queries.inputs_sql import (
    DAY_PRICES_CTES,
    QUOTE_TYPES,
    month_of,
    percent_over,
    exact_divide,
    utc_day,
)

LATEST_QUOTES = f"""
SELECT market_id, casa, {utc_day("fecha_utc")} AS fecha, compra, venta, fecha_utc, ingested_at,
    raw_id
FROM quote_history WHERE casa IS NOT NULL AND fecha_utc IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY market_id, casa, fecha
    ORDER BY ingested_at DESC, raw_id DESC, venta DESC NULLS LAST, compra DESC NULLS LAST,
        fecha_utc DESC
) = 1
"""

PIVOT_QUOTE_TYPES = f"""
WITH {DAY_PRICES_CTES}
PIVOT day_prices ON casa IN {QUOTE_TYPES} USING max(venta) GROUP BY market_id, fecha
"""

QUOTE_TYPE_SPREADS = f"""
WITH {DAY_PRICES_CTES},
official AS (SELECT market_id, fecha, venta AS oficial FROM day_prices WHERE casa = 'oficial'),
spreads AS (
    SELECT market_id, fecha, casa, venta, oficial, {percent_over("venta", "oficial")} AS spread_pct
    FROM day_prices LEFT JOIN official USING (market_id, fecha)
    WHERE casa IN {QUOTE_TYPES} AND casa <> 'oficial' AND venta IS NOT NULL
)
SELECT *,
    CASE WHEN spread_pct IS NOT NULL THEN CAST(rank() OVER widest_first AS INTEGER) END
    AS spread_rank
FROM spreads
WINDOW widest_first AS (PARTITION BY market_id, fecha ORDER BY spread_pct DESC NULLS LAST)
"""

LOCAL_DAY_PRICES = f"""
WITH zones AS (SELECT * FROM markets WHERE zone_name IN (SELECT name FROM pg_timezone_names())),
dated AS (
    SELECT *, CAST(fecha_utc AT TIME ZONE coalesce(zone_name, 'UTC') AS DATE) AS fecha_local
    FROM quote_history LEFT JOIN zones USING (market_id)
    WHERE casa IS NOT NULL AND fecha_utc IS NOT NULL
)
SELECT market_id, casa, fecha_local,
    last(venta ORDER BY ingested_at, raw_id, venta NULLS FIRST) AS venta, count(*) AS quotes,
    count(*) FILTER (fecha_local <> {utc_day("fecha_utc")}) AS moved
FROM dated GROUP BY market_id, casa, fecha_local
"""

_TICKS_CTE = """
ticks AS (
    SELECT market_id, casa, fecha_utc, compra, venta
    FROM quote_history WHERE casa IS NOT NULL AND fecha_utc IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY market_id, casa, fecha_utc
        ORDER BY ingested_at DESC, raw_id DESC, venta DESC NULLS LAST, compra DESC NULLS LAST
    ) = 1
)"""

_MICROS_IN_72_HOURS = 72 * 3600 * 10**6

FILL_TICK_GAPS = f"""
WITH {_TICKS_CTE},
carried AS (
    SELECT *, last(compra IGNORE NULLS) OVER recent AS buy,
        last(venta IGNORE NULLS) OVER recent AS sell
    FROM ticks
    WINDOW recent AS (
        PARTITION BY market_id, casa ORDER BY epoch_us(fecha_utc)
        RANGE {_MICROS_IN_72_HOURS} PRECEDING
    )
)
SELECT market_id, casa, fecha_utc, buy AS compra, sell AS venta,
    carried.compra IS DISTINCT FROM buy AS compra_is_filled,
    carried.venta IS DISTINCT FROM sell AS venta_is_filled
FROM carried
"""

INTRADAY_SPREAD_ASOF = f"""
WITH {_TICKS_CTE},
priced AS (SELECT * FROM ticks WHERE venta IS NOT NULL),
matches AS (
    SELECT street.market_id, street.fecha_utc, street.venta AS blue,
        epoch_us(street.fecha_utc) - epoch_us(bank.fecha_utc) <= {_MICROS_IN_72_HOURS} AS is_fresh,
        CASE WHEN is_fresh THEN bank.venta END AS oficial,
        CASE WHEN is_fresh THEN bank.fecha_utc END AS oficial_at
    FROM (SELECT * FROM priced WHERE casa = 'blue') AS street
    ASOF LEFT JOIN (SELECT * FROM priced WHERE casa = 'oficial') AS bank
        ON street.market_id = bank.market_id AND street.fecha_utc >= bank.fecha_utc
)
SELECT * EXCLUDE (is_fresh), {percent_over("blue", "oficial")} AS spread_pct FROM matches
"""

DAILY_QUOTE_BARS = f"""
WITH {_TICKS_CTE},
steps AS (
    SELECT *, {utc_day("fecha_utc")} AS fecha,
        ln(venta / lag(venta) OVER (PARTITION BY market_id, casa, fecha ORDER BY fecha_utc)) AS step
    FROM ticks WHERE venta > 0
)
SELECT market_id, casa, fecha, count(*) AS ticks,
    arg_min(venta, fecha_utc) AS open_venta, arg_max(venta, fecha_utc) AS close_venta,
    min(venta) AS low_venta, max(venta) AS high_venta, sqrt(sum(step ** 2)) AS realized_volatility
FROM steps GROUP BY ALL
"""

BUY_SELL_MARGINS = f"""
WITH {_TICKS_CTE},
margins AS (
    SELECT *, {month_of(utc_day("fecha_utc"))} AS month,
        {exact_divide("100 * (venta - compra)", "venta", 2)} AS margin
    FROM ticks WHERE compra > 0 AND venta > 0
)
SELECT market_id, casa, month, count(*) AS ticks, count(*) FILTER (compra > venta) AS crossed,
    min(margin) AS min_margin, max(margin) AS max_margin,
    CAST(median(CAST(margin AS DOUBLE)) AS DECIMAL(21, 3)) AS median_margin
FROM margins GROUP BY market_id, casa, month
"""

# The exact counts that ``approx_distinct_ticks`` estimates.
EXACT_DISTINCT_TICKS = """
SELECT coalesce(month, 'all') AS period, count(*) AS quotes,
    count(DISTINCT (market_id, casa, fecha_utc)) AS distinct_ticks,
    count(DISTINCT market_id) AS distinct_markets
FROM (SELECT *, strftime(ingested_at AT TIME ZONE 'UTC', '%Y-%m') AS month FROM quote_history)
WHERE casa IS NOT NULL AND fecha_utc IS NOT NULL
GROUP BY ROLLUP (month) HAVING count(*) > 0
"""

CHECK_NULL_ROWS = """
SELECT 'casa' AS column_name, 'error' AS severity, * FROM quote_history WHERE casa IS NULL
UNION ALL SELECT 'fecha_utc', 'error', * FROM quote_history WHERE fecha_utc IS NULL
UNION ALL SELECT 'venta', 'error', * FROM quote_history WHERE venta IS NULL
UNION ALL SELECT 'compra', 'warn', * FROM quote_history WHERE compra IS NULL AND venta IS NOT NULL
"""

CHECK_ACCEPTED_VALUES = f"""
SELECT casa, count(*) AS failures, count(DISTINCT market_id) AS market_count,
    min(ingested_at) AS first_seen, max(ingested_at) AS last_seen
FROM quote_history WHERE casa NOT IN {QUOTE_TYPES} GROUP BY casa
"""
