"""DuckDB SQL reference queries for spreads.

A spread exactly on a bound is not an outlier; the ``1e-9`` tolerance absorbs rounding errors.
"""

from __future__ import annotations

from quotemill.queries.inputs_sql import (
    DAY_PRICES_CTES,
    PULL_SPREADS_CTES,
    month_of,
    percent_over,
    utc_day,
)

_SPREADS_CTES = f"""
{DAY_PRICES_CTES},
spreads AS (
    SELECT market_id, fecha, {percent_over("blue.venta", "oficial.venta")} AS spread_pct,
        row_number() OVER (PARTITION BY market_id ORDER BY fecha) AS step
    FROM day_prices AS blue JOIN day_prices AS oficial USING (market_id, fecha)
    WHERE blue.casa = 'blue' AND blue.venta IS NOT NULL
        AND oficial.casa = 'oficial' AND oficial.venta <> 0
)"""

SPREAD_STATISTICS = f"""
WITH {_SPREADS_CTES}
SELECT market_id, count(*) AS days, min(spread_pct) AS min_spread, max(spread_pct) AS max_spread,
    avg(spread_pct) AS media, stddev_samp(spread_pct) AS sigma,
    media - 2 * sigma AS lower_bound, media + 2 * sigma AS upper_bound
FROM spreads GROUP BY market_id
"""

TRAILING_SPREAD_ANOMALIES = f"""
WITH {_SPREADS_CTES}
SELECT market_id, fecha, spread_pct, count(*) OVER recent AS history_days,
    CASE WHEN history_days >= 10 THEN avg(spread_pct) OVER recent END AS media,
    CASE WHEN history_days >= 10 THEN stddev_samp(spread_pct) OVER recent END AS sigma,
    coalesce(abs(spread_pct - media) > 2 * sigma + 1e-9, false) AS is_anomaly
FROM spreads
WINDOW recent AS (PARTITION BY market_id ORDER BY fecha RANGE BETWEEN 30 PRECEDING AND 1 PRECEDING)
"""

_MEDIANS_CTES = f"""
{_SPREADS_CTES},
centred AS (
    SELECT *, median(CAST(spread_pct * 100 AS DOUBLE)) OVER (PARTITION BY market_id) AS centre
    FROM spreads
),
medians AS (
    SELECT market_id, fecha, spread_pct, centre / 100 AS median_spread,
        median(abs(spread_pct * 100 - centre)) OVER (PARTITION BY market_id) / 100 AS mad
    FROM centred
)"""

ROBUST_SPREAD_ANOMALIES = f"""
WITH {_MEDIANS_CTES}
SELECT *, (spread_pct - median_spread) / (1.4826 * mad) AS score
FROM medians WHERE mad > 0 AND abs(score) > 2
"""

# Input features for ``market_spread_clusters``.
SPREAD_PROFILES = f"""
WITH {_MEDIANS_CTES}
SELECT market_id, median_spread, mad FROM medians GROUP BY ALL HAVING count(*) >= 10
"""

ANOMALY_EPISODES = f"""
WITH {_SPREADS_CTES},
unusual AS (
    SELECT *, spread_pct - avg(spread_pct) OVER market AS distance,
        CASE WHEN distance > 0 THEN 'high' ELSE 'low' END AS side
    FROM spreads WINDOW market AS (PARTITION BY market_id)
    QUALIFY abs(distance) > 2 * stddev_samp(spread_pct) OVER market + 1e-9
),
numbered AS (
    SELECT *, step - row_number() OVER (PARTITION BY market_id, side ORDER BY fecha) AS episode
    FROM unusual
)
SELECT market_id, min(fecha) AS first_day, max(fecha) AS last_day, side, count(*) AS days,
    arg_max(spread_pct, abs(distance)) AS peak_spread
FROM numbered GROUP BY market_id, side, episode
"""

_LAGGED_SPREADS_CTES = f"""
{_SPREADS_CTES},
successive AS (
    SELECT later.*, earlier.spread_pct AS previous_pct, later.fecha - earlier.fecha AS days_since
    FROM spreads AS later JOIN spreads AS earlier
        ON earlier.market_id = later.market_id AND earlier.step + 1 = later.step
)"""

TOP_SPREAD_MOVES = f"""
WITH {_LAGGED_SPREADS_CTES},
moves AS (
    SELECT *, {month_of("fecha")} AS month, spread_pct - previous_pct AS move_points
    FROM successive WHERE days_since <= 4
)
SELECT month, CAST(row_number() OVER largest_first AS INTEGER) AS position, market_id, fecha,
    spread_pct, previous_pct, move_points
FROM moves
WINDOW largest_first AS (PARTITION BY month ORDER BY abs(move_points) DESC, market_id, fecha)
QUALIFY row_number() OVER largest_first <= 10
"""

SPREAD_REVERSION_FIT = f"""
WITH {_LAGGED_SPREADS_CTES}
SELECT market_id, count(*) AS pairs,
    regr_intercept(spread_pct, previous_pct) AS intercept,
    regr_slope(spread_pct, previous_pct) AS slope,
    CASE WHEN slope > 0 AND slope < 1 THEN intercept / (1 - slope) END AS long_run_spread,
    CASE WHEN slope > 0 AND slope < 1 THEN ln(0.5) / ln(slope) END AS half_life_days
FROM successive WHERE days_since = 1
GROUP BY market_id HAVING count(*) >= 10 AND min(previous_pct) < max(previous_pct)
"""

# Holdout set for ``spread_forecast``.
HELD_OUT_SPREADS = f"""
WITH {_LAGGED_SPREADS_CTES}
SELECT market_id, fecha, spread_pct AS actual_pct, previous_pct
FROM successive WHERE fecha >= DATE '2026-06-01'
"""

# The values whose quantiles ``approx_spread_quantiles`` estimates.
MONTHLY_PULL_SPREADS = f"""
WITH {PULL_SPREADS_CTES}
SELECT {month_of(utc_day("ingested_at"))} AS month, list(spread_pct ORDER BY spread_pct) AS spreads
FROM pull_spreads GROUP BY month
"""

CLIPPED_SPREAD_BOUNDS = f"""
WITH RECURSIVE {_SPREADS_CTES},
passes AS (
    SELECT market_id, 0 AS rounds, count(*) AS days, list(spread_pct) AS remaining
    FROM spreads GROUP BY market_id
    UNION ALL
    SELECT market_id, rounds + 1, days,
        [one FOR one IN remaining IF abs(one - media) <= 2 * sigma + 1e-9] AS inside
    FROM (SELECT *, list_avg(remaining) AS media, list_stddev_samp(remaining) AS sigma FROM passes)
    WHERE sigma > 0 AND len(inside) < len(remaining)
)
SELECT market_id, rounds, len(remaining) AS kept, days - kept AS removed,
    list_avg(remaining) AS media, list_stddev_samp(remaining) AS sigma
FROM passes QUALIFY rounds = max(rounds) OVER (PARTITION BY market_id)
"""

SPREAD_LEVEL_SHIFTS = f"""
WITH RECURSIVE {_SPREADS_CTES},
walk AS (
    SELECT market_id, step, fecha, CAST(NULL AS VARCHAR) AS direction, spread_pct AS old_level,
        spread_pct AS new_level, 0::DECIMAL(38, 2) AS up, 0::DECIMAL(38, 2) AS down
    FROM spreads WHERE step = 1
    UNION ALL
    SELECT market_id, step, fecha, shift, level,
        CASE WHEN shift IS NULL THEN level ELSE spread_pct END,
        CASE WHEN shift IS NULL THEN rise ELSE 0 END,
        CASE WHEN shift IS NULL THEN fall ELSE 0 END
    FROM (
        SELECT spreads.*, new_level AS level,
            greatest(-10, least(10, spread_pct - new_level)) AS deviation,
            greatest(0, up + deviation - 3) AS rise, greatest(0, down - deviation - 3) AS fall,
            CASE WHEN rise > 20 THEN 'up' WHEN fall > 20 THEN 'down' END AS shift
        FROM walk JOIN spreads
            ON spreads.market_id = walk.market_id AND spreads.step = walk.step + 1
    )
)
SELECT market_id, fecha, direction, old_level, new_level FROM walk WHERE direction IS NOT NULL
"""
