"""DuckDB reference SQL for the daily marts and their downstream queries."""

from __future__ import annotations

from quotemill.queries.inputs_sql import (
    QUOTE_TYPES,
    RAW_CTE,
    STAGING_CTES,
    STORED_DOCUMENTS,
    TODAY,
    month_of,
    percent_over,
    exact_divide,
    utc_day,
)


def _latest_rates_sql(table: str, rate_col: str, condition: str = "true") -> str:
    return f"""
    SELECT market_id, fecha_local AS fecha, {rate_col} AS rate
    FROM {table} WHERE fecha_local IS NOT NULL AND {condition}
    QUALIFY rate IS NOT NULL AND row_number() OVER (
        PARTITION BY market_id, fecha_local
        ORDER BY ingested_at DESC, source_file DESC, rate DESC NULLS LAST
    ) = 1"""


def marts(documents: str = STORED_DOCUMENTS, as_of: str = TODAY) -> str:
    """Build the mart CTEs from the ``documents`` query.

    These include ``daily_rates``, ``daily_spreads``, ``anomalies`` and ``report``.
    """
    return f"""
raw AS ({documents}), {STAGING_CTES},
observed AS (
    SELECT 'official' AS source, * FROM ({_latest_rates_sql("staged_official", "valor")})
    UNION ALL SELECT 'blue', * FROM ({_latest_rates_sql("staged_parallel", "venta", "casa = 'blue'")})
    UNION ALL SELECT 'fix', * FROM ({_latest_rates_sql("staged_series", "valor", "id_serie = 'SF60653'")})
),
calendar AS (
    SELECT market_id, first_day,
        first_day + CAST(unnest(generate_series(0, {as_of} - first_day)) AS INTEGER) AS fecha
    FROM (SELECT market_id, min(fecha_local) AS first_day FROM staged_official GROUP BY ALL)
),
wanted AS (SELECT *, unnest(['official', 'blue', 'fix']) AS source FROM calendar),
shown AS (
    SELECT wanted.market_id, wanted.fecha, wanted.source, arg_max(rate, observed.fecha) AS rate,
        coalesce(max(observed.fecha) < wanted.fecha, wanted.fecha <= first_day + 3) AS is_filled
    FROM wanted LEFT JOIN observed
        ON observed.market_id = wanted.market_id AND observed.source = wanted.source
        AND observed.fecha BETWEEN greatest(first_day, wanted.fecha - 3) AND wanted.fecha
    GROUP BY wanted.market_id, wanted.fecha, wanted.source, first_day
),
daily_rates AS (
    SELECT market_id, fecha,
        max(rate) FILTER (source = 'official') AS bcra_oficial,
        max(rate) FILTER (source = 'blue') AS dolar_blue,
        max(rate) FILTER (source = 'fix') AS mxn_fix,
        bool_or(is_filled AND source = 'official') AS bcra_is_filled,
        bool_or(is_filled AND source = 'blue') AS dolar_blue_is_filled,
        bool_or(is_filled AND source = 'fix') AS mxn_is_filled
    FROM shown GROUP BY ALL
),
daily_spreads AS (
    SELECT market_id, fecha, bcra_oficial, dolar_blue,
        {percent_over("dolar_blue", "bcra_oficial")} AS spread_arg_pct,
        mxn_fix, bcra_is_filled, dolar_blue_is_filled, mxn_is_filled
    FROM daily_rates WHERE coalesce(bcra_oficial, mxn_fix) IS NOT NULL
),
anomalies AS (
    SELECT market_id, fecha, spread_arg_pct,
        avg(spread_arg_pct) OVER market AS media, stddev_samp(spread_arg_pct) OVER market AS sigma
    FROM daily_spreads
    WINDOW market AS (PARTITION BY market_id)
    QUALIFY abs(spread_arg_pct - media) > 2 * sigma + 1e-9
),
faults AS (
    SELECT market_id, 'stage_official' AS model, unnest([
        ('raw_id', 'not_null', count_if(is_row AND raw_id IS NULL)),
        ('fecha_local', 'not_null', count_if(is_row AND fecha_local IS NULL)),
        ('fecha_utc', 'not_null', count_if(is_row AND fecha_utc IS NULL)),
        ('valor', 'not_null', count_if(is_row AND valor IS NULL)),
        ('fuente', 'not_null', count_if(is_row AND fuente IS NULL)),
        ('fuente', 'accepted_values', count(DISTINCT nullif(fuente, 'bcra_oficial_minorista')))
    ]) AS fault
    FROM {_group_by_market_sql("staged_official")}
    UNION ALL SELECT market_id, 'stage_parallel', unnest([
        ('raw_id', 'not_null', count_if(is_row AND raw_id IS NULL)),
        ('casa', 'not_null', count_if(is_row AND casa IS NULL)),
        ('fecha_utc', 'not_null', count_if(is_row AND fecha_utc IS NULL)),
        ('venta', 'not_null', count_if(is_row AND venta IS NULL)),
        ('casa', 'accepted_values', count(DISTINCT casa) FILTER (casa NOT IN {QUOTE_TYPES}))
    ])
    FROM {_group_by_market_sql("staged_parallel")}
    UNION ALL SELECT market_id, 'stage_series', unnest([
        ('raw_id', 'not_null', count_if(is_row AND raw_id IS NULL)),
        ('id_serie', 'not_null', count_if(is_row AND id_serie IS NULL)),
        ('fecha_local', 'not_null', count_if(is_row AND fecha_local IS NULL)),
        ('valor', 'not_null', count_if(is_row AND valor IS NULL)),
        ('id_serie', 'accepted_values',
            count(DISTINCT id_serie) FILTER (id_serie NOT IN ('SF60653', 'SF46410')))
    ])
    FROM {_group_by_market_sql("staged_series")}
    UNION ALL SELECT market_id, 'daily_rates_mart', unnest([
        ('fecha', 'not_null', count_if(is_row AND fecha IS NULL)),
        ('fecha', 'unique', count(fecha) - count(DISTINCT fecha))
    ])
    FROM {_group_by_market_sql("daily_rates")}
    UNION ALL SELECT market_id, 'daily_spreads_mart', unnest([
        ('fecha', 'not_null', count_if(is_row AND fecha IS NULL)),
        ('fecha', 'unique', count(fecha) - count(DISTINCT fecha)),
        ('spread_arg_pct', 'not_null', count(dolar_blue + bcra_oficial) - count(spread_arg_pct))
    ])
    FROM {_group_by_market_sql("daily_spreads")}
    UNION ALL SELECT market_id, 'daily_spreads_mart',
        ('spread_arg_pct', 'within_bounds', count(is_row))
    FROM {_group_by_market_sql("anomalies")}
),
report AS (
    SELECT market_id, model, fault[1] AS column_name, fault[2] AS test,
        CASE WHEN column_name = 'spread_arg_pct' THEN 'warn' ELSE 'error' END AS severity,
        CAST(coalesce(fault[3], 0) AS BIGINT) AS failures,
        CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status
    FROM faults
)"""


def _group_by_market_sql(model: str) -> str:
    return f"""(SELECT DISTINCT market_id FROM raw WHERE feed <> 'catalog')
    LEFT JOIN (SELECT *, true AS is_row FROM {model}) USING (market_id) GROUP BY market_id"""


def _loaded_before_sql(cutoff: str) -> str:
    return (
        f"SELECT * FROM ({STORED_DOCUMENTS}) WHERE ingested_at < TIMESTAMPTZ '{cutoff}'"
    )


DAILY_RATES_MART = f"WITH {marts()} SELECT * FROM daily_rates"

DAILY_SPREADS = f"WITH {marts()} SELECT * FROM daily_spreads"

DAILY_SPREADS_MART = f"""
SELECT *, TIMESTAMPTZ '2026-06-30 23:59:59Z' AS calculated_at FROM ({DAILY_SPREADS})
"""

SPREAD_ANOMALIES = f"""
WITH {marts()}
SELECT *, media + 2 * sigma AS upper_bound, media - 2 * sigma AS lower_bound FROM anomalies
"""

QUALITY_REPORT = f"WITH {marts()} SELECT * FROM report"

_MARTS_END_OF_APRIL = marts(
    _loaded_before_sql("2026-05-01 00:00:00Z"), "DATE '2026-04-30'"
)

REPLAY_MARTS_AS_OF = f"""
SELECT past.*, present.spread_arg_pct AS current_spread_pct,
    past.spread_arg_pct IS DISTINCT FROM present.spread_arg_pct AS changed
FROM (WITH {_MARTS_END_OF_APRIL} SELECT * FROM daily_spreads) AS past
LEFT JOIN ({DAILY_SPREADS}) AS present USING (market_id, fecha)
"""

_MARTS_BEFORE_MERGE = marts(
    _loaded_before_sql("2026-06-22 00:00:00Z"), "DATE '2026-06-21'"
)

INCREMENTAL_RATES_MERGE = f"""
SELECT merged.*, CASE WHEN kept.fecha IS NULL THEN 'insert' ELSE 'update' END AS change
FROM ({DAILY_RATES_MART}) AS merged
LEFT JOIN (WITH {_MARTS_BEFORE_MERGE} SELECT * FROM daily_rates) AS kept
    ON kept.market_id = merged.market_id AND kept.fecha = merged.fecha
WHERE kept IS DISTINCT FROM merged
"""

DASHBOARD_RATE_LINES = f"""
WITH {marts()}
SELECT market_id, fecha, 'oficial' AS line, bcra_oficial AS valor, bcra_is_filled AS is_filled
FROM daily_rates WHERE bcra_oficial IS NOT NULL
UNION ALL SELECT market_id, fecha, 'blue', dolar_blue, dolar_blue_is_filled
FROM daily_rates WHERE dolar_blue IS NOT NULL
"""

DASHBOARD_SPREAD_LINE = f"""
WITH {marts()}
SELECT market_id, fecha, spread_arg_pct, bcra_is_filled OR dolar_blue_is_filled AS is_filled
FROM daily_spreads WHERE spread_arg_pct IS NOT NULL
"""

DASHBOARD_FIX_LINE = f"""
WITH {marts()}
SELECT market_id, fecha, mxn_fix, mxn_is_filled FROM daily_rates WHERE mxn_fix IS NOT NULL
"""


def _provenance_sql(rate_col: str, flag_col: str) -> str:
    return f"CASE WHEN {rate_col} IS NULL THEN 'missing' WHEN {flag_col} THEN 'filled' ELSE 'real' END"


_PROVENANCE_COLUMNS = f"""
    {_provenance_sql("bcra_oficial", "bcra_is_filled")} AS bcra_label,
    {_provenance_sql("dolar_blue", "dolar_blue_is_filled")} AS blue_label,
    {_provenance_sql("mxn_fix", "mxn_is_filled")} AS mxn_label"""

DASHBOARD_QUALITY_TABLE = f"""
WITH {marts()}
SELECT market_id, fecha,
    CAST(row_number() OVER (PARTITION BY market_id ORDER BY fecha DESC) AS INTEGER) AS position,
    bcra_oficial, dolar_blue, spread_arg_pct, mxn_fix, {_PROVENANCE_COLUMNS}
FROM daily_spreads
"""

FILL_COVERAGE = f"""
WITH {marts()},
labelled AS (
    SELECT market_id, {month_of("fecha")} AS month,
        unnest(['bcra_oficial', 'dolar_blue', 'mxn_fix']) AS rate,
        unnest([bcra_label, blue_label, mxn_label]) AS label
    FROM (SELECT market_id, fecha, {_PROVENANCE_COLUMNS} FROM daily_rates)
)
SELECT market_id, month, rate, count(*) AS days,
    count(*) FILTER (label = 'real') AS real_days,
    count(*) FILTER (label = 'filled') AS filled_days,
    count(*) FILTER (label = 'missing') AS missing_days
FROM labelled GROUP BY ALL
"""

_REPORTS_CTE = """
reports AS (
    SELECT market_id, fecha_local, 'bcra_oficial' AS rate, valor, source_file, ingested_at
    FROM staged_official
    UNION ALL SELECT market_id, fecha_local, 'dolar_blue', venta, source_file, ingested_at
    FROM staged_parallel WHERE casa = 'blue'
    UNION ALL SELECT market_id, fecha_local, 'mxn_fix', valor, source_file, ingested_at
    FROM staged_series WHERE id_serie = 'SF60653'
),
last_loaded AS (
    SELECT DISTINCT ON (market_id, fecha_local, rate) * FROM reports
    ORDER BY ingested_at DESC, source_file DESC, valor DESC NULLS LAST
)"""

RATE_LINEAGE = f"""
WITH {marts()}, {_REPORTS_CTE},
listed AS (UNPIVOT daily_rates ON bcra_oficial, dolar_blue, mxn_fix INTO NAME rate VALUE valor)
SELECT market_id, fecha, rate, valor, fecha_local AS source_day, source_file, ingested_at
FROM listed JOIN last_loaded USING (market_id, rate, valor)
WHERE fecha - fecha_local BETWEEN 0 AND 3
QUALIFY fecha_local = max(fecha_local) OVER (PARTITION BY market_id, fecha, rate)
"""

STALE_RATE_OVERRIDES = f"""
WITH {RAW_CTE}, {STAGING_CTES}, {_REPORTS_CTE},
last_pulled AS (
    SELECT DISTINCT ON (market_id, fecha_local, rate) * FROM reports
    ORDER BY source_file DESC, valor DESC NULLS LAST
)
SELECT market_id, fecha_local AS fecha, rate,
    last_loaded.valor AS stale_valor, last_loaded.source_file AS stale_file,
    last_pulled.valor AS newest_valor, last_pulled.source_file AS newest_file
FROM last_loaded JOIN last_pulled USING (market_id, fecha_local, rate)
WHERE last_loaded.valor IS DISTINCT FROM last_pulled.valor
"""

CROSS_RATES = f"""
WITH {marts()}
SELECT market_id, fecha,
    {exact_divide("bcra_oficial", "mxn_fix", 4)} AS cross_oficial,
    {exact_divide("dolar_blue", "mxn_fix", 4)} AS cross_blue,
    'filled' IN (bcra_label, blue_label, mxn_label) AS is_filled
FROM (SELECT *, {_PROVENANCE_COLUMNS} FROM daily_rates)
WHERE mxn_fix > 0 AND coalesce(bcra_oficial, dolar_blue) IS NOT NULL
"""

FIX_INTERBANK_SPREAD = f"""
WITH {RAW_CTE}, {STAGING_CTES},
fix AS ({_latest_rates_sql("staged_series", "valor", "id_serie = 'SF60653'")}),
interbank AS ({_latest_rates_sql("staged_series", "valor", "id_serie = 'SF46410'")})
SELECT market_id, fecha, fix.rate AS mxn_fix, interbank.rate AS mxn_interbank,
    {percent_over("interbank.rate", "fix.rate")} AS spread_pct
FROM fix FULL JOIN interbank USING (market_id, fecha)
"""

OFFICIAL_RECONCILIATION = f"""
WITH {RAW_CTE}, {STAGING_CTES},
published AS ({_latest_rates_sql("staged_official", "valor")}),
quoted AS ({_latest_rates_sql("staged_parallel", "venta", "casa = 'oficial'")})
SELECT market_id, fecha, published.rate AS bcra_oficial, quoted.rate AS quoted_oficial,
    quoted.rate - published.rate AS difference,
    CASE
        WHEN quoted.rate IS NULL THEN 'official_only'
        WHEN published.rate IS NULL THEN 'quoted_only'
        WHEN 200 * abs(difference) <= abs(published.rate) THEN 'match'
        ELSE 'mismatch'
    END AS status
FROM published FULL JOIN quoted USING (market_id, fecha)
"""

REPLAY_WARNING_HISTORY = f"""
WITH {RAW_CTE}, {STAGING_CTES},
runs AS (SELECT DATE '2026-01-01' + CAST(unnest(range(181)) AS INTEGER) AS run),
reports AS (
    SELECT market_id, 'official' AS source, fecha_local AS day, valor AS rate, ingested_at,
        source_file
    FROM staged_official
    UNION ALL
    SELECT market_id, 'blue', fecha_local, venta, ingested_at, source_file
    FROM staged_parallel WHERE casa = 'blue'
),
seen AS (
    SELECT market_id, run, source, day,
        last(rate ORDER BY ingested_at, source_file, rate NULLS FIRST) AS rate
    FROM reports JOIN runs ON {utc_day("ingested_at")} <= run
    GROUP BY market_id, run, source, day
    QUALIFY day >= min(day) FILTER (source = 'official') OVER (PARTITION BY market_id, run)
),
shown AS (
    SELECT market_id, run, day + age AS fecha,
        arg_max(rate, day) FILTER (source = 'official') AS official,
        arg_max(rate, day) FILTER (source = 'blue') AS blue
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS age FROM seen WHERE rate IS NOT NULL)
    WHERE fecha <= run GROUP BY ALL
),
warned AS (
    SELECT * FROM (SELECT market_id, run, fecha, {percent_over("blue", "official")} AS spread
        FROM shown)
    WINDOW history AS (PARTITION BY market_id, run)
    QUALIFY abs(spread - avg(spread) OVER history) > 2 * stddev_samp(spread) OVER history + 1e-9
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY market_id, fecha ORDER BY run) AS turn FROM warned
)
SELECT market_id, fecha, min(run) AS first_run, max(run) AS last_run, count(*) AS runs,
    count(DISTINCT run - CAST(turn AS INTEGER)) AS spells, arg_min(spread, run) AS first_spread_pct,
    max(run) = {TODAY} AS standing
FROM numbered GROUP BY market_id, fecha
"""
