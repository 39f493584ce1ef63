"""DuckDB reference SQL for the queries in `outcomes`."""

from yieldloom.plans import quality_sql, sensors_sql, series_sql
from yieldloom.plans.shared_sql import (
    EXTRACTED_RUNS_SQL,
    FAILURE_COUNT_EXPR,
    FEED_SQL,
    MONTH_EXPR,
    OUTCOME_EXPR,
    ROUNDED_FAILURE_RATE_EXPR,
    TIMESTAMPED_FEED_SQL,
    cells,
    fact_table_sql,
    outlier_flags_sql,
    elapsed_time_sql,
)

MONTHLY_FAILURE_RATE = f"""
SELECT {MONTH_EXPR} AS month, count(*) AS total_runs, {FAILURE_COUNT_EXPR} AS real_failures,
       {ROUNDED_FAILURE_RATE_EXPR} AS failure_rate_pct
FROM stored_runs GROUP BY 1"""

FAILURE_TIMELINE = """
SELECT last_day(month) AS month_end, count(passed) AS runs, count(*) FILTER (passed = 1) AS passes,
       100 * (1 - passes / nullif(runs, 0)) AS failure_rate_pct
FROM (
    SELECT unnest(generate_series(date_trunc('month', min(run_time)), max(run_time), INTERVAL 1 MONTH)) AS month
    FROM stored_runs)
LEFT JOIN stored_runs ON date_trunc('month', run_time) = month GROUP BY month"""

FAILURE_RATE_ROLLUP = f"""
SELECT {MONTH_EXPR} AS month, CASE grouping(site, tool_id) WHEN 0 THEN 'tool' WHEN 1 THEN 'site' ELSE 'plant' END AS grain,
       site, tool_id, count(*) AS runs, {FAILURE_COUNT_EXPR} AS failures, {ROUNDED_FAILURE_RATE_EXPR} AS failure_rate_pct
FROM {TIMESTAMPED_FEED_SQL} LEFT JOIN fab_tools USING (tool_id) GROUP BY month, ROLLUP (site, tool_id)"""

FAILURE_RANKING = """
SELECT run_id, run_time, sensor_01, sensor_02, sensor_03, rank() OVER w AS sensor_01_rank_among_failures
FROM stored_runs WHERE passed = 0 WINDOW w AS (ORDER BY sensor_01 DESC) ORDER BY sensor_01 DESC, run_id LIMIT 15"""

FAILURE_EXTREMITY_RANKING = f"""
SELECT *, rank() OVER (ORDER BY extremity DESC) AS extremity_rank FROM (
    SELECT run_id, run_time, sensor_id, reading, abs(reading - median) / (q3 - q1) AS extremity
    FROM {outlier_flags_sql("stored_runs")} WHERE passed = 0 AND q3 > q1
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY extremity DESC, sensor_id) = 1)"""

FAILURE_RATE_BY_DECILE = f"""
SELECT sensor_id, CAST(1 + 10 * below // n AS INTEGER) AS decile, min(reading) AS lowest, max(reading) AS highest,
       count(*) AS runs, {FAILURE_COUNT_EXPR} AS failures, 100 * failures / runs AS failure_rate_pct
FROM (
    SELECT *, rank() OVER (w ORDER BY reading) - 1 AS below, count(*) OVER w AS n
    FROM {cells("stored_runs")} WINDOW w AS (PARTITION BY sensor_id))
GROUP BY 1, 2"""

OUTLIER_FAILURE_LIFT = f"""
SELECT sensor_id,
       CASE WHEN reading IS NULL THEN 'missing' WHEN reading < lower_fence THEN 'low'
            WHEN reading > upper_fence THEN 'high' ELSE 'inside' END AS state,
       count(*) AS runs, {FAILURE_COUNT_EXPR} AS failures, 100 * failures / runs AS failure_rate_pct,
       failure_rate_pct / (SELECT nullif(100 * {FAILURE_COUNT_EXPR} / count(*), 0) FROM {FEED_SQL}) AS lift
FROM {outlier_flags_sql(FEED_SQL)} GROUP BY 1, 2"""

TIME_BETWEEN_FAILURES = f"""
WITH intervals AS (
    SELECT tool_id, avg(elapsed / 3.6e9) AS mean_hours, median(elapsed / 3.6e9) AS median_hours
    FROM {elapsed_time_sql("(SELECT * FROM stored_runs WHERE passed = 0)", "tool_id")} GROUP BY tool_id),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY tool_id ORDER BY run_time, run_id)
            - row_number() OVER (PARTITION BY tool_id, passed ORDER BY run_time, run_id) AS island
    FROM stored_runs WHERE tool_id IS NOT NULL)
SELECT tool_id, count(*) AS runs, {FAILURE_COUNT_EXPR} AS failures, mean_hours, median_hours,
       max(if(passed = 0, streak, 0)) AS longest_failure_streak
FROM (SELECT *, count(*) OVER (PARTITION BY tool_id, passed, island) AS streak FROM islands)
LEFT JOIN intervals USING (tool_id) GROUP BY ALL"""

SQL_ANALYSIS_REPORT = f"""
SELECT 'sensors' AS report, nth AS position, NULL::BIGINT AS run_id, printf('sensor_%02d', nth) AS label,
       NULL::DOUBLE AS measure
FROM range(1, 13) AS slots(nth)
UNION ALL (
    SELECT 'change', row_number() OVER (ORDER BY run_time, run_id) AS nth, run_id, NULL, sensor_01_delta
    FROM ({series_sql.RUN_OVER_RUN_CHANGE}) QUALIFY nth <= 20)
UNION ALL (
    SELECT 'rolling', row_number() OVER (ORDER BY run_time, run_id) AS nth, run_id, NULL, sensor_01_rolling_10_sql
    FROM ({series_sql.ROLLING_AVERAGE_CROSSCHECK}) QUALIFY nth <= 20)
UNION ALL
    SELECT 'monthly', row_number() OVER (ORDER BY month), NULL, month, failure_rate_pct FROM ({MONTHLY_FAILURE_RATE})
UNION ALL
    SELECT 'ranking', row_number() OVER (ORDER BY sensor_01 DESC, run_id), run_id, NULL, sensor_01_rank_among_failures
    FROM ({FAILURE_RANKING})
UNION ALL
    SELECT 'quality', row_number() OVER w, NULL, check_name, finding_count FROM quality_findings
    WINDOW w AS (ORDER BY severity NULLS FIRST, check_name NULLS FIRST, finding_count NULLS FIRST)"""

CHART_DATASETS = f"""
SELECT 'trend_' || lower({OUTCOME_EXPR}) AS chart, CAST(run_id AS TEXT) AS item, run_time AS at_time, sensor_01 AS measure
FROM stored_runs
UNION ALL SELECT 'correlation', sensor_id, NULL, r FROM ({sensors_sql.OUTCOME_CORRELATION})
UNION ALL SELECT 'timeline', CAST(month_end AS TEXT), NULL, failure_rate_pct FROM ({FAILURE_TIMELINE})
UNION ALL SELECT 'quality', category, NULL, total FROM ({quality_sql.QUALITY_BY_CATEGORY})"""

EXPORT_TO_REPORTS = f"""
WITH fact AS MATERIALIZED ({fact_table_sql(EXTRACTED_RUNS_SQL)})
SELECT 'trend' AS report, CAST(run_id AS TEXT) AS item, sensor_01 AS measure FROM fact
UNION ALL
    SELECT 'ranking', CAST(run_id AS TEXT), sensor_01_rank_among_failures
    FROM ({FAILURE_RANKING.replace("stored_runs", "fact")})
UNION ALL
    SELECT 'correlation', sensor_id, if(isfinite(corr(reading, passed)), corr(reading, passed), NULL)
    FROM {cells("fact")} WHERE reading IS NOT NULL GROUP BY sensor_id
UNION ALL
    SELECT 'timeline', strftime(month_end, '%Y-%m'), failure_rate_pct
    FROM ({FAILURE_TIMELINE.replace("stored_runs", "fact")})"""

SQL_PERIOD_COMPARISON = f"""
SELECT tool_id, sensor_id,
       count(*) FILTER (baseline) AS baseline_runs, count(*) FILTER (baseline AND passed = 0) AS baseline_failures,
       avg(reading) FILTER (baseline) AS baseline_mean,
       count(*) FILTER (suspect) AS suspect_runs, count(*) FILTER (suspect AND passed = 0) AS suspect_failures,
       avg(reading) FILTER (suspect) AS suspect_mean
FROM (
    SELECT *, run_time >= '2023-03-01' AND run_time < '2023-04-10 12:00:00' AS baseline,
           run_time >= '2023-11-27 06:00:00' AND run_time < '2023-12-05' AS suspect
    FROM {cells("stored_runs")})
WHERE baseline OR suspect GROUP BY tool_id, sensor_id"""
