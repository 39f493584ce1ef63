"""DuckDB reference SQL for the queries in `sensors`."""

from yieldloom.operators.selection import ANONYMITY_NOTE
from yieldloom.plans.shared_sql import (
    MONTH_EXPR,
    TIMESTAMPED_FEED_SQL,
    VARIANCE_EXPR,
    UNPIVOTED_READINGS_SQL,
    cells,
    raw_sensor_profile_sql,
)

_R = "if(max(reading) > min(reading), nullif(corr(reading, passed), 'NaN'::DOUBLE), NULL)"

SENSOR_PROFILE = f"SELECT column_name, missing_count, missing_fraction, variance, eligible FROM {raw_sensor_profile_sql()}"

SENSOR_CATALOG = f"""
SELECT sensor_id, column_name AS source_column, variance,
       'lowest missing % (<2%) among ' || candidates || ' raw sensors, then highest variance' AS selection_rule,
       '{ANONYMITY_NOTE}' AS note
FROM (SELECT *, count(*) OVER () AS candidates FROM {raw_sensor_profile_sql()}) WHERE sensor_id IS NOT NULL"""

MONTHLY_SENSOR_SELECTION = f"""
SELECT monthly.scope AS month, monthly.sensor_id, column_name AS source_column, monthly.variance,
       overall.sensor_id AS overall_sensor_id
FROM {raw_sensor_profile_sql(MONTH_EXPR)} AS monthly JOIN {raw_sensor_profile_sql()} AS overall USING (column_name)
WHERE monthly.sensor_id IS NOT NULL"""

OUTCOME_CORRELATION = f"""
SELECT *, coalesce(abs(r) = max(abs(r)) OVER (), false) AS strongest,
       CAST(row_number() OVER (ORDER BY r NULLS LAST, sensor_id) AS INTEGER) AS position
FROM (SELECT sensor_id, {_R} AS r FROM {cells("stored_runs")} GROUP BY sensor_id)"""

WIDE_OUTCOME_SCREENING = f"""
SELECT column_name, known_runs, if(abs(p) < 1e-9, 0, p) AS mean_passed, if(abs(f) < 1e-9, 0, f) AS mean_failed,
       if(abs(r) < 1e-9, 0, r) AS r
FROM (
    SELECT column_name, count(reading) AS known_runs, avg(reading) FILTER (passed = 1) AS p,
           avg(reading) FILTER (passed = 0) AS f, {_R} AS r
    FROM {UNPIVOTED_READINGS_SQL} GROUP BY column_name)"""

MONTHLY_SENSOR_DRIFT = f"""
SELECT sensor_id, month, readings, mean_reading, (mean_reading - centre) / scale AS shift,
       spread / scale AS spread_ratio
FROM (
    SELECT sensor_id, {MONTH_EXPR} AS month, count(reading) AS readings, avg(reading) AS mean_reading,
           sqrt({VARIANCE_EXPR}) AS spread
    FROM {cells(TIMESTAMPED_FEED_SQL)} GROUP BY 1, 2)
LEFT JOIN (
    SELECT sensor_id, avg(reading) AS centre, nullif(sqrt({VARIANCE_EXPR}), 0) AS scale
    FROM {cells("stored_runs")} GROUP BY 1
) USING (sensor_id)"""

MONTHLY_DISTRIBUTION_SHIFT = f"""
WITH history AS (
    SELECT sensor_id, reading, count(*) OVER (PARTITION BY sensor_id ORDER BY reading) AS through,
           count(*) OVER (PARTITION BY sensor_id) AS n
    FROM {cells("stored_runs")}),
counted AS (
    SELECT sensor_id, month, least(9, coalesce(10 * through // n, 0)) AS tenth, count(*) AS readings
    FROM (
        SELECT sensor_id, {MONTH_EXPR} AS month, reading FROM {cells(TIMESTAMPED_FEED_SQL)} WHERE reading IS NOT NULL
        UNION ALL SELECT sensor_id, 'history', reading FROM history) AS placed
    ASOF LEFT JOIN (SELECT sensor_id AS sensor, reading AS lower, through, n FROM history)
        ON sensor = sensor_id AND reading > lower
    GROUP BY ALL),
shares AS (
    SELECT sensor_id, month, tenth, total, (coalesce(readings, 0) + 0.5) / (total + 5) AS share
    FROM (SELECT sensor_id, month, sum(readings) AS total, unnest(range(10)) AS tenth FROM counted GROUP BY 1, 2)
    LEFT JOIN counted USING (sensor_id, month, tenth))
SELECT sensor_id, p.month, CAST(p.total AS BIGINT) AS readings,
       sum((p.share - q.share) * ln(p.share / q.share)) AS stability_index,
       CASE WHEN stability_index > 0.25 THEN 'major' WHEN stability_index > 0.1 THEN 'moderate' ELSE 'none' END AS shift
FROM shares AS p JOIN shares AS q USING (sensor_id, tenth)
WHERE p.month <> 'history' AND q.month = 'history' GROUP BY 1, 2, 3"""
