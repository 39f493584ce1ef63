"""DuckDB reference SQL for the queries in `streams`, evaluated as one batch over the full input."""

from yieldloom.plans.shared_sql import (
    FAILURE_COUNT_EXPR,
    FEED_SQL,
    LEADING_SENSORS,
    MONTH_EXPR,
    PASSED_EXPR,
    ROLLING_FEATURE_EXPRS,
    ROUNDED_FAILURE_RATE_EXPR,
    SIX_HOURS_MICROS,
    TIMESTAMPED_FEED_SQL,
    TOOL_FEED_SQL,
    UPDATED_FEED_SQL,
    cells,
    format_per_sensor,
    fences,
    raw_sensor_profile_sql,
    elapsed_time_sql,
)

STREAM_INGEST_RUNS = f"SELECT run_id, tool_id, run_time, {MONTH_EXPR} AS month, {format_per_sensor('{s}')}, passed FROM {TIMESTAMPED_FEED_SQL}"

STREAM_FAILURE_RATE = f"""
SELECT tool_id, CAST(run_time AS DATE) AS run_day, count(*) AS runs, {FAILURE_COUNT_EXPR} AS failures,
       {ROUNDED_FAILURE_RATE_EXPR} AS failure_rate_pct
FROM {TOOL_FEED_SQL} GROUP BY 1, 2"""

STREAM_QUALITY_COUNTERS = f"""
SELECT CAST(run_time AS DATE) AS run_day, 'duplicate_timestamps' AS check_name, 'warning' AS severity,
       count(*) - count(DISTINCT run_time) AS finding_count
FROM {TIMESTAMPED_FEED_SQL} GROUP BY 1 HAVING finding_count > 0
UNION ALL
SELECT CAST(run_time AS DATE), 'null_' || sensor_id, 'warning', count(*)
FROM {cells(TIMESTAMPED_FEED_SQL)} WHERE reading IS NULL GROUP BY 1, 2"""

STREAM_FRESHNESS_GAPS = f"""
SELECT tool_id, previous_time AS gap_start, run_time AS gap_end, elapsed / 1e6 AS gap_seconds
FROM {elapsed_time_sql(TOOL_FEED_SQL, "tool_id")} WHERE elapsed > {SIX_HOURS_MICROS}"""

_BY_ARRIVAL = "(PARTITION BY tool_id ORDER BY arrived_at, run_id)"
_CARRIED = format_per_sensor(
    "coalesce({s}, lag({s} IGNORE NULLS) OVER " + _BY_ARRIVAL + ") AS {s}",
    LEADING_SENSORS,
)
STREAM_ROLLING_FEATURES = f"""
SELECT *, {ROLLING_FEATURE_EXPRS}
FROM (SELECT run_id, tool_id, arrived_at, {_CARRIED} FROM {FEED_SQL} WHERE tool_id IS NOT NULL)
WINDOW w AS {_BY_ARRIVAL}"""

STREAM_SENSOR_SELECTION = f"SELECT column_name, missing_count, variance, sensor_id FROM {raw_sensor_profile_sql()}"

STREAM_OUTLIER_ALERTS = f"""
SELECT run_id, tool_id, run_time, CAST(count(*) AS INTEGER) AS outliers,
       string_agg(sensor_id, ',' ORDER BY sensor_id) AS sensors
FROM {cells(FEED_SQL)} JOIN {fences("stored_runs")} USING (sensor_id)
WHERE reading < lower_fence OR reading > upper_fence GROUP BY 1, 2, 3"""

STREAM_UPSERT_UPDATES = f"""
SELECT coalesce({MONTH_EXPR}, 'none') AS month, count(*) AS runs, {FAILURE_COUNT_EXPR} AS failures, count(update_id) AS updated_runs
FROM (SELECT *, {PASSED_EXPR} AS passed FROM {UPDATED_FEED_SQL}) GROUP BY 1"""
