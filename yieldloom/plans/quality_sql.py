"""DuckDB reference SQL for the queries in `quality`."""

from yieldloom.operators.validate import (
    DUPLICATE_ACTION,
    GAP_ACTION_PREFIX,
    NULL_ACTION,
    OUTLIER_ACTION,
)
from yieldloom.plans.shared_sql import (
    FEED_SQL,
    SIX_HOURS_MICROS,
    TIMESTAMPED_FEED_SQL,
    TOOL_FEED_SQL,
    cells,
    format_duration_sql,
    format_per_sensor,
    outlier_flags_sql,
    elapsed_time_sql,
)


def _quality_findings_sql(runs: str, series: str) -> str:
    source = f"(SELECT *, {series} AS series FROM {runs} WHERE series IS NOT NULL)"
    return f"""(
        WITH readings AS {outlier_flags_sql(source, "series, sensor_id")}
        SELECT series, 'duplicate_timestamps' AS check_name,
               count(run_time) - count(DISTINCT run_time) AS finding_count, '{DUPLICATE_ACTION}' AS action_text
        FROM {source} GROUP BY series
        UNION ALL SELECT series, 'null_' || sensor_id, count(*), '{NULL_ACTION}'
        FROM readings WHERE reading IS NULL GROUP BY 1, 2
        UNION ALL SELECT series, 'outlier_' || sensor_id, count(*), '{OUTLIER_ACTION}'
        FROM readings WHERE is_outlier GROUP BY 1, 2
        UNION ALL SELECT series, 'freshness_gaps', count(*), '{GAP_ACTION_PREFIX}' || {format_duration_sql("max(elapsed)")}
        FROM {elapsed_time_sql(source, "series")} WHERE elapsed > {SIX_HOURS_MICROS} GROUP BY series)"""


def quality_log(runs: str) -> str:
    """Build SQL for the log of the four quality checks, treating `runs` as a single series."""
    return f"""
        SELECT check_name, 'warning' AS severity, finding_count, action_text
        FROM {_quality_findings_sql(runs, "0")} WHERE finding_count > 0"""


VALIDATE_RUNS = quality_log(FEED_SQL)

VALIDATE_PER_TOOL = f"""
SELECT series AS tool_id, check_name, finding_count FROM {_quality_findings_sql(FEED_SQL, "tool_id")} WHERE finding_count > 0"""

DUPLICATE_TIMESTAMPS = f"""
SELECT run_time, count(*) AS runs, count(*) - 1 AS extra_runs,
       count(DISTINCT (tool_id, pass_fail, {format_per_sensor("{s}")})) AS distinct_runs
FROM {TIMESTAMPED_FEED_SQL} GROUP BY run_time HAVING count(*) > 1"""

FRESHNESS_GAPS = f"""
SELECT previous_time AS gap_start, run_time AS gap_end, elapsed / 1e6 AS gap_seconds,
       {format_duration_sql("elapsed")} AS gap_text, elapsed = max(elapsed) OVER () AS is_largest
FROM {elapsed_time_sql("tool_runs")} WHERE elapsed > {SIX_HOURS_MICROS}"""

ARRIVAL_DELAYS = f"""
SELECT tool_id, count(*) AS runs, min(delay) AS shortest_seconds, quantile_cont(delay, 0.5) AS median_seconds,
       quantile_cont(delay, 0.99) AS p99_seconds, max(delay) AS longest_seconds
FROM (SELECT tool_id, (epoch_us(arrived_at) - epoch_us(run_time)) / 1e6 AS delay FROM {TOOL_FEED_SQL}) GROUP BY tool_id"""

FROZEN_SENSORS = f"""
SELECT sensor_id, arg_min(run_id, nth) AS first_run_id, tool_id, min(run_time) AS first_time,
       max(run_time) AS last_time, count(*) AS runs, reading
FROM (
    SELECT *, row_number() OVER (PARTITION BY tool_id, sensor_id ORDER BY run_time, run_id) AS nth,
           nth - row_number() OVER (PARTITION BY tool_id, sensor_id, reading ORDER BY run_time, run_id) AS island
    FROM {cells(TOOL_FEED_SQL)})
WHERE reading IS NOT NULL GROUP BY sensor_id, tool_id, reading, island HAVING count(*) >= 5"""

OUTLIER_FENCES = f"""
SELECT sensor_id, count(*) - count(reading) AS null_count, q1, q3, lower_fence, upper_fence,
       count(*) FILTER (is_outlier) AS outlier_count
FROM {outlier_flags_sql(FEED_SQL)} GROUP BY ALL"""

OUTLIER_READINGS = f"""
SELECT run_id, sensor_id, tool_id, run_time, reading, if(reading < lower_fence, 'low', 'high') AS side,
       if(side = 'low', lower_fence - reading, reading - upper_fence) AS excess
FROM {outlier_flags_sql(FEED_SQL)} WHERE is_outlier"""

RUN_QUALITY_FLAGS = f"""
SELECT run_id, coalesce(elapsed = 0, false) AS duplicate_time, coalesce(elapsed > {SIX_HOURS_MICROS}, false) AS after_gap,
       CAST(count(*) - count(reading) AS INTEGER) AS missing_readings,
       CAST(count(*) FILTER (is_outlier) AS INTEGER) AS outlier_readings,
       coalesce(pass_fail NOT IN (-1, 1), true) AS unknown_outcome
FROM {outlier_flags_sql(elapsed_time_sql(FEED_SQL))} GROUP BY ALL"""

QUALITY_REPORT = """
SELECT rank() OVER (ORDER BY severity NULLS FIRST, check_name NULLS FIRST) AS position,
       load_id, check_name, severity, finding_count, action_text
FROM quality_findings"""

QUALITY_BY_CATEGORY = """
SELECT *, CAST(row_number() OVER (ORDER BY total, category) AS INTEGER) AS position FROM (
    SELECT regexp_extract(check_name, '^[a-z]+') AS category, CAST(sum(coalesce(finding_count, 0)) AS BIGINT) AS total
    FROM quality_findings WHERE category <> '' GROUP BY category)"""

QUALITY_LOAD_OVER_LOAD = """
WITH entries AS (
    SELECT *, dense_rank() OVER (PARTITION BY tool_id ORDER BY loaded_at, load_id) AS nth
    FROM (SELECT DISTINCT * FROM quality_findings WHERE tool_id IS NOT NULL)),
totals AS (
    SELECT tool_id, nth, check_name, CAST(sum(finding_count) AS BIGINT) AS cases
    FROM entries WHERE check_name IS NOT NULL GROUP BY ALL),
compared AS (
    SELECT tool_id, nth, check_name, coalesce(earlier.cases, 0) AS previous_total, coalesce(totals.cases, 0) AS total
    FROM totals FULL JOIN (SELECT * REPLACE (nth + 1 AS nth) FROM totals) AS earlier USING (tool_id, nth, check_name))
SELECT tool_id, loaded_at, load_id, check_name, previous_total, total,
       CASE WHEN previous_total = 0 THEN 'new' WHEN total = 0 THEN 'gone'
            WHEN total > previous_total THEN 'worse' ELSE 'better' END AS trend
FROM compared JOIN (SELECT DISTINCT tool_id, nth, loaded_at, load_id FROM entries) USING (tool_id, nth)
WHERE nth > 1 AND total <> previous_total"""

OUT_OF_ORDER_RUNS = """
SELECT run_id, tool_id, run_time, arrived_at, max(run_time) OVER received AS latest_time,
       (epoch_us(latest_time) - epoch_us(run_time)) / 1e6 AS behind_seconds
FROM tool_runs WHERE tool_id IS NOT NULL AND run_time IS NOT NULL
WINDOW received AS (PARTITION BY tool_id ORDER BY arrived_at, run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY run_time < latest_time"""
