"""DuckDB reference SQL for the queries in `control`."""

from yieldloom.plans.shared_sql import (
    FAILURE_COUNT_EXPR,
    FEED_SQL,
    TOOL_FEED_SQL,
    VARIANCE_EXPR,
    cells,
)

CONTROL_RULE_SIGNALS = f"""
WITH baselines AS (
    SELECT tool_id, avg(sensor_01) AS centre, stddev_samp(sensor_01) AS sigma
    FROM stored_runs GROUP BY tool_id HAVING max(sensor_01) > min(sensor_01)),
charted AS (
    SELECT run_id, tool_id, run_time, sensor_01 AS reading, (reading - centre) / sigma AS sigmas,
           list_reverse(list(sigmas) OVER (PARTITION BY tool_id ORDER BY run_time, run_id ROWS 7 PRECEDING)) AS recent
    FROM {TOOL_FEED_SQL} JOIN baselines USING (tool_id) WHERE sensor_01 IS NOT NULL)
SELECT run_id, tool_id, run_time, reading, sigmas, rule FROM (
    SELECT *, unnest(['one_beyond_3_sigma', 'two_of_three_beyond_2_sigma',
                      'four_of_five_beyond_1_sigma', 'eight_on_one_side']) AS rule,
           unnest([1, 2, 4, 8]) AS hits, unnest([1, 3, 5, 8]) AS span, unnest([3, 2, 1, 0]) AS beyond
    FROM charted)
WHERE abs(sigmas) > beyond AND len([z FOR z IN recent[1:span] IF z * sign(sigmas) > beyond]) >= hits"""

WEEKLY_YIELD_EXCURSIONS = f"""
SELECT tool_id, week_start, runs, failures, 100 * failures / runs AS failure_rate_pct,
       100 * other_failures / other_runs AS other_tools_rate_pct,
       (failures / runs - other_failures / other_runs)
           / nullif(sqrt(pooled * (1 - pooled) * (1 / runs + 1 / other_runs)), 0) AS z_score,
       coalesce(z_score > 3, false) AS excursion
FROM (
    SELECT *, nullif(sum(runs) OVER w - runs, 0) AS other_runs, sum(failures) OVER w - failures AS other_failures,
           sum(failures) OVER w / sum(runs) OVER w AS pooled
    FROM (
        SELECT tool_id, CAST(date_trunc('week', run_time) AS DATE) AS week_start,
               count(*) AS runs, {FAILURE_COUNT_EXPR} AS failures
        FROM {TOOL_FEED_SQL} GROUP BY 1, 2)
    WINDOW w AS (PARTITION BY week_start))"""

TOOL_MATCHING = f"""
WITH readings AS (SELECT * FROM {cells(FEED_SQL)} WHERE tool_id IS NOT NULL),
tools AS (
    SELECT sensor_id, tool_id, count(reading) AS readings, avg(reading) AS mean_reading, {VARIANCE_EXPR} AS variance
    FROM readings GROUP BY 1, 2)
SELECT sensor_id, tool_id, readings, mean_reading, fleet_mean, within_tool_std,
       (mean_reading - fleet_mean) / nullif(within_tool_std, 0) AS offset_sigmas
FROM tools
JOIN (SELECT sensor_id, avg(reading) AS fleet_mean FROM readings GROUP BY 1) USING (sensor_id)
JOIN (SELECT sensor_id, sqrt(weighted_avg(variance, readings - 1)) AS within_tool_std FROM tools GROUP BY 1)
    USING (sensor_id)"""
