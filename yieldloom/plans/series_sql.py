"""DuckDB reference SQL for the queries in `series`."""

from yieldloom.plans.shared_sql import (
    FAILURE_COUNT_EXPR,
    LEADING_SENSORS,
    OUTCOME_EXPR,
    SIX_HOURS_MICROS,
    TIMESTAMPED_FEED_SQL,
    TOOL_FEED_SQL,
    cells,
    format_per_sensor,
    imputed_readings_sql,
    elapsed_time_sql,
)

_IN_ORDER = "WINDOW w AS (ORDER BY run_time, run_id)"

CHRONOLOGICAL_ORDER = f"""
SELECT run_id, run_time, row_number() OVER (ORDER BY run_time NULLS LAST, run_id) AS position,
       elapsed / 1e6 AS seconds_since_previous
FROM {elapsed_time_sql("tool_runs")}"""

PRODUCTION_CAMPAIGNS = f"""
SELECT *, (epoch_us(first_time) - epoch_us(lag(last_time) OVER w)) / 1e6 AS idle_seconds FROM (
    SELECT tool_id, campaign_no, min(run_time) AS first_time, max(run_time) AS last_time,
           count(*) AS runs, {FAILURE_COUNT_EXPR} AS failures
    FROM (
        SELECT *, 1 + count(*) FILTER (elapsed > {SIX_HOURS_MICROS}) OVER (PARTITION BY tool_id ORDER BY run_time)
                  AS campaign_no
        FROM {elapsed_time_sql(TOOL_FEED_SQL, "tool_id")})
    GROUP BY 1, 2)
WINDOW w AS (PARTITION BY tool_id ORDER BY campaign_no)"""

_CARRIED = format_per_sensor(
    "coalesce({s}, lag({s} IGNORE NULLS) OVER w) AS {s}_forward, "
    "coalesce({s}, lead({s} IGNORE NULLS) OVER w) AS {s}_backward"
)
FORWARD_BACKWARD_FILL = (
    f"SELECT run_id, run_time, {_CARRIED} FROM {TIMESTAMPED_FEED_SQL} {_IN_ORDER}"
)

INTERPOLATED_READINGS = f"""
SELECT run_id, sensor_id, run_time, fill_rule, filled, if(fill_rule = 'linear', (t1 - t0) / 1e6, NULL) AS span_seconds
FROM {imputed_readings_sql(cells(TIMESTAMPED_FEED_SQL))} WHERE reading IS NULL"""

INTERPOLATION_BACKTEST = f"""
SELECT sensor_id, count(v) AS tested, avg(abs(v - (v0 + (v1 - v0) * (t - t0) / (t1 - t0)))) AS linear_error,
       avg(abs(v - v0)) AS carry_error
FROM (SELECT *, if(t0 < t AND t < t1, reading, NULL) AS v FROM {imputed_readings_sql(cells(TIMESTAMPED_FEED_SQL))}) GROUP BY sensor_id"""

SENSOR_DROPOUTS = f"""
SELECT sensor_id, arg_min(run_id, nth) AS first_run_id, tool_id, min(run_time) AS first_time,
       max(run_time) AS last_time, count(*) AS runs, last(next_time ORDER BY nth) AS recovered_at
FROM (
    SELECT *, nth - row_number() OVER (PARTITION BY tool_id, sensor_id ORDER BY nth) AS island FROM (
        SELECT *, row_number() OVER w AS nth, lead(run_time) OVER w AS next_time
        FROM {cells(TOOL_FEED_SQL)} WINDOW w AS (PARTITION BY tool_id, sensor_id ORDER BY run_time, run_id))
    WHERE reading IS NULL)
GROUP BY sensor_id, tool_id, island"""

HOURLY_RESAMPLE = f"""
WITH measured AS (
    SELECT sensor_id, date_trunc('hour', run_time) AS run_time, count(reading) AS readings, avg(reading) AS reading
    FROM {cells(TIMESTAMPED_FEED_SQL)} GROUP BY 1, 2),
hours AS (
    SELECT *, 0 AS run_id FROM (
        SELECT sensor_id, unnest(generate_series(min(run_time), max(run_time), INTERVAL 1 HOUR)) AS run_time
        FROM measured GROUP BY sensor_id)
    LEFT JOIN measured USING (sensor_id, run_time))
SELECT sensor_id, run_time AS hour_start, coalesce(readings, 0) AS readings, filled AS level
FROM {imputed_readings_sql("hours")}"""

_FEATURES = format_per_sensor(
    "avg({s}) OVER (w ROWS 9 PRECEDING) AS {s}_roll_mean_10, "
    "stddev_samp({s}) OVER (w ROWS 9 PRECEDING) AS {s}_roll_std_10, {s} - lag({s}) OVER w AS {s}_rate_of_change",
    LEADING_SENSORS,
)
ROLLING_FEATURES = f"SELECT run_id, run_time, {_FEATURES} FROM stored_runs {_IN_ORDER}"

RUN_OVER_RUN_CHANGE = f"""
SELECT run_id, run_time, passed, sensor_01, lag(sensor_01) OVER w AS prev_sensor_01,
       sensor_01 - prev_sensor_01 AS sensor_01_delta
FROM stored_runs {_IN_ORDER}"""

ROLLING_AVERAGE_CROSSCHECK = f"""
SELECT run_id, run_time, sensor_01, avg(sensor_01) OVER (w ROWS 9 PRECEDING) AS sensor_01_roll_mean_10,
       sensor_01_roll_mean_10 AS sensor_01_rolling_10_sql, true AS agrees
FROM stored_runs {_IN_ORDER}"""

SENSOR_TREND_BY_OUTCOME = f"""
SELECT run_id, {OUTCOME_EXPR} AS outcome, row_number() OVER (PARTITION BY passed ORDER BY run_time, run_id) AS position,
       run_time, sensor_01
FROM stored_runs"""

TREND_PLOT_SAMPLE = f"""
SELECT * FROM ({SENSOR_TREND_BY_OUTCOME}) SEMI JOIN (
    SELECT outcome, 1 + unnest(range(2000)) * n // 2000 AS position
    FROM (SELECT {OUTCOME_EXPR} AS outcome, count(*) AS n FROM stored_runs GROUP BY 1)
) USING (outcome, position)"""

DAILY_TREND_BANDS = f"""
SELECT sensor_id, CAST(run_time AS DATE) AS run_day, {OUTCOME_EXPR} AS outcome, count(*) AS runs, min(reading) AS lowest,
       quantile_cont(reading, 0.25) AS q1, quantile_cont(reading, 0.5) AS median, quantile_cont(reading, 0.75) AS q3,
       max(reading) AS highest
FROM {cells("stored_runs")} GROUP BY 1, 2, 3"""

PRE_FAILURE_TREND = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY tool_id ORDER BY run_time, run_id) AS nth
    FROM stored_runs WHERE tool_id IS NOT NULL)
SELECT sensor_id, later.passed, CAST(steps AS INTEGER) AS runs_before, count(*) AS pairs,
       avg(reading) AS mean_reading, stddev_samp(reading) AS std_reading
FROM (SELECT tool_id, nth, passed, unnest(range(11)) AS steps FROM numbered) AS later
JOIN {cells("numbered")} AS earlier ON earlier.tool_id = later.tool_id AND earlier.nth = later.nth - steps
GROUP BY 1, 2, 3"""
