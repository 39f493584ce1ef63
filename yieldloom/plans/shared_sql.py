"""SQL fragments shared by the `<topic>_sql` modules. They hard-code the default `Settings`."""

from yieldloom.schema import make_sensor_names

SENSORS = make_sensor_names(12)
LEADING_SENSORS = SENSORS[:4]

PASSED_EXPR = "CAST(pass_fail IS NOT DISTINCT FROM -1 AS INTEGER)"
FAILURE_COUNT_EXPR = "count(*) FILTER (passed = 0)"
ROUNDED_FAILURE_RATE_EXPR = (
    f"((20000 * {FAILURE_COUNT_EXPR} + count(*)) // (2 * count(*))) / 100::DOUBLE"
)
MONTH_EXPR = "strftime(run_time, '%Y-%m')"
OUTCOME_EXPR = "if(passed = 1, 'Passed', 'Failed')"
VARIANCE_EXPR = "CASE WHEN max(reading) > min(reading) THEN var_samp(reading) WHEN count(reading) > 1 THEN 0 END"
SIX_HOURS_MICROS = 6 * 3600 * 10**6


def format_per_sensor(template: str, sensors: list[str] = SENSORS) -> str:
    """Substitute each sensor name for `{s}` in `template` and join the results with commas."""
    return ", ".join(template.replace("{s}", sensor) for sensor in sensors)


def cells(source: str) -> str:
    """Build SQL that unpivots `source` to long format, with `sensor_id` and `reading` columns."""
    return f"(SELECT * FROM {source} UNPIVOT INCLUDE NULLS (reading FOR sensor_id IN ({format_per_sensor('{s}')})))"


# DuckDB can constant-fold `isnan` to false based on Parquet statistics, which exclude NaN.
FINITE_SENSOR_EXPRS = format_per_sensor("if(isfinite({s}), {s}, NULL) AS {s}")
FEED_SQL = f"(SELECT * REPLACE ({FINITE_SENSOR_EXPRS}), {PASSED_EXPR} AS passed FROM tool_runs)"
TIMESTAMPED_FEED_SQL = f"(SELECT * FROM {FEED_SQL} WHERE run_time IS NOT NULL)"
TOOL_FEED_SQL = f"(SELECT * FROM {TIMESTAMPED_FEED_SQL} WHERE tool_id IS NOT NULL)"

UNPIVOTED_READINGS_SQL = f"""(
    SELECT run_id, run_time, {PASSED_EXPR} AS passed, column_name, if(isfinite(raw), raw, NULL) AS reading
    FROM (SELECT run_id, run_time, pass_fail, COLUMNS('^s[0-9]+$') FROM wide_runs)
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS('^s[0-9]+$'))))"""


def raw_sensor_profile_sql(group_expr: str = "'all'") -> str:
    """Build SQL that profiles the raw sensors per `group_expr` and assigns a `sensor_id` to those selected."""
    return f"""(
        SELECT *, if(eligible AND merit <= 12, printf('sensor_%02d', merit), NULL) AS sensor_id FROM (
            SELECT *, row_number() OVER (PARTITION BY scope ORDER BY eligible DESC, variance DESC, column_name) AS merit
            FROM (
                SELECT {group_expr} AS scope, column_name, count(*) - count(reading) AS missing_count,
                       missing_count / count(*) AS missing_fraction, {VARIANCE_EXPR} AS variance,
                       coalesce(missing_fraction < 0.02::DOUBLE AND variance > 0, false) AS eligible
                FROM {UNPIVOTED_READINGS_SQL} GROUP BY 1, 2)))"""


EXTRACTED_RUNS_SQL = f"""(
    SELECT run_id, run_time, {format_per_sensor("max(reading) FILTER (sensor_id = '{s}') AS {s}")}, passed
    FROM {UNPIVOTED_READINGS_SQL} JOIN {raw_sensor_profile_sql()} USING (column_name) GROUP BY run_id, run_time, passed)"""


def imputed_readings_sql(source: str, partition_key: str = "") -> str:
    """Build SQL that adds the nearest non-null neighbours, `fill_rule` and `filled` value to long-format `source`."""
    partition_clause = (
        f"PARTITION BY {partition_key + ',' if partition_key else ''} sensor_id"
    )
    return f"""(
        SELECT *,
            CASE WHEN reading IS NOT NULL THEN 'known' WHEN v0 IS NULL AND v1 IS NULL THEN 'none'
                 WHEN v0 IS NULL THEN 'leading' WHEN tied IS NOT NULL THEN 'same_time'
                 WHEN v1 IS NULL THEN 'trailing' ELSE 'linear' END AS fill_rule,
            CASE fill_rule WHEN 'known' THEN reading WHEN 'leading' THEN v1 WHEN 'same_time' THEN tied
                 WHEN 'trailing' THEN v0 WHEN 'linear' THEN v0 + (v1 - v0) * (t - t0) / (t1 - t0) END AS filled
        FROM (
            SELECT *, epoch_us(run_time) AS t,
                lag(reading IGNORE NULLS) OVER w AS v0, lead(reading IGNORE NULLS) OVER w AS v1,
                lag(if(reading IS NULL, NULL, epoch_us(run_time)) IGNORE NULLS) OVER w AS t0,
                lead(if(reading IS NULL, NULL, epoch_us(run_time)) IGNORE NULLS) OVER w AS t1,
                arg_max(reading, run_id) OVER ({partition_clause}, run_time) AS tied
            FROM {source} WINDOW w AS ({partition_clause} ORDER BY run_time, run_id)))"""


ROLLING_FEATURE_EXPRS = format_per_sensor(
    "avg({s}) OVER (w ROWS 9 PRECEDING) AS {s}_roll_mean_10, {s} - lag({s}) OVER w AS {s}_rate_of_change",
    LEADING_SENSORS,
)


def fact_table_sql(source: str, partition_key: str = "") -> str:
    """Build SQL that imputes missing readings in `source` and adds rolling features, optionally per `partition_key`."""
    keys = f"run_id, {partition_key + ',' if partition_key else ''} run_time"
    return f"""
        SELECT *, {ROLLING_FEATURE_EXPRS} FROM (
            SELECT {keys}, {format_per_sensor("max(filled) FILTER (sensor_id = '{s}') AS {s}")}, passed
            FROM {imputed_readings_sql(cells(source), partition_key)} GROUP BY {keys}, passed)
        WINDOW w AS ({"PARTITION BY " + partition_key if partition_key else ""} ORDER BY run_time, run_id)"""


def fences(source: str, keys: str = "sensor_id") -> str:
    """Build SQL for the quartiles and IQR fences of the readings in `source`, grouped by `keys`."""
    return f"""(
        SELECT {keys}, quantile_cont(reading, 0.25) AS q1, quantile_cont(reading, 0.5) AS median,
               quantile_cont(reading, 0.75) AS q3, q1 - 3 * (q3 - q1) AS lower_fence, q3 + 3 * (q3 - q1) AS upper_fence
        FROM {cells(source)} GROUP BY {keys})"""


def outlier_flags_sql(source: str, keys: str = "sensor_id") -> str:
    """Build SQL that unpivots `source`, joins it to its own IQR fences and adds an `is_outlier` flag."""
    return f"""(
        SELECT *, coalesce(reading < lower_fence OR reading > upper_fence, false) AS is_outlier
        FROM {cells(source)} JOIN {fences(source, keys)} USING ({keys}))"""


def elapsed_time_sql(source: str, partition_key: str = "") -> str:
    """Build SQL that adds `previous_time` and the microseconds `elapsed` since then, optionally per `partition_key`."""
    window = f"({'PARTITION BY ' + partition_key if partition_key else ''} ORDER BY run_time NULLS LAST, run_id)"
    return f"""(
        SELECT *, lag(run_time) OVER {window} AS previous_time, epoch_us(run_time) - epoch_us(previous_time) AS elapsed
        FROM {source})"""


def format_duration_sql(micros: str) -> str:
    """Build a SQL expression that formats microseconds as a duration, e.g. `1 days 06:00:00.250000`."""
    time_expr = f"strftime(make_timestamp({micros}), '%H:%M:%S.%f')"
    return (
        f"({micros} // 86400000000) || ' days ' || replace({time_expr}, '.000000', '')"
    )


UPDATED_FEED_SQL = f"""(
    WITH winners AS (
        SELECT * FROM run_updates
        QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY issued_at DESC, update_id DESC) = 1)
    SELECT run_id, tool_id, run_time, {FINITE_SENSOR_EXPRS}, pass_fail, update_id FROM winners WHERE NOT withdrawn
    UNION ALL
    SELECT run_id, tool_id, run_time, {FINITE_SENSOR_EXPRS}, pass_fail, NULL FROM tool_runs ANTI JOIN winners USING (run_id))"""
