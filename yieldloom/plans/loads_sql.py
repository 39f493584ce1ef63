"""DuckDB reference SQL for the queries in `loads`."""

from yieldloom.plans.quality_sql import quality_log
from yieldloom.plans.shared_sql import (
    EXTRACTED_RUNS_SQL,
    FAILURE_COUNT_EXPR,
    LEADING_SENSORS,
    MONTH_EXPR,
    PASSED_EXPR,
    ROUNDED_FAILURE_RATE_EXPR,
    TIMESTAMPED_FEED_SQL,
    TOOL_FEED_SQL,
    UPDATED_FEED_SQL,
    UNPIVOTED_READINGS_SQL,
    cells,
    format_per_sensor,
    fact_table_sql,
    imputed_readings_sql,
    raw_sensor_profile_sql,
)

_LINES = """(
    WITH split AS (
        SELECT *, [trim(field, ' ') FOR field IN string_split(line_text, ',')] AS fields,
               line_id = min(line_id) OVER (PARTITION BY file_name) AS is_header
        FROM csv_lines)
    SELECT line.*, head.fields AS header, line.fields[list_position(head.fields, 'Time')] AS time_text,
           if(len(line.fields) <= len(header) AND regexp_full_match(time_text, '[0-9-]{10} [0-9:]{8}'),
              try_strptime(time_text, '%Y-%m-%d %H:%M:%S'), NULL) AS run_time,
           TRY_CAST(line.fields[list_position(head.fields, 'Pass/Fail')] AS DOUBLE) AS pass_fail
    FROM split AS line JOIN split AS head ON head.file_name = line.file_name AND head.is_header)"""

_FIELDS = f"""(
    SELECT *, coalesce(field IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null'), true) AS is_missing,
           if(regexp_full_match(field, '[0-9eE.+-]+'), TRY_CAST(field AS DOUBLE), NULL) AS reading
    FROM (
        SELECT line_id, file_name, run_time, {PASSED_EXPR} AS passed, unnest(header) AS column_name, unnest(fields) AS field
        FROM {_LINES} WHERE run_time IS NOT NULL)
    WHERE column_name NOT IN ('Time', 'Pass/Fail'))"""

CSV_INGEST = (
    f"SELECT line_id, column_name, file_name, run_time, reading, passed FROM {_FIELDS}"
)

CSV_QUARANTINE = f"""
SELECT line_id, file_name, if(len(fields) > len(header), 'overlong_line', 'bad_time_line') AS reason, line_text
FROM {_LINES} WHERE run_time IS NULL AND NOT is_header AND fields <> ['']"""

CSV_FILE_AUDIT = f"""
SELECT file_name, CAST(max(len(header)) AS INTEGER) AS header_fields,
       count(*) FILTER (kind = 'blank') AS blank_lines, count(*) FILTER (kind = 'overlong') AS overlong_lines,
       count(*) FILTER (kind = 'bad time') AS bad_time_lines, count(*) FILTER (kind = 'short') AS short_runs,
       count(*) FILTER (kind = 'whole') AS whole_runs, min(run_time) AS first_time, max(run_time) AS last_time
FROM (
    SELECT *, CASE WHEN is_header THEN 'header' WHEN fields = [''] THEN 'blank'
                   WHEN len(fields) > len(header) THEN 'overlong' WHEN run_time IS NULL THEN 'bad time'
                   WHEN len(fields) < len(header) THEN 'short' ELSE 'whole' END AS kind
    FROM {_LINES})
GROUP BY file_name"""

CSV_COLUMN_TYPES = f"""
SELECT column_name, files, count(*) FILTER (is_missing) AS missing_fields, count(reading) AS numeric_fields,
       count(*) FILTER (NOT is_missing AND reading IS NULL) AS text_fields,
       if(text_fields > 0, 'string', 'double') AS inferred_type
FROM (
    SELECT column_name, count(*) AS files FROM (SELECT unnest(header) AS column_name FROM {_LINES} WHERE is_header)
    WHERE column_name NOT IN ('Time', 'Pass/Fail') GROUP BY column_name)
LEFT JOIN {_FIELDS} USING (column_name) GROUP BY column_name, files"""

ETL_CSV_EXPORTS = f"""
WITH runs AS (SELECT line_id, run_time, {PASSED_EXPR} AS passed FROM {_LINES} WHERE run_time IS NOT NULL),
selected AS (
    SELECT column_name, printf('sensor_%02d', row_number() OVER merit) AS sensor_id FROM {_FIELDS} GROUP BY column_name
    HAVING bool_and(is_missing OR reading IS NOT NULL) AND max(reading) > min(reading)
       AND 50 * count(reading) > 49 * (SELECT count(*) FROM runs)
    WINDOW merit AS (ORDER BY var_samp(reading) DESC, column_name) QUALIFY row_number() OVER merit <= 12),
raw AS (
    SELECT line_id AS run_id, sensor_id, column_name, slots.run_time, slots.passed, reading
    FROM (SELECT *, unnest((SELECT list(selected) FROM selected), recursive := true) FROM runs) AS slots
    LEFT JOIN {_FIELDS} USING (line_id, column_name))
SELECT run_id AS line_id, sensor_id, column_name AS source_column, run_time, filled AS reading, passed
FROM {imputed_readings_sql("raw")}"""

EXTRACT_RUNS = f"SELECT * FROM {EXTRACTED_RUNS_SQL}"

ETL_END_TO_END = fact_table_sql(EXTRACTED_RUNS_SQL)

ETL_QUALITY_LOG = f"""
{quality_log(EXTRACTED_RUNS_SQL)} AND (
    check_name NOT LIKE '%sensor%'
    OR regexp_extract(check_name, 'sensor_[0-9]+') IN (SELECT sensor_id FROM {raw_sensor_profile_sql()}))"""

RUN_SUMMARY = f"""
SELECT count(*) AS runs, count(*) FILTER (pass_fail = -1) AS passes, runs - passes AS failures,
       failures - count(*) FILTER (pass_fail = 1) AS unlabelled_failures,
       (SELECT CAST(count(*) - 3 AS INTEGER) FROM (DESCRIBE wide_runs)) AS candidate_columns,
       (SELECT CAST(count(sensor_id) AS INTEGER) FROM {raw_sensor_profile_sql()}) AS selected_sensors
FROM wide_runs"""

TRANSFORM_RUNS = fact_table_sql(TIMESTAMPED_FEED_SQL)

TRANSFORM_PER_TOOL = fact_table_sql(TOOL_FEED_SQL, "tool_id")

INCREMENTAL_FACT_REFRESH = TRANSFORM_RUNS

LOAD_STAR_SCHEMA = f"""
SELECT 'fact_process_readings' AS table_name, {MONTH_EXPR} AS slice, count(*) AS row_count,
       min(run_time) AS first_time, max(run_time) AS last_time, {FAILURE_COUNT_EXPR} AS failures
FROM stored_runs GROUP BY slice
UNION ALL SELECT 'dim_sensor', 'all', 12, NULL, NULL, NULL
UNION ALL SELECT 'data_quality_log', 'all', count(*), NULL, NULL, NULL FROM quality_findings"""

TIME_RANGE_SCAN = "SELECT * FROM stored_runs WHERE run_time >= '2023-05-15 12:00:00' AND run_time < '2023-08-10'"

UPSERT_RUN_UPDATES = f"SELECT * FROM {UPDATED_FEED_SQL}"

_MONTHLY_FIGURES = f"{MONTH_EXPR} AS month, count(*) AS runs, {FAILURE_COUNT_EXPR} AS failures, {ROUNDED_FAILURE_RATE_EXPR} AS rate"

CORRECTION_IMPACT = f"""
SELECT month, coalesce(a.runs, 0) AS runs_before, coalesce(a.failures, 0) AS failures_before,
       coalesce(b.runs, 0) AS runs_after, coalesce(b.failures, 0) AS failures_after,
       a.rate AS failure_rate_pct_before, b.rate AS failure_rate_pct_after
FROM (SELECT {_MONTHLY_FIGURES} FROM {TIMESTAMPED_FEED_SQL} GROUP BY 1) AS a
FULL JOIN (
    SELECT {_MONTHLY_FIGURES} FROM (SELECT *, {PASSED_EXPR} AS passed FROM {UPDATED_FEED_SQL})
    WHERE run_time IS NOT NULL GROUP BY 1) AS b USING (month)"""

ELT_MONTHLY_MART = f"""
SELECT sensor_id, {MONTH_EXPR} AS month, count(*) AS runs, count(*) - count(reading) AS missing_count,
       avg(reading) AS known_mean, avg(filled) AS filled_mean
FROM {imputed_readings_sql(cells(TIMESTAMPED_FEED_SQL))} GROUP BY 1, 2"""

ETL_ALL_SENSORS = f"""
WITH kept AS (
    SELECT raw.*, printf('sensor_%02d', merit) AS sensor_id
    FROM {UNPIVOTED_READINGS_SQL} AS raw JOIN {raw_sensor_profile_sql()} USING (column_name) WHERE eligible)
SELECT column_name AS source_column, sensor_id, count(filled) AS stored_readings, avg(filled) AS stored_mean,
       count(*) - count(reading) AS logged_nulls, avg(filled) FILTER (reading IS NULL) AS supplied_mean
FROM {imputed_readings_sql("kept")} GROUP BY 1, 2"""

_CORRECTED_FEED = f"(SELECT *, {PASSED_EXPR} AS passed FROM {UPDATED_FEED_SQL} WHERE run_time IS NOT NULL)"
_FIGURES = f"[{format_per_sensor('t.{s}')}, t.passed, {format_per_sensor('t.{s}_roll_mean_10, t.{s}_rate_of_change', LEADING_SENSORS)}] AS figures"

FACT_CHANGE_FEED = f"""
SELECT run_id,
       CASE WHEN was.run_time IS NULL THEN 'inserted' WHEN now.run_time IS NULL THEN 'deleted'
            ELSE 'revised' END AS change_type,
       now.* EXCLUDE (run_id, figures)
FROM (SELECT *, {_FIGURES} FROM ({TRANSFORM_RUNS}) AS t) AS was
FULL JOIN (SELECT *, {_FIGURES} FROM ({fact_table_sql(_CORRECTED_FEED)}) AS t) AS now USING (run_id)
WHERE was.run_time IS DISTINCT FROM now.run_time OR list_bool_or([
    coalesce(abs(pair[1] - pair[2]) > 1e-6, pair[1] IS DISTINCT FROM pair[2])
    FOR pair IN list_zip(was.figures, now.figures)])"""
