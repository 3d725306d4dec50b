"""Reference SQL for the run-history, timeline and report jobs, for DuckDB.

The timeline is stated directly: every axis point joined with every run
active at it, which is what the Spark sweep computes without the join.
"""

_AXIS = """
SELECT CAST(i AS INTEGER) AS point_index,
       TIMESTAMP '2026-03-31 00:00:00' - INTERVAL 1439 MINUTE + i * INTERVAL 1 MINUTE AS point_utc
FROM range(1440) t(i)
"""

ACTIVE_RUNS = f"""
SELECT a.point_index, a.point_utc, count(e.job_name) AS active_runs
FROM ({_AXIS}) a
LEFT JOIN executions e
  ON e.start_time IS NOT NULL AND e.start_time <= a.point_utc
 AND (e.end_time IS NULL OR e.end_time > a.point_utc)
GROUP BY a.point_index, a.point_utc
"""

ACTIVE_FAILED_RUNS = f"""
SELECT a.point_index, a.point_utc, count(e.job_name) AS active_failed_runs
FROM ({_AXIS}) a
LEFT JOIN (SELECT * FROM executions WHERE lower(result) = 'error') e
  ON e.start_time IS NOT NULL AND e.start_time <= a.point_utc
 AND (e.end_time IS NULL OR e.end_time > a.point_utc)
GROUP BY a.point_index, a.point_utc
"""

ACTIVE_RUNS_BY_JOB = f"""
SELECT min(min(e.job_name)) OVER (PARTITION BY lower(e.job_name)) AS job_name, a.point_index,
       count(*) AS active_runs
FROM ({_AXIS}) a
JOIN executions e
  ON e.start_time IS NOT NULL AND e.start_time <= a.point_utc
 AND (e.end_time IS NULL OR e.end_time > a.point_utc)
GROUP BY lower(e.job_name), a.point_index
"""

EXECUTIONS_ENRICHED = """
WITH types AS (SELECT lower(job_name) AS k, min(object_type) AS t FROM jobs GROUP BY 1),
sp AS (SELECT DISTINCT lower(job_name) AS k FROM refresh_job_sources
       WHERE lower(datasource_type) LIKE 'sharepoint%' AND job_name IS NOT NULL),
runs AS (
  SELECT e.*, timezone('Asia/Tokyo', timezone('UTC', e.start_time)) AS sl,
         timezone('Asia/Tokyo', timezone('UTC', e.end_time)) AS el,
         timezone('Asia/Tokyo', timezone('UTC', e.created_at)) AS cl
  FROM executions e
)
SELECT r.execution_id, r.job_name, r.result, r.error_message, r.job_type,
       t.t AS object_type,
       r.sl AS start_local, r.el AS end_local, r.cl AS created_local,
       CAST(r.sl AS DATE) AS start_date, strftime(r.sl, '%H:00:00') AS start_hour,
       CASE WHEN sp.k IS NOT NULL THEN 'Sharepoint' ELSE 'Other' END AS datasource
FROM runs r
LEFT JOIN types t ON t.k = lower(r.job_name)
LEFT JOIN sp ON sp.k = lower(r.job_name)
"""

HOURLY_RUN_PROFILE = f"""
SELECT start_date, start_hour, object_type, datasource, count(*) AS runs,
       count(*) FILTER (WHERE lower(result) IN ('error', 'failed')) AS failed_runs,
       count(*) FILTER (WHERE end_local IS NULL) AS open_runs
FROM ({EXECUTIONS_ENRICHED}) WHERE start_local IS NOT NULL
GROUP BY ALL
"""

JOBS_LOCAL_TIME = """
SELECT execution_id, job_name,
       timezone('Europe/Warsaw', timezone('UTC', start_time)) AS start_time,
       timezone('Europe/Warsaw', timezone('UTC', end_time)) AS end_time,
       result, error_message,
       timezone('Europe/Warsaw', timezone('UTC', created_at)) AS created_at,
       job_type, object_type
FROM jobs
"""

DEFINITIONS_LOCAL_TIME = """
SELECT job_name, workspace_id, workspace_name, object_type, object_id, object_name, priority,
       deleted, last_modified_by,
       timezone('Europe/Warsaw', timezone('UTC', last_modified_on)) AS last_modified_on
FROM refresh_jobs
"""

RECENT_EXECUTIONS = """
SELECT CAST(row_number() OVER (ORDER BY start_time DESC NULLS LAST, job_name, execution_id)
            AS INTEGER) AS rank,
       execution_id, job_name, start_time, end_time, result,
       date_diff('second', date_trunc('second', start_time), date_trunc('second', end_time))
         AS duration_seconds
FROM executions
ORDER BY start_time DESC NULLS LAST, job_name, execution_id
LIMIT 20
"""

JOB_SUMMARY = """
SELECT job_name, start_time AS last_start_time, end_time AS last_end_time, result AS last_result,
       date_diff('minute', date_trunc('minute', start_time), date_trunc('minute', end_time))
         AS last_duration_minutes,
       created_at AS updated_at
FROM jobs
ORDER BY start_time DESC NULLS LAST, job_name
"""

FAILED_EXECUTIONS = """
SELECT execution_id, job_name, start_time, end_time, error_message
FROM executions WHERE lower(result) = 'failed'
ORDER BY start_time DESC NULLS LAST
"""

STUCK_OPEN_RUNS = """
SELECT execution_id, job_name, start_time, result,
       CAST(floor(epoch_us(TIMESTAMP '2026-03-31 00:00:00' - start_time) / 3600000000) AS BIGINT)
         AS open_hours
FROM executions
WHERE end_time IS NULL AND start_time <= TIMESTAMP '2026-03-30 12:00:00'
"""

ATTEMPT_LOG_SUMMARY = """
SELECT CAST(logged_at AS DATE) AS log_date, phase, http_status, count(*) AS attempts,
       count(DISTINCT lower(job_name)) AS jobs, count(error_message) AS with_error
FROM refresh_attempt_log GROUP BY ALL
"""

DEFINITION_STATS = """
SELECT workspace_id, count(*) AS job_count, max(last_modified_on) AS last_modified_on
FROM refresh_jobs GROUP BY workspace_id
UNION ALL
SELECT NULL, count(*), max(last_modified_on) FROM refresh_jobs
"""

SINGLE_VALUES = """
SELECT workspace_name,
  CASE WHEN count(object_type) = count(*) AND min(object_type) = max(object_type)
       THEN min(object_type) END AS single_object_type,
  CASE WHEN count(priority) = count(*) AND min(priority) = max(priority)
       THEN min(priority) END AS single_priority,
  CASE WHEN count(deleted) = count(*) AND min(deleted) = max(deleted)
       THEN min(deleted) END AS single_deleted,
  CASE WHEN count(deleted) = count(*) AND min(deleted) = max(deleted)
       THEN strftime(min(deleted), '%Y-%m-%d') END AS deleted_text
FROM refresh_jobs GROUP BY workspace_name
"""

PIVOT_CONFIG = """
SELECT max(config_value) FILTER (WHERE lower(config_key) = 'sp_tenant_id') AS sp_tenant_id,
       max(config_value) FILTER (WHERE lower(config_key) = 'sp_client_id') AS sp_client_id,
       max(config_value) FILTER (WHERE lower(config_key) = 'sp_client_secret') AS sp_client_secret,
       max(config_value) FILTER (WHERE lower(config_key) = 'pipeline_workspace_name')
         AS pipeline_workspace_name
FROM udf_config
"""
