"""Reference SQL for the cycle reports, for DuckDB over the same tables.

Each constant states what one report returns, in plain SQL over views named
after the tables, with the cycle evaluated at 2026-03-31 00:00:00. The tests
run these in DuckDB and compare the rows with the Spark plans.
"""

CUTOFF = """
WITH changes AS (
  SELECT seq, action, cutoff_utc FROM control_requests
  WHERE (action = 'set_cutoff' AND cutoff_utc IS NOT NULL) OR action = 'clear_cutoff'
), last AS (
  SELECT action, cutoff_utc FROM changes ORDER BY seq DESC LIMIT 1
)
SELECT COALESCE((SELECT CASE WHEN action = 'set_cutoff' THEN cutoff_utc END FROM last),
                TIMESTAMP '2026-03-30 22:00:00') AS cutoff_utc,
       COALESCE((SELECT action = 'set_cutoff' FROM last), FALSE) AS is_override
"""

_C = "(SELECT cutoff_utc FROM (" + CUTOFF + "))"

COMPLETED_JOBS = f"""
SELECT min(job_name) AS job_name, max(end_time) AS last_success_end_time,
       count(*) AS successful_executions_since_cutoff
FROM executions
WHERE lower(result) = 'ok' AND end_time >= {_C}
GROUP BY lower(job_name)
"""

ERROR_JOBS = f"""
SELECT min(job_name) AS job_name, max(end_time) AS last_error_end_time,
       count(*) AS failed_executions_since_cutoff
FROM executions
WHERE lower(result) = 'error' AND end_time >= {_C}
GROUP BY lower(job_name)
"""

FAILED_ATTEMPTS = f"""
SELECT min(job_name) AS job_name,
       count(*) FILTER (WHERE lower(result) = 'error') AS failed_attempts
FROM executions
WHERE start_time >= {_C}
GROUP BY lower(job_name)
"""

PENDING_JOBS = f"""
SELECT d.job_name, d.workspace_id, d.workspace_name, d.object_type, d.object_id,
       d.object_name, d.priority, COALESCE(a.failed_attempts, 0) AS attempt_count
FROM refresh_jobs d
LEFT JOIN ({FAILED_ATTEMPTS}) a ON lower(a.job_name) = lower(d.job_name)
WHERE lower(d.job_name) NOT IN (SELECT lower(job_name) FROM ({COMPLETED_JOBS}))
"""

_BLOCKING = f"""
SELECT DISTINCT lower(e.job_name) AS k FROM refresh_job_precedence e
WHERE lower(e.precedent_job_name) NOT IN (SELECT lower(job_name) FROM ({COMPLETED_JOBS}))
"""

BLOCKED_JOBS = f"""
SELECT p.* FROM ({PENDING_JOBS}) p WHERE lower(p.job_name) IN ({_BLOCKING})
"""

UNBLOCKED_JOBS = f"""
SELECT p.* FROM ({PENDING_JOBS}) p WHERE lower(p.job_name) NOT IN ({_BLOCKING})
"""

SHAREPOINT_FLAGS = """
SELECT d.job_name,
       lower(d.job_name) IN (SELECT lower(job_name) FROM refresh_job_sources
                             WHERE lower(datasource_type) LIKE 'sharepoint%'
                               AND job_name IS NOT NULL) AS is_sharepoint
FROM refresh_jobs d
"""

_FLAGGED = f"""
SELECT u.*, f.is_sharepoint FROM ({UNBLOCKED_JOBS}) u
JOIN ({SHAREPOINT_FLAGS}) f ON f.job_name = u.job_name
"""

THROTTLED_SHAREPOINT_JOBS = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY attempt_count, priority, lower(job_name)) AS INTEGER)
           AS sp_rank,
         job_name, workspace_id, workspace_name, object_type, object_id, object_name,
         priority, attempt_count
  FROM ({_FLAGGED}) WHERE is_sharepoint
) WHERE sp_rank <= 2
"""

READY_JOBS = f"""
SELECT job_name, workspace_id, workspace_name, object_type, object_id, object_name,
       priority, attempt_count FROM ({_FLAGGED}) WHERE NOT is_sharepoint
UNION ALL
SELECT job_name, workspace_id, workspace_name, object_type, object_id, object_name,
       priority, attempt_count FROM ({THROTTLED_SHAREPOINT_JOBS})
"""

ORDERED_BACKLOG = f"""
SELECT CAST(row_number() OVER (ORDER BY attempt_count, priority, lower(job_name)) AS INTEGER)
         AS rank, *
FROM ({READY_JOBS})
"""

BACKLOG_SIZE = f"""
SELECT count(*) AS pending_count, count(*) = 0 AS cycle_complete FROM ({PENDING_JOBS})
"""

STALE_JOBS = f"""
SELECT d.job_name, j.result AS last_result, j.end_time AS last_end_time,
  CASE
    WHEN j.job_name IS NULL OR lower(j.result) = 'neverrun' THEN TRUE
    WHEN lower(j.result) = 'ongoing' THEN FALSE
    WHEN lower(j.result) = 'ok' AND j.end_time >= {_C} THEN FALSE
    WHEN j.end_time IS NULL THEN FALSE
    ELSE j.end_time < {_C} OR j.end_time <= TIMESTAMP '2026-03-30 23:00:00'
  END AS needs_refresh
FROM refresh_jobs d
LEFT JOIN (SELECT DISTINCT job_name, result, end_time FROM jobs) j
  ON lower(j.job_name) = lower(d.job_name)
"""
