"""Reference SQL of the run-history analyses, written for clarity and not for speed."""

CLEAN_RUN_HISTORY = """
WITH plain AS (
  SELECT * REPLACE (CASE WHEN length(execution_id) > 1 AND execution_id LIKE '"%"'
                         THEN substr(execution_id, 2, length(execution_id) - 2) ELSE execution_id END AS execution_id)
  FROM executions)
SELECT execution_id, job_name, start_time, end_time, result, error_message, created_at, object_type, job_type
FROM plain WHERE start_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY lower(job_name), start_time ORDER BY
  end_time DESC NULLS LAST, created_at DESC NULLS LAST, result DESC NULLS LAST, error_message DESC NULLS LAST,
  execution_id DESC NULLS LAST, job_type DESC NULLS LAST, object_type DESC NULLS LAST, job_name DESC) = 1
UNION ALL
SELECT DISTINCT execution_id, job_name, start_time, end_time, result, error_message, created_at, object_type, job_type
FROM plain WHERE start_time IS NULL
"""

FAILURE_CAUSES = r"""
WITH calls AS (
  SELECT lower(job_name) AS k, end_time, lower(result) IN ('ok', 'success') AS ok,
    nullif(trim(regexp_replace(regexp_replace(regexp_replace(error_message,
      '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}', '#', 'g'), '[0-9]+', '#', 'g'),
      '[ \t\r\n]+', ' ', 'g')), '') AS cause
  FROM executions WHERE lower(result) IN ('ok', 'success', 'error', 'failed')),
times AS (
  SELECT k, end_time, bool_or(ok) AS ok, lag(end_time) OVER (PARTITION BY k ORDER BY end_time) AS before
  FROM calls WHERE end_time IS NOT NULL GROUP BY k, end_time)
SELECT cause, count(*) AS failed_runs, count(DISTINCT f.k) AS jobs, min(f.end_time) AS first_seen,
  max(f.end_time) AS last_seen, count(t.ok) AS retried_runs, count(*) FILTER (t.ok) AS recovered_runs
FROM calls f LEFT JOIN times t ON t.k = f.k AND t.before = f.end_time
WHERE NOT f.ok GROUP BY cause
"""

JOB_OUTAGES = """
WITH calls AS (
  SELECT DISTINCT lower(job_name) AS job_name, start_time, end_time, lower(result) IN ('ok', 'success') AS ok
  FROM executions WHERE end_time IS NOT NULL AND lower(result) IN ('ok', 'success', 'error', 'failed')),
numbered AS (
  SELECT *, count(*) FILTER (ok) OVER (PARTITION BY job_name ORDER BY end_time, ok
                                       ROWS UNBOUNDED PRECEDING) AS stretch
  FROM calls),
stretches AS (
  SELECT job_name, stretch, min(end_time) AS failing_since, max(end_time) AS last_failure, count(*) AS failed_runs
  FROM numbered WHERE NOT ok GROUP BY job_name, stretch)
SELECT s.job_name, failing_since, last_failure, failed_runs, n.end_time AS recovered_at
FROM stretches s LEFT JOIN numbered n ON n.ok AND n.job_name = s.job_name AND n.stretch = s.stretch + 1
"""

LAUNCH_OUTCOMES = """
WITH launches AS (
  SELECT attempt_log_id, job_name, logged_at, logged_at - INTERVAL 1 MINUTE AS begins,
    lead(logged_at - INTERVAL 1 MINUTE) OVER (PARTITION BY lower(job_name)
                                              ORDER BY logged_at, attempt_log_id) AS next_begins
  FROM refresh_attempt_log
  WHERE phase = 'trigger_refresh_post' AND (http_status IS NULL OR http_status LIKE '2%')),
found AS (
  SELECT l.*, (SELECT min(start_time) FROM executions e
               WHERE lower(e.job_name) = lower(l.job_name) AND coalesce(lower(result), '') <> 'neverrun'
                 AND start_time >= begins AND start_time < begins + INTERVAL 12 HOUR
                 AND (next_begins IS NULL OR start_time < next_begins)) AS run_start
  FROM launches l)
SELECT attempt_log_id, job_name, logged_at, run_start,
  CASE WHEN run_start IS NOT NULL THEN EXISTS (
    SELECT 1 FROM executions e WHERE lower(e.job_name) = lower(f.job_name) AND e.start_time = f.run_start
      AND lower(result) IN ('ok', 'success')) END AS succeeded
FROM found f
"""

RUN_INPUTS = """
WITH done AS (
  SELECT DISTINCT lower(job_name) AS k, start_time, end_time FROM executions
  WHERE lower(result) IN ('ok', 'success')),
asked AS (
  SELECT DISTINCT k, start_time, lower(precedent_job_name) AS p
  FROM done JOIN refresh_job_precedence ON lower(job_name) = k WHERE start_time IS NOT NULL)
SELECT a.k AS job_name, a.start_time, p AS precedent_job_name, d.start_time AS input_start_time,
  d.end_time AS input_end_time
FROM asked a LEFT JOIN done d ON d.k = p AND d.end_time <= a.start_time
QUALIFY row_number() OVER (PARTITION BY a.k, a.start_time, p
                           ORDER BY d.end_time DESC NULLS LAST, d.start_time DESC NULLS LAST) = 1
"""

CYCLE_CRITICAL_PATH = """
WITH RECURSIVE done AS (
  SELECT CASE WHEN length(execution_id) > 1 AND execution_id LIKE '"%"'
              THEN substr(execution_id, 2, length(execution_id) - 2) ELSE execution_id END AS c,
    lower(job_name) AS k, start_time, end_time
  FROM executions WHERE lower(result) = 'ok' AND end_time >= start_time
  QUALIFY row_number() OVER (PARTITION BY c, k ORDER BY end_time, start_time DESC) = 1),
held AS (
  SELECT d.c, d.k, p.k AS held_by
  FROM done d JOIN refresh_job_precedence e ON lower(e.job_name) = d.k
  JOIN done p ON p.c = d.c AND p.k = lower(e.precedent_job_name) AND p.end_time < d.start_time
  QUALIFY row_number() OVER (PARTITION BY d.c, d.k ORDER BY p.end_time DESC, p.k) = 1),
chains AS (
  SELECT d.c, d.k, d.start_time, d.end_time, held_by, 1 AS n, d.start_time AS first
  FROM done d LEFT JOIN held h ON h.c = d.c AND h.k = d.k WHERE held_by IS NULL
  UNION ALL
  SELECT d.c, d.k, d.start_time, d.end_time, h.held_by, n + 1, first
  FROM chains x JOIN held h ON h.c = x.c AND h.held_by = x.k JOIN done d ON d.c = h.c AND d.k = h.k)
SELECT c AS execution_id, k AS job_name, start_time, end_time, held_by, n AS chain_length, first AS chain_start
FROM chains
"""

DATASOURCE_PEAKS = """
WITH named AS (
  SELECT DISTINCT lower(datasource_connection) AS ds, lower(job_name) AS k
  FROM refresh_job_sources WHERE datasource_connection IS NOT NULL),
runs AS (
  SELECT DISTINCT ds, k, start_time, end_time
  FROM named JOIN executions ON lower(job_name) = k WHERE end_time > start_time),
steps AS (
  SELECT ds, start_time AS t, 1 AS step FROM runs UNION ALL SELECT ds, end_time, -1 FROM runs),
levels AS (SELECT ds, t, sum(step) OVER (PARTITION BY ds ORDER BY t) AS level FROM steps),
peaks AS (
  SELECT ds, level, t FROM levels
  QUALIFY row_number() OVER (PARTITION BY ds ORDER BY level DESC, t) = 1)
SELECT n.ds AS datasource_connection, (SELECT count(*) FROM runs r WHERE r.ds = n.ds) AS runs,
  CAST(coalesce(level, 0) AS BIGINT) AS peak_runs, t AS peak_at
FROM (SELECT DISTINCT ds FROM named) n LEFT JOIN peaks p ON p.ds = n.ds
"""
