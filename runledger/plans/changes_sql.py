r"""Reference SQL for the change jobs, for DuckDB over the same tables.

"Applied in seq order" is stated per key with first/last-by-seq aggregates
(``arg_min``/``arg_max`` over a struct, so null fields of the winning call
are kept). Trimming removes Unicode white space: the RE2 class below is the
White_Space property (ASCII controls \t..\r, U+0085 and the Z categories).
"""

_WS = r"[\s\x{0B}\x{85}\p{Z}]"


def _trim(col: str) -> str:
    return f"regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g')"


def _blank(col: str) -> str:
    return f"({col} IS NULL OR {_trim(col)} = '')"


REGISTER_OBSERVATIONS = """
WITH keyed AS (
  SELECT *, lower(job_name) AS k FROM run_observations
  WHERE start_time IS NOT NULL AND job_name IS NOT NULL AND execution_id IS NOT NULL
), agg AS (
  SELECT k, start_time,
         arg_min(struct_pack(job_name := job_name, logged_at := logged_at), seq) AS f,
         arg_max(struct_pack(execution_id := execution_id, end_time := end_time,
                             result := result, error_message := error_message,
                             job_type := job_type, object_type := object_type), seq) AS l
  FROM keyed GROUP BY k, start_time
), ex AS (SELECT *, lower(job_name) AS k FROM executions)
SELECT CASE WHEN a.k IS NULL THEN e.execution_id ELSE a.l.execution_id END AS execution_id,
       e.job_name, e.start_time,
       CASE WHEN a.k IS NULL THEN e.end_time ELSE a.l.end_time END AS end_time,
       CASE WHEN a.k IS NULL THEN e.result ELSE a.l.result END AS result,
       CASE WHEN a.k IS NULL THEN e.error_message ELSE a.l.error_message END AS error_message,
       e.created_at,
       CASE WHEN a.k IS NULL THEN e.object_type ELSE a.l.object_type END AS object_type,
       CASE WHEN a.k IS NULL THEN e.job_type ELSE a.l.job_type END AS job_type
FROM ex e LEFT JOIN agg a ON a.k = e.k AND a.start_time = e.start_time
UNION ALL
SELECT a.l.execution_id, a.f.job_name, a.start_time, a.l.end_time, a.l.result,
       a.l.error_message, a.f.logged_at, a.l.object_type, a.l.job_type
FROM agg a
WHERE NOT EXISTS (SELECT 1 FROM ex e WHERE e.k = a.k AND e.start_time = a.start_time)
UNION ALL
SELECT execution_id, job_name, start_time, end_time, result, error_message, logged_at,
       object_type, job_type
FROM run_observations
WHERE start_time IS NULL AND job_name IS NOT NULL AND execution_id IS NOT NULL
"""

MERGE_JOB_STATUS = """
WITH obs AS (SELECT *, lower(job_name) AS k FROM run_observations WHERE job_name IS NOT NULL),
agg AS (
  SELECT k, arg_min(struct_pack(job_name := job_name, logged_at := logged_at), seq) AS f,
         arg_max(struct_pack(execution_id := execution_id, start_time := start_time,
                             end_time := end_time, result := result,
                             error_message := error_message), seq) AS l,
         arg_max(job_type, seq) FILTER (WHERE job_type IS NOT NULL) AS jt,
         arg_max(object_type, seq) FILTER (WHERE object_type IS NOT NULL) AS ot
  FROM obs GROUP BY k
), cur AS (SELECT DISTINCT *, lower(job_name) AS k FROM jobs)
SELECT CASE WHEN a.k IS NULL THEN c.execution_id ELSE a.l.execution_id END AS execution_id,
       COALESCE(c.job_name, a.f.job_name) AS job_name,
       CASE WHEN a.k IS NULL THEN c.start_time ELSE a.l.start_time END AS start_time,
       CASE WHEN a.k IS NULL THEN c.end_time ELSE a.l.end_time END AS end_time,
       CASE WHEN a.k IS NULL THEN c.result ELSE a.l.result END AS result,
       CASE WHEN a.k IS NULL THEN c.error_message ELSE a.l.error_message END AS error_message,
       CASE WHEN c.k IS NULL THEN a.f.logged_at ELSE c.created_at END AS created_at,
       COALESCE(a.jt, c.job_type) AS job_type,
       COALESCE(a.ot, c.object_type) AS object_type
FROM cur c FULL OUTER JOIN agg a ON a.k = c.k
"""

LIFECYCLE_LOGGING = """
WITH ev AS (
  SELECT *, lower(action) AS act FROM lifecycle_events
  WHERE lower(action) IN ('start', 'success', 'failure')
), fin AS (
  SELECT execution_id,
         arg_max(struct_pack(seq := seq, logged_at := logged_at, act := act), seq) AS lf,
         arg_max(struct_pack(seq := seq, msg := error_message), seq)
           FILTER (WHERE act = 'failure') AS lfail
  FROM ev WHERE act <> 'start' GROUP BY execution_id
), runs AS (
  SELECT execution_id, job_name, start_time, end_time, result, error_message, created_at,
         object_type, job_type, CAST(NULL AS BIGINT) AS ins FROM executions
  UNION ALL
  SELECT execution_id, job_name, logged_at, NULL, NULL, NULL, logged_at, NULL, NULL, seq
  FROM ev WHERE act = 'start' AND execution_id IS NOT NULL AND job_name IS NOT NULL
)
SELECT r.execution_id, r.job_name, r.start_time,
       CASE WHEN f.lf.seq > COALESCE(r.ins, -1) THEN f.lf.logged_at ELSE r.end_time END
         AS end_time,
       CASE WHEN f.lf.seq > COALESCE(r.ins, -1)
            THEN CASE WHEN f.lf.act = 'success' THEN 'Success' ELSE 'Failed' END
            ELSE r.result END AS result,
       CASE WHEN f.lfail.seq > COALESCE(r.ins, -1) THEN f.lfail.msg ELSE r.error_message END
         AS error_message,
       r.created_at, r.object_type, r.job_type
FROM runs r LEFT JOIN fin f ON f.execution_id = r.execution_id
"""

JOB_STATUS_FROM_EVENTS = """
WITH ev AS (
  SELECT *, lower(action) AS act, lower(job_name) AS k FROM lifecycle_events
  WHERE lower(action) IN ('start', 'success', 'failure') AND job_name IS NOT NULL
), agg AS (
  SELECT k, arg_min(job_name, seq) AS first_name,
         arg_max(struct_pack(execution_id := execution_id, logged_at := logged_at, act := act,
                             error_message := error_message), seq) AS l,
         arg_max(logged_at, seq) FILTER (WHERE act = 'start') AS last_start
  FROM ev GROUP BY k
), cur AS (SELECT DISTINCT *, lower(job_name) AS k FROM jobs)
SELECT CASE WHEN a.k IS NULL THEN c.execution_id ELSE a.l.execution_id END AS execution_id,
       COALESCE(c.job_name, a.first_name) AS job_name,
       CASE WHEN a.k IS NULL THEN c.start_time
            WHEN a.l.act = 'start' THEN a.l.logged_at
            WHEN a.last_start IS NOT NULL THEN a.last_start
            ELSE c.start_time END AS start_time,
       CASE WHEN a.k IS NULL THEN c.end_time WHEN a.l.act = 'start' THEN NULL
            ELSE a.l.logged_at END AS end_time,
       CASE WHEN a.k IS NULL THEN c.result WHEN a.l.act = 'start' THEN NULL
            WHEN a.l.act = 'failure' THEN 'Failed' ELSE 'Success' END AS result,
       CASE WHEN a.k IS NULL THEN c.error_message WHEN a.l.act = 'failure'
            THEN a.l.error_message END AS error_message,
       CASE WHEN a.k IS NULL THEN c.created_at ELSE a.l.logged_at END AS created_at,
       CASE WHEN c.k IS NULL THEN 'Pipeline' ELSE c.job_type END AS job_type,
       CASE WHEN c.k IS NULL THEN 'Pipeline' ELSE c.object_type END AS object_type
FROM cur c FULL OUTER JOIN agg a ON a.k = c.k
"""

PARSED_PRECEDENTS = f"""
WITH pieces AS (
  SELECT seq, unnest(string_split(precedent_job_names, '|')) AS piece,
         generate_subscripts(string_split(precedent_job_names, '|'), 1) AS ord
  FROM control_requests WHERE action = 'create_or_replace'
), trimmed AS (
  SELECT seq, ord, {_trim('piece')} AS name FROM pieces
), firsts AS (
  SELECT seq, ord, name FROM trimmed
  WHERE name <> ''
  QUALIFY row_number() OVER (PARTITION BY seq, lower(name) ORDER BY ord) = 1
)
SELECT seq, CAST(row_number() OVER (PARTITION BY seq ORDER BY ord) AS INTEGER) AS position,
       name AS precedent_job_name
FROM firsts
"""

_REQUIRED = ("job_name", "workspace_id", "workspace_name", "object_type", "object_id",
             "object_name", "modified_by")
_BLANK_RULES = "\n".join(f"    WHEN {_blank(c)} THEN 'blank {c}'" for c in _REQUIRED)

DEFINITION_REQUEST_REJECTS = f"""
WITH r AS (SELECT *, {_trim('priority')} AS tp FROM control_requests
           WHERE action = 'create_or_replace'),
p AS ({PARSED_PRECEDENTS}),
judged AS (
  SELECT r.seq, r.job_name, CASE
{_BLANK_RULES}
    WHEN NOT (regexp_full_match(tp, '[+-]?[0-9]+') AND TRY_CAST(tp AS INTEGER) IS NOT NULL)
      THEN 'priority must be an integer'
    WHEN EXISTS (SELECT 1 FROM p WHERE p.seq = r.seq
                 AND lower(p.precedent_job_name) = lower({_trim('r.job_name')}))
      THEN 'self dependency'
  END AS reject_reason
  FROM r
)
SELECT seq, job_name, reject_reason FROM judged WHERE reject_reason IS NOT NULL
"""

_ACCEPTED = f"""
SELECT seq, logged_at, update_priority, precedent_job_names,
       {_trim('job_name')} AS job_name, {_trim('workspace_id')} AS workspace_id,
       {_trim('workspace_name')} AS workspace_name, {_trim('object_type')} AS object_type,
       {_trim('object_id')} AS object_id, {_trim('object_name')} AS object_name,
       CAST({_trim('priority')} AS INTEGER) AS priority,
       {_trim('modified_by')} AS last_modified_by,
       date_trunc('second', logged_at + INTERVAL 500 MILLISECOND) AS last_modified_on,
       lower({_trim('job_name')}) AS k
FROM control_requests
WHERE action = 'create_or_replace'
  AND seq NOT IN (SELECT seq FROM ({DEFINITION_REQUEST_REJECTS}))
"""

APPLY_DEFINITION_REQUESTS = f"""
WITH acc AS ({_ACCEPTED}),
agg AS (
  SELECT k, arg_min(struct_pack(job_name := job_name, priority := priority), seq) AS f,
         arg_max(struct_pack(workspace_id := workspace_id, workspace_name := workspace_name,
                             object_type := object_type, object_id := object_id,
                             object_name := object_name, by := last_modified_by,
                             at := last_modified_on), seq) AS l,
         arg_max(priority, seq) FILTER (WHERE update_priority IS NOT FALSE) AS up
  FROM acc GROUP BY k
), d AS (SELECT *, lower(job_name) AS k FROM refresh_jobs)
SELECT COALESCE(d.job_name, a.f.job_name) AS job_name,
       CASE WHEN a.k IS NULL THEN d.workspace_id ELSE a.l.workspace_id END AS workspace_id,
       CASE WHEN a.k IS NULL THEN d.workspace_name ELSE a.l.workspace_name END AS workspace_name,
       CASE WHEN a.k IS NULL THEN d.object_type ELSE a.l.object_type END AS object_type,
       CASE WHEN a.k IS NULL THEN d.object_id ELSE a.l.object_id END AS object_id,
       CASE WHEN a.k IS NULL THEN d.object_name ELSE a.l.object_name END AS object_name,
       CASE WHEN a.k IS NULL THEN d.priority
            WHEN d.k IS NOT NULL THEN COALESCE(a.up, d.priority)
            ELSE COALESCE(a.up, a.f.priority) END AS priority,
       d.deleted,
       CASE WHEN a.k IS NULL THEN d.last_modified_by ELSE a.l.by END AS last_modified_by,
       CASE WHEN a.k IS NULL THEN d.last_modified_on ELSE a.l.at END AS last_modified_on
FROM d FULL OUTER JOIN agg a ON a.k = d.k
"""

REPLACE_PRECEDENTS = f"""
WITH acc AS ({_ACCEPTED}),
last AS (SELECT * FROM acc QUALIFY row_number() OVER (PARTITION BY k ORDER BY seq DESC) = 1),
p AS ({PARSED_PRECEDENTS})
SELECT job_name, precedent_job_name FROM refresh_job_precedence
WHERE lower(job_name) NOT IN (SELECT k FROM last)
UNION ALL
SELECT l.job_name, p.precedent_job_name FROM last l JOIN p ON p.seq = l.seq
"""

TAG_JOBS = f"""
WITH acc AS ({_ACCEPTED}),
agg AS (SELECT k, arg_min(job_name, seq) AS first_name, arg_max(object_type, seq) AS ot
        FROM acc GROUP BY k),
cur AS (SELECT DISTINCT *, lower(job_name) AS k FROM jobs)
SELECT c.execution_id, COALESCE(c.job_name, a.first_name) AS job_name, c.start_time,
       c.end_time, c.result, c.error_message, c.created_at,
       CASE WHEN a.k IS NULL THEN c.job_type ELSE 'Fabric' END AS job_type,
       CASE WHEN a.k IS NULL THEN c.object_type ELSE a.ot END AS object_type
FROM cur c FULL OUTER JOIN agg a ON a.k = c.k
"""

ON_DEMAND_REQUESTS = f"""
WITH r AS (
  SELECT seq, {_trim('job_name')} AS job_name, {_trim('modified_by')} AS by
  FROM control_requests WHERE action = 'run_now'
), judged AS (
  SELECT r.seq, r.job_name, d.workspace_id, d.object_id, d.object_type,
         CASE WHEN r.job_name IS NULL OR r.job_name = '' THEN 'blank job_name'
              WHEN r.by IS NULL OR r.by = '' THEN 'blank modified_by'
              WHEN d.job_name IS NULL THEN 'unknown job'
              WHEN d.deleted IS NOT NULL THEN 'deleted job' END AS reject_reason
  FROM r LEFT JOIN refresh_jobs d ON lower(d.job_name) = lower(r.job_name)
)
SELECT seq, job_name,
       CASE WHEN reject_reason IS NULL THEN workspace_id END AS workspace_id,
       CASE WHEN reject_reason IS NULL THEN object_id END AS object_id,
       CASE WHEN reject_reason IS NULL THEN object_type END AS object_type,
       (SELECT max(config_value) FROM udf_config
        WHERE lower(config_key) = 'pipeline_workspace_name') AS pipeline_workspace_name,
       reject_reason
FROM judged
"""

DELETE_RESTORE_REQUESTS = f"""
WITH r AS (
  SELECT seq, logged_at, action, {_trim('job_name')} AS tj, {_trim('modified_by')} AS tb
  FROM control_requests WHERE action IN ('delete', 'restore')
), v AS (
  SELECT r.*, d.deleted AS d0 FROM r JOIN refresh_jobs d ON lower(d.job_name) = lower(r.tj)
  WHERE r.tj IS NOT NULL AND r.tj <> '' AND r.tb IS NOT NULL AND r.tb <> ''
), s AS (
  SELECT *, CASE WHEN lag(action) OVER (PARTITION BY lower(tj) ORDER BY seq) IS NULL
                 THEN d0 IS NOT NULL
                 ELSE lag(action) OVER (PARTITION BY lower(tj) ORDER BY seq) = 'delete'
            END AS was_deleted
  FROM v
), acc AS (
  SELECT * FROM s
  WHERE (action = 'delete' AND NOT was_deleted) OR (action = 'restore' AND was_deleted)
  QUALIFY row_number() OVER (PARTITION BY lower(tj) ORDER BY seq DESC) = 1
)
SELECT d.job_name, d.workspace_id, d.workspace_name, d.object_type, d.object_id,
       d.object_name, d.priority,
       CASE WHEN a.seq IS NULL THEN d.deleted
            WHEN a.action = 'delete' THEN CAST(a.logged_at AS DATE) END AS deleted,
       CASE WHEN a.seq IS NULL THEN d.last_modified_by ELSE a.tb END AS last_modified_by,
       CASE WHEN a.seq IS NULL THEN d.last_modified_on
            WHEN a.action = 'delete' THEN a.logged_at
            ELSE date_trunc('second', a.logged_at + INTERVAL 500 MILLISECOND) END
         AS last_modified_on
FROM refresh_jobs d LEFT JOIN acc a ON lower(a.tj) = lower(d.job_name)
"""

EDIT_PRECEDENTS = """
WITH r AS (SELECT * FROM control_requests WHERE action = 'edit_precedents'),
cur AS (
  SELECT lower(job_name) AS k, list(precedent_job_name ORDER BY precedent_job_name) AS names
  FROM refresh_job_precedence GROUP BY 1
), j AS (
  SELECT r.seq, r.job_name, r.precedent_mode,
         COALESCE(c.names, CAST([] AS VARCHAR[])) AS cur,
         list_filter(COALESCE(r.selected_precedents, CAST([] AS VARCHAR[])),
                     lambda x: x IS NOT NULL) AS sel
  FROM r LEFT JOIN cur c ON c.k = lower(r.job_name)
), combined AS (
  SELECT seq, job_name, precedent_mode,
         CASE precedent_mode
           WHEN 'No Change' THEN cur
           WHEN 'Append' THEN list_concat(cur, sel)
           WHEN 'Remove' THEN list_filter(cur, lambda x: NOT list_contains(
                                list_transform(sel, lambda y: lower(y)), lower(x)))
           WHEN 'Replace' THEN sel
           WHEN 'Clear' THEN CAST([] AS VARCHAR[])
         END AS lst
  FROM j
), items AS (
  SELECT seq, unnest(lst) AS name, generate_subscripts(lst, 1) AS ord
  FROM combined WHERE lst IS NOT NULL
), firsts AS (
  SELECT * FROM items
  QUALIFY row_number() OVER (PARTITION BY seq, lower(name) ORDER BY ord) = 1
), agg AS (
  SELECT seq, string_agg(name, '|' ORDER BY lower(name), name) AS s FROM firsts GROUP BY seq
)
SELECT c.seq, c.job_name, c.precedent_mode,
       CASE WHEN c.lst IS NULL THEN NULL ELSE COALESCE(a.s, '') END AS new_precedents
FROM combined c LEFT JOIN agg a ON a.seq = c.seq
"""
