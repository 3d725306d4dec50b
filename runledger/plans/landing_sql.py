"""Reference SQL for the lineage copy and the quarantine report, for DuckDB."""

RELOAD_JOB_SOURCES = """
SELECT left(job_name, 200) AS job_name, left(object_id, 100) AS object_id,
       left(object_type, 100) AS object_type, left(datasource_type, 200) AS datasource_type,
       datasource_connection, left(datasource_id, 100) AS datasource_id
FROM refresh_job_sources
"""

MALFORMED_PAYLOADS = """
WITH judged AS (
  SELECT 'landed_payloads' AS source, payload_id AS id, body, landed_at FROM landed_payloads
  UNION ALL
  SELECT 'history_responses', response_id, body, requested_at FROM history_responses
), reasons AS (
  SELECT source, id,
         CASE WHEN body IS NULL THEN 'null body'
              WHEN NOT json_valid(body) THEN 'invalid json'
              WHEN json_type(body) <> 'OBJECT' THEN 'not an object' END AS reason,
         landed_at, CAST(length(body) AS INTEGER) AS body_length
  FROM judged
)
SELECT * FROM reasons WHERE reason IS NOT NULL
"""


def _present(path: str) -> str:
    return f"(json_type(j, '{path}') IS NOT NULL AND json_type(j, '{path}') <> 'NULL')"


# Elements of readable workspace and item pages; the first present list key wins.
_LISTING = f"""
WITH pages AS (
  SELECT payload_id, kind, landed_at, workspace_id AS row_ws, CAST(body AS JSON) AS j
  FROM landed_payloads
  WHERE kind IN ('workspaces', 'items') AND json_valid(body) AND json_type(body) = 'OBJECT'
), lists AS (
  SELECT payload_id, kind, landed_at, row_ws,
         CASE WHEN kind = 'workspaces' THEN
                CASE WHEN {_present('$.workspaces')} THEN j->'workspaces'
                     WHEN {_present('$.value')} THEN j->'value' END
              ELSE
                CASE WHEN {_present('$.itemEntities')} THEN j->'itemEntities'
                     WHEN {_present('$.value')} THEN j->'value' END
         END AS lst
  FROM pages
), elems AS (
  SELECT payload_id, kind, landed_at, row_ws,
         unnest(json_extract(lst, '$[*]')) AS e,
         generate_subscripts(json_extract(lst, '$[*]'), 1) - 1 AS pos
  FROM lists WHERE lst IS NOT NULL
)
SELECT payload_id, kind, CAST(pos AS INTEGER) AS position, e->>'id' AS id,
       COALESCE(e->>'name', e->>'displayName') AS name, e->>'type' AS type,
       COALESCE(e->>'workspaceId', row_ws) AS workspace_id, landed_at
FROM elems
"""

LISTING_ELEMENTS = f"""
SELECT payload_id, kind, position, id, name, type, workspace_id FROM ({_LISTING})
"""

WORKSPACE_LIST = f"""
SELECT id AS workspace_id, name AS workspace_name, type
FROM ({_LISTING})
WHERE kind = 'workspaces' AND id IS NOT NULL AND (type IS NULL OR type <> 'Personal')
QUALIFY row_number() OVER (PARTITION BY id
                           ORDER BY landed_at DESC, payload_id DESC, position DESC) = 1
"""

CATALOG_LOAD = f"""
WITH ws AS ({WORKSPACE_LIST}),
items AS (
  SELECT * FROM ({_LISTING})
  WHERE kind = 'items' AND id IS NOT NULL AND (type IS NULL OR type <> 'App')
    AND workspace_id IN (SELECT workspace_id FROM ws)
  QUALIFY row_number() OVER (PARTITION BY id
                             ORDER BY landed_at DESC, payload_id DESC, position DESC) = 1
)
SELECT i.id AS object_id, i.name AS display_name, i.type, i.workspace_id, w.workspace_name,
       concat_ws(' - ', i.name, i.type, w.workspace_name) AS job_name
FROM items i JOIN ws w ON w.workspace_id = i.workspace_id
"""

ITEMS_BY_TYPE = f"""
SELECT type, count(*) AS item_count FROM ({CATALOG_LOAD}) GROUP BY type
"""

CANDIDATE_ITEMS = f"""
SELECT * FROM ({CATALOG_LOAD})
WHERE type IN ('Dataflow', 'DataPipeline', 'Notebook', 'SemanticModel')
  AND (display_name IS NULL OR NOT contains(lower(display_name), 'staging'))
"""

REGISTERED_ITEMS = f"""
SELECT object_id, job_name,
       CAST(CASE WHEN lower(job_name) IN (SELECT lower(job_name) FROM refresh_jobs) THEN 1
                 ELSE 0 END AS INTEGER) AS is_in_refresh_jobs
FROM ({CATALOG_LOAD})
"""

RESOLVE_ITEM_NAMES = f"""
WITH le AS ({_LISTING}),
ws AS (
  SELECT name, id FROM le WHERE kind = 'workspaces'
  QUALIFY row_number() OVER (PARTITION BY name ORDER BY payload_id, position) = 1
), it AS (
  SELECT workspace_id, name, type, id FROM le WHERE kind = 'items'
  QUALIFY row_number() OVER (PARTITION BY workspace_id, name, type
                             ORDER BY payload_id, position) = 1
), r AS (
  SELECT d.job_name, d.workspace_id, d.object_id, w.id AS resolved_workspace_id,
         i.id AS resolved_object_id
  FROM refresh_jobs d
  LEFT JOIN ws w ON w.name = d.workspace_name
  LEFT JOIN it i ON i.workspace_id = w.id AND i.name = d.object_name AND i.type = d.object_type
)
SELECT job_name, resolved_workspace_id, resolved_object_id,
       CASE WHEN resolved_workspace_id IS NULL THEN 'workspace not found'
            WHEN resolved_object_id IS NULL THEN 'item not found' END AS reject_reason,
       COALESCE(resolved_workspace_id IS NOT NULL AND resolved_object_id IS NOT NULL
                AND resolved_workspace_id = workspace_id AND resolved_object_id = object_id,
                FALSE) AS ids_match
FROM r
"""

_COLLECTIONS = (("datasets", 1, "SemanticModel"), ("dataflows", 2, "Dataflow"),
                ("Dataflow", 3, "Dataflow"))
_ARTIFACTS = "\n  UNION ALL\n".join(
    f"  SELECT payload_id, wpos, wname, {rank} AS coll, '{otype}' AS otype,\n"
    f"         unnest(json_extract(w, '$.{name}[*]')) AS a,\n"
    f"         generate_subscripts(json_extract(w, '$.{name}[*]'), 1) AS apos FROM ws"
    for name, rank, otype in _COLLECTIONS)
_USAGES = "\n  UNION ALL\n".join(
    f"  SELECT payload_id, wpos, wname, coll, otype, apos, oid, oname, {rank} AS lst,\n"
    f"         unnest(json_extract(a, '$.{name}[*]')) AS u,\n"
    f"         generate_subscripts(json_extract(a, '$.{name}[*]'), 1) AS upos FROM named"
    for name, rank in (("datasourceUsages", 1), ("misconfiguredDatasourceUsages", 2)))

SCAN_USAGES = f"""
WITH scans AS (
  SELECT payload_id, CAST(body AS JSON) AS j FROM landed_payloads
  WHERE kind = 'scan' AND json_valid(body) AND json_type(body) = 'OBJECT'
), ws AS (
  SELECT payload_id, w, w->>'name' AS wname, wpos FROM (
    SELECT payload_id, unnest(json_extract(j, '$.workspaces[*]')) AS w,
           generate_subscripts(json_extract(j, '$.workspaces[*]'), 1) AS wpos FROM scans)
), arts AS (
{_ARTIFACTS}
), named AS (
  SELECT *, COALESCE(NULLIF(a->>'objectId', ''), NULLIF(a->>'id', '')) AS oid,
         a->>'name' AS oname
  FROM arts
  WHERE COALESCE(NULLIF(a->>'objectId', ''), NULLIF(a->>'id', '')) IS NOT NULL
    AND NULLIF(a->>'name', '') IS NOT NULL
), uses AS (
{_USAGES}
)
SELECT payload_id,
       CAST(row_number() OVER (PARTITION BY payload_id ORDER BY wpos, coll, apos, lst, upos) - 1
            AS INTEGER) AS ordinal,
       wname AS workspace_name, otype AS object_type, oid AS object_id, oname AS object_name,
       u->>'datasourceInstanceId' AS datasource_id, lst = 2 AS is_misconfigured_usage,
       concat_ws(' - ', oname, otype, wname) AS job_name_fallback
FROM uses
"""

LATEST_RUNS = """
WITH r AS (
  SELECT *, COALESCE(http_status BETWEEN 200 AND 299 AND json_valid(body)
                     AND json_type(body) = 'OBJECT', FALSE) AS is_valid
  FROM history_responses
), parsed AS (
  SELECT *, CASE WHEN is_valid THEN json_extract(CAST(body AS JSON), '$.value[*]') END AS runs
  FROM r
), picked AS (
  SELECT *,
         CASE WHEN object_type = 'SemanticModel' OR call_kind = 'on_demand' THEN runs[1]
              ELSE list_filter(runs, lambda x: COALESCE(x->>'status', '') <> 'Cancelled'
                                     AND (object_type <> 'Dataflow'
                                          OR COALESCE(x->>'jobType' = 'Refresh', FALSE)))[1]
         END AS run
  FROM parsed
), fields AS (
  SELECT *,
         CASE WHEN object_type = 'SemanticModel' THEN run->>'startTime'
              ELSE run->>'startTimeUtc' END AS s,
         CASE WHEN object_type = 'SemanticModel' THEN run->>'endTime'
              ELSE run->>'endTimeUtc' END AS e,
         CASE WHEN object_type = 'SemanticModel' THEN run->>'serviceExceptionJson'
              ELSE run->'failureReason'->>'message' END AS err,
         run->>'status' AS status
  FROM picked
)
SELECT response_id, pipeline_run_id AS execution_id, job_name,
       CASE WHEN NOT is_valid THEN NULL WHEN run IS NULL THEN requested_at
            ELSE TRY_CAST(regexp_replace(s, 'Z$', '') AS TIMESTAMP) END AS start_time,
       CASE WHEN NOT is_valid THEN NULL WHEN run IS NULL THEN requested_at
            ELSE TRY_CAST(regexp_replace(e, 'Z$', '') AS TIMESTAMP) END AS end_time,
       CASE WHEN NOT is_valid THEN NULL WHEN run IS NULL THEN 'NeverRun'
            WHEN status = 'Completed' THEN 'OK'
            WHEN status IN ('Failed', 'Cancelled') THEN 'Error'
            WHEN status IN ('InProgress', 'NotStarted', 'Deduped') THEN 'Ongoing'
            ELSE status END AS result,
       CASE WHEN is_valid AND run IS NOT NULL THEN err END AS error_message,
       CASE object_type WHEN 'Dataflow' THEN 'Refresh' WHEN 'DataPipeline' THEN 'Pipeline'
            WHEN 'CopyJob' THEN 'Execute' WHEN 'SemanticModel' THEN 'DefaultJob'
            WHEN 'Notebook' THEN 'RunNotebook' ELSE object_type END AS job_type,
       object_type, is_valid
FROM fields
"""
