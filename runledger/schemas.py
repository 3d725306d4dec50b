"""Declared schemas of every table and JSON payload.

Nothing is inferred: scans and ``from_json`` always use these types, so a
drifting file or API response fails loudly or yields nulls instead of
silently changing column types. Timestamps are zone-less and hold UTC.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampNTZType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


REFRESH_JOBS = _struct(
    ("job_name", S), ("workspace_id", S), ("workspace_name", S), ("object_type", S),
    ("object_id", S), ("object_name", S), ("priority", T.IntegerType()),
    ("deleted", T.DateType()), ("last_modified_by", S), ("last_modified_on", TS))

EDGES = _struct(("job_name", S), ("precedent_job_name", S))

JOB_SOURCES = _struct(
    ("job_name", S), ("object_id", S), ("object_type", S), ("datasource_type", S),
    ("datasource_connection", S), ("datasource_id", S))

EXECUTIONS = _struct(
    ("execution_id", S), ("job_name", S), ("start_time", TS), ("end_time", TS),
    ("result", S), ("error_message", S), ("created_at", TS), ("object_type", S),
    ("job_type", S))

JOBS = _struct(
    ("execution_id", S), ("job_name", S), ("start_time", TS), ("end_time", TS),
    ("result", S), ("error_message", S), ("created_at", TS), ("job_type", S),
    ("object_type", S))

RUN_OBSERVATIONS = _struct(
    ("seq", T.LongType()), ("logged_at", TS), ("execution_id", S), ("job_name", S),
    ("start_time", TS), ("end_time", TS), ("result", S), ("error_message", S),
    ("job_type", S), ("object_type", S))

LIFECYCLE_EVENTS = _struct(
    ("seq", T.LongType()), ("logged_at", TS), ("execution_id", S), ("job_name", S),
    ("action", S), ("error_message", S))

CONTROL_REQUESTS = _struct(
    ("seq", T.LongType()), ("logged_at", TS), ("action", S), ("job_name", S),
    ("workspace_id", S), ("workspace_name", S), ("object_type", S), ("object_id", S),
    ("object_name", S), ("priority", S), ("update_priority", T.BooleanType()),
    ("precedent_job_names", S), ("precedent_mode", S),
    ("selected_precedents", T.ArrayType(S)), ("cutoff_utc", TS), ("modified_by", S))

HISTORY_RESPONSES = _struct(
    ("response_id", T.LongType()), ("pipeline_run_id", S), ("job_name", S),
    ("object_type", S), ("call_kind", S), ("requested_at", TS),
    ("http_status", T.IntegerType()), ("body", S))

ATTEMPT_LOG = _struct(
    ("attempt_log_id", T.LongType()), ("logged_at", TS), ("pipeline_run_id", S),
    ("job_name", S), ("workspace_id", S), ("object_id", S), ("object_type", S),
    ("phase", S), ("item_status", S), ("http_status", S), ("api_response_json", S),
    ("error_message", S))

LANDED_PAYLOADS = _struct(
    ("payload_id", T.LongType()), ("kind", S), ("listing_mode", S), ("workspace_id", S),
    ("landed_at", TS), ("body", S))

UDF_CONFIG = _struct(("config_key", S), ("config_value", S))

CATALOG = _struct(
    ("object_id", S), ("display_name", S), ("type", S), ("workspace_id", S),
    ("workspace_name", S), ("job_name", S))

SALES = _struct(
    ("sale_id", S), ("sale_date", TS), ("amount", T.DecimalType(10, 2)), ("created_at", TS))

WAVE_RUNS = _struct(
    ("wave_id", T.LongType()), ("execution_id", S), ("started_at", TS), ("ready_jobs", T.ArrayType(S)))

TABLES = {
    "wave_runs": WAVE_RUNS,
    "refresh_jobs": REFRESH_JOBS,
    "refresh_job_precedence": EDGES,
    "refresh_job_sources": JOB_SOURCES,
    "executions": EXECUTIONS,
    "jobs": JOBS,
    "run_observations": RUN_OBSERVATIONS,
    "lifecycle_events": LIFECYCLE_EVENTS,
    "control_requests": CONTROL_REQUESTS,
    "history_responses": HISTORY_RESPONSES,
    "refresh_attempt_log": ATTEMPT_LOG,
    "landed_payloads": LANDED_PAYLOADS,
    "udf_config": UDF_CONFIG,
}

# ---- JSON payloads -------------------------------------------------------

LISTING_ELEMENT = _struct(("id", S), ("name", S), ("displayName", S), ("type", S),
                          ("workspaceId", S))

LISTING_PAGE = _struct(
    ("workspaces", T.ArrayType(LISTING_ELEMENT)), ("value", T.ArrayType(LISTING_ELEMENT)),
    ("itemEntities", T.ArrayType(LISTING_ELEMENT)), ("continuationUri", S))

DATASOURCE_INSTANCE = _struct(
    ("datasourceId", S), ("datasourceType", S),
    ("connectionDetails", T.MapType(S, S)))

DATASOURCE_USAGE = _struct(("datasourceInstanceId", S))

SCAN_ARTIFACT = _struct(
    ("objectId", S), ("id", S), ("name", S),
    ("datasourceUsages", T.ArrayType(DATASOURCE_USAGE)),
    ("misconfiguredDatasourceUsages", T.ArrayType(DATASOURCE_USAGE)))

SCAN_WORKSPACE = _struct(
    ("id", S), ("name", S), ("datasets", T.ArrayType(SCAN_ARTIFACT)),
    ("dataflows", T.ArrayType(SCAN_ARTIFACT)), ("Dataflow", T.ArrayType(SCAN_ARTIFACT)))

SCAN_RESULT = _struct(
    ("workspaces", T.ArrayType(SCAN_WORKSPACE)),
    ("datasourceInstances", T.ArrayType(DATASOURCE_INSTANCE)),
    ("misconfiguredDatasourceInstances", T.ArrayType(DATASOURCE_INSTANCE)))

HISTORY_RUN = _struct(
    ("id", S), ("jobType", S), ("status", S),
    ("startTime", S), ("endTime", S), ("serviceExceptionJson", S),
    ("startTimeUtc", S), ("endTimeUtc", S),
    ("failureReason", _struct(("message", S))))

HISTORY_BODY = _struct(("value", T.ArrayType(HISTORY_RUN)), ("statusCode", S))
