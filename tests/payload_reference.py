"""Plain-Python versions of the payload jobs: json.loads and nested loops.

They walk each landed body in array order exactly as the rules read and
serve as the brute-force reference for the Spark flattening.
"""

import datetime as dt
import json
import re


def problem(body):
    if body is None:
        return "null body"
    try:
        parsed = json.loads(body)
    except ValueError:
        return "invalid json"
    return None if isinstance(parsed, dict) else "not an object"


def load(body):
    return json.loads(body) if problem(body) is None else None


def as_text(v):
    """How a JSON scalar reads into a string column."""
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"), ensure_ascii=False)
    return str(v)


def listing_rows(payloads):
    out = []
    for p in sorted(payloads, key=lambda r: r["payload_id"]):
        if p["kind"] not in ("workspaces", "items"):
            continue
        doc = load(p["body"])
        if doc is None:
            continue
        keys = ("workspaces", "value") if p["kind"] == "workspaces" else ("itemEntities", "value")
        elements = None
        for k in keys:
            if doc.get(k) is not None:
                elements = doc[k]
                break
        for pos, e in enumerate(elements or []):
            e = e or {}
            name = e.get("name") if e.get("name") is not None else e.get("displayName")
            ws = e.get("workspaceId") if e.get("workspaceId") is not None else p["workspace_id"]
            out.append({"payload_id": p["payload_id"], "kind": p["kind"], "position": pos,
                        "id": as_text(e.get("id")), "name": as_text(name),
                        "type": as_text(e.get("type")), "workspace_id": as_text(ws),
                        "landed_at": p["landed_at"]})
    return out


def _latest_key(r):
    return (r["landed_at"], r["payload_id"], r["position"])


def workspace_list(rows):
    best = {}
    for r in rows:
        if r["kind"] != "workspaces" or r["id"] is None or r["type"] == "Personal":
            continue
        if r["id"] not in best or _latest_key(r) > _latest_key(best[r["id"]]):
            best[r["id"]] = r
    return [(i, r["name"], r["type"]) for i, r in best.items()]


def catalog(rows):
    ws = {w[0]: w[1] for w in workspace_list(rows)}
    best = {}
    for r in rows:
        if (r["kind"] != "items" or r["id"] is None or r["workspace_id"] not in ws
                or r["type"] == "App"):
            continue
        if r["id"] not in best or _latest_key(r) > _latest_key(best[r["id"]]):
            best[r["id"]] = r
    out = []
    for i, r in best.items():
        wname = ws[r["workspace_id"]]
        parts = [x for x in (r["name"], r["type"], wname) if x is not None]
        out.append((i, r["name"], r["type"], r["workspace_id"], wname, " - ".join(parts)))
    return out


def resolve_item_names(defs, rows):
    ordered = sorted(rows, key=lambda r: (r["payload_id"], r["position"]))
    ws_first, item_first = {}, {}
    for r in ordered:
        if r["kind"] == "workspaces":
            ws_first.setdefault(r["name"], r["id"])
        else:
            item_first.setdefault((r["workspace_id"], r["name"], r["type"]), r["id"])
    out = []
    for d in defs:
        wid = ws_first.get(d["workspace_name"])
        oid = item_first.get((wid, d["object_name"], d["object_type"])) if wid else None
        reason = "workspace not found" if wid is None else (
            "item not found" if oid is None else None)
        out.append((d["job_name"], wid, oid, reason,
                    reason is None and wid == d["workspace_id"] and oid == d["object_id"]))
    return out


def _details(inst):
    d = inst.get("connectionDetails")
    if d is None:
        return None
    return {k: as_text(v) for k, v in d.items()}


def datasource_instances(payloads):
    out = {}
    for p in payloads:
        if p["kind"] != "scan":
            continue
        doc = load(p["body"])
        if doc is None:
            continue
        listed = [(i, False) for i in doc.get("datasourceInstances") or []] + \
                 [(i, True) for i in doc.get("misconfiguredDatasourceInstances") or []]
        for inst, mis in listed:
            inst = inst or {}
            ds = as_text(inst.get("datasourceId"))
            if not ds:
                continue
            out[(p["payload_id"], ds)] = (as_text(inst.get("datasourceType")), mis,
                                          _details(inst))
    return out


def describe(ds_type, d):
    def get(k):
        v = (d or {}).get(k)
        return v if v not in (None, "") else None
    if ds_type == "Extension":
        kind, path = get("extensionDataSourceKind"), get("extensionDataSourcePath")
        conn = path if path is not None and path != kind else kind
        return (kind if kind is not None else "Extension"), conn
    for k in ("url", "sharePointSiteUrl", "path"):
        if get(k) is not None:
            return ds_type, get(k)
    if get("server") is not None and get("database") is not None:
        return ds_type, f"{get('server')};{get('database')}"
    if get("server") is not None:
        return ds_type, get("server")
    if d:
        return ds_type, json.dumps(dict(sorted(d.items())), separators=(",", ":"),
                                   ensure_ascii=False)
    return ds_type, None


def scan_usages(payloads):
    out = []
    for p in sorted(payloads, key=lambda r: r["payload_id"]):
        if p["kind"] != "scan":
            continue
        doc = load(p["body"])
        if doc is None:
            continue
        ordinal = 0
        for ws in doc.get("workspaces") or []:
            ws = ws or {}
            for coll, otype in (("datasets", "SemanticModel"), ("dataflows", "Dataflow"),
                                ("Dataflow", "Dataflow")):
                for a in ws.get(coll) or []:
                    a = a or {}
                    oid = as_text(a.get("objectId")) or as_text(a.get("id"))
                    name = as_text(a.get("name"))
                    if not oid or not name:
                        continue
                    usages = [(u, False) for u in a.get("datasourceUsages") or []] + \
                             [(u, True) for u in a.get("misconfiguredDatasourceUsages") or []]
                    for u, mis in usages:
                        u = u or {}
                        wname = as_text(ws.get("name"))
                        fallback = " - ".join(x for x in (name, otype, wname) if x is not None)
                        out.append((p["payload_id"], ordinal, wname, otype, oid, name,
                                    as_text(u.get("datasourceInstanceId")), mis, fallback))
                        ordinal += 1
    return out


def lineage(payloads, catalog_rows):
    instances = datasource_instances(payloads)
    names = {c[0]: c[5] for c in catalog_rows}
    first = {}
    for u in sorted(scan_usages(payloads), key=lambda r: (r[0], r[1])):
        key = (u[4], u[6])
        if key in first:
            continue
        inst = instances.get((u[0], u[6]))
        ds_type, conn = describe(inst[0], inst[2]) if inst else (None, None)
        first[key] = (names.get(u[4], u[8]), u[4], u[3], ds_type, conn, u[6])
    return list(first.values())


STATUS = {"Completed": "OK", "Failed": "Error", "Cancelled": "Error", "InProgress": "Ongoing",
          "NotStarted": "Ongoing", "Deduped": "Ongoing"}
JOB_TYPES = {"Dataflow": "Refresh", "DataPipeline": "Pipeline", "CopyJob": "Execute",
             "SemanticModel": "DefaultJob", "Notebook": "RunNotebook"}
_ISO = re.compile(r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,6})?Z?$")


def instant(text):
    if text is None:
        return None
    m = _ISO.match(text)
    if not m:
        return None
    frac = (m.group(3) or ".0")[1:].ljust(6, "0")
    return dt.datetime.fromisoformat(f"{m.group(1)} {m.group(2)}").replace(
        microsecond=int(frac))


def latest_runs(responses):
    out = []
    for r in responses:
        valid = 200 <= r["http_status"] <= 299 and problem(r["body"]) is None
        jt = JOB_TYPES.get(r["object_type"], r["object_type"])
        base = (r["response_id"], r["pipeline_run_id"], r["job_name"])
        if not valid:
            out.append(base + (None, None, None, None, jt, r["object_type"], False))
            continue
        runs = json.loads(r["body"]).get("value") or []
        sm = r["object_type"] == "SemanticModel"
        if sm or r["call_kind"] == "on_demand":
            run = runs[0] if runs else None
        else:
            run = None
            for x in runs:
                x = x or {}
                if x.get("status") == "Cancelled":
                    continue
                if r["object_type"] == "Dataflow" and x.get("jobType") != "Refresh":
                    continue
                run = x
                break
        if run is None:
            out.append(base + (r["requested_at"], r["requested_at"], "NeverRun", None, jt,
                               r["object_type"], True))
            continue
        if sm:
            start, end, err = run.get("startTime"), run.get("endTime"), run.get(
                "serviceExceptionJson")
        else:
            start, end = run.get("startTimeUtc"), run.get("endTimeUtc")
            err = (run.get("failureReason") or {}).get("message")
        status = as_text(run.get("status"))
        out.append(base + (instant(as_text(start)), instant(as_text(end)),
                           STATUS.get(status, status), as_text(err), jt, r["object_type"], True))
    return out


def snake(raw):
    n = raw.replace("%", " pct ").replace("&", " and ").replace("#", " num ").lower()
    n = re.sub(r"[^a-z0-9]+", "_", n).strip("_")
    n = n or "col"
    return "c_" + n if n[0].isdigit() else n


def normalize_column_names(raw_names):
    taken, out = set(), []
    for pos, raw in enumerate(sorted(set(raw_names)), start=1):
        base = name = snake(raw)
        n = 2
        while name in taken:
            name = f"{base}_{n}"
            n += 1
        taken.add(name)
        out.append((pos, raw, name))
    return out
