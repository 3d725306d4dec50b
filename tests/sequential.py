"""Row-at-a-time reference versions of the ordered merges and request jobs.

Each function replays its feed one row at a time in ``seq`` order over plain
Python dictionaries, exactly as the rules read, so the set-based Spark
versions can be checked against an independent, obviously sequential one.
"""

import datetime as dt

import regex

_EDGE_SPACE = regex.compile(r"^\p{White_Space}+|\p{White_Space}+$")
INTEGER_TEXT = regex.compile(r"^[+-]?[0-9]+$")


def utrim(s):
    return None if s is None else _EDGE_SPACE.sub("", s)


def blank(s):
    return s is None or utrim(s) == ""


def low(s):
    return None if s is None else s.lower()


def round_second(t):
    if t is None:
        return None
    t = t + dt.timedelta(microseconds=500_000)
    return t.replace(microsecond=0)


def by_seq(rows):
    return sorted(rows, key=lambda r: r["seq"])


EXEC_COLS = ["execution_id", "job_name", "start_time", "end_time", "result", "error_message",
             "created_at", "object_type", "job_type"]
JOB_COLS = ["execution_id", "job_name", "start_time", "end_time", "result", "error_message",
            "created_at", "job_type", "object_type"]
DEF_COLS = ["job_name", "workspace_id", "workspace_name", "object_type", "object_id",
            "object_name", "priority", "deleted", "last_modified_by", "last_modified_on"]


def register_observations(executions, observations):
    runs = [dict(r) for r in executions]
    index = {}
    for r in runs:
        if r["start_time"] is not None and r["job_name"] is not None:
            index.setdefault((low(r["job_name"]), r["start_time"]), []).append(r)
    for o in by_seq(observations):
        if o["job_name"] is None or o["execution_id"] is None:
            continue
        k = (low(o["job_name"]), o["start_time"])
        if o["start_time"] is not None and k in index:
            for r in index[k]:
                for c in ("execution_id", "end_time", "result", "error_message", "job_type",
                          "object_type"):
                    r[c] = o[c]
        else:
            new = {c: o.get(c) for c in EXEC_COLS}
            new["created_at"] = o["logged_at"]
            runs.append(new)
            if o["start_time"] is not None:
                index.setdefault(k, []).append(new)
    return [tuple(r[c] for c in EXEC_COLS) for r in runs]


def merge_job_status(jobs, observations):
    state = {}
    for j in jobs:
        state.setdefault(low(j["job_name"]), dict(j))
    for o in by_seq(observations):
        if o["job_name"] is None:
            continue
        k = low(o["job_name"])
        if k not in state:
            state[k] = {c: None for c in JOB_COLS}
            state[k]["job_name"] = o["job_name"]
            state[k]["created_at"] = o["logged_at"]
        s = state[k]
        for c in ("execution_id", "start_time", "end_time", "result", "error_message"):
            s[c] = o[c]
        for c in ("job_type", "object_type"):
            if o[c] is not None:
                s[c] = o[c]
    return [tuple(s[c] for c in JOB_COLS) for s in state.values()]


def lifecycle_logging(executions, events):
    runs = [dict(r) for r in executions]
    by_id = {}
    for r in runs:
        by_id.setdefault(r["execution_id"], []).append(r)
    for e in by_seq(events):
        act = low(e["action"])
        if act == "start":
            if e["job_name"] is None or e["execution_id"] is None:
                continue
            new = {c: None for c in EXEC_COLS}
            new.update(execution_id=e["execution_id"], job_name=e["job_name"],
                       start_time=e["logged_at"], created_at=e["logged_at"])
            runs.append(new)
            by_id.setdefault(e["execution_id"], []).append(new)
        elif act in ("success", "failure"):
            if e["execution_id"] is None:
                continue
            for r in by_id.get(e["execution_id"], []):
                r["end_time"] = e["logged_at"]
                if act == "success":
                    r["result"] = "Success"
                else:
                    r["result"] = "Failed"
                    r["error_message"] = e["error_message"]
    return [tuple(r[c] for c in EXEC_COLS) for r in runs]


def job_status_from_events(jobs, events):
    state = {}
    for j in jobs:
        state.setdefault(low(j["job_name"]), dict(j))
    for e in by_seq(events):
        act = low(e["action"])
        if act not in ("start", "success", "failure") or e["job_name"] is None:
            continue
        k = low(e["job_name"])
        if k not in state:
            state[k] = {c: None for c in JOB_COLS}
            state[k].update(job_name=e["job_name"], job_type="Pipeline", object_type="Pipeline")
        s = state[k]
        s["execution_id"] = e["execution_id"]
        s["created_at"] = e["logged_at"]
        if act == "start":
            s.update(start_time=e["logged_at"], end_time=None, result=None, error_message=None)
        elif act == "success":
            s.update(end_time=e["logged_at"], result="Success", error_message=None)
        else:
            s.update(end_time=e["logged_at"], result="Failed", error_message=e["error_message"])
    return [tuple(s[c] for c in JOB_COLS) for s in state.values()]


def parse_precedents(text):
    if text is None:
        return []
    out, seen = [], set()
    for piece in text.split("|"):
        name = utrim(piece)
        if name == "" or low(name) in seen:
            continue
        seen.add(low(name))
        out.append(name)
    return out


def reject_reason(r):
    for field in ("job_name", "workspace_id", "workspace_name", "object_type", "object_id",
                  "object_name", "modified_by"):
        if blank(r[field]):
            return f"blank {field}"
    p = utrim(r["priority"]) if r["priority"] is not None else None
    if p is None or not INTEGER_TEXT.match(p) or not (-2**31 <= int(p) < 2**31):
        return "priority must be an integer"
    name = low(utrim(r["job_name"]))
    if any(low(x) == name for x in parse_precedents(r["precedent_job_names"])):
        return "self dependency"
    return None


def definition_rejects(requests):
    return [(r["seq"], r["job_name"], reject_reason(r)) for r in requests
            if r["action"] == "create_or_replace" and reject_reason(r) is not None]


def accepted(requests):
    return [r for r in by_seq(requests)
            if r["action"] == "create_or_replace" and reject_reason(r) is None]


def apply_definitions(defs, requests):
    state = {low(d["job_name"]): dict(d) for d in defs}
    for r in accepted(requests):
        name = utrim(r["job_name"])
        k = low(name)
        fields = {c: utrim(r[c]) for c in ("workspace_id", "workspace_name", "object_type",
                                           "object_id", "object_name")}
        audit = {"last_modified_by": utrim(r["modified_by"]),
                 "last_modified_on": round_second(r["logged_at"])}
        prio = int(utrim(r["priority"]))
        if k not in state:
            state[k] = {"job_name": name, **fields, "priority": prio, "deleted": None, **audit}
        else:
            s = state[k]
            s.update(fields)
            s.update(audit)
            if r["update_priority"] is not False:
                s["priority"] = prio
    return [tuple(s[c] for c in DEF_COLS) for s in state.values()]


def replace_precedents(edges, requests):
    current = [dict(e) for e in edges]
    for r in accepted(requests):
        name = utrim(r["job_name"])
        current = [e for e in current if low(e["job_name"]) != low(name)]
        for p in parse_precedents(r["precedent_job_names"]):
            current.append({"job_name": name, "precedent_job_name": p})
    return [(e["job_name"], e["precedent_job_name"]) for e in current]


def tag_jobs(jobs, requests):
    state = {}
    for j in jobs:
        state.setdefault(low(j["job_name"]), dict(j))
    for r in accepted(requests):
        name = utrim(r["job_name"])
        k = low(name)
        if k not in state:
            state[k] = {c: None for c in JOB_COLS}
            state[k]["job_name"] = name
        state[k]["job_type"] = "Fabric"
        state[k]["object_type"] = utrim(r["object_type"])
    return [tuple(s[c] for c in JOB_COLS) for s in state.values()]


def delete_restore(defs, requests):
    state = {low(d["job_name"]): dict(d) for d in defs}
    rejected = []
    for r in by_seq(requests):
        if r["action"] not in ("delete", "restore"):
            continue
        name, by = utrim(r["job_name"]), utrim(r["modified_by"])
        if blank(name) or blank(by) or low(name) not in state:
            rejected.append(r["seq"])
            continue
        s = state[low(name)]
        if r["action"] == "delete":
            if s["deleted"] is not None:
                rejected.append(r["seq"])
                continue
            s.update(deleted=r["logged_at"].date(), last_modified_by=by,
                     last_modified_on=r["logged_at"])
        else:
            if s["deleted"] is None:
                rejected.append(r["seq"])
                continue
            s.update(deleted=None, last_modified_by=by,
                     last_modified_on=round_second(r["logged_at"]))
    return [tuple(s[c] for c in DEF_COLS) for s in state.values()], rejected


def edit_precedents(edges, requests):
    out = []
    for r in requests:
        if r["action"] != "edit_precedents":
            continue
        current = sorted(e["precedent_job_name"] for e in edges
                         if low(e["job_name"]) == low(r["job_name"]))
        selected = [x for x in (r["selected_precedents"] or []) if x is not None]
        mode = r["precedent_mode"]
        sel_keys = {low(x) for x in selected}
        if mode == "No Change":
            names = current
        elif mode == "Append":
            names = current + selected
        elif mode == "Remove":
            names = [x for x in current if low(x) not in sel_keys]
        elif mode == "Replace":
            names = selected
        elif mode == "Clear":
            names = []
        else:
            out.append((r["seq"], r["job_name"], mode, None))
            continue
        kept, seen = [], set()
        for x in names:
            if low(x) not in seen:
                seen.add(low(x))
                kept.append(x)
        kept.sort(key=lambda x: (low(x), x))
        out.append((r["seq"], r["job_name"], mode, "|".join(kept)))
    return out


def replay(defs, edges, requests):
    """All request kinds, one at a time: definitions with their precedents, and rejected ``seq``."""
    state = {low(d["job_name"]): dict(d) for d in defs}
    lists, rejected = {}, []
    for e in edges:
        lists.setdefault(low(e["job_name"]), []).append(e["precedent_job_name"])
    for r in by_seq(requests):
        if r["action"] == "create_or_replace":
            if reject_reason(r) is not None:
                rejected.append(r["seq"])
                continue
            rows = apply_definitions(list(state.values()), [r])
            state = {low(row[0]): dict(zip(DEF_COLS, row)) for row in rows}
            lists[low(utrim(r["job_name"]))] = parse_precedents(r["precedent_job_names"])
        elif r["action"] in ("delete", "restore"):
            rows, refused = delete_restore(list(state.values()), [r])
            state = {low(row[0]): dict(zip(DEF_COLS, row)) for row in rows}
            rejected += refused
        elif r["action"] == "edit_precedents":
            k = low(r["job_name"])
            current = [{"job_name": r["job_name"], "precedent_job_name": p} for p in lists.get(k, [])]
            text = edit_precedents(current, [r])[0][3]
            names = None if text is None else [n for n in text.split("|") if n]
            if blank(r["modified_by"]) or k not in state or names is None or k in map(low, names):
                rejected.append(r["seq"])
                continue
            lists[k] = names
            state[k].update(last_modified_by=utrim(r["modified_by"]), last_modified_on=round_second(r["logged_at"]))
    rows = [(*(s[c] for c in DEF_COLS), "|".join(sorted(lists.get(k, []), key=lambda p: (low(p), p))))
            for k, s in state.items()]
    return rows, rejected
