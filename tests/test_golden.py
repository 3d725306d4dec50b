"""Small hand-built cases for the boundaries of each rule.

All inputs here are made up for the tests: job names, times and payloads
are invented to hit one rule each.
"""

import datetime as dt
import json

from pyspark.sql import functions as F

from runledger import schemas
from runledger.operators import freshness as fr
from runledger.operators import graph as g
from runledger.operators import history as h
from runledger.operators import lineage as lin
from runledger.operators import merges as m
from runledger.operators import observations as obs
from runledger.operators import requests as rq
from runledger.operators import timeline as tl

CUTOFF = dt.datetime(2024, 1, 1, 22, 0)


def t(hm: str) -> dt.datetime:
    hh, mm = hm.split(":")
    return dt.datetime(2024, 1, 1, int(hh), int(mm))


def defs_df(spark, items):
    rows = [(n, "w1", "ws", "SemanticModel", f"id-{n}", n, p, None, None, None)
            for n, p in items]
    return spark.createDataFrame(rows, schemas.REFRESH_JOBS)


def edges_df(spark, pairs):
    return spark.createDataFrame(pairs, schemas.EDGES)


def runs_df(spark, runs):
    rows = [("x", n, s, e, r, None, s, None, None) for n, s, e, r in runs]
    return spark.createDataFrame(rows, schemas.EXECUTIONS)


def sources_df(spark, pairs):
    return spark.createDataFrame([(n, None, None, ty, None, None) for n, ty in pairs],
                                 schemas.JOB_SOURCES)


def readiness_case(spark):
    defs = defs_df(spark, [("A", 1), ("B", 2), ("C", 1), ("D", 3), ("E", 1), ("F", 1),
                           ("SP1", 1), ("SP2", 5), ("SP3", 5), ("SP4", 5), ("X", 1), ("Y", 1),
                           ("Z", 9)])
    edges = edges_df(spark, [("B", "A"), ("C", "A"), ("D", "B"), ("D", "C"), ("E", "GHOST"),
                             ("X", "Y"), ("Y", "X"), ("ORPHAN", "A")])
    sources = sources_df(spark, [("SP1", "SharePointList"), ("SP2", "SharePointList"),
                                 ("SP2", "SharePoint"), ("SP3", "sharepointlist"),
                                 ("SP4", "SharePointList"), ("B", "Sql")])
    runs = runs_df(spark, [("A", t("21:50"), t("22:00"), "OK"),
                           ("B", t("21:55"), t("22:05"), "Error"),
                           ("C", t("22:10"), t("22:20"), "OK"),
                           ("C", t("22:30"), t("22:40"), "Error"),
                           ("F", t("22:10"), t("22:15"), "Success"),
                           ("SP1", t("22:01"), t("22:02"), "Error"),
                           ("SP2", t("22:30"), None, "Ongoing")])
    return defs, edges, sources, runs


def names(df, col="job_name"):
    return sorted(r[col] for r in df.collect())


def test_readiness_chain(spark):
    defs, edges, sources, runs = readiness_case(spark)
    stats = fr.cycle_stats(runs, CUTOFF)
    assert names(fr.completed_jobs(stats)) == ["A", "C"]
    assert names(fr.error_jobs(stats)) == ["B", "C", "SP1"]
    pending = fr.pending_jobs(defs, stats)
    attempts = {r["job_name"]: r["attempt_count"] for r in pending.collect()}
    assert sorted(attempts) == ["B", "D", "E", "F", "SP1", "SP2", "SP3", "SP4", "X", "Y", "Z"]
    assert attempts["SP1"] == 1 and sum(attempts.values()) == 1
    assert names(fr.blocked_jobs(pending, edges, stats)) == ["D", "E", "X", "Y"]
    unblocked = fr.unblocked_jobs(pending, edges, stats)
    backlog = fr.ordered_backlog(fr.ready_jobs(fr.flag_sharepoint(unblocked, sources)))
    assert [r["job_name"] for r in backlog.collect()] == ["F", "B", "SP2", "SP3", "Z"]
    assert [r["rank"] for r in backlog.collect()] == [1, 2, 3, 4, 5]


def test_tree_roots_paths_and_cycle(spark):
    defs, edges, _, _ = readiness_case(spark)
    tree = g.dependency_tree(defs, edges)
    paths = sorted(r["full_path"] for r in tree.collect())
    assert paths == sorted(["A", "F", "SP1", "SP2", "SP3", "SP4", "Z", "A > B", "A > C",
                            "A > B > D", "A > C > D"])
    deepest = tree.where("full_path = 'A > B > D'").first()
    assert deepest["level"] == 2 and deepest["indented_name"] == "  ·   · D"
    cycles = {r["job_name"]: (r["cycle_id"], r["cycle_size"])
              for r in g.dependency_cycles(edges).collect()}
    assert cycles == {"x": ("x", 2), "y": ("x", 2)}
    missing = {r["job_name"]: (r["in_cycle"], r["has_unknown_precedent"])
               for r in g.unreachable_jobs(defs, edges, g.dependency_cycles(edges)).collect()}
    assert missing == {"E": (False, True), "X": (True, False), "Y": (True, False)}


def test_path_guard_is_exact_membership(spark):
    defs = defs_df(spark, [("R", 1), ("Sales EU", 1), ("Sales", 1)])
    edges = edges_df(spark, [("Sales EU", "R"), ("Sales", "Sales EU")])
    paths = sorted(r["full_path"] for r in g.dependency_tree(defs, edges).collect())
    assert "R > Sales EU > Sales" in paths


def test_depth_limit_raises(spark):
    chain = [(f"J{i}", 1) for i in range(6)]
    defs = defs_df(spark, chain)
    edges = edges_df(spark, [(f"J{i + 1}", f"J{i}") for i in range(5)])
    assert g.dependency_tree(defs, edges, max_depth=5).count() == 6
    try:
        g.dependency_tree(defs, edges, max_depth=4).count()
    except g.DepthLimitExceeded:
        pass
    else:
        raise AssertionError("expected the depth limit to raise")


def test_self_loop_and_reachability(spark):
    edges = edges_df(spark, [("a", "a"), ("b", "a"), ("C", "b"), ("c", "B")])
    cycles = {r["job_name"]: r["cycle_size"] for r in g.dependency_cycles(edges).collect()}
    assert cycles == {"a": 1}
    reach = {(r["src"], r["dst"]): r["distance"]
             for r in g.reachable_pairs(g.downward_arcs(edges)).collect()}
    assert reach == {("a", "a"): 1, ("a", "b"): 1, ("a", "c"): 2, ("b", "c"): 1}


def test_timeline_points(spark):
    _, _, _, runs = readiness_case(spark)
    now = dt.datetime(2024, 1, 1, 23, 59)
    active = {r["point_utc"]: r["active_runs"] for r in tl.active_runs(runs, now).collect()}
    failed = {r["point_utc"]: r["active_failed_runs"]
              for r in tl.active_failed_runs(runs, now).collect()}
    expect = {"21:49": (0, 0), "21:55": (2, 1), "22:00": (1, 1), "22:01": (2, 2),
              "22:10": (2, 0), "22:35": (2, 1), "22:40": (1, 0)}
    for hm, (a, f) in expect.items():
        assert (active[t(hm)], failed[t(hm)]) == (a, f), hm
    by_job = tl.active_runs_by_job(runs, now).groupBy("point_index").agg(
        F.sum("active_runs").alias("n"))
    totals = {r["point_index"]: r["n"] for r in by_job.collect()}
    for r in tl.active_runs(runs, now).collect():
        assert totals.get(r["point_index"], 0) == r["active_runs"]


def test_runs_before_axis_and_open_runs_count(spark):
    now = dt.datetime(2024, 1, 2, 0, 0)
    runs = runs_df(spark, [("old", dt.datetime(2023, 12, 1), None, "Ongoing"),
                           ("nostart", None, None, "Ongoing"),
                           ("edge", dt.datetime(2024, 1, 1, 0, 1), dt.datetime(2024, 1, 1, 0, 2),
                            "OK")])
    rows = {r["point_index"]: r["active_runs"] for r in tl.active_runs(runs, now).collect()}
    # The axis runs from 00:01 to 00:00 next day; the edge run covers only 00:01.
    assert rows[0] == 2 and rows[1] == 1 and rows[1439] == 1


def test_local_times_follow_daylight_saving(spark):
    cases = [("2024-03-31 00:30:00", "01:30", "09:30"), ("2024-03-31 01:30:00", "03:30", "10:30"),
             ("2024-10-27 00:30:00", "02:30", "09:30"), ("2024-10-27 01:30:00", "02:30", "10:30"),
             ("2024-01-01 15:30:00", "16:30", "00:30")]
    df = spark.createDataFrame([(c[0],) for c in cases], "u string").select(
        F.col("u").cast("timestamp_ntz").alias("start_time"))
    rows = df.select(h.to_local("start_time", "Europe/Warsaw").alias("w"),
                     h.to_local("start_time", "Asia/Tokyo").alias("k")).collect()
    for (_, w, k), r in zip(cases, rows):
        assert r["w"].strftime("%H:%M") == w and r["k"].strftime("%H:%M") == k


def test_default_cutoff_and_override(spark):
    empty = spark.createDataFrame([], schemas.CONTROL_REQUESTS)
    for now in ("2024-01-02 10:00:00", "2024-01-02 23:00:00"):
        row = fr.current_cutoff(empty, now).first()
        assert row["cutoff_utc"] == CUTOFF and row["is_override"] is False
    reqs = spark.createDataFrame(
        [(1, t("01:00"), "set_cutoff", *[None] * 11, t("05:00"), "u"),
         (2, t("02:00"), "clear_cutoff", *[None] * 11, None, "u"),
         (3, t("03:00"), "set_cutoff", *[None] * 11, t("07:00"), "u"),
         (4, t("04:00"), "set_cutoff", *[None] * 11, None, "u")], schemas.CONTROL_REQUESTS)
    row = fr.current_cutoff(reqs, "2024-01-02 10:00:00").first()
    assert row["cutoff_utc"] == t("07:00") and row["is_override"] is True


def test_launch_decision(spark):
    now = dt.datetime(2024, 1, 2, 1, 0)
    defs = defs_df(spark, [(n, 1) for n in ("never", "running", "done", "late", "f0", "f1")])
    jobs = spark.createDataFrame([
        ("x", "running", t("23:00"), None, "Ongoing", None, None, None, None),
        ("x", "done", t("21:00"), t("22:00"), "OK", None, None, None, None),
        ("x", "late", t("21:00"), dt.datetime(2024, 1, 1, 21, 59, 59), "OK", None, None, None,
         None),
        ("x", "f0", t("23:00"), dt.datetime(2024, 1, 2, 0, 0, 0), "Error", None, None, None, None),
        ("x", "f1", t("23:00"), dt.datetime(2024, 1, 2, 0, 0, 1), "Error", None, None, None, None),
    ], schemas.JOBS)
    got = {r["job_name"]: r["needs_refresh"] for r in fr.stale_jobs(defs, jobs, CUTOFF, now).collect()}
    assert got == {"never": True, "running": False, "done": False, "late": True, "f0": True,
                   "f1": False}


def test_precedent_parsing_and_self_dependency(spark):
    reqs = spark.createDataFrame([
        (1, t("01:00"), "create_or_replace", "J", "w", "W", "Notebook", "o", "J", " 3 ", True,
         " A | |B|a", None, None, None, "me"),
        (2, t("01:00"), "create_or_replace", "J", "w", "W", "Notebook", "o", "J", "3", True,
         "A|j", None, None, None, "me"),
        (3, t("01:00"), "create_or_replace", "K", "w", "W", "Notebook", "o", "K", "2.5", True,
         "   ", None, None, None, "me"),
    ], schemas.CONTROL_REQUESTS)
    parsed = [(r["seq"], r["precedent_job_name"]) for r in
              rq.parsed_precedents(reqs).orderBy("seq", "position").collect()]
    assert parsed == [(1, "A"), (1, "B"), (2, "A"), (2, "j")]
    rejects = {r["seq"]: r["reject_reason"] for r in rq.definition_request_rejects(reqs).collect()}
    assert rejects == {2: "self dependency", 3: "priority must be an integer"}


def test_precedent_edit_modes(spark):
    edges = edges_df(spark, [("J", "A"), ("J", "B")])
    modes = ["No Change", "Append", "Remove", "Replace", "Clear", "Other"]
    reqs = spark.createDataFrame(
        [(i, t("01:00"), "edit_precedents", "j", *[None] * 8, mode, ["b", "C"], None, "me")
         for i, mode in enumerate(modes)], schemas.CONTROL_REQUESTS)
    got = {r["precedent_mode"]: r["new_precedents"]
           for r in rq.edit_precedents(edges, reqs).collect()}
    assert got == {"No Change": "A|B", "Append": "A|B|C", "Remove": "A", "Replace": "b|C",
                   "Clear": "", "Other": None}


def test_observation_then_final_state_keeps_first_creation(spark):
    empty = spark.createDataFrame([], schemas.EXECUTIONS)
    obs_rows = spark.createDataFrame([
        (1, t("10:00"), "e1", "Job", t("09:00"), None, "Ongoing", None, "DefaultJob", None),
        (2, t("11:00"), "e2", "JOB", t("09:00"), t("10:30"), "OK", None, None, "SemanticModel"),
    ], schemas.RUN_OBSERVATIONS)
    rows = m.register_observations(empty, obs_rows).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["job_name"], r["result"], r["created_at"], r["execution_id"]) == (
        "Job", "OK", t("10:00"), "e2")
    state = m.merge_job_status(spark.createDataFrame([], schemas.JOBS), obs_rows).first()
    assert (state["job_type"], state["object_type"]) == ("DefaultJob", "SemanticModel")


def test_failure_without_start(spark):
    events = spark.createDataFrame([(1, t("10:00"), "p1", "Job", "failure", "boom")],
                                   schemas.LIFECYCLE_EVENTS)
    empty_runs = spark.createDataFrame([], schemas.EXECUTIONS)
    assert m.lifecycle_logging(empty_runs, events).count() == 0
    state = m.job_status_from_events(spark.createDataFrame([], schemas.JOBS), events).collect()
    assert len(state) == 1 and state[0]["start_time"] is None
    assert (state[0]["result"], state[0]["job_type"]) == ("Failed", "Pipeline")


def test_finish_applies_only_to_runs_opened_before_it(spark):
    events = spark.createDataFrame([
        (1, t("10:00"), "p1", "Job", "start", None),
        (2, t("10:05"), "p1", "Job", "failure", "first"),
        (3, t("10:06"), "p1", "Job", "Start", None),
        (4, t("10:07"), "p1", "Job", "success", None),
        (5, t("10:08"), "p1", "Job", "start", None),
    ], schemas.LIFECYCLE_EVENTS)
    runs = m.lifecycle_logging(spark.createDataFrame([], schemas.EXECUTIONS), events)
    got = sorted((r["start_time"], r["result"], r["error_message"]) for r in runs.collect())
    assert got == [(t("10:00"), "Success", "first"), (t("10:06"), "Success", None),
                   (t("10:08"), None, None)]


def test_minutes_and_seconds_crossed(spark):
    jobs = spark.createDataFrame([
        ("x", "j", dt.datetime(2024, 1, 1, 10, 0, 59), dt.datetime(2024, 1, 1, 10, 1, 0), "OK",
         None, None, None, None)], schemas.JOBS)
    assert h.job_summary(jobs).first()["last_duration_minutes"] == 1


def _history(spark, rows):
    return spark.createDataFrame(
        [(i, f"p{i}", "J", otype, kind, t("12:00"), status, body)
         for i, (otype, kind, status, body) in enumerate(rows)], schemas.HISTORY_RESPONSES)


def test_latest_run_selection(spark):
    flows = {"value": [
        {"jobType": "Publish", "status": "Completed", "startTimeUtc": "2024-01-01T11:00:00Z"},
        {"jobType": "Refresh", "status": "Cancelled", "startTimeUtc": "2024-01-01T10:00:00Z"},
        {"jobType": "Refresh", "status": "Failed", "startTimeUtc": "2024-01-01T09:00:00.5Z",
         "endTimeUtc": "2024-01-01T09:30:00Z", "failureReason": {"message": "bad"}}]}
    responses = _history(spark, [
        ("Dataflow", "scheduled", 200, json.dumps(flows)),
        ("Dataflow", "scheduled", 200, json.dumps({"value": []})),
        ("SemanticModel", "scheduled", 200, json.dumps(
            {"value": [{"status": "Unknown", "startTime": "2024-01-01T08:00:00Z"}]})),
        ("Notebook", "scheduled", 429, json.dumps({"error": {"message": "slow down"}})),
        ("Notebook", "scheduled", 200, '{"value": ['),
    ])
    got = {r["response_id"]: r for r in obs.latest_runs(responses).collect()}
    assert (got[0]["result"], got[0]["error_message"], got[0]["job_type"]) == (
        "Error", "bad", "Refresh")
    assert got[0]["start_time"] == dt.datetime(2024, 1, 1, 9, 0, 0, 500000)
    assert (got[1]["result"], got[1]["start_time"], got[1]["end_time"]) == (
        "NeverRun", t("12:00"), t("12:00"))
    assert got[2]["result"] == "Unknown" and got[2]["job_type"] == "DefaultJob"
    assert got[3]["is_valid"] is False and got[3]["result"] is None
    assert got[4]["is_valid"] is False


def test_datasource_descriptions(spark):
    instances = spark.createDataFrame([
        (1, "a", "Extension", False, {"extensionDataSourceKind": "Warehouse",
                                      "extensionDataSourcePath": "w1"}),
        (1, "b", "Extension", False, None),
        (1, "c", "Sql", False, {"server": "s", "database": "d"}),
        (1, "d", "Web", False, {"b": "", "a": "1"}),
        (1, "e", "File", False, {"path": "", "url": "u"}),
    ], "payload_id long, datasource_id string, datasource_type string, "
       "is_misconfigured boolean, connection_details map<string,string>")
    got = {r["datasource_id"]: (r["datasource_type"], r["datasource_connection"])
           for r in lin.datasource_descriptions(instances).collect()}
    assert got == {"a": ("Warehouse", "w1"), "b": ("Extension", None), "c": ("Sql", "s;d"),
                   "d": ("Web", '{"a":"1","b":""}'), "e": ("File", "u")}


def test_cutoff_override_table(spark):
    current = spark.createDataFrame([(t("01:00"),)], "cutoff_utc timestamp_ntz")
    none = spark.createDataFrame([], schemas.CONTROL_REQUESTS)
    assert [r[0] for r in fr.apply_cutoff_changes(current, none).collect()] == [t("01:00")]
    clear = spark.createDataFrame([(1, t("02:00"), "clear_cutoff", *[None] * 11, None, "u")],
                                  schemas.CONTROL_REQUESTS)
    assert fr.apply_cutoff_changes(current, clear).count() == 0
    both = spark.createDataFrame(
        [(1, t("02:00"), "clear_cutoff", *[None] * 11, None, "u"),
         (2, t("03:00"), "set_cutoff", *[None] * 11, t("04:00"), "u")], schemas.CONTROL_REQUESTS)
    assert [r[0] for r in fr.apply_cutoff_changes(current, both).collect()] == [t("04:00")]


def test_normalize_dataframe_columns(spark):
    from runledger.operators.catalog import normalize_columns
    df = spark.createDataFrame([(1, 2, 3, 4)], "`Object Id` int, `A b` int, a_b int, `2024 Sales` int")
    assert normalize_columns(df).columns == ["object_id", "a_b", "a_b_2", "c_2024_sales"]


def test_picker_keeps_unregistered_items(spark):
    from runledger.operators.catalog import picker_items
    catalog = spark.createDataFrame(
        [("1", "Sales", "SemanticModel", "w", "W", "Sales - SemanticModel - W"),
         ("2", "Orders", "Notebook", "w", "W", "Orders - Notebook - W"),
         ("3", "Staging Orders", "Notebook", "w", "W", "Staging Orders - Notebook - W"),
         ("4", "Dash", "Report", "w", "W", "Dash - Report - W")], schemas.CATALOG)
    defs = defs_df(spark, [("sales - semanticmodel - w", 1)])
    assert names(picker_items(catalog, defs), "object_id") == ["2"]


def test_delete_restore_with_one_hot_job(spark):
    import random

    from tests import sequential as seq_ref
    rng = random.Random(7)
    defs = defs_df(spark, [("HOT", 1), ("cold", 2)])
    defs_rows = [{"job_name": n, "workspace_id": "w1", "workspace_name": "ws",
                  "object_type": "SemanticModel", "object_id": f"id-{n}", "object_name": n,
                  "priority": p, "deleted": None, "last_modified_by": None,
                  "last_modified_on": None} for n, p in (("HOT", 1), ("cold", 2))]
    reqs = []
    for i in range(400):
        job = "hot " if rng.random() < 0.8 else "Cold"
        reqs.append((i, t("01:00") + dt.timedelta(seconds=i), rng.choice(["delete", "restore"]),
                     job, *[None] * 10, None, "me"))
    df = spark.createDataFrame(reqs, schemas.CONTROL_REQUESTS).repartition(7)
    decisions = rq.delete_restore_decisions(defs, df)
    expected, rejected = seq_ref.delete_restore(defs_rows, [r.asDict() for r in df.collect()])
    got_rejected = sorted(r["seq"] for r in decisions.where("reject_reason IS NOT NULL").collect())
    assert got_rejected == sorted(rejected)
    got = sorted(tuple(r) for r in rq.apply_delete_restore(defs, decisions).collect())
    assert got == sorted(expected)


def test_walk_without_broadcast_matches(spark):
    edges = edges_df(spark, [("b", "a"), ("c", "b"), ("a", "c"), ("d", "c"), ("e", "x")])
    arcs = g.downward_arcs(edges)
    broadcast = sorted(tuple(r) for r in g.reachable_pairs(arcs).collect())
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = sorted(tuple(r) for r in g.reachable_pairs(arcs).collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert broadcast == shuffled
    assert ("a", "a", 3) in broadcast and ("a", "d", 3) in broadcast
