"""Renamed and moved items carried into the job configuration, against plain Python."""

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from runledger import schemas
from runledger.operators import sync
from runledger.plans import changes, landing
from tests.conftest import DATA_ROOT


def expected_rows(defs, items):
    """``(previous name, name, workspace, type, outcome)`` per definition."""
    usable = {i["object_id"]: i for i in items
              if all((i[c] or "").strip() for c in ("display_name", "type", "workspace_name"))}
    new = {d["job_name"]: usable[d["object_id"]]["job_name"].strip() for d in defs if d["object_id"] in usable}
    held = {d["job_name"].lower() for d in defs}
    wanted = Counter(n.lower() for old, n in new.items() if n.lower() != old.lower())
    out = []
    for d in defs:
        old, item = d["job_name"], usable.get(d["object_id"])
        if item is None:
            out.append((old, old, d["workspace_name"], d["object_type"], "missing"))
            continue
        name = new[old]
        outcome = ("kept" if name.lower() == old.lower()
                   else "name taken" if name.lower() in held or wanted[name.lower()] > 1 else "renamed")
        out.append((old, name if outcome == "renamed" else old, item["workspace_name"].strip(),
                    item["type"].strip(), outcome))
    return sorted(out)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_definitions_follow_the_catalog(spark, scale):
    base = os.path.join(DATA_ROOT, scale)
    defs = pq.read_table(os.path.join(base, "refresh_jobs.parquet")).to_pylist()
    items = [r.asDict() for r in landing.catalog_load(spark, base).collect()]
    got = changes.sync_definitions(spark, base).collect()
    assert sorted((r["previous_job_name"], r["job_name"], r["workspace_name"], r["object_type"], r["outcome"])
                  for r in got) == expected_rows(defs, items)


def test_outcomes_and_edges(spark):
    """Made-up configuration with each outcome, two jobs that want one name, and edges that meet."""
    def definition(name, object_id):
        return (name, "w", "Old Space", "Model", object_id, name, 1, None, "me", None)

    defs = spark.createDataFrame([definition(n, i) for n, i in [
        ("a", "1"), ("B - Model - S", "2"), ("c", "3"), ("d", "4"), ("e", "5"), ("f", "6"), ("g", "7")]],
        schemas.REFRESH_JOBS)
    catalog = spark.createDataFrame([
        (i, n, "Model", "v", "S", f"{n} - Model - S") for i, n in
        [("1", " New "), ("2", "b"), ("3", "B"), ("4", "Twin"), ("5", "twin"), ("6", " ")]], schemas.CATALOG)
    synced = sync.synced_definitions(defs, catalog)
    assert {r["previous_job_name"]: (r["job_name"], r["outcome"]) for r in synced.collect()} == {
        "a": ("New  - Model - S", "renamed"), "B - Model - S": ("B - Model - S", "kept"), "c": ("c", "name taken"),
        "d": ("d", "name taken"), "e": ("e", "name taken"), "f": ("f", "missing"), "g": ("g", "missing")}
    edges = spark.createDataFrame([("A", "c"), ("new  - model - s", "C"), ("c", "a"), ("d", "e"), ("D", "e")],
                                  schemas.EDGES)
    assert sorted(map(tuple, sync.synced_edges(edges, synced).collect())) == [
        ("D", "e"), ("New  - Model - S", "C"), ("c", "New  - Model - S"), ("d", "e")]
