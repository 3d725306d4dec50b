"""Payload jobs (catalog, lineage, run-history responses) against plain-Python walks."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from runledger.operators import catalog as cat
from runledger.operators import lineage as lin
from runledger.operators import observations as obs
from runledger.sources import payloads as pl
from runledger.sources.tables import TableSet
from tests import payload_reference as ref
from tests.conftest import DATA_ROOT
from tests.oracle import _norm, sort_key, spark_rows


def rows(base_dir, name):
    return pq.read_table(os.path.join(base_dir, f"{name}.parquet")).to_pylist()


def same(df, expected):
    got = sorted(spark_rows(df), key=sort_key)
    exp = sorted([tuple(_norm(v) for v in r) for r in expected], key=sort_key)
    assert len(got) == len(exp)
    for g, e in zip(got, exp):
        assert g == e, (g, e)


@pytest.fixture(params=["sf0.01", "odd", "sf0.1"])
def base(request):
    return os.path.join(DATA_ROOT, request.param)


def test_listing_elements(spark, base):
    t = TableSet(spark, base)
    expected = [tuple(r[c] for c in cat.LISTING_COLUMNS)
                for r in ref.listing_rows(rows(base, "landed_payloads"))]
    same(cat.listing_elements(t.landed_payloads), expected)


def test_workspaces_and_catalog(spark, base):
    t = TableSet(spark, base)
    listing = ref.listing_rows(rows(base, "landed_payloads"))
    spark_rows_ = cat.listing_rows(t.landed_payloads)
    same(cat.workspace_list(spark_rows_), ref.workspace_list(listing))
    catalog = ref.catalog(listing)
    same(cat.build_catalog(spark_rows_), catalog)
    by_type = {}
    for c in catalog:
        by_type[c[2]] = by_type.get(c[2], 0) + 1
    same(cat.items_by_type(cat.build_catalog(spark_rows_)), list(by_type.items()))
    picked = [c for c in catalog if c[2] in cat.REFRESHABLE_TYPES
              and (c[1] is None or "staging" not in c[1].lower())]
    same(cat.candidate_items(cat.build_catalog(spark_rows_)), picked)
    defs = {r["job_name"].lower() for r in rows(base, "refresh_jobs")}
    same(cat.registered_items(cat.build_catalog(spark_rows_), t.refresh_jobs),
         [(c[0], c[5], int(c[5] is not None and c[5].lower() in defs)) for c in catalog])


def test_resolve_item_names(spark, base):
    t = TableSet(spark, base)
    listing = ref.listing_rows(rows(base, "landed_payloads"))
    same(cat.resolve_item_names(t.refresh_jobs, cat.listing_rows(t.landed_payloads)),
         ref.resolve_item_names(rows(base, "refresh_jobs"), listing))


def test_datasource_instances_and_descriptions(spark, base):
    t = TableSet(spark, base)
    instances = lin.datasource_instances(lin.scans(t.landed_payloads))
    expected = ref.datasource_instances(rows(base, "landed_payloads"))
    got = {(r["payload_id"], r["datasource_id"]): (r["datasource_type"], r["is_misconfigured"],
                                                  r["connection_details"])
           for r in instances.collect()}
    assert got == expected
    same(lin.datasource_descriptions(instances),
         [(k[0], k[1]) + ref.describe(v[0], v[2]) for k, v in expected.items()])


def test_scan_usages_and_lineage(spark, base):
    t = TableSet(spark, base)
    payload_rows = rows(base, "landed_payloads")
    scans = lin.scans(t.landed_payloads)
    same(lin.scan_usages(scans), ref.scan_usages(payload_rows))
    catalog = cat.build_catalog(cat.listing_rows(t.landed_payloads))
    described = lin.datasource_descriptions(lin.datasource_instances(scans))
    same(lin.lineage(lin.scan_usages(scans), described, catalog),
         ref.lineage(payload_rows, ref.catalog(ref.listing_rows(payload_rows))))


def test_latest_runs(spark, base):
    t = TableSet(spark, base)
    same(obs.latest_runs(t.history_responses), ref.latest_runs(rows(base, "history_responses")))


def test_malformed_payloads(spark, base):
    t = TableSet(spark, base)
    expected = []
    for p in rows(base, "landed_payloads"):
        if ref.problem(p["body"]):
            expected.append(("landed_payloads", p["payload_id"], ref.problem(p["body"]),
                             p["landed_at"], None if p["body"] is None else len(p["body"])))
    for r in rows(base, "history_responses"):
        if ref.problem(r["body"]):
            expected.append(("history_responses", r["response_id"], ref.problem(r["body"]),
                             r["requested_at"], None if r["body"] is None else len(r["body"])))
    same(pl.malformed_payloads(t.landed_payloads, t.history_responses), expected)


def test_normalize_column_names(spark, base):
    t = TableSet(spark, base)
    keys = []
    for p in rows(base, "landed_payloads"):
        doc = ref.load(p["body"]) if p["kind"] == "scan" else None
        for inst in (doc or {}).get("datasourceInstances") or []:
            keys += list((inst or {}).get("connectionDetails") or {})
        for inst in (doc or {}).get("misconfiguredDatasourceInstances") or []:
            keys += list((inst or {}).get("connectionDetails") or {})
    raw = spark.createDataFrame([(k,) for k in keys] or [("",)], "raw_name string")
    if not keys:
        raw = raw.where(F.lit(False))
    same(cat.normalize_column_names(raw), ref.normalize_column_names(keys))


def test_column_name_rules(spark):
    raw = ["Object Id", "Growth %", "R&D", "# Port", "2024 Sales", "---", "A b", "a_b", "a b 2",
           "a_b_2", "x"]
    df = spark.createDataFrame([(k,) for k in raw], "raw_name string")
    got = {r["raw_name"]: r["column_name"] for r in cat.normalize_column_names(df).collect()}
    assert got["Object Id"] == "object_id"
    assert got["Growth %"] == "growth_pct"
    assert got["R&D"] == "r_and_d"
    assert got["# Port"] == "num_port"
    assert got["2024 Sales"] == "c_2024_sales"
    assert got["---"] == "col"
    assert got == {r: n for _, r, n in ref.normalize_column_names(raw)}
    assert len(set(got.values())) == len(raw)
