"""Snapshots, batch outputs and appends keep what they did not write."""

import os
import tempfile

from runledger import schemas
from runledger.operators import catalog as cat
from runledger.plans import landing
from runledger.sources.tables import TableSet
from tests.conftest import sf_dir


def fresh() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_empty_harvest_keeps_previous_catalog(spark):
    t = TableSet(spark, sf_dir("sf0.01"))
    root = os.path.join(fresh(), "catalog")
    first = landing.load_catalog(spark, t.landed_payloads, root)
    assert first.count() > 0
    nothing = t.landed_payloads.where("false")
    kept = landing.load_catalog(spark, nothing, root)
    assert kept.count() == first.count()
    assert sorted(kept.collect()) == sorted(first.collect())


def test_empty_lineage_is_published_typed(spark):
    t = TableSet(spark, sf_dir("sf0.01"))
    root = os.path.join(fresh(), "lineage")
    catalog = cat.build_catalog(cat.listing_rows(t.landed_payloads))
    full = landing.load_lineage(spark, t.landed_payloads, catalog, root)
    assert full.count() > 0
    empty = landing.load_lineage(spark, t.landed_payloads.where("false"), catalog, root)
    assert empty.count() == 0
    assert empty.schema == schemas.JOB_SOURCES
