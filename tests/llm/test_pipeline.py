"""Each stage of the pipeline on rows made up for the test, with columns that it could mix up with its own."""

import os

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.conftest import DATA_ROOT

BASE = os.path.join(DATA_ROOT, "sf0.01")
STAGES = dict(corpus_pipeline.STAGES)
SCHEMA = "doc_id long, text string, row_key string, removed_words int, cut long, ids string, id int"
PASSAGE = " ".join(f"x{k} of many" for k in range(30))


def documents(spark, texts):
    return spark.createDataFrame([(k, text, "own", 5, k, "mine", 6) for k, text in texts], SCHEMA)


@pytest.mark.parametrize("name", [name for name in STAGES if name != "encoding"])
def test_clean_rows_come_back_unchanged(spark, name):
    docs = documents(spark, [(1, "A short text about bread."), (2, None), (3, ""), (None, "About bread, without a number."),
                             (5, PASSAGE)])
    found = STAGES[name](spark, docs, BASE)
    assert found.columns == docs.columns
    assert sorted(found.collect(), key=str) == sorted(docs.collect(), key=str)
    assert STAGES[name](spark, docs.where("false"), BASE).collect() == []


def test_what_the_stages_remove(spark):
    item = next(t for t in pq.read_table(f"{BASE}/benchmark.parquet")["text"].to_pylist() if t and len(t.split()) > 15)
    docs = documents(spark, [(1, PASSAGE), (2, f"{PASSAGE} again"), (2, f"{PASSAGE} again"), (3, f"Look: {item}"),
                             (4, f"A text of its own.\n{PASSAGE}")])
    cleaned = {r.doc_id: r.text for r in STAGES["line dedup"](spark, docs, BASE).collect()}
    assert cleaned[1] == PASSAGE and cleaned[4] == "A text of its own." and PASSAGE not in cleaned.get(2, "")
    assert sorted(r.doc_id for r in STAGES["near duplicates"](spark, docs, BASE).collect()) == [1, 3]
    assert sorted(r.doc_id for r in STAGES["decontamination"](spark, docs, BASE).collect()) == [1, 2, 2, 4]
    encoded = STAGES["encoding"](spark, docs, BASE).collect()
    assert len(encoded) == 5 and all(r.n_tokens == len(r.ids) > 0 for r in encoded)
