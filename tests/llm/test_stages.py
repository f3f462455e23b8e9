"""Each stage of the corpus pipeline alone, on tables with odd columns and without rows."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.test_corpus import words

KEEPING = corpus_pipeline.STAGES[:-1]
COLUMNS = "doc_id long, text string, source string, toxicity string, n_lines int, n_removed string, score double"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labels and benchmark items that are made up for the test."""
    root = str(tmp_path_factory.mktemp("tables"))
    labels = [(k, int(k % 4 == 0)) for k in range(80)] + [(None, 1), (3, None)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(os.path.join(root, "labels.parquet"))
    spark.createDataFrame([(1, " ".join(words(15, 900))), (2, None), (3, "")], "item_id long, text string").write.parquet(os.path.join(root, "benchmark.parquet"))
    return root


@pytest.fixture(scope="module")
def rows():
    out = []
    for k in range(80):
        text = " ".join(words(30, k) + ["zonk"] * (k % 4 == 0)) + "\nread more here"
        out.append((k, text, f"site{k % 20}", f"own {k}", k, "kept", k / 2))
    leak = " ".join(words(10, 901) + words(15, 900) + words(10, 902))
    return out + [(80, out[1][1], "site1", None, None, None, None), (81, leak, None, None, None, None, None),
                  (82, None, "site2", "x", 1, "y", 0.0), (83, "", "site3", "x", 1, "y", 0.0)]


def ids(df):
    return {r.doc_id for r in df.select("doc_id").collect()}


def test_stages_decide_and_leave_other_columns_alone(spark, folder, rows):
    docs = spark.createDataFrame(rows, COLUMNS)
    others = [c for c in docs.columns if c != "text"]
    before = {r.doc_id: tuple(r) for r in docs.select(*others).collect()}
    found = {name: stage(spark, docs, folder) for name, stage in KEEPING}
    for df in found.values():
        assert df.columns == docs.columns and df.schema.simpleString() == docs.schema.simpleString()
        assert all(tuple(r) == before[r.doc_id] for r in df.select(*others).collect())
    everything = set(before)
    assert ids(found["toxicity"]) == {k for k in everything if k % 4 or k >= 80}
    assert ids(found["line dedup"]) == everything
    assert found["line dedup"].where(F.col("text").contains("read more here")).count() == 0
    gone = everything - ids(found["near duplicates"])
    assert len(gone) == 1 and gone < {1, 80}
    assert ids(found["decontamination"]) == everything - {81}


def test_stages_take_empty_tables(spark, folder):
    docs = spark.createDataFrame([], COLUMNS)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0, name
