"""Writes that are repeated after a failure, and text that only looks like JSON."""

import os

from pyspark.sql import functions as F

from sahifa.functions.json import whole_json
from sahifa.operators.components import connected_components
from sahifa.plans import jobs, loads
from sahifa.sources.workspace import join, write_once


def test_a_retry_after_files_appeared_adds_nothing(spark, scratch):
    path = join(scratch, "rows", "batch_id=0")
    assert write_once(spark.range(5), path)
    os.remove(os.path.join(path, "_SUCCESS"))
    assert not write_once(spark.range(5), path)
    assert spark.read.parquet(os.path.join(scratch, "rows")).count() == 5


def test_an_attempt_that_died_is_not_read(spark, scratch):
    spark.range(3).write.parquet(join(scratch, "rows", "_attempt-batch_id-0-x"))
    assert write_once(spark.range(5), join(scratch, "rows", "batch_id=0"))
    assert spark.read.parquet(join(scratch, "rows")).count() == 5


def test_a_replayed_warehouse_load_adds_nothing(spark, sf0001, scratch):
    table = join(scratch, "store")
    landed = spark.read.parquet(os.path.join(sf0001, "article_store.parquet")).count()
    messages = spark.read.parquet(os.path.join(sf0001, "topic_messages.parquet")).where(F.col("topic").isin(*loads.LOADED_TOPICS))
    first = loads.warehouse_load(spark, sf0001, table).count()
    assert loads.warehouse_load(spark, sf0001, table).count() == first == landed + loads.as_records(messages).count()


def test_stages_in_one_folder_keep_their_rejects(spark, sf0001, scratch):
    counts = jobs.run_clean(spark, sf0001, scratch) | jobs.run_enrich(spark, sf0001, scratch)
    for stage in ("clean", "enrich"):
        assert spark.read.parquet(join(scratch, f"{stage}_rejects")).count() == counts[f"{stage}.rejected"]


def test_json_is_valid_to_its_end(spark):
    good = ['[{"title": "a"}]', "null", "{}", " 12 ", '{"a": [1, 2]}']
    bad = ['[{"title": "a"}]<html>', '{"a": 1} Hope this helps', "[1]]", "1, 2", "", "[1", None]
    rows = spark.createDataFrame([(x,) for x in good + bad], "text string")
    assert [r[0] for r in rows.select(whole_json(F.col("text")).isNotNull()).collect()] == [True] * len(good) + [False] * len(bad)


def test_a_long_chain_is_one_component(spark):
    chain = spark.range(300).select("id", (F.col("id") + 1).alias("next"))
    found = connected_components(chain, "id", "next").collect()
    assert len(found) == 301 and {r.component for r in found} == {0}


def test_tables_are_written_compactly(spark, scratch):
    write_once(spark.range(3), join(scratch, "rows"))
    assert all(name.endswith(".zstd.parquet") for name in os.listdir(join(scratch, "rows")) if name.startswith("part-"))
