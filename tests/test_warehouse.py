"""Warehouse loads: creation, widening, type changes and replay."""

import os

import pytest
from pyspark.sql import functions as F

from sahifa.sources import warehouse as WH


def test_create_widen_and_refuse(spark, scratch):
    table = os.path.join(scratch, "store")
    processed = spark.createDataFrame([("a", 1, True)], "title string, word_count int, processed boolean")
    assert WH.load_batch(spark, table, processed) == 0
    analyzed = spark.createDataFrame([("b", 2, True, "t", ["g"], [])],
                                     "title string, word_count int, processed boolean, topic string, "
                                     "geolocations array<string>, entities array<string>")
    assert WH.load_batch(spark, table, analyzed) == 1
    rows = {r["title"]: r for r in WH.read_warehouse(spark, table).collect()}
    assert rows["a"]["topic"] is None and rows["a"]["geolocations"] is None
    assert rows["b"]["topic"] == "t" and rows["b"]["batch_id"] == 1
    changed = spark.createDataFrame([("c", "two")], "title string, word_count string")
    with pytest.raises(ValueError):
        WH.load_batch(spark, table, changed)
    assert WH.read_warehouse(spark, table).count() == 2


def test_replayed_batch_is_written_once(spark, scratch):
    table = os.path.join(scratch, "store")
    rows = spark.createDataFrame([("a",), ("a",)], "title string")
    WH.load_batch(spark, table, rows, batch_id=7)
    WH.load_batch(spark, table, rows, batch_id=7)
    got = WH.read_warehouse(spark, table)
    assert got.count() == 2 and got.select(F.max("batch_id")).first()[0] == 7


def test_load_after_an_uncommitted_attempt(spark, scratch):
    table = os.path.join(scratch, "store")
    # Leftovers of a write that died before its commit: only hidden temporary files.
    os.makedirs(os.path.join(table, "batch_id=3", "_temporary", "0"))
    rows = spark.createDataFrame([("a",), ("b",)], "title string")
    WH.load_batch(spark, table, rows, batch_id=3)
    WH.load_batch(spark, table, rows, batch_id=3)
    assert WH.read_warehouse(spark, table).count() == 2
