"""The topic classifier: which articles it learns from, and how often it is right about the others."""

import os

from pyspark.sql import functions as F

from sahifa.plans import classify
from sahifa.plans.warehouse import ARTICLE, store


def test_the_first_half_is_counted_by_time_then_source_then_url(spark):
    # Five of eleven rows learn; the border falls among rows of one load.
    rows = [("2026-01-01", "b", "1"), ("2026-01-01", "a", "2"), ("2026-01-03", "a", "9"), ("2026-01-05", "a", "1")]
    rows += [("2026-01-02", s, u) for s in ("x", "y") for u in ("1", "2", "3")] + [("2026-01-09", "a", "5")]
    table = spark.createDataFrame(rows, "day string, source string, url string").withColumn("first_loaded", F.to_timestamp("day"))
    found = {(r.day, r.source, r.url) for r in classify.earlier_half(table).where("learns").collect()}
    assert found == set(sorted(rows)[:5])
    assert classify.earlier_half(table.limit(0)).count() == 0
    assert [r.learns for r in classify.earlier_half(table.limit(1)).collect()] == [False]


def test_predictions_for_the_later_half_are_right(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    found = classify.topic_classifier(spark, folder)
    labels = classify.topic_labels(spark.read.parquet(os.path.join(folder, "lexicon.parquet")))
    examples = classify.labelled_examples(store(spark, folder), labels)
    checked = found.join(examples.select(*ARTICLE, F.col("label_no").alias("truth")), ARTICLE).agg(
        F.count("truth"), F.avg((F.col("label_no") == F.col("truth")).cast("int"))).first()
    total = examples.count()
    assert checked[0] == found.count() == total - total // 2 and checked[1] >= 0.85
