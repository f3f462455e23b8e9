"""Runs that follow each other: loads, consumers and producers take each message once."""

import os

import pytest
from pyspark.sql import functions as F

from sahifa.plans import enrichment, loads, steps, warehouse as reports
from sahifa.sources import topics, warehouse
from sahifa.sources.ledger import Ledger
from sahifa.sources.workspace import join


def log(spark, *ends):
    """A made-up log of topic ``t`` with offsets 0 to the end given for each partition."""
    rows = [("t", p, o) for p, end in enumerate(ends) for o in range(end)]
    return spark.createDataFrame(rows, "topic string, partition int, offset long")


def offsets(claim):
    return sorted((r.partition, r.offset) for r in claim.messages.collect())


def test_claims_follow_each_other_and_survive_a_failure(spark, scratch):
    first = Ledger(spark, scratch).claim(log(spark, 3, 1), number=7)
    assert (first.number, offsets(first)) == (7, [(0, 0), (0, 1), (0, 2), (1, 0)])
    again = Ledger(spark, scratch).claim(log(spark, 5, 1, 2), number=9)  # the first run has failed, and more has arrived
    assert (again.entry, again.number, offsets(again)) == (first.entry, 7, offsets(first))
    Ledger(spark, scratch).finish(again)
    second = Ledger(spark, scratch).claim(log(spark, 5, 1, 2), number=9)
    assert (second.number, offsets(second)) == (9, [(0, 3), (0, 4), (2, 0), (2, 1)])
    Ledger(spark, scratch).finish(second)
    assert Ledger(spark, scratch).claim(log(spark, 5, 1, 2)) is None
    assert Ledger(spark, scratch).claim(log(spark, 5)) is None


@pytest.fixture()
def growing(spark, sf0001, scratch):
    """A folder with the landed tables whose topics end at an earlier time, and a function that lets the rest arrive."""
    os.symlink(os.path.join(sf0001, "article_store.parquet"), os.path.join(scratch, "article_store.parquet"))
    messages = spark.read.parquet(os.path.join(sf0001, "topic_messages.parquet"))
    middle = messages.groupBy("topic", "partition").agg(F.floor((F.min("offset") + F.max("offset")) / 2).alias("middle"))
    early = F.col("offset") <= F.col("middle")
    split = messages.join(F.broadcast(middle), ["topic", "partition"])
    path = os.path.join(scratch, "topic_messages.parquet")
    split.where(early).select(*messages.columns).write.parquet(path)
    return scratch, lambda: split.where(~early).select(*messages.columns).write.mode("append").parquet(path)


def test_each_load_adds_exactly_the_new_records(spark, growing, sf0001):
    folder, arrive = growing
    table = join(folder, "loaded")
    landed = spark.read.parquet(os.path.join(folder, "article_store.parquet"))
    count = lambda of: loads.as_records(spark.read.parquet(os.path.join(of, "topic_messages.parquet")).where(F.col("topic").isin(*loads.LOADED_TOPICS))).count()
    early, everything = count(folder), count(sf0001)
    assert loads.warehouse_load(spark, folder, table).count() == landed.count() + early
    arrive()
    for _ in range(2):
        found = loads.warehouse_load(spark, folder, table)
        assert found.count() == landed.count() + everything and 0 < early < everything
    last = landed.agg(F.max("batch_id")).first()[0]
    assert {r.batch_id for r in found.select("batch_id").distinct().collect() if r.batch_id > last} == {last + 1, last + 2}


def test_a_changed_column_type_fails_before_anything_is_written(spark, growing):
    folder, _ = growing
    landed = spark.read.parquet(os.path.join(folder, "article_store.parquet")).withColumn("word_count", F.col("word_count").cast("string"))
    messages = spark.read.parquet(os.path.join(folder, "topic_messages.parquet")).where(F.col("topic").isin(*loads.LOADED_TOPICS))
    with pytest.raises(ValueError, match="word_count"):
        loads.load_new_messages(messages, join(folder, "loaded"), landed)
    assert not os.path.exists(join(folder, "loaded"))


def test_named_consumers_resume(spark, growing, sf0001):
    folder, arrive = growing
    raw = lambda of: spark.read.parquet(os.path.join(of, "topic_messages.parquet")).where("topic = 'news.articles.raw'").count()
    positions = join(folder, "positions")
    first = steps.topic_consume(spark, folder, "search", positions).count()
    assert first == raw(folder) and steps.topic_consume(spark, folder, "search", positions).count() == 0
    arrive()
    assert steps.topic_consume(spark, folder, "search", positions).count() == raw(sf0001) - first > 0
    assert steps.topic_consume(spark, folder, "archive", positions).count() == raw(sf0001)


def test_publishing_again_appends_nothing(spark, sf0001, scratch):
    first = steps.topic_publish(spark, sf0001, scratch).count()
    assert first > 0 and steps.topic_publish(spark, sf0001, scratch).count() == first


def test_a_batch_whose_write_failed_keeps_its_number(spark, scratch, monkeypatch):
    rows = lambda *x: spark.createDataFrame([(bytes([k]),) for k in x], "value binary")
    append = topics.append_topic
    monkeypatch.setattr(topics, "append_topic", lambda *_: (_ for _ in ()).throw(OSError("made up for the test")))
    with pytest.raises(OSError):
        topics.publish_once(spark, scratch, "t", rows(1, 2))
    monkeypatch.setattr(topics, "append_topic", append)
    assert topics.publish_once(spark, scratch, "t", rows(3)) and topics.publish_once(spark, scratch, "t", rows(2, 1))
    assert not topics.publish_once(spark, scratch, "t", rows(1, 2)) and not topics.publish_once(spark, scratch, "t", rows(3))
    found = topics.read_topic(spark, scratch, "t").collect()
    assert sorted(bytes(r.value) for r in found) == [b"\x01", b"\x02", b"\x03"] and len({(r.partition, r.offset) for r in found}) == 3


def test_the_schema_log_grows_with_new_columns_alone(spark, scratch):
    table = join(scratch, "store")
    for k, row in enumerate([{"a": 1}, {"a": 2}, {"a": 3, "b": "x"}]):
        warehouse.load_batch(spark, table, spark.createDataFrame([row]), batch_id=k)
    assert sorted(x for x in os.listdir(join(table, "_schemas")) if x[0] not in "._") == ["version=0", "version=1"]
    assert sorted((r.a, r.b, r.batch_id) for r in warehouse.read_warehouse(spark, table).collect()) == [(1, None, 0), (2, None, 1), (3, "x", 2)]


@pytest.mark.parametrize("job", [enrichment.enrich_offline_analyzed, reports.republish_store_to_topic])
def test_analyzed_records_are_appended_once(spark, sf0001, scratch, job):
    for _ in range(2):
        rows = job(spark, sf0001, scratch).count()
        assert topics.read_topic(spark, scratch, "news.articles.analyzed").count() == rows > 0


class Flaky:
    """A made-up model that notes every call in a folder and fails for prompts marked so until a file says it has recovered."""

    def __init__(self, folder):
        self.folder = folder

    def __call__(self, row):
        with open(os.path.join(self.folder, "calls"), "a") as file:
            file.write(row["prompt_sha256"] + "\n")
        if row["request"] == "hard" and not os.path.exists(os.path.join(self.folder, "recovered")):
            raise OSError("made up for the test")
        return "answer"


def test_only_framed_values_are_written_before_publishing(spark, sf0001, monkeypatch):
    written = []
    monkeypatch.setattr(steps, "materialize", lambda df, name: written.append(df.columns) or df)
    steps.topic_publish(spark, sf0001)
    assert written == [["value"]]
