"""Tables and counts that are kept up to date as batches arrive."""

import datetime as dt
import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from sahifa.plans import end_to_end, feeds, topics, warehouse
from sahifa.sources import current
from sahifa.streaming import jobs
from tests.test_streaming import _key_rows, _land


def _newest(rows):
    """Plain form of the article upsert over ingested rows."""
    best = {}
    for r in rows:
        key, rank = (r.source, r.url), (r.requested_at, r.fetch_id, -r.pos)
        if r.url and (key not in best or rank > best[key][0]):
            best[key] = (rank, r.title)
    return sorted((*key, title) for key, (_, title) in best.items())


def test_articles_stay_current_as_polls_land(spark, sf0001, scratch):
    landing, table = os.path.join(scratch, "landing"), os.path.join(scratch, "articles")
    _land(sf0001, landing, "feed_responses", 0, "fetch_id % 3 = 0", spark)
    first = feeds.raw_article_upsert_latest(spark, landing, table).count()
    _land(sf0001, landing, "feed_responses", 1, "fetch_id % 3 <> 0", spark)
    want = _newest(feeds.raw_rows(spark, sf0001).collect())
    cols = ["source", "url", "title"]
    assert first < len(want)
    for _ in range(2):
        assert _key_rows(feeds.raw_article_upsert_latest(spark, landing, table), cols) == want
    assert sorted(os.listdir(os.path.join(table, "rows"))) == ["part=0", "part=1"]


def test_a_failed_merge_is_done_again_and_parts_are_joined(spark, scratch, monkeypatch):
    latest = lambda rows: rows.groupBy("key").agg(F.max("value").alias("value"))
    take = lambda rows: rows.select("key", "value")
    source = lambda n: spark.range(n).select((F.col("id") % 3).alias("key"), F.col("id").alias("value"), F.when(F.col("id") > 0, F.col("id")).alias("load"))
    monkeypatch.setattr(current, "PARTS", 2)
    real, written = current.write_once, []

    def failing(df, path):
        if "batches" in path and not written:
            written.append(path)
            raise RuntimeError("lost")
        return real(df, path)

    monkeypatch.setattr(current, "write_once", failing)
    with pytest.raises(RuntimeError):
        current.merge_new(source(4), "load", scratch, take, latest)
    for n in (4, 6, 9, 9):
        assert current.merge_new(source(n), "load", scratch, take, latest)  # the row without a load is merged every time
        got = {r.key: r.value for r in current.read_current(spark, scratch, latest).collect()}
        assert got == {k: max(range(k, n, 3)) for k in range(3)}
    assert os.listdir(os.path.join(scratch, "joined"))


def test_the_warehouse_stays_current(spark, sf001, scratch):
    store = [r for r in warehouse.store(spark, sf001).collect() if r.url]
    want = {}
    for r in store:
        rank = (r.loaded_at, r.batch_id, r.topic is not None, r.title or "", r.content or "")
        want[r.source, r.url] = max(want.get((r.source, r.url), rank), rank)
    for _ in range(2):
        got = warehouse.warehouse_latest_by_url(spark, sf001, os.path.join(scratch, "store")).collect()
        assert {(r.source, r.url): (r.loaded_at, r.batch_id, r.topic is not None, r.title or "", r.content or "") for r in got} == want
        assert len(got) == len(want)


def test_overlapping_backfills_give_each_message_once(spark, sf001, scratch):
    day = lambda n: dt.datetime(2026, 3, n, tzinfo=dt.timezone.utc)
    for window in ((day(10), day(17)), (day(14), day(20)), (day(12), day(15))):
        topics.run_clean_backfill(spark, sf001, scratch, *window)
    cols = ["partition", "offset", "title"]
    assert _key_rows(topics.read_backfilled(spark, scratch), cols) == _key_rows(topics.clean_backfill_window(spark, sf001, day(10), day(20)), cols)


def test_counts_of_micro_batches_add_up_after_a_retry(spark, sf0001, scratch, monkeypatch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    spark.read.parquet(os.path.join(sf0001, "lexicon.parquet")).write.parquet(os.path.join(landing, "lexicon.parquet"))
    _land(sf0001, landing, "feed_responses", 0, "fetch_id % 3 = 0", spark)
    real = jobs._publish_counts

    def lost(*args):
        real(*args)
        raise RuntimeError("lost before progress was recorded")

    monkeypatch.setattr(jobs, "_publish_counts", lost)
    with pytest.raises(StreamingQueryException):
        jobs.start_end_to_end(spark, landing, out).awaitTermination()
    monkeypatch.setattr(jobs, "_publish_counts", real)
    jobs.start_end_to_end(spark, landing, out).awaitTermination()
    _land(sf0001, landing, "feed_responses", 1, "fetch_id % 3 <> 0", spark)
    jobs.start_end_to_end(spark, landing, out).awaitTermination()
    counts = spark.read.parquet(os.path.join(out, "counts"))
    assert counts.select("batch_id").distinct().count() == 2
    total = counts.groupBy("stage", "outcome").agg(F.sum("rows").alias("rows"))
    cols = ["stage", "outcome", "rows"]
    assert _key_rows(total, cols) == _key_rows(end_to_end.stage_counts(spark, sf0001), cols)


def test_the_first_merge_takes_all_rows_without_a_join(spark, scratch):
    plans = []

    def rows_of(rows):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return rows

    rows = lambda *ids: spark.createDataFrame([(i, "a") for i in ids], "poll long, url string")
    for polls in (rows(1, 2), rows(1, 2, 3)):
        assert current.merge_new(polls, "poll", scratch, rows_of, lambda df: df)
    assert ["Join" in plan for plan in plans] == [False, True]
    assert sorted(r.poll for r in current.read_current(spark, scratch, lambda df: df).collect()) == [1, 2, 3]
