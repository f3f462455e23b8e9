"""Incremental streams: arrivals in parts, reruns without input, replays after a failure."""

import os
import shutil

from sahifa.plans import end_to_end, topics
from sahifa.sources import warehouse as WH
from sahifa.streaming import jobs as J
from sahifa.streaming.batches import BatchWriter


def _land(src_folder, landing, name, part, rows_filter, spark):
    df = spark.read.parquet(os.path.join(src_folder, f"{name}.parquet")).where(rows_filter)
    df.write.mode("append").parquet(os.path.join(landing, f"{name}.parquet", f"part={part}"))


def _key_rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_clean_stream_in_two_arrivals_equals_batch(spark, sf001, scratch):
    landing = os.path.join(scratch, "landing")
    out = os.path.join(scratch, "out")
    _land(sf001, landing, "topic_messages", 0, "offset % 2 = 0", spark)
    J.start_clean(spark, landing, out).awaitTermination()
    first = spark.read.parquet(os.path.join(out, "processed")).count()
    J.start_clean(spark, landing, out).awaitTermination()
    assert spark.read.parquet(os.path.join(out, "processed")).count() == first
    _land(sf001, landing, "topic_messages", 1, "offset % 2 = 1", spark)
    J.start_clean(spark, landing, out).awaitTermination()
    got = spark.read.parquet(os.path.join(out, "processed"))
    want = topics.clean_raw_topic(spark, sf001)
    cols = ["partition", "offset", "title", "content", "word_count"]
    assert _key_rows(got, cols) == _key_rows(want, cols)
    rejects = spark.read.parquet(os.path.join(out, "rejects"))
    assert _key_rows(rejects, ["offset", "reason"]) == _key_rows(topics.clean_rejects(spark, sf001), ["offset", "reason"])


def test_replayed_batch_adds_nothing(spark, scratch):
    out = os.path.join(scratch, "out")
    calls = []

    def produce(batch, batch_id):
        calls.append(batch_id)
        return {"rows": batch}

    writer = BatchWriter(out, produce)
    batch = spark.range(5)
    writer(batch, 0)
    writer(batch, 0)
    writer(batch, 1)
    assert calls == [0, 0, 1]
    assert spark.read.parquet(os.path.join(out, "rows")).count() == 10


def test_end_to_end_stream_equals_batch_with_late_duplicate(spark, sf0001, scratch):
    landing = os.path.join(scratch, "landing")
    out = os.path.join(scratch, "out")
    os.makedirs(landing)
    shutil.copy(os.path.join(sf0001, "lexicon.parquet"), landing)
    _land(sf0001, landing, "feed_responses", 0, "fetch_id % 3 = 0", spark)
    J.start_end_to_end(spark, landing, out).awaitTermination()
    _land(sf0001, landing, "feed_responses", 1, "fetch_id % 3 <> 0", spark)
    _land(sf0001, landing, "feed_responses", 2, "fetch_id % 3 = 0", spark)
    J.start_end_to_end(spark, landing, out).awaitTermination()
    J.start_end_to_end(spark, landing, out).awaitTermination()
    got = WH.read_warehouse(spark, os.path.join(out, "warehouse"))
    want = end_to_end.end_to_end_batch(spark, sf0001)
    cols = ["fetch_id", "pos", "title", "topic", "word_count"]
    assert _key_rows(got, cols) == _key_rows(want, cols)


def test_backfill_supersedes_only_its_window(spark, sf001, scratch):
    import datetime as dt
    out = os.path.join(scratch, "backfill")
    utc = dt.timezone.utc
    w1 = (dt.datetime(2026, 3, 10, tzinfo=utc), dt.datetime(2026, 3, 17, tzinfo=utc))
    w2 = (dt.datetime(2026, 3, 17, tzinfo=utc), dt.datetime(2026, 3, 24, tzinfo=utc))
    topics.run_clean_backfill(spark, sf001, out, *w1)
    topics.run_clean_backfill(spark, sf001, out, *w2)
    topics.run_clean_backfill(spark, sf001, out, *w1)
    got = topics.read_backfilled(spark, out)
    want = topics.clean_backfill_window(spark, sf001, *w1).unionByName(topics.clean_backfill_window(spark, sf001, *w2))
    cols = ["partition", "offset", "title", "word_count"]
    assert _key_rows(got, cols) == _key_rows(want, cols)


def test_ingest_stream_with_repeated_landing_equals_batch(spark, sf0001, scratch):
    from sahifa.plans import feeds
    landing = os.path.join(scratch, "landing")
    out = os.path.join(scratch, "out")
    _land(sf0001, landing, "feed_responses", 0, "fetch_id % 2 = 0", spark)
    J.start_ingest(spark, landing, out).awaitTermination()
    _land(sf0001, landing, "feed_responses", 1, "true", spark)
    J.start_ingest(spark, landing, out).awaitTermination()
    J.start_ingest(spark, landing, out).awaitTermination()
    got = spark.read.parquet(os.path.join(out, "raw_articles"))
    want = feeds.ingest_raw_articles(spark, sf0001)
    cols = ["fetch_id", "pos", "title", "content", "url"]
    assert _key_rows(got, cols) == _key_rows(want, cols)
    framed = spark.read.parquet(os.path.join(out, "topics", "news.articles.raw"))
    assert framed.count() == want.count()


def test_windowed_stream_equals_batch_aggregation(spark, sf001):
    from pyspark.sql import functions as F
    from sahifa.streaming import queries
    from sahifa.operators.clean import clean_articles
    from sahifa.plans.common import decoded_raw
    got = queries.source_hourly_volume_stream(spark, sf001)
    dec = decoded_raw(spark, sf001).where(F.col("reject_reason").isNull())
    want = (clean_articles(dec).groupBy(F.window("timestamp", "1 hour").start.alias("window_start"), "source")
            .agg(F.count(F.lit(1)).alias("articles"), F.sum("word_count").alias("words")))
    cols = ["window_start", "source", "articles", "words"]
    assert _key_rows(got, cols) == _key_rows(want, cols)


def test_backlog_in_bounded_micro_batches(spark, sf0001, scratch):
    landing = os.path.join(scratch, "landing")
    out = os.path.join(scratch, "out")
    os.makedirs(landing)
    shutil.copy(os.path.join(sf0001, "lexicon.parquet"), landing)
    for part, cond in enumerate(["fetch_id % 3 = 0", "fetch_id % 3 = 1", "fetch_id % 3 = 2 OR fetch_id % 5 = 0"]):
        _land(sf0001, landing, "feed_responses", part, cond, spark)
    q = J.start_end_to_end(spark, landing, out, J.Trigger(once=True, max_files=1))
    q.awaitTermination()
    assert len(os.listdir(os.path.join(out, "warehouse"))) >= 3
    got = WH.read_warehouse(spark, os.path.join(out, "warehouse"))
    want = end_to_end.end_to_end_batch(spark, sf0001)
    cols = ["fetch_id", "pos", "title", "topic", "word_count"]
    assert _key_rows(got, cols) == _key_rows(want, cols)


def test_batch_stage_jobs_publish_once(spark, sf0001, scratch):
    from sahifa.plans import feeds, jobs
    out = os.path.join(scratch, "jobs")
    first = jobs.run_clean(spark, sf0001, os.path.join(out, "clean"))
    again = jobs.run_clean(spark, sf0001, os.path.join(out, "clean"))
    assert first["clean.out"] == topics.clean_raw_topic(spark, sf0001).count() and again == first
    framed = spark.read.parquet(os.path.join(out, "clean", "topics", "news.articles.processed"))
    assert framed.count() == first["clean.out"]
    counts = jobs.run_end_to_end(spark, sf0001, os.path.join(out, "e2e"))
    assert counts["ingest.out"] == feeds.ingest_raw_articles(spark, sf0001).count() == counts["enrich.out"]
    enrich = jobs.run_enrich(spark, sf0001, os.path.join(out, "enrich"))
    assert enrich["enrich.out"] + enrich["enrich.rejected"] > 0


def test_micro_batch_is_held_outside_memory_and_removed(spark, scratch):
    tables = []

    def produce(batch, batch_id):
        tables.append(batch.inputFiles()[0])
        assert not batch.storageLevel.useMemory
        return {"even": batch.where("id % 2 = 0"), "odd": batch.where("id % 2 = 1")}

    BatchWriter(os.path.join(scratch, "out"), produce)(spark.range(5), 0)
    assert spark.read.parquet(os.path.join(scratch, "out", "even")).count() == 3
    assert not os.path.exists(tables[0].removeprefix("file://"))


def test_polls_of_earlier_micro_batches_are_left_out_in_replays_too(spark, scratch):
    polls = lambda *ids: spark.createDataFrame([(i, "[]") for i in ids], "fetch_id long, body string")
    left = lambda batch, n: sorted((r.fetch_id for r in J.new_polls(batch, scratch, n).collect()), key=str)
    assert left(polls(1, 2, None), 0) == [1, 2, None]
    assert left(polls(2, 3, None), 1) == [3]
    assert left(polls(2, 3, None), 1) == [3]
    assert left(polls(1, 2, None), 0) == [1, 2, None]
