"""Jobs that check and repair the pipeline: polling, model calls, loads and missing enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from sahifa.functions.binary import avro_record, utf8_bytes
from sahifa.functions.dates import utc_date
from sahifa.operators import enrich as E
from sahifa.plans.common import MESSAGE_KEY, processed_articles
from sahifa.plans.enrichment import prompt_text
from sahifa.plans.loads import records_for_load
from sahifa.schemas import AVRO_FIELD_TYPES, PROCESSED_SCHEMA_ID, WAREHOUSE_COLUMNS
from sahifa.sources.tables import read_table
from sahifa.sources.workspace import is_published, join, new_workspace, write_once

# DuckDB statement of the poll spacing report, over views named feed_catalogue and feed_responses.
POLL_SPACING_SQL = """
WITH p AS (SELECT DISTINCT fetch_id, source, requested_at FROM feed_responses),
g AS (SELECT source, (epoch_us(requested_at) - lag(epoch_us(requested_at)) OVER (PARTITION BY source ORDER BY requested_at)) / 1e6 AS gap FROM p)
SELECT c.source, c.poll_minutes, COUNT(gap) AS intervals, AVG(gap) AS mean_interval_seconds,
       AVG(abs(gap - 60 * c.poll_minutes)) AS mean_drift_seconds, MAX(abs(gap - 60 * c.poll_minutes)) AS max_drift_seconds
FROM feed_catalogue c LEFT JOIN g ON g.source = c.source GROUP BY c.source, c.poll_minutes
"""


def poll_interval_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far the spacing of each feed's polls strays from its ``poll_minutes``.

    Spacing is taken within each day of a feed and then between the ends of its days, so no task
    sorts the whole history of a busy feed.
    """
    polls = read_table(spark, folder, "feed_responses").groupBy("fetch_id").agg(
        F.first("source").alias("source"), F.unix_micros(F.first("requested_at")).alias("at"))
    polls = polls.withColumn("day", utc_date(F.timestamp_micros("at")))
    within = polls.select("source", (F.col("at") - F.lag("at").over(Window.partitionBy("source", "day").orderBy("at"))).alias("gap"))
    days = polls.groupBy("source", "day").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    between = days.select("source", (F.col("first") - F.lag("last").over(Window.partitionBy("source").orderBy("day"))).alias("gap"))
    gaps = within.unionByName(between).where("gap is not null")
    feeds = read_table(spark, folder, "feed_catalogue").select("source", "poll_minutes")
    drift = F.abs(F.col("gap") - F.col("poll_minutes").cast("long") * 60_000_000)
    return feeds.join(gaps, "source", "left").groupBy("source", "poll_minutes").agg(
        F.count("gap").alias("intervals"), (F.avg("gap") / 1e6).alias("mean_interval_seconds"),
        (F.avg(drift) / 1e6).alias("mean_drift_seconds"), (F.max(drift) / 1e6).alias("max_drift_seconds"))


def model_retry_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct prompts without any usable answer, with the calls already spent on them."""
    replies = read_table(spark, folder, "model_replies")
    calls = replies.groupBy(*MESSAGE_KEY).agg(F.count(F.lit(1)).alias("calls"), F.max("requested_at").alias("last_call"))
    answered = E.attach_replies(processed_articles(spark, folder), replies).select(
        *MESSAGE_KEY, prompt_text(F.col("content")).alias("prompt"), F.col("enrich_reason").isNull().alias("answered"))
    prompts = answered.join(calls, MESSAGE_KEY, "left").groupBy(F.sha2(utf8_bytes(F.col("prompt")), 256).alias("prompt_sha256")).agg(
        F.first("prompt").alias("prompt"), F.count(F.lit(1)).alias("messages"),
        F.coalesce(F.sum("calls"), F.lit(0)).alias("calls"), F.max("last_call").alias("last_call"), F.bool_or("answered").alias("answered"))
    return prompts.where("not answered").drop("answered")


def warehouse_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Records sent on the topics against those in the warehouse: lost, repeated or never sent.

    Records are matched by a digest of their encoded fields, so no article text is shuffled.
    """
    def digests(rows: DataFrame, sent: int) -> DataFrame:
        record = avro_record(AVRO_FIELD_TYPES[PROCESSED_SCHEMA_ID])
        return rows.select(F.sha2(record, 256).alias("record_sha256"), "source", "url", F.lit(sent).alias("sent"))

    both = digests(records_for_load(spark, folder), 1).unionByName(digests(read_table(spark, folder, "article_store"), 0))
    counts = both.groupBy("record_sha256").agg(
        F.first("source").alias("source"), F.first("url").alias("url"), F.sum("sent").alias("sent"), F.sum(1 - F.col("sent")).alias("loaded"))
    status = (F.when(F.col("sent") == 0, "not_on_topic").when(F.col("loaded") < F.col("sent"), "missing")
              .when(F.col("loaded") > F.col("sent"), "repeated").otherwise("ok"))
    return counts.withColumn("status", status)


def fill_enrichment(rows: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``rows`` with each null among topic, places and entities filled from the dictionary.

    Each distinct content is tagged once.  Values that aren't null stay as they are.
    """
    rows = rows.withColumn("content_digest", F.sha2(utf8_bytes(F.col("content")), 256))
    tags = E.dictionary_tags(rows.select("content_digest", "content").dropDuplicates(["content_digest"]), ["content_digest"], lexicon)
    found = tags.select("content_digest", *[F.col(c).alias(f"found_{c}") for c in ("topic", "geolocations", "entities")])
    none = F.array().cast("array<string>")
    return rows.join(found, "content_digest", "left").withColumns({
        "topic": F.coalesce("topic", "found_topic", F.lit("")),
        "geolocations": F.coalesce("geolocations", "found_geolocations", none),
        "entities": F.coalesce("entities", "found_entities", none),
    }).select(*WAREHOUSE_COLUMNS)


def warehouse_enrich_backfill(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """The whole warehouse, with missing topics, places and entities filled from the dictionary.

    Only rows that lack a value are rewritten, to ``table``, as one part for the load batches
    since the last run.  A part appears in one step when its write has succeeded, so a failed run
    changes nothing and a rerun adds nothing; complete rows are read where they are.
    """
    if table is None:
        table = join(new_workspace(spark, "warehouse_enrich_backfill"), "article_store")
    rows = read_table(spark, folder, "article_store").select(*WAREHOUSE_COLUMNS)
    lacking = F.col("topic").isNull() | F.col("geolocations").isNull() | F.col("entities").isNull()
    last = rows.agg(F.max("batch_id")).first()[0]
    if last is None:
        return rows
    done = None
    if is_published(spark, table):
        done = spark.read.parquet(table).agg(F.max("through_batch")).first()[0]
    if done is None or done < last:
        new = rows.where(lacking) if done is None else rows.where(lacking & (F.col("batch_id") > done))
        write_once(fill_enrichment(new, read_table(spark, folder, "lexicon")), join(table, f"through_batch={last}"))
    return rows.where(~lacking).unionByName(spark.read.parquet(table).select(*WAREHOUSE_COLUMNS))
