"""Jobs of the enrich stage and reports on model calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from sahifa.functions.binary import utf8_bytes
from sahifa.functions.dates import utc_date
from sahifa.functions.text import prefix_chars
from sahifa.operators import enrich as E
from sahifa.operators.quarantine import QUARANTINE, check_rejects
from sahifa.operators.wire import encode_records
from sahifa.plans.common import MESSAGE_KEY, analyzed_records, processed_articles
from sahifa.schemas import ANALYZED_SCHEMA_ID, ANALYZED_TOPIC, PROCESSED_FIELDS, PROMPT_MAX_CHARS
from sahifa.sources.tables import read_table
from sahifa.sources.topics import publish_once
from sahifa.sources.workspace import materialize, new_workspace

ANALYZED_COLUMNS = [*MESSAGE_KEY, *PROCESSED_FIELDS, "topic", "geolocations", "entities"]

# DuckDB statement of the latency report (exact ranks), over a view named model_replies.
LATENCY_QUANTILES_SQL = """
WITH r AS (SELECT model, CAST(timezone('UTC', requested_at) AS DATE) AS day, latency_ms FROM model_replies
           WHERE latency_ms IS NOT NULL),
k AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY model, day ORDER BY latency_ms) AS rn,
             COUNT(*) OVER (PARTITION BY model, day) AS n FROM r)
SELECT model, day, MIN(n) AS calls,
       MIN(CASE WHEN rn = CAST(ceil(0.5 * n) AS BIGINT) THEN latency_ms END) AS p50,
       MIN(CASE WHEN rn = CAST(ceil(0.95 * n) AS BIGINT) THEN latency_ms END) AS p95,
       MIN(CASE WHEN rn = CAST(ceil(0.99 * n) AS BIGINT) THEN latency_ms END) AS p99
FROM k GROUP BY model, day
"""


def _with_replies(spark: SparkSession, folder: str) -> DataFrame:
    articles = processed_articles(spark, folder)
    return E.attach_replies(articles, read_table(spark, folder, "model_replies"))


def enrich_from_replies(spark: SparkSession, folder: str, on_error: str = QUARANTINE) -> DataFrame:
    """Processed articles with topic, places and entities from the model's tool call.

    With ``on_error="fail"`` a message without a usable reply raises instead.
    """
    attached = _with_replies(spark, folder)
    check_rejects(attached.where(F.col("enrich_reason").isNotNull()).select(*MESSAGE_KEY, "enrich_reason"), on_error)
    return attached.where(F.col("enrich_reason").isNull()).select(*ANALYZED_COLUMNS)


def enrich_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Valid processed messages without a usable reply, with the first failing check."""
    return _with_replies(spark, folder).where(F.col("enrich_reason").isNotNull()).select(
        *MESSAGE_KEY, F.lit(E.STAGE).alias("stage"), F.col("enrich_reason").alias("reason"))


def offline_tagged(spark: SparkSession, folder: str) -> DataFrame:
    """Processed articles with dictionary tags; decoded articles are materialized once."""
    articles = processed_articles(spark, folder)
    return E.attach_dictionary_tags(articles, MESSAGE_KEY, read_table(spark, folder, "lexicon"), materialize=True)


def enrich_offline_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Dictionary topic label per processed article: most keyword hits, ties to the lowest label."""
    return offline_tagged(spark, folder).select(*MESSAGE_KEY, "label_no", "topic", "hits")


def enrich_offline_places(spark: SparkSession, folder: str) -> DataFrame:
    """Gazetteer places named in each processed article, in order of first mention."""
    return offline_tagged(spark, folder).select(*MESSAGE_KEY, "geolocations")


def enrich_offline_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Dictionary entities named in each processed article, in order of first mention."""
    return offline_tagged(spark, folder).select(*MESSAGE_KEY, "entities")


def enrich_offline_analyzed(spark: SparkSession, folder: str, topics: str | None = None) -> DataFrame:
    """Full analyzed records from the dictionary backend, with no model call, appended to the analyzed topic under ``topics``.

    Appending the same records again adds nothing.
    """
    analyzed = materialize(offline_tagged(spark, folder).select(*ANALYZED_COLUMNS), "analyzed")
    publish_once(spark, topics or new_workspace(spark, "topics"), ANALYZED_TOPIC, encode_records(analyzed, ANALYZED_SCHEMA_ID))
    return analyzed


def prompt_text(content: F.Column, max_chars: int = PROMPT_MAX_CHARS) -> F.Column:
    """The model input: the first ``max_chars`` code points of content, otherwise unchanged."""
    return prefix_chars(content, max_chars)


def prompt_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct model input, so each is sent once and its answer reused."""
    articles = processed_articles(spark, folder).withColumn("prompt", prompt_text(F.col("content")))
    return articles.groupBy(F.sha2(utf8_bytes(F.col("prompt")), 256).alias("prompt_sha256")).agg(
        F.first(F.char_length("prompt")).cast("int").alias("chars"),
        F.count(F.lit(1)).alias("articles"),
        F.min("offset").alias("first_offset"))


def reply_outcome_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per model and UTC day: calls, transport errors, usable and unusable replies."""
    replies = read_table(spark, folder, "model_replies")
    usable = F.col("error").isNull() & E.reply_fields(F.col("reply"))["reason"].isNull()
    return (replies.groupBy("model", utc_date(F.col("requested_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("calls"), F.count_if(F.col("error").isNotNull()).alias("errors"),
                 F.count_if(usable).alias("usable"))
            .withColumn("unusable", F.col("calls") - F.col("errors") - F.col("usable")))


LATENCY_ACCURACY = 10_000


def reply_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p50, p95 and p99 latency per model and UTC day (failed calls included)."""
    replies = read_table(spark, folder, "model_replies").where(F.col("latency_ms").isNotNull())
    q = F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], LATENCY_ACCURACY)
    return (replies.groupBy("model", utc_date(F.col("requested_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("calls"), q.alias("q"))
            .select("model", "day", "calls", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                    F.col("q")[2].alias("p99")))


def reply_topic_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Per model topic: how often the dictionary backend gives the same topic."""
    model = enrich_from_replies(spark, folder).select(*MESSAGE_KEY, F.col("topic").alias("model_topic"))
    offline = enrich_offline_topic(spark, folder).select(*MESSAGE_KEY, F.col("topic").alias("offline_topic"))
    joined = model.join(offline, MESSAGE_KEY)
    return (joined.groupBy("model_topic")
            .agg(F.count(F.lit(1)).alias("articles"),
                 F.count_if(F.col("model_topic") == F.col("offline_topic")).alias("agree"))
            .withColumn("rate", F.col("agree") / F.col("articles")))


HEAVY_HITTER_SUPPORT = 0.005


def entity_heavy_hitters_approx(spark: SparkSession, folder: str, support: float = HEAVY_HITTER_SUPPORT) -> DataFrame:
    """Entities named in at least ``support`` of all mentions on the analyzed topic.

    Counts are exact: a distributed grouped count with map-side partial
    aggregation needs memory per distinct entity per task only, and the total
    of all mentions is a scalar subquery, so nothing passes through one task.
    """
    records = analyzed_records(spark, folder)
    mentions = records.select(F.explode(F.array_distinct("entities")).alias("entity"))
    counts = mentions.groupBy("entity").agg(F.count(F.lit(1)).alias("approx_mentions"))
    total = counts.agg(F.sum("approx_mentions"))
    return counts.where(F.col("approx_mentions") >= total.scalar() * support)
