"""Jobs over landed feed polls: ingest, quarantine, feed health and article history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from sahifa.functions.binary import avro_record, frame
from sahifa.functions.dates import parse_feed_date, utc_date, whole_seconds_between
from sahifa.operators import ingest as I
from sahifa.plans.common import ingested, raw_rows
from sahifa.schemas import AVRO_FIELD_TYPES, RAW_FIELDS, RAW_SCHEMA_ID
from sahifa.sources.current import merge_new, read_current
from sahifa.sources.tables import read_table
from sahifa.sources.workspace import new_workspace

RAW_COLUMNS = ["fetch_id", "pos", *RAW_FIELDS]

# DuckDB statement of the late-landing report, over a view named feed_responses.
LATE_POLLS_SQL = """
SELECT DISTINCT fetch_id, source, run_id, requested_at, landed_at,
       CAST(floor((epoch_us(landed_at) - epoch_us(requested_at)) / 1000000.0) AS BIGINT) AS lag_seconds
FROM feed_responses WHERE epoch_us(landed_at) - epoch_us(requested_at) > 3600000000
"""


def _polls(spark: SparkSession, folder: str) -> DataFrame:
    return I.distinct_polls(read_table(spark, folder, "feed_responses"))


def ingest_raw_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Raw article rows: unwrap bodies, map key variants, tag the feed, keep the first 30."""
    return raw_rows(spark, folder).select(*RAW_COLUMNS)


def ingest_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined responses (``pos`` null) and items, with the first failing check."""
    return ingested(spark, folder)[1].select("fetch_id", "pos", "stage", "reason", "payload")


def feed_item_explode(spark: SparkSession, folder: str) -> DataFrame:
    """Every element of every usable body, all positions, before mapping or caps."""
    items = I.explode_items(I.parse_envelope(_polls(spark, folder)))
    return items.select(
        "fetch_id", "source", "requested_at", F.col("pos").cast("int").alias("pos"),
        F.col("n_items").cast("int").alias("n_items"),
        F.startswith(F.schema_of_variant("item"), F.lit("OBJECT")).alias("is_object"),
        F.to_json("item").alias("item"))


def feed_item_key_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Which key spelling each feed uses for title, date and image, and how often it is null."""
    items = I.explode_items(I.parse_envelope(_polls(spark, folder)))
    items = items.where(F.startswith(F.schema_of_variant("item"), F.lit("OBJECT")))
    profiles = []
    for field, keys in (("title", ("title", "headline")), ("date", ("date", "pubDate")),
                        ("image", ("image", "imageUrl"))):
        variant = F.lit("missing")
        for k in reversed(keys):
            variant = F.when(F.try_variant_get("item", f"$.{k}", "variant").isNotNull(), F.lit(k)).otherwise(variant)
        chosen = I.chosen_value(F.col("item"), keys)
        profiles.append(F.struct(F.lit(field).alias("field"), variant.alias("variant"),
                                 F.coalesce(F.is_variant_null(chosen), F.lit(False)).alias("is_null")))
    exploded = items.select("source", F.inline(F.array(*profiles)))
    return exploded.groupBy("source", "field", "variant").agg(
        F.count(F.lit(1)).alias("items"), F.count_if("is_null").alias("null_values"))


def feed_health_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed and UTC day: polls, failures, retries, unusable and empty bodies, items, worst lag."""
    parsed = I.parse_envelope(_polls(spark, folder))
    usable = F.col("items").isNotNull()
    return parsed.groupBy("source", utc_date(F.col("requested_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("polls"),
        F.count_if(F.col("error").isNotNull()).alias("failed"),
        F.count_if(F.col("error").isNull() & (F.col("attempts") > 1)).alias("retried"),
        F.count_if(F.col("envelope_reason").isin("bad_json", "bad_envelope")).alias("unusable"),
        F.count_if(usable & (F.size("items") == 0)).alias("empty"),
        F.coalesce(F.sum(F.when(usable, F.size("items"))), F.lit(0)).cast("bigint").alias("items"),
        F.max(whole_seconds_between(F.col("requested_at"), F.col("landed_at"))).alias("max_lag_seconds"),
    )


LATE_AFTER_SECONDS = 3600


def late_landings(spark: SparkSession, folder: str, after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Polls that reached the landing table more than ``after_seconds`` after the request."""
    polls = read_table(spark, folder, "feed_responses")
    late = F.unix_micros("landed_at") - F.unix_micros("requested_at") > after_seconds * 1_000_000
    return I.distinct_polls(polls.where(late)).select(
        "fetch_id", "source", "run_id", "requested_at", "landed_at",
        whole_seconds_between(F.col("requested_at"), F.col("landed_at")).alias("lag_seconds"))


def _with_url(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("url") != "")


def article_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed and url: first and last poll time, polls carrying it and distinct versions."""
    rows = _with_url(raw_rows(spark, folder))
    version = F.sha2(F.concat_ws(":", F.length("title"), "title", "content"), 256)  # so that no text is shuffled
    return rows.groupBy("source", "url").agg(
        F.min("requested_at").alias("first_seen"), F.max("requested_at").alias("last_seen"),
        F.count_distinct("fetch_id").alias("polls"), F.count_distinct(version).cast("int").alias("versions"))


def raw_article_upsert_latest(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Current version of each feed article: the row of the latest poll carrying its url.

    Polls are merged into ``table``; calls with the same ``table`` only parse polls that landed in between.
    """
    table = table or new_workspace(spark, "current_articles")
    articles = lambda polls: _with_url(I.ingest(polls)[0]).withColumnRenamed("requested_at", "updated_at")
    merge_new(read_table(spark, folder, "feed_responses"), "fetch_id", table, articles, latest_by_url)
    return read_current(spark, table, latest_by_url)


def latest_by_url(rows: DataFrame) -> DataFrame:
    """Keep, per (source, url), the row with the latest ``updated_at``, then larger fetch_id, then smaller pos."""
    order = F.struct("updated_at", "fetch_id", (-F.col("pos")).alias("neg_pos"))
    payload = ["title", "date", "image", "content", "fetch_id", "pos", "updated_at"]
    latest = rows.groupBy("source", "url").agg(F.max_by(F.struct(*payload), order).alias("r"))
    return latest.select("source", "url", *[F.col(f"r.{c}").alias(c) for c in payload])


def feed_poll_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Per poll: distinct urls it carried and how many had not appeared in an earlier poll of its feed."""
    rows = raw_rows(spark, folder)
    per_poll = rows.groupBy("fetch_id", "source", "requested_at").agg(
        F.count_distinct(F.when(F.col("url") != "", F.col("url"))).alias("urls"))
    firsts = (_with_url(rows).groupBy("source", "url")
              .agg(F.min(F.struct("requested_at", "fetch_id")).alias("first"))
              .groupBy(F.col("first.fetch_id").alias("fetch_id")).agg(F.count(F.lit(1)).alias("new_urls")))
    return (per_poll.join(firsts, "fetch_id", "left")
            .select("fetch_id", "source", "requested_at", "urls",
                    F.coalesce(F.col("new_urls"), F.lit(0)).cast("bigint").alias("new_urls")))


def feed_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed and day: articles first seen that day and the lower median publication delay."""
    rows = _with_url(raw_rows(spark, folder))
    first = rows.groupBy("source", "url").agg(
        F.min_by("date", F.struct("requested_at", "fetch_id", "pos")).alias("date"),
        F.min("requested_at").alias("first_seen"))
    published_at, _ = parse_feed_date(F.col("date"))
    dated = first.withColumn("published_at", published_at).where(F.col("published_at").isNotNull())
    delays = dated.select("source", utc_date(F.col("first_seen")).alias("day"),
                          whole_seconds_between(F.col("published_at"), F.col("first_seen")).alias("delay"))
    return delays.groupBy("source", "day").agg(
        F.count(F.lit(1)).alias("articles"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY delay)").cast("bigint").alias("median_delay_seconds"))


def feed_catalogue_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Each configured feed against what landed: polls, successes, last success, articles."""
    catalogue = read_table(spark, folder, "feed_catalogue").select("source", "active")
    polls = _polls(spark, folder).groupBy("source").agg(
        F.count(F.lit(1)).alias("polls"), F.count_if(F.col("error").isNull()).alias("ok_polls"),
        F.max(F.when(F.col("error").isNull(), F.col("requested_at"))).alias("last_ok"))
    articles = _with_url(raw_rows(spark, folder)).groupBy("source").agg(
        F.count_distinct("url").alias("articles"))
    zero = F.lit(0).cast("bigint")
    return (catalogue.join(polls, "source", "left").join(articles, "source", "left")
            .select("source", "active", F.coalesce("polls", zero).alias("polls"),
                    F.coalesce("ok_polls", zero).alias("ok_polls"), "last_ok",
                    F.coalesce("articles", zero).alias("articles")))


def encode_raw(rows: DataFrame) -> DataFrame:
    """Framed raw-schema Avro records (id 11) for raw article rows, strings unaltered."""
    return rows.select("fetch_id", "pos", frame(RAW_SCHEMA_ID, avro_record(AVRO_FIELD_TYPES[RAW_SCHEMA_ID])).alias("value"))


def publish_raw_records(spark: SparkSession, folder: str) -> DataFrame:
    """Ingested raw articles encoded as framed Avro records for the raw topic."""
    return encode_raw(raw_rows(spark, folder))


