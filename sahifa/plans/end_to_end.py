"""Ingest, clean and dictionary enrichment as one batch job, with stage accounting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from sahifa.functions.dates import utc_date
from sahifa.operators import enrich as E
from sahifa.operators import ingest as I
from sahifa.operators.clean import clean_articles
from sahifa.plans import enrichment
from sahifa.plans.common import decoded_raw
from sahifa.schemas import DEFAULT_ITEM_CAP, PROCESSED_FIELDS, RAW_FIELDS
from sahifa.sources.tables import read_table
from sahifa.sources.workspace import materialize

ROW_KEY = ["fetch_id", "pos"]
OUTPUT_COLUMNS = [*ROW_KEY, *PROCESSED_FIELDS, "topic", "geolocations", "entities"]


def enrich_rows(raw: DataFrame, lexicon: DataFrame, materialize: bool = True) -> DataFrame:
    """Clean raw rows and tag them with the dictionary backend.

    The cleaned rows are written once by default, so ingest is not
    recomputed for the tagging branch and the join back.
    """
    cleaned = clean_articles(raw.select(*ROW_KEY, *RAW_FIELDS))
    return E.attach_dictionary_tags(cleaned, ROW_KEY, lexicon, materialize=materialize).select(*OUTPUT_COLUMNS)


def end_to_end_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Landed feed responses to analyzed rows ready for the warehouse."""
    raw, _ = I.ingest(read_table(spark, folder, "feed_responses"))
    return enrich_rows(raw, read_table(spark, folder, "lexicon"))


def count_rows(rows: DataFrame, stage: str, outcome: str = "out") -> DataFrame:
    """``stage, outcome, rows`` for the rows that a stage gave."""
    return rows.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(stage).alias("stage"), F.lit(outcome).alias("outcome"), "rows")


def stage_counts(spark: SparkSession, folder: str, cap: int = DEFAULT_ITEM_CAP) -> DataFrame:
    """Rows in, out, rejected and capped at each stage of one end-to-end batch run.

    Bodies are parsed once: every poll keeps at least one row in the outer
    explode of its items, so poll and item outcomes are counted from one
    written table, and the clean and enrich outputs are counted from the rows
    that table yields.
    """
    polls = I.parse_envelope(I.distinct_polls(read_table(spark, folder, "feed_responses")))
    rows = (polls.select("fetch_id", "source", "requested_at", "body", "envelope_reason", "items",
                         F.posexplode_outer("items").alias("pos", "item"))
            .drop("items").withColumn("n_items", F.lit(None).cast("int")))
    has_body = F.col("body").isNotNull().alias("has_body")
    items = materialize(I.item_reason_and_fields(rows.select("*", has_body).drop("body")).drop("item"),
                        "stage_items")
    raw = I.raw_articles(items.where(F.col("pos").isNotNull()), cap)
    cleaned = materialize(clean_articles(raw.select(*ROW_KEY, *RAW_FIELDS)), "stage_cleaned")
    tagged = E.attach_dictionary_tags(cleaned, ROW_KEY, read_table(spark, folder, "lexicon"))
    out = I.count_outcomes(items, cap).unionByName(count_rows(cleaned, "clean")).unionByName(count_rows(tagged, "enrich"))
    return out.where(F.col("rows") > 0)


def reject_summary_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined rows per UTC day, stage, reason and feed (feed only for ingest)."""
    _, ingest_rej = I.ingest(read_table(spark, folder, "feed_responses"))
    ingest_part = ingest_rej.select(utc_date(F.col("requested_at")).alias("day"), "stage", "reason", "source")
    dec = decoded_raw(spark, folder)
    clean_part = dec.where(F.col("reject_reason").isNotNull()).select(
        utc_date(F.col("timestamp")).alias("day"), F.lit("clean").alias("stage"),
        F.col("reject_reason").alias("reason"), F.lit(None).cast("string").alias("source"))
    enriched = enrichment._with_replies(spark, folder)
    enrich_part = enriched.where(F.col("enrich_reason").isNotNull()).select(
        utc_date(F.col("timestamp")).alias("day"), F.lit(E.STAGE).alias("stage"),
        F.col("enrich_reason").alias("reason"), F.lit(None).cast("string").alias("source"))
    return (ingest_part.unionByName(clean_part).unionByName(enrich_part)
            .groupBy("day", "stage", "reason", "source").agg(F.count(F.lit(1)).alias("rejects")))

