"""Inputs shared by several jobs, each derived from the landed tables by Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from sahifa.operators import ingest as I
from sahifa.operators import wire as W
from sahifa.schemas import (
    ANALYZED_SCHEMA_ID, ANALYZED_TOPIC, PROCESSED_FIELDS, PROCESSED_SCHEMA_ID, PROCESSED_TOPIC,
    RAW_FIELDS, RAW_SCHEMA_ID, RAW_TOPIC,
)
from sahifa.sources.tables import read_table

MESSAGE_KEY = ["partition", "offset"]


def topic_messages(spark: SparkSession, folder: str, topic: str | None = None) -> DataFrame:
    msgs = read_table(spark, folder, "topic_messages")
    return msgs if topic is None else msgs.where(F.col("topic") == topic)


def decoded_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Raw-topic messages with ``reject_reason`` and the six decoded strings."""
    return W.decode_topic(topic_messages(spark, folder, RAW_TOPIC), RAW_SCHEMA_ID)


def processed_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Valid processed-topic records: key, producer time and the eight processed fields."""
    dec = W.decode_topic(topic_messages(spark, folder, PROCESSED_TOPIC), PROCESSED_SCHEMA_ID)
    return dec.where(F.col("reject_reason").isNull()).select(*MESSAGE_KEY, "timestamp", *PROCESSED_FIELDS)


def analyzed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Valid analyzed-topic records decoded by their header id."""
    msgs = topic_messages(spark, folder, ANALYZED_TOPIC)
    return W.decode_by_header(msgs).where(F.col("schema_id") == ANALYZED_SCHEMA_ID)


def ingested(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """``(raw_rows, rejects)`` of the ingest stage over the landed responses."""
    return I.ingest(read_table(spark, folder, "feed_responses"))


def raw_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Ingested raw article rows with ``fetch_id``, ``pos`` and ``requested_at``."""
    return ingested(spark, folder)[0]


__all__ = ["MESSAGE_KEY", "RAW_FIELDS", "topic_messages", "decoded_raw", "processed_articles",
           "analyzed_records", "ingested", "raw_rows"]
