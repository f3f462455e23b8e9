"""Jobs over the topic log: clean the raw topic, audit frames, decode, find resends."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from sahifa.functions.binary import lower_hex
from sahifa.operators import wire as W
from sahifa.operators.clean import clean_articles
from sahifa.operators.quarantine import QUARANTINE, check_rejects
from sahifa.plans.common import MESSAGE_KEY, decoded_raw, topic_messages
from sahifa.schemas import PROCESSED_FIELDS, RAW_TOPIC
from sahifa.sources.workspace import join, partition_values, write_once

CLEAN_COLUMNS = [*MESSAGE_KEY, *PROCESSED_FIELDS]

# DuckDB statement of the resend report, over a view named topic_messages.
REPEATED_MESSAGE_VALUES_SQL = """
SELECT topic, "partition", lower(sha256(value)) AS value_sha256, COUNT(*) AS copies,
       MIN("offset") AS first_offset, MAX("offset") AS last_offset
FROM topic_messages WHERE value IS NOT NULL GROUP BY topic, "partition", value HAVING COUNT(*) >= 2
"""
REJECT_COLUMNS = [*MESSAGE_KEY, "stage", "reason", "payload"]


def clean_decoded(decoded: DataFrame, *also: str) -> DataFrame:
    """Clean the valid rows of a decoded raw-topic frame; ``also`` names further columns to keep."""
    return clean_articles(decoded.where(F.col("reject_reason").isNull())).select(*CLEAN_COLUMNS, *also)


def reject_decoded(decoded: DataFrame) -> DataFrame:
    """Quarantine rows for raw-topic messages that failed the frame or body checks."""
    return decoded.where(F.col("reject_reason").isNotNull()).select(
        *MESSAGE_KEY, F.lit("clean").alias("stage"), F.col("reject_reason").alias("reason"),
        lower_hex(F.col("undecoded_value")).alias("payload"))


def clean_raw_topic(spark: SparkSession, folder: str, on_error: str = QUARANTINE) -> DataFrame:
    """Decode raw-topic messages, refuse bad frames, then clean each article.

    With ``on_error="fail"`` an undecodable message raises instead of being quarantined.
    """
    decoded = decoded_raw(spark, folder)
    check_rejects(reject_decoded(decoded), on_error)
    return clean_decoded(decoded)


def clean_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """One row per raw-topic message that cannot be decoded, with the first failing check."""
    return reject_decoded(decoded_raw(spark, folder))


BACKFILL_START = dt.datetime(2026, 3, 10, tzinfo=dt.timezone.utc)
BACKFILL_END = dt.datetime(2026, 3, 17, tzinfo=dt.timezone.utc)


def clean_window(messages: DataFrame, start: dt.datetime, end: dt.datetime, *also: str) -> DataFrame:
    """Clean only the raw-topic messages whose producer time is in ``[start, end)``."""
    windowed = messages.where((F.col("topic") == RAW_TOPIC) & (F.col("timestamp") >= F.lit(start))
                              & (F.col("timestamp") < F.lit(end)))
    return clean_decoded(W.decode_topic(windowed, W.RAW_SCHEMA_ID), *also)


def clean_backfill_window(spark: SparkSession, folder: str, start: dt.datetime = BACKFILL_START,
                          end: dt.datetime = BACKFILL_END) -> DataFrame:
    """Bounded re-clean of one producer-time window; reads no consumer position."""
    return clean_window(topic_messages(spark, folder), start, end)


def topic_frame_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Header fields of every message on every topic, without decoding bodies."""
    return W.frame_audit(topic_messages(spark, folder)).select(
        "topic", "partition", "offset", "magic", "schema_id", "body_bytes", "frame_ok")


def decode_all_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid record of the whole log, decoded by its header's schema id."""
    return W.decode_by_header(topic_messages(spark, folder)).select(
        "topic", "partition", "offset", "timestamp", F.col("schema_id").cast("int").alias("schema_id"),
        "title", "date", "image", "content", "url", "source", "word_count", "processed",
        "article_topic", "geolocations", "entities")


def topic_resends(spark: SparkSession, folder: str) -> DataFrame:
    """Identical message values found at two or more offsets of one topic partition."""
    msgs = topic_messages(spark, folder).where(F.col("value").isNotNull())
    digest = F.sha2(F.col("value"), 256)
    return (msgs.groupBy("topic", "partition", digest.alias("value_sha256"))
            .agg(F.count(F.lit(1)).alias("copies"), F.min("offset").alias("first_offset"),
                 F.max("offset").alias("last_offset"))
            .where(F.col("copies") >= 2))


# ------------------------------------------------------------------ backfills
#
# A backfill replaces one producer-time window of the cleaned output.  Each run
# publishes its rows as ``<out>/window=<start>_<end>/version=<time of the run>``.
# Of each message, readers take what the newest run whose window holds the
# message's time says, so overlapping windows repeat nothing, a message that a
# later run refuses is gone, and no file is ever rewritten or removed.

_STAMP = "%Y%m%dT%H%M%S%fZ"


def _stamp(t: dt.datetime) -> str:
    return t.astimezone(dt.timezone.utc).strftime(_STAMP)


def run_clean_backfill(spark: SparkSession, folder: str, out: str, start: dt.datetime = BACKFILL_START,
                       end: dt.datetime = BACKFILL_END) -> str:
    """Re-clean one window and publish it in place of what earlier runs say about it; returns its path."""
    path = join(out, f"window={_stamp(start)}_{_stamp(end)}", f"version={_stamp(dt.datetime.now(dt.timezone.utc))}")
    write_once(clean_window(topic_messages(spark, folder), start, end, "timestamp"), path)
    return path


def read_backfilled(spark: SparkSession, out: str) -> DataFrame:
    """The cleaned rows of all backfilled windows, each message as the newest run over its time has it."""
    runs = sorted(((version, window) for window in partition_values(spark, out, "window")
                   for version in partition_values(spark, join(out, f"window={window}"), "version")), reverse=True)
    time, newest = F.col("timestamp"), []
    for version, window in runs:
        start, end = (dt.datetime.strptime(t, _STAMP).replace(tzinfo=dt.timezone.utc) for t in window.split("_"))
        newest.append(F.when((time >= F.lit(start)) & (time < F.lit(end)), F.lit(version)))
    return spark.read.parquet(out).where(F.col("version") == F.coalesce(*newest)).select(*CLEAN_COLUMNS)
