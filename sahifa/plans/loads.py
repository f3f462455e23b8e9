"""Loading topic records into the warehouse table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from sahifa.operators import wire as W
from sahifa.plans.common import topic_messages
from sahifa.schemas import ANALYZED_TOPIC, PROCESSED_TOPIC, WAREHOUSE_COLUMNS
from sahifa.sources import warehouse as WH
from sahifa.sources.ledger import Ledger
from sahifa.sources.tables import read_table
from sahifa.sources.workspace import join, new_workspace


LOADED_TOPICS = (PROCESSED_TOPIC, ANALYZED_TOPIC)


def as_records(messages: DataFrame) -> DataFrame:
    """Valid records of ``messages`` as warehouse columns; processed records have null enrichment."""
    return W.decode_by_header(messages).select(
        "title", "date", "image", "content", "url", "source", "word_count", "processed",
        F.col("article_topic").alias("topic"), "geolocations", "entities")


def records_for_load(spark: SparkSession, folder: str) -> DataFrame:
    """The valid records of all messages on the loaded topics, as warehouse columns."""
    return as_records(topic_messages(spark, folder).where(F.col("topic").isin(*LOADED_TOPICS)))


def load_new_messages(messages: DataFrame, table: str, landed: DataFrame | None = None) -> int | None:
    """Append the records of messages that ``table`` doesn't have yet, as one batch; its id, or None without new messages.

    A ledger in the table's folder says which offsets were loaded.  A load that failed is completed
    by the next one under the same batch id, so nothing is lost or repeated.  ``landed`` is an
    earlier part of the table, kept elsewhere: batch ids follow on from its own, and a column whose
    type differs from it fails the load before anything is written.
    """
    spark = messages.sparkSession
    number = WH.next_batch_id(spark, table)
    if landed is not None:
        WH.check_compatible(landed.schema, as_records(messages).schema)
        last = landed.agg(F.max(WH.BATCH_COLUMN)).first()[0]
        number = max(number, 0 if last is None else last + 1)
    ledger = Ledger(spark, join(table, "_loaded"))
    claim = ledger.claim(messages, number)
    if claim is None:
        return None
    WH.load_batch(spark, table, as_records(claim.messages), batch_id=claim.number)
    ledger.finish(claim)
    return claim.number


def warehouse_load(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Append the new records of the processed and analyzed topics to the warehouse table.

    The landed rows are read where they are, and what is loaded goes to ``table``.  Calls with the
    same ``table`` load only messages that arrived in between.  Returns all rows of both.
    """
    if table is None:
        table = join(new_workspace(spark, "warehouse_load"), "article_store")
    landed = read_table(spark, folder, "article_store")
    load_new_messages(topic_messages(spark, folder).where(F.col("topic").isin(*LOADED_TOPICS)), table, landed)
    rows = landed.select(*WAREHOUSE_COLUMNS)
    if WH.committed_schema(spark, table) is None:
        return rows
    return rows.unionByName(WH.read_warehouse(spark, table).select(*WAREHOUSE_COLUMNS))
