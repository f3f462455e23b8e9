"""Streaming jobs run to completion over a folder of landed tables.

Each function starts its stream with a fresh checkpoint under the shared
checkpoint folder, drains everything available (``availableNow``), waits for
it to stop and returns what the stream published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sahifa.plans.end_to_end import OUTPUT_COLUMNS
from sahifa.plans.enrichment import ANALYZED_COLUMNS
from sahifa.plans.feeds import RAW_COLUMNS
from sahifa.plans.topics import CLEAN_COLUMNS
from sahifa.sources import warehouse as WH
from sahifa.sources.workspace import join, new_workspace
from sahifa.streaming import jobs as J


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_stream_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Raw article rows published by the incremental ingest stream."""
    out = new_workspace(spark, "ingest_stream")
    _drain(J.start_ingest(spark, folder, out))
    return spark.read.parquet(join(out, "raw_articles")).select(*RAW_COLUMNS)


def clean_stream_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned rows published by the incremental clean stream over the raw topic."""
    out = new_workspace(spark, "clean_stream")
    _drain(J.start_clean(spark, folder, out))
    return spark.read.parquet(join(out, "processed")).select(*CLEAN_COLUMNS)


def enrich_stream_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Analyzed rows published by the incremental enrich stream over the processed topic."""
    out = new_workspace(spark, "enrich_stream")
    _drain(J.start_enrich(spark, folder, out))
    return spark.read.parquet(join(out, "analyzed")).select(*ANALYZED_COLUMNS)


def end_to_end_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Warehouse rows loaded by the end-to-end stream, keyed by fetch_id and pos."""
    out = new_workspace(spark, "end_to_end_stream")
    _drain(J.start_end_to_end(spark, folder, out))
    return WH.read_warehouse(spark, join(out, "warehouse")).select(*OUTPUT_COLUMNS)


def source_hourly_volume_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Raw-topic articles and words per feed per producer hour, with 12 hours of lateness allowed."""
    out = new_workspace(spark, "hourly_source_volume")
    _drain(J.start_hourly_source_volume(spark, folder, out))
    return J.windows_so_far(spark, out, "source", ["articles", "words"])


def trending_entities_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Daily mentions per entity on the analyzed topic, with 12 hours of lateness allowed."""
    out = new_workspace(spark, "daily_entity_mentions")
    _drain(J.start_daily_entity_mentions(spark, folder, out))
    return J.windows_so_far(spark, out, "entity", ["mentions"])
