"""Reading the landed tables of a folder, with fixed schemas where they matter."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sahifa import schemas as S

# Tables whose schema is fixed, so that a batch read and a stream read agree.
FIXED_SCHEMAS = {
    "feed_responses": S.FEED_RESPONSE_STRUCT,
    "topic_messages": S.TOPIC_MESSAGE_STRUCT,
    "model_replies": S.MODEL_REPLY_STRUCT,
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of table ``name`` stored as ``<folder>/<name>.parquet``."""
    reader = spark.read
    if name in FIXED_SCHEMAS:
        reader = reader.schema(FIXED_SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def read_table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of the files of table ``name``; new files are picked up as they land."""
    reader = spark.readStream.schema(FIXED_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(folder, name)
    if os.path.isdir(path):
        return reader.parquet(path)
    # A single landed file: stream over a glob that matches exactly it.
    return reader.parquet(os.path.join(folder, f"{name}.parquet*"))
