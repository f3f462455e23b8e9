"""Topic logs on a Kafka broker, for clusters where Spark's Kafka connector is installed.

The message columns match the Parquet topic logs (``timestamp_type`` instead of
the connector's ``timestampType``), so every job runs unchanged on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F


def reader_options(servers: str, topic: str, starting: str = "earliest", ending: str = "latest") -> dict[str, str]:
    """Options for a bounded read of a whole topic, earliest to latest offset."""
    return {"kafka.bootstrap.servers": servers, "subscribe": topic,
            "startingOffsets": starting, "endingOffsets": ending}


def stream_options(servers: str, topic: str, max_offsets_per_trigger: int | None = None) -> dict[str, str]:
    """Options for following a topic from the earliest offset; progress lives in the checkpoint."""
    opts = {"kafka.bootstrap.servers": servers, "subscribe": topic, "startingOffsets": "earliest",
            "failOnDataLoss": "true"}
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def writer_options(servers: str, topic: str) -> dict[str, str]:
    return {"kafka.bootstrap.servers": servers, "topic": topic}


def _as_messages(df: DataFrame) -> DataFrame:
    return df.select("topic", "partition", "offset", "timestamp",
                     F.col("timestampType").alias("timestamp_type"), "key", "value")


def read_topic(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    return _as_messages(spark.read.format("kafka").options(**reader_options(servers, topic)).load())


def stream_topic(spark: SparkSession, servers: str, topic: str, max_offsets_per_trigger: int | None = None) -> DataFrame:
    opts = stream_options(servers, topic, max_offsets_per_trigger)
    return _as_messages(spark.readStream.format("kafka").options(**opts).load())


def write_topic(framed: DataFrame, servers: str, topic: str, value_col: str = "value") -> None:
    """Append framed values with null keys; a failed delivery fails the job."""
    (framed.select(F.lit(None).cast("binary").alias("key"), F.col(value_col).alias("value"))
     .write.format("kafka").options(**writer_options(servers, topic)).save())
