"""Topic logs stored as Parquet folders, one partition folder per producing batch.

This is the offline stand-in for a log broker: a consumer reads a bounded
range (the whole log) with ``read_topic`` or follows new files with a stream,
and a producer appends framed records with ``append_topic``.  Offsets grow
monotonically within each topic partition across batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from sahifa.schemas import TOPIC_MESSAGE_STRUCT
from sahifa.sources.workspace import is_published, join, last_number, path_exists, write_once

OFFSET_BITS = 33


def as_messages(framed: DataFrame, topic: str, batch_id: int, value_col: str = "value") -> DataFrame:
    """Wrap framed values as topic messages: the Spark partition becomes the topic
    partition and offsets continue from earlier batches; keys stay null."""
    row_in_part = F.monotonically_increasing_id().bitwiseAND((1 << OFFSET_BITS) - 1)
    return framed.select(
        F.lit(topic).alias("topic"),
        F.spark_partition_id().alias("partition"),
        (F.lit(batch_id).cast("long") * F.lit(1 << OFFSET_BITS) + row_in_part).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestamp_type"),
        F.lit(None).cast("binary").alias("key"),
        F.col(value_col).alias("value"),
    )


def topic_path(root: str, topic: str) -> str:
    return join(root, topic)


def append_topic(spark: SparkSession, root: str, topic: str, framed: DataFrame, batch_id: int) -> bool:
    """Append one batch of framed records; a batch already committed is not written twice.  True if written."""
    return write_once(as_messages(framed, topic, batch_id).drop("topic"), join(topic_path(root, topic), f"batch_id={batch_id}"))


def publish_once(spark: SparkSession, root: str, topic: str, framed: DataFrame) -> bool:
    """Append framed records (``value``) as one batch, unless this topic has a batch of the same records; True if appended.

    The records themselves identify a batch: their number and two checksums that don't depend on
    their order.  So a producer that repeats a run, after a failure or by mistake, appends nothing
    twice.  A batch that differs in any record is another one.
    """
    mixed = F.xxhash64("value")
    count, sums, bits = framed.agg(F.count(F.lit(1)), F.sum(F.shiftrightunsigned(mixed, 24)), F.bit_xor(mixed)).first()
    claims = join(root, "_published", topic)
    claim = join(claims, f"batch={count}-{sums or 0}-{(bits or 0) & 0xFFFFFFFFFFFFFFFF:x}")
    if not is_published(spark, claim):
        written = last_number(spark, topic_path(root, topic), "batch_id")
        claimed = spark.read.schema("number int").parquet(claims).agg(F.max("number")).first()[0] if path_exists(spark, claims) else None
        number = 1 + max(-1 if n is None else n for n in (written, claimed))  # a claimed batch may still be unwritten
        write_once(spark.range(1).select(F.lit(number).alias("number")), claim)
    batch_id = spark.read.schema("number int").parquet(claim).first()[0]
    return append_topic(spark, root, topic, framed, batch_id)


def read_topic(spark: SparkSession, root: str, topic: str) -> DataFrame:
    """Bounded read of a whole topic, earliest to latest offset."""
    path = topic_path(root, topic)
    if not path_exists(spark, path):
        return spark.createDataFrame([], TOPIC_MESSAGE_STRUCT)
    return (spark.read.parquet(path).withColumn("topic", F.lit(topic))
            .select(*[f.name for f in TOPIC_MESSAGE_STRUCT.fields]))
