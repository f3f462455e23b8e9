"""Incremental versions of the pipeline stages as Structured Streaming queries.

Every job reads its input table as a stream, processes each micro-batch with
the same DataFrame transforms as the batch jobs, and publishes outputs through
``BatchWriter`` inside ``foreachBatch``.  The stream's checkpoint records a
batch only after ``foreachBatch`` returns, so progress always trails the
writes.  A job runs either on a schedule (``processingTime``, every 30 minutes
by default) or once over everything available (``availableNow``).

Beside its outputs, every micro-batch publishes ``counts`` (``stage, outcome, rows``) under its
batch id, so the counts of all batches add up to those of the whole input, however often a batch
was repeated.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from sahifa import schemas as S
from sahifa.operators import enrich as E
from sahifa.operators import ingest as I
from sahifa.operators import wire as W
from sahifa.operators.clean import clean_articles
from sahifa.plans.end_to_end import count_rows, enrich_rows
from sahifa.plans.enrichment import ANALYZED_COLUMNS
from sahifa.plans.feeds import RAW_COLUMNS
from sahifa.plans.topics import CLEAN_COLUMNS, clean_decoded, reject_decoded
from sahifa.sources import topics as TP
from sahifa.sources import warehouse as WH
from sahifa.sources.tables import read_table, read_table_stream
from sahifa.sources.workspace import join, materialize, path_exists, write_once
from sahifa.streaming.batches import BatchWriter, output_path

SCHEDULE = "30 minutes"


@dataclass
class Trigger:
    """``once=True`` drains everything available and stops; otherwise run every ``every``.

    ``max_files`` bounds each micro-batch to that many newly landed files, so a
    backlog is drained in batches that fit executor memory.
    """

    once: bool = True
    every: str = SCHEDULE
    max_files: int | None = None

    def apply(self, writer):
        return writer.trigger(availableNow=True) if self.once else writer.trigger(processingTime=self.every)


def _start(stream: DataFrame, handler: BatchWriter, checkpoint: str, trigger: Trigger, name: str) -> StreamingQuery:
    writer = stream.writeStream.queryName(name).foreachBatch(handler).option("checkpointLocation", checkpoint)
    return trigger.apply(writer).start()


def _publish_counts(out: str, batch_id: int, counts: DataFrame) -> None:
    write_once(counts.where("rows > 0").coalesce(1), output_path(out, "counts", batch_id))


def _count_outputs(spark: SparkSession, out: str, batch_id: int, stage: str, kept: str) -> None:
    """Publish how many rows of a micro-batch are in the outputs ``kept`` and ``rejects``."""
    rows, rejects = (spark.read.parquet(output_path(out, name, batch_id)) for name in (kept, "rejects"))
    _publish_counts(out, batch_id, count_rows(rows, stage).unionByName(count_rows(rejects, stage, "rejected")))


def new_polls(batch: DataFrame, out: str, batch_id: int) -> DataFrame:
    """The responses of a micro-batch whose poll no earlier one had.

    Every micro-batch notes its poll ids under ``out``, so none is dropped or repeated however the
    landing files are split or ordered, and finding copies shuffles ids alone.
    """
    write_once(batch.select("fetch_id").distinct(), output_path(out, "polls", batch_id))
    noted = batch.sparkSession.read.parquet(join(out, "polls")).where(F.col("batch_id") <= batch_id)
    batches = noted.groupBy("fetch_id").agg(F.min("batch_id").alias("first"), F.max("batch_id").alias("last"))
    again = materialize(batches.where((F.col("last") == batch_id) & (F.col("first") < batch_id)).select("fetch_id"), "polls_again")
    return batch if again.isEmpty() else I.without_polls(batch, again)


def start_ingest(spark: SparkSession, landing: str, out: str, trigger: Trigger = Trigger(),
                 cap: int = S.DEFAULT_ITEM_CAP) -> StreamingQuery:
    """Landed responses to raw article rows, quarantined rejects and framed raw-topic records."""
    def produce(rows: DataFrame, batch_id: int):
        raw, rejects = I.split_rows(rows, cap)
        return {"raw_articles": raw.select(*RAW_COLUMNS),
                "rejects": rejects.select("fetch_id", "pos", "stage", "reason", "payload")}

    def publish(rows: DataFrame, batch_id: int) -> None:
        raw = spark.read.parquet(join(out, "raw_articles", f"batch_id={batch_id}"))
        framed = W.encode_records(raw, S.RAW_SCHEMA_ID)
        TP.append_topic(spark, join(out, "topics"), S.RAW_TOPIC, framed, batch_id)
        _publish_counts(out, batch_id, I.count_outcomes(rows, cap))

    stream = read_table_stream(spark, landing, "feed_responses", trigger.max_files)
    writer = BatchWriter(out, produce, publish, prepare=lambda batch, batch_id: I.ingest_rows(new_polls(batch, out, batch_id)))
    return _start(stream, writer, join(out, "_checkpoint"), trigger, "ingest")


def start_clean(spark: SparkSession, log: str, out: str, trigger: Trigger = Trigger()) -> StreamingQuery:
    """Raw-topic messages to cleaned rows, rejects and framed processed-topic records."""
    def produce(batch: DataFrame, batch_id: int):
        decoded = W.decode_topic(batch, S.RAW_SCHEMA_ID)
        return {"processed": clean_decoded(decoded).select(*CLEAN_COLUMNS),
                "rejects": reject_decoded(decoded)}

    def publish(batch: DataFrame, batch_id: int) -> None:
        rows = spark.read.parquet(join(out, "processed", f"batch_id={batch_id}"))
        TP.append_topic(spark, join(out, "topics"), S.PROCESSED_TOPIC,
                        W.encode_records(rows, S.PROCESSED_SCHEMA_ID), batch_id)
        _count_outputs(spark, out, batch_id, "clean", "processed")

    stream = read_table_stream(spark, log, "topic_messages", trigger.max_files).where(F.col("topic") == S.RAW_TOPIC)
    return _start(stream, BatchWriter(out, produce, publish), join(out, "_checkpoint"), trigger, "clean")


def start_enrich(spark: SparkSession, log: str, out: str, trigger: Trigger = Trigger()) -> StreamingQuery:
    """Processed-topic messages to analyzed rows from model replies, with rejects."""
    replies = read_table(spark, log, "model_replies")

    def produce(batch: DataFrame, batch_id: int):
        decoded = W.decode_topic(batch, S.PROCESSED_SCHEMA_ID)
        valid = decoded.where(F.col("reject_reason").isNull()).select("partition", "offset", *S.PROCESSED_FIELDS)
        attached = E.attach_replies(valid, replies)
        return {"analyzed": attached.where(F.col("enrich_reason").isNull()).select(*ANALYZED_COLUMNS),
                "rejects": attached.where(F.col("enrich_reason").isNotNull()).select(
                    "partition", "offset", F.lit(E.STAGE).alias("stage"), F.col("enrich_reason").alias("reason"))}

    def publish(batch: DataFrame, batch_id: int) -> None:
        rows = spark.read.parquet(join(out, "analyzed", f"batch_id={batch_id}"))
        TP.append_topic(spark, join(out, "topics"), S.ANALYZED_TOPIC,
                        W.encode_records(rows, S.ANALYZED_SCHEMA_ID), batch_id)
        _count_outputs(spark, out, batch_id, E.STAGE, "analyzed")

    stream = read_table_stream(spark, log, "topic_messages", trigger.max_files).where(F.col("topic") == S.PROCESSED_TOPIC)
    return _start(stream, BatchWriter(out, produce, publish), join(out, "_checkpoint"), trigger, "enrich")


def start_end_to_end(spark: SparkSession, landing: str, out: str, trigger: Trigger = Trigger(),
                     cap: int = S.DEFAULT_ITEM_CAP) -> StreamingQuery:
    """Landed responses through ingest, clean and dictionary enrichment into the warehouse.

    Each micro-batch publishes its raw rows and rejects, then enriches the
    published raw rows and loads them as warehouse batch ``batch_id``.
    """
    lexicon = read_table(spark, landing, "lexicon")

    def produce(rows: DataFrame, batch_id: int):
        raw, rejects = I.split_rows(rows, cap)
        return {"raw_articles": raw.select(*RAW_COLUMNS),
                "rejects": rejects.select("fetch_id", "pos", "stage", "reason", "payload")}

    def load(rows: DataFrame, batch_id: int) -> None:
        raw = spark.read.parquet(join(out, "raw_articles", f"batch_id={batch_id}"))
        table = join(out, "warehouse")
        WH.load_batch(spark, table, enrich_rows(raw, lexicon, materialize=False), batch_id=batch_id)
        loaded = spark.read.parquet(WH.batch_path(table, batch_id))
        _publish_counts(out, batch_id, I.count_outcomes(rows, cap).unionByName(count_rows(clean_articles(raw), "clean"))
                        .unionByName(count_rows(loaded, E.STAGE)))

    stream = read_table_stream(spark, landing, "feed_responses", trigger.max_files)
    writer = BatchWriter(out, produce, load, prepare=lambda batch, batch_id: I.ingest_rows(new_polls(batch, out, batch_id)))
    return _start(stream, writer, join(out, "_checkpoint"), trigger, "end_to_end")


# ------------------------------------------------------------ windowed counts

EVENT_LATENESS = "12 hours"


def start_windowed(stream: DataFrame, out: str, trigger: Trigger, name: str) -> StreamingQuery:
    """Append finished windows to a Parquet sink; the watermark closes them."""
    writer = (stream.writeStream.queryName(name).format("parquet").outputMode("append")
              .option("path", join(out, "windows")).option("checkpointLocation", join(out, "_checkpoint")))
    return trigger.apply(writer).start()


def hourly_source_volume(messages: DataFrame) -> DataFrame:
    """Articles and words per feed per producer-time hour over raw-topic messages."""
    decoded = W.decode_topic(messages, S.RAW_SCHEMA_ID)
    rows = clean_articles(decoded.where(F.col("reject_reason").isNull()).select("timestamp", *S.RAW_FIELDS))
    return (rows.withWatermark("timestamp", EVENT_LATENESS)
            .groupBy(F.window("timestamp", "1 hour"), "source")
            .agg(F.count(F.lit(1)).alias("articles"), F.sum("word_count").cast("bigint").alias("words")))


def daily_entity_mentions(messages: DataFrame) -> DataFrame:
    """Per UTC day of producer time: messages on the analyzed topic naming each entity."""
    decoded = W.decode_by_header(messages).where(F.col("schema_id") == S.ANALYZED_SCHEMA_ID)
    mentions = decoded.select("timestamp", F.explode(F.array_distinct("entities")).alias("entity"))
    return (mentions.withWatermark("timestamp", EVENT_LATENESS)
            .groupBy(F.window("timestamp", "1 day"), "entity")
            .agg(F.count(F.lit(1)).alias("mentions")))


def start_hourly_source_volume(spark: SparkSession, log: str, out: str, trigger: Trigger = Trigger()) -> StreamingQuery:
    stream = read_table_stream(spark, log, "topic_messages", trigger.max_files).where(F.col("topic") == S.RAW_TOPIC)
    return start_windowed(hourly_source_volume(stream), out, trigger, "hourly_source_volume")


def start_daily_entity_mentions(spark: SparkSession, log: str, out: str, trigger: Trigger = Trigger()) -> StreamingQuery:
    stream = read_table_stream(spark, log, "topic_messages", trigger.max_files).where(F.col("topic") == S.ANALYZED_TOPIC)
    return start_windowed(daily_entity_mentions(stream), out, trigger, "daily_entity_mentions")


def windows_so_far(spark: SparkSession, out: str, group_col: str, value_cols: list[str]) -> DataFrame:
    """Finished windows from the sink plus the windows still open in the state store.

    Open windows are those within the lateness allowance of the newest event;
    once the input is drained their state values are final.
    """
    finished = spark.read.parquet(join(out, "windows")) if _has_windows(spark, out) else None
    state = spark.read.format("statestore").load(join(out, "_checkpoint"))
    value_fields = [f.name for f in state.schema["value"].dataType.fields]
    open_ = state.select(F.col("key.window").alias("window"), F.col(f"key.{group_col}").alias(group_col),
                         *[F.col(f"value.{vf}").cast("bigint").alias(name) for vf, name in zip(value_fields, value_cols)])
    cols = ["window", group_col, *value_cols]
    both = open_ if finished is None else finished.select(*cols).unionByName(open_)
    return both.select(F.col("window.start").alias("window_start"), group_col, *value_cols)


def _has_windows(spark: SparkSession, out: str) -> bool:
    return path_exists(spark, join(out, "windows", "_spark_metadata"))
