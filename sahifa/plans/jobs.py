"""The pipeline stages as batch jobs that publish their outputs.

Each job computes its stage once, writes the stage's rows, its quarantined
rejects and its framed topic records under ``out`` as batch ``batch_id``, and
returns the stage counts it observed while writing (no extra pass over the
data).  A batch already published is not written again, so rerunning a job
with the same ``batch_id`` after a failure adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from sahifa import schemas as S
from sahifa.operators import enrich as E
from sahifa.operators import ingest as I
from sahifa.operators import wire as W
from sahifa.plans.common import MESSAGE_KEY, processed_articles
from sahifa.plans.end_to_end import enrich_rows
from sahifa.plans.enrichment import ANALYZED_COLUMNS
from sahifa.plans.feeds import RAW_COLUMNS
from sahifa.plans.topics import CLEAN_COLUMNS, clean_decoded, reject_decoded
from sahifa.sources import topics as TP
from sahifa.sources import warehouse as WH
from sahifa.sources.tables import read_table
from sahifa.sources.workspace import held, join, write_once
from sahifa.streaming.batches import output_path


def _publish(spark: SparkSession, out: str, name: str, df: DataFrame, batch_id: int) -> int:
    """Write one output of a batch unless already published; return the rows it holds."""
    path, obs = output_path(out, name, batch_id), Observation(f"{name}_{batch_id}")
    if write_once(df.observe(obs, F.count(F.lit(1)).alias("rows")), path):
        return int(obs.get["rows"])
    return spark.read.parquet(path).count()


def _publish_topic(spark: SparkSession, out: str, topic: str, rows_name: str, schema_id: int, batch_id: int) -> None:
    rows = spark.read.parquet(output_path(out, rows_name, batch_id))
    TP.append_topic(spark, join(out, "topics"), topic, W.encode_records(rows, schema_id), batch_id)


def run_ingest(spark: SparkSession, folder: str, out: str, batch_id: int = 0) -> dict[str, int]:
    """Landed responses to raw rows, rejects and framed raw-topic records."""
    with held(I.ingest_rows(read_table(spark, folder, "feed_responses")), "ingest_rows") as rows:
        raw, rejects = I.split_rows(rows)
        counts = {"ingest.out": _publish(spark, out, "raw_articles", raw.select(*RAW_COLUMNS), batch_id),
                  "ingest.rejected": _publish(spark, out, "ingest_rejects", rejects.select(
                      "fetch_id", "pos", "stage", "reason", "payload"), batch_id)}
    _publish_topic(spark, out, S.RAW_TOPIC, "raw_articles", S.RAW_SCHEMA_ID, batch_id)
    return counts


def run_clean(spark: SparkSession, folder: str, out: str, batch_id: int = 0) -> dict[str, int]:
    """Raw-topic messages to cleaned rows, rejects and framed processed-topic records."""
    decoded = W.decode_topic(read_table(spark, folder, "topic_messages")
                             .where(F.col("topic") == S.RAW_TOPIC), S.RAW_SCHEMA_ID)
    staged = decoded.persist()
    try:
        counts = {"clean.out": _publish(spark, out, "processed", clean_decoded(staged).select(*CLEAN_COLUMNS),
                                        batch_id),
                  "clean.rejected": _publish(spark, out, "clean_rejects", reject_decoded(staged), batch_id)}
    finally:
        staged.unpersist()
    _publish_topic(spark, out, S.PROCESSED_TOPIC, "processed", S.PROCESSED_SCHEMA_ID, batch_id)
    return counts


def run_enrich(spark: SparkSession, folder: str, out: str, batch_id: int = 0) -> dict[str, int]:
    """Processed-topic messages and model replies to analyzed rows, rejects and framed
    analyzed-topic records."""
    attached = E.attach_replies(processed_articles(spark, folder), read_table(spark, folder, "model_replies"))
    staged = attached.persist()
    try:
        ok = F.col("enrich_reason").isNull()
        counts = {"enrich.out": _publish(spark, out, "analyzed", staged.where(ok).select(*ANALYZED_COLUMNS), batch_id),
                  "enrich.rejected": _publish(spark, out, "enrich_rejects", staged.where(~ok).select(
                      *MESSAGE_KEY, F.lit(E.STAGE).alias("stage"), F.col("enrich_reason").alias("reason")), batch_id)}
    finally:
        staged.unpersist()
    _publish_topic(spark, out, S.ANALYZED_TOPIC, "analyzed", S.ANALYZED_SCHEMA_ID, batch_id)
    return counts


def run_end_to_end(spark: SparkSession, folder: str, out: str, batch_id: int = 0) -> dict[str, int]:
    """Landed responses through ingest, clean and dictionary enrichment into the warehouse."""
    counts = run_ingest(spark, folder, join(out, "ingest"), batch_id)
    raw = spark.read.parquet(output_path(join(out, "ingest"), "raw_articles", batch_id))
    analyzed = enrich_rows(raw, read_table(spark, folder, "lexicon"), materialize=False)
    obs = Observation(f"warehouse_{batch_id}")
    if not WH.batch_committed(spark, join(out, "warehouse"), batch_id):
        WH.load_batch(spark, join(out, "warehouse"),
                      analyzed.drop("fetch_id", "pos").observe(obs, F.count(F.lit(1)).alias("rows")),
                      batch_id=batch_id)
        counts["enrich.out"] = int(obs.get["rows"])
    return counts


__all__ = ["run_ingest", "run_clean", "run_enrich", "run_end_to_end"]
