"""Single pipeline steps as jobs over the landed tables.

The full stage jobs chain these steps; running one alone shows what that
step does to real input.  Each function takes ``(spark, folder)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from sahifa.functions.binary import avro_record, frame, lower_hex
from sahifa.functions.json import whole_json
from sahifa.functions.records import record_break_reason
from sahifa.operators import clean as C
from sahifa.operators import enrich as E
from sahifa.operators import ingest as I
from sahifa.operators import wire as W
from sahifa.plans.common import MESSAGE_KEY, decoded_raw, processed_articles, raw_rows, topic_messages
from sahifa.plans.enrichment import prompt_text
from sahifa.plans.topics import clean_decoded
from sahifa.schemas import (
    AVRO_FIELD_TYPES, PROCESSED_FIELDS, PROCESSED_SCHEMA_ID, RAW_FIELDS, RAW_SCHEMA_ID, RAW_TOPIC,
    WAREHOUSE_COLUMNS,
)
from sahifa.sources import topics as TP
from sahifa.sources import warehouse as WH
from sahifa.sources.ledger import Ledger
from sahifa.sources.tables import read_table
from sahifa.sources.workspace import join, materialize, new_workspace

# ------------------------------------------------------------------ topics


def topic_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Bounded read of the whole raw topic, earliest to latest offset."""
    return topic_messages(spark, folder, RAW_TOPIC)


def topic_consume(spark: SparkSession, folder: str, consumer: str = "all", positions: str | None = None) -> DataFrame:
    """Messages of the raw topic that ``consumer`` has not had yet.

    Positions of named consumers are kept in the folder ``positions``.  A new consumer starts at
    the earliest offset, and without ``positions`` every call is by a new one.  The position moves
    on only after the messages are written, so a run that fails takes them again.
    """
    ledger = Ledger(spark, join(positions or new_workspace(spark, "consumers"), consumer))
    messages = topic_messages(spark, folder, RAW_TOPIC)
    claim = ledger.claim(messages)
    if claim is None:
        return messages.limit(0)
    taken = materialize(claim.messages, "consumed")
    ledger.finish(claim)
    return taken


def topic_publish(spark: SparkSession, folder: str, topics: str | None = None) -> DataFrame:
    """Append the ingested raw rows to the raw topic under ``topics``, and return that topic.

    Rows are checked against the raw schema, encoded, framed and sent without keys.  Publishing
    the same rows again appends nothing.
    """
    topics = topics or new_workspace(spark, "topics")
    rows = raw_rows(spark, folder).withColumn("reject_reason", record_break_reason(RAW_FIELDS))
    framed = W.encode_records(rows.where(F.col("reject_reason").isNull()), RAW_SCHEMA_ID)
    TP.publish_once(spark, topics, RAW_TOPIC, materialize(framed.select("value"), "framed_records"))
    return TP.read_topic(spark, topics, RAW_TOPIC)


def topic_write(spark: SparkSession, folder: str) -> DataFrame:
    """Append two batches of framed records to a topic log and read the whole log back."""
    root = new_workspace(spark, "topic_write")
    framed = W.encode_records(raw_rows(spark, folder), RAW_SCHEMA_ID)
    TP.append_topic(spark, root, RAW_TOPIC, framed, 0)
    TP.append_topic(spark, root, RAW_TOPIC, framed, 1)
    return TP.read_topic(spark, root, RAW_TOPIC)


def warehouse_evolve(spark: SparkSession, folder: str) -> DataFrame:
    """Load processed records, then analyzed ones, into a new table: the table gains the
    enrichment columns and the older rows read null."""
    table = join(new_workspace(spark, "warehouse_evolve"), "articles")
    processed = processed_articles(spark, folder).select(*PROCESSED_FIELDS)
    WH.load_batch(spark, table, processed, batch_id=0)
    analyzed = read_table(spark, folder, "article_store").where(F.col("topic").isNotNull()) \
        .select(*PROCESSED_FIELDS, "topic", "geolocations", "entities")
    WH.load_batch(spark, table, analyzed, batch_id=1)
    return WH.read_warehouse(spark, table).select(*WAREHOUSE_COLUMNS)


# ------------------------------------------------------------------ wire


def wire_unframe(spark: SparkSession, folder: str) -> DataFrame:
    """Every message split into its header fields and its Avro body."""
    audited = W.frame_audit(topic_messages(spark, folder))
    return audited.select("topic", "partition", "offset", "magic", "schema_id", "frame_ok",
                          F.when(F.col("schema_id").isNotNull(), lower_hex(W.body(F.col("value")))).alias("body_hex"))


def wire_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Raw-topic messages decoded under the raw schema; undecodable ones carry a reason."""
    return decoded_raw(spark, folder).select(*MESSAGE_KEY, "reject_reason", *RAW_FIELDS)


def wire_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned raw-topic rows encoded as processed-schema Avro bodies, without a frame."""
    rows = clean_decoded(decoded_raw(spark, folder))
    return rows.select(*MESSAGE_KEY, lower_hex(avro_record(AVRO_FIELD_TYPES[PROCESSED_SCHEMA_ID])).alias("body_hex"))


def wire_frame(spark: SparkSession, folder: str) -> DataFrame:
    """The same bodies with the marker byte and the processed schema id in front."""
    rows = clean_decoded(decoded_raw(spark, folder))
    return rows.select(*MESSAGE_KEY, frame(PROCESSED_SCHEMA_ID, avro_record(AVRO_FIELD_TYPES[PROCESSED_SCHEMA_ID]))
                       .alias("value"))


def record_check(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned rows refused by the processed schema, in which no field may be null."""
    decoded = decoded_raw(spark, folder).where(F.col("reject_reason").isNull())
    cleaned = C.clean_articles(decoded.select(*MESSAGE_KEY, *RAW_FIELDS))
    checked = cleaned.withColumn("reason", record_break_reason(PROCESSED_FIELDS))
    return checked.where(F.col("reason").isNotNull()).select(*MESSAGE_KEY, "reason")


# ------------------------------------------------------------------ feeds


def _items(spark: SparkSession, folder: str) -> DataFrame:
    polls = I.distinct_polls(read_table(spark, folder, "feed_responses"))
    return I.explode_items(I.parse_envelope(polls))


def feed_unwrap(spark: SparkSession, folder: str) -> DataFrame:
    """One row per item of each usable body, with its position."""
    return _items(spark, folder).select("fetch_id", "source", F.col("pos").cast("int").alias("pos"),
                                        F.to_json("item").alias("item"))


def feed_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Every object item mapped onto the article fields by key presence, with its reject reason."""
    mapped = I.item_reason_and_fields(_items(spark, folder))
    return mapped.where(F.col("item_reason").isNull() | (F.col("item_reason") != "not_object")).select(
        "fetch_id", F.col("pos").cast("int").alias("pos"), "item_reason", *I.ARTICLE_FIELDS)


def feed_require_title(spark: SparkSession, folder: str) -> DataFrame:
    """Object items with neither title key: each would fail its feed, and is quarantined."""
    mapped = I.item_reason_and_fields(_items(spark, folder))
    return mapped.where(F.col("item_reason") == "no_title").select(
        "fetch_id", F.col("pos").cast("int").alias("pos"), F.to_json("item").alias("item"))


def feed_tag_source(spark: SparkSession, folder: str) -> DataFrame:
    """Each kept row's source is its feed's name, whatever ``source`` the item itself sends."""
    items = _items(spark, folder).select("fetch_id", F.col("pos").cast("int").alias("pos"),
                                         F.try_variant_get("item", "$.source", "string").alias("item_source"))
    return raw_rows(spark, folder).select("fetch_id", "pos", "source").join(items, ["fetch_id", "pos"], "left")


def feed_limit(spark: SparkSession, folder: str) -> DataFrame:
    """Valid items with their positions and whether the per-response cap keeps them."""
    mapped = I.item_reason_and_fields(_items(spark, folder)).where(F.col("item_reason").isNull())
    return mapped.select("fetch_id", "source", F.col("pos").cast("int").alias("pos"),
                         (F.col("pos") < I.DEFAULT_ITEM_CAP).alias("kept"))


def feed_union(spark: SparkSession, folder: str) -> DataFrame:
    """All feeds' rows as one bag: per-feed row counts, duplicates kept."""
    return raw_rows(spark, folder).groupBy("source").agg(F.count(F.lit(1)).alias("rows"),
                                                         F.count_distinct("url").alias("distinct_urls"))


# ------------------------------------------------------------------ clean steps


def _decoded_rows(spark: SparkSession, folder: str) -> DataFrame:
    return decoded_raw(spark, folder).where(F.col("reject_reason").isNull()).select(*MESSAGE_KEY, *RAW_FIELDS)


def clean_filter_url(spark: SparkSession, folder: str) -> DataFrame:
    return C.drop_null_url(_decoded_rows(spark, folder))


def clean_fill_defaults(spark: SparkSession, folder: str) -> DataFrame:
    return C.fill_defaults(C.drop_null_url(_decoded_rows(spark, folder)))


def clean_trim(spark: SparkSession, folder: str) -> DataFrame:
    return C.trim_fields(C.fill_defaults(C.drop_null_url(_decoded_rows(spark, folder))))


def clean_word_count(spark: SparkSession, folder: str) -> DataFrame:
    return C.add_word_count(C.trim_fields(C.fill_defaults(C.drop_null_url(_decoded_rows(spark, folder)))))


def clean_mark_processed(spark: SparkSession, folder: str) -> DataFrame:
    return C.clean_articles(_decoded_rows(spark, folder))


# ------------------------------------------------------------------ enrich steps


def prompt_truncate(spark: SparkSession, folder: str) -> DataFrame:
    """The model input of each processed article: content cut to 6,000 code points."""
    articles = processed_articles(spark, folder)
    return articles.select(*MESSAGE_KEY, prompt_text(F.col("content")).alias("prompt"),
                           F.char_length("content").alias("content_chars"))


def tool_call_select(spark: SparkSession, folder: str) -> DataFrame:
    """Per processed message with a usable reply: the first call of the wanted tool."""
    replies = E.latest_usable_reply(read_table(spark, folder, "model_replies"))
    calls = F.try_variant_get(whole_json(F.col("reply")), "$.tool_calls", "array<variant>")
    first = F.get(F.filter(calls, lambda c: F.try_variant_get(c, "$.tool_name", "string") == E.TOOL_NAME), 0)
    articles = processed_articles(spark, folder).select(*MESSAGE_KEY)
    return articles.join(replies, MESSAGE_KEY).select(
        *MESSAGE_KEY, F.to_json(first).alias("tool_call")).where(F.col("tool_call").isNotNull())
