"""Message framing and Avro records on the topic log.

A message value is a marker byte 0x00, a 4-byte big-endian schema id, then an
Avro binary body.  Header checks, encoding and decoding are native expressions,
so messages never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, functions as F

from sahifa.functions import binary as B
from sahifa.functions.avro import Fields, field_value, find_fields
from sahifa.schemas import (
    ANALYZED_SCHEMA_ID,
    AVRO_FIELD_TYPES,
    PROCESSED_SCHEMA_ID,
    RAW_SCHEMA_ID,
    TOPIC_SCHEMA_IDS,
)

HEADER_BYTES = 5


def topic_schema_id(topic: Column, ids: Mapping[str, int] = TOPIC_SCHEMA_IDS) -> Column:
    """The schema id a topic's frames must carry, null for unknown topics."""
    expr = None
    for name, sid in ids.items():
        expr = (F.when(topic == name, F.lit(sid)) if expr is None else expr.when(topic == name, F.lit(sid)))
    return expr.cast("bigint")


def frame_audit(messages: DataFrame, ids: Mapping[str, int] = TOPIC_SCHEMA_IDS) -> DataFrame:
    """Add ``magic``, ``schema_id``, ``body_bytes`` and ``frame_ok`` without decoding bodies."""
    value = F.col("value")
    magic = B.byte_at(value, 1)
    schema_id = F.when(F.octet_length(value) >= HEADER_BYTES, B.uint32_be(value, 2))
    expected = topic_schema_id(F.col("topic"), ids)
    return messages.withColumns({
        "magic": magic,
        "schema_id": schema_id,
        "body_bytes": F.when(schema_id.isNotNull(), F.octet_length(value) - HEADER_BYTES).cast("int"),
        "frame_ok": F.coalesce(
            value.isNotNull() & (F.octet_length(value) >= HEADER_BYTES) & (magic == 0) & (schema_id == expected),
            F.lit(False),
        ),
    })


def frame_reject_reason(value: Column, *accepted_ids: int) -> Column:
    """First failing header check for a topic that accepts these schema ids, else null."""
    return (
        F.when(value.isNull(), F.lit("null_value"))
        .when(F.octet_length(value) < HEADER_BYTES, F.lit("short_frame"))
        .when(B.byte_at(value, 1) != 0, F.lit("bad_magic"))
        .when(~B.uint32_be(value, 2).isin(*accepted_ids), F.lit("unknown_schema"))
    )


def body(value: Column) -> Column:
    """The Avro body after the 5-byte header."""
    return F.substring(value, HEADER_BYTES + 1, F.octet_length(value) - HEADER_BYTES)


# ---------------------------------------------------------------- decoding

DECODED_FIELDS = AVRO_FIELD_TYPES[ANALYZED_SCHEMA_ID]
# The analyzed ``topic`` field is named ``article_topic`` in decoded output so
# that it never clashes with the message's own ``topic`` column.
DECODED_NAMES = [("article_topic" if n == "topic" else n) for n, _ in DECODED_FIELDS]


def decode_bodies(df: DataFrame, schema_id_col: Column, schemas: Mapping[int, Fields] = AVRO_FIELD_TYPES) -> DataFrame:
    """Decode each ``value`` after its 5-byte header under the schema whose id is in ``schema_id_col``
    (null or unknown id: not decoded).

    Adds the eleven article columns (null where the schema lacks a field or the
    body is invalid; the analyzed topic as ``article_topic``), ``undecoded_value``
    (the original bytes of messages that did not decode, null otherwise) and
    ``body_ok``.  Every other column passes through except ``value``.
    """
    keep = [c for c in df.columns if c != "value"]
    value, sid, found = F.col("value"), F.col("_decode_id"), F.col("_fields")
    # The generator keeps later filters from repeating the walk over the body below them.
    staged = df.withColumn("_decode_id", schema_id_col.cast("int")).select(
        "*", F.explode_outer(F.array(find_fields(value, HEADER_BYTES, sid, schemas))).alias("_fields"))
    return staged.select(
        *keep,
        *[field_value(value, found, sid, schemas, field, kind).alias(name) for name, (field, kind) in zip(DECODED_NAMES, DECODED_FIELDS)],
        F.when(found.isNull(), value).alias("undecoded_value"), found.isNotNull().alias("body_ok"))


MESSAGE_COLUMNS = ["topic", "partition", "offset", "timestamp", "value"]


def _message_columns(messages: DataFrame) -> list[str]:
    return [c for c in MESSAGE_COLUMNS if c in messages.columns]


def decode_topic(messages: DataFrame, accepted_id: int, others: Mapping[int, Fields] | None = None) -> DataFrame:
    """Check frames against the topic's schema id and decode the valid ones.

    ``others`` are further schemas by id, such as earlier versions, whose messages are valid too.
    Their fields are matched by name; a field that one lacks is null, and unknown ones are skipped.
    ``functions.avro.parse_schema`` reads such a schema from JSON.

    Adds ``reject_reason`` (null for a valid message) and the decoded fields.
    Bodies that do not decode exactly get reason ``bad_body``.
    """
    value = F.col("value")
    schemas = {**(others or {}), accepted_id: AVRO_FIELD_TYPES[accepted_id]}
    staged = messages.select(*_message_columns(messages)).withColumn("reject_reason", frame_reject_reason(value, *schemas))
    decoded = decode_bodies(staged, F.when(F.col("reject_reason").isNull(), B.uint32_be(value, 2)), schemas)
    return decoded.withColumn(
        "reject_reason", F.coalesce(F.col("reject_reason"), F.when(~F.col("body_ok"), F.lit("bad_body")))
    ).drop("body_ok")


def decode_by_header(messages: DataFrame, ids: Mapping[str, int] = TOPIC_SCHEMA_IDS) -> DataFrame:
    """Decode every frame-valid message by the schema id in its own header."""
    audited = frame_audit(messages.select(*_message_columns(messages)), ids)
    decoded = decode_bodies(audited, F.when(F.col("frame_ok"), F.col("schema_id")))
    return decoded.where(F.col("body_ok")).drop("body_ok", "undecoded_value")


# ---------------------------------------------------------------- encoding


def encode_records(df: DataFrame, schema_id: int, value_col: str = "value") -> DataFrame:
    """Add a framed Avro ``value`` for the article columns of ``schema_id``."""
    return df.withColumn(value_col, B.frame(schema_id, B.avro_record(AVRO_FIELD_TYPES[schema_id])))


__all__ = [
    "RAW_SCHEMA_ID", "PROCESSED_SCHEMA_ID", "ANALYZED_SCHEMA_ID",
    "frame_audit", "frame_reject_reason", "decode_bodies", "decode_topic",
    "decode_by_header", "encode_records",
]
