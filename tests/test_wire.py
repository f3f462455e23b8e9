"""Frame headers, Avro encoding against fixed bytes, and decoding of odd bodies."""

import random

import pytest
from pyspark.sql import functions as F, types as T

from sahifa.functions import binary as B
from sahifa.functions.avro import parse_schema
from sahifa.operators import wire as W
from sahifa.schemas import ANALYZED_SCHEMA_ID, AVRO_FIELD_TYPES, PROCESSED_SCHEMA_ID, RAW_SCHEMA_ID
from tests.brute import decode_record

RAW_BODY = "0261" "00" "00" "06622063" "0275" "0273"
PROCESSED_BODY = RAW_BODY + "0401"
ANALYZED_BODY = PROCESSED_BODY + "0274" "02026700" "00"


def _analyzed_frame(spark):
    schema = T.StructType([T.StructField(n, {"string": T.StringType(), "int": T.IntegerType(),
                                             "boolean": T.BooleanType(),
                                             "array<string>": T.ArrayType(T.StringType())}[k])
                           for n, k in AVRO_FIELD_TYPES[ANALYZED_SCHEMA_ID]])
    return spark.createDataFrame([("a", "", "", "b c", "u", "s", 2, True, "t", ["g"], [])], schema)


def test_encoded_bodies_match_fixed_bytes(spark):
    df = _analyzed_frame(spark)
    row = df.select(*[B.lower_hex(B.avro_record(AVRO_FIELD_TYPES[i])).alias(str(i))
                      for i in (RAW_SCHEMA_ID, PROCESSED_SCHEMA_ID, ANALYZED_SCHEMA_ID)]).first()
    assert row["11"] == RAW_BODY
    assert row["12"] == PROCESSED_BODY
    assert row["13"] == ANALYZED_BODY


def test_frame_header_is_marker_and_big_endian_id(spark):
    got = spark.range(1).select(B.lower_hex(B.frame(258, F.expr("X''"))).alias("h")).first()["h"]
    assert got == "0000000102"


def test_varint_boundaries(spark):
    rows = spark.createDataFrame([(v,) for v in (0, 1, 63, 64, 127, 128, 300, 2**31 - 1, -1, -(2**31))], "v int")
    got = [r["h"] for r in rows.select(B.lower_hex(B.avro_int(F.col("v"))).alias("h")).collect()]

    def ref(n):
        z = (n << 1) ^ (n >> 31)
        z &= 0xFFFFFFFF
        out = b""
        while True:
            b = z & 0x7F
            z >>= 7
            out += bytes([b | (0x80 if z else 0)])
            if not z:
                return out.hex()
    assert got == [ref(v) for v in (0, 1, 63, 64, 127, 128, 300, 2**31 - 1, -1, -(2**31))]


def _decoded(spark, bodies, schemas=AVRO_FIELD_TYPES):
    """Each ``(schema id, body in hex)`` as a tuple of its fields, None if it does not decode."""
    rows = [(k, i, bytes(5) + bytes.fromhex(b)) for k, (i, b) in enumerate(bodies)]
    found = W.decode_bodies(spark.createDataFrame(rows, "k int, id int, value binary"), F.col("id"), schemas).orderBy("k").collect()
    assert [r["undecoded_value"] is None for r in found] == [r["body_ok"] for r in found]
    return [tuple(r[n] for n in W.DECODED_NAMES) if r["body_ok"] else None for r in found]


def test_decoder_reads_blocks_with_negative_counts(spark):
    bodies = [(ANALYZED_SCHEMA_ID, PROCESSED_BODY + "0274" + "0104026700" + "00"),
              (ANALYZED_SCHEMA_ID, PROCESSED_BODY + "0274" + "020261" + "04026200" + "00" + "00"),  # two blocks
              (ANALYZED_SCHEMA_ID, PROCESSED_BODY + "0274" + "0103026700" + "00"),  # a block of negative size
              (ANALYZED_SCHEMA_ID, PROCESSED_BODY + "0274" + "FFFFFFFFFFFFFFFFFF01" + "00")]  # as many items as fit no body
    assert _decoded(spark, bodies) == [("a", "", "", "b c", "u", "s", 2, True, "t", ["g"], []),
                                       ("a", "", "", "b c", "u", "s", 2, True, "t", ["a", "b", ""], []), None, None]


def test_decoder_refuses_truncated_and_trailing_bytes(spark):
    bodies = ["0261" "00" "00" "0662", RAW_BODY + "00", "04D8A30000000000", "02FF0000000000", ""]  # the fourth isn't UTF-8
    assert _decoded(spark, [(RAW_SCHEMA_ID, b) for b in bodies]) == [
        None, None, ("أ", "", "", "", "", "") + (None,) * 5, None, None]


def test_decoder_agrees_with_a_plain_reader_on_damaged_bodies(spark):
    # Bytes of valid bodies are changed, dropped or added at random for the test.
    rng = random.Random(5)
    bodies = []
    for k in range(600):
        schema_id = (RAW_SCHEMA_ID, PROCESSED_SCHEMA_ID, ANALYZED_SCHEMA_ID)[k % 3]
        body = bytearray.fromhex({RAW_SCHEMA_ID: RAW_BODY, PROCESSED_SCHEMA_ID: PROCESSED_BODY, ANALYZED_SCHEMA_ID: ANALYZED_BODY}[schema_id])
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(body))
            body[at:at + rng.randrange(2)] = rng.choice([b"", b"\x00", b"\x02", b"\x80", b"\x82\x00", b"\xff", b"\x01"])
        bodies.append((schema_id, body.hex()))
    expected = [decode_record(bytes.fromhex(b), i) for i, b in bodies]
    assert 100 < sum(x is None for x in expected) < 500
    assert _decoded(spark, bodies) == [x and x + (None,) * (11 - len(x)) for x in expected]


def test_messages_of_other_schemas_decode_by_name(spark):
    # An earlier schema made up for the test: other order, no image or source, an optional date and a field nobody reads.
    earlier = parse_schema("""{"type": "record", "name": "article", "fields": [
      {"name": "url", "type": "string"}, {"name": "views", "type": "long"}, {"name": "date", "type": ["null", "string"]},
      {"name": "title", "type": {"type": "string"}}, {"name": "content", "type": ["string", "null"]}]}""")
    rows = [(0, "0000000007" "0275" "80808080808001" "00" "0274" "0002" "63"), (1, "0000000007" "0275" "01" "02" "0264" "0274" "02"),
            (2, "000000000b" + RAW_BODY), (3, "0000000007" "0275" "01" "04" "0264" "0274" "02"), (4, "0000000008" + RAW_BODY)]
    df = spark.createDataFrame([(k, bytes.fromhex(v)) for k, v in rows], "offset long, value binary")
    found = W.decode_topic(df, RAW_SCHEMA_ID, {7: earlier}).orderBy("offset").collect()
    assert [(r["reject_reason"], r["title"], r["date"], r["image"], r["content"], r["url"]) for r in found] == [
        (None, "t", None, None, "c", "u"), (None, "t", "d", None, None, "u"), (None, "a", "", "", "b c", "u"),
        ("bad_body", None, None, None, None, None), ("unknown_schema", None, None, None, None, None)]
    with pytest.raises(ValueError, match="title"):
        W.decode_topic(df, RAW_SCHEMA_ID, {7: [("title", "int")]})


def test_frame_reject_reasons(spark):
    header = bytes.fromhex("000000000b")
    rows = [
        (0, None),
        (1, bytes.fromhex("0000")),
        (2, bytes.fromhex("01000000b0") + bytes.fromhex(RAW_BODY)),
        (3, bytes.fromhex("000000000c") + bytes.fromhex(PROCESSED_BODY)),
        (4, bytes.fromhex("0000000063") + bytes.fromhex(RAW_BODY)),
        (5, header + bytes.fromhex("02610000066220")),
        (6, header + bytes.fromhex(RAW_BODY)),
    ]
    df = spark.createDataFrame(rows, "offset long, value binary").withColumn("partition", F.lit(0))
    got = {r["offset"]: r["reject_reason"] for r in W.decode_topic(df, RAW_SCHEMA_ID).collect()}
    assert got == {0: "null_value", 1: "short_frame", 2: "bad_magic", 3: "unknown_schema",
                   4: "unknown_schema", 5: "bad_body", 6: None}


def test_round_trip_of_odd_strings(spark):
    # made-up odd strings for the test: Arabic, edge spaces, tatweel, no-break space, emoji, CR LF
    texts = ["", " ", "خبر عاجل", "ـــ", "a b", "😀 x", "line\r\nnext", "x" * 300]
    rows = [(i, t, t[::-1], "", t, "u" + t, "s") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "offset long, title string, date string, image string, content string, "
                                     "url string, source string")
    framed = W.encode_records(df, RAW_SCHEMA_ID).select("offset", "value", F.lit(0).alias("partition"))
    back = W.decode_topic(framed, RAW_SCHEMA_ID).orderBy("offset").collect()
    assert [r["reject_reason"] for r in back] == [None] * len(texts)
    assert [(r["title"], r["date"], r["content"], r["url"]) for r in back] == \
        [(t, t[::-1], t, "u" + t) for t in texts]


def test_frame_audit_columns(spark):
    df = spark.createDataFrame(
        [("news.articles.raw", None), ("news.articles.raw", b""), ("news.articles.processed", bytes.fromhex("000000000c01")),
         ("news.articles.analyzed", bytes.fromhex("0000000063"))], "topic string, value binary")
    got = [tuple(r) for r in W.frame_audit(df).select("magic", "schema_id", "body_bytes", "frame_ok").collect()]
    assert got == [(None, None, None, False), (None, None, None, False), (0, 12, 1, True), (0, 99, 0, False)]


ANALYZED_AVRO_SCHEMA = """{"type": "record", "name": "analyzed", "fields": [
  {"name": "title", "type": "string"}, {"name": "date", "type": "string"},
  {"name": "image", "type": "string"}, {"name": "content", "type": "string"},
  {"name": "url", "type": "string"}, {"name": "source", "type": "string"},
  {"name": "word_count", "type": "int"}, {"name": "processed", "type": "boolean"},
  {"name": "topic", "type": "string"},
  {"name": "geolocations", "type": {"type": "array", "items": "string"}},
  {"name": "entities", "type": {"type": "array", "items": "string"}}]}"""


def test_encoder_agrees_with_the_java_avro_library(spark, sf001):
    import os
    jvm = spark.sparkContext._jvm
    try:
        schema = jvm.org.apache.avro.Schema.Parser().parse(ANALYZED_AVRO_SCHEMA)
    except Exception:
        pytest.skip("Avro Java library not on the classpath")
    reader = jvm.org.apache.avro.generic.GenericDatumReader(schema)
    factory = jvm.org.apache.avro.io.DecoderFactory.get()
    rows = spark.read.parquet(os.path.join(sf001, "article_store.parquet"))
    rows = rows.where(F.col("topic").isNotNull() & F.col("geolocations").isNotNull() & F.col("entities").isNotNull()
                      & ~F.exists("geolocations", lambda x: x.isNull()) & ~F.exists("entities", lambda x: x.isNull()))
    encoded = rows.select(*[n for n, _ in AVRO_FIELD_TYPES[ANALYZED_SCHEMA_ID]],
                          B.avro_record(AVRO_FIELD_TYPES[ANALYZED_SCHEMA_ID]).alias("body")).collect()
    assert encoded
    for r in encoded:
        rec = reader.read(None, factory.binaryDecoder(bytearray(r["body"]), None))
        assert rec.get("title").toString() == r["title"]
        assert rec.get("content").toString() == r["content"]
        assert rec.get("word_count") == r["word_count"] and rec.get("processed") == r["processed"]
        assert [x.toString() for x in rec.get("entities")] == r["entities"]
        assert [x.toString() for x in rec.get("geolocations")] == r["geolocations"]
        assert decode_record(bytes(r["body"]), ANALYZED_SCHEMA_ID)[3] == r["content"]


def test_decoder_agrees_with_the_java_avro_library_on_landed_messages(spark, sf001):
    import os
    jvm = spark.sparkContext._jvm
    fields = ",".join(f'{{"name": "{n}", "type": "{"string" if k == "string" else k}"}}'
                      for n, k in AVRO_FIELD_TYPES[PROCESSED_SCHEMA_ID])
    try:
        schema = jvm.org.apache.avro.Schema.Parser().parse(
            f'{{"type": "record", "name": "processed", "fields": [{fields}]}}')
    except Exception:
        pytest.skip("Avro Java library not on the classpath")
    reader = jvm.org.apache.avro.generic.GenericDatumReader(schema)
    factory = jvm.org.apache.avro.io.DecoderFactory.get()
    msgs = spark.read.parquet(os.path.join(sf001, "topic_messages.parquet")).where(F.col("topic") == "news.articles.processed")
    found = W.decode_topic(msgs, PROCESSED_SCHEMA_ID).where("reject_reason is null").join(msgs.select("partition", "offset", "value"), ["partition", "offset"]).collect()
    assert found
    for r in found:
        rec = reader.read(None, factory.binaryDecoder(bytearray(r["value"][5:]), None))
        assert [r[n] for n, _ in AVRO_FIELD_TYPES[PROCESSED_SCHEMA_ID]] == [
            rec.get(n).toString() if k == "string" else rec.get(n) for n, k in AVRO_FIELD_TYPES[PROCESSED_SCHEMA_ID]]
