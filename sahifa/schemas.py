"""Record schemas, topic names and fixed settings shared by every stage.

Articles gain columns stage by stage: the raw record has six strings, the
processed record adds a word count and a flag, the analyzed record adds the
enrichment.  Field order matters because the Avro binary encoding is
positional.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Topic names of the three stages, and the schema id each topic's frames carry.
RAW_TOPIC = "news.articles.raw"
PROCESSED_TOPIC = "news.articles.processed"
ANALYZED_TOPIC = "news.articles.analyzed"

RAW_SCHEMA_ID = 11
PROCESSED_SCHEMA_ID = 12
ANALYZED_SCHEMA_ID = 13

TOPIC_SCHEMA_IDS = {
    RAW_TOPIC: RAW_SCHEMA_ID,
    PROCESSED_TOPIC: PROCESSED_SCHEMA_ID,
    ANALYZED_TOPIC: ANALYZED_SCHEMA_ID,
}

RAW_FIELDS = ("title", "date", "image", "content", "url", "source")
PROCESSED_FIELDS = RAW_FIELDS + ("word_count", "processed")
ANALYZED_FIELDS = PROCESSED_FIELDS + ("topic", "geolocations", "entities")

# Avro field types per schema id, in record order.
AVRO_FIELD_TYPES = {
    RAW_SCHEMA_ID: [(f, "string") for f in RAW_FIELDS],
    PROCESSED_SCHEMA_ID: [(f, "string") for f in RAW_FIELDS]
    + [("word_count", "int"), ("processed", "boolean")],
    ANALYZED_SCHEMA_ID: [(f, "string") for f in RAW_FIELDS]
    + [("word_count", "int"), ("processed", "boolean"), ("topic", "string"),
       ("geolocations", "array<string>"), ("entities", "array<string>")],
}

STRING_ARRAY = T.ArrayType(T.StringType(), True)

RAW_STRUCT = T.StructType([T.StructField(f, T.StringType(), True) for f in RAW_FIELDS])
PROCESSED_STRUCT = T.StructType(
    RAW_STRUCT.fields
    + [T.StructField("word_count", T.IntegerType(), True),
       T.StructField("processed", T.BooleanType(), True)]
)
ANALYZED_STRUCT = T.StructType(
    PROCESSED_STRUCT.fields
    + [T.StructField("topic", T.StringType(), True),
       T.StructField("geolocations", STRING_ARRAY, True),
       T.StructField("entities", STRING_ARRAY, True)]
)

# The warehouse table: analyzed columns plus load bookkeeping.
WAREHOUSE_STRUCT = T.StructType(
    ANALYZED_STRUCT.fields
    + [T.StructField("batch_id", T.LongType(), True),
       T.StructField("loaded_at", T.TimestampType(), True)]
)
WAREHOUSE_COLUMNS = tuple(f.name for f in WAREHOUSE_STRUCT.fields)

# Landed feed polls, as the landing table stores them.
FEED_RESPONSE_STRUCT = T.StructType([
    T.StructField("fetch_id", T.LongType(), True),
    T.StructField("run_id", T.LongType(), True),
    T.StructField("source", T.StringType(), True),
    T.StructField("requested_at", T.TimestampType(), True),
    T.StructField("landed_at", T.TimestampType(), True),
    T.StructField("http_status", T.IntegerType(), True),
    T.StructField("attempts", T.IntegerType(), True),
    T.StructField("error", T.StringType(), True),
    T.StructField("body", T.StringType(), True),
])

# A topic log as a log source delivers it.
TOPIC_MESSAGE_STRUCT = T.StructType([
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestamp_type", T.IntegerType(), True),
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
])

MODEL_REPLY_STRUCT = T.StructType([
    T.StructField("reply_id", T.LongType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("model", T.StringType(), True),
    T.StructField("requested_at", T.TimestampType(), True),
    T.StructField("latency_ms", T.IntegerType(), True),
    T.StructField("error", T.StringType(), True),
    T.StructField("reply", T.StringType(), True),
])

# Quarantine rows: which stage refused a row, why, and what it was.
REJECT_COLUMNS = ("stage", "reason", "payload")

# Defaults that fill null article fields during cleaning.
CLEAN_FILL_DEFAULTS = {"title": "Untitled", "content": "No Content", "source": "Unknown", "url": "No url"}

# Feed items keep this many entries per response.
DEFAULT_ITEM_CAP = 30

# Model input is cut to this many characters of content.
PROMPT_MAX_CHARS = 6000

# Model call settings.
MODEL_TEMPERATURE = 0.1
MODEL_MAX_TOKENS = 1000

# The tool the model is asked to call, whose parameters carry the enrichment.
TOOL_NAME = "extract_article_facts"

# Tokens for dictionary matching: maximal runs of Unicode letters, marks and digits.
TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# Arabic proclitics that may be attached to the first word of a dictionary term:
# wa, fa, bi, li, ka, wa+bi, wa+li, fa+bi, fa+li.
ARABIC_PREFIXES = ("و", "ف", "ب", "ل", "ك", "وب", "ول", "فب", "فل")
