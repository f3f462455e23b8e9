"""Properties: decode undoes encode, partition count does not matter, every row is accounted for."""

import random

from pyspark.sql import functions as F, types as T

from sahifa.operators import ingest as I
from sahifa.operators import wire as W
from sahifa.plans import end_to_end
from sahifa.schemas import ANALYZED_SCHEMA_ID, AVRO_FIELD_TYPES

# Characters for made-up strings: ASCII, Arabic letters and marks, tatweel, spaces of
# several kinds, an emoji and a character outside the Basic Multilingual Plane.
ALPHABET = "ab z" + "خبرالرباطعاجل" + "َِـ" + " \t\n\r" + "\U0001F600" + "\U00020000"


def _text(rng, limit):
    return "".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, limit)))


def test_decode_undoes_encode_on_random_records(spark):
    rng = random.Random(7)
    rows = []
    for i in range(300):
        rows.append((i, _text(rng, 5), _text(rng, 3), "", _text(rng, 400 if i % 10 else 3000), _text(rng, 8),
                     _text(rng, 4), rng.randint(-(2**31), 2**31 - 1), rng.random() < 0.5, _text(rng, 6),
                     [_text(rng, 6) for _ in range(rng.randint(0, 5))], [_text(rng, 6) for _ in range(rng.randint(0, 70))]))
    types = {"string": T.StringType(), "int": T.IntegerType(), "boolean": T.BooleanType(),
             "array<string>": T.ArrayType(T.StringType())}
    schema = T.StructType([T.StructField("offset", T.LongType())]
                          + [T.StructField(n, types[k]) for n, k in AVRO_FIELD_TYPES[ANALYZED_SCHEMA_ID]])
    df = spark.createDataFrame(rows, schema)
    framed = W.encode_records(df, ANALYZED_SCHEMA_ID).select(
        F.lit("news.articles.analyzed").alias("topic"), F.lit(0).alias("partition"), "offset",
        F.current_timestamp().alias("timestamp"), "value")
    back = {r["offset"]: r for r in W.decode_by_header(framed).collect()}
    assert len(back) == len(rows)
    names = [n if n != "topic" else "article_topic" for n, _ in AVRO_FIELD_TYPES[ANALYZED_SCHEMA_ID]]
    for row in rows:
        assert tuple(back[row[0]][n] for n in names) == row[1:]


def test_ingest_does_not_depend_on_partitioning(spark, sf001):
    import os
    responses = spark.read.parquet(os.path.join(sf001, "feed_responses.parquet"))
    outs = []
    for n in (1, 7):
        raw, rejects = I.ingest(responses.repartition(n))
        outs.append((sorted(map(tuple, raw.drop("requested_at").collect())),
                     sorted((r["fetch_id"], r["pos"] if r["pos"] is not None else -1, r["reason"])
                            for r in rejects.collect())))
    assert outs[0] == outs[1]


def test_every_item_is_output_rejected_or_capped(spark, sf001):
    counts = {(r["stage"], r["outcome"]): r["rows"] for r in end_to_end.stage_counts(spark, sf001).collect()}
    polls = I.parse_envelope(I.distinct_polls(spark.read.parquet(sf001 + "/feed_responses.parquet")))
    items = polls.agg(F.sum(F.size("items"))).first()[0]
    usable = polls.where(F.col("items").isNotNull()).count()
    assert counts[("ingest", "out")] + counts[("ingest", "rejected_item")] + counts.get(("ingest", "capped"), 0) == items
    assert counts[("fetch", "ok")] == counts.get(("ingest", "rejected_response"), 0) + usable
    assert counts[("ingest", "out")] == counts[("clean", "out")] == counts[("enrich", "out")]
