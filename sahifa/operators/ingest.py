"""The ingest stage: landed feed responses to raw article rows.

Bodies are parsed once into Spark's VARIANT type, which keeps the difference
between a missing key, a JSON null and a string, so the feed's key aliases
are chosen by presence exactly as the feeds intend.  A body is a JSON array of
items or an object with a ``results`` array; ``[]`` and ``{}`` are empty.
Anything else is quarantined with a reason instead of failing the feed, and
so is any item that is not an object, lacks a title, or has a null or
non-string chosen field.  Valid items below the per-response cap become rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from sahifa.functions.json import whole_json
from sahifa.operators.quarantine import QUARANTINE, check_rejects
from sahifa.schemas import DEFAULT_ITEM_CAP
from sahifa.sources.workspace import materialize

# Key aliases per article field, in order of preference; None means no default.
FIELD_ALIASES = {
    "title": (("title", "headline"), None),
    "date": (("date", "pubDate"), ""),
    "image": (("image", "imageUrl"), ""),
    "content": (("content",), ""),
    "url": (("url",), ""),
}
ARTICLE_FIELDS = tuple(FIELD_ALIASES)

STAGE = "ingest"


def distinct_polls(responses: DataFrame) -> DataFrame:
    """One row per ``fetch_id``: a poll that landed twice is the same poll.

    Ids alone are counted first.  Bodies are large and few polls land twice, so only the bodies of
    those are shuffled.
    """
    counts = responses.groupBy("fetch_id").agg(F.count(F.lit(1)).alias("copies"))
    repeated = materialize(counts.where("copies > 1").select("fetch_id"), "repeated_polls")
    if repeated.isEmpty():
        return responses
    copies = responses.join(repeated, responses["fetch_id"].eqNullSafe(repeated["fetch_id"]), "left_semi")
    return without_polls(responses, repeated).unionByName(copies.dropDuplicates(["fetch_id"]))


def without_polls(responses: DataFrame, polls: DataFrame) -> DataFrame:
    """The responses whose ``fetch_id`` isn't in ``polls``, which is broadcast if it is small."""
    return responses.join(polls, responses["fetch_id"].eqNullSafe(polls["fetch_id"]), "left_anti")


def _variant_key(item: Column, key: str) -> Column:
    return F.try_variant_get(item, f"$.{key}", "variant")


def chosen_value(item: Column, keys: tuple[str, ...]) -> Column:
    """The value under the first key present (a JSON null counts as present)."""
    return F.coalesce(*[_variant_key(item, k) for k in keys])


def parse_envelope(polls: DataFrame) -> DataFrame:
    """Add ``items`` (array of variants) and ``envelope_reason`` for each poll.

    The body is parsed once into a column; every later test reads that column.
    """
    parsed = polls.withColumn("_doc", whole_json(F.col("body")))
    doc = F.col("_doc")
    is_object = F.coalesce(F.startswith(F.schema_of_variant(doc), F.lit("OBJECT")), F.lit(False))
    as_array = F.try_variant_get(doc, "$", "array<variant>")
    results = F.try_variant_get(doc, "$.results", "array<variant>")
    empty_object = is_object & F.try_variant_get(doc, "$", "map<string,variant>").isNotNull() \
        & (F.size(F.try_variant_get(doc, "$", "map<string,variant>")) == 0)
    items = (
        F.when(as_array.isNotNull(), as_array)
        .when(is_object & results.isNotNull(), results)
        .when(empty_object, F.expr("cast(array() as array<variant>)"))
    )
    reason = (
        F.when(F.col("body").isNull(), F.lit(None).cast("string"))
        .when(doc.isNull(), F.lit("bad_json"))
        .when(F.col("items").isNull(), F.lit("bad_envelope"))
    )
    return parsed.withColumn("items", items).withColumn("envelope_reason", reason).drop("_doc")


def explode_items(parsed: DataFrame) -> DataFrame:
    """One row per element of a usable body, every position, with ``pos`` and ``n_items``.

    The outer form of the generator is used and empty rows are dropped after it,
    so the optimizer has no reason to re-evaluate the body parse in a pushed-down
    filter.
    """
    exploded = parsed.select("*", F.posexplode_outer("items").alias("pos", "item"))
    return (exploded.where(F.col("pos").isNotNull())
            .withColumn("n_items", F.size("items"))
            .drop("items"))


def item_reason_and_fields(items: DataFrame) -> DataFrame:
    """Map key variants onto the article fields and add ``item_reason``.

    The chosen value of each field is materialized once as a variant column,
    and the checks and string values are read from those columns.
    """
    item = F.col("item")
    chosen_cols = {f"_{f}": chosen_value(item, keys) for f, (keys, _) in FIELD_ALIASES.items()}
    staged = items.withColumn("_is_object", F.startswith(F.schema_of_variant(item), F.lit("OBJECT"))) \
        .withColumns(chosen_cols)
    chosen = {f: F.col(f"_{f}") for f in FIELD_ALIASES}
    any_null = F.lit(False)
    any_non_string = F.lit(False)
    for c in chosen.values():
        any_null = any_null | F.coalesce(F.is_variant_null(c), F.lit(False))
        any_non_string = any_non_string | F.coalesce(F.schema_of_variant(c) != "STRING", F.lit(False))
    reason = (
        F.when(~F.col("_is_object"), F.lit("not_object"))
        .when(chosen["title"].isNull(), F.lit("no_title"))
        .when(any_null, F.lit("null_field"))
        .when(any_non_string, F.lit("bad_type"))
    )
    values = {}
    for f, (keys, default) in FIELD_ALIASES.items():
        v = F.try_variant_get(chosen[f], "$", "string")
        values[f] = v if default is None else F.coalesce(v, F.lit(default))
    return (staged.withColumn("item_reason", reason)
            .withColumns({f: F.when(F.col("item_reason").isNull(), v) for f, v in values.items()})
            .drop("_is_object", *chosen_cols))


def ingest_items(responses: DataFrame) -> DataFrame:
    """All items of all usable bodies with their mapped fields and reject reason."""
    return distinct_polls(responses).transform(parse_envelope).transform(explode_items).transform(item_reason_and_fields)


def ingest_rows(responses: DataFrame) -> DataFrame:
    """One table from which both ingest outputs are read, so each body is parsed once.

    Every item of a usable body is a row (``pos`` set); a poll whose body gave
    no items keeps one row with ``pos`` null, carrying ``envelope_reason`` and,
    for refused bodies only, the body itself as ``rejected_body``.  Likewise, only
    refused items keep their ``item``.
    """
    parsed = distinct_polls(responses).transform(parse_envelope)
    rows = parsed.select("fetch_id", "source", "requested_at", "envelope_reason", F.col("body").isNotNull().alias("has_body"),
                         F.when(F.col("envelope_reason").isNotNull(), F.col("body")).alias("rejected_body"),
                         F.posexplode_outer("items").alias("pos", "item"))
    return item_reason_and_fields(rows).withColumn("item", F.when(F.col("item_reason").isNotNull(), F.col("item")))


def raw_articles(items: DataFrame, cap: int = DEFAULT_ITEM_CAP) -> DataFrame:
    """Valid items below the cap, as raw article rows tagged with the feed's name."""
    return (items.where(F.col("item_reason").isNull() & (F.col("pos") < cap))
            .select("fetch_id", F.col("pos").cast("int").alias("pos"), *ARTICLE_FIELDS, "source",
                    "requested_at"))


def rejects_from_rows(rows: DataFrame) -> DataFrame:
    """Quarantine rows from an ``ingest_rows`` table: refused bodies (``pos`` null) and items."""
    response = F.col("pos").isNull() & F.col("envelope_reason").isNotNull()
    item = F.col("pos").isNotNull() & F.col("item_reason").isNotNull()
    return rows.where(response | item).select(
        "fetch_id", F.col("pos").cast("int").alias("pos"), F.lit(STAGE).alias("stage"),
        F.coalesce("envelope_reason", "item_reason").alias("reason"),
        F.when(F.col("pos").isNull(), F.col("rejected_body")).otherwise(F.to_json(F.col("item"))).alias("payload"),
        "source", "requested_at")


def count_outcomes(rows: DataFrame, cap: int = DEFAULT_ITEM_CAP) -> DataFrame:
    """``stage, outcome, rows``: what became of the polls and items of an ``ingest_rows`` table."""
    poll = F.col("pos").isNull() | (F.col("pos") == 0)
    valid = F.col("pos").isNotNull() & F.col("item_reason").isNull()
    found = {
        ("fetch", "ok"): poll & F.col("has_body"),
        ("fetch", "failed"): poll & ~F.col("has_body"),
        (STAGE, "rejected_response"): poll & F.col("envelope_reason").isNotNull(),
        (STAGE, "rejected_item"): F.col("pos").isNotNull() & F.col("item_reason").isNotNull(),
        (STAGE, "capped"): valid & (F.col("pos") >= cap),
        (STAGE, "out"): valid & (F.col("pos") < cap),
    }
    counts = [F.struct(F.lit(stage).alias("stage"), F.lit(outcome).alias("outcome"), F.count_if(which).alias("rows"))
              for (stage, outcome), which in found.items()]
    return rows.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))


def ingest(responses: DataFrame, cap: int = DEFAULT_ITEM_CAP,
           on_error: str = QUARANTINE) -> tuple[DataFrame, DataFrame]:
    """Return ``(raw_rows, rejects)`` for a table of landed responses.

    With ``on_error="fail"`` any rejected response or item raises instead.
    """
    rows = ingest_rows(responses)
    return split_rows(rows, cap, on_error)


def split_rows(rows: DataFrame, cap: int = DEFAULT_ITEM_CAP, on_error: str = QUARANTINE) -> tuple[DataFrame, DataFrame]:
    """``(raw_rows, rejects)`` from an ``ingest_rows`` table (written first, to parse bodies once)."""
    rejects = rejects_from_rows(rows)
    check_rejects(rejects, on_error)
    return raw_articles(rows.where(F.col("pos").isNotNull()), cap), rejects
