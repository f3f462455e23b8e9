"""The enrich stage: topic, places and entities for each processed article.

Two backends fill the same three columns:

* **Model replies.**  A reply is JSON holding ``tool_calls``; the first call
  of the wanted tool carries a JSON string with ``topic``, ``geolocations``
  and ``entities``.  Replies are parsed into VARIANT and checked field by
  field, so a bad reply quarantines only its own article.
* **Dictionary.**  Article text is cut to the model's input size, lower-cased
  and tokenized; every token n-gram is looked up in the expanded lexicon with
  a hash join, broadcast if the lexicon is small enough, and hits are folded
  per article with one grouped aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from sahifa.functions.json import whole_json
from sahifa.functions.text import prefix_chars, tokens, trim_spaces
from sahifa.schemas import ARABIC_PREFIXES, PROMPT_MAX_CHARS, TOOL_NAME
from sahifa.sources.workspace import materialize as materialize_table

STAGE = "enrich"

# ------------------------------------------------------------- model replies


def latest_usable_reply(replies: DataFrame) -> DataFrame:
    """Per message: the reply of the latest successful call (ties: larger reply_id)."""
    ok = replies.where(F.col("error").isNull() & F.col("reply").isNotNull())
    return ok.groupBy("partition", "offset").agg(
        F.max_by("reply", F.struct("requested_at", "reply_id")).alias("reply"))


def _is_object(v: Column) -> Column:
    return F.coalesce(F.startswith(F.schema_of_variant(v), F.lit("OBJECT")), F.lit(False))


def _is_string(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v) == "STRING", F.lit(False))


def _string_list_ok(arr: Column) -> Column:
    return arr.isNotNull() & F.forall(arr, lambda x: _is_string(x))


def reply_fields(reply: Column, tool_name: str = TOOL_NAME) -> dict[str, Column]:
    """Reason (null when usable) and the three enrichment values of one reply."""
    v = whole_json(reply)
    calls = F.try_variant_get(v, "$.tool_calls", "array<variant>")
    matching = F.filter(calls, lambda c: F.try_variant_get(c, "$.tool_name", "string") == tool_name)
    params = F.try_variant_get(F.get(matching, 0), "$.tool_parameters", "variant")
    p = whole_json(F.when(_is_string(params), F.try_variant_get(params, "$", "string")))
    topic = F.try_variant_get(p, "$.topic", "variant")
    geo = F.try_variant_get(p, "$.geolocations", "array<variant>")
    ent = F.try_variant_get(p, "$.entities", "array<variant>")
    reason = (
        F.when(reply.isNull(), F.lit("no_reply"))
        .when(~_is_object(v) | calls.isNull(), F.lit("bad_reply"))
        .when(F.size(matching) == 0, F.lit("no_matching_call"))
        .when(~_is_string(params) | ~_is_object(p), F.lit("bad_parameters"))
        .when(~_is_string(topic) | ~_string_list_ok(geo) | ~_string_list_ok(ent), F.lit("bad_field"))
    )
    def as_strings(arr: Column) -> Column:
        return F.transform(arr, lambda x: F.variant_get(x, "$", "string"))

    return {
        "reason": reason,
        "topic": F.try_variant_get(topic, "$", "string"),
        "geolocations": as_strings(geo),
        "entities": as_strings(ent),
    }


def attach_replies(articles: DataFrame, replies: DataFrame) -> DataFrame:
    """Join each article to its chosen reply and add ``enrich_reason`` and the three fields."""
    chosen = latest_usable_reply(replies)
    joined = articles.join(chosen, ["partition", "offset"], "left")
    f = reply_fields(F.col("reply"))
    joined = joined.withColumn("enrich_reason", f["reason"])
    ok = F.col("enrich_reason").isNull()
    return joined.withColumns({
        "topic": F.when(ok, f["topic"]),
        "geolocations": F.when(ok, f["geolocations"]),
        "entities": F.when(ok, f["entities"]),
    })


# ------------------------------------------------------------- dictionary

def _with_label_numbers(lexicon: DataFrame) -> DataFrame:
    """``lexicon`` with one number and text for the label of every topic keyword, where other keywords tell them.

    A keyword without a number takes the smallest that its label text has elsewhere; one without a
    text takes that of its number.
    """
    topics = lexicon.where((F.col("kind") == "topic") & F.col("label").isNotNull())
    numbers = topics.groupBy("label").agg(F.min("label_no").alias("_known_no"))
    texts = topics.where("label_no is not null").groupBy(F.col("label_no").alias("_no")).agg(F.min("label").alias("_text"))
    topic = F.col("kind") == "topic"
    numbered = lexicon.join(numbers, "label", "left").withColumn("label_no", F.when(topic, F.coalesce("label_no", "_known_no")).otherwise(F.col("label_no")))
    named = numbered.join(texts, F.col("label_no") == F.col("_no"), "left")
    return named.withColumn("label", F.when(topic, F.coalesce("_text", "label")).otherwise(F.col("label"))).drop("_known_no", "_no", "_text")


def dictionary_keys(lexicon: DataFrame, kinds: Sequence[str] = ("topic", "place", "entity"),
                    prefixes: Sequence[str] = ARABIC_PREFIXES) -> DataFrame:
    """Expand lexicon terms into lookup rows keyed by the term's first token.

    Each term gives one row for its bare first token and one per allowed
    prefix attached to it (``first``), with the remaining tokens (``rest``)
    to be matched exactly.  Terms are trimmed of U+0020 and lower-cased; equal
    normalized entries of one kind (and label) are one term.  A topic keyword
    without a label number takes the smallest that its label text has in other
    rows; without any it is left out.
    """
    norm = F.lower(trim_spaces(F.col("term")))
    usable = F.col("kind").isin(list(kinds)) & ((F.col("kind") != "topic") | F.col("label_no").isNotNull())
    lex = (_with_label_numbers(lexicon).where(usable)
           .select("kind", "label_no", "label", norm.alias("norm"))
           .withColumn("toks", tokens(F.col("norm")))
           .where(F.size("toks") > 0)
           .dropDuplicates(["kind", "norm", "label_no"]))
    variants = F.array(F.lit(""), *[F.lit(p) for p in prefixes])
    n = F.size("toks")
    return (lex.select("*", F.explode(variants).alias("prefix"))
            .select(F.concat(F.col("prefix"), F.get(F.col("toks"), 0)).alias("first"),
                    F.slice("toks", 2, n - 1).alias("rest"),
                    n.alias("n_tokens"), "kind", "norm", "label_no", "label")
            .dropDuplicates(["first", "kind", "norm", "label_no"]))


def model_input_text(content: Column, max_chars: int = PROMPT_MAX_CHARS) -> Column:
    return F.lower(prefix_chars(content, max_chars))


def dictionary_hits(articles: DataFrame, key: Sequence[str], lexicon: DataFrame, text_col: str = "content",
                    max_chars: int = PROMPT_MAX_CHARS) -> DataFrame:
    """Every (article, token position, term) where the term matches the text.

    Tokens are exploded with their positions and joined to the terms' first
    tokens; the few candidates then compare their following tokens with the
    rest of the term.  The expanded terms are written once, so Spark knows their size
    and broadcasts them if they are small enough.
    """
    lookup = materialize_table(dictionary_keys(lexicon), "lexicon_keys")
    toks = articles.select(*key, tokens(model_input_text(F.col(text_col), max_chars)).alias("_toks"))
    positions = toks.select(*key, "_toks", F.posexplode("_toks").alias("gram_pos", "first"))
    candidates = positions.join(lookup, "first")
    following = F.slice("_toks", F.col("gram_pos") + 2, F.col("n_tokens") - 1)
    return (candidates.where((F.col("n_tokens") == 1) | (following == F.col("rest")))
            .select(*key, "gram_pos", F.col("n_tokens").alias("gram_len"), "norm", "kind", "label_no", "label"))


def dictionary_tags(articles: DataFrame, key: Sequence[str], lexicon: DataFrame, text_col: str = "content",
                    max_chars: int = PROMPT_MAX_CHARS) -> DataFrame:
    """Per article key: ``label_no``, ``topic``, ``hits``, ``geolocations``, ``entities``.

    Only articles with at least one hit appear; callers left-join on ``key``.
    Hits are few per article (bounded by the 6,000-character input), so they are
    collected per article in one grouped aggregation.
    """
    hits = dictionary_hits(articles, key, lexicon, text_col, max_chars)
    per_article = hits.groupBy(*key).agg(
        F.collect_list(F.struct("gram_pos", "gram_len", "norm", "kind", "label_no", "label")).alias("hits"))

    topic_hits = F.filter("hits", lambda h: h["kind"] == "topic")
    labels = F.array_distinct(F.transform(topic_hits, lambda h: h["label_no"]))
    ranked = F.array_sort(F.transform(labels, lambda lab: F.struct(
        (-F.size(F.filter(topic_hits, lambda h: h["label_no"] == lab))).alias("neg_hits"),
        lab.alias("label_no"),
        F.get(F.filter(topic_hits, lambda h: h["label_no"] == lab), 0)["label"].alias("label"),
    )))
    best = F.get(ranked, 0)

    def ordered_terms(kind: str) -> Column:
        kind_hits = F.filter("hits", lambda h: h["kind"] == kind)
        ordered = F.array_sort(F.transform(kind_hits, lambda h: F.struct(h["gram_pos"], h["gram_len"], h["norm"])))
        return F.array_distinct(F.transform(ordered, lambda h: h["norm"]))

    return per_article.select(
        *key,
        best["label_no"].alias("label_no"),
        best["label"].alias("topic"),
        (-best["neg_hits"]).cast("int").alias("hits"),
        ordered_terms("place").alias("geolocations"),
        ordered_terms("entity").alias("entities"),
    )


def attach_dictionary_tags(articles: DataFrame, key: Sequence[str], lexicon: DataFrame,
                           text_col: str = "content", max_chars: int = PROMPT_MAX_CHARS,
                           materialize: bool = False) -> DataFrame:
    """Left-join dictionary tags onto every article; no hit gives ``""``, 0 and ``[]``.

    The articles feed both the tagging branch and the join, so an expensively
    derived input should be materialized once (``materialize=True`` writes it
    as a table under the shared folder) instead of being computed twice.
    """
    if materialize:
        articles = materialize_table(articles, "tagging_input")
    tags = dictionary_tags(articles, key, lexicon, text_col, max_chars)
    empty = F.array().cast("array<string>")
    return articles.join(tags, list(key), "left").withColumns({
        "topic": F.coalesce(F.col("topic"), F.lit("")),
        "hits": F.coalesce(F.col("hits"), F.lit(0)),
        "geolocations": F.coalesce(F.col("geolocations"), empty),
        "entities": F.coalesce(F.col("entities"), empty),
    })
