"""Personal data in texts: identifiers of strict form, and others that stand in the same contexts.

Identifiers of strict form (addresses, card and phone numbers) are certain and serve as seeds.
The words around them become patterns.  Patterns and the strings that they surround form a graph,
and scores pass along it in turns: a pattern is trusted if nearly everything in it is known to be
of one kind, and a string of looser form is believed if trusted patterns surround it.  So "call me
at +1 (310) 555 4510" teaches where phone numbers stand, and finds "call me at 555 45 10" too.

All steps are built-in functions and joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from sahifa.llm.joins import join_frequent
from sahifa.sources.tables import read_table
from sahifa.sources.workspace import materialize

KINDS = ("email", "ip", "card", "phone")
ROUNDS = 3
TRUSTED = 0.8  # the least share of one kind in a pattern, with two more strings counted against it
REACH = 60  # characters on either side that patterns heed

# Quantifiers are possessive and matches start where a run starts, so the time grows with the text alone.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
LOOSE = {
    "email": r"[A-Za-z0-9._%+-]++ ?(?:@|\(at\)|\[at\]) ?[A-Za-z0-9-]++(?:(?:\.| ?\(dot\) ?| ?\[dot\] ?)[A-Za-z0-9-]++)*+",
    "ip": r"[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}+",
    "number": r"[+(]{0,2}[0-9](?:[ ().-]{0,2}[0-9]){3,}+",
}
ANY = (rf"(?:\G|(?<![A-Za-z0-9._%+-])){LOOSE['email']}"
       rf"|(?<![\p{{L}}\p{{N}}:]){LOOSE['ip']}(?![\p{{L}}\p{{N}}])"
       rf"|(?<![\p{{L}}\p{{N}}])(?<![0-9][ ().-]{{1,2}}){LOOSE['number']}(?![\p{{L}}\p{{N}}])")


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """Whether the check digit is right: from the end, every other digit counts double, less 9 above 9."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, k: F.coalesce(F.try_to_number(d, F.lit("9")).cast("int"), F.lit(0)) * (1 + k % 2))
    return F.aggregate(values, F.lit(0), lambda total, v: total + v - F.when(v > 9, 9).otherwise(0)) % 10 == 0


def _holds(kind: str, found: Column) -> Column:
    """Whether a match of strict form is an identifier."""
    n = F.length(_digits(found))
    return {"email": F.lit(True), "ip": found.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"), "card": n.between(14, 19) & _passes_luhn(_digits(found)),
            "phone": n.between(10, 15)}[kind]


def _may_be(kind: str, found: Column) -> Column:
    """Whether a string of looser form could be of this kind."""
    number, n = found.rlike(f"^{LOOSE['number']}$"), F.length(_digits(found))
    return {"email": found.rlike(f"^{LOOSE['email']}$"), "ip": found.rlike(f"^{LOOSE['ip']}$"), "card": number & n.between(12, 19), "phone": number & n.between(6, 15)}[kind]


def _placed(gaps: Column, hits: Column, contexts: bool = False) -> Column:
    """``start, end, found`` and, if wanted, the ``patterns`` around each match, from the texts between matches and the matches."""
    def describe(hit: Column, k: Column) -> Column:
        gap, following = F.get(gaps, k), F.get(gaps, k + 1)
        around = F.array(_context(gap, True, 2), F.concat(_context(gap, True, 1), F.lit(" _ "), _context(following, False, 1)))
        return F.struct(F.length(gap).alias("start"), F.lit(0).alias("end"), hit.alias("found"), *[F.array_compact(around).alias("patterns")] * contexts)

    def place(done: Column, x: Column) -> Column:
        start = F.coalesce(F.get(done, F.size(done) - 1)["end"], F.lit(0)) + x["start"]
        match = x.withField("start", start).withField("end", start + F.length(x["found"]))
        return F.concat(done, F.array(match))

    matches = F.transform(hits, describe)
    return F.aggregate(matches, F.filter(matches, lambda x: F.lit(False)), place)


def _sure(place: int, kind: str) -> Column:
    """``start, place, end`` of the identifiers of strict form."""
    good = F.filter(_placed(F.col(f"{kind}_gaps"), F.col(f"{kind}_hits")), lambda x: _holds(kind, x["found"]))
    return F.transform(good, lambda x: F.struct(x["start"].alias("start"), F.lit(place).alias("place"), x["end"].alias("end")))


def _context(words: Column, last: bool, n: int) -> Column:
    """The nearest ``n`` words of a text before (its last) or after a match, in lower case, without punctuation; null if there are none."""
    near = F.right(words, F.lit(REACH)) if last else F.left(words, F.lit(REACH))
    split = F.split(F.btrim(F.regexp_replace(F.lower(near), r"[^\p{L}\p{N}]+", " ")), " ")
    chosen = F.slice(split, F.greatest(F.size(split) - n + 1, F.lit(1)), F.lit(n)) if last else F.slice(split, 1, n)
    return F.nullif(F.array_join(chosen, " "), F.lit(""))


def _trusted(graph: DataFrame, scores: DataFrame | None) -> DataFrame:
    """``pattern`` and, for each kind that it is trusted to mark, its confidence in a column of that name."""
    known = [F.when(F.col("seed") == k, 1.0) for k in KINDS]
    if scores is not None:
        graph = join_frequent(graph, scores, "string", "pattern", "left")
        known = [F.coalesce(x, F.when(F.col("seed").isNull(), F.col(f"score_{k}"))) for k, x in zip(KINDS, known)]
    counted = graph.groupBy("pattern").agg(F.count("string").alias("n"), *[F.sum(x).alias(k) for k, x in zip(KINDS, known)])
    sure = counted.select("pattern", *[F.when(F.col(k) / (F.col("n") + 2) >= TRUSTED, F.col(k) / (F.col("n") + 2)).alias(k) for k in KINDS])
    return sure.where(F.coalesce(*KINDS).isNotNull())


def _believed(patterns: DataFrame) -> list[Column]:
    """How likely each kind is, given the trusted patterns around a string: all of them would have to err."""
    return [(1 - F.exp(F.sum(F.when(F.col(f"may_{k}"), F.log(1 - F.col(k)))))).alias(f"score_{k}") for k in KINDS]


def learn_patterns(graph: DataFrame) -> DataFrame | None:
    """The trusted patterns of ``graph`` (``pattern, string, seed, may_<kind>``) after all turns; None without any."""
    scores = None
    for turn in range(ROUNDS):
        patterns = materialize(_trusted(graph, scores), "trusted_patterns")
        if patterns.isEmpty():
            return None
        if turn < ROUNDS - 1:
            doubtful = graph.where("seed is null")
            scores = materialize(join_frequent(doubtful, patterns, "pattern", "string", "inner").groupBy("string").agg(*_believed(patterns)), "believed_strings")
    return patterns


def find_identifiers(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, sure, spans`` for each row: where its text holds personal data.

    Both are arrays of ``start, place, end`` in order, counted in characters, the end exclusive;
    ``place`` is the kind's place in ``KINDS``.  ``sure`` has the identifiers of strict form, for
    each kind the leftmost ones that don't overlap: e-mail addresses, IPv4 addresses, card numbers
    with a right check digit and international phone numbers.  ``spans`` adds those that learned
    patterns reveal; they never overlap with ``sure``.  A null or empty text has none.  No row is
    dropped, and repeated rows have equal results.
    """
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = docs.select(F.col(doc_id).alias("doc_id"), body.alias("body"), F.monotonically_increasing_id().alias("row"))
    signs = {"email": F.contains("body", F.lit("@")), "phone": F.contains("body", F.lit("+"))}
    patterns = {**STRICT, "any": ANY}
    for kind, pattern in patterns.items():
        checked = F.when(signs[kind], F.col("body")).otherwise("") if kind in signs else F.col("body")
        rows = rows.withColumn(f"{kind}_hits", F.regexp_extract_all(checked, F.lit(pattern), F.lit(0)))
    for kind, pattern in patterns.items():  # most texts have no match, and only others are split
        rows = rows.withColumn(f"{kind}_gaps", F.when(F.size(f"{kind}_hits") > 0, F.split("body", pattern)).otherwise(F.array().cast("array<string>")))
    sure = F.array_sort(F.concat(*[_sure(place, kind) for place, kind in enumerate(KINDS)]))
    marks = materialize(rows.select("row", "doc_id", sure.alias("sure"), _placed(F.col("any_gaps"), F.col("any_hits"), True).alias("strings")), "identifiers")

    strings = marks.where("size(strings) > 0").select("row", "sure", F.explode("strings").alias("x")).select("row", "sure", "x.*")
    seed = F.coalesce(*[F.when(F.col("found").rlike(f"^(?:{STRICT[k]})$") & _holds(k, F.col("found")), k) for k in KINDS])
    edges = strings.withColumn("seed", seed).select(
        "row", "sure", "start", "end", F.lower(F.regexp_replace("found", r"[^\p{L}\p{N}@:]", "")).alias("string"), "seed",
        *[(F.col("seed").isNull() & _may_be(k, F.col("found"))).alias(f"may_{k}") for k in KINDS], F.explode("patterns").alias("pattern"))
    graph = edges.groupBy("pattern", "string").agg(F.min("seed").alias("seed"), *[F.max(f"may_{k}").alias(f"may_{k}") for k in KINDS])
    trusted = learn_patterns(materialize(graph, "pattern_graph"))
    if trusted is None:
        return marks.select("doc_id", "sure", F.col("sure").alias("spans"))
    free = ~F.exists("sure", lambda s: (s["start"] < F.col("end")) & (s["end"] > F.col("start")))
    doubtful = edges.where(F.col("seed").isNull() & free & reduce(Column.__or__, [F.col(f"may_{k}") for k in KINDS])).drop("sure")
    found = join_frequent(doubtful, trusted, "pattern", "string", "inner").groupBy("row", "start", "end").agg(*_believed(trusted))
    best = F.array_max(F.array(*[F.struct(F.col(f"score_{k}").alias("score"), F.lit(-p).alias("place")) for p, k in enumerate(KINDS)]))
    added = found.withColumn("best", best).where("best.score > 0").groupBy("row").agg(
        F.collect_list(F.struct("start", (-F.col("best.place")).alias("place"), "end")).alias("added"))
    return marks.join(added, "row", "left").select(
        "doc_id", "sure", F.array_sort(F.concat("sure", F.coalesce("added", F.array().cast(marks.schema["sure"].dataType)))).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as text, such as ``email:3:20,phone:31:44``."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["place"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def documents_with_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data; the counts and the digest are those of strict forms."""
    found = find_identifiers(read_table(spark, folder, "documents").select("doc_id", "text"))
    places = F.transform("sure", lambda s: s["place"])
    counts = [(F.size(places) - F.size(F.array_remove(places, place))).cast("long").alias(f"n_{kind}") for place, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("sure")).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
