"""Near-duplicate detection with MinHash locality-sensitive hashing.

Documents become sets of word shingles.  Identical shingle sets are merged
first, so a story copied by many feeds is one set with many members and never
a hot bucket.  For the distinct sets, MinHash signatures are computed with
one grouped aggregation (``min`` of seeded 64-bit hashes), cut into bands, and
sets sharing a band bucket become candidates.  Every candidate's Jaccard
similarity is then computed exactly from the shingle sets, so no reported
pair is approximate; only recall depends on the banding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from sahifa.sources.workspace import materialize

# Unicode white space, as a character class: ASCII white space, no-break space,
# the Unicode space separators, line and paragraph separators, and the
# information separators U+001C to U+001F.
WHITESPACE_CLASS = ("[\\s\\x{001C}-\\x{001F}\\x{0085}\\x{00A0}\\x{1680}\\x{2000}-\\x{200A}"
                    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+")

SHINGLE_TOKENS = 5
BANDS = 16
ROWS_PER_BAND = 5


def whitespace_tokens(text: Column) -> Column:
    return F.filter(F.split(text, WHITESPACE_CLASS), lambda t: t != "")


def shingle_set(text: Column, k: int = SHINGLE_TOKENS) -> Column:
    """The distinct hashes of ``k`` consecutive words, sorted; null for a text with fewer words."""
    def hashes(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - k + 1, F.lit(1)))
        found = F.transform(starts, lambda i: F.xxhash64(F.array_join(F.slice(words, i, k), " ")))
        return F.when(F.size(words) >= k, F.array_sort(F.array_distinct(found)))

    return F.get(F.transform(F.array(whitespace_tokens(text)), hashes), 0)  # the array binds the words, so the text is split once


def shingle_sets(docs: DataFrame, key: list[str], text_col: str) -> DataFrame:
    """``set_id``, ``key`` and ``shingles`` of each document that has shingles.

    Documents with the same set share a ``set_id``: the key of the smallest of them.  Sets are
    compared in full, so no two different ones share an id.  The result is written once.
    """
    sets = docs.select(*key, shingle_set(F.col(text_col)).alias("shingles")).where("shingles is not null")
    sets = materialize(sets, "shingles")
    named = sets.groupBy("shingles").agg(F.min(F.struct(*key)).alias("set_id"))
    return materialize(sets.join(named, "shingles"), "shingle_sets")


def similar_sets(sets: DataFrame, threshold: float, bands: int = BANDS, rows_per_band: int = ROWS_PER_BAND) -> DataFrame:
    """``set_a``, ``set_b`` and ``similarity`` of different sets with a Jaccard index of at least ``threshold``."""
    distinct_sets = sets.where(F.col("set_id") == F.struct(*[F.col(c) for c in sets.schema["set_id"].dataType.names])).select("set_id", "shingles")
    exploded = distinct_sets.select("set_id", F.explode("shingles").alias("shingle"))
    signature = exploded.groupBy("set_id").agg(
        *[F.min(F.xxhash64("shingle", F.lit(seed))).alias(f"h{seed}") for seed in range(bands * rows_per_band)])
    band_keys = F.array(*[
        F.struct(F.lit(b).alias("band"),
                 F.xxhash64(*[F.col(f"h{b * rows_per_band + r}") for r in range(rows_per_band)]).alias("bucket"))
        for b in range(bands)])
    buckets = materialize(signature.select("set_id", F.inline(band_keys)), "band_buckets")
    candidates = (buckets.withColumnRenamed("set_id", "set_a")
                  .join(buckets.withColumnRenamed("set_id", "set_b"), ["band", "bucket"])
                  .where(F.col("set_a") < F.col("set_b")).select("set_a", "set_b").distinct())
    with_sets = (candidates
                 .join(distinct_sets.select(F.col("set_id").alias("set_a"), F.col("shingles").alias("sa")), "set_a")
                 .join(distinct_sets.select(F.col("set_id").alias("set_b"), F.col("shingles").alias("sb")), "set_b"))
    inter = F.size(F.array_intersect("sa", "sb"))
    union = F.size("sa") + F.size("sb") - inter
    return with_sets.select("set_a", "set_b", (inter / union).alias("similarity")).where(F.col("similarity") >= threshold)


def near_duplicate_pairs(docs: DataFrame, key: list[str], text_col: str, threshold: float = 0.8,
                         bands: int = BANDS, rows_per_band: int = ROWS_PER_BAND) -> DataFrame:
    """Pairs of documents (``a_*`` before ``b_*`` by key) with shingle Jaccard >= threshold.

    Returns the key columns prefixed ``a_`` and ``b_`` and ``similarity``.
    """
    sets = shingle_sets(docs, key, text_col)
    members = sets.select("set_id", F.struct(*key).alias("doc"))
    a = members.select(F.col("set_id").alias("set_a"), F.col("doc").alias("x"))
    b = members.select(F.col("set_id").alias("set_b"), F.col("doc").alias("y"))
    across = similar_sets(sets, threshold, bands, rows_per_band).join(a, "set_a").join(b, "set_b")
    within = a.join(b, (F.col("set_a") == F.col("set_b")) & (F.col("x") < F.col("y"))).withColumn("similarity", F.lit(1.0))
    pairs = across.select("x", "y", "similarity").unionByName(within.select("x", "y", "similarity"))
    first, last = F.least("x", "y"), F.greatest("x", "y")
    return pairs.select(*[first[c].alias(f"a_{c}") for c in key], *[last[c].alias(f"b_{c}") for c in key], "similarity")
