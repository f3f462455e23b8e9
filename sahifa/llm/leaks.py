"""Benchmark items that training texts contain.

An item is much shorter than most texts, so their similarity says little; what counts is the
share of the item's shingles that a text has.  A sketch of an item is its smallest shingle
hashes.  Items are partitioned by size, and every partition has sketches so long that a text
with enough of an item's shingles has one of the sketch for certain.  Exact counts then verify
the candidates.  All steps are built-in functions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from sahifa.sources.tables import read_table
from sahifa.sources.workspace import materialize

WORDS = 5
PERCENT = 80
MOST_BROADCAST = 1_000_000  # shingles of all items, 8 bytes each; more are joined by a shuffle
SPACES = " \t\n\x0b\f\r"


def _words(text: Column) -> Column:
    return F.split(F.btrim(F.lower(text), F.lit(SPACES)), r"[\x20\x09-\x0D]+")


def _shingles(text: Column, n: int, *others: int) -> Column:
    """The hashes of all runs of ``n`` words in lower case, then of those of ``others`` words.

    A shorter text is one run, one without words has none.
    """
    def runs(words: Column, n: int) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(words) - n, F.lit(0)))
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(n)]))

    # The split text is bound to a name by the outer function, or every run would split it again.
    return F.flatten(F.transform(F.array(_words(text)), lambda w: F.when(w[0] != "", F.concat(*[runs(w, k) for k in (n, *others)])).otherwise(F.array().cast("array<bigint>"))))


def find_leaks(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id",
               text: str = "text", n: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Pairs of a text and an item of which it has ``percent`` or more of the shingles.

    Returns ``doc_id, item_id, n_shared, n_item, row``; ``row`` is a hash of id and text that
    tells rows with one id apart.  Null and empty texts and items pair with nothing.  Repeated
    rows give one pair.  An item of fewer than ``n`` words is one shingle, which a text has if
    these words follow each other anywhere in it.
    """
    sizes = items.select(F.size(F.filter(_words(F.col(text)), lambda w: w != "")).alias("words"))
    short = [r[0] for r in sizes.where((F.col("words") > 0) & (F.col("words") < n)).distinct().collect()]
    known = items.select(F.col(item_id).alias("item_id"), F.array_sort(F.array_distinct(_shingles(F.col(text), n))).alias("hashes"))
    known = known.where("size(hashes) > 0").distinct().withColumn("n_item", F.size("hashes"))
    known = known.withColumn("size_class", F.floor(F.log2("n_item")).cast("int"))
    largest = F.pow(F.lit(2), F.col("size_class") + 1) - 1
    sketch = (F.floor(largest * (100 - percent) / 100) + 1).cast("int")
    known = materialize(known.select("item_id", F.xxhash64("item_id", "hashes").alias("item"), "n_item", "size_class", sketch.alias("sketch"), F.posexplode("hashes").alias("place", "hash")), "item_shingles")
    hashes = known.select("hash").distinct()
    if known.count() <= MOST_BROADCAST:
        hashes = F.broadcast(hashes)
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(F.col(doc_id), F.col(text)).alias("row"),
                        F.explode_outer(_shingles(F.col(text), n, *sorted(short))).alias("hash"))
    shared = materialize(texts.join(hashes, "hash").distinct(), "shared_shingles")
    candidates = shared.join(known.where("place < sketch"), "hash").select("doc_id", "row", "item_id", "item", "n_item").distinct()
    verified = (candidates.join(known.select("item", F.col("item_id").alias("same_id"), "hash"), "item").where(F.col("item_id").eqNullSafe(F.col("same_id"))).drop("same_id").join(shared.select("row", "hash"), ["row", "hash"])
                .groupBy("doc_id", "row", "item_id", "item", "n_item").agg(F.countDistinct("hash").alias("n_shared")))
    return verified.where(F.col("n_shared") * 100 >= F.col("n_item") * percent).select("doc_id", "item_id", "n_shared", F.col("n_item").cast("long").alias("n_item"), "row")


def without_leaks(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the texts that contain an item."""
    found = materialize(find_leaks(docs, items, doc_id, text=text).select("row").distinct(), "leaking_rows")
    row = F.xxhash64(F.col(doc_id), F.col(text))
    return docs.join(found, row == found["row"], "left_anti")


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents contain which benchmark items."""
    found = find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "item_id", "n_shared", "n_item")
