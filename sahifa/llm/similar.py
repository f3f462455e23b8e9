"""Groups of texts whose word shingles mostly agree.

Two texts link if the Jaccard similarity of their shingle sets reaches a threshold.  Such texts
share a shingle among the first few of each set under any one order of all shingles.  Here
several orders apply, all rarest first with different ties, and only pairs that pass all of them
are verified.  Rare shingles mostly occur once, so few texts have any partner to consider.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from sahifa.llm.blocks import Blocks, count_keys, pack_sorted, unpack_sorted
from sahifa.llm.joins import join_frequent, without_rows
from sahifa.llm.words import find_words, mix, shingles
from sahifa.operators.components import connected_components
from sahifa.sources.tables import read_table
from sahifa.sources.workspace import materialize

WORDS = 5
PERCENT = 80
ORDERS = 3
CHUNK = 64  # texts; a family of similar texts is compared chunk by chunk
MOST_CHUNKS = 32  # of a family, unless they would exceed CHUNK_LIMIT texts
CHUNK_LIMIT = 10_000
_SET, _NAME = np.uint64(0x2545F4914F6CDD1D), np.uint64(0x9FB21C651E98DF25)


class Sets:
    """The distinct shingles of each text in a block, text by text in rising order."""

    def __init__(self, table: pa.Table, n: int):
        owner, found = shingles(find_words(table["text"]), n)
        order = np.argsort(found)
        order = order[np.argsort(owner[order], kind="stable")]
        owner, found = owner[order], found[order]
        fresh = np.ones(len(found), bool)
        fresh[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
        self.owner, self.shingles = owner[fresh], found[fresh]
        self.first = np.searchsorted(self.owner, np.arange(len(table) + 1))
        self.sizes = np.diff(self.first)
        self.some = np.flatnonzero(self.sizes)
        sums = [np.add.reduceat(mix(self.shingles * c), self.first[self.some]) if len(self.some) else self.shingles for c in (_SET, _NAME)]
        self.names = np.zeros((len(table), 2), np.uint64)  # equal for equal sets
        self.names[self.some] = np.column_stack([mix(x + self.sizes[self.some].astype(np.uint64)) for x in sums])


def _first_of_each_set(sets: Sets, rows: np.ndarray, lowest: np.ndarray) -> np.ndarray:
    """Positions of the texts that stand for their set: those with the lowest row hash, once each."""
    keys = count_keys(sets.names[sets.some, 0])[0]
    own = sets.some[lowest[np.searchsorted(keys, sets.names[sets.some, 0])] == rows[sets.some]]
    return np.sort(own[np.unique(sets.names[own, 0], return_index=True)[1]])


def _prefixes(found: np.ndarray, frequency: np.ndarray, percent: int) -> list[np.ndarray] | None:
    """Shingles that another text has too, among those that decide under each order; None if an order has none."""
    length = len(found) - -(-percent * len(found) // 100) + 1
    rank = np.frexp(frequency.astype(np.float64))[1]
    if np.count_nonzero(frequency == 1) >= length:
        return None
    out = []
    for k in range(ORDERS):
        first = np.lexsort((mix(found + np.uint64(k)), rank))[:length]
        out.append(np.sort(found[first[frequency[first] > 1]]))
    return out if all(map(len, out)) else None


def shingle_sets(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Each text's set size and set name; for one text of each set, what it takes to find and verify partners."""
    blocks = Blocks(docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row")))
    short = blocks.short

    def rows(table: pa.Table) -> np.ndarray:
        return np.array(table["row"].to_pylist(), np.int64).view(np.uint64)

    def ask_first(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        sets = Sets(table, n)
        return count_keys(sets.names[sets.some, 0], rows(table)[sets.some], np.minimum)

    def ask_frequency(table: pa.Table, lowest: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        sets = Sets(table, n)
        if lowest is None:
            return count_keys(short(sets.shingles))
        chosen = np.zeros(len(table), bool)
        chosen[_first_of_each_set(sets, rows(table), lowest)] = True
        return count_keys(short(sets.shingles[chosen[sets.owner]]))

    def describe(table: pa.Table, lowest: np.ndarray | None = None, frequency: np.ndarray | None = None) -> pa.Table:
        sets = Sets(table, n)
        prefixes: list = [None] * len(table)
        shared: list = [None] * len(table)
        if frequency is not None:
            chosen = np.zeros(len(table), bool)
            chosen[_first_of_each_set(sets, rows(table), lowest)] = True
            asked = count_keys(short(sets.shingles[chosen[sets.owner]]))[0]
            for i in np.flatnonzero(chosen):
                mine = sets.shingles[sets.first[i]:sets.first[i + 1]]
                counts = frequency[np.searchsorted(asked, short(mine))]  # too high a count costs a comparison, no more
                if found := _prefixes(mine, counts, percent):
                    prefixes[i] = [x.view(np.int64).tolist() for x in found]
                    shared[i] = pack_sorted(mine[counts > 1])
        names = [x.tobytes() if size else None for x, size in zip(sets.names, sets.sizes)]
        return pa.table({"doc_id": table["doc_id"], "row": table["row"], "n_shingles": sets.sizes, "name": pa.array(names, pa.binary()),
                         "prefixes": pa.array(prefixes, pa.list_(pa.list_(pa.int64()))), "shared": pa.array(shared, pa.binary())})

    kind = docs.schema["doc_id"].dataType.simpleString()
    answers = blocks.totals(ask_frequency, blocks.totals(ask_first, combine=np.minimum))
    return blocks.apply(describe, answers, f"doc_id {kind}, row long, n_shingles long, name binary, prefixes array<array<long>>, shared binary")


def _links(table: pa.Table, percent: int) -> pa.Table:
    """Links that join all groups of linked texts in ``table``; a pair that others already connect isn't compared."""
    names, sizes = table["name"].to_pylist(), np.array(table["n_shingles"].to_pylist(), np.int64)
    sets = [unpack_sorted(x) for x in table["shared"].to_pylist()]

    def index(lists: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        keys = np.concatenate(lists)
        order = np.argsort(keys)
        return keys[order], np.repeat(np.arange(len(lists)), [len(x) for x in lists])[order]

    def matches(of: tuple[np.ndarray, np.ndarray], wanted: np.ndarray) -> np.ndarray:
        """For each text, how many of ``wanted`` it has."""
        a, b = np.searchsorted(of[0], wanted), np.searchsorted(of[0], wanted, "right")
        at = np.repeat(a - np.concatenate([[0], np.cumsum(b - a)[:-1]]), b - a) + np.arange((b - a).sum())
        return np.bincount(of[1][at], minlength=len(names))

    prefixes = [[np.array(x[k], np.int64) for x in table["prefixes"].to_pylist()] for k in range(ORDERS)]
    orders, members = [index(x) for x in prefixes], index(sets)
    group = np.arange(len(names))
    found = []
    for x in np.argsort([-len(s) / n for s, n in zip(sets, sizes)], kind="stable"):  # the least edited text first: most link with it
        passed = group != group[x]
        for k in range(ORDERS):
            if passed.any():
                passed &= matches(orders[k], prefixes[k][x]) > 0
        if passed.any():
            both = matches(members, sets[x])
            for y in np.flatnonzero(passed & (100 * both >= percent * (sizes + sizes[x] - both))):
                if group[y] != group[x]:
                    found.append((names[x], names[y]))
                    group[group == group[y]] = group[x]
    return pa.table({"a": pa.array([a for a, _ in found], pa.binary()), "b": pa.array([b for _, b in found], pa.binary())})


def link_similar(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", n: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row: the smallest id that links can reach.

    ``row`` (a hash of id and text) and ``component`` (a name of the group, null without words) follow.

    A text's set holds its distinct shingles of ``n`` words (runs without ASCII white space, A-Z
    as a-z); a shorter text has its whole sequence as its only shingle.  Two texts link if 100
    times their common shingles reach ``percent`` times those of both.  Texts without words
    (null and empty ones too) link with nothing and keep their own id.  Equal sets are compared
    once, however many rows have them.  Families of similar texts are compared in chunks, every
    chunk with every other, so no task holds a whole family and no pair goes unchecked.
    """
    found = materialize(shingle_sets(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), n, percent), "shingle_sets")
    sets = found.where("shared is not null").select("name", "n_shingles", "prefixes", "shared")
    keys = sets.select("name", F.explode(F.col("prefixes")[0]).alias("key"))
    lowest = keys.groupBy("key").agg(F.min("name").alias("lowest"), F.count("name").alias("n")).where("n > 1")
    families = connected_components(keys.join(lowest, "key").select("name", "lowest").distinct(), "name", "lowest")
    sizes = families.groupBy("component").agg(F.count("node").alias("n")).where("n > 1")
    chunks = F.greatest(F.least(F.ceil(F.col("n") / CHUNK), F.lit(MOST_CHUNKS)), F.ceil(F.col("n") / CHUNK_LIMIT)).cast("int")
    placed = (families.join(sizes, "component").withColumn("chunks", chunks)
              .withColumn("mine", F.pmod(F.xxhash64("node"), "chunks").cast("int"))
              .select(F.col("node").alias("name"), "component", "mine", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("other")))
    pairs = placed.join(sets, "name").select(
        "component", F.least("mine", "other").alias("i"), F.greatest("mine", "other").alias("j"), "name", "n_shingles", "prefixes", "shared")
    links = pairs.groupBy("component", "i", "j").applyInArrow(lambda table: _links(table, percent), "a binary, b binary")
    groups = connected_components(links, "a", "b")
    ids = (found.where("name is not null").groupBy("name").agg(F.min("doc_id").alias("first"))
           .join(groups.withColumnRenamed("node", "name"), "name", "left").withColumn("component", F.coalesce("component", "name")))
    lowest_ids = ids.groupBy("component").agg(F.min("first").alias("component_id"))
    named = ids.select("name", "component").join(lowest_ids, "component")
    return (found.select("doc_id", "n_shingles", "name", "row").join(named, "name", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "row", "component"))


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one text of each group of linked ones: the one with the smallest id.

    Texts without words all stay, but for repeated rows; of those, one stays.
    """
    groups = materialize(link_similar(docs, doc_id, text), "similar_texts")
    counted = materialize(groups.groupBy("component", "doc_id", "row").agg(F.count("n_shingles").alias("copies")), "similar_rows")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first")
    chosen = counted.where("component is not null").groupBy("component").agg(first, F.count("row").alias("n")).where("n > 1")
    gone = join_frequent(counted, chosen.select("component", F.col("first.row").alias("kept")), "component", "row", "inner").where("row != kept").select("row")
    left = without_rows(docs, F.xxhash64(F.col(doc_id), F.col(text)), materialize(gone, "similar_copies"))
    return left if counted.where("copies > 1").isEmpty() else left.dropDuplicates([doc_id, text])


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near-duplicates, named by its smallest id."""
    return link_similar(read_table(spark, folder, "documents")).select("doc_id", "n_shingles", "component_id")
