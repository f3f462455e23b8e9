"""Text scores from an interpolated word n-gram model that learns from the corpus itself.

The model mixes maximum-likelihood estimates of all orders with a uniform one.  The weights
depend on how often the context occurs.  Deleted interpolation sets them: every training text is
predicted from the counts of the other training texts, and expectation-maximisation finds the
weights under which those held-out predictions are likeliest.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from sahifa.llm.blocks import Blocks, count_keys, pack, unpack
from sahifa.llm.words import by_size, find_words, mix
from sahifa.sources.tables import read_table
from sahifa.sources.workspace import brief_shuffles, held, materialize

ORDER = 3
TOGETHER = 2  # orders whose n-grams are counted at once
STEP = 0.25  # width of a histogram cell, as a power of two of an estimate's ratio to the uniform one
RANGE = 256  # cells on either side of the uniform estimate
ITERATIONS = 200
_START, _END = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)


def _tokens(table: pa.Table, order: int) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """For each token (the words of a text and its end): its text, and its n-gram keys of orders 1 to ``order``."""
    words = find_words(table["text"])
    counts = words.counts
    n = len(counts)
    ends = words.first[1:] + np.arange(n)
    tokens = np.full(len(words.hashes) + n, _END, np.uint64)
    inner = np.ones(len(tokens), bool)
    inner[ends] = False
    tokens[inner] = words.hashes
    owner = np.repeat(np.arange(n), counts + 1)
    place = np.arange(len(tokens)) - np.repeat(words.first[:-1] + np.arange(n), counts + 1)
    keys = [tokens]
    for k in range(1, order):  # the key of k + 1 tokens is that of the k before, then the token
        before = np.empty(len(tokens), np.uint64)
        before[1:] = keys[-1][:-1]
        before[place == 0] = _START + np.uint64(k)
        keys.append(mix(before * np.uint64(0x9E3779B97F4A7C15) + tokens * np.uint64(2 * k + 1)))
    return owner, place, keys


def _places(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, its place among the distinct keys in order; and how often each of those occurs."""
    order = np.argsort(keys)
    ranked = keys[order]
    fresh = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    places = np.empty(len(keys), np.int64)
    places[order] = np.cumsum(fresh) - 1
    return places, np.diff(np.flatnonzero(fresh), append=len(keys))


def _own(owner: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """How often each token's key occurs in its own text."""
    places, counts = _places(mix(keys + owner.astype(np.uint64) * np.uint64(0xDA942042E4DD58B5)))
    return counts[places]


def ngram_counts(docs: DataFrame, training: Column, doc_id: str = "doc_id", text: str = "text", order: int = ORDER) -> DataFrame:
    """One row per text: for each order, the training counts of its n-grams and its own part in them.

    Counts are packed arrays with one value per token.  ``known`` adds up 1 / c over the text's
    training tokens, so that its total is the number of distinct training tokens.

    N-grams of a few orders at a time are counted, and what was shuffled for them is removed before
    the next ones, as it takes more room than the texts.  So ``docs`` is computed several times and
    has to hold the same rows each time.  The result is written as a table.
    """
    columns = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    blocks = Blocks(columns)
    groups = [slice(k, min(k + TOGETHER, order)) for k in range(0, order, TOGETHER)]

    def ask(group: slice, table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        owner, _, keys = _tokens(table, group.stop)
        learns = np.array(table["training"].to_pylist(), bool)[owner].astype(np.uint64)
        return count_keys(np.concatenate(keys[group]), np.tile(learns, group.stop - group.start))

    def look_up(table: pa.Table, *totals: np.ndarray) -> pa.Table:
        owner, place, keys = _tokens(table, order)
        cuts = np.flatnonzero(place == 0)[1:]
        counts = np.concatenate([found[_places(np.concatenate(keys[group]))[0]] for group, found in zip(groups, totals)]).reshape(order, -1)
        learns = np.array(table["training"].to_pylist(), bool)
        part = np.where(learns[owner], 1.0 / np.maximum(counts[0], 1), 0.0)
        split = lambda arrays: [pack(np.concatenate(x)) for x in zip(*(np.split(a, cuts) for a in arrays))]
        return pa.table({
            "doc_id": table["doc_id"], "training": table["training"], "n_tokens": np.bincount(owner, minlength=len(learns)),
            "known": np.bincount(owner, part, len(learns)), "counts": pa.array(split(counts), pa.binary()),
            "own": pa.array(split([np.where(learns[owner], _own(owner, k), 0) for k in keys]), pa.binary())})

    kind = docs.schema[doc_id].dataType.simpleString()
    with brief_shuffles(docs.sparkSession), ExitStack() as tables:
        totals = [tables.enter_context(held(blocks.totals(partial(ask, group)), "ngram_totals")) for group in groups]
        found = blocks.apply(look_up, reduce(DataFrame.unionByName, totals),
                             f"doc_id {kind}, training boolean, n_tokens long, known double, counts binary, own binary")
        return materialize(found, "ngram_counts")


def _columns(packed: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """The counts of many texts side by side (order x token), and where each text starts."""
    parts = [unpack(x).reshape(order, -1) for x in packed.to_pylist()]
    return np.concatenate(parts, 1).astype(np.int64), np.cumsum([0, *(p.shape[1] for p in parts)])[:-1]


def _estimates(counts: np.ndarray, starts: np.ndarray, n_tokens: np.ndarray | int, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Maximum-likelihood estimates (order x token) and context counts (order above 1 x token)."""
    contexts = np.empty_like(counts)
    contexts[0] = n_tokens
    contexts[1:, 1:] = counts[:-1, :-1]
    contexts[1:, starts] = texts
    return counts / np.maximum(contexts, 1), contexts[1:]


def _bucket(contexts: np.ndarray) -> np.ndarray:
    """Contexts share weights if their counts have as many binary digits, order by order."""
    out = np.zeros(contexts.shape[1], np.int64)
    for row in contexts:
        out = out * 64 + np.frexp(row.astype(np.float64))[1]
    return out


def _learn_weights(cells: np.ndarray, counts: np.ndarray, order: int) -> dict[int, np.ndarray]:
    """Weights of the uniform and the maximum-likelihood estimates, for each bucket.

    A cell's number holds its bucket, then the ratio of each order's estimate; ``counts`` says how many tokens it has.
    """
    ranked = np.argsort(cells)
    buckets, counts = cells[ranked], counts[ranked]
    ratios = np.empty((len(cells), order), np.int16)
    for k in reversed(range(order)):
        buckets, ratios[:, k] = np.divmod(buckets, 2 * RANGE)
    ratios -= RANGE
    starts = np.flatnonzero(np.diff(buckets, prepend=-1))
    weights = {}
    for bucket, start, end in zip(buckets[starts], starts, [*starts[1:], len(cells)]):
        rows, n = ratios[start:end], counts[start:end, None]
        seen = rows > -RANGE
        p = np.column_stack([np.ones(len(rows)), np.where(seen, np.exp2(np.where(seen, rows, 0) * STEP), 0)])
        w = np.full(order + 1, 1 / (order + 1))
        for _ in range(ITERATIONS):
            share = p * w
            w = (share / share.sum(1, keepdims=True) * n).sum(0) / n.sum()
            w[0] = max(w[0], 1e-9)  # an unknown token keeps some probability
            w /= w.sum()
        weights[int(bucket)] = w
    return weights


def score_texts(docs: DataFrame, training: Column, doc_id: str = "doc_id", text: str = "text", order: int = ORDER) -> DataFrame:
    """The log10 probability of every text under a model of the texts for which ``training`` holds.

    Tokens are the words of a text (runs without ASCII white space, A-Z as a-z) and its end.
    Returns ``doc_id, training, n_tokens, n_known, train_tokens, base_score, score``;
    ``base_score`` is that of single tokens with half an occurrence added to each count.  A null
    or empty text is its end alone.  A null ``training`` counts as false.  Without any training
    text, every token has the probability 1.  ``order`` is 1 to 4.  The weights come from a histogram of all training
    tokens, whose size depends on the range of the estimates alone.
    """
    counts = ngram_counts(docs, training, doc_id, text, order)
    texts, total, known = counts.where("training").agg(F.count("training"), F.sum("n_tokens"), F.sum("known")).first()
    total, vocabulary = total or 0, round(known or 0)
    uniform = 1 / (vocabulary + 1)

    def histogram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "counts", 1 << 20):
            if not len(batch):
                continue
            (mine, starts), (own, _) = _columns(batch["counts"], order), _columns(batch["own"], order)
            sizes = np.diff(starts, append=mine.shape[1])
            mle, contexts = _estimates(mine - own, starts, total - np.repeat(sizes, sizes), texts - 1)
            code = _bucket(contexts)
            for row in mle:  # the cell of an estimate of zero is -RANGE
                ratio = np.log2(np.maximum(row, 1e-300) / uniform) / STEP
                code = code * 2 * RANGE + np.clip(np.round(ratio), -RANGE, RANGE - 1).astype(np.int64) + RANGE
            code, n = np.unique(code, return_counts=True)
            yield pa.RecordBatch.from_pydict({"cell": code, "n": n})

    cells = counts.where("training").select("counts", "own").mapInArrow(histogram, "cell long, n long")
    cells = cells.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    weights = _learn_weights(cells["cell"].to_numpy(), cells["n"].to_numpy(), order)
    table = np.full((64 ** (order - 1), order + 1), 1 / (order + 1))
    if weights:
        table[:] = sum(weights.values()) / len(weights)
        table[list(weights)] = list(weights.values())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "counts", 1 << 20):
            if not len(batch):
                continue
            mine, starts = _columns(batch["counts"], order)
            mle, contexts = _estimates(mine, starts, total, texts)
            w = table[_bucket(contexts)].T
            w[1] *= total > 0
            for k in range(1, order):  # what an unseen context can't say, the others do
                w[k + 1] *= contexts[k - 1] > 0
            p = (w[0] * uniform + (w[1:] * mle).sum(0)) / w.sum(0)
            base = np.log10((mine[0] + 0.5) / (total + 0.5 * (vocabulary + 1)))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "training": batch["training"], "n_tokens": batch["n_tokens"],
                "n_known": np.add.reduceat((mine[0] > 0).astype(np.int64), starts), "train_tokens": np.full(len(batch), total, np.int64),
                "base_score": np.add.reduceat(base, starts), "score": np.add.reduceat(np.log10(p), starts)})

    kind = docs.schema[doc_id].dataType.simpleString()
    return counts.select("doc_id", "training", "n_tokens", "counts").mapInArrow(
        score, f"doc_id {kind}, training boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is, given four fifths of them; the others are held out."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    scores = score_texts(docs, ~held_out)
    return scores.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
