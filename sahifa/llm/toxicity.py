"""Toxicity scores from a factorization machine over hashed terms.

Beside a weight for each term, every term has a short vector, and the product of two vectors is
the weight of both terms together.  So a harmless insult and a harmless mention of a group can
count as toxic in one text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from sahifa.llm.words import by_size, find_words
from sahifa.sources.tables import read_table

SAMPLE = 20_000  # labelled texts to learn from, about
TERMS = 1024  # hashed terms with a weight
FACTORS = 4
STEPS = 400


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(text, term)`` for all words of all texts, in lower case and without ASCII punctuation."""
    words = find_words(pc.utf8_lower(texts), bare=True)
    return np.repeat(np.arange(len(words.counts)), words.counts), words.hashes


@dataclass
class FactorizationMachine:
    """Weights for the presence of ``terms`` (sorted hashes)."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def features(self, owner: np.ndarray, found: np.ndarray, n: int) -> np.ndarray:
        x = np.zeros((n, len(self.terms)), np.float32)
        if len(self.terms):
            at = np.minimum(np.searchsorted(self.terms, found), len(self.terms) - 1)
            hit = self.terms[at] == found
            x[owner[hit], at[hit]] = 1
        return x

    def scores(self, x: np.ndarray) -> np.ndarray:
        pairs = ((x @ self.factors) ** 2 - x @ self.factors ** 2).sum(1) / 2
        return 1 / (1 + np.exp(-np.clip(self.bias + x @ self.weights + pairs, -30, 30)))


def _telling(owner: np.ndarray, found: np.ndarray, toxic: np.ndarray, limit: int) -> np.ndarray:
    """The terms whose presence says most about the label (log-likelihood ratio), in at least three texts."""
    if not len(found):
        return found
    order = np.lexsort((owner, found))
    owner, found = owner[order], found[order]
    once = np.concatenate([[True], (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])])
    owner, found = owner[once], found[once]
    at = np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]]))
    n, k = np.diff(at, append=len(found)), np.add.reduceat(toxic[owner], at)
    total, positive = len(toxic), toxic.sum()

    def likelihood(hits: np.ndarray, of: np.ndarray) -> np.ndarray:
        p = np.clip(hits / np.maximum(of, 1), 1e-9, 1 - 1e-9)
        return hits * np.log(p) + (of - hits) * np.log(1 - p)

    gain = likelihood(k, n) + likelihood(positive - k, total - n) - likelihood(positive, np.float64(total))
    gain[n < 3] = -1
    best = np.argsort(-gain, kind="stable")[:limit]
    return np.sort(found[at[best[gain[best] > 3]]])


def fit(owner: np.ndarray, found: np.ndarray, toxic: np.ndarray, terms: int = TERMS, factors: int = FACTORS) -> FactorizationMachine:
    """Learn from the terms of labelled texts by gradient steps of adapted size (Adam), with a penalty on all weights."""
    rng = np.random.default_rng(7)
    machine = FactorizationMachine(_telling(owner, found, toxic, terms), 0.0, None, None)
    width, y = len(machine.terms), toxic.astype(np.float32)
    x = machine.features(owner, found, len(y))
    values = [np.zeros(1, np.float32), np.zeros(width, np.float32), rng.normal(0, 0.01, (width, factors)).astype(np.float32)]
    first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, STEPS + 1 if len(y) else 1):
        machine.bias, machine.weights, machine.factors = float(values[0][0]), values[1], values[2]
        error = (machine.scores(x) - y).astype(np.float32) / len(y)
        pull = x.T @ error
        slopes = [np.array([error.sum()]), pull + 1e-5 * values[1], x.T @ (error[:, None] * (x @ values[2])) - pull[:, None] * values[2] + 1e-4 * values[2]]
        for k, slope in enumerate(slopes):
            first[k] = 0.9 * first[k] + 0.1 * slope
            second[k] = 0.999 * second[k] + 0.001 * slope ** 2
            values[k] = values[k] - 0.03 * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
    machine.bias, machine.weights, machine.factors = float(values[0][0]), values[1], values[2]
    return machine


def learn(docs: DataFrame, labels: DataFrame, training: Column, doc_id: str = "doc_id", text: str = "text",
          label: str = "toxic", sample: int = SAMPLE) -> FactorizationMachine:
    """Fit on the labelled texts for which ``training`` (a condition on ``doc_id``) holds.

    Above ``sample`` such labels, a share of them chosen by a hash of the id is used, so that
    about ``sample`` remain.  Null labels, ids and texts are left out; without any label, every
    text scores one half.
    """
    known = labels.where(training & F.col(label).isNotNull()).select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label"))
    share = min(1.0, sample / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000)).groupBy("id").agg(F.max("label").alias("label"))
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).where("text is not null").join(chosen, "id")

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches):
            owner, found = _terms(batch["text"])
            cuts = np.searchsorted(owner, np.arange(1, len(batch)))
            yield pa.RecordBatch.from_arrays([batch["label"], pa.array([np.unique(x).tobytes() for x in np.split(found, cuts)], pa.binary())], ["label", "terms"])

    rows = texts.select("label", "text").mapInArrow(terms, "label int, terms binary").toArrow()
    lists = [np.frombuffer(x.as_py(), np.uint64) for x in rows["terms"]]
    owner = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    found = np.concatenate(lists) if lists else np.zeros(0, np.uint64)
    return fit(owner, found, np.array(rows["label"].to_pylist(), np.int64))


def score(docs: DataFrame, machine: FactorizationMachine, text: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with the probability (0 to 1) that each whole text is toxic, in a column ``name``.

    A null or empty text scores as one without known terms.  A column already named so is replaced.
    """
    columns = [c for c in docs.columns if c != name]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, text):
            x = machine.features(*_terms(batch[text]), len(batch))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(machine.scores(x).astype(np.float64))], [*columns, name])

    rows = docs.select(*columns)
    return rows.mapInArrow(run, rows.select("*").schema.add(name, "double"))


def _fold(doc_id: str, n: int) -> Column:
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % n


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity, learned from four fifths of the labels; the others are held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    machine = learn(docs, read_table(spark, folder, "labels"), _fold("doc_id", 5) != 0)
    return score(docs, machine).select("doc_id", F.coalesce(_fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"),
                                       "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
