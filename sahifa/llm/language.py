"""Language identification by sparse multinomial logistic regression on character n-grams.

Features are TF-IDF values of hashed n-grams of one to three characters.  Follow the regularised
leader trains the weights; its elastic-net penalty keeps most of them at zero.  A temperature,
fitted on texts that training doesn't see, turns scores into honest probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from sahifa.llm.words import by_size
from sahifa.sources.tables import read_table

SAMPLE = 1500  # texts of each language to learn from, about
BITS = 16
LONGEST = 3
PASSES = 3
UNKNOWN = "und"
_LETTER = regex.compile(r"\p{L}")


def _features(text: str) -> np.ndarray:
    """The hashed n-grams of a text in order, repeats included."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    out, value = [], np.zeros(len(codes), np.uint32)
    for n in range(1, LONGEST + 1):
        value = (value[:len(codes) - n + 1] * np.uint32(0x01000193) + codes[n - 1:] + np.uint32(n)) if len(codes) >= n else value[:0]
        out.append((value * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS))
    return np.concatenate(out)


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # by n-gram and language, times the n-gram's inverse document frequency
    bias: np.ndarray
    temperature: float

    def probabilities(self, text: str) -> np.ndarray:
        found = _features(text)
        total = self.bias.copy()
        for at in range(0, len(found), 1 << 18):
            total += self.weights[found[at:at + (1 << 18)]].sum(0) / len(found)
        return _softmax(total / self.temperature)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(-1, keepdims=True))
    return x / x.sum(-1, keepdims=True)


def fit(rows: list[tuple[int, np.ndarray, np.ndarray]], languages: list[str], alpha: float = 1.0, beta: float = 1.0,
        sparse: float = 0.002, small: float = 0.001) -> LanguageModel:
    """Learn from ``(language, n-grams, counts)`` rows; every fifth sets the temperature alone."""
    width = len(languages)
    documents = np.zeros(1 << BITS)
    for _, found, _ in rows:
        documents[found] += 1
    idf = np.log((1 + len(rows)) / (1 + documents)) + 1
    z, n = np.zeros(((1 << BITS) + 1, width)), np.zeros(((1 << BITS) + 1, width))  # the last row is the bias

    def weights(at: np.ndarray | slice) -> np.ndarray:
        pull = np.sign(z[at]) * np.maximum(np.abs(z[at]) - sparse, 0)
        return -pull / ((beta + np.sqrt(n[at])) / alpha + small)

    values = [(y, np.append(found, 1 << BITS), np.append(counts / counts.sum() * idf[found], 1.0) * 10) for y, found, counts in rows if len(found)]
    order = np.random.default_rng(7)
    learned = [v for k, v in enumerate(values) if k % 5] or values
    for _ in range(PASSES):
        for k in order.permutation(len(learned)):
            y, at, x = learned[k]
            w = weights(at)
            error = _softmax(x @ w)
            error[y] -= 1
            slope = x[:, None] * error
            grown = n[at] + slope ** 2
            z[at] += slope - (np.sqrt(grown) - np.sqrt(n[at])) / alpha * w
            n[at] = grown
    w = weights(slice(None)) * 10
    unseen = values[::5]
    scores = np.array([x @ w[at] / 10 for _, at, x in unseen]).reshape(-1, width)
    truth = np.array([y for y, _, _ in unseen], int)
    loss = lambda t: -np.log(np.maximum(_softmax(scores / t)[np.arange(len(truth)), truth], 1e-12)).mean() if len(truth) else 0
    temperature = min(np.geomspace(0.05, 20, 60), key=loss)
    return LanguageModel(languages, (w[:-1] * idf[:, None]).astype(np.float32), w[-1], float(temperature))


def learn(docs: DataFrame, training: Column, text: str = "text", lang: str = "lang", sample: int = SAMPLE) -> LanguageModel:
    """Fit on texts with a known language for which ``training`` holds.

    Of a language with more than ``sample`` such texts, a share chosen by a hash of the text is
    used.  Copies of a text count once.  Null texts and languages are left out.
    """
    known = docs.where(training & F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(lang).alias("lang"), F.col(text).alias("text"), F.xxhash64(text).alias("key"))
    counts = {r["lang"]: r["count"] for r in known.select("lang", "key").distinct().groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], np.zeros((1 << BITS, 0), np.float32), np.zeros(0), 1.0)
    shares = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, sample / counts[k]))])
    chosen = known.where(F.pmod("key", F.lit(1_000_000)) < shares[F.col("lang")] * 1_000_000).dropDuplicates(["lang", "key"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [np.unique(_features(x), return_counts=True) for x in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["lang"], *(pa.array([p[k].astype(np.uint32).tobytes() for p in pairs], pa.binary()) for k in (0, 1))], ["lang", "found", "counts"])

    rows = chosen.mapInArrow(count, "lang string, found binary, counts binary").collect()
    rows.sort(key=lambda r: (r["found"], r["counts"], r["lang"]))
    return fit([(languages.index(r["lang"]), np.frombuffer(r["found"], np.uint32), np.frombuffer(r["counts"], np.uint32)) for r in rows], languages)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` without ``text``, with ``lang_pred`` and its probability ``score``.

    The whole text counts.  A null text or one without letters is ``und`` with score 0, and so is
    every text if the model knows no language.  Columns with these names are replaced.
    """
    others = [c for c in docs.columns if c not in (text, "lang_pred", "score")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, text):
            found, scores = [], []
            for x in batch[text].to_pylist():
                if x and model.languages and _LETTER.search(x):
                    p = model.probabilities(x)
                    found.append(model.languages[int(p.argmax())])
                    scores.append(float(p.max()))
                else:
                    found.append(UNKNOWN)
                    scores.append(0.0)
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in others), pa.array(found, pa.string()), pa.array(scores, pa.float64())], [*others, "lang_pred", "score"])

    rows = docs.select(*others, text)
    return rows.mapInArrow(run, rows.drop(text).schema.add("lang_pred", "string").add("score", "double"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from three quarters of the table; the others are held out."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    return identify(docs.select("doc_id", held_out.alias("held_out"), "text"), learn(docs, ~held_out))
