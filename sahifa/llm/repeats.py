"""Removal of long passages that a corpus holds more than once.

Recompression rewrites every text in steps: a run of one symbol gets a name, then neighbouring
symbols of opposite sides (left and right, by a bit of their names) get a name as a pair.  Names
and sides depend on content alone, so equal passages get equal symbols everywhere but at their
edges.  A window of words can only occur twice if all symbols surely inside it do; the few
windows left are compared as whole word sequences.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from sahifa.llm.blocks import Blocks, count_keys
from sahifa.llm.words import Words, find_words, mix, windows
from sahifa.sources.tables import read_table

WINDOW = 35
STEPS = 6
_RUN, _PAIR = np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA0761D6478BD642F)


class Phrases:
    """Symbols of a block after all steps, and which of them lie surely inside each window."""

    def __init__(self, words: Words, window: int, steps: int):
        owner = np.repeat(np.arange(len(words.counts)), words.counts)
        last = len(owner) - window
        starts = np.arange(max(0, last + 1))
        self.starts = starts[owner[starts] == owner[starts + window - 1]] if last >= 0 else starts
        self.names = words.hashes
        left, right = self.starts, self.starts + window - 1
        fresh = np.ones(len(owner), bool)
        fresh[1:] = (self.names[1:] != self.names[:-1]) | (owner[1:] != owner[:-1])
        at = np.flatnonzero(fresh)
        length = np.diff(at, append=len(owner)).astype(np.uint64)
        index = np.cumsum(fresh) - 1
        self.names = np.where(length > 1, mix(self.names[at] * _RUN + length), self.names[at])
        owner = owner[at]
        left, right = index[left] + 1, index[right] - 1  # a run may go on outside the window
        for step in range(steps):
            side = (mix(self.names ^ np.uint64(step + 1)) & np.uint64(1)).astype(bool)
            joined = np.zeros(len(owner), bool)  # with the symbol before it
            joined[1:] = ~side[:-1] & side[1:] & (owner[1:] == owner[:-1])
            at = np.flatnonzero(~joined)
            index = np.cumsum(~joined) - 1
            whole = left <= right
            x, y = np.where(whole, left, 0), np.where(whole, right, 0)
            left = np.where(whole, index[x] + side[x], 1)
            right = np.where(whole, index[y] - ~side[y], 0)
            paired = np.zeros(len(at), bool)
            paired[index[joined]] = True
            names = self.names[at]
            names[paired] = mix(names[paired] * _PAIR + self.names[joined])
            self.names, owner = names, owner[at]
        self.left, self.right = left, right

    def candidates(self, shared: np.ndarray) -> np.ndarray:
        """Starts of the windows in which every inner symbol is ``shared``."""
        lone = np.concatenate([[0], np.cumsum(~shared)])
        whole = self.left <= self.right
        x, y = np.where(whole, self.left, 0), np.where(whole, self.right + 1, 0)
        return self.starts[lone[y] == lone[x]]


def _known(keys: np.ndarray, totals: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    return totals[np.searchsorted(keys, wanted)]


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   window: int = WINDOW, steps: int = STEPS) -> DataFrame:
    """Drop every word that a repeated window of ``window`` words covers.

    A window repeats if the same words also start anywhere else, in this text or another; all
    windows are judged on the input.  Returns ``doc_id, n_words, n_removed, kept`` for each row,
    ``kept`` being the other words joined by single spaces.  Words are runs of characters without
    ASCII white space and are compared as they are.  A null or empty text has no words and keeps
    "".  A row that occurs twice counts as two texts.  No row is dropped.
    """
    blocks = Blocks(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")))

    def symbols(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return count_keys(Phrases(find_words(table["text"], fold_case=False), window, steps).names)

    def suspects(words: Words, totals: np.ndarray) -> np.ndarray:
        phrases = Phrases(words, window, steps)
        return phrases.candidates(_known(count_keys(phrases.names)[0], totals, phrases.names) > 1)

    def sequences(table: pa.Table, totals: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        words = find_words(table["text"], fold_case=False)
        return count_keys(windows(words.hashes, suspects(words, totals), window)) if len(words.hashes) else count_keys(words.hashes)

    def cut(table: pa.Table, totals: np.ndarray | None = None, repeats: np.ndarray | None = None) -> pa.Table:
        words = find_words(table["text"], fold_case=False)
        covered = np.zeros(len(words.hashes) + 1, np.int64)
        if repeats is not None:
            at = suspects(words, totals)
            keys = windows(words.hashes, at, window)
            at = at[_known(count_keys(keys)[0], repeats, keys) > 1]
            np.add.at(covered, at, 1)
            np.add.at(covered, at + window, -1)
        keep = np.cumsum(covered)[:-1] == 0
        gone = np.concatenate([[0], np.cumsum(~keep)])
        removed = gone[words.first[1:]] - gone[words.first[:-1]]
        kept = []
        for i, x in enumerate(table["text"].to_pylist()):
            found = (x or "").encode().split()
            if removed[i]:
                found = [found[k] for k in np.flatnonzero(keep[words.first[i]:words.first[i + 1]]).tolist()]
            kept.append(b" ".join(found).decode())
        return pa.table({"doc_id": table["doc_id"], "n_words": words.counts, "n_removed": removed,
                         "kept": pa.array(kept, pa.string())})

    schema = f"doc_id {docs.schema[doc_id].dataType.simpleString()}, n_words long, n_removed long, kept string"
    return blocks.apply(cut, blocks.totals(sequences, blocks.totals(symbols)), schema)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the passages of 35 words or more that occur again."""
    kept = remove_repeats(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
