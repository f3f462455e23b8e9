"""Fingerprints of texts by locally consistent parsing.

Each level cuts a sequence of symbols into phrases and names every phrase by its content.  Where
to cut depends on a few neighbours only (deterministic coin tossing reduces them to small labels,
whose local minima begin a phrase).  So equal substrings get equal phrases except at their ends,
wherever they start.  A fingerprint keeps the smallest names in a fixed number of bins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sahifa.llm.words import by_size, mix, text_bytes

LEVELS = 3
BINS = 64
NONE = np.uint16(0xFFFF)
_RUN = np.uint64(0x8CB92BA72F3D8DD7)
_BYTES = mix(np.arange(1, 257, dtype=np.uint64))


def _labels(symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Small numbers, different for neighbours: where a symbol first differs from the one before, and its bit there."""
    labels = symbols
    for _ in range(3):
        before = np.empty_like(labels)
        before[1:] = labels[:-1]
        before[first] = ~labels[first]
        differ = labels ^ before
        place = np.bitwise_count((differ & (~differ + np.uint64(1))) - np.uint64(1)).astype(np.uint64)
        labels = place * np.uint64(2) + ((labels >> place) & np.uint64(1))
    return labels


def _phrases(symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The names of the next level and where each text begins among them (texts aren't empty)."""
    starts = np.zeros(len(symbols), bool)
    starts[first] = True
    fresh = starts.copy()
    fresh[1:] |= symbols[1:] != symbols[:-1]
    at = np.flatnonzero(fresh)
    length = np.diff(at, append=len(symbols)).astype(np.uint64)
    symbols = np.where(length > 1, mix(symbols[at] + length * _RUN), symbols[at])
    starts = starts[at]
    labels = _labels(symbols, np.flatnonzero(starts))
    cut = starts.copy()
    cut[1:-1] |= (labels[1:-1] < labels[:-2]) & (labels[1:-1] < labels[2:]) & ~starts[2:] & ~starts[:-2]
    at = np.flatnonzero(cut)
    place = np.arange(len(symbols)) - np.repeat(at, np.diff(at, append=len(symbols)))
    names = mix(np.add.reduceat(mix(symbols + place.astype(np.uint64) * _RUN), at))
    return names, np.flatnonzero(starts[at])


def fingerprint_texts(texts: pa.Array, levels: int = LEVELS) -> np.ndarray:
    """A row of ``BINS`` 16-bit values for each text; ``NONE`` marks a bin without a phrase."""
    data, offsets = text_bytes(texts)
    some = np.flatnonzero(np.diff(offsets))
    bins = np.full((len(offsets) - 1, BINS), np.iinfo(np.uint64).max, np.uint64)
    if len(some):
        symbols, first = _BYTES[data], offsets[some]
        for level in range(1, levels + 1):
            symbols, first = _phrases(symbols, first)
            if level > 1:
                owner = np.repeat(some, np.diff(first, append=len(symbols)))
                np.minimum.at(bins, (owner, (symbols % np.uint64(BINS)).astype(np.int64)), symbols >> np.uint64(6))
    return np.where(bins == np.iinfo(np.uint64).max, NONE, bins % np.uint64(0xFFFF)).astype(np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The share of equal bins among those that either text fills; 1 if both texts are empty."""
    filled = (a != NONE) | (b != NONE)
    return np.where(filled.any(1), ((a == b) & filled).sum(1) / np.maximum(filled.sum(1), 1), 1.0)


def as_hex(rows: np.ndarray) -> pa.Array:
    return pa.array([x.astype(">u2").tobytes().hex() for x in rows], pa.string())


def fingerprint(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of each whole text as hexadecimal digits, in a column ``name``.

    Equal texts have equal fingerprints.  Null and empty texts share one.  A column already named
    so is replaced.
    """
    columns = [c for c in docs.columns if c != name]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, text, 1 << 20):
            yield pa.RecordBatch.from_arrays([*batch.columns, as_hex(fingerprint_texts(batch[text]))], [*columns, name])

    rows = docs.select(*columns)
    return rows.mapInArrow(run, rows.select("*").schema.add(name, "string"))
