"""Words of many texts at once, as arrays.

A word is a run of UTF-8 bytes without U+0020 and U+0009 to U+000D.  The functions work on the
byte buffer of a whole Arrow array, so a task spends no Python step on a single word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"
LONG = 512  # bytes; of words from about 1,000 on, some pairs have equal sums of powers under any base
_BASE = 0x9E3779B97F4A7C15 | 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finishing step of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values(fold_case: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)
    if fold_case:
        values[65:91] = values[97:123]
    values[list(SPACES)] = 0
    return values


_FOLDED, _EXACT = _byte_values(True), _byte_values(False)
_BARE = np.where([b > 127 or chr(b).isalnum() for b in range(256)], _EXACT, np.uint64(0))
_POWERS: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_POWERS[0]) < n:
        size = 1 << (n - 1).bit_length()
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            out = np.full(size, base, np.uint64)
            out[0] = 1
            _POWERS[k] = np.multiply.accumulate(out)
    return _POWERS[0], _POWERS[1]


@dataclass
class Words:
    """``hashes`` of all words in order; text ``i`` has words ``first[i]`` to ``first[i + 1]``.

    ``data`` holds all bytes; word ``j`` is ``data[starts[j]:ends[j]]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the offset of each; a null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks() if texts.num_chunks != 1 else texts.chunk(0)
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks)
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def by_size(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in smaller batches, each with about ``limit`` bytes in ``column``, or one longer row."""
    for batch in batches:
        offsets = np.concatenate([[0], np.cumsum(pc.binary_length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False))])
        at = 0
        while at < len(batch):
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
            yield batch.slice(at, end - at)
            at = end


def find_words(texts: pa.Array | pa.ChunkedArray, fold_case: bool = True, bare: bool = False) -> Words:
    """All words of ``texts``; with ``fold_case``, A-Z hash like a-z.

    With ``bare``, ASCII punctuation separates words too, and case counts.
    """
    values = _BARE if bare else _FOLDED if fold_case else _EXACT
    data, offsets = text_bytes(texts)
    n = len(data)
    if n == 0:
        none = np.zeros(0, np.int64)
        return Words(data, none, none, np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    inside = (values != 0)[data]
    fresh = np.ones(n + 1, bool)  # no word reaches over the edge of a text
    fresh[1:n] = ~inside[:-1]
    fresh[offsets] = True
    starts = np.flatnonzero(inside & fresh[:-1])
    stops = np.ones(n + 1, bool)
    stops[1:n] = ~inside[1:]
    stops[offsets] = True
    ends = np.flatnonzero(inside & stops[1:]) + 1
    up, down = _powers(n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values[data] * up[:n], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    for k in np.flatnonzero(ends - starts >= LONG).tolist():
        hashes[k] = int.from_bytes(hashlib.blake2b(values[data[starts[k]:ends[k]]].tobytes(), digest_size=8).digest())
    return Words(data, starts, ends, hashes, np.searchsorted(starts, offsets))


def windows(hashes: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    """The hash of the ``n`` neighbours from each position in ``at``; the cost doesn't depend on ``n``."""
    up, down = _powers(len(hashes))
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up[:len(hashes)], out=sums[1:])
    return mix((sums[at + n] - sums[at]) * down[at])


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """The hash of each run of ``n`` neighbours, regardless of where texts end."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    out = np.zeros(len(hashes) - n + 1, np.uint64)
    for k in range(n):
        out = out * np.uint64(_BASE) + hashes[k:len(hashes) - n + 1 + k]
    return mix(out)


def shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """``(text, hash)`` of every ``n``-word shingle.

    A text of 1 to ``n - 1`` words has its whole sequence as its one shingle; one without words has none.
    """
    counts = words.counts
    owner = np.repeat(np.arange(len(counts)), counts)
    grams = ngrams(words.hashes, n)
    whole = owner[:len(grams)] == owner[n - 1:] if len(grams) else np.zeros(0, bool)
    short = np.flatnonzero((counts > 0) & (counts < n))
    rest = np.array([_sequence(words.hashes[words.first[i]:words.first[i + 1]]) for i in short], np.uint64)
    owners = np.concatenate([owner[:len(grams)][whole], short])
    order = np.argsort(owners, kind="stable")
    return owners[order], np.concatenate([grams[whole], rest])[order]


def _sequence(hashes: np.ndarray) -> int:
    total = len(hashes)
    for h in hashes.tolist():
        total = (total * _BASE + h) & 0xFFFFFFFFFFFFFFFF
    return int(mix(np.array([total ^ _BASE], np.uint64))[0])
