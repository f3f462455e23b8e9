"""Corpus-wide totals for keys that occur in texts, without a row for each occurrence.

Texts are dealt into blocks of a few megabytes.  A block asks for the totals of its own distinct
keys (64-bit hashes of words, n-grams or windows).  Each question goes to the part of the hash
range that holds the key, parts add up what all blocks have sent, and the answers return to the
blocks in the order of the questions.  Spark moves packed arrays, a key counts once for each
block however often it occurs there, and no task holds more than one block or one part.

In a large corpus, questions travel in hops.  Each hop merges what many blocks ask of one wide
range of keys and splits it into narrower ranges, so every block sends a bounded number of
messages, and a key that all blocks hold reaches its part a bounded number of times.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

BLOCK_BYTES = 2 << 20
PART_BYTES = 8 << 20  # of text for each part of the hash range: at most a few million keys
FAN = 1024  # ranges that a question is split into at most, and blocks whose questions merge, in each hop
ANSWER = "block int, part int, totals binary"
QUESTION = "part int, block int, keys binary, counts binary"


def pack(values: np.ndarray) -> bytes:
    """Non-negative integers by byte planes, as many as the largest needs; Spark's codec shrinks the even planes."""
    top = int(values.max()) if len(values) else 0
    width = max(1, (top.bit_length() + 7) // 8)
    planes = np.ascontiguousarray(values.astype("<u8")).view(np.uint8).reshape(-1, 8)[:, :width]
    return bytes([width]) + planes.T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1)
    out = np.zeros((planes.shape[1], 8), np.uint8)
    out[:, :data[0]] = planes.T
    return out.view("<u8").reshape(-1)


def pack_sorted(keys: np.ndarray) -> bytes:
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data), dtype=np.uint64)


def count_keys(keys: np.ndarray, counts: np.ndarray | None = None, combine: np.ufunc = np.add) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and how often each occurs or the sum (or another combination) of its ``counts``."""
    if len(keys) == 0:
        return keys.astype(np.uint64), np.zeros(0, np.uint64)
    if counts is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
    at = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    sums = np.diff(at, append=len(keys)) if counts is None else combine.reduceat(counts, at)
    return keys[at], sums.astype(np.uint64)


def shorten(keys: np.ndarray, unused: int) -> np.ndarray:
    """``keys`` without their last bits, which take room in questions; for counts that may be too high now and then.

    ``Blocks.short`` keeps as many as it takes for less than one in a hundred distinct keys to share its short form by accident.
    """
    return keys >> np.uint64(unused) << np.uint64(unused)


Ask = Callable[..., tuple[np.ndarray, np.ndarray]]
Finish = Callable[[np.ndarray, np.ndarray], np.ndarray]


class Routes:
    """How questions of many blocks reach the parts of the key range, and answers return."""

    def __init__(self, blocks: int, parts: int, fan: int = FAN, together: int = 64):
        """Keys that agree in their first ``together`` bits go to the same part."""
        self.most, self.hops, self.together = fan, 1, together
        while fan ** self.hops < max(blocks, parts):
            self.hops += 1
        self.fan = next(f for f in range(1, fan + 1) if f ** self.hops >= parts)

    def ask(self, block: int, keys: np.ndarray, counts: np.ndarray, parent: int = 0, depth: int = 1) -> pa.Table:
        """One question for each narrower range of ``parent`` that has any of the (distinct, rising) keys."""
        ranges, unit = self.fan ** depth, 64 - self.together
        edges = [((parent * self.fan + k) << self.together) // ranges << unit for k in range(1, self.fan)]
        cuts = [0, *np.searchsorted(keys, np.array(edges, np.uint64)).tolist(), len(keys)]
        spans = [(parent * self.fan + k, a, b) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
        return pa.table({
            "part": pa.array([p for p, _, _ in spans], pa.int32()),
            "block": pa.array([block] * len(spans), pa.int32()),
            "keys": pa.array([pack_sorted(keys[a:b]) for _, a, b in spans], pa.binary()),
            "counts": pa.array([pack(counts[a:b]) for _, a, b in spans], pa.binary())})

    def answer(self, asked: DataFrame, combine: np.ufunc = np.add, finish: Finish | None = None) -> DataFrame:
        """What all blocks' counts of each key add up to, for every question, as ``block, part, totals``.

        ``combine`` may take the place of adding.  ``finish(keys, totals)`` may turn the totals of
        a part into other numbers.
        """
        def reply(table: pa.Table, keys: np.ndarray, totals: np.ndarray) -> pa.Table:
            found = [pack(totals[np.searchsorted(keys, unpack_sorted(x))]) for x in table["keys"].to_pylist()]
            return pa.table({"block": table["block"], "part": table["part"], "totals": pa.array(found, pa.binary())})

        def merged(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
            return count_keys(*(np.concatenate([read(x) for x in table[c].to_pylist()]) for c, read in (("keys", unpack_sorted), ("counts", unpack))), combine)

        def add_up(table: pa.Table) -> pa.Table:
            keys, totals = merged(table)
            return reply(table, keys, totals if finish is None else finish(keys, totals).astype(np.uint64))

        def resolve(asked: DataFrame, depth: int) -> DataFrame:
            if depth == self.hops:
                return asked.groupBy("part").applyInArrow(add_up, ANSWER)

            def narrow(key: tuple, table: pa.Table) -> pa.Table:
                return self.ask(key[1].as_py(), *merged(table), key[0].as_py(), depth + 1)

            def hand_back(table: pa.Table, replies: pa.Table) -> pa.Table:
                parts = sorted(zip(replies["narrow"].to_pylist(), replies["totals"].to_pylist()))
                return reply(table, merged(table)[0], np.concatenate([unpack(x) for _, x in parts]))

            bundles = asked.withColumn("bundle", F.floor(F.col("block") / self.most).cast("int")).groupBy("part", "bundle")
            found = resolve(bundles.applyInArrow(narrow, QUESTION), depth + 1)
            replies = found.select(F.floor(F.col("part") / self.fan).cast("int").alias("part"), F.col("block").alias("bundle"), F.col("part").alias("narrow"), "totals")
            return bundles.cogroup(replies.groupBy("part", "bundle")).applyInArrow(hand_back, ANSWER)

        return resolve(asked, 1)


class Blocks:
    """``docs`` dealt into blocks; every function given to it sees one block as an Arrow table."""

    def __init__(self, docs: DataFrame, text: str = "text", block_bytes: int = BLOCK_BYTES, part_bytes: int = PART_BYTES, fan: int = FAN):
        size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
        blocks = 1 + size // block_bytes
        self.routes, self.steps = Routes(blocks, 1 + size // part_bytes, fan), 0
        self.short = partial(shorten, unused=max(0, 64 - (size.bit_length() + 13) // 8 * 8))
        block = F.pmod(F.xxhash64(*docs.columns), F.lit(blocks)).cast("int")
        self.docs = docs.select(block.alias("block"), "*").repartition("block")

    def totals(self, ask: Ask, answers: DataFrame | None = None, combine: np.ufunc = np.add) -> DataFrame:
        """The corpus-wide totals of the keys for which ``ask(table, *earlier totals)`` asks.

        ``ask`` returns distinct keys in rising order and the block's own count of each.  The
        result holds the earlier answers too; ``apply`` hands all of them on.  With ``combine``,
        the answer is for instance the smallest value that any block has sent.
        """
        routes, step = self.routes, self.steps
        self.steps += 1
        asked = self._map(lambda block, *args: routes.ask(block, *ask(*args)), answers, QUESTION)
        found = routes.answer(asked, combine).withColumn("step", F.lit(step))
        return found if answers is None else answers.unionByName(found)

    def apply(self, function: Callable[..., pa.Table], answers: DataFrame | None, schema: str) -> DataFrame:
        """The rows of ``function(table, *totals)`` for every block."""
        return self._map(lambda block, *args: function(*args), answers, schema)

    def _map(self, function: Callable[..., pa.Table], answers: DataFrame | None, schema: str) -> DataFrame:
        if answers is None:
            def alone(key: tuple, table: pa.Table) -> pa.Table:
                return function(key[0].as_py(), table)

            return self.docs.groupBy("block").applyInArrow(alone, schema)

        def both(key: tuple, table: pa.Table, replies: pa.Table) -> pa.Table:
            rows = sorted(zip(*(replies[c].to_pylist() for c in ("step", "part", "totals"))))
            steps = range(1 + max((step for step, _, _ in rows), default=-1))
            known = [np.concatenate([np.zeros(0, np.uint64), *(unpack(x) for at, _, x in rows if at == step)]) for step in steps]
            return function(key[0].as_py(), table, *known)

        return self.docs.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(both, schema)
