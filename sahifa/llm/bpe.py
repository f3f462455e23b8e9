"""Byte-pair encoding by speculation, and decoding.

Each new word is first cut greedily into the longest known tokens.  That is the true encoding if
every token, and every pair of neighbours on its own, encodes to itself.  The pairs of all new
words of a batch are looked up at once; only words with a failing pair go through the merges.
"""

from __future__ import annotations

import json
import os
import struct
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, IntegerType

from sahifa.llm.words import by_size
from sahifa.sources.tables import read_table

PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"  # how byte-level BPE splits text
UNEVEN = regex.compile(r"\s\s")
STRETCHES = regex.compile(r"\s*\S+|\s+")
NONE = np.iinfo(np.int64).max
MOST_BYTES = 24 << 20  # of encoded words that a task remembers, and as many of the time before
WORD_BYTES = 150  # that a word and its ids take besides their length, about
MOST_PAIRS = 300_000  # of tokens that a task remembers


def _letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary file: itself if printable, else one from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class Recent:
    """Ids of the words that a task has met lately; it forgets the oldest half from time to time."""

    def __init__(self) -> None:
        self.now: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}
        self.size = 0

    def all(self, words: set[str], learn: Callable[[list[str]], list[bytes]]) -> dict[str, bytes]:
        """A table with at least ``words``."""
        if self.size > MOST_BYTES:
            self.before, self.now, self.size = self.now, {}, 0
        missing = words - self.now.keys()
        self.now.update({w: self.before[w] for w in missing if w in self.before})
        fresh = [w for w in missing if w not in self.now]
        self.now.update(zip(fresh, learn(fresh)))
        self.size += sum(WORD_BYTES + len(w) + len(self.now[w]) for w in missing)
        return self.now


class Tokenizer:
    """A byte-level BPE vocabulary in the JSON form of the tokenizers library."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        letters = _letters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        self.ids = {as_bytes(token): i for token, i in spec["model"]["vocab"].items()}
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        merges = [x.split(" ") if isinstance(x, str) else x for x in spec["model"]["merges"]]
        halves = [(as_bytes(a), as_bytes(b)) for a, b in merges]
        codes = np.array([(self.ids[a] << 32) + self.ids[b] for a, b in halves], np.int64)
        self.joined = np.array([self.ids[a + b] for a, b in halves], np.int64)
        self.order = np.argsort(codes)
        self.pairs = codes[self.order]
        self.single = np.array([self.ids[bytes([b])] for b in range(256)], np.int64)
        self.bytes = {i: x for x, i in self.ids.items()} | {i: x.encode() for x, i in self.special.items()}
        self.reach = {}  # the longest token of up to six bytes for each beginning of four, of any length for each of seven
        for token in self.ids:
            start = token[:4] if len(token) < 7 else token[:7]
            self.reach[start] = max(len(token), self.reach.get(start, 0))
        self.pieces = regex.compile(PIECES)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.forget()

    def forget(self) -> None:
        """Drop what earlier texts have taught, so that an idle worker keeps the vocabulary alone."""
        self.spaced = Recent()  # words that follow a space
        self.bare = Recent()  # words at the start of a line, and longer stretches
        self.fits: dict[int, bool] = {}

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge that each pair of tokens has, by its position in the list; NONE without one."""
        codes = (left << 32) + right
        at = np.minimum(np.searchsorted(self.pairs, codes), len(self.pairs) - 1)
        return np.where(self.pairs[at] == codes, self.order[at], NONE)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The encodings by definition: ``(word, token)`` for all tokens in order.

        Every step joins, in each word, the pair with the lowest rank, until no word has one.
        """
        sizes = [len(w) for w in words]
        owner = np.repeat(np.arange(len(words)), sizes)
        tokens = self.single[np.frombuffer(b"".join(words), np.uint8)]
        rank = np.full(len(tokens), NONE)
        changed = np.arange(len(tokens) - 1)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(tokens):
            changed = changed[owner[changed] == owner[changed + 1]]
            rank[changed] = self.ranks(tokens[changed], tokens[changed + 1])
            fresh = np.concatenate([[True], owner[1:] != owner[:-1]])
            lowest = np.minimum.reduceat(rank, np.flatnonzero(fresh))[np.cumsum(fresh) - 1]
            over = lowest == NONE
            done.append((owner[over], tokens[over]))
            owner, tokens, rank, lowest = owner[~over], tokens[~over], rank[~over], lowest[~over]
            hit = rank == lowest
            at = np.arange(len(hit))
            since = at - np.maximum.accumulate(np.where(hit, -1, at))  # in a row of equal pairs, every other one joins
            hit &= since % 2 == 1
            tokens = np.where(hit, self.joined[np.where(hit, rank, 0)], tokens)
            keep = np.ones(len(hit), bool)
            keep[1:] = ~hit[:-1]
            last = np.flatnonzero(hit)
            rank[last] = NONE
            owner, tokens, rank, hit = owner[keep], tokens[keep], rank[keep], hit[keep]
            new = np.flatnonzero(hit)
            changed = np.unique(np.concatenate([new[new > 0] - 1, new[new < len(tokens) - 1]]))
        owner, tokens = (np.concatenate(x) for x in zip(*done)) if done else (owner, tokens)
        order = np.argsort(owner, kind="stable")
        return owner[order], tokens[order]

    def guess(self, word: bytes) -> list[int]:
        """The longest known token again and again."""
        at, size, out, ids, reach = 0, len(word), [], self.ids, self.reach
        while at < size:
            end = at + (reach.get(word[at:at + 7]) or reach.get(word[at:at + 4], 3))
            while (token := ids.get(word[at:end])) is None:
                end -= 1
            out.append(token)
            at = end
        return out

    def learn(self, stretches: list[str]) -> list[bytes]:
        """The ids of each stretch of text, as the bytes of 32-bit integers."""
        split = [self.pieces.findall(x) for x in stretches]
        words = list({w for pieces in split for w in pieces})
        if not words:
            return [b""] * len(split)
        raw = [w.encode() for w in words]
        guesses = [self.guess(w) for w in raw]
        sizes = [len(g) for g in guesses]
        tokens = np.fromiter(chain.from_iterable(guesses), np.int64, sum(sizes))
        owner = np.repeat(np.arange(len(words)), sizes)
        inner = owner[1:] == owner[:-1]
        # A lone token has to encode to itself as well; it is checked as a pair with nothing.
        codes = np.concatenate([tokens << 32, (tokens[:-1][inner] << 32) + tokens[1:][inner] + 1])
        owners = np.concatenate([owner, owner[1:][inner]])
        if len(self.fits) > MOST_PAIRS:
            self.fits = {}
        distinct, at = np.unique(codes, return_inverse=True)
        self.check([c for c in distinct.tolist() if c not in self.fits])
        good = np.fromiter((self.fits[c] for c in distinct.tolist()), bool, len(distinct))
        failing = np.unique(owners[~good[at]])
        if len(failing):
            owner, tokens = self.merge([raw[i] for i in failing])
            for i, exact in zip(failing.tolist(), np.split(tokens, np.flatnonzero(np.diff(owner)) + 1)):
                guesses[i] = exact.tolist()
        known = {w: struct.pack(f"={len(g)}i", *g) for w, g in zip(words, guesses)}
        return [known[x[0]] if len(x) == 1 else b"".join([known[w] for w in x]) for x in split]

    def check(self, codes: list[int]) -> None:
        """Find out which pairs (or lone tokens) encode to themselves."""
        if codes:
            pairs = [(c >> 32, (c & 0xFFFFFFFF) - 1) for c in codes]
            owner, tokens = self.merge([self.bytes[a] + (self.bytes[b] if b >= 0 else b"") for a, b in pairs])
            first = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            count = np.diff(first, append=len(owner))
            a, b = np.array(pairs).T
            second = tokens[np.minimum(first + 1, len(tokens) - 1)]
            same = (tokens[first] == a) & np.where(b < 0, count == 1, (count == 2) & (second == b))
            self.fits.update(zip(codes, same.tolist()))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text; the strings of special tokens become those tokens.

        White space after another character always begins a new piece.  So the words between
        single spaces and line ends are looked up alone; other texts go by longer stretches.
        """
        newline = struct.pack("=i", self.ids[b"\n"])
        plans = []
        for text in texts:
            plan = []
            for k, part in enumerate(self.specials.split(text) if self.specials else [text]):
                if k % 2:
                    plan.append((b"", [], struct.pack("=i", self.special[part])))
                elif UNEVEN.search(part):
                    plan.append((b"", [[x] for x in STRETCHES.findall(part)], b""))
                else:
                    plan.append((newline, [line.split(" ") for line in part.split("\n")], b""))
            plans.append(plan)
        lines = [words for plan in plans for _, part, _ in plan for words in part]
        first = self.bare.all({words[0] for words in lines}, self.learn)
        later = self.spaced.all({w for words in lines for w in words[1:]}, lambda words: self.learn([" " + w for w in words]))
        ids = lambda words: first[words[0]] + b"".join([later[w] for w in words[1:]])
        return [np.frombuffer(b"".join([joint.join(map(ids, part)) + end for joint, part, end in plan]), np.int32) for plan in plans]

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Texts of lists of ids; bytes that aren't UTF-8 become U+FFFD, unknown ids nothing."""
        size = max(self.bytes) + 1
        lengths = np.array([len(self.bytes.get(i, b"")) for i in range(size)])
        flat = np.frombuffer(b"".join(self.bytes.get(i, b"") for i in range(size)), np.uint8)
        tokens = ids.flatten().to_numpy(zero_copy_only=False)
        tokens = tokens[(tokens >= 0) & (tokens < size)] if len(tokens) and (tokens.min() < 0 or tokens.max() >= size) else tokens
        each = lengths[tokens]
        ends = np.concatenate([[0], np.cumsum(each)])
        shift = (np.cumsum(lengths) - lengths)[tokens] - ends[:-1]
        data = flat[np.repeat(shift, each) + np.arange(ends[-1])].tobytes()
        cuts = np.concatenate([[0], np.cumsum(ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))])
        at = ends[cuts].tolist()
        return [data[a:b].decode(errors="replace") for a, b in zip(at, at[1:])]


_LOADED: dict[int, Tokenizer] = {}


def _tokenizer(definition: str) -> Tokenizer:
    """The tokenizer of a definition; a Python worker keeps it for its next tasks."""
    key = hash(definition)
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = Tokenizer(definition)
    return _LOADED[key]


def read_definition(spark: SparkSession, path: str):
    """The vocabulary file, sent to the executors once (a few MB at most)."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encode(docs: DataFrame, vocabulary: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` without ``text`` and with its token ids as an array of integers, in a column named ``ids``.

    ``vocabulary`` is the path of a byte-level BPE file in the JSON form of the tokenizers
    library, whose ids (without added special tokens, truncation or padding) these are.  A null
    or empty text has no ids.  A column of ``docs`` already named ``ids`` is replaced.
    """
    definition = read_definition(docs.sparkSession, vocabulary)
    others = [c for c in docs.columns if c not in (text, ids)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition.value)
        for batch in by_size(batches, text):
            found = tokenizer.encode([x or "" for x in batch[text].to_pylist()])
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int32)
            arrays = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(found)))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in others), arrays], [*others, ids])
        tokenizer.forget()

    rows = docs.select(*others, text)
    schema = rows.drop(text).schema.add(ids, ArrayType(IntegerType()))
    return rows.mapInArrow(run, schema)


def decode(rows: DataFrame, vocabulary: str, ids: str = "token_ids", text: str = "text") -> DataFrame:
    """``rows`` with the text of the token ids, in a column named ``text``; special tokens are kept."""
    definition = read_definition(rows.sparkSession, vocabulary)
    others = [c for c in rows.columns if c != text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition.value)
        for batch in batches:
            for at in range(0, len(batch), 500):
                some = batch.slice(at, 500)
                yield pa.RecordBatch.from_arrays([*(some[c] for c in others), pa.array(tokenizer.decode(some[ids]), pa.string())], [*others, text])

    kept = rows.select(*others)
    return kept.mapInArrow(run, kept.select("*").schema.add(text, "string"))


def coded_documents(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them.

    ``vocabulary`` defaults to ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    coded = encode(read_table(spark, folder, "documents").select("doc_id", "text"), vocabulary)
    digests = coded.select("doc_id", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"),
                           F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"))
    return decode(digests, vocabulary).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
