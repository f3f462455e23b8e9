"""Which tokens of two tokenizers stand for the same text.

A byte-level BPE vocabulary (A) and a SentencePiece model (B) cut the same bytes.  The offsets that
both libraries report are coarse cuts: a token that holds part of a character reports the whole
one.  The bytes of such tokens refine the cuts.  Where tokens of both end, a group ends.

Neither tokenizer joins text across a single space between words, so every distinct word of some
megabytes is encoded once.  Corpus-wide counts of linked ids then travel as packed arrays.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sahifa.llm.blocks import QUESTION, Routes, pack, pack_sorted, unpack, unpack_sorted
from sahifa.llm.bpe import _letters
from sahifa.llm.words import by_size
from sahifa.sources.tables import read_table
from sahifa.sources.workspace import materialize

SLAB_BYTES = 24 << 20
CHUNK = 4000  # words that are encoded in one call
PART_LINKS = 4_000_000  # distinct links, summed over slabs, for each part of the key range
EDGES = regex.compile(r"(?<=\S)(?= \S)")
UNEVEN = regex.compile(r"\s\s|\s$")
COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def words_of(text: str) -> list[str]:
    """The stretches of a text between single spaces, from word to word; more white space stays within one."""
    if UNEVEN.search(" " + text):
        return [x[1:] for x in EDGES.split(" " + text)]
    return text.split(" ")


def refine(ends: np.ndarray, widths: np.ndarray) -> np.ndarray:
    """Exact ends of tokens: those that ``ends`` reports, but by ``widths`` in bytes wherever both disagree."""
    sums = np.cumsum(widths)
    whole = np.diff(ends, prepend=0) == widths
    last = np.maximum.accumulate(np.where(whole, np.arange(len(ends)), -1))
    return sums + np.where(last >= 0, ends[last] - sums[last], 0)


class Aligner:
    """Both tokenizers, and the bytes of all their tokens."""

    def __init__(self, definition: str, model: bytes):
        self.a, self.b = Tokenizer.from_str(definition), SentencePieceProcessor(model_proto=model)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        letters = _letters()
        special = {i for i, x in self.a.get_added_tokens_decoder().items() if x.special}
        bytes_a = {i: x.encode() if i in special else bytes(letters[c] for c in x) for x, i in self.a.get_vocab().items()}
        pieces = [(i, self.b.id_to_piece(i)) for i in range(self.b.vocab_size())]
        self.widths_a = np.zeros(1 + max(bytes_a), np.int64)
        self.widths_a[list(bytes_a)] = [len(x) for x in bytes_a.values()]
        self.names = [str(i) for i in range(max(len(self.widths_a), len(pieces)))]
        self.bytes_b = {i: bytes([int(x[3:5], 16)]) if self.b.is_byte(i) else x.replace("▁", " ").encode() for i, x in pieces}

    def cut(self, words: list[str]) -> list[tuple[list[str], np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """``(words, ids of A, their ends, ids of B, their ends)`` for runs of words, a space before each, counted in bytes.

        Words whose tokens don't restore them are left out.
        """
        text = "".join([" " + w for w in words])
        data = text.encode()
        a, b = self.a.encode(text, add_special_tokens=False), self.b.encode(text[1:], return_type="proto").pieces
        ids_a, ids_b = np.array(a.ids), [x.id for x in b]
        widths_a, parts_b = self.widths_a[ids_a], [self.bytes_b[i] for i in ids_b]
        if widths_a.sum() != len(data) or b"".join(parts_b) != data:  # A has a token for every byte and changes none
            half = len(words) // 2
            return self.cut(words[:half]) + self.cut(words[half:]) if half else []
        starts = np.append(np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80), len(data))  # of characters
        ends_a = refine(starts[[end for _, end in a.offsets]], widths_a)
        ends_b = refine(np.array([x.end for x in b]) + 1, np.array([len(x) for x in parts_b]))
        return [(words, ids_a, ends_a, np.array(ids_b), ends_b)]


class Slab:
    """The tokens of some texts: every distinct word once, and the words of each text.

    Texts and runs of words are taken one at a time, and numbers have 32 bits, as a slab may hold
    half a million distinct words.
    """

    def __init__(self, aligner: Aligner, texts: Iterable[str | None]):
        index: dict[str, int] = {}
        self.names = aligner.names
        number = lambda words: [index.setdefault(w, len(index)) for w in words]
        uses = [np.array(number(words_of(x)) if x else [], np.int32) for x in texts]
        alone = [[w] for w in index if w[-1:].isspace()]  # would meet the next word's space
        joined = [w for w in index if not w[-1:].isspace()]
        self.good = np.zeros(len(index), bool)
        self.counts = np.zeros((len(COUNTS), len(index)), np.int32)
        self.groups = [""] * len(index)
        owners, links = [np.zeros(0, np.int32)], [np.zeros((2, 0), np.int32)]
        chunks = chain((joined[k:k + CHUNK] for k in range(0, len(joined), CHUNK)), alone)
        for words, ids_a, ends_a, ids_b, ends_b in chain.from_iterable(map(aligner.cut, chunks)):
            at = np.array([index[w] for w in words], np.int32)
            edges = np.cumsum([1 + len(w.encode()) for w in words])
            cuts = np.union1d(ends_a, ends_b)  # between two of these, one token of each overlaps
            both = np.intersect1d(ends_a, ends_b, assume_unique=True)
            self.good[at] = True
            self.counts[:, at] = [np.bincount(np.searchsorted(edges, x), minlength=len(words)) for x in (ends_a, ends_b, both, cuts)]
            owners.append(at[np.searchsorted(edges, cuts)])
            links.append(np.stack([ids_a[np.searchsorted(ends_a, cuts)], ids_b[np.searchsorted(ends_b, cuts)]]).astype(np.int32))
            self._describe(at, np.searchsorted(both, edges) + 1, ids_a, np.searchsorted(ends_a, both) + 1, ids_b, np.searchsorted(ends_b, both) + 1)
        self.owners, self.links = np.concatenate(owners), np.concatenate(links, 1)
        whole = [len(u) > 0 and self.good[u].all() for u in uses]
        self.uses = [u if w else u[:0] for u, w in zip(uses, whole)]

    def _describe(self, at: np.ndarray, last: np.ndarray, ids_a: np.ndarray, ends_a: np.ndarray, ids_b: np.ndarray, ends_b: np.ndarray) -> None:
        """Write out the groups of each word; ``ends_a`` and ``ends_b`` say where groups end among the tokens."""
        a, b = [self.names[i] for i in ids_a.tolist()], [self.names[i] for i in ids_b.tolist()]
        cuts_a, cuts_b = [0, *ends_a.tolist()], [0, *ends_b.tolist()]
        groups = [",".join(a[i:j]) + "|" + ",".join(b[k:m]) for i, j, k, m in zip(cuts_a, cuts_a[1:], cuts_b, cuts_b[1:])]
        start = 0
        for word, end in zip(at.tolist(), last.tolist()):
            self.groups[word] = ";".join(groups[start:end])
            start = end

    def texts(self) -> Iterator[str]:
        """The groups of each text, such as ``a1,a2|b1;a3|b2,b3``."""
        return (";".join([self.groups[k] for k in u.tolist()]) for u in self.uses)


def _each(batch: pa.RecordBatch, column: str) -> Iterator[str | None]:
    """The texts of a column, with few of them as Python strings at once."""
    return (x for part in by_size([batch], column, 1 << 20) for x in part[column].to_pylist())


_LOADED: dict[int, Aligner] = {}


class Files:
    """Both vocabulary files (a few MB), sent to the executors once; a Python worker loads them once."""

    def __init__(self, spark: SparkSession, definition: str, model: str):
        with open(definition, encoding="utf-8") as a, open(model, "rb") as b:
            self.files = spark.sparkContext.broadcast((a.read(), b.read()))

    def aligner(self) -> Aligner:
        key = hash(self.files.value)
        if key not in _LOADED:
            _LOADED.clear()
            _LOADED[key] = Aligner(*self.files.value)
        return _LOADED[key]


def align(docs: DataFrame, files: Files, text: str = "text", name: str = "groups") -> DataFrame:
    """``docs`` with the groups of each text's tokens, in a column ``name``.

    A group is the shortest run of tokens of A and B that cover the same bytes, written
    ``a1,a2|b1``; semicolons part groups.  A encodes the text after a space, B adds one itself.  A
    text that is null or empty, or that the tokens of A or B don't restore, has no groups.
    Strings of special tokens count as plain text.  A column already named so is replaced.
    """
    columns = [c for c in docs.columns if c != name]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, text, SLAB_BYTES):
            found = list(Slab(files.aligner(), _each(batch, text)).texts())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string())], [*columns, name])

    rows = docs.select(*columns)
    return rows.mapInArrow(run, rows.select("*").schema.add(name, "string"))


def _link_keys(links: np.ndarray) -> np.ndarray:
    """A number for each pair of ids: first 16 bits that spread the ids of B evenly, then the rest of that id, then the id of A."""
    a, b = links.astype(np.uint64)
    return (b * np.uint64(40503) & np.uint64(0xFFFF)) << np.uint64(48) | b >> np.uint64(16) << np.uint64(32) | a


def _mark_best(keys: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Twice each total, and one more if no other link of the same id of B has a higher one."""
    heads = keys >> np.uint64(32)
    fresh = np.concatenate([[True], heads[1:] != heads[:-1]])
    highest = np.maximum.reduceat(totals, np.flatnonzero(fresh))[np.cumsum(fresh) - 1]
    return totals * np.uint64(2) + (totals == highest)


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over neighbours, ``sizes`` telling how many each takes."""
    sums = np.concatenate([[0], np.cumsum(values)])
    ends = np.cumsum(sizes)
    return sums[ends] - sums[ends - sizes]


def _packed(slab: Slab, doc_ids: pa.Array) -> pa.RecordBatch:
    """A slab as one row: what is known of each text, its words, their links and the slab's own count of each link."""
    digests = [hashlib.sha256(x.encode()).hexdigest() if x else "" for x in slab.texts()]
    slab.groups.clear()
    uses, sizes = np.concatenate(slab.uses), np.array([len(u) for u in slab.uses])
    values = {c: _sums(row[uses], sizes) for c, row in zip(COUNTS, slab.counts)}
    times = np.bincount(uses, minlength=len(slab.good))
    keys, at = np.unique(_link_keys(slab.links), return_inverse=True)
    counts = np.bincount(at, times[slab.owners], len(keys)).astype(np.uint64)
    rank = np.empty(len(times), np.int32)  # frequent words get small numbers, which take less room
    order = np.argsort(-times, kind="stable")
    rank[order] = np.arange(len(times))
    links = np.argsort(rank[slab.owners], kind="stable")
    return pa.RecordBatch.from_pydict({
        "doc_id": pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids), **{c: [x] for c, x in values.items()}, "groups_sha256": [digests],
        "uses": [pack(rank[uses])], "sizes": [pack(sizes)], "links": [pack(at[links])], "per_word": [pack(slab.counts[3][order])],
        "keys": [pack_sorted(keys)], "counts": [pack(counts)]})


def count_links(docs: DataFrame, files: Files, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """How the tokens of each text are linked, and how common these links are in all texts.

    Two tokens are linked if they share bytes.  Returns ``doc_id, n_a, n_b, n_groups, n_links``,
    then ``n_best`` (links that no link of the same id of B outnumbers, over all texts),
    ``count_sum`` (how often each link's pair of ids is linked anywhere, added up) and
    ``groups_sha256`` of what ``align`` writes.  A text without groups has zeros and "".
    """
    kind = docs.schema[doc_id].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text", SLAB_BYTES):
            if not len(batch):
                continue
            yield _packed(Slab(files.aligner(), _each(batch, "text")), batch["doc_id"])

    names = ["uses", "sizes", "links", "per_word", "keys", "counts"]
    schema = f"doc_id array<{kind}>, {', '.join(f'{c} array<long>' for c in COUNTS)}, groups_sha256 array<string>, {', '.join(f'{c} binary' for c in names)}"
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(encode, schema)
    numbered = materialize(rows.withColumn("id", F.monotonically_increasing_id()), "token_slabs")
    task, place = F.shiftright("id", 33), F.col("id").bitwiseAND((1 << 33) - 1)
    tasks, width, size = numbered.agg(F.max(task) + 1, F.max(place) + 1, F.sum(F.octet_length("keys"))).first()
    slabs = numbered.withColumn("block", (task * (width or 1) + place).cast("int")).drop("id")
    routes = Routes((tasks or 1) * (width or 1), 1 + (size or 0) // 8 // PART_LINKS, together=16)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, keys, counts in zip(*(batch[c].to_pylist() for c in ("block", "keys", "counts"))):
                yield from routes.ask(block, unpack_sorted(keys), unpack(counts)).to_batches()

    def finish(slab: pa.Table, answers: pa.Table) -> pa.Table:
        parts = sorted(zip(answers["part"].to_pylist(), answers["totals"].to_pylist()))
        found = np.concatenate([np.zeros(0, np.uint64), *(unpack(x) for _, x in parts)]).astype(np.int64)
        uses, sizes, links, per_word = (unpack(slab[c][0].as_py()).astype(np.int64) for c in ("uses", "sizes", "links", "per_word"))
        common = [_sums(_sums(x[links], per_word)[uses], sizes) for x in (found % 2, found // 2)]
        values = {c: slab[c].combine_chunks().flatten() for c in ("doc_id", *COUNTS, "groups_sha256")}
        return pa.table({**values, "n_best": common[0], "count_sum": common[1]})

    answers = routes.answer(slabs.select("block", "keys", "counts").mapInArrow(ask, QUESTION), finish=_mark_best)
    return slabs.drop("keys", "counts").groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        finish, f"doc_id {kind}, {', '.join(f'{c} long' for c in COUNTS)}, groups_sha256 string, n_best long, count_sum long")


def aligned_documents(spark: SparkSession, folder: str, vocabularies: str | None = None) -> DataFrame:
    """How two tokenizers' tokens of each document correspond.

    ``vocabularies`` is the folder with ``byte_bpe_50k.json`` and ``piece_bpe_32k.model``; it
    defaults to the one that TOKENIZER_DIR names.
    """
    vocabularies = vocabularies or os.environ["TOKENIZER_DIR"]
    files = Files(spark, os.path.join(vocabularies, "byte_bpe_50k.json"), os.path.join(vocabularies, "piece_bpe_32k.model"))
    return count_links(read_table(spark, folder, "documents"), files).select("doc_id", *COUNTS, "n_best", "count_sum", "groups_sha256")
