"""Links between the tokens of two tokenizers against a plain comparison of byte ranges, text by text."""

import hashlib
import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sahifa.llm import alignment
from sahifa.llm.bpe import _letters


def plain(texts):
    folder = os.environ["TOKENIZER_DIR"]
    a, b = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")), SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    a.encode_special_tokens = True
    letters = _letters()
    found = []
    for text in texts:
        ids = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        names = [[bytes(letters[c] for c in a.id_to_token(i)) for i in ids[0]],
                 [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids[1]]]
        if text and all(b"".join(x) == (" " + text).encode() for x in names):
            ends = [np.cumsum([len(x) for x in n]).tolist() for n in names]
            spans = [list(zip([0, *e], e, i)) for e, i in zip(ends, ids)]
            links = [(i, j) for s, e, i in spans[0] for t, f, j in spans[1] if s < f and t < e]
            cuts = sorted(set(ends[0]) & set(ends[1]))
            group = lambda side, s, e: ",".join(str(i) for x, y, i in spans[side] if s <= x and y <= e)
            found.append((len(ids[0]), len(ids[1]), len(cuts), links, ";".join(group(0, s, e) + "|" + group(1, s, e) for s, e in zip([0, *cuts], cuts))))
        else:
            found.append((0, 0, 0, [], ""))
    counts = Counter(x for *_, links, _ in found for x in links)
    best = {}
    for (_, j), n in counts.items():
        best[j] = max(n, best.get(j, 0))
    return [(n_a, n_b, n, len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), groups) for n_a, n_b, n, links, groups in found]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    parts = ["the", "thé", "😀", "𐍈x", "ß", "\n", "\t", " ", "  ", "<|endoftext|>", "<s>", "\x00", "▁", "ﬁ", "Å", "don't", "12345", "\x1c", "\x85", " ", "　", "日本語の文", "...", "_a", "internationalization"]
    mixed = ["".join(rng.choice(parts) + rng.choice(["", " ", " "]) for _ in range(rng.randrange(1, 12))) for _ in range(300)]
    return mixed + [None, "", " ", "a ", " a", "\n", "a b " * 3000, "x" * 5000, mixed[0]]


def test_links_match_a_plain_comparison(spark, texts):
    folder = os.environ["TOKENIZER_DIR"]
    files = alignment.Files(spark, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    table = spark.createDataFrame([(k, x, 1) for k, x in enumerate(texts)], "doc_id long, text string, block int").repartition(6)
    want = plain(texts)
    assert {r.doc_id: r.groups for r in alignment.align(table, files).collect()} == {k: x[-1] for k, x in enumerate(want)}
    found = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in alignment.count_links(table, files).collect()}
    assert found == {k: (*x[:-1], hashlib.sha256(x[-1].encode()).hexdigest() if x[-1] else "") for k, x in enumerate(want)}
    assert sum(x[0] > 0 for x in want) > 200 and sum(x[0] == 0 for x in want) > 20
    assert alignment.count_links(table.limit(0), files).count() == 0


def test_many_distinct_words_take_little_memory():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        aligner = alignment.Aligner(a.read(), b.read())
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghij", k=7)) for _ in range(60000)]
    texts = [" ".join(rng.choices(words, k=500)) for _ in range(600)]
    tracemalloc.start()
    try:
        slab = alignment.Slab(aligner, texts)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert slab.good.all() and peak < 14 * sum(map(len, texts))
