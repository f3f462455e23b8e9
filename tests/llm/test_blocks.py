"""Corpus-wide totals against plain sums, with one hop and with several."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from sahifa.llm.blocks import QUESTION, Blocks, Routes, count_keys, unpack
from sahifa.llm.words import find_words

TEXTS = [" ".join(f"w{(k * j) % 97}" for j in range(30)) + " the" for k in range(200)]


@pytest.mark.parametrize("fan, hops", [(1024, 1), (4, 4)])
def test_totals_match_plain_sums(spark, fan, hops):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    blocks = Blocks(docs, block_bytes=200, part_bytes=400, fan=fan)
    assert blocks.routes.hops == hops

    def keys(table):
        return find_words(table["text"]).hashes

    def tell(table, totals, lowest):
        asked, found = count_keys(keys(table))[0], find_words(table["text"])
        at = np.searchsorted(asked, found.hashes)
        names = [x for text in table["text"].to_pylist() for x in text.split()]
        return pa.table({"word": names, "n": totals[at].astype(np.int64), "lowest": lowest[at].astype(np.int64)})

    def ids(table, totals):
        words = find_words(table["text"])
        return count_keys(words.hashes, np.repeat(np.array(table["doc_id"].to_pylist(), np.uint64) + np.uint64(1), words.counts), np.minimum)

    answers = blocks.totals(ids, blocks.totals(lambda table: count_keys(keys(table))), np.minimum)
    found = {tuple(r) for r in blocks.apply(tell, answers, "word string, n long, lowest long").collect()}
    want = Counter(w for text in TEXTS for w in text.split())
    assert found == {(w, n, next(k + 1 for k, text in enumerate(TEXTS) if w in text.split())) for w, n in want.items()}


@pytest.mark.parametrize("fan", [1024, 4])
def test_keys_that_belong_together_are_finished_together(spark, fan):
    cut = np.uint64(61)
    keys = count_keys(find_words(pa.array(TEXTS)).hashes)[0]
    routes = Routes(20, 30, fan, together=3)

    def largest(keys, totals):
        heads = keys >> cut
        return np.array([totals[heads == h].max() for h in heads])

    def ask(batches):
        for batch in batches:
            for block in batch["id"].to_pylist():
                yield from routes.ask(block, keys, np.arange(len(keys), dtype=np.uint64)).to_batches()

    answers = routes.answer(spark.range(20).mapInArrow(ask, QUESTION), finish=largest).toPandas().sort_values("part")
    want = largest(keys, np.arange(len(keys)) * 20)
    for block in range(20):
        assert np.concatenate([unpack(x) for x in answers[answers.block == block].totals]).tolist() == want.tolist()
