"""Scores against a plain version that keeps every token and every n-gram, without a histogram."""

import math
import random
import time
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sahifa.llm import scoring
from sahifa.sources.workspace import SHUFFLE_CLEANUP, brief_shuffles, held


def plain_scores(texts, training, order=3):
    tokens = [(text or "").lower().split() + ["$"] for text in texts]
    gram = lambda words, i, k: tuple((["^"] * (k - 1) + words)[i:i + k])
    grams_of = [[Counter(gram(w, i, k) for i in range(len(w))) for k in range(1, order + 1)] for w in tokens]
    counts = [sum((g[k] for g, learns in zip(grams_of, training) if learns), Counter()) for k in range(order)]
    total, uniform = sum(counts[0].values()), 1 / (len(counts[0]) + 1)

    def estimates(t, left_out):
        """For each token of text ``t``: the estimate of each order, and how often its contexts occur."""
        w = tokens[t]
        seen = lambda k, i: counts[k - 1][gram(w, i, k)] - (grams_of[t][k - 1][gram(w, i, k)] if left_out else 0)
        for i in range(len(w)):
            contexts = [total - left_out * len(w)] + [seen(k - 1, i - 1) if i else sum(training) - left_out for k in range(2, order + 1)]
            yield [seen(k, i) / max(contexts[k - 1], 1) for k in range(1, order + 1)], contexts[1:]

    held_out = defaultdict(list)
    for t in range(len(texts)):
        if training[t]:
            for found, contexts in estimates(t, True):
                held_out[tuple(c.bit_length() for c in contexts)].append([uniform, *found])
    weights = {}
    for bucket, rows in held_out.items():
        mix = [1 / (order + 1)] * (order + 1)
        for _ in range(200):
            shares = [[p * m / sum(a * b for a, b in zip(row, mix)) for p, m in zip(row, mix)] for row in rows]
            mix = [sum(column) / len(rows) for column in zip(*shares)]
            mix = [max(mix[0], 1e-9), *mix[1:]]
        weights[bucket] = mix
    usual = [sum(column) / len(weights) for column in zip(*weights.values())]
    scores = []
    for t in range(len(texts)):
        score = 0
        for found, contexts in estimates(t, False):
            mix = weights.get(tuple(c.bit_length() for c in contexts), usual)
            mix = [*mix[:2], *(m * (c > 0) for m, c in zip(mix[2:], contexts))]
            score += math.log10(sum(m * p for m, p in zip(mix, [uniform, *found])) / sum(mix))
        scores.append(score)
    return scores


def test_scores_match_a_plain_version(spark, monkeypatch):
    monkeypatch.setattr(scoring, "STEP", 1 / 16)  # finer cells, as the plain version has none
    rng = random.Random(5)
    follow = {w: rng.sample(range(40), 3) for w in range(40)}
    texts = [None, "", "never seen words"]
    for _ in range(90):
        w = [rng.randrange(40)]
        while len(w) < rng.randrange(2, 40):
            w.append(rng.choice(follow[w[-1]]) if rng.random() < 0.8 else rng.randrange(40))
        texts.append(" ".join(f"W{x}" for x in w))
    texts += texts[3:6]
    training = [k % 5 != 2 for k in range(len(texts))]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.score for r in scoring.score_texts(table, F.col("doc_id") % 5 != 2).collect()}
    want = plain_scores(texts, training)
    assert [found[k] for k in range(len(texts))] == pytest.approx(want, rel=0.01)


@pytest.mark.parametrize("order", [1, 2, 4])
def test_other_orders_match_a_plain_version(spark, monkeypatch, order):
    monkeypatch.setattr(scoring, "STEP", 1 / 32)
    rng = random.Random(order)
    texts = [None, *(" ".join(rng.choices("abcdefgh", range(1, 9), k=rng.randrange(1, 30))) for _ in range(60))]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.score for r in scoring.score_texts(table, F.col("doc_id") % 5 != 2, order=order).collect()}
    want = plain_scores(texts, [k % 5 != 2 for k in range(len(texts))], order)
    assert [found[k] for k in range(len(texts))] == pytest.approx(want, rel=0.01)


def test_what_was_shuffled_for_counts_is_removed(spark, monkeypatch):
    def shuffled():
        files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {f.getName() for f in map(files.apply, range(files.size())) if f.getName().startswith("shuffle_")}

    setting, before = spark.conf.get(SHUFFLE_CLEANUP), shuffled()
    with brief_shuffles(spark):
        numbers = spark.range(1000).repartition(3, "id")
        assert len(numbers.collect()) == 1000
    until = time.monotonic() + 20  # files go soon after a job, not with it
    while shuffled() - before and time.monotonic() < until:
        time.sleep(0.1)
    assert not shuffled() - before

    steps = []  # trigrams are counted after the job that counted words and bigrams has ended
    monkeypatch.setattr(scoring, "held", lambda df, name: steps.append(spark.conf.get(SHUFFLE_CLEANUP)) or held(df, name))
    table = spark.createDataFrame([(1, "a b c"), (2, "a b d")], "doc_id long, text string")
    assert scoring.score_texts(table, F.lit(True)).count() == 2
    assert steps == ["true", "true"] and spark.conf.get(SHUFFLE_CLEANUP) == setting
