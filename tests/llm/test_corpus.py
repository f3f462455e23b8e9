"""Corpus operators against plain-Python versions, on small made-up texts."""

import base64
import gzip
import hashlib
import math
import os
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sahifa.llm import bpe, fingerprints, language, leaks, lines, repeats, scoring, similar, toxicity, warc

SCHEMA = "doc_id long, text string, source string, block int"  # a column named like one that operators use


def words(n, seed, size=4000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(size)}" for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    shared, long = words(60, 1), words(3000, 2)
    near = long[:1500] + ["changed"] + long[1501:]
    texts = [" ".join(words(50, 3) + shared), " ".join(shared + words(40, 4)), " ".join(long), " ".join(near), " ".join(long),
             None, "", "  \n\t ", "one", "One", "ha " * 200, "ha " * 200, "é ü <|endoftext|> 😀  x", " ".join(words(80, 5))]
    return [(k, x, f"s{k}", 1) for k, x in enumerate(texts)] + [(13, texts[13], "s13", 1), (None, "no id at all", None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeats_match_brute_force(docs, rows):
    split = [(i, (x or "").encode().split()) for i, x, _, _ in rows]
    seen = Counter(tuple(w[k:k + 35]) for _, w in split for k in range(len(w) - 34))
    want = []
    for i, w in split:
        gone = {k + j for k in range(len(w) - 34) if seen[tuple(w[k:k + 35])] > 1 for j in range(35)}
        want.append((i, len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode()))
    assert sorted(map(tuple, repeats.remove_repeats(docs).collect()), key=str) == sorted(want, key=str)


def test_similar_texts_match_brute_force(docs, rows):
    sets = []
    for i, x, _, _ in rows:
        w = (x or "").encode().lower().split()
        sets.append((i, {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()))
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a][1] and 100 * len(sets[a][1] & sets[b][1]) >= 80 * len(sets[a][1] | sets[b][1]):
                group = [group[b] if g == group[a] else g for g in group]
    want = [(i, len(s), min((sets[k][0] for k in range(len(sets)) if group[k] == group[n] and sets[k][0] is not None), default=None)) for n, (i, s) in enumerate(sets)]
    found = similar.link_similar(docs).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, found), key=str) == sorted(want, key=str)
    kept = [r.doc_id for r in similar.keep_one_of_each(docs).collect()]
    assert sorted(kept, key=str) == sorted([0, 1, 2, 5, 6, 7, 8, 10, 12, 13, None], key=str)


def test_base_scores_match_brute_force_and_the_model_beats_them(docs, rows):
    found = {r.doc_id: r for r in scoring.score_texts(docs, F.col("doc_id") != 4).collect()}
    tokens = [(i, (x or "").encode().lower().split() + [None]) for i, x, _, _ in rows]
    counts = Counter(t for i, w in tokens if i not in (None, 4) for t in w)
    total = sum(counts.values())
    for i, w in tokens:
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in w)
        assert found[i].base_score == pytest.approx(base) and (found[i].n_tokens, found[i].train_tokens) == (len(w), total)
    assert not found[4].training and 0 > found[4].score > found[4].base_score


def test_scores_heed_the_two_words_before(spark):
    texts = ["red box opens", "blue box closes"] * 20 + ["red box opens", "red box closes"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.score for r in scoring.score_texts(table, F.col("doc_id") < 40).collect()}
    assert found[40] > found[41] + 0.5


def test_leaks_match_brute_force(spark, docs, rows):
    items = [(1, " ".join(words(60, 1)[5:45])), (2, " ".join(words(30, 9))), (3, None), (4, ""), (5, "ONE"), (1, " ".join(words(60, 1)[5:45])), (6, " ".join(words(60, 1)[20:23]))]
    split = lambda x: (x or "").lower().encode().split()
    runs = lambda w, n: {tuple(w[k:k + n]) for k in range(max(1, len(w) - n + 1))} if w else set()
    want = set()
    for k, y in items:
        n = min(5, len(split(y)))
        want |= {(i, k) for i, x, _, _ in rows if n and 100 * len(runs(split(x), n) & runs(split(y), n)) >= 80 * len(runs(split(y), n))}
    assert {(0, 6), (1, 6)} <= want
    table = spark.createDataFrame(items, "item_id long, text string")
    assert sorted(tuple(r)[:2] for r in leaks.find_leaks(docs, table).collect()) == sorted(want)
    assert {r.doc_id for r in leaks.without_leaks(docs, table).collect()} == {i for i, *_ in rows} - {i for i, _ in want}


def test_lines_of_many_sites_go(spark):
    text = "Accept all cookies\n{}\n\n a long line of its own for page {} "
    rows = [(k, text.format(k, k), f"s{k}") for k in range(12)] + [(20, "Accept all cookies", "s1"), (21, None, None), (22, "", "s2")]
    found = {r.doc_id: r for r in lines.remove_widespread_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert all(found[k].text == text.format(k, k).split("\n", 1)[1] and found[k].n_removed == 1 for k in range(12))
    assert (found[20].text, found[20].n_removed) == ("", 1) and found[21].text is None and found[22].text == "" and len(found) == 15


def test_copies_keep_their_own_lines(spark):
    page = "Accept all cookies\nwhat the copied page says"
    rows = [(k, page, f"s{k}") for k in range(12)] + [(20 + k, f"Accept all cookies\npage {k}", f"s{k}") for k in range(12)]
    found = lines.remove_widespread_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {(r.doc_id, r.text, r.n_removed) for r in found} == {(k, x.split("\n")[1], 1) for k, x, _ in rows}


def test_lines_of_many_texts_on_the_same_sites_go(spark):
    rows = [(12 * k + j, f"Accept all cookies\ntext {k}", f"s{j}") for k in range(12) for j in range(12)]
    found = lines.remove_widespread_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert len(found) == 144 and all(r.text == f"text {r.doc_id // 12}" for r in found)


def test_long_words_that_differ_are_told_apart(spark):
    # Both words are made up so that any sum of powers modulo 2**64 makes them equal.
    twin = "a"
    for _ in range(11):
        twin += twin.translate(str.maketrans("ab", "ba"))
    other = twin.translate(str.maketrans("ab", "ba"))
    rows = [(k, " ".join([*words(20, 11), long, *words(19, 12)])) for k, long in enumerate([twin, other])]
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.n_words, r.n_removed) for r in found} == {(40, 0)}


def test_encoding_matches_the_tokenizers_library(docs, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    known = Tokenizer.from_file(path)
    coded = bpe.encode(docs, path)
    assert sorted((str(r.doc_id), r.token_ids) for r in coded.collect()) == sorted(
        (str(i), known.encode(x or "", add_special_tokens=False).ids) for i, x, _, _ in rows)
    assert sorted((str(r.doc_id), r.text) for r in bpe.decode(coded, path).collect()) == sorted((str(i), x or "") for i, x, _, _ in rows)


def test_archives_return_what_was_written(spark, scratch):
    pages = [(1, "http://a", "<p>é</p>"), (2, None, None), (3, "http://b", "<p>é</p>"), (4, "http://c\r\nX: y", "z" * 3_000_000), (5, "http://d", "")]
    warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), scratch)
    found = {r.record_id: r for r in warc.read_archive(spark, scratch, payload=True).collect()}
    for i, _, html in pages:
        row, payload = found[f"<urn:record:{i}>"], (html or "").encode()
        assert row.payload_bytes == len(payload) and row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (row.record_type, row.refers_to) == {1: ("revisit", "<urn:record:3>"), 2: ("revisit", "<urn:record:5>")}.get(i, ("response", None))
        assert row.payload == (payload if row.record_type == "response" else None)
    assert warc.read_archive(spark, scratch).where("record_type = 'revisit'").count() == 2


def test_digests_are_those_of_the_payloads_read(spark):
    # The changed payload is made up for the test: as long as the one that its header describes.
    digest = lambda x: base64.b32encode(hashlib.sha1(x).digest()).decode()
    rows = [("response", "<urn:record:1>", None, digest(b"page"), 4, b"pagX"), ("revisit", "<urn:record:2>", "<urn:record:1>", digest(b"page"), 4, None)]
    table = spark.createDataFrame(rows, "record_type string, record_id string, refers_to string, payload_digest string, payload_bytes long, payload binary")
    assert {r.page_id: r.payload_digest for r in warc.describe_pages(table).collect()} == {1: digest(b"pagX"), 2: digest(b"page")}


def test_archives_may_hold_many_records_in_a_gzip_member(spark, scratch):
    texts = [b"first", b"z" * 3_000_000, b"third", b"fourth"]
    records = [warc._record({"record_type": "response", "record_id": str(k), "target_uri": None, "refers_to": None, "payload_digest": "",
                             "payload_bytes": len(x), "payload": x}) for k, x in enumerate(texts)]
    with open(os.path.join(scratch, "other.warc.gz"), "wb") as file:
        file.write(gzip.compress(b"".join(records[:3])) + gzip.compress(records[3]))
    assert [bytes(r.payload) for r in warc.read_archive(spark, scratch, payload=True).orderBy("record_id").collect()] == texts
    assert [r.payload_bytes for r in warc.read_archive(spark, scratch).orderBy("record_id").collect()] == [len(x) for x in texts]
    # Own records join them; a file of a failed attempt, which no manifest names, does not.
    with open(os.path.join(scratch, f"{warc.OWN}lost.warc.gz"), "wb") as file:
        file.write(gzip.compress(records[0]))
    warc.write_archive(spark.createDataFrame([(7, None, "own")], "page_id long, url string, html string"), scratch)
    assert sorted(bytes(r.payload) for r in warc.read_archive(spark, scratch, payload=True).collect()) == sorted([*texts, b"own"])


def test_archive_of_an_empty_table_has_no_records(spark, scratch):
    warc.write_archive(spark.createDataFrame([], "page_id long, url string, html string"), scratch)
    assert warc.describe_pages(warc.read_archive(spark, scratch, payload=True)).count() == 0


def test_fingerprints_find_shared_text_at_any_offset(spark):
    text = " ".join(words(400, 6))
    rows = [(1, text), (2, "x" + text), (3, " ".join(words(400, 7))), (4, text), (5, None)]
    prints = {r.doc_id: r.fingerprint for r in fingerprints.fingerprint(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert prints[1] == prints[4] != prints[3]
    table = fingerprints.fingerprint_texts(pa.array([x for _, x in rows]))
    same = fingerprints.likeness(table[[0, 0, 4]], table[[1, 2, 4]])
    assert same[0] > 0.8 > 0.2 > same[1] and same[2] == 1


def test_toxicity_of_held_out_texts(spark):
    # The insult and the group are made up for the test; only both together are toxic.
    rng = random.Random(3)
    rows = []
    for k in range(600):
        insult, group = k % 2, k // 2 % 2
        w = words(20, k, 50) + ["Zonk!"] * insult + ["florians"] * group
        rng.shuffle(w)
        rows.append((k, " ".join(w), insult & group))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    machine = toxicity.learn(table, table.select("doc_id", "toxic"), F.col("doc_id") < 400)
    found = toxicity.score(table, machine).where("doc_id >= 400").collect()
    assert sum((r.score >= 0.5) == r.toxic for r in found) >= 195


def test_languages_of_held_out_texts(spark):
    parts = {"aa": ["ka", "ki", "ku"], "bb": ["lö", "mo", "ne"]}
    rng = random.Random(4)
    rows = [(k, " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(12)), lang) for k in range(200) for lang in parts]
    table = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 ?", None), (902, "½ ²", None)], "doc_id long, text string, lang string")
    found = language.identify(table, language.learn(table, F.col("doc_id") < 100)).collect()
    assert all(r.lang_pred == r.lang for r in found if r.doc_id < 900)
    assert [r.lang_pred for r in found if r.doc_id >= 900] == ["und"] * 3


def test_languages_are_learned_from_each_text_once(spark, monkeypatch):
    rows = [(f"text {k}", "aa") for k in range(40)] + [("a copied text", "aa")] * 300
    monkeypatch.setattr(language, "fit", lambda rows, languages: rows)
    assert len(language.learn(spark.createDataFrame(rows, "text string, lang string"), F.lit(True))) == 41


def test_empty_tables_give_empty_results(spark, nothing, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    items = spark.createDataFrame([], "item_id long, text string")
    for found in (repeats.remove_repeats(nothing), similar.link_similar(nothing), scoring.score_texts(nothing, F.lit(True)), leaks.find_leaks(nothing, items),
                  lines.remove_widespread_lines(nothing), bpe.encode(nothing, path), fingerprints.fingerprint(nothing),
                  language.identify(nothing.withColumn("lang", F.lit("x")), language.learn(nothing.withColumn("lang", F.lit("x")), F.lit(True)))):
        assert found.count() == 0


def test_pipeline_stages_keep_the_columns(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    found = corpus_pipeline.run(spark, os.path.join(data_root, "sf0.001"))
    assert 0.7 * docs.count() < found.count() <= docs.count() and {"doc_id", "token_ids", "n_tokens"} <= set(found.columns)
