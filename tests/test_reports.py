"""Feed, enrichment and prompt reports against plain-Python brute-force versions."""

import datetime as dt
import hashlib
from collections import defaultdict

import pytest

from tests import brute
from sahifa.plans import enrichment, feeds


def _day(ts):
    return brute.utc(ts).date()


@pytest.fixture(scope="module")
def folder(sf001):
    return sf001


def test_feed_health_daily(spark, folder):
    want = defaultdict(lambda: [0, 0, 0, 0, 0, 0, None])
    for p in brute.polls(folder):
        w = want[(p["source"], _day(p["requested_at"]))]
        items, reason = brute.envelope(p["body"])
        w[0] += 1
        w[1] += p["error"] is not None
        w[2] += p["error"] is None and p["attempts"] > 1
        w[3] += reason is not None
        w[4] += items is not None and len(items) == 0
        w[5] += len(items or [])
        lag = int((p["landed_at"] - p["requested_at"]).total_seconds() // 1)
        w[6] = lag if w[6] is None else max(w[6], lag)
    got = {(r["source"], r["day"]): [r["polls"], r["failed"], r["retried"], r["unusable"], r["empty"], r["items"],
                                     r["max_lag_seconds"]] for r in feeds.feed_health_daily(spark, folder).collect()}
    assert got == dict(want)


def test_feed_item_key_profile(spark, folder):
    want = defaultdict(lambda: [0, 0])
    for p in brute.polls(folder):
        items, _ = brute.envelope(p["body"])
        for it in items or []:
            if not isinstance(it, dict):
                continue
            for field, keys in (("title", ("title", "headline")), ("date", ("date", "pubDate")),
                                ("image", ("image", "imageUrl"))):
                ks = [k for k in keys if k in it]
                variant = ks[0] if ks else "missing"
                w = want[(p["source"], field, variant)]
                w[0] += 1
                w[1] += bool(ks) and it[ks[0]] is None
    got = {(r["source"], r["field"], r["variant"]): [r["items"], r["null_values"]]
           for r in feeds.feed_item_key_profile(spark, folder).collect()}
    assert got == dict(want)


def test_article_history_reports(spark, folder):
    raw = [r for r in brute.raw_rows(folder) if r["url"] != ""]
    first_seen = defaultdict(list)
    for r in raw:
        first_seen[(r["source"], r["url"])].append(r)
    want = {k: (min(x["requested_at"] for x in v), max(x["requested_at"] for x in v),
                len({x["fetch_id"] for x in v}), len({(x["title"], x["content"]) for x in v}))
            for k, v in first_seen.items()}
    got = {(r["source"], r["url"]): (r["first_seen"], r["last_seen"], r["polls"], r["versions"])
           for r in feeds.article_first_seen(spark, folder).collect()}
    assert got == want
    latest = {k: max(v, key=lambda x: (x["requested_at"], x["fetch_id"], -x["pos"])) for k, v in first_seen.items()}
    got = {(r["source"], r["url"]): (r["fetch_id"], r["pos"], r["title"], r["updated_at"])
           for r in feeds.raw_article_upsert_latest(spark, folder).collect()}
    assert got == {k: (v["fetch_id"], v["pos"], v["title"], v["requested_at"]) for k, v in latest.items()}


def test_feed_poll_overlap(spark, folder):
    raw = brute.raw_rows(folder)
    by_poll = defaultdict(set)
    meta = {}
    for r in raw:
        meta[r["fetch_id"]] = (r["source"], r["requested_at"])
        if r["url"] != "":
            by_poll[r["fetch_id"]].add(r["url"])
        else:
            by_poll.setdefault(r["fetch_id"], set())
    order = sorted(meta, key=lambda f: (meta[f][1], f))
    seen = defaultdict(set)
    want = {}
    for f in order:
        src = meta[f][0]
        urls = by_poll[f]
        want[f] = (len(urls), len(urls - seen[src]))
        seen[src] |= urls
    got = {r["fetch_id"]: (r["urls"], r["new_urls"]) for r in feeds.feed_poll_overlap(spark, folder).collect()}
    assert got == want


def test_feed_freshness_lower_median(spark, folder):
    from sahifa.functions.dates import parse_feed_date
    from pyspark.sql import functions as F
    raw = [r for r in brute.raw_rows(folder) if r["url"] != ""]
    first = {}
    for r in raw:
        k = (r["source"], r["url"])
        if k not in first or (r["requested_at"], r["fetch_id"], r["pos"]) < first[k][0]:
            first[k] = ((r["requested_at"], r["fetch_id"], r["pos"]), r["date"])
    dates = sorted({d for _, d in first.values()})
    df = spark.createDataFrame([(d,) for d in dates], "d string")
    at, _ = parse_feed_date(F.col("d"))
    parsed = {r["d"]: r["at"] for r in df.select("d", at.alias("at")).collect()}
    groups = defaultdict(list)
    for (src, _), ((seen, _, _), d) in first.items():
        if parsed[d] is not None:
            groups[(src, seen.date())].append(int((seen - parsed[d]).total_seconds() // 1))
    want = {k: (len(v), sorted(v)[(len(v) - 1) // 2]) for k, v in groups.items()}
    got = {(r["source"], r["day"]): (r["articles"], r["median_delay_seconds"])
           for r in feeds.feed_freshness(spark, folder).collect()}
    assert got == want


def test_dictionary_backend_matches_brute_force(spark, folder):
    msgs = brute.processed_messages(folder)
    places, ents, topics = (brute.dictionary(folder, k) for k in ("place", "entity", "topic"))
    topic_rows = {(r["partition"], r["offset"]): (r["label_no"], r["topic"], r["hits"])
                  for r in enrichment.enrich_offline_topic(spark, folder).collect()}
    place_rows = {(r["partition"], r["offset"]): r["geolocations"]
                  for r in enrichment.enrich_offline_places(spark, folder).collect()}
    ent_rows = {(r["partition"], r["offset"]): r["entities"]
                for r in enrichment.enrich_offline_entities(spark, folder).collect()}
    assert set(topic_rows) == {(m["partition"], m["offset"]) for m in msgs}
    for m in msgs:
        k = (m["partition"], m["offset"])
        assert topic_rows[k] == brute.topic_of(brute.term_hits(m["content"], topics))
        assert place_rows[k] == brute.ordered_terms(brute.term_hits(m["content"], places))
        assert ent_rows[k] == brute.ordered_terms(brute.term_hits(m["content"], ents))


def test_prompt_dedup(spark, folder):
    groups = defaultdict(list)
    for m in brute.processed_messages(folder):
        groups[m["content"][:6000]].append(m["offset"])
    want = {hashlib.sha256(t.encode()).hexdigest(): (len(t), len(o), min(o)) for t, o in groups.items()}
    got = {r["prompt_sha256"]: (r["chars"], r["articles"], r["first_offset"])
           for r in enrichment.prompt_dedup(spark, folder).collect()}
    assert got == want


def test_reply_outcomes_partition_calls(spark, folder):
    got = enrichment.reply_outcome_daily(spark, folder).collect()
    assert sum(r["calls"] for r in got) == len(brute.rows(folder, "model_replies"))
    assert all(r["calls"] == r["errors"] + r["usable"] + r["unusable"] and r["unusable"] >= 0 for r in got)


def test_day_is_utc(spark):
    from pyspark.sql import functions as F
    from sahifa.functions.dates import utc_date
    spark.conf.set("spark.sql.session.timeZone", "Asia/Riyadh")
    try:
        df = spark.createDataFrame([(dt.datetime(2026, 3, 1, 22, 30, tzinfo=dt.timezone.utc),)], "t timestamp")
        assert df.select(utc_date(F.col("t")).alias("d")).first()["d"] == dt.date(2026, 3, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_near_duplicates_are_exact_and_complete(spark, data_root):
    import itertools
    import os
    from sahifa.plans import warehouse
    folder = os.path.join(data_root, "sf0.1")
    best = {}
    for r in brute.rows(folder, "article_store"):
        if r["url"] == "":
            continue
        k = (r["source"], r["url"])
        order = (r["loaded_at"], -r["batch_id"], -len(r["content"]))
        if k not in best or order < best[k][0]:
            best[k] = (order, r["content"])
    shingles = {}
    for k, (_, content) in best.items():
        toks = content.split()
        shingles[k] = {" ".join(toks[i:i + 5]) for i in range(len(toks) - 4)}
    want = {}
    for a, b in itertools.combinations(sorted(shingles), 2):
        if a[1] != b[1] and shingles[a] and shingles[b]:
            j = len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b])
            if j >= 0.8:
                want[a + b] = j
    got = {(r["source_a"], r["url_a"], r["source_b"], r["url_b"]): r["similarity"]
           for r in warehouse.near_duplicate_articles(spark, folder).collect()}
    assert want
    assert all(k in want and abs(want[k] - v) < 1e-9 for k, v in got.items())
    assert sum(k in got for k in want) >= 0.95 * len(want)


def _normalize_title(title):
    import regex
    t = regex.sub("[\u064B-\u065F\u0670\u0640]", "", title)
    t = t.translate(str.maketrans("\u0623\u0625\u0622\u0649\u0629", "\u0627\u0627\u0627\u064A\u0647")).lower()
    spaces = "[\t\n\x0b\f\r \x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+"
    t = regex.sub(spaces, " ", t).strip(" ")
    return regex.sub("^\u0639\u0627\u062C\u0644: ?", "", t)


def test_feed_source_overlap(spark, data_root):
    import os
    from itertools import combinations
    from sahifa.plans import warehouse
    folder = os.path.join(data_root, "sf0.1")
    feeds_by_title = defaultdict(set)
    for r in brute.rows(folder, "article_store"):
        if r["url"] != "":
            t = _normalize_title(r["title"])
            if t:
                feeds_by_title[(brute.utc(r["loaded_at"]).date(), t)].add(r["source"])
    want = defaultdict(int)
    for (day, _), feeds in feeds_by_title.items():
        for a, b in combinations(sorted(feeds), 2):
            want[(day, a, b)] += 1
    got = {(r["day"], r["source_a"], r["source_b"]): r["shared_titles"]
           for r in warehouse.feed_source_overlap(spark, folder).collect()}
    assert got == dict(want)
