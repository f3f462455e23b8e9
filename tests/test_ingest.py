"""Feed bodies: envelopes, key aliases chosen by presence, rejects and the per-response cap."""

import json

import duckdb
from pyspark.sql import functions as F

from sahifa.operators import ingest as I

SCHEMA = ("fetch_id long, run_id long, source string, requested_at timestamp, landed_at timestamp, "
          "http_status int, attempts int, error string, body string")


def _responses(spark, bodies):
    rows = [(i, 0, "feed", None, None, 200, 1, None, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, SCHEMA)


def _run(spark, bodies, cap=30):
    raw, rejects = I.ingest(_responses(spark, bodies), cap)
    return ({(r["fetch_id"], r["pos"]): tuple(r[c] for c in ("title", "date", "image", "content", "url", "source"))
             for r in raw.collect()},
            {(r["fetch_id"], r["pos"]): r["reason"] for r in rejects.collect()})


def test_item_shapes(spark):
    # Feed bodies made up for the test, including a quota message, an HTML page and truncated JSON.
    bodies = [
        '[{"title":"a","date":"d","image":"i","content":"c","url":"u"}]',
        '{"results":[{"headline":"h","pubDate":"p","imageUrl":"i"}]}',
        '[{"title":"","headline":"h"}]',
        '[{"title":"a","source":"x","extra":1}]',
        '[{"title":null,"headline":"h"}]',
        '[{"title":"a","date":20250124}]',
        '[{"content":"c"}]',
        '[]', '{}', '{"results":[]}',
        '{"message":"quota"}', '{"results":null}', 'null',
        '<html><body>busy</body></html>', '[{"title": "a"',
        '[1, "x", {"title": "\\u062e\\u0628\\u0631"}]',
        None,
    ]
    raw, rejects = _run(spark, bodies)
    assert raw == {
        (0, 0): ("a", "d", "i", "c", "u", "feed"),
        (1, 0): ("h", "p", "i", "", "", "feed"),
        (2, 0): ("", "", "", "", "", "feed"),
        (3, 0): ("a", "", "", "", "", "feed"),
        (15, 2): ("خبر", "", "", "", "", "feed"),
    }
    assert rejects == {
        (4, 0): "null_field", (5, 0): "bad_type", (6, 0): "no_title",
        (10, None): "bad_envelope", (11, None): "bad_envelope", (12, None): "bad_envelope",
        (13, None): "bad_json", (14, None): "bad_json",
        (15, 0): "not_object", (15, 1): "not_object",
    }


def test_cap_keeps_first_positions_and_rejects_beyond_it(spark):
    items = [{"title": f"t{i}"} for i in range(35)]
    items[32] = {"content": "no title"}
    raw, rejects = _run(spark, [json.dumps(items)])
    assert sorted(p for _, p in raw) == list(range(30))
    assert rejects == {(0, 32): "no_title"}


def test_polls_landed_twice_count_once(spark):
    body = '[{"title":"a"}]'
    df = _responses(spark, [body]).unionByName(_responses(spark, [body]))
    raw, _ = I.ingest(df)
    assert raw.count() == 1


def _brute_force(path):
    rows = duckdb.sql(f"select distinct fetch_id, source, body from '{path}'").fetchall()
    out, rej = {}, {}
    for fid, src, body in rows:
        if body is None:
            continue
        try:
            v = json.loads(body)
        except ValueError:
            rej[(fid, None)] = "bad_json"
            continue
        if isinstance(v, list):
            items = v
        elif isinstance(v, dict) and isinstance(v.get("results"), list):
            items = v["results"]
        elif isinstance(v, dict) and not v:
            items = []
        else:
            rej[(fid, None)] = "bad_envelope"
            continue
        for pos, it in enumerate(items):
            if not isinstance(it, dict):
                rej[(fid, pos)] = "not_object"
                continue
            picked = []
            for keys, default in ((("title", "headline"), None), (("date", "pubDate"), ""),
                                  (("image", "imageUrl"), ""), (("content",), ""), (("url",), "")):
                present = [k for k in keys if k in it]
                picked.append((bool(present), it[present[0]] if present else default))
            if not picked[0][0]:
                rej[(fid, pos)] = "no_title"
            elif any(v is None for _, v in picked):
                rej[(fid, pos)] = "null_field"
            elif any(not isinstance(v, str) for _, v in picked):
                rej[(fid, pos)] = "bad_type"
            elif pos < 30:
                out[(fid, pos)] = tuple(v for _, v in picked) + (src,)
    return out, rej


def test_landed_tables_match_brute_force(spark, sf001, data_root):
    import os
    for folder in (sf001, os.path.join(data_root, "odd")):
        path = os.path.join(folder, "feed_responses.parquet")
        exp_raw, exp_rej = _brute_force(path)
        raw, rejects = I.ingest(spark.read.parquet(path))
        got_raw = {(r["fetch_id"], r["pos"]): (r["title"], r["date"], r["image"], r["content"], r["url"], r["source"])
                   for r in raw.collect()}
        got_rej = {(r["fetch_id"], r["pos"]): r["reason"] for r in rejects.collect()}
        assert got_raw == exp_raw
        assert got_rej == exp_rej


def test_item_json_text_parses_back(spark, sf0001):
    from sahifa.plans.feeds import feed_item_explode
    rows = feed_item_explode(spark, sf0001).where(F.col("is_object")).limit(50).collect()
    assert rows and all(isinstance(json.loads(r["item"]), dict) for r in rows)


def test_fail_mode_raises_where_quarantine_isolates(spark):
    import pytest
    from sahifa.operators.quarantine import RejectedRowError
    items = [{"title": f"t{i}"} for i in range(35)]
    items[32] = {"content": "no title"}
    df = _responses(spark, [json.dumps(items)])
    raw, rejects = I.ingest(df)
    assert raw.count() == 30 and rejects.count() == 1
    with pytest.raises(RejectedRowError):
        I.ingest(df, on_error="fail")
    good = _responses(spark, [json.dumps(items[:30])])
    assert I.ingest(good, on_error="fail")[0].count() == 30


def test_fail_mode_on_topic_and_replies(spark, sf0001):
    import pytest
    from sahifa.operators.quarantine import RejectedRowError
    from sahifa.plans import enrichment, topics
    with pytest.raises(RejectedRowError):
        topics.clean_raw_topic(spark, sf0001, on_error="fail")
    with pytest.raises(RejectedRowError):
        enrichment.enrich_from_replies(spark, sf0001, on_error="fail")


def test_repeated_keys_are_valid_json(spark):
    raw, rejects = _run(spark, ['[{"title":"a","title":"b"}]', '[{"title":"a"}]<html>'])
    assert [v[0] for v in raw.values()] == ["b"]
    assert rejects == {(1, None): "bad_json"}


def test_only_bodies_of_repeated_polls_are_shuffled(spark):
    from sahifa.operators import ingest as I
    polls = lambda *ids: spark.createDataFrame([(i, f"[{i or 0}]") for i in ids], "fetch_id long, body string")
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan(I.distinct_polls(polls(1, 2, None)))
    repeated = I.distinct_polls(polls(1, 2, 2, 3, None, None))
    assert plan(repeated).count("Exchange hashpartitioning") == 1  # of the copies
    assert sorted(r.body for r in repeated.collect()) == ["[0]", "[1]", "[2]", "[3]"]
