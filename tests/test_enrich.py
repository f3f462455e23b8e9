"""Model reply checks and the dictionary backend."""

import json

from pyspark.sql import functions as F

from sahifa.operators import enrich as E

TOOL = "extract_article_facts"


def _call(params, name=TOOL):
    return {"tool_name": name, "tool_parameters": params}


def _reply(*calls):
    return json.dumps({"tool_calls": list(calls)}, ensure_ascii=False)


def test_reply_checks(spark):
    # Model replies made up for the test, well-formed and broken.
    good = json.dumps({"topic": "رياضة", "geolocations": ["الرباط"], "entities": ["x", "x"], "extra": 1})
    cases = {
        1: (_reply(_call(good)), None),
        2: (_reply(_call("{}", "other"), _call(json.dumps({"topic": "t2", "geolocations": [], "entities": []})),
                   _call(good)), None),
        3: (_reply(), "no_matching_call"),
        4: (_reply(_call(good, "other")), "no_matching_call"),
        5: (_reply(_call({"topic": "t", "geolocations": [], "entities": []})), "bad_parameters"),
        6: (_reply(_call('{"topic": "t", "geolocations": [')), "bad_parameters"),
        7: (_reply(_call(json.dumps({"topic": "t", "geolocations": []}))), "bad_field"),
        8: (_reply(_call(json.dumps({"topic": None, "geolocations": [], "entities": []}))), "bad_field"),
        9: (_reply(_call(json.dumps({"topic": "t", "geolocations": [None], "entities": []}))), "bad_field"),
        10: (_reply(_call(json.dumps({"topic": "t", "geolocations": [{"a": 1}], "entities": []}))), "bad_field"),
        11: ("not json", "bad_reply"),
        12: ('{"tool_calls": {}}', "bad_reply"),
        13: ("[]", "bad_reply"),
        14: (None, "no_reply"),
        15: (_reply(_call('"just a string"')), "bad_parameters"),
    }
    df = spark.createDataFrame([(k, v[0]) for k, v in cases.items()], "id int, reply string")
    f = E.reply_fields(F.col("reply"))
    got = {r["id"]: r for r in df.select("id", f["reason"].alias("reason"), f["topic"].alias("topic"),
                                         f["geolocations"].alias("g"), f["entities"].alias("e")).collect()}
    assert {k: got[k]["reason"] for k in cases} == {k: v[1] for k, v in cases.items()}
    assert (got[1]["topic"], got[1]["g"], got[1]["e"]) == ("رياضة", ["الرباط"], ["x", "x"])
    assert got[2]["topic"] == "t2"


def test_latest_successful_reply_wins(spark):
    rows = [(1, 0, 5, "m", "2026-03-01 00:00:00", 10, None, "first"),
            (2, 0, 5, "m", "2026-03-01 00:01:00", None, "timeout", None),
            (3, 0, 5, "m", "2026-03-01 00:00:30", 10, None, "second"),
            (4, 0, 5, "m", "2026-03-01 00:00:30", 10, None, "third")]
    df = spark.createDataFrame(rows, "reply_id long, partition int, offset long, model string, requested_at string, "
                                     "latency_ms int, error string, reply string") \
        .withColumn("requested_at", F.to_timestamp("requested_at"))
    assert [r["reply"] for r in E.latest_usable_reply(df).collect()] == ["third"]


# Made-up lexicon for the test: Arabic place and entity names, topic keywords.
LEXICON = [
    (1, "place", "الرباط", None, None),
    (2, "place", "  الدار البيضاء ", None, None),
    (3, "entity", "Acme Corp", None, None),
    (4, "entity", "ACME CORP", None, None),
    (5, "place", "كر", None, None),
    (6, "place", "بكر", None, None),
    (7, "topic", "مباراة", 7, "رياضة"),
    (8, "topic", "هدف", 7, "رياضة"),
    (9, "topic", "سوق", 2, "اقتصاد"),
    (10, "topic", "أسهم", 2, "اقتصاد"),
    (11, "entity", "الرباط", None, None),
    (12, "place", "مِصر", None, None),
]


def _tag(spark, texts):
    lex = spark.createDataFrame(LEXICON, "term_id long, kind string, term string, label_no int, label string")
    arts = spark.createDataFrame(list(enumerate(texts)), "id int, content string")
    return {r["id"]: r for r in E.attach_dictionary_tags(arts, ["id"], lex).collect()}


def test_prefixes_multi_word_terms_and_order(spark):
    got = _tag(spark, [
        "زار في الرباط ثم بالرباط وبالدار البيضاء",
        "acme corp و Acme Corp",
        "وبكر",
        "مصر ومِصر",
        "مباراة سوق أسهم هدف",
        "لا شيء",
        "",
    ])
    assert got[0]["geolocations"] == ["الرباط", "الدار البيضاء"]
    assert got[0]["entities"] == ["الرباط"]
    assert got[1]["entities"] == ["acme corp"]
    assert got[2]["geolocations"] == ["بكر", "كر"]
    assert got[3]["geolocations"] == ["مِصر"]
    assert (got[4]["label_no"], got[4]["topic"], got[4]["hits"]) == (2, "اقتصاد", 2)
    assert (got[5]["label_no"], got[5]["topic"], got[5]["hits"], got[5]["geolocations"]) == (None, "", 0, [])
    assert got[6]["entities"] == []


def test_keywords_without_a_number_take_that_of_their_label(spark):
    # Made-up keywords: two rows give the label numbers 6 and 4, one label has no number at all.
    lexicon = [(1, "topic", "goal", 6, "sport"), (2, "topic", "match", 4, "sport"), (3, "topic", "referee", None, "sport"),
               (4, "topic", "storm", None, "weather"), (5, "topic", "thing", None, None), (6, "place", "oslo", None, None)]
    lex = spark.createDataFrame(lexicon, "term_id long, kind string, term string, label_no int, label string")
    articles = spark.createDataFrame([(1, "the referee in oslo"), (2, "a storm"), (3, "a thing")], "id int, content string")
    got = {r["id"]: r for r in E.attach_dictionary_tags(articles, ["id"], lex).collect()}
    assert (got[1]["label_no"], got[1]["topic"], got[1]["hits"], got[1]["geolocations"]) == (4, "sport", 1, ["oslo"])
    assert all((got[k]["label_no"], got[k]["topic"], got[k]["hits"]) == (None, "", 0) for k in (2, 3))


def test_only_first_characters_are_read(spark):
    text = "x " * 3000 + "الرباط"
    assert _tag(spark, [text])[0]["geolocations"] == []


def test_dictionary_join_is_broadcast(spark):
    lex = spark.createDataFrame(LEXICON, "term_id long, kind string, term string, label_no int, label string")
    arts = spark.createDataFrame([(1, "الرباط")], "id int, content string")
    plan = E.dictionary_tags(arts, ["id"], lex)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan


def test_keywords_share_the_number_and_text_of_their_label(spark):
    lexicon = spark.createDataFrame([(1, "topic", "ball", 7, "sport"), (2, "topic", "goal", 7, None), (3, "topic", "team", None, "sport"), (4, "topic", "lost", None, "unknown")],
                                    "term_id long, kind string, term string, label_no int, label string")
    articles = spark.createDataFrame([(k, x) for k, x in enumerate(["a ball", "a goal", "a team", "a lost one"])], "id long, content string")
    found = {r.id: (r.label_no, r.topic) for r in E.attach_dictionary_tags(articles, ["id"], lexicon).collect()}
    assert found == {0: (7, "sport"), 1: (7, "sport"), 2: (7, "sport"), 3: (None, "")}
