"""Stories, revisions, names and upkeep jobs over small tables whose results are worked out by hand."""

import datetime as dt
import json
from collections import Counter

import pytest

from sahifa.functions.binary import avro_record, frame
from sahifa.plans import stories, upkeep
from sahifa.schemas import AVRO_FIELD_TYPES, PROCESSED_SCHEMA_ID, PROCESSED_TOPIC, WAREHOUSE_STRUCT

START = dt.datetime(2026, 3, 1)
RESPONSES = ("fetch_id long, run_id long, source string, requested_at timestamp, landed_at timestamp, http_status int, "
             "attempts int, error string, body string")


def at(minutes):
    return START + dt.timedelta(minutes=minutes)


def article(source, url, minutes, content="نص", title="عنوان", topic=None, places=None, entities=None, batch=1):
    return (title, "", "", content, url, source, 1, True, topic, places, entities, batch, at(minutes))


@pytest.fixture()
def save(spark, scratch):
    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")
        return scratch
    return write


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_revisions_follow_the_wording(spark, save):
    def poll(k, minutes, *items):
        return (k, k, "a", at(minutes), at(minutes + 500 - k), 200, 1, None, json.dumps([{"title": t, "content": "c", "url": u} for t, u in items]))

    polls = [poll(1, 0, ("x", "u")), poll(2, 10, ("x", "u"), ("z", "")), poll(3, 20), poll(4, 30, ("X", "u")), poll(5, 40, ("x", "u"))]
    folder = save("feed_responses", [*polls[::-1], polls[0]], RESPONSES)
    got = rows_of(stories.article_revisions(spark, folder))
    assert got == [("a", "u", 1, "x", "c", at(0), at(30), 2), ("a", "u", 2, "X", "c", at(30), at(40), 1), ("a", "u", 3, "x", "c", at(40), None, 1)]


def test_poll_spacing_spans_days_and_counts_copies_once(spark, save):
    polls = [(k, k, "a", at(m), at(m), 200, 1, None, "[]") for k, m in enumerate([0, 30, 30, 1500])]
    save("feed_responses", [*polls, polls[1]], RESPONSES)
    folder = save("feed_catalogue", [("a", 30), ("b", 10)], "source string, poll_minutes int")
    assert rows_of(upkeep.poll_interval_drift(spark, folder)) == [
        ("a", 30, 3, 30000.0, (0 + 1800 + 86400) / 3, 86400.0), ("b", 10, 0, None, None, None)]


def test_aliases_prefer_the_spelling_of_most_articles(spark, save):
    folder = save("article_store", [
        article("a", "1", 0, entities=["أحمد", "ـ", None]), article("a", "2", 0, entities=["احمد"]),
        article("b", "2", 0, entities=["احمد", "أحمد "]), article("b", "2", 9, entities=["احمد"]), article("b", "", 0, entities=["أحمد"])], WAREHOUSE_STRUCT)
    assert rows_of(stories.entity_aliases(spark, folder)) == sorted([("أحمد", "احمد", 1, 3), ("احمد", "احمد", 2, 3), ("أحمد ", "احمد", 1, 3)], key=str)


def test_word_index_folds_spelling(spark, save):
    folder = save("article_store", [
        article("a", "1", 0, "old"), article("a", "1", 5, "Go, go أمل!", "امل"), article("b", "1", 0, "أَمل", "")], WAREHOUSE_STRUCT)
    assert rows_of(stories.article_word_index(spark, folder)) == sorted([("go", "a", "1", 2, 1), ("امل", "a", "1", 2, 2), ("امل", "b", "1", 1, 2)], key=str)


def test_stories_link_copies_and_near_copies(spark, save):
    text = " ".join(f"w{k}" for k in range(60))
    folder = save("article_store", [
        article("a", "1", 7, text), article("b", "2", 3, text), article("c", "3", 3, text + " end"), article("c", "3", 9, "later text"),
        article("d", "9", 1, "one two three four five six"), article("e", "9", 2, "one two three four five six"),
        article("f", "5", 0, "short"), article("f", "6", 0, "short")], WAREHOUSE_STRUCT)
    assert rows_of(stories.story_clusters(spark, folder)) == [("a", "1", "b", "2", 3, 240), ("b", "2", "b", "2", 3, 0), ("c", "3", "b", "2", 3, 0)]


def test_backfill_fills_only_what_is_missing_and_only_once(spark, save, scratch):
    lexicon = [(1, "topic", "كرة", 3, "رياضة"), (2, "place", "غزة", None, None), (3, "entity", "سلمى", None, None)]
    save("lexicon", lexicon, "term_id long, kind string, term string, label_no int, label string")
    text = "كرة في غزة"
    folder = save("article_store", [
        article("a", "1", 0, text), article("a", "1", 0, text), article("a", "2", 0, text, topic="", places=[None], entities=None),
        article("a", "3", 0, text, topic="x", places=[], entities=[])], WAREHOUSE_STRUCT)
    first = rows_of(upkeep.warehouse_enrich_backfill(spark, folder, f"{scratch}/filled"))
    assert Counter((r[4], r[8], tuple(r[9]), tuple(r[10])) for r in first) == {
        ("1", "رياضة", ("غزة",), ()): 2, ("2", "", (None,), ()): 1, ("3", "x", (), ()): 1}
    assert rows_of(upkeep.warehouse_enrich_backfill(spark, folder, f"{scratch}/filled")) == first


def messages(spark, articles):
    sent = spark.createDataFrame(articles, WAREHOUSE_STRUCT).coalesce(1)
    values = [r[0] for r in sent.select(frame(PROCESSED_SCHEMA_ID, avro_record(AVRO_FIELD_TYPES[PROCESSED_SCHEMA_ID]))).collect()]
    return [(PROCESSED_TOPIC, 0, k, at(k), 0, None, v) for k, v in enumerate(values)]


MESSAGES = "topic string, partition int, offset long, timestamp timestamp, timestamp_type int, key binary, value binary"


def test_reconcile_finds_lost_and_repeated_records(spark, save):
    a, b, c, d = (article("s", u, 0) for u in "abcd")
    save("topic_messages", messages(spark, [a, b, b, c]), MESSAGES)
    folder = save("article_store", [a, b, c, c, d], WAREHOUSE_STRUCT)
    got = {r["url"]: (r["sent"], r["loaded"], r["status"]) for r in upkeep.warehouse_reconcile(spark, folder).collect()}
    assert got == {"a": (1, 1, "ok"), "b": (2, 1, "missing"), "c": (1, 2, "repeated"), "d": (0, 1, "not_on_topic")}


def test_retry_queue_lists_unanswered_prompts_once(spark, save):
    save("topic_messages", messages(spark, [article("s", "1", 0, "x"), article("s", "2", 0, "x"), article("s", "3", 0, "y"), article("s", "4", 0, "y"), article("s", "5", 0, "")]), MESSAGES)
    facts = json.dumps({"topic": "t", "geolocations": [], "entities": []})
    good = json.dumps({"tool_calls": [{"tool_name": "extract_article_facts", "tool_parameters": facts}]})
    replies = [(1, 0, 1, "m", at(1), 5, None, good), (2, 0, 2, "m", at(2), None, "timeout", None), (3, 0, 3, "m", at(3), 5, None, "{}"), (4, 7, 3, "m", at(9), 5, None, good)]
    folder = save("model_replies", replies, "reply_id long, partition int, offset long, model string, requested_at timestamp, latency_ms int, error string, reply string")
    got = {r["prompt"]: (r["messages"], r["calls"], r["last_call"]) for r in upkeep.model_retry_queue(spark, folder).collect()}
    assert got == {"y": (2, 2, at(3)), "": (1, 0, None)}
