"""Physical plan properties the jobs rely on for large inputs."""

import re

from sahifa.plans import enrichment, feeds, topics, warehouse


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_clean_stage_has_no_python_node_and_no_shuffle(spark, sf0001):
    plan = _plan(topics.clean_raw_topic(spark, sf0001))
    assert not re.search("Arrow|Python|Pandas", plan)
    assert plan.count("aggregate(") == 2  # one over the fields and one over a number's bytes: later filters repeat neither
    assert "Exchange" not in plan
    assert "EqualTo(topic,news.articles.raw)" in plan


def test_decode_reads_only_needed_columns(spark, sf0001):
    plan = _plan(topics.decode_all_topics(spark, sf0001))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "key:" not in schema and "timestamp_type" not in schema


def test_ingest_parses_each_body_once(spark, sf0001):
    plan = _plan(feeds.ingest_raw_articles(spark, sf0001))
    assert plan.count("parseJson") <= 1


def test_top_k_is_cut_before_the_shuffle(spark, sf0001):
    plan = _plan(warehouse.top_entities_per_topic(spark, sf0001))
    assert plan.count("WindowGroupLimit") == 2


def test_dictionary_lookup_is_broadcast(spark, sf0001):
    plan = _plan(enrichment.enrich_offline_topic(spark, sf0001))
    assert "BroadcastHashJoin" in plan
