"""Reports against DuckDB statements of what they return, over the landed tables."""

import datetime as dt
import math
import os

import duckdb
import pytest

from sahifa.plans import enrichment, feeds, stories, topics, upkeep, warehouse

CASES = [
    (warehouse.topic_by_source, warehouse.TOPIC_MIX_PER_FEED_SQL),
    (warehouse.topic_share_daily, warehouse.DAILY_TOPIC_SHARE_SQL),
    (warehouse.top_entities_per_topic, warehouse.TOP_TEN_ENTITIES_PER_TOPIC_SQL),
    (warehouse.top_places_daily, warehouse.TOP_FIVE_PLACES_PER_DAY_SQL),
    (warehouse.entity_cooccurrence, warehouse.ENTITY_PAIRS_SQL),
    (warehouse.entity_place_links, warehouse.ENTITY_PLACE_PAIRS_SQL),
    (warehouse.content_over_prompt_cap, warehouse.OVER_PROMPT_CAP_PER_FEED_SQL),
    (warehouse.word_count_quantiles_approx, warehouse.WORD_COUNT_QUANTILES_PER_FEED_SQL),
    (warehouse.store_contract_check, warehouse.FIRST_SCHEMA_BREAK_SQL),
    (warehouse.title_normalized_groups, warehouse.SAME_HEADLINE_ACROSS_FEEDS_SQL),
    (feeds.late_landings, feeds.LATE_POLLS_SQL),
    (topics.topic_resends, topics.REPEATED_MESSAGE_VALUES_SQL),
    (stories.entity_first_mentions, stories.FIRST_MENTIONS_SQL),
    (upkeep.poll_interval_drift, upkeep.POLL_SPACING_SQL),
    (enrichment.reply_latency_quantiles, enrichment.LATENCY_QUANTILES_SQL),
]

TABLES = ["article_store", "feed_responses", "topic_messages", "model_replies", "lexicon", "feed_catalogue"]


def _norm(v):
    if isinstance(v, float):
        return float(f"{v:.12g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray)):
        return bytes(v).hex()
    return v


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, [tuple(_norm(v) for v in row) for row in res.fetchall()]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, data_root, scale, job, sql):
    folder = os.path.join(data_root, scale)
    cols, want = _duck(folder, sql)
    df = job(spark, folder)
    got = [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]
    def key(row):
        return tuple((x is None, str(x)) for x in row)
    assert sorted(got, key=key) == sorted(want, key=key)
    assert not any(isinstance(x, float) and math.isnan(x) for row in got for x in row)
