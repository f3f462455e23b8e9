"""Jobs on how stories, their wording and the names in them develop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from sahifa.functions.dates import whole_seconds_between
from sahifa.functions.text import fold_arabic_letters, normalize_arabic_name, tokens
from sahifa.operators.components import connected_components
from sahifa.operators.similarity import shingle_sets, similar_sets
from sahifa.plans.common import raw_rows
from sahifa.plans.warehouse import ARTICLE, NEAR_DUPLICATE_THRESHOLD, earliest_row_order, latest_rows, store, with_url
from sahifa.sources.workspace import materialize

# DuckDB statement of the first-mention report, over a view named article_store.
FIRST_MENTIONS_SQL = """
WITH m AS (SELECT unnest(entities) AS entity, source, loaded_at FROM article_store)
SELECT entity, first(source ORDER BY loaded_at, source) AS source, MIN(loaded_at) AS first_loaded_at
FROM m WHERE entity IS NOT NULL GROUP BY entity
"""


def article_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Every wording of title and content that a feed served under a url, and when.

    A wording that returns after another one is a new revision; polls without the article don't
    end one.  Rows are compared within one article, so a feed with many articles spreads evenly.
    """
    article = Window.partitionBy(*ARTICLE)
    polled = article.orderBy("requested_at", "fetch_id", "pos")
    wording = F.struct("title", "content")
    rows = with_url(raw_rows(spark, folder)).select(*ARTICLE, "title", "content", "requested_at", "fetch_id", "pos")
    changed = ~wording.eqNullSafe(F.lag(wording).over(polled))
    numbered = rows.withColumn("changed", changed.cast("int")).withColumn("revision", F.sum("changed").over(polled).cast("int"))
    revisions = numbered.groupBy(*ARTICLE, "revision").agg(
        F.first("title").alias("title"), F.first("content").alias("content"),
        F.min("requested_at").alias("valid_from"), F.count_distinct("fetch_id").alias("polls"))
    return revisions.select(*ARTICLE, "revision", "title", "content", "valid_from",
                            F.lead("valid_from").over(article.orderBy("revision")).alias("valid_to"), "polls")


def entity_first_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """The feed that first named each entity, and when; ties go to the first feed by name."""
    mentions = store(spark, folder).select(F.explode("entities").alias("entity"), "loaded_at", "source").where("entity is not null")
    firsts = mentions.groupBy("entity").agg(F.min(F.struct("loaded_at", "source")).alias("first"))
    return firsts.select("entity", "first.source", F.col("first.loaded_at").alias("first_loaded_at"))


def entity_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Each entity spelling with the preferred one of the same name, which most articles use."""
    uses = with_url(store(spark, folder)).select(*ARTICLE, F.explode("entities").alias("entity")).where("entity is not null")
    uses = uses.distinct().withColumn("name", normalize_arabic_name(F.col("entity"))).where("name != ''")
    spellings = uses.groupBy("name", "entity").agg(F.count(F.lit(1)).alias("articles"))
    preferred = spellings.groupBy("name").agg(F.min(F.struct((-F.col("articles")).alias("rank"), "entity"))["entity"].alias("preferred"))
    names = uses.select("name", *ARTICLE).distinct().groupBy("name").agg(F.count(F.lit(1)).alias("name_articles"))
    return spellings.join(preferred, "name").join(names, "name").select("entity", "preferred", "articles", "name_articles")


def article_word_index(spark: SparkSession, folder: str) -> DataFrame:
    """Words of the current articles with their hits in each article and the number of articles.

    Letter case and Arabic spelling variants don't matter.  The hits are written once, for the
    counts per word to be joined to them.
    """
    text = fold_arabic_letters(F.concat_ws("\n", "title", "content"))
    words = latest_rows(store(spark, folder)).select(*ARTICLE, F.explode(tokens(text)).alias("word"))
    hits = materialize(words.groupBy("word", *ARTICLE).agg(F.count(F.lit(1)).alias("hits")), "word_hits")
    return hits.join(hits.groupBy("word").agg(F.count(F.lit(1)).alias("articles")), "word").select("word", *ARTICLE, "hits", "articles")


def story_clusters(spark: SparkSession, folder: str, threshold: float = NEAR_DUPLICATE_THRESHOLD) -> DataFrame:
    """Articles that carry the same story, with the first of them and how long each one took.

    Copies under two or more urls all belong together, so texts are linked as sets of copies and
    never as pairs of articles.  Articles that share one url across feeds don't link each other.
    """
    firsts = materialize(with_url(store(spark, folder)).groupBy(*ARTICLE).agg(
        F.min_by("content", earliest_row_order()).alias("content"), F.min("loaded_at").alias("loaded_at")), "first_loads")
    sets = shingle_sets(firsts, ARTICLE, "content")
    urls = sets.groupBy("set_id").agg(F.min("url").alias("low"), F.max("url").alias("high"))
    a = urls.select(F.col("set_id").alias("set_a"), F.col("low").alias("low_a"), F.col("high").alias("high_a"))
    b = urls.select(F.col("set_id").alias("set_b"), F.col("low").alias("low_b"), F.col("high").alias("high_b"))
    across = similar_sets(sets, threshold).join(a, "set_a").join(b, "set_b").where(F.least("low_a", "low_b") < F.greatest("high_a", "high_b"))
    copies = a.where("low_a < high_a").select("set_a", F.col("set_a").alias("set_b"))
    stories = connected_components(across.select("set_a", "set_b").unionByName(copies), "set_a", "set_b")
    members = sets.select(F.col("set_id").alias("node"), *ARTICLE).join(stories, "node").join(firsts.drop("content"), ARTICLE)
    leads = members.groupBy("component").agg(F.min(F.struct("loaded_at", *ARTICLE)).alias("lead"), F.count(F.lit(1)).alias("articles"))
    return members.join(leads, "component").select(
        *ARTICLE, F.col("lead.source").alias("lead_source"), F.col("lead.url").alias("lead_url"), "articles",
        whole_seconds_between(F.col("lead.loaded_at"), F.col("loaded_at")).alias("delay_seconds"))
