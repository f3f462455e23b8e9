"""Reports and maintenance jobs over the warehouse article table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from sahifa.functions.binary import avro_record, frame
from sahifa.functions.dates import parse_feed_date, utc_date
from sahifa.functions.records import record_break_reason
from sahifa.functions.text import normalize_arabic_title
from sahifa.operators.similarity import near_duplicate_pairs
from sahifa.schemas import (
    ANALYZED_FIELDS, ANALYZED_SCHEMA_ID, ANALYZED_TOPIC, AVRO_FIELD_TYPES, PROMPT_MAX_CHARS, WAREHOUSE_COLUMNS,
)
from sahifa.sources.current import merge_new, read_current
from sahifa.sources.tables import read_table
from sahifa.sources.topics import publish_once
from sahifa.sources.warehouse import BATCH_COLUMN
from sahifa.sources.workspace import materialize, new_workspace

ARTICLE = ["source", "url"]

# DuckDB statements that state what several reports return, over views named
# after the landed tables.  Tests compare each report with its statement.

TOPIC_MIX_PER_FEED_SQL = """
WITH r AS (SELECT source, url, topic FROM article_store WHERE topic IS NOT NULL AND url <> '')
SELECT p.source, p.topic, p.articles, CAST(p.articles AS DOUBLE) / t.total AS share
FROM (SELECT source, topic, COUNT(DISTINCT url) AS articles FROM r GROUP BY source, topic) p
JOIN (SELECT source, COUNT(DISTINCT url) AS total FROM r GROUP BY source) t USING (source)
"""

DAILY_TOPIC_SHARE_SQL = """
WITH a AS (
  SELECT source, url, topic, CAST(timezone('UTC', MIN(loaded_at)) AS DATE) AS day
  FROM article_store WHERE topic IS NOT NULL AND url <> '' GROUP BY source, url, topic),
d AS (SELECT day, topic, COUNT(*) AS articles FROM a GROUP BY day, topic)
SELECT day, topic, articles, CAST(articles AS DOUBLE) / SUM(articles) OVER (PARTITION BY day) AS share FROM d
"""

TOP_TEN_ENTITIES_PER_TOPIC_SQL = """
WITH e AS (
  SELECT DISTINCT topic, source, url, entity FROM (
    SELECT topic, source, url, unnest(entities) AS entity FROM article_store
    WHERE topic IS NOT NULL AND entities IS NOT NULL AND url <> '') WHERE entity IS NOT NULL),
c AS (SELECT topic, entity, COUNT(*) AS articles FROM e GROUP BY topic, entity),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY topic ORDER BY articles DESC, entity) AS rk FROM c)
SELECT topic, CAST(rk AS INTEGER) AS rank, entity, articles FROM r WHERE rk <= 10
"""

TOP_FIVE_PLACES_PER_DAY_SQL = """
WITH e AS (
  SELECT DISTINCT day, source, url, place FROM (
    SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS day, source, url, unnest(geolocations) AS place
    FROM article_store WHERE geolocations IS NOT NULL AND url <> '') WHERE place IS NOT NULL),
c AS (SELECT day, place, COUNT(*) AS articles FROM e GROUP BY day, place),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY day ORDER BY articles DESC, place) AS rk FROM c)
SELECT day, CAST(rk AS INTEGER) AS rank, place, articles FROM r WHERE rk <= 5
"""

ENTITY_PAIRS_SQL = """
WITH s AS (
  SELECT DISTINCT source, url, e FROM (
    SELECT source, url, unnest(entities) AS e FROM article_store WHERE url <> '' AND entities IS NOT NULL)
  WHERE e IS NOT NULL)
SELECT a.e AS entity_a, b.e AS entity_b, COUNT(*) AS articles
FROM s a JOIN s b ON a.source = b.source AND a.url = b.url AND a.e < b.e
GROUP BY a.e, b.e HAVING COUNT(*) >= 2
"""

ENTITY_PLACE_PAIRS_SQL = """
WITH e AS (SELECT DISTINCT source, url, x AS entity FROM (
            SELECT source, url, unnest(entities) AS x FROM article_store WHERE url <> '') WHERE x IS NOT NULL),
p AS (SELECT DISTINCT source, url, x AS place FROM (
            SELECT source, url, unnest(geolocations) AS x FROM article_store WHERE url <> '') WHERE x IS NOT NULL)
SELECT entity, place, COUNT(*) AS articles FROM e JOIN p USING (source, url) GROUP BY entity, place
"""

OVER_PROMPT_CAP_PER_FEED_SQL = """
WITH r AS (
  SELECT source, url, content, ROW_NUMBER() OVER (
    PARTITION BY source, url ORDER BY loaded_at, batch_id DESC, length(content) DESC) AS rn
  FROM article_store WHERE url <> ''),
f AS (SELECT source, length(content) AS n FROM r WHERE rn = 1)
SELECT source, COUNT(*) AS articles, COUNT(*) FILTER (WHERE n > 6000) AS over_cap,
       CAST(COUNT(*) FILTER (WHERE n > 6000) AS DOUBLE) / COUNT(*) AS share, CAST(MAX(n) AS INTEGER) AS max_chars
FROM f GROUP BY source
"""

DISTINCT_URLS_PER_FEED_SQL = """
SELECT source, COUNT(DISTINCT url) AS approx_urls FROM article_store WHERE url <> '' GROUP BY source
"""

WORD_COUNT_QUANTILES_PER_FEED_SQL = """
WITH r AS (SELECT source, word_count,
                  ROW_NUMBER() OVER (PARTITION BY source ORDER BY word_count) AS rn,
                  COUNT(*) OVER (PARTITION BY source) AS n FROM article_store)
SELECT source,
       CAST(MIN(CASE WHEN rn = CAST(ceil(0.5 * n) AS BIGINT) THEN word_count END) AS INTEGER) AS p50,
       CAST(MIN(CASE WHEN rn = CAST(ceil(0.9 * n) AS BIGINT) THEN word_count END) AS INTEGER) AS p90
FROM r GROUP BY source
"""

FIRST_SCHEMA_BREAK_SQL = """
SELECT batch_id, url, CASE
  WHEN title IS NULL THEN 'title' WHEN date IS NULL THEN 'date' WHEN image IS NULL THEN 'image'
  WHEN content IS NULL THEN 'content' WHEN url IS NULL THEN 'url' WHEN source IS NULL THEN 'source'
  WHEN word_count IS NULL THEN 'word_count' WHEN processed IS NULL THEN 'processed'
  WHEN topic IS NULL THEN 'topic'
  WHEN geolocations IS NULL OR list_count(geolocations) < len(geolocations) THEN 'geolocations'
  WHEN entities IS NULL OR list_count(entities) < len(entities) THEN 'entities' END AS reason
FROM article_store
WHERE title IS NULL OR date IS NULL OR image IS NULL OR content IS NULL OR url IS NULL OR source IS NULL
   OR word_count IS NULL OR processed IS NULL OR topic IS NULL
   OR geolocations IS NULL OR list_count(geolocations) < len(geolocations)
   OR entities IS NULL OR list_count(entities) < len(entities)
"""

SAME_HEADLINE_ACROSS_FEEDS_SQL = r"""
WITH n AS (
  SELECT source, url, regexp_replace(trim(regexp_replace(lower(translate(
           regexp_replace(title, '[\x{064B}-\x{065F}\x{0670}\x{0640}]', '', 'g'), 'أإآىة', 'ااايه')),
           '[\t\n\x{0B}\f\r \x{001C}-\x{001F}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), ' '),
           '^عاجل: ?', '') AS norm_title
  FROM article_store WHERE url <> '')
SELECT norm_title, COUNT(DISTINCT source) AS sources, COUNT(DISTINCT (source, url)) AS articles
FROM n WHERE norm_title <> '' GROUP BY norm_title HAVING COUNT(DISTINCT source) >= 2
"""


def store(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "article_store")


def with_url(df: DataFrame) -> DataFrame:
    return df.where(F.col("url") != "")


def earliest_row_order() -> Column:
    """Order that puts an article's earliest-loaded row first: loaded_at, then larger
    batch_id, then longer content."""
    return F.struct("loaded_at", (-F.col("batch_id")).alias("nb"), (-F.char_length("content")).alias("nl"))


def article_sets(rows: DataFrame, column: str) -> DataFrame:
    """Per article (source, url): the distinct elements of ``column`` over all its rows."""
    return (rows.where(F.col(column).isNotNull())
            .select(*ARTICLE, F.explode(column).alias("term"))
            .groupBy(*ARTICLE).agg(F.array_sort(F.collect_set("term")).alias(column)))


def top_k(df: DataFrame, group: list[str], count_col: str, term_col: str, k: int) -> DataFrame:
    """Keep the ``k`` most frequent terms per group, ties by term in code-point order.

    The filter on ``row_number`` lets Spark cut each group to ``k`` rows before the
    shuffle, so a hot group never reaches one task whole.
    """
    w = Window.partitionBy(*group).orderBy(F.col(count_col).desc(), F.col(term_col))
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


# ------------------------------------------------------------------ topic mix


def topic_share_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Share of articles per topic on the day each (source, url, topic) was first loaded."""
    rows = with_url(store(spark, folder)).where(F.col("topic").isNotNull())
    firsts = rows.groupBy(*ARTICLE, "topic").agg(utc_date(F.min("loaded_at")).alias("day"))
    per_day = firsts.groupBy("day", "topic").agg(F.count(F.lit(1)).alias("articles"))
    return per_day.withColumn("share", F.col("articles") / F.sum("articles").over(Window.partitionBy("day")))


def topic_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Topic mix of each feed: distinct urls per topic and their share of the feed's urls."""
    rows = with_url(store(spark, folder)).where(F.col("topic").isNotNull())
    per_topic = rows.groupBy("source", "topic").agg(F.count_distinct("url").alias("articles"))
    per_source = rows.groupBy("source").agg(F.count_distinct("url").alias("total"))
    return (per_topic.join(per_source, "source")
            .select("source", "topic", "articles", (F.col("articles") / F.col("total")).alias("share")))


def top_entities_per_topic(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` entities named in the most articles under each topic."""
    rows = with_url(store(spark, folder)).where(F.col("topic").isNotNull() & F.col("entities").isNotNull())
    pairs = rows.select("topic", *ARTICLE, F.explode("entities").alias("entity")).where(F.col("entity").isNotNull()).distinct()
    counts = pairs.groupBy("topic", "entity").agg(F.count(F.lit(1)).alias("articles"))
    return top_k(counts, ["topic"], "articles", "entity", k).select(
        "topic", F.col("rank").cast("int"), "entity", "articles")


def top_places_daily(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` places named in the most articles on each UTC load day."""
    rows = with_url(store(spark, folder)).where(F.col("geolocations").isNotNull())
    pairs = rows.select(utc_date(F.col("loaded_at")).alias("day"), *ARTICLE,
                        F.explode("geolocations").alias("place")).where(F.col("place").isNotNull()).distinct()
    counts = pairs.groupBy("day", "place").agg(F.count(F.lit(1)).alias("articles"))
    return top_k(counts, ["day"], "articles", "place", k).select(
        "day", F.col("rank").cast("int"), "place", "articles")


# ------------------------------------------------------------------ entities


def entity_pairs(entity_sets: DataFrame) -> DataFrame:
    """Unordered pairs (a < b) of distinct entities within each article's sorted set."""
    pairs = F.flatten(F.transform(
        F.col("entities"),
        lambda a, i: F.transform(F.slice(F.col("entities"), i + 2, F.size("entities")),
                                 lambda b: F.struct(a.alias("entity_a"), b.alias("entity_b")))))
    return entity_sets.select(*ARTICLE, F.inline(pairs))


def cooccurrence_edges(spark: SparkSession, folder: str, min_articles: int = 2) -> DataFrame:
    rows = with_url(store(spark, folder))
    sets = article_sets(rows, "entities")
    return (entity_pairs(sets).groupBy("entity_a", "entity_b")
            .agg(F.count(F.lit(1)).alias("articles"))
            .where(F.col("articles") >= min_articles))


def entity_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of entities named together in at least two articles, with that count."""
    return cooccurrence_edges(spark, folder)


def entity_place_links(spark: SparkSession, folder: str) -> DataFrame:
    """Places each entity is reported with, counted in articles naming both."""
    rows = with_url(store(spark, folder))
    ents = rows.select(*ARTICLE, F.explode("entities").alias("entity")).where(F.col("entity").isNotNull()).distinct()
    places = rows.select(*ARTICLE, F.explode("geolocations").alias("place")).where(F.col("place").isNotNull()).distinct()
    return ents.join(places, ARTICLE).groupBy("entity", "place").agg(F.count(F.lit(1)).alias("articles"))


# ------------------------------------------------------------------ sizes


def content_over_prompt_cap(spark: SparkSession, folder: str, max_chars: int = PROMPT_MAX_CHARS) -> DataFrame:
    """Per feed: articles whose earliest-loaded content is longer than the model input cap."""
    firsts = earliest_articles(store(spark, folder))
    n = F.char_length("content")
    return (firsts.groupBy("source")
            .agg(F.count(F.lit(1)).alias("articles"), F.count_if(n > max_chars).alias("over_cap"),
                 F.max(n).cast("int").alias("max_chars"))
            .select("source", "articles", "over_cap", (F.col("over_cap") / F.col("articles")).alias("share"),
                    "max_chars"))


DISTINCT_RSD = 0.01


def distinct_urls_approx(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog++ estimate of the distinct urls each feed loaded (about 1% error)."""
    rows = with_url(store(spark, folder))
    return rows.groupBy("source").agg(F.approx_count_distinct("url", DISTINCT_RSD).alias("approx_urls"))


QUANTILE_ACCURACY = 10_000


def word_count_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of word_count per feed."""
    q = F.percentile_approx("word_count", [0.5, 0.9], QUANTILE_ACCURACY)
    return (store(spark, folder).groupBy("source").agg(q.alias("q"))
            .select("source", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


# ------------------------------------------------------------------ rows


def warehouse_dedup_exact(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct warehouse row, with how many copies were loaded."""
    return store(spark, folder).groupBy(*WAREHOUSE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def latest_rows(rows: DataFrame) -> DataFrame:
    """Per (source, url): the row with the latest loaded_at, then larger batch_id,
    then a non-null topic, then greater title, then greater content."""
    order = F.struct("loaded_at", "batch_id", F.col("topic").isNotNull().alias("has_topic"), "title", "content")
    latest = with_url(rows).groupBy(*ARTICLE).agg(F.max_by(F.struct(*WAREHOUSE_COLUMNS), order).alias("r"))
    return latest.select(*[F.col(f"r.{c}").alias(c) for c in WAREHOUSE_COLUMNS])


def warehouse_latest_by_url(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Current-state table: one row per article url, the most recently loaded version.

    Load batches are merged into ``table``; calls with the same ``table`` only read batches loaded in between.
    """
    table = table or new_workspace(spark, "current_store")
    merge_new(store(spark, folder), BATCH_COLUMN, table, lambda rows: rows, latest_rows)
    return read_current(spark, table, latest_rows)


def date_parse_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Publication dates as instants and UTC days, parsed from the feeds' free text."""
    rows = store(spark, folder)
    published_at, published_day = parse_feed_date(F.col("date"))
    return rows.select("batch_id", "url", "date", published_at.alias("published_at"),
                       published_day.alias("published_day"))


def title_normalized_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Headlines that several feeds carry, after Arabic spelling normalization."""
    rows = with_url(store(spark, folder)).withColumn("norm_title", normalize_arabic_title(F.col("title")))
    rows = rows.where(F.col("norm_title") != "")
    return (rows.groupBy("norm_title")
            .agg(F.count_distinct("source").alias("sources"), F.count_distinct(*ARTICLE).alias("articles"))
            .where(F.col("sources") >= 2))


def schema_break_reason() -> Column:
    """Name of the first analyzed field that is null or holds a null list element."""
    return record_break_reason(ANALYZED_FIELDS)


def store_contract_check(spark: SparkSession, folder: str) -> DataFrame:
    """Warehouse rows that break the analyzed record schema, with the first bad field."""
    checked = store(spark, folder).withColumn("reason", schema_break_reason())
    return checked.where(F.col("reason").isNotNull()).select("batch_id", "url", "reason")


def republish_store_to_topic(spark: SparkSession, folder: str, topics: str | None = None) -> DataFrame:
    """Warehouse rows as framed analyzed records (id 13), appended to the analyzed topic under ``topics``.

    Rows that break the schema are skipped.  Appending the same records again adds nothing.
    """
    rows = store(spark, folder).where(schema_break_reason().isNull())
    framed = rows.select("batch_id", "url", frame(ANALYZED_SCHEMA_ID, avro_record(AVRO_FIELD_TYPES[ANALYZED_SCHEMA_ID])).alias("value"))
    framed = materialize(framed, "framed_records")
    publish_once(spark, topics or new_workspace(spark, "topics"), ANALYZED_TOPIC, framed)
    return framed


def earliest_articles(rows: DataFrame) -> DataFrame:
    """One row per article (source, url) with the content of its earliest-loaded row."""
    return with_url(rows).groupBy(*ARTICLE).agg(F.min_by("content", earliest_row_order()).alias("content"))


NEAR_DUPLICATE_THRESHOLD = 0.8


def near_duplicate_articles(spark: SparkSession, folder: str, threshold: float = NEAR_DUPLICATE_THRESHOLD) -> DataFrame:
    """Articles under different urls whose bodies share at least 80% of their 5-word shingles."""
    pairs = near_duplicate_pairs(earliest_articles(store(spark, folder)), ARTICLE, "content", threshold)
    return pairs.where(F.col("a_url") != F.col("b_url")).select(
        F.col("a_source").alias("source_a"), F.col("a_url").alias("url_a"),
        F.col("b_source").alias("source_b"), F.col("b_url").alias("url_b"), "similarity")


def feed_source_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC load day and pair of feeds: the normalized headlines both carried that day.

    Feeds that often share headlines syndicate each other or the same wire.  Pairs
    come from each headline's own sorted set of feeds, which the number of feeds bounds.
    """
    rows = with_url(store(spark, folder)).withColumn("norm_title", normalize_arabic_title(F.col("title")))
    titles = (rows.where(F.col("norm_title") != "")
              .groupBy(utc_date(F.col("loaded_at")).alias("day"), "norm_title")
              .agg(F.array_sort(F.collect_set("source")).alias("feeds")))
    pairs = F.flatten(F.transform(
        F.col("feeds"),
        lambda a, i: F.transform(F.slice(F.col("feeds"), i + 2, F.size("feeds")),
                                 lambda b: F.struct(a.alias("source_a"), b.alias("source_b")))))
    return (titles.select("day", "norm_title", F.inline(pairs))
            .groupBy("day", "source_a", "source_b").agg(F.count(F.lit(1)).alias("shared_titles")))
