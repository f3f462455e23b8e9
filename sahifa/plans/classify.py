"""A cheap topic classifier learned from labelled warehouse articles.

Examples are warehouse articles whose earliest-loaded row carries one of the
eight lexicon labels.  The feature space is the lexicon's topic keywords: an
article's features are how often each keyword occurs in its title and content
(matched as the dictionary backend matches, Arabic prefixes allowed).  A
multinomial naive Bayes model is fitted on the labelled articles plus one
seed example per keyword for its own label, so every label is represented
even when few articles are labelled.  Matching, training and scoring are
distributed Spark jobs, deterministic given the data.
"""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from sahifa.operators.enrich import dictionary_hits
from sahifa.plans.warehouse import ARTICLE, store, with_url
from sahifa.sources.tables import read_table
from sahifa.sources.workspace import materialize

SMOOTHING = 1.0
WHOLE_TEXT = 1 << 30


def topic_labels(lexicon: DataFrame) -> DataFrame:
    """The label texts of the topic keywords with their numbers."""
    return lexicon.where((F.col("kind") == "topic") & F.col("label").isNotNull() & F.col("label_no").isNotNull()) \
        .select("label_no", F.col("label").alias("topic")).distinct()


def labelled_examples(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """One example per article from its earliest-loaded row (ties: larger batch_id)."""
    order = F.struct("loaded_at", (-F.col("batch_id")).alias("nb"))
    firsts = with_url(rows).groupBy(*ARTICLE).agg(
        F.min_by(F.struct("title", "content", "topic"), order).alias("r"), F.min("loaded_at").alias("first_loaded"))
    examples = firsts.select(*ARTICLE, "first_loaded", F.concat_ws(" ", "r.title", "r.content").alias("text"),
                             F.col("r.topic").alias("topic"))
    return examples.join(F.broadcast(labels), "topic")


def earlier_half(examples: DataFrame) -> DataFrame:
    """``examples`` with ``learns``: whether they are among the first half (rounded down) by load time, source and url.

    The example at the border is found by counting load times, then by ranking those of one load
    time alone.
    """
    half = examples.count() // 2
    times = examples.groupBy("first_loaded").count()
    before = F.sum("count").over(Window.orderBy("first_loaded")) - F.col("count")  # one row for each load, not for each article
    border = times.select("first_loaded", before.alias("before"), "count").where((F.col("before") <= half) & (F.col("before") + F.col("count") > half)).first()
    if border is None:
        return examples.withColumn("learns", F.lit(False))
    order = F.struct(*ARTICLE)
    tied = examples.where(F.col("first_loaded") == F.lit(border["first_loaded"]))
    first_out = tied.select(order.alias("at")).orderBy("at").offset(half - border["before"]).limit(1)
    at = first_out.first()["at"]
    same_load = (F.col("first_loaded") == F.lit(border["first_loaded"])) & (order < F.struct(*[F.lit(at[c]).alias(c) for c in ARTICLE]))
    return examples.withColumn("learns", (F.col("first_loaded") < F.lit(border["first_loaded"])) | same_load)


def keyword_index(lexicon: DataFrame) -> DataFrame:
    """Topic keywords (normalized as the dictionary backend does) numbered from 0."""
    terms = (lexicon.where((F.col("kind") == "topic") & F.col("label_no").isNotNull())
             .select(F.lower(F.trim("term")).alias("norm"), "label_no").distinct())
    return terms.withColumn("feature", (F.row_number().over(Window.orderBy("label_no", "norm")) - 1).cast("int"))


def keyword_features(docs: DataFrame, lexicon: DataFrame, index: DataFrame, n_features: int) -> DataFrame:
    """Per document: a dense vector of keyword hit counts (documents without hits get zeros)."""
    hits = dictionary_hits(docs, ARTICLE, lexicon.where(F.col("kind") == "topic"), text_col="text",
                           max_chars=WHOLE_TEXT)
    counts = (hits.join(F.broadcast(index), ["norm", "label_no"])
              .groupBy(*ARTICLE, "feature").agg(F.count(F.lit(1)).cast("double").alias("n"))
              .groupBy(*ARTICLE).agg(F.map_from_entries(F.collect_list(F.struct("feature", "n"))).alias("m")))
    dense = F.transform(F.sequence(F.lit(0), F.lit(n_features - 1)),
                        lambda i: F.coalesce(F.col("m")[i], F.lit(0.0)))
    return docs.select(*ARTICLE).join(counts, ARTICLE, "left").select(*ARTICLE, array_to_vector(dense).alias("features"))


def topic_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted label number for the later half of the labelled articles, learned from the earlier half and the lexicon."""
    lexicon = read_table(spark, folder, "lexicon")
    labels = topic_labels(lexicon)
    examples = earlier_half(materialize(labelled_examples(store(spark, folder), labels), "labelled_articles"))
    index = keyword_index(lexicon)
    n_features = index.count()
    features = keyword_features(examples.select(*ARTICLE, "text"), lexicon, index, n_features)
    labelled = examples.select(*ARTICLE, "learns", "label_no").join(features, ARTICLE)
    train_docs = labelled.where("learns") \
        .select("features", (F.col("label_no") - 1).cast("double").alias("label"))
    one_hot = F.transform(F.sequence(F.lit(0), F.lit(n_features - 1)),
                          lambda i: F.when(i == F.col("feature"), F.lit(1.0)).otherwise(F.lit(0.0)))
    seeds = index.select(array_to_vector(one_hot).alias("features"),
                         (F.col("label_no") - 1).cast("double").alias("label"))
    model = NaiveBayes(smoothing=SMOOTHING, modelType="multinomial").fit(train_docs.unionByName(seeds))
    test = labelled.where("not learns")
    return model.transform(test).select(*ARTICLE, (F.col("prediction") + 1).cast("int").alias("label_no"))
