"""Removal of boilerplate lines, which are those that many sites share.

A HyperLogLog sketch for each line hash estimates its number of distinct sites; sketches merge
while Spark aggregates, so a line of a third of all texts costs no more than another.  A second
sketch counts distinct texts, as a page that many sites copy isn't boilerplate.  Only lines with an
estimate near the threshold get exact counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from sahifa.llm.joins import join_frequent
from sahifa.sources.tables import read_table
from sahifa.sources.workspace import materialize

MIN_SITES = 10
SKETCH_BITS = 10
BAND = 4 * 1.04 / 2 ** (SKETCH_BITS / 2)  # four standard errors of an estimate


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def widespread_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Hashes of the lines in ``lines`` that at least ``min_sites`` distinct sites have, in as many distinct texts.

    ``lines`` has ``body`` (a hash of the whole text), ``line`` (a hash) and ``site``.
    """
    lines = materialize(lines.where("site is not null").select("line", "site", "body"), "lines_of_texts")
    estimate = lambda of: F.hll_sketch_estimate(F.hll_sketch_agg(of, F.lit(SKETCH_BITS)))
    spread = lines.groupBy("line").agg(F.least(estimate("site"), estimate("body")).alias("spread"))
    likely = materialize(spread.where(F.col("spread") >= min_sites * (1 - BAND)), "line_spread")
    sure = likely.where(F.col("spread") > min_sites * (1 + BAND)).select("line")
    near = likely.where(F.col("spread") <= min_sites * (1 + BAND)).select("line")
    counted = join_frequent(lines, near, "line", "body", "inner").groupBy("line").agg(F.countDistinct("site").alias("sites"), F.countDistinct("body").alias("texts"))
    exact = counted.where((F.col("sites") >= min_sites) & (F.col("texts") >= min_sites))
    return materialize(sure.unionByName(exact.select("line")), "widespread_lines")


def remove_widespread_lines(docs: DataFrame, text: str = "text", site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """``docs`` with ``text`` freed of lines that at least ``min_sites`` distinct sites have.

    Lines end at U+000A and are compared without spaces at their ends; blank lines stay.  A line
    must also occur in as many distinct texts, so a page that many sites copy keeps its own lines.
    Null sites don't count; null texts stay null.  ``n_lines`` and ``n_removed`` follow as new
    columns (or replace old ones); no row is dropped.
    """
    columns = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    body = F.col(text).cast("string")
    rows = docs.select(F.struct(*columns).alias("doc"), F.xxhash64(*columns).alias("row"), body.alias("body"), F.col(site).cast("string").alias("site"))
    lines = rows.select("row", "site", F.xxhash64("body").alias("body"), F.explode_outer(F.split("body", "\n")).alias("line")).where(F.trim("line") != "").select("row", "site", "body", _line_hash(F.col("line")).alias("line"))
    found = join_frequent(lines, widespread_lines(lines.select("body", "line", "site"), min_sites), "line", "row", "inner").groupBy("row").agg(F.collect_set("line").alias("found"))
    parts = F.split("body", "\n")
    kept = F.when(F.col("found").isNull(), parts).otherwise(
        F.filter(parts, lambda x: (F.trim(x) == "") | ~F.array_contains("found", _line_hash(x))))
    cleaned = rows.join(found, "row", "left").withColumn("kept", kept)
    return cleaned.select(
        *[F.array_join("kept", "\n").alias(c) if c == text else F.col("doc")[c].alias(c) for c in columns],
        F.coalesce(F.size(parts), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size(parts) - F.size("kept"), F.lit(0)).cast("long").alias("n_removed"))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that ten or more sources share."""
    docs = read_table(spark, folder, "documents")
    return remove_widespread_lines(docs.select("doc_id", "source", "text")).select("doc_id", "n_lines", "n_removed", "text")
