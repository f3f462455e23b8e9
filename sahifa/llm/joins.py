"""Joins that hold up when one key has a large share of the rows, or when few long rows are to go."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

SPLITS = 16  # parts of a frequent key
SPOTS = 1 << 26  # bits of the filter that every executor gets: 1 << 20 rows of 64 bits at most


def join_frequent(rows: DataFrame, other: DataFrame, key: str, spread: str, how: str) -> DataFrame:
    """Join on ``key``; rows of a frequent key are dealt to several tasks by ``spread``, and ``other`` is repeated for each."""
    left = rows.withColumn("part", F.pmod(F.xxhash64(spread), F.lit(SPLITS)).cast("int"))
    right = other.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPLITS - 1))))
    return left.join(right, [key, "part"], how).drop("part")


def without_rows(docs: DataFrame, row: Column, gone: DataFrame) -> DataFrame:
    """``docs`` without those whose hash ``row`` is in ``gone`` (a column ``row``).

    A filter with a bit for each range of hashes goes to all executors.  It has a fixed size, and
    lets rows that surely stay pass where they are; only the others travel to be compared.
    """
    spot = F.pmod("row", F.lit(SPOTS))
    bit = F.expr(f"shiftleft(1L, cast(pmod(row, {SPOTS}L) & 63 as int))")
    bits = gone.groupBy(F.shiftright(spot, 6).alias("word")).agg(F.bit_or(bit).alias("bits"))
    placed = docs.select(F.struct(*docs.columns).alias("doc"), row.alias("row")).withColumn("word", F.shiftright(spot, 6))
    marked = placed.join(F.broadcast(bits), "word", "left").withColumn("may_go", F.coalesce(F.col("bits").bitwiseAND(bit) != 0, F.lit(False)))
    compared = marked.where("may_go").join(gone.select("row").distinct(), "row", "left_anti")
    return marked.where("not may_go").select("doc").unionByName(compared.select("doc")).select("doc.*")
