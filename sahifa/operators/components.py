"""Connected components of an undirected graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from sahifa.sources.workspace import materialize


def _fingerprint(pairs: DataFrame) -> tuple:
    """A checksum of an edge set, to see whether a step changed it."""
    mixed = F.xxhash64("u", "v")
    return tuple(pairs.agg(F.count(F.lit(1)), F.bit_xor(mixed), F.sum(F.shiftrightunsigned(mixed, 24))).first())


def _large_star(pairs: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where(F.col("v") > F.col("u")).join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(pairs: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    lowest = pairs.groupBy("u").agg(F.min("v").alias("m"))
    moved = pairs.join(lowest, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(lowest.select("u", F.col("m").alias("v")))


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node of ``edges``; a component is named by its smallest node.

    Large-star and small-star steps alternate until the edge set stops changing, which takes a
    number of steps that grows with the logarithm of the longest chain.  Each step is written to
    the shared folder, so a lost executor repeats one step at most.  Edges with a null end are
    ignored; a node linked only with itself is a component of its own; no edges give no rows.
    """
    known = edges.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u is not null and v is not null")
    pairs = materialize(known.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "component_edges")
    loops = pairs.where("u = v")
    pairs = pairs.where("u != v")
    before = None
    while (now := _fingerprint(pairs)) != before:
        before = now
        pairs = materialize(_small_star(_large_star(pairs).distinct()).distinct(), "component_edges")
    members = pairs.select(F.col("u").alias("node"), F.col("v").alias("component"))
    centres = pairs.unionByName(loops).select(F.col("v").alias("node"), F.col("v").alias("component"))
    return members.unionByName(centres).groupBy("node").agg(F.min("component").alias("component"))
