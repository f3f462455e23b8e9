"""Centrality and grouping over the entity co-mention graph.

Both algorithms iterate joins and grouped aggregations over edge and vertex
DataFrames.  Edges are written once, and each block of iterations is written
as a table under the shared folder, so lineage stays short and a lost
executor recomputes at most one block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from sahifa.operators import components
from sahifa.plans.warehouse import cooccurrence_edges
from sahifa.sources.workspace import materialize

DAMPING = 0.85
TOLERANCE = 1e-10
BLOCK = 10


def _directed(edges: DataFrame) -> DataFrame:
    """Both directions of each undirected weighted edge as (src, dst, w)."""
    fwd = edges.select(F.col("entity_a").alias("src"), F.col("entity_b").alias("dst"),
                       F.col("articles").cast("double").alias("w"))
    back = edges.select(F.col("entity_b").alias("src"), F.col("entity_a").alias("dst"),
                        F.col("articles").cast("double").alias("w"))
    return fwd.unionByName(back)


def pagerank(edges: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE,
             block: int = BLOCK) -> DataFrame:
    """Weighted PageRank with uniform teleport; iterate until the total absolute change
    of one step is below ``tolerance``.  Every vertex has an edge, so none dangles."""
    directed = _directed(edges)
    out_w = directed.groupBy("src").agg(F.sum("w").alias("out_w"))
    transitions = materialize(
        directed.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p")), "pagerank_edges")
    vertices = transitions.select(F.col("src").alias("node")).distinct()
    n = vertices.count()
    if n == 0:
        return vertices.withColumn("rank", F.lit(0.0)).select(F.col("node").alias("entity"), "rank")
    teleport = (1.0 - damping) / n
    rank = vertices.withColumn("rank", F.lit(1.0 / n))

    def step(r: DataFrame) -> DataFrame:
        contrib = transitions.join(r.withColumnRenamed("node", "src"), "src") \
            .select(F.col("dst").alias("node"), (F.col("rank") * F.col("p")).alias("c"))
        return contrib.groupBy("node").agg((F.lit(teleport) + F.lit(damping) * F.sum("c")).alias("rank"))

    while True:
        current = rank
        for _ in range(block - 1):
            current = step(current)
        last = step(current)
        paired = materialize(last.join(current.withColumnRenamed("rank", "prev"), "node"), "pagerank_block")
        rank = paired.select("node", "rank")
        delta = paired.agg(F.sum(F.abs(F.col("rank") - F.col("prev")))).first()[0]
        if delta is None or delta < tolerance:
            break
    return rank.select(F.col("node").alias("entity"), "rank")


def entity_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank entities by weighted PageRank over the co-mention graph."""
    return pagerank(cooccurrence_edges(spark, folder))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every entity with the smallest one of its component, and with the component's size."""
    labels = materialize(components.connected_components(edges, "entity_a", "entity_b"), "component_labels")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(F.col("node").alias("entity"), "component", "size")


def entity_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected groups of entities linked through shared articles."""
    return connected_components(cooccurrence_edges(spark, folder))
