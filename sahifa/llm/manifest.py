"""Merkle manifest of a dataset: one digest for the whole, and a proof for every row.

The rows of a group are numbered in order.  Every few neighbours form a run; a pivot spreads the
digests of a run into one column for each slot, and hashing these columns side by side gives the
digest of their parent.  That goes on until each group has one digest, and then over the groups.
A row's proof is what its runs hold besides it: the slot columns without its own, level by level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from sahifa.sources.workspace import materialize

FANOUT = 8
ROW_BITS = 33  # of Spark's increasing ids, below the number of the partition


def digest(*parts: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of the parts side by side; digests count as text."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def row_digest(*values: Column) -> Column:
    """The digest of a row: each value as text after its length in bytes and a colon, a null as ``-``."""
    texts = [v.cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and its path."""
    return F.aggregate(path, leaf, lambda node, run: digest(run["left"], node, run["right"]))


def siblings(path: Column) -> Column:
    """All sibling digests of a path as one text, from the leaf's run up, each run from left to right."""
    return F.array_join(F.transform(path, lambda run: F.concat(run["left"], run["right"])), "")


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their place ``at`` in their ``group`` and its size ``n``; sorted in ranges, so a group may be of any size."""
    spread = rows.repartitionByRange("group", *order).sortWithinPartitions("group", *order)
    placed = materialize(spread.withColumn("id", F.monotonically_increasing_id()), "manifest_rows")
    piece = F.shiftright("id", ROW_BITS)
    pieces = placed.groupBy("group", piece.alias("piece")).agg(F.min("id").alias("first"), F.count("id").alias("rows"))
    earlier = Window.partitionBy("group").orderBy("piece")
    starts = pieces.select("group", "piece", (F.col("first") - F.sum("rows").over(earlier) + F.col("rows")).alias("zero"),
                           F.sum("rows").over(Window.partitionBy("group")).alias("n"))
    return placed.withColumn("piece", piece).join(starts, ["group", "piece"]).withColumn("at", F.col("id") - F.col("zero")).drop("id", "piece", "zero")


def _parents(nodes: DataFrame, fanout: int) -> DataFrame:
    """The parents of all nodes that aren't alone in their group, with a column for each child's digest."""
    slots = [F.max(F.when(F.pmod("at", F.lit(fanout)) == k, F.col("digest"))).alias(f"child_{k}") for k in range(fanout)]
    runs = nodes.where("n > 1").groupBy("group", F.floor(F.col("at") / fanout).alias("at")).agg(F.ceil(F.max("n") / fanout).alias("n"), *slots)
    return runs.withColumn("digest", F.sha2(F.concat_ws("", *[f"child_{k}" for k in range(fanout)]).cast("binary"), 256))


def _levels(nodes: DataFrame, fanout: int) -> list[DataFrame]:
    """The nodes of every level, up to the one where each group has a single node."""
    largest = nodes.agg(F.max("n")).first()[0] or 0
    levels = [nodes]
    while largest > 1:
        levels.append(materialize(_parents(levels[-1], fanout), "manifest_level"))
        largest = -(-largest // fanout)
    return levels


def _with_paths(levels: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """The nodes of the lowest level with their ``path``; ``tops`` has what comes above each group, and its other columns are handed down."""
    above = [c for c in tops.columns if c not in ("group", "path")]
    known = None
    for level in reversed(levels):
        found = level.where("n = 1").join(tops, "group")
        if known is not None:
            slot = F.pmod("at", F.lit(fanout))
            side = lambda inside: F.concat_ws("", *[F.when(inside(F.lit(k), slot), F.col(f"above_{k}")) for k in range(fanout)])
            run = F.struct(side(lambda k, own: k < own).alias("left"), side(lambda k, own: k > own).alias("right"))
            parents = known.select("group", F.col("at").alias("parent"), *above, "path", *[F.col(f"child_{k}").alias(f"above_{k}") for k in range(fanout)])
            below = level.where("n > 1").withColumn("parent", F.floor(F.col("at") / fanout)).join(parents, ["group", "parent"])
            found = found.unionByName(below.withColumn("path", F.concat(F.array(run), "path")).select(*found.columns))
        known = found
    return known


def prove(rows: DataFrame, leaf: str, order: str, group: str, fanout: int = FANOUT) -> DataFrame:
    """``rows`` with the digest of their group (``subroot``), that of the table (``root``), and a ``path``.

    ``leaf`` names the column with each row's own digest.  Within a group, rows ascend by
    ``order``, nulls first; rows with one value there go by their digests.  A null group comes
    first, the others by their bytes.  As long as there is more than one node, every ``fanout``
    neighbours become one, and so does what is left, even a single node.  ``path`` lists the other
    nodes of each run from the leaf up: their digests to the ``left`` and to the ``right``.  An
    empty table gives no rows.  Columns with the names of the new ones are replaced.
    """
    others = [c for c in rows.columns if c not in ("subroot", "root", "path")]
    name = F.col(group).cast("string")
    leaves = _numbered(rows.select(F.struct(*others).alias("row"), F.coalesce(F.concat(F.lit("="), name), F.lit("")).alias("group"),
                                   F.col(order).alias("key"), F.col(leaf).alias("digest")), ["key", "digest"])
    levels = _levels(leaves, fanout)
    subroots = levels[0].where("n = 1").select("group", "digest")
    for level in levels[1:]:
        subroots = subroots.unionByName(level.where("n = 1").select("group", "digest"))
    groups = _numbered(subroots.select(F.lit("").alias("group"), F.col("group").alias("member"), "digest"), ["member"])
    upper = _levels(groups, fanout)
    none = F.array().cast("array<struct<left: string, right: string>>")
    root = upper[-1].select("group", F.col("digest").alias("root"), none.alias("path"))
    tops = _with_paths(upper, root, fanout).select(F.col("member").alias("group"), F.col("digest").alias("subroot"), "root", "path")
    return _with_paths(levels, materialize(tops, "manifest_groups"), fanout).select(*[F.col("row")[c].alias(c) for c in others], "subroot", "root", "path")
