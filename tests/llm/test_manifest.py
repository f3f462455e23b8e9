"""Manifests against a plain-Python tree, on small made-up tables."""

import hashlib

import pytest
from pyspark.sql import functions as F

from sahifa.llm import manifest

SCHEMA = "doc_id long, lang string, text string, root int, at int"  # columns named like those that the operator uses


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(nodes, fanout):
    """The root of a list of digests, and the siblings (left, right) of each by level."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, p in zip(paths, places):
            a = p - p % fanout
            path.append(("".join(nodes[a:p]), "".join(nodes[p + 1:a + fanout])))
        nodes, places = [sha(*nodes[a:a + fanout]) for a in range(0, len(nodes), fanout)], [p // fanout for p in places]
    return nodes[0], paths


@pytest.mark.parametrize("fanout", [2, 8])
def test_proofs_match_a_plain_tree(spark, fanout):
    rows = [(k * 7 % 150, "aa", f"text {k}") for k in range(73)] + [(k, None, "é" * k) for k in range(9)] + [(5, "b", None), (6, "ü", ""), (None, "aa", "x"), (6, "ü", "")]
    want, subroots = {}, []
    for lang in sorted({r[1] for r in rows}, key=lambda x: (x is not None, (x or "").encode())):
        mine = sorted((r for r in rows if r[1] == lang), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r[0], r[2])))
        subroot, paths = tree([leaf(r[0], r[2]) for r in mine], fanout)
        subroots.append(subroot)
        want[lang] = [(r, subroot, p) for r, p in zip(mine, paths)]
    root, upper = tree(subroots, fanout)
    expected = sorted((str(r), subroot, root, path + above) for above, found in zip(upper, want.values()) for r, subroot, path in found)
    table = spark.createDataFrame([(*r, 1, 2) for r in rows], SCHEMA).repartition(5)
    leaves = table.withColumn("leaf", manifest.row_digest(F.col("doc_id"), F.col("text")))
    found = manifest.prove(leaves, "leaf", "doc_id", "lang", fanout)
    folded = found.select("*", manifest.fold(F.col("leaf"), F.col("path")).alias("folded"), manifest.siblings(F.col("path")).alias("siblings")).collect()
    assert sorted((str((r.doc_id, r.lang, r.text)), r.subroot, r.root, [tuple(x) for x in r.path]) for r in folded) == expected
    assert all(r.folded == root and r.at == 2 and r.siblings == "".join(a + b for a, b in r.path) for r in folded)


def test_one_row_is_its_own_root_and_no_rows_give_none(spark):
    table = spark.createDataFrame([(1, None, "x", 1, 1)], SCHEMA).withColumn("leaf", F.lit("ab"))
    row = manifest.prove(table, "leaf", "doc_id", "lang").first()
    assert (row.subroot, row.root, row.path) == ("ab", "ab", [])
    assert manifest.prove(table.limit(0), "leaf", "doc_id", "lang").count() == 0
