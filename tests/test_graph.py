"""Co-mention graph algorithms against small brute-force versions."""

from sahifa.plans.graph import connected_components, pagerank

EDGES = [("a", "b", 3), ("b", "c", 1), ("a", "c", 2), ("d", "e", 1), ("e", "f", 5), ("x", "y", 1)]


def _edges(spark):
    return spark.createDataFrame(EDGES, "entity_a string, entity_b string, articles long")


def test_pagerank_matches_power_iteration(spark):
    nodes = sorted({n for a, b, _ in EDGES for n in (a, b)})
    nbrs = {n: {} for n in nodes}
    for a, b, w in EDGES:
        nbrs[a][b] = nbrs[a].get(b, 0) + w
        nbrs[b][a] = nbrs[b].get(a, 0) + w
    n = len(nodes)
    rank = {v: 1 / n for v in nodes}
    while True:
        new = {v: 0.15 / n for v in nodes}
        for v in nodes:
            out = sum(nbrs[v].values())
            for u, w in nbrs[v].items():
                new[u] += 0.85 * rank[v] * w / out
        delta = sum(abs(new[v] - rank[v]) for v in nodes)
        rank = new
        if delta < 1e-12:
            break
    got = {r["entity"]: r["rank"] for r in pagerank(_edges(spark)).collect()}
    assert set(got) == set(nodes)
    assert all(abs(got[v] - rank[v]) < 1e-9 for v in nodes)
    assert abs(sum(got.values()) - 1) < 1e-9


def test_components(spark):
    got = {r["entity"]: (r["component"], r["size"]) for r in connected_components(_edges(spark)).collect()}
    assert got == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "d": ("d", 3), "e": ("d", 3), "f": ("d", 3),
                   "x": ("x", 2), "y": ("x", 2)}


def test_graph_jobs_on_landed_warehouse(spark, data_root):
    import os

    import duckdb

    from sahifa.plans import graph, warehouse

    folder = os.path.join(data_root, "sf0.1")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW article_store AS SELECT * FROM read_parquet('{folder}/article_store.parquet')")
    edges = con.execute(warehouse.ENTITY_PAIRS_SQL).fetchall()
    assert edges
    nodes = sorted({n for a, b, _ in edges for n in (a, b)})
    nbrs = {n: {} for n in nodes}
    for a, b, w in edges:
        nbrs[a][b] = w
        nbrs[b][a] = w
    n = len(nodes)
    rank = {v: 1 / n for v in nodes}
    while True:
        new = {v: 0.15 / n for v in nodes}
        for v in nodes:
            out = sum(nbrs[v].values())
            for u, w in nbrs[v].items():
                new[u] += 0.85 * rank[v] * w / out
        delta = sum(abs(new[v] - rank[v]) for v in nodes)
        rank = new
        if delta < 1e-12:
            break
    got = {r["entity"]: r["rank"] for r in graph.entity_pagerank(spark, folder).collect()}
    assert set(got) == set(nodes) and all(abs(got[v] - rank[v]) < 1e-9 for v in nodes)

    parent = {v: v for v in nodes}

    def find(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v
    for a, b, _ in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for v in nodes:
        members.setdefault(find(v), []).append(v)
    want = {v: (min(members[find(v)]), len(members[find(v)])) for v in nodes}
    got = {r["entity"]: (r["component"], r["size"]) for r in graph.entity_components(spark, folder).collect()}
    assert got == want
