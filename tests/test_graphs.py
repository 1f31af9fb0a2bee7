"""Graph operators against brute force on small graphs, including cycles."""

import random

from tarmac.operators import graphs
from tarmac.operators.graphs import chain_roots, connected_components, reachability


def test_components_match_union_find(spark):
    rnd = random.Random(3)
    nodes = [f"n{i:03d}" for i in range(60)]
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(45)] + [(f"p{i:02d}", f"p{i + 1:02d}") for i in range(30)]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in {x for e in edges for x in e}:
        groups.setdefault(find(n), []).append(n)
    expected = {n: (min(g), len(g)) for g in groups.values() for n in g}
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: (r.component, r.size) for r in connected_components(df).collect()}
    assert got == expected


def test_long_path_in_adverse_order_takes_few_rounds(spark, monkeypatch):
    rounds = []
    count = graphs._fingerprint
    monkeypatch.setattr(graphs, "_fingerprint", lambda links: rounds.append(1) or count(links))
    path = [0, *range(300, 0, -1)]
    df = spark.createDataFrame(list(zip(path, path[1:])), "src long, dst long")
    assert {(r.component, r.size) for r in connected_components(df).collect()} == {(0, 301)}
    assert len(rounds) < 20


def test_chain_roots_with_cycles(spark):
    links = [("a", "b"), ("b", "c"), ("c", "d"), ("x", "y"), ("y", "x"), ("z", "x"), ("q", "r")]
    long_chain = [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(40)]
    df = spark.createDataFrame(links + long_chain, "node string, next string")
    got = {r.node: (r.root, r.depth) for r in chain_roots(df).collect()}
    assert got["a"] == ("d", 3) and got["b"] == ("d", 2) and got["c"] == ("d", 1)
    assert got["x"] == (None, None) and got["y"] == (None, None) and got["z"] == (None, None)
    assert got["q"] == ("r", 1)
    assert got["c000"] == ("c040", 40) and got["c039"] == ("c040", 1)


def test_reachability_matches_bfs(spark):
    rnd = random.Random(5)
    airports = [chr(65 + i) * 3 for i in range(12)]
    edges = list({(rnd.choice(airports), rnd.choice(airports)) for _ in range(25)})
    adj = {}
    for a, b in edges:
        if a != b:
            adj.setdefault(a, set()).add(b)
    expected = {}
    for s in airports:
        dist, frontier = {s: 0}, [s]
        while frontier:
            nxt = []
            for u in frontier:
                for v in adj.get(u, ()):
                    if v not in dist:
                        dist[v] = dist[u] + 1
                        nxt.append(v)
            frontier = nxt
        expected.update({(s, d): k for d, k in dist.items() if d != s})
    df = spark.createDataFrame(edges, "origin string, destination string")
    got = {(r.origin, r.destination): r.legs for r in reachability(df).collect()}
    assert got == expected
