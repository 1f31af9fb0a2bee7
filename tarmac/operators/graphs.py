"""Graph operators as iterative joins: connected components, chain roots and reachability.

Each iteration is a join plus an aggregation; the state is written to the shared
checkpoint folder every round, which keeps lineage short and lets a lost executor's work
be recomputed from the last round instead of from the input.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.session import stored


def component_roots(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Each node that has a smaller one in its component, with the smallest: node, root.

    Every round makes two kinds of stars. First each node links its larger neighbours to the
    smallest node it knows, then its smaller neighbours and itself to the smallest of them. A path
    of n nodes takes about log(n) rounds in any order of ids; the loop ends when nothing changes.
    """
    a, b = F.col(src), F.col(dst)
    links = stored(edges.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct(),
                   "links")
    before = None
    while before != (now := _fingerprint(links)):
        before = now
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least")).withColumn("least", F.least("node", "least"))
        large = (both.join(least, "node").where("root > node")
                 .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct())
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = (large.join(least, "node").where("root != least")
                 .select(F.col("root").alias("node"), F.col("least").alias("root")))
        links = stored(small.unionByName(least.withColumnRenamed("least", "root")).distinct(), "links")
    return links


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Label every node with the smallest node id of its component: node, component, size."""
    roots = component_roots(edges, src, dst)
    nodes = edges.select(F.col(src).alias("node")).unionByName(edges.select(F.col(dst).alias("node"))).distinct()
    labels = stored(nodes.join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("component")),
                    "components")
    return labels.join(labels.groupBy("component").agg(F.count("*").alias("size")), "component").select(
        "node", "component", "size")


def chain_roots(links: DataFrame, node: str = "node", target: str = "next") -> DataFrame:
    """Follow single links from each node to the first id without a link: node, root, depth.

    ``links`` has at most one row per node. Pointer doubling resolves a chain of length d in
    about log2(d) rounds; a walk that revisits a node (a cycle) gets NULL root and depth.
    """
    base = links.select(F.col(node).alias("t"), F.col(target).alias("p")).checkpoint()
    n = base.count()
    state = base.select("t", "p", F.lit(1).cast("long").alias("d"))
    keys = base.select(F.col("t").alias("_k"))
    for _ in range(max(1, math.ceil(math.log2(max(n, 1)))) + 2):
        step = (state.alias("s").join(state.alias("o"), F.col("s.p") == F.col("o.t"), "left")
                .select(F.col("s.t").alias("t"),
                        F.coalesce(F.col("o.p"), F.col("s.p")).alias("p"),
                        (F.col("s.d") + F.coalesce(F.col("o.d"), F.lit(0))).alias("d")))
        state = step.checkpoint()
        open_walks = (state.join(keys, state.p == keys._k, "left_semi")
                      .where(F.col("d") <= n).limit(1).count())
        if open_walks == 0:
            break
    resolved = state.join(keys, state.p == keys._k, "left_anti").select("t", "p", "d")
    return (state.select("t").join(resolved, "t", "left")
            .select(F.col("t").alias(node), F.col("p").alias("root"), F.col("d").cast("int").alias("depth")))


def reachability(edges: DataFrame, src: str = "origin", dst: str = "destination") -> DataFrame:
    """Every ordered pair (origin, destination) with a directed path, and the fewest legs needed.

    Breadth-first from all origins at once: each round extends only the newly reached pairs by one
    edge, writes the pairs not known before and ends when there are none.
    """
    e = stored(edges.select(F.col(src).alias("_via"), F.col(dst).alias("_to")).where("_via != _to").distinct(), "edges")
    reached = frontier = e.select(F.col("_via").alias("origin"), F.col("_to").alias("destination"), F.lit(1).alias("legs"))
    while not frontier.isEmpty():
        step = (frontier.join(e, frontier.destination == e._via)
                .select("origin", F.col("_to").alias("destination"), F.col("legs") + 1)
                .toDF("origin", "destination", "legs").where("origin != destination").distinct())
        frontier = stored(step.join(reached, ["origin", "destination"], "left_anti"), "reached")
        reached = reached.unionByName(frontier)
    return reached
