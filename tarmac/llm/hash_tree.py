"""Placing documents into shards by descending a weighted tree of regions, racks and shards.

At each level a document draws a number for every child from the hash of its id and the child's
name, ``-ln(u) / weight``, and goes down to the child with the smallest. A child is chosen in
proportion to its weight, and a changed weight moves documents only into or out of the subtree
whose weight changed. A new shard opens a region of its own, so it takes documents only into itself.

Only column expressions, one aggregation and one window are used. A null text has no bytes, a null
id is placed like any other value, repeated rows share a shard and get slots of their own, and
other columns are not read.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm import documents

#: Documents for which one task numbers the slots, about, over all shards.
BLOCK_ROWS = 200_000
#: Shards that a tree is laid out for; those added later open regions of their own.
FIRST_SHARDS = 16


@dataclass(frozen=True)
class Node:
    """A shard (``shard`` set, no children) or a group of nodes; a group weighs what its shards do."""

    name: str
    children: tuple[Node, ...] = ()
    shard: int | None = None
    own_weight: float = 1.0

    @property
    def weight(self) -> float:
        return sum(c.weight for c in self.children) if self.children else self.own_weight


def balanced_tree(shards: int, regions: int = 2, racks: int = 2) -> Node:
    """Shards 0 to ``shards - 1`` of equal weight, dealt evenly over regions and their racks."""
    groups = [[[] for _ in range(racks)] for _ in range(regions)]
    for shard in range(shards):
        groups[shard % regions][shard // regions % racks].append(Node(f"shard{shard}", shard=shard))
    return Node("all", tuple(
        Node(f"region{r}", tuple(Node(f"region{r}/rack{k}", tuple(rack)) for k, rack in enumerate(region) if rack))
        for r, region in enumerate(groups) if any(region)))


def with_new_shard(tree: Node, shard: int, weight: float = 1.0) -> Node:
    """The tree with one more shard, in a region of its own."""
    leaf = Node(f"shard{shard}", shard=shard, own_weight=weight)
    rack = Node(f"region-of-{shard}/rack0", (leaf,))
    return Node(tree.name, (*tree.children, Node(f"region-of-{shard}", (rack,))))


def grown_tree(shards: int, first: int = FIRST_SHARDS) -> Node:
    """The tree of so many shards, laid out for the ``first`` ones and grown by one shard at a time."""
    tree = balanced_tree(min(shards, first))
    for shard in range(first, shards):
        tree = with_new_shard(tree, shard)
    return tree


def shard_of(key: Column, tree: Node) -> Column:
    """The shard number that ``key`` is placed in."""
    if not tree.children:
        return F.lit(tree.shard)
    if len(tree.children) == 1:
        return shard_of(key, tree.children[0])
    draws = F.array_min(F.array(*[
        F.struct((-F.log(_uniform(key, child.name)) / child.weight).alias("draw"), F.lit(i).alias("child"))
        for i, child in enumerate(tree.children)]))["child"]
    if not any(child.children for child in tree.children):
        return F.element_at(F.array(*[F.lit(c.shard) for c in tree.children]), draws + 1)
    below = [(i, shard_of(key, child)) for i, child in enumerate(tree.children)]
    return reduce(lambda cases, x: cases.when(draws == x[0], x[1]), below[1:], F.when(draws == below[0][0], below[0][1]))


def _uniform(key: Column, name: str) -> Column:
    """A number strictly between 0 and 1 from the key and a node's name."""
    return (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11) + F.lit(0.5)) / F.lit(float(2**53))


def with_slots(placed: DataFrame, order: list[str], block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Adds ``slot``, numbering the rows of each ``shard`` from 0 without gaps.

    A shard is numbered in blocks of rows with like id hashes, each starting where the block before
    it ends, so no task holds a whole shard.
    """
    blocks = 1 + placed.count() // block_rows
    placed = placed.withColumn("_block", F.pmod(F.xxhash64(F.col(order[0]), F.lit("slot")), F.lit(blocks)))
    earlier = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("shard", "_block").agg(F.count("*").alias("_rows"))
              .select("shard", "_block", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start")))
    within = Window.partitionBy("shard", "_block").orderBy(*order)
    return (placed.withColumn("_rank", F.row_number().over(within)).join(starts, ["shard", "_block"])
            .withColumn("slot", (F.col("_start") + F.col("_rank") - 1).cast("long"))
            .drop("_block", "_rank", "_start"))


def place(docs: DataFrame, shards: int = 16, first: int = FIRST_SHARDS) -> DataFrame:
    """Each document's size and checksum, its shard and slot, and its shard if one more is added.

    ``size`` is the text's UTF-8 bytes plus one; ``law`` says which rule holds, here that the id and
    the number of shards alone decide. From ``first`` shards on, ``grown_shard`` is the ``shard`` that the
    same document gets with one shard more; to start with fewer, say so by ``first`` and keep it.
    """
    tree = grown_tree(shards, first)
    data = F.coalesce(F.col("text").cast("string").cast("binary"), F.lit(b""))
    placed = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(data) + 1).cast("long").alias("size"),
        F.crc32(data).alias("text_crc32"), F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), tree).alias("shard"),
        shard_of(F.col("doc_id"), with_new_shard(tree, shards)).alias("grown_shard"))
    return with_slots(placed, ["doc_id", "size", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards."""
    return place(documents.read(spark, tables_dir))
