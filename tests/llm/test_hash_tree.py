import pytest
from pyspark.sql import functions as F

from tarmac.llm import hash_tree
from tarmac.llm.hash_tree import Node


def test_sizes_slots_and_growth(corpus):
    texts = [None, "", "é"] + ["x" * (i % 50) for i in range(6000)]
    placed = hash_tree.place(corpus(texts)).toPandas().set_index("doc_id").sort_index()
    assert len(placed) == len(texts)
    assert placed["size"][:3].tolist() == [1, 1, 3]
    assert placed.text_crc32[0] == placed.text_crc32[1] == 0
    for _, rows in placed.groupby("shard"):
        assert sorted(rows.slot) == list(range(len(rows)))
    counts = placed.groupby("shard").size()
    assert len(counts) == 16 and counts.min() > 250 and counts.max() < 520
    moved = placed[placed["shard"] != placed.grown_shard]
    assert set(moved.grown_shard) == {16} and 250 < len(moved) < 470


def test_slots_over_many_blocks_with_repeated_and_null_ids(corpus):
    docs = corpus(["a"] * 600, ids=[None] * 100 + [7] * 100 + list(range(400)))
    placed = docs.select("doc_id", (F.col("doc_id").isNull()).cast("int").alias("shard"))
    for _, rows in hash_tree.with_slots(placed, ["doc_id"], block_rows=50).toPandas().groupby("shard"):
        assert sorted(rows.slot) == list(range(len(rows)))


def test_changed_weight_moves_rows_only_with_its_subtree(spark):
    def tree(weight):
        left = Node("left", (Node("a", shard=0), Node("b", shard=1, own_weight=weight)))
        return Node("all", (left, Node("right", (Node("c", shard=2), Node("d", shard=3)))))

    rows = spark.range(5000).select(hash_tree.shard_of(F.col("id"), tree(1.0)).alias("old"),
                                    hash_tree.shard_of(F.col("id"), tree(3.0)).alias("new")).toPandas()
    changed = rows[rows.old != rows.new]
    assert len(changed) > 500
    assert not ((changed.old >= 2) & (changed.new >= 2)).any()
    assert not ((changed.old < 2) & (changed.new >= 2)).any()
    assert abs((rows.new == 1).mean() - 4 / 6 * 3 / 4) < 0.03


def test_empty_table(spark):
    assert hash_tree.place(spark.createDataFrame([], "doc_id long, text string, shard int")).count() == 0


@pytest.mark.parametrize(("shards", "first"), [(16, 16), (17, 16), (3, 2)])
def test_one_more_shard_takes_rows_only_into_itself(spark, shards, first):
    docs = spark.range(20_000).selectExpr("id doc_id", "'x' text")
    before = {r.doc_id: r for r in hash_tree.place(docs, shards, first).collect()}
    after = {r.doc_id: r.shard for r in hash_tree.place(docs, shards + 1, first).collect()}
    assert after == {i: r.grown_shard for i, r in before.items()}
    moved = [i for i, r in before.items() if r.shard != after[i]]
    assert {after[i] for i in moved} == {shards} and 0.8 < len(moved) * (shards + 1) / 20_000 < 1.2
