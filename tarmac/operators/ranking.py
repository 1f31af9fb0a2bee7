"""Ranking without funnelling a whole group, or a whole table, into one task.

``top_k`` ranks inside salted sub-groups first and only then across the survivors, so a
group holding a third of all rows is spread over many tasks and the final window sees
at most ``k * spread`` rows per group. ``global_rank`` ranks a whole table by range
partitioning it and adding per-partition offsets, instead of a window with no
partitioning (which Spark runs in a single task).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.session import stored


def top_k(df: DataFrame, group: list[str], order: list[Column], k: int, rank_col: str = "rank",
          spread: int = 16, salt_cols: list[str] | None = None) -> DataFrame:
    """Keep the first ``k`` rows of each group by ``order`` (a total order), numbered 1..k.

    ``order`` must break all ties, otherwise the chosen rows are arbitrary among equals.
    Rows are first ranked inside ``spread`` sub-groups per group (salted by a hash of
    ``salt_cols`` or of all columns); every global top-k row is in its sub-group's top-k.
    """
    salt_source = [F.col(c) for c in (salt_cols or df.columns)]
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*salt_source), F.lit(spread)))
    w1 = Window.partitionBy(*group, "_salt").orderBy(*order)
    stage1 = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k).drop("_r", "_salt")
    w2 = Window.partitionBy(*group).orderBy(*order)
    return stage1.withColumn(rank_col, F.row_number().over(w2)).where(F.col(rank_col) <= k)


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank", dense_on: list[str] | None = None,
                partitions: int | None = None) -> DataFrame:
    """Number all rows of ``df`` by ``order`` across the whole table.

    Without ``dense_on`` this is ``row_number`` (``order`` must be a total order). With
    ``dense_on`` (the columns the order is made of), equal values share a rank and ranks have
    no gaps, as ``dense_rank``. Work is range-partitioned; only one count per partition
    reaches the final join. The partitioned rows are written once and read back, because Spark
    draws new range bounds whenever it computes them again.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    base = df.select(*dense_on).distinct() if dense_on else df
    ranged = stored(base.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()), "ranked")
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                              F.lit(0))).select("_part", "_offset")
    ranked = local.join(F.broadcast(offsets), "_part").withColumn(
        rank_col, (F.col("_offset") + F.col("_local")).cast("int")).drop("_part", "_local", "_offset")
    if dense_on:
        keys = ranked.select(*[F.col(c).alias(f"_key{i}") for i, c in enumerate(dense_on)], rank_col)
        cond = [F.col(c).eqNullSafe(F.col(f"_key{i}")) for i, c in enumerate(dense_on)]
        return df.join(keys, cond).drop(*[f"_key{i}" for i in range(len(dense_on))])
    return ranked
