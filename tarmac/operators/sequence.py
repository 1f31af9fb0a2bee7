"""Order-dependent operators over long ordered sequences, split into blocks.

A message log partition is ordered by offset and may hold a large share of all rows.
A plain window ``partitionBy(topic, partition).orderBy(offset)`` would sort that whole
partition in one task. Here each sequence is cut into blocks of ``width`` consecutive
order values: windows run per block (many parallel tasks), and one small row per block
carries what a block needs from the blocks before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_WIDTH = 1 << 20


def _block(order: str, width: int) -> Column:
    return F.floor(F.col(order) / F.lit(width)).cast("long")


def with_previous(df: DataFrame, keys: list[str], order: str, cols: list[str], width: int = DEFAULT_WIDTH,
                  prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<c>`` for ``order`` and each of ``cols``: values of the row with the next smaller order value.

    Rows without a predecessor in their key get NULLs. ``order`` must be non-NULL and unique per key.
    """
    carried = [order] + [c for c in cols if c != order]
    blocked = df.withColumn("_blk", _block(order, width))
    w = Window.partitionBy(*keys, "_blk").orderBy(order)
    inner = blocked
    for c in carried:
        inner = inner.withColumn(f"_in_{c}", F.lag(c).over(w))
    lasts = (blocked.groupBy(*keys, "_blk")
             .agg(F.max_by(F.struct(*[F.col(c) for c in carried]), F.col(order)).alias("_last")))
    wb = Window.partitionBy(*keys).orderBy("_blk")
    carry = lasts.select(*keys, "_blk", F.lag("_last").over(wb).alias("_carry"))
    joined = inner.join(carry, [*keys, "_blk"], "left")
    first_in_block = F.col(f"_in_{order}").isNull()
    out = joined
    for c in carried:
        out = out.withColumn(f"{prefix}{c}", F.when(first_in_block, F.col(f"_carry.{c}")).otherwise(F.col(f"_in_{c}")))
    return out.drop("_blk", "_carry", *[f"_in_{c}" for c in carried])


def running_max(df: DataFrame, keys: list[str], order: str, value: str, out: str,
                include_current: bool = False, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Add ``out``: the largest non-NULL ``value`` among rows of the same key ordered before this one.

    With ``include_current`` the row itself counts too. NULL when no such value exists.
    """
    blocked = df.withColumn("_blk", _block(order, width))
    end = 0 if include_current else -1
    w = Window.partitionBy(*keys, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, end)
    inner = blocked.withColumn("_in_max", F.max(value).over(w))
    per_block = blocked.groupBy(*keys, "_blk").agg(F.max(value).alias("_blk_max"))
    wb = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    before = per_block.select(*keys, "_blk", F.max("_blk_max").over(wb).alias("_before"))
    joined = inner.join(before, [*keys, "_blk"], "left")
    return joined.withColumn(out, F.greatest("_in_max", "_before")).drop("_blk", "_in_max", "_before")


def range_counts(rows: DataFrame, ranges: DataFrame, keys: list[str], order: str, lo: str, hi: str, out: str,
                 width: int = DEFAULT_WIDTH) -> DataFrame:
    """Add ``out`` to each row of ``ranges``: rows of ``rows`` with the same keys and ``lo <= order < hi``.

    A range join done as an equi-join: both sides are cut into blocks of ``width`` order values,
    each range is repeated once per block it covers (ranges with ``hi <= lo`` cover none), and
    rows meet only the ranges of their own block. No row is compared with ranges far from it,
    and a hot key is spread over its blocks. ``ranges`` must not repeat a (keys, lo, hi) row.
    """
    r = ranges.withColumn("_blocks", F.when(
        F.col(hi) > F.col(lo),
        F.sequence(_block(lo, width), F.floor((F.col(hi) - F.lit(1)) / F.lit(width)).cast("long"))))
    exploded = r.select(*keys, lo, hi, F.explode("_blocks").alias("_blk"))
    points = rows.select(*keys, F.col(order).alias("_o"), _block(order, width).alias("_blk"))
    matched = (points.join(exploded, [*keys, "_blk"])
               .where((F.col("_o") >= F.col(lo)) & (F.col("_o") < F.col(hi)))
               .groupBy(*keys, lo, hi).agg(F.count(F.lit(1)).alias(out)))
    return (ranges.join(matched, [*keys, lo, hi], "left")
            .withColumn(out, F.coalesce(F.col(out), F.lit(0)).cast("long")))
