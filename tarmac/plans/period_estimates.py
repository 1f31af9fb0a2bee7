"""Active tickets and agencies in any span of months, from small summaries stored once per delivery.

A summary holds the exact number of coupons of a carrier and month, and two sketches (HyperLogLog) for the
numbers of different tickets and agencies. Sketches of a fixed size merge without counting anything twice, so
neither a re-sent delivery nor the order of deliveries changes an estimate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.fields import trimmed_code
from tarmac.session import path_exists, stored

#: Detail fields that are summarised.
FIELDS = ("TICKETING_CARRIER_VALIDATING_SUPP_CODE", "445_MONTH", "TICKET_ID", "AGENCY_CODE_NUMBER")
#: Sketches have two to this power counters: a standard error of 0.8 %, in at most 16 KB.
PRECISION = 14
SKETCHES = ("tickets", "agencies")


def summaries(details: DataFrame) -> DataFrame:
    """One row per delivery, carrier and month with its coupons and sketches."""
    def sketch(name: str):
        return F.hll_sketch_agg(F.nullif(trimmed_code(name), F.lit("")), F.lit(PRECISION))

    return details.where(F.col("445_MONTH").isNotNull()).groupBy(
        "source", trimmed_code(FIELDS[0]).alias("carrier"), F.col("445_MONTH").alias("month")).agg(
        F.count("*").alias("coupons"), sketch("TICKET_ID").alias("tickets"), sketch("AGENCY_CODE_NUMBER").alias("agencies"))


def add(details: DataFrame, path: str) -> None:
    """Store the summaries of all deliveries that have none yet; those already stored are not read again."""
    spark = details.sparkSession
    if path_exists(spark, path):
        known = stored(spark.read.parquet(path).select("source").distinct(), "summarised")
        details = details.join(known, "source", "left_anti")
    summaries(details).write.mode("append").parquet(path)


def spans(spark: SparkSession, path: str) -> DataFrame:
    """Every carrier's spans from one of its months to another, from the stored summaries alone.

    Since sketches may overlap when they merge, a span of any length takes just two: those of the longest
    stretch of a power of two months at its start and at its end.
    """
    def merge(left: DataFrame, right: DataFrame, on) -> DataFrame:
        return left.alias("a").join(right.alias("b"), on)

    months = spark.read.parquet(path).groupBy("carrier", "month").agg(
        F.sum("coupons").alias("coupons"), *[F.hll_union_agg(c).alias(c) for c in SKETCHES])
    ordered = Window.partitionBy("carrier").orderBy("month")
    months = stored(months.select(
        "carrier", "month", *SKETCHES, F.row_number().over(ordered).alias("place"),
        F.sum("coupons").over(ordered).alias("until"), (F.sum("coupons").over(ordered) - F.col("coupons")).alias("before")), "months")
    stretch = months.select("carrier", F.lit(1).alias("length"), "place", *SKETCHES)
    stretches, longest = stretch, months.agg(F.max("place")).first()[0] or 0
    length = 1
    while 2 * length <= longest:
        stretch = stored(merge(stretch, stretch, (F.col("a.carrier") == F.col("b.carrier"))
                               & (F.col("b.place") == F.col("a.place") + length)).select(
            "a.carrier", F.lit(2 * length).alias("length"), "a.place",
            *[F.hll_union(f"a.{c}", f"b.{c}").alias(c) for c in SKETCHES]), "stretches")
        stretches, length = stretches.unionByName(stretch), 2 * length
    pairs = merge(months, months, (F.col("a.carrier") == F.col("b.carrier")) & (F.col("a.place") <= F.col("b.place"))).select(
        "a.carrier", F.col("a.month").alias("first_month"), F.col("b.month").alias("last_month"),
        (F.col("b.until") - F.col("a.before")).alias("coupons"), F.col("a.place").alias("start"), F.col("b.place").alias("end"))
    # Spark may work this out before it drops pairs in the wrong order, whose months would be below 1.
    count = F.greatest(F.col("end") - F.col("start") + 1, F.lit(1))
    pairs = pairs.withColumn("length", F.call_function("shiftleft", F.lit(1), F.length(F.bin(count)) - 1))
    for side, place in (("at_start", F.col("start")), ("at_end", F.col("end") - F.col("length") + 1)):
        part = stretches.select("carrier", "length", F.col("place").alias("_place"), F.struct(*SKETCHES).alias(side))
        pairs = pairs.withColumn("_place", place).join(part, ["carrier", "length", "_place"])
    return pairs.select("carrier", "first_month", "last_month", "coupons", *[
        F.hll_sketch_estimate(F.hll_union(f"at_start.{c}", f"at_end.{c}")).cast("double").alias(c) for c in SKETCHES])
