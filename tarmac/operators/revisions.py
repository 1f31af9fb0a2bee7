"""What a restated delivery changed, coupon by coupon and field by field."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.fields import trimmed_code
from tarmac.operators.layouts import DETAIL
from tarmac.session import stored

VERSION = ["source", "system", "period"]
COUPON = ["document", "COUPON_NUMBER"]


def comparable(name: str, kind: str) -> Column:
    """A field as text in which equal values are equal; blank is NULL."""
    if kind == "string":
        return F.nullif(trimmed_code(name), F.lit(""))
    return (F.col(name) + F.lit(0.0) if kind == "double" else F.col(name)).cast("string")  # -0.0 equals 0.0


def field_changes(details: DataFrame, files: DataFrame) -> DataFrame:
    """Coupons that differ between a delivery and the one before it of the same system and period.

    ``details`` are whole detail records with source and line_number, ``files`` has each source's
    modified_at. Deliveries follow each other by that time, then source. Where a delivery repeats a coupon,
    its last line counts; details without a document or coupon number are left out.

    Each detail goes to its own delivery's comparison and to the next one's, so finding the last lines and
    comparing them is one grouping. Details of a delivery without a neighbour are not moved at all. The others
    move as JSON, since an array of so many short texts takes about twice the space.
    """
    kinds = dict(details.dtypes)
    names = sorted(DETAIL.column_names)
    rows = details.select(
        "source", "line_number", trimmed_code("SYSTEM_PROVIDER_IDENTIFIER").alias("system"),
        F.col("PROCESSING_PERIOD_ENDING_DATE").alias("period"), trimmed_code("PRIMARY_TKT_DOCUMENT_NUMBER").alias("document"),
        "COUPON_NUMBER", F.struct(F.to_json(F.array(*[comparable(c, kinds[c]) for c in names])).alias("values"),
                                  F.col("FARE_AMOUNT").alias("fare")).alias("record"))
    order = Window.partitionBy("system", "period").orderBy("modified_at", "source")
    versions = stored(rows.select(*VERSION).distinct().join(files.select("source", "modified_at"), "source").select(
        F.col("source").alias("_source"), F.col("system").alias("_system"), F.col("period").alias("_period"),
        F.lag("source").over(order).isNotNull().alias("follows"), F.lead("source").over(order).alias("next")), "versions")
    sides = F.array(F.struct(F.when(F.col("follows"), F.col("source")).alias("source"), F.lit(True).alias("new")),
                    F.struct(F.col("next").alias("source"), F.lit(False).alias("new")))
    same = (F.col("source") == F.col("_source")) & (F.col("system") == F.col("_system")) & F.col("period").eqNullSafe(F.col("_period"))
    sent = (rows.where((F.col("document") != "") & F.col("COUPON_NUMBER").isNotNull()).join(versions, same)
            .select("system", "period", *COUPON, "line_number", "record", F.explode(sides).alias("to")).where(F.col("to.source").isNotNull()))
    pairs = sent.groupBy(F.col("to.source").alias("source"), "system", "period", *COUPON).agg(
        F.max_by("record", F.when(F.col("to.new"), F.col("line_number"))).alias("new"),
        F.max_by("record", F.when(~F.col("to.new"), F.col("line_number"))).alias("old"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "dropped").when(
        F.col("old.values") != F.col("new.values"), "changed")
    was, now = (F.from_json(f"{side}.values", "array<string>") for side in ("old", "new"))
    each = F.arrays_zip(F.array(*map(F.lit, names)).alias("name"), was.alias("was"), now.alias("now"))
    differing = F.transform(F.filter(each, lambda f: ~f["was"].eqNullSafe(f["now"])), lambda f: f["name"])
    return pairs.withColumn("change", change).where(F.col("change").isNotNull()).select(
        *VERSION, *COUPON, "change", F.when(F.col("change") == "changed", differing).otherwise(F.array().cast("array<string>")).alias("fields"),
        F.col("old.fare").alias("old_fare"), F.col("new.fare").alias("new_fare"))
