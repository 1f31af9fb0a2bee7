"""Structural checks of deliveries before and after loading.

Comparisons of whole lines or whole files first group by compact fingerprints (64-bit
hashes), which keeps shuffles small, and then confirm every candidate by exact comparison,
so a hash collision can never produce a wrong answer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions import fields as R
from tarmac.operators.landing import detail_lines, detail_records, int_as_date, is_detail_line, is_trailer_line
from tarmac.operators.layouts import DETAIL, Field, Layout
from tarmac.session import checkpoint_root, stored


def trailer_count_reconciliation(lines: DataFrame) -> DataFrame:
    """Compare each delivery's trailer record count with its number of '2' lines."""
    count = R.padded_int(R.field("value", 1, 10))
    per = lines.groupBy("source").agg(
        F.count_if(is_detail_line()).alias("detail_lines"),
        F.count_if(is_trailer_line()).alias("trailers"),
        F.max(F.when(is_trailer_line(), count)).alias("_count"),
    )
    trailer_count = F.when(F.col("trailers") == 1, F.col("_count")).cast("int")
    per = per.withColumn("trailer_count", trailer_count)
    status = (F.when(F.col("trailers") == 0, F.lit("no_trailer"))
              .when(F.col("trailers") > 1, F.lit("many_trailers"))
              .when(F.col("trailer_count").isNull(), F.lit("bad_count"))
              .when(F.col("trailer_count") == F.col("detail_lines"), F.lit("ok"))
              .otherwise(F.lit("mismatch")))
    return per.select("source", "detail_lines", "trailers", "trailer_count", status.alias("status"))


def duplicate_detail_lines(lines: DataFrame) -> DataFrame:
    """Groups of identical '2' lines within one delivery, with all their line numbers."""
    d = detail_lines(lines).select("source", "line_number", "value", F.xxhash64("value").alias("_h"))
    candidates = (d.groupBy("source", "_h").agg(F.count(F.lit(1)).alias("_n"))
                  .where(F.col("_n") >= 2).select("source", "_h"))
    exact = (d.join(candidates, ["source", "_h"], "left_semi")
             .groupBy("source", "value")
             .agg(F.min("line_number").alias("first_line_number"),
                  F.count(F.lit(1)).alias("occurrences"),
                  F.sort_array(F.collect_list("line_number")).alias("line_numbers")))
    return exact.where(F.col("occurrences") >= 2).select("source", "first_line_number", "occurrences", "line_numbers")


def redelivered_files(lines: DataFrame) -> DataFrame:
    """Deliveries whose lines exactly repeat another delivery's, grouped with the group's first source.

    A fingerprint (line count and 128 bits of hashes over numbered lines) proposes groups; each
    member is then compared line by line with the group's first delivery, and only
    confirmed copies are reported. Only lines of candidate deliveries enter the comparison
    join; both sides are cut down by semi-joins against the (per-delivery, small) candidates.
    The fingerprints (one row per delivery) are checkpointed, so the lines are scanned once
    for them however often the plan refers to them.
    """
    checkpoint_root(lines.sparkSession)
    fp = lines.groupBy("source").agg(
        F.count(F.lit(1)).alias("_n"),
        F.bit_xor(F.xxhash64("line_number", "value")).alias("_h1"),
        F.bit_xor(F.xxhash64(F.lit("second"), "value", "line_number")).alias("_h2"),
    ).checkpoint()
    groups = fp.groupBy("_n", "_h1", "_h2").agg(F.min("source").alias("group_first"),
                                                 F.count(F.lit(1)).alias("_members"))
    members = (fp.join(groups.where(F.col("_members") >= 2), ["_n", "_h1", "_h2"])
               .select("source", "group_first", "_n"))
    others = members.where(F.col("source") != F.col("group_first"))
    mine = lines.join(others.select("source", "group_first"), "source")
    first_sources = others.select(F.col("group_first").alias("source")).distinct()
    first = (lines.join(first_sources, "source", "left_semi")
             .select(F.col("source").alias("group_first"), "line_number", F.col("value").alias("_first_value")))
    same = (mine.join(first, ["group_first", "line_number"])
            .where(F.col("value") == F.col("_first_value"))
            .groupBy("source").agg(F.count(F.lit(1)).alias("_same")))
    confirmed = others.join(same, "source").where(F.col("_same") == F.col("_n")).select("source", "group_first")
    firsts = confirmed.select(F.col("group_first").alias("source"), "group_first").distinct()
    rows = confirmed.unionByName(firsts)
    sizes = rows.groupBy("group_first").agg(F.count(F.lit(1)).alias("copies"))
    return rows.join(sizes, "group_first").select("source", "group_first", "copies")


def completeness_by_system(headers: DataFrame, listing: DataFrame, days_allowed: int = 2) -> DataFrame:
    """For each reporting system and week, whether its one expected delivery arrived, and in time.

    A delivery counts for the week (from Monday) in which its period ends; revisions and copies count
    as the same one. It is late from midnight ``days_allowed`` days after the Monday that follows the week.
    Every system has a row for each week between the earliest and the latest of any system.
    """
    ends = headers.select("source", "reporting_system", int_as_date("period_end").alias("end")).where("end is not null")
    arrived = stored(
        ends.join(listing.select("source", "modified_at"), "source")
        .groupBy("reporting_system", F.trunc("end", "week").alias("week")).agg(F.min("modified_at").alias("first_arrival")),
        "arrivals")
    first, last = arrived.agg(F.min("week"), F.max("week")).first()
    weeks = arrived.select("reporting_system").distinct().withColumn("week", F.explode(
        F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("interval 7 days"))))
    deadline = F.date_add("week", 7 + days_allowed).cast("timestamp")
    return weeks.join(arrived, ["reporting_system", "week"], "left").select(
        "reporting_system", "week", F.lit(1).cast("long").alias("expected"),
        F.col("first_arrival").isNotNull().cast("long").alias("received"),
        F.coalesce(F.col("first_arrival") >= deadline, F.lit(False)).cast("long").alias("late"),
        F.col("first_arrival").isNull().cast("long").alias("missing"), "first_arrival")


def field_profile(lines: DataFrame) -> DataFrame:
    """How well each delivery fills each detail field, next to all other deliveries.

    A value is filled if it is neither NULL nor blank, and unreadable if a number or date field has
    characters but no value. Numbers and dates are compared as decoded, texts trimmed. Rows are first
    counted by delivery, field and value, which combines before the shuffle, so neither a large delivery nor a
    common value falls to one task.
    """
    fields = [f for f in DETAIL.fields if f.names != ("RECORD_IDENTIFIER",)]
    typed = {f.names[0] for f in fields if f.rule in ("int", "amount", "date")}
    raw = tuple(Field((f"{f.names[0]} as text",), f.start, f.end) for f in fields if f.names[0] in typed)
    decoded = detail_records(lines, Layout(DETAIL.name, (*fields, *raw), DETAIL.min_length), keep=("source",))
    names = [name for f in fields for name in f.names]

    def entry(f: Field, name: str) -> Column:
        value = F.col(f"`{name}`")
        if f.rule == "amount":
            value = value + F.lit(0.0)  # -0 equals 0
        text = F.nullif(R.trimmed(value.cast("string")), F.lit(""))
        unreadable = value.isNull() & (R.trimmed(f"`{name} as text`") != "") if name in typed else F.lit(False)
        return F.struct(text.alias("value"), unreadable.alias("unreadable"))

    entries = F.array(*[entry(f, name) for f in fields for name in f.names])
    values = (decoded.select("source", F.posexplode(entries).alias("place", "entry"))
              .groupBy("source", "place", "entry.value", "entry.unreadable").agg(F.count("*").alias("rows")))
    filled = F.when(F.col("value").isNotNull(), F.col("rows")).otherwise(0)
    profile = stored(values.groupBy("source", "place").agg(
        F.sum("rows").alias("records"), F.sum(filled).alias("filled"),
        F.sum(F.when(F.col("unreadable"), F.col("rows")).otherwise(0)).alias("unreadable"),
        F.count("value").alias("distinct_values")), "field-profile")
    totals = profile.groupBy("place").agg(F.sum("records").alias("all_records"), F.sum("filled").alias("all_filled"))
    others = F.col("all_records") - F.col("records")
    return profile.join(totals, "place").select(
        "source", F.get(F.array(*map(F.lit, names)), "place").alias("field"), "records", "filled", "unreadable",
        "distinct_values", (F.col("filled") / F.col("records")).alias("filled_share"),
        F.when(others > 0, (F.col("all_filled") - F.col("filled")) / others).alias("others_share"))
