"""Landing-zone records: deliveries, their lines by kind, lineage ids and decoded records.

A delivery is the file ``X/X`` of a folder ``X``; other files in the folder (control
files, markers, partial uploads) are not deliveries. Lines are rows
``(source, line_number, value)``, with ``line_number`` the 1-based position in the file.
All operators here are narrow or aggregate with map-side combining, so a delivery holding
a large share of all lines never lands whole in one task.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions import fields as R
from tarmac.operators.layouts import DETAIL, HEADER, TRAILER, Layout, decode
from tarmac.session import stored

DETAIL_TAG = "2"
TRAILER_TAG = "Z"


# --- deliveries -------------------------------------------------------------------------

def is_delivery_path(path: Column | str) -> Column:
    """True when the last two '/'-separated segments of a path are equal (exact, case-sensitive)."""
    path = F.col(path) if isinstance(path, str) else path
    parts = F.split(path, "/")
    return F.coalesce((F.size(parts) >= 2) & (F.element_at(parts, -1) == F.element_at(parts, -2)), F.lit(False))


def deliveries(files: DataFrame) -> DataFrame:
    """Deliveries of a landing listing ``(path, bytes, modified_at)``: source, delivery, bytes, modified_at."""
    return (files.where(is_delivery_path("path"))
            .select(F.col("path").alias("source"),
                    F.element_at(F.split("path", "/"), -1).alias("delivery"),
                    "bytes", "modified_at"))


def delivery_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Lines that belong to deliveries; lines of other files are left out.

    The path predicate runs first (it prunes most non-delivery files without a join) and a
    semi-join against the listing keeps exactly the listed deliveries. The listing holds one
    row per file, so Spark broadcasts it when its measured size is under the broadcast limit.
    """
    listed = deliveries(files).select("source")
    return lines.where(is_delivery_path("source")).join(listed, "source", "left_semi")


# --- line kinds -------------------------------------------------------------------------

def starts_with(tag: str, value: str = "value") -> Column:
    return F.coalesce(F.col(value).startswith(tag), F.lit(False))


def is_detail_line(value: str = "value") -> Column:
    return starts_with(DETAIL_TAG, value)


def is_trailer_line(value: str = "value") -> Column:
    return starts_with(TRAILER_TAG, value)


def is_first_line() -> Column:
    return F.col("line_number") == 1


def is_header_line(min_length: int = HEADER.min_length) -> Column:
    """Line 1, non-blank (U+00A0 is not blank) and long enough for the header layout."""
    return is_first_line() & R.not_blank("value") & (F.length("value") >= min_length)


def is_full_detail(min_length: int = DETAIL.min_length) -> Column:
    return is_detail_line() & (F.length("value") >= min_length)


def detail_lines(lines: DataFrame) -> DataFrame:
    """Every line whose first character is '2', at any position and of any length."""
    return lines.where(is_detail_line())


def trailer_lines(lines: DataFrame) -> DataFrame:
    """Every line whose first character is upper-case 'Z', wherever it is."""
    return lines.where(is_trailer_line())


def first_lines(lines: DataFrame) -> DataFrame:
    """The physical first line of each delivery with lines: source, first_line (tag not checked).

    The lowest line numbers are found first, so that only those lines' text is moved.
    """
    lowest = stored(lines.groupBy("source").agg(F.min("line_number").alias("line_number")), "first-lines")
    return lines.join(lowest, ["source", "line_number"]).select(
        "source", F.col("value").alias("first_line")).dropDuplicates(["source"])


def quarantine_reason() -> Column:
    """'header' for a non-blank line 1 under 51 characters, 'detail' for a '2' line under 638."""
    header_short = is_first_line() & R.not_blank("value") & (F.length("value") < HEADER.min_length)
    detail_short = is_detail_line() & (F.length("value") < DETAIL.min_length)
    return F.when(header_short, F.lit("header")).when(detail_short, F.lit("detail"))


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Lines too short for their layout: source, line_number, kind, length, value."""
    return (lines.withColumn("kind", quarantine_reason())
            .where(F.col("kind").isNotNull())
            .select("source", "line_number", "kind", F.length("value").alias("length"), "value"))


def dropped_lines(lines: DataFrame) -> DataFrame:
    """Lines a load skips silently: later lines that are neither details nor trailers, and a blank line 1."""
    later_other = (F.col("line_number") > 1) & ~is_detail_line() & ~is_trailer_line()
    blank_first = is_first_line() & R.is_blank("value")
    reason = (F.when(F.length("value") == 0, F.lit("empty"))
              .when(R.is_blank("value"), F.lit("blank")).otherwise(F.lit("other")))
    return lines.where(later_other | blank_first).select("source", "line_number", "value", reason.alias("reason"))


def line_kind_counts(lines: DataFrame, delivery_list: DataFrame) -> DataFrame:
    """Count each delivery's lines by kind; empty deliveries get zeros."""
    length = F.length("value")
    detail = is_detail_line()
    counts = lines.groupBy("source").agg(
        F.count(F.lit(1)).alias("lines"),
        F.max(F.when(is_first_line() & R.not_blank("value"), 1).otherwise(0)).cast("int").alias("header"),
        F.count_if(detail & (length >= DETAIL.min_length)).alias("details"),
        F.count_if(detail & (length < DETAIL.min_length)).alias("short_details"),
        F.count_if(detail & (length > DETAIL.min_length)).alias("long_details"),
        F.count_if(is_trailer_line()).alias("trailers"),
        F.count_if((F.col("line_number") > 1) & ~detail & ~is_trailer_line()).alias("dropped"),
    )
    out = delivery_list.select("source").join(counts, "source", "left")
    zero = {c: 0 for c in ["lines", "header", "details", "short_details", "long_details", "trailers", "dropped"]}
    return out.fillna(zero).select("source", "lines", F.col("header").cast("int").alias("header"), "details",
                                   "short_details", "long_details", "trailers", "dropped")


# --- lineage ----------------------------------------------------------------------------

def new_load_id() -> str:
    """A fresh run id, used when the caller does not name the run."""
    return f"load-{uuid.uuid4()}"


def guid(load_id: str | Column, source: Column | str = "source") -> Column:
    """Lineage id of one delivery in one run: an MD5 of run id and path, shaped 8-4-4-4-12.

    It depends only on the run id and the delivery, so every task that recomputes it
    (including retries after a lost executor) produces the same value.
    """
    load_id = F.lit(load_id) if isinstance(load_id, str) else load_id
    source = F.col(source) if isinstance(source, str) else source
    h = F.md5(F.concat_ws("\u0001", load_id, source))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def with_guid(df: DataFrame, load_id: str, source: str = "source") -> DataFrame:
    return df.withColumn("GUID", guid(load_id, source))


def file_metadata(delivery_list: DataFrame, load_id: str, created, provider: str | None = None,
                  subject: str | None = None, created_by: str | None = None,
                  created_by_srce_appl_id: str | None = None,
                  content_format_version: str | None = None) -> DataFrame:
    """One audit row per delivery and run, in the nine-column metadata layout."""
    def s(v):
        return F.lit(v).cast("string")
    created_col = created if isinstance(created, Column) else F.lit(created).cast("timestamp")
    return delivery_list.select(
        guid(load_id, "source").alias("GUID"),
        s(load_id).alias("TRANS_ID"),
        s(provider).alias("PROVIDER"),
        s(subject).alias("SUBJECT"),
        F.col("source").alias("SOURCE"),
        created_col.alias("DATE_CREATED"),
        s(created_by).alias("CREATED_BY"),
        s(created_by_srce_appl_id).alias("CREATED_BY_SRCE_APPL_ID"),
        s(content_format_version).alias("CONTENT_FORMAT_VERSION"),
    )


# --- decoded records --------------------------------------------------------------------

def _decode(lines: DataFrame, layout: Layout, keep: tuple[str, ...]) -> DataFrame:
    return decode(lines, layout, keep, "value")


def detail_records(lines: DataFrame, layout: Layout = DETAIL, keep: tuple[str, ...] = ("source", "line_number")) -> DataFrame:
    """Decode every detail line ('2' and at least 638 characters) into the detail columns."""
    return _decode(lines.where(is_full_detail(layout.min_length)), layout, keep)


def header_records(lines: DataFrame, layout: Layout = HEADER, keep: tuple[str, ...] = ("source",)) -> DataFrame:
    """Decode each delivery's line 1 when non-blank and long enough; malformed integers fail the query."""
    return _decode(lines.where(is_header_line(layout.min_length)), layout, keep)


def trailer_records(lines: DataFrame, layout: Layout = TRAILER, keep: tuple[str, ...] = ("source", "line_number")) -> DataFrame:
    """Decode every trailer line; the record count is stored as read, never checked."""
    return _decode(lines.where(is_trailer_line()), layout, keep)


def header_ints(lines: DataFrame) -> DataFrame:
    """Reporting system and the strict integer fields of each header, under short names."""
    h = header_records(lines, HEADER.select([
        "REPORTING_SYSTEM_IDENTIFIER", "SYSTEM_PROVIDER_RPTG_PERIOD_START_DATE",
        "SYSTEM_PROVIDER_RPTG_PERIOD_ENDING_DATE", "REVISION_NUMBER", "PROCESSING_DATE", "PROCESSING_TIME"]))
    return h.select(
        "source",
        F.col("REPORTING_SYSTEM_IDENTIFIER").alias("reporting_system"),
        F.col("SYSTEM_PROVIDER_RPTG_PERIOD_START_DATE").alias("period_start"),
        F.col("SYSTEM_PROVIDER_RPTG_PERIOD_ENDING_DATE").alias("period_end"),
        F.col("REVISION_NUMBER").alias("revision"),
        F.col("PROCESSING_DATE").alias("processing_date"),
        F.col("PROCESSING_TIME").alias("processing_time"),
    )


def int_as_date(c: Column | str) -> Column:
    """An integer ``yyyyMMdd`` as a date (NULL when impossible)."""
    c = F.col(c) if isinstance(c, str) else c
    return R.compact_date(F.lpad(c.cast("string"), 8, "0"))
