"""The landing load: deliveries into header, detail, trailer, quarantine and metadata tables.

One run handles every delivery at once as a distributed scan (no per-file loop), and reads
the line text twice in total:

1. classify all lines in one aggregation: full detail lines shrink to a count per delivery
   (combined map-side), every other line (line 1, trailers, short and dropped lines) is kept
   with its number of copies. The result is small and checkpointed; it yields the run
   summary and lets a short-line policy of ``raise`` fail before anything is written;
2. decode headers, trailers and quarantined lines from the classified remainder, then the details,
   which ``max_files_per_delivery`` may merge into fewer files (no shuffle);
3. write one metadata row per delivery, as the completion marker of its data.

An appending run writes to a new folder of its own, beside the tables, whose files join the raw tables at the
end, metadata last. A run that fails or is killed leaves the tables as they were, or is finished by the next
one; see ``raw_zone``.

Every row of a delivery carries the same GUID, derived from the run id and its path.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import landing as L
from tarmac.operators.layouts import DETAIL, DETAIL_TABLE_COLUMNS, HEADER, HEADER_TABLE_COLUMNS, TRAILER, \
    TRAILER_TABLE_COLUMNS
from tarmac.plans.raw_zone import DETAIL_TABLE, HEADER_TABLE, METADATA_TABLE, QUARANTINE_TABLE, STAGED, \
    TRAILER_TABLE, current, finish_loads, mark_complete, read_raw, table
from tarmac.session import checkpoint_root, delete_folder, path_exists, stored
from tarmac.sinks.files import write_raw
from tarmac.sources.text import list_files, read_lines

SUMMARY_COLUMNS = ["SOURCE", "GUID", "HEADER_ROWS", "DETAIL_ROWS", "TRAILER_ROWS", "QUARANTINED_ROWS"]


class ShortLineError(ValueError):
    """Raised when lines are too short for their layout and the policy is ``raise``."""


def _is_remainder() -> Column:
    """Lines the non-detail tables need: line 1, trailers and everything that is not a full detail."""
    return L.is_first_line() | L.is_trailer_line() | ~L.is_full_detail()


def classify_lines(lines: DataFrame) -> DataFrame:
    """One aggregation over all lines: source, line_number, value, copies, details.

    Rows with a ``line_number`` are the remainder lines (see ``_is_remainder``), one row per
    distinct line with its number of ``copies``. Full detail lines that are not remainder
    lines collapse into one row per delivery with NULL ``line_number`` and ``value``.
    ``details`` counts full detail lines in every row (a full-length line 1 is both).
    Partial aggregation runs before the shuffle, so only the remainder and one count per
    delivery and input partition cross the network, however large a delivery is.
    """
    keep = _is_remainder()
    return (lines.groupBy("source",
                          F.when(keep, F.col("line_number")).alias("line_number"),
                          F.when(keep, F.col("value")).alias("value"))
            .agg(F.count(F.lit(1)).alias("copies"), F.count_if(L.is_full_detail()).alias("details")))


def kind_counts(classified: DataFrame) -> DataFrame:
    """Rows each delivery contributes to each raw table (and to quarantine), from ``classify_lines``."""
    def copies_where(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col("copies"))), F.lit(0)).cast("long")
    return classified.groupBy("source").agg(
        copies_where(L.is_header_line()).alias("HEADER_ROWS"),
        F.sum("details").cast("long").alias("DETAIL_ROWS"),
        copies_where(L.is_trailer_line() & F.col("line_number").isNotNull()).alias("TRAILER_ROWS"),
        copies_where(L.quarantine_reason().isNotNull()).alias("QUARANTINED_ROWS"),
    )


def remainder_lines(classified: DataFrame) -> DataFrame:
    """The remainder lines of ``classify_lines`` as lines again, each repeated by its copies."""
    return (classified.where(F.col("line_number").isNotNull())
            .select("source", "line_number", "value", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("_copy"))
            .drop("_copy"))


def load_landing(spark: SparkSession, lines: DataFrame, files: DataFrame, raw_dir: str, load_id: str | None = None,
                 mode: str = "append", created: datetime | None = None, short_lines: str = "quarantine",
                 max_files_per_delivery: int | None = None, only: DataFrame | None = None,
                 part: str = "", **audit) -> DataFrame:
    """Load deliveries into the raw tables under ``raw_dir`` and return one summary row per delivery.

    ``lines`` are landing lines (source, line_number, value) and ``files`` the landing listing
    (path, bytes, modified_at). ``only``, when given, is a DataFrame of ``source`` values to
    restrict the run to. ``part`` names a sub-folder of every table to write to. ``audit`` takes the metadata attributes PROVIDER, SUBJECT and so on
    as lower-case keyword arguments.
    """
    if short_lines not in ("quarantine", "raise"):
        raise ValueError("short_lines must be 'quarantine' or 'raise'")
    checkpoint_root(spark)
    finish_loads(spark, raw_dir)
    raw_dir = current(spark, raw_dir)
    load_id = load_id or L.new_load_id()
    created = created or datetime.now(timezone.utc)
    listing = L.deliveries(files)
    if only is not None:
        listing = listing.join(only.select("source").distinct(), "source", "left_semi")
    # Written first, so that Spark sees how few rows these are and leaves the text where it is.
    listing = stored(listing, "listing")
    dlines = lines.where(L.is_delivery_path("source")).join(listing.select("source"), "source", "left_semi")

    classified = classify_lines(dlines).checkpoint()
    counts = kind_counts(classified).checkpoint()
    totals = counts.agg(F.coalesce(F.sum("QUARANTINED_ROWS"), F.lit(0)).alias("q"),
                        F.count_if(F.col("DETAIL_ROWS") > 0).alias("d")).first()
    if short_lines == "raise" and totals["q"] > 0:
        raise ShortLineError(f"{totals['q']} lines are shorter than their record layout")

    guid = L.guid(load_id, "source")
    staging = f"{raw_dir}/{STAGED}{uuid.uuid4().hex}" if mode == "append" else raw_dir

    def write(df: DataFrame, name: str, **options) -> None:
        write_raw(df, table(staging, name, part), mode, **options)

    rest = remainder_lines(classified)
    headers = L.header_records(rest, HEADER).withColumn("GUID", guid)
    write(headers.select(*HEADER_TABLE_COLUMNS), HEADER_TABLE)
    trailers = L.trailer_records(rest, TRAILER).withColumn("GUID", guid)
    write(trailers.select(*TRAILER_TABLE_COLUMNS), TRAILER_TABLE)
    quarantine = L.quarantined_lines(rest).select(
        guid.alias("GUID"), "source", "line_number", F.col("kind").alias("reason"), "length", "value")
    write(quarantine, QUARANTINE_TABLE)
    details = L.detail_records(dlines, DETAIL, keep=("source",)).withColumn("GUID", guid)
    write(details.select(*DETAIL_TABLE_COLUMNS), DETAIL_TABLE,
          max_files=max_files_per_delivery and max_files_per_delivery * max(1, totals["d"]))
    write(L.file_metadata(listing, load_id, created, **audit), METADATA_TABLE)
    if staging != raw_dir:
        mark_complete(spark, staging)
        finish_loads(spark, raw_dir)
        delete_folder(spark, staging)

    return (listing.select("source").join(counts, "source", "left")
            .select(F.col("source").alias("SOURCE"), guid.alias("GUID"),
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in SUMMARY_COLUMNS[2:]]))


def loaded_sources(spark: SparkSession, raw_dir: str, history: DataFrame | None = None) -> DataFrame:
    """Sources recorded in the raw metadata table (if it exists) and in an optional history table."""
    parts = []
    finish_loads(spark, raw_dir)
    meta = table(current(spark, raw_dir), METADATA_TABLE)
    if path_exists(spark, meta):
        parts.append(spark.read.parquet(meta).select(F.col("SOURCE").alias("source")))
    if history is not None:
        parts.append(history.select(F.col("SOURCE").alias("source")))
    if not parts:
        return spark.createDataFrame([], "source string")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def load_landing_incremental(spark: SparkSession, lines: DataFrame, files: DataFrame, raw_dir: str,
                             history: DataFrame | None = None, **kwargs) -> DataFrame:
    """Load only deliveries without a metadata row yet (in ``raw_dir`` or in ``history``).

    A delivery counts as loaded only once its metadata row exists, so a run that stopped
    before writing metadata loads that delivery again; a rerun after success writes nothing.
    """
    pending = stored(L.deliveries(files).join(loaded_sources(spark, raw_dir, history), "source", "left_anti")
                     .select("source"), "pending")
    if pending.isEmpty():
        return spark.createDataFrame([], "SOURCE string, GUID string, " + ", ".join(f"{c} long" for c in SUMMARY_COLUMNS[2:]))
    return load_landing(spark, lines, files, raw_dir, only=pending, **kwargs)


def load_folder(spark: SparkSession, root: str, raw_dir: str, **options) -> DataFrame:
    """Load every delivery ``X/X`` of a landing folder of text files; see ``load_landing`` for the result.

    Other files are listed, but not read.
    """
    return load_landing(spark, read_lines(spark, root), list_files(spark, root), raw_dir, **options)


def rows_per_source(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows of each delivery in every raw table, read back: SOURCE, HEADER_ROWS, DETAIL_ROWS and so on."""
    found = read_raw(spark, raw_dir, METADATA_TABLE).select("GUID", "SOURCE")
    for name, column in ((HEADER_TABLE, "HEADER_ROWS"), (DETAIL_TABLE, "DETAIL_ROWS"), (TRAILER_TABLE, "TRAILER_ROWS"),
                         (QUARANTINE_TABLE, "QUARANTINED_ROWS")):
        found = found.join(read_raw(spark, raw_dir, name).groupBy("GUID").agg(F.count("*").alias(column)), "GUID", "left")
    return found.groupBy("SOURCE").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in SUMMARY_COLUMNS[2:]])


def detail_rows_per_source(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Detail rows of every loaded delivery read back from the raw tables: SOURCE, DETAIL_ROWS, 0 if none.

    Only the GUID column of the detail table is read; the metadata table maps it to a path.
    """
    per_guid = read_raw(spark, raw_dir, DETAIL_TABLE).groupBy("GUID").agg(F.count(F.lit(1)).alias("DETAIL_ROWS"))
    meta = read_raw(spark, raw_dir, METADATA_TABLE).select("GUID", "SOURCE")
    return meta.join(per_guid, "GUID", "left").groupBy("SOURCE").agg(
        F.coalesce(F.sum("DETAIL_ROWS"), F.lit(0)).alias("DETAIL_ROWS"))
