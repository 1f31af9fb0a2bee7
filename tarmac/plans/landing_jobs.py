"""Landing jobs that write tables, run against a folder of input tables.

Output folders are fresh sub-folders of the session's shared checkpoint folder.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.pseudonyms import token
from tarmac.operators import landing as L
from tarmac.plans import curated as C
from tarmac.plans import landing_load as LL
from tarmac.plans import period_estimates, sales_mart
from tarmac.plans.landing_reports import details, latest_coupons
from tarmac.session import count_files, work_dir
from tarmac.sinks.files import write_raw
from tarmac.sources import tables as T


class FileCapError(RuntimeError):
    """Raised when a capped write produced more files than allowed."""


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return T.landing_lines(spark, tables_dir), T.landing_files(spark, tables_dir)


def landing_load(spark: SparkSession, tables_dir: str, raw_dir: str | None = None,
                 load_id: str | None = None) -> DataFrame:
    lines, files = _inputs(spark, tables_dir)
    return LL.load_landing(spark, lines, files, raw_dir or work_dir(spark, "raw"), load_id=load_id)


def landing_load_incremental(spark: SparkSession, tables_dir: str, raw_dir: str | None = None) -> DataFrame:
    """Load deliveries that neither the given load history nor this raw folder has recorded."""
    lines, files = _inputs(spark, tables_dir)
    history = T.load_audit(spark, tables_dir)
    return LL.load_landing_incremental(spark, lines, files, raw_dir or work_dir(spark, "raw"), history=history)


def raw_append_twice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the same landing zone twice into one raw folder; report rows per delivery."""
    lines, files = _inputs(spark, tables_dir)
    raw_dir = work_dir(spark, "raw")
    for _ in range(2):
        LL.load_landing(spark, lines, files, raw_dir, mode="append")
    meta = LL.read_raw(spark, raw_dir, LL.METADATA_TABLE)
    per_meta = meta.groupBy("SOURCE").agg(F.count(F.lit(1)).alias("loads"), F.countDistinct("GUID").alias("guids"))
    details = LL.detail_rows_per_source(spark, raw_dir)
    return (per_meta.join(details, "SOURCE", "left")
            .select("SOURCE", "loads", "guids", F.coalesce("DETAIL_ROWS", F.lit(0)).cast("long").alias("detail_rows")))


def capped_detail_write(spark: SparkSession, tables_dir: str, max_files_per_delivery: int = 4) -> DataFrame:
    """Load with at most ``max_files_per_delivery`` detail files per delivery on average; read back counts."""
    lines, files = _inputs(spark, tables_dir)
    raw_dir = work_dir(spark, "raw")
    summary = LL.load_landing(spark, lines, files, raw_dir, max_files_per_delivery=max_files_per_delivery)
    with_details = summary.where(F.col("DETAIL_ROWS") > 0).count()
    written = count_files(spark, LL.table(raw_dir, LL.DETAIL_TABLE), ".parquet")
    if written > max_files_per_delivery * max(1, with_details):
        raise FileCapError(f"{written} detail files for {with_details} deliveries")
    return LL.detail_rows_per_source(spark, raw_dir).select("SOURCE", F.col("DETAIL_ROWS").cast("long"))


def detail_partitioned_write(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write all details partitioned by processing period, then count rows per period from the folder."""
    lines, files = _inputs(spark, tables_dir)
    out_dir = out_dir or work_dir(spark, "details_by_period")
    dl = L.delivery_lines(lines, files)
    details = L.detail_records(dl, keep=("source", "line_number"))
    # A period's rows go to a few tasks, so it gets a few files and not one from every task.
    details = details.repartition("PROCESSING_PERIOD_ENDING_DATE", F.pmod(F.xxhash64("source", "line_number"), F.lit(8)))
    write_raw(details, out_dir, mode="errorifexists", partition_by=["PROCESSING_PERIOD_ENDING_DATE"])
    back = spark.read.parquet(out_dir)
    return back.groupBy(F.col("PROCESSING_PERIOD_ENDING_DATE").cast("date").alias("period")).agg(
        F.count(F.lit(1)).alias("rows"))


#: Detail columns that repeat a ticket or booking number, which an export for analysts leaves out.
IDENTIFYING = ("TICKET_ID", "ORIGINAL_TICKET_ID", "PNR_REFERENCE", "PRIMARY_TKT_DOCUMENT_NUMBER", "TICKET_DOCUMENT_NUMBER",
               "ORIG_ISSUE_INFO_TKT1", "ORIG_ISSUE_INFO_TKT2")


def pseudonymous_detail_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                               secret: bytes | None = None) -> DataFrame:
    """Write all details with tokens in place of ticket and booking numbers; return their keys, tokens and fares.

    Tickets join to the originals that they replace by their tokens. Exports with the same ``secret`` join
    too; without one, a new secret is drawn and forgotten, and nobody can make the tokens again.
    """
    secret, out_dir = secret or secrets.token_bytes(32), out_dir or work_dir(spark, "details_for_analysts")
    rows = L.detail_records(L.delivery_lines(*_inputs(spark, tables_dir)))
    tokens = {"ticket": token("TICKET_ID", secret, "ticket"), "original_ticket": token("ORIGINAL_TICKET_ID", secret, "ticket"),
              "booking": token("PNR_REFERENCE", secret, "booking")}
    rest = [c for c in rows.columns if c not in ("source", "line_number", *IDENTIFYING)]
    write_raw(rows.select("source", "line_number", *[c.alias(name) for name, c in tokens.items()], *rest), out_dir,
              "errorifexists")
    return spark.read.parquet(out_dir).select("source", "line_number", *tokens, "FARE_AMOUNT")


def coupon_sales_mart(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the sales mart of all deliveries and return its facts joined to all dimensions."""
    out_dir = out_dir or work_dir(spark, "sales_mart")
    sales_mart.build(latest_coupons(spark, tables_dir, *sales_mart.FIELDS), out_dir)
    return sales_mart.read(spark, out_dir)


def period_ticket_estimates(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Summarise all new deliveries, then answer every carrier's spans of months from the summaries."""
    path = path or work_dir(spark, "period_summaries")
    period_estimates.add(details(spark, tables_dir, *period_estimates.FIELDS), path)
    return period_estimates.spans(spark, path)


def curated_coupon_upsert(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Merge all deliveries into a curated coupon table, then merge them again (a no-op); return the table."""
    lines, files = _inputs(spark, tables_dir)
    path = path or work_dir(spark, "curated_coupons")
    dl = L.delivery_lines(lines, files)
    updates = C.application_order(L.detail_records(dl), L.header_ints(dl))
    C.merge_coupons(spark, path, updates)
    return C.merge_coupons(spark, path, updates)
