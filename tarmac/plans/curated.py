"""A curated coupon table kept current by merging deliveries, keyed by ticket and coupon.

Each merge writes only the latest row of the keys that it touches, as a folder of changes. Readers
take the newest complete version with the changes since, and keep the latest row per key; every few
merges that result becomes the next version. The order of
application is a total order stored with every row, so merging the same deliveries again
selects the same rows: re-applying is idempotent. The per-key reduction is an aggregation
(``max_by``) that combines map-side, so a hot key does not land whole in one task.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions import fields as R
from tarmac.session import path_exists

CURATED_COLUMNS = ["TICKET_ID", "COUPON_NUMBER", "source", "line_number", "TRANSACTION_CODE", "FARE_AMOUNT"]
KEY = ["TICKET_ID", "COUPON_NUMBER"]
VERSION, CHANGES = "version", "changes"
#: Merges after which the table is written anew as a whole, so that readers have few changes to apply.
MOST_CHANGES = 8


def latest_details(details: DataFrame, headers: DataFrame, *fields: str) -> DataFrame:
    """One row per ticket and coupon with the given fields of its latest detail, and ``_order``."""
    rows = application_order(details, headers, *fields)
    return rows.groupBy(*KEY).agg(F.max_by(F.struct(*fields, "_order"), "_order").alias("_r")).select(*KEY, "_r.*")


def application_order(details: DataFrame, headers: DataFrame, *fields: str) -> DataFrame:
    """Curated rows of the details, each with ``_order``: the position at which it is applied.

    Without ``fields`` they have the columns of the curated table.

    Deliveries apply by header period_end, revision, processing date and time, then source;
    deliveries without a header come first, by source. Within a delivery, later lines win.
    """
    h = headers.select("source", F.lit(1).alias("_has_header"), "period_end", "revision", "processing_date",
                       "processing_time")
    d = details.where(F.col("COUPON_NUMBER").isNotNull()).select(
        R.trimmed_code("TICKET_ID").alias("TICKET_ID"), "COUPON_NUMBER", "source", "line_number",
        *(fields or (R.trimmed_code("TRANSACTION_CODE").alias("TRANSACTION_CODE"), "FARE_AMOUNT")))
    joined = d.join(h, "source", "left")
    order = F.struct(F.coalesce("_has_header", F.lit(0)).alias("h"), "period_end", "revision", "processing_date",
                     "processing_time", "source", "line_number")
    return joined.select(*([*KEY, *fields] if fields else CURATED_COLUMNS), order.alias("_order"))


def _folders(spark: SparkSession, path: str) -> list[tuple[int, str]]:
    """Number and kind of the complete folders that make up the table: its newest full version and all later changes."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    found = []
    for status in fs.listStatus(hpath):
        m = re.fullmatch(f"({VERSION}|{CHANGES})=([0-9]+)", status.getPath().getName())
        if m and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append((int(m.group(2)), m.group(1)))
    full = max((number for number, kind in found if kind == VERSION), default=0)
    return sorted((number, kind) for number, kind in found if number >= full)


def _latest(rows: DataFrame) -> DataFrame:
    return (rows.groupBy(*KEY)
            .agg(F.max_by(F.struct(*[c for c in CURATED_COLUMNS if c not in KEY], "_order"), "_order").alias("_r"))
            .select(*KEY, "_r.*"))


def read_curated(spark: SparkSession, path: str, with_order: bool = False) -> DataFrame | None:
    """The table as of its last complete merge, or None when there is none."""
    folders = _folders(spark, path)
    if not folders:
        return None
    parts = [spark.read.parquet(f"{path.rstrip('/')}/{kind}={number}") for number, kind in folders]
    df = parts[0] if len(parts) == 1 else _latest(reduce(DataFrame.unionByName, parts))
    return df if with_order else df.select(*CURATED_COLUMNS)


def merge_coupons(spark: SparkSession, path: str, updates: DataFrame) -> DataFrame:
    """Merge ordered curated rows (from ``application_order``) into the table at ``path``; return the table."""
    folders = _folders(spark, path)
    number = _write(spark, _latest(updates), path, CHANGES, folders[-1][0] + 1 if folders else 1)
    if sum(kind == CHANGES for _, kind in folders) + 1 >= MOST_CHANGES:
        _write(spark, read_curated(spark, path, with_order=True), path, VERSION, number + 1)
    return read_curated(spark, path)


def _write(spark: SparkSession, rows: DataFrame, path: str, kind: str, number: int) -> int:
    """Write a folder under the first free number from ``number`` on; stopped merges leave some that never count."""
    while any(path_exists(spark, f"{path.rstrip('/')}/{k}={number}") for k in (VERSION, CHANGES)):
        number += 1
    rows.select(*CURATED_COLUMNS, "_order").write.mode("errorifexists").parquet(f"{path.rstrip('/')}/{kind}={number}")
    return number
