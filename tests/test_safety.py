"""Ranks of large tables, loads that fail, commits by a slow clock, and loads from a folder of files."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tarmac.functions import fields as R
from tarmac.operators.ranking import global_rank
from tarmac.plans import landing_load as LL
from tarmac.sources import tables as T

DETAIL = "2".ljust(638)
TRAILER = "Z0000000001"


def header(revision: str = "001") -> str:
    """A made-up header line with the given revision text."""
    return f"12026010120260131SYS1{revision}PROD202602011200V1    US001"


def landing(spark, files: dict[str, list[str]]):
    rows = [(source, i + 1, value) for source, values in files.items() for i, value in enumerate(values)]
    listing = [(source, 1, dt.datetime(2026, 1, 1)) for source in files]
    return (spark.createDataFrame(rows, "source string, line_number long, value string"),
            spark.createDataFrame(listing, "path string, bytes long, modified_at timestamp"))


@pytest.mark.parametrize("dense", [None, ["key"]])
def test_every_rank_is_given_once(spark, dense):
    rows = spark.range(100_000).select(F.hash("id").alias("key"), F.col("id").alias("other"), F.lit("x" * 20).alias("text"))
    rows = rows.dropDuplicates(["key"])
    ranked = global_rank(rows, [F.col("key").asc()], dense_on=dense)
    n = rows.count()
    assert ranked.agg(F.count("*"), F.countDistinct("rank"), F.min("rank"), F.max("rank")).first()[:] == (n, n, 1, n)
    steps = ranked.select("key", "rank").orderBy("rank").limit(2000).collect()
    assert [r.key for r in steps] == sorted(r.key for r in steps)


def test_failed_loads_leave_no_rows(spark, scratch, monkeypatch):
    good, bad = {"t/A/A": [header(), DETAIL, DETAIL, TRAILER]}, {"t/B/B": [header("bad"), DETAIL, TRAILER]}
    lines, files = landing(spark, good | bad)
    for _ in range(2):
        with pytest.raises(Exception, match="malformed integer"):
            LL.load_landing_incremental(spark, lines, files, scratch)
    lines, files = landing(spark, good | {"t/B/B": [header(), DETAIL, TRAILER]})
    with monkeypatch.context() as patch:
        patch.setattr(LL.L, "file_metadata", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            LL.load_landing_incremental(spark, lines, files, scratch)
    assert LL.load_landing_incremental(spark, lines, files, scratch).count() == 2
    assert LL.read_raw(spark, scratch, LL.DETAIL_TABLE).count() == 3
    before = sorted(os.listdir(os.path.join(scratch, LL.DETAIL_TABLE)))
    assert LL.load_landing_incremental(spark, lines, files, scratch).count() == 0
    assert sorted(os.listdir(os.path.join(scratch, LL.DETAIL_TABLE))) == before


@pytest.mark.parametrize(("rule", "text"), [(R.padded_int, "12345"), (R.padded_amount, "1.5"), (R.clock_time, "0930A"),
                                            (R.compact_date, "20260131")])
def test_a_final_carriage_return_is_not_accepted(spark, rule, text):
    row = spark.createDataFrame([(text, text + "\r")], "good string, bad string").select(rule("good"), rule("bad")).first()
    assert row[0] is not None and row[1] is None


def test_folder_load_equals_table_load(spark, scratch):
    files = {"t/A b/A b": [header(), DETAIL, "", TRAILER], "t/C/C": [], "t/C/C.tmp": [header(), DETAIL], "t/_SUCCESS": [],
             "t/D/D": ["", DETAIL] + [DETAIL] * 200 + ["2short", TRAILER, TRAILER]}
    for source, values in files.items():
        os.makedirs(os.path.dirname(f"{scratch}/in/{source}"), exist_ok=True)
        with open(f"{scratch}/in/{source}", "w", newline="") as file:
            file.writelines(value + "\n" for value in values)
    lines, listing = landing(spark, files)
    expected = LL.load_landing(spark, lines, listing, f"{scratch}/a").drop("GUID")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        LL.load_folder(spark, f"{scratch}/in", f"{scratch}/b")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert sorted(LL.rows_per_source(spark, f"{scratch}/b").collect()) == sorted(expected.collect())
