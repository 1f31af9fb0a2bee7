"""Streaming jobs: final results equal the batch results, and a restart repeats and loses nothing."""

import datetime as dt
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from tarmac.operators import landing as L
from tarmac.plans import landing_load as LL
from tarmac.streaming.landing import landing_stream


def _split_log(spark, tables, folder, pieces=4):
    """Copy the log into several files, each holding the next stretch of offsets of every partition."""
    log = spark.read.parquet(f"{tables}/message_log.parquet")
    parts = log.withColumn("_piece", F.ntile(pieces).over(Window.partitionBy("topic", "partition").orderBy("offset")))
    paths = []
    for i in range(1, pieces + 1):
        path = os.path.join(folder, f"piece{i}")
        parts.where(F.col("_piece") == i).drop("_piece").coalesce(1).write.parquet(path)
        paths.append(path)
    return log, paths


def _feed(paths, folder, upto):
    os.makedirs(folder, exist_ok=True)
    for i, path in enumerate(paths[:upto]):
        for f in os.listdir(path):
            target = os.path.join(folder, f"{i}-{f}")
            if f.endswith(".parquet") and not os.path.exists(target):
                os.link(os.path.join(path, f), target)


def test_landing_stream_restart_equals_a_batch_load(spark, scratch):
    # Both lines are made up for the test.
    head, detail = "12026010120260131SYS1001PROD202602011200V1    US001", "2".ljust(638)
    root, raw = os.path.join(scratch, "in"), os.path.join(scratch, "raw")
    for n, name in enumerate(("A", "B b", "C")):
        os.makedirs(os.path.join(root, name))
        with open(os.path.join(root, name, name), "w") as file:
            file.write("\n".join([head, *[detail] * n, "2short", "Z0000000001"]) + "\n")
        if n:  # the first run finds two deliveries, the second one more, the third none
            landing_stream(spark, root, raw, os.path.join(scratch, "ck"), max_files_per_trigger=1)
    landing_stream(spark, root, raw, os.path.join(scratch, "ck"))
    LL.load_folder(spark, root, os.path.join(scratch, "batch"))
    expected = LL.rows_per_source(spark, os.path.join(scratch, "batch"))
    assert sorted(LL.rows_per_source(spark, raw).collect()) == sorted(expected.collect())
    assert sorted(r.DETAIL_ROWS for r in expected.collect()) == [0, 1, 2]


def test_landing_stream_sends_its_listing_to_the_text(spark, scratch, monkeypatch):
    root, joins = os.path.join(scratch, "in"), []
    os.makedirs(os.path.join(root, "A"))
    with open(os.path.join(root, "A", "A"), "w") as file:
        file.writelines(f"2 line {n} made up for the test\n" for n in range(20_000))

    def load(session, lines, files, *args, **options):
        listing = files.select(files["path"].alias("source")).checkpoint()
        joins.append(lines.join(listing, "source", "left_semi")._jdf.queryExecution().sparkPlan().toString())

    monkeypatch.setattr(LL, "load_landing", load)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    try:
        landing_stream(spark, root, os.path.join(scratch, "raw"), os.path.join(scratch, "ck"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert len(joins) == 1 and "SortMergeJoin" not in joins[0] and "BroadcastHashJoin" in joins[0]


def test_landing_stream_lists_a_batch_without_reading_its_lines_again(spark, scratch, monkeypatch):
    root, listings = os.path.join(scratch, "in"), []
    for path in ("A/A", "A/A.ctl", "B/B"):
        os.makedirs(os.path.join(root, path[0]), exist_ok=True)
        with open(os.path.join(root, path), "w") as file:
            file.write("Z\n" * (path != "B/B"))
    monkeypatch.setattr(LL, "load_landing", lambda session, lines, files, *args, **options: listings.append(
        ([r.source for r in L.deliveries(files).collect()], files.inputFiles())))
    landing_stream(spark, root, os.path.join(scratch, "raw"), os.path.join(scratch, "ck"))
    [(sources, read)] = listings
    assert sources == ["A/A"] and read and all("text-splits" in path for path in read)
