"""Ledgers registered as SQL views give the same latest rows as the DataFrame operators."""

import datetime as dt

from tarmac.operators import ledger as G
from tarmac.sources import tables as T


def test_sql_latest_rows_match_dataframe_version(spark, data_root):
    for scale in ("sf0.01", "odd"):
        folder = f"{data_root}/{scale}"
        committed, target = T.committed_offsets(spark, folder), T.target_offsets(spark, folder)
        views = G.register_ledgers(committed, target, ("ledger_c_test", "ledger_t_test"))
        for view, df in zip(views, (committed, target)):
            sql_rows = sorted(map(tuple, G.latest_rows_sql(spark, view).collect()))
            df_rows = sorted(map(tuple, G.latest_rows(df).select("topic", "partitions", "offset", "ts").collect()))
            assert sql_rows == df_rows


def test_sql_latest_rows_keep_ties_and_skip_null(spark):
    ts = dt.datetime(2026, 1, 2, tzinfo=dt.timezone.utc)
    rows = [("a", 0, 5, ts), ("b", 1, 9, ts), ("a", 0, 3, ts - dt.timedelta(hours=1)), ("a", 0, 99, None)]
    ledger = spark.createDataFrame(rows, "topic string, partitions int, offset long, ts timestamp")
    G.register_ledgers(ledger, ledger, ("ledger_ties_c", "ledger_ties_t"))
    got = sorted((r.topic, r.offset) for r in G.latest_rows_sql(spark, "ledger_ties_c").collect())
    assert got == [("a", 5), ("b", 9)]
