"""Physical plans: decoding stays in generated code, filters reach the scan, no needless shuffles."""

import os

from pyspark.sql import functions as F

from tarmac.operators import landing as L
from tarmac.operators.layouts import DETAIL
from tarmac.plans import landing_load as LL
from tarmac.plans import landing_reports as LR
from tarmac.sources import tables as T
from tarmac.sources.text import read_lines


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_detail_decode_has_no_python_and_no_shuffle(spark, tables):
    lines = T.read_table(spark, tables, T.LANDING_LINES)
    decoded = L.detail_records(lines)
    plan = _plan(decoded)
    assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan
    assert "Exchange" not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_column_pruning_reaches_the_scan(spark, tables):
    df = LR.delivery_fare_totals(spark, tables)
    plan = _plan(df)
    assert "ReadSchema: struct<source:string,value:string>" in plan
    assert "line_number" not in plan.split("ReadSchema: struct<source:string")[1].split(">")[0]


def test_header_filter_is_pushed_to_the_scan(spark, tables):
    h = L.header_records(T.landing_lines(spark, tables))
    pushed = _plan(h).split("PushedFilters: [")[1].split("]")[0]
    assert "EqualTo(line_number,1)" in pushed


def test_unused_detail_fields_leave_the_plan(spark, tables):
    lines = T.landing_lines(spark, tables)
    narrow = L.detail_records(lines).select("FARE_AMOUNT")
    plan = narrow._jdf.queryExecution().optimizedPlan().toString()
    assert "TICKET_ID" not in plan and "FLIGHT_DATE" not in plan
    assert len(DETAIL.column_names) == 80


def test_numbering_lines_leaves_their_text_in_place(spark, scratch):
    spark.range(20_000).select(F.lit("x" * 100)).coalesce(1).write.text(f"{scratch}/in")
    settings = {"spark.sql.files.maxPartitionBytes": "200000", "spark.sql.autoBroadcastJoinThreshold": "100000"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        lines = read_lines(spark, f"{scratch}/in", deliveries_only=False)
        assert sorted(r[0] for r in lines.select("line_number").collect()) == list(range(1, 20_001))
        plan = _plan(lines)
        assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan and "SortMergeJoin" not in plan
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_loading_a_folder_leaves_its_text_in_place(spark, scratch, monkeypatch):
    """Choosing the listed deliveries moves no lines, and paths are worked out for each split, not for each line."""
    os.makedirs(f"{scratch}/in/X")
    with open(f"{scratch}/in/X/X", "w") as file:
        file.writelines("Z\n" for _ in range(1000))
    plans, classify = [], LL.classify_lines
    monkeypatch.setattr(LL, "classify_lines", lambda lines: plans.append(lines._jdf.queryExecution().sparkPlan().toString()) or classify(lines))
    assert [r.TRAILER_ROWS for r in LL.load_folder(spark, f"{scratch}/in", f"{scratch}/raw").collect()] == [1000]
    assert "SortMergeJoin" not in plans[0] and "BroadcastHashJoin" in plans[0]
    assert "UrlCodec" not in plans[0]


def test_only_deliveries_are_read_from_a_folder_named_like_its_file(spark, scratch):
    names = ["in/in", "in/a b+c%20/a b+c%20", "in/é (2)/é (2)", "in/é (2)/other"]
    for path in names:
        os.makedirs(os.path.dirname(f"{scratch}/{path}"), exist_ok=True)
        with open(f"{scratch}/{path}", "w") as file:
            file.write("1\n")
    assert sorted(r.source for r in read_lines(spark, f"{scratch}/in").collect()) == ["a b+c%20/a b+c%20", "é (2)/é (2)"]
