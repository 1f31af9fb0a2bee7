"""Landing jobs that write tables: round trips, appends, caps, partitions, incremental runs and merges."""

import os

import pytest
from pyspark.sql import functions as F

from tarmac.operators import landing as L
from tarmac.plans import curated as C
from tarmac.plans import landing_jobs as J
from tarmac.plans import landing_load as LL
from tarmac.plans import landing_reports as LR
from tarmac.session import count_files
from tarmac.sources import tables as T


@pytest.fixture(scope="module")
def loaded(spark, tables, tmp_path_factory):
    raw = str(tmp_path_factory.mktemp("raw"))
    summary = LL.load_landing(spark, T.landing_lines(spark, tables), T.landing_files(spark, tables), raw,
                              load_id="run-test").collect()
    return raw, {r.SOURCE: r for r in summary}


def test_four_tables_round_trip(spark, tables, loaded):
    raw, summary = loaded
    header = LL.read_raw(spark, raw, LL.HEADER_TABLE)
    detail = LL.read_raw(spark, raw, LL.DETAIL_TABLE)
    trailer = LL.read_raw(spark, raw, LL.TRAILER_TABLE)
    meta = LL.read_raw(spark, raw, LL.METADATA_TABLE)
    assert (len(header.columns), len(detail.columns), len(trailer.columns), len(meta.columns)) == (14, 81, 4, 9)
    expected = {r.source: r for r in LR.delivery_line_kinds(spark, tables).collect()}
    assert set(summary) == set(expected)
    for source, row in summary.items():
        assert row.DETAIL_ROWS == expected[source].details
        assert row.TRAILER_ROWS == expected[source].trailers
    guid_of = {r.SOURCE: r.GUID for r in meta.collect()}
    per_guid = {r.GUID: r.n for r in detail.groupBy("GUID").agg(F.count(F.lit(1)).alias("n")).collect()}
    for source, row in summary.items():
        assert row.GUID == guid_of[source]
        assert per_guid.get(row.GUID, 0) == row.DETAIL_ROWS
    assert detail.count() == LR.details(spark, tables).count()
    assert set(r.GUID for r in header.select("GUID").collect()) <= set(guid_of.values())


def test_quarantine_policy_raise(spark, tables, scratch):
    lines, files = T.landing_lines(spark, tables), T.landing_files(spark, tables)
    with pytest.raises(LL.ShortLineError):
        LL.load_landing(spark, lines, files, scratch, short_lines="raise")
    assert not os.path.exists(os.path.join(scratch, LL.METADATA_TABLE))
    assert not os.path.exists(os.path.join(scratch, LL.DETAIL_TABLE))


def test_append_twice_doubles_rows(spark, tables):
    rows = {r.SOURCE: r for r in J.raw_append_twice(spark, tables).collect()}
    details = {r.source: r.details for r in LR.delivery_line_kinds(spark, tables).collect()}
    assert all(r.loads == 2 and r.guids == 2 and r.detail_rows == 2 * details[s] for s, r in rows.items())


def test_capped_detail_write(spark, tables, scratch):
    summary = LL.load_landing(spark, T.landing_lines(spark, tables), T.landing_files(spark, tables), scratch,
                              max_files_per_delivery=1).collect()
    with_details = sum(1 for r in summary if r.DETAIL_ROWS > 0)
    assert count_files(spark, os.path.join(scratch, LL.DETAIL_TABLE), ".parquet") <= with_details
    back = {r.SOURCE: r.DETAIL_ROWS for r in LL.detail_rows_per_source(spark, scratch).collect()}
    assert back == {r.SOURCE: r.DETAIL_ROWS for r in summary} and 0 in back.values()


def test_incremental_load_skips_loaded_and_reruns_as_no_op(spark, tables, scratch):
    lines, files, audit = T.landing_lines(spark, tables), T.landing_files(spark, tables), T.load_audit(spark, tables)
    first = {r.SOURCE for r in LL.load_landing_incremental(spark, lines, files, scratch, history=audit).collect()}
    known = {r.SOURCE for r in audit.collect()}
    deliveries = {r.source for r in L.deliveries(files).collect()}
    assert first == deliveries - known
    second = LL.load_landing_incremental(spark, lines, files, scratch, history=audit).collect()
    assert second == []
    meta = LL.read_raw(spark, scratch, LL.METADATA_TABLE)
    assert meta.count() == len(first)


def test_partitioned_write_prunes_periods(spark, tables, scratch):
    out = os.path.join(scratch, "by_period")
    counts = {r.period: r.rows for r in J.detail_partitioned_write(spark, tables, out).collect()}
    assert sum(counts.values()) == LR.details(spark, tables).count()
    period = sorted(p for p in counts if p is not None)[0]
    one = spark.read.parquet(out).where(F.col("PROCESSING_PERIOD_ENDING_DATE") == F.lit(period))
    assert one.count() == counts[period]
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(PROCESSING_PERIOD_ENDING_DATE" in plan
    read = {r.f for r in one.select(F.input_file_name().alias("f")).distinct().collect()}
    assert read and all(f"PROCESSING_PERIOD_ENDING_DATE={period}" in f for f in read)


def test_curated_merge_is_idempotent_and_keeps_latest(spark, tables, scratch):
    path = os.path.join(scratch, "curated")
    dl = L.delivery_lines(T.landing_lines(spark, tables), T.landing_files(spark, tables))
    updates = C.application_order(L.detail_records(dl), L.header_ints(dl))
    first = sorted(map(tuple, C.merge_coupons(spark, path, updates).collect()))
    second = sorted(map(tuple, C.merge_coupons(spark, path, updates).collect()))
    assert first == second
    keys = updates.select("TICKET_ID", "COUPON_NUMBER").distinct().count()
    assert len(first) == keys
    latest = (updates.groupBy("TICKET_ID", "COUPON_NUMBER").agg(F.max("_order").alias("_order"))
              .join(updates, ["TICKET_ID", "COUPON_NUMBER", "_order"]).select(*C.CURATED_COLUMNS))
    assert sorted(map(tuple, latest.collect())) == first


def test_merges_write_their_own_changes_only(spark, tables, scratch, monkeypatch):
    monkeypatch.setattr(C, "MOST_CHANGES", 3)
    path = os.path.join(scratch, "curated")
    dl = L.delivery_lines(T.landing_lines(spark, tables), T.landing_files(spark, tables))
    updates = C.application_order(L.detail_records(dl), L.header_ints(dl)).where("source is not null").cache()
    sources = sorted(r.source for r in updates.select("source").distinct().collect())
    os.makedirs(f"{path}/changes=1")  # left by a merge that was stopped
    assert C.read_curated(spark, path) is None
    for source in reversed(sources[:4]):
        part = updates.where(F.col("source") == source)
        merged = C.merge_coupons(spark, path, part)
    assert sorted(os.listdir(path)) == ["changes=1", "changes=2", "changes=3", "changes=4", "changes=6", "version=5"]
    assert spark.read.parquet(f"{path}/changes=6").count() == part.select(*C.KEY).distinct().count()
    once = C.merge_coupons(spark, os.path.join(scratch, "once"), updates.where(F.col("source").isin(sources[:4])))
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, once.collect()))
