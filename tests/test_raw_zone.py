"""Loads killed at any point, and cleaning and replacing all raw tables as one."""

import datetime as dt
import os

import pytest

from tarmac.plans import landing_load as LL
from tarmac.plans import raw_zone as Z

DETAIL = "2".ljust(638)
HEADER = "12026010120260131SYS1001PROD202602011200V1    US001"


class Killed(BaseException):
    """Stands for a driver that ends at once, without any clean-up of its own."""


@pytest.fixture()
def landing(spark):
    values = {"t/A/A": [HEADER, DETAIL, DETAIL, "Z000000002"], "t/B/B": [HEADER, DETAIL, "2short", "Z000000002"], "t/C/C": []}
    rows = [(source, i + 1, value) for source, lines in values.items() for i, value in enumerate(lines)]
    return (spark.createDataFrame(rows, "source string, line_number long, value string"),
            spark.createDataFrame([(source, 1, dt.datetime(2026, 1, 1)) for source in values],
                                  "path string, bytes long, modified_at timestamp"))


COUNTS = [("t/A/A", 1, 2, 1, 0), ("t/B/B", 1, 1, 1, 1), ("t/C/C", 0, 0, 0, 0)]


def counts(spark, raw):
    """Rows per delivery; also that no row is without its metadata."""
    known = Z.read_raw(spark, raw, Z.METADATA_TABLE).select("GUID")
    assert all(Z.read_raw(spark, raw, name).join(known, "GUID", "left_anti").count() == 0 for name in Z.TABLES)
    return sorted(map(tuple, LL.rows_per_source(spark, raw).collect()))


@pytest.mark.parametrize("moves", [0, 1, 3, 6])
def test_a_killed_load_is_finished_by_the_next(spark, landing, scratch, monkeypatch, moves):
    done = []
    move = Z._move

    def stopping(*args):
        if len(done) == moves:
            raise Killed
        done.append(args)
        move(*args)

    with monkeypatch.context() as patch:
        patch.setattr(Z, "_move", stopping)
        with pytest.raises(Killed):
            LL.load_landing_incremental(spark, *landing, scratch)
    assert LL.load_landing_incremental(spark, *landing, scratch).count() == 0
    assert counts(spark, scratch) == COUNTS


def test_a_load_killed_before_it_is_complete_leaves_nothing(spark, landing, scratch, monkeypatch):
    with monkeypatch.context() as patch:
        patch.setattr(LL, "mark_complete", lambda *args: (_ for _ in ()).throw(Killed()))
        with pytest.raises(Killed):
            LL.load_landing_incremental(spark, *landing, scratch)
    assert LL.load_landing_incremental(spark, *landing, scratch).count() == 3
    assert counts(spark, scratch) == COUNTS


def fill(spark, landing, raw):
    """Two loads of everything, then rows of a load that never wrote its metadata."""
    for day in (2, 1):
        LL.load_landing(spark, *landing, raw, load_id=f"day{day}", created=dt.datetime(2026, 3, day))
    LL.load_landing(spark, *landing, f"{raw}-other")
    for name in Z.TABLES[:-1]:
        Z.read_raw(spark, f"{raw}-other", name).write.mode("append").parquet(Z.table(raw, name))


def test_cleaning_keeps_the_newest_completed_load(spark, landing, scratch):
    fill(spark, landing, scratch)
    old = sorted(os.listdir(f"{scratch}/{Z.DETAIL_TABLE}"))
    assert Z.clean(spark, scratch)
    assert counts(spark, scratch) == COUNTS
    assert {r.TRANS_ID for r in Z.completed_loads(spark, scratch).collect()} == {"day2"}
    assert sorted(os.listdir(f"{scratch}/{Z.DETAIL_TABLE}")) == old
    assert not Z.clean(spark, scratch) and len(Z._folders(spark, scratch, Z.VERSION)) == 1
    LL.load_landing(spark, *landing, scratch, created=dt.datetime(2026, 3, 9))
    assert counts(spark, scratch) == [(source, *(2 * n for n in rest)) for source, *rest in COUNTS]
    assert Z.clean(spark, scratch) and counts(spark, scratch) == COUNTS


@pytest.mark.parametrize("tables", range(6))
def test_cleaning_that_stops_between_tables_changes_nothing(spark, landing, scratch, monkeypatch, tables):
    fill(spark, landing, scratch)
    before = {name: Z.read_raw(spark, scratch, name).count() for name in Z.TABLES}
    write, done = Z.write_raw, []

    def stopping(*args):
        if len(done) == tables:
            raise Killed
        done.append(args)
        write(*args)

    with monkeypatch.context() as patch:
        patch.setattr(Z, "write_raw", stopping)
        patch.setattr(Z, "mark_complete", lambda *args: (_ for _ in ()).throw(Killed()))
        with pytest.raises(Killed):
            Z.clean(spark, scratch)
    assert {name: Z.read_raw(spark, scratch, name).count() for name in Z.TABLES} == before
    assert Z.clean(spark, scratch) and counts(spark, scratch) == COUNTS


def test_a_load_during_a_replacement_is_not_lost(spark, landing, scratch, monkeypatch):
    fill(spark, landing, scratch)
    write = Z.write_raw

    def loading(df, path, mode):
        write(df, path, mode)
        if path.endswith(Z.METADATA_TABLE):
            monkeypatch.undo()
            LL.load_landing(spark, *landing, scratch)

    monkeypatch.setattr(Z, "write_raw", loading)
    with pytest.raises(Z.RawZoneChangedError):
        Z.clean(spark, scratch)
    assert Z.read_raw(spark, scratch, Z.METADATA_TABLE).count() == 9
