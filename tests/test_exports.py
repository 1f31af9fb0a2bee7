"""Pseudonymous exports, the sales mart's tables and clock times."""

import hashlib
import hmac
import os

import pytest

from tarmac.functions import fields as R
from tarmac.functions.pseudonyms import token
from tarmac.plans import landing_jobs as J
from tarmac.plans import landing_reports as LR
from tarmac.plans import sales_mart

SECRET = b"made up for this test"


@pytest.mark.parametrize("secret", [SECRET, SECRET * 9])
def test_tokens_are_keyed_digests(spark, secret):
    rows = spark.createDataFrame([("a1",), (" a1 ",), ("A1",), ("é",), (" ",), (None,)], "id string")
    tokens = [r[0] for r in rows.select(token("id", secret, "ticket")).collect()]
    assert tokens[0] == tokens[1] == hmac.new(secret, b"ticket\0a1", hashlib.sha256).hexdigest()
    assert len(set(tokens)) == 4 and tokens[4:] == [None, None]
    assert rows.select(token("id", secret, "booking")).first()[0] not in tokens


def test_short_secrets_are_refused():
    with pytest.raises(ValueError, match="16 bytes"):
        token("id", b"short", "ticket")


def test_export_joins_but_names_no_ticket(spark, tables, scratch):
    found = J.pseudonymous_detail_export(spark, tables, f"{scratch}/a", SECRET).collect()
    plain = {(r.source, r.line_number): r for r in LR.details(spark, tables).collect()}
    assert len(found) == len(plain)
    ids = {}
    for row in found:
        detail = plain[row.source, row.line_number]
        for made, name in (("ticket", "TICKET_ID"), ("original_ticket", "ORIGINAL_TICKET_ID")):
            ids.setdefault(detail[name].replace(" ", " ").strip(" "), set()).add(row[made])
    assert ids.pop("") == {None} and all(len(tokens) == 1 for tokens in ids.values())
    assert len(set.union(*ids.values())) == len(ids)
    written = spark.read.parquet(f"{scratch}/a")
    assert not set(J.IDENTIFYING) & set(written.columns) and len(written.columns) == 80 - len(J.IDENTIFYING) + 5
    other = J.pseudonymous_detail_export(spark, tables, f"{scratch}/b").select("ticket").distinct()
    assert other.join(written, "ticket").isEmpty()


def test_mart_tables(spark, tables, scratch):
    rows = J.coupon_sales_mart(spark, tables, scratch).collect()
    assert len(rows) == J.curated_coupon_upsert(spark, tables).count()
    assert sorted(os.listdir(scratch)) == sorted(f"{name}.parquet" for name in [*sales_mart.DIMENSIONS, sales_mart.FACTS])
    facts = spark.read.parquet(f"{scratch}/{sales_mart.FACTS}.parquet")
    assert not {"agency", "agency_name", "agency_city"} & set(facts.columns)
    for name, columns in sales_mart.DIMENSIONS.items():
        members = spark.read.parquet(f"{scratch}/{name}.parquet")
        assert members.count() == members.select(*columns).distinct().count() == members.select(f"{name}_key").distinct().count()


@pytest.mark.parametrize(("time", "marker", "minutes"), [
    ("12:05", "AM", 5), ("12:05", "PM", 725), ("01:00", "PM", 780), ("00:10", "AM", None), ("13:00", "PM", None), ("00:10", None, 10),
    ("23:59", None, 1439), ("24:00", None, None), ("10:60", None, None), ("10:60", "AM", None), (None, "AM", None), (None, None, None)])
def test_clock_minutes(spark, time, marker, minutes):
    row = spark.createDataFrame([(time, marker)], "time string, marker string")
    assert row.select(R.clock_minutes("time", "marker")).first()[0] == minutes
