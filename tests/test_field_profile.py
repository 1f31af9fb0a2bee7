"""The profile of detail fields against counts over the decoded records."""

import datetime as dt
from collections import defaultdict

import pytest

from tarmac.operators import quality as Q
from tarmac.operators.layouts import DETAIL
from tarmac.plans import landing_reports as R


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_profile_equals_plain_counts(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    values, records = defaultdict(list), defaultdict(int)
    for row in R.details(spark, tables).collect():
        records[row.source] += 1
        for name in DETAIL.column_names[1:]:
            value = row[name]
            value = value.replace(" ", " ").strip(" ") or None if isinstance(value, str) else value
            values[row.source, name] += [value] if value is not None else []
    got = {(r.source, r.field): r for r in R.delivery_field_profile(spark, tables).collect()}
    assert set(got) == {(source, name) for source in records for name in DETAIL.column_names[1:]} and len(got) > 79
    for (source, name), row in got.items():
        found, others = values[source, name], sum(records.values()) - records[source]
        assert (row.records, row.filled, row.distinct_values) == (records[source], len(found), len(set(found))), (source, name)
        assert row.filled_share == len(found) / records[source]
        elsewhere = sum(len(values[s, name]) for s in records if s != source)
        assert row.others_share == (elsewhere / others if others else None)


def test_unreadable_and_equal_numbers(spark):
    def line(coupon: str, fare: str, issued: str) -> str:
        text = [" "] * 638
        for start, part in ((0, "2"), (343, coupon), (150, fare.rjust(11)), (80, issued)):
            text[start:start + len(part)] = part
        return "".join(text)

    lines = [line("7", "007", "20260301"), line("x", "7.0", "20260231"), line(" ", "-0", "        "), line("7", "0", " " * 8)]
    rows = spark.createDataFrame([("a", i, text) for i, text in enumerate(lines)], "source string, line_number long, value string")
    got = {r.field: (r.records, r.filled, r.unreadable, r.distinct_values, r.others_share) for r in Q.field_profile(rows).collect()}
    assert got["COUPON_NUMBER"] == (4, 2, 1, 1, None)
    assert got["FARE_AMOUNT"] == (4, 4, 0, 2, None)
    assert got["DATE_OF_ISSUE"] == (4, 1, 1, 1, None)
    assert got["TICKET_ID"] == (4, 0, 0, 0, None)
    assert Q.field_profile(rows.limit(0)).count() == 0


def test_liability_rolls_forward(spark):
    from tarmac.operators import sales as S
    day = dt.date
    rows = [("A", "I", 100.0, day(2026, 1, 5), day(2026, 3, 1), ""),    # flown in March
            ("B", "I", 50.0, day(2026, 1, 9), day(2026, 4, 1), ""),     # refunded in February
            ("C", "R", None, day(2026, 2, 2), None, "B"),
            ("D", "E", 30.0, day(2026, 3, 9), day(2026, 3, 1), "D")]    # names itself, and flew before its sale
    coupons = spark.createDataFrame(
        [("X", "EUR", *r[1:], r[0]) for r in rows],
        "TICKETING_CARRIER_VALIDATING_SUPP_CODE string, CURRENCY_TYPE string, TRANSACTION_CODE string, FARE_AMOUNT double, "
        "DATE_OF_ISSUE date, FLIGHT_DATE date, ORIGINAL_TICKET_ID string, TICKET_ID string")
    got = [(r.month.month, *map(float, r[3:])) for r in S.unflown_liability(coupons).orderBy("month").collect()]
    assert got == [(1, 0, 150, 0, 0, 150), (2, 150, 0, 0, 50, 100), (3, 100, 30, 130, 0, 0)]
