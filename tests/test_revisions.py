"""Field changes between revisions, and estimates from stored summaries, against plain counts."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tarmac.operators import landing as L
from tarmac.operators.layouts import DETAIL
from tarmac.operators.revisions import field_changes
from tarmac.plans import landing_jobs as J
from tarmac.plans import landing_reports as LR
from tarmac.plans import period_estimates as P
from tarmac.sources import tables as T


def plain(value):
    return (value.replace(" ", " ").strip(" ") or None) if isinstance(value, str) else value


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_changes_equal_a_plain_comparison(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    arrived = {r.path: r.modified_at for r in T.landing_files(spark, folder).collect()}
    versions = defaultdict(dict)
    for r in sorted(LR.details(spark, folder).collect(), key=lambda r: r.line_number):
        version = versions[plain(r.SYSTEM_PROVIDER_IDENTIFIER) or "", r.PROCESSING_PERIOD_ENDING_DATE].setdefault(r.source, {})
        if plain(r.PRIMARY_TKT_DOCUMENT_NUMBER) and r.COUPON_NUMBER is not None:
            version[plain(r.PRIMARY_TKT_DOCUMENT_NUMBER), r.COUPON_NUMBER] = r
    expected = []
    for (system, period), by_source in versions.items():
        order = sorted(by_source, key=lambda source: (arrived[source], source))
        for before, after in zip(order, order[1:]):
            old, new = by_source[before], by_source[after]
            for coupon in old.keys() | new.keys():
                a, b = old.get(coupon), new.get(coupon)
                fields = sorted(c for c in DETAIL.column_names if plain(a[c]) != plain(b[c])) if a and b else []
                if fields or not (a and b):
                    expected.append((after, system, period, *coupon, "changed" if fields else "dropped" if a else "added", fields,
                                     a and a.FARE_AMOUNT, b and b.FARE_AMOUNT))
    got = [tuple(r) for r in LR.revision_field_changes(spark, folder).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str) and any(row[5] == "changed" for row in got)


def test_estimates_of_all_spans(spark, tables, scratch):
    rows = [(plain(r[P.FIELDS[0]]) or "", r["445_MONTH"], plain(r.TICKET_ID), plain(r.AGENCY_CODE_NUMBER), r.source)
            for r in LR.details(spark, tables, *P.FIELDS).collect() if r["445_MONTH"] is not None]
    months = defaultdict(set)
    for carrier, month, *_ in rows:
        months[carrier].add(month)
    path = f"{scratch}/summaries"
    details = LR.details(spark, tables, *P.FIELDS)
    half = sorted({r[4] for r in rows})[::2]
    P.add(details.where(details.source.isin(half)), path)
    got = {r[:3]: r[3:] for r in map(tuple, J.period_ticket_estimates(spark, tables, path).collect())}
    P.add(details, path)
    assert {r[:3]: r[3:] for r in map(tuple, P.spans(spark, path).collect())} == got
    assert set(got) == {(c, a, b) for c, all_months in months.items() for a in all_months for b in all_months if a <= b}
    for (carrier, first, last), (coupons, tickets, agencies) in got.items():
        inside = [r for r in rows if r[0] == carrier and first <= r[1] <= last]
        assert coupons == len(inside)
        assert tickets == pytest.approx(len({r[2] for r in inside} - {None}), rel=0.05)
        assert agencies == pytest.approx(len({r[3] for r in inside} - {None}), rel=0.05)


def test_spans_of_many_months(spark, scratch):
    """A carrier with 13 months of 300 tickets each, half of them active in the next month too."""
    rows = spark.range(13 * 300).selectExpr("'d' source", "'XX' TICKETING_CARRIER_VALIDATING_SUPP_CODE", "int(id div 300) `445_MONTH`",
                                            "string(id - (id div 300) * 150) TICKET_ID", "' ' AGENCY_CODE_NUMBER")
    P.add(rows, f"{scratch}/s")
    got = P.spans(spark, f"{scratch}/s").collect()
    assert len(got) == 13 * 14 / 2
    for r in got:
        n = r.last_month - r.first_month + 1
        assert r.coupons == 300 * n and r.agencies == 0 and r.tickets == pytest.approx(150 * (n + 1), rel=0.05)


def changes(spark, lines, files):
    """``field_changes`` of made-up details: source, line_number, document, coupon, fare, system, period."""
    def text(document, coupon, fare, system, period):
        line = f"2{period:8}".ljust(39) + document.ljust(37) + system.ljust(4)
        return (line.ljust(150) + fare.ljust(11)).ljust(343) + coupon.ljust(295)
    rows = spark.createDataFrame([(source, number, text(*fields)) for source, number, *fields in lines], "source string, line_number long, value string")
    return field_changes(L.detail_records(rows), spark.createDataFrame(files, "source string, modified_at long"))


def test_changes_of_odd_details(spark):
    """Repeated coupons, details without a number, a period or a neighbour, and more than two deliveries in a row."""
    first, second, third = "a", "b", "c"
    lines = [(first, 1, "D1", "1", "10.00", "S", "20260131"), (first, 2, "D1", "1", "20.00", "S", "20260131"),
             (first, 3, "D2", "1", "30.00", "S", "20260131"), (first, 4, "", "1", "40.00", "S", "20260131"),
             (second, 9, "D1", "1", "20.00", "S", "20260131"), (second, 9, "D1", "1", "20.00", "S", "20260131"),
             (second, None, "D3", "1", "50.00", "S", "20260131"), (second, 2, "D4", "", "60.00", "S", "20260131"),
             (third, 1, "D1", "1", "25.00", "S", "20260131"), (third, 2, "D2", "1", "30.00", "S", "20260131"),
             (first, 5, "D5", "1", "70.00", "S", ""), (third, 5, "D5", "1", "75.00", "S", ""),
             (second, 6, "D6", "1", "80.00", "T", "20260131")]
    got = {(r.source, r.document, r.period is None): (r.change, r.fields, r.old_fare, r.new_fare)
           for r in changes(spark, lines, [(first, 1), (second, 2), (third, 3)]).collect()}
    assert got == {(second, "D2", False): ("dropped", [], 30.0, None), (second, "D3", False): ("added", [], None, None),
                   (third, "D1", False): ("changed", ["FARE_AMOUNT"], 20.0, 25.0), (third, "D2", False): ("added", [], None, 30.0),
                   (third, "D3", False): ("added", [], None, None), (third, "D5", True): ("changed", ["FARE_AMOUNT"], 70.0, 75.0)}


def test_details_move_once(spark, tables):
    plan = LR.revision_field_changes(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "json" in plan.split("Exchange hashpartitioning")[1].lower()


def test_changes_of_texts_with_quotes(spark):
    """The texts are made up to hold what JSON writes in another way."""
    blank = spark.createDataFrame([(source, 1, "2".ljust(638)) for source in "ab"], "source string, line_number long, value string")
    first = F.col("source") == "a"
    details = L.detail_records(blank).withColumns({
        "PRIMARY_TKT_DOCUMENT_NUMBER": F.lit("D"), "COUPON_NUMBER": F.lit(1), "FARE_BASIS_TICKET_DESIGNATOR": F.lit('é"\u0001\\,[null]'),
        "TOUR_CODE": F.when(first, 'a"\\').otherwise('a\\"'), "STOPOVER_CODE": F.when(~first, "null")})
    [row] = field_changes(details, spark.createDataFrame([("a", 1), ("b", 2)], "source string, modified_at long")).collect()
    assert (row.source, row.change, row.fields) == ("b", "changed", ["STOPOVER_CODE", "TOUR_CODE"])
