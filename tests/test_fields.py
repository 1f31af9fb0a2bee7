"""Field rules and record layouts, pinned by literal lines written out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tarmac.functions import fields as R
from tarmac.operators import landing as L
from tarmac.operators.layouts import DETAIL, DETAIL_TABLE_COLUMNS, HEADER, HEADER_TABLE_COLUMNS, TRAILER, \
    TRAILER_TABLE_COLUMNS, METADATA_TABLE_COLUMNS

NBSP = "\u00a0"

# A literal delivery (invented values), so that offsets are checked independently of the layouts.
HEADER_LINE = "12024010120240107SYS1007TEST202401080930V00001XXW03END"
DETAIL_LINE = (
    "220240107202401VC0010000000000000004711PRIMARY00000001AG000042LOC0000042INTISP0120240103DOCUMENT0000002"
    "ABC123/XY    CNJEFAREBASIS000003TOURCODE0000004000412.5000M000400.2500000498.7500000020.1250000003.5000"
    "0000000000000000000000000086.2500RUSD2+ ORIGINAL-ISSUE-INFO-TICKET-ONE-1ORIGINAL-ISSUE-INFO-TICKET-TWO-2"
    "000000000000000470012344321XX02043AAABBBO202402290825P202403011140AQQ158   Y1WEB1EUR000375.000000001.1000"
    "202401020000000000000000000000000078.4000N3206  18 150QR00009EXAMPLE TRAVEL SHOP                         "
    "      AAABBBCCCDDD01000000825.0000AAAEEE000830.0000000799.9000ECEXAMPLE CITY             ZIP00000019058 "
    "FFFQS2K2701609")
TRAILER_LINE = "Z000000001END"


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "c string").select(expr(F.col("c")).alias("r")).first().r


def test_literal_detail_is_638_characters():
    assert len(DETAIL_LINE) == 638


def test_table_widths():
    assert len(HEADER_TABLE_COLUMNS) == 14
    assert len(DETAIL_TABLE_COLUMNS) == 81
    assert len(TRAILER_TABLE_COLUMNS) == 4
    assert len(METADATA_TABLE_COLUMNS) == 9


def test_literal_delivery_decodes(spark):
    lines = spark.createDataFrame(
        [("t/x/x", 1, HEADER_LINE), ("t/x/x", 2, DETAIL_LINE), ("t/x/x", 3, TRAILER_LINE)],
        "source string, line_number long, value string")
    h = L.header_records(lines).first()
    assert (h.SYSTEM_PROVIDER_RPTG_PERIOD_START_DATE, h.REVISION_NUMBER, h.PROCESSING_TIME) == (20240101, 7, 930)
    assert (h.REPORTING_SYSTEM_IDENTIFIER, h.FILE_TYPE_SEQUENCE_NUMBER, h.FILLER) == ("SYS1", "03", "END")
    d = L.detail_records(lines).first().asDict()
    assert d["PROCESSING_PERIOD_ENDING_DATE"] == dt.date(2024, 1, 7)
    assert d["445_MONTH"] == 202401
    assert d["TICKET_ID"] == "0000000000000004711"
    assert (d["PNR_REFERENCE"], d["AIRLINE_SYSTEM_DATA"]) == ("ABC123", "XY    ")
    assert d["FARE_AMOUNT"] == 412.5 and d["TAX_AMOUNT"] == 86.25 and d["EXCHANGE_RATE_APPLIED"] == 1.1
    assert d["SIGN_OF_THE_VALUE_AMOUNTS"] == "+ "
    assert d["COUPON_NUMBER"] == 3
    assert d["FLIGHT_DATE"] == dt.date(2024, 2, 29)
    assert (d["FLIGHT_DEPARTURE_TIME"], d["DEPARTURE_AM_PM"]) == ("08:25", "PM")
    assert (d["FLIGHT_ARRIVAL_TIME"], d["ARRIVAL_AM_PM"]) == ("11:40", "AM")
    assert d["FLIGHT_NUMBER"] == "0058" and d["OPERATING_CARRIER_FLIGHT_NUMBER"] == "9058"
    assert (d["SEATS_IN_FIRST_CLASS"], d["SEATS_IN_BUSINESS_CLASS"], d["SEATS_IN_ECONOMY_CLASS"]) == (6, 18, 150)
    assert d["ORIGIN_TAX_AMOUNTS"] == "0000000000000000000000000078.4000"
    assert d["SOURCE_CODE"] == 7 and d["KILOMETRES_BETWEEN_AIRPORT_PAIRS"] == "01609"
    assert list(L.detail_records(lines).columns[2:]) == DETAIL.column_names
    t = L.trailer_records(lines).first()
    assert (t.RECORD_IDENTIFIER, t.RECORD_COUNT, t.FILLER) == ("Z", 1, "END")


@pytest.mark.parametrize("text,expected", [("010", 10), ("0905", 905), ("+12", 12)])
def test_strict_int_accepts(spark, text, expected):
    assert _one(spark, R.strict_int, text) == expected


@pytest.mark.parametrize("text", ["10 ", "   ", "1X"])
def test_strict_int_fails_loudly(spark, text):
    with pytest.raises(Exception):
        _one(spark, R.strict_int, text)


@pytest.mark.parametrize("text,expected", [
    ("8  ", 8), ("00162", 162), ("2" + NBSP * 2, 2), ("   ", None), ("1.5", None), ("1X ", None),
    ("99999999999", None)])
def test_padded_int(spark, text, expected):
    assert _one(spark, R.padded_int, text) == expected


@pytest.mark.parametrize("text,expected", [
    ("000412.5000", 412.5), ("00000000000", 0.0), ("-00012.5000", -12.5), ("   ", None), ("NaN", None),
    ("1d", None), ("1e3", None), ("12,50", None)])
def test_padded_amount(spark, text, expected):
    assert _one(spark, R.padded_amount, text) == expected


@pytest.mark.parametrize("text,expected", [
    ("20240229", dt.date(2024, 2, 29)), ("20230229", None), ("00000000", None), ("2024011X", None), ("        ", None)])
def test_compact_date(spark, text, expected):
    assert _one(spark, R.compact_date, text) == expected


@pytest.mark.parametrize("text,time,mark", [
    ("0715P", "07:15", "PM"), ("1200A", "12:00", "AM"), ("1915 ", "19:15", None), ("07X5P", None, None),
    ("     ", None, None)])
def test_clock(spark, text, time, mark):
    assert _one(spark, R.clock_time, text) == time
    assert _one(spark, R.clock_marker, text) == mark


@pytest.mark.parametrize("text,expected", [("177  ", "0177"), ("1818 ", "1818"), ("1234A", "1234A"), ("     ", None)])
def test_fixed_code(spark, text, expected):
    assert _one(spark, R.fixed_code, text) == expected


@pytest.mark.parametrize("text,left,right", [
    ("ABC123/XY    ", "ABC123", "XY    "),
    ("ABC123       ", "ABC123       ", None),
    ("ABC123/      ", "ABC123", ""),
    ("      /XY    ", "", "XY    "),
    ("A/B/C        ", "A/B/C        ", None),
    ("ABCDEFGHIJKL/", "ABCDEFGHIJKL/", None),
    ("ABCDEF/GHIJK/", "ABCDEF", "GHIJK"),
    ("/////////////", "/////////////", None),
    ("             ", None, None),
])
def test_split_pair(spark, text, left, right):
    row = spark.createDataFrame([(text,)], "c string").select(
        *[c.alias(n) for c, n in zip(R.split_pair(F.col("c")), ["l", "r"])]).first()
    assert (row.l, row.r) == (left, right)


@pytest.mark.parametrize("text,expected", [("", False), (" ", False), ("\t", False), (None, False), ("a", True),
                                           (NBSP, True)])
def test_not_blank(spark, text, expected):
    assert _one(spark, R.not_blank, text) is expected


def test_layout_slices_cover_detail_without_gaps():
    spans = sorted((f.start, f.end) for f in DETAIL.fields if f.start > 0)
    pos = 1
    for start, end in spans:
        assert start == pos
        pos = end
    assert pos == DETAIL.min_length == 638
    assert HEADER.min_length == 51 and TRAILER.field("RECORD_COUNT").end == 10


def test_windowed_decode_equals_direct_slices(spark):
    """Slicing through windows gives the same fields as slicing the line directly."""
    from tarmac.operators.layouts import decode, decoded_columns
    # Made-up lines: multi-byte and supplementary characters shift byte offsets; short lines end early.
    lines = [DETAIL_LINE, DETAIL_LINE.replace("A", NBSP), "2" + "é" * 300 + "\U0001F600" * 200 + "x" * 137,
             "2short", "", HEADER_LINE, TRAILER_LINE]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "id int, value string")
    for layout in (DETAIL, HEADER, TRAILER):
        rules = [f for f in layout.fields if f.rule in ("text", "code4", "clock", "pair")]
        sub = type(layout)(layout.name, tuple(rules), layout.min_length)
        windowed = decode(df, sub, keep=["id"]).orderBy("id").collect()
        direct = df.select("id", *decoded_columns(sub, "value")).orderBy("id").collect()
        assert windowed == direct
