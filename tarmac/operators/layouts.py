"""Record layouts as data, and their decoding into typed columns.

A layout is an ordered list of fields, each a slice of the line with a parsing rule.
``decode`` turns the whole layout into Column expressions, so Catalyst prunes unused
fields and the decode stays in whole-stage code generation.

Finding a character position in a UTF-8 string means walking it from the start, so slicing
81 fields straight from a 638-character line walks the line 81 times. ``decode`` first cuts
the line into overlapping windows of ``2 * WINDOW`` characters starting every ``WINDOW``
characters, and slices each field from the window it falls in. A slice of a slice is the
same text as the direct slice, for any input.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions import fields as R

#: Rule names: text slice (padding kept), strict integer, padded integer, amount,
#: compact date, clock split (two columns), four-character code, pair split (two columns).
RULES = ("text", "strict_int", "int", "amount", "date", "clock", "code4", "pair")


@dataclass(frozen=True)
class Field:
    """One fixed-width field: output column name(s), slice ``[start, end)`` and rule."""

    names: tuple[str, ...]
    start: int
    end: int | None
    rule: str = "text"

    def columns(self, line: Column, offset: int = 0) -> list[Column]:
        """Output columns of this field; ``line`` holds the record from character ``offset`` on."""
        raw = R.field(line, self.start - offset, None if self.end is None else self.end - offset)
        name = self.names[0]
        if self.rule == "text":
            return [raw.alias(name)]
        if self.rule == "strict_int":
            return [R.strict_int(raw, name).alias(name)]
        if self.rule == "int":
            return [R.padded_int(raw).alias(name)]
        if self.rule == "amount":
            return [R.padded_amount(raw).alias(name)]
        if self.rule == "date":
            return [R.compact_date(raw).alias(name)]
        if self.rule == "code4":
            return [R.fixed_code(raw, 4).alias(name)]
        if self.rule == "clock":
            return [R.clock_time(raw).alias(self.names[0]), R.clock_marker(raw).alias(self.names[1])]
        if self.rule == "pair":
            left, right = R.split_pair(raw, "/")
            return [left.alias(self.names[0]), right.alias(self.names[1])]
        raise ValueError(f"unknown rule {self.rule!r}")


@dataclass(frozen=True)
class Layout:
    """An ordered record layout with the minimum line length it needs."""

    name: str
    fields: tuple[Field, ...]
    min_length: int

    @property
    def column_names(self) -> list[str]:
        return [n for f in self.fields for n in f.names]

    def field(self, name: str) -> Field:
        for f in self.fields:
            if name in f.names:
                return f
        raise KeyError(name)

    def select(self, names: list[str]) -> "Layout":
        """A sub-layout holding only the fields that produce the given columns."""
        keep = tuple(f for f in self.fields if any(n in names for n in f.names))
        return Layout(self.name, keep, self.min_length)


def _f(name: str, start: int, end: int | None, rule: str = "text") -> Field:
    return Field((name,), start, end, rule)


def _f2(first: str, second: str, start: int, end: int, rule: str) -> Field:
    return Field((first, second), start, end, rule)


# Header record: the first line of a delivery, at least 51 characters. Output order.
HEADER = Layout("header", (
    _f("RECORD_IDENTIFIER", 0, 1),
    _f("SYSTEM_PROVIDER_RPTG_PERIOD_START_DATE", 1, 9, "strict_int"),
    _f("SYSTEM_PROVIDER_RPTG_PERIOD_ENDING_DATE", 9, 17, "strict_int"),
    _f("REPORTING_SYSTEM_IDENTIFIER", 17, 21),
    _f("REVISION_NUMBER", 21, 24, "strict_int"),
    _f("TEST_PRODUCTION_STATUS", 24, 28),
    _f("PROCESSING_DATE", 28, 36, "strict_int"),
    _f("PROCESSING_TIME", 36, 40, "strict_int"),
    _f("PRODUCT_ID_VERSION", 40, 46),
    _f("ISO_COUNTRY_CODE", 46, 48),
    _f("FILE_TYPE", 48, 49),
    _f("FILE_TYPE_SEQUENCE_NUMBER", 49, 51),
    _f("FILLER", 51, None),
), min_length=51)

# Detail record: one flight coupon, lines starting with '2', at least 638 characters.
# Output order; note that economy seats come before business seats in the output
# although business precedes economy in the line.
DETAIL = Layout("detail", (
    _f("RECORD_IDENTIFIER", 0, 1),
    _f("PROCESSING_PERIOD_ENDING_DATE", 1, 9, "date"),
    _f("445_MONTH", 9, 15, "int"),
    _f("TICKETING_CARRIER_VALIDATING_SUPP_CODE", 15, 20),
    _f("TICKET_ID", 20, 39),
    _f("PRIMARY_TKT_DOCUMENT_NUMBER", 39, 54),
    _f("AGENCY_CODE_NUMBER", 54, 62),
    _f("BOOKING_AGENCY_LOCATION_NUMBER", 62, 72),
    _f("STATISTICAL_CODE", 72, 75),
    _f("TRANSACTION_CODE", 75, 76),
    _f("SYSTEM_PROVIDER_IDENTIFIER", 76, 80),
    _f("DATE_OF_ISSUE", 80, 88, "date"),
    _f("TICKET_DOCUMENT_NUMBER", 88, 103),
    _f2("PNR_REFERENCE", "AIRLINE_SYSTEM_DATA", 103, 116, "pair"),
    _f("CONJUNCTION_COMPANION_TICKET_INDICATOR", 116, 119),
    _f("ELECTRONIC_TICKET_IND", 119, 120),
    _f("FARE_BASIS_TICKET_DESIGNATOR", 120, 135),
    _f("TOUR_CODE", 135, 150),
    _f("FARE_AMOUNT", 150, 161, "amount"),
    _f("FARE_CALCULATION_MODE_INDICATOR", 161, 162),
    _f("NET_FARE_AMOUNT", 162, 173, "amount"),
    _f("TICKET_DOCUMENT_AMOUNT", 173, 184, "amount"),
    _f("COMMISSION_AMOUNT", 184, 195, "amount"),
    _f("SUPPLEMENTARY_AMOUNT", 195, 206, "amount"),
    _f("TAX_AMOUNT", 206, 239, "amount"),
    _f("FARE_ESTIMATION_FLAG", 239, 240),
    _f("CURRENCY_TYPE", 240, 244),
    _f("SIGN_OF_THE_VALUE_AMOUNTS", 244, 246),
    _f("ORIG_ISSUE_INFO_TKT1", 246, 278),
    _f("ORIG_ISSUE_INFO_TKT2", 278, 310),
    _f("ORIGINAL_TICKET_ID", 310, 329),
    _f("EXCHANGED_REFUNDED_CPN_NO_TKT1", 329, 333),
    _f("EXCHANGED_REFUNDED_CPN_NO_TKT2", 333, 337),
    _f("ISO_COUNTRY_CODE", 337, 339),
    _f("SEGMENT_IDENTIFIER", 339, 341),
    _f("TRANSACTION_COUPON_TOTAL", 341, 343),
    _f("COUPON_NUMBER", 343, 344, "int"),
    _f("ORIGIN_AIRPORT_CITY_CODE", 344, 347),
    _f("DESTINATION_AIRPORT_CITY_CODE", 347, 350),
    _f("STOPOVER_CODE", 350, 351),
    _f("FLIGHT_DATE", 351, 359, "date"),
    _f2("FLIGHT_DEPARTURE_TIME", "DEPARTURE_AM_PM", 359, 364, "clock"),
    _f("FLIGHT_ARRIVAL_DATE", 364, 372, "date"),
    _f2("FLIGHT_ARRIVAL_TIME", "ARRIVAL_AM_PM", 372, 377, "clock"),
    _f("CARRIER_CODE", 377, 380),
    _f("FLIGHT_NUMBER", 380, 385, "code4"),
    _f("RESERVATION_BOOKING_DESIGNATOR", 385, 387),
    _f("DISTRIBUTION_CHANNEL", 387, 391),
    _f("ORIGIN_CURRENCY_CODE", 391, 394),
    _f("ORIGINAL_CURRENCY_FARE_AMOUNT", 394, 405, "amount"),
    _f("EXCHANGE_RATE_APPLIED", 405, 415, "amount"),
    _f("DATE_OF_EXCHANGE_RATE_APPLICATION", 415, 423, "date"),
    _f("ORIGIN_TAX_AMOUNTS", 423, 456),
    _f("CONTRIBUTED_DATA_FLAG", 456, 457),
    _f("AIRCRAFT_TYPE", 457, 460),
    _f("SEATS_IN_FIRST_CLASS", 460, 463, "int"),
    _f("SEATS_IN_ECONOMY_CLASS", 466, 469, "int"),
    _f("SEATS_IN_BUSINESS_CLASS", 463, 466, "int"),
    _f("OPERATING_CARRIER", 469, 471),
    _f("COUNTER", 471, 476, "int"),
    _f("POINT_OF_SALE_TRADE_NAME", 476, 526),
    _f("CITY_OF_AIRPORT_LOCATION", 526, 532),
    _f("CO_TERMINAL_CITY", 532, 538),
    _f("MILEAGE_BETWEEN_CITY_PAIRS", 538, 543),
    _f("TOTAL_BASE_FARE_AMOUNT", 543, 554, "amount"),
    _f("TRUE_OD", 554, 560),
    _f("TRUE_OD_VALUE", 560, 571),
    _f("GLOBAL_INDUSTRY_AVERAGE_FARE", 571, 582, "amount"),
    _f("DOMINANT_CABIN_CLASS", 582, 584),
    _f("AGENCY_CITY", 584, 609),
    _f("AGENCY_ZIP_CODE", 609, 619),
    _f("OPERATING_CARRIER_FLIGHT_NUMBER", 619, 624, "code4"),
    _f("POINT_OF_ORIGIN_AIRPORT_CITY_CODE", 624, 627),
    _f("DOMINANT_MARKETING_CARRIER", 627, 630),
    _f("DOMINANT_RESERVATION_BOOKING_DESIGNATOR", 630, 632),
    _f("SOURCE_CODE", 632, 633, "int"),
    _f("KILOMETRES_BETWEEN_AIRPORT_PAIRS", 633, 638),
), min_length=638)

# Trailer record: lines starting with upper-case 'Z'; shorter lines give shorter slices.
TRAILER = Layout("trailer", (
    _f("RECORD_IDENTIFIER", 0, 1),
    _f("RECORD_COUNT", 1, 10, "int"),
    _f("FILLER", 10, None),
), min_length=1)

#: Columns of the raw tables, in output order.
HEADER_TABLE_COLUMNS = HEADER.column_names + ["GUID"]
DETAIL_TABLE_COLUMNS = ["GUID"] + DETAIL.column_names
TRAILER_TABLE_COLUMNS = ["GUID"] + TRAILER.column_names
METADATA_TABLE_COLUMNS = ["GUID", "TRANS_ID", "PROVIDER", "SUBJECT", "SOURCE", "DATE_CREATED",
                          "CREATED_BY", "CREATED_BY_SRCE_APPL_ID", "CONTENT_FORMAT_VERSION"]


#: Characters between window starts; every field of up to this width lies inside one window.
WINDOW = 96


def _window(f: Field) -> int | None:
    """Index of the window holding the whole field, or None for open-ended or wide fields."""
    if f.end is None:
        return None
    k = f.start // WINDOW
    return k if f.end <= (k + 2) * WINDOW else None


def decoded_columns(layout: Layout, line: Column | str = "value") -> list[Column]:
    """Field columns sliced straight from the line (no windows), for use in any projection."""
    line = F.col(line) if isinstance(line, str) else line
    return [c for f in layout.fields for c in f.columns(line)]


def decode(df: DataFrame, layout: Layout, keep: list[str] | tuple[str, ...] = (), line: str = "value") -> DataFrame:
    """Decode the line column by a layout; ``keep`` columns of ``df`` come first."""
    windows = sorted({k for k in map(_window, layout.fields) if k is not None})
    names = {k: f"_window{k}" for k in windows}
    cut = df.select(*[F.col(k) for k in keep], F.col(line).alias("_line"),
                    *[R.field(F.col(line), k * WINDOW, (k + 2) * WINDOW).alias(names[k]) for k in windows])
    cols = [c for f in layout.fields for c in _windowed_columns(f)]
    return cut.select(*[F.col(k) for k in keep], *cols)


@lru_cache(maxsize=None)
def _windowed_columns(f: Field) -> tuple[Column, ...]:
    """A field's columns over the window columns of ``decode``.

    They name columns only and hold no plan, so one build serves every decode in the
    process; building the detail layout's expressions is otherwise about a second of
    driver time per query.
    """
    k = _window(f)
    if k is None:
        return tuple(f.columns(F.col("_line")))
    return tuple(f.columns(F.col(f"_window{k}"), k * WINDOW))
