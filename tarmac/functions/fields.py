"""Field rules of fixed-width records, as native Spark Column expressions.

Every rule takes the raw slice of a line and returns a typed Column, so a whole record
layout decodes in one ``select`` that stays inside whole-stage code generation.
Slices are zero-based and half-open: ``[start, end)``.

``t`` below is the slice with U+00A0 (no-break space) turned into a space and then
trimmed of spaces; padded numeric fields use it, text fields keep their padding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NBSP = "\u00a0"

# Patterns end in \z, since $ would also match before a final carriage return.
#: Optional sign then digits: the only text accepted as an integer.
INT_PATTERN = r"^[+-]?[0-9]+\z"
#: Optional sign, digits, optional decimal point with digits: the only text accepted as an amount.
AMOUNT_PATTERN = r"^[+-]?[0-9]+([.][0-9]+)?\z"
#: Four clock digits, optionally followed by A or P.
CLOCK_PATTERN = r"^[0-9]{4}[AP]?\z"
#: Eight digits; validity of the calendar date is checked by the date parser.
DATE_PATTERN = r"^[0-9]{8}\z"
#: A character that Java does not count as white space (U+00A0 counts as a character).
NON_BLANK_PATTERN = r"\P{javaWhitespace}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def field(line: Column | str, start: int, end: int | None = None) -> Column:
    """Fixed-width slice ``[start, end)`` of a line, padding kept; ``end=None`` runs to the end."""
    line = _col(line)
    if end is None:
        return F.substring(line, start + 1, 2_147_483_647)
    return F.substring(line, start + 1, end - start)


def trimmed(c: Column | str) -> Column:
    """The slice with U+00A0 turned into spaces, then trimmed of spaces."""
    return F.trim(F.translate(_col(c), NBSP, " "))


def trimmed_code(c: Column | str) -> Column:
    """A code field as used for grouping: trimmed of spaces and U+00A0, case kept."""
    return trimmed(c)


def not_empty(c: Column | str) -> Column:
    """True for a non-NULL value with at least one character."""
    c = _col(c)
    return F.coalesce(F.length(c) > 0, F.lit(False))


def not_blank(c: Column | str) -> Column:
    """True when the value holds a character other than (Java) white space; NULL is blank."""
    return F.coalesce(_col(c).rlike(NON_BLANK_PATTERN), F.lit(False))


def is_blank(c: Column | str) -> Column:
    return ~not_blank(c)


def blank_to_null(c: Column | str) -> Column:
    c = _col(c)
    return F.when(not_blank(c), c)


def strict_int(c: Column | str, name: str = "field") -> Column:
    """Integer that must be an optional sign and digits; anything else fails the query."""
    c = _col(c)
    value = c.try_cast("int")
    ok = c.rlike(INT_PATTERN) & value.isNotNull()
    message = F.concat(F.lit(f"malformed integer in {name}: '"), F.coalesce(c, F.lit("NULL")), F.lit("'"))
    return F.when(ok, value).otherwise(F.raise_error(message).cast("int"))


def padded_int(c: Column | str) -> Column:
    """Zero- or space-padded integer; blank, decimals, junk or overflow give NULL."""
    t = trimmed(c)
    return F.when(t.rlike(INT_PATTERN), t.try_cast("int"))


def padded_amount(c: Column | str) -> Column:
    """Amount with an explicit decimal point (or none); no implied decimals, no exponents."""
    t = trimmed(c)
    return F.when(t.rlike(AMOUNT_PATTERN), t.try_cast("double"))


def compact_date(c: Column | str) -> Column:
    """``yyyyMMdd`` text as a date; blank, zeros, letters and impossible dates give NULL."""
    c = _col(c)
    return F.when(c.rlike(DATE_PATTERN), F.try_to_date(c, "yyyyMMdd"))


def clock_time(c: Column | str) -> Column:
    """``HHMM[A|P]`` as ``HH:MM`` text (no range check); anything else gives NULL."""
    t = trimmed(c)
    return F.when(t.rlike(CLOCK_PATTERN), F.concat(F.substring(t, 1, 2), F.lit(":"), F.substring(t, 3, 2)))


def clock_marker(c: Column | str) -> Column:
    """``AM`` or ``PM`` from the fifth character of a clock field, NULL when absent or malformed."""
    t = trimmed(c)
    mark = F.substring(t, 5, 1)
    return F.when(t.rlike(CLOCK_PATTERN) & (mark == "A"), F.lit("AM")).when(
        t.rlike(CLOCK_PATTERN) & (mark == "P"), F.lit("PM"))


def clock_minutes(time: Column | str, marker: Column | str) -> Column:
    """Minutes since midnight of an ``HH:MM`` text: 12-hour with an AM or PM marker, otherwise 24-hour.

    Times that their clock does not have give NULL.
    """
    time, marker = _col(time), _col(marker)
    hour, minute = F.substring(time, 1, 2).try_cast("int"), F.substring(time, 4, 2).try_cast("int")
    half = F.when(hour.between(1, 12), hour % 12 + F.when(marker == "PM", 12).otherwise(0))
    hours = F.when(marker.isNotNull(), half).otherwise(F.when(hour.between(0, 23), hour))
    return F.when(minute.between(0, 59), hours * 60 + minute)


def fixed_code(c: Column | str, width: int = 4) -> Column:
    """Left-pad a code with zeros to at least ``width`` characters, never truncating; blank gives NULL."""
    t = trimmed(c)
    return F.when(F.length(t) > 0, F.lpad(t, F.greatest(F.lit(width), F.length(t)), F.lit("0")))


def split_pair(c: Column | str, sep: str = "/") -> tuple[Column, Column]:
    """Split a slice into two parts at ``sep``.

    Trailing separators are dropped first. With exactly two parts, each part is kept
    untrimmed and a blank part becomes the empty string. With any other count the whole
    slice is the left part and the right part is NULL. A blank slice gives two NULLs.
    """
    c = _col(c)
    parts = F.split(F.regexp_replace(c, F.lit(f"[{sep}]+\\z"), F.lit("")), F.lit(f"[{sep}]"))
    two = F.size(parts) == 2
    left_part = F.get(parts, 0)
    right_part = F.get(parts, 1)
    left = F.when(is_blank(c), F.lit(None).cast("string")).when(
        two, F.when(not_blank(left_part), left_part).otherwise(F.lit(""))).otherwise(c)
    right = F.when(is_blank(c), F.lit(None).cast("string")).when(
        two, F.when(not_blank(right_part), right_part).otherwise(F.lit("")))
    return left, right
