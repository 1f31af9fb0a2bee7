"""Column-level field rules for fixed-width records (slicing, parsing, splitting)."""

from tarmac.functions.fields import (
    blank_to_null,
    clock_marker,
    clock_time,
    compact_date,
    field,
    fixed_code,
    is_blank,
    not_blank,
    not_empty,
    padded_amount,
    padded_int,
    split_pair,
    strict_int,
    trimmed,
    trimmed_code,
)

__all__ = [
    "blank_to_null", "clock_marker", "clock_time", "compact_date", "field", "fixed_code", "is_blank",
    "not_blank", "not_empty", "padded_amount", "padded_int", "split_pair", "strict_int", "trimmed",
    "trimmed_code",
]
