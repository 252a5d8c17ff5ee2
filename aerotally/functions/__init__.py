"""Column expressions shared by every job."""

from aerotally.functions.lines import (
    FLIGHT_FIELDS,
    MIN_FIELDS,
    decode_utf8,
    field,
    flight_date,
    has_min_fields,
    hhmm_value,
    is_usable,
    java_split,
    to_decimal,
    to_whole,
    utc_date,
)

__all__ = [
    "FLIGHT_FIELDS",
    "MIN_FIELDS",
    "decode_utf8",
    "field",
    "flight_date",
    "has_min_fields",
    "hhmm_value",
    "is_usable",
    "java_split",
    "to_decimal",
    "to_whole",
    "utc_date",
]
