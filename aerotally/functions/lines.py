"""Reading flight lines.

A flight line is twelve comma-separated fields with no quoting rules.  The
original traffic jobs split a line with Java's ``String.split(",")``: every
comma separates, nothing is trimmed, and trailing empty fields are dropped
(so ``"a,b,,"`` has two fields, ``""`` has one empty field and ``",,,"`` has
none).  A line needs at least eight fields (origin and destination) to be
usable.  Every helper here is a built-in Spark expression, so parsing stays
inside whole-stage code generation.

Each reader refers to its input once.  Catalyst inlines column aliases when
it pushes a filter towards the scan, so a reader that mentioned its input
four times would decode and split the line four times per row there.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Positions of the twelve fields of a flight line, counting from 0.
FLIGHT_FIELDS = {
    "year": 0,
    "flight_date": 1,
    "dep_time": 2,
    "day_of_week": 3,
    "carrier": 4,
    "flight_num": 5,
    "origin": 6,
    "dest": 7,
    "dep_delay": 8,
    "arr_time": 9,
    "arr_delay": 10,
    "cancelled": 11,
}

# Origin (6) and destination (7) must both be present.
MIN_FIELDS = 8

# Patterns end in \z: $ would also match before a final carriage return.
# A decimal number: optional sign, digits with an optional fraction.
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# A decimal number whose fraction, if any, is all zeros.
_WHOLE = r"^[+-]?([0-9]+(\.0*)?|\.0+)\z"
# HHmm from 0 to 2400 with minutes below 60, one to four digits.
_HHMM = r"^([0-9]|[0-9]?[0-5][0-9]|([01][0-9]|2[0-3])[0-5][0-9]|2400)\z"
# yyyy-MM-dd written with exactly four, two and two digits.
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# White space trimmed from numeric fields (space, tab, CR, LF, FF, VT).
_SPACE = " \t\r\n\f\u000b"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(value: Column | str) -> Column:
    """Binary payload to text; invalid UTF-8 bytes become U+FFFD."""
    return F.make_valid_utf8(_col(value).cast("string"))


def java_split(line: Column | str) -> Column:
    """Split on every comma and drop trailing empty fields.

    Null stays null.  An empty line has one empty field; a line of commas
    only has no fields.
    """
    line = _col(line)
    # Null splits to null; only a non-empty line of commas needs the empty
    # array (Spark's split would give one empty field).
    return F.when(line.rlike(r"^,+\z"), F.array().cast("array<string>")).otherwise(
        F.split(F.rtrim(line, F.lit(",")), ",", -1)
    )


def is_usable(fields: Column | str) -> Column:
    """True when a split line has origin and destination (8+ fields)."""
    fields = _col(fields)
    return fields.isNotNull() & (F.size(fields) >= MIN_FIELDS)


def has_min_fields(line: Column | str, n: int = MIN_FIELDS) -> Column:
    """Same test as ``is_usable(java_split(line))`` without building the
    array: after trailing commas are dropped, ``n`` fields need ``n - 1``
    commas, so the ``n - 1``-th comma must have a non-comma somewhere after
    it.  Cheap enough to run as a scan-side filter."""
    return _col(line).rlike(f"(?s)^(?:[^,]*,){{{n - 1}}}.*[^,]")


def field(fields: Column | str, name_or_index: str | int) -> Column:
    """Field by name or 0-based index, verbatim; null when missing."""
    idx = FLIGHT_FIELDS[name_or_index] if isinstance(name_or_index, str) else name_or_index
    return F.get(_col(fields), idx)


def to_decimal(text: Column | str) -> Column:
    """Trim white space and read a decimal number ('12.00' is 12.0).

    Anything that is not a plain decimal (empty, words, exponents) is null.
    """
    t = F.trim(_col(text), F.lit(_SPACE))
    # No match extracts '', which does not cast.
    return F.regexp_extract(t, _DECIMAL, 0).try_cast("double")


def to_whole(text: Column | str) -> Column:
    """A decimal field that holds a whole number in INT range, as INT
    ('7.00' is 7, '7.5' is null)."""
    t = F.trim(_col(text), F.lit(_SPACE))
    return F.regexp_extract(t, _WHOLE, 0).try_cast("decimal(38,8)").try_cast("int")


def flight_date(text: Column | str) -> Column:
    """A real calendar date written exactly as yyyy-MM-dd, else null."""
    return F.try_to_date(F.regexp_extract(_col(text), _DATE, 0), "yyyy-MM-dd")


def hhmm_value(text: Column | str) -> Column:
    """A clock time written HHmm, padded or not ('805' is 805), 0 to 2400."""
    return F.regexp_extract(_col(text), _HHMM, 0).try_cast("int")


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int")
    )
