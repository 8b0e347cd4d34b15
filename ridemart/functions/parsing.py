"""Lenient parsers for the text fields of the raw exports.

Every parser turns malformed input into NULL and never raises, with ANSI mode on
or off. All of them are built-in Spark expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StringType

# An ISO calendar date, and an ISO date-time with a space or a `T` separator.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
ISO_DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$"
# A plain decimal number: optional sign, digits with an optional fraction.
PLAIN_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
# An integer written with a fraction: the fraction is dropped before the cast.
FRACTIONAL_INTEGER = r"^([+-]?)([0-9]*)[.][0-9]*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int(c: Column | str, source_type: DataType = StringType()) -> Column:
    """A 32-bit id from text or a wider integer.

    Text with a fraction is truncated ('12.9' gives 12), as a non-ANSI cast
    does; anything else unparseable, or out of range, gives NULL.
    """
    c = _col(c)
    if isinstance(source_type, IntegralType):
        return c.try_cast("int")
    t = F.trim(c)
    # The expression is slow, and most ids have no fraction.
    whole = F.when(t.contains("."), F.regexp_replace(t, FRACTIONAL_INTEGER, "$10$2")).otherwise(t)
    return whole.try_cast("int")


def parse_date(c: Column | str) -> Column:
    """An ISO `yyyy-MM-dd` date; other forms and impossible days give NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(ISO_DATE), t.try_cast("date"))


def parse_local_timestamp(c: Column | str) -> Column:
    """An ISO date-time (space or `T`) as a zone-less `timestamp_ntz`."""
    t = F.trim(_col(c))
    return F.when(t.rlike(ISO_DATE_TIME), t.try_cast("timestamp_ntz"))


def parse_boolean(c: Column | str) -> Column:
    """true/t/yes/y/1 and false/f/no/n/0 in any case, blanks ignored."""
    return _col(c).try_cast("boolean")


def parse_float(c: Column | str) -> Column:
    """A plain decimal number as the nearest 32-bit float; blanks ignored."""
    t = F.trim(_col(c))
    return F.when(t.rlike(PLAIN_NUMBER), t.try_cast("float"))


def parse_decimal(c: Column | str, decimal_type: str = "decimal(10,0)") -> Column:
    """A plain decimal number cast to `decimal_type`, rounding halves away from zero.

    The default keeps whole currency units, as the warehouse always has
    ('9.50' gives 10, '-2.50' gives -3). Pass `decimal(14,2)` to keep cents.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(PLAIN_NUMBER), t.try_cast(decimal_type))


def as_text(c: Column | str, source_type: DataType = StringType()) -> Column:
    """A raw field as landing text: integers in plain decimal, text unchanged."""
    c = _col(c)
    if isinstance(source_type, StringType):
        return c
    return c.cast("string")


def strip_blanks(c: Column | str) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def normalized_key(c: Column | str) -> Column:
    """Text with surrounding white space removed and lower-cased; NULL stays NULL."""
    return F.lower(strip_blanks(c))
