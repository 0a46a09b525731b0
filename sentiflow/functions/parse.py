"""Parsing of text-typed fields: numbers, plain integers and batch times.

Every input column of the stored files is text; these expressions turn it into
typed values without ever raising under ANSI mode (bad values become NULL).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, fraction and exponent, surrounded by
# optional white space: 1, 1.0, .5, 1e0, ' 1'.  NaN, inf and hex are not numbers.
_DECIMAL = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"
# A count as stored in word partials: ASCII digits, optionally padded with spaces.
_PLAIN_INT = r"^ *([0-9]+) *\z"
# Batch time as written next to predictions.
_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

DATETIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_or_null(value: Column | str) -> Column:
    """The value as double when it spells a decimal number, else NULL."""
    v = _col(value).cast("string")
    return F.nullif(F.regexp_extract(v, _DECIMAL, 1), F.lit("")).cast("double")


def plain_int_or_null(value: Column | str, type_: str = "bigint") -> Column:
    """The value as an integer when it is plain ASCII digits (spaces trimmed), else NULL."""
    v = _col(value).cast("string")
    return F.nullif(F.regexp_extract(v, _PLAIN_INT, 1), F.lit("")).try_cast(type_)


def binary_class_or_null(value: Column | str) -> Column:
    """A parsed class that is exactly 0 or 1, else NULL."""
    d = decimal_or_null(value)
    return F.when(d.isin(0.0, 1.0), d)


def utc(ts: Column | str) -> Column:
    """The UTC wall-clock time of a timestamp, free of any zone (and so of its clock changes)."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return epoch + F.make_dt_interval(secs=F.unix_micros(_col(ts)).cast("decimal(18,0)") / 1_000_000)


def utc_text(ts: Column | str) -> Column:
    """Render a timestamp in UTC as text; fractions of a second are dropped."""
    return F.substring(utc(ts).cast("string"), 1, 19)


def utc_day(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC."""
    return F.to_date(utc(ts))


def hour_of_datetime_text(value: Column | str) -> Column:
    """`yyyy-MM-dd HH:mm:ss` text cut to `yyyy-MM-dd HH:00:00`; NULL if not in that form."""
    v = _col(value)
    valid = v.rlike(_DATETIME) & F.try_to_timestamp(v, F.lit(DATETIME_FORMAT)).isNotNull()
    return F.when(valid, F.concat(F.substring(v, 1, 13), F.lit(":00:00")))
