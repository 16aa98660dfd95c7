"""Strict field parsing for raw log lines.

Spark's casts trim white space and accept decimal points in some cases, so
integer fields are first checked against an exact pattern and only then cast
with ``try_cast``, which yields null beyond the type's range.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer field: an optional sign, then ASCII digits, nothing else.
# ``\z`` is the true end of the text; Java's ``$`` would also match before
# a final carriage return or newline.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# An access-log time: d/M/yyyy:H:m:s with one- or two-digit parts.
ACCESS_TIME_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}):([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\z"


def strict_integer(field: Column, sql_type: str = "bigint") -> Column:
    """The field as an integer of ``sql_type``, or null if it is not exactly one."""
    return F.when(field.rlike(INTEGER_PATTERN), field.try_cast(sql_type))


def field(parts: Column, i: int) -> Column:
    """Field ``i`` (from 0) of a split array, null when missing."""
    return F.get(parts, i)


def access_time(text: Column) -> Column:
    """Parse ``d/M/yyyy:H:m:s`` as a UTC instant; null unless a real date and time."""
    part = [F.regexp_extract(text, ACCESS_TIME_PATTERN, i).try_cast("int") for i in range(1, 7)]
    day, month, year, hour, minute, sec = part
    ok = text.rlike(ACCESS_TIME_PATTERN) & (sec < 60)
    return F.when(ok, F.try_make_timestamp(year, month, day, hour, minute, sec, F.lit("UTC")))
