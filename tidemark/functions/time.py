"""Event time helpers.

All window arithmetic is done on integer epoch units so that it is exact,
independent of the session time zone, and stays inside generated code.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNITS = {
    "ms": 1, "millisecond": 1, "milliseconds": 1,
    "s": 1000, "sec": 1000, "second": 1000, "seconds": 1000,
    "min": 60_000, "minute": 60_000, "minutes": 60_000,
    "h": 3_600_000, "hour": 3_600_000, "hours": 3_600_000,
    "d": 86_400_000, "day": 86_400_000, "days": 86_400_000,
}


def duration_ms(text: str | int) -> int:
    """'1 hour', '5 minutes', '5 s', '250 ms' or an int of milliseconds."""
    if isinstance(text, int):
        return text
    m = re.fullmatch(r"\s*(\d+)\s*([a-zA-Z]+)\s*", text)
    if not m or m.group(2).lower() not in _UNITS:
        raise ValueError(f"cannot read duration {text!r}")
    return int(m.group(1)) * _UNITS[m.group(2).lower()]


def duration_s(text: str | int) -> int:
    ms = duration_ms(text)
    if ms % 1000:
        raise ValueError(f"duration {text!r} is not whole seconds")
    return ms // 1000


def seconds_to_ts(c: Column | str) -> Column:
    """Epoch seconds to a timestamp instant."""
    return F.timestamp_seconds(F.col(c) if isinstance(c, str) else c)


def millis_to_ts(c: Column | str) -> Column:
    """Epoch milliseconds to a timestamp instant."""
    return F.timestamp_millis(F.col(c) if isinstance(c, str) else c)


def floor_to(c: Column | str, step: int) -> Column:
    """Round an integer epoch value down to a multiple of ``step``."""
    c = F.col(c) if isinstance(c, str) else c
    return F.floor(c / F.lit(step)).cast("bigint") * F.lit(step)


def hour_end_s(ts_s: Column | str) -> Column:
    """Exclusive end, in epoch seconds, of the UTC hour holding ``ts_s``."""
    return floor_to(ts_s, 3600) + F.lit(3600)


def day_of_s(ts_s: Column | str, offset_hours: float = 0) -> Column:
    """Calendar date of epoch seconds in a fixed UTC offset (UTC+8 -> 8)."""
    c = F.col(ts_s) if isinstance(ts_s, str) else ts_s
    shift = int(round(offset_hours * 3600))
    return F.date_from_unix_date(F.floor((c + F.lit(shift)) / F.lit(86400)).cast("int"))


def render_bound(ts: Column | str) -> Column:
    """Render a timestamp as ``yyyy-MM-dd HH:mm:ss.S`` in UTC.

    Built from the epoch value rather than ``date_format`` so that the text
    does not depend on the session time zone.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    ms = F.unix_millis(c)
    day = F.floor(ms / F.lit(86_400_000)).cast("bigint")
    in_day = ms - day * F.lit(86_400_000)
    return F.concat(
        F.date_from_unix_date(day.cast("int")).cast("string"),
        F.lit(" "),
        _two(F.floor(in_day / F.lit(3_600_000))),
        F.lit(":"),
        _two(F.floor(in_day / F.lit(60_000)) % 60),
        F.lit(":"),
        _two(F.floor(in_day / F.lit(1000)) % 60),
        F.lit("."),
        F.floor((in_day % 1000) / F.lit(100)).cast("string"),
    )


def _two(v: Column) -> Column:
    return F.lpad(v.cast("bigint").cast("string"), 2, "0")
