"""Wall-clock times: instants shown in a zone, and buckets of any length.

Nothing here passes through the session's time zone, which would merge or shift hours on days when its clocks change.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY = 86_400
# Unit names with their length: seconds within a day, days, or months.
UNITS = {
    "s": ("seconds", 1), "second": ("seconds", 1),
    "m": ("seconds", 60), "min": ("seconds", 60), "minute": ("seconds", 60),
    "h": ("seconds", 3_600), "hour": ("seconds", 3_600),
    "d": ("days", 1), "day": ("days", 1),
    "wk": ("days", 7), "week": ("days", 7),
    "mo": ("months", 1), "month": ("months", 1), "quarter": ("months", 3), "y": ("months", 12), "year": ("months", 12),
}
# Multi-day buckets are counted from a Monday, so that weeks begin on Mondays.
MONDAY = "1970-01-05"


@dataclass(frozen=True)
class Interval:
    """A bar length: ``size`` seconds, days or months."""

    kind: str
    size: int


def parse_interval(text: str) -> Interval:
    """``5m``, ``90m``, ``1h``, ``1d``, ``1wk``, ``3mo`` or a unit's name, also with a count (``15 minutes``).

    An unknown or empty interval raises an error.  So does one of a day or more that is given in smaller units
    and isn't a whole number of days.
    """
    found = re.fullmatch(r"(\d*)\s*([a-z]+)", text.strip())
    count, name = (int(found[1] or 1), found[2]) if found else (0, "")
    unit = UNITS.get(name) or (UNITS.get(name[:-1]) if len(name) > 4 and name.endswith("s") else None)
    if unit is None or count < 1:
        raise ValueError(f"unknown bar interval {text!r}: give a count and one of {', '.join(UNITS)}")
    kind, size = unit[0], count * unit[1]
    if kind == "seconds" and size >= DAY:
        if size % DAY:
            raise ValueError(f"bar interval {text!r} is longer than a day but not a number of days")
        kind, size = "days", size // DAY
    return Interval(kind, size)


def common_interval(intervals: Sequence[str]) -> str:
    """The longest interval whose buckets make up the buckets of all ``intervals``."""
    parsed = [parse_interval(i) for i in intervals]
    return f"{math.gcd(DAY, *[p.size for p in parsed if p.kind == 'seconds'])}s"


def _day(x: Column) -> Column:
    return F.to_date(x)


def _seconds(x: Column) -> Column:
    return F.hour(x) * 3_600 + F.minute(x) * 60 + F.floor(F.second(x)).cast("int")


def clock_trunc(interval: str, c: str | Column) -> Column:
    """The wall-clock time at which the bucket of a ``timestamp_ntz`` begins.

    Buckets shorter than a day are counted from each midnight, so the last one of a day may be cut short.  Weeks
    begin on Mondays, and months, quarters and years with the calendar.
    """
    x = F.col(c) if isinstance(c, str) else c
    step = parse_interval(interval)
    if step.kind == "seconds":
        start = F.floor(_seconds(x) / step.size) * step.size
        return _day(x).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), start.cast("decimal(18,6)"))
    if step.kind == "days":
        begun = F.pmod(F.datediff(_day(x), F.lit(MONDAY).cast("date")), F.lit(step.size)) if step.size > 1 else F.lit(0)
        return F.date_sub(_day(x), begun).cast("timestamp_ntz")
    month = F.year(x) * 12 + F.month(x) - 1
    first = month - F.pmod(month, F.lit(step.size))
    return F.make_date(F.floor(first / 12).cast("int"), F.pmod(first, F.lit(12)) + 1, F.lit(1)).cast("timestamp_ntz")


def since_epoch(micros: Column) -> Column:
    """The ``timestamp_ntz`` that lies so many microseconds after the start of 1970."""
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), (micros.cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)"))


def in_zone(utc: Column, zone: str) -> Column:
    """The clock reading of ``zone`` at the instant that ``utc`` gives as the clock reading of UTC."""
    return utc if zone == "UTC" else F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)
