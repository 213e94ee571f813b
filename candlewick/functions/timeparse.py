"""Strict time parsing, timestamp composition and bucket arithmetic.

All bar times are naive New York wall-clock times (``TIMESTAMP_NTZ``).  The
arithmetic here never goes through a zoned timestamp, so results do not
depend on the session time zone.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only accepted bar time text: yyyy-MM-dd HH:mm:ss, nothing around it.
BAR_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def parse_bar_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text to a naive time, else null.

    The pattern guard rejects other forms that a plain cast would accept
    (single-digit hours, a ``T`` separator, surrounding blanks); the cast
    rejects impossible dates such as 30 February and hours past 23.
    """
    return F.when(
        text.rlike(BAR_TIME_PATTERN), text.try_cast("timestamp_ntz")
    )


def compose_timestamp(day: Column, time: Column, compact: bool) -> Column:
    """Join a date and a time of day into a naive time, or null.

    ``compact`` dates are ``yyyyMMdd`` with ``HHmmss`` times whose leading
    zeros may be lost; otherwise ``yyyy-MM-dd`` and ``HH:mm:ss``.
    """
    if compact:
        padded = F.lpad(time, 6, "0")
        ok = day.rlike(r"^\d{8}$") & time.rlike(r"^\d{1,6}$")
        text = F.concat(
            F.substring(day, 1, 4), F.lit("-"), F.substring(day, 5, 2),
            F.lit("-"), F.substring(day, 7, 2), F.lit(" "),
            F.substring(padded, 1, 2), F.lit(":"), F.substring(padded, 3, 2),
            F.lit(":"), F.substring(padded, 5, 2),
        )
        return F.when(ok, parse_bar_time(text))
    return parse_bar_time(F.concat_ws(" ", day, time))


_INTERVAL = re.compile(r"^(\d+)\s*(T|min|H|D)$")


def interval_seconds(interval: str) -> int:
    """Seconds in an interval written as ``30T``, ``1H``, ``1D`` or ``5min``."""
    m = _INTERVAL.match(interval.strip())
    if not m:
        raise ValueError(f"unsupported interval {interval!r}")
    n, unit = int(m.group(1)), m.group(2)
    seconds = n * {"T": 60, "min": 60, "H": 3600, "D": 86400}[unit]
    if seconds <= 0 or (seconds < 86400 and 86400 % seconds) or (
        seconds >= 86400 and seconds % 86400
    ):
        raise ValueError(f"interval {interval!r} must divide a day")
    return seconds


def midnight(ts: Column) -> Column:
    """Midnight of the naive time's calendar date, as a naive time."""
    return F.to_date(ts).cast("timestamp_ntz")


def second_of_day(ts: Column) -> Column:
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts).cast("int")


def bucket_start(ts: Column, seconds: int | Column) -> Column:
    """Start of the fixed bucket holding ``ts``, counted from midnight.

    ``seconds`` may be a column, so rows of different intervals can be
    bucketed in one pass; a day or more gives midnight.
    """
    if isinstance(seconds, int):
        if seconds >= 86400:
            return midnight(ts)
        seconds = F.lit(seconds)
    sod = second_of_day(ts)
    offset = F.when(seconds >= 86400, F.lit(0)).otherwise(sod - sod % seconds)
    return midnight(ts) + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), offset.cast("decimal(18,6)")
    )


def interval_seconds_col(interval: Column) -> Column:
    """Seconds of an interval text column such as ``30T``, ``1H`` or ``1D``."""
    n = F.regexp_extract(interval, r"^(\d+)", 1).cast("int")
    unit = F.regexp_extract(interval, r"^\d+\s*(T|min|H|D)$", 1)
    return (
        F.when(unit.isin("T", "min"), n * 60)
        .when(unit == "H", n * 3600)
        .when(unit == "D", n * 86400)
    )
