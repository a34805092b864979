"""Vendor epoch-nanosecond stamps to local (UTC+8) time, computed without the session zone.

All arithmetic is exact integer division on longs, so results do not depend on
``spark.sql.session.timeZone`` and never pass through a zone with daylight time.
Each helper takes the name of a long column holding UTC epoch nanoseconds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_OFFSET_HOURS = 8
NANOS_PER_SECOND = 1_000_000_000
NANOS_PER_MINUTE = 60 * NANOS_PER_SECOND
NANOS_PER_DAY = 86_400 * NANOS_PER_SECOND
_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _local_floor(epoch_ns_col: str, unit_ns: int, offset_hours: int) -> str:
    """SQL for floor((ns + offset) / unit) on longs, also right before 1970."""
    local = f"(`{epoch_ns_col}` + {offset_hours * 3600 * NANOS_PER_SECOND}L)"
    return f"(({local} - pmod({local}, {unit_ns}L)) div {unit_ns}L)"


def epoch_ns_to_local(epoch_ns_col: str, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """Local wall-clock time as ``timestamp_ntz``, truncated to microseconds."""
    micros = _local_floor(epoch_ns_col, 1000, offset_hours)
    return F.expr(f"timestampadd(MICROSECOND, {micros}, {_EPOCH_NTZ})")


def epoch_ns_to_trade_date(epoch_ns_col: str, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """Calendar date of the local time: the trading day of a vendor bar stamp."""
    days = _local_floor(epoch_ns_col, NANOS_PER_DAY, offset_hours)
    return F.expr(f"date_from_unix_date(cast({days} as int))")


def epoch_ns_to_time_of_day(epoch_ns_col: str, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """Local time of day as 24-hour ``HH:mm:ss`` text."""
    seconds = f"pmod({_local_floor(epoch_ns_col, NANOS_PER_SECOND, offset_hours)}, 86400L)"
    return F.expr(f"format_string('%02d:%02d:%02d', {seconds} div 3600, "
                  f"pmod({seconds}, 3600L) div 60, pmod({seconds}, 60L))")


def epoch_ns_to_local_bucket(epoch_ns_col: str, seconds: int,
                             offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """Start of the local ``seconds``-long bucket holding the stamp, as ``timestamp_ntz``."""
    buckets = _local_floor(epoch_ns_col, seconds * NANOS_PER_SECOND, offset_hours)
    return F.expr(f"timestampadd(SECOND, {buckets} * {seconds}L, {_EPOCH_NTZ})")


def day_start_ns(day: dt.date, offset_hours: int = LOCAL_OFFSET_HOURS) -> int:
    """The stamp at which a local day begins, or the nearest one that a long can hold."""
    stamp = (day - dt.date(1970, 1, 1)).days * NANOS_PER_DAY - offset_hours * 3600 * NANOS_PER_SECOND
    return max(-(1 << 63), min(stamp, (1 << 63) - 1))
