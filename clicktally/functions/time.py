"""Time helpers that do not depend on the session time zone.

Event JSON carries epoch milliseconds; tables hold instants (``TIMESTAMP``).
Days, hours and minutes are always taken in UTC, computed from the epoch
with integer arithmetic so that the session time zone never matters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clicktally.settings import WINDOW_MS

MS_PER_DAY = 86_400_000
US_PER_DAY = 86_400_000_000
US_PER_HOUR = 3_600_000_000
US_PER_MINUTE = 60_000_000
# Largest magnitude of epoch milliseconds that fits a Spark timestamp.
MAX_INSTANT_MS = (2**63 - 1) // 1000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def millis_to_ts(ms) -> Column:
    """Instant that lies ``ms`` milliseconds after the epoch (null if out of range)."""
    ms = _col(ms)
    return F.when(ms.between(-MAX_INSTANT_MS, MAX_INSTANT_MS), F.timestamp_millis(ms))


def window_start_ms(ms, size_ms: int = WINDOW_MS) -> Column:
    """Start of the tumbling window holding ``ms``: ``ms - pmod(ms, size)``.

    The lowest window would start below the 64-bit range; it starts at the
    lowest number instead.
    """
    ms = _col(ms)
    return F.coalesce(F.try_subtract(ms, F.pmod(ms, F.lit(size_ms))), F.when(ms.isNotNull(), F.lit(-(2**63)).cast("bigint")))


def utc_day_of_ms(ms) -> Column:
    """UTC calendar date of epoch milliseconds (null if no timestamp can hold them)."""
    return utc_day(millis_to_ts(ms))


def utc_day(ts) -> Column:
    """UTC calendar date of an instant."""
    us = F.unix_micros(_col(ts))
    days = (us - F.pmod(us, F.lit(US_PER_DAY))) / F.lit(US_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def trunc_utc(ts, unit_us: int) -> Column:
    """Instant truncated down to a multiple of ``unit_us`` microseconds since the epoch."""
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(unit_us)))

