"""Flooring timestamps to fixed steps since the epoch.

All arithmetic runs on epoch microseconds with ``pmod``, so buckets do not
depend on the session time zone and floor toward earlier times, also before
1970.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_micros(micros, step_us: int) -> Column:
    """Epoch microseconds floored to a multiple of ``step_us``."""
    micros = _col(micros)
    return micros - F.pmod(micros, F.lit(step_us))


def floor_time(ts, step_us: int) -> Column:
    """A timestamp floored to a multiple of ``step_us`` microseconds since the epoch."""
    return F.timestamp_micros(floor_micros(F.unix_micros(_col(ts)), step_us))


def to_millis(ts) -> Column:
    """Epoch milliseconds of a timestamp, as the JSON exports publish times."""
    return F.unix_millis(_col(ts))
