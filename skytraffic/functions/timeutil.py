"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utc_hour_start(col) -> Column:
    """First instant of the UTC hour holding the timestamp."""
    micros = F.unix_micros(_c(col))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def seconds_between(later, earlier) -> Column:
    """Whole seconds from ``earlier`` to ``later`` (negative when reversed)."""
    return F.unix_seconds(_c(later)) - F.unix_seconds(_c(earlier))


def exact_seconds_between(later, earlier) -> Column:
    """Seconds from ``earlier`` to ``later`` as DOUBLE, microseconds kept."""
    return (F.unix_micros(_c(later)) - F.unix_micros(_c(earlier))) / F.lit(1_000_000.0)
