"""Parsing of text numbers from the airport list."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number, optionally signed and with an exponent. Words such as
# 'NaN' or 'Infinity' and type suffixes are rejected.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_decimal(col) -> Column:
    """Text to DOUBLE; NULL for NULL, '', junk, NaN or infinite values."""
    c = _c(col)
    value = F.when(c.rlike(DECIMAL_TEXT), F.trim(c).try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def parse_bounded(col, low: float, high: float) -> Column:
    """parse_decimal, with values outside [low, high] turned to NULL."""
    value = parse_decimal(col)
    return F.when(value.between(low, high), value)


def valid_latitude(col) -> Column:
    c = _c(col)
    return c.isNotNull() & ~F.isnan(c) & c.between(-90.0, 90.0)


def valid_longitude(col) -> Column:
    c = _c(col)
    return c.isNotNull() & ~F.isnan(c) & c.between(-180.0, 180.0)


def valid_position(lat, lon) -> Column:
    """Both coordinates in range and not the feed's placeholder (0, 0)."""
    return valid_latitude(lat) & valid_longitude(lon) & ~((_c(lat) == 0) & (_c(lon) == 0))
