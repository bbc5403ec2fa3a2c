"""Predicates and classifiers on the feed's raw text codes.

The feed marks unknown values with the string 'N/A', but also sends NULL,
'' and other spellings. The analyses treat only NULL and exactly 'N/A' as
unknown; everything else, '' and 'n/a' included, is a code.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "N/A"

# Manufacturer by the first letter of the ICAO type designator, first match
# wins. A crude rule by design: 'AT76' (ATR) counts as Airbus, 'BCS3' as Boeing.
MANUFACTURER_PREFIXES = (("A", "Airbus"), ("B", "Boeing"))

# Transponder codes that signal an emergency: hijack, radio failure, general.
EMERGENCY_SQUAWKS = ("7500", "7600", "7700")


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def known(col) -> Column:
    """True when the code is neither NULL nor exactly 'N/A'."""
    c = _c(col)
    return c.isNotNull() & (c != F.lit(UNKNOWN))


def all_known(*cols) -> Column:
    return reduce(lambda a, b: a & b, [known(c) for c in cols])


def present(col) -> Column:
    """True when the value is neither NULL, '' nor 'N/A'."""
    c = _c(col)
    return known(c) & (c != F.lit(""))


def manufacturer(col, prefixes=MANUFACTURER_PREFIXES) -> Column:
    """Case-sensitive prefix rules; NULL when no rule matches."""
    c = _c(col)
    expr = None
    for prefix, label in prefixes:
        cond = c.startswith(prefix)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr
