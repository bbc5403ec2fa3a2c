"""Pick one row per key by an ordering, as an aggregation.

``max(struct(order..., payload...))`` per key is planned as a partial
aggregation on the map side followed by a final one after the shuffle, so a
key that holds a third of all rows is reduced inside every input task before
anything moves. A ``row_number`` window would instead shuffle and sort every
row of the hot key into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], agg) -> DataFrame:
    keys, order = list(keys), list(order)
    payload = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + payload])
    picked = df.groupBy(*keys).agg(agg(packed).alias("__row"))
    return picked.select(*[F.col(k) if k in keys else F.col(f"__row.{k}").alias(k)
                           for k in df.columns])


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the one with the greatest ``order`` tuple."""
    return _pick(df, keys, order, F.max)


def earliest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the one with the smallest ``order`` tuple."""
    return _pick(df, keys, order, F.min)
