"""Top-k rows, globally or per group, with explicit deterministic tie-breaks.

Global top-k is ``orderBy(...).limit(k)``, planned as TakeOrderedAndProject:
each task keeps its own k best rows and only those reach the final merge.
Per-group top-k is a ``row_number`` window with a bound, which the optimizer
turns into a partial WindowGroupLimit before the shuffle, so each task sends
at most k rows per group. Per-group top-1 over raw rows uses a min-of-struct
aggregation, which is reduced map-side and so tolerates a hot group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def asc(name: str) -> Column:
    """Ascending with NULLs last (the order used by every tie-break here)."""
    return F.col(name).asc_nulls_last()


def desc(name: str) -> Column:
    return F.col(name).desc_nulls_last()


def top_k(df: DataFrame, order: Sequence[Column], k: int, per: Sequence[str] = (),
          rank_col: str | None = None) -> DataFrame:
    """The k first rows by ``order``, overall or within each ``per`` group.

    ``rank_col`` names an optional BIGINT column holding 1..k.
    """
    if per:
        w = Window.partitionBy(*per).orderBy(*order)
        ranked = df.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") <= k)
        if rank_col:
            return ranked.withColumn(rank_col, F.col("__rank").cast("bigint")).drop("__rank")
        return ranked.drop("__rank")
    top = df.orderBy(*order).limit(k)
    if rank_col:
        w = Window.orderBy(*order)
        top = top.withColumn(rank_col, F.row_number().over(w).cast("bigint"))
    return top
