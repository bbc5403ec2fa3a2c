"""The previous row within a key, split by time bucket so no key lands whole
in one task.

A ``lag`` over a window partitioned by the key alone sends every row of a key
to one task, so a key holding a third of all rows (a placeholder flight id, a
stuck transponder) would be sequenced by one task. Here the window is
partitioned by (key, bucket), where the bucket is a coarse function of the
leading order column that never decreases along the order, such as the hour
of the report time. Inside a bucket the previous row is an ordinary ``lag``.
The first row of a bucket takes the last row of the nearest earlier bucket of
the same key: those last rows, one per (key, bucket), come from a max-of-struct
aggregation that is reduced map-side, and ordering them per key is a window
over one row per bucket instead of one row per observation.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "__seq_bucket"
_FIRST = "__seq_first"
_CARRY = "__seq_carry"


def hour_bucket(ts: str) -> Column:
    """Hours since the epoch of a timestamp column."""
    return F.floor(F.unix_seconds(F.col(ts)) / 3600)


def with_previous(df: DataFrame, key: Sequence[str], order: Sequence[str], bucket: Column,
                  values: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """``df`` with ``{prefix}{v}`` for every ``v`` in ``values``: the value
    in the previous row of the same key by ``order`` (ascending, NULLs first,
    as ``lag`` over ``Window.partitionBy(key).orderBy(order)``), NULL for the
    first row of a key.

    ``bucket`` must not decrease along ``order`` within a key; rows with a
    NULL bucket sort first, as NULL leading order values do. ``order`` should
    be unique within a key, or ``values`` equal among rows tied on it, since
    a plain ``lag`` is itself arbitrary among tied rows.
    """
    key, order, values = list(key), list(order), list(values)
    rows = df.withColumn(_BUCKET, bucket)
    within = Window.partitionBy(*key, _BUCKET).orderBy(*order)
    lagged = rows.select(
        "*", *[F.lag(v).over(within).alias(f"{prefix}{v}") for v in values],
        (F.row_number().over(within) == 1).alias(_FIRST))

    packed = F.struct(*[F.col(c) for c in order], *[F.col(v).alias(f"v_{v}") for v in values])
    last = rows.groupBy(*key, _BUCKET).agg(F.max(packed).alias("__last"))
    across = Window.partitionBy(*key).orderBy(F.col(_BUCKET).asc_nulls_first())
    carry = last.select(*[F.col(k).alias(f"__k_{k}") for k in key],
                        F.col(_BUCKET).alias("__k_bucket"),
                        F.lag("__last").over(across).alias(_CARRY))

    match = reduce(lambda a, b: a & b,
                   [lagged[k].eqNullSafe(carry[f"__k_{k}"]) for k in key]
                   + [lagged[_BUCKET].eqNullSafe(carry["__k_bucket"])])
    joined = lagged.join(carry, match, "left")
    filled = [F.when(F.col(_FIRST), F.col(f"{_CARRY}.v_{v}")).otherwise(F.col(f"{prefix}{v}"))
              .alias(f"{prefix}{v}") for v in values]
    return joined.select(*df.columns, *filled)


def with_latest_mark(df: DataFrame, key: Sequence[str], order: str, bucket: Column, marked: Column,
                     out: str) -> DataFrame:
    """``df`` with ``out``: the greatest ``order`` value among the rows of the
    same key that are ``marked`` and come at or before this row (rows tied on
    ``order`` included), NULL when there is none.

    Within a (key, bucket) window this is a running max over a range frame;
    rows before the first mark of their bucket take the greatest mark of the
    earlier buckets, from one row per (key, bucket).
    """
    key = list(key)
    rows = df.withColumn(_BUCKET, bucket).withColumn("__mark", F.when(marked, F.col(order)))
    upto = (Window.partitionBy(*key, _BUCKET).orderBy(order)
            .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    within = rows.withColumn(out, F.max("__mark").over(upto))

    per_bucket = rows.groupBy(*key, _BUCKET).agg(F.max("__mark").alias("__bucket_mark"))
    earlier = (Window.partitionBy(*key).orderBy(F.col(_BUCKET).asc_nulls_first())
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = per_bucket.select(*[F.col(k).alias(f"__k_{k}") for k in key],
                              F.col(_BUCKET).alias("__k_bucket"),
                              F.max("__bucket_mark").over(earlier).alias(_CARRY))

    match = reduce(lambda a, b: a & b,
                   [within[k].eqNullSafe(carry[f"__k_{k}"]) for k in key]
                   + [within[_BUCKET].eqNullSafe(carry["__k_bucket"])])
    joined = within.join(carry, match, "left")
    return joined.select(*df.columns, F.coalesce(F.col(out), F.col(_CARRY)).alias(out))
