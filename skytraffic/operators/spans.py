"""Cutting a table into spans of time that are handled one after the other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def within_span(time: str, span: int, span_s: int) -> Column:
    """Whether a time lies in a numbered span. This compares the column itself,
    so files without such rows aren't read."""
    first, after = (F.timestamp_seconds(F.lit((span + i) * span_s)) for i in (0, 1))
    return (F.col(time) >= first) & (F.col(time) < after)


def time_spans(rows: DataFrame, time: str, span_s: int) -> list[int]:
    """The numbers of the spans of `span_s` seconds that hold rows, in order.
    They are the same in every run; an empty table has one span."""
    number = F.floor(F.unix_seconds(time) / span_s)
    found = rows.where(F.col(time).isNotNull()).select(number.alias("span")).distinct().orderBy("span").collect()
    return [row.span for row in found] or [0]
