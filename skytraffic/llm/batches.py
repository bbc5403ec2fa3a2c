"""Helpers for operators that work on whole texts inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Text handled at once inside a task; a longer text is handled alone.
SLICE_BYTES = 1 << 20


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose `column` holds about `limit` bytes."""
    lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def texts_of(batch: pa.RecordBatch, column: str) -> list[str]:
    """The column's texts, NULL as the empty text."""
    return batch.column(column).fill_null("").to_pylist()


def free_name(rows: DataFrame, name: str) -> str:
    """A name like `name` that no column of the rows has."""
    taken = {column.lower() for column in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name


def add_columns(rows: DataFrame, column: str, added: str,
                prepare: Callable[[], Callable[[pa.RecordBatch], list[pa.Array]]]) -> DataFrame:
    """Append columns computed from whole texts, keeping every row and column.

    `added` is the DDL of the new columns; existing columns of those names are
    replaced. `prepare` runs once per task and returns the function that maps
    a slice of rows to the new columns.
    """
    fields = StructType.fromDDL(added)
    kept = rows.drop(*fields.names)
    schema = StructType(kept.schema.fields + fields.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = prepare()
        for batch in batches:
            for part in slices(batch, column):
                yield pa.RecordBatch.from_arrays([*part.columns, *compute(part)], names=schema.names)

    return kept.mapInArrow(run, schema)
