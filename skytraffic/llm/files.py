"""Files that tasks write to and read from a shared folder."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession


def _open(path: str) -> tuple[fs.FileSystem, str]:
    uri = re.sub(r"^(file:)?/+", "file:///", path)
    return fs.FileSystem.from_uri(uri)


@contextmanager
def new_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write folder/name under a name of its own and rename it at the end, so
    that repeated and speculative tasks never leave half a file."""
    store, top = _open(folder)
    store.create_dir(top, recursive=True)
    draft = f"{top}/_{name}.{uuid.uuid4().hex}"
    with store.open_output_stream(draft) as file:
        yield file
    store.move(draft, f"{top}/{name}")


def open_file(path: str) -> pa.NativeFile:
    store, name = _open(path)
    return store.open_input_file(name)


def one_task_per_file(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A row per file, each in a partition of its own."""
    numbered = spark.sparkContext.parallelize(rows, max(1, len(rows)))
    return spark.createDataFrame(numbered, schema)
