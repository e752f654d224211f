"""Running a Python function over whole texts in bounded slices of Arrow batches, and shared written tables."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from vitalframe.session import new_work_dir

#: Text bytes handed to a worker at once; a single longer text forms a slice of its own.
SLICE_BYTES = 4 << 20
#: Most bytes that Spark hands to a Python worker in one batch, unless one row alone is larger.
BATCH_BYTES = 16 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive row ranges of ``batch`` whose ``column`` holds about ``limit`` bytes each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    row = 0
    while row < batch.num_rows:
        before = int(ends[row - 1]) if row else 0
        stop = max(row + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(row, stop - row)
        row = stop


def limit_batches(spark: SparkSession) -> None:
    """Lower the session's limit on Arrow batches to ``BATCH_BYTES`` if it is higher or unset."""
    now = int(re.match(r"-?\d+", spark.conf.get(BATCH_SETTING))[0])
    if not 0 < now <= BATCH_BYTES:
        spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))


def with_text_columns(df: DataFrame, column: str, fields: list[StructField], start: Callable[[], Callable],
                      keep_text: bool = False) -> DataFrame:
    """``df`` with new columns computed from the whole values of one text or binary column.

    ``start()`` runs once in each task and returns a function from a list of values (``None`` for null) to one
    Arrow array per new field.  A column of ``df`` that has the name of a new field gives way to it.  The session's
    Arrow batches are limited to ``BATCH_BYTES``, since a batch of whole texts could otherwise outgrow an executor.
    """
    new = {f.name for f in fields}
    kept = [c for c in df.columns if c not in new and (keep_text or c != column)]
    schema = StructType([*(df.schema[c] for c in kept), *fields])
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            for part in slices(batch, column):
                made = work(part.column(column).to_pylist())
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), *made], names=names)

    limit_batches(df.sparkSession)
    return df.select(*dict.fromkeys([*kept, column])).mapInArrow(run, schema)


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` as a Parquet table in the shared work folder, so that later steps read one fixed copy of it."""
    path = f"{new_work_dir(df.sparkSession, label)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
