"""Running totals within groups, of which no single task has to hold one."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StructField, StructType

from vitalframe.llm.text_batches import limit_batches, written

#: How a column's values join, and how a total is taken back out of a longer one.
WAYS = {"sum": (np.add, np.subtract), "xor": (np.bitwise_xor, np.bitwise_xor)}


def running(df: DataFrame, group: list[str], order: list[str], totals: dict[str, str]) -> DataFrame:
    """Turn columns of 64-bit integers into running totals over the rows of their group, this row included.

    ``totals`` names each column's way, ``"sum"`` or ``"xor"``.  Rows are dealt out in ranges of ``group`` and
    ``order``, so a group may spread over many tasks.  Each task runs through its range by itself.  What a group brings
    along from earlier ranges is then joined on: one row a task.  Nulls form a group of their own and come first.
    Rows equal in ``order`` may come either way round.
    """
    spark, names = df.sparkSession, list(totals)
    keyed = df.withColumn("_group", F.xxhash64(*group))
    columns = keyed.columns
    keys = [*group, *order]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        first = last = None
        held = dict.fromkeys(names, 0)
        waiting = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if waiting is not None:
                yield waiting
            groups = batch.column("_group").to_numpy(zero_copy_only=False)
            starts = np.flatnonzero(np.r_[groups[0] != last if last is not None else True, groups[1:] != groups[:-1]])
            first = int(groups[0]) if first is None else first
            made = []
            for name, way in totals.items():
                join, part = WAYS[way]
                values = join.accumulate(batch.column(name).to_numpy(zero_copy_only=False))
                before = np.where(starts > 0, values[starts - 1], 0)
                lengths = np.diff(np.r_[starts, len(groups)])
                out = part(values, np.r_[np.zeros(len(groups) - lengths.sum(), np.int64), np.repeat(before, lengths)])
                to = starts[0] if len(starts) else len(groups)
                out[:to] = join(out[:to], np.int64(held[name]))
                held[name] = int(out[-1])
                made.append(pa.array(out))
            last = int(groups[-1])
            # The last row tells the next task what its first group brings along.
            waiting = pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns if c not in totals), *made,
                 pa.array(np.full(len(groups), task, np.int32)), pa.array(groups == first),
                 pa.array(np.zeros(len(groups), bool))], names=schema.names)
        if waiting is not None:
            end = np.zeros(waiting.num_rows, bool)
            end[-1] = True
            yield pa.RecordBatch.from_arrays([*waiting.columns[:-1], pa.array(end)], names=schema.names)

    schema = StructType([*(keyed.schema[c] for c in columns if c not in totals),
                         *(StructField(n, LongType()) for n in names), StructField("_task", IntegerType()),
                         StructField("_first", BooleanType()), StructField("_last", BooleanType())])
    limit_batches(spark)
    ranges = keyed.repartitionByRange(*keys).sortWithinPartitions(*keys)
    done = written(ranges.mapInArrow(run, schema), "ranges")
    moves, brought, before = [], dict.fromkeys(names, 0), None
    for row in done.filter("_last").select("_task", "_group", "_first", *names).orderBy("_task").collect():
        # The row's group may have begun before its task, which then adds to what the next task gets.
        if before is not None:
            moves.append((row["_task"], before, *(brought[n] for n in names)))
        whole = before == row["_group"] and row["_first"]
        brought = {n: int(WAYS[w][0](np.int64(row[n]), np.int64(brought[n] if whole else 0))) for n, w in totals.items()}
        before = row["_group"]
    carried = spark.createDataFrame(moves, StructType([
        StructField("_task", IntegerType()), StructField("_group", LongType()),
        *(StructField(f"_{n}", LongType()) for n in names)]))
    joined = done.join(F.broadcast(carried), ["_task", "_group"], "left")
    own = {n: F.coalesce(F.col(f"_{n}"), F.lit(0).cast("long")) for n in names}
    return joined.select(*[
        (F.col(c) + own[c] if totals[c] == "sum" else F.col(c).bitwiseXOR(own[c])).alias(c) if c in totals else F.col(c)
        for c in df.columns])
