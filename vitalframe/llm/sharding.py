"""Shards of nearly equal bytes from groups that must not be split, by Karmarkar-Karp differencing.

Differencing keeps partial partitions and again and again combines the two with the largest spread, the fullest part of
one with the emptiest of the other.  Here it runs in levels: tasks difference blocks of groups into parts, parts become
the items of the next level, and the last level, a bounded number of items, is differenced into the shards.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from vitalframe.llm.text_batches import written

#: The last level takes at most twice as many items, in one task.
LAST_ITEMS = 24_000
#: Most items of one block; blocks below the last level are as small as that level allows, for a finer choice.
#: A task takes on as many blocks as hold this many items.
BLOCK_ITEMS = 20_000


def differenced(sizes: list[int], parts: int) -> list[int]:
    """Part of each item, 0 to ``parts`` - 1, so that the sums of the parts are nearly equal."""
    if not sizes:
        return []
    empty = [0] * (parts - 1)
    heap = [(-s, i, [s, *empty]) for i, s in enumerate(sizes)]
    heapq.heapify(heap)
    merges = []
    node, last = len(sizes), parts - 1
    while len(heap) > 1:
        _, a, first = heapq.heappop(heap)
        _, b, second = heapq.heappop(heap)
        sums = [x + y for x, y in zip(first, reversed(second))]
        order = sorted(range(parts), key=sums.__getitem__, reverse=True)
        merges.append((a, b, order))
        sums = [sums[i] for i in order]
        heapq.heappush(heap, (sums[-1] - sums[0], node, sums))
        node += 1
    # From the top down: which part the places of each partial partition have become.
    places = {node - 1: list(range(parts))}
    for a, b, order in reversed(merges):
        node -= 1
        own = places.pop(node)
        one, other = [0] * parts, [0] * parts
        for part, place in zip(own, order):
            one[place] = part
            other[last - place] = part
        places[a], places[b] = one, other
    return [places[i][0] for i in range(len(sizes))]


def _parts_of_blocks(items: DataFrame, parts: int, block: int) -> DataFrame:
    """``item, part`` and the item's ``bytes``; every ``block`` rows of a task are differenced by themselves.

    A task's last block is up to half a block larger or smaller, so that a few rows left over give no parts of their own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40
        held: list[pa.RecordBatch] = []

        def dealt(rows: pa.Table) -> pa.RecordBatch:
            nonlocal first
            own = differenced(rows["bytes"].to_pylist(), parts)
            part = pa.array([first + p for p in own], pa.int64())
            first += parts
            return pa.RecordBatch.from_arrays(
                [rows["item"].combine_chunks(), part, rows["bytes"].combine_chunks()], names=["item", "part", "bytes"])

        for batch in batches:
            held.append(batch)
            rows = pa.Table.from_batches(held)
            while 2 * rows.num_rows >= 3 * block:
                yield dealt(rows.slice(0, block))
                rows = rows.slice(block)
            held = rows.to_batches()
        if sum(b.num_rows for b in held):
            yield dealt(pa.Table.from_batches(held))

    return items.select("item", "bytes").mapInArrow(run, "item long, part long, bytes long")


def group_shards(groups: DataFrame, shards: int) -> DataFrame:
    """``item, shard`` for indivisible groups given as ``item`` (a number of their own) and ``bytes``."""
    levels = []
    items = groups
    while (n := items.count()) > 2 * LAST_ITEMS:
        block = min(BLOCK_ITEMS, max(2 * shards, -(-2 * shards * n // (3 * LAST_ITEMS))))
        # Few tasks of whole blocks: each task returns parts of its own, and small ones cost more than their work.
        tasks = -(-n // (block * max(1, BLOCK_ITEMS // block)))
        level = written(_parts_of_blocks(items.repartition(tasks), shards, block), "differenced")
        levels.append(level)
        items = level.groupBy("part").agg(F.sum("bytes").alias("bytes")).withColumnRenamed("part", "item")
    last = _parts_of_blocks(items.repartition(1), shards, 3 * LAST_ITEMS)
    dealt = written(last.select("item", F.pmod("part", F.lit(1 << 40)).cast("int").alias("shard")), "shards")
    for level in reversed(levels):
        dealt = level.select("item", "part").join(dealt.withColumnRenamed("item", "part"), "part").select("item", "shard")
    return dealt


def with_slots(df: DataFrame, key: str = "shard") -> DataFrame:
    """Number the rows of each ``key`` from 0 without gaps, in a new column ``slot``.

    Tasks count their own rows, then every task's numbers move up by what earlier tasks hold, so a large shard needs no
    task of its own.  ``key`` must hold small integers.
    """
    columns = df.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        counts: dict[int, int] = {}
        for batch in batches:
            keys = batch.column(key).to_numpy(zero_copy_only=False)
            local = np.zeros(len(keys), np.int64)
            for k in np.unique(keys).tolist():
                at = np.flatnonzero(keys == k)
                local[at] = counts.get(k, 0) + np.arange(len(at))
                counts[k] = counts.get(k, 0) + len(at)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(keys), task, np.int64)), pa.array(local)],
                names=[*columns, "_task", "_local"])

    schema = StructType([*df.schema.fields, StructField("_task", LongType()), StructField("_local", LongType())])
    counted = written(df.mapInArrow(run, schema), "slots")
    before = Window.partitionBy(key).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    moves = counted.groupBy(key, "_task").count().select(
        key, "_task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    return counted.join(moves, [key, "_task"]).withColumn("slot", F.col("_before") + F.col("_local")).select(
        *columns, "slot")


def balanced_shards(documents: DataFrame, shards: int = 24) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` of every row; equal texts share a shard.

    A row's size is its text's UTF-8 bytes and eight more; null texts count as empty, and a table without rows gives none.  Shards differ by a small share
    of their size, unless one group alone is larger than a shard should be; then the others share the rest evenly.
    """
    text = F.coalesce("text", F.lit(""))
    rows = written(documents.select(
        "doc_id", (F.octet_length(text) + 8).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("item")), "sizes")
    groups = rows.groupBy("item").agg(F.sum("size").alias("bytes"))
    return with_slots(rows.join(group_shards(groups, shards), "item").drop("item"))
