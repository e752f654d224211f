"""Token files with direct access to any token.

Ids are cut into bytes.  The lowest bytes of all ids form the first level; a bitmap marks the ids that go on, and their
next bytes form the second level, and so forth.  A directory counts the marks before every block of a bitmap, so the
place of an id's next byte follows from one lookup and one short count: any token is read without decoding others.
Files are Parquet tables whose rows hold such codes for about a million tokens of consecutive documents.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalframe.llm.text_batches import limit_batches, slices
from vitalframe.llm.word_tokens import word_tokens

#: Bytes of a bitmap between two entries of its directory.
RANK_BYTES = 64
#: Tokens after which a new row begins; a longer document has a row of its own.
ROW_TOKENS = 1 << 20


def pack_ids(ids: np.ndarray) -> bytes:
    """Directly addressable codes of unsigned 32-bit ids."""
    levels, rest = [], ids.astype(np.uint32)
    while True:
        more = rest > 0xFF
        marks = np.packbits(more, bitorder="little")
        blocks = np.add.reduceat(np.bitwise_count(marks).astype(np.uint32), np.arange(0, len(marks), RANK_BYTES)) if len(
            marks) else np.zeros(0, np.uint32)
        ranks = (np.cumsum(blocks) - blocks).astype("<u4")
        levels.append(struct.pack("<Q", len(rest)) + (rest & 0xFF).astype(np.uint8).tobytes() + marks.tobytes()
                      + ranks.tobytes())
        rest = rest[more] >> 8
        if not len(rest):
            return struct.pack("<B", len(levels)) + b"".join(levels)


class PackedIds:
    """Reads ids out of their codes."""

    def __init__(self, codes: bytes):
        self.levels, at = [], 1
        for _ in range(codes[0]):
            n = struct.unpack_from("<Q", codes, at)[0]
            marks = -(-n // 8)
            blocks = -(-marks // RANK_BYTES)
            self.levels.append((np.frombuffer(codes, np.uint8, n, at + 8),
                                np.frombuffer(codes, np.uint8, marks, at + 8 + n),
                                np.frombuffer(codes, "<u4", blocks, at + 8 + n + marks)))
            at += 8 + n + marks + 4 * blocks

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def __getitem__(self, i: int) -> int:
        """The id at place ``i``, from one byte of each level that it reaches."""
        out = 0
        for k, (low, marks, ranks) in enumerate(self.levels):
            out |= int(low[i]) << (8 * k)
            byte, bit = divmod(i, 8)
            if not marks[byte] >> bit & 1:
                break
            block = byte // RANK_BYTES
            i = int(ranks[block]) + int(np.bitwise_count(marks[block * RANK_BYTES:byte]).sum()) + (
                int(marks[byte]) & ((1 << bit) - 1)).bit_count()
        return out

    def all(self) -> np.ndarray:
        """All ids in order."""
        out = np.zeros(0, np.uint32)
        for low, marks, _ in reversed(self.levels):
            higher, out = out, low.astype(np.uint32)
            more = np.unpackbits(marks, count=len(low), bitorder="little").view(bool)
            out[more] |= higher << np.uint32(8)
        return out


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every whole text and write the ids, with ``end_id`` after each document, in ascending ``doc_id`` order.

    ``tokenizer`` is the path of a tokenizer definition, read by the driver.  Null texts are empty; rows without an id
    come first; rows that repeat an id are ordered by text.  ``path`` must not exist yet.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    shared = documents.sparkSession.sparkContext.broadcast(definition)
    # The last key spreads many equal rows over several tasks.
    rows = documents.select("doc_id", "text", F.xxhash64("text").alias("_hash"), F.rand(7).alias("_any"))
    keys = [F.col("doc_id").asc_nulls_first(), "_hash", "_any"]
    ordered = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).select("doc_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, task = word_tokens(shared.value), TaskContext.get().partitionId()
        end = struct.pack("<I", end_id)
        names, held, first, size = [], [], 0, 0

        def row() -> pa.RecordBatch:
            ends = np.cumsum([len(x) // 4 for x in held])
            codes = pack_ids(np.frombuffer(b"".join(held), "<u4"))
            return pa.RecordBatch.from_arrays(
                [pa.array([task], pa.int64()), pa.array([first], pa.int64()), pa.array([int(ends[-1])], pa.int64()),
                 pa.array([names], pa.list_(pa.int64())), pa.array([ends.tolist()], pa.list_(pa.int64())),
                 pa.array([codes], pa.binary())],
                names=["task", "first", "n_tokens", "doc_ids", "doc_ends", "codes"])

        for batch in batches:
            for part in slices(batch, "text"):
                for name, ids in zip(part.column("doc_id").to_pylist(), own.encode(part.column("text").to_pylist())):
                    names.append(name)
                    held.append(ids + end)
                    size += len(ids) // 4 + 1
                    if size >= ROW_TOKENS:
                        yield row()
                        names, held, first, size = [], [], first + size, 0
        if held:
            yield row()

    limit_batches(documents.sparkSession)
    ordered.mapInArrow(run, "task long, first long, n_tokens long, doc_ids array<long>, doc_ends array<long>, "
                            "codes binary").write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Rows of token files with ``start``, the number of tokens in all rows before."""
    rows = spark.read.parquet(path)
    tasks = rows.groupBy("task").agg(F.sum("n_tokens").alias("n"))  # one row for each file
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = tasks.select("task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
    # The small side has a few bytes for each file, so the codes need not be shuffled.
    return rows.join(F.broadcast(starts), "task").withColumn("start", F.col("_before") + F.col("first")).drop("_before")


def document_index(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in token files."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = PackedIds(row["codes"]).all().astype("<u4")
                begins = [0, *row["doc_ends"][:-1]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array([row["start"] + b for b in begins], pa.int64()),
                     pa.array([e - b for b, e in zip(begins, row["doc_ends"])], pa.int64()),
                     pa.array([zlib.crc32(ids[b:e]) for b, e in zip(begins, row["doc_ends"])], pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    limit_batches(spark)
    return read_token_files(spark, path).select("start", "doc_ids", "doc_ends", "codes").mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids_crc32 long")
