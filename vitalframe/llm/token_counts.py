"""Token counts of documents in flat token files that have no index.

Such a file is nothing but ids of fixed width, with an end-of-document id after each document.  Files are read in
blocks; each block is searched for that id as one array.  A prefix scan over the blocks then tells every block where the
document began that its first separator ends, however many blocks ago, and how many documents and tokens came before.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalframe.llm.text_batches import written

BLOCK_BYTES = 4 << 20
#: Bytes that one task reads, block by block.
TASK_BYTES = 32 << 20


def blocks_of(spark: SparkSession, path: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``file, block, start, size``: byte ranges of all files under ``path``, dealt out to tasks."""
    files = spark.read.format("binaryFile").load(path).select(F.col("path").alias("file"), "length").filter("length > 0")
    total = files.agg(F.sum("length")).first()[0] or 0
    last = F.floor((F.col("length") - 1) / block_bytes)
    blocks = files.select("file", "length", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("block"))
    start = F.col("block") * block_bytes
    return blocks.select("file", "block", start.alias("start"), F.least(
        F.lit(block_bytes), F.col("length") - start).alias("size")).repartition(-(-total // TASK_BYTES) or 1)


def separators(blocks: DataFrame, end_id: int, width: int) -> DataFrame:
    """``file, block, n_tokens, ends``: where in each block a document has ended, counted in tokens."""
    kind = np.dtype(f"<u{width}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                if row["size"] % width:
                    raise ValueError(f"{row['file']} does not hold whole ids of {width} bytes")
                # Hadoop's names of S3 and its older forms are all s3 here.
                store, name = FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", row["file"]), "/:@"))
                with store.open_input_file(name) as file:
                    ids = np.frombuffer(file.read_at(row["size"], row["start"]), kind)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["file"]]), pa.array([row["block"]], pa.int64()), pa.array([len(ids)], pa.int64()),
                     pa.array([np.flatnonzero(ids == end_id) + 1], pa.list_(pa.int64()))],
                    names=["file", "block", "n_tokens", "ends"])

    return blocks.mapInArrow(run, "file string, block long, n_tokens long, ends array<long>")


def document_counts(spark: SparkSession, path: str, end_id: int, width: int = 2,
                    block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``document, start, n_tokens, closed`` for every document under ``path``, in order of file names.

    ``start`` counts the tokens of all documents before.  A document's tokens include its separator; tokens after a
    file's last separator form a document that is not ``closed``.  ``width`` is an id's number of bytes, which must
    divide ``block_bytes``.  Files may have any size, since tasks read only ranges of them; they lie on shared storage
    that pyarrow opens (a mounted folder, HDFS, S3, Google or Azure).  Empty files and folders hold no documents.
    """
    found = written(separators(blocks_of(spark, path, block_bytes), end_id, width), "separators")
    in_file = Window.partitionBy("file").orderBy("block")
    before, upto = in_file.rowsBetween(Window.unboundedPreceding, -1), in_file.rowsBetween(Window.unboundedPreceding, 0)
    d = found.withColumn("_at", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    last_end = F.col("_at") + F.element_at(F.when(F.size("ends") > 0, F.col("ends")), -1)
    is_last = F.lead("block").over(in_file).isNull()
    d = d.withColumns({"_last": last_end, "_final": is_last})
    d = d.withColumns({"_open": F.coalesce(F.max("_last").over(before), F.lit(0)),
                       "_left": F.coalesce(F.max("_last").over(upto), F.lit(0)),
                       "_docs": F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0))})
    stop = F.col("_at") + F.col("n_tokens")
    rest = F.col("_final") & (F.col("_left") < stop)
    ends = F.concat(F.transform("ends", lambda e: e + F.col("_at")),
                    F.when(rest, F.array(stop)).otherwise(F.array().cast("array<bigint>")))
    own = d.select("file", "_open", "_docs", "_left", rest.alias("_rest"), ends.alias("_ends"), stop.alias("_stop"))
    # One row for each file.
    files = own.groupBy("file").agg(F.max("_stop").alias("tokens"),
                                    F.max(F.col("_docs") + F.size("_ends")).alias("docs"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    moves = files.select(F.col("file"), F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("_tokens_before"),
                         F.coalesce(F.sum("docs").over(earlier), F.lit(0)).alias("_docs_before"))
    begun = F.concat(F.array("_open"), F.slice("_ends", 1, F.greatest(F.size("_ends") - 1, F.lit(0))))
    spans = own.filter(F.size("_ends") > 0).withColumn("_span", F.arrays_zip(begun.alias("a"), F.col("_ends").alias("b")))
    each = spans.join(moves, "file").select(
        "_tokens_before", "_docs_before", "_docs", "_rest", F.size("_ends").alias("_n"),
        F.posexplode("_span").alias("_k", "_s"))
    return each.select(
        (F.col("_docs_before") + F.col("_docs") + F.col("_k")).alias("document"),
        (F.col("_tokens_before") + F.col("_s.a")).alias("start"), (F.col("_s.b") - F.col("_s.a")).alias("n_tokens"),
        (~(F.col("_rest") & (F.col("_k") == F.col("_n") - 1))).alias("closed"))
