"""Exact top-k search by inner product over an impact-ordered index.

Components are integers, so a vector is a set of postings (dimension, impact).  The index deals them out to segments by
the size of the impact.  A search adds up segments from the largest impacts down.  After each, the length of what is
still missing of a vector bounds its final score from both sides.  Once the bounds prove that only few vectors can be
among the best k, those are scored exactly; otherwise the next segment follows, down to the last.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEGMENTS = 8
#: Rows of one index block, and queries that meet a block in one task.
BLOCK_ROWS = 8192
QUERY_ROWS = 8192
#: Queries whose scores are held at once.
HELD = 256
#: Segments that hold more than this share of all components are kept as a matrix, which adds up faster than lists.
DENSE = 0.08
#: Share of a block that may be left when exact scoring takes over.
LEFT = 0.02


class ImpactIndex:
    """Postings of a block of integer vectors in segments of falling impact.

    A segment lists for each dimension which vectors have an impact of its size there, and the impacts.  Where most
    vectors would be listed, as among small impacts, it is a matrix instead.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order].astype(np.int64)
        self.values = values = self.vectors.astype(np.float64)
        impact = np.abs(values)
        top = max(1.0, impact.max(initial=0))
        self.largest, self.length = top, np.sqrt((values ** 2).sum(1))
        level = np.ceil(impact * SEGMENTS / top).astype(np.int8)
        self.segments, self.missing = [], []
        for k in range(SEGMENTS, 0, -1):
            held = level == k
            if held.mean() > DENSE:
                self.segments.append(np.where(held, values, 0))
                self.missing.append(np.sqrt((np.where(level < k, values, 0) ** 2).sum(1)))
                continue
            dimension, row = np.nonzero(held.T)
            if len(row):
                cuts = np.flatnonzero(np.diff(dimension)) + 1
                self.segments.append([(d[0], r, values[r, d[0]]) for d, r in
                                      zip(np.split(dimension, cuts), np.split(row, cuts))])
                self.missing.append(np.sqrt((np.where(level < k, values, 0) ** 2).sum(1)))

    def exact(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        """Inner products in whole numbers, of any size."""
        bound = self.largest * max(1.0, np.abs(query.astype(np.float64)).max(initial=0)) * len(query)
        if bound < 2 ** 53:  # doubles are exact so far
            return (self.values[rows] @ query.astype(np.float64)).astype(np.int64)
        if bound < 2 ** 62:
            return self.vectors[rows] @ query
        return self.vectors[rows].astype(object) @ query.astype(object)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each query's best ``k`` other vectors: query ids, vector ids and scores; ties go to smaller ids."""
        asked = queries.astype(np.float64)
        length = np.sqrt((asked ** 2).sum(1))
        wanted = min(k + 1, len(self.ids))  # the query itself may be among them
        scores = np.zeros((len(queries), len(self.ids)))
        possible = np.ones(scores.shape, bool)
        rounding = np.outer(length, self.length) * 1e-12
        for segment, missing in zip(self.segments, self.missing):
            if isinstance(segment, np.ndarray):
                scores += asked @ segment.T
            else:
                listed = np.zeros(scores.shape[::-1])  # vectors as rows: a posting adds to one run of memory
                for dimension, rows, impacts in segment:
                    listed[rows] += impacts[:, None] * asked[:, dimension]
                scores += listed.T
            if (2 * missing.min() * length > np.ptp(scores, 1)).all():
                continue  # bounds this wide cannot rule out anything yet
            slack = np.outer(length, missing) * (1 + 1e-9) + rounding
            proven = np.partition(scores - slack, len(self.ids) - wanted, axis=1)[:, len(self.ids) - wanted]
            possible = scores + slack >= proven[:, None]
            if possible.mean() <= LEFT:
                break
        out: list[tuple[np.ndarray, np.ndarray]] = []
        for q, row in enumerate(possible):
            near = np.flatnonzero(row)
            near = near[self.ids[near] != query_ids[q]]
            found = self.exact(near, queries[q])
            best = np.argsort(-found, kind="stable")[:k]  # ids ascend already
            out.append((self.ids[near[best]], found[best]))
        return (np.repeat(query_ids, [len(x[0]) for x in out]), np.concatenate([x[0] for x in out]),
                np.concatenate([x[1] for x in out]))


def integer_vectors(df: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """``vec_id, parts``: components times ``scale``, rounded down.

    Rows without an id, and vectors that are null or hold a null or non-finite component, are left out.  Of rows that
    repeat an id the greatest vector counts.  Scaled components beyond 64 bits count as the largest.
    """
    usable = F.forall(F.col(vector_col), lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    parts = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * scale))
    return (df.filter(F.col(id_col).isNotNull() & F.coalesce(usable, F.lit(False)))
            .select(F.col(id_col).cast("bigint").alias("vec_id"), parts.alias("parts"))
            .groupBy("vec_id").agg(F.max("parts").alias("parts")))


def _matrix(parts: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows, shorter ones filled up with zeros."""
    rows = parts.combine_chunks()
    rows = pa.concat_arrays(rows.chunks) if isinstance(rows, pa.ChunkedArray) else rows
    sizes = rows.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = rows.flatten().to_numpy(zero_copy_only=False)
    return out


def top_k(df: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
          scale: int = 64) -> DataFrame:
    """``query_id, rank, vec_id, score`` of each query's ``k`` highest integer inner products with other rows.

    ``is_query`` is a condition on ``vec_id``.  Queries meet the index block by block; every meeting is one bounded
    task that returns at most ``k`` rows a query.  Scores beyond 64 bits are ranked whole and returned as the largest.  Vectors of unequal length count as filled up with zeros.
    """
    vectors = integer_vectors(df, id_col, vector_col, scale)
    queries = vectors.filter(is_query)
    sizes = vectors.agg(F.count(F.lit(1)).alias("n"), F.count_if(is_query).alias("q")).first()
    blocks, parts = -(-max(1, sizes["n"]) // BLOCK_ROWS), -(-max(1, sizes["q"]) // QUERY_ROWS)

    def one_of(n: int, seed: int) -> Column:
        return F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(n)).cast("int")

    def all_of(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    index = vectors.select("vec_id", "parts", one_of(blocks, 1).alias("block"), all_of(parts).alias("part"))
    asked = queries.select("vec_id", "parts", all_of(blocks).alias("block"), one_of(parts, 2).alias("part"))

    def meet(rows: pa.Table, wanted: pa.Table) -> pa.Table:
        found = []
        if len(rows) and len(wanted):
            width = max(max(t["parts"].combine_chunks().value_lengths().to_pylist()) for t in (rows, wanted))
            own = ImpactIndex(rows["vec_id"].to_numpy(), _matrix(rows["parts"], width))
            ids, vectors = wanted["vec_id"].to_numpy(), _matrix(wanted["parts"], width)
            found = [own.search(ids[i:i + HELD], vectors[i:i + HELD], k) for i in range(0, len(ids), HELD)]
        ids, others, scores = [np.concatenate([x[c] for x in found]) if found else np.zeros(0, np.int64) for c in range(3)]
        # Scores may exceed 64 bits: the upper part, then the lower 62 bits, put them in order.
        parts = (scores >> 62).astype(np.int64), (scores & 2 ** 62 - 1).astype(np.int64)
        return pa.table({"query_id": ids, "vec_id": others, "upper": parts[0], "lower": parts[1]})

    met = index.groupBy("block", "part").cogroup(asked.groupBy("block", "part")).applyInArrow(
        meet, "query_id long, vec_id long, upper long, lower long")
    best = Window.partitionBy("query_id").orderBy(F.desc("upper"), F.desc("lower"), "vec_id")
    score = (F.when(F.col("upper") > 1, F.lit(2 ** 63 - 1)).when(F.col("upper") < -2, F.lit(-2 ** 63))
             .otherwise(F.shiftleft("upper", 62).bitwiseOR(F.col("lower"))))
    return met.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", score.alias("score"))
