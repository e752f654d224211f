"""Supervised subword embeddings: a text classifier learned from labelled documents.

Every word, pair of neighbouring words and run of three or four characters is hashed to a learned vector.  A document
is the average of its vectors, and a softmax layer turns it into class probabilities.  Stochastic gradient descent in
numpy learns vectors and layer together, on a bounded sample of labelled rows in one task.  Averages are linear, so
scoring needs only each vector's product with the layer: one small table that every task receives.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, StructField, StructType

from vitalframe.llm.text_batches import with_text_columns

BITS = 17
DIMENSIONS = 12
RUNS = (3, 4)
#: Most labelled rows that a model learns from, chosen by a hash of their id.
SAMPLE_ROWS = 6000
#: Steps of gradient descent, spread over as many passes as the sample needs.
STEPS = 20_000
RATE = 0.5

_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
_MIX = np.random.default_rng(5).integers(1, 1 << 32, 64, np.uint32) | np.uint32(1)


def _bucket(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    return (hashes >> np.uint32(32 - BITS)).astype(np.int32)


def feature_groups(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Groups of features of the joined texts: buckets, and where each text's own begin and end.

    The words come first, then pairs of words, then runs of characters by length.  A pair's hash is the difference of
    its words, so all immediate repetitions share one vector.
    """
    raw = [b" %b " % t.encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b"".join(raw), np.uint8)
    ends = np.cumsum([len(r) for r in raw])
    begins = ends - [len(r) for r in raw]
    white = _WHITE[data]
    data = np.where(white, np.uint8(0x20), data).astype(np.uint32)
    edges = np.flatnonzero(white[1:] != white[:-1]) + 1
    first, last = edges[::2], edges[1::2]
    if len(first):
        place = np.arange(len(data)) - np.repeat(first, np.diff(first, append=len(data)), axis=0) if first[0] == 0 else (
            np.arange(len(data)) - np.repeat(np.r_[0, first], np.diff(np.r_[0, first, len(data)])))
        words = np.add.reduceat(np.where(white, np.uint32(0), data * _MIX[place & 63]), first, dtype=np.uint32)
    else:
        words = np.zeros(0, np.uint32)
    low, high = np.searchsorted(first, begins), np.searchsorted(first, ends)
    yield _bucket(words), low, high
    yield _bucket((words[:-1] - words[1:]) * np.uint32(0x9E3779B1) + np.uint32(7)), low, np.maximum(low, high - 1)
    for n in RUNS:
        h = np.full(max(0, len(data) - n + 1), n, np.uint32)
        for k in range(n):
            h += data[k:len(data) - n + 1 + k] * _MIX[40 + k]
        yield _bucket(h), begins, np.maximum(begins, ends - n + 1)


def averaged(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Mean of ``values`` over each range, zero for an empty one."""
    out = np.zeros(len(low))
    full = np.flatnonzero(high > low)
    if len(full):
        pairs = np.stack([low[full], high[full]], 1).ravel()
        sums = np.add.reduceat(np.r_[values, 0.0], pairs)[::2]
        out[full] = sums / (high - low)[full]
    return out


class TextClassifier:
    """Per class and bucket the softmax term that the bucket's vector contributes, and the classes' constants."""

    def __init__(self, terms: np.ndarray, constants: np.ndarray):
        self.terms, self.constants = terms, constants

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, terms=self.terms, constants=self.constants)
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> TextClassifier:
        with np.load(io.BytesIO(data)) as x:
            return cls(x["terms"], x["constants"])

    def probabilities(self, texts: list[str]) -> np.ndarray:
        """Class probabilities, one row per text."""
        logits = np.tile(self.constants.astype(float), (len(texts), 1))
        groups = 2 + len(RUNS)
        for buckets, low, high in feature_groups(texts):
            for c, terms in enumerate(self.terms):
                logits[:, c] += averaged(terms[buckets], low, high) / groups
        odds = np.exp(logits - logits.max(1, keepdims=True))
        return odds / odds.sum(1, keepdims=True)


def learn(texts: list[str], labels: list[int], classes: int, seed: int = 0) -> TextClassifier:
    """Fit vectors and softmax layer by stochastic gradient descent, one document a step."""
    rng = np.random.default_rng(seed)
    documents = []
    for text in texts:
        ids, weights = [], []
        for buckets, low, high in feature_groups([text]):
            own = buckets[low[0]:high[0]]
            ids.append(own)
            weights.append(np.full(len(own), 1 / max(1, len(own)) / (2 + len(RUNS))))
        unique, back = np.unique(np.concatenate(ids), return_inverse=True)
        documents.append((unique, np.bincount(back, np.concatenate(weights), len(unique)).astype(np.float32)))
    vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (1 << BITS, DIMENSIONS)).astype(np.float32)
    layer = np.zeros((DIMENSIONS, classes), np.float32)
    constants = np.zeros(classes, np.float32)
    passes = max(1, round(STEPS / max(1, len(texts))))
    done, total = 0, passes * len(texts)
    for _ in range(passes):
        for i in rng.permutation(len(texts)):
            rate = RATE * (1 - done / total)
            done += 1
            ids, weights = documents[i]
            mean = weights @ vectors[ids]
            logits = mean @ layer + constants
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[labels[i]] -= 1
            # A vector's share of the mean is tiny in a long text, so its step is scaled by the largest share.
            vectors[ids] -= np.outer(weights * (rate / (weights.max(initial=0) or 1)), layer @ error)
            layer -= rate * np.outer(mean, error)
            constants -= 0.1 * rate * error
    return TextClassifier(np.ascontiguousarray((vectors @ layer).T), constants)


def fit(documents: DataFrame, labels: DataFrame, label: str, classes: int = 2,
        rows: int = SAMPLE_ROWS) -> TextClassifier:
    """Learn from at most ``rows`` labelled documents.

    ``labels`` holds ``doc_id`` and ``label`` (0 to ``classes`` - 1; others are left out).  Of a repeated id the
    lowest label counts.  Null texts are empty.  Without any labelled row all classes are equally likely.
    """
    chosen = (labels.filter(F.col(label).between(0, classes - 1) & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.min(label).cast("bigint").alias("_label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    sample = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = sorted({(row["doc_id"], row["text"], row["_label"]) for b in batches for row in b.to_pylist()})
        model = learn([f[1] for f in found], [f[2] for f in found], classes)
        yield pa.RecordBatch.from_arrays([pa.array([model.to_bytes()], pa.binary())], names=["model"])

    one = sample.repartition(1).mapInArrow(train, StructType([StructField("model", BinaryType())])).first()
    if one is None:
        return TextClassifier(np.zeros((classes, 1 << BITS), np.float32), np.zeros(classes, np.float32))
    return TextClassifier.from_bytes(bytes(one["model"]))


def score(documents: DataFrame, model: TextClassifier, keep_text: bool = False) -> DataFrame:
    """Add ``score``, the probability of the last class, from the whole text (null as empty) and nothing else."""
    shared = documents.sparkSession.sparkContext.broadcast(model.to_bytes())

    def start():
        own = TextClassifier.from_bytes(shared.value)

        def work(texts: list[str | None]) -> list[pa.Array]:
            return [pa.array(own.probabilities([t or "" for t in texts])[:, -1], pa.float64())]

        return work

    return with_text_columns(documents, "text", [StructField("score", DoubleType())], start, keep_text)
