"""Near duplicates by 64-bit fingerprints of word runs, found through Golay codes.

A fingerprint is cut into three segments of at most 23 bits.  The binary Golay code puts every 23-bit word within three
bits of exactly one codeword, so a segment has one or six codewords that it, or a neighbour one bit away, decodes to;
two segments at most two bits apart always share one.  If two fingerprints differ in at most two bits, one of three
segments is equal.  A key therefore joins one whole segment with one codeword index of the next.  Fingerprints that
share a key are compared bit by bit, and links grow into components.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from vitalframe.llm.components import component_roots
from vitalframe.llm.text_batches import with_text_columns, written

#: Generator polynomial of the (23, 12) Golay code.
GENERATOR = 0b101011100011
SEGMENTS = ((0, 23), (23, 23), (46, 18))
#: The codewords cover differences of up to this many bits.
MAX_BITS = 2
#: Keys with more distinct fingerprints are linked through shared neighbours instead of pair by pair.
PAIRED_KEY = 48


def fingerprints(texts: list[str], words: int = 3, seed: int = 42) -> np.ndarray:
    """Fingerprint of each text: a bit is set if over half of its word runs have it set in their XXH64 hash."""
    hashes, counts = [], []
    digest = xxhash.xxh64_intdigest
    for text in texts:
        parts = text.encode("utf-8", "replace").lower().split()
        runs = [b" ".join(r) for r in zip(*(parts[k:] for k in range(words)))] or ([b" ".join(parts)] if parts else [])
        hashes.append(np.fromiter(map(digest, runs, repeat(seed)), np.uint64, len(runs)))
        counts.append(len(runs))
    out = np.zeros(len(texts), np.uint64)
    weights = np.uint64(1) << np.arange(64, dtype=np.uint64)
    for k, own in enumerate(hashes):
        if counts[k]:
            bits = np.zeros(64, np.int64)
            for part in np.array_split(own, -(-len(own) // 65536)):
                bits += np.unpackbits(part.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1,
                                      bitorder="little").sum(0, dtype=np.int64)
            out[k] = weights[2 * bits > counts[k]].sum(dtype=np.uint64)
    return out


def _remainder(word: int) -> int:
    for bit in range(22, 10, -1):
        if word >> bit & 1:
            word ^= GENERATOR << (bit - 11)
    return word


@lru_cache(1)
def golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of the upper 12 bits, and per remainder the up to six changes that lead to a codeword near by."""
    upper = np.array([_remainder(k << 11) for k in range(4096)], np.int64)
    single = [_remainder(1 << b) for b in range(23)]
    changes: list[list[int]] = [[] for _ in range(2048)]
    for weight in range(5):
        for bits in combinations(range(23), weight):
            rest = 0
            for b in bits:
                rest ^= single[b]
            nearest = changes[rest]
            # Four changes count only where the nearest codeword is three away: a neighbour then decodes to it.
            if weight < 4 or nearest[0].bit_count() == 3:
                nearest.append(sum(1 << b for b in bits))
    table = np.full((2048, 6), -1, np.int64)
    for rest, own in enumerate(changes):
        table[rest, :len(own)] = own
    return upper, table


def golay_indices(segments: np.ndarray) -> np.ndarray:
    """Up to six 12-bit codeword indices of each 23-bit segment; -1 fills unused places."""
    upper, table = golay_tables()
    change = table[upper[segments >> 11] ^ (segments & 0x7FF)]
    return np.where(change < 0, -1, (segments[:, None] ^ change) >> 11)


def fuzzy_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the fingerprints, and for each key the position of its fingerprint."""
    prints = prints.astype(np.uint64)
    parts = [((prints >> np.uint64(at)) & np.uint64((1 << n) - 1)).astype(np.int64) for at, n in SEGMENTS]
    keys, rows = [], []
    for k, part in enumerate(parts):
        near = golay_indices(parts[(k + 1) % 3])
        row, place = np.nonzero(near >= 0)
        keys.append((k << 40) | (part[row] << 12) | near[row, place])
        rows.append(row)
    return np.concatenate(keys), np.concatenate(rows)


def with_fingerprints(df: DataFrame, words: int = 3, seed: int = 42, keep_text: bool = False) -> DataFrame:
    """Add ``print``, the fingerprint as a signed 64-bit integer.  Null texts have no words and the fingerprint zero."""

    def start():
        return lambda texts: [pa.array(fingerprints([t or "" for t in texts], words, seed).view(np.int64))]

    return with_text_columns(df, "text", [StructField("print", LongType())], start, keep_text)


def links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``u, v`` that connect all fingerprints (distinct ``print``) at most ``max_bits`` apart.

    Keys that few fingerprints share give every such pair.  Where many share one, each fingerprint is sent to all
    words within one bit of it: two meet there exactly if they differ in at most two bits, at most 65 meet in one
    place, and linking those to the least of them connects the same components without listing all pairs.
    """
    if max_bits not in (1, 2):
        raise ValueError("the code covers distances of one or two bits")

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy(zero_copy_only=False)
            keys, rows = fuzzy_keys(own.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(own[rows])], names=["key", "print"])

    schema = StructType([StructField("key", LongType()), StructField("print", LongType())])
    keys = prints.select("print").mapInArrow(keyed, schema)
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    members = written(keys.join(shared, "key"), "fuzzy-keys")
    few = members.filter(F.col("n") <= PAIRED_KEY)
    apart = F.bit_count(F.col("a.print").bitwiseXOR(F.col("b.print")))
    pairs = few.alias("a").join(few.alias("b"), (F.col("a.key") == F.col("b.key"))
                                & (F.col("a.print") < F.col("b.print")) & (apart <= max_bits))
    found = pairs.select(F.col("a.print").alias("u"), F.col("b.print").alias("v"))
    many = members.filter(F.col("n") > PAIRED_KEY).select("print").distinct()
    bits = F.array(*[F.lit(x).cast("bigint") for x in (0, *(1 << b for b in range(63)), -(1 << 63))])
    here = F.col("print").bitwiseXOR(F.col("bit"))
    # For a distance of one, two fingerprints meet where their differing bit, named in the place, is set.
    place = here if max_bits == 2 else F.struct(F.col("print").bitwiseOR(F.col("bit")), "bit")
    places = many.select("print", F.explode(bits).alias("bit")).select("print", place.alias("place"))
    met = places.groupBy("place").agg(F.collect_list("print").alias("all")).filter(F.size("all") > 1)
    star = met.select(F.array_min("all").alias("u"), F.explode("all").alias("v")).filter("u != v")
    return found.union(star)


def rooted_fingerprints(printed: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``print, root`` for every distinct ``print``: fingerprints reachable over close links have one root."""
    distinct = written(printed.select("print").distinct(), "distinct-fingerprints")
    roots = component_roots(links(distinct, max_bits)).withColumnRenamed("node", "print")
    return written(distinct.join(roots, "print", "left").select("print", F.coalesce("root", "print").alias("root")), "roots")


def components(documents: DataFrame, words: int = 3, max_bits: int = MAX_BITS, seed: int = 42) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row: hex fingerprint and least id reachable over close links.

    Equal texts share a fingerprint and so a component; texts without words share the fingerprint zero.  Rows without
    an id take part in links; a component of such rows only has a null id.  Repeated rows give repeated results.
    """
    printed = written(with_fingerprints(documents.select("doc_id", "text"), words, seed), "fingerprints")
    rooted = rooted_fingerprints(printed, max_bits)
    own = printed.groupBy("print").agg(F.min("doc_id").alias("least")).join(rooted, "print")
    least = own.groupBy("root").agg(F.min("least").alias("component_id"))
    ids = own.join(least, "root").select("print", "component_id")
    return printed.join(ids, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each(documents: DataFrame, words: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents without near duplicates: of each component the row with the least id stays.

    Rows are told apart by id and text, so ids may repeat or be missing: of rows with one id that with the least hash of
    its text stays, and a row without an id only where its component has no other.  Of equal rows one stays.
    """
    key = F.xxhash64("text")
    printed = written(with_fingerprints(documents.select("doc_id", "text", key.alias("_key")), words), "fingerprints")
    rooted = rooted_fingerprints(printed, max_bits)
    rows = printed.groupBy("print", "doc_id", "_key").agg(F.count(F.lit(1)).alias("_rows"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "_key", "_rows")).alias("s")
    # Each fingerprint settles its own rows first, so that one with many rows moves on as one.
    best = rows.groupBy("print").agg(first).join(rooted, "print").groupBy("root").agg(F.min("s").alias("s"))
    stay = best.select(F.col("s.doc_id").alias("_id"), "s._key", "s._rows")
    found = documents.join(stay, F.col("doc_id").eqNullSafe(F.col("_id")) & (key == F.col("_key")))
    again = found.filter("_rows > 1").select(*documents.columns).dropDuplicates(["doc_id", "text"])
    return found.filter("_rows = 1").select(*documents.columns).union(again)
