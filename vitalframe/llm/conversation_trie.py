"""The trie of conversations that begin alike, with totals over the subtrees of its nodes.

A node is a distinct sequence of first turns.  Each turn's hash depends on its place, so that running totals of hashes
name the nodes of a conversation, however long it is.

Sums over subtrees come from a centroid decomposition of the forest that the edges to parents form.  A subtree's centroid
is the deepest node that still has about half of its conversations: the last whose count has as many binary digits as the
top's.  Taking out the path from the centroid up to the top leaves components with at most half as many conversations,
which are split in the same way.  Every component's total then moves up: it is added along the path that it hangs from,
from there to the top, and goes on to the next path.  No node has more such paths above it than its root's count has
binary digits.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalframe.llm.scans import running
from vitalframe.llm.text_batches import written

#: Ids of one chunk that tasks join to a text before a node's chunks meet.
CHUNK_IDS = 100_000
KEY = ["a", "b"]


def node_rows(turns: DataFrame) -> DataFrame:
    """``conv_id, depth, a, b, up_a, up_b, size`` for every turn: its node, the node before and its text's bytes.

    Turns follow ``turn``, null first, then role and a hash of their text.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    own = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn"), role.alias("role"),
        F.octet_length(text).cast("long").alias("size"), F.xxhash64(F.lit(1), role, text).alias("h1"),
        F.xxhash64(F.lit(2), text, role).alias("h2"), F.lit(1).cast("long").alias("depth"))
    placed = running(own, ["conv_id"], ["turn", "role", "h1"], {"depth": "sum"})
    hashed = placed.select("conv_id", "depth", "size", F.xxhash64("depth", "h1", "h2").alias("own_a"),
                           F.xxhash64("h2", "depth", "h1").alias("own_b"))
    chained = running(hashed.withColumns({"a": F.col("own_a"), "b": F.col("own_b")}), ["conv_id"], ["depth"],
                      {"a": "xor", "b": "xor"})
    return chained.select("conv_id", "depth", "a", "b", F.col("a").bitwiseXOR(F.col("own_a")).alias("up_a"),
                          F.col("b").bitwiseXOR(F.col("own_b")).alias("up_b"), "size")


def centroid_paths(nodes: DataFrame) -> DataFrame:
    """``a, b, path_a, path_b``: the centroid at the lower end of each node's path.

    A node goes on to the child whose count has as many binary digits as its own; there is one at most.  Each round
    doubles how far a node sees down its path.
    """
    digits = F.length(F.bin("n_convs"))
    below = nodes.select(F.col("up_a").alias("a"), F.col("up_b").alias("b"), F.col("a").alias("to_a"),
                         F.col("b").alias("to_b"), digits.alias("_digits"), "depth").filter("depth > 0")
    own = nodes.select(*KEY, digits.alias("_digits"))
    now = written(own.join(below.drop("depth"), [*KEY, "_digits"], "left").select(
        *KEY, F.coalesce("to_a", "a").alias("path_a"), F.coalesce("to_b", "b").alias("path_b")), "centroid-paths")
    while True:
        nexts = now.select(F.col("a").alias("path_a"), F.col("b").alias("path_b"), F.col("path_a").alias("to_a"),
                           F.col("path_b").alias("to_b"))
        # Nodes that see the end of their path already are done; the others look from where they are.
        moved = written(now.join(nexts, ["path_a", "path_b"]).select(
            *KEY, F.col("to_a").alias("path_a"), F.col("to_b").alias("path_b"),
            ((F.col("to_a") != F.col("path_a")) | (F.col("to_b") != F.col("path_b"))).alias("_moved")),
            "centroid-paths")
        now = moved.drop("_moved")
        if moved.filter("_moved").isEmpty():
            return now


def subtree_sums(nodes: DataFrame, sums: list[str]) -> DataFrame:
    """``a, b`` and the ``sums`` over each node's subtree, by centroid paths.

    ``nodes`` has ``a, b`` and its parent's ``up_a, up_b``, ``depth`` (0 for a root), ``n_convs``, which no child may have
    more of than its parent, nor all children together, and columns of integers to sum.
    """
    placed = written(nodes.join(centroid_paths(nodes), KEY), "paths")
    path = ["path_a", "path_b"]
    # What a path's top adds to: the path that its parent lies on, from the parent's depth up.
    tops = placed.groupBy(*path).agg(F.min_by(F.struct("up_a", "up_b", "depth"), "depth").alias("t"),
                                     *[F.sum(s).alias(s) for s in sums]).filter("t.depth > 0")
    at = placed.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("path_a").alias("on_a"),
                       F.col("path_b").alias("on_b"))
    hung = written(tops.select(*path, "t.up_a", "t.up_b", *sums).join(at, ["up_a", "up_b"]), "components")
    arrived = [placed.select(*KEY, *sums)]
    moving = hung
    while not moving.isEmpty():
        arrived.append(moving.groupBy(F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(
            *[F.sum(s).alias(s) for s in sums]))
        onward = moving.groupBy(F.col("on_a").alias("path_a"), F.col("on_b").alias("path_b")).agg(
            *[F.sum(s).alias(s) for s in sums])
        moving = written(onward.join(hung.drop(*sums), path), "components")
    received = arrived[0]
    for more in arrived[1:]:
        received = received.union(more)
    own = received.groupBy(*KEY).agg(*[F.sum(s).alias(s) for s in sums])
    upward = placed.select(*KEY, *path, (-F.col("depth")).alias("_up")).join(own, KEY)
    return running(upward, path, ["_up"], dict.fromkeys(sums, "sum")).select(*KEY, *sums)


def joined_digests(ends: DataFrame) -> DataFrame:
    """``a, b, ends_sha256``: SHA-256 of the ids that end at each node, ascending and joined by commas.

    The ids of a node may lie in many tasks.  Each joins its own to texts first, so the one task that a digest takes,
    since each byte depends on all before, reads few long rows one after the other.
    """

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, first, ids = None, None, []

        def chunk() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"a": [key[0]], "b": [key[1]], "first": [first], "ids": [",".join(ids)]})

        for batch in batches:
            for a, b, own in zip(*(c.to_pylist() for c in batch.columns)):
                if ids and (key != (a, b) or len(ids) >= CHUNK_IDS):
                    yield chunk()
                    ids = []
                if not ids:
                    key, first = (a, b), own
                ids.append(str(own))
        if ids:
            yield chunk()

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        for batch in batches:
            found = []
            for a, b, _, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if key == (a, b):
                    state.update(b"," + ids.encode())
                    continue
                if key:
                    found.append((*key, state.hexdigest()))
                key, state = (a, b), sha256(ids.encode())
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found)], names=[*KEY, "ends_sha256"])
        if key:
            yield pa.RecordBatch.from_pydict({"a": [key[0]], "b": [key[1]], "ends_sha256": [state.hexdigest()]})

    order = [*KEY, "conv_id"]
    texts = ends.select(*order).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        chunks, "a long, b long, first long, ids string")
    return texts.repartition(*KEY).sortWithinPartitions(*KEY, "first").mapInArrow(
        digests, "a long, b long, ends_sha256 string")


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every node of the trie of ``turns`` (``conv_id, turn, role, text``), the textless root included.

    ``conv_id`` is the least of the conversations that begin with the node's turns, ``n_convs`` their number and
    ``parent_conv_id`` the parent's id (null for the root).  ``n_children`` counts children, ``n_leaves`` childless nodes
    of the subtree.  ``saved_tokens`` sums over the subtree how many bytes of last texts need not be stored again.
    ``ends_sha256`` stands for the ids of the conversations that end here.

    ``conversations`` may name ids (``conv_id``) without any turn; they end at the root.  Rows without an id belong to no
    conversation.  Null roles and texts are empty.  Repeated rows are turns of their own.  Without conversations there is
    no node.
    """
    rows = written(node_rows(turns), "trie-rows")
    every = rows.select("conv_id")
    if conversations is not None:
        every = every.union(conversations.filter("conv_id is not null").select(F.col("conv_id").cast("long")))
    every = every.distinct()
    zero = F.lit(0).cast("long")
    nodes = rows.groupBy(*KEY).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.first("depth").alias("depth"),
        F.first("up_a").alias("up_a"), F.first("up_b").alias("up_b"), F.first("size").alias("size"))
    root = every.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).filter("n_convs > 0").select(
        zero.alias("a"), zero.alias("b"), "conv_id", "n_convs", zero.alias("depth"), zero.alias("up_a"),
        zero.alias("up_b"), zero.alias("size"))
    nodes = written(nodes.union(root), "trie-nodes")
    # A node that one conversation has to itself lies above one leaf and saves nothing.
    children = nodes.filter("depth > 0").groupBy(F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(
        F.count(F.lit(1)).alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("_single"))
    d = written(nodes.join(children, KEY, "left").withColumns({
        "n_children": F.coalesce("n_children", zero),
        "n_leaves": F.coalesce("_single", zero) + (F.coalesce("n_children", zero) == 0).cast("long"),
        "saved_tokens": (F.col("n_convs") - 1) * F.col("size")}).drop("_single"), "trie-nodes")
    shared = d.filter("n_convs > 1 or depth = 0")
    sums = subtree_sums(shared.select(*KEY, "up_a", "up_b", "depth", "n_convs", "n_leaves", "saved_tokens"),
                        ["n_leaves", "saved_tokens"])
    last = rows.groupBy("conv_id").agg(F.max_by(F.struct(*KEY), "depth").alias("k"))
    ends = every.join(last, "conv_id", "left").select("conv_id", *[F.coalesce(f"k.{c}", zero).alias(c) for c in KEY])
    parents = shared.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("_parent"))
    # Below a node of a single conversation the parent's id is the node's own.
    placed = written(d.join(parents, ["up_a", "up_b"], "left").withColumn("parent_conv_id", F.when(
        F.col("depth") > 0, F.coalesce("_parent", "conv_id"))), "trie-nodes")
    named = placed.select(*KEY, "conv_id", "depth", "parent_conv_id", "n_convs", "n_children")
    full = named.join(sums, KEY, "left").join(joined_digests(ends), KEY, "left")
    return full.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"),
        F.coalesce("saved_tokens", zero).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
