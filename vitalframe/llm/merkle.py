"""A Merkle tree over a table, kept as digest-to-children records, with a proof for each row.

Rows of one group are leaves in order.  Every ``width`` neighbours become the digest of their digests, level by level,
until one is left: the group's subroot.  Subroots become the root in the same way.  Tasks build pieces of a few levels,
and store for each inner node its digest with those of its children.

Proofs are found from the top.  A request knows its leaf's rank, whose digits in base ``width`` say which child to follow.
It looks the digest up, collects the children that it leaves aside, and goes on to the next piece.  Requests travel as one
while they share their first digits.  In the end the collected parts are turned round, to lead from leaf to root.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalframe.llm.scans import running
from vitalframe.llm.text_batches import written

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Most leaves below one stored piece of the tree.
PIECE_LEAVES = 1024
RECORDS = "array<struct<digest: string, children: array<string>>>"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def row_digest(*fields: str | Column) -> Column:
    """Digest of a row: each field as its UTF-8 length, a colon and its value, or as ``-`` if null."""
    values = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
                             for v in values]), 256)


def _piece_levels(width: int) -> int:
    levels = 1
    while width ** (levels + 1) <= PIECE_LEAVES:
        levels += 1
    return levels


def with_ranks(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``rank``, a row's place in its group from 0, and ``total``, the group's rows."""
    ranked = running(rows.withColumn("rank", F.lit(1).cast("long")), [group], order, {"rank": "sum"})
    ranked = written(ranked.withColumn("rank", F.col("rank") - 1), "ranked")
    # One row a group: written, so that its real size decides how it is joined.
    totals = written(ranked.groupBy(F.col(group).alias("_of")).agg(F.count(F.lit(1)).alias("total")), "group-sizes")
    return ranked.join(totals, F.col(group).eqNullSafe(F.col("_of"))).drop("_of")


def grown(leaves: DataFrame, group: str, width: int) -> tuple[list[DataFrame], DataFrame]:
    """Pieces of the trees of all groups, from the leaves up, and ``group, subroot``.

    ``leaves`` has ``rank``, ``total`` and ``digest``.  A piece holds the records of a few levels: ``piece`` is its place
    beside others of its height, ``digest`` its top.
    """
    levels = _piece_levels(width)
    span = width ** levels
    kind = leaves.schema[group].dataType.simpleString()

    def build(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("rank")
        nodes, left, records = rows["digest"].to_pylist(), rows["total"][0].as_py(), []
        for _ in range(levels):
            if left == 1:
                break
            runs = [nodes[i:i + width] for i in range(0, len(nodes), width)]
            nodes = [digest(*r) for r in runs]
            records += [{"digest": d, "children": r} for d, r in zip(nodes, runs)]
            left = -(-left // width)
        return pa.table({group: pa.array([key[0].as_py()], rows.schema.field(group).type),
                         "piece": pa.array([key[1].as_py()], pa.int64()), "digest": nodes,
                         "total": pa.array([left], pa.int64()),
                         "records": pa.array([records], pa.list_(pa.struct(
                             [("digest", pa.string()), ("children", pa.list_(pa.string()))])))})

    pieces, tops, nodes = [], None, leaves.select(group, "rank", "total", "digest")
    while True:
        own = nodes.withColumn("piece", F.floor(F.col("rank") / span)).groupBy(group, "piece").applyInArrow(
            build, f"`{group}` {kind}, piece long, digest string, total long, records {RECORDS}")
        pieces.append(written(own, "tree-pieces"))
        done = pieces[-1].filter("total = 1").select(group, F.col("digest").alias("subroot"))
        tops = done if tops is None else tops.union(done)
        nodes = pieces[-1].filter("total > 1").select(group, F.col("piece").alias("rank"), "total", "digest")
        if nodes.isEmpty():
            return pieces, tops


def _follower(kept: list[str], levels: int, width: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Leads the requests of one piece from its top to its lowest nodes."""

    def follow(wanted: pa.Table, held: pa.Table) -> pa.Table:
        ends, paths = [], []
        if len(held):
            piece = held.to_pylist()[0]
            children = {r["digest"]: r["children"] for r in piece["records"]}
            depth, node = 0, piece["digest"]
            while node in children and depth < levels:
                node, depth = children[node][0], depth + 1
            for rank in wanted["rank"].to_pylist():
                node, path = piece["digest"], list(piece["path"])
                for level in range(depth - 1, -1, -1):
                    run, digit = children[node], rank // width ** level % width
                    path += ["".join(run[:digit]), "".join(run[digit + 1:])]
                    node = run[digit]
                ends.append(node)
                paths.append(path)
        else:  # the tree is lower than this piece
            wanted = wanted.slice(0, 0)
        return wanted.select(kept).append_column("digest", pa.array(ends, pa.string())).append_column(
            "path", pa.array(paths, pa.list_(pa.string())))

    return follow


def descended(requests: DataFrame, pieces: list[DataFrame], arrivals: DataFrame, group: str, width: int) -> DataFrame:
    """Lead ``requests`` (``group``, ``rank`` and columns of their own) from their group's top to their leaves.

    ``arrivals`` gives for each group the digest to start from and the ``path`` up to there: pairs of what lies before
    and behind on each level, from the root down.  The result has ``digest``, where a request ends, and its whole path.
    """
    levels = _piece_levels(width)
    span = width ** levels
    for height in range(len(pieces) - 1, -1, -1):
        # Requests with the same first digits are one until they part.
        own = requests if height == 0 else requests.select(
            group, F.floor(F.col("rank") / span ** height).alias("rank")).distinct()
        asked = own.withColumn("piece", F.floor(F.col("rank") / span))
        kept = [c for c in own.columns if c not in ("digest", "path")]
        found = pieces[height].select(group, "piece", "records").alias("p").join(
            arrivals.alias("a"), F.col(f"p.{group}").eqNullSafe(F.col(f"a.{group}"))
            & (F.col("p.piece") == F.col("a.piece"))).select(f"p.{group}", "p.piece", "records", "a.digest", "path")

        schema = ", ".join(f"`{c}` {own.schema[c].dataType.simpleString()}" for c in kept)
        reached = asked.groupBy(group, "piece").cogroup(found.groupBy(group, "piece")).applyInArrow(
            _follower(kept, levels, width), f"{schema}, digest string, path array<string>")
        if height:
            # Groups whose tree is lower than this piece have not moved yet.
            above = written(reached.select(group, F.col("rank").alias("piece"), "digest", "path"), "arrivals")
            lower = arrivals.join(pieces[height].select(F.col(group).alias("_g")).distinct(),
                                  F.col(group).eqNullSafe(F.col("_g")), "left_anti")
            arrivals = above.union(lower.select(above.columns))
    return reached


def row_proofs(leaves: DataFrame, group: str, order: list[str], width: int = 2) -> DataFrame:
    """``leaves`` with ``subroot``, ``root`` and the proof of each row.

    ``leaves`` has a column ``digest``.  Leaves of a ``group`` follow ``order``, equal ones by digest; groups follow
    their value, null first.  ``proof`` lists, from the leaf up to the root, what is to be put before and behind a digest
    to get the next one (empty where nothing is).  A table without rows has no root and gives no rows.  Repeated rows are
    leaves of their own.  Columns named ``rank``, ``total``, ``piece``, ``path``, ``proof``, ``subroot`` or ``root`` give way.
    """
    if width < 2:
        raise ValueError("a node needs at least two children")
    own = leaves.drop("rank", "total", "piece", "path", "proof", "subroot", "root")
    ranked = written(with_ranks(own, group, [*order, "digest"]), "leaves")
    pieces, tops = grown(ranked, group, width)
    heads = written(tops, "subroots")
    ordered = written(with_ranks(heads.select(F.lit(0).alias("all"), group, F.col("subroot").alias("digest")), "all",
                                 [group]), "subroots")
    upper, top = grown(ordered, "all", width)
    whole = top.first()  # one row, none for an empty table
    begin = top.select("all", F.lit(0).cast("long").alias("piece"), F.col("subroot").alias("digest"),
                       F.array().cast("array<string>").alias("path"))
    starts = written(descended(ordered.select("all", "rank", group), upper, begin, "all", width).select(
        group, F.lit(0).cast("long").alias("piece"), "digest", "path"), "arrivals")
    found = descended(ranked.drop("total", "digest"), pieces, starts, group, width)
    steps = F.transform(F.sequence(F.size("path") - 2, F.lit(0), F.lit(-2)), lambda i: F.struct(
        F.get("path", i).alias("before"), F.get("path", i + 1).alias("behind")))
    proof = F.when(F.size("path") > 0, steps).otherwise(F.array().cast("array<struct<before: string, behind: string>>"))
    named = heads.withColumnRenamed(group, "_of")
    # One row a group: written before, so that its real size decides how it is joined.
    return found.join(named, F.col(group).eqNullSafe(F.col("_of"))).select(
        *own.columns, "subroot", F.lit(whole["subroot"] if whole else None).cast("string").alias("root"),
        proof.alias("proof"))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    return F.aggregate(proof, leaf, lambda d, s: F.sha2(F.concat(s["before"], d, s["behind"]), 256))


def siblings_digest(proof: Column) -> Column:
    """One digest of all that a proof holds, from the leaf up, each level from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["before"], s["behind"])), ""), 256)
