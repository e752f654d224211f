from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from vitalframe.llm import merkle

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, root string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves, width):
    """The top of ``leaves`` and each leaf's steps towards it."""
    steps, places, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for own, at in zip(steps, places):
            run = nodes[at - at % width:at - at % width + width]
            own.append(("".join(run[:at % width]), "".join(run[at % width + 1:])))
        places = [at // width for at in places]
        nodes = [digest(*nodes[i:i + width]) for i in range(0, len(nodes), width)]
    return nodes[0], steps


@pytest.mark.parametrize("width", [2, 3])
def test_proofs_equal_those_of_a_plain_tree(spark, width, monkeypatch):
    monkeypatch.setattr(merkle, "PIECE_LEAVES", 9)  # several pieces on few rows
    sizes = {None: 1, "": 2, "de": 5, "en": 83, "é": 9}
    rows = [(None if i == 3 else i // 2, None if i % 11 == 0 else "text é " * (i % 5), lang, "s", i % 4 or None, "mine")
            for lang, n in sizes.items() for i in range(n)]
    rows += rows[-2:]
    df = spark.createDataFrame(rows, SCHEMA)
    leaves = df.select("*", merkle.row_digest(*merkle.FIELDS).alias("digest"))
    found = merkle.row_proofs(leaves, "lang", ["doc_id"], width).withColumn(
        "back", merkle.folded(F.col("digest"), F.col("proof"))).collect()

    def leaf(row):
        own = dict(zip(("doc_id", "text", "lang", "source", "n_chars"), row))
        values = [own[f] for f in merkle.FIELDS]
        return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])

    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append((row[0] is not None, row[0] or 0, leaf(row)))
    langs = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    trees = [plain_tree([x[2] for x in sorted(groups[lang])], width) for lang in langs]
    root, upper = plain_tree([t[0] for t in trees], width)
    want = sorted((lang or "-", leaf[2], top, root, own + above) for lang, (top, steps), above in zip(langs, trees, upper)
                  for leaf, own in zip(sorted(groups[lang]), steps))
    got = sorted((r["lang"] or "-", r["digest"], r["subroot"], r["root"], [tuple(s) for s in r["proof"]]) for r in found)
    assert got == want
    assert all(r["back"] == r["root"] for r in found)


def test_one_row_and_none(spark):
    one = spark.createDataFrame([(1, "en", digest("x"))], "doc_id long, lang string, digest string")
    row = merkle.row_proofs(one, "lang", ["doc_id"]).first()
    assert row["root"] == row["subroot"] == digest("x") and row["proof"] == []
    assert merkle.row_proofs(one.limit(0), "lang", ["doc_id"]).collect() == []
    with pytest.raises(ValueError):
        merkle.row_proofs(one, "lang", ["doc_id"], 1)


def test_a_changed_row_misses_the_root(spark):
    rows = spark.range(50).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"))
    leaves = rows.select("*", merkle.row_digest("doc_id", "lang").alias("digest"),
                         merkle.row_digest(F.col("doc_id") + 1, "lang").alias("altered"))
    proofs = merkle.row_proofs(leaves, "lang", ["doc_id"])
    assert proofs.filter(merkle.folded(F.col("altered"), F.col("proof")) == F.col("root")).count() == 0
