"""Differencing and sharding."""

import random
import zlib

from vitalframe.llm import sharding


def sums(sizes, parts, n):
    out = [0] * n
    for s, p in zip(sizes, parts):
        out[p] += s
    return out


def test_differencing_balances():
    rng = random.Random(2)
    sizes = [rng.randrange(1, 100_000) for _ in range(3000)]
    got = sums(sizes, sharding.differenced(sizes, 24), 24)
    assert max(got) - min(got) <= 100
    giant = [10 ** 9, *sizes]
    got = sorted(sums(giant, sharding.differenced(giant, 24), 24))
    assert got[-1] == 10 ** 9 and got[-2] - got[0] <= 1000
    assert sharding.differenced([], 3) == [] and sorted(sharding.differenced([5, 5, 5], 3)) == [0, 1, 2]


def test_shards_hold_whole_groups(spark, monkeypatch):
    monkeypatch.setattr(sharding, "LAST_ITEMS", 300)
    rng = random.Random(3)
    texts = ["copied text " * 40] * 600 + [None, "", "", "é"] + ["w" * rng.randrange(1, 900) for _ in range(2500)]
    texts += [f"{i} " + "v" * rng.randrange(1, 900) for i in range(3000)]
    rows = [(i % 5000, t, "x") for i, t in enumerate(texts)]
    got = sharding.balanced_shards(spark.createDataFrame(rows, "doc_id long, text string, shard string"), 6).collect()
    assert sorted((r["doc_id"], r["size"], r["text_crc32"]) for r in got) == sorted(
        (i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t, _ in rows)
    by_text, slots, size = {}, {}, [0] * 6
    for r in got:
        by_text.setdefault((r["text_crc32"], r["size"]), set()).add(r["shard"])
        slots.setdefault(r["shard"], []).append(r["slot"])
        size[r["shard"]] += r["size"]
    assert all(len(x) == 1 for x in by_text.values())
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert max(size) - min(size) < 0.01 * sum(size) / 6


def test_no_rows(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert sharding.balanced_shards(df).count() == 0


def test_small_partitions_do_not_keep_levels_from_ending(spark, monkeypatch):
    monkeypatch.setattr(sharding, "LAST_ITEMS", 60)
    setting = "spark.sql.adaptive.enabled"
    spark.conf.set(setting, "false")
    try:
        groups = spark.range(600).selectExpr("id as item", "id % 97 + 1 as bytes").repartition(60)
        rows = sharding.group_shards(groups, 6).join(groups, "item").groupBy("shard").sum("bytes").collect()
    finally:
        spark.conf.unset(setting)
    sizes = [r[1] for r in rows]
    assert len(sizes) == 6 and max(sizes) - min(sizes) <= 100


def test_tasks_take_on_many_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(sharding, "LAST_ITEMS", 300)
    tasks, write = [], sharding.written

    def counted(df, label):
        tasks.append(df.rdd.getNumPartitions())
        return write(df, label)

    monkeypatch.setattr(sharding, "written", counted)
    groups = spark.range(9000).selectExpr("id as item", "id % 997 + 1 as bytes")
    rows = sharding.group_shards(groups, 6).join(groups, "item").groupBy("shard").sum("bytes").collect()
    sizes = [r[1] for r in rows]
    assert len(sizes) == 6 and max(sizes) - min(sizes) <= 100
    assert max(tasks) == 1
