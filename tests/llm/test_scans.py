from collections import defaultdict

from pyspark.sql import functions as F

from vitalframe.llm.scans import running


def test_totals_of_groups_that_spread_over_tasks(spark):
    rows = [((None, "a", "a", "a", str(i % 7))[i % 5], i, i * 37 % 101 - 50, i * 2654435761 << 20) for i in range(900)]
    df = spark.createDataFrame(rows, "g string, at long, v long, x long").repartition(5)
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        found = running(df, ["g"], ["at"], {"v": "sum", "x": "xor"}).collect()
    finally:
        spark.conf.unset(setting)
    sums, xors, want = defaultdict(int), defaultdict(int), set()
    for g, at, v, x in rows:
        sums[g] += v
        xors[g] ^= x
        want.add((g, at, sums[g], xors[g]))
    assert {tuple(r) for r in found} == want


def test_no_rows(spark):
    df = spark.range(0).select(F.lit("a").alias("g"), "id")
    assert running(df, ["g"], ["id"], {"id": "sum"}).collect() == []
