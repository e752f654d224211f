"""Sampling and split laws, and exact round trips of the file formats."""

import json
import math
import os
import tempfile

from pyspark.sql import functions as F

from vitalframe.operators import clinical, sampling
from vitalframe.sources.tables import read_panel, read_table


def test_sample_persons_exact_and_repeatable(spark, sf001):
    panel = read_panel(spark, sf001)
    a = {r[0] for r in sampling.sample_person_ids(panel, 40, 7).collect()}
    b = {r[0] for r in sampling.sample_person_ids(panel, 40, 7).collect()}
    c = {r[0] for r in sampling.sample_person_ids(panel, 40, 8).collect()}
    assert len(a) == 40 and a == b and a != c
    total = panel.select("person_id").distinct().count()
    assert sampling.sample_person_ids(panel, 10 ** 6, 7).count() == total
    assert sampling.sample_person_ids(panel, 0, 7).count() == 0
    rows = sampling.sample_persons(panel, 40, 7)
    assert rows.count() == panel.join(rows.select("person_id").distinct(), "person_id", "left_semi").count()


def test_stratified_sample_and_split(spark, sf001):
    rows = clinical.screening_dataset(read_table(spark, sf001, "screening"))
    n_all = rows.count()
    sample = sampling.stratified_sample(rows, 500, 1)
    sizes = {(r[0], r[1]): r[2] for r in rows.groupBy("sex_code", "age_code").count().collect()}
    got = {(r[0], r[1]): r[2] for r in sample.groupBy("sex_code", "age_code").count().collect()}
    for k, s in sizes.items():
        assert got[k] == max(1, round(s * 500 / n_all))
    split = sampling.stratified_split(rows, "target", "screen_id", 0.25, 1)
    assert split.filter("side = 'test'").count() == math.ceil(0.25 * n_all)
    per = split.groupBy("target").agg(F.count_if(F.col("side") == "test").alias("t"), F.count("*").alias("c"))
    for r in per.collect():
        assert abs(r.t - 0.25 * r.c) <= 1


def test_split_ranks_only_rows_near_the_end_of_the_test_side(spark, monkeypatch):
    ranked, rank = [], sampling.rank_within

    def counted(df, *given):
        ranked.append(df.count())
        return rank(df, *given)

    monkeypatch.setattr(sampling, "rank_within", counted)
    rows = spark.range(40_000).selectExpr("id % 20000 as id", "cast(id % 7 < 2 as int) as target")  # every id twice
    split = sampling.stratified_split(rows, "target", "id", 0.25, 5)
    assert split.count() == 40_000 and split.filter("side = 'test'").count() == 10_000
    assert ranked[0] < 100
    hashed = split.withColumn("h", sampling.seeded_hash("id", 5)).groupBy("target", "side").agg(
        F.min("h").alias("lo"), F.max("h").alias("hi")).collect()
    ends = {(r.target, r.side): (r.lo, r.hi) for r in hashed}
    assert all(ends[t, "test"][1] <= ends[t, "train"][0] for t in (0, 1))
