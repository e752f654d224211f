"""Seeded, repeatable sampling and train/test splits.

Draws order candidates by a seeded 64-bit hash of their key (ties broken by the
key), so the same seed and input always give the same choice, every candidate is
equally likely in principle, and no id range or prefix is favoured.  Exact
counts come from distributed ranks, never from collecting candidates.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalframe.operators.features import FORBIDDEN
from vitalframe.operators.ordering import global_rank, rank_within


def seeded_hash(key, seed: int):
    k = F.col(key) if isinstance(key, str) else key
    return F.xxhash64(k, F.lit(int(seed)))


def sample_person_ids(panel: DataFrame, n: int, seed: int = 42) -> DataFrame:
    """Exactly min(n, persons) distinct person ids, chosen by a seeded hash order."""
    persons = panel.select("person_id").distinct().withColumn("_h", seeded_hash("person_id", seed))
    if n <= 0:
        return persons.limit(0).select("person_id")
    ranked = global_rank(persons, ["_h", "person_id"], "_r")
    return ranked.filter(F.col("_r") <= n).select("person_id")


def sample_persons(panel: DataFrame, n: int, seed: int = 42) -> DataFrame:
    """All panel rows of the sampled persons."""
    return panel.join(sample_person_ids(panel, n, seed), "person_id", "left_semi")


def _round_half_even_ratio(num, den):
    """round(num / den) half to even, in exact integer arithmetic (num, den >= 0 columns)."""
    q = F.floor(num / den).cast("bigint")
    r = num - q * den
    return (F.when(2 * r > den, q + 1).when((2 * r == den) & (q % 2 == 1), q + 1).otherwise(q))


def stratified_sample(rows: DataFrame, n: int, seed: int = 42, strata=("sex_code", "age_code"),
                      key: str = "screen_id") -> DataFrame:
    """max(1, round(s * n / N)) rows per stratum of size s; every row if n <= 0 or n >= N."""
    total = rows.count()
    if n <= 0 or n >= total:
        return rows
    sizes = rows.groupBy(*strata).agg(F.count(F.lit(1)).alias("_s"))
    quota = sizes.withColumn("_quota", F.greatest(F.lit(1), _round_half_even_ratio(
        F.col("_s").cast("bigint") * F.lit(int(n)), F.lit(int(total)))))
    ranked = rank_within(rows.withColumn("_h", seeded_hash(key, seed)), list(strata), ["_h", key], "_r")
    return ranked.join(F.broadcast(quota), list(strata)).filter(F.col("_r") <= F.col("_quota")).drop(
        "_h", "_r", "_s", "_quota")


def group_split(rows: DataFrame, test_share: float = 0.25, seed: int = 42, group: str = "person_id") -> DataFrame:
    """Add ``side``: exactly ceil(share x groups) whole groups go to test, the rest to train."""
    groups = rows.select(group).distinct().withColumn("_h", seeded_hash(group, seed))
    n_groups = groups.count()
    n_test = math.ceil(test_share * n_groups)
    ranked = global_rank(groups, ["_h", group], "_r").select(
        group, F.when(F.col("_r") <= n_test, "test").otherwise("train").alias("side"))
    return rows.join(ranked, group, "left")


def split_quotas(class_counts: dict, test_share: float = 0.25) -> dict:
    """Per-class test counts within 1 of share x count that sum to ceil(share x total)."""
    total = sum(class_counts.values())
    need = math.ceil(test_share * total)
    base = {k: math.floor(test_share * c) for k, c in class_counts.items()}
    rest = need - sum(base.values())
    order = sorted(class_counts, key=lambda k: (-(test_share * class_counts[k] - base[k]), str(k)))
    for k in order[:rest]:
        base[k] += 1
    return base


def stratified_split(rows: DataFrame, label: str = "target", key: str = "screen_id", test_share: float = 0.25,
                     seed: int = 42) -> DataFrame:
    """Add ``side`` with an exact per-class test quota (class shares kept); rows without a class are left out.

    The rows of a class with the lowest hashes are its test side.  Counts by the highest 16 bits of the hash tell where
    it ends, so only the few rows that share these bits with the last one must be ranked.
    """
    hashed = rows.withColumn("_h", seeded_hash(key, seed)).withColumn("_high", F.shiftright("_h", 48).cast("int"))
    counted = hashed.groupBy(label, "_high").agg(F.count(F.lit(1)).alias("_c")).persist()
    counts = {r[0]: r[1] for r in counted.groupBy(label).agg(F.sum("_c")).collect()}
    kind = f"{label} {rows.schema[label].dataType.simpleString()}"
    quotas = rows.sparkSession.createDataFrame(
        [(k, int(v)) for k, v in split_quotas(counts, test_share).items()], f"{kind}, _quota long")
    upto = F.sum("_c").over(Window.partitionBy(label).orderBy("_high"))
    last = counted.withColumn("_upto", upto).join(F.broadcast(quotas), label).filter(
        (F.col("_upto") >= F.col("_quota")) & (F.col("_upto") - F.col("_c") < F.col("_quota"))).select(
        label, "_high", F.col("_quota") - F.col("_upto") + F.col("_c")).collect()
    counted.unpersist()
    ends = rows.sparkSession.createDataFrame([tuple(r) for r in last], f"{kind}, _end int, _left long")
    placed = hashed.filter(F.col(label).isNotNull()).join(F.broadcast(ends), label, "left")
    at_end = F.coalesce(F.col("_high") == F.col("_end"), F.lit(False))
    ranked = rank_within(placed.filter(at_end), [label], ["_h", key], "_r")
    columns = [label, *(c for c in rows.columns if c != label)]
    return placed.filter(~at_end).select(
        *columns, F.when(F.col("_high") < F.col("_end"), "test").otherwise("train").alias("side")).unionByName(
        ranked.select(*columns, F.when(F.col("_r") <= F.col("_left"), "test").otherwise("train").alias("side")))


def leakage_check(split_rows: DataFrame, feature_list: list[str], group: str = "person_id") -> DataFrame:
    """One row: persons on both sides, forbidden feature names, and whether the split is clean."""
    both = (split_rows.groupBy(group).agg(F.count_distinct("side").alias("_sides"))
            .agg(F.count_if(F.col("_sides") > 1).cast("bigint").alias("persons_in_both")))
    forbidden = sorted(set(feature_list) & set(FORBIDDEN))
    arr = F.array(*[F.lit(x) for x in forbidden]).cast("array<string>")
    return both.select("persons_in_both", arr.alias("forbidden"),
                       ((F.col("persons_in_both") == 0) & F.lit(len(forbidden) == 0)).alias("ok"))
