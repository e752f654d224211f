"""Posteriors and rates on small mixtures."""

import random

import pytest
from pyspark.sql import functions as F

from vitalframe.llm import mixing

WORDS = {"a": "red green blue white black".split(), "b": "uno dos tres cuatro cinco".split()}


def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, domain string, rate string")


@pytest.fixture(scope="module")
def mixed(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(WORDS["a" if i % 4 else "b"], k=20 + i % 50)), "a" if i % 4 else "b", "x")
            for i in range(400)]
    rows += [(7, rows[7][1], "a", "x"), (7, "uno dos", "b", "x"), (None, "red red", None, "x"), (500, None, None, "x"),
             (501, " \n", "b", "x"), (502, "red uno " * 2000, None, "x")]
    return documents(spark, rows)


def test_expected_tokens_reach_their_targets(spark, mixed):
    rates = mixing.mixing_rates(mixed, mixed, {"a": 3, "b": 2})
    rows = rates.collect()
    assert len(rows) == 405  # the repeated row counts once here
    own = {r["doc_id"]: r for r in rows if r["doc_id"] not in (7, None)}
    assert own[4]["posterior"][1] > 0.95 and own[5]["posterior"][0] > 0.95
    assert 0.3 < own[502]["posterior"][0] < 0.7 and own[502]["n_tokens"] == 4000
    assert own[500]["n_tokens"] == own[501]["n_tokens"] == 0 and own[500]["posterior"] == [0.5, 0.5]
    copies = {(7, r["text_key"]): 1 + (r["n_tokens"] > 2) for r in rows if r["doc_id"] == 7}
    held = [sum(r["rate"] * r["n_tokens"] * r["posterior"][k] * copies.get((r["doc_id"], r["text_key"]), 1) for r in rows)
            for k in (0, 1)]
    assert abs(held[0] / sum(held) - 0.6) < 0.01
    assert min(r["rate"] for r in rows) >= 0


@pytest.mark.parametrize("least", [0.5, 1.0])
def test_targets_are_reached_without_dropping(mixed, least):
    rates = mixing.mixing_rates(mixed, mixed, {"a": 1, "b": 1}, least=least).join(
        mixed.groupBy("doc_id", F.xxhash64("text").alias("text_key")).count(), ["doc_id", "text_key"])
    tokens = F.col("rate") * F.col("n_tokens") * F.col("count")
    a, b, lowest = rates.agg(*[F.sum(tokens * F.get("posterior", F.lit(i))) for i in (0, 1)], F.min("rate")).first()
    assert abs(a / (a + b) - 0.5) < 0.001 and lowest >= least


def test_rows_are_taken_whole(spark, mixed):
    taken = mixing.mixed_documents(mixed, mixed, {"a": 1, "b": 1}, least=1.0)
    assert taken.columns == mixed.columns
    lost = mixed.select("doc_id", "text").exceptAll(taken.select("doc_id", "text"))
    assert lost.count() == 0 and taken.count() > mixed.count()
    assert mixing.mixed_documents(mixed.limit(0), mixed, {"a": 1}).count() == 0
    assert mixing.mixed_documents(mixed, mixed.limit(0), {"a": 1, "b": 1}).count() > 0


def test_targets_must_be_shares(mixed):
    with pytest.raises(ValueError):
        mixing.mixing_rates(mixed, mixed, {"a": -1, "b": 2})


def test_copies_follow_the_rate(spark):
    d = spark.range(20000).select("id", mixing.copies_to_take(F.lit(1.25), "id").alias("n"))
    row = d.agg(F.avg("n"), F.min("n"), F.max("n")).first()
    assert abs(row[0] - 1.25) < 0.02 and row[1:] == (1, 2)


def test_a_rare_domain_reaches_half_of_all_tokens(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices(WORDS["b" if i % 50 == 0 else "a"], k=30)), "b" if i % 50 == 0 else "a", "")
            for i in range(1000)]
    df = documents(spark, rows)
    for least in (0.0, 1.0):
        rates = mixing.mixing_rates(df, df, {"a": 1, "b": 1}, least)
        assert all(abs(r["share"] - 0.5) < 0.005 for r in mixing.reached_shares(rates, {"a": 1, "b": 1}).collect())
    capped = mixing.mixing_rates(df, df, {"a": 1, "b": 1}, most=8.0)
    assert mixing.reached_shares(capped, {"a": 1, "b": 1}).filter("domain = 'b'").first()["share"] < 0.4
