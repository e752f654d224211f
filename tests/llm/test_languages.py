import os
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from vitalframe.llm import languages

ENGLISH = "The house by the river was old and the garden behind it was full of trees. "
GERMAN = "Das Haus am Fluss war alt und der Garten dahinter war voller hoher Bäume. "
RUSSIAN = "Старый дом стоял у реки, а за ним был большой сад. "


def learned(spark):
    rows = [(i, t * 3, lang) for i, (t, lang) in enumerate([(ENGLISH, "en"), (GERMAN, "de"), (RUSSIAN, "ru")] * 4)]
    return languages.fit(spark.createDataFrame([*rows, (99, None, "fr"), (98, "x", None)],
                                               "doc_id long, text string, lang string"))


def test_best_sequences_equal_a_search_of_all():
    rng = np.random.default_rng(3)
    text = np.repeat([0, 2, 3, 7], [5, 1, 6, 3])
    scores = rng.normal(0, 3, (len(text), 3))
    found = languages.best_sequences(scores, text, 2.5)
    for t in np.unique(text):
        own = scores[text == t]

        def worth(path):
            return sum(own[i, s] for i, s in enumerate(path)) - 2.5 * sum(a != b for a, b in zip(path, path[1:]))

        best = max(worth(p) for p in product(range(3), repeat=len(own)))
        assert np.isclose(worth(found[text == t].tolist()), best)


def test_spans_of_mixed_text(spark):
    text = ENGLISH * 2 + GERMAN * 2 + RUSSIAN
    df = spark.createDataFrame([(1, text)], "doc_id long, text string")
    row = languages.with_languages(df, learned(spark), keep_text=True).first()
    assert [s["lang"] for s in row["spans"]] == ["en", "de", "ru"]
    assert [text[s["start"]:s["stop"]].split()[0] for s in row["spans"]] == ["The", "Das", "Старый"]
    assert row["spans"][-1]["stop"] == len(text) - 2
    assert row["lang_pred"] in ("en", "de") and 0.3 < row["score"] < 0.6


def test_odd_texts(spark):
    long = "der Garten " * 60_000
    rows = [(1, None, "a"), (1, "", "b"), (2, " 12 ?!", "c"), (3, "สวัสดี", "d"), (4, long, "e"), (4, long, "e"),
            (None, "the", "f")]
    df = spark.createDataFrame(rows, "doc_id long, text string, score string")
    found = {(r["doc_id"], r["lang_pred"], r["score"]) for r in languages.with_languages(df, learned(spark)).collect()}
    assert {(1, "und", 0.0), (2, "und", 0.0), (4, "de", 1.0), (None, "en", 1.0)} < found
    assert next(r for r in found if r[0] == 3)[1] in ("de", "en", "ru")
    assert languages.with_languages(df.limit(0), learned(spark)).collect() == []
    blank = languages.fit(df.select("doc_id", F.lit("x").alias("text"), F.lit(None).cast("string").alias("lang")))
    assert {r["lang_pred"] for r in languages.with_languages(df, blank).collect()} == {"und"}


def test_held_out_accuracy(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = languages.fit(docs.filter(~held))
    tested = languages.with_languages(docs.filter(held & F.col("lang").isNotNull()), model)
    assert tested.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.97
