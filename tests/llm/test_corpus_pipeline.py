"""The pipeline from raw documents to tokens, on made-up texts."""

import random

import corpus_pipeline


def test_good_texts_come_out_once_and_whole(spark, tmp_path):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefghijklmnoprstuvw", k=rng.randrange(2, 9))) for _ in range(900)]

    def text(n=80):
        return " ".join(rng.choices(words, k=n))

    good = {i: text() for i in range(150)}
    bad = {i: " ".join(rng.choices(["zzz!", "$$$", "xq", "win"], k=60)) + text(20) for i in range(200, 260)}
    rows = [(i, t, "en", "s", len(t)) for i, t in (good | bad).items()]
    rows += [(400, good[3], "en", "s", 1), (3, good[3], "en", "s", 1), (401, None, "en", None, None), (402, "", None, "s", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i in good), 0) for i in (good | bad)], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert len({r["doc_id"] for r in found} & set(good)) > 140
    assert not {r["doc_id"] for r in found} & {*bad, 400, 401, 402}
    assert sum(r["doc_id"] == 3 for r in found) == 1
