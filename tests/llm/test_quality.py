"""Quality rules against counting in memory, and the learned model on rows that it has not seen."""

import random
import re
from collections import Counter

from vitalframe.llm import quality_model, quality_rules


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    inside = {k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(i, i + 5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(inside))


def documents(spark, n=600):
    rng = random.Random(1)
    texts = [None, "", " \n", "a b c d e f\na b c d e f", "x\x0by\x1cz", "same " * 3000]
    texts += [" ".join(rng.choice("ab cd. é\n efg hij klm nop".split(" ")) for _ in range(rng.randrange(120)))
              for _ in range(n)]
    texts += [" ".join("#$%" + str(rng.randrange(999)) for _ in range(50)) for _ in range(5)]
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 2}", "x") for i, t in enumerate(texts)]
    return rows + rows[-1:], "doc_id long, text string, lang string, source string, kept string"


def test_counts_and_verdicts(spark):
    rows, schema = documents(spark)
    df = spark.createDataFrame(rows, schema)
    got = quality_rules.quality_verdicts(df).collect()
    assert len(got) == len(rows)
    text = {r[0]: r[1] for r in rows}
    for r in got:
        n, _, symbols, _, repeated = own = plain_counts(text[r["doc_id"]])
        assert tuple(r[c] for c in quality_rules.COUNTS) == own
        assert r["base_failed"] == (n < 10 or 100 * repeated > 20 * n)
        assert not (r["kept"] and (r["base_failed"] or symbols > n))
    kept = quality_rules.kept_documents(df)
    assert kept.columns == df.columns and kept.count() == sum(r["kept"] for r in got)
    assert {r["kept"] for r in kept.collect()} == {"x"}
    assert quality_rules.kept_documents(df.limit(0)).count() == 0


def test_sources_are_judged_alike_at_every_size(spark):
    def text(i, signs):
        return " ".join(f"w{i}x{k}" + (" |" if k < signs else "") for k in range(40))

    rows = [(i, text(i, 0), "en", "prose") for i in range(900)]
    rows += [(1000 + i, text(i, 35), "en", "tables") for i in range(250)]
    rows += [(2000 + i, text(i, 35), "en", "few tables") for i in range(8)]
    rows += [(3000, "#$%&" * 5 + " " + text(0, 0).replace(" ", " #$%&|<>"), "en", "prose")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    lost = {r["doc_id"] for r in quality_rules.quality_verdicts(df).collect() if not r["kept"]}
    assert lost == {3000}


def test_model_judges_unseen_texts(spark, monkeypatch):
    monkeypatch.setattr(quality_model, "STEPS", 4000)
    rng = random.Random(2)
    syllables = "ta re mi lo ku ne so pa".split()

    def text(good):
        words = ["".join(rng.choices(syllables, k=rng.randrange(1, 4))) for _ in range(rng.randrange(5, 60))]
        return " ".join(words if good else [w + "##" for w in words])

    rows = [(i, text(i % 3 > 0), "x") for i in range(600)] + [(700, None, "x"), (701, "", "x"), (0, "copy", "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(400)] + [(401, None), (402, 9), (3, 1)],
                                   "doc_id long, quality int")
    got = quality_model.score(df, quality_model.fit(df, labels, "quality")).collect()
    assert len(got) == len(rows) and all(0 <= r["score"] <= 1 for r in got)
    unseen = [(r["score"] >= 0.3) == (r["doc_id"] % 3 > 0) for r in got if 402 < r["doc_id"] < 600]
    assert sum(unseen) / len(unseen) > 0.98
    empty = quality_model.fit(df, labels.limit(0), "quality")
    assert {r["score"] for r in quality_model.score(df, empty).collect()} == {0.5}
    assert quality_model.score(df.limit(0), empty).count() == 0
