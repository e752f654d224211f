"""Quality rules whose cut-offs follow the data: quantile sketches per language and source.

Every text gets a few counts.  Texts that pass the fixed base rules feed one quantile sketch per language, source and
measure; the sketches of a language merge into one.  A text is kept if each of its measures lies within the wider of two
fences, around its source's and its language's median.  Everything runs as built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalframe.llm.text_batches import written

#: Separators of words: blank, tab, line feed, vertical tab, form feed, carriage return.
WHITE = " \t\n\x0b\f\r"
WORD_GAP = "[ \\x09-\\x0D]+"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
#: How many spreads from the median a measure may lie.
SPREADS = 6.0
#: Measures with the least spread that counts, so that a uniform source does not reject small deviations.
LEAST_SPREAD = {"symbols_per_word": 0.05, "duplicate_line_share": 0.1, "repeat_share": 0.04, "word_length": 0.5}

#: Growth of a sketch's buckets from one to the next, and the largest value that counts as zero.
GROWTH = 1.01
LEAST_VALUE = 1e-6

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def words_of(text: Column) -> Column:
    """Words of a text, in order; none for a null or blank text."""
    trimmed = F.btrim(text, F.lit(WHITE))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, WORD_GAP)).otherwise(F.array().cast("array<string>"))


def with_counts(df: DataFrame, column: str = "text") -> DataFrame:
    """Add the word, symbol, duplicate-line and repeated-word counts of ``column`` (null counts as empty).

    ``n_repeat_words`` counts the words inside five-word windows that the text holds more than once.  Windows are
    compared by 64-bit hashes; only texts that repeat one sort them.
    """
    text = F.coalesce(F.col(column), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.btrim(x, F.lit(WHITE))) > 0)
    # Each step is a projection of its own: the planner keeps apart what a later step uses more than once, so no
    # array is built again for each of its elements.
    d = df.withColumns({"_h": F.transform(words_of(text), lambda w: F.xxhash64(w)), "_l": lines})
    d = d.withColumns({
        "n_words": F.size("_h").cast("bigint"),
        "word_chars": F.length(F.regexp_replace(text, WORD_GAP, "")).cast("bigint"),
        "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("bigint"),
        "n_dup_lines": (F.size("_l") - F.size(F.array_distinct("_l"))).cast("bigint"),
        "_n_lines": F.size("_l").cast("bigint"),
        "_w": F.when(F.size("_h") >= WINDOW, F.transform(
            F.sequence(F.lit(0), F.size("_h") - WINDOW),
            lambda i: F.xxhash64(*[F.get(F.col("_h"), i + k) for k in range(WINDOW)])))})
    repeats = F.size("_w") > F.size(F.array_distinct("_w"))
    d = d.withColumn("_p", F.when(repeats, F.sort_array(F.transform("_w", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    found = F.filter("_p", lambda p, k: (p["h"] == F.get(F.col("_p"), k - 1)["h"])
                     | F.coalesce(p["h"] == F.get(F.col("_p"), k + 1)["h"], F.lit(False)))
    begins = F.sort_array(F.transform(found, lambda p: p["i"]))
    covered = F.aggregate(
        begins, F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("total")),
        lambda a, p: F.struct(p.alias("last"), (a["total"] + F.least(F.lit(WINDOW), p - a["last"])).alias("total")),
        lambda a: a["total"])
    return d.withColumn("n_repeat_words", F.when(F.col("_p").isNotNull(), covered).otherwise(0).cast("bigint")).drop(
        "_h", "_l", "_w", "_p")


def base_failed() -> Column:
    """Whether a text breaks a fixed rule: too few words, or too many of them repeated."""
    return ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))


def _measures() -> dict[str, Column]:
    n = F.greatest(F.col("n_words"), F.lit(1))
    return {"symbols_per_word": F.col("n_symbols") / n,
            "duplicate_line_share": F.col("n_dup_lines") / F.greatest(F.col("_n_lines"), F.lit(1)),
            "repeat_share": F.col("n_repeat_words") / n,
            "word_length": F.col("word_chars") / n}


def _bucket(value: Column) -> Column:
    """Number of the bucket that holds a value: bounds grow by ``GROWTH``, and what is close to zero has one bucket."""
    return F.when(value > LEAST_VALUE, F.ceil(F.log(value) / F.log(F.lit(GROWTH)))).cast("int")


def _quantile(sketch: Column, share: float) -> Column:
    """A value at most half a bucket from the quantile of a sketch, an array of ``bucket, n`` in order."""
    total = F.aggregate(sketch, F.lit(0).cast("long"), lambda a, x: a + x["n"])
    rank = F.floor((total - 1) * F.lit(share))
    upto = F.aggregate(sketch, F.struct(F.lit(0).cast("long").alias("seen"), F.lit(None).cast("int").alias("bucket")),
                       lambda a, x: F.when(a["seen"] > rank, a).otherwise(
                           F.struct((a["seen"] + x["n"]).alias("seen"), x["bucket"].alias("bucket"))))
    middle = 2 / (1 + GROWTH)
    return F.coalesce(F.pow(F.lit(GROWTH), upto["bucket"]) * middle, F.lit(0.0))


def fences(counted: DataFrame) -> DataFrame:
    """Lowest and highest accepted value of every measure, one row per language and source.

    A sketch counts values by buckets whose width grows with the value.  Sketches merge by adding counts, and the same
    values always give the same sketch.
    """
    good = counted.filter(~F.col("base_failed"))
    values = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), _bucket(F.col(m)).alias("bucket"))
                                 for m in LEAST_SPREAD])).alias("v")
    counts = written(good.select("lang", "source", values).groupBy("lang", "source", "v.measure", "v.bucket").agg(
        F.count(F.lit(1)).alias("n")), "quantile-sketches")
    bounds = []
    least = F.create_map(*[F.lit(x) for pair in LEAST_SPREAD.items() for x in pair])
    merged = counts.groupBy("lang", "measure", "bucket").agg(F.sum("n").alias("n"))
    for sketches, group in ((counts, ["lang", "source"]), (merged, ["lang"])):
        q = sketches.groupBy(*group, "measure").agg(F.sort_array(F.collect_list(F.struct("bucket", "n"))).alias("s"))
        q = q.select(*group, "measure", *[_quantile(F.col("s"), x).alias(f"q{i}") for i, x in enumerate((0.25, 0.5, 0.75))])
        spread = SPREADS * F.greatest(F.col("q2") - F.col("q0"), least[F.col("measure")])
        bounds.append(q.select(*group, "measure", (F.col("q1") - spread).alias("low"), (F.col("q1") + spread).alias("high")))
    own, lang = bounds[0].alias("o"), bounds[1].alias("a")
    joined = own.join(lang, F.col("o.lang").eqNullSafe(F.col("a.lang")) & (F.col("o.measure") == F.col("a.measure")))
    return written(joined.groupBy("o.lang", "o.source").agg(*[
        f(F.when(F.col("o.measure") == m, g(f"o.{side}", f"a.{side}"))).alias(f"{side}_{m}")
        for m in LEAST_SPREAD for side, f, g in (("low", F.min, F.least), ("high", F.max, F.greatest))]), "fences")


def judged(documents: DataFrame) -> DataFrame:
    """``documents`` with their counts, measures and ``base_failed``; columns named like a new one give way to it."""
    new = {*COUNTS, *LEAST_SPREAD, "base_failed", "kept"}
    own = documents.drop(*[c for c in documents.columns if c in new])
    return with_counts(own).withColumn("base_failed", base_failed()).withColumns(_measures())


def with_verdict(counted: DataFrame) -> DataFrame:
    """Compare each text's measures with the fences of its language and source."""
    inside = [F.col(m).between(F.col(f"low_{m}"), F.col(f"high_{m}")) for m in LEAST_SPREAD]
    ok = inside[0]
    for x in inside[1:]:
        ok &= x
    f = fences(counted).withColumnsRenamed({"lang": "_lang", "source": "_source"})
    joined = counted.join(f, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")),
                          "left")
    return joined.withColumn("kept", ~F.col("base_failed") & F.coalesce(ok, F.lit(False))).drop(
        *f.columns, *LEAST_SPREAD, "_n_lines")


def quality_verdicts(documents: DataFrame) -> DataFrame:
    """Counts and verdict of every document, without its text.

    Null and empty texts have no words and fail the base rules; null languages and sources form groups of their own.
    Repeated rows are judged alike.
    """
    counted = judged(documents.select("doc_id", "text", "lang", "source")).drop("text")
    return with_verdict(written(counted, "quality-counts"))


def kept_documents(documents: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns, those named like a count included."""
    aside = {c: f"_own_{i}" for i, c in enumerate(documents.columns) if c in {*COUNTS, *LEAST_SPREAD, "base_failed", "kept"}}
    counted = written(judged(documents.withColumnsRenamed(aside)), "quality-counts")
    return with_verdict(counted).filter("kept").select(*[F.col(aside.get(c, c)).alias(c) for c in documents.columns])
