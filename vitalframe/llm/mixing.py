"""Mixing documents so that their domains reach target shares of all tokens.

A document need not belong to one domain.  A classifier learned from labelled documents gives it a posterior over all of
them.  Each document then gets a rate, how often it is to be taken, and projected gradient steps lower the squared
relative gap between every domain's expected tokens and its target.  A step depends on a document only through its
posterior, so steps are short lists of numbers and rates an expression of them; no state per document is kept between
steps.  Everything runs as built-in column expressions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalframe.llm.quality_rules import WHITE, words_of
from vitalframe.llm.text_batches import written

#: Hashed words that the classifier tells apart.
BUCKETS = 8192
#: Most labelled documents to learn from, chosen by a hash of their id.
LABELLED_ROWS = 5000
#: A longer text's evidence counts as if it had this many words, which keeps posteriors soft.
EVIDENCE_WORDS = 8
STEPS = 12
#: Share added to every domain's share of every bucket.
UNSEEN = 1e-5
#: Score of every word for a domain without labelled documents.
UNLABELLED = -1000.0


def _bucket(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int")


def _spaced_words(text: Column) -> Column:
    """Words of a text, with an empty one where several blanks follow each other.

    Splitting at one fixed character is much quicker than at a pattern.
    """
    for white in WHITE[1:]:
        text = F.replace(text, F.lit(white), F.lit(" "))
    return F.split(F.btrim(text), " ")


def word_scores(labelled: DataFrame, domains: list[str]) -> DataFrame:
    """``bucket`` and one log-likelihood per domain (``s0``, ``s1``, ...), from at most ``LABELLED_ROWS`` texts.

    ``labelled`` has ``doc_id``, ``text`` and ``domain``; rows of other domains are left out.
    """
    chosen = (labelled.filter(F.col("domain").isin(domains)).select("doc_id").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_ROWS))
    words = (labelled.join(F.broadcast(chosen), "doc_id").filter(F.col("domain").isin(domains))
             .select("domain", F.explode(words_of(F.col("text"))).alias("w")).select("domain", _bucket(F.col("w")).alias("bucket")))
    counts = words.groupBy("bucket").agg(*[F.count_if(F.col("domain") == d).alias(f"c{i}") for i, d in enumerate(domains)])
    totals = counts.agg(*[F.sum(f"c{i}").alias(f"t{i}") for i in range(len(domains))]).first()
    every = labelled.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"))
    # Shares, not counts, are smoothed: a domain with few labelled texts is neither favoured nor set back.
    # Without any labels all domains are alike; a domain that alone has none gets no documents.
    labelled_any = any(totals)
    own = [F.log(F.coalesce(f"c{i}", F.lit(0)) / totals[f"t{i}"] + UNSEEN) if totals[f"t{i}"]
           else F.lit(UNLABELLED if labelled_any else 0.0) for i in range(len(domains))]
    return every.join(counts, "bucket", "left").select("bucket", *[x.alias(f"s{i}") for i, x in enumerate(own)])


def posteriors(documents: DataFrame, scores: DataFrame, domains: list[str]) -> DataFrame:
    """``doc_id, text_key, n_tokens, p``: expected membership in each domain, for each id and text.

    Tokens are words.  A text without words belongs to all domains alike.
    """
    names = [f"s{i}" for i in range(len(domains))]
    # The key is made before words become rows, else every word would hash its whole text anew.
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_key"), _spaced_words(F.col("text")).alias("_all"))
    words = texts.select("doc_id", "text_key", F.posexplode_outer("_all").alias("at", "w"))
    keyed = words.filter("w != '' or coalesce(at, 0) = 0").select(
        "doc_id", "text_key", "at", F.when(F.col("w") != "", _bucket(F.col("w"))).alias("bucket"))
    # One row for each bucket, so every task can hold them.
    found = keyed.join(F.broadcast(scores), "bucket", "left")
    # Rows that repeat id and text fall together; their first words tell how many there were.
    d = found.groupBy("doc_id", "text_key").agg(
        F.count_if(F.coalesce("at", F.lit(0)) == 0).alias("_rows"), F.count("bucket").alias("_words"),
        *[F.sum(n).alias(n) for n in names])
    weight = F.least(F.col("_words") / F.col("_rows"), F.lit(float(EVIDENCE_WORDS))) / F.greatest("_words", F.lit(1))
    logs = [F.coalesce(F.col(n) * weight, F.lit(0.0)) for n in names]
    top = F.greatest(*logs) if len(logs) > 1 else logs[0]
    tokens = (F.col("_words") / F.col("_rows")).cast("bigint").alias("n_tokens")
    odds = d.select("doc_id", "text_key", "_rows", tokens, *[F.exp(x - top).alias(n) for x, n in zip(logs, names)])
    total = sum((F.col(n) for n in names[1:]), F.col(names[0]))
    return odds.select("doc_id", "text_key", F.col("_rows").alias("copies"), "n_tokens",
                       F.array(*[F.col(n) / total for n in names]).alias("p"))


def rate_of(steps: list[list[float]], least: float, most: float | None) -> Column:
    """A document's rate after ``steps``: each moves it along its posterior and back into the allowed range."""
    rate = F.lit(1.0)
    for step in steps:
        move = sum((F.get("p", F.lit(i)) * F.lit(x) for i, x in enumerate(step)), F.lit(0.0))
        rate = F.greatest(rate - move, F.lit(least))
        rate = rate if most is None else F.least(rate, F.lit(most))
    return rate


def fitted_steps(members: DataFrame, shares: list[float], least: float, most: float | None) -> list[list[float]]:
    """Steps of projected gradient descent towards ``shares`` of the tokens that ``members`` hold.

    Minimises the sum over domains of (expected tokens - target)^2 / tokens at rate one.  Documents are scaled by their
    tokens, so long and short ones move alike.  Each step is one pass that sums a few numbers.

    With a lowest rate above 0 a domain can only shrink so far.  The whole then grows until that is the domain's share.
    """
    weight = F.col("n_tokens") * F.col("copies")
    k = range(len(shares))

    def expected(rate: Column) -> list[float]:
        row = members.agg(*[F.sum(weight * rate * F.get("p", F.lit(i))).alias(f"m{i}") for i in k]).first()
        return [row[f"m{i}"] or 0.0 for i in k]

    steps: list[list[float]] = []
    held = base = expected(F.lit(1.0))
    whole = max([sum(base), *[least * b / s for b, s in zip(base, shares) if s]])
    for _ in range(STEPS):
        targets = [whole * s for s in shares]
        gap = [(held[i] - targets[i]) / base[i] if base[i] else 0.0 for i in k]
        if max(map(abs, gap)) < 1e-4:
            break
        steps.append(gap)
        last, held = held, expected(rate_of(steps, least, most))
        if least > 0:
            # Repeats of other domains' documents add to a domain as well, by their posteriors.
            stuck = [i for i in k if shares[i] and last[i] - held[i] <= 0.1 * (last[i] - targets[i])]
            whole = max([whole, *[held[i] / shares[i] for i in stuck]])
    return steps


def mixing_rates(documents: DataFrame, labelled: DataFrame, targets: Mapping[str, float], least: float = 0.0,
                 most: float | None = None) -> DataFrame:
    """``doc_id, text_key, n_tokens, p, rate`` for each id and text of ``documents``.

    ``targets`` gives each domain's share of expected tokens; the whole stays as large as ``documents``, or grows as
    far as ``least`` makes it necessary.  A caller's highest rate ``most`` can keep a domain below its share, and
    one without labelled documents has none;
    :func:`reached_shares` tells what came of it.  Null and empty texts have no tokens; their rate follows from an even
    posterior.  ``text_key`` is the text's 64-bit hash, so rows that repeat an id keep rates of their own.
    """
    domains = sorted(targets)
    whole = sum(targets.values())
    if not domains or whole <= 0 or min(targets.values()) < 0:
        raise ValueError("targets must be shares of at least one domain")
    scores = written(word_scores(labelled, domains), "word-scores")
    members = written(posteriors(documents, scores, domains), "posteriors")
    steps = fitted_steps(members, [targets[d] / whole for d in domains], least, most)
    return members.select("doc_id", "text_key", "n_tokens", F.col("p").alias("posterior"),
                          rate_of(steps, least, most).alias("rate"))


def reached_shares(rates: DataFrame, targets: Mapping[str, float]) -> DataFrame:
    """``domain, target, share``: the share of expected tokens that each domain has by ``rates``."""
    domains = sorted(targets)
    whole = F.sum(F.col("n_tokens") * F.col("rate"))
    own = [F.struct(F.lit(d).alias("domain"), F.lit(targets[d] / sum(targets.values())).alias("target"), F.try_divide(
        F.sum(F.col("n_tokens") * F.col("rate") * F.get("posterior", F.lit(i))), whole).alias("share"))
        for i, d in enumerate(domains)]
    return rates.agg(F.array(*own).alias("all")).select(F.inline("all"))


def copies_to_take(rate: Column, *key: str) -> Column:
    """Whole copies for a rate: its fraction decides by a hash of ``key``, so the choice repeats from run to run."""
    chance = F.pmod(F.xxhash64(*key, F.lit("mixing")), F.lit(1 << 20)) / (1 << 20)
    return (F.floor(rate) + (chance < rate - F.floor(rate)).cast("int")).cast("int")


def mixed_documents(documents: DataFrame, labelled: DataFrame, targets: Mapping[str, float], least: float = 0.0,
                    most: float | None = None) -> DataFrame:
    """``documents`` with each row taken as often as its rate says, in its own columns."""
    rates = mixing_rates(documents.select("doc_id", "text"), labelled, targets, least, most)
    taken = rates.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"),
                         copies_to_take(F.col("rate"), "doc_id", "text_key").alias("_take")).filter("_take > 0")
    joined = documents.join(taken, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_key")))
    return joined.withColumn("_one", F.explode(F.sequence(F.lit(1), F.col("_take")))).select(*documents.columns)
