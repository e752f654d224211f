"""Cohort profiling of the person x quarter panel.

Each job returns the table behind one chart.  Wide per-column statistics are
computed by unpivoting to ``(column_name, value)`` so one aggregation covers all
columns; exact quartiles come from counts of digits (``quantiles.column_quantiles``)
instead of collecting a column into one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalframe.functions.rounding import round_half_even
from vitalframe.operators.features import transition_labels, transition_pairs
from vitalframe.operators.ordering import exact_quantiles
from vitalframe.operators.quantiles import column_quantiles
from vitalframe.sources.schemas import METRICS

PROFILE_COLUMNS = ["quarter", "age", "severity", *METRICS, "grade"]
CORR_COLUMNS = [*METRICS, "age", "grade"]
BANDS = ["lt30", "30s", "40s", "50s", "60s", "70plus"]


def age_band(age) -> F.Column:
    a = F.col(age) if isinstance(age, str) else age
    return (F.when(a.isNull(), None).when(a < 30, "lt30").when(a < 40, "30s").when(a < 50, "40s")
            .when(a < 60, "50s").when(a < 70, "60s").otherwise("70plus"))


def _const_join(a: DataFrame, b: DataFrame) -> DataFrame:
    """Attach a one-row frame ``b`` to every row of ``a`` by a keyed join on a constant."""
    return a.withColumn("_k1", F.lit(1)).join(F.broadcast(b.withColumn("_k1", F.lit(1))), "_k1").drop("_k1")


def long_values(panel: DataFrame, columns: list[str], keep=()) -> DataFrame:
    """Unpivot ``columns`` into ``(column_name, value double)`` rows, keeping nulls."""
    return panel.select(*keep, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns
    ])).alias("_kv")).select(*keep, "_kv.column_name", "_kv.value")


def _quartiles_wide(panel: DataFrame, columns: list[str], probs, approx: bool = False) -> DataFrame:
    """``column_name`` and one column a quantile: ``p25`` and so on."""
    names = [f"p{int(p * 100)}" for p in probs]
    if approx:
        return long_values(panel, columns).groupBy("column_name").agg(
            F.percentile_approx("value", list(probs), 10000).alias("_q")).select(
            "column_name", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
    found = column_quantiles(panel, columns, list(probs))
    return panel.sparkSession.createDataFrame(
        [(c, *own) for c, own in found.items()], ", ".join(["column_name string", *[f"{n} double" for n in names]]))


def column_profile(panel: DataFrame, approx: bool = False) -> DataFrame:
    totals = panel.agg(F.count(F.lit(1)).alias("rows"),
                       (F.approx_count_distinct("person_id", 0.005) if approx else F.count_distinct("person_id"))
                       .alias("persons"), F.count_distinct("quarter").alias("quarters"))
    lv = long_values(panel, PROFILE_COLUMNS)
    stats = lv.groupBy("column_name").agg(
        F.count_if(F.col("value").isNull()).cast("bigint").alias("nulls"), F.count("value").alias("count"),
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd"), F.min("value").alias("min"),
        F.max("value").alias("max"))
    # One row a column.
    qs = _quartiles_wide(panel, PROFILE_COLUMNS, (0.25, 0.5, 0.75), approx)
    out = _const_join(stats.join(F.broadcast(qs), "column_name", "left"), totals)
    return out.select("column_name", "rows", F.col("persons").cast("bigint"), "quarters", "nulls", "count", "mean",
                      "sd", "min", "p25", "p50", "p75", "max")


def _median_from_histogram(hist: DataFrame, value: str, weight: str) -> DataFrame:
    """Exact median of a small ``(value, weight)`` histogram, as a one-row frame."""
    w = Window.orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    h = hist.withColumn("_cum", F.sum(weight).over(w)).withColumn("_tot", F.sum(weight).over(Window.partitionBy()))
    lo_rank = F.floor((F.col("_tot") + 1) / 2)
    hi_rank = F.floor(F.col("_tot") / 2) + 1
    h = h.withColumn("_prev", F.col("_cum") - F.col(weight))
    return h.agg(((F.min(F.when(F.col("_cum") >= lo_rank, F.col(value)))
                   + F.min(F.when(F.col("_cum") >= hi_rank, F.col(value)))) / 2.0).alias("median"))


def visit_coverage(panel: DataFrame) -> DataFrame:
    per = panel.groupBy("person_id").agg(F.count(F.lit(1)).alias("visits"),
                                         F.max((F.col("quarter") == 0).cast("int")).alias("_q0"))
    dist = per.groupBy("visits").agg(F.count(F.lit(1)).alias("persons"), F.sum("_q0").alias("_q0"))
    totals = dist.agg(F.sum("persons").alias("total_persons"),
                      F.sum(F.when(F.col("visits") < 20, F.col("persons"))).alias("_lt20"),
                      F.sum("_q0").alias("_q0n"), F.sum(F.col("visits") * F.col("persons")).alias("_vs"))
    med = _median_from_histogram(dist.select("visits", "persons"), "visits", "persons")
    tot = _const_join(totals, med)
    out = _const_join(dist.drop("_q0"), tot)
    return out.select(
        "visits", "persons", F.col("total_persons").cast("bigint"),
        (F.coalesce(F.col("_lt20"), F.lit(0)) * 100.0 / F.col("total_persons")).alias("pct_lt20"),
        (F.col("_q0n") * 100.0 / F.col("total_persons")).alias("pct_q0"),
        (F.col("_vs") / F.col("total_persons")).alias("mean_visits"), F.col("median").alias("median_visits"))


def demographics(panel: DataFrame) -> DataFrame:
    p = panel.withColumn("band", age_band("age")).withColumn("_g", F.col("grade").cast("int").cast("string"))
    base = p.filter(F.col("quarter") == 0)
    age_sex = base.groupBy(F.col("band").alias("a"), F.col("sex").alias("b")).agg(F.count(F.lit(1)).alias("n")) \
        .select(F.lit("age_sex").alias("view"), "a", "b", "n", F.lit(None).cast("double").alias("pct"))
    smoker_sex = base.groupBy(F.col("smoker").cast("string").alias("a"), F.col("sex").alias("b")) \
        .agg(F.count(F.lit(1)).alias("n")) \
        .select(F.lit("smoker_sex").alias("view"), "a", "b", "n", F.lit(None).cast("double").alias("pct"))
    rate_all = base.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("smoker")).alias("_s"),
                        F.count("smoker").alias("_nn")).withColumn("a", F.lit("all"))
    rate_sex = base.filter(F.col("sex").isin("M", "F")).groupBy(F.col("sex").alias("a")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("smoker")).alias("_s"), F.count("smoker").alias("_nn"))
    rates = rate_all.select("a", "n", "_s", "_nn").unionByName(rate_sex).select(
        F.lit("smoking_rate").alias("view"), "a", F.lit(None).cast("string").alias("b"), "n",
        F.try_divide(F.col("_s") * 100.0, F.col("_nn")).alias("pct"))
    grade_sex = p.groupBy(F.col("_g").alias("a"), F.col("sex").alias("b")).agg(F.count(F.lit(1)).alias("n")) \
        .select(F.lit("grade_sex").alias("view"), "a", "b", "n", F.lit(None).cast("double").alias("pct"))
    gs = p.groupBy(F.col("_g").alias("a")).agg(F.count(F.lit(1)).alias("n"))
    nn = gs.filter(F.col("a").isNotNull()).agg(F.sum("n").alias("_nn"))
    grade_share = _const_join(gs, nn).select(
        F.lit("grade_share").alias("view"), "a", F.lit(None).cast("string").alias("b"), "n",
        F.when(F.col("a").isNotNull(), F.try_divide(F.col("n") * 100.0, F.col("_nn"))).alias("pct"))
    return (age_sex.unionByName(smoker_sex).unionByName(rates).unionByName(grade_sex).unionByName(grade_share)
            .withColumn("n", F.col("n").cast("bigint")))


def distribution_check(panel: DataFrame, targets: DataFrame) -> DataFrame:
    base = panel.filter(F.col("quarter") == 0).withColumn("band", age_band("age"))
    total = base.agg(F.count(F.lit(1)).alias("_tot"))
    counts = base.filter(F.col("band").isNotNull()).groupBy("band").agg(F.count(F.lit(1)).alias("_n"))
    tgt = targets.groupBy("band").agg((F.sum("target_share") * 100.0).alias("target_pct"))
    out = _const_join(tgt.join(counts, "band", "left"), total)
    out = out.withColumn("actual_pct", F.try_divide(F.coalesce(F.col("_n"), F.lit(0)) * 100.0, F.col("_tot")))
    out = out.withColumn("gap", round_half_even(F.col("actual_pct") - F.col("target_pct"), 2))
    mx = out.agg(F.max(F.abs("gap")).alias("max_abs_gap"))
    return _const_join(out, mx).select("band", "actual_pct", "target_pct", "gap", "max_abs_gap",
                                       (F.col("max_abs_gap") < 0.5).alias("pass"))


def histograms(panel: DataFrame, bins: int = 60) -> DataFrame:
    lv = long_values(panel, METRICS).filter(F.col("value").isNotNull()).withColumnRenamed("column_name", "metric")
    rng = lv.groupBy("metric").agg(F.min("value").alias("_mn"), F.max("value").alias("_mx"))
    rng = rng.withColumn("_w", (F.col("_mx") - F.col("_mn")) / float(bins))
    j = lv.join(F.broadcast(rng), "metric")
    raw = F.when(F.col("_w") == 0, F.lit(0)).otherwise(F.floor((F.col("value") - F.col("_mn")) / F.col("_w")))
    j = j.withColumn("_b", raw.cast("int"))
    # Correct floating-point edge effects so that lo <= v < hi holds with lo = min + i*w exactly.
    lo = F.col("_mn") + F.col("_b") * F.col("_w")
    hi = F.col("_mn") + (F.col("_b") + 1) * F.col("_w")
    j = j.withColumn("_b", F.when((F.col("_w") > 0) & (F.col("value") < lo), F.col("_b") - 1)
                     .when((F.col("_w") > 0) & (F.col("value") >= hi), F.col("_b") + 1).otherwise(F.col("_b")))
    j = j.withColumn("bin", F.least(F.greatest(F.col("_b"), F.lit(0)), F.lit(bins - 1)))
    counts = j.groupBy("metric", "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = rng.select("metric", "_mn", "_w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    metric_rows = grid.join(counts, ["metric", "bin"], "left").select(
        "metric", "bin", (F.col("_mn") + F.col("bin") * F.col("_w")).alias("lo"),
        (F.col("_mn") + (F.col("bin") + 1) * F.col("_w")).alias("hi"), F.coalesce("n", F.lit(0)).alias("n"))
    ages = (panel.filter((F.col("quarter") == 0) & F.col("age").isNotNull())
            .select(round_half_even(F.col("age"), 0).cast("int").alias("bin"))
            .groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
            .select(F.lit("age_year").alias("metric"), "bin", F.col("bin").cast("double").alias("lo"),
                    F.col("bin").cast("double").alias("hi"), "n"))
    return metric_rows.unionByName(ages).withColumn("n", F.col("n").cast("bigint"))


def iqr_outliers(panel: DataFrame) -> DataFrame:
    lv = long_values(panel, METRICS).withColumnRenamed("column_name", "metric")
    total = panel.agg(F.count(F.lit(1)).alias("_rows"))
    q = _quartiles_wide(panel, METRICS, (0.25, 0.75)).withColumnRenamed("column_name", "metric")
    q = q.withColumn("_iqr", F.col("p75") - F.col("p25")).withColumns({
        "lo_fence": F.col("p25") - 1.5 * F.col("_iqr"), "hi_fence": F.col("p75") + 1.5 * F.col("_iqr")})
    j = lv.join(F.broadcast(q), "metric")
    agg = j.groupBy("metric").agg(
        F.count_if((F.col("value") < F.col("lo_fence")) | (F.col("value") > F.col("hi_fence"))).alias("n_out"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    out = _const_join(q.join(agg, "metric"), total)
    return out.select("metric", "p25", "p75", "lo_fence", "hi_fence", F.col("n_out").cast("bigint"),
                      (F.col("n_out") * 100.0 / F.col("_rows")).alias("pct_out"), "min", "max")


def _pair_stats(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pairwise-complete n and Pearson r of every pair of ``columns`` (a not after b).

    Each task reads its rows once and gives one row of sums a pair, whatever the number of rows.  Values are taken
    relative to some value of their column, which keeps the sums accurate and those of a constant column zero.
    """
    start = df.agg(*[F.any_value(F.col(c).cast("double"), F.lit(True)).alias(c) for c in columns]).first()
    shift = np.array([start[c] or 0.0 for c in columns])
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((4, len(columns), len(columns)))
        for batch in batches:
            x = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]) - shift
            there = ~np.isnan(x)
            x, one = np.where(there, x, 0.0), there.astype(float)
            total += np.stack([one.T @ one, x.T @ one, (x * x).T @ one, x.T @ x])
        n, s, q, xy = total
        yield pa.RecordBatch.from_pylist([
            {"a": columns[i], "b": columns[j], "n": n[i, j], "x": s[i, j], "y": s[j, i], "xx": q[i, j], "yy": q[j, i],
             "xy": xy[i, j]} for i, j in pairs])

    schema = "a string, b string, n double, x double, y double, xx double, yy double, xy double"
    g = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).mapInArrow(sums, schema).groupBy("a", "b").agg(
        *[F.sum(c).alias(c) for c in ("n", "x", "y", "xx", "yy", "xy")])
    vx = F.col("xx") - F.try_divide(F.col("x") * F.col("x"), F.col("n"))
    vy = F.col("yy") - F.try_divide(F.col("y") * F.col("y"), F.col("n"))
    # Less than this share of the sum of squares is rounding, not variance.
    varies = (vx > F.col("xx") * 1e-13) & (vy > F.col("yy") * 1e-13)
    cov = F.col("xy") - F.col("x") * F.col("y") / F.col("n")
    r = F.when((F.col("n") >= 2) & varies, F.when(F.col("a") == F.col("b"), F.lit(1.0)).otherwise(
        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cov / F.sqrt(vx * vy)))))
    return g.select("a", "b", F.col("n").cast("bigint").alias("n"), r.alias("r"))


def correlation_matrix(panel: DataFrame) -> DataFrame:
    st = _pair_stats(panel, CORR_COLUMNS)
    mirrored = st.filter(F.col("a") != F.col("b")).select(F.col("b").alias("a"), F.col("a").alias("b"), "n", "r")
    full = st.unionByName(mirrored)
    w = Window.partitionBy("b").orderBy(F.abs("r").desc_nulls_last(), F.col("a").asc())
    ranked = full.filter((F.col("b") == "grade") & (F.col("a") != "grade")).withColumn(
        "grade_rank", F.row_number().over(w)).select("a", "b", "grade_rank")
    return full.join(ranked, ["a", "b"], "left").select("a", "b", "n", "r", F.col("grade_rank").cast("int"))


def redundant_pairs(matrix: DataFrame) -> DataFrame:
    return matrix.filter((F.col("a") < F.col("b")) & (F.col("a") != "grade") & (F.col("b") != "grade")
                         & F.col("r").isNotNull() & (F.abs("r") >= 0.7)).select("a", "b", "r")


def eligible_rows(panel: DataFrame) -> DataFrame:
    """Panel rows kept by the transition labelling, with their own values and the target."""
    pairs = transition_pairs(panel).filter(F.col("grade").isin(0, 1))
    return pairs.withColumn("target", F.coalesce((F.col("next_grade") == 2).cast("int"), F.lit(0)))


def transition_rates(panel: DataFrame) -> DataFrame:
    labels = transition_labels(panel)
    paired = transition_pairs(panel).agg(F.count(F.lit(1)).alias("paired_rows"))
    rows = panel.agg(F.count(F.lit(1)).alias("panel_rows"))
    tot = labels.agg(F.count(F.lit(1)).alias("eligible_rows"), F.sum("target").alias("_pos"))
    per = labels.groupBy("grade").agg(F.count(F.lit(1)).alias("rows"), F.sum("target").alias("positives"))
    grid = panel.sparkSession.range(0, 2).select(F.col("id").cast("int").alias("grade"))
    per = grid.join(per, "grade", "left").fillna(0, ["rows", "positives"])
    out = _const_join(_const_join(_const_join(per, paired), rows), tot)
    return out.select(
        "grade", F.col("rows").cast("bigint"), F.col("positives").cast("bigint"),
        F.when(F.col("rows") > 0, F.col("positives") * 100.0 / F.col("rows")).alias("rate_pct"),
        F.when(F.col("_pos") > 0, F.col("positives") * 100.0 / F.col("_pos")).alias("pos_share_pct"),
        F.col("panel_rows").cast("bigint"), F.col("paired_rows").cast("bigint"),
        F.col("eligible_rows").cast("bigint"),
        F.try_divide(F.col("_pos") * 100.0, F.col("eligible_rows")).alias("base_rate_pct"))


def feature_screen(panel: DataFrame, matrix: DataFrame | None = None) -> DataFrame:
    feats = [*METRICS, "age"]
    el = eligible_rows(panel)
    aggs = []
    for i, f in enumerate(feats):
        x = F.col(f).cast("double")
        aggs += [F.corr(x, F.when(x.isNotNull(), F.col("target").cast("double"))).alias(f"r{i}"),
                 F.var_samp(x).alias(f"vx{i}"),
                 F.var_samp(F.when(x.isNotNull(), F.col("target").cast("double"))).alias(f"vy{i}"),
                 F.count(x).alias(f"n{i}")]
    wide = el.agg(*aggs)
    tr = wide.select(F.explode(F.array(*[F.struct(
        F.lit(f).alias("feature"),
        F.when((F.col(f"n{i}") >= 2) & (F.col(f"vx{i}") > 0) & (F.col(f"vy{i}") > 0), F.col(f"r{i}")).alias("trans_r"))
        for i, f in enumerate(feats)])).alias("_t")).select("_t.*")
    matrix = matrix if matrix is not None else correlation_matrix(panel)
    g = matrix.filter(F.col("b") == "grade").select(F.col("a").alias("feature"),
                                                    round_half_even(F.abs("r"), 3).alias("grade_abs"))
    out = tr.join(g, "feature", "left").withColumn("trans_abs", round_half_even(F.abs("trans_r"), 3))
    out = out.withColumns({
        "direction": F.when(F.col("trans_r").isNull(), None).when(F.col("trans_r") >= 0, "up").otherwise("down"),
        "bubble": F.when(F.col("grade_abs") > 0, round_half_even(F.col("trans_abs") / F.col("grade_abs"), 2)),
        "keep": F.coalesce(F.abs("trans_r") >= 0.05, F.lit(False))})
    w = Window.orderBy(F.col("trans_abs").desc_nulls_last(), F.col("feature"))
    return out.withColumn("rank", F.row_number().over(w)).select(
        "feature", "trans_r", "trans_abs", "grade_abs", "direction", "bubble", "keep", F.col("rank").cast("int"))


def binary_risk_ratio(panel: DataFrame) -> DataFrame:
    el = eligible_rows(panel)
    base = el.agg(F.avg("target").alias("_base"))
    parts = []
    for var, value_col, indicator in (
            ("smoker", F.col("smoker").cast("string"), F.col("smoker").cast("double")),
            ("sex", F.col("sex"), (F.col("sex") == "M").cast("double"))):
        e = el.withColumn("value", value_col).withColumn("_ind", indicator)
        per = e.groupBy("value").agg(F.count(F.lit(1)).alias("rows"), F.avg("target").alias("_rate"))
        per = _const_join(per, base).withColumn("rate_pct", round_half_even(F.col("_rate") * 100.0, 2))
        per = per.withColumn("vs_base", round_half_even(F.try_divide(F.col("rate_pct"), F.col("_base") * 100.0), 2))
        r = e.filter(F.col("value").isNotNull()).agg(
            F.abs(F.corr("_ind", F.col("target").cast("double"))).alias("abs_r"),
            F.var_samp("_ind").alias("_vi"), F.var_samp(F.col("target").cast("double")).alias("_vt"))
        r = r.select(F.when((F.col("_vi") > 0) & (F.col("_vt") > 0), F.col("abs_r")).alias("abs_r"))
        mm = per.agg(F.max("rate_pct").alias("_hi"), F.min("rate_pct").alias("_lo"))
        out = _const_join(_const_join(per, mm), r).select(
            F.lit(var).alias("variable"), "value", F.col("rows").cast("bigint"), "rate_pct", "vs_base",
            F.when(F.col("_lo") != 0, F.col("_hi") / F.col("_lo")).alias("ratio"), "abs_r")
        parts.append(out)
    return parts[0].unionByName(parts[1])


def stratified_effect(panel: DataFrame) -> DataFrame:
    el = eligible_rows(panel).withColumn("band", age_band("age")).filter(
        F.col("sex").isNotNull() & F.col("smoker").isNotNull() & F.col("band").isNotNull())
    by_band = el.groupBy("sex", "band").agg(
        F.avg(F.when(~F.col("smoker"), F.col("target"))).alias("_n"),
        F.avg(F.when(F.col("smoker"), F.col("target"))).alias("_s"))
    by_sex = el.groupBy("sex").agg(
        F.avg(F.when(~F.col("smoker"), F.col("target"))).alias("_n"),
        F.avg(F.when(F.col("smoker"), F.col("target"))).alias("_s")).withColumn("band", F.lit("all"))
    cells = by_band.unionByName(by_sex)
    spark = panel.sparkSession
    grid = spark.createDataFrame([(s, b) for s in ("M", "F") for b in ["all", *BANDS]], "sex string, band string")
    out = grid.join(cells, ["sex", "band"], "left")
    out = out.withColumns({"rate_nonsmoker": round_half_even(F.col("_n") * 100.0, 2),
                           "rate_smoker": round_half_even(F.col("_s") * 100.0, 2)})
    return out.select("sex", "band", "rate_nonsmoker", "rate_smoker",
                      round_half_even(F.col("rate_smoker") - F.col("rate_nonsmoker"), 2).alias("gap"))


def quarterly_trend(panel: DataFrame) -> DataFrame:
    q = panel.groupBy("quarter").agg(
        *[F.avg(F.col(c).cast("double")).alias(c) for c in ("bmi", "systolic", "fbs", "ldl")],
        (F.count_if(F.col("grade") == 2) * 100.0 / F.count(F.lit(1))).alias("risk_pct"))
    ends = q.agg(F.min("quarter").alias("_qmin"), F.max("quarter").alias("_qmax"))
    qq = _const_join(q, ends)
    first = qq.filter(F.col("quarter") == F.col("_qmin")).select(
        *[F.col(c).alias(f"_f_{c}") for c in ("bmi", "systolic", "fbs", "ldl", "risk_pct")])
    last = qq.filter(F.col("quarter") == F.col("_qmax")).select(
        *[F.col(c).alias(f"_l_{c}") for c in ("bmi", "systolic", "fbs", "ldl", "risk_pct")])
    out = _const_join(_const_join(q, first), last)
    cols = ["quarter", "bmi", "systolic", "fbs", "ldl", "risk_pct"]
    cols += [F.try_divide(F.col(c) * 100.0, F.col(f"_f_{c}")).alias(f"{c}_idx") for c in ("bmi", "systolic", "fbs", "ldl")]
    cols += [(F.try_divide(F.col(f"_l_{c}") * 100.0, F.col(f"_f_{c}")) - 100.0).alias(f"{c}_chg_pct")
             for c in ("bmi", "systolic", "fbs", "ldl")]
    cols += [(F.col("_l_risk_pct") - F.col("_f_risk_pct")).alias("risk_chg_pts")]
    return out.select(*cols)


def _ordered_pairs(panel: DataFrame) -> DataFrame:
    w = Window.partitionBy("person_id").orderBy("quarter", F.col("grade").asc_nulls_first())
    return panel.withColumn("_to", F.lead(F.col("grade").cast("int")).over(w)).withColumn(
        "_has", F.lead(F.lit(1)).over(w))


def transition_matrix(panel: DataFrame) -> DataFrame:
    p = _ordered_pairs(panel).filter(F.col("_has").isNotNull() & F.col("grade").isNotNull() & F.col("_to").isNotNull())
    counts = p.groupBy(F.col("grade").cast("int").alias("from_grade"), F.col("_to").alias("to_grade")).agg(
        F.count(F.lit(1)).alias("n"))
    spark = panel.sparkSession
    grid = spark.createDataFrame([(a, b) for a in range(3) for b in range(3)], "from_grade int, to_grade int")
    out = grid.join(counts, ["from_grade", "to_grade"], "left").fillna(0, ["n"])
    tot = out.groupBy("from_grade").agg(F.sum("n").alias("_t"))
    return out.join(tot, "from_grade").select(
        "from_grade", "to_grade", F.col("n").cast("bigint"),
        F.when(F.col("_t") > 0, round_half_even(F.col("n") / F.col("_t"), 3)).alias("p"))


def risk_inflow(panel: DataFrame) -> DataFrame:
    tm = transition_matrix(panel).filter(F.col("to_grade") == 2).select(
        F.col("from_grade").alias("grade"), F.col("p").alias("p_to_risk"))
    g = panel.filter(F.col("grade").isNotNull()).groupBy(F.col("grade").cast("int").alias("grade")).agg(
        F.count(F.lit(1)).alias("_n"))
    tot = g.agg(F.sum("_n").alias("_tot"))
    spark = panel.sparkSession
    grid = spark.createDataFrame([(0,), (1,)], "grade int")
    out = _const_join(grid.join(g, "grade", "left").join(tm, "grade", "left"), tot)
    out = out.withColumn("share", F.coalesce(F.col("_n"), F.lit(0)) / F.col("_tot")).withColumn(
        "_inflow", F.col("share") * F.col("p_to_risk"))
    s = out.agg(F.sum("_inflow").alias("_s"))
    return _const_join(out, s).select("grade", "share", "p_to_risk",
                                      F.when(F.col("_s") != 0, F.col("_inflow") * 100.0 / F.col("_s")).alias("inflow_pct"))


def with_gaps(panel: DataFrame) -> DataFrame:
    from vitalframe.operators.features import person_window
    w = person_window(panel.columns)
    return panel.withColumn("gap", F.col("quarter") - F.lag("quarter").over(w))


def gap_distribution(panel: DataFrame) -> DataFrame:
    g = with_gaps(panel).filter(F.col("gap").isNotNull())
    counts = g.groupBy(F.col("gap").cast("int").alias("gap")).agg(F.count(F.lit(1)).alias("n"))
    tot = counts.agg(F.sum("n").alias("_t"), F.sum(F.when(F.col("gap") > 1, F.col("n"))).alias("_o"))
    return _const_join(counts, tot).select("gap", F.col("n").cast("bigint"), (F.col("n") * 100.0 / F.col("_t")).alias("pct"),
                                           (F.coalesce(F.col("_o"), F.lit(0)) * 100.0 / F.col("_t")).alias("over1_pct"))


def attendance_effect(panel: DataFrame) -> DataFrame:
    wp = Window.partitionBy("person_id")
    base = with_gaps(panel).withColumn("_visits", F.count(F.lit(1)).over(wp))
    el = eligible_rows(base).filter(F.col("gap").isNotNull())
    gap_b = F.least(F.col("gap"), F.lit(3)).cast("string")
    gv = el.groupBy(gap_b.alias("bucket")).agg(F.count(F.lit(1)).alias("rows"),
                                               round_half_even(F.avg("target") * 100.0, 2).alias("rate_pct"))
    spread = gv.agg((F.max("rate_pct") - F.min("rate_pct")).alias("spread"))
    gv = _const_join(gv, spread).withColumn("view", F.lit("gap"))
    vb = (F.when(F.col("_visits") <= 15, "le15").when(F.col("_visits") <= 17, "16_17")
          .when(F.col("_visits") <= 19, "18_19").when(F.col("_visits") == 20, "20"))
    vv = el.filter(F.col("_visits") <= 20).groupBy(vb.alias("bucket")).agg(
        F.count(F.lit(1)).alias("rows"), round_half_even(F.avg("target") * 100.0, 2).alias("rate_pct")).withColumns(
        {"spread": F.lit(None).cast("double"), "view": F.lit("visits")})
    return gv.unionByName(vv).select("view", "bucket", F.col("rows").cast("bigint"), "rate_pct", "spread")


def age_sex_risk(panel: DataFrame) -> DataFrame:
    p = panel.withColumn("band", age_band("age")).filter(F.col("sex").isin("M", "F") & F.col("band").isNotNull())
    risk = p.groupBy("band", "sex").agg(
        round_half_even(F.count_if(F.col("grade") == 2) * 100.0 / F.count(F.lit(1)), 1).alias("risk_pct"))
    el = eligible_rows(panel).withColumn("band", age_band("age")).filter(
        F.col("sex").isin("M", "F") & F.col("band").isNotNull())
    tr = el.groupBy("band", "sex").agg(round_half_even(F.avg("target") * 100.0, 2).alias("trans_pct"))
    out = risk.join(tr, ["band", "sex"], "left")
    mm = out.agg(F.max("risk_pct").alias("_rh"), F.min("risk_pct").alias("_rl"),
                 F.max("trans_pct").alias("_th"), F.min("trans_pct").alias("_tl"))
    return _const_join(out, mm).select(
        "band", "sex", "risk_pct", "trans_pct",
        F.when(F.col("_rl") != 0, F.col("_rh") / F.col("_rl")).alias("risk_ratio"),
        F.when(F.col("_tl") != 0, F.col("_th") / F.col("_tl")).alias("trans_ratio"))


def grade_volatility(panel: DataFrame) -> DataFrame:
    w = Window.partitionBy("person_id").orderBy("quarter", F.col("grade").asc_nulls_first())
    p = panel.withColumn("_prev", F.lag("grade").over(w))
    changed = F.coalesce(F.col("grade") != F.col("_prev"), F.lit(False))
    per = p.groupBy("person_id").agg(F.count_if(changed).alias("changes"))
    hist = per.groupBy("changes").agg(F.count(F.lit(1)).alias("_p"))
    med = _median_from_histogram(hist, "changes", "_p")
    tot = hist.agg(F.sum("_p").alias("persons"), F.sum(F.col("changes") * F.col("_p")).alias("_s"),
                   F.sum(F.when(F.col("changes") == 0, F.col("_p"))).alias("_z"),
                   F.sum(F.when(F.col("changes") >= 3, F.col("_p"))).alias("_3"))
    return _const_join(tot, med).select(
        F.col("persons").cast("bigint"), (F.col("_s") / F.col("persons")).alias("mean_changes"),
        F.col("median").alias("median_changes"),
        (F.coalesce(F.col("_z"), F.lit(0)) * 100.0 / F.col("persons")).alias("pct_none"),
        (F.coalesce(F.col("_3"), F.lit(0)) * 100.0 / F.col("persons")).alias("pct_3plus"))


# Pooled quantiles that split graded rows 40.2 / 32.2 / 27.6 percent.
GRADE_CUT_QUANTILES = (0.402, 0.724)


def quantile_grades(panel: DataFrame, score_col: str = "severity") -> DataFrame:
    """Grade every row by cutting the pooled score at exact interpolated quantiles 0.402 and 0.724."""
    scored = panel.withColumn("_s", F.col(score_col).cast("double"))
    valid = scored.filter(F.col("_s").isNotNull() & ~F.isnan("_s"))
    q = exact_quantiles(valid, "_s", list(GRADE_CUT_QUANTILES))
    cuts = q.agg(F.max(F.when(F.col("prob") == GRADE_CUT_QUANTILES[0], F.col("quantile"))).alias("cut1"),
                 F.max(F.when(F.col("prob") == GRADE_CUT_QUANTILES[1], F.col("quantile"))).alias("cut2"))
    out = _const_join(scored, cuts)
    s = F.when(F.isnan("_s"), None).otherwise(F.col("_s"))
    grade = F.when(s.isNull(), None).when(s >= F.col("cut2"), 2).when(s >= F.col("cut1"), 1).otherwise(0)
    return out.select("person_id", "quarter", s.alias("severity"), "cut1", "cut2", grade.cast("int").alias("grade"))


def approx_quantile_grades(panel: DataFrame, score_col: str = "severity", accuracy: int = 10000) -> DataFrame:
    """Cuts from approximate quantiles (rank error at most N / ``accuracy``) and the grade counts they give."""
    s = F.col(score_col).cast("double")
    valid = panel.select(s.alias("_s")).filter(F.col("_s").isNotNull() & ~F.isnan("_s"))
    cuts = valid.agg(F.percentile_approx("_s", list(GRADE_CUT_QUANTILES), accuracy).alias("_q")).select(
        F.col("_q")[0].alias("cut1"), F.col("_q")[1].alias("cut2"))
    j = _const_join(valid, cuts)
    counts = j.agg(F.count_if(F.col("_s") < F.col("cut1")).cast("bigint").alias("n0"),
                   F.count_if((F.col("_s") >= F.col("cut1")) & (F.col("_s") < F.col("cut2"))).cast("bigint").alias("n1"),
                   F.count_if(F.col("_s") >= F.col("cut2")).cast("bigint").alias("n2"))
    return _const_join(cuts, counts).select("cut1", "cut2", "n0", "n1", "n2")
