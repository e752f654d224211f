"""Model jobs: train, score and explain the transition model; compare model families."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalframe.operators import evaluate, features, models, sampling
from vitalframe.operators.members import latest_checkup
from vitalframe.plans.modeling import screening_rows
from vitalframe.session import kept_dir
from vitalframe.sources.tables import read_panel, read_table


def _modelling_rows(spark, base_dir, n=None, seed=42):
    panel = read_panel(spark, base_dir)
    if n is not None:
        panel = sampling.sample_persons(panel, n, seed)
    return features.feature_table(panel)


def saved_models(spark: SparkSession, base_dir: str, label: str = "transition-model") -> str:
    """Where models of the present panel are kept."""
    return kept_dir(spark, label, f"{base_dir.rstrip('/')}/panel.parquet")


def train_and_save(spark: SparkSession, base_dir: str, model_dir: str, n: int | None = None, seed: int = 42,
                   evaluate_holdout: bool = True) -> dict:
    """Full training run: leakage check, person holdout evaluation, refit on all rows, save."""
    rows = _modelling_rows(spark, base_dir, n, seed).cache()
    metrics = {}
    split = sampling.group_split(rows, 0.25, seed).cache()
    baseline = split.filter(F.col("side") == "test").agg(F.avg("target")).first()[0]
    if evaluate_holdout:
        leak = sampling.leakage_check(split, features.FEATURES).first()
        if not leak["ok"]:
            raise ValueError(f"leaky split: {leak}")
        train, test = split.filter(F.col("side") == "train"), split.filter(F.col("side") == "test")
        pre, model = models.fit_logistic(train)
        scored = models.score(pre, model, test.withColumn("_start_grade", F.col("grade")),
                              ["target", "_start_grade"]).select(
            F.col("target").alias("label"), "prob", F.col("_start_grade").alias("grade"))
        m = evaluate.binary_metrics(scored).first().asDict()
        metrics["holdout"] = m
        metrics["subgroups"] = [r.asDict() for r in evaluate.subgroup_metrics(scored).collect()]
    split.unpersist()
    pre, model = models.fit_logistic(rows)
    models.save_model(spark, model_dir, pre, model, baseline, metrics)
    rows.unpersist()
    return {"pre": pre, "model": model, "metrics": metrics, "baseline": baseline}


def train_transition_model(spark: SparkSession, base_dir: str, n: int | None = None, model_dir: str | None = None
                           ) -> DataFrame:
    """Coefficients (standardised scale) of the final ridge logistic model, one row per feature.

    The model is saved in ``model_dir``.  Without it, one of the whole panel is kept for scoring until the panel changes.
    """
    path = model_dir or saved_models(spark, base_dir, "transition-model" if n is None else f"transition-model-{n}")
    train_and_save(spark, base_dir, path, n)
    loaded = models.load_model(spark, path)
    return models.coefficient_rows(spark, loaded[0], loaded[1])


def checkup_feature_rows(users: DataFrame, checkups: DataFrame) -> DataFrame:
    """Feature rows over every member's full checkup history, demographics from ``users``."""
    prof = users.select(F.col("id").alias("user_id"), "sex", "smoker", F.col("age").cast("double").alias("_age0"))
    hist = checkups.join(prof, "user_id", "left").withColumn("person_id", F.col("user_id")).withColumn(
        "age", F.col("_age0"))
    return features.feature_rows(hist).withColumn("id", F.col("id"))


def score_members(users: DataFrame, checkups: DataFrame, pre, model) -> DataFrame:
    feats = checkup_feature_rows(users, checkups)
    latest = latest_checkup(checkups, active_only=False).select("user_id", F.col("id").alias("_lid"), "quarter",
                                                                F.col("grade").alias("_lgrade"))
    latest_feats = feats.join(latest.select(F.col("_lid").alias("id")), "id", "left_semi")
    eligible_feats = latest_feats.filter(F.col("grade").isin(0, 1))
    scored = models.score(pre, model, eligible_feats, ["user_id"]).select("user_id", F.col("prob").alias("_p"))
    out = users.select(F.col("id").alias("user_id")).join(latest, "user_id", "left").join(scored, "user_id", "left")
    eligible = F.coalesce(F.col("_lgrade").isin(0, 1), F.lit(False))
    return out.select("user_id", "quarter", eligible.alias("eligible"),
                      F.when(eligible, F.expr("format_number(_p, '0.000')").cast("double")).alias("prob"))


def _fitted(spark, base_dir, model_dir=None):
    """The saved model; only where there is none yet, one is trained and saved."""
    path = model_dir or saved_models(spark, base_dir)
    loaded = models.load_model(spark, path)
    if loaded is None:
        train_and_save(spark, base_dir, path, evaluate_holdout=False)
        loaded = models.load_model(spark, path)
    return loaded


def score_transition(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    """Score each member's latest checkup with the saved transition model."""
    pre, model, _ = _fitted(spark, base_dir, model_dir)
    return score_members(read_table(spark, base_dir, "users"), read_table(spark, base_dir, "checkups"), pre, model)


def risk_drivers(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    """Top three positive feature contributions of each eligible member's score."""
    pre, model, _ = _fitted(spark, base_dir, model_dir)
    users, checkups = read_table(spark, base_dir, "users"), read_table(spark, base_dir, "checkups")
    feats = checkup_feature_rows(users, checkups)
    latest = latest_checkup(checkups, active_only=False).filter(F.col("grade").isin(0, 1)).select("id")
    rows = feats.join(latest, "id", "left_semi").join(users.select(F.col("id").alias("user_id")), "user_id",
                                                       "left_semi")
    return models.contributions(pre, model, rows, "user_id", 3)


def side_by_side(spark: SparkSession, jobs: list) -> list:
    """Results of independent jobs, run at the same time: small fits leave most cores free."""
    with ThreadPoolExecutor(max(1, len(jobs))) as pool:
        return [f.result() for f in [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]]


def compare_families(spark, rows: DataFrame, presets: dict, feature_list: list[str], split_col: str,
                     rank_by: str) -> tuple[DataFrame, dict[str, list[float]]]:
    """Metrics of each family on the test side, and the importance of every feature to it."""
    rows = rows.cache()
    train, test = rows.filter(F.col(split_col) == "train"), rows.filter(F.col(split_col) == "test")
    pre = models.Preprocess.fit(train, feature_list)

    def fitted_family(preset: dict):
        _, model, secs = models.fit_family(preset, train, feature_list, pre)
        m = evaluate.binary_metrics(models.holdout_scores(preset, pre, model, test, [])).first()
        return m, float(secs), models.importances(preset, model)

    found = dict(zip(presets, side_by_side(spark, [partial(fitted_family, p) for p in presets.values()])))
    rows.unpersist()
    df = spark.createDataFrame(
        [(name, m["ap"], m["auc"], m["lift"], m["accuracy"], m["f1"], secs) for name, (m, secs, _) in found.items()],
        "model string, ap double, auc double, lift double, accuracy double, f1 double, fit_seconds double")
    w = Window.orderBy(F.col(rank_by).desc_nulls_last(), "model")  # one row a family
    return df.withColumn("rank", F.row_number().over(w)), {name: f[2] for name, f in found.items()}


def _compared(spark: SparkSession, base_dir: str, seed: int, presets: dict | None) -> tuple[DataFrame, list[float]]:
    """The comparison of the transition families, and the feature importances of the best, which are kept."""
    presets = presets or models.TRANSITION_PRESETS
    rows = sampling.group_split(_modelling_rows(spark, base_dir), 0.25, seed)
    df, importances = compare_families(spark, rows, presets, features.FEATURES, "side", "ap")
    best = importances[df.filter(F.col("rank") == 1).first()["model"]]
    models.save_notes(spark, saved_models(spark, base_dir, "compared-models"),
                      {"seed": seed, "presets": presets, "importances": best})
    return df, best


def compare_models(spark: SparkSession, base_dir: str, seed: int = 42, presets: dict | None = None) -> DataFrame:
    """Model families on one person-level split of the transition table, ranked by average precision."""
    return _compared(spark, base_dir, seed, presets)[0].select("model", "ap", "auc", "lift", "fit_seconds", "rank")


def next_visit_models(spark: SparkSession, base_dir: str, seed: int = 42, presets: dict | None = None) -> DataFrame:
    """Model families on the next-visit table, ranked by ROC-AUC on held-out persons."""
    data = features.next_visit_features(read_panel(spark, base_dir))
    names = [c for c in data.columns if c not in ("person_id", "quarter", "target")]
    rows = sampling.group_split(data, 0.25, seed)
    df, _ = compare_families(spark, rows, presets or models.NEXT_VISIT_PRESETS, names, "side", "auc")
    return df.select("model", "auc", "ap", "f1", "accuracy", "fit_seconds", "rank")


def walk_forward_backtest(spark: SparkSession, base_dir: str, first_quarter: int = 8) -> DataFrame:
    """Ranking and calibration of the transition model in each quarter, learned from earlier quarters only."""
    rows = _modelling_rows(spark, base_dir).cache()
    counts = {r["quarter"]: (r["n"], r["pos"]) for r in rows.groupBy("quarter").agg(
        F.count(F.lit(1)).alias("n"), F.sum("target").alias("pos")).collect()}

    def tested(quarter: int) -> tuple:
        n, pos = counts[quarter]
        past = [c for q, c in counts.items() if q < quarter]
        known, known_pos = sum(c[0] for c in past), sum(c[1] for c in past)
        if known_pos in (0, known):
            return quarter, known, n, pos / n, None, None, None, None, None
        pre, model = models.fit_logistic(rows.filter(F.col("quarter") < quarter))
        scored = models.score(pre, model, rows.filter(F.col("quarter") == quarter), ["target"]).select(
            F.col("target").alias("label"), "prob")
        m, mean = evaluate.binary_metrics(scored).first(), scored.agg(F.avg("prob")).first()[0]
        return quarter, known, n, pos / n, m["auc"], m["ap"], m["lift"], mean, mean * n / pos if pos else None

    found = side_by_side(spark, [partial(tested, q) for q in sorted(counts) if q >= first_quarter])
    rows.unpersist()
    return spark.createDataFrame(found, "quarter int, train_rows bigint, test_rows bigint, pos_rate double, auc double, "
                                        "ap double, lift double, mean_prob double, calibration double")


def screening_models(spark: SparkSession, base_dir: str, n: int = 100000, seed: int = 42,
                     presets: dict | None = None, full: bool = False) -> DataFrame:
    """Suspected-diabetes models from screening measures without glucose, ranked by AUC."""
    data = screening_rows(spark, base_dir)
    if not full:
        data = sampling.stratified_sample(data, n, seed)
    feats = [c for c in data.columns if c not in ("screen_id", "target")]
    rows = sampling.stratified_split(data, "target", "screen_id", 0.25, seed)
    if full:
        presets = {"boosted_full": {"kind": "gbt", "maxIter": 500, "stepSize": 0.05, "maxDepth": 7}}
    df, _ = compare_families(spark, rows, presets or models.SCREENING_PRESETS, feats, "side", "auc")
    return df.select("model", "auc", "ap", "accuracy", "fit_seconds", "rank")


def feature_importance(spark: SparkSession, base_dir: str, seed: int = 42, presets: dict | None = None,
                       top: int = 25) -> DataFrame:
    """Importance ranking of the best transition model's features, and totals per feature family.

    A comparison of the same panel and presets that was made before is used again.
    """
    kept = models.load_notes(spark, saved_models(spark, base_dir, "compared-models"))
    same = kept and (kept["seed"], kept["presets"]) == (seed, presets or models.TRANSITION_PRESETS)
    imp = kept["importances"] if same else _compared(spark, base_dir, seed, presets)[1]
    total = sum(imp) or 1.0
    order = sorted(range(len(imp)), key=lambda i: (-imp[i], i))
    feat_rows = [("feature", features.FEATURES[i], float(imp[i]), 100.0 * imp[i] / total, r + 1)
                 for r, i in enumerate(order[:top])]
    fam = {}
    for f, v in zip(features.FEATURES, imp):
        fam[models.feature_family(f)] = fam.get(models.feature_family(f), 0.0) + v
    fam_order = sorted(fam, key=lambda k: -fam[k])
    fam_rows = [("family", k, float(fam[k]), round(100.0 * fam[k] / total, 1), r + 1) for r, k in enumerate(fam_order)]
    return spark.createDataFrame(feat_rows + fam_rows, "kind string, name string, importance double, pct double, rank int")


def learning_curve(spark: SparkSession, base_dir: str, seed: int = 42, person_sizes=(3000, 6000, 12000, 20000, 30000),
                   row_sizes=(10000, 30000, 100000, 300000, None), modes=("persons", "fixed_test", "screening"),
                   transition_preset: dict | None = None, screening_preset: dict | None = None) -> DataFrame:
    """Boosted-model holdout quality as the training population grows."""
    tp = transition_preset or models.TRANSITION_PRESETS["boosted_b"]
    sp = screening_preset or models.SCREENING_PRESETS["boosted_a"]
    panel = read_panel(spark, base_dir)
    n_persons = panel.select("person_id").distinct().count()
    jobs, cached = [], []

    def split(rows):
        cached.append(rows.cache())
        return cached[-1]

    def run(mode, size, counted, preset, train, test, feats):
        rows = counted.count()
        pre, model, _ = models.fit_family(preset, train, feats)
        m = evaluate.binary_metrics(models.holdout_scores(preset, pre, model, test, [])).first()
        return mode, size, rows, m["ap"], m["auc"]

    sizes = sorted({min(s, n_persons) for s in person_sizes})
    if "persons" in modes:
        for s in sizes:
            rows = split(sampling.group_split(features.feature_table(sampling.sample_persons(panel, s, seed)), 0.25, seed))
            jobs.append(partial(run, "persons", s, rows, tp, rows.filter(F.col("side") == "train"),
                                rows.filter(F.col("side") == "test"), features.FEATURES))
    if "fixed_test" in modes:
        all_rows = split(sampling.group_split(features.feature_table(panel), 0.25, seed))
        test = all_rows.filter(F.col("side") == "test")
        train_all = all_rows.filter(F.col("side") == "train")
        train_persons = train_all.select("person_id").distinct()
        n_train = train_persons.count()
        for s in sorted({min(x, n_train) for x in person_sizes}):
            ids = sampling.sample_person_ids(train_persons, s, seed)
            train = train_all.join(ids, "person_id", "left_semi")
            jobs.append(partial(run, "fixed_test", s, train, tp, train, test, features.FEATURES))
    if "screening" in modes:
        data = screening_rows(spark, base_dir)
        n_rows = data.count()
        feats = [c for c in data.columns if c not in ("screen_id", "target")]
        for s in sorted({min(x if x is not None else n_rows, n_rows) for x in row_sizes}):
            rows = split(sampling.stratified_split(sampling.stratified_sample(data, s, seed), "target", "screen_id", 0.25, seed))
            jobs.append(partial(run, "screening", s, rows, sp, rows.filter(F.col("side") == "train"),
                                rows.filter(F.col("side") == "test"), feats))
    found = side_by_side(spark, jobs)
    for rows in cached:
        rows.unpersist()
    df = spark.createDataFrame(found, "mode string, size bigint, rows bigint, ap double, auc double")
    w = Window.partitionBy("mode").orderBy(F.col("size").desc())
    ranked = df.withColumn("_r", F.row_number().over(w))
    gains = ranked.groupBy("mode").agg(
        (F.max(F.when(F.col("_r") == 1, F.col("ap"))) - F.max(F.when(F.col("_r") == 2, F.col("ap")))).alias("gain"))
    return df.join(gains, "mode", "left")


def insight_report(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    """One templated health insight per member: risk level, top drivers and significant habit effects."""
    from vitalframe.operators import insights
    pre, model, meta = _fitted(spark, base_dir, model_dir)
    users, checkups = read_table(spark, base_dir, "users"), read_table(spark, base_dir, "checkups")
    baseline = meta.get("baseline")
    if baseline is None:
        baseline = _modelling_rows(spark, base_dir).agg(F.avg("target")).first()[0]
    scores = score_members(users, checkups, pre, model)
    feats = checkup_feature_rows(users, checkups)
    latest = latest_checkup(checkups, active_only=False).filter(F.col("grade").isin(0, 1)).select("id")
    drivers = (models.contributions(pre, model, feats.join(latest, "id", "left_semi"), "user_id", 2)
               .groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("rank", "label"))).alias("_d")))
    effects = insights.adjusted_effects(insights.welch_effects(checkups)).filter(F.col("verdict") == "significant")
    effects = effects.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct(
        "position", F.format_string("%s changes %s", "tag", "metric").alias("txt")))).alias("_e"))
    j = scores.join(drivers, "user_id", "left").join(effects, "user_id", "left")
    level = (F.when(~F.col("eligible"), None).when(F.col("prob") >= 2 * F.lit(baseline), "high")
             .when(F.col("prob") >= F.lit(baseline), "moderate").otherwise("low"))
    j = j.withColumn("level", level).withColumns({
        "drivers": F.coalesce(F.slice(F.transform("_d", lambda x: x["label"]), 1, 2), F.array().cast("array<string>")),
        "effects": F.coalesce(F.slice(F.transform("_e", lambda x: x["txt"]), 1, 2), F.array().cast("array<string>"))})
    head = (F.when(F.col("quarter").isNull(), F.lit("No checkup data yet."))
            .when(~F.col("eligible"), F.lit("Latest checkup is already at risk grade; follow up with a clinician."))
            .otherwise(F.format_string("Risk of moving to the risk grade next quarter: %s (%.1f%%).", F.col("level"),
                                       F.col("prob") * 100)))
    drv = F.when(F.size("drivers") > 0, F.concat(F.lit(" Main drivers: "), F.concat_ws(", ", "drivers"), F.lit(".")))
    eff = F.when(F.size("effects") > 0, F.concat(F.lit(" Habit effects: "), F.concat_ws("; ", "effects"), F.lit(".")))
    return j.select("user_id", "eligible", "prob", "level", "drivers", "effects",
                    F.concat(head, F.coalesce(drv, F.lit("")), F.coalesce(eff, F.lit(""))).alias("text"))
