"""Whole-table clinical jobs over checkups, the panel and screening rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalframe.functions import clinical as C
from vitalframe.functions.tags import CHECKUP_TAGS, tag_memo

JUDGED_ITEMS = ["bp", "fbs", "bmi", "waist", "ldl", "hdl", "triglyceride"]


def with_sex(checkups: DataFrame, users: DataFrame) -> DataFrame:
    """Attach the member's sex (and smoker flag) to each checkup; unknown members get nulls."""
    prof = users.select(F.col("id").alias("_uid"), F.col("sex").alias("_sex"), F.col("smoker").alias("_smoker"))
    return checkups.join(prof, checkups.user_id == prof._uid, "left").drop("_uid")


def judge_checkups(checkups: DataFrame, users: DataFrame) -> DataFrame:
    """Seven item judgements (normal / borderline / risk, null on missing input) per checkup."""
    df = with_sex(checkups, users)
    return df.select(
        "id", "user_id",
        C.judge_bp("systolic", "diastolic").alias("bp"), C.judge_fbs("fbs").alias("fbs"),
        C.judge_bmi("bmi").alias("bmi"), C.judge_waist("waist", "_sex").alias("waist"),
        C.judge_ldl("ldl").alias("ldl"), C.judge_hdl("hdl").alias("hdl"),
        C.judge_tg("triglyceride").alias("triglyceride"))


def overall_grade(checkups: DataFrame, users: DataFrame) -> DataFrame:
    """Worst of the seven judgements against the stored grade."""
    j = judge_checkups(checkups, users).join(checkups.select("id", F.col("grade").alias("stored_grade")), "id")
    worst_code = F.greatest(*[C.judgement_code(c) for c in JUDGED_ITEMS])
    out = j.select("id", worst_code.alias("worst_code"), "stored_grade")
    return out.select(
        "id", F.when(F.col("worst_code") == 2, "risk").when(F.col("worst_code") == 1, "borderline")
        .when(F.col("worst_code") == 0, "normal").alias("worst"),
        F.col("worst_code").cast("int"), F.col("stored_grade").cast("int"),
        (F.col("worst_code") == F.col("stored_grade")).alias("agree"))


# Metabolic-syndrome criteria in reporting order.
METABOLIC_CRITERIA = ["waist", "triglyceride", "hdl", "bp", "fbs"]


def metabolic_syndrome(checkups: DataFrame, users: DataFrame) -> DataFrame:
    """Five criteria, evaluable only with their inputs; diagnosed at three or more hits."""
    df = with_sex(checkups, users)
    sex_ok = F.col("_sex").isin("M", "F") & F.col("_sex").isNotNull()
    crit = {
        "waist": (F.col("waist").isNotNull() & sex_ok,
                  ((F.col("_sex") == "M") & (F.col("waist") >= 90)) | ((F.col("_sex") == "F") & (F.col("waist") >= 85))),
        "triglyceride": (F.col("triglyceride").isNotNull(), F.col("triglyceride") >= 150),
        "hdl": (F.col("hdl").isNotNull() & sex_ok,
                ((F.col("_sex") == "M") & (F.col("hdl") < 40)) | ((F.col("_sex") == "F") & (F.col("hdl") < 50))),
        "bp": (F.col("systolic").isNotNull() & F.col("diastolic").isNotNull(),
               (F.col("systolic") >= 130) | (F.col("diastolic") >= 85)),
        "fbs": (F.col("fbs").isNotNull(), F.col("fbs") >= 100),
    }
    evaluable = sum(F.coalesce(e, F.lit(False)).cast("int") for e, _ in crit.values())
    hits = {k: F.coalesce(e & h, F.lit(False)) for k, (e, h) in crit.items()}
    names = F.array_compact(F.array(*[F.when(hits[k], F.lit(k)) for k in METABOLIC_CRITERIA]))
    return (df.select("id", evaluable.cast("int").alias("evaluable"),
                      sum(hits[k].cast("int") for k in METABOLIC_CRITERIA).cast("int").alias("hit_count"),
                      names.alias("hit_names"))
            .withColumn("diagnosed", F.col("hit_count") >= 3))


def infer_cause(df: DataFrame) -> DataFrame:
    """Likely cause type per row from ``bmi, fbs, ldl, systolic, diastolic, smoking, family_history``.

    ``smoking`` is 0 never, 1 former, 2 current; ``family_history`` 0/1; nulls make tests false.
    First matching rule wins: genetic, behavioural, mixed, else undetermined.
    """
    def t(c):
        return F.coalesce(c, F.lit(False))

    bmi = F.col("bmi")
    smoker = t(F.col("smoking") == 2)
    fam = t(F.col("family_history") == 1)
    fbs_j, ldl_j, bp_j = C.judge_fbs("fbs"), C.judge_ldl("ldl"), C.judge_bp("systolic", "diastolic")
    metab_bad = t(fbs_j == "risk") | t(ldl_j == "risk")
    bp_bad = t(bp_j.isin("borderline", "risk"))
    ldl_bad = t(ldl_j.isin("borderline", "risk"))
    obese = t(bmi >= 25)
    bmi_ok = t((bmi >= 18.5) & (bmi < 23))
    genetic = bmi_ok & ~smoker & metab_bad & fam
    behavioural = ~fam & (smoker | obese) & bp_bad & ldl_bad
    mixed = fam & (smoker | obese) & (metab_bad | bp_bad)
    cause = (F.when(genetic, "genetic").when(behavioural, "behavioural").when(mixed, "mixed")
             .otherwise("undetermined"))
    # What was found, and the next step that each finding asks for.
    findings = [(fam, "family history", "ask which relatives"), (smoker, "smoking", "offer a quit plan"),
                (obese, "BMI from 25", "weigh monthly"), (t(fbs_j == "risk"), "glucose from 126", "repeat the glucose test"),
                (ldl_bad, "LDL from 130", "repeat the lipid test"), (bp_bad, "pressure from 120/80", "log pressure at home")]

    def joined(place: int, otherwise: str):
        return F.coalesce(F.nullif(F.concat_ws(", ", *[F.when(f[0], f[place]) for f in findings]), F.lit("")),
                          F.lit(otherwise))

    return df.select("id", cause.alias("cause"), joined(1, "nothing found").alias("reason"),
                     joined(2, "next checkup as planned").alias("action"))


def severity_score(panel: DataFrame) -> DataFrame:
    """Risk flags x 2 + borderline flags + 0.3 x mean of six scaled metrics, per panel row."""
    def d(c):
        return F.col(c).cast("double")

    s, di, fbs, bmi, ldl, hdl, tg, waist = (d(c) for c in
                                            ["systolic", "diastolic", "fbs", "bmi", "ldl", "hdl", "triglyceride",
                                             "waist"])
    male = F.coalesce(F.col("sex") == "M", F.lit(False))
    risk = [s >= 140, di >= 90, fbs >= 126, bmi >= 25, ldl >= 160, hdl < 40, tg >= 200,
            F.when(male, waist >= 90).otherwise(waist >= 85)]
    caution = [(s >= 120) & (s < 140), (di >= 80) & (di < 90), (fbs >= 100) & (fbs < 126), (bmi >= 23) & (bmi < 25),
               bmi < 18.5, (ldl >= 130) & (ldl < 160), (hdl >= 40) & (hdl < 60), (tg >= 150) & (tg < 200)]
    cont = (s / 120.0 + fbs / 100.0 + bmi / 23.0 + ldl / 130.0 + tg / 150.0 + F.when(hdl.isNotNull(), F.lit(60.0) / F.greatest(hdl, F.lit(10.0)))) / 6.0
    rc = sum(C.flag(c) for c in risk)
    cc = sum(C.flag(c) for c in caution)
    return panel.select("person_id", "quarter", rc.cast("int").alias("risk_count"),
                        cc.cast("int").alias("caution_count"),
                        (F.lit(2.0) * rc + cc + F.lit(0.3) * cont).alias("score"))


# Plausibility bounds for model features: column -> (low, high).
CLIP_BOUNDS = {
    "systolic": (70, 250), "diastolic": (40, 150), "fbs": (50, 400), "triglyceride": (20, 1000),
    "ggt": (5, 500), "ast": (5, 300), "alt": (3, 300), "total_chol": (80, 400), "bmi": (12, 50),
}
LOG_COLUMNS = ["triglyceride", "ggt", "ast", "alt"]


def clip_and_log_columns(df: DataFrame) -> dict:
    """Column expressions: clip to bounds (nulls stay null), then log1p the skewed metrics."""
    out = {}
    for c, (lo, hi) in CLIP_BOUNDS.items():
        v = F.col(c).cast("double")
        clipped = F.when(v < lo, F.lit(float(lo))).when(v > hi, F.lit(float(hi))).otherwise(v)
        out[c] = F.log1p(clipped) if c in LOG_COLUMNS else clipped
    return out


def clip_and_log(panel: DataFrame) -> DataFrame:
    exprs = clip_and_log_columns(panel)
    return panel.select("person_id", "quarter", *[exprs[c].alias(c) for c in
                                                  ["bmi", "systolic", "diastolic", "fbs", "total_chol",
                                                   "triglyceride", "ggt", "ast", "alt"]])


def screening_dataset(screening: DataFrame) -> DataFrame:
    """Screening rows with glucose: add unrounded BMI and the diabetes label, hide glucose."""
    from vitalframe.sources.schemas import SCREENING_MEASURES
    h = F.col("height").cast("double") / 100.0
    bmi = F.when(F.col("height").isNull() | (F.col("height") == 0) | F.col("weight").isNull(), None).otherwise(
        F.col("weight").cast("double") / (h * h))
    keep = [c for c in SCREENING_MEASURES if c != "fbs"]
    return screening.filter(F.col("fbs").isNotNull()).select(
        "screen_id", *keep, bmi.alias("bmi"), (F.col("fbs") >= 126).cast("int").alias("target"))


def tag_checkup_memos(checkups: DataFrame) -> DataFrame:
    return checkups.select("id", "user_id", tag_memo("memo", CHECKUP_TAGS).alias("tag"))
