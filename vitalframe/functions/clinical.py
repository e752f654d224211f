"""Clinical classification rules as Spark column expressions.

Each function returns a Column so the rules run inside whole-stage codegen.
Any rule that needs a missing input yields null rather than a category.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NORMAL, BORDERLINE, RISK = "normal", "borderline", "risk"
# Ordinal of an item judgement, for picking the worst one.
JUDGEMENT_CODE = {NORMAL: 0, BORDERLINE: 1, RISK: 2}
# Labels of the stored checkup grade 0/1/2.
GRADE_LABELS = {0: "normal", 1: "caution", 2: "risk"}


def _c(x):
    return F.col(x) if isinstance(x, str) else x


def grade_label(grade) -> Column:
    g = _c(grade)
    return (F.when(g == 0, "normal").when(g == 1, "caution").when(g == 2, "risk"))


def body_mass_index(weight, height_cm) -> Column:
    """kg / m^2 from centimetres, unrounded."""
    h = _c(height_cm) / F.lit(100.0)
    return F.try_divide(_c(weight).cast("double"), h * h)


# ---- daily record categories (after BMI rounding) ----

def bmi_category(bmi) -> Column:
    b = _c(bmi)
    return (F.when(b.isNull(), None).when(b < 18.5, "underweight").when(b < 23, "normal")
            .when(b < 25, "overweight").otherwise("obese"))


def bp_category(systolic, diastolic) -> Column:
    s, d = _c(systolic), _c(diastolic)
    return (F.when(s.isNull() | d.isNull(), None).when((s >= 140) | (d >= 90), "hypertension")
            .when((s < 120) & (d < 80), "normal").otherwise("elevated"))


def sugar_category(glucose) -> Column:
    g = _c(glucose)
    return F.when(g.isNull(), None).when(g < 100, "normal").when(g < 126, "impaired").otherwise("diabetes")


def record_warnings(bmi_cat, bp_cat, sugar_cat) -> Column:
    """Warning codes obese, hypertension, diabetes in that order."""
    return F.array_compact(F.array(
        F.when(_c(bmi_cat) == "obese", F.lit("obese")),
        F.when(_c(bp_cat) == "hypertension", F.lit("hypertension")),
        F.when(_c(sugar_cat) == "diabetes", F.lit("diabetes"))))


# ---- checkup item judgements (risk / borderline / normal) ----

def judge_bp(systolic, diastolic) -> Column:
    s, d = _c(systolic), _c(diastolic)
    return (F.when(s.isNull() | d.isNull(), None).when((s >= 140) | (d >= 90), RISK)
            .when((s >= 120) | (d >= 80), BORDERLINE).otherwise(NORMAL))


def judge_fbs(v) -> Column:
    v = _c(v)
    return F.when(v.isNull(), None).when(v >= 126, RISK).when(v >= 100, BORDERLINE).otherwise(NORMAL)


def judge_bmi(v) -> Column:
    v = _c(v)
    return (F.when(v.isNull(), None).when(v >= 25, RISK).when((v >= 23) | (v < 18.5), BORDERLINE)
            .otherwise(NORMAL))


def judge_waist(v, sex) -> Column:
    v, s = _c(v), _c(sex)
    return (F.when(v.isNull() | ~s.isin("M", "F") | s.isNull(), None)
            .when(((s == "M") & (v >= 90)) | ((s == "F") & (v >= 85)), RISK).otherwise(NORMAL))


def judge_ldl(v) -> Column:
    v = _c(v)
    return F.when(v.isNull(), None).when(v >= 160, RISK).when(v >= 130, BORDERLINE).otherwise(NORMAL)


def judge_hdl(v) -> Column:
    v = _c(v)
    return F.when(v.isNull(), None).when(v < 40, RISK).when(v < 60, BORDERLINE).otherwise(NORMAL)


def judge_tg(v) -> Column:
    v = _c(v)
    return F.when(v.isNull(), None).when(v >= 200, RISK).when(v >= 150, BORDERLINE).otherwise(NORMAL)


def judgement_code(j) -> Column:
    j = _c(j)
    return F.when(j == RISK, 2).when(j == BORDERLINE, 1).when(j == NORMAL, 0)


def flag(cond: Column) -> Column:
    """1 when the condition holds, 0 when it fails or cannot be evaluated."""
    return F.coalesce(cond, F.lit(False)).cast("int")
