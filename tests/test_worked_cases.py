"""Boundary and worked cases of the rules, on small rows built here (including odd ones)."""

import datetime as dt
import math

from pyspark.sql import functions as F

from vitalframe.functions.rounding import round_half_even
from vitalframe.operators import clinical, journeys, records
from vitalframe.sources.schemas import CHECKUPS, PANEL, RECORDS, USERS


def _rec(spark, rows):
    full = []
    for i, r in enumerate(rows, start=1):
        base = dict(id=i, user_id=1, date="2024-01-05", weight=70.0, height=175.0, systolic=119, diastolic=79,
                    blood_sugar=99, steps=None, sleep_hours=None, memo=None)
        base.update(r)
        full.append(tuple(base[f.name] for f in RECORDS.fields))
    return spark.createDataFrame(full, RECORDS)


def test_round_half_even_uses_binary_value(spark):
    df = spark.createDataFrame([(99.8 / 4.0,), (89 / 4.0,), (0.35,), (2.675,), (None,)], "x double")
    got = [r[0] for r in df.select(round_half_even("x", 1)).collect()]
    assert got[:3] == [24.9, 22.2, 0.3]
    assert got[4] is None
    assert [r[0] for r in df.select(round_half_even("x", 2)).collect()][3] == round(2.675, 2)


def test_validation_ranges_and_dates(spark):
    rows = [dict(weight=2.0), dict(weight=400.0), dict(weight=1.9), dict(weight=400.1),
            dict(date="2024-1-5"), dict(date="2024-13-45"), dict(date="2023-02-30"), dict(date=" 2024-01-05 "),
            dict(date="2024-01-05\n"), dict(memo="가" * 500), dict(memo="가" * 501), dict(steps=-1),
            dict(sleep_hours=24.0), dict(height=None)]
    out = {r.id: r for r in records.validate_records(_rec(spark, rows)).collect()}
    assert out[1].valid and out[2].valid
    assert out[3].errors == ["weight"] and out[4].errors == ["weight"]
    for i in (5, 6, 7, 8, 9):
        assert out[i].errors == ["date"], i
    assert out[10].valid and out[11].errors == ["memo"]
    assert out[12].errors == ["steps"] and out[13].valid and out[14].errors == ["height"]


def test_enrichment_categories(spark):
    rows = [dict(weight=70.0, height=175.0), dict(weight=99.8, height=200.0), dict(weight=89.0, height=200.0),
            dict(systolic=120, diastolic=79), dict(systolic=119, diastolic=80), dict(systolic=139, diastolic=89),
            dict(systolic=140, diastolic=70), dict(systolic=110, diastolic=90), dict(blood_sugar=100),
            dict(blood_sugar=125), dict(blood_sugar=126)]
    out = {r.id: r for r in records.ingest(_rec(spark, rows)).collect()}
    assert (out[1].bmi, out[1].bmi_category, out[1].bp_category, out[1].sugar_category, out[1].warnings) == \
        (22.9, "normal", "normal", "normal", [])
    assert (out[2].bmi, out[2].bmi_category) == (24.9, "overweight")
    assert out[3].bmi == 22.2
    assert [out[i].bp_category for i in range(4, 9)] == ["elevated"] * 3 + ["hypertension"] * 2
    assert [out[i].sugar_category for i in (9, 10, 11)] == ["impaired", "impaired", "diabetes"]
    assert out[11].warnings == ["diabetes"] and out[1].steps == 0 and out[1].memo == ""


def _checkups(spark, rows, users):
    full = []
    for i, r in enumerate(rows, start=1):
        base = {f.name: None for f in CHECKUPS.fields}
        base.update(id=i, user_id=1, quarter=0, date="2021-01-15")
        base.update(r)
        full.append(tuple(base[f.name] for f in CHECKUPS.fields))
    u = [tuple({**{f.name: None for f in USERS.fields}, **x}[f.name] for f in USERS.fields) for x in users]
    return spark.createDataFrame(full, CHECKUPS), spark.createDataFrame(u, USERS)


def test_judgements_nulls_and_waist(spark):
    c, u = _checkups(spark, [dict(systolic=150), dict(waist=85.0, user_id=1), dict(waist=85.0, user_id=2),
                             dict(waist=85.0, user_id=3), dict(waist=85.0, user_id=99)],
                     [dict(id=1, username="a", role="user", status="active", sex="F"),
                      dict(id=2, username="b", role="user", status="active", sex="M"),
                      dict(id=3, username="c", role="user", status="active", sex=None)])
    out = {r.id: r for r in clinical.judge_checkups(c, u).collect()}
    assert out[1].bp is None
    assert [out[i].waist for i in (2, 3, 4, 5)] == ["risk", "normal", None, None]


def test_metabolic_example(spark):
    c, u = _checkups(spark, [dict(waist=85.0, hdl=49, fbs=100)],
                     [dict(id=1, username="a", role="user", status="active", sex="F")])
    r = clinical.metabolic_syndrome(c, u).first()
    assert (r.evaluable, r.hit_count, r.hit_names, r.diagnosed) == (3, 3, ["waist", "hdl", "fbs"], True)


def test_infer_cause_example(spark):
    df = spark.createDataFrame([(1, 26.0, None, 130, 125, 70, None, None)],
                               "id int, bmi double, fbs int, ldl int, systolic int, diastolic int, smoking int, "
                               "family_history int")
    assert clinical.infer_cause(df).first().cause == "behavioural"


def _panel(spark, rows):
    full = []
    for r in rows:
        base = {f.name: None for f in PANEL.fields}
        base.update(person_id=1, sex="M", age=50.0, smoker=False)
        base.update(r)
        full.append(tuple(base[f.name] for f in PANEL.fields))
    return spark.createDataFrame(full, PANEL)


def test_clip_then_log(spark):
    p = _panel(spark, [dict(quarter=0, systolic=589.0, triglyceride=5000.0)])
    r = clinical.clip_and_log(p).first()
    assert r.systolic == 250.0 and math.isclose(r.triglyceride, math.log(1001.0)) and r.bmi is None


def test_date_parse_type(spark):
    r = records.ingest(_rec(spark, [dict(date="2024-02-29")])).first()
    assert r.date == dt.date(2024, 2, 29)


def test_severity_null_continuous_term(spark):
    p = _panel(spark, [dict(quarter=0, systolic=150.0, hdl=None)])
    r = clinical.severity_score(p).first()
    assert r.score is None and r.risk_count == 1


def test_home_readings_before_a_checkup(spark):
    home = records.ingest(_rec(spark, [
        {"date": "2024-01-31", "systolic": 200}, {"date": "2024-01-30", "systolic": 130, "diastolic": 82},
        {"date": "2024-01-30", "systolic": 126, "diastolic": 80}, {"date": "2024-01-01", "systolic": 128, "diastolic": 78},
        {"date": "2023-12-31", "systolic": 200}, {"date": "2024-01-30", "systolic": 200, "user_id": 2}]))
    visits = spark.createDataFrame([(1, 1, "2024-01-31", 150, 85), (2, 1, "2024-01-31", 120, 80), (3, 1, "2024-02-30", 150, 85),
                                    (4, 3, "2024-01-31", 150, 85)],
                                   "id long, user_id long, date string, systolic int, diastolic int")
    found = {r["id"]: tuple(r)[2:] for r in journeys.home_clinic_pressure(visits, home).collect()}
    none = (0, None, None, None, None)
    assert found == {1: (3, 128.0, 80.0, 22.0, "white_coat"), 2: (3, 128.0, 80.0, -8.0, "normal"), 3: none, 4: none}
