"""Jobs over members, checkups and the audit log: judgements, dashboards and admin views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalframe.functions.tags import CHECKUP_TAGS, sql_tag_expr
from vitalframe.operators import clinical, members, reports
from vitalframe.sources.tables import read_table


def _uc(spark, base_dir):
    return read_table(spark, base_dir, "users"), read_table(spark, base_dir, "checkups")


def judge_checkups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seven item judgements per checkup."""
    users, checkups = _uc(spark, base_dir)
    return clinical.judge_checkups(checkups, users)


def overall_grade(spark: SparkSession, base_dir: str) -> DataFrame:
    """Worst item judgement against the stored grade."""
    users, checkups = _uc(spark, base_dir)
    return clinical.overall_grade(checkups, users)


def infer_cause_from_answers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Likely cause type of each checkup, with the smoking code and family history answered at it.

    An answer is unknown where none was given, a smoking code of 9 included.
    """
    answers = read_table(spark, base_dir, "checkup_answers").select(
        F.col("checkup_id").alias("id"), F.when(F.col("smoking") != 9, F.col("smoking")).alias("smoking"), "family_history")
    return clinical.infer_cause(read_table(spark, base_dir, "checkups").join(answers, "id", "left"))


def metabolic_syndrome(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metabolic-syndrome criteria per checkup."""
    users, checkups = _uc(spark, base_dir)
    return clinical.metabolic_syndrome(checkups, users)


def tag_checkup_memos(spark: SparkSession, base_dir: str) -> DataFrame:
    """First checkup-dictionary habit tag of every checkup memo."""
    return clinical.tag_checkup_memos(read_table(spark, base_dir, "checkups"))


def latest_checkup(spark: SparkSession, base_dir: str, active_only: bool = True) -> DataFrame:
    """Each (active) member's checkup at the highest quarter."""
    users, checkups = _uc(spark, base_dir)
    return members.latest_checkup(checkups, users, active_only).select(
        "user_id", "id", "quarter", "date", "bmi", "systolic", "diastolic", "fbs", "grade")


def member_roster(spark: SparkSession, base_dir: str) -> DataFrame:
    """Admin roster of every member."""
    users, checkups = _uc(spark, base_dir)
    return members.member_roster(users, checkups, read_table(spark, base_dir, "activity_logs"))


def member_detail(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile and checkup statistics per member."""
    users, checkups = _uc(spark, base_dir)
    return members.member_detail(users, checkups)


def risk_group_members(spark: SparkSession, base_dir: str, metric: str | None = None) -> DataFrame:
    """Members of each risk group (or of ``metric`` only), highest value first."""
    users, checkups = _uc(spark, base_dir)
    return members.risk_group_members(checkups, users, [metric] if metric else None)


def risk_group_trend(spark: SparkSession, base_dir: str, metric: str | None = None) -> DataFrame:
    """Per-quarter mean of the group metric over each risk group's whole history."""
    users, checkups = _uc(spark, base_dir)
    return members.risk_group_trend(checkups, users, [metric] if metric else None)


def resolve_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """Resolve the identifiers typed into the audit log to members."""
    logs = read_table(spark, base_dir, "activity_logs")
    ids = logs.filter(F.col("username").isNotNull()).select(F.col("username").alias("identifier")).distinct()
    return members.resolve_members(ids, read_table(spark, base_dir, "users"))


def checkup_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each member's checkups in quarter order with profile."""
    users, checkups = _uc(spark, base_dir)
    return members.checkup_history(checkups, users)


def risk_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category counts of active members' latest checkups."""
    users, checkups = _uc(spark, base_dir)
    return reports.risk_distribution(checkups, users)


def risk_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Risk-grade percent per quarter over active members."""
    users, checkups = _uc(spark, base_dir)
    return reports.risk_trend(checkups, users)


def load_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summary of the member and checkup tables."""
    users, checkups = _uc(spark, base_dir)
    return reports.load_audit(users, checkups)


def recent_logs(spark: SparkSession, base_dir: str, k: int = 50) -> DataFrame:
    """Newest ``k`` audit rows by id."""
    return reports.recent_logs(read_table(spark, base_dir, "activity_logs"), k)


def recent_logs_per_member(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Newest ``k`` audit rows of every member."""
    return reports.recent_logs_per_member(read_table(spark, base_dir, "activity_logs"), k)


# ---- DuckDB statements of the same results ----

_LATEST_ACTIVE = """
(SELECT * FROM (SELECT c.*, row_number() OVER (PARTITION BY c.user_id ORDER BY c.quarter DESC, c.id DESC) AS rn
  FROM checkups c WHERE c.user_id IN (SELECT id FROM users WHERE status = 'active')) WHERE rn = 1)
"""
_LATEST_ALL = """
(SELECT * FROM (SELECT c.*, row_number() OVER (PARTITION BY c.user_id ORDER BY c.quarter DESC, c.id DESC) AS rn
  FROM checkups c) WHERE rn = 1)
"""

JUDGE_CHECKUPS_SQL = """
SELECT c.id, c.user_id,
  CASE WHEN systolic IS NULL OR diastolic IS NULL THEN NULL WHEN systolic >= 140 OR diastolic >= 90 THEN 'risk'
       WHEN systolic >= 120 OR diastolic >= 80 THEN 'borderline' ELSE 'normal' END AS bp,
  CASE WHEN fbs IS NULL THEN NULL WHEN fbs >= 126 THEN 'risk' WHEN fbs >= 100 THEN 'borderline' ELSE 'normal' END AS fbs,
  CASE WHEN bmi IS NULL THEN NULL WHEN bmi >= 25 THEN 'risk' WHEN bmi >= 23 OR bmi < 18.5 THEN 'borderline'
       ELSE 'normal' END AS bmi,
  CASE WHEN waist IS NULL OR u.sex IS NULL OR u.sex NOT IN ('M', 'F') THEN NULL
       WHEN (u.sex = 'M' AND waist >= 90) OR (u.sex = 'F' AND waist >= 85) THEN 'risk' ELSE 'normal' END AS waist,
  CASE WHEN ldl IS NULL THEN NULL WHEN ldl >= 160 THEN 'risk' WHEN ldl >= 130 THEN 'borderline' ELSE 'normal' END AS ldl,
  CASE WHEN hdl IS NULL THEN NULL WHEN hdl < 40 THEN 'risk' WHEN hdl < 60 THEN 'borderline' ELSE 'normal' END AS hdl,
  CASE WHEN triglyceride IS NULL THEN NULL WHEN triglyceride >= 200 THEN 'risk' WHEN triglyceride >= 150
       THEN 'borderline' ELSE 'normal' END AS triglyceride
FROM checkups c LEFT JOIN users u ON u.id = c.user_id
"""

OVERALL_GRADE_SQL = """
WITH j AS (""" + JUDGE_CHECKUPS_SQL + """),
k AS (SELECT j.id, greatest(
  CASE bp WHEN 'risk' THEN 2 WHEN 'borderline' THEN 1 WHEN 'normal' THEN 0 END,
  CASE fbs WHEN 'risk' THEN 2 WHEN 'borderline' THEN 1 WHEN 'normal' THEN 0 END,
  CASE bmi WHEN 'risk' THEN 2 WHEN 'borderline' THEN 1 WHEN 'normal' THEN 0 END,
  CASE waist WHEN 'risk' THEN 2 WHEN 'borderline' THEN 1 WHEN 'normal' THEN 0 END,
  CASE ldl WHEN 'risk' THEN 2 WHEN 'borderline' THEN 1 WHEN 'normal' THEN 0 END,
  CASE hdl WHEN 'risk' THEN 2 WHEN 'borderline' THEN 1 WHEN 'normal' THEN 0 END,
  CASE triglyceride WHEN 'risk' THEN 2 WHEN 'borderline' THEN 1 WHEN 'normal' THEN 0 END)::INTEGER AS worst_code
  FROM j)
SELECT k.id, CASE worst_code WHEN 2 THEN 'risk' WHEN 1 THEN 'borderline' WHEN 0 THEN 'normal' END AS worst,
  worst_code, c.grade AS stored_grade, worst_code = c.grade AS agree
FROM k JOIN checkups c ON c.id = k.id
"""

METABOLIC_SYNDROME_SQL = """
WITH b AS (
  SELECT c.id,
    CASE WHEN waist IS NOT NULL AND u.sex IN ('M', 'F') THEN 1 ELSE 0 END AS e1,
    CASE WHEN waist IS NOT NULL AND ((u.sex = 'M' AND waist >= 90) OR (u.sex = 'F' AND waist >= 85)) THEN 1 ELSE 0 END AS h1,
    CASE WHEN triglyceride IS NOT NULL THEN 1 ELSE 0 END AS e2,
    CASE WHEN triglyceride >= 150 THEN 1 ELSE 0 END AS h2,
    CASE WHEN hdl IS NOT NULL AND u.sex IN ('M', 'F') THEN 1 ELSE 0 END AS e3,
    CASE WHEN hdl IS NOT NULL AND ((u.sex = 'M' AND hdl < 40) OR (u.sex = 'F' AND hdl < 50)) THEN 1 ELSE 0 END AS h3,
    CASE WHEN systolic IS NOT NULL AND diastolic IS NOT NULL THEN 1 ELSE 0 END AS e4,
    CASE WHEN systolic IS NOT NULL AND diastolic IS NOT NULL AND (systolic >= 130 OR diastolic >= 85) THEN 1 ELSE 0 END AS h4,
    CASE WHEN fbs IS NOT NULL THEN 1 ELSE 0 END AS e5,
    CASE WHEN fbs >= 100 THEN 1 ELSE 0 END AS h5
  FROM checkups c LEFT JOIN users u ON u.id = c.user_id)
SELECT id, (e1 + e2 + e3 + e4 + e5)::INTEGER AS evaluable, (h1 + h2 + h3 + h4 + h5)::INTEGER AS hit_count,
  list_filter([CASE WHEN h1 = 1 THEN 'waist' END, CASE WHEN h2 = 1 THEN 'triglyceride' END, CASE WHEN h3 = 1 THEN 'hdl' END,
               CASE WHEN h4 = 1 THEN 'bp' END, CASE WHEN h5 = 1 THEN 'fbs' END], lambda x: x IS NOT NULL) AS hit_names,
  (h1 + h2 + h3 + h4 + h5) >= 3 AS diagnosed
FROM b
"""

LATEST_CHECKUP_SQL = ("SELECT user_id, id, quarter, date, bmi, systolic, diastolic, fbs, grade FROM "
                      + _LATEST_ACTIVE)

MEMBER_ROSTER_SQL = """
SELECT u.id, u.username, u.role, u.status, u.name, u.age, u.sex, u.smoker, u.created_at,
  coalesce(c.n, 0)::BIGINT AS record_count,
  CASE l.grade WHEN 0 THEN 'normal' WHEN 1 THEN 'caution' WHEN 2 THEN 'risk' END AS health,
  g.last_login
FROM users u
LEFT JOIN (SELECT user_id, count(*) AS n FROM checkups GROUP BY user_id) c ON c.user_id = u.id
LEFT JOIN """ + _LATEST_ALL + """ l ON l.user_id = u.id
LEFT JOIN (SELECT user_id, max(created_at) AS last_login FROM activity_logs WHERE action = 'login'
           GROUP BY user_id) g ON g.user_id = u.id
"""

MEMBER_DETAIL_SQL = """
SELECT u.id, u.username, u.role, u.status, u.name, u.age, u.sex, u.smoker, u.person_id IS NOT NULL AS is_patient,
  coalesce(c.n, 0)::BIGINT AS checkup_count, printf('%.1f', c.b)::DOUBLE AS avg_bmi,
  l.date AS latest_date, CASE l.grade WHEN 0 THEN 'normal' WHEN 1 THEN 'caution' WHEN 2 THEN 'risk' END AS latest_grade,
  l.systolic AS latest_systolic, l.fbs AS latest_fbs
FROM users u
LEFT JOIN (SELECT user_id, count(*) AS n, avg(bmi) AS b FROM checkups GROUP BY user_id) c ON c.user_id = u.id
LEFT JOIN """ + _LATEST_ALL + """ l ON l.user_id = u.id
"""

_GROUPS_SQL = """
WITH l AS """ + _LATEST_ACTIVE + """,
g AS (
  SELECT 'bmi' AS metric, user_id, bmi::DOUBLE AS value, date FROM l WHERE bmi >= 25
  UNION ALL SELECT 'bp', user_id, systolic::DOUBLE, date FROM l WHERE systolic >= 140 OR diastolic >= 90
  UNION ALL SELECT 'sugar', user_id, fbs::DOUBLE, date FROM l WHERE fbs >= 126
  UNION ALL SELECT 'warning', user_id, grade::DOUBLE, date FROM l WHERE grade = 2)
"""

RISK_GROUP_MEMBERS_SQL = _GROUPS_SQL + """
SELECT g.metric, g.user_id,
  CASE WHEN u.person_id IS NULL THEN '?' WHEN u.name IS NOT NULL AND u.name <> '' THEN u.name ELSE u.username END
    AS display_name,
  g.value, g.date,
  row_number() OVER (PARTITION BY g.metric ORDER BY g.value DESC, g.user_id)::INTEGER AS rank
FROM g LEFT JOIN users u ON u.id = g.user_id
"""

RISK_GROUP_TREND_SQL = _GROUPS_SQL + """
SELECT g.metric, c.quarter,
  printf('%.1f', avg(CASE g.metric WHEN 'bmi' THEN c.bmi WHEN 'bp' THEN c.systolic WHEN 'sugar' THEN c.fbs
                                  ELSE c.grade END))::DOUBLE AS avg
FROM (SELECT DISTINCT metric, user_id FROM g) g JOIN checkups c ON c.user_id = g.user_id
GROUP BY g.metric, c.quarter
"""

RESOLVE_MEMBERS_SQL = """
WITH ids AS (SELECT DISTINCT username AS identifier FROM activity_logs WHERE username IS NOT NULL),
un AS (SELECT name, min(id) AS nid FROM users WHERE name IS NOT NULL GROUP BY name HAVING count(*) = 1)
SELECT i.identifier, coalesce(u.id, un.nid) AS user_id,
  CASE WHEN u.id IS NOT NULL THEN 'username' WHEN un.nid IS NOT NULL THEN 'name' END AS matched_by
FROM ids i LEFT JOIN users u ON u.username = i.identifier LEFT JOIN un ON un.name = i.identifier
"""

CHECKUP_HISTORY_SQL = """
SELECT c.user_id, row_number() OVER (PARTITION BY c.user_id ORDER BY c.quarter, c.id)::INTEGER AS position,
  count(*) OVER (PARTITION BY c.user_id)::BIGINT AS n, c.id, c.quarter, c.date, c.systolic, c.fbs, c.bmi, c.grade,
  c.memo, u.name, u.age, u.sex, u.smoker, u.person_id
FROM checkups c JOIN users u ON u.id = c.user_id
"""

RISK_DISTRIBUTION_SQL = """
WITH l AS """ + _LATEST_ACTIVE + """,
c AS (SELECT
  count(*) AS members,
  count_if(bmi >= 25) AS b_obese, count_if(bmi >= 23 AND bmi < 25) AS b_over, count_if(bmi < 18.5) AS b_under,
  count_if(bmi >= 18.5 AND bmi < 23) AS b_norm, count_if(bmi IS NULL) AS b_unk,
  count_if(systolic IS NOT NULL AND diastolic IS NOT NULL AND (systolic >= 140 OR diastolic >= 90)) AS p_hyp,
  count_if(systolic < 140 AND diastolic < 90 AND (systolic >= 120 OR diastolic >= 80)) AS p_elev,
  count_if(systolic < 120 AND diastolic < 80) AS p_norm, count_if(systolic IS NULL OR diastolic IS NULL) AS p_unk,
  count_if(fbs >= 126) AS s_dia, count_if(fbs >= 100 AND fbs < 126) AS s_imp, count_if(fbs < 100) AS s_norm,
  count_if(fbs IS NULL) AS s_unk,
  count_if(grade = 0) AS g0, count_if(grade = 1) AS g1, count_if(grade = 2) AS g2, count_if(grade IS NULL) AS g_unk
  FROM l),
r AS (
  SELECT 'members' AS dimension, 'all' AS category, members AS n, true AS always FROM c
  UNION ALL SELECT 'bmi', 'obese', b_obese, false FROM c UNION ALL SELECT 'bmi', 'overweight', b_over, false FROM c
  UNION ALL SELECT 'bmi', 'underweight', b_under, false FROM c UNION ALL SELECT 'bmi', 'normal', b_norm, false FROM c
  UNION ALL SELECT 'bmi', 'unknown', b_unk, false FROM c
  UNION ALL SELECT 'bp', 'hypertension', p_hyp, false FROM c UNION ALL SELECT 'bp', 'elevated', p_elev, false FROM c
  UNION ALL SELECT 'bp', 'normal', p_norm, false FROM c UNION ALL SELECT 'bp', 'unknown', p_unk, false FROM c
  UNION ALL SELECT 'sugar', 'diabetes', s_dia, false FROM c UNION ALL SELECT 'sugar', 'impaired', s_imp, false FROM c
  UNION ALL SELECT 'sugar', 'normal', s_norm, false FROM c UNION ALL SELECT 'sugar', 'unknown', s_unk, false FROM c
  UNION ALL SELECT 'grade', 'normal', g0, true FROM c UNION ALL SELECT 'grade', 'caution', g1, true FROM c
  UNION ALL SELECT 'grade', 'risk', g2, true FROM c UNION ALL SELECT 'grade', 'unknown', g_unk, false FROM c
  UNION ALL SELECT 'headline', 'obese', b_obese, true FROM c
  UNION ALL SELECT 'headline', 'hypertension', p_hyp, true FROM c
  UNION ALL SELECT 'headline', 'diabetes', s_dia, true FROM c
  UNION ALL SELECT 'headline', 'any_warning', g2, true FROM c)
SELECT dimension, category, n::BIGINT AS n FROM r WHERE always OR n > 0
"""

RISK_TREND_SQL = """
SELECT quarter, count(*)::BIGINT AS n, printf('%.1f', count_if(grade = 2) * 100.0 / count(*))::DOUBLE AS risk_pct
FROM checkups WHERE user_id IN (SELECT id FROM users WHERE status = 'active') GROUP BY quarter
"""

LOAD_AUDIT_SQL = """
SELECT (SELECT count_if(person_id IS NOT NULL) FROM users)::BIGINT AS patients, count(*)::BIGINT AS checkups,
  count_if(grade = 0)::BIGINT AS grade0, count_if(grade = 1)::BIGINT AS grade1, count_if(grade = 2)::BIGINT AS grade2,
  count_if(memo IS NULL OR memo <> '')::BIGINT AS with_memo,
  CASE WHEN count(*) > 0 THEN printf('%.0f', count_if(memo IS NULL OR memo <> '') * 100.0 / count(*))::DOUBLE END
    AS memo_pct
FROM checkups
"""

RECENT_LOGS_SQL = """
SELECT row_number() OVER (ORDER BY id DESC)::INTEGER AS rank, id, username, action, detail, created_at
FROM activity_logs ORDER BY id DESC LIMIT 50
"""

RECENT_LOGS_PER_MEMBER_SQL = """
SELECT * FROM (SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY id DESC)::INTEGER AS rank, id,
  action, detail, created_at FROM activity_logs WHERE user_id IS NOT NULL) WHERE rank <= 10
"""

TAG_CHECKUP_MEMOS_SQL = f"SELECT id, user_id, {sql_tag_expr('memo', CHECKUP_TAGS)} AS tag FROM checkups"


ANSWERED_INPUTS_SQL = """SELECT c.*, nullif(a.smoking, 9) AS smoking, a.family_history
  FROM checkups c LEFT JOIN checkup_answers a ON a.checkup_id = c.id"""

INFER_CAUSE_FROM_ANSWERS_SQL = f"""
WITH inputs AS ({ANSWERED_INPUTS_SQL}),
t AS (
  SELECT id, coalesce(smoking = 2, false) AS smoker, coalesce(family_history = 1, false) AS family,
    coalesce(fbs >= 126, false) AS sugar, coalesce(ldl >= 130, false) AS ldl_raised,
    coalesce(ldl >= 160, false) AS ldl_risk, coalesce(bmi >= 25, false) AS obese,
    systolic IS NOT NULL AND diastolic IS NOT NULL AND (systolic >= 120 OR diastolic >= 80) AS pressure,
    coalesce(bmi >= 18.5 AND bmi < 23, false) AS bmi_ok
  FROM inputs)
SELECT id, CASE WHEN bmi_ok AND NOT smoker AND (sugar OR ldl_risk) AND family THEN 'genetic'
    WHEN NOT family AND (smoker OR obese) AND pressure AND ldl_raised THEN 'behavioural'
    WHEN family AND (smoker OR obese) AND (sugar OR ldl_risk OR pressure) THEN 'mixed' ELSE 'undetermined' END AS cause,
  coalesce(nullif(concat_ws(', ', CASE WHEN family THEN 'family history' END, CASE WHEN smoker THEN 'smoking' END,
    CASE WHEN obese THEN 'BMI from 25' END, CASE WHEN sugar THEN 'glucose from 126' END,
    CASE WHEN ldl_raised THEN 'LDL from 130' END, CASE WHEN pressure THEN 'pressure from 120/80' END), ''),
    'nothing found') AS reason,
  coalesce(nullif(concat_ws(', ', CASE WHEN family THEN 'ask which relatives' END, CASE WHEN smoker THEN 'offer a quit plan' END,
    CASE WHEN obese THEN 'weigh monthly' END, CASE WHEN sugar THEN 'repeat the glucose test' END,
    CASE WHEN ldl_raised THEN 'repeat the lipid test' END, CASE WHEN pressure THEN 'log pressure at home' END), ''),
    'next checkup as planned') AS action
FROM t
"""
