"""Jobs over the person x quarter panel: scores, features, labels and cohort profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitalframe.operators import clinical, features, profile
from vitalframe.sources.tables import read_panel, read_table


def severity_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Severity score of every panel row."""
    return clinical.severity_score(read_panel(spark, base_dir))


def clip_and_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clipped, log-transformed model inputs of every panel row."""
    return clinical.clip_and_log(read_panel(spark, base_dir))


def screening_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Screening model table with BMI and the diabetes label."""
    return clinical.screening_dataset(read_table(spark, base_dir, "screening"))


def lag_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Previous-visit values and change per quarter of the key metrics."""
    return features.lag_features(read_panel(spark, base_dir))


def rolling_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Four-visit rolling mean, deviation and distance from the mean."""
    return features.rolling_features(read_panel(spark, base_dir))


def next_visit_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Older modelling table labelled by the next visit's grade."""
    return features.next_visit_features(read_panel(spark, base_dir))


def baseline_deviation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deviation from each person's earlier-visit median, score, band and implied habit."""
    return features.baseline_deviation(read_panel(spark, base_dir))


def transition_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next-quarter risk labels of grade 0/1 rows."""
    return features.transition_labels(read_panel(spark, base_dir))


def column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact per-column profile of the panel."""
    return profile.column_profile(read_panel(spark, base_dir), approx=False)


def approx_column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-column profile with approximate quartiles and person count."""
    return profile.column_profile(read_panel(spark, base_dir), approx=True)


def visit_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.visit_coverage(read_panel(spark, base_dir))


def demographics(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.demographics(read_panel(spark, base_dir))


def distribution_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.distribution_check(read_panel(spark, base_dir), read_table(spark, base_dir, "band_targets"))


def histograms(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.histograms(read_panel(spark, base_dir))


def iqr_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.iqr_outliers(read_panel(spark, base_dir))


def correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.correlation_matrix(read_panel(spark, base_dir))


def redundant_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.redundant_pairs(profile.correlation_matrix(read_panel(spark, base_dir)))


def transition_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.transition_rates(read_panel(spark, base_dir))


def feature_screen(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.feature_screen(read_panel(spark, base_dir))


def binary_risk_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.binary_risk_ratio(read_panel(spark, base_dir))


def stratified_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.stratified_effect(read_panel(spark, base_dir))


def quarterly_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.quarterly_trend(read_panel(spark, base_dir))


def transition_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.transition_matrix(read_panel(spark, base_dir))


def risk_inflow(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.risk_inflow(read_panel(spark, base_dir))


def gap_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.gap_distribution(read_panel(spark, base_dir))


def attendance_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.attendance_effect(read_panel(spark, base_dir))


def age_sex_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.age_sex_risk(read_panel(spark, base_dir))


def grade_volatility(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.grade_volatility(read_panel(spark, base_dir))


# ---- DuckDB statements of the same results ----

# The panel with NaN cells read as nulls.
_P = """(SELECT person_id, quarter, date, sex, age, smoker, severity,
  CASE WHEN isnan(bmi) THEN NULL ELSE bmi END AS bmi, CASE WHEN isnan(waist) THEN NULL ELSE waist END AS waist,
  CASE WHEN isnan(systolic) THEN NULL ELSE systolic END AS systolic,
  CASE WHEN isnan(diastolic) THEN NULL ELSE diastolic END AS diastolic,
  CASE WHEN isnan(fbs) THEN NULL ELSE fbs END AS fbs, CASE WHEN isnan(total_chol) THEN NULL ELSE total_chol END AS total_chol,
  CASE WHEN isnan(triglyceride) THEN NULL ELSE triglyceride END AS triglyceride,
  CASE WHEN isnan(hdl) THEN NULL ELSE hdl END AS hdl, CASE WHEN isnan(ldl) THEN NULL ELSE ldl END AS ldl,
  CASE WHEN isnan(hemoglobin) THEN NULL ELSE hemoglobin END AS hemoglobin,
  CASE WHEN isnan(ast) THEN NULL ELSE ast END AS ast, CASE WHEN isnan(alt) THEN NULL ELSE alt END AS alt,
  CASE WHEN isnan(ggt) THEN NULL ELSE ggt END AS ggt, CASE WHEN isnan(creatinine) THEN NULL ELSE creatinine END AS creatinine,
  grade FROM panel)"""

SEVERITY_SCORE_SQL = """
WITH p AS (SELECT person_id, quarter, sex, systolic::DOUBLE s, diastolic::DOUBLE d, fbs::DOUBLE f, bmi::DOUBLE b,
  ldl::DOUBLE l, hdl::DOUBLE h, triglyceride::DOUBLE t, waist::DOUBLE w FROM """ + _P + """),
c AS (SELECT person_id, quarter,
  (coalesce(s >= 140, false)::INT + coalesce(d >= 90, false)::INT + coalesce(f >= 126, false)::INT
   + coalesce(b >= 25, false)::INT + coalesce(l >= 160, false)::INT + coalesce(h < 40, false)::INT
   + coalesce(t >= 200, false)::INT
   + coalesce(CASE WHEN coalesce(sex = 'M', false) THEN w >= 90 ELSE w >= 85 END, false)::INT) AS risk_count,
  (coalesce(s >= 120 AND s < 140, false)::INT + coalesce(d >= 80 AND d < 90, false)::INT
   + coalesce(f >= 100 AND f < 126, false)::INT + coalesce(b >= 23 AND b < 25, false)::INT
   + coalesce(b < 18.5, false)::INT + coalesce(l >= 130 AND l < 160, false)::INT
   + coalesce(h >= 40 AND h < 60, false)::INT + coalesce(t >= 150 AND t < 200, false)::INT) AS caution_count,
  (s / 120.0 + f / 100.0 + b / 23.0 + l / 130.0 + t / 150.0 + CASE WHEN h IS NULL THEN NULL ELSE 60.0 / greatest(h, 10.0) END) / 6.0 AS cont
  FROM p)
SELECT person_id, quarter, risk_count::INTEGER AS risk_count, caution_count::INTEGER AS caution_count,
  2.0 * risk_count + caution_count + 0.3 * cont AS score FROM c
"""

CLIP_AND_LOG_SQL = """
SELECT person_id, quarter,
  CASE WHEN bmi IS NULL THEN NULL ELSE least(greatest(bmi::DOUBLE, 12), 50) END AS bmi, CASE WHEN systolic IS NULL THEN NULL ELSE least(greatest(systolic::DOUBLE, 70), 250) END AS systolic,
  CASE WHEN diastolic IS NULL THEN NULL ELSE least(greatest(diastolic::DOUBLE, 40), 150) END AS diastolic, CASE WHEN fbs IS NULL THEN NULL ELSE least(greatest(fbs::DOUBLE, 50), 400) END AS fbs,
  CASE WHEN total_chol IS NULL THEN NULL ELSE least(greatest(total_chol::DOUBLE, 80), 400) END AS total_chol,
  ln(1 + CASE WHEN triglyceride IS NULL THEN NULL ELSE least(greatest(triglyceride::DOUBLE, 20), 1000) END) AS triglyceride,
  ln(1 + CASE WHEN ggt IS NULL THEN NULL ELSE least(greatest(ggt::DOUBLE, 5), 500) END) AS ggt, ln(1 + CASE WHEN ast IS NULL THEN NULL ELSE least(greatest(ast::DOUBLE, 5), 300) END) AS ast,
  ln(1 + CASE WHEN alt IS NULL THEN NULL ELSE least(greatest(alt::DOUBLE, 3), 300) END) AS alt
FROM """ + _P

SCREENING_DATASET_SQL = """
SELECT screen_id, sex_code, age_code, height, weight, waist, systolic, diastolic, total_chol, triglyceride, hdl, ldl,
  hemoglobin, creatinine, ast, alt, ggt, smoking, drinking,
  CASE WHEN height IS NULL OR height = 0 OR weight IS NULL THEN NULL
       ELSE weight::DOUBLE / ((height::DOUBLE / 100.0) * (height::DOUBLE / 100.0)) END AS bmi,
  (fbs >= 126)::INTEGER AS target
FROM screening WHERE fbs IS NOT NULL
"""

TRANSITION_LABELS_SQL = """
SELECT a.person_id, a.quarter, a.grade::INTEGER AS grade, b.grade::INTEGER AS next_grade,
  coalesce((b.grade = 2)::INTEGER, 0) AS target
FROM panel a JOIN panel b ON b.person_id = a.person_id AND b.quarter = a.quarter + 1
WHERE a.grade IN (0, 1)
"""

TRANSITION_MATRIX_SQL = """
WITH o AS (SELECT grade::INTEGER AS g,
  lead(grade::INTEGER) OVER (PARTITION BY person_id ORDER BY quarter, grade NULLS FIRST) AS nx,
  lead(1) OVER (PARTITION BY person_id ORDER BY quarter, grade NULLS FIRST) AS has FROM panel),
c AS (SELECT g, nx, count(*) AS n FROM o WHERE has IS NOT NULL AND g IS NOT NULL AND nx IS NOT NULL GROUP BY g, nx),
grid AS (SELECT a AS from_grade, b AS to_grade FROM range(3) t(a), range(3) u(b)),
j AS (SELECT from_grade::INTEGER AS from_grade, to_grade::INTEGER AS to_grade, coalesce(n, 0)::BIGINT AS n
      FROM grid LEFT JOIN c ON c.g = grid.from_grade AND c.nx = grid.to_grade)
SELECT from_grade, to_grade, n,
  CASE WHEN sum(n) OVER (PARTITION BY from_grade) > 0
       THEN printf('%.3f', n / sum(n) OVER (PARTITION BY from_grade))::DOUBLE END AS p
FROM j
"""

GAP_DISTRIBUTION_SQL = """
WITH g AS (SELECT quarter - lag(quarter) OVER (PARTITION BY person_id ORDER BY quarter) AS gap FROM panel),
c AS (SELECT gap::INTEGER AS gap, count(*) AS n FROM g WHERE gap IS NOT NULL GROUP BY gap)
SELECT gap, n::BIGINT AS n, n * 100.0 / sum(n) OVER () AS pct,
  sum(CASE WHEN gap > 1 THEN n ELSE 0 END) OVER () * 100.0 / sum(n) OVER () AS over1_pct FROM c
"""

VISIT_COVERAGE_SQL = """
WITH per AS (SELECT person_id, count(*) AS visits, max((quarter = 0)::INT) AS q0 FROM panel GROUP BY person_id),
t AS (SELECT count(*) AS total_persons, count_if(visits < 20) * 100.0 / count(*) AS pct_lt20,
  sum(q0) * 100.0 / count(*) AS pct_q0, avg(visits) AS mean_visits, median(visits) AS median_visits FROM per)
SELECT visits::BIGINT AS visits, count(*)::BIGINT AS persons, any_value(t.total_persons)::BIGINT AS total_persons,
  any_value(pct_lt20) AS pct_lt20, any_value(pct_q0) AS pct_q0, any_value(mean_visits) AS mean_visits,
  any_value(median_visits)::DOUBLE AS median_visits
FROM per, t GROUP BY visits
"""

QUARTERLY_TREND_SQL = """
WITH q AS (SELECT quarter, avg(bmi::DOUBLE) AS bmi, avg(systolic::DOUBLE) AS systolic, avg(fbs::DOUBLE) AS fbs,
  avg(ldl::DOUBLE) AS ldl, count_if(grade = 2) * 100.0 / count(*) AS risk_pct FROM """ + _P + """ GROUP BY quarter),
f AS (SELECT * FROM q WHERE quarter = (SELECT min(quarter) FROM q)),
l AS (SELECT * FROM q WHERE quarter = (SELECT max(quarter) FROM q))
SELECT q.quarter, q.bmi, q.systolic, q.fbs, q.ldl, q.risk_pct,
  q.bmi * 100.0 / f.bmi AS bmi_idx, q.systolic * 100.0 / f.systolic AS systolic_idx, q.fbs * 100.0 / f.fbs AS fbs_idx,
  q.ldl * 100.0 / f.ldl AS ldl_idx, l.bmi * 100.0 / f.bmi - 100.0 AS bmi_chg_pct,
  l.systolic * 100.0 / f.systolic - 100.0 AS systolic_chg_pct, l.fbs * 100.0 / f.fbs - 100.0 AS fbs_chg_pct,
  l.ldl * 100.0 / f.ldl - 100.0 AS ldl_chg_pct, l.risk_pct - f.risk_pct AS risk_chg_pts
FROM q, f, l
"""

TRANSITION_RATES_SQL = """
WITH pairs AS (SELECT a.grade::INTEGER AS grade, b.grade AS ng FROM panel a
               JOIN panel b ON b.person_id = a.person_id AND b.quarter = a.quarter + 1),
lab AS (SELECT grade, coalesce((ng = 2)::INT, 0) AS target FROM pairs WHERE grade IN (0, 1)),
per AS (SELECT g.grade, count(lab.grade) AS rows, coalesce(sum(lab.target), 0) AS positives
        FROM (SELECT 0 AS grade UNION ALL SELECT 1) g LEFT JOIN lab ON lab.grade = g.grade GROUP BY g.grade),
t AS (SELECT (SELECT count(*) FROM panel) AS panel_rows, (SELECT count(*) FROM pairs) AS paired_rows,
             (SELECT count(*) FROM lab) AS eligible_rows, (SELECT sum(target) FROM lab) AS pos)
SELECT per.grade::INTEGER AS grade, rows::BIGINT AS rows, positives::BIGINT AS positives,
  CASE WHEN rows > 0 THEN positives * 100.0 / rows END AS rate_pct,
  CASE WHEN pos > 0 THEN positives * 100.0 / pos END AS pos_share_pct,
  panel_rows::BIGINT AS panel_rows, paired_rows::BIGINT AS paired_rows, eligible_rows::BIGINT AS eligible_rows,
  pos * 100.0 / eligible_rows AS base_rate_pct
FROM per, t
"""

GRADE_VOLATILITY_SQL = """
WITH o AS (SELECT person_id, grade,
  lag(grade) OVER (PARTITION BY person_id ORDER BY quarter, grade NULLS FIRST) AS prev FROM panel),
per AS (SELECT person_id, count_if(coalesce(grade <> prev, false)) AS changes FROM o GROUP BY person_id)
SELECT count(*)::BIGINT AS persons, avg(changes) AS mean_changes, median(changes)::DOUBLE AS median_changes,
  count_if(changes = 0) * 100.0 / count(*) AS pct_none, count_if(changes >= 3) * 100.0 / count(*) AS pct_3plus
FROM per
"""

DISTRIBUTION_CHECK_SQL = """
WITH base AS (SELECT CASE WHEN age IS NULL THEN NULL WHEN age < 30 THEN 'lt30' WHEN age < 40 THEN '30s'
  WHEN age < 50 THEN '40s' WHEN age < 60 THEN '50s' WHEN age < 70 THEN '60s' ELSE '70plus' END AS band
  FROM panel WHERE quarter = 0),
tot AS (SELECT count(*) AS n FROM base),
c AS (SELECT band, count(*) AS n FROM base WHERE band IS NOT NULL GROUP BY band),
t AS (SELECT band, sum(target_share) * 100.0 AS target_pct FROM band_targets GROUP BY band),
j AS (SELECT t.band, coalesce(c.n, 0) * 100.0 / tot.n AS actual_pct, t.target_pct,
  printf('%.2f', coalesce(c.n, 0) * 100.0 / tot.n - t.target_pct)::DOUBLE AS gap
  FROM t LEFT JOIN c ON c.band = t.band, tot)
SELECT *, max(abs(gap)) OVER () AS max_abs_gap, max(abs(gap)) OVER () < 0.5 AS pass FROM j
"""


def quantile_grades(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grades from exact pooled quantile cuts of the severity score."""
    return profile.quantile_grades(read_panel(spark, base_dir))


def approx_quantile_grades(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quantile cuts of the severity score and the grade counts they give."""
    return profile.approx_quantile_grades(read_panel(spark, base_dir))


QUANTILE_GRADES_SQL = """
WITH s AS (SELECT person_id, quarter, CASE WHEN isnan(severity) THEN NULL ELSE severity::DOUBLE END AS severity
           FROM panel),
c AS (SELECT quantile_cont(severity, 0.402) AS cut1, quantile_cont(severity, 0.724) AS cut2 FROM s
      WHERE severity IS NOT NULL)
SELECT person_id, quarter, severity, cut1, cut2,
  CASE WHEN severity IS NULL THEN NULL WHEN severity >= cut2 THEN 2 WHEN severity >= cut1 THEN 1 ELSE 0 END::INTEGER
    AS grade
FROM s, c
"""

_LONG_PROFILE = """
(SELECT column_name, value FROM (
  SELECT quarter::DOUBLE AS quarter, age::DOUBLE AS age, severity::DOUBLE AS severity, bmi::DOUBLE AS bmi,
    waist::DOUBLE AS waist, systolic::DOUBLE AS systolic, diastolic::DOUBLE AS diastolic, fbs::DOUBLE AS fbs,
    total_chol::DOUBLE AS total_chol, triglyceride::DOUBLE AS triglyceride, hdl::DOUBLE AS hdl, ldl::DOUBLE AS ldl,
    hemoglobin::DOUBLE AS hemoglobin, ast::DOUBLE AS ast, alt::DOUBLE AS alt, ggt::DOUBLE AS ggt,
    creatinine::DOUBLE AS creatinine, grade::DOUBLE AS grade FROM """ + _P + """)
  UNPIVOT INCLUDE NULLS (value FOR column_name IN (quarter, age, severity, bmi, waist, systolic, diastolic, fbs,
    total_chol, triglyceride, hdl, ldl, hemoglobin, ast, alt, ggt, creatinine, grade)))
"""

COLUMN_PROFILE_SQL = """
WITH t AS (SELECT count(*) AS rows, count(DISTINCT person_id) AS persons, count(DISTINCT quarter) AS quarters FROM panel)
SELECT column_name, any_value(t.rows)::BIGINT AS rows, any_value(t.persons)::BIGINT AS persons,
  any_value(t.quarters)::BIGINT AS quarters, count_if(value IS NULL)::BIGINT AS nulls, count(value)::BIGINT AS count,
  avg(value) AS mean, stddev_samp(value) AS sd, min(value) AS min, quantile_cont(value, 0.25) AS p25,
  quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75, max(value) AS max
FROM """ + _LONG_PROFILE + """, t GROUP BY column_name
"""

IQR_OUTLIERS_SQL = """
WITH l AS (SELECT column_name AS metric, value FROM """ + _LONG_PROFILE + """
           WHERE column_name NOT IN ('quarter', 'age', 'severity', 'grade')),
q AS (SELECT metric, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.75) AS p75, min(value) AS min,
      max(value) AS max FROM l WHERE value IS NOT NULL GROUP BY metric),
f AS (SELECT *, p25 - 1.5 * (p75 - p25) AS lo_fence, p75 + 1.5 * (p75 - p25) AS hi_fence FROM q)
SELECT f.metric, p25, p75, lo_fence, hi_fence,
  count_if(l.value < lo_fence OR l.value > hi_fence)::BIGINT AS n_out,
  count_if(l.value < lo_fence OR l.value > hi_fence) * 100.0 / (SELECT count(*) FROM panel) AS pct_out,
  any_value(f.min) AS min, any_value(f.max) AS max
FROM f JOIN l ON l.metric = f.metric GROUP BY f.metric, p25, p75, lo_fence, hi_fence
"""

_BAND = """CASE WHEN age IS NULL THEN NULL WHEN age < 30 THEN 'lt30' WHEN age < 40 THEN '30s' WHEN age < 50 THEN '40s'
  WHEN age < 60 THEN '50s' WHEN age < 70 THEN '60s' ELSE '70plus' END"""

# Eligible rows: each grade 0/1 row paired with every row of the same person one quarter later.
_ELIGIBLE = """(SELECT a.*, coalesce((b.grade = 2)::INT, 0) AS target FROM """ + _P + """ a
  JOIN panel b ON b.person_id = a.person_id AND b.quarter = a.quarter + 1 WHERE a.grade IN (0, 1))"""

DEMOGRAPHICS_SQL = """
WITH p AS (SELECT *, """ + _BAND + """ AS band, grade::INTEGER::VARCHAR AS g FROM panel),
b AS (SELECT * FROM p WHERE quarter = 0),
gs AS (SELECT g AS a, count(*) AS n FROM p GROUP BY g)
SELECT 'age_sex' AS view, band AS a, sex AS b, count(*)::BIGINT AS n, NULL::DOUBLE AS pct FROM b GROUP BY band, sex
UNION ALL SELECT 'smoker_sex', smoker::VARCHAR, sex, count(*), NULL FROM b GROUP BY smoker, sex
UNION ALL SELECT 'smoking_rate', 'all', NULL, count(*), count_if(smoker) * 100.0 / nullif(count(smoker), 0) FROM b
UNION ALL SELECT 'smoking_rate', sex, NULL, count(*), count_if(smoker) * 100.0 / nullif(count(smoker), 0)
  FROM b WHERE sex IN ('M', 'F') GROUP BY sex
UNION ALL SELECT 'grade_sex', g, sex, count(*), NULL FROM p GROUP BY g, sex
UNION ALL SELECT 'grade_share', a, NULL, n,
  CASE WHEN a IS NOT NULL THEN n * 100.0 / (SELECT sum(n) FROM gs WHERE a IS NOT NULL) END FROM gs
"""

HISTOGRAMS_SQL = """
WITH l AS (SELECT column_name AS metric, value FROM """ + _LONG_PROFILE + """
           WHERE column_name NOT IN ('quarter', 'age', 'severity', 'grade') AND value IS NOT NULL),
r AS (SELECT metric, min(value) AS mn, (max(value) - min(value)) / 60.0 AS w FROM l GROUP BY metric),
b AS (SELECT l.metric, CASE WHEN r.w = 0 THEN 0 ELSE least(59, greatest(0,
  CASE WHEN l.value < r.mn + floor((l.value - r.mn) / r.w) * r.w THEN floor((l.value - r.mn) / r.w) - 1
       WHEN l.value >= r.mn + (floor((l.value - r.mn) / r.w) + 1) * r.w THEN floor((l.value - r.mn) / r.w) + 1
       ELSE floor((l.value - r.mn) / r.w) END)) END::INTEGER AS bin FROM l JOIN r ON r.metric = l.metric),
c AS (SELECT metric, bin, count(*) AS n FROM b GROUP BY metric, bin),
g AS (SELECT r.metric, r.mn, r.w, s.bin FROM r, range(60) s(bin))
SELECT g.metric, g.bin::INTEGER AS bin, g.mn + g.bin * g.w AS lo, g.mn + (g.bin + 1) * g.w AS hi,
  coalesce(c.n, 0)::BIGINT AS n
FROM g LEFT JOIN c ON c.metric = g.metric AND c.bin = g.bin
UNION ALL
SELECT 'age_year', a::INTEGER, a::DOUBLE, a::DOUBLE, count(*)::BIGINT FROM (
  SELECT printf('%.0f', age::DOUBLE)::DOUBLE AS a FROM panel WHERE quarter = 0 AND age IS NOT NULL) GROUP BY a
"""

AGE_SEX_RISK_SQL = """
WITH p AS (SELECT *, """ + _BAND + """ AS band FROM panel WHERE sex IN ('M', 'F')),
r AS (SELECT band, sex, printf('%.1f', count_if(grade = 2) * 100.0 / count(*))::DOUBLE AS risk_pct FROM p
      WHERE band IS NOT NULL GROUP BY band, sex),
e AS (SELECT """ + _BAND + """ AS band, sex, printf('%.2f', avg(target) * 100.0)::DOUBLE AS trans_pct
      FROM """ + _ELIGIBLE + """ WHERE sex IN ('M', 'F') GROUP BY 1, 2),
j AS (SELECT r.band, r.sex, r.risk_pct, e.trans_pct FROM r LEFT JOIN e ON e.band = r.band AND e.sex = r.sex)
SELECT *, CASE WHEN min(risk_pct) OVER () <> 0 THEN max(risk_pct) OVER () / min(risk_pct) OVER () END AS risk_ratio,
  CASE WHEN min(trans_pct) OVER () <> 0 THEN max(trans_pct) OVER () / min(trans_pct) OVER () END AS trans_ratio
FROM j
"""

STRATIFIED_EFFECT_SQL = """
WITH e AS (SELECT sex, """ + _BAND + """ AS band, smoker, target FROM """ + _ELIGIBLE + """),
f AS (SELECT * FROM e WHERE sex IS NOT NULL AND smoker IS NOT NULL AND band IS NOT NULL),
c AS (SELECT sex, band, avg(CASE WHEN NOT smoker THEN target END) AS n_, avg(CASE WHEN smoker THEN target END) AS s_
      FROM f GROUP BY sex, band
      UNION ALL SELECT sex, 'all', avg(CASE WHEN NOT smoker THEN target END), avg(CASE WHEN smoker THEN target END)
      FROM f GROUP BY sex),
g AS (SELECT s.sex, b.band FROM (VALUES ('M'), ('F')) s(sex),
      (VALUES ('all'), ('lt30'), ('30s'), ('40s'), ('50s'), ('60s'), ('70plus')) b(band)),
j AS (SELECT g.sex, g.band, printf('%.2f', c.n_ * 100.0)::DOUBLE AS rate_nonsmoker,
      printf('%.2f', c.s_ * 100.0)::DOUBLE AS rate_smoker FROM g LEFT JOIN c ON c.sex = g.sex AND c.band = g.band)
SELECT *, printf('%.2f', rate_smoker - rate_nonsmoker)::DOUBLE AS gap FROM j
"""

RISK_INFLOW_SQL = """
WITH o AS (SELECT grade::INTEGER AS g,
  lead(grade::INTEGER) OVER (PARTITION BY person_id ORDER BY quarter, grade NULLS FIRST) AS nx,
  lead(1) OVER (PARTITION BY person_id ORDER BY quarter, grade NULLS FIRST) AS has FROM panel),
pairs AS (SELECT g, nx FROM o WHERE has IS NOT NULL AND g IS NOT NULL AND nx IS NOT NULL),
p AS (SELECT g, printf('%.3f', count_if(nx = 2) / count(*))::DOUBLE AS p_to_risk FROM pairs GROUP BY g),
s AS (SELECT grade::INTEGER AS g, count(*) / (SELECT count(grade) FROM panel) AS share FROM panel
      WHERE grade IS NOT NULL GROUP BY 1),
j AS (SELECT x.g AS grade, coalesce(s.share, 0) AS share, p.p_to_risk
      FROM (VALUES (0), (1)) x(g) LEFT JOIN s ON s.g = x.g LEFT JOIN p ON p.g = x.g)
SELECT grade, share, p_to_risk,
  CASE WHEN sum(share * p_to_risk) OVER () <> 0 THEN share * p_to_risk * 100.0 / sum(share * p_to_risk) OVER () END
    AS inflow_pct
FROM j
"""

BINARY_RISK_RATIO_SQL = """
WITH e AS """ + _ELIGIBLE + """,
base AS (SELECT avg(target) AS b FROM e),
v AS (SELECT 'smoker' AS variable, smoker::VARCHAR AS value, target, smoker::INT::DOUBLE AS ind FROM e
      UNION ALL SELECT 'sex', sex, target, (sex = 'M')::INT::DOUBLE FROM e),
g AS (SELECT variable, value, count(*) AS rows, printf('%.2f', avg(target) * 100.0)::DOUBLE AS rate_pct
      FROM v GROUP BY variable, value),
r AS (SELECT variable, CASE WHEN var_samp(ind) > 0 AND var_samp(target) > 0 THEN abs(corr(ind, target)) END AS abs_r
      FROM v WHERE value IS NOT NULL GROUP BY variable)
SELECT g.variable, g.value, g.rows::BIGINT AS rows, g.rate_pct, printf('%.2f', g.rate_pct / (100.0 * base.b))::DOUBLE AS vs_base,
  CASE WHEN min(g.rate_pct) OVER w <> 0 THEN max(g.rate_pct) OVER w / min(g.rate_pct) OVER w END AS ratio, r.abs_r
FROM g JOIN r ON r.variable = g.variable, base
WINDOW w AS (PARTITION BY g.variable)
"""

ATTENDANCE_EFFECT_SQL_TEMPLATE = """
WITH p AS (SELECT *, quarter - lag(quarter) OVER (PARTITION BY person_id ORDER BY quarter, {ties}) AS gap,
             count(*) OVER (PARTITION BY person_id) AS visits FROM """ + _P + """),
e AS (SELECT a.gap, a.visits, coalesce((b.grade = 2)::INT, 0) AS target FROM p a
      JOIN panel b ON b.person_id = a.person_id AND b.quarter = a.quarter + 1
      WHERE a.grade IN (0, 1) AND a.gap IS NOT NULL),
g AS (SELECT 'gap' AS view, least(gap, 3)::INTEGER::VARCHAR AS bucket, count(*) AS rows,
      printf('%.2f', avg(target) * 100.0)::DOUBLE AS rate_pct FROM e GROUP BY 2),
v AS (SELECT 'visits' AS view, CASE WHEN visits <= 15 THEN 'le15' WHEN visits <= 17 THEN '16_17'
      WHEN visits <= 19 THEN '18_19' ELSE '20' END AS bucket, count(*) AS rows,
      printf('%.2f', avg(target) * 100.0)::DOUBLE AS rate_pct FROM e WHERE visits <= 20 GROUP BY 2)
SELECT view, bucket, rows::BIGINT AS rows, rate_pct, max(rate_pct) OVER () - min(rate_pct) OVER () AS spread FROM g
UNION ALL SELECT view, bucket, rows::BIGINT, rate_pct, NULL FROM v
"""

FEATURE_SCREEN_SQL = """
WITH e AS """ + _ELIGIBLE + """,
l AS (SELECT column_name AS feature, value, target FROM (SELECT bmi::DOUBLE AS bmi, waist::DOUBLE AS waist,
  systolic::DOUBLE AS systolic, diastolic::DOUBLE AS diastolic, fbs::DOUBLE AS fbs, total_chol::DOUBLE AS total_chol,
  triglyceride::DOUBLE AS triglyceride, hdl::DOUBLE AS hdl, ldl::DOUBLE AS ldl, hemoglobin::DOUBLE AS hemoglobin,
  ast::DOUBLE AS ast, alt::DOUBLE AS alt, ggt::DOUBLE AS ggt, creatinine::DOUBLE AS creatinine, age::DOUBLE AS age,
  target::DOUBLE AS target FROM e)
  UNPIVOT (value FOR column_name IN (bmi, waist, systolic, diastolic, fbs, total_chol, triglyceride, hdl, ldl,
    hemoglobin, ast, alt, ggt, creatinine, age))),
t AS (SELECT feature, CASE WHEN count(*) >= 2 AND var_samp(value) > 0 AND var_samp(target) > 0
      THEN corr(value, target) END AS trans_r FROM l GROUP BY feature),
pl AS (SELECT column_name AS feature, value, grade FROM (SELECT bmi::DOUBLE AS bmi, waist::DOUBLE AS waist,
  systolic::DOUBLE AS systolic, diastolic::DOUBLE AS diastolic, fbs::DOUBLE AS fbs, total_chol::DOUBLE AS total_chol,
  triglyceride::DOUBLE AS triglyceride, hdl::DOUBLE AS hdl, ldl::DOUBLE AS ldl, hemoglobin::DOUBLE AS hemoglobin,
  ast::DOUBLE AS ast, alt::DOUBLE AS alt, ggt::DOUBLE AS ggt, creatinine::DOUBLE AS creatinine, age::DOUBLE AS age,
  grade::DOUBLE AS grade FROM """ + _P + """)
  UNPIVOT (value FOR column_name IN (bmi, waist, systolic, diastolic, fbs, total_chol, triglyceride, hdl, ldl,
    hemoglobin, ast, alt, ggt, creatinine, age))),
g AS (SELECT feature, CASE WHEN count(*) >= 2 AND var_samp(value) > 0 AND var_samp(grade) > 0
      THEN printf('%.3f', abs(corr(value, grade)))::DOUBLE END AS grade_abs FROM pl WHERE grade IS NOT NULL
      GROUP BY feature),
j AS (SELECT t.feature, t.trans_r, printf('%.3f', abs(t.trans_r))::DOUBLE AS trans_abs, g.grade_abs FROM t
      LEFT JOIN g ON g.feature = t.feature)
SELECT feature, trans_r, trans_abs, grade_abs,
  CASE WHEN trans_r IS NULL THEN NULL WHEN trans_r >= 0 THEN 'up' ELSE 'down' END AS direction,
  CASE WHEN grade_abs > 0 THEN printf('%.2f', trans_abs / grade_abs)::DOUBLE END AS bubble,
  coalesce(abs(trans_r) >= 0.05, false) AS keep,
  row_number() OVER (ORDER BY trans_abs DESC NULLS LAST, feature)::INTEGER AS rank
FROM j
"""


def _correlation_sql() -> str:
    cols = profile.CORR_COLUMNS
    parts = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            r = "1.0" if a == b else "corr(x, y)"
            parts.append(
                f"SELECT '{a}' AS a, '{b}' AS b, count(*)::BIGINT AS n, CASE WHEN count(*) >= 2 AND var_samp(x) > 0 "
                f"AND var_samp(y) > 0 THEN {r} END AS r FROM (SELECT {a}::DOUBLE AS x, {b}::DOUBLE AS y FROM p) "
                f"WHERE x IS NOT NULL AND y IS NOT NULL")
    upper = "\nUNION ALL ".join(parts)
    return ("WITH p AS " + _P + ",\nu AS (" + upper + "),\n"
            "f AS (SELECT a, b, n, r FROM u UNION ALL SELECT b, a, n, r FROM u WHERE a <> b)\n"
            "SELECT a, b, n, r, CASE WHEN b = 'grade' AND a <> 'grade' THEN (row_number() OVER (PARTITION BY "
            "b = 'grade' AND a <> 'grade' ORDER BY abs(r) DESC NULLS LAST, a))::INTEGER END AS grade_rank FROM f")


CORRELATION_MATRIX_SQL = _correlation_sql()
REDUNDANT_PAIRS_SQL = ("SELECT a, b, r FROM (" + CORRELATION_MATRIX_SQL + ") WHERE a < b AND a <> 'grade' "
                       "AND b <> 'grade' AND r IS NOT NULL AND abs(r) >= 0.7")


_KEY = ["bmi", "systolic", "diastolic", "fbs", "ldl", "hdl", "triglyceride", "waist", "ggt"]
# Clipped and log-transformed model inputs next to the unchanged columns.
_CLIPPED = """(SELECT person_id, quarter, grade::INTEGER AS grade, waist::DOUBLE AS waist, hdl::DOUBLE AS hdl,
  ldl::DOUBLE AS ldl, c.bmi, c.systolic, c.diastolic, c.fbs, c.triglyceride, c.ggt, severity, c.total_chol,
  hemoglobin, c.ast, c.alt, creatinine, age, sex, smoker
  FROM """ + _P + """ x
  JOIN LATERAL (SELECT
    CASE WHEN x.bmi IS NULL THEN NULL ELSE least(greatest(x.bmi::DOUBLE, 12), 50) END AS bmi,
    CASE WHEN x.systolic IS NULL THEN NULL ELSE least(greatest(x.systolic::DOUBLE, 70), 250) END AS systolic,
    CASE WHEN x.diastolic IS NULL THEN NULL ELSE least(greatest(x.diastolic::DOUBLE, 40), 150) END AS diastolic,
    CASE WHEN x.fbs IS NULL THEN NULL ELSE least(greatest(x.fbs::DOUBLE, 50), 400) END AS fbs,
    CASE WHEN x.triglyceride IS NULL THEN NULL ELSE ln(1 + least(greatest(x.triglyceride::DOUBLE, 20), 1000)) END
      AS triglyceride,
    CASE WHEN x.ggt IS NULL THEN NULL ELSE ln(1 + least(greatest(x.ggt::DOUBLE, 5), 500)) END AS ggt,
    CASE WHEN x.total_chol IS NULL THEN NULL ELSE least(greatest(x.total_chol::DOUBLE, 80), 400) END AS total_chol,
    CASE WHEN x.ast IS NULL THEN NULL ELSE ln(1 + least(greatest(x.ast::DOUBLE, 5), 300)) END AS ast,
    CASE WHEN x.alt IS NULL THEN NULL ELSE ln(1 + least(greatest(x.alt::DOUBLE, 3), 300)) END AS alt) c ON true)"""


_TIES = ", ".join(f"{c} ASC NULLS FIRST" for c in [*_KEY, "grade", "severity", "total_chol", "hemoglobin", "ast", "alt",
                                                   "creatinine", "age", "sex", "smoker"])


def _lag_sql() -> str:
    w = f"OVER (PARTITION BY person_id ORDER BY quarter, {_TIES})"
    cols = [f"quarter - lag(quarter) {w} AS gap"]
    for c in _KEY:
        cols.append(f"lag({c}) {w} AS {c}_lag1")
        cols.append(f"CASE WHEN quarter - lag(quarter) {w} <> 0 THEN ({c} - lag({c}) {w}) / "
                    f"(quarter - lag(quarter) {w}) END AS {c}_d1")
    cols.append(f"lag(grade) {w} AS grade_lag1")
    return "SELECT person_id, quarter, " + ", ".join(cols) + " FROM " + _CLIPPED


def _rolling_sql() -> str:
    w = f"OVER (PARTITION BY person_id ORDER BY quarter, {_TIES} ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)"
    cols = []
    for c in _KEY:
        cols += [f"avg({c}) {w} AS {c}_ma4", f"stddev_samp({c}) {w} AS {c}_std4", f"{c} - avg({c}) {w} AS {c}_dev"]
    return "SELECT person_id, quarter, " + ", ".join(cols) + " FROM " + _CLIPPED


LAG_FEATURES_SQL = _lag_sql()
ROLLING_FEATURES_SQL = _rolling_sql()


def _next_visit_sql() -> str:
    w = f"OVER (PARTITION BY person_id ORDER BY quarter, {_TIES})"
    wr = f"OVER (PARTITION BY person_id ORDER BY quarter, {_TIES} ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)"
    metrics = ["bmi", "waist", "systolic", "diastolic", "fbs", "total_chol", "triglyceride", "hdl", "ldl",
               "hemoglobin", "ast", "alt", "ggt", "creatinine"]
    cols = ["person_id", "quarter", "age::DOUBLE AS age"] + [f"{m}::DOUBLE AS {m}" for m in metrics]
    for c in _KEY:
        cols += [f"lag({c}::DOUBLE) {w} AS {c}_lag1", f"{c}::DOUBLE - lag({c}::DOUBLE) {w} AS {c}_d1",
                 f"avg({c}::DOUBLE) {wr} AS {c}_ma4", f"stddev_samp({c}::DOUBLE) {wr} AS {c}_std4"]
    cols += [f"lag(grade::INTEGER) {w} AS grade_lag1", f"lag(severity::DOUBLE) {w} AS severity_lag1",
             "coalesce((sex = 'M')::INTEGER, 0) AS is_male", "smoker::INTEGER AS smoker_i",
             f"coalesce((lead(grade::INTEGER) {w} = 2)::INTEGER, 0) AS target", f"lead(1) {w} AS _has_next"]
    return ("SELECT * EXCLUDE (_has_next) FROM (SELECT " + ", ".join(cols) + " FROM " + _P
            + ") WHERE _has_next IS NOT NULL")


NEXT_VISIT_FEATURES_SQL = _next_visit_sql()

BASELINE_DEVIATION_SQL = """
WITH o AS (SELECT person_id, quarter, fbs::DOUBLE AS fbs, systolic::DOUBLE AS systolic, bmi::DOUBLE AS bmi,
  median(fbs::DOUBLE) OVER w AS mf, median(systolic::DOUBLE) OVER w AS ms, median(bmi::DOUBLE) OVER w AS mb
  FROM """ + _P + """
  WINDOW w AS (PARTITION BY person_id ORDER BY quarter, fbs ASC NULLS FIRST, systolic ASC NULLS FIRST,
               bmi ASC NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
d AS (SELECT person_id, quarter,
  CASE WHEN fbs IS NULL THEN NULL WHEN mf IS NULL THEN 0.0 ELSE fbs - mf END AS dfbs,
  CASE WHEN systolic IS NULL THEN NULL WHEN ms IS NULL THEN 0.0 ELSE systolic - ms END AS dsys,
  CASE WHEN bmi IS NULL THEN NULL WHEN mb IS NULL THEN 0.0 ELSE bmi - mb END AS dbmi FROM o),
s AS (SELECT *, dfbs / 12.0 + dsys / 10.0 + dbmi / 1.2 AS score FROM d),
b AS (SELECT *, CASE WHEN score IS NULL THEN NULL WHEN score > 1.2 THEN 'worse_strong' WHEN score > 0.5 THEN 'worse'
  WHEN score < -1.0 THEN 'better_strong' WHEN score < -0.4 THEN 'better' ELSE 'neutral' END AS band FROM s)
SELECT *, CASE WHEN band IS DISTINCT FROM 'worse_strong' THEN NULL
  WHEN dfbs >= dsys AND dfbs > 6 THEN 'diet' WHEN dsys > 6 AND dfbs > 4 THEN 'alcohol' ELSE 'stress' END AS habit
FROM b
"""


ATTENDANCE_EFFECT_SQL = ATTENDANCE_EFFECT_SQL_TEMPLATE.replace("{ties}", _TIES)
