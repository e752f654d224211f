"""Jobs behind the personal insight views: bands, habit deltas, findings and tested effects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitalframe.functions.tags import DAILY_TAGS, sql_tag_expr
from vitalframe.operators import insights
from vitalframe.plans.records import ACCEPTED_RECORDS_SQL, accepted_records
from vitalframe.sources.tables import read_table


def personal_band_labels(spark: SparkSession, base_dir: str, fields=("blood_sugar", "systolic")) -> DataFrame:
    """Up / usual / down labels of every accepted record, for glucose and for systolic pressure."""
    return insights.personal_band_labels(accepted_records(spark, base_dir), *fields)


def event_deltas(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.event_deltas(accepted_records(spark, base_dir))


def event_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.event_findings(accepted_records(spark, base_dir))


def welch_effects(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.welch_effects(read_table(spark, base_dir, "checkups")).drop("pair")


def adjusted_effects(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.adjusted_effects(insights.welch_effects(read_table(spark, base_dir, "checkups")))


# ---- DuckDB statements of the same results ----


PERSONAL_BAND_LABELS_SQL = """
WITH a AS (""" + ACCEPTED_RECORDS_SQL + """),
f AS (SELECT id, user_id, 'blood_sugar' AS field, blood_sugar::DOUBLE AS v, memo FROM a
      UNION ALL SELECT id, user_id, 'systolic', systolic::DOUBLE, memo FROM a),
s AS (SELECT user_id, field, median(v) AS med, CASE WHEN stddev_pop(v) = 0 THEN 1.0 ELSE stddev_pop(v) END AS sd
      FROM f GROUP BY user_id, field)
SELECT f.id, f.user_id, f.field,
  CASE WHEN v > med + 0.5 * sd THEN 'up' WHEN v < med - 0.5 * sd THEN 'down' ELSE 'usual' END AS label,
  CASE WHEN memo = '' THEN '없음' ELSE memo END AS text
FROM f JOIN s ON s.user_id = f.user_id AND s.field = f.field
"""

EVENT_DELTAS_SQL = """
WITH a AS (""" + ACCEPTED_RECORDS_SQL + """),
m AS (SELECT user_id, count(*) AS n, list_sort(list(systolic))[count(*) // 2 + 1] AS sb,
        list_sort(list(blood_sugar))[count(*) // 2 + 1] AS gb FROM a GROUP BY user_id HAVING count(*) >= 10),
t AS (SELECT a.*, {tag} AS tag FROM a),
d AS (SELECT t.user_id, t.tag, count(*) AS n, any_value(m.sb) AS sb, any_value(m.gb) AS gb,
        printf('%.1f', sum(t.systolic - m.sb) / count(*))::DOUBLE AS sys_delta,
        printf('%.1f', sum(t.blood_sugar - m.gb) / count(*))::DOUBLE AS sugar_delta, min(t.id) AS first_id
      FROM t JOIN m ON m.user_id = t.user_id WHERE t.tag IS NOT NULL GROUP BY t.user_id, t.tag HAVING count(*) >= 5)
SELECT user_id, tag, n::BIGINT AS n, sb::INTEGER AS sys_baseline, gb::INTEGER AS sugar_baseline, sys_delta, sugar_delta,
  row_number() OVER (PARTITION BY user_id ORDER BY abs(sugar_delta) + abs(sys_delta) DESC, first_id)::INTEGER AS "order"
FROM d
"""

EVENT_DELTAS_SQL = EVENT_DELTAS_SQL.replace("{tag}", sql_tag_expr("a.memo", DAILY_TAGS))

WELCH_EFFECTS_SQL = """
WITH c AS (SELECT c.*, {ctag} AS tag FROM checkups c
           WHERE user_id IN (SELECT user_id FROM checkups GROUP BY user_id HAVING count(*) >= 6)),
pairs AS (SELECT * FROM (VALUES {pairs}) t(pair, ptag, metric)),
l AS (SELECT c.user_id, c.tag, p.pair, p.ptag, p.metric,
        CASE p.metric WHEN 'systolic' THEN c.systolic::DOUBLE WHEN 'fbs' THEN c.fbs::DOUBLE WHEN 'bmi' THEN c.bmi
          WHEN 'triglyceride' THEN c.triglyceride::DOUBLE WHEN 'ggt' THEN c.ggt::DOUBLE
          WHEN 'diastolic' THEN c.diastolic::DOUBLE END AS v
      FROM c, pairs p),
g AS (SELECT user_id, pair, ptag AS tag, metric,
        count_if(coalesce(tag = ptag, false)) AS n1, count_if(NOT coalesce(tag = ptag, false)) AS n2,
        avg(CASE WHEN coalesce(tag = ptag, false) THEN v END) AS m1, avg(CASE WHEN NOT coalesce(tag = ptag, false) THEN v END) AS m2,
        coalesce(var_samp(CASE WHEN coalesce(tag = ptag, false) THEN v END), 0) AS v1,
        coalesce(var_samp(CASE WHEN NOT coalesce(tag = ptag, false) THEN v END), 0) AS v2
      FROM l WHERE v IS NOT NULL GROUP BY user_id, pair, ptag, metric),
s AS (SELECT *, v1 / n1 AS a, v2 / n2 AS b FROM g WHERE n1 >= 4 AND n2 >= 2),
t AS (SELECT *, sqrt(a + b) AS se, m1 - m2 AS delta_raw,
        (a + b) * (a + b) / (a * a / greatest(n1 - 1, 1) + b * b / greatest(n2 - 1, 1)) AS df FROM s WHERE a + b > 0),
z AS (SELECT *, abs(delta_raw / se) * (1 - 1 / (4 * df)) / sqrt(1 + (delta_raw / se) * (delta_raw / se) / (2 * df)) / sqrt(2)
        AS x FROM t),
u AS (SELECT *, 1 / (1 + 0.3275911 * x) AS uu FROM z)
SELECT user_id, tag, metric, n1::BIGINT AS n, printf('%.1f', delta_raw)::DOUBLE AS delta,
  printf('%.1f', delta_raw - 1.96 * se)::DOUBLE AS ci_low, printf('%.1f', delta_raw + 1.96 * se)::DOUBLE AS ci_high,
  CASE WHEN delta_raw > 0 THEN 'increase' ELSE 'decrease' END AS direction, se, df,
  exp(-x * x) * (0.254829592 * uu - 0.284496736 * uu ^ 2 + 1.421413741 * uu ^ 3 - 1.453152027 * uu ^ 4
                 + 1.061405429 * uu ^ 5) AS p
FROM u
"""

ADJUSTED_EFFECTS_SQL = """
WITH w AS (""" + "{welch}" + """),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY p, pair) AS rk,
        count(*) OVER (PARTITION BY user_id) AS m FROM w),
q AS (SELECT *, least(min(p * m / rk) OVER (PARTITION BY user_id ORDER BY rk DESC
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 1.0) AS q FROM r),
v AS (SELECT *, CASE WHEN q < 0.05 AND (ci_low > 0 OR ci_high < 0) THEN 'significant' ELSE 'inconclusive' END AS verdict,
        printf('%.4f', p)::DOUBLE AS p4, printf('%.4f', q)::DOUBLE AS q4 FROM q)
SELECT user_id, tag, metric, p4, q, q4, verdict,
  row_number() OVER (PARTITION BY user_id ORDER BY (verdict <> 'significant')::INT, q4, pair)::INTEGER AS position,
  count_if(verdict = 'significant') OVER (PARTITION BY user_id)::BIGINT AS n_significant
FROM v
"""


def _welch_sql() -> str:
    from vitalframe.functions.tags import CHECKUP_TAGS
    pairs = ", ".join(f"({i}, '{t}', '{m}')" for i, (t, m) in enumerate(insights.PAIRS))
    return (WELCH_EFFECTS_SQL.replace("{ctag}", sql_tag_expr("coalesce(c.memo, '')", CHECKUP_TAGS))
            .replace("{pairs}", pairs))


WELCH_EFFECTS_SQL = _welch_sql()
ADJUSTED_EFFECTS_SQL = ADJUSTED_EFFECTS_SQL.replace(
    "{welch}", WELCH_EFFECTS_SQL.replace("SELECT user_id, tag, metric, n1::BIGINT AS n,",
                                         "SELECT user_id, pair, tag, metric, n1::BIGINT AS n,"))

EVENT_FINDINGS_SQL = """
WITH d AS (""" + EVENT_DELTAS_SQL + """),
b AS (SELECT user_id, tag AS best, sys_delta AS b_sys, sugar_delta AS b_sugar FROM (SELECT *, row_number() OVER
        (PARTITION BY user_id ORDER BY sys_delta, "order") AS k FROM d) WHERE k = 1),
wb AS (SELECT user_id, tag AS worst_bp, sys_delta AS wb_sys FROM (SELECT *, row_number() OVER
        (PARTITION BY user_id ORDER BY sys_delta DESC, "order") AS k FROM d) WHERE k = 1),
ws AS (SELECT user_id, tag AS worst_sugar, sugar_delta AS ws_sugar FROM (SELECT *, row_number() OVER
        (PARTITION BY user_id ORDER BY sugar_delta DESC, "order") AS k FROM d) WHERE k = 1),
m AS (SELECT user_id, count(*) AS n FROM (""" + ACCEPTED_RECORDS_SQL + """) GROUP BY user_id),
j AS (SELECT m.user_id, m.n >= 10 AS enough, b.best, wb.worst_bp, ws.worst_sugar, b_sys <= -3 AS lowers_bp,
        wb_sys >= 4 AS raises_bp, ws_sugar >= 5 AS raises_sugar,
        (b_sys <= -3) AND (ws_sugar >= 5) AND (b_sugar > -0.6 * ws_sugar) AS not_offset
      FROM m LEFT JOIN b ON b.user_id = m.user_id LEFT JOIN wb ON wb.user_id = m.user_id
      LEFT JOIN ws ON ws.user_id = m.user_id)
SELECT user_id,
  CASE WHEN NOT enough THEN 'too_few_records'
       WHEN coalesce(lowers_bp OR raises_bp OR raises_sugar OR not_offset, false) THEN 'findings'
       ELSE 'no_association' END AS status,
  CASE WHEN enough THEN best END AS best, CASE WHEN enough THEN worst_bp END AS worst_bp,
  CASE WHEN enough THEN worst_sugar END AS worst_sugar, CASE WHEN enough THEN lowers_bp END AS lowers_bp,
  CASE WHEN enough THEN raises_bp END AS raises_bp, CASE WHEN enough THEN raises_sugar END AS raises_sugar,
  CASE WHEN enough THEN not_offset END AS not_offset
FROM j
"""
