"""Jobs on members over time and beside their peers, with DuckDB statements of the same results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitalframe.functions.tags import CHECKUP_TAGS, sql_tag_expr
from vitalframe.operators import journeys
from vitalframe.operators.insights import PAIRS
from vitalframe.plans.records import ACCEPTED_RECORDS_SQL, accepted_records
from vitalframe.sources.schemas import METRICS
from vitalframe.sources.tables import nan_to_null, read_table


def home_clinic_pressure(spark: SparkSession, base_dir: str, days: int = 30) -> DataFrame:
    """White-coat and masked hypertension: checkup pressure against home readings of the weeks before."""
    return journeys.home_clinic_pressure(read_table(spark, base_dir, "checkups"), accepted_records(spark, base_dir), days)


def member_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many of each month's new members are still active in every later month."""
    return journeys.member_retention(read_table(spark, base_dir, "users"), accepted_records(spark, base_dir),
                                     read_table(spark, base_dir, "activity_logs"))


def member_habit_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarterly habit shares beside the related metric, to see which changes first."""
    return journeys.member_habit_trend(read_table(spark, base_dir, "checkups"))


def member_peer_standing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active members' latest values as percentiles among screened people like them."""
    return journeys.member_peer_standing(read_table(spark, base_dir, "users"), read_table(spark, base_dir, "checkups"),
                                         nan_to_null(read_table(spark, base_dir, "screening")))


HOME_CLINIC_PRESSURE_SQL = """
WITH r AS (""" + ACCEPTED_RECORDS_SQL + r"""),
v AS (SELECT id, user_id, systolic, diastolic,
        CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') THEN try_cast(date AS DATE) END AS day
      FROM checkups WHERE systolic IS NOT NULL AND diastolic IS NOT NULL),
h AS (SELECT d.user_id, d.day, count(*) AS n, avg(r.systolic) AS s, avg(r.diastolic) AS p
      FROM (SELECT DISTINCT user_id, day FROM v) d
      JOIN r ON r.user_id = d.user_id AND r.date::DATE BETWEEN d.day - 30 AND d.day - 1 GROUP BY d.user_id, d.day)
SELECT v.id, v.user_id, coalesce(h.n, 0)::BIGINT AS home_n, h.s AS home_systolic, h.p AS home_diastolic,
  v.systolic - h.s AS systolic_gap,
  CASE WHEN h.n IS NULL THEN NULL
       WHEN v.systolic >= 140 OR v.diastolic >= 90 THEN CASE WHEN h.s >= 140 OR h.p >= 90 THEN 'sustained' ELSE 'white_coat' END
       WHEN h.s >= 140 OR h.p >= 90 THEN 'masked' ELSE 'normal' END AS pattern
FROM v LEFT JOIN h ON h.user_id = v.user_id AND h.day = v.day
"""

MEMBER_RETENTION_SQL = """
WITH u AS (SELECT DISTINCT id AS user_id, date_trunc('month', created_at)::DATE AS c FROM users WHERE created_at IS NOT NULL),
a AS (SELECT user_id, date_trunc('month', created_at)::DATE AS m FROM activity_logs
      WHERE action = 'login' AND created_at IS NOT NULL
      UNION SELECT user_id, date_trunc('month', date::DATE)::DATE FROM (""" + ACCEPTED_RECORDS_SQL + """)),
s AS (SELECT c, count(*) AS members FROM u GROUP BY c),
m AS (SELECT DISTINCT m FROM a JOIN u USING (user_id))
SELECT strftime(s.c, '%Y-%m') AS cohort, strftime(m.m, '%Y-%m') AS month, date_diff('month', s.c, m.m)::INTEGER AS month_no,
  s.members::BIGINT AS members, count(x.user_id)::BIGINT AS active, 100.0 * count(x.user_id) / s.members AS pct
FROM s JOIN m ON m.m >= s.c LEFT JOIN (SELECT * FROM u JOIN a USING (user_id)) x ON x.c = s.c AND x.m = m.m
GROUP BY s.c, m.m, s.members
"""

MEMBER_HABIT_TREND_SQL = f"""
WITH pairs(tag, metric) AS (VALUES {", ".join(f"('{t}', '{m}')" for t, m in PAIRS)}),
c AS (SELECT *, {sql_tag_expr("memo", CHECKUP_TAGS)} AS t FROM checkups WHERE quarter IS NOT NULL),
own AS (SELECT DISTINCT user_id, t AS tag FROM c WHERE t IS NOT NULL),
v AS (UNPIVOT (SELECT user_id, quarter, t, {", ".join(f"coalesce({m}::DOUBLE, 'nan') AS {m}" for m in
                                                      sorted({m for _, m in PAIRS}))} FROM c)
      ON COLUMNS(* EXCLUDE (user_id, quarter, t)) INTO NAME metric VALUE value),
q AS (SELECT v.user_id, own.tag, v.metric, v.quarter, count(*) AS checkups, count(*) FILTER (v.t = own.tag) AS tagged,
        avg(value) FILTER (NOT isnan(value)) AS metric_mean
      FROM v JOIN own ON own.user_id IS NOT DISTINCT FROM v.user_id JOIN pairs ON pairs.tag = own.tag AND pairs.metric = v.metric
      GROUP BY ALL)
SELECT user_id, tag, metric, quarter, checkups, tagged, tagged / checkups AS share, metric_mean,
  tagged / checkups - lag(tagged / checkups) OVER w AS share_change, lead(metric_mean) OVER w - metric_mean AS next_metric_change
FROM q WINDOW w AS (PARTITION BY user_id, tag, metric ORDER BY quarter)
"""

# Counts people below and beside each member's value directly.
MEMBER_PEER_STANDING_SQL = f"""
WITH s AS (SELECT sex_code, age_code, * EXCLUDE (sex_code, age_code, waist),
             CASE WHEN height <> 0 THEN weight::DOUBLE / ((height::DOUBLE / 100) * (height::DOUBLE / 100)) END AS bmi,
             CASE WHEN waist <> 999 THEN waist END AS waist FROM screening),
p AS ({" UNION ALL ".join(f"SELECT sex_code, age_code, '{m}' AS metric, {m}::DOUBLE AS v FROM s" for m in METRICS)}),
h AS (SELECT sex_code, age_code, metric, format('{{:.1f}}', v)::DOUBLE AS v, count(*) AS n FROM p
      WHERE v IS NOT NULL AND NOT isnan(v) GROUP BY ALL),
l AS (SELECT c.*, CASE u.sex WHEN 'M' THEN 1 ELSE 2 END AS sex_code, least(floor(u.age / 5) + 1, 18) AS age_code
      FROM checkups c JOIN users u ON u.id = c.user_id
      WHERE u.status = 'active' AND u.sex IN ('M', 'F') AND u.age IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY c.user_id ORDER BY c.quarter DESC, c.id DESC) = 1),
o AS ({" UNION ALL ".join(f"SELECT user_id, sex_code, age_code, '{m}' AS metric, {m}::DOUBLE AS value FROM l" for m in METRICS)})
SELECT o.user_id, o.metric, o.value, coalesce(sum(h.n), 0)::BIGINT AS peers,
  100.0 * sum(h.n * CASE WHEN h.v < format('{{:.1f}}', o.value)::DOUBLE THEN 1.0
                         WHEN h.v = format('{{:.1f}}', o.value)::DOUBLE THEN 0.5 ELSE 0.0 END) / sum(h.n) AS percentile
FROM o LEFT JOIN h ON h.sex_code = o.sex_code AND h.age_code = o.age_code AND h.metric = o.metric
WHERE o.value IS NOT NULL AND NOT isnan(o.value) GROUP BY o.user_id, o.metric, o.value
"""
