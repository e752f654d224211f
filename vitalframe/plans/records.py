"""Jobs over daily record submissions: validation, enrichment, ingest and record reports.

Each job takes ``(spark, base_dir)`` where ``base_dir`` holds the tables as
``<name>.parquet``.  The SQL constants state the same results in DuckDB SQL over
the raw tables and serve as independent checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalframe.functions.tags import DAILY_TAGS, sql_tag_expr, tag_memo
from vitalframe.operators import members, records, reports
from vitalframe.session import new_work_dir
from vitalframe.sources.tables import read_table


def accepted_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return records.ingest(read_table(spark, base_dir, "records"))


def validate_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which input rules each raw submission fails."""
    return records.validate_records(read_table(spark, base_dir, "records"))


def enrich_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rounded BMI, three categories and warnings of each accepted submission."""
    return records.enrich_only(read_table(spark, base_dir, "records"))


def ingest_daily_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the accepted, enriched records table and the quarantined rejects; return the written table."""
    path = f"{new_work_dir(spark, 'ingest')}/submissions"
    records.write_checked(read_table(spark, base_dir, "records"), path)
    return records.read_checked(spark, path)


def record_health_level(spark: SparkSession, base_dir: str) -> DataFrame:
    """Overall level (risk, caution, normal) of every accepted record."""
    return records.health_level(accepted_records(spark, base_dir))


def tag_record_memos(spark: SparkSession, base_dir: str) -> DataFrame:
    """First daily-dictionary habit tag of every raw record's memo."""
    r = read_table(spark, base_dir, "records")
    return r.select("id", "user_id", tag_memo("memo", DAILY_TAGS).alias("tag"))


def records_in_range(spark: SparkSession, base_dir: str, start: str = "2024-01-01", end: str = "2024-06-30",
                     user_id: int | None = None) -> DataFrame:
    """Accepted records dated within [start, end], with the member's count in the range.

    The per-member count is a map-side-combined aggregate joined back, so a member holding a
    large share of the records never lands in a single window task.
    """
    r = accepted_records(spark, base_dir)
    r = r.filter(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    if user_id is not None:
        r = r.filter(F.col("user_id") == F.lit(user_id))
    counts = r.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_in_range"))
    return r.join(counts, "user_id").select("id", "user_id", "date", "weight", "systolic", "diastolic",
                                            "blood_sugar", "n_in_range")


def latest_record(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each member's latest accepted record."""
    return members.latest_record(accepted_records(spark, base_dir)).select(
        "user_id", "id", "date", "weight", "bmi", "bp_category", "sugar_category")


def record_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Record count, mean weight and BMI, weight range per member."""
    return reports.record_stats(read_table(spark, base_dir, "users"), accepted_records(spark, base_dir))


def weekly_report(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Week-over-week mean weight per member; ``as_of`` defaults to today."""
    return reports.weekly_report(read_table(spark, base_dir, "users"), accepted_records(spark, base_dir), as_of)


def monthly_averages(spark: SparkSession, base_dir: str, user_ids: list[int] | None = None) -> DataFrame:
    """Monthly mean weight and BMI over active members (or the given members)."""
    return reports.monthly_averages(read_table(spark, base_dir, "users"), accepted_records(spark, base_dir),
                                    user_ids)


def table_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts of users, records (and accepted records) and activity logs."""
    raw = read_table(spark, base_dir, "records")
    return reports.table_counts(read_table(spark, base_dir, "users"), raw, records.validate_records(raw),
                                read_table(spark, base_dir, "activity_logs"))


# ---- DuckDB statements of the same results, over the raw tables ----

VALID_RECORDS_SQL = """
SELECT r.*,
  list_filter([
    CASE WHEN NOT coalesce(regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), false)
              OR try_strptime(date, '%Y-%m-%d') IS NULL THEN 'date' END,
    CASE WHEN weight IS NULL OR weight < 2 OR weight > 400 OR isnan(weight) THEN 'weight' END,
    CASE WHEN height IS NULL OR height < 30 OR height > 250 OR isnan(height) THEN 'height' END,
    CASE WHEN systolic IS NULL OR systolic < 50 OR systolic > 300 THEN 'systolic' END,
    CASE WHEN diastolic IS NULL OR diastolic < 30 OR diastolic > 200 THEN 'diastolic' END,
    CASE WHEN blood_sugar IS NULL OR blood_sugar < 20 OR blood_sugar > 800 THEN 'blood_sugar' END,
    CASE WHEN steps < 0 OR steps > 200000 THEN 'steps' END,
    CASE WHEN sleep_hours < 0 OR sleep_hours > 24 OR isnan(sleep_hours) THEN 'sleep_hours' END,
    CASE WHEN length(memo) > 500 THEN 'memo' END], lambda x: x IS NOT NULL) AS errors
FROM records r
"""

ACCEPTED_RECORDS_SQL = """
SELECT id, user_id, date, weight, height, systolic, diastolic, blood_sugar, steps, sleep_hours, memo, bmi,
  bmi_category, bp_category, sugar_category,
  list_filter([CASE WHEN bmi_category = 'obese' THEN 'obese' END,
               CASE WHEN bp_category = 'hypertension' THEN 'hypertension' END,
               CASE WHEN sugar_category = 'diabetes' THEN 'diabetes' END], lambda x: x IS NOT NULL) AS warnings
FROM (
  SELECT *, CASE WHEN bmi < 18.5 THEN 'underweight' WHEN bmi < 23 THEN 'normal' WHEN bmi < 25 THEN 'overweight'
                 ELSE 'obese' END AS bmi_category,
            CASE WHEN systolic >= 140 OR diastolic >= 90 THEN 'hypertension'
                 WHEN systolic < 120 AND diastolic < 80 THEN 'normal' ELSE 'elevated' END AS bp_category,
            CASE WHEN blood_sugar < 100 THEN 'normal' WHEN blood_sugar < 126 THEN 'impaired'
                 ELSE 'diabetes' END AS sugar_category
  FROM (
    SELECT id, user_id, CAST(strptime(date, '%Y-%m-%d') AS DATE) AS date, weight, height, systolic, diastolic,
      blood_sugar, coalesce(steps, 0) AS steps, coalesce(sleep_hours, 0.0) AS sleep_hours,
      coalesce(memo, '') AS memo,
      printf('%.1f', weight / ((height / 100.0) * (height / 100.0)))::DOUBLE AS bmi
    FROM (""" + VALID_RECORDS_SQL + """) v WHERE len(errors) = 0))
"""

VALIDATE_RECORDS_SQL = "SELECT id, user_id, len(errors) = 0 AS valid, errors FROM (" + VALID_RECORDS_SQL + ")"

ENRICH_RECORDS_SQL = ("SELECT id, user_id, bmi, bmi_category, bp_category, sugar_category, warnings FROM ("
                      + ACCEPTED_RECORDS_SQL + ")")

INGEST_DAILY_RECORDS_SQL = "SELECT * FROM (" + ACCEPTED_RECORDS_SQL + ")"

RECORD_HEALTH_LEVEL_SQL = """
SELECT id, user_id, CAST(len(warnings) AS INTEGER) AS warn_count,
  CASE WHEN len(warnings) > 0 THEN 'risk'
       WHEN bmi_category IN ('underweight', 'overweight') OR bp_category = 'elevated'
            OR sugar_category = 'impaired' THEN 'caution' ELSE 'normal' END AS level
FROM (""" + ACCEPTED_RECORDS_SQL + ")"

LATEST_RECORD_SQL = """
SELECT user_id, id, date, weight, bmi, bp_category, sugar_category FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY date DESC, id DESC) AS rn
  FROM (""" + ACCEPTED_RECORDS_SQL + """)) WHERE rn = 1
"""

RECORD_STATS_SQL = """
SELECT u.id AS user_id, coalesce(a.n, 0)::BIGINT AS n, printf('%.1f', a.w)::DOUBLE AS avg_weight,
  printf('%.1f', a.b)::DOUBLE AS avg_bmi, a.min_weight, a.max_weight
FROM users u LEFT JOIN (
  SELECT user_id, count(*) AS n, avg(weight) AS w, avg(bmi) AS b, min(weight) AS min_weight,
         max(weight) AS max_weight
  FROM (""" + ACCEPTED_RECORDS_SQL + """) GROUP BY user_id) a ON a.user_id = u.id
"""

MONTHLY_AVERAGES_SQL = """
SELECT strftime(date, '%Y-%m') AS month, printf('%.1f', avg(weight))::DOUBLE AS avg_weight,
  printf('%.1f', avg(bmi))::DOUBLE AS avg_bmi
FROM (""" + ACCEPTED_RECORDS_SQL + """) r
WHERE r.user_id IN (SELECT id FROM users WHERE status = 'active')
GROUP BY 1
"""

TABLE_COUNTS_SQL = """
SELECT 'users' AS table_name, count(*)::BIGINT AS n, NULL::BIGINT AS n_accepted FROM users
UNION ALL
SELECT 'records', count(*)::BIGINT, count_if(len(errors) = 0)::BIGINT FROM (""" + VALID_RECORDS_SQL + """)
UNION ALL
SELECT 'activity_logs', count(*)::BIGINT, NULL::BIGINT FROM activity_logs
"""

TAG_RECORD_MEMOS_SQL_TEMPLATE = "SELECT id, user_id, {expr} AS tag FROM records"

WEEKLY_REPORT_SQL = """
WITH acc AS (""" + ACCEPTED_RECORDS_SQL + """), d AS (SELECT current_date AS as_of),
agg AS (
  SELECT user_id,
    avg(CASE WHEN date BETWEEN as_of - 6 AND as_of THEN weight END) AS t,
    avg(CASE WHEN date BETWEEN as_of - 13 AND as_of - 7 THEN weight END) AS l
  FROM acc, d GROUP BY user_id)
SELECT u.id AS user_id, d.as_of, printf('%.1f', t)::DOUBLE AS this_week, printf('%.1f', l)::DOUBLE AS last_week,
  printf('%.1f', printf('%.1f', t)::DOUBLE - printf('%.1f', l)::DOUBLE)::DOUBLE AS change
FROM users u CROSS JOIN d LEFT JOIN agg ON agg.user_id = u.id
"""

TAG_RECORD_MEMOS_SQL = TAG_RECORD_MEMOS_SQL_TEMPLATE.format(expr=sql_tag_expr("memo", DAILY_TAGS))

RECORDS_IN_RANGE_SQL = """
SELECT id, user_id, date, weight, systolic, diastolic, blood_sugar,
  count(*) OVER (PARTITION BY user_id)::BIGINT AS n_in_range
FROM (""" + ACCEPTED_RECORDS_SQL + """) WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
"""
