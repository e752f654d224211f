"""Validation and enrichment of daily record submissions.

Both are pure per-row projections, so they stay narrow (no shuffle) and work
unchanged on a batch or a streaming DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalframe.functions import clinical as C
from vitalframe.functions.rounding import round_half_even
from vitalframe.sources.schemas import RECORD_INPUTS, RECORDS

# Inclusive input ranges of a daily record: field -> (low, high).
RECORD_RANGES = {
    "weight": (2, 400),
    "height": (30, 250),
    "systolic": (50, 300),
    "diastolic": (30, 200),
    "blood_sugar": (20, 800),
    "steps": (0, 200000),
    "sleep_hours": (0, 24),
}
REQUIRED = ["weight", "height", "systolic", "diastolic", "blood_sugar"]
MEMO_MAX_CHARS = 500
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parsed_date(date: Column) -> Column:
    """The submitted date as a DATE, or null unless it is a real YYYY-MM-DD calendar date."""
    return F.when(date.rlike(DATE_PATTERN), F.try_to_date(date, "yyyy-MM-dd"))


def record_errors(df: DataFrame) -> Column:
    """Ordered list of failing field names of a raw submission."""
    checks = [F.when(parsed_date(F.col("date")).isNull(), F.lit("date"))]
    for field, (lo, hi) in RECORD_RANGES.items():
        c = F.col(field)
        bad = ~c.between(lo, hi)
        if field in REQUIRED:
            bad = c.isNull() | bad
        checks.append(F.when(bad, F.lit(field)))
    checks.append(F.when(F.length("memo") > MEMO_MAX_CHARS, F.lit("memo")))
    return F.array_compact(F.array(*checks))


def validate_records(raw: DataFrame) -> DataFrame:
    """One row per submission: ``id, user_id, valid, errors``."""
    return (raw.select("id", "user_id", record_errors(raw).alias("errors"))
            .select("id", "user_id", (F.size("errors") == 0).alias("valid"), "errors"))


def with_errors(raw: DataFrame) -> DataFrame:
    return raw.withColumn("errors", record_errors(raw))


def enrich(accepted: DataFrame) -> DataFrame:
    """Add the rounded BMI, the three categories and the warning list."""
    return (accepted
            .withColumn("bmi", round_half_even(C.body_mass_index("weight", "height"), 1))
            .withColumns({"bmi_category": C.bmi_category("bmi"),
                          "bp_category": C.bp_category("systolic", "diastolic"),
                          "sugar_category": C.sugar_category("blood_sugar")})
            .withColumn("warnings", C.record_warnings("bmi_category", "bp_category", "sugar_category")))


def normalise_accepted(df: DataFrame) -> DataFrame:
    """Apply the input defaults of accepted rows: DATE type, steps 0, sleep 0.0, memo ''."""
    return df.withColumns({
        "date": parsed_date(F.col("date")),
        "steps": F.coalesce(F.col("steps"), F.lit(0)),
        "sleep_hours": F.coalesce(F.col("sleep_hours"), F.lit(0.0)),
        "memo": F.coalesce(F.col("memo"), F.lit("")),
    })


ACCEPTED_COLUMNS = ["id", "user_id", "date", "weight", "height", "systolic", "diastolic", "blood_sugar", "steps",
                    "sleep_hours", "memo", "bmi", "bmi_category", "bp_category", "sugar_category", "warnings"]


def checked_submissions(raw: DataFrame) -> DataFrame:
    """Every submission with its ``outcome``: accepted and enriched, or rejected with only ``id, user_id, errors``."""
    accepted = F.size("errors") == 0
    kept = with_errors(raw).withColumns({c: F.when(accepted, F.col(c)) for c in RECORD_INPUTS})
    return enrich(normalise_accepted(kept)).select(
        *ACCEPTED_COLUMNS, "errors", F.when(accepted, "accepted").otherwise("rejected").alias("outcome"))


#: How many files a task may write at once; by default one.
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def write_checked(raw: DataFrame, path: str) -> None:
    """Validate submissions once and write both outcomes side by side, in place of what ``path`` held before.

    A task keeps a file open for each outcome, or else it would have to sort all its rows in memory first.
    """
    conf = raw.sparkSession.conf
    before = conf.get(OPEN_FILES)
    conf.set(OPEN_FILES, "2")
    try:
        checked_submissions(raw).write.mode("overwrite").partitionBy("outcome").parquet(path)
    finally:
        conf.set(OPEN_FILES, before)


def read_checked(spark: SparkSession, path: str, outcome: str = "accepted") -> DataFrame:
    """The accepted records, or the ``id, user_id, errors`` of rejected ones, that :func:`write_checked` wrote."""
    rows = spark.read.schema(checked_submissions(spark.createDataFrame([], RECORDS)).schema).parquet(path)
    return rows.filter(F.col("outcome") == outcome).select(
        *(ACCEPTED_COLUMNS if outcome == "accepted" else ["id", "user_id", "errors"]))


def ingest(raw: DataFrame) -> DataFrame:
    """Accepted, enriched records table from raw submissions."""
    return enrich(normalise_accepted(with_errors(raw).filter(F.size("errors") == 0))).select(*ACCEPTED_COLUMNS)


def enrich_only(raw: DataFrame) -> DataFrame:
    """The derived columns of each accepted submission: id, user_id, bmi, categories, warnings."""
    return ingest(raw).select("id", "user_id", "bmi", "bmi_category", "bp_category", "sugar_category", "warnings")


def health_level(enriched: DataFrame) -> DataFrame:
    """Overall level per accepted record: risk with any warning, caution on a borderline category."""
    warn = F.coalesce(F.size("warnings"), F.lit(0))
    caution = (F.col("bmi_category").isin("underweight", "overweight") | (F.col("bp_category") == "elevated")
               | (F.col("sugar_category") == "impaired"))
    return enriched.select(
        "id", "user_id", warn.cast("int").alias("warn_count"),
        F.when(warn > 0, "risk").when(F.coalesce(caution, F.lit(False)), "caution").otherwise("normal").alias("level"))
