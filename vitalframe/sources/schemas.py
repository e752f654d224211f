"""Declared schemas of every input table; nothing is ever inferred."""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BooleanType, ByteType, DoubleType, FloatType, IntegerType,
                               LongType, StringType, StructField, StructType, TimestampNTZType)


def _s(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


# The 14 laboratory metrics of a checkup or panel row.
METRICS = ["bmi", "waist", "systolic", "diastolic", "fbs", "total_chol", "triglyceride", "hdl", "ldl",
           "hemoglobin", "ast", "alt", "ggt", "creatinine"]

# The nine raw inputs of a daily record submission.
RECORD_INPUTS = ["date", "weight", "height", "systolic", "diastolic", "blood_sugar", "steps", "sleep_hours", "memo"]

USERS = _s(("id", LongType()), ("username", StringType()), ("role", StringType()), ("status", StringType()),
           ("created_at", TimestampNTZType()), ("name", StringType()), ("person_id", LongType()),
           ("age", IntegerType()), ("sex", StringType()), ("smoker", BooleanType()))

RECORDS = _s(("id", LongType()), ("user_id", LongType()), ("date", StringType()), ("weight", DoubleType()),
             ("height", DoubleType()), ("systolic", IntegerType()), ("diastolic", IntegerType()),
             ("blood_sugar", IntegerType()), ("steps", IntegerType()), ("sleep_hours", DoubleType()),
             ("memo", StringType()))

CHECKUPS = _s(("id", LongType()), ("user_id", LongType()), ("quarter", IntegerType()), ("date", StringType()),
              ("bmi", DoubleType()), ("waist", DoubleType()), ("systolic", IntegerType()),
              ("diastolic", IntegerType()), ("fbs", IntegerType()), ("total_chol", IntegerType()),
              ("triglyceride", IntegerType()), ("hdl", IntegerType()), ("ldl", IntegerType()),
              ("hemoglobin", DoubleType()), ("ast", IntegerType()), ("alt", IntegerType()), ("ggt", IntegerType()),
              ("creatinine", DoubleType()), ("grade", IntegerType()), ("memo", StringType()))

CHECKUP_ANSWERS = _s(("checkup_id", LongType()), ("smoking", IntegerType()), ("family_history", IntegerType()))

ACTIVITY_LOGS = _s(("id", LongType()), ("user_id", LongType()), ("username", StringType()),
                   ("action", StringType()), ("detail", StringType()), ("created_at", TimestampNTZType()))

PANEL = _s(("person_id", LongType()), ("quarter", IntegerType()), ("date", TimestampNTZType()),
           ("sex", StringType()), ("age", FloatType()), ("smoker", BooleanType()), ("severity", FloatType()),
           *[(m, FloatType()) for m in METRICS], ("grade", ByteType()))

SCREENING_MEASURES = ["sex_code", "age_code", "height", "weight", "waist", "systolic", "diastolic", "fbs",
                      "total_chol", "triglyceride", "hdl", "ldl", "hemoglobin", "creatinine", "ast", "alt", "ggt",
                      "smoking", "drinking"]

SCREENING = _s(("screen_id", LongType()), ("year", IntegerType()), ("region_code", ByteType()),
               ("sex_code", ByteType()), ("age_code", ByteType()),
               *[(c, FloatType()) for c in SCREENING_MEASURES[2:]])

RECORD_CHANGES = _s(("seq", LongType()), ("op", StringType()), ("record_id", LongType()), ("user_id", LongType()),
                    ("date", StringType()), ("weight", DoubleType()), ("height", DoubleType()),
                    ("systolic", IntegerType()), ("diastolic", IntegerType()), ("blood_sugar", IntegerType()),
                    ("steps", IntegerType()), ("sleep_hours", DoubleType()), ("memo", StringType()),
                    ("changed_at", TimestampNTZType()))

MEMBER_REQUESTS = _s(("seq", LongType()), ("kind", StringType()), ("actor_id", LongType()),
                     ("target_id", LongType()), ("username", StringType()), ("name", StringType()),
                     ("value", StringType()), ("requested_at", TimestampNTZType()))

BAND_TARGETS = _s(("band", StringType()), ("sex", StringType()), ("target_share", DoubleType()))

EMBEDDINGS = _s(("vec_id", LongType()), ("embedding", ArrayType(FloatType())), ("label", IntegerType()))

TABLES = {
    "users": USERS,
    "records": RECORDS,
    "checkups": CHECKUPS,
    "checkup_answers": CHECKUP_ANSWERS,
    "activity_logs": ACTIVITY_LOGS,
    "panel": PANEL,
    "screening": SCREENING,
    "record_changes": RECORD_CHANGES,
    "member_requests": MEMBER_REQUESTS,
    "band_targets": BAND_TARGETS,
    "embeddings": EMBEDDINGS,
}

# Columns of the enriched (accepted) records table.
ENRICHED_RECORD_COLUMNS = ["id", "user_id", "date", "weight", "height", "systolic", "diastolic", "blood_sugar",
                           "steps", "sleep_hours", "memo", "bmi", "bmi_category", "bp_category", "sugar_category",
                           "warnings"]
