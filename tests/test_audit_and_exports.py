"""Records as JSON, and the audit log's single layout."""

import gzip
import json

from pyspark.sql import functions as F

from vitalframe.plans import maintenance
from vitalframe.plans.records import accepted_records
from vitalframe.sources.tables import read_table


def test_audit_rows_join_the_log(spark, sf001, tmp_path):
    rows = maintenance.append_audit_log(spark, sf001, str(tmp_path)).cache()
    logs = read_table(spark, sf001, "activity_logs")
    whole = spark.read.parquet(f"{tmp_path}/activity_logs")
    assert whole.count() == logs.count() + rows.count() and whole.columns == logs.columns
    assert rows.select("source", "seq").distinct().count() == rows.select("id").distinct().count() == rows.count()
    assert rows.agg(F.min("id")).first()[0] > logs.agg(F.max("id")).first()[0]
    assert rows.filter("action = 'signup' and detail not like 'role=%'").count() == 0
    assert {r.action for r in rows.select("action").distinct().collect()} <= {
        "create_record", "update_record", "delete_record", "signup", "reactivate", "change_status", "change_role",
        "withdraw_user"}
