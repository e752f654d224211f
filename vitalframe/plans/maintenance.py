"""Table maintenance jobs: record change sets, signups and cohort loading.

Each job writes its outputs (new snapshot, rejected changes, audit rows) to a
fresh folder under the session's shared checkpoint root and returns the new
snapshot read back from there, which also cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitalframe.operators import maintain, member_changes, reports
from vitalframe.plans.records import accepted_records
from vitalframe.session import new_work_dir
from vitalframe.sources.tables import read_panel, read_table


def _write_all(spark: SparkSession, outputs: dict[str, DataFrame], label: str, out_dir: str | None) -> str:
    out_dir = out_dir or new_work_dir(spark, label)
    for name, df in outputs.items():
        df.write.mode("overwrite").parquet(f"{out_dir}/{name}")
    return out_dir


def apply_record_changes(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the record change set into the accepted records; returns the new snapshot.

    Only the owners of records that changes name are looked up and written first; untouched records stream from the
    table into the new snapshot.
    """
    out_dir = out_dir or new_work_dir(spark, "record-changes")
    records = accepted_records(spark, base_dir)
    changes = read_table(spark, base_dir, "record_changes")
    maintain.named_records(records, changes).write.mode("overwrite").parquet(f"{out_dir}/named")
    out = maintain.apply_record_changes(records, changes, named=spark.read.parquet(f"{out_dir}/named"))
    path = _write_all(spark, out, "record-changes", out_dir)
    return spark.read.parquet(f"{path}/snapshot")


def register_members(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply signup requests to the users table; returns the new users snapshot."""
    out = maintain.register_members(read_table(spark, base_dir, "users"), read_table(spark, base_dir, "member_requests"))
    path = _write_all(spark, out, "signups", out_dir)
    return spark.read.parquet(f"{path}/snapshot")


def load_cohort_members(spark: SparkSession, base_dir: str, n: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Member accounts for the cohort persons (replacing the users table)."""
    users = maintain.load_cohort_members(read_panel(spark, base_dir), n)
    path = _write_all(spark, {"users": users}, "cohort-users", out_dir)
    written = spark.read.parquet(f"{path}/users")
    loaded = maintain.load_cohort_checkups(read_panel(spark, base_dir), n)
    summary = reports.load_audit(written, loaded).first().asDict()
    print("Loaded: " + ", ".join(f"{k} {v}" for k, v in summary.items()))
    return written


def load_cohort_checkups(spark: SparkSession, base_dir: str, n: int | None = None,
                         out_dir: str | None = None) -> DataFrame:
    """Quarterly checkups of the cohort persons (replacing the checkups table)."""
    checkups = maintain.load_cohort_checkups(read_panel(spark, base_dir), n)
    path = _write_all(spark, {"checkups": checkups}, "cohort-checkups", out_dir)
    return spark.read.parquet(f"{path}/checkups")


def apply_member_changes(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply admin status, role and withdrawal requests; returns the new users snapshot."""
    out = member_changes.apply_member_changes(read_table(spark, base_dir, "users"), read_table(spark, base_dir, "member_requests"))
    path = _write_all(spark, out, "member-changes", out_dir)
    return spark.read.parquet(f"{path}/snapshot")


def append_audit_log(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """One audit row for every accepted record change, signup and admin action; returns the new rows.

    The rows are also appended, in the log's own columns, to a copy of the activity log under ``out_dir``.
    """
    out_dir = out_dir or new_work_dir(spark, "audit-log")
    users, logs = read_table(spark, base_dir, "users"), read_table(spark, base_dir, "activity_logs")
    requests = read_table(spark, base_dir, "member_requests")
    changed = maintain.apply_record_changes(accepted_records(spark, base_dir),
                                            read_table(spark, base_dir, "record_changes"))
    rows = maintain.audit_rows(users, logs, changed["audit"], [
        maintain.register_members(users, requests)["audit"],
        member_changes.apply_member_changes(users, requests)["audit"]])
    _write_all(spark, {"new_rows": rows, "activity_logs": logs}, "audit-log", out_dir)
    written = spark.read.parquet(f"{out_dir}/new_rows")
    written.select(*logs.columns).write.mode("append").parquet(f"{out_dir}/activity_logs")
    return written
