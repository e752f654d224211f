"""Table maintenance as batch change sets: record merges, signups and cohort loading.

Changes are applied "in seq order" without a sequential loop: every change to
one record id only interacts with other changes to the same id, so the state
machine of each id is resolved with keyed aggregates (first accepted delete,
last accepted update) and joins.  New ids come from a distributed global rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalframe.operators import records as R
from vitalframe.operators.ordering import cumulative_sums, global_rank
from vitalframe.session import checkpoint_root
from vitalframe.sources.schemas import RECORD_INPUTS

RECORD_OPS = ("insert", "update", "delete")
CHANGE_ACTIONS = {"insert": "create_record", "update": "update_record", "delete": "delete_record"}


def _max_id(df: DataFrame) -> int:
    v = df.agg(F.max("id")).first()[0]
    return int(v) if v is not None else 0


def named_records(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """``id, user_id`` of the records that changes name."""
    ids = changes.select(F.col("record_id").alias("id")).distinct()
    return snapshot.select("id", "user_id").join(ids, "id", "left_semi")


def apply_record_changes(snapshot: DataFrame, changes: DataFrame, base_id: int | None = None,
                         named: DataFrame | None = None) -> dict[str, DataFrame]:
    """Merge a record change set into the accepted-records snapshot.

    An accepted insert gets id ``base_id + seq`` (``base_id`` defaults to the
    snapshot's highest id), which is distinct, above every existing id, and
    independent of the order in which changes arrive.  ``named`` may hand in a written copy of
    :func:`named_records`; all other records go to the new snapshot as they are.
    Returns ``snapshot`` (final accepted records), ``rejected`` (seq, op, record_id,
    user_id, reason) and ``audit`` (one log row per accepted change).
    """
    ch = changes.dropDuplicates(["seq"])
    ch = ch.withColumn("errors", R.record_errors(ch))
    valid_inputs = F.size("errors") == 0
    op_ok = F.col("op").isin(*RECORD_OPS)

    ins = ch.filter((F.col("op") == "insert") & valid_inputs)
    base_id = _max_id(snapshot) if base_id is None else base_id
    ins = ins.withColumn("new_id", F.col("seq") + F.lit(base_id))

    named = named if named is not None else named_records(snapshot, ch)
    creations = named.select("id", F.col("user_id").alias("_owner"), F.lit(None).cast("bigint").alias("_cseq")) \
        .unionByName(ins.select(F.col("new_id").alias("id"), F.col("user_id").alias("_owner"),
                                F.col("seq").alias("_cseq")))
    targets = ch.filter(F.col("op").isin("update", "delete")).join(
        creations.withColumnRenamed("id", "record_id"), "record_id", "left")
    matched = (F.col("_owner").isNotNull() & (F.col("_cseq").isNull() | (F.col("seq") > F.col("_cseq")))
               & (F.col("user_id") == F.col("_owner")))
    targets = targets.withColumn("_matched", F.coalesce(matched, F.lit(False)))
    first_del = (targets.filter((F.col("op") == "delete") & F.col("_matched"))
                 .groupBy("record_id").agg(F.min("seq").alias("_del_seq")))
    targets = targets.join(first_del, "record_id", "left")
    alive = F.col("_del_seq").isNull() | (F.col("seq") < F.col("_del_seq"))
    accepted_delete = (F.col("op") == "delete") & F.col("_matched") & (F.col("seq") == F.col("_del_seq"))
    accepted_update = (F.col("op") == "update") & F.col("_matched") & alive & valid_inputs
    # Snapshot, rejects and audit all follow from the resolved changes, which are therefore kept.
    checkpoint_root(snapshot.sparkSession)
    targets = targets.withColumns({"_accepted": accepted_delete | accepted_update, "_alive": alive}).checkpoint()
    first_del = targets.filter((F.col("op") == "delete") & F.col("_accepted")).select("record_id")

    last_upd = (targets.filter((F.col("op") == "update") & F.col("_accepted")).groupBy("record_id")
                .agg(F.max_by(F.struct(*RECORD_INPUTS), F.col("seq")).alias("_u")))
    deleted = first_del.select(F.col("record_id").alias("id"))

    touched_existing = last_upd.select(F.col("record_id").alias("id")).unionByName(deleted)
    untouched = snapshot.join(touched_existing, "id", "left_anti")
    raw_cols = ["id", "user_id", *RECORD_INPUTS]
    updated_existing = (named.join(deleted, "id", "left_anti")
                        .join(last_upd.withColumnRenamed("record_id", "id"), "id", "inner")
                        .select("id", "user_id", *[F.col(f"_u.{c}").alias(c) for c in RECORD_INPUTS]))
    inserted = (ins.select(F.col("new_id").alias("id"), "user_id", *RECORD_INPUTS)
                .join(deleted, "id", "left_anti")
                .join(last_upd.withColumnRenamed("record_id", "id"), "id", "left")
                .select("id", "user_id", *[F.when(F.col("_u").isNotNull(), F.col(f"_u.{c}")).otherwise(F.col(c)).alias(c)
                                           for c in RECORD_INPUTS]))
    recomputed = R.enrich(R.normalise_accepted(updated_existing.unionByName(inserted).select(*raw_cols)))
    final = untouched.select(*R.ACCEPTED_COLUMNS).unionByName(recomputed.select(*R.ACCEPTED_COLUMNS))

    reason = (F.when(~op_ok | F.col("op").isNull(), "unknown_op")
              .when(F.col("op") == "insert", F.when(~valid_inputs, "invalid_inputs"))
              .when(~F.col("_matched"), "no_matching_record")
              .when((F.col("op") == "delete") & ~F.col("_accepted"), "already_deleted")
              .when((F.col("op") == "update") & ~F.col("_alive"), "already_deleted")
              .when((F.col("op") == "update") & ~valid_inputs, "invalid_inputs"))
    bad_ops = ch.filter(~F.coalesce(op_ok, F.lit(False))).select(
        "seq", "op", "record_id", "user_id", F.lit("unknown_op").alias("reason"))
    bad_ins = ch.filter((F.col("op") == "insert") & ~valid_inputs).select(
        "seq", "op", "record_id", "user_id", F.lit("invalid_inputs").alias("reason"))
    bad_tgt = targets.filter(~F.col("_accepted")).select("seq", "op", "record_id", "user_id", reason.alias("reason"))
    rejected = bad_ops.unionByName(bad_ins).unionByName(bad_tgt)

    audit = ins.select("seq", "user_id", F.lit("create_record").alias("action"),
                       F.concat(F.lit("record#"), F.col("new_id").cast("string")).alias("detail"),
                       F.col("changed_at").alias("created_at")).unionByName(
        targets.filter(F.col("_accepted")).select(
            "seq", "user_id",
            F.when(F.col("op") == "update", "update_record").otherwise("delete_record").alias("action"),
            F.concat(F.lit("record#"), F.col("record_id").cast("string")).alias("detail"),
            F.col("changed_at").alias("created_at")))
    return {"snapshot": final, "rejected": rejected, "audit": audit}


def register_members(users: DataFrame, requests: DataFrame, min_len: int = 2, max_len: int = 30) -> dict[str, DataFrame]:
    """Apply signup requests in seq order as an upsert on exact username."""
    from pyspark.sql import Window
    sign = requests.filter(F.col("kind") == "signup")
    ok_name = F.col("username").isNotNull() & F.length("username").between(min_len, max_len)
    valid = sign.filter(ok_name)
    w = Window.partitionBy("username").orderBy("seq")
    valid = valid.withColumn("_first", F.row_number().over(w) == 1)
    state = users.select(F.col("username"), F.col("status").alias("_status"), F.col("id").alias("_uid"))
    v = valid.join(state, "username", "left")
    add = v.filter(F.col("_first") & F.col("_uid").isNull())
    react = v.filter(F.col("_first") & F.col("_uid").isNotNull() & (F.col("_status") != "active"))
    rejected = sign.filter(~ok_name).select("seq", "username", F.lit("bad_username").alias("reason")).unionByName(
        v.filter(~(F.col("_first") & (F.col("_uid").isNull() | (F.col("_status") != "active")))).select(
            "seq", "username", F.lit("username_taken").alias("reason")))
    empty_start = users.limit(1).count() == 0
    base_id = _max_id(users)
    add = global_rank(add, ["seq"], "_r").withColumn("id", F.col("_r") + F.lit(base_id))
    role = F.when(F.lit(empty_start) & (F.col("_r") == 1), "superadmin").otherwise("user")
    new_rows = add.select("id", "username", role.alias("role"), F.lit("active").alias("status"),
                          F.col("requested_at").alias("created_at"), "name",
                          F.lit(None).cast("bigint").alias("person_id"), F.lit(None).cast("int").alias("age"),
                          F.lit(None).cast("string").alias("sex"), F.lit(None).cast("boolean").alias("smoker"))
    reactivated = react.select(F.col("_uid").alias("id"), F.lit(True).alias("_react"))
    kept = users.join(reactivated, "id", "left").withColumn(
        "status", F.when(F.col("_react"), F.lit("active")).otherwise(F.col("status"))).drop("_react")
    snapshot = kept.select(*users.columns).unionByName(new_rows.select(*users.columns))
    audit = add.select("seq", F.col("id").alias("user_id"), "username", F.lit("signup").alias("action"),
                       F.concat(F.lit("role="), role).alias("detail"),
                       F.col("requested_at").alias("created_at")).unionByName(
        react.select("seq", F.col("_uid").alias("user_id"), "username", F.lit("reactivate").alias("action"),
                     F.lit("status=active").alias("detail"),
                     F.col("requested_at").alias("created_at")))
    return {"snapshot": snapshot, "rejected": rejected, "audit": audit}


def audit_rows(users: DataFrame, logs: DataFrame, record_audit: DataFrame, member_audits: list[DataFrame]) -> DataFrame:
    """Audit rows of accepted changes in the log's layout, with ids above those of ``logs`` that rise with ``seq``."""
    names = users.select(F.col("id").alias("user_id"), "username").dropDuplicates(["user_id"])
    rows = record_audit.join(names, "user_id", "left").withColumn("source", F.lit("record_changes"))
    for audit in member_audits:
        rows = rows.unionByName(audit.withColumn("source", F.lit("member_requests")))
    ranked = global_rank(rows, ["source", "seq"], "_r")
    return ranked.select((F.col("_r") + F.lit(_max_id(logs))).alias("id"), "source", "seq", "user_id", "username",
                         "action", "detail", "created_at")


# Phrases for generated checkup memos, one per habit implied by a visit's deviation.
HABIT_PHRASES = {"diet": "야식으로 라면을 먹음", "alcohol": "회식에서 술자리가 길어짐", "stress": "업무 스트레스가 많았음"}


def cohort_persons(panel: DataFrame, n: int | None = None, seed: int = 42) -> DataFrame:
    """Chosen persons with their member rank by ascending person_id (1-based)."""
    from vitalframe.operators.sampling import sample_person_ids
    ids = panel.select("person_id").distinct() if n is None else sample_person_ids(panel, n, seed)
    return global_rank(ids, ["person_id"], "member_rank")


def load_cohort_members(panel: DataFrame, n: int | None = None, seed: int = 42) -> DataFrame:
    """Member accounts for the chosen persons, plus one administrator (id 1)."""
    persons = cohort_persons(panel, n, seed)
    first = panel.join(persons, "person_id", "inner").groupBy("person_id", "member_rank").agg(
        F.min_by(F.struct("age", "sex", "smoker"), "quarter").alias("_f"))
    members = first.select(
        (F.col("member_rank") + 1).alias("id"), F.format_string("patient%04d", F.col("member_rank")).alias("username"),
        F.lit("user").alias("role"), F.lit("active").alias("status"),
        F.format_string("회원%d", F.col("person_id")).alias("name"), "person_id",
        F.col("_f.age").cast("int").alias("age"), F.col("_f.sex").alias("sex"), F.col("_f.smoker").alias("smoker"))
    spark = panel.sparkSession
    admin = spark.createDataFrame([(1, "admin", "superadmin", "active", "관리자", None, None, None, None)],
                                  members.schema)
    return admin.unionByName(members)


def load_cohort_checkups(panel: DataFrame, n: int | None = None, seed: int = 42) -> DataFrame:
    """Quarterly checkup rows of the chosen persons with dates, rounded metrics, grade and memo."""
    from pyspark.sql import Window

    from vitalframe.functions.rounding import round_half_even, round_to_int
    from vitalframe.operators.features import baseline_deviation
    persons = cohort_persons(panel, n, seed)
    rows = panel.join(persons, "person_id", "inner")
    rows = baseline_deviation(rows, tuple(rows.columns))
    w_order = Window.partitionBy("person_id", "quarter").orderBy("fbs", "systolic", "bmi")
    rows = rows.withColumn("_k", F.row_number().over(w_order))
    groups = rows.groupBy("person_id", "quarter").agg(F.count(F.lit(1)).cast("bigint").alias("_c"))
    offs = cumulative_sums(groups, ["person_id", "quarter"], ["_c"])
    rows = rows.join(offs.select("person_id", "quarter", "cum__c", "_c"), ["person_id", "quarter"])
    memo = F.coalesce(F.create_map(*[x for k, v in HABIT_PHRASES.items() for x in (F.lit(k), F.lit(v))])[F.col("habit")],
                      F.lit(""))
    ints = ["systolic", "diastolic", "fbs", "total_chol", "triglyceride", "hdl", "ldl", "ast", "alt", "ggt"]
    return rows.select(
        (F.col("cum__c") - F.col("_c") + F.col("_k")).alias("id"), (F.col("member_rank") + 1).alias("user_id"),
        "person_id", "quarter", F.date_add(F.lit("2021-01-15").cast("date"), F.col("quarter") * 91).alias("date"),
        round_half_even("bmi", 1).alias("bmi"), round_half_even("waist", 1).alias("waist"),
        *[round_to_int(c).alias(c) for c in ints[:7]], round_half_even("hemoglobin", 1).alias("hemoglobin"),
        *[round_to_int(c).alias(c) for c in ints[7:]], round_half_even("creatinine", 2).alias("creatinine"),
        F.col("grade").cast("int").alias("grade"), memo.alias("memo"))
