"""Admin status, role and withdrawal requests with permission and last-superadmin guards.

Requests count in ``seq`` order, each against the state that earlier ones left.  No task replays them one by one:
every round judges all of them at once, as if the decisions of the round before were right.  The first request is then
right after one round, and each later one at the latest a round after those before it, so decisions that no longer
change are those of a replay.  Rounds are as many as decisions that hang on each other, which are few.

Only requests on accounts that are privileged, or are named to become so, can bear on other requests.  Rounds cover
these; all others are judged once at the end.

States are looked up within blocks of ``BLOCK`` seq numbers, into which each account's last state is carried, so an
account that most requests name is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalframe.session import checkpoint_root

STATUSES = ("active", "dormant", "withdrawn")
ROLES = ("user", "admin", "superadmin")
ADMIN_ROLES = ("admin", "superadmin")
AUDIT_ACTIONS = {"set_status": "change_status", "set_role": "change_role", "withdraw": "withdraw_user"}
REQUEST = ("kind", "actor_id", "target_id", "value", "requested_at")
BLOCK = 1 << 16

NEW_STATUS = "CASE kind WHEN 'set_status' THEN value WHEN 'withdraw' THEN 'withdrawn' END"
NEW_ROLE = "CASE kind WHEN 'set_role' THEN value END"


def _latest(column: str) -> Column:
    return F.max_by(column, F.when(F.col(column).isNotNull(), F.col("seq"))).alias(column)


def _before(column: str, window) -> Column:
    return F.last(column, ignorenulls=True).over(window.rowsBetween(Window.unboundedPreceding, -1))


def with_states(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Requests with the state of ``actor`` and ``target`` (status, role; null if unknown) just before them.

    States follow from ``users`` and the requests marked as ``accepted``.
    """
    changed = [F.when(F.col("accepted"), F.expr(new)).alias(name)
               for new, name in ((NEW_STATUS, "status"), (NEW_ROLE, "role"))]
    unchanged = [F.lit(None).cast("string").alias(name) for name in ("status", "role")]
    request = F.struct(*REQUEST, "accepted").alias("request")
    named = requests.select("seq", F.floor(F.col("seq") / BLOCK).alias("block"), F.inline(F.array(
        F.struct(F.lit(0).alias("side"), F.col("actor_id").alias("id"), *unchanged,
                 F.when(F.lit(False), request).alias("request")),
        F.struct(F.lit(1).alias("side"), F.col("target_id").alias("id"), *changed, request))))
    blocks = named.groupBy("id", "block").agg(_latest("status"), _latest("role"))
    # A known account has a text in both places, whatever the table says.
    start = users.join(blocks.select("id").distinct(), "id", "left_semi").select(
        "id", F.lit(None).cast("bigint").alias("block"), *[F.coalesce(c, F.lit("")).alias(c) for c in ("status", "role")])
    by_block = Window.partitionBy("id").orderBy(F.col("block").asc_nulls_first())
    carried = blocks.unionByName(start).select(
        "id", "block", _before("status", by_block).alias("_status"), _before("role", by_block).alias("_role"))
    within = Window.partitionBy("id", "block").orderBy("seq", "side")
    found = named.join(carried.filter("block IS NOT NULL").withColumnsRenamed({"id": "_id", "block": "_block"}),
                       F.col("id").eqNullSafe(F.col("_id")) & (F.col("block") == F.col("_block"))).select(
        "seq", "side", "request", F.struct(F.coalesce(_before("status", within), "_status").alias("status"),
                                           F.coalesce(_before("role", within), "_role").alias("role")).alias("state"))
    return found.groupBy("seq").agg(
        F.max(F.when(F.col("side") == 0, F.col("state"))).alias("actor"),
        F.max(F.when(F.col("side") == 1, F.col("state"))).alias("target"),
        F.first("request", ignorenulls=True).alias("request")).select("seq", "request.*", "actor", "target")


def fault() -> Column:
    """Why the states of actor and target forbid a request, or null."""
    kind, value, own = F.col("kind"), F.col("value"), F.col("actor_id") == F.col("target_id")
    needed = F.when(kind == "set_status", F.col("actor.role").isin(*ADMIN_ROLES)).otherwise(
        F.col("actor.role") == "superadmin")
    known_value = F.when(kind == "set_status", value.isin(*STATUSES)).when(kind == "set_role", value.isin(*ROLES)).otherwise(
        F.lit(True))
    lowers = F.when(kind == "set_status", value != "active").when(kind == "set_role", value != "superadmin").otherwise(
        F.lit(True))
    return (F.when(F.col("actor.status").isNull(), "actor_unknown")
            .when((F.col("actor.status") != "active") | ~needed, "actor_not_authorized")
            .when(F.col("target.status").isNull(), "target_unknown")
            .when(~F.coalesce(known_value, F.lit(False)), "bad_value")
            .when(own & lowers, "self_change"))


def with_superadmins(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Requests with how many superadmins (``supers``) and active ones (``active_supers``) there were before them."""
    def counts(status: Column, role: Column) -> list[Column]:
        is_super = F.coalesce(role == "superadmin", F.lit(False))
        return [is_super.cast("long"), (is_super & F.coalesce(status == "active", F.lit(False))).cast("long")]

    names = ["supers", "active_supers"]
    status, role = F.col("target.status"), F.col("target.role")
    after = counts(F.coalesce(F.expr(NEW_STATUS), status), F.coalesce(F.expr(NEW_ROLE), role))
    moved = requests.withColumns({"block": F.floor(F.col("seq") / BLOCK)} | {
        f"_{n}": F.when(F.col("accepted"), a - b).otherwise(0) for n, a, b in zip(names, after, counts(status, role))})
    start = users.select(F.lit(None).cast("bigint").alias("block"), *[
        c.alias(f"_{n}") for n, c in zip(names, counts(F.col("status"), F.col("role")))])
    sums = moved.select("block", *[f"_{n}" for n in names]).unionByName(start).groupBy("block").agg(
        *[F.sum(f"_{n}").alias(n) for n in names])
    # One row for each block.
    earlier = Window.orderBy(F.col("block").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    carried = sums.select("block", *[F.sum(n).over(earlier).alias(n) for n in names])
    within = Window.partitionBy("block").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    return moved.join(carried, "block", "left").withColumns({
        n: F.coalesce(n, F.lit(0)) + F.coalesce(F.sum(f"_{n}").over(within), F.lit(0)) for n in names})


def last_superadmin() -> Column:
    """Whether a request would take away the only superadmin, or the only active one."""
    was = F.col("target.role") == "superadmin"
    return was & (F.when(F.col("kind") == "set_status", (F.col("target.status") == "active") & (F.col("value") != "active")
                         & (F.col("active_supers") == 1))
                  .when(F.col("kind") == "set_role", (F.col("value") != "superadmin") & (F.col("supers") == 1))
                  .otherwise(F.col("supers") == 1))


def settled(requests: DataFrame, users: DataFrame) -> DataFrame:
    """``seq, accepted, reason`` of requests that may bear on each other, after as many rounds as they need."""
    current = requests.withColumn("accepted", F.lit(False))
    while True:
        judged = with_superadmins(with_states(current, users), users).withColumn(
            "reason", F.coalesce(fault(), F.when(last_superadmin(), "last_superadmin")))
        judged = judged.select("seq", *REQUEST, F.col("accepted").alias("_was"), F.col("reason").isNull().alias("accepted"),
                               "reason").checkpoint()
        if judged.filter("accepted != _was").isEmpty():
            return judged.select("seq", "accepted", "reason")
        current = judged.drop("_was", "reason")


def apply_member_changes(users: DataFrame, requests: DataFrame) -> dict[str, DataFrame]:
    """Apply the requests; returns ``snapshot`` (all users), ``rejected`` (with reason) and ``audit``.

    Requests of other kinds are left out, and copies with the same ``seq`` count once.
    """
    checkpoint_root(users.sparkSession)
    asked = requests.filter(F.col("kind").isin(*AUDIT_ACTIONS)).select("seq", *REQUEST).dropDuplicates(["seq"])
    promoted = asked.filter((F.col("kind") == "set_role") & F.col("value").isin(*ADMIN_ROLES))
    privileged = users.filter(F.col("role").isin(*ADMIN_ROLES)).select("id").union(promoted.select("target_id")).distinct()
    mutual = asked
    for side in ("actor_id", "target_id"):
        mutual = mutual.join(privileged.withColumnRenamed("id", side), side, "left_semi")
    decided = settled(mutual, users).withColumnRenamed("reason", "_reason")

    marked = asked.join(decided, "seq", "left").withColumn("accepted", F.coalesce("accepted", F.lit(False)))
    judged = with_states(marked, users).join(decided.select("seq", "_reason"), "seq", "left").withColumn(
        "reason", F.coalesce("_reason", fault())).select("seq", *REQUEST, "reason").checkpoint()
    accepted, rejected = judged.filter("reason IS NULL"), judged.filter("reason IS NOT NULL")

    last = accepted.select(F.col("target_id").alias("id"), "seq", F.expr(NEW_STATUS).alias("_status"),
                           F.expr(NEW_ROLE).alias("_role")).groupBy("id").agg(_latest("_status"), _latest("_role"))
    snapshot = users.join(last, "id", "left").withColumns({
        c: F.coalesce(f"_{c}", c) for c in ("status", "role")}).select(*users.columns)
    actors = users.select(F.col("id").alias("user_id"), "username")
    action = F.create_map(*[F.lit(x) for pair in AUDIT_ACTIONS.items() for x in pair])[F.col("kind")]
    audit = accepted.select(
        "seq", F.col("actor_id").alias("user_id"), action.alias("action"),
        F.format_string("user#%d -> %s", "target_id", F.coalesce("value", F.lit("withdrawn"))).alias("detail"),
        F.col("requested_at").alias("created_at")).join(actors, "user_id", "left").select(
        "seq", "user_id", "username", "action", "detail", "created_at")
    return {"snapshot": snapshot, "rejected": rejected.select("seq", "kind", "actor_id", "target_id", "value", "reason"),
            "audit": audit}
