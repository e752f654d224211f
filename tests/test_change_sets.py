"""Change-set jobs against straightforward sequential replays written in plain Python."""

import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from vitalframe.operators import maintain, member_changes, records
from vitalframe.operators.member_changes import apply_member_changes
from vitalframe.sources.tables import read_table

INPUTS = ["date", "weight", "height", "systolic", "diastolic", "blood_sugar", "steps", "sleep_hours", "memo"]
RANGES = {"weight": (2, 400), "height": (30, 250), "systolic": (50, 300), "diastolic": (30, 200),
          "blood_sugar": (20, 800), "steps": (0, 200000), "sleep_hours": (0, 24)}


def _valid(r):
    d = r["date"]
    if d is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", d):
        return False
    try:
        dt.date.fromisoformat(d)
    except ValueError:
        return False
    for k, (lo, hi) in RANGES.items():
        v = r[k]
        if v is None:
            if k in ("steps", "sleep_hours"):
                continue
            return False
        if not (lo <= v <= hi):
            return False
    return r["memo"] is None or len(r["memo"]) <= 500


def _norm(r):
    return (r["date"] if isinstance(r["date"], str) else r["date"].isoformat(), r["weight"], r["height"],
            r["systolic"], r["diastolic"], r["blood_sugar"], r["steps"] if r["steps"] is not None else 0,
            r["sleep_hours"] if r["sleep_hours"] is not None else 0.0, r["memo"] if r["memo"] is not None else "")


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_record_changes_match_replay(spark, sf001, odd_dir, which):
    base = sf001 if which == "sf0.01" else odd_dir
    snap = records.ingest(read_table(spark, base, "records"))
    changes = read_table(spark, base, "record_changes")
    out = maintain.apply_record_changes(snap, changes)
    got = {r["id"]: (r["user_id"], _norm(r.asDict())) for r in out["snapshot"].collect()}

    state = {r["id"]: (r["user_id"], _norm(r.asDict())) for r in snap.collect()}
    base_id = max(state) if state else 0
    seen = {}
    for c in changes.collect():
        seen.setdefault(c["seq"], c.asDict())
    n_accepted = 0
    for seq in sorted(seen):
        c = seen[seq]
        if c["op"] == "insert":
            if _valid(c):
                state[base_id + seq] = (c["user_id"], _norm(c))
                n_accepted += 1
        elif c["op"] in ("update", "delete"):
            cur = state.get(c["record_id"])
            if cur is None or cur[0] != c["user_id"]:
                continue
            if c["op"] == "delete":
                del state[c["record_id"]]
                n_accepted += 1
            elif _valid(c):
                state[c["record_id"]] = (cur[0], _norm(c))
                n_accepted += 1
    assert got == state
    assert out["audit"].count() == n_accepted
    assert out["rejected"].count() == len(seen) - n_accepted


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_signups_match_replay(spark, sf001, odd_dir, which):
    base = sf001 if which == "sf0.01" else odd_dir
    users, reqs = read_table(spark, base, "users"), read_table(spark, base, "member_requests")
    got = {r["username"]: (r["id"], r["status"], r["role"]) for r in
           maintain.register_members(users, reqs)["snapshot"].collect()}
    state = {r["username"]: [r["id"], r["status"], r["role"]] for r in users.collect()}
    next_id = max((v[0] for v in state.values()), default=0)
    for r in sorted(reqs.filter(F.col("kind") == "signup").collect(), key=lambda x: x["seq"]):
        u = r["username"]
        if u is None or not (2 <= len(u) <= 30):
            continue
        if u in state:
            if state[u][1] != "active":
                state[u][1] = "active"
            continue
        next_id += 1
        state[u] = [next_id, "active", "superadmin" if not state else "user"]
    assert got == {k: tuple(v) for k, v in state.items()}


def _replay_members(users, reqs):
    st = {r["id"]: {"status": r["status"], "role": r["role"]} for r in users}
    for r in sorted(reqs, key=lambda x: x["seq"]):
        kind, a, t, v = r["kind"], r["actor_id"], r["target_id"], r["value"]
        if kind not in ("set_status", "set_role", "withdraw"):
            continue
        need = ("admin", "superadmin") if kind == "set_status" else ("superadmin",)
        if a not in st or st[a]["status"] != "active" or st[a]["role"] not in need or t not in st:
            continue
        supers = [s for s in st.values() if s["role"] == "superadmin"]
        active_supers = [s for s in supers if s["status"] == "active"]
        if kind == "set_status":
            if v not in ("active", "dormant", "withdrawn") or (a == t and v != "active"):
                continue
            if st[t]["role"] == "superadmin" and st[t]["status"] == "active" and v != "active" \
                    and len(active_supers) == 1:
                continue
            st[t]["status"] = v
        elif kind == "set_role":
            if v not in ("user", "admin", "superadmin") or (a == t and v != "superadmin"):
                continue
            if st[t]["role"] == "superadmin" and v != "superadmin" and len(supers) == 1:
                continue
            st[t]["role"] = v
        else:
            if a == t or (st[t]["role"] == "superadmin" and len(supers) == 1):
                continue
            st[t]["status"] = "withdrawn"
    return {k: (v["status"], v["role"]) for k, v in st.items()}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_member_changes_match_replay(spark, sf001, odd_dir, which):
    base = sf001 if which == "sf0.01" else odd_dir
    users, reqs = read_table(spark, base, "users"), read_table(spark, base, "member_requests")
    got = {r["id"]: (r["status"], r["role"]) for r in apply_member_changes(users, reqs)["snapshot"].collect()}
    assert got == _replay_members(users.collect(), reqs.collect())


def test_member_changes_guards(spark):
    # Made-up accounts and requests for the guard rules.
    users = spark.createDataFrame(
        [(1, "root", "superadmin", "active"), (2, "ops", "admin", "active"), (3, "kim", "user", "active")],
        "id bigint, username string, role string, status string")
    reqs = spark.createDataFrame([
        (1, "set_status", 1, 1, "dormant"),     # self-deactivation
        (2, "set_role", 1, 1, "admin"),         # self-demotion
        (3, "withdraw", 2, 3, None),            # admin may not withdraw
        (4, "set_role", 1, 2, "superadmin"),    # promote ops
        (5, "set_status", 2, 1, "dormant"),     # root may now leave active: ops is another active superadmin
        (6, "set_status", 3, 2, "dormant"),     # plain user may not act
        (7, "set_status", 2, 3, "frozen"),      # unknown value
    ], "seq bigint, kind string, actor_id bigint, target_id bigint, value string")
    reqs = reqs.withColumn("requested_at", F.lit(None).cast("timestamp_ntz"))
    out = apply_member_changes(users, reqs)
    snap = {r["id"]: (r["status"], r["role"]) for r in out["snapshot"].collect()}
    assert snap == {1: ("dormant", "superadmin"), 2: ("active", "superadmin"), 3: ("active", "user")}
    reasons = {r["seq"]: r["reason"] for r in out["rejected"].collect()}
    assert reasons == {1: "self_change", 2: "self_change", 3: "actor_not_authorized", 6: "actor_not_authorized",
                       7: "bad_value"}


def test_member_changes_settle_long_chains(spark, monkeypatch):
    # Made-up accounts that promote, demote and suspend each other at random; small blocks carry states across many.
    monkeypatch.setattr(member_changes, "BLOCK", 16)
    rng = random.Random(5)
    users = [(i, f"m{i}", "superadmin" if i < 3 else "admin" if i < 5 else "user", "active") for i in range(9)]
    values = {"set_status": ["active", "dormant", "withdrawn", None], "set_role": ["user", "admin", "superadmin", "root"],
              "withdraw": [None]}
    requests = []
    for seq in range(240):
        kind = rng.choice(["set_status", "set_status", "set_role", "set_role", "set_role", "withdraw"])
        requests.append((seq, kind, rng.choice([0, 1, 2, 3, 4, 5, 6, 99, None]), rng.choice([0, 1, 2, 3, 4, 5, 6, 7, 8, 99, None]),
                         rng.choice(values[kind])))
    users = spark.createDataFrame(users, "id bigint, username string, role string, status string")
    requests = spark.createDataFrame(requests, "seq bigint, kind string, actor_id bigint, target_id bigint, value string")
    requests = requests.withColumn("requested_at", F.lit(None).cast("timestamp_ntz"))
    out = apply_member_changes(users, requests.union(requests.limit(5)))
    got = {r["id"]: (r["status"], r["role"]) for r in out["snapshot"].collect()}
    assert got == _replay_members(users.collect(), requests.collect())
    assert out["audit"].count() + out["rejected"].count() == 240
