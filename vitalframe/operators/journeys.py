"""Members over time and beside their peers: home pressure, retention, habit trends and percentiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalframe.functions.rounding import round_half_even
from vitalframe.functions.tags import CHECKUP_TAGS, tag_memo
from vitalframe.operators.insights import PAIRS, TAG_METRICS
from vitalframe.operators.members import latest_checkup
from vitalframe.operators.records import parsed_date
from vitalframe.sources.schemas import METRICS

#: Screening files write this waist for a missing one.
MISSING_WAIST = 999
OLDEST_AGE_CODE = 18


def _high(systolic: Column, diastolic: Column) -> Column:
    return (systolic >= 140) | (diastolic >= 90)


def home_clinic_pressure(checkups: DataFrame, records: DataFrame, days: int = 30) -> DataFrame:
    """Each checkup's pressure beside the mean of the member's home readings in the ``days`` before it.

    Readings are summed per member and day, and a window over a member's days adds up those before each checkup, so a
    member with very many readings or checkups costs no more than their days.
    """
    visits = checkups.filter(F.col("systolic").isNotNull() & F.col("diastolic").isNotNull()).select(
        "id", "user_id", "systolic", "diastolic", parsed_date(F.col("date")).alias("_day"))
    sums = {"_n": F.count_if(~F.col("_visit")), "_s": F.sum("systolic"), "_d": F.sum("diastolic")}
    seen = visits.filter(F.col("user_id").isNotNull() & F.col("_day").isNotNull()).select(
        "user_id", "_day", F.lit(True).alias("_visit"), *[F.lit(None).cast("int").alias(c) for c in ("systolic", "diastolic")])
    readings = records.select("user_id", F.col("date").alias("_day"), F.lit(False), "systolic", "diastolic")
    daily = seen.union(readings).groupBy("user_id", "_day").agg(
        F.max("_visit").alias("_visit"), *[s.alias(c) for c, s in sums.items()])
    before = Window.partitionBy("user_id").orderBy(F.unix_date("_day")).rangeBetween(-days, -1)
    home = daily.withColumns({c: F.sum(c).over(before) for c in sums}).filter(F.col("_visit") & (F.col("_n") > 0)).select(
        "user_id", "_day", F.col("_n").alias("home_n"), (F.col("_s") / F.col("_n")).alias("home_systolic"),
        (F.col("_d") / F.col("_n")).alias("home_diastolic"))
    clinic = _high(F.col("systolic"), F.col("diastolic"))
    at_home = _high(F.col("home_systolic"), F.col("home_diastolic"))
    pattern = (F.when(F.col("home_n").isNull(), None).when(clinic & at_home, "sustained").when(clinic, "white_coat")
               .when(at_home, "masked").otherwise("normal"))
    return visits.join(home, ["user_id", "_day"], "left").select(
        "id", "user_id", F.coalesce("home_n", F.lit(0)).cast("bigint").alias("home_n"), "home_systolic",
        "home_diastolic", (F.col("systolic") - F.col("home_systolic")).alias("systolic_gap"), pattern.alias("pattern"))


def member_retention(users: DataFrame, records: DataFrame, logs: DataFrame) -> DataFrame:
    """Share of each month's new members who log in or record something in that and every later month."""
    month = F.date_format
    joined = users.filter(F.col("created_at").isNotNull()).select(
        F.col("id").alias("user_id"), month("created_at", "yyyy-MM").alias("cohort")).distinct()
    logins = logs.filter((F.col("action") == "login") & F.col("created_at").isNotNull())
    seen = logins.select("user_id", month("created_at", "yyyy-MM").alias("month")).union(
        records.select("user_id", month("date", "yyyy-MM"))).distinct()
    active = joined.join(seen, "user_id").groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("active"))
    # Calendar months are few: one row holds them all and every cohort unfolds it.
    months = active.agg(F.collect_set("month").alias("_months"), F.lit(1).alias("_k"))
    sizes = joined.groupBy("cohort").agg(F.count(F.lit(1)).alias("members"), F.lit(1).alias("_k"))
    grid = sizes.join(months, "_k").select("cohort", "members", F.explode("_months").alias("month")).filter(
        F.col("month") >= F.col("cohort"))

    def number(c):
        return F.substring(c, 1, 4).cast("int") * 12 + F.substring(c, 6, 2).cast("int")

    counted = grid.join(active, ["cohort", "month"], "left").withColumn("active", F.coalesce("active", F.lit(0)))
    return counted.select("cohort", "month", (number("month") - number("cohort")).alias("month_no"), "members",
                          F.col("active").cast("bigint"), (F.col("active") * 100.0 / F.col("members")).alias("pct"))


def member_habit_trend(checkups: DataFrame) -> DataFrame:
    """Per member, habit and related metric: each quarter's share of checkups with the habit, and the metric's mean.

    Checkups without a quarter are left out.
    """
    tags, metrics = [t for t, _ in TAG_METRICS], sorted({m for _, m in PAIRS})
    quarters = checkups.filter(F.col("quarter").isNotNull()).withColumn("_tag", tag_memo("memo", CHECKUP_TAGS)).groupBy(
        "user_id", "quarter").agg(
        F.count(F.lit(1)).alias("checkups"), *[F.count_if(F.col("_tag") == t).alias(f"_n_{t}") for t in tags],
        *[F.avg(F.nanvl(F.col(m).cast("double"), F.lit(None).cast("double"))).alias(f"_m_{m}") for m in metrics])
    member = Window.partitionBy("user_id")
    order = member.orderBy("quarter")
    quarters = quarters.withColumns(
        {f"_any_{t}": F.sum(f"_n_{t}").over(member) for t in tags}
        | {f"_was_{t}": F.lag(F.col(f"_n_{t}") / F.col("checkups")).over(order) for t in tags}
        | {f"_next_{m}": F.lead(f"_m_{m}").over(order) for m in metrics})
    entries = [F.struct(
        F.lit(t).alias("tag"), F.lit(m).alias("metric"), F.col(f"_n_{t}").alias("tagged"), F.col(f"_any_{t}").alias("any"),
        (F.col(f"_n_{t}") / F.col("checkups")).alias("share"), F.col(f"_m_{m}").alias("metric_mean"),
        (F.col(f"_n_{t}") / F.col("checkups") - F.col(f"_was_{t}")).alias("share_change"),
        (F.col(f"_next_{m}") - F.col(f"_m_{m}")).alias("next_metric_change")) for t, m in PAIRS]
    return quarters.select("user_id", "quarter", "checkups", F.explode(F.array(*entries)).alias("_e")).filter(
        "_e.any > 0").select("user_id", "_e.tag", "_e.metric", "quarter", "checkups", "_e.tagged", "_e.share",
                             "_e.metric_mean", "_e.share_change", "_e.next_metric_change")


def _metric_values(df: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, metric, value, place``: present metrics in long form; ``place`` is the value to one decimal."""
    entries = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                                  for m in METRICS]))
    long = df.select(*keys, entries.alias("_v")).select(*keys, "_v.*")
    return long.filter(F.col("value").isNotNull() & ~F.isnan("value")).withColumn("place", round_half_even("value", 1))


def member_peer_standing(users: DataFrame, checkups: DataFrame, screening: DataFrame) -> DataFrame:
    """Percentile of each active member's latest values among screened people of the same sex and five-year age band.

    People are first counted per value to one decimal, so a group's ranking handles distinct values only.
    """
    group = ["sex_code", "age_code", "metric"]
    height = F.col("height").cast("double") / 100
    people = screening.withColumns({
        "bmi": F.when(height != 0, F.col("weight").cast("double") / (height * height)),
        "waist": F.when(F.col("waist") != MISSING_WAIST, F.col("waist"))})
    people = _metric_values(people.select(F.col("sex_code").cast("int"), F.col("age_code").cast("int"), *METRICS),
                            ["sex_code", "age_code"]).groupBy(*group, "place").agg(F.count(F.lit(1)).alias("_c"))
    profile = users.filter(F.col("sex").isin("M", "F") & F.col("age").isNotNull()).select(
        F.col("id").alias("user_id"), F.when(F.col("sex") == "M", 1).otherwise(2).alias("sex_code"),
        F.least(F.floor(F.col("age") / 5) + 1, F.lit(OLDEST_AGE_CODE)).cast("int").alias("age_code"))
    own = _metric_values(latest_checkup(checkups, users).join(profile, "user_id"), ["user_id", "sex_code", "age_code"])
    # Members' values join the ranking with no weight, so that each finds how many people lie below it.
    places = people.union(own.select(*group, "place", F.lit(0).cast("bigint")).distinct()).groupBy(*group, "place").agg(
        F.sum("_c").alias("_c"))
    all_of = Window.partitionBy(*group)
    places = places.withColumns({"peers": F.sum("_c").over(all_of), "_upto": F.sum("_c").over(
        all_of.orderBy("place").rowsBetween(Window.unboundedPreceding, 0))})
    percentile = F.try_divide(100.0 * (F.col("_upto") - F.col("_c") / 2), F.col("peers"))
    return own.join(places, [*group, "place"]).select("user_id", "metric", "value", "peers",
                                                      percentile.alias("percentile"))
