"""Distributed global ordering: exact ranks and quantiles without a single-task sort.

A plain ``row_number()`` over an unpartitioned window pulls every row into one
task.  Here the data is range-partitioned and sorted in parallel; each row's
position inside its partition comes from ``monotonically_increasing_id`` (whose
low 33 bits are the in-partition row index) and a tiny per-partition count
table, broadcast back, turns local positions into global ranks.  The positioned
rows are checkpointed to the shared checkpoint folder first, so both uses see the
same layout and a lost executor cannot re-derive different positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalframe.session import checkpoint_root


def global_rank(df: DataFrame, order_cols: list, rank_col: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add a 1-based ``rank_col`` following ``order_cols`` (which must form a total order)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    local = (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
             .withColumn("_pid", F.spark_partition_id())
             .withColumn("_local", F.monotonically_increasing_id() - (F.col("_pid").cast("bigint") * (1 << 33))))
    # Partition ids and in-partition positions depend on the physical layout, which may differ between
    # two evaluations (adaptive coalescing, shuffle fetch order).  Materialise them once in the shared
    # checkpoint folder so the per-partition counts and the ranked rows come from the same data.
    checkpoint_root(spark)
    local = local.checkpoint(eager=True)
    counts = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.withColumn(
        "_off", F.coalesce(F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                           F.lit(0))).select("_pid", "_off")
    return (local.join(F.broadcast(offsets), "_pid")
            .withColumn(rank_col, F.col("_off") + F.col("_local") + 1)
            .drop("_pid", "_local", "_off"))


def exact_quantiles(df: DataFrame, value_col: str, probs: list[float], group_cols: list[str] | None = None
                    ) -> DataFrame:
    """Linearly interpolated quantiles (position p x (N - 1)) of ``value_col`` per group.

    Returns one row per group and probability: ``group_cols..., prob, quantile``.  Equal values are counted before
    anything is ordered, so only distinct values are sorted and a value that most rows share costs one row.  Without
    groups, a frame without values gives null quantiles.
    """
    group_cols = group_cols or []
    vals = df.filter(F.col(value_col).isNotNull() & ~F.isnan(F.col(value_col).cast("double")))
    counted = vals.select(*group_cols, F.col(value_col).cast("double").alias("_v")).groupBy(*group_cols, "_v").agg(
        F.count(F.lit(1)).alias("_c"))
    # A struct of the group columns is equal to another one with nulls in the same places.
    key = F.struct(*group_cols) if group_cols else F.lit(1)
    summed = cumulative_sums(counted, [*group_cols, "_v"], ["_c"]).withColumn("_g", key)
    bounds = summed.groupBy("_g").agg(F.min(F.col("cum__c") - F.col("_c")).alias("_before"), F.sum("_c").alias("_n"))
    placed = summed.join(bounds, "_g").withColumn("_upto", F.col("cum__c") - F.col("_before"))

    def at(position):
        return F.min(F.when(F.col("_upto") > position, F.col("_v")))

    points = []
    for p in probs:
        position = F.lit(float(p)) * (F.col("_n") - 1)
        points.append(F.struct(F.lit(float(p)).alias("prob"), at(F.floor(position)).alias("lo"),
                               at(F.ceil(position)).alias("hi"), F.max(position - F.floor(position)).alias("part")))
    found = placed.groupBy(*group_cols).agg(F.array(*points).alias("_q")).select(*group_cols, F.explode("_q").alias("_q"))
    return found.select(*group_cols, "_q.prob", (F.col("_q.lo") + (F.col("_q.hi") - F.col("_q.lo")) * F.col("_q.part"))
                        .alias("quantile"))


def rank_within(df: DataFrame, group_cols: list[str], order_cols: list, rank_col: str = "rank") -> DataFrame:
    """1-based rank inside each group, computed from one distributed global sort.

    Unlike ``row_number().over(partitionBy(group))`` this never puts a whole
    group into one task, so a group holding a large share of rows is safe.
    ``group_cols + order_cols`` must form a total order.
    """
    ranked = global_rank(df, [*group_cols, *order_cols], "_g")
    if not group_cols:
        return ranked.withColumnRenamed("_g", rank_col)
    starts = ranked.groupBy(*group_cols).agg(F.min("_g").alias("_s"))
    return (ranked.join(starts, group_cols)
            .withColumn(rank_col, (F.col("_g") - F.col("_s") + 1).cast("int")).drop("_g", "_s"))


def cumulative_sums(df: DataFrame, order_cols: list, sum_cols: list[str], partitions: int | None = None) -> DataFrame:
    """Running totals ``cum_<c>`` of ``sum_cols`` in ``order_cols`` order over the whole frame.

    Rows are range-partitioned on the order, each range is summed in its own
    task, and a small per-range offset table (one row per partition) is
    broadcast back, so no task ever holds more than one range.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    checkpoint_root(spark)
    d = df.repartitionByRange(n, *keys).withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    tot = d.groupBy("_pid").agg(*[F.sum(c).alias(f"_t_{c}") for c in sum_cols])
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offs = tot.select("_pid", *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}")
                                for c in sum_cols])
    w = Window.partitionBy("_pid").orderBy(*keys).rowsBetween(Window.unboundedPreceding, 0)
    out = d.join(F.broadcast(offs), "_pid")
    return out.withColumns({f"cum_{c}": F.sum(c).over(w) + F.col(f"_o_{c}") for c in sum_cols}).drop(
        "_pid", *[f"_o_{c}" for c in sum_cols])
