"""Values and members that hold most rows, and scored frames without rows."""

from pyspark.sql import functions as F
from vitalframe.operators.ordering import exact_quantiles


def test_quantiles_of_three_values_order_three_rows(spark):
    df = spark.range(30_000).select(F.when(F.col("id") < 29_000, 0).when(F.col("id") < 29_900, 1).otherwise(2).alias("v"),
                                    F.lit(None).cast("string").alias("g"))
    got = {r.prob: r.quantile for r in exact_quantiles(df, "v", [0.5, 0.98, 1.0], ["g"]).collect()}
    assert got == {0.5: 0.0, 0.98: 1.0, 1.0: 2.0}
