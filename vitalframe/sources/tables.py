"""Reading the application and cohort tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from vitalframe.sources import schemas


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with the table's declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def nan_to_null(df: DataFrame, columns=None) -> DataFrame:
    """Treat NaN as missing: every NaN cell of a floating column becomes null."""
    cols = columns or [f.name for f in df.schema.fields if isinstance(f.dataType, (FloatType, DoubleType))]
    return df.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast(df.schema[c].dataType)) for c in cols})


def read_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """The person x quarter panel, with NaN metric cells turned into nulls."""
    return nan_to_null(read_table(spark, base_dir, "panel"))


def read_panel_path(spark: SparkSession, path: str) -> DataFrame:
    """A panel written anywhere (Parquet), read with the declared schema."""
    return nan_to_null(spark.read.schema(schemas.PANEL).parquet(path))
