"""Structured Streaming merge of the record change feed into the records table.

Records and changes lie in buckets by record id.  Every micro-batch appends its changes to a change log (one folder per
batch id, overwritten on replay) and settles anew the buckets it touches, from their first records and all their logged
changes.  Because each id's outcome depends only on its own changes in seq order, late or out-of-order arrivals and
redelivered copies are resolved exactly as the batch merge does.  Each batch makes a new version of the table, in which
all other buckets stay the files they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from vitalframe.operators import maintain
from vitalframe.sources.schemas import RECORD_CHANGES
from vitalframe.sources.versions import VersionedTable, bucket_of

#: Records that a bucket starts with, on average.
BUCKET_ROWS = 1_000_000
FEWEST_BUCKETS = 16


def start_change_merge(spark: SparkSession, base_snapshot_path: str, source_dir: str, out_dir: str,
                       checkpoint: str, file_glob: str | None = None, max_files_per_trigger: int | None = None,
                       available_now: bool = True, buckets: int | None = None):
    """Start the merge stream over ``source_dir``; returns the ``StreamingQuery``.

    The first start copies the records at ``base_snapshot_path`` into ``buckets`` (by default as many as their number
    asks for); later ones go on with that copy.
    """
    table = VersionedTable(spark, f"{out_dir}/table")
    if not table.versions():
        base = spark.read.parquet(base_snapshot_path)
        buckets = buckets or max(FEWEST_BUCKETS, -(-base.count() // BUCKET_ROWS))
        table.write(0, {"records": base.withColumn("bucket", bucket_of(F.col("id"), buckets))}, buckets)
    buckets = table.described(0)["buckets"]
    base_id = table.read("records", 0).agg(F.max("id")).first()[0] or 0
    reader = spark.readStream.schema(RECORD_CHANGES)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    feed = reader.parquet(source_dir)
    # Changes without a record are spread by their own number.
    record = F.when(F.col("op") == "insert", F.col("seq") + F.lit(base_id)).otherwise(F.coalesce("record_id", "seq"))

    logged = StructType([*RECORD_CHANGES.fields, StructField("batch", LongType()), StructField("bucket", IntegerType())])

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if version in table.versions():
            return
        batch.withColumn("bucket", bucket_of(record, buckets)).write.mode("overwrite").partitionBy("bucket").parquet(
            f"{out_dir}/changelog/batch={batch_id}")
        log = spark.read.schema(logged).parquet(f"{out_dir}/changelog")
        touched = [r[0] for r in log.filter(F.col("batch") == batch_id).select("bucket").distinct().collect()]
        if not touched:
            return
        settled = maintain.apply_record_changes(table.read("records", 0, touched),
                                                log.filter(F.col("bucket").isin(touched)).drop("batch", "bucket"), base_id)
        table.write(version, {"records": settled["snapshot"].withColumn("bucket", bucket_of(F.col("id"), buckets)),
                              "rejected": settled["rejected"].withColumn("bucket", bucket_of(record, buckets))},
                    buckets, touched)

    writer = feed.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_merged(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest version of the records table; raises ``IndexError`` if the stream never started."""
    return VersionedTable(spark, f"{out_dir}/table").read("records")
