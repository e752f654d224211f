"""Structured Streaming ingest of daily record submissions.

Each micro-batch is validated and enriched exactly like the batch ingest (the
operators are per-row projections).  ``foreachBatch`` writes every batch into
its own ``batch=<id>`` folder in overwrite mode, so a batch replayed after a
restart replaces its earlier partial output instead of duplicating it; the
checkpoint records which files were consumed, so nothing is lost either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitalframe.operators import records as R
from vitalframe.sources.schemas import RECORDS


def start_record_ingest(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                        file_glob: str | None = None, max_files_per_trigger: int | None = None,
                        available_now: bool = True):
    """Start the stream; returns the ``StreamingQuery``."""
    reader = spark.readStream.schema(RECORDS)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.parquet(source_dir)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        R.write_checked(batch, f"{out_dir}/submissions/batch={batch_id}")

    writer = raw.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    """The records table written by the stream."""
    return R.read_checked(spark, f"{out_dir}/submissions")
