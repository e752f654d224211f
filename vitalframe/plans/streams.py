"""Streaming jobs run to completion over the tables as they stand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitalframe.plans.records import accepted_records
from vitalframe.session import is_folder, new_work_dir
from vitalframe.streaming import changes, ingest


def arriving_files(spark: SparkSession, base_dir: str, table: str) -> tuple[str, str | None]:
    """Folder in which a stream finds the files of ``table``, and the pattern of their names if others lie there too.

    A table is one file or a folder of files.
    """
    path = f"{base_dir.rstrip('/')}/{table}.parquet"
    return (path, None) if is_folder(spark, path) else (base_dir, f"{table}.parquet")


def stream_ingest_records(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest ``records`` as a file stream; returns the table the stream wrote."""
    out = out_dir or new_work_dir(spark, "stream-ingest")
    source, names = arriving_files(spark, base_dir, "records")
    q = ingest.start_record_ingest(spark, source, out, f"{out}/_checkpoint", file_glob=names)
    q.awaitTermination()
    return ingest.read_ingested(spark, out)


def stream_record_changes(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge ``record_changes`` as a stream into the accepted records; returns the final table."""
    out = out_dir or new_work_dir(spark, "stream-changes")
    accepted_records(spark, base_dir).write.mode("overwrite").parquet(f"{out}/base")
    source, names = arriving_files(spark, base_dir, "record_changes")
    q = changes.start_change_merge(spark, f"{out}/base", source, out, f"{out}/_checkpoint", file_glob=names)
    q.awaitTermination()
    return changes.read_merged(spark, out)
