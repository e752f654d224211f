"""Tables whose rows lie in buckets by key, so that a new version writes only the buckets it changes.

``files/v=<version>/<part>/bucket=<number>`` holds the rows that a version wrote.  ``versions/v=<version>`` says, for each
bucket of each part, which version wrote it last.  It is written after the rows, so a version counts wholly or not at all.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitalframe.session import list_children, path_exists, remove_folder


class VersionedTable:
    """One or more parts that change together; each frame written has a column ``bucket`` from :func:`bucket_of`."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path, self.own = spark, path, set()

    def versions(self) -> list[int]:
        names = list_children(self.spark, f"{self.path}/versions")
        return sorted(int(n[2:]) for n in names if path_exists(self.spark, f"{self.path}/versions/{n}/_SUCCESS"))

    def described(self, version: int) -> dict:
        """What is in a version: the number of ``buckets``, and the ``schema`` and ``files`` (bucket: version) of each part."""
        return json.loads(self.spark.read.text(f"{self.path}/versions/v={version}", wholetext=True).first()[0])

    def read(self, part: str, version: int | None = None, buckets: list[int] | None = None) -> DataFrame:
        """Rows of a version (the newest one by default), of all or only some ``buckets``."""
        found = self.described(self.versions()[-1] if version is None else version)
        schema = StructType.fromJson(found["schema"][part])
        wanted = found["files"][part] if buckets is None else {
            str(b): found["files"][part][str(b)] for b in buckets if str(b) in found["files"][part]}
        paths = [self.folder(v, part, b) for b, v in wanted.items()]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def folder(self, version: int, part: str, bucket: int | str) -> str:
        return f"{self.path}/files/v={version}/{part}/bucket={bucket}"

    def write(self, version: int, parts: dict[str, DataFrame], buckets: int, changed: list[int] | None = None) -> None:
        """Add a version in which ``parts`` replace the ``changed`` buckets (all, by default) of the newest one.

        Folders that this object wrote are removed once neither the new version, the one before nor the first needs them;
        those of earlier runs stay.
        """
        earlier = self.versions()
        before = self.described(earlier[-1]) if earlier else {"files": {}}
        now = {"buckets": buckets, "schema": {}, "files": {}}
        for part, rows in parts.items():
            rows.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(
                f"{self.path}/files/v={version}/{part}")
            kept = {} if changed is None else {
                b: v for b, v in before["files"].get(part, {}).items() if int(b) not in set(changed)}
            names = list_children(self.spark, f"{self.path}/files/v={version}/{part}")
            written = {n.split("=")[1]: version for n in names if n.startswith("bucket=")}
            self.own |= {(version, part, b) for b in written}
            now["files"][part] = kept | written
            now["schema"][part] = rows.drop("bucket").schema.jsonValue()
        self.spark.createDataFrame([(json.dumps(now),)], "description string").coalesce(1).write.mode("overwrite").text(
            f"{self.path}/versions/v={version}")
        first = earlier[0] if earlier else version
        needed = {(v, part, b) for files in (now["files"], before["files"]) for part, of in files.items() for b, v in of.items()}
        for unused in self.own - needed:
            if unused[0] != first:
                remove_folder(self.spark, self.folder(*unused))
                self.own.remove(unused)


def bucket_of(key: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
