"""Bucketed table versions: few files written for few changes, and unused ones removed."""

from pyspark.sql import functions as F

from vitalframe.session import list_children
from vitalframe.sources.versions import VersionedTable, bucket_of
from vitalframe.streaming import changes


def test_versions_share_unchanged_buckets(spark, tmp_path):
    table, buckets = VersionedTable(spark, str(tmp_path)), 32

    def numbered(rows):
        return rows.withColumn("bucket", bucket_of(F.col("id"), buckets))

    table.write(0, {"rows": numbered(spark.range(1000))}, buckets)
    for version in (1, 2, 3):
        gone = [version, version + 100]
        touched = [r[0] for r in numbered(spark.createDataFrame([(g,) for g in gone], "id bigint")).select("bucket").collect()]
        rows = table.read("rows", None, touched).filter(~F.col("id").isin(gone))
        table.write(version, {"rows": numbered(rows)}, buckets, touched)
        assert len(set(table.described(version)["files"]["rows"].values())) > 1
        assert list(table.described(version)["files"]["rows"].values()).count(version) <= 2
    assert {r.id for r in table.read("rows").collect()} == set(range(1000)) - {1, 2, 3, 101, 102, 103}
    assert {r.id for r in table.read("rows", 2).collect()} == set(range(1000)) - {1, 2, 101, 102}
    assert table.read("rows", 0).count() == 1000


def test_superseded_folders_go_and_empty_tables_can_be_read(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    rows = spark.range(3).withColumn("bucket", F.lit(0))
    for version in range(4):
        table.write(version, {"rows": rows}, 1)
    assert [v for v in range(4) if list_children(spark, f"{tmp_path}/files/v={v}/rows")
            and "bucket=0" in list_children(spark, f"{tmp_path}/files/v={v}/rows")] == [0, 2, 3]
    table.write(4, {"rows": rows.limit(0)}, 1)
    assert table.read("rows").count() == 0 and table.read("rows").columns == ["id"]


def test_ten_changes_rewrite_at_most_ten_buckets(spark, sf001, tmp_path):
    from vitalframe.operators import records
    from vitalframe.sources.tables import read_table
    base = sf001.replace("sf0.01", "sf0.001")
    records.ingest(read_table(spark, base, "records")).write.parquet(f"{tmp_path}/base")
    read_table(spark, base, "record_changes").orderBy("seq").limit(10).coalesce(1).write.parquet(f"{tmp_path}/feed")
    changes.start_change_merge(spark, f"{tmp_path}/base", f"{tmp_path}/feed", f"{tmp_path}/out", f"{tmp_path}/ckpt",
                               buckets=64).awaitTermination()
    table = VersionedTable(spark, f"{tmp_path}/out/table")
    written = list(table.described(table.versions()[-1])["files"]["records"].values())
    assert 0 < sum(v > 0 for v in written) <= 10 and len(written) > 50
