"""Streaming jobs equal their batch counterparts, including across a stop and restart."""

import os
import tempfile

import pyarrow.parquet as pq

from vitalframe.operators import maintain, records
from vitalframe.plans import streams
from vitalframe.sources.tables import read_table
from vitalframe.streaming import changes, ingest


def _split_files(src: str, dest: str, parts: int, reverse: bool, duplicate: bool) -> list[str]:
    table = pq.read_table(src)
    n = table.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    chunks = [table.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in range(parts)]
    if reverse:
        chunks = chunks[::-1]
    paths = []
    for i, c in enumerate(chunks):
        p = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(c, p)
        paths.append(p)
    if duplicate:
        # A redelivered copy of the first chunk, arriving last.
        p = os.path.join(dest, f"part-{parts:03d}.parquet")
        pq.write_table(chunks[0], p)
        paths.append(p)
    return paths


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_stream_ingest_restart_equals_batch(spark, sf001):
    base = sf001.replace("sf0.01", "sf0.001")
    work = tempfile.mkdtemp(prefix="vf-test-ingest-")
    src = os.path.join(work, "in")
    os.makedirs(src)
    files = _split_files(os.path.join(base, "records.parquet"), src, 3, reverse=True, duplicate=False)
    hidden = os.path.join(work, "later")
    os.makedirs(hidden)
    os.rename(files[-1], os.path.join(hidden, os.path.basename(files[-1])))
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    ingest.start_record_ingest(spark, src, out, ckpt, max_files_per_trigger=1).awaitTermination()
    os.rename(os.path.join(hidden, os.path.basename(files[-1])), files[-1])
    ingest.start_record_ingest(spark, src, out, ckpt, max_files_per_trigger=1).awaitTermination()
    expected = records.ingest(read_table(spark, base, "records"))
    assert _rows(ingest.read_ingested(spark, out)) == _rows(expected)


def test_stream_changes_out_of_order_equals_batch(spark, sf001):
    base = sf001.replace("sf0.01", "sf0.001")
    work = tempfile.mkdtemp(prefix="vf-test-changes-")
    src = os.path.join(work, "in")
    os.makedirs(src)
    files = _split_files(os.path.join(base, "record_changes.parquet"), src, 3, reverse=True, duplicate=True)
    hidden = os.path.join(work, "later")
    os.makedirs(hidden)
    for f in files[2:]:
        os.rename(f, os.path.join(hidden, os.path.basename(f)))
    snap = records.ingest(read_table(spark, base, "records"))
    snap.write.parquet(os.path.join(work, "base"))
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    changes.start_change_merge(spark, os.path.join(work, "base"), src, out, ckpt,
                               max_files_per_trigger=1).awaitTermination()
    for f in files[2:]:
        os.rename(os.path.join(hidden, os.path.basename(f)), f)
    changes.start_change_merge(spark, os.path.join(work, "base"), src, out, ckpt,
                               max_files_per_trigger=1).awaitTermination()
    expected = maintain.apply_record_changes(snap, read_table(spark, base, "record_changes"))["snapshot"]
    assert _rows(changes.read_merged(spark, out)) == _rows(expected)


def test_tables_of_several_files_are_streamed(spark, sf001, tmp_path):
    base = sf001.replace("sf0.01", "sf0.001")
    for table in ("records", "record_changes"):
        os.makedirs(tmp_path / f"{table}.parquet")
        _split_files(os.path.join(base, f"{table}.parquet"), str(tmp_path / f"{table}.parquet"), 3, False, False)
    accepted = records.ingest(read_table(spark, base, "records"))
    assert _rows(streams.stream_ingest_records(spark, str(tmp_path))) == _rows(accepted)
    merged = maintain.apply_record_changes(accepted, read_table(spark, base, "record_changes"))["snapshot"]
    assert _rows(streams.stream_record_changes(spark, str(tmp_path))) == _rows(merged)
