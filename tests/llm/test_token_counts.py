"""Separator scan over flat files against splitting them in memory."""

import numpy as np
import pytest

from vitalframe.llm.token_counts import document_counts


def plain(files, end):
    out, start = [], 0
    for ids in files:
        begin = 0
        for i, x in enumerate(ids):
            if x == end or i == len(ids) - 1:
                out.append((len(out), start + begin, i + 1 - begin, bool(x == end)))
                begin = i + 1
        start += len(ids)
    return out


@pytest.mark.parametrize("width", [2, 4])
def test_matches_plain_scan(spark, tmp_path, width):
    rng = np.random.default_rng(2)
    files = [rng.choice([0, 1, 2, 512, 513], n, p=[.3, .3, .05, .2, .15]) for n in (900, 1, 0, 64, 333)]
    files += [np.full(500, 7), np.full(5, 2), np.r_[np.full(300, 7), 2]]  # a document over many blocks, empty ones
    for i, ids in enumerate(files):
        (tmp_path / f"tokens-{i}.bin").write_bytes(ids.astype(f"<u{width}").tobytes())
    got = document_counts(spark, str(tmp_path), 2, width, block_bytes=64)
    assert sorted(map(tuple, got.collect())) == plain(files, 2)


def test_odd_length_is_an_error(spark, tmp_path):
    (tmp_path / "a.bin").write_bytes(b"\1\2\3")
    with pytest.raises(Exception, match="whole ids"):
        document_counts(spark, str(tmp_path), 2).collect()


def test_folder_without_tokens(spark, tmp_path):
    (tmp_path / "a.bin").write_bytes(b"")
    assert document_counts(spark, str(tmp_path), 2).collect() == []


def test_file_beyond_two_gigabytes(spark, tmp_path):
    """A sparse file: only its documents' ends are written, the rest reads as zeros."""
    ends = [5, 1_200_000_000, 1_200_000_001]
    with open(tmp_path / "a b.bin", "wb") as file:
        for at in ends:
            file.seek(2 * at)
            file.write(b"\2\0")
    got = document_counts(spark, str(tmp_path), 2, block_bytes=64 << 20)
    assert sorted(map(tuple, got.collect())) == [
        (0, 0, 6, True), (1, 6, ends[1] - 5, True), (2, ends[1] + 1, 1, True)]
