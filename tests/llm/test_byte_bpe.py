"""Byte-level BPE against the tiktoken library."""

import hashlib
import os
import random

import numpy as np
import tiktoken

from vitalframe.llm import byte_bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def library():
    with open(PATH, "rb") as file:
        ranks = byte_bpe.read_ranks(file.read())
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), byte_bpe.Encoder(ranks)


def texts(n):
    rng = random.Random(1)
    parts = ["'", "s", "t", "re", "ve", "ll", "d", "m", "r", " ", "  ", "\n", "\t", "a", "é", "1", "٣", ".", "!",
             "\xa0", "中", "'S", "\x1c", "🙂", "-", "\r\n"]
    own = ["".join(rng.choice(parts) for _ in range(rng.randrange(40))) for _ in range(n)]
    return [*own, "", "a" * 5000, "#" * 3000, " " * 1000, "\n"]


def test_equals_the_library(monkeypatch):
    other, own = library()
    rows = texts(20000)
    want = [other.encode_ordinary(t) for t in rows]
    assert [np.frombuffer(x, "<u4").tolist() for x in own.encode(rows)] == want
    monkeypatch.setattr(byte_bpe, "STRETCH", 50)  # long texts in stretches
    monkeypatch.setattr(byte_bpe, "CACHED_PIECES", 100)
    long = ["".join(rows[i:i + 40]) for i in range(0, 4000, 40)]
    assert [np.frombuffer(x, "<u4").tolist() for x in own.encode(long)] == [other.encode_ordinary(t) for t in long]


def test_round_trip_of_rows(spark):
    rows = [(i, t, "x") for i, t in enumerate([None, *texts(300)])] + [(3, "again", "x"), (None, "no id", "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    other, _ = library()
    want = []
    for i, t, _ in rows:
        ids = np.array(other.encode_ordinary(t or ""), "<u4")
        want.append((i, len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256((t or "").encode()).hexdigest()))
    assert sorted(map(tuple, byte_bpe.round_trip(df, PATH).collect()), key=str) == sorted(want, key=str)
    assert byte_bpe.round_trip(df.limit(0), PATH).count() == 0


def test_a_run_of_tokens_decodes_alone():
    _, own = library()
    text = "Some words, écrits ici; 123 more."
    ids = np.frombuffer(own.encode([text])[0], "<u4")
    ends = own.token_ends(ids)
    assert own.decode(ids[3:7], ends[3:7]) == text.encode()[ends[2]:ends[6]]
