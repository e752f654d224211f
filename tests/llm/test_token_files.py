"""Word tokens against the tokenizer itself, codes against the ids, and files against plain running sums."""

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from vitalframe.llm import token_files, word_tokens

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def plain(text):
    t = Tokenizer.from_file(WORDS)
    t.encode_special_tokens = True
    return t.encode(text, add_special_tokens=False).ids


def texts(n=400):
    rng = random.Random(6)
    parts = ["the", "Don't", "'S", "'ll", "''s", "é", "́", "É", "İ!", "ΟΔΟΣ", "12", "٣4", "a.b", "...", "!?'re", " ",
             " ", "\x1c", "\x85", "中文", "🙂", "<|endoftext|>", "ß", "ﬁ", "\n", "\t", "x" * 300]
    return ["".join(rng.choice(parts) + rng.choice(["", " ", "  "]) for _ in range(rng.randrange(14))) for _ in range(n)]


def test_word_tokens_equal_the_tokenizer(monkeypatch):
    monkeypatch.setattr(word_tokens, "CACHED_WORDS", 40)
    with open(WORDS, encoding="utf-8") as file:
        own = word_tokens.WordTokens(file.read())
    rows = texts()
    t = Tokenizer.from_file(WORDS)
    t.encode_special_tokens = True
    want = [e.ids for e in t.encode_batch(rows, add_special_tokens=False)]
    assert [np.frombuffer(x, "<u4").tolist() for x in own.encode(rows)] == want


def test_any_token_is_read_alone():
    rng = np.random.default_rng(1)
    for n in (0, 1, 7, 9000):
        ids = (rng.integers(0, 1 << 32, n) >> rng.choice([0, 8, 17, 25], n)).astype(np.uint32)
        codes = token_files.PackedIds(token_files.pack_ids(ids))
        assert len(codes) == n and (codes.all() == ids).all()
        assert [codes[i] for i in range(0, n, 13)] == ids[::13].tolist()


def test_files_hold_documents_in_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "ROW_TOKENS", 500)
    rows = [(1000 - i, t) for i, t in enumerate([None, "", "word " * 3000, *texts(200)])]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    token_files.write_token_files(df, str(tmp_path / "files"), WORDS, 2)
    got = sorted(map(tuple, token_files.document_index(spark, str(tmp_path / "files")).collect()))
    want, start = [], 0
    for i, t in sorted(rows):
        ids = np.array([*plain(t or ""), 2], "<u4")
        want.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert got == want
    token_files.write_token_files(df.limit(0), str(tmp_path / "none"), WORDS, 2)
    assert token_files.document_index(spark, str(tmp_path / "none")).count() == 0
