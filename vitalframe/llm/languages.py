"""Languages of texts, word by word, so that texts in several languages are told apart span by span.

A word's script leaves only the languages that are written in it.  Character runs then score the word for each of those.
The best sequence of languages (Viterbi) weighs these scores against a penalty for every switch, so a few odd words do
not break a span, while a passage in another language gets its own.
"""

from __future__ import annotations

import io
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StringType, StructField, StructType

from vitalframe.llm.text_batches import slices, with_text_columns, written

#: First and last code points of scripts' letters.  All others form a script of their own.
SCRIPTS = {
    "Latin": [(0x41, 0x24F), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F), (0x1C80, 0x1C8F), (0x2DE0, 0x2DFF), (0xA640, 0xA69F)],
    "Armenian": [(0x531, 0x58F)],
    "Hebrew": [(0x590, 0x5FF)],
    "Arabic": [(0x600, 0x6FF), (0x750, 0x77F), (0x8A0, 0x8FF), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x900, 0x97F)],
    "Bengali": [(0x980, 0x9FF)],
    "Tamil": [(0xB80, 0xBFF)],
    "Telugu": [(0xC00, 0xC7F)],
    "Thai": [(0xE00, 0xE7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF)],
}
BITS = 16
LONGEST_RUN = 4
#: About how many documents of each language to learn from, chosen by a hash.
SAMPLE_ROWS = 1500
#: A language is written in a script if at least this share of its words is.
WRITTEN_SHARE = 0.01
#: Most that one word may speak against a language, and what a switch costs.
WORD_LIMIT = 6.0
SWITCH = 15.0
UNKNOWN = "und"

_MIX = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35, 0x27D4EB2F], np.uint32)


@lru_cache(1)
def script_table() -> np.ndarray:
    """Script of every code point: 0 for what is no letter, 1 for letters of other scripts, then ``SCRIPTS`` in order."""
    table = np.array([unicodedata.category(chr(c))[0] == "L" for c in range(0x110000)], np.uint8)
    for k, ranges in enumerate(SCRIPTS.values(), 2):
        for first, last in ranges:
            table[first:last + 1] *= k
    return table


class Words:
    """The words of joined texts: runs of letters, with hashed runs of one to four characters from every place on."""

    def __init__(self, texts: list[str]):
        # Two signs that are no letters keep texts apart, and leave room before the first and behind the last word.
        points = np.frombuffer("".join(f"\n\n{t.lower()}" for t in texts).encode("utf-32-le", "replace") + bytes(20),
                               "<u4")
        kinds = script_table()[points]
        edges = np.flatnonzero((kinds[1:] > 0) != (kinds[:-1] > 0)) + 1
        self.first, self.last = edges[::2], edges[1::2]
        self.scripts = kinds[self.first]
        sizes = np.fromiter((len(t.lower()) + 2 for t in texts), np.int64, len(texts))
        self.begins = np.cumsum(sizes) - sizes + 2
        self.text = np.searchsorted(self.begins, self.first, side="right") - 1
        letters = np.where(kinds > 0, points, 0).astype(np.uint32)
        # Runs start one place before the word and end at most one behind it.
        n = len(letters) - LONGEST_RUN
        hashes, inside = letters[:n] * _MIX[0], np.ones(n, bool)
        self.runs = []
        for k in range(1, LONGEST_RUN):
            hashes = hashes + np.where(inside, letters[k:n + k], 0) * _MIX[k]
            inside = inside & (letters[k:n + k] > 0)
            mixed = (hashes ^ (hashes >> np.uint32(15))) * np.uint32(0x2C1B3C6D) + np.uint32(k * 0x632BE5AB & 0xFFFFFFFF)
            self.runs.append((mixed >> np.uint32(32 - BITS)).astype(np.int32))

    def buckets(self) -> Iterator[np.ndarray]:
        """Buckets of the runs of all words, one kind of run after the other."""
        covered = np.zeros(len(self.runs[0]) + 1, np.int8)
        np.add.at(covered, self.first - 1, 1)
        np.add.at(covered, self.last, -1)
        at = np.flatnonzero(np.cumsum(covered[:-1]))
        for own in self.runs:
            yield own[at]


class LanguageModel:
    """Log-likelihood of each hashed run in each language, and the scripts that a language is written in."""

    def __init__(self, names: list[str], scores: np.ndarray, scripts: np.ndarray):
        self.names, self.scores, self.scripts = names, scores, scripts

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, names=np.array(self.names, str), scores=self.scores, scripts=self.scripts)
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> LanguageModel:
        with np.load(io.BytesIO(data)) as x:
            return cls(x["names"].tolist(), x["scores"], x["scripts"])

    def word_scores(self, words: Words) -> np.ndarray:
        """One row a word: 0 for its best language, less for others, least for those in other scripts."""
        out = np.zeros((len(words.first), len(self.names)), np.float32)
        if len(out):
            places = np.stack([words.first - 1, words.last], 1).ravel()
            for k in range(len(self.names)):
                total = sum(self.scores[k][own] for own in words.runs)
                out[:, k] = np.add.reduceat(np.append(total, np.float32(0)), places)[::2] / len(words.runs)
            possible = self.scripts[:, words.scripts].T
            possible = possible | ~possible.any(1, keepdims=True)
            out = np.where(possible, out, -np.inf)
            out = np.maximum(out - out.max(1, keepdims=True), -WORD_LIMIT)
            out[~possible] = -2 * SWITCH
        return out


def best_sequences(scores: np.ndarray, text: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """State of every word on the best path through its text; ``text`` is each word's text, in ascending order.

    All texts take their steps together: first words, second words, and so on.  Ties keep the state, then take the first.
    """
    if not len(scores):
        return np.zeros(0, np.int64)
    starts = np.flatnonzero(np.r_[True, text[1:] != text[:-1]])
    sizes = np.diff(np.r_[starts, len(text)])
    longest = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[longest], sizes[longest]
    active = len(sizes) - np.searchsorted(sizes[::-1], np.arange(1, sizes[0] + 1))
    value = scores[starts]
    stays, tops = [], [value.argmax(1)]
    for step in range(1, sizes[0]):
        n = active[step]
        value = value[:n]
        top = tops[-1][:n]
        change = value[np.arange(n), top][:, None] - switch
        stays.append(value >= change)
        value = np.maximum(value, change) + scores[starts[:n] + step]
        tops.append(value.argmax(1))
    path = np.zeros(len(scores), np.int64)
    state = np.zeros(0, np.int64)
    for step in range(sizes[0] - 1, -1, -1):
        n = active[step]
        # Texts that end here begin at their best state; the others come from the step behind.
        if len(state):
            state = np.where(stays[step][np.arange(len(state)), state], state, tops[step][:len(state)])
        state = np.r_[state, tops[step][len(state):n]]
        path[starts[:n] + step] = state
    return path


def fit(documents: DataFrame, rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Learn from about ``rows`` documents of each language: ``doc_id``, ``text`` and ``lang`` (null: left out).

    Languages with fewer documents give all.  Tasks count runs and scripts; sums as large as the model reach the driver.
    """
    known = documents.filter("lang is not null and text is not null").select("doc_id", "text", "lang")
    # One row a language, like the model.
    sizes = known.groupBy("lang").agg(F.count(F.lit(1)).alias("_n"))
    chance = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 40)) / (1 << 40)
    sample = known.join(F.broadcast(sizes), "lang").filter(chance * F.col("_n") < rows)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: dict[str, np.ndarray] = {}
        size = 1 << BITS
        for batch in batches:
            for part in slices(batch, "text"):
                langs = np.array(part.column("lang").to_pylist(), object)
                texts = part.column("text").to_pylist()
                for lang in dict.fromkeys(langs):
                    words = Words([t for t, own in zip(texts, langs) if own == lang])
                    total = runs.setdefault(lang, np.zeros(size + 2 + len(SCRIPTS), np.int64))
                    total[size:] += np.bincount(words.scripts, minlength=2 + len(SCRIPTS))
                    for own in words.buckets():
                        total[:size] += np.bincount(own, minlength=size)
        for lang, total in runs.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at.astype(np.int32)),
                                              pa.array(total[at])], names=["lang", "at", "n"])

    counted = written(sample.select("lang", "text").mapInArrow(count, StructType([
        StructField("lang", StringType()), StructField("at", IntegerType()), StructField("n", LongType())])), "runs")
    table = counted.groupBy("lang", "at").agg(F.sum("n").alias("n")).toArrow()
    langs = np.array(table["lang"].to_pylist(), object)
    names = sorted(set(langs))
    total = np.zeros((len(names), (1 << BITS) + 2 + len(SCRIPTS)))
    total[np.searchsorted(names, langs) if names else [], table["at"].to_numpy()] = table["n"].to_numpy()
    runs, scripts = total[:, :1 << BITS], total[:, 1 << BITS:]
    # Each language gets one unseen run in ten thousand, spread evenly, so rare languages are not set back.
    shares = runs / np.maximum(runs.sum(1, keepdims=True), 1) + 1e-4 / (1 << BITS)
    written_in = scripts >= WRITTEN_SHARE * np.maximum(scripts.sum(1, keepdims=True), 1)
    return LanguageModel(names, np.log(shares).astype(np.float32), written_in)


SPANS = ArrayType(StructType([StructField("start", IntegerType()), StructField("stop", IntegerType()),
                              StructField("lang", StringType())]))


def with_languages(documents: DataFrame, model: LanguageModel, keep_text: bool = False) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans`` from the whole text and nothing else.

    ``spans`` lists passages in one language: places of their first letter and behind their last, in code points of the
    text in lower case.  ``lang_pred`` is the language of most letters (ties: the first name) and ``score`` its share of
    them.  Null texts and texts without letters are ``und`` with score 0 and no spans, like all without a model's
    languages.  Columns of these names give way.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model.to_bytes())

    def start():
        own = LanguageModel.from_bytes(shared.value)
        names = np.array([*own.names, UNKNOWN], object)

        def work(texts: list[str | None]) -> list[pa.Array]:
            words = Words([t or "" for t in texts])
            text = words.text if own.names else words.text[:0]
            state = best_sequences(own.word_scores(words), text) if own.names else np.zeros(0, np.int64)
            letters = np.zeros((len(texts), len(names)))
            np.add.at(letters, (text, state), (words.last - words.first)[:len(text)])
            whole = letters.sum(1)
            top = np.where(whole > 0, letters.argmax(1), len(names) - 1)
            score = letters[np.arange(len(texts)), top] / np.maximum(whole, 1)
            new = np.flatnonzero(np.r_[True, (text[1:] != text[:-1]) | (state[1:] != state[:-1])][:len(text)])
            end = np.r_[new[1:], len(text)][:len(new)] - 1
            begins = words.begins[text[new]]
            spans = pa.StructArray.from_arrays(
                [pa.array((words.first[new] - begins).astype(np.int32)),
                 pa.array((words.last[end] - begins).astype(np.int32)), pa.array(names[state[new]], pa.string())],
                names=["start", "stop", "lang"])
            offsets = np.searchsorted(text[new], np.arange(len(texts) + 1)).astype(np.int32)
            return [pa.array(names[top], pa.string()), pa.array(score), pa.ListArray.from_arrays(offsets, spans)]

        return work

    fields = [StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("spans", SPANS)]
    return with_text_columns(documents, "text", fields, start, keep_text)
