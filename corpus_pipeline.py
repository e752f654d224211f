"""From raw documents to tokens: quality rules, quality model, near duplicates, language mixture, byte-level BPE."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitalframe.llm import byte_bpe, mixing, quality_rules, queries, simhash
from vitalframe.llm.text_batches import written


def quality_rules_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.kept_documents(docs)


def quality_model_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the learned model accepts."""
    scored = queries.learned_quality(spark, docs, sf_dir, keep_text=True)
    return scored.filter(scored["score"] >= queries.ACCEPTED_SCORE).select(*docs.columns)


def near_duplicates_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.one_of_each(docs, words=3, max_bits=2)


def mixture_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document at least once; documents of languages below their share are repeated."""
    return mixing.mixed_documents(docs, queries.labelled_languages(docs), queries.LANGUAGE_SHARES, least=1.0)


def tokens_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return byte_bpe.encode(docs, queries.tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", quality_rules_stage),
    ("quality classifier", quality_model_stage),
    ("near duplicates", near_duplicates_stage),
    ("mixture", mixture_stage),
    ("byte-level tokens", tokens_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each stage's result is written before the next one reads it."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
