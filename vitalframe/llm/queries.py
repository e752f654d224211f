"""The operators applied to the whole tables of a folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalframe.llm import (byte_bpe, impact_search, languages, mixing, page_text, quality_model, quality_rules,
                            sharding, simhash, token_files)
from vitalframe.session import new_work_dir

#: Accepted from this probability of good quality on.
ACCEPTED_SCORE = 0.3
#: Shares of all tokens that each language should have.
LANGUAGE_SHARES = {"en": 0.55, "de": 0.17, "fr": 0.16, "es": 0.12}


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 best partners of every twentieth embedding among all others."""
    return impact_search.top_k(table(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def held_out() -> Column:
    """Documents kept from learning, to judge a model by."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def learned_quality(spark: SparkSession, documents: DataFrame, base_dir: str, keep_text: bool = False) -> DataFrame:
    """``documents`` with their quality ``score``, learned from labelled documents that are not held out."""
    labels = table(spark, base_dir, "labels").filter(~held_out())
    model = quality_model.fit(table(spark, base_dir, "documents"), labels, "quality")
    return quality_model.score(documents, model, keep_text)


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's quality score."""
    scored = learned_quality(spark, table(spark, base_dir, "documents").select("doc_id", "text"), base_dir)
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= ACCEPTED_SCORE).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and component of every document."""
    return simhash.components(table(spark, base_dir, "documents"), words=3, max_bits=2)


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place in one of 24 shards of nearly equal bytes."""
    dealt = sharding.balanced_shards(table(spark, base_dir, "documents"), 24)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def token_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document lies in token files written from all documents."""
    path = new_work_dir(spark, "token-files") + "/tokens"
    token_files.write_token_files(table(spark, base_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"), 2)
    return token_files.document_index(spark, path)


def labelled_languages(documents: DataFrame) -> DataFrame:
    """Documents with a known language, as examples of its domain."""
    return documents.select("doc_id", "text", F.col("lang").alias("domain"))


def language_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often to take each document for the languages to reach their shares, and the copies that follow."""
    documents = table(spark, base_dir, "documents")
    rates = mixing.mixing_rates(documents.select("doc_id", "text"), labelled_languages(documents), LANGUAGE_SHARES)
    return rates.withColumn("copies", mixing.copies_to_take(F.col("rate"), "doc_id", "text_key"))


def page_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page."""
    return page_text.page_texts(table(spark, base_dir, "pages"))


def quality_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality_rules.quality_verdicts(table(spark, base_dir, "documents")).select(
        "doc_id", *quality_rules.COUNTS, "base_failed", "kept")


def byte_token_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Byte-level tokens of every document, and proof that they decode to its text."""
    return byte_bpe.round_trip(table(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main language of every document, learned from documents that are not held out."""
    documents = table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    model = languages.fit(documents.filter(~held_out()))
    return languages.with_languages(documents.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score")
