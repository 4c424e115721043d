"""The training-data operators applied to the tables of a data folder, one query each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signup_analytics.llm import (
    mixing,
    near_duplicates,
    packing,
    quality_model,
    quality_rules,
    secret_scan,
    sharding,
    token_counts,
    top_k,
    toxicity,
    warc,
)
from signup_analytics.sources.folder import read_table

SOURCE_WEIGHTS = (5, 2, 1)
SOURCE_SHARE = 1.5
SHARDS = 16
GOOD_SCORE = 0.7
TOXIC_SCORE = 0.7


def packing_tokenizer() -> str:
    """Path of the tokenizer that documents are packed with, in the folder TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents whose labels are kept for measuring."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned without the labels of held-out ones."""
    labels = read_table(spark, folder, "labels")
    scores = quality_model.score_documents(
        read_table(spark, folder, "documents"), labels.where(~held_out(F.col("doc_id")))
    )
    return scores.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards with the same mixture of sources and row counts at most one apart."""
    return sharding.assign_shards(read_table(spark, folder, "documents"), SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix with weights 5, 2, 1 takes from every document."""
    mix = mixing.mix_sources(read_table(spark, folder, "documents"), SOURCE_WEIGHTS, share=SOURCE_SHARE)
    return mix.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts per known kind, and where they are."""
    found = secret_scan.find_secrets(read_table(spark, folder, "documents"))

    def count(kind: str) -> Column:
        number = secret_scan.KINDS.index(kind)
        return F.size(F.filter("secrets", lambda s: s["kind"] == number)).cast("bigint").alias(f"n_{kind}")

    known = F.filter("secrets", lambda s: s["kind"] != secret_scan.KINDS.index("random"))
    return found.select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(secret_scan.spans_text(known).cast("binary"), 256).alias("base_sha256"),
        secret_scan.spans_text(F.col("secrets")).alias("spans"),
    )


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Base counts, likeness to trusted documents and the verdict for every document."""
    trusted = quality_rules.trusted_ids(read_table(spark, folder, "labels"))
    return quality_rules.apply_quality_rules(read_table(spark, folder, "documents"), trusted)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 4,096 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), packing_tokenizer())


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are at least 85 % similar."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"), width=3, percent=85)


def section_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of every document, from one encoding of the whole text."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return token_counts.count_section_tokens(read_table(spark, folder, "documents"), ranks)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best other vectors for every vector whose id is divisible by 100."""
    return top_k.top_k_join(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as its archive gives it back: size and digest of its payload, and its record.

    Size and digest of responses are measured on the payload that was read; revisits, which
    have none, take them from their headers.
    """
    read = warc.archive_and_reread(read_table(spark, folder, "pages"))
    return read.select(
        warc.page_id(F.col("record_id")).alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("bigint"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"),
        "record_type",
        warc.page_id(F.col("refers_to")).alias("refers_to"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned without the labels of held-out ones."""
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = read_table(spark, folder, "labels")
    scores = toxicity.score_toxicity(read_table(spark, folder, "documents"), labels.where(~held))
    return scores.select(
        "doc_id", held.alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    )
