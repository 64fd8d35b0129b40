"""The corpus operators applied to the tables of a source folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipshape.llm import (byte_bpe, embedding_dedup, fill_in_middle, language_id, license_scan,
                           packing, quality_rules, secret_scan, simhash, token_alignment,
                           toxicity, warc, word_pieces)


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a public tokenizer's file, by default in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def fold(parts: int) -> F.Column:
    """Fold of a document by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def sequence_layout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 2048 tokens."""
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as f:
        return packing.pack_documents(table(spark, source_dir, "documents"), f.read())


def toxic_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out."""
    docs = table(spark, source_dir, "documents")
    labels = table(spark, source_dir, "labels").where(fold(5) != 0)
    scored = toxicity.score_toxicity(docs, toxicity.train(docs, labels))
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), "score", "predicted",
                         "passages")


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, source_dir, "documents"), width=3, distance=2)


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all web pages and report every record read back."""
    return warc.archive_pages(table(spark, source_dir, "pages"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document; a quarter of the labels is held out."""
    docs = table(spark, source_dir, "documents")
    trees = language_id.train(docs.where(fold(4) != 2))
    return language_id.identify_languages(docs, trees) \
        .select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score")


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode every document with byte-level BPE, decode it again, and report
    the number of tokens with digests of both results."""
    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    found = byte_bpe.encode_documents(table(spark, source_dir, "documents"), ranks, back=True)
    return found.select("doc_id", F.expr("octet_length(ids) div 4").cast("bigint").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule statistics and verdict of every document."""
    docs = table(spark, source_dir, "documents")
    return quality_rules.judge_quality(
        docs, quality_rules.train(docs, table(spark, source_dir, "labels")))


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Word pieces of every document."""
    vocabulary = word_pieces.read_vocabulary(tokenizer_file("word_bpe_49k.json"))
    return word_pieces.count_tokens(table(spark, source_dir, "documents"), vocabulary)


def leaked_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in all documents."""
    docs = table(spark, source_dir, "documents")
    return secret_scan.find_secrets(docs, secret_scan.train(docs))


def near_duplicate_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicates among all embeddings of equal label."""
    return embedding_dedup.near_duplicate_vectors(table(spark, source_dir, "embeddings"), 0.93)


def aligned_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Align the tokens of a byte-level and a sentence-piece tokenizer over all
    documents; the groups of aligned tokens are given by their digest."""
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as f:
        byte_level = f.read()
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as f:
        pieces = f.read()
    return token_alignment.align_tokens(table(spark, source_dir, "documents"), byte_level, pieces,
                                        digest=True).withColumnRenamed("groups", "groups_sha256")


#: Phrases whose places are reported one by one.
REPORTED_NOTICES = ("cc by", "general public license", "all rights reserved")


def stated_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licences stated in every document, with the places of the main notices."""
    found = license_scan.scan_licenses(table(spark, source_dir, "documents"))
    main = F.filter("notices", lambda n: n["phrase"].isin(*REPORTED_NOTICES))
    return found.withColumn("main", main).select(
        "doc_id", "n_words", F.size("main").cast("bigint").alias("n_base"),
        F.array_min("main.word").alias("first_word"), F.array_max("main.word").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("main.label")), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"), "score")


def infilling_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rearrange all documents for fill-in-middle training, rebuild the texts,
    and report digests of both."""
    moved = fill_in_middle.fill_in_middle(table(spark, source_dir, "documents"))
    return moved.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
