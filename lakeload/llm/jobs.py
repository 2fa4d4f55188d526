"""Corpus jobs: each reads a folder of tables and returns one result table."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm import (
    alignment,
    archive,
    bpe,
    html,
    packing,
    pii,
    prefix_counts,
    quality,
    similarity,
    substrings,
    vectors,
    whitening,
)
from lakeload.session import work_root


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings with a cosine of at least 0.95: links, groups and which one to keep."""
    return vectors.near_duplicate_vectors(table(spark, folder, "embeddings"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share most runs of five words: links, groups and which one to keep."""
    return similarity.near_duplicate_documents(table(spark, folder, "documents"))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the text decoded from them."""
    encoded = bpe.round_trip(spark, tokenizer("byte_bpe_multi_50k.tiktoken"))(F.coalesce("text", F.lit("")))
    return table(spark, folder, "documents").select("doc_id", encoded.alias("e")).select("doc_id", "e.*").select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Exact token counts of all documents, and which exceed a context of 512 tokens."""
    text = F.coalesce("text", F.lit(""))
    counted = prefix_counts.prefix_counts(spark, tokenizer("byte_bpe_50k.json"))
    return (
        table(spark, folder, "documents")
        .select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), counted(text).alias("counts"))
        .select("doc_id", "n_bytes", prefix_counts.tokens_within(F.col("counts")).alias("n_tokens"))
        .withColumn("over_limit", F.col("n_tokens") > 512)
    )


def align_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in all documents, and how common the links are."""
    documents, _ = alignment.align_documents(
        table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model")
    )
    return documents


def whiten_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings on their 16 leading principal components, scaled to variance one."""
    return whitening.whitened_vectors(table(spark, folder, "embeddings"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC records, then describe each record as read back."""
    target = f"{work_root(spark)}/archives/{uuid.uuid4().hex}"
    archive.write_archive(
        table(spark, folder, "pages"), target, "page_id", "url", F.col("html").cast("binary")
    )
    return archive.read_archive(spark, target).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place all documents in training sequences of 4096 tokens."""
    pieces = packing.pack_documents(table(spark, folder, "documents"), tokenizer("word_bpe_49k.json"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the runs of 13 words that an earlier document holds, as counts and a digest."""
    return substrings.remove_repeated_passages(
        table(spark, folder, "documents").select("doc_id", "text")
    ).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def extract_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all pages, without what their sites repeat."""
    return html.main_text(table(spark, folder, "pages")).withColumn(
        "n_chars", F.char_length("text").cast("long")
    )


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of all documents, by a model that never saw a third of the labels."""
    documents = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = quality.fit_quality_model(documents, table(spark, folder, "labels").where(~held_out))
    score = quality.quality_score(spark, model)
    return documents.select("doc_id", held_out.alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses and numbers of persons in all documents, as counts and places."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    spans, _ = pii.personal_data(spark, pii.fit_span_model(documents))
    found = documents.select("doc_id", spans("text").alias("spans"))
    base = F.filter("spans", lambda s: s["base"])

    def counted(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *map(counted, pii.KINDS),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
