"""From raw documents to packed training sequences, one stage after another.

Each stage takes the documents that the one before it kept and returns them
with the same columns, but for the last, which returns pieces of sequences.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm import packing, pii, quality, similarity, substrings
from lakeload.llm.jobs import table, tokenizer
from lakeload.session import work_root


def reject_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that look more like the labelled bad ones than the good ones."""
    model = quality.fit_quality_model(docs, table(spark, folder, "labels"))
    return docs.where(quality.quality_score(spark, model)("text") >= 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    dropped = similarity.near_duplicate_documents(docs).where("not kept").select("doc_id").distinct()
    # Rows that repeat a document have its id and so were kept with it.
    return docs.join(dropped, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that a document with a smaller id holds already; drop documents left without words."""
    cut = substrings.remove_repeated_passages(docs, keep_spacing=True)
    return (
        cut.where("n_removed < n_words or n_removed = 0")
        .withColumnRenamed("kept_text", "text")
        .withColumn("n_chars", F.char_length("text").cast("long"))
        .select(docs.columns)
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace addresses and numbers of persons by their kind."""
    mask = pii.personal_data_masked(spark, pii.fit_span_model(docs))
    return (
        docs.withColumn("text", mask("text"))
        .withColumn("n_chars", F.char_length("text").cast("long"))
        .select(docs.columns)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents in training sequences of 4096 tokens."""
    return packing.pack_documents(docs, tokenizer("word_bpe_49k.json"))


STAGES = [
    ("quality", reject_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages over the documents in ``folder``; each result is written and read again."""
    target = f"{work_root(spark)}/corpus/{uuid.uuid4().hex}"
    docs = table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, folder).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
