"""Token counts at every prefix, against the tokenizer's own library.  All texts are made up."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from lakeload.llm import prefix_counts


@pytest.fixture(scope="module")
def definition_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(definition_file):
    whole = pytest.importorskip("tokenizers").Tokenizer.from_file(definition_file)
    return lambda text: len(whole.encode(text, add_special_tokens=False).ids)


def _texts():
    rng = random.Random(1)
    parts = ["a", "b", " ", "\n", "'", "re", "ll", "the", "é", "1", "<|endoftext|>", "\t", ".", "日", ". ", ".\n"]
    odd = ["  a  b \n c\n\n d ", "they've said 'll <|endoftext|><|endof", "a \n\n  b\t\tc", "z" * 200, " ", "", "x\x1cy"]
    return odd + ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(500)]


def test_counts_of_all_prefixes_equal_the_library(definition_file, library):
    with open(definition_file, "rb") as file:
        counter = prefix_counts.PrefixCounter(*prefix_counts.read_definition(file.read()))
    for text in _texts():
        assert counter.table(text).tolist() == [library(text[:n]) for n in range(1, len(text) + 1)], text


def test_counts_do_not_depend_on_what_is_remembered(definition_file, library, monkeypatch):
    for limit in ("KNOWN_STEPS", "KNOWN_BEGINNINGS", "KNOWN_WORDS"):
        monkeypatch.setattr(prefix_counts, limit, 2)
    with open(definition_file, "rb") as file:
        counter = prefix_counts.PrefixCounter(*prefix_counts.read_definition(file.read()))
    for text in _texts():
        assert counter.table(text).tolist() == [library(text[:n]) for n in range(1, len(text) + 1)], text


def test_budget_questions_are_answered_from_the_table(spark, definition_file, library):
    texts = [None, *_texts()[:60], "word " * 3000]
    counted = prefix_counts.prefix_counts(spark, definition_file)
    # An extra column has the name of one that the job makes.
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, counts string")
    stored = docs.select("doc_id", "text", "counts", counted("text").alias("table"))
    rows = stored.select(
        "text",
        prefix_counts.tokens_within(F.col("table")).alias("whole"),
        prefix_counts.tokens_within(F.col("table"), F.lit(7)).alias("start"),
        prefix_counts.fitting_length(F.col("table"), F.lit(5).cast("long")).alias("fits"),
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = row["text"]
        if text is None:
            assert (row["whole"], row["start"], row["fits"]) == (None, None, None)
            continue
        assert (row["whole"], row["start"]) == (library(text), library(text[:7]))
        longest = max((n for n in range(min(len(text), 200) + 1) if library(text[:n]) <= 5), default=0)
        assert row["fits"] == longest


def test_an_empty_table_has_no_counts(spark, definition_file):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert docs.select(prefix_counts.prefix_counts(spark, definition_file)("text")).count() == 0
