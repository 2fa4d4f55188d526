"""Token links between two tokenizers, against a plain version.  All texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from lakeload.llm import alignment


@pytest.fixture(scope="module")
def files():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def _texts():
    rng = random.Random(5)
    syllables = ["th", "er", "on", "re", "ou", "é", "ing", "st", "12", "日", "'s", "."]
    words = ["".join(rng.choices(syllables, k=rng.randint(1, 5))) for _ in range(60)]
    rows = [" ".join(rng.choices(words, k=rng.randint(1, 50))) for _ in range(40)]
    rows += [rows[0], rows[0], None, "", " ", "\n", "  two  spaces\n\n here ", "line\nends. Here\n", "tab\tand \x00 zero"]
    return rows + ["special <|endoftext|> and <s>", "a literal ▁ sign", "word " * 2000, "x" * 300]


def _plain(texts, files):
    """Groups and links of each text from the libraries' encodings of the whole text."""
    tokenizer = pytest.importorskip("tokenizers").Tokenizer.from_file(files[0])
    tokenizer.encode_special_tokens = True
    pieces = pytest.importorskip("sentencepiece").SentencePieceProcessor(model_file=files[1])
    letters = {v: k for k, v in alignment.read_definition(open(files[0], "rb").read())[0].items()}
    for text in texts:
        if not text:
            yield "", 0, 0, [], []
            continue
        a, b = tokenizer.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)
        a_bytes = [letters[i] for i in a]
        b_bytes = [
            bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in ((i, pieces.id_to_piece(i)) for i in b)
        ]
        if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            yield "", 0, 0, [], []
            continue
        cuts = sorted(set(accumulate(map(len, a_bytes))) & set(accumulate(map(len, b_bytes))))
        groups = [([], []) for _ in cuts]
        for side, ids, parts in ((0, a, a_bytes), (1, b, b_bytes)):
            at = 0
            for i, end in zip(ids, accumulate(map(len, parts))):
                groups[at][side].append(i)
                at += end == cuts[at]
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        yield written, len(a), len(b), groups, [(x, y) for g in groups for x in g[0] for y in g[1]]


@pytest.mark.parametrize("block", [1, 16_000_000])
def test_links_equal_a_plain_version(spark, files, monkeypatch, block):
    monkeypatch.setattr(alignment, "BLOCK_BYTES", block)
    texts = _texts()
    plain = list(_plain(texts, files))
    documents = Counter(pair for *_, links in plain for pair in set(links))
    best = {}
    for (a, _), n in documents.items():
        best[a] = max(n, best.get(a, 0))
    # Extra columns have names that the operator uses itself.
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id int, text string, id string, block int")
    rows, pairs = alignment.align_documents(docs, *files)
    got = {r["doc_id"]: r for r in rows.collect()}
    assert len(got) == len(texts)
    for i, (written, n_a, n_b, groups, links) in enumerate(plain):
        digest = hashlib.sha256(written.encode()).hexdigest() if written else ""
        assert tuple(got[i]) == (
            i, n_a, n_b, len(groups), len(links), digest,
            sum(documents[p] == best[p[0]] for p in links), sum(documents[p] for p in links),
        ), texts[i]
    assert {(r["a_id"], r["b_id"]): r["documents"] for r in pairs.collect()} == documents


def test_groups_are_written_with_ids_in_order(spark, files):
    texts = _texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = docs.select("doc_id", alignment.token_groups(spark, *files)(F.col("text")).alias("groups")).collect()
    assert {r["doc_id"]: r["groups"] for r in found} == {i: p[0] for i, p in enumerate(_plain(texts, files))}


def test_an_empty_table_has_no_links(spark, files):
    rows, pairs = alignment.align_documents(spark.createDataFrame([], "doc_id long, text string"), *files)
    assert rows.count() == 0 and pairs.count() == 0
