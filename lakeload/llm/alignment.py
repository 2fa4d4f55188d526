"""Aligning the tokens of two tokenizers over a corpus.

Two tokenizers cut the same bytes differently.  Where tokens of both end at the
same byte, a text falls into groups, and the tokens of a group are linked with
each other.  How many documents hold an id pair linked tells which id of the
second tokenizer best stands for one of the first, for instance to carry
embeddings over to a new vocabulary.

Most groups hold one token of each side with the same bytes.  A fixed array
maps each id of the first tokenizer to its equal in the second, so such pairs
are counted in one vector as long as the vocabulary.  Only the other pairs are
shuffled: each block of documents first counts its own, and gets their totals
back for its documents.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.llm.prefix_counts import read_definition
from lakeload.llm.words import slices
from lakeload.session import work_root

# Texts whose pairs are counted together before the shuffle, in bytes.
BLOCK_BYTES = 16_000_000
KNOWN_WORDS = 300_000

_STORED = (
    "block long, id {id}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "same binary, same_links binary, other binary, other_links binary, "
    "pairs array<long>, pair_documents array<long>, vector_ids array<int>, vector_documents array<long>"
)


class Aligner:
    """Encodes texts with both tokenizers and links their tokens.

    ``a_definition`` is a byte-level BPE tokenizer in JSON form, ``b_model`` a
    sentencepiece model that puts a space before each text.
    """

    def __init__(self, a_definition: bytes, b_model: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        ranks, _ = read_definition(a_definition)
        self._a = Tokenizer.from_buffer(a_definition)
        self._a.encode_special_tokens = True
        self._a_bytes = {i: token for token, i in ranks.items()}
        self._b = SentencePieceProcessor(model_proto=b_model)
        pieces = range(self._b.get_piece_size())
        self._b_bytes = [self._piece_bytes(i) for i in pieces]
        # Pieces for single bytes come second to those for the same text.
        by_bytes = {self._b_bytes[i]: i for i in sorted(pieces, key=self._b.is_byte, reverse=True)}
        self.same = np.full(self._a.get_vocab_size(), -1, np.int64)
        for token, i in ranks.items():
            self.same[i] = by_bytes.get(token, -1)
        inside = regex.compile("[^▁]▁")
        if any(inside.search(self._b.id_to_piece(i)) for i in pieces if not self._b.is_control(i)):
            raise ValueError("pieces that run over the start of a word aren't supported")
        self._words: dict[str, tuple[str, bytes, bytes] | None] = {}
        self._wide_space = regex.compile(r"\s\s").search
        # Punctuation after a letter starts a token in the first tokenizer; in the second it may.
        mixed = regex.compile(r"\p{L}[.,;:!?]")
        self._marks_apart = not any(mixed.search(self._b.id_to_piece(i)) for i in pieces)
        self._marks = {mark: self._mark(mark) for mark in ".,;:!?"}

    def _mark(self, mark: str) -> tuple[str, bytes, bytes]:
        a, b = self._a.token_to_id(mark), self._b.piece_to_id(mark)
        return f"{a}|{b}", array("q", (1, 1, 1)).tobytes(), array("q", (a << 32 | b,)).tobytes()

    def _piece_bytes(self, i: int) -> bytes:
        piece = self._b.id_to_piece(i)
        if self._b.is_byte(i):
            return bytes([int(piece[3:5], 16)])
        return piece.replace("▁", " ").encode("utf-8")

    def _linked(self, text: str) -> tuple[str, bytes, bytes] | None:
        """Groups of a stretch that starts with white space, as text, their sizes, and all links.

        None if a tokenizer changes its bytes.
        """
        whole = text.encode("utf-8")
        if text[1:].isalpha() and text.isascii() and text[0] == " ":
            a_ids = [t.id for t in self._a.model.tokenize("Ġ" + text[1:])]
        else:
            a_ids = self._a.encode(text, add_special_tokens=False).ids
        if text[0] != " ":
            b_ids = self._b.encode(text)[1:]
        else:
            # Without a word after it, a space is a token of its own.
            b_ids = self._b.encode(text[1:]) or [self._b.piece_to_id("▁")]
        a_parts, b_parts = [self._a_bytes[i] for i in a_ids], [self._b_bytes[i] for i in b_ids]
        if b"".join(a_parts) != whole or b"".join(b_parts) != whole:
            return None
        groups, links = [], array("q")
        a_left, b_left = iter(zip(a_ids, a_parts)), iter(zip(b_ids, b_parts))
        a_end = b_end = 0
        while a_end < len(whole):
            a, part = next(a_left)
            a_group, a_end = [a], a_end + len(part)
            b, part = next(b_left)
            b_group, b_end = [b], b_end + len(part)
            while a_end != b_end:
                if a_end < b_end:
                    a, part = next(a_left)
                    a_group.append(a)
                    a_end += len(part)
                else:
                    b, part = next(b_left)
                    b_group.append(b)
                    b_end += len(part)
            if len(a_group) == len(b_group) == 1:
                groups.append(f"{a}|{b}")
                links.append(a << 32 | b)
            else:
                groups.append(f"{','.join(map(str, a_group))}|{','.join(map(str, b_group))}")
                links.extend([a << 32 | b for a in a_group for b in b_group])
        return ";".join(groups), array("q", (len(a_ids), len(b_ids), len(groups))).tobytes(), links.tobytes()

    def _word(self, word: str) -> tuple[str, bytes, bytes] | None:
        """Links of a word and the space before it; one that starts with a line end has no space."""
        known = self._words.get(word, self)
        if known is not self:
            return known
        line, _, rest = word[1:].partition("\n")
        if rest:
            # Lines end anywhere between words, so such pairs of words are not remembered.
            return _joined(self._word(word[0] + line), self._word("\n" + rest))
        if self._marks_apart and word[-1:] in self._marks and word[-2:-1].isalpha():
            linked = _joined(self._word(word[:-1]), self._marks[word[-1]])
        else:
            linked = self._linked(word if word[:1] == "\n" else " " + word)
        if len(self._words) > KNOWN_WORDS:
            self._words.clear()
        self._words[word] = linked
        return linked

    def text(self, text: str | None) -> tuple[str, np.ndarray, np.ndarray]:
        """Groups of a text as text, numbers of tokens and groups, and its links as a << 32 | b.

        A single space starts a token on both sides, so words are linked on their own.
        """
        if text:
            wide = self._wide_space(" " + text)
            words = [self._linked(" " + text)] if wide else list(map(self._word, text.split(" ")))
            if linked := _joined(*words):
                written, sizes, links = linked
                numbers = np.frombuffer(sizes, np.int64).reshape(-1, 3).sum(axis=0)
                return written, numbers, np.frombuffer(links, np.int64)
        return "", np.zeros(3, np.int64), np.zeros(0, np.int64)


def _joined(*parts: tuple[str, bytes, bytes] | None) -> tuple[str, bytes, bytes] | None:
    if None in parts:
        return None
    written, sizes, links = zip(*parts)
    return ";".join(written), b"".join(sizes), b"".join(links)


def token_groups(spark: SparkSession, a_file: str, b_file: str):
    """A column function that gives a text's groups, as ``a1,a2|b1;a3|b2,b3`` with ids in order.

    Texts that are null or empty, or whose bytes a tokenizer changes, have no groups.
    """
    aligner = _Shared(spark, a_file, b_file)

    @F.arrow_udf(T.StringType())
    def groups(texts: pa.Array) -> pa.Array:
        link = aligner.get().text
        return pa.array((link(text.as_py())[0] for text in texts), pa.string())

    return groups


class _Shared:
    """Both tokenizers' files, and the aligner that each Python worker makes of them once."""

    _made: dict[tuple[int, int], Aligner] = {}

    def __init__(self, spark: SparkSession, a_file: str, b_file: str):
        self._files = []
        for path in (a_file, b_file):
            with open(path, "rb") as file:
                self._files.append(spark.sparkContext.broadcast(file.read()))

    def get(self) -> Aligner:
        contents = [file.value for file in self._files]
        key = hash(contents[0]), hash(contents[1])
        if key not in self._made:
            self._made.clear()
            self._made[key] = Aligner(*contents)
        return self._made[key]


def _packed(values: np.ndarray) -> bytes:
    return values.astype(np.int32).tobytes()


def _linked_blocks(shared: _Shared, schema: pa.Schema):
    """Rows for all documents, one for each block's pairs, and one for the task's vector."""

    def block_rows(number: int, ids: list, linked: list) -> Iterator[dict]:
        same = shared.get().same
        rows, others = [], []
        for i, (written, (n_a, n_b, n_groups), links) in zip(ids, linked):
            pairs, counts = np.unique(links, return_counts=True)
            equal = same[pairs >> 32] == pairs & 0xFFFFFFFF
            others.append(pairs[~equal])
            digest = hashlib.sha256(written.encode("ascii")).hexdigest() if written else ""
            rows.append(
                {"block": number, "id": i, "n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": len(links),
                 "groups_sha256": digest, "same": _packed(pairs[equal] >> 32), "same_links": _packed(counts[equal]),
                 "other_links": _packed(counts[~equal])}
            )
        pairs, places, documents = np.unique(np.concatenate(others), return_inverse=True, return_counts=True)
        cuts = np.cumsum([len(o) for o in others])[:-1]
        for row, own in zip(rows, np.split(places, cuts)):
            yield row | {"other": _packed(own)}
        yield {"block": number, "pairs": pairs, "pair_documents": documents}

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = shared.get()
        vector = np.zeros(len(aligner.same), np.int64)
        number = TaskContext.get().partitionId() << 32
        ids, linked, size = [], [], 0

        def block() -> pa.RecordBatch:
            rows = list(block_rows(number, ids, linked))
            for row in rows[:-1]:
                vector[np.frombuffer(row["same"], np.int32)] += 1
            return pa.RecordBatch.from_pylist(rows, schema)

        for part in slices(batches, "text"):
            for i, text in zip(part.column("id").to_pylist(), part.column("text").to_pylist()):
                ids.append(i)
                linked.append(aligner.text(text))
                size += len(text or "")
            if size >= BLOCK_BYTES:
                yield block()
                number += 1
                ids, linked, size = [], [], 0
        if ids:
            yield block()
        held = np.flatnonzero(vector)
        yield pa.RecordBatch.from_pylist([{"vector_ids": held, "vector_documents": vector[held]}], schema)

    return link


def _scored(same_documents, best, schema: pa.Schema):
    """Sum up each document's links once its block's pairs have their totals."""

    def score(rows: pa.Table, pairs: pa.Table) -> pa.Table:
        totals = np.zeros(pairs.num_rows, np.int64)
        is_best = np.zeros(pairs.num_rows, bool)
        place = pairs.column("place").to_numpy()
        totals[place] = pairs.column("documents").to_numpy()
        is_best[place] = totals[place] == best.value[pairs.column("pair").to_numpy() >> 32]
        same_best = same_documents.value == best.value
        n_best, count_sum = [], []
        columns = (rows.column(c).to_pylist() for c in ("same", "same_links", "other", "other_links"))
        for packed in zip(*columns):
            same, same_links, other, other_links = (np.frombuffer(p, np.int32).astype(np.int64) for p in packed)
            n_best.append(int(same_links @ same_best[same] + other_links @ is_best[other]))
            count_sum.append(int(same_links @ same_documents.value[same] + other_links @ totals[other]))
        kept = [rows.column(name) for name in schema.names[:6]]
        return pa.table([*kept, pa.array(n_best, pa.int64()), pa.array(count_sum, pa.int64())], schema=schema)

    return score


def _vector(counts: DataFrame, length: int) -> np.ndarray:
    """Counts by id of the first tokenizer, at most one row for each id of its vocabulary."""
    vector = np.zeros(length, np.int64)
    for i, n in counts.collect():
        vector[i] = n
    return vector


def align_documents(
    docs: DataFrame, a_file: str, b_file: str, id_col: str = "doc_id", text_col: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """Link the tokens of both tokenizers in every text.

    Returns one row per document and one per linked id pair.  Documents have
    their id, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups_sha256`` (of
    the groups as ``token_groups`` writes them), ``n_best`` (links whose pair is
    in as many documents as any pair of its first id) and ``count_sum`` (those
    numbers over all links).  Pairs have ``a_id``, ``b_id`` and ``documents``.

    A row without groups (a null or empty text, or one whose bytes a tokenizer
    changes) has zeros and an empty digest.  Repeated rows count as documents
    of their own.  Other columns are left out.
    """
    spark = docs.sparkSession
    shared = _Shared(spark, a_file, b_file)
    same = shared.get().same
    id_type = docs.schema[id_col].dataType.simpleString()
    stored_schema = spark.createDataFrame([], _STORED.format(id=id_type)).schema
    folder = f"{work_root(spark)}/alignment/{uuid.uuid4().hex}"
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    texts.mapInArrow(_linked_blocks(shared, _arrow(stored_schema)), stored_schema).write.parquet(f"{folder}/documents")
    stored = spark.read.schema(stored_schema).parquet(f"{folder}/documents")

    pairs = stored.where("pairs is not null").select(
        "block", F.posexplode(F.arrays_zip("pairs", "pair_documents")).alias("place", "held")
    ).select("block", "place", F.col("held.pairs").alias("pair"), F.col("held.pair_documents").alias("documents"))
    totals = pairs.groupBy("pair").agg(F.sum("documents").alias("documents"))
    totals.write.parquet(f"{folder}/pairs")
    totals = spark.read.schema("pair long, documents long").parquet(f"{folder}/pairs")

    vectors = stored.where("vector_ids is not null").select(
        F.explode(F.arrays_zip("vector_ids", "vector_documents")).alias("held")
    )
    same_counts = vectors.groupBy("held.vector_ids").agg(F.sum("held.vector_documents"))
    same_documents = _vector(same_counts, len(same))
    a_id = F.shiftright("pair", 32).cast("int")
    best = np.maximum(same_documents, _vector(totals.groupBy(a_id).agg(F.max("documents")), len(same)))

    result = T.StructType([
        T.StructField("id", docs.schema[id_col].dataType),
        *(T.StructField(name, T.LongType()) for name in ("n_a", "n_b", "n_groups", "n_links")),
        T.StructField("groups_sha256", T.StringType()),
        T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType()),
    ])
    broadcast = spark.sparkContext.broadcast
    documents = (
        stored.where("n_a is not null")
        .select("block", *result.names[:6], "same", "same_links", "other", "other_links")
        .groupBy("block")
        .cogroup(pairs.drop("documents").join(totals, "pair").withColumnRenamed("block", "in").groupBy("in"))
        .applyInArrow(_scored(broadcast(same_documents), broadcast(best), _arrow(result)), result)
    )
    equal = [(int(a), int(same[a]), int(same_documents[a])) for a in np.flatnonzero(same_documents)]
    linked = totals.select(
        a_id.alias("a_id"), F.col("pair").bitwiseAND(0xFFFFFFFF).cast("int").alias("b_id"), "documents"
    ).unionAll(spark.createDataFrame(equal, "a_id int, b_id int, documents long"))
    return documents.withColumnRenamed("id", id_col), linked


def _arrow(schema: T.StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema)
