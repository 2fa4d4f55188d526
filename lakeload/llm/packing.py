"""Packing tokenised documents into training sequences of one fixed length.

Documents longer than a sequence fill whole sequences first.  What remains of
each document is packed by Karmarkar-Karp differencing over many sequences at
once: partial packings with opposite imbalances are merged until one packing
of nearly equal sequences is left.  If a sequence then exceeds its capacity,
the packing is made anew with one more sequence.

Every task packs the documents it reads, in pools of bounded size, so nothing
is shuffled and the result does not depend on other tasks.
"""

from __future__ import annotations

import heapq
import json
import os
import struct
import unicodedata

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.llm.words import slices

# Document ends that are packed together.
POOL_DOCUMENTS = 2000


def _byte_letters() -> dict[int, str]:
    """How byte-level vocabularies write bytes: printable ones as themselves, the rest from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(0x100 + n) for n, b in enumerate(others)}


class WordTokens(dict):
    """Packed token ids of each white-space separated word met so far.

    The tokenizer drops white space and never joins text across it, so the
    ids of a text are those of its words.
    """

    def __init__(self, definition: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        super().__init__()
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._model = self._tokenizer.model
        self._letters = _byte_letters()
        steps = json.loads(definition)
        lowers = [s["type"] for s in (steps["normalizer"] or {}).get("normalizers", [])]
        splits = [s["type"] for s in (steps["pre_tokenizer"] or {}).get("pretokenizers", [])]
        # Such tokenizers ignore case and keep a run of letters as one unit.
        self._plain = lowers == ["NFC", "Replace", "Lowercase"] and splits == ["Split", "ByteLevel"]

    def _encoded(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _modelled(self, unit: str) -> bytes:
        return struct.pack(f"<{len(found := self._model.tokenize(unit))}I", *[t.id for t in found])

    def __missing__(self, word: bytes) -> bytes:
        if len(self) > 700_000:
            self.clear()
        text = word.decode("utf-8")
        if not self._plain:
            ids = self._encoded(text)
        elif word.isalpha() and word.islower():
            ids = self._modelled(text)
        elif len(text) > 1 and text[-1] in ".,;:!?" and text[-2].isalpha():
            ids = self[text[:-1].encode("utf-8")] + self[text[-1].encode("utf-8")]
        elif text.isalpha() and text == text.lower() and unicodedata.is_normalized("NFC", text):
            # The steps before the model would leave these letters as they are.
            ids = self._modelled("".join(map(self._letters.__getitem__, word)))
        else:
            ids = self._encoded(text)
        self[word] = ids
        return ids

    def text(self, text: str | None) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        data = (text or "").encode("utf-8")
        if self._plain and b"<|" not in data:
            data = data.lower()
        return b"".join(map(self.__getitem__, data.split()))


def balanced(sizes: np.ndarray, parts: int) -> tuple[np.ndarray, int]:
    """Split items into ``parts`` of nearly equal sums: each item's part, and the largest sum.

    A packing is a list of sums in falling order, less the smallest of them,
    with the node of a tree that holds each part's items.
    """
    count = len(sizes)
    branches: list[tuple[np.ndarray, np.ndarray]] = []
    heap = []
    nodes = count
    for item in range(count):
        sums, held = np.zeros(parts, np.int64), np.full(parts, -1)
        sums[0], held[0] = sizes[item], item
        heap.append((-int(sizes[item]) if parts > 1 else 0, item, sums, held))
    heapq.heapify(heap)
    order = count
    while len(heap) > 1:
        _, _, sums, held = heapq.heappop(heap)
        _, _, other_sums, other_held = heapq.heappop(heap)
        sums, other_held = sums + other_sums[::-1], other_held[::-1]
        both = (held >= 0) & (other_held >= 0)
        merged = np.maximum(held, other_held)
        branches.append((held[both], other_held[both]))
        merged[both] = np.arange(nodes, nodes + both.sum())
        nodes += int(both.sum())
        falling = np.argsort(-sums, kind="stable")
        sums, merged = sums[falling], merged[falling]
        sums -= sums[-1]
        heapq.heappush(heap, (-int(sums[0]), order, sums, merged))
        order += 1
    part_of = np.full(nodes, -1)
    held = heap[0][3]
    part_of[held[held >= 0]] = np.flatnonzero(held >= 0)
    end = nodes
    for left, right in reversed(branches):
        found = part_of[end - len(left) : end]
        part_of[left], part_of[right] = found, found
        end -= len(left)
    return part_of[:count], int(np.bincount(part_of[:count], sizes, parts).max())


def packed(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Part of each item in the fewest parts, found by balancing, that hold them all."""
    parts = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        part_of, largest = balanced(sizes, parts)
        if largest <= capacity:
            return part_of
        parts = max(parts + 1, parts * largest // capacity)


def _packer(definition, end_id: int, capacity: int):
    names = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]

    def pack(batches):
        tokens = WordTokens(definition.value)
        end = np.array([end_id], "<u4").tobytes()
        # Sequences are numbered within the partition that a task reads.
        number = TaskContext.get().partitionId() << 40
        pool: list[tuple] = []

        def emptied():
            nonlocal number
            if not pool:
                return []
            sizes = np.array([len(ids) // 4 for _, _, ids, _ in pool])
            part_of = packed(sizes, capacity)
            rows, filled = [], {}
            for (doc, start, ids, total), size, part in zip(pool, sizes.tolist(), part_of.tolist()):
                sequence, offset = filled.get(part, (number + len(filled), 0))
                rows.append((doc, start, size, ids, total, sequence, offset))
                filled[part] = sequence, offset + size
            number += len(filled)
            pool.clear()
            return rows

        def batch_of(rows):
            return pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), types)], names=names
            )

        for batch in slices(batches, "text"):
            rows = []
            for doc, ids in zip(batch.column("id").to_pylist(), map(tokens.text, batch.column("text").to_pylist())):
                ids += end
                total = len(ids) // 4
                whole = total - total % capacity
                for start in range(0, whole, capacity):
                    rows.append((doc, start, capacity, ids[4 * start : 4 * (start + capacity)], total, number, 0))
                    number += 1
                if whole < total:
                    pool.append((doc, whole, ids[4 * whole :], total))
                if len(pool) >= POOL_DOCUMENTS:
                    rows += emptied()
            if rows:
                yield batch_of(rows)
        if rows := emptied():
            yield batch_of(rows)

    return pack


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = 2,
    capacity: int = 4096,
) -> DataFrame:
    """Tokenise documents and place them in sequences of at most ``capacity`` tokens.

    ``tokenizer_file`` is a definition of the ``tokenizers`` library, read
    here and sent to the tasks; ``end_id`` follows each document.  It must be
    one that drops white space.

    Returns one row per piece of a document: the id, ``start`` (ids of the
    document before it), ``length``, ``ids`` (little-endian unsigned 32-bit
    integers), ``doc_tokens`` (all ids of the document), ``sequence_id`` and
    ``offset`` in that sequence.  A null or empty text is its end id alone.
    Rows with a null or repeated id are packed like any other.
    """
    with open(tokenizer_file, "rb") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())
    return (
        documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
        .mapInArrow(
            _packer(definition, end_id, capacity),
            "id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
        )
        .withColumnRenamed("id", id_col)
    )
