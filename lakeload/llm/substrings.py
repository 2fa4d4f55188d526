"""Removing passages that an earlier document already holds.

A passage of ``window`` words is removed from every document but the one with
the smallest id.  Each passage has an anchor, the smallest hash among its runs
of ``ANCHOR_WORDS`` words, so equal passages have equal anchors wherever they
stand.  Only the parts of documents whose anchor occurs in another document
are looked at further.  Spark deals those parts by anchor.  An anchor that is
very common, or has more parts than one index holds, is crowded: its parts are
cut into single passages, which are dealt by all their words.  Every task
indexes its distinct parts as shards of bounded size: an FM-index over words,
searched backwards through a wavelet matrix while the parts stream by.  The
search keeps the longest match up to ``window`` words at each place, which
gives the earliest document with that passage.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from lakeload.llm.words import gram_hashes, mixed, slices, word_hashes
from lakeload.session import work_root

ANCHOR_WORDS = 5
# Words that one index holds, and passages that one part of a text holds.
SHARD_WORDS = 300_000
PART_WINDOWS = 64
# Parts with one anchor that fit an index at any length, with a mark after each.
ANCHOR_PARTS = SHARD_WORDS // (2 * PART_WINDOWS)
# Parts that a task gathers before it passes on the distinct ones.
GATHERED_PARTS = 250_000
# Documents looked at for very common anchors, and how many of those are kept.
PROBED_DOCUMENTS = 1000
COMMON_ANCHORS = 100_000


class WaveletMatrix:
    """Counts of a symbol before a position, one bit of the symbols per level."""

    def __init__(self, values: np.ndarray):
        self._levels = []
        symbols = int(values.max()) + 1
        for bit in reversed(range(max(1, int(symbols - 1).bit_length()))):
            ones = (values >> bit & 1).astype(bool)
            bits = np.zeros((len(values) // 64 + 1) * 8, np.uint8)
            packed = np.packbits(ones, bitorder="little")
            bits[: len(packed)] = packed
            words = bits.view("<u8")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)[:-1]])
            self._levels.append((bit, words, before, len(values) - int(ones.sum())))
            values = np.concatenate([values[~ones], values[ones]])
        self._first = self._descended(np.arange(symbols), np.zeros(symbols, np.int64))

    def _descended(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        for bit, words, before, zeros in self._levels:
            word = places >> 6
            below = (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[word] + np.bitwise_count(words[word] & below)
            places = np.where(symbols >> bit & 1, zeros + ones, places - ones)
        return places

    def rank(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its place."""
        return self._descended(symbols, places) - self._first[symbols]


class PassageIndex:
    """FM-index of texts, in the order of the ``window`` words from each place on.

    ``symbols`` are the texts one after another, each ended by a 0, and
    ``owners`` the document of each symbol.
    """

    def __init__(self, symbols: np.ndarray, owners: np.ndarray, window: int):
        self._window = window
        ranks, size = symbols.astype(np.int64), 1
        while size * 2 < window:
            ranks = np.unique(self._joined(ranks, size), return_inverse=True)[1]
            size *= 2
        whole = self._joined(ranks, window - size)
        order = np.argsort(whole, kind="stable")
        ordered = symbols[order]
        self._starts = np.searchsorted(ordered, np.arange(int(symbols.max()) + 1))
        self._before = WaveletMatrix(symbols[order - 1])
        # Places that agree on all words but the last are neighbours.
        lead = self._joined(ranks, window - 1 - size)[order]
        self._lead_start = np.maximum.accumulate(np.where(self._changes(lead), np.arange(len(lead)), 0))
        changes = self._changes(whole[order])
        self._passage = np.cumsum(changes) - 1
        self._earliest = np.minimum.reduceat(owners[order], np.flatnonzero(changes))

    @staticmethod
    def _joined(ranks: np.ndarray, shift: int) -> np.ndarray:
        return ranks * (int(ranks.max()) + 1) + np.roll(ranks, -shift)

    @staticmethod
    def _changes(values: np.ndarray) -> np.ndarray:
        return np.concatenate([[True], values[1:] != values[:-1]])

    def earliest(self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Earliest owner of the passage at each place, for texts that are in the index.

        Matches grow word by word from the end of each text.  Once a match has
        the length of a passage, its last word is dropped before the next one
        is added.  Places too close to a text's end get 0.
        """
        found = np.zeros(len(symbols), np.int64)
        order = np.argsort(-lengths, kind="stable")
        ends, lengths = ends[order], lengths[order]
        rows = np.zeros(len(ends), np.int64)
        for step in range(int(lengths[0])):
            active = int(np.searchsorted(-lengths, -step, side="left"))
            places = ends[:active] - 1 - step
            rows = rows[:active]
            if step >= self._window:
                rows = self._lead_start[rows]
            word = symbols[places]
            rows = self._starts[word] + self._before.rank(word, rows)
            if step >= self._window - 1:
                found[places] = self._earliest[self._passage[rows]]
        return found


def _anchors(hashes: np.ndarray, owner: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and anchor of each passage that lies in one text."""
    count = len(hashes) - window + 1
    if count <= 0:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    grams = gram_hashes(hashes, ANCHOR_WORDS)
    lowest = grams[:count].copy()
    for shift in range(1, window - ANCHOR_WORDS + 1):
        np.minimum(lowest, grams[shift : shift + count], out=lowest)
    first = np.flatnonzero(owner[:count] == owner[window - 1 :])
    return first, lowest[first]


def _new_runs(*columns: np.ndarray) -> np.ndarray:
    """Where any of the columns changes, the first row included."""
    changed = np.ones(len(columns[0]), bool)
    if len(changed):
        changed[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return changed


def _part_starts(first: np.ndarray, anchors: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Where a part starts: a run of at most ``PART_WINDOWS`` passages with one anchor."""
    place = np.arange(len(first))
    starts = np.flatnonzero(_new_runs(anchors, owner[first], first - place))
    run = np.repeat(starts, np.diff(np.append(starts, len(first))))
    return (place - run) % PART_WINDOWS == 0


def _anchored(window: int):
    def anchored(batches):
        for batch in slices(batches, "text"):
            hashes, owner = word_hashes(batch.column("text").to_pylist())
            first, anchors = _anchors(hashes, owner, window)
            new = _part_starts(first, anchors, owner)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(owner[first[new]])), pa.array(anchors[new].view(np.int64))],
                names=["id", "anchor"],
            )

    return anchored


def _binary(words: np.ndarray, begin: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """The bytes of each run of 32-bit words, given its first place and length."""
    ends = np.cumsum(lengths)
    places = np.arange(ends[-1]) + np.repeat(begin - ends + lengths, lengths)
    offsets = np.append(0, 4 * ends).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(begin), [None, pa.py_buffer(offsets), pa.py_buffer(words[places])])


def _parts(window: int):
    """Cut out the parts of each text whose anchor is shared.

    Parts with a crowded anchor are single passages, and the hash of all their
    words takes the anchor's place.
    """

    def listed(column: pa.ListArray) -> np.ndarray:
        text = np.repeat(np.arange(len(column)), pc.list_value_length(column).to_numpy())
        return column.flatten().to_numpy().view(np.uint64) ^ mixed(text.astype(np.uint64))

    def cut(batches):
        for batch in slices(batches, "text"):
            hashes, owner = word_hashes(batch.column("text").to_pylist())
            first, anchors = _anchors(hashes, owner, window)
            in_text = anchors ^ mixed(owner[first].astype(np.uint64))
            crowded = np.isin(in_text, listed(batch.column("crowded")))
            chosen = crowded | np.isin(in_text, listed(batch.column("anchors")))
            first, anchors, crowded = first[chosen], anchors[chosen], crowded[chosen]
            if not len(first):
                continue
            starts = np.flatnonzero(_part_starts(first, anchors, owner) | crowded)
            anchors = np.where(crowded, gram_hashes(hashes, window)[first], anchors)
            passages = np.diff(np.append(starts, len(first)))
            words = (hashes >> np.uint64(32)).astype("<u4")
            for at in range(0, len(starts), GATHERED_PARTS):
                some = starts[at : at + GATHERED_PARTS]
                begin = first[some]
                text_start = np.searchsorted(owner, owner[begin])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").take(pa.array(owner[begin])),
                        pa.array(anchors[some].view(np.int64)),
                        pa.array(begin - text_start),
                        _binary(words, begin, passages[at : at + GATHERED_PARTS] + window - 1),
                    ],
                    names=["id", "anchor", "start", "words"],
                )

    return cut


def _distinct_parts(window: int):
    """The parts of many texts at once, equal ones as one row with the lowest and highest id."""
    cut = _parts(window)

    def distinct(found: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        rows = pa.Table.from_batches(found).group_by(["anchor", "words"], use_threads=False)
        lowest_highest = rows.aggregate([("id", "min"), ("id", "max")])
        return lowest_highest.rename_columns(["anchor", "words", "first_id", "last_id"]).to_batches()

    def gather(batches):
        found, count = [], 0
        for batch in cut(batches):
            found.append(batch)
            count += batch.num_rows
            if count > GATHERED_PARTS:
                yield from distinct(found)
                found, count = [], 0
        if found:
            yield from distinct(found)

    return gather


def _indexed_words(parts: pa.Table | pa.RecordBatch) -> int:
    """Words that an index of these parts holds, with a mark after each part."""
    return (pc.sum(pc.binary_length(parts.column("words"))).as_py() or 0) // 4 + parts.num_rows


def _shards(parts: pa.Table) -> list[pa.Table]:
    """Cut sorted parts between anchors, so that each shard fits an index or has one anchor."""
    words = np.cumsum(pc.binary_length(parts.column("words")).to_numpy() // 4 + 1)
    groups = np.flatnonzero(_new_runs(parts.column("anchor").to_numpy()))
    before = np.where(groups > 0, words[groups - 1], 0)
    after = np.append(before[1:], words[-1])
    shards, group = [], 0
    while group < len(groups):
        end = max(group + 1, int(np.searchsorted(after, before[group] + SHARD_WORDS, side="right")))
        rows = groups[end] if end < len(groups) else len(words)
        shards.append(parts.slice(groups[group], rows - groups[group]))
        group = end
    return shards


def _searched(window: int):
    """For each distinct part, the earliest document with each of its passages."""

    def results(parts: pa.Table) -> pa.RecordBatch:
        texts = parts.column("words").to_pylist()
        lengths = np.fromiter(map(len, texts), np.int64, len(texts)) // 4
        ends = np.cumsum(lengths + 1) - 1
        words = np.frombuffer(b"\0\0\0\0".join(texts) + b"\0\0\0\0", "<u4")
        last = np.zeros(len(words), bool)
        last[ends] = True
        symbols = np.zeros(len(words), np.int64)
        symbols[~last] = np.unique(words[~last], return_inverse=True)[1] + 1
        owners = np.repeat(parts.column("first_id").to_numpy(), lengths + 1)
        whole = np.ones(len(words), bool)
        whole[(ends[:, None] - np.arange(window)).ravel()] = False
        found = PassageIndex(symbols, owners, window).earliest(symbols, ends, lengths)[whole]
        passages = lengths - window + 1
        offsets = np.concatenate([[0], np.cumsum(passages)])
        earliest = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(found))
        # A part whose passages all start first in its only document removes nothing.
        removes = parts.column("last_id").to_numpy() > np.minimum.reduceat(found, offsets[:-1])
        arrays = [parts.column(name).combine_chunks() for name in ("anchor", "content")]
        return pa.RecordBatch.from_arrays(
            [*arrays, earliest], names=["anchor", "content", "earliest"]
        ).filter(pa.array(removes))

    def search(batches):
        held, count = [], 0
        for batch in batches:
            held.append(batch)
            count += _indexed_words(batch)
            if count > SHARD_WORDS:
                # The last anchor may go on in the next batch.
                *shards, rest = _shards(pa.Table.from_batches(held))
                yield from map(results, shards)
                held, count = rest.to_batches(), _indexed_words(rest)
        if count:
            yield from map(results, _shards(pa.Table.from_batches(held)))

    return search


def _without(window: int, keep_spacing: bool, names: list[str]):
    """Drop the words that removed passages cover."""
    spaced = re.compile(r"[^ \t-\r]+[ \t-\r]*").findall

    def drop(batches):
        for batch in slices(batches, "text"):
            lengths, removed, kept = [], [], []
            for text, starts in zip(batch.column("text").to_pylist(), batch.column("starts")):
                words = (text or "").encode("utf-8").split()
                lengths.append(len(words))
                left = spaced(text or "") if keep_spacing and starts.is_valid else words
                if starts.is_valid:
                    first = np.unique(starts.values.to_numpy())
                    change = np.zeros(len(words) + 1, np.int64)
                    change[first] += 1
                    np.add.at(change, first + window, -1)
                    left = [w for w, covers in zip(left, np.cumsum(change).tolist()) if not covers]
                removed.append(len(words) - len(left))
                if not keep_spacing:
                    text = b" ".join(left).decode("utf-8")
                elif starts.is_valid:
                    text = "".join(left)
                kept.append(text)
            found = {"n_words": pa.array(lengths), "n_removed": pa.array(removed), "kept_text": pa.array(kept, pa.string())}
            yield pa.RecordBatch.from_arrays([found[n] if n in found else batch.column(n) for n in names], names=names)

    return drop


def remove_repeated_passages(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 13, keep_spacing: bool = False
) -> DataFrame:
    """Remove each word in a run of ``window`` words that starts in a document with a smaller id too.

    Words are runs of characters other than ASCII white space, compared
    unchanged.  Passages are judged on the input, not on what is left.
    Adds ``n_words``, ``n_removed`` and ``kept_text`` in place of the text: the
    words left, joined by one space, or by what followed each of them if
    ``keep_spacing``.  Columns that have these names already are replaced.  A
    null text has no words.  Rows with a null id, and copies of a row with
    the same id, remove nothing from each other.  Different texts need different
    ids.
    """
    work_root(documents.sparkSession)
    results = ["n_words", "n_removed", "kept_text"]
    others = [c for c in documents.columns if c not in (id_col, text_col, *results)]
    # Every step takes all columns, so that documents are dealt out by id once.
    docs = documents.select(
        F.col(id_col).cast("long").alias("id"),
        # Without an alias that changes nothing, all steps have one plan for this.
        F.col("text") if text_col == "text" else F.col(text_col).alias("text"),
        *([F.struct(*others).alias("others")] if others else []),
    )
    anchors = docs.where("id is not null").mapInArrow(_anchored(window), "id long, anchor long")

    # Very common anchors are known from a few documents; they need no
    # counting, which would gather all their places in one task.
    probed = docs.select("id").where("id is not null").orderBy(F.xxhash64("id")).limit(PROBED_DOCUMENTS)
    common = (
        docs.join(F.broadcast(probed.distinct()), "id")
        .mapInArrow(_anchored(window), "id long, anchor long")
        .groupBy("anchor")
        .agg(F.countDistinct("id").alias("n"))
        .where("n > 1")
        .orderBy(F.desc("n"), "anchor")
        .limit(COMMON_ANCHORS)
        .select("anchor", F.lit(True).alias("common"))
        .checkpoint()
    )
    marked = anchors.join(F.broadcast(common), "anchor", "left").withColumn(
        # Common anchors are dealt out by document.
        "dealt", F.when(F.col("common"), F.col("id"))
    )
    same = Window.partitionBy("anchor", "dealt")
    crowded = F.coalesce("common", F.col("n") > ANCHOR_PARTS)
    shared = (
        marked.withColumns({"low": F.min("id").over(same), "high": F.max("id").over(same), "n": F.count("*").over(same)})
        .where("common or low < high")
        .groupBy("id")
        .agg(
            F.collect_set(F.when(~crowded, F.col("anchor"))).alias("anchors"),
            F.collect_set(F.when(crowded, F.col("anchor"))).alias("crowded"),
        )
        .checkpoint()
    )

    # The same filter here and below lets Spark deal out the texts once for both.
    named = docs.where("id is not null")
    candidates = named.join(shared, "id")
    parts = candidates.mapInArrow(_parts(window), "id long, anchor long, start long, words binary").select(
        "id", "anchor", "start", F.xxhash64("words").alias("content")
    )
    earliest = (
        candidates.mapInArrow(_distinct_parts(window), "anchor long, words binary, first_id long, last_id long")
        .repartition("anchor")
        .groupBy("anchor", F.xxhash64("words").alias("content"), "words")
        .agg(F.min("first_id").alias("first_id"), F.max("last_id").alias("last_id"))
        .sortWithinPartitions("anchor")
        .mapInArrow(_searched(window), "anchor long, content long, earliest array<long>")
    )
    repeated = F.filter(
        F.transform("earliest", lambda first, at: F.when(first < F.col("id"), F.col("start") + at)),
        lambda at: at.isNotNull(),
    )
    removed = (
        parts.join(earliest, ["anchor", "content"])
        .select("id", repeated.alias("starts"))
        .where(F.size("starts") > 0)
        .groupBy("id")
        .agg(F.flatten(F.collect_list("starts")).alias("starts"))
    )
    schema = StructType(
        [f for f in docs.schema if f.name != "text"]
        + [StructField("n_words", LongType()), StructField("n_removed", LongType()), StructField("kept_text", StringType())]
    )
    return (
        named.join(removed, "id", "left")
        .unionByName(docs.where("id is null"), allowMissingColumns=True)
        .mapInArrow(_without(window, keep_spacing, schema.names), schema)
        .select(F.col("id").alias(id_col), *(F.col("others")[c].alias(c) for c in others), *results)
    )
