"""Joining documents whose word shingles overlap, by MinHash banding.

Each text is the set of its runs of five words (all its words, if fewer).
Every tree gives a document a prefix of MinHash values, hashed to one key;
documents with a common key are candidates.  All prefixes have one length, the
longest at which pairs at the wanted similarity are expected to meet with the
wanted recall.  Candidates are then compared exactly.

What is shuffled stays linear in the input: equal shingle sets are one
representative, a prefix shared by many documents gives each one link to its
smallest member, and a large group of candidates is cut into blocks that are
compared two at a time.  A task reports, for each document, how many partners
it has and one link to the group's root, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.llm.grouped import runs
from lakeload.llm.links import cell_sides, in_cells, link_report, with_components
from lakeload.llm.words import gram_hashes, mixed, slices, word_hashes
from lakeload.operators.components import connected_components
from lakeload.session import work_root

# Documents, and shingles, that a block of candidates holds.
BLOCK_ROWS = 1000
BLOCK_SHINGLES = 1_000_000


def prefix_length(similarity: float, recall: float, trees: int, longest: int) -> int:
    """Shorten prefixes from ``longest`` until pairs at ``similarity`` meet often enough.

    A pair shares a prefix of k values in one tree with probability
    similarity^k.
    """
    length = longest
    while length > 1 and 1 - (1 - similarity**length) ** trees < recall:
        length -= 1
    return length


def shingle_sets(texts: list[str | None], words: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; empty for a text without words."""
    hashes, owner = word_hashes(texts)
    ends = np.searchsorted(owner, np.arange(len(texts) + 1))
    grams = gram_hashes(hashes, words)
    for start, end in zip(ends[:-1], ends[1:]):
        if end - start >= words:
            yield np.unique(grams[start : end - words + 1])
        elif end > start:
            yield gram_hashes(hashes[start:end], end - start)
        else:
            yield np.empty(0, np.uint64)


def _sketches(words: int, trees: int, length: int):
    """Per document: digests of its shingle set and one prefix per tree."""
    rng = np.random.default_rng(11)
    factors = rng.integers(0, 2**63, trees * length, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    offsets = rng.integers(0, 2**63, trees * length, dtype=np.uint64)
    tree_seeds = mixed(np.arange(trees, dtype=np.uint64) + np.uint64(101))

    def prefixes(shingles: np.ndarray) -> np.ndarray:
        lowest = np.full(trees * length, np.iinfo(np.uint64).max, np.uint64)
        for start in range(0, len(shingles), 2048):
            part = shingles[start : start + 2048]
            np.minimum(lowest, (factors[:, None] * part + offsets[:, None]).min(axis=1), out=lowest)
        joined = tree_seeds.copy()
        for column in mixed(lowest).reshape(trees, length).T:
            joined = mixed(joined * np.uint64(31) + column)
        return joined

    def sketch(batches):
        for batch in slices(batches, "text"):
            digests, others, sizes, keys = [], [], [], []
            for shingles in shingle_sets(batch.column("text").to_pylist(), words):
                present = len(shingles) > 0
                digests.append(mixed(shingles).sum().view(np.int64) if present else None)
                others.append(mixed(shingles * np.uint64(3)).sum().view(np.int64) if present else None)
                sizes.append(len(shingles))
                keys.append(prefixes(shingles).view(np.int64) if present else None)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array(digests, pa.int64()),
                    pa.array(others, pa.int64()),
                    pa.array(sizes, pa.int64()),
                    pa.array(keys, pa.list_(pa.int64())),
                ],
                names=["id", "digest", "digest2", "n_shingles", "prefixes"],
            )

    return sketch


def _packed_shingles(words: int):
    """Replace the text of each document by its packed shingle set."""

    def pack(batches):
        for batch in slices(batches, "text"):
            sets = list(shingle_sets(batch.column("text").to_pylist(), words))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    batch.column("copies"),
                    batch.column("cluster"),
                    batch.column("blocks"),
                    pa.array([s.tobytes() for s in sets], pa.binary()),
                ],
                names=["id", "copies", "cluster", "blocks", "shingles"],
            )

    return pack


def _overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Number of common shingles of each pair of sets from two lists."""
    shared = np.intersect1d(np.unique(np.concatenate(left)), np.unique(np.concatenate(right)))
    counts = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, len(shared), 4096):
        part = shared[start : start + 4096]

        def marks(sets):
            table = np.zeros((len(sets), len(part)), np.float32)
            for row, values in enumerate(sets):
                table[row, np.searchsorted(part, values[np.isin(values, part, assume_unique=True)])] = 1
            return table

        lefts = marks(left)
        counts += lefts @ (lefts if left is right else marks(right)).T
    return counts


def _verified(similarity: float):
    """Compare the candidates of each cell exactly; report partners and roots."""

    def verify(batches):
        for cell in runs(batches, "cell"):
            ids, rows = np.unique(cell.column("id").to_numpy(), return_index=True)
            cell = cell.take(rows)
            first, second = cell_sides(cell.column("side").to_numpy())
            if len(ids) < 2 or not len(first) or not len(second):
                continue
            sets = [np.frombuffer(s, np.uint64) for s in cell.column("shingles").to_pylist()]
            lefts = [sets[i] for i in first]
            rights = lefts if second is first else [sets[i] for i in second]
            common = _overlaps(lefts, rights).astype(np.float64)
            sizes = np.array([len(s) for s in sets], np.float64)
            linked = common / (sizes[first][:, None] + sizes[second][None, :] - common) >= similarity
            yield link_report(ids, cell.column("copies").to_numpy(), first, second, linked)

    return verify


def near_duplicate_documents(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    similarity: float = 0.8,
    shingle_words: int = 5,
    trees: int = 28,
    longest_prefix: int = 12,
    recall: float = 0.99,
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``similarity``.

    Returns one row per row of ``documents``: the id, ``n_links`` (other
    documents linked directly, copies included), ``component_id`` (smallest
    id reachable over links, itself included) and ``kept`` (whether the
    document is that smallest one).  Texts that are null or without words
    link with nothing.  A null id links with nothing, has a null
    ``component_id`` and is kept.  Rows that repeat an id with the same text
    count as copies, and each has the same result.
    """
    spark = documents.sparkSession
    work_root(spark)
    length = prefix_length(similarity, recall, trees, longest_prefix)
    docs = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = docs.where("id is not null").mapInArrow(
        _sketches(shingle_words, trees, length), "id long, digest long, digest2 long, n_shingles long, prefixes array<long>",
    )
    # Checkpointed: every later step refers to these rows.
    members = sketches.where("digest is not null").checkpoint()
    classes = (
        members.groupBy("digest", "digest2", "n_shingles", "prefixes")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
        .checkpoint()
    )

    # One link per representative and shared prefix, to the smallest there.
    under = classes.select("first_id", F.explode("prefixes").alias("prefix"))
    shared = (
        under.groupBy("prefix")
        .agg(F.min("first_id").alias("low"), F.max("first_id").alias("high"))
        .where("low < high")
        .select("prefix", "low")
        .checkpoint()
    )
    links = under.join(shared, "prefix").where("first_id > low").select("first_id", "low")
    clusters = connected_components(links, "first_id", "low").select(
        F.col("node").alias("id"), F.col("component").alias("cluster")
    )
    candidates = clusters.join(
        classes.select(F.col("first_id").alias("id"), "copies", "n_shingles"), "id"
    ).checkpoint()
    sizes = candidates.groupBy("cluster").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_ROWS, F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks")
    )
    candidates = candidates.join(sizes.checkpoint(), "cluster").select("id", "copies", "cluster", "blocks")
    sets = (
        docs.join(candidates.checkpoint(), "id")
        .select("id", "copies", "cluster", "blocks", "text")
        .mapInArrow(
            _packed_shingles(shingle_words), "id long, copies long, cluster long, blocks long, shingles binary"
        )
    )
    met = (
        in_cells(sets, "cluster", "blocks", ["id", "copies", "shingles"])
        .mapInArrow(_verified(similarity), "id long, root long, partners long")
        .checkpoint()
    )
    return with_components(documents, id_col, members.select("id", "digest", "digest2"), classes, met)
