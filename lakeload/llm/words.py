"""Word hashes of many texts at once, as arrays.

A word is a run of characters other than the ASCII white space (space and
U+0009 to U+000D), unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Texts are worked on in slices of about this many bytes, whatever the size
# of the Arrow batches; one very long text forms a slice of its own.
SLICE_BYTES = 2_000_000

_STEP = np.uint64(0x9E3779B97F4A7C15)


# Constants of XXH64.
_P1, _P2, _P3, _P4, _P5 = (
    np.uint64(p)
    for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5)
)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def slices(batches: Iterator[pa.RecordBatch], text_col: str) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices whose texts hold about SLICE_BYTES."""
    for batch in batches:
        column = batch.column(text_col)
        sizes = np.array([0 if t is None else t for t in pc.binary_length(column).to_pylist()], dtype=np.int64)
        part = np.cumsum(sizes) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def _turned(values: np.ndarray, bits: int) -> np.ndarray:
    return values << np.uint64(bits) | values >> np.uint64(64 - bits)


def _xxh64(data: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """XXH64 of the words at these places, all at once but for those of 32 bytes or more.

    At least 8 more bytes must follow the start of the last word.
    """
    octets = np.frombuffer(data, np.uint8)
    lanes = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = sizes.astype(np.uint64) + _P5
    for step in range(3):
        on = np.flatnonzero(sizes >= 8 * step + 8)
        lane = _turned(lanes[starts[on] + 8 * step] * _P2, 31) * _P1
        hashes[on] = _turned(hashes[on] ^ lane, 27) * _P1 + _P4
    on = np.flatnonzero(sizes & 4)
    lane = (lanes[starts[on] + (sizes[on] & ~7)] & np.uint64(0xFFFFFFFF)) * _P1
    hashes[on] = _turned(hashes[on] ^ lane, 23) * _P2 + _P3
    for step in range(3):
        on = np.flatnonzero((sizes & 3) > step)
        lane = octets[starts[on] + (sizes[on] & ~3) + step] * _P5
        hashes[on] = _turned(hashes[on] ^ lane, 11) * _P1
    hashes = (hashes ^ hashes >> np.uint64(33)) * _P2
    hashes = (hashes ^ hashes >> np.uint64(29)) * _P3
    hashes ^= hashes >> np.uint64(32)
    for n in np.flatnonzero(sizes >= 32).tolist():
        hashes[n] = xxhash.xxh64_intdigest(data[starts[n] : starts[n] + sizes[n]])
    return hashes


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the index of the text each word is in."""
    encoded = [(t or "").encode("utf-8") for t in texts]
    # White space around each text ends its words, and lets eight bytes be read from any place.
    data = b" ".join([b"", *encoded, b" " * 8])
    space = _SPACE[np.frombuffer(data, np.uint8)]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    text_ends = np.cumsum(np.fromiter(map(len, encoded), np.int64, len(encoded)) + 1)
    return _xxh64(data, starts, ends - starts), np.searchsorted(text_ends, starts)


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that any of their bits can serve as a hash."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive words, in order."""
    count = max(0, len(hashes) - size + 1)
    rolled = np.zeros(count, np.uint64)
    for shift in range(size):
        rolled *= _STEP
        rolled += hashes[shift : shift + count]
    return mixed(rolled)
