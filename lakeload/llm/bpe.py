"""Byte-level BPE encoding by dynamic programming over prefixes.

The encoding of every prefix of a piece of text ends in exactly one token:
the one that the merge rules leave standing after the last token of what
comes before it.  Storing that token for each prefix gives the encoding by
walking back from the end, in time linear in the piece.  The stored tokens
also make later changes cheap: appended bytes continue the table, and after an
edit only the part up to where the old and new tables agree again is redone.
"""

from __future__ import annotations

import base64
import math
import re
import sys
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# How the published rank files of this family split text into pieces.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Tokens and their ranks from the lines of a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


class PrefixEncoder:
    """Encodes pieces of bytes with a set of ranked tokens."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self._longest = max(map(len, ranks))
        self._adjacent: dict[tuple[int, int], bool] = {}
        # Last token of beginnings of pieces met so far.
        self._known: dict[bytes, int] = {}
        # Tokens that the merge rules can't reach only stand for a whole piece.
        self._reachable: dict[bytes, int] = {}
        # How the first and the last part of each token grow as it is merged,
        # with the rank at which each next part comes up.
        self._heads: dict[int, list[tuple[bytes, float]]] = {}
        self._tails: dict[int, list[tuple[bytes, float]]] = {}
        for token, rank in ranks.items():
            heads, tails = [token[:1]], [token[-1:]]
            if self._merged(token, heads, tails) == [token]:
                self._reachable[token] = rank
                self._heads[rank] = [*zip(heads, [*map(ranks.get, heads[1:]), math.inf])]
                self._tails[rank] = [*zip(tails, [*map(ranks.get, tails[1:]), math.inf])]

    def _merged(self, data: bytes, heads: list[bytes], tails: list[bytes]) -> list[bytes]:
        """Apply the merge rules to one token, noting each new first and last part."""
        parts = [data[i : i + 1] for i in range(len(data))]
        ranked = [self.ranks.get(a + b, math.inf) for a, b in zip(parts, parts[1:])]
        while ranked and (best := min(ranked)) < math.inf:
            at = ranked.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del ranked[at]
            if at:
                ranked[at - 1] = self.ranks.get(parts[at - 1] + parts[at], math.inf)
            else:
                heads.append(parts[0])
            if at < len(ranked):
                ranked[at] = self.ranks.get(parts[at] + parts[at + 1], math.inf)
            else:
                tails.append(parts[-1])
        return parts

    def _may_follow(self, before: int, token: int) -> bool:
        """Whether merging leaves the border between two tokens alone.

        Merges happen in the order of their ranks, leftmost first.  The border
        falls if the parts beside it merge before either of them grows.
        """
        pair = before, token
        known = self._adjacent.get(pair)
        if known is None:
            if len(self._adjacent) > 1_000_000:
                self._adjacent.clear()
            tails, heads = iter(self._tails[before]), iter(self._heads[token])
            (left, left_grows), (right, right_grows) = next(tails), next(heads)
            while True:
                across = self.ranks.get(left + right, math.inf)
                if across < left_grows and across <= right_grows and across < math.inf:
                    known = False
                    break
                if left_grows == right_grows == math.inf:
                    known = True
                    break
                if left_grows <= right_grows:
                    left, left_grows = next(tails)
                else:
                    right, right_grows = next(heads)
            self._adjacent[pair] = known
        return known

    def _last_token(self, data: bytes, end: int, last: list[int]) -> int:
        for start in range(max(0, end - self._longest), end):
            token = self._reachable.get(data[start:end])
            if token is not None and (not start or self._may_follow(last[start - 1], token)):
                return token
        raise ValueError(f"no token for byte {data[end - 1]}")

    def prefixes(self, data: bytes, known: list[int] | None = None) -> list[int]:
        """Last token of each prefix.  ``known`` holds those of an unchanged beginning."""
        last = list(known or ())
        for end in range(len(last) + 1, len(data) + 1):
            last.append(self._last_token(data, end, last))
        return last

    def edited(self, data: bytes, last: list[int], start: int, end: int, new: bytes) -> tuple[bytes, list[int]]:
        """Replace data[start:end] by ``new``; the new data and its prefixes' last tokens.

        Once as many tokens in a row as the longest token has bytes equal the
        old ones, all later ones do too.
        """
        changed = data[:start] + new + data[end:]
        table, shift, equal = last[:start], len(new) - (end - start), 0
        while len(table) < len(changed):
            table.append(self._last_token(changed, len(table) + 1, table))
            old = len(table) - 1 - shift
            equal = equal + 1 if old >= end and last[old] == table[-1] else 0
            if equal >= self._longest:
                table += last[old + 1 :]
        return changed, table

    def from_prefixes(self, last: list[int]) -> list[int]:
        """The encoding that a table of last tokens holds."""
        ids, end = [], len(last)
        while end:
            ids.append(last[end - 1])
            end -= len(self.tokens[ids[-1]])
        return ids[::-1]

    def _shown(self, prefix: bytes) -> int:
        """The last token of one prefix, finding only those of shorter ones that it needs.

        Many words begin alike, so what is found is kept for other pieces.
        """
        end, known = len(prefix), self._known
        for start in range(max(0, end - self._longest), end):
            token = self._reachable.get(prefix[start:])
            if token is None:
                continue
            if start:
                head = prefix[:start]
                before = known.get(head)
                if before is None:
                    before = self._shown(head)
                follows = self._adjacent.get((before, token))
                if not (self._may_follow(before, token) if follows is None else follows):
                    continue
            known[prefix] = token
            return token
        raise ValueError(f"no token for byte {prefix[-1]}")

    def encode(self, piece: bytes) -> list[int]:
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        if len(piece) > 200:
            return self.from_prefixes(self.prefixes(piece))
        if len(self._known) > 1_000_000:
            self._known.clear()
        ids, known = [], self._known
        while piece:
            token = known.get(piece)
            ids.append(self._shown(piece) if token is None else token)
            piece = piece[: -len(self.tokens[ids[-1]])]
        return ids[::-1]


def _bytes_of(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    packed = array("I", ids)
    if sys.byteorder == "big":
        packed.byteswap()
    return packed.tobytes()


class TextEncoder(dict):
    """Packed ids of each word after a space met so far, and of whole texts.

    A space between two other characters that aren't white space always starts
    a new piece, so such words are encoded on their own and remembered.
    """

    def __init__(self, encoder: PrefixEncoder, pattern: str):
        super().__init__()
        self.tokens = encoder.tokens
        self._encode = encoder.encode
        self._pieces = regex.compile(pattern).findall
        self._wide_space = re.compile(r"\s | \s").search

    def __missing__(self, word: str) -> bytes:
        if len(self) > 700_000:
            self.clear()
        if len(word) > 1 and word[-1] in ".,;:!?" and word[-2].isalpha():
            ids = self[word[:-1]] + self._packed(word[-1])
        else:
            ids = self._packed(" " + word)
        self[word] = ids
        return ids

    def _packed(self, text: str) -> bytes:
        if text.isalpha() or text[1:].isalpha() and text[0] == " ":
            return _bytes_of(self._encode(text.encode("utf-8")))
        return b"".join(_bytes_of(self._encode(piece.encode("utf-8"))) for piece in self._pieces(text))

    def text(self, text: str) -> bytes:
        if self._wide_space(text):
            return self._packed(text)
        first, *words = text.split(" ")
        return self._packed(first) + b"".join(map(self.__getitem__, words))

    def decoded(self, ids: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def codec(
    spark: SparkSession, ranks_file: str, pattern: str = SPLIT_PATTERN
) -> tuple[Callable[[Column], Column], Callable[[Column], Column]]:
    """Column functions that encode texts and decode ids with a rank file.

    The first turns a string column into ids, as little-endian unsigned 32-bit
    integers in a binary column; the second turns such ids into the bytes they
    stand for.  ``pattern`` may start a piece with one space, and must not let a
    piece run on from other text into a space.  Special tokens are ordinary text.  Null gives null, an empty
    text no ids.
    """
    with open(ranks_file, "rb") as file:
        content = spark.sparkContext.broadcast(file.read())

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        encoder = _shared(content, pattern)
        return pa.array((None if t is None else encoder.text(t) for t in _each(texts)), pa.binary())

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        decoded = _shared(content, pattern).decoded
        return pa.array((None if i is None else decoded(i) for i in _each(ids)), pa.binary())

    return encode, decode


def round_trip(spark: SparkSession, ranks_file: str, pattern: str = SPLIT_PATTERN) -> Callable[[Column], Column]:
    """A column function that encodes texts and decodes their ids again, in one step.

    Gives a struct of ``ids`` and ``decoded`` with the values of ``codec``'s two
    functions.  Those, one on top of the other, would encode every text twice.
    """
    with open(ranks_file, "rb") as file:
        content = spark.sparkContext.broadcast(file.read())

    @F.arrow_udf("struct<ids: binary, decoded: binary>")
    def both(texts: pa.Array) -> pa.Array:
        encoder = _shared(content, pattern)
        ids = [None if t is None else encoder.text(t) for t in _each(texts)]
        decoded = [None if i is None else encoder.decoded(i) for i in ids]
        return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(decoded, pa.binary())], ["ids", "decoded"])

    return both


def _each(values: pa.Array):
    return (v.as_py() for v in values)


_loaded: dict[int, TextEncoder] = {}


def _shared(content, pattern: str) -> TextEncoder:
    """The encoder and what it remembers, made once in each Python worker."""
    key = hash((content.value, pattern))
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = TextEncoder(PrefixEncoder(read_ranks(content.value)), pattern)
    return _loaded[key]
