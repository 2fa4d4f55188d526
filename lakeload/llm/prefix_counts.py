"""Exact token counts of a text at every one of its prefixes.

One pass over a text stores, for each prefix, how many tokens the tokenizer
would give for that prefix alone.  Questions of truncation and budget are then
answered from the table: how long a text is in tokens, how many tokens its
first thousand characters take, how much of it fits a budget.

Within a piece of text, the encoding of each prefix ends in one token that the
merge rules leave standing, so its count is one more than that of the prefix
before this token.  Pieces are independent of each other, but for two cases:
white space is split otherwise once a word follows it, and a contraction only
forms with its last letter.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.llm.bpe import SPLIT_PATTERN, PrefixEncoder
from lakeload.llm.packing import _byte_letters

# Bytes in a remembered beginning of a piece.
BEGINNING = 6
# Steps between contexts, beginnings and words that each worker remembers.
KNOWN_STEPS = 500_000
KNOWN_BEGINNINGS = 100_000
KNOWN_WORDS = 250_000


def read_definition(definition: bytes) -> tuple[dict[bytes, int], list[str]]:
    """Ranked tokens and special strings of a byte-level BPE tokenizer in JSON form."""
    steps = json.loads(definition)
    splits, model = steps["pre_tokenizer"] or {}, steps["model"]
    plain = steps["normalizer"] is None and splits.get("type") == "ByteLevel" and splits["use_regex"]
    if not plain or splits["add_prefix_space"] or model["type"] != "BPE" or model["ignore_merges"]:
        raise ValueError("not a plain byte-level BPE tokenizer")
    if any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"] for t in steps["added_tokens"]):
        raise ValueError("special tokens that take in their surroundings aren't supported")
    byte = {letter: value for value, letter in _byte_letters().items()}
    specials = [t["content"] for t in steps["added_tokens"]]
    ranks = {bytes(map(byte.__getitem__, t)): i for t, i in model["vocab"].items() if t not in specials}
    return ranks, specials


class _Words(dict):
    """Counts within each word met so far."""

    def __init__(self, counted: Callable[[str], bytes]):
        super().__init__()
        self._counted = counted

    def __missing__(self, word: str) -> bytes:
        table = self._counted(word)
        if len(self) > KNOWN_WORDS:
            self.clear()
        self[word] = table
        return table


class PrefixCounter(PrefixEncoder):
    """Counts the tokens of each prefix of a text."""

    def __init__(self, ranks: dict[bytes, int], specials: list[str]):
        super().__init__(ranks)
        # A context is the longest end of a prefix with which a token starts.  All
        # tokens that the prefix can end in are ends of it.
        self._contexts = [b"", *{t[:end] for t in self._reachable for end in range(1, len(t) + 1)}]
        self._numbers = {context: number for number, context in enumerate(self._contexts)}
        # What each byte leads to from a context, whose number is kept times 256.
        self._steps: dict[int, tuple[int, tuple[tuple[int, int], ...]]] = {}
        # Context, last tokens and counts after the first bytes of pieces.
        self._beginnings: dict[bytes, tuple[int, list[int], list[int]]] = {}
        self._words = _Words(self._word)
        self._pieces = regex.compile(SPLIT_PATTERN).findall
        self._spaces = regex.compile(r"\s\s+").finditer
        self._wide_space = regex.compile(r"\s\s").search
        longest_first = sorted(specials, key=len, reverse=True)
        self._specials = regex.compile("|".join(map(regex.escape, longest_first)) or r"(?!)").finditer

    def _step(self, context: int, byte: int) -> tuple[int, tuple[tuple[int, int], ...]]:
        """Context after one more byte, and the tokens that can end there, longest first, with their lengths."""
        if len(self._steps) > KNOWN_STEPS:
            self._steps.clear()
        text = self._contexts[context >> 8] + bytes([byte])
        while text not in self._numbers:
            text = text[1:]
        ends = ((len(text) - start, self._reachable.get(text[start:])) for start in range(len(text)))
        found = self._numbers[text] << 8, tuple((length, token) for length, token in ends if token is not None)
        self._steps[context | byte] = found
        return found

    def _continue(self, data: bytes, context: int, last: list[int], counts: list[int]) -> int:
        """Add last token and count of each further byte of a piece; the context at its end."""
        steps, adjacent = self._steps, self._adjacent
        for end, byte in enumerate(data, len(last)):
            context, tokens = steps.get(context | byte) or self._step(context, byte)
            for length, token in tokens:
                if length > end:
                    counts.append(1)
                    break
                before = last[end - length]
                follows = adjacent.get((before, token))
                if self._may_follow(before, token) if follows is None else follows:
                    counts.append(counts[end - length] + 1)
                    break
            else:
                raise ValueError(f"no token for byte {byte}")
            last.append(token)
        return context

    def _in_bytes(self, data: bytes) -> list[int]:
        """Count at each byte of a piece; many pieces begin alike, so beginnings are looked up."""
        start = data[:BEGINNING]
        known = self._beginnings.get(start)
        if known is None:
            if len(self._beginnings) > KNOWN_BEGINNINGS:
                self._beginnings.clear()
            last, counts = [], []
            known = self._beginnings[start] = self._continue(start, 0, last, counts), last, counts
        context, last, counts = known
        if len(data) > BEGINNING:
            counts = counts.copy()
            self._continue(data[BEGINNING:], context, last.copy(), counts)
        return counts

    def _piece(self, piece: str) -> Sequence[int]:
        if piece in ("'re", "'ve", "'ll"):
            return 1, 2, self._in_bytes(piece.encode("utf-8"))[-1]
        data = piece.encode("utf-8")
        counts = self._in_bytes(data)
        if len(data) > len(piece):
            return [c for c, after in zip(counts, [*data[1:], 0]) if after & 0xC0 != 0x80]
        return counts

    def _split(self, text: str) -> np.ndarray:
        """Count at each character of any text without special strings."""
        counts: list[int] = []
        for piece in self._pieces(text):
            before = counts[-1] if counts else 0
            counts += [before + c for c in self._piece(piece)]
        for run in self._spaces(text):
            start, end = run.span()
            before = counts[start - 1] if start else 0
            counts[start:end] = [before + c for c in self._piece(run[0])]
        return np.array(counts, "<i4")

    def _word(self, word: str) -> bytes:
        """Counts within a word and the space before it; one that starts with a line end has no space."""
        if word.isalpha():
            return array("i", self._piece(" " + word)).tobytes()
        if len(word) > 1 and word[-1] in ".,;:!?" and word[-2].isalpha():
            start = self._words[word[:-1]]
            return start + array("i", [array("i", start[-4:])[0] + 1]).tobytes()
        return self._split(word if word[:1] == "\n" else " " + word).tobytes()

    def _ordinary(self, text: str) -> np.ndarray:
        if self._wide_space(text):
            return self._split(text)
        # A single space always starts a piece, so the words after one count on their own.
        # So does a single line end, which stays with the word after it.
        first, *words = text.replace("\n", " \n").split(" ")
        tables = [*([self._split(first).tobytes()] if first else []), *map(self._words.__getitem__, words)]
        if not tables:
            return np.zeros(0, "<i4")
        within = np.frombuffer(b"".join(tables), "<i4")
        lengths = np.fromiter(map(len, tables), np.int64, len(tables)) // 4
        totals = within[np.cumsum(lengths) - 1]
        return within + np.repeat(np.cumsum(totals, dtype="<i4") - totals, lengths)

    def table(self, text: str) -> np.ndarray:
        """Number of tokens of each prefix of ``text``, from its first character to all of it.

        A special string counts as one token once it is whole.
        """
        parts, start, base = [], 0, 0
        for special in self._specials(text):
            at, end = special.span()
            open_ended = self._ordinary(text[start : end - 1])
            base_after = base + (int(open_ended[at - start - 1]) if at > start else 0) + 1
            parts += [open_ended + np.int32(base), np.array([base_after], "<i4")]
            start, base = end, base_after
        rest = self._ordinary(text[start:])
        return np.concatenate([*parts, rest + np.int32(base)]) if parts else rest


def prefix_counts(spark: SparkSession, tokenizer_file: str) -> Callable[[Column], Column]:
    """A column function that turns a text into its table of token counts.

    The table is binary and holds, for each character, the token count of the
    text up to it as a big-endian 32-bit integer.  Null gives null, an empty
    text an empty table.  ``tokens_within`` and ``fitting_length`` read it.
    """
    with open(tokenizer_file, "rb") as file:
        definition = spark.sparkContext.broadcast(file.read())

    @F.arrow_udf("binary")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _shared(definition)
        for texts in batches:
            values = (text.as_py() for text in texts)
            tables = (None if t is None else counter.table(t).astype(">i4").tobytes() for t in values)
            yield pa.array(tables, pa.binary())

    return counted


_loaded: dict[int, PrefixCounter] = {}


def _shared(definition) -> PrefixCounter:
    """The counter and what it remembers, made once in each Python worker."""
    key = hash(definition.value)
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = PrefixCounter(*read_definition(definition.value))
    return _loaded[key]


def tokens_within(table: Column, characters: Column | None = None) -> Column:
    """Tokens of a text's first ``characters`` characters, or of all of it."""
    stored = F.octet_length(table)
    end = stored if characters is None else F.least(characters * 4, stored)
    entry = F.conv(F.hex(F.substring(table, end - 3, F.lit(4))), 16, 10).cast("long")
    return F.when(end > 0, entry).when(table.isNotNull(), F.lit(0).cast("long"))


@F.arrow_udf(T.LongType())
def _fitting_length(tables: pa.Array, budgets: pa.Array) -> pa.Array:
    def longest(table: bytes | None, budget: int | None) -> int | None:
        if table is None or budget is None:
            return None
        fits = np.flatnonzero(np.frombuffer(table, ">i4") <= budget)
        return int(fits[-1]) + 1 if len(fits) else 0

    return pa.array(map(longest, tables.to_pylist(), budgets.to_pylist()), pa.int64())


def fitting_length(table: Column, budget: Column) -> Column:
    """Characters of the longest prefix that takes at most ``budget`` tokens."""
    return _fitting_length(table, budget)
