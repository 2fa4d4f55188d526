"""Personal data in texts: fixed patterns, and a semi-Markov CRF for what they miss.

The patterns find well-formed addresses and numbers.  The conditional random
field looks at each stretch of words with digits or an at sign, and scores
whole candidate spans by their shape, digits and surroundings.  A dynamic
program over spans of bounded length then picks boundaries and kinds
together.  It is trained on stretches from a bounded sample of the texts, in
which the patterns mark the spans.  Marked card and phone numbers are learned
once more with separators that the patterns don't take, next to numbers that
only look like them.  So the model finds ``4111/1111/1111/1111``, which no
pattern does.  Its own spans are added where they don't overlap one of the
patterns.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm.words import slices

KINDS = ("email", "ip", "card", "phone")
# Longest span in atoms, that is runs of letters or digits and single other characters.
LONGEST = 24
BUCKETS = 1 << 13
# Separators that numbers are also written with, though the patterns don't take them.
SEPARATORS = "/_–·|"
# How much likelier than no span, as a logarithm, a span must be.
MARGIN = 4.0

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]*")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can't start inside a run of digits if it doesn't at its beginning.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_STRETCH = re.compile(r"(?<!\S)(?:(?=[^\s0-9@]*[0-9@])\S+ ?)+")
_ATOM = re.compile(r"[0-9]+|[A-Za-z]+|[^0-9A-Za-z]")
_PERSONAL = re.compile(r"[0-9@]")


def passes_luhn(digits: str) -> bool:
    """Whether the last digit checks the others."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str):
    """Addresses from left to right, looking back from each at sign."""
    end, at = 0, text.find("@")
    while at >= 0:
        local = _LOCAL.match(text[end:at][::-1]).end()
        domain = _DOMAIN.match(text, at) if local else None
        if domain:
            yield at - local, domain.end()
            end = domain.end()
        else:
            end = at + 1
        at = text.find("@", end)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of each well-formed item, by kind and place."""
    if not _PERSONAL.search(text):
        return []
    spans = [(0, *span) for span in _emails(text)]
    for match in _IP.finditer(text):
        if all(len(part) < 4 and int(part or "0") <= 255 for part in (p.lstrip("0") for p in match[0].split("."))):
            spans.append((1, *match.span()))
    for match in _CARD.finditer(text):
        digits = _digits(match[0])
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append((2, *match.span()))
    for match in _PHONE.finditer(text):
        if 8 <= len(_digits(match[0])) <= 15:
            spans.append((3, *match.span()))
    return spans


Marked = dict[tuple[int, int], int]


def marked_spans(text: str) -> Marked:
    """Kind of each span that the patterns find, without those that overlap an earlier one."""
    marked, end = {}, 0
    for kind, start, stop in sorted(pattern_spans(text), key=lambda s: (s[1], s[0])):
        if start >= end:
            marked[start, stop], end = kind, stop
    return marked


def _grouped(digits: str, sizes: list[int], separator: str) -> str:
    ends = np.cumsum([0, *sizes]).tolist()
    return separator.join(digits[a:b] for a, b in zip(ends, [*ends[1:], None]) if digits[a:b])


def rewritten(text: str, marked: Marked, separator: str) -> list[tuple[str, Marked]]:
    """Copies of a stretch whose card and phone numbers are written with another separator.

    Two more copies of each card number are no personal data: one whose last
    digit is wrong, and one whose digits are grouped as in a date and time.
    """
    copies = []
    for (start, stop), kind in marked.items():
        if KINDS[kind] not in ("card", "phone"):
            continue
        groups = re.findall("[0-9]+", text[start:stop])
        digits = "".join(groups)
        sizes = [len(g) for g in groups] if len(groups) > 1 else [4] * (len(digits) // 4)
        before, after = text[:start], text[stop:]

        def copy(number: str, found: bool) -> tuple[str, Marked]:
            moved = start + len(number) - stop
            others = {(a, b) if b <= start else (a + moved, b + moved): k for (a, b), k in marked.items() if a != start}
            return before + number + after, others | ({(start, start + len(number)): kind} if found else {})

        copies.append(copy("+" * (KINDS[kind] == "phone") + _grouped(digits, sizes, separator), True))
        if KINDS[kind] == "card":
            wrong = digits[:-1] + str((int(digits[-1]) + 1) % 10)
            copies += [copy(_grouped(wrong, sizes, separator), False), copy(_grouped(digits, [4, 2, 2, 2, 2, 2], separator), False)]
    return copies


class Stretch:
    """Part of a text with its atoms and the candidate spans over them.

    A card number has 16 to 19 digits, the last of which checks the others, and
    a phone number 8 to 15.  No weight makes a span of these kinds from anything else.
    """

    def __init__(self, text: str):
        atoms = [(m.start(), m[0]) for m in _ATOM.finditer(text)]
        self.starts = [start for start, _ in atoms] + [len(text)]
        self.size = len(atoms)
        kinds = ["9" if a[0] in "0123456789" else "a" if a.isascii() and a.isalpha() else a for _, a in atoms]
        lengths = [len(a) if k == "9" else 0 for (_, a), k in zip(atoms, kinds)]
        digits_of = [a if k == "9" else "" for (_, a), k in zip(atoms, kinds)]
        self.spans: list[tuple[int, int]] = []
        features, ruled_out = [], []
        for first in range(self.size):
            if kinds[first] not in "9a+(":
                continue
            digits, at = 0, False
            before = kinds[first - 1] if first else "^"
            for last in range(first, min(self.size, first + LONGEST)):
                digits += lengths[last]
                at = at or kinds[last] == "@"
                if kinds[last] not in "9a" or not (at or digits >= 4):
                    continue
                after = kinds[last + 1] if last + 1 < self.size else "$"
                shape = "".join(kinds[first : last + 1])
                self.spans.append((first, last + 1))
                facts = [f"s{shape}", f"d{min(digits, 20)}", f"@{at}", f"b{before}", f"e{after}", f"f{kinds[first]}{at}"]
                if shape == "9.9.9.9":
                    facts.append(f"o{all(int(atoms[n][1][-4:]) < 256 for n in range(first, last + 1, 2))}")
                valid = False
                if 16 <= digits <= 19 and "a" not in shape:
                    valid = passes_luhn("".join(digits_of[first : last + 1]))
                    facts += [f"l{valid}", f"g{valid}{[n for n in lengths[first : last + 1] if n]}"]
                ruled_out.append([False, False, not valid, not 8 <= digits <= 15])
                features.append([zlib.crc32(f.encode()) % BUCKETS for f in facts] + [BUCKETS] * (9 - len(facts)))
        self.features = np.array(features, np.int64).reshape(-1, 9)
        self.ruled_out = np.array(ruled_out, bool).reshape(-1, len(KINDS))


class SpanModel:
    """Weights of span features for each kind; an atom outside spans scores 0."""

    def __init__(self):
        self.weights = np.zeros((BUCKETS + 1, len(KINDS)))

    def _by_end(self, stretch: Stretch) -> tuple[list[list[int]], np.ndarray]:
        ending: list[list[int]] = [[] for _ in range(stretch.size + 1)]
        for number, (_, end) in enumerate(stretch.spans):
            ending[end].append(number)
        return ending, np.where(stretch.ruled_out, -np.inf, self.weights[stretch.features].sum(axis=1) - 2.0)

    def chances(self, stretch: Stretch) -> np.ndarray:
        """Probability of each candidate span and kind, over all ways to cut the stretch."""
        ending, scores = self._by_end(stretch)
        whole = np.logaddexp.reduce(scores, axis=1) if len(scores) else np.empty(0)
        forward, backward = np.zeros(stretch.size + 1), np.zeros(stretch.size + 1)
        for end in range(1, stretch.size + 1):
            ways = [forward[end - 1], *(forward[stretch.spans[n][0]] + whole[n] for n in ending[end])]
            forward[end] = np.logaddexp.reduce(ways)
        backward[:] = -np.inf
        backward[stretch.size] = 0
        for end in range(stretch.size, 0, -1):
            backward[end - 1] = np.logaddexp(backward[end - 1], backward[end])
            for n in ending[end]:
                start = stretch.spans[n][0]
                backward[start] = np.logaddexp(backward[start], backward[end] + whole[n])
        starts, ends = np.array(stretch.spans).reshape(-1, 2).T
        return np.exp(scores + (forward[starts] + backward[ends] - forward[-1])[:, None])

    def fit(self, texts: list[str], examples_seen: int = 10_000, rate: float = 0.3) -> SpanModel:
        """Raise the likelihood of the spans that the patterns mark, as they are and rewritten.

        All examples are gone through at least six times, and until
        ``examples_seen`` have been looked at.
        """
        marked = [(text, marked_spans(text)) for text in texts]
        for number, (text, spans) in enumerate(marked[:]):
            marked += rewritten(text, spans, SEPARATORS[number % len(SEPARATORS)])
        examples = []
        for text, wanted in marked:
            stretch = Stretch(text)
            truth = np.zeros((len(stretch.spans), len(KINDS)))
            for number, (first, last) in enumerate(stretch.spans):
                kind = wanted.get((stretch.starts[first], stretch.starts[last]))
                if kind is not None:
                    truth[number, kind] = 1
            if stretch.spans:
                examples.append((stretch, truth))
        for turn in range(max(6, examples_seen // max(1, len(examples)))):
            for stretch, truth in examples:
                step = rate / (1 + turn) ** 0.5 * (truth - self.chances(stretch))
                np.add.at(self.weights, stretch.features, step[:, None, :])
                self.weights[BUCKETS] = 0
        return self

    def spans(self, text: str) -> list[tuple[int, int, int]]:
        """The likeliest spans of a stretch, as (kind, start, end)."""
        stretch = Stretch(text)
        if not stretch.spans:
            return []
        ending, scores = self._by_end(stretch)
        kinds, best = scores.argmax(axis=1).tolist(), scores.max(axis=1).tolist()
        total, taken = [0.0] * (stretch.size + 1), [-1] * (stretch.size + 1)
        for end in range(1, stretch.size + 1):
            total[end] = total[end - 1]
            for n in ending[end]:
                if best[n] >= MARGIN and total[stretch.spans[n][0]] + best[n] > total[end]:
                    total[end], taken[end] = total[stretch.spans[n][0]] + best[n], n
        found, end = [], stretch.size
        while end:
            if taken[end] < 0:
                end -= 1
                continue
            first, last = stretch.spans[taken[end]]
            found.append((kinds[taken[end]], stretch.starts[first], stretch.starts[last]))
            end = first
        return found


def stretches(text: str) -> list[tuple[int, str]]:
    """Place and text of each run of words with digits or at signs that could hold a span."""
    found = ((m.start(), m[0].rstrip(" ")) for m in _STRETCH.finditer(text))
    return [(start, part) for start, part in found if "@" in part or sum("0" <= c <= "9" for c in part) >= 4]


def all_spans(text: str | None, model: SpanModel) -> list[tuple[int, int, int, bool]]:
    """(kind, start, end, whether a pattern found it), by kind and place."""
    text = text or ""
    base = pattern_spans(text)
    spans = [(*span, True) for span in base]
    if _PERSONAL.search(text):
        for offset, part in stretches(text):
            inside = [(s - offset, e - offset) for _, s, e in base if s < offset + len(part) and e > offset]
            bare = "".join(part[a:b] for a, b in zip([0, *(e for _, e in inside)], [*(s for s, _ in inside), len(part)]))
            if inside and not _PERSONAL.search(bare):
                continue
            for kind, start, end in model.spans(part):
                if not any(start < e and end > s for s, e in inside):
                    spans.append((kind, start + offset, end + offset, False))
    return sorted(spans)


def fit_span_model(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", fit_documents: int = 5000, fit_stretches: int = 1500
) -> SpanModel:
    """Train on stretches of at most ``fit_documents`` documents, chosen by a hash of the id.

    At most ``fit_stretches`` different ones are used, of up to 200 characters
    each; longer ones are searched all the same.
    """

    def found(batches):
        for batch in slices(batches, "text"):
            parts = [p for t in batch.column("text").to_pylist() for _, p in stretches(t or "") if len(p) <= 200]
            yield pa.RecordBatch.from_arrays([pa.array(parts, pa.string())], names=["part"])

    docs = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null")
    probed = docs.select("id").distinct().orderBy(F.xxhash64("id")).limit(fit_documents)
    parts = (
        docs.join(F.broadcast(probed), "id")
        .select("text")
        .mapInArrow(found, "part string")
        .distinct()
        .orderBy(F.xxhash64("part"), "part")
        .limit(fit_stretches)
        .collect()
    )
    return SpanModel().fit([row["part"] for row in parts])


def personal_data(
    spark: SparkSession, model: SpanModel
) -> tuple[Callable[[Column], Column], Callable[[Column, Column], Column]]:
    """Column functions that find the spans of a text, and that mask given spans in it.

    A span has its kind, start, end (code points, end exclusive) and whether
    a fixed pattern found it; spans are ordered by kind and start.  A masked
    text has the kind in angle brackets in place of each span; of overlapping
    ones the first counts.  A null text has no spans and stays null.
    """
    model = spark.sparkContext.broadcast(model)

    @F.arrow_udf("array<struct<kind:string,start:int,end:int,base:boolean>>")
    def spans(texts: pa.Array) -> pa.Array:
        kind = pa.list_(
            pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())])
        )
        rows = (all_spans(t.as_py(), model.value) for t in texts)
        return pa.array(
            [[{"kind": KINDS[k], "start": s, "end": e, "base": b} for k, s, e, b in row] for row in rows], kind
        )

    @F.arrow_udf("string")
    def mask(texts: pa.Array, found: pa.Array) -> pa.Array:
        return pa.array((masked(t.as_py(), f.as_py()) for t, f in zip(texts, found)), pa.string())

    return spans, mask


def personal_data_masked(spark: SparkSession, model: SpanModel) -> Callable[[Column], Column]:
    """Column function that finds the spans of a text and masks them in one step.

    It gives what the two functions of ``personal_data`` give one after the
    other, but the texts pass through one Python process per task, not two.
    """
    model = spark.sparkContext.broadcast(model)

    @F.arrow_udf("string")
    def mask(texts: pa.Array) -> pa.Array:
        def one(text: str | None) -> str | None:
            spans = all_spans(text, model.value)
            return masked(text, [{"kind": KINDS[kind], "start": start, "end": end} for kind, start, end, _ in spans])

        return pa.array((one(t.as_py()) for t in texts), pa.string())

    return mask


def masked(text: str | None, spans: list[dict]) -> str | None:
    """The text with each span replaced by its kind."""
    if not text or not spans:
        return text
    parts, end = [], 0
    for span in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if span["start"] >= end:
            parts += [text[end : span["start"]], f"<{span['kind']}>"]
        end = max(end, span["end"])
    return "".join([*parts, text[end:]])
