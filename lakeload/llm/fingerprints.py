"""Fingerprints of texts by winnowing, in plain column expressions.

Every run of ``GRAM_WORDS`` words is hashed.  Of each window of ``WINDOW``
neighbouring hashes the smallest is chosen, the rightmost of equal ones, and
kept with its position.  Two texts that share a passage of
GRAM_WORDS + WINDOW - 1 words therefore share a chosen hash.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAM_WORDS = 4
WINDOW = 5

_LAST_POSITION = (1 << 30) - 1


def _bound(value: Column, use) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def chosen_grams(text: Column) -> Column:
    """Chosen hashes of a text in order, as an array of (hash, position).

    Positions count words from 0.  A text shorter than a gram is one gram,
    one with fewer grams than a window is one window, and a text that is null
    or has no words has no grams.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"\s+"), lambda w: w != "")

    def order_of(words: Column) -> Column:
        # 34 bits of the hash, then the position counted down: the smallest of
        # equal hashes is the rightmost, and single numbers compare fast.
        return F.transform(
            F.sequence(F.lit(0), F.greatest(F.size(words) - GRAM_WORDS, F.lit(0))),
            lambda at: F.shiftleft(F.xxhash64(F.slice(words, at + 1, GRAM_WORDS)), 30) + (_LAST_POSITION - at),
        )

    def smallest(order: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(1), F.greatest(F.size(order) - WINDOW + 1, F.lit(1))),
            lambda at: F.array_min(F.slice(order, at, WINDOW)),
        )

    def changes(minima: Column) -> Column:
        # Windows that choose the same gram are neighbours.
        return F.filter(minima, lambda g, at: (at == 0) | (g != F.get(minima, at - 1)))

    def grams(words: Column) -> Column:
        positions = F.transform(
            _bound(_bound(order_of(words), smallest), changes),
            lambda g: (_LAST_POSITION - g.bitwiseAND(_LAST_POSITION)).cast("int"),
        )
        return F.transform(
            positions,
            lambda at: F.struct(
                F.xxhash64(F.slice(words, at + 1, GRAM_WORDS)).alias("hash"), at.alias("position")
            ),
        )

    return F.coalesce(
        _bound(words, lambda w: F.when(F.size(w) > 0, grams(w))),
        F.array().cast("array<struct<hash:bigint,position:int>>"),
    )


def as_text(chosen: Column) -> Column:
    """A fingerprint as text: hash and position of each chosen gram, in order."""
    return F.array_join(
        F.transform(chosen, lambda g: F.concat(F.hex(g["hash"]), F.lit(":"), g["position"].cast("string"))), " "
    )


def likeness(one: Column, other: Column) -> Column:
    """Share of the distinct hashes of two fingerprints that both have, from 0 to 1.

    Two fingerprints without hashes are equal, and so have a likeness of 1.
    """
    shared = F.size(F.array_intersect(one["hash"], other["hash"]))
    either = F.size(F.array_union(one["hash"], other["hash"]))
    return F.when(either == 0, 1.0).otherwise(shared / either)
