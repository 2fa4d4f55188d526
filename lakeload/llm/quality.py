"""A quality score for texts: a generalised additive model with pairwise interactions.

Each feature of a text is cut into bins, and boosting visits the features in
turn: a shallow tree over the bins of one feature adds a little to that
feature's lookup table.  The pairs of features that explain most of what is
left get a table each in the same way.  A score is then a sum of looked-up
values, one per table.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm.words import slices

FEATURES = (
    "bytes", "words", "word length", "capitals", "digits", "marks", "symbols", "line length",
    "repeated lines", "distinct words", "most common word", "words without letters", "words ending in symbols",
    "sentence ends", "unfinished lines", "short words",
)
BINS, PAIR_BINS = 32, 8

_CAPITALS = np.zeros(256, bool)
_CAPITALS[ord("A") : ord("Z") + 1] = True
_DIGITS = np.zeros(256, bool)
_DIGITS[ord("0") : ord("9") + 1] = True
_MARKS = np.isin(np.arange(256), np.frombuffer(b".,;:'-?()\"", np.uint8))
_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"!#$%&*+/<=>@[\\]^_`{|}~", np.uint8))


def text_features(text: str | None) -> list[float]:
    """The values of FEATURES for one text; an empty one has only zeros."""
    data = (text or "").encode("utf-8")
    words = data.split()
    if not words:
        return [0.0] * len(FEATURES)
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    lines = [line for line in data.split(b"\n") if line.strip()]
    seen: dict[bytes, int] = {}
    for word in words:
        seen[word] = seen.get(word, 0) + 1
    size, many = len(data), len(words)
    return [
        np.log1p(size),
        np.log1p(many),
        size / many,
        counts[_CAPITALS].sum() / size,
        counts[_DIGITS].sum() / size,
        counts[_MARKS].sum() / many,
        counts[_SYMBOLS].sum() / many,
        np.log1p(size / len(lines)),
        1 - len(set(lines)) / len(lines),
        np.log1p(len(seen)) / np.log1p(many),
        max(seen.values()) / many,
        sum(not (w.isalnum() or w[:1].isalpha() or w[0] > 127) for w in seen) / len(seen),
        sum(w[-1:] in b"!#$%&*|~=>" for w in seen) / len(seen),
        (counts[ord(".")] + counts[ord("?")]) / many,
        sum(line.rstrip()[-1:] not in b".?!:\"'" for line in lines) / len(lines),
        sum(len(w) < 4 for w in seen) / len(seen),
    ]


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """Values of a small regression tree over ordered bins."""
    g, w = np.cumsum(gradient), np.cumsum(weight)
    value = np.full(len(gradient), g[-1] / (w[-1] + 1.0))
    if depth and len(gradient) > 1:
        gain = g[:-1] ** 2 / (w[:-1] + 1.0) + (g[-1] - g[:-1]) ** 2 / (w[-1] - w[:-1] + 1.0)
        cut = int(np.argmax(gain)) + 1
        if gain[cut - 1] > g[-1] ** 2 / (w[-1] + 1.0) + 1e-9:
            value[:cut] = _tree(gradient[:cut], weight[:cut], depth - 1)
            value[cut:] = _tree(gradient[cut:], weight[cut:], depth - 1)
    return value


def _crossed(gradient: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """Values and gain of the best split of a table into four quarters."""
    g, w = gradient.cumsum(0).cumsum(1), weight.cumsum(0).cumsum(1)

    def gain(g, w):
        return g**2 / (w + 1.0)

    top, left = g[:-1, -1:], g[-1:, :-1]
    top_w, left_w = w[:-1, -1:], w[-1:, :-1]
    first, first_w = g[:-1, :-1], w[:-1, :-1]
    gains = (
        gain(first, first_w)
        + gain(top - first, top_w - first_w)
        + gain(left - first, left_w - first_w)
        + gain(g[-1, -1] - top - left + first, w[-1, -1] - top_w - left_w + first_w)
    )
    row, column = np.unravel_index(int(np.argmax(gains)), gains.shape)
    values = np.zeros_like(gradient)
    for rows in (slice(None, row + 1), slice(row + 1, None)):
        for columns in (slice(None, column + 1), slice(column + 1, None)):
            values[rows, columns] = gradient[rows, columns].sum() / (weight[rows, columns].sum() + 1.0)
    return values, float(gains[row, column])


@dataclass
class QualityModel:
    """Lookup tables per feature and per pair of features."""

    edges: list[np.ndarray]
    base: float = 0.0
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def binned(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, f, side="right") for e, f in zip(self.edges, features.T)], axis=1)

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Probability of good quality for each row of features."""
        bins = self.binned(features)
        total = np.full(len(features), self.base)
        for table, column in zip(self.tables, bins.T):
            total += table[column]
        for (one, other), table in self.pairs.items():
            total += table[bins[:, one] * PAIR_BINS // BINS, bins[:, other] * PAIR_BINS // BINS]
        return 1 / (1 + np.exp(-total))


def fit(features: np.ndarray, labels: np.ndarray, rounds: int = 150, pairs: int = 8, rate: float = 0.1) -> QualityModel:
    """Fit a model to labels 0 and 1.  With labels of one kind or none, every score is alike."""
    width = len(FEATURES)
    if not len(labels):
        return QualityModel([np.empty(0)] * width, tables=[np.zeros(1)] * width)
    edges = [np.unique(np.quantile(f, np.linspace(0, 1, BINS + 1)[1:-1])) for f in features.T]
    prior = (labels.sum() + 0.5) / (len(labels) + 1)
    model = QualityModel(edges, float(np.log(prior / (1 - prior))), [np.zeros(BINS) for _ in range(width)])
    bins = model.binned(features)
    total = np.full(len(labels), model.base)

    def slopes():
        chance = 1 / (1 + np.exp(-total))
        return labels - chance, chance * (1 - chance)

    for _ in range(rounds):
        for column in range(width):
            gradient, weight = slopes()
            step = rate * _tree(
                np.bincount(bins[:, column], gradient, BINS), np.bincount(bins[:, column], weight, BINS), 2
            )
            model.tables[column] += step
            total += step[bins[:, column]]

    coarse = bins * PAIR_BINS // BINS
    cells = {(a, b): coarse[:, a] * PAIR_BINS + coarse[:, b] for a, b in combinations(range(width), 2)}

    def crossed(cell):
        gradient, weight = slopes()
        shape = PAIR_BINS, PAIR_BINS
        sums = (np.bincount(cell, s, PAIR_BINS**2).reshape(shape) for s in (gradient, weight))
        return _crossed(*sums)

    strongest = sorted(cells, key=lambda pair: -crossed(cells[pair])[1])[:pairs]
    model.pairs = {pair: np.zeros((PAIR_BINS, PAIR_BINS)) for pair in strongest}
    for _ in range(rounds // 3):
        for pair in strongest:
            step = rate * crossed(cells[pair])[0]
            model.pairs[pair] += step
            total += step.ravel()[cells[pair]]
    return model


def _measured(batches):
    for batch in slices(batches, "text"):
        values = [text_features(t) for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("label"), pa.array(values, pa.list_(pa.float64()))], names=["label", "features"]
        )


def fit_quality_model(
    documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", fit_rows: int = 20_000
) -> QualityModel:
    """Learn from labelled documents.

    ``labels`` holds ids and ``quality`` (1 good, 0 bad); rows with a null are
    left out.  At most ``fit_rows`` of them are used, chosen by a hash of the
    id, so the sample fits on the driver.
    """
    chosen = (
        labels.select(F.col(id_col).alias("id"), F.col("quality").cast("int").alias("label"))
        .dropna()
        .orderBy(F.xxhash64("id"), "label")
        .limit(fit_rows)
    )
    rows = (
        documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .join(F.broadcast(chosen), "id")
        .select("label", "text")
        .mapInArrow(_measured, "label int, features array<double>")
        .orderBy("features", "label")
        .toArrow()
    )
    features = np.array(rows.column("features").to_pylist(), float).reshape(-1, len(FEATURES))
    return fit(features, rows.column("label").to_numpy().astype(float))


def quality_score(spark: SparkSession, model: QualityModel) -> Callable[[Column], Column]:
    """A column function that scores texts from 0 to 1.  A null text counts as empty."""
    model = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        features = np.array([text_features(t.as_py()) for t in texts]).reshape(-1, len(FEATURES))
        return pa.array(model.value.scores(features))

    return score
