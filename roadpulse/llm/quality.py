"""Text quality classifier: a generalised additive model with pairwise interactions.

The score of a text is a sum of table lookups: one table per feature and a few
per pair of features.  Tables are learned by cyclic boosting: shallow trees take
turns over the features, each correcting what the sum still gets wrong, and all
trees of a feature add up to one table over its bins.  A score is therefore
explained by its addends, and scoring a batch is a few vectorised additions.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.tasks import add_columns
from roadpulse.llm.textarrays import mix, text_bytes, word_hashes, word_spans

FEATURES = ("words", "word_length", "capitals", "digits", "symbols", "bars", "exclamations", "punctuation",
            "beyond_ascii", "repeated_neighbours", "distinct_words", "repeated_lines", "words_per_line",
            "sentence_ends")
FIT_ROWS = 20_000


def _is(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


_CLASSES = [_is(c) for c in ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "#*$%&^~=_", "|<>{}[]", "!", ",;:.?\"'()")]
_BEYOND_ASCII = np.arange(256) >= 0xC0  # first bytes of longer characters
_NOT_LINE_END = np.ones(256, bool)
_NOT_LINE_END[10] = False


def _distinct(values: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """Number of distinct values in each of n rows."""
    order = np.argsort(values ^ mix(rows.astype(np.uint64)))
    rows, values = rows[order], values[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (values[1:] != values[:-1])
    return np.bincount(rows[new], minlength=n)


def text_features(column: pa.Array) -> np.ndarray:
    """One row of FEATURES per text, from whole texts; an empty or null text has zeros."""
    data, offsets = text_bytes(column)
    n = len(offsets) - 1

    def per_row(mask, bounds=offsets):
        return np.diff(np.concatenate(([0], np.cumsum(mask)))[bounds])

    starts, ends, of_row = word_spans(data, offsets)
    words = np.diff(of_row)
    hashes = word_hashes(data, starts, ends)
    row = np.repeat(np.arange(n), words)
    same = np.zeros(len(hashes), bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])
    line_starts, line_ends, line_of_row = word_spans(data, offsets, _NOT_LINE_END)
    lines = np.diff(line_of_row)
    line_row = np.repeat(np.arange(n), lines)
    chars = np.maximum(np.diff(offsets), 1)
    some_words, some_lines = np.maximum(words, 1), np.maximum(lines, 1)
    stops = np.isin(data[ends - 1], list(b".!?")) if len(ends) else np.zeros(0, bool)
    return np.column_stack([
        np.log1p(words), per_row(np.where(np.isin(data, list(b" \n\t")), 0, 1)) / some_words,
        *(per_row(c[data]) / chars for c in _CLASSES), per_row(_BEYOND_ASCII[data]) / chars,
        per_row(same, of_row) / some_words, _distinct(hashes, row, n) / some_words,
        (lines - _distinct(word_hashes(data, line_starts, line_ends), line_row, n)) / some_lines, np.log1p(words / some_lines), per_row(stops, of_row) / some_words,
    ]).astype(float)


@dataclass
class AdditiveModel:
    """Lookup tables over binned features: a bias, one per feature, one per chosen pair."""

    edges: list[np.ndarray]
    bias: float
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, x[:, i], "right") for i, e in enumerate(self.edges)])

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        b = self.bins(x)
        total = np.full(len(x), self.bias)
        for i, table in enumerate(self.tables):
            total += table[b[:, i]]
        for (i, j), table in self.pairs.items():
            total += table[b[:, i] // 4, b[:, j] // 4]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _shallow_tree(gradient: np.ndarray, weight: np.ndarray, splits: int = 2) -> np.ndarray:
    """Leaf value per bin of a tree with at most ``splits`` greedy splits of the bin range."""
    g, h = np.concatenate(([0], np.cumsum(gradient))), np.concatenate(([0], np.cumsum(weight)))
    leaves = [(0, len(gradient))]

    def gain(a, b):
        return (g[b] - g[a]) ** 2 / (h[b] - h[a] + 1)

    for _ in range(splits):
        best = max(((gain(a, c) + gain(c, b) - gain(a, b), a, c, b)
                    for a, b in leaves for c in range(a + 1, b)), default=(0,))
        if best[0] <= 1e-9:
            break
        _, a, c, b = best
        leaves.remove((a, b))
        leaves += [(a, c), (c, b)]
    values = np.zeros(len(gradient))
    for a, b in leaves:
        values[a:b] = (g[b] - g[a]) / (h[b] - h[a] + 1)
    return values


def fit(x: np.ndarray, y: np.ndarray, n_bins: int = 32, rounds: int = 120, n_pairs: int = 4,
        rate: float = 0.15) -> AdditiveModel:
    """Boost trees over the features in turn, then over the pairs that explain most of the rest."""
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, n_bins + 1)[1:-1])) for c in x.T]
    prior = (y.sum() + 1) / (len(y) + 2)
    model = AdditiveModel(edges, float(np.log(prior / (1 - prior))), [np.zeros(len(e) + 1) for e in edges], {})
    b = model.bins(x)
    total = np.full(len(y), model.bias)

    def slopes():
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for i, table in enumerate(model.tables):
            g, h = slopes()
            step = rate * _shallow_tree(np.bincount(b[:, i], g, len(table)), np.bincount(b[:, i], h, len(table)))
            table += step
            total += step[b[:, i]]

    width = n_bins // 4 + 1

    def cells(i, j):
        return b[:, i] // 4 * width + b[:, j] // 4

    def pair_sums(i, j):
        return [np.bincount(cells(i, j), s, width * width) for s in slopes()]

    def explained(pair):
        g, h = pair_sums(*pair)
        return (g ** 2 / (h + 1)).sum()

    for pair in sorted(combinations(range(len(edges)), 2), key=explained, reverse=True)[:n_pairs]:
        model.pairs[pair] = np.zeros((width, width))
    for _ in range(rounds // 4):
        for (i, j), table in model.pairs.items():
            g, h = pair_sums(i, j)
            step = rate * g / (h + 5)
            table += step.reshape(width, width)
            total += step[cells(i, j)]
    return model


def train(docs: DataFrame, labels: DataFrame, usable, label: str = "quality", doc_id: str = "doc_id",
          text: str = "text", fit_rows: int = FIT_ROWS) -> AdditiveModel:
    """Fit on labelled documents for which the condition ``usable`` over ``doc_id`` holds.

    At most ``fit_rows`` rows are used, chosen by a hash of the id; null labels
    are ignored.  Without any labelled row every text scores 0.5.
    """
    labels = (labels.filter(usable & F.col(label).isNotNull() & F.col(doc_id).isNotNull())
              .select(F.col(doc_id).alias("doc_id"), F.col(label).cast("double").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "label").limit(fit_rows))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).join(F.broadcast(labels), "doc_id")
    sample = (add_columns(rows.select("doc_id", "label", "text"), "text", "features array<double>, text string",
                          lambda part: [_lists(text_features(part.column("text"))), pa.nulls(part.num_rows, pa.string())])
              .select("doc_id", "label", "features").toPandas().sort_values(["doc_id", "label"]))
    if not len(sample):
        return AdditiveModel([np.zeros(0)] * len(FEATURES), 0.0, [np.zeros(1)] * len(FEATURES), {})
    return fit(np.stack(sample["features"]), sample["label"].to_numpy())


def _lists(values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * values.shape[1], pa.int32()),
                                    pa.array(values.ravel()))


def score_quality(docs: DataFrame, model: AdditiveModel, text: str = "text") -> DataFrame:
    """Add ``score``, the probability of label 1, to every row; null counts as an empty text.

    An input column named score is replaced.
    """
    return add_columns(docs, text, "score double",
                       lambda part: [model.score(text_features(part.column(text)))])
