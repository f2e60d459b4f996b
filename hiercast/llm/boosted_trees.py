"""Quality classifier: histogram gradient-boosted trees over document statistics.

Trees are complete binary trees stored level by level in three arrays, so a
whole batch walks down all of them with a few numpy operations per level.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiercast.llm.common import fold_of, utf8_slices
from hiercast.session import ship_package

_SPECIAL = b"#*$%&|<>{}[]=\\^~_@+/"


def _byte_classes() -> np.ndarray:
    """One column per kind of byte: lower, upper, digit, space, newline, mark, sentence mark, other script."""
    b = np.arange(256)
    kinds = [
        (b >= 97) & (b <= 122), (b >= 65) & (b <= 90), (b >= 48) & (b <= 57), (b == 32) | (b == 9), b == 10,
        np.isin(b, list(_SPECIAL)), np.isin(b, list(b".,;:!?'\"()-")), b >= 128, b == 33,
    ]
    return np.stack(kinds, axis=1).astype(np.float64)


_CLASSES = _byte_classes()
N_FEATURES = _CLASSES.shape[1] + 7


def document_features(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Statistics of each UTF-8 text ``data[bounds[i]:bounds[i + 1]]``, one row each."""
    out = np.zeros((len(bounds) - 1, N_FEATURES))
    for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
        piece = data[a:b]
        shares = np.bincount(piece, minlength=256) @ _CLASSES / max(1, b - a)
        raw = piece.tobytes()
        tokens, lines = raw.split(), raw.split(b"\n")
        n = len(tokens)
        pairs = len(set(zip(tokens, tokens[1:]))) / max(1, n - 1)
        changes = sum(map(bytes.__ne__, tokens, tokens[1:])) / max(1, n - 1)
        out[i, :7] = np.log1p(b - a), np.log1p(n), len(set(tokens)) / max(1, n), pairs, changes, len(set(lines)) / len(lines), (b - a) / max(1, n)
        out[i, 7:] = shares
    return out


@dataclass
class Forest:
    """``feature``/``cut``: inner nodes per tree, level by level; ``leaf``: values per tree."""

    feature: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray
    start: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        total = np.full(len(x), self.start)
        rows = np.arange(len(x))
        depth = int(np.log2(self.leaf.shape[1])) if self.leaf.size else 0
        for feature, cut, leaf in zip(self.feature, self.cut, self.leaf):
            node = np.zeros(len(x), np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > cut[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit_forest(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 64, ridge: float = 1.0) -> Forest:
    """Boost ``trees`` trees on logistic loss; one class or no rows give a constant score."""
    share = (y.sum() + 1) / (len(y) + 2)
    start = float(np.log(share / (1 - share)))
    inner, leaves = 2**depth - 1, 2**depth
    if len(y) == 0 or y.min() == y.max():
        return Forest(np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, leaves)), start)
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(x.shape[1])]
    binned = np.stack([np.searchsorted(e, x[:, f], side="left") for f, e in enumerate(edges)], axis=1)
    total = np.full(len(y), start)
    forest: list[tuple] = []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        grad, hess = y - p, p * (1 - p)
        feature, cut, node = np.zeros(inner, np.int64), np.full(inner, np.inf), np.zeros(len(y), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            best = np.full(width, 1e-9)
            for f, e in enumerate(edges):
                if not len(e):
                    continue
                cell = (node - first) * (len(e) + 1) + binned[:, f]
                g = np.bincount(cell, grad, width * (len(e) + 1)).reshape(width, -1)
                h = np.bincount(cell, hess, width * (len(e) + 1)).reshape(width, -1)
                gl, hl = g.cumsum(1)[:, :-1], h.cumsum(1)[:, :-1]
                gt, ht = g.sum(1, keepdims=True), h.sum(1, keepdims=True)
                gain = gl**2 / (hl + ridge) + (gt - gl) ** 2 / (ht - hl + ridge) - gt**2 / (ht + ridge)
                at = gain.argmax(1)
                top = gain[np.arange(width), at]
                better = np.flatnonzero(top > best)
                best[better], feature[first + better], cut[first + better] = top[better], f, e[at[better]]
            node = 2 * node + 1 + (x[np.arange(len(y)), feature[node]] > cut[node])
        g, h = np.bincount(node - inner, grad, leaves), np.bincount(node - inner, hess, leaves)
        leaf = rate * g / (h + ridge)
        total += leaf[node - inner]
        forest.append((feature, cut, leaf))
    return Forest(*(np.stack(part) for part in zip(*forest)), start)


def _features(docs: DataFrame, key: str, text: str, label: str) -> tuple[np.ndarray, np.ndarray]:
    def measure(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            x = document_features(*utf8_slices(batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(x), pa.list_(pa.float64()))], ["y", "x"])

    rows = docs.select(F.col(label).cast("int"), text).mapInArrow(measure, "y int, x array<double>").collect()
    rows.sort(key=lambda r: (r.y, r.x))  # the fit must not depend on the order of arrival
    return np.array([r.x for r in rows]).reshape(-1, N_FEATURES), np.array([r.y for r in rows], float)


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    folds: int = 4,
    held_out_fold: int = 2,
    max_labelled: int = 20_000,
    min_score: float = 0.7,
) -> DataFrame:
    """One row per document: id, ``held_out``, ``score`` (0 to 1) and ``predicted``.

    The trees are fitted on at most ``max_labelled`` labelled documents outside
    the held-out fold, chosen by a hash of the id; every document is scored on
    its whole text.  Null texts count as empty.  Null labels are left out; with
    fewer than two classes all documents get the same score.
    """
    ship_package(docs.sparkSession)
    sample = (
        labels.where(F.col(label).isNotNull() & (fold_of(F.col(key), folds) != held_out_fold))
        .select(F.col(key).alias("_labelled"), F.col(label).alias("_label"))
        .orderBy(F.xxhash64("_labelled"), "_labelled", "_label").limit(max_labelled)
    )
    learn = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).join(
        F.broadcast(sample), F.col("_key") == F.col("_labelled")  # at most max_labelled rows
    )
    forest = fit_forest(*_features(learn, "_key", "_text", "_label"))

    def score(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            s = forest.score(document_features(*utf8_slices(batch.column(2))))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(s), pa.array((s >= min_score).astype(np.int32))],
                ["key", "held_out", "score", "predicted"],
            )

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key), F.coalesce(fold_of(F.col(key), folds) == held_out_fold, F.lit(False)), F.col(text))
    return rows.mapInArrow(score, f"key {kind}, held_out boolean, score double, predicted int").withColumnRenamed("key", key)
