"""Language identification with a small convolutional network over bytes.

Filters two, three and four bytes wide slide over fixed-length windows; each
filter keeps its maximum, and a softmax layer turns the maxima into language
probabilities.  A filter over one-hot bytes is a sum of table rows, so both
training and use are table look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiercast.llm.common import fold_of, utf8_slices
from hiercast.session import ship_package

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
UNDETERMINED = "und"


def windows(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and text end of every window of all texts, and the text each belongs to."""
    counts = np.maximum(1, -(-np.diff(bounds) // WINDOW))
    owner = np.repeat(np.arange(len(counts)), counts)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    return bounds[:-1][owner] + WINDOW * number, bounds[1:][owner], owner


def window_bytes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Windows as rows of bytes, zero-padded after the end of their text."""
    at = start[:, None] + np.arange(WINDOW)
    if not len(data):
        return np.zeros(at.shape, np.uint8)
    return np.where(at < end[:, None], data[np.minimum(at, len(data) - 1)], 0).astype(np.uint8)


@dataclass
class ByteNetwork:
    """``tables[w][i]``: what byte number i of a filter of width w adds; ``out``, ``bias``: softmax layer."""

    languages: list[str]
    tables: list[np.ndarray]
    out: np.ndarray
    bias: np.ndarray

    def activations(self, x: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Pooled filter values per window and where each maximum lies."""
        pooled, places = [], []
        for width, table in zip(WIDTHS, self.tables):
            span = WINDOW - width + 1
            conv = table[0][x[:, :span]]
            for i in range(1, width):
                conv = conv + table[i][x[:, i : i + span]]
            places.append(conv.argmax(1))
            pooled.append(conv.max(1))
        return np.concatenate(pooled, 1), places

    def pair_tables(self) -> list[list[tuple[int, np.ndarray]]]:
        """The same filters with look-ups by pairs of bytes, which halves the work of a scan."""
        joined = []
        for width, table in zip(WIDTHS, self.tables):
            parts = [(i, (table[i][:, None] + table[i + 1][None]).reshape(65536, -1)) for i in range(0, width - 1, 2)]
            joined.append(parts + ([(width - 1, table[-1])] if width % 2 else []))
        return joined

    def probabilities(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, joined: list, chunk: int = 256) -> np.ndarray:
        """Language probabilities of each window, a chunk of windows at a time."""
        found = []
        for a in range(0, len(start), chunk):
            part = window_bytes(data, start[a : a + chunk], end[a : a + chunk])
            pairs = part[:, :-1].astype(np.int32) * 256 + part[:, 1:]
            pooled = []
            for width, tables in zip(WIDTHS, joined):
                span, conv = WINDOW - width + 1, None
                for i, table in tables:
                    rows = table[(pairs if len(table) == 65536 else part)[:, i : i + span]]
                    conv = rows if conv is None else np.add(conv, rows, out=conv)
                pooled.append(conv.max(1))
            found.append(_softmax(np.tanh(np.concatenate(pooled, 1)) @ self.out + self.bias))
        return np.concatenate(found) if found else np.zeros((0, len(self.languages)))


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def fit_network(x: np.ndarray, labels: list[str], epochs: int = 12, rate: float = 0.02, batch: int = 64) -> ByteNetwork:
    """Train on windows ``x`` with Adam; classes count equally however frequent they are."""
    languages = sorted(set(labels))
    y = np.array([languages.index(v) for v in labels], int)
    rng = np.random.default_rng(7)
    tables = [rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    out = rng.normal(0, 0.1, (FILTERS * len(WIDTHS), max(1, len(languages)))).astype(np.float32)
    net = ByteNetwork(languages, tables, out, np.zeros(max(1, len(languages)), np.float32))
    if len(languages) < 2:
        return net
    weight = (len(y) / (len(languages) * np.bincount(y, minlength=len(languages))))[y].astype(np.float32)
    params = [*net.tables, net.out, net.bias]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    step = 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(y)), max(1, len(y) // batch)):
            pooled, places = net.activations(x[rows])
            hidden = np.tanh(pooled)
            delta = _softmax(hidden @ net.out + net.bias)
            delta[np.arange(len(rows)), y[rows]] -= 1
            delta *= weight[rows, None] / len(rows)
            back = (delta @ net.out.T) * (1 - hidden**2)
            grads = []
            for k, (width, place) in enumerate(zip(WIDTHS, places)):
                own, g = back[:, k * FILTERS : (k + 1) * FILTERS], np.zeros_like(net.tables[k])
                for i in range(width):  # only the bytes under each maximum learn
                    np.add.at(g[i], (x[rows][np.arange(len(rows))[:, None], place + i], np.arange(FILTERS)[None]), own)
                grads.append(g)
            grads += [hidden.T @ delta, delta.sum(0)]
            step += 1
            for p, g, (m, v) in zip(params, grads, moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


def identify_language(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
    folds: int = 3,
    held_out_fold: int = 1,
    max_windows: int = 6000,
) -> DataFrame:
    """One row per document: id, ``held_out``, ``lang_pred`` and ``score``.

    The network learns from at most ``max_windows`` windows, one from each of so
    many documents outside the held-out fold, chosen by a hash of the id.  Every
    window of every text is judged and the probabilities are averaged.  A null
    text or one without a letter is ``und`` with score 0, as is everything when
    no language is known.
    """
    ship_package(docs.sparkSession)
    at = F.pmod(F.xxhash64(F.col(key), F.lit(1)), F.greatest(F.lit(1), F.char_length(text) - WINDOW)).cast("int") + 1
    usable = F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}") & (fold_of(F.col(key), folds) != held_out_fold)
    sample = (
        docs.where(usable)
        .select(F.xxhash64(key).alias("order"), F.col(lang).alias("lang"), F.substring(F.col(text), at, F.lit(WINDOW)).alias("piece"))
        .orderBy("order", "lang", "piece").limit(max_windows).collect()
    )
    raw = [r.piece.encode()[:WINDOW] for r in sample]
    x = np.frombuffer(b"".join(p.ljust(WINDOW, b"\0") for p in raw), np.uint8).reshape(-1, WINDOW)
    net = fit_network(x, [r.lang for r in sample])

    def predict(batches: Iterator) -> Iterator:
        import pyarrow as pa

        joined = net.pair_tables()
        for batch in batches:
            n = batch.num_rows
            letters = np.array(batch.column(3).to_numpy(zero_copy_only=False), bool)
            data, bounds = utf8_slices(batch.column(2))
            start, end, owner = windows(bounds)
            mean = np.zeros((n, max(1, len(net.languages))))
            if n:
                cuts = np.flatnonzero(np.diff(owner, prepend=-1))
                mean = np.add.reduceat(net.probabilities(data, start, end, joined), cuts) / np.diff(np.r_[cuts, len(owner)])[:, None]
            known = letters & bool(net.languages)
            names = np.array([*net.languages, UNDETERMINED], object)
            best = np.where(known, mean.argmax(1), len(names) - 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(names[best], pa.string()), pa.array(np.where(known, np.clip(mean.max(1), 0, 1), 0.0))],
                ["key", "held_out", "lang_pred", "score"],
            )

    kind = docs.schema[key].dataType.simpleString()
    letter = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(F.col(key), F.coalesce(fold_of(F.col(key), folds) == held_out_fold, F.lit(False)), F.col(text), letter)
    return rows.mapInArrow(predict, f"key {kind}, held_out boolean, lang_pred string, score double").withColumnRenamed("key", key)
