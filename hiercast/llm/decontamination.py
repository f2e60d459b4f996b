"""Benchmark decontamination: shared n-grams, then local alignment.

Five-word sequences of the test items are looked up in every training text.
Where one occurs, the passage around it is aligned with the whole item
(Smith-Waterman over words), which scores exact, edited and partly reworded
copies alike.  Only passages that lack too many of the item's words to reach
the wanted score are spared the alignment.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiercast.llm.common import bind
from hiercast.session import ship_package
from hiercast.sources.store import materialize

SEED = 5
MATCH, MISMATCH, GAP = 2, -1, -1
#: Test items whose seeds are sent to all tasks at once; more items take more passes.
ITEMS_PER_PASS = 20_000
_STEP = 16


def word_hashes(text: Column) -> Column:
    """Hashes of the lower-cased words, punctuation left out; none for null."""
    parts = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.transform(F.array_remove(parts, ""), lambda w: F.xxhash64(w))


def seeds(rows: DataFrame, keep: str) -> DataFrame:
    """``keep, at, seed``: a hash of the five words from each place in ``words`` on."""
    placed = rows.select(keep, "words", F.posexplode("words").alias("at", "word"))
    following = [F.get("words", F.col("at") + i) for i in range(1, SEED)]
    return placed.select(keep, "at", F.when(following[-1].isNotNull(), F.xxhash64("word", *following)).alias("seed"))


def align(passages: list[np.ndarray], items: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment score of each passage with its item, and where it ends in the passage.

    All pairs advance together, one item word at a time.  A row's gaps along the
    passage are one running maximum, since a gap costs the same at each word.
    """
    width, height = max(map(len, passages)), max(map(len, items))
    p, q = np.zeros((len(passages), width), np.int64), np.zeros((len(items), height), np.int64)
    inside, lengths = np.zeros(p.shape, bool), np.array([len(i) for i in items])
    for row, (a, b) in enumerate(zip(passages, items)):
        p[row, : len(a)], inside[row, : len(a)], q[row, : len(b)] = a, True, b
    slope = -GAP * np.arange(width)
    above, best, end = np.zeros(p.shape, np.int64), np.zeros(len(p), np.int64), np.zeros(len(p), np.int64)
    for j in range(height):
        live = inside & (j < lengths)[:, None]
        step = np.where(p == q[:, j : j + 1], MATCH, MISMATCH)
        diagonal = np.concatenate([np.zeros((len(p), 1), np.int64), above[:, :-1]], 1) + step
        here = np.maximum(np.maximum(diagonal, above + GAP), 0)
        here = np.where(live, np.maximum.accumulate(here + slope, axis=1) - slope, 0)
        top = here.argmax(1)
        score = here[np.arange(len(p)), top]
        end = np.where(score > best, top + 1, end)
        best, above = np.maximum(best, score), here
    return best, end


def _matches(rows: DataFrame, item_seeds: DataFrame) -> DataFrame:
    """Where seeds of an item lie in a text: ``key, item, spot``, the text minus the item position in steps of ``_STEP``."""
    places = seeds(rows.select("key", word_hashes(F.col("text")).alias("words")), "key")
    shift = F.col("at") - F.col("item_at")
    return places.join(F.broadcast(item_seeds), "seed").select("key", "item", F.floor(shift / _STEP).alias("spot"))


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    min_score: float = 0.8,
) -> DataFrame:
    """One row per leaked pair: ``key, item, score, first_word, end_word``.

    ``score`` is the alignment score over that of a full copy of the item; the
    words bound the copy in the text, the end exclusive.  Every place that shares
    five words in a row with an item counts, however often they occur elsewhere:
    an edited version may be far more frequent than the item itself.  Null and
    empty texts and items of under five words match nothing.  Rows that repeat
    an id are searched as one; rows without an id are left out.
    """
    ship_package(docs.sparkSession)
    rows = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), F.col(text).alias("text"))
    items = materialize(
        benchmark.where(F.col(item).isNotNull()).select(F.col(item).alias("item"), word_hashes(F.col(item_text)).alias("words"))
        .where(F.size("words") >= SEED).dropDuplicates(["item"]),
        "leak-items",
    )
    all_seeds = seeds(items, "item").where(F.col("seed").isNotNull()).withColumnRenamed("at", "item_at")
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    found = None
    for number in range(passes):
        part = _matches(rows, all_seeds.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == number))
        found = part if found is None else found.union(part)
    spots = materialize(found.distinct(), "leak-spots")
    sizes = items.select("item", F.size("words").alias("size"))
    slack = F.ceil(F.col("size") / 4) + 4
    begin = F.greatest(F.lit(0), F.col("spot") * _STEP - slack)
    spans = spots.join(sizes, "item").select(
        "key", "item", begin.cast("int").alias("begin"), (F.col("spot") * _STEP + _STEP + F.col("size") + slack - begin).cast("int").alias("length")
    )
    wanted = spans.groupBy("key").agg(F.collect_set(F.struct("item", "begin", "length")).alias("spans"))  # bounded by the text
    cut = lambda w: F.transform(
        "spans", lambda s: F.struct(s["item"].alias("item"), s["begin"].alias("begin"), F.slice(w, s["begin"] + 1, s["length"]).alias("passage"))
    )
    passages = rows.join(wanted, "key").select("key", F.inline(bind(word_hashes(F.col("text")), cut)))

    def score(batches: Iterator) -> Iterator:
        for batch in batches:
            for a in range(0, len(batch), 500):
                part = batch.iloc[a : a + 500]
                if not len(part):
                    continue
                texts, tests = list(part["passage"]), list(part["words"])
                best, end = align(texts, tests)
                full = MATCH * np.array([len(t) for t in tests])
                _, back = align([t[:e][::-1] for t, e in zip(texts, end)], [t[::-1] for t in tests])
                yield part[["key", "item"]].assign(
                    score=best / full, first_word=part["begin"] + end - back, end_word=part["begin"] + end
                )

    types = f"key {docs.schema[key].dataType.simpleString()}, item {benchmark.schema[item].dataType.simpleString()}"
    # Each word that the passage lacks costs at least its match.
    near = F.size(F.array_except("words", "passage")) <= (1 - min_score) * F.size("words") + 1e-9
    scored = passages.join(items, "item").where(near).select("key", "item", "begin", "passage", "words").mapInPandas(
        score, f"{types}, score double, first_word long, end_word long"
    )
    best = F.max(F.struct("score", -F.col("first_word"), "end_word"))
    return (
        scored.where(F.col("score") >= min_score).groupBy("key", "item").agg(best.alias("b"))
        .select(F.col("key").alias(key), F.col("item").alias(item), "b.score", (-F.col("b.col2")).alias("first_word"), "b.end_word")
    )
