"""Importance resampling: draw the documents that most resemble a target text collection.

Hashed n-grams of the corpus and of the target are counted in a fixed number of
buckets.  The log ratios of their shares form an array that scores every
document, and Gumbel noise from the document's id turns the best scores into a
random draw without replacement, weighted by importance.

Exact ranks come from parallel sorting by regular sampling: sorted runs give
splitters at regular places, rows go to the segment between two splitters, each
segment is sorted on its own, and counts of the segments before it complete the
ranks.  Segments that start beyond the last place to draw aren't sorted.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from hiercast.llm.arrow_text import in_parts, split_words
from hiercast.llm.common import utf8_slices
from hiercast.session import ship_package
from hiercast.sources.store import materialize

#: Rows that one task sorts, about; the most segments; and the samples for each splitter.
SEGMENT_ROWS = 20_000
MAX_SEGMENTS = 4096
OVERSAMPLE = 16

#: For each byte, the lower-case letter or digit it stands for; other ASCII characters separate words.
WORD_BYTES = bytes(
    b if b >= 0x80 or chr(b).isalnum() and not chr(b).isupper() else b + 32 if chr(b).isupper() else 0x20 for b in range(256)
)


def feature_buckets(texts, buckets: int, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all texts' runs of 1 to ``longest`` words in a row, the ``n + 1`` bounds of each text, and its words."""
    import pyarrow as pa
    import pyarrow.compute as pc

    data, ends = utf8_slices(texts)
    plain = pa.py_buffer(data.tobytes().translate(WORD_BYTES))
    words, bounds = split_words(pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(ends.astype(np.int64)), plain))
    count, parts = np.diff(bounds), []
    owner = np.repeat(np.arange(len(count)), count)
    for size in range(1, longest + 1):
        whole = owner[: max(0, len(owner) - size + 1)] == owner[size - 1 :]
        pieces = [words.slice(i, len(whole)) for i in range(size)]
        grams = (pc.binary_join_element_wise(*pieces, pa.scalar(" ", words.type)) if size > 1 else words).filter(pa.array(whole)).dictionary_encode()
        bucket = np.array([zlib.crc32(g.encode()) % buckets for g in grams.dictionary.to_pylist()], np.int64)
        parts.append((owner[: len(whole)][whole], bucket[grams.indices.to_numpy(zero_copy_only=False)]))
    owner, bucket = (np.concatenate(p) for p in zip(*parts))
    order = np.argsort(owner, kind="stable") if longest > 1 else slice(None)
    return bucket[order], np.searchsorted(owner[order], np.arange(len(count) + 1)), count


def bucket_counts(docs: DataFrame, text: str, buckets: int, longest: int) -> np.ndarray:
    """How many features of all texts fall in each bucket; every task sends one number per bucket at most."""

    def count(batches: Iterator) -> Iterator:
        import pyarrow as pa

        total = np.zeros(buckets, np.int64)
        for batch in in_parts(batches, 0):
            total += np.bincount(feature_buckets(batch.column(0), buckets, longest)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    found = docs.select(docs[text].alias("text")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    rows, out = found.toPandas(), np.zeros(buckets, np.int64)
    out[rows["bucket"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return out


def importance_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the log of the target's share over the corpus's, each count raised by one."""
    size = float(len(corpus))
    ratio = (target + 1.0) * (corpus.sum() + size) / ((corpus + 1.0) * (target.sum() + size))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def score_documents(docs: DataFrame, gains: np.ndarray, key: str, text: str, longest: int, seed: int) -> DataFrame:
    """``key, n_features, n_words, weight, score`` per row; ``score`` is null without an id."""

    def weigh(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in in_parts(batches, 1):
            bucket, bounds, words = feature_buckets(batch.column(1), len(gains), longest)
            sums = np.r_[0, np.cumsum(gains[bucket])]
            columns = [pa.array(np.diff(bounds)), pa.array(words), pa.array(np.diff(sums[bounds]))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["key", "n_features", "n_words", "weight"])

    kind = docs.schema[key].dataType.simpleString()
    weighed = docs.select(docs[key].alias("key"), docs[text].alias("text")).mapInArrow(
        weigh, f"key {kind}, n_features long, n_words long, weight long"
    )
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")).cast("binary"), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(uniform))).cast("long")
    return weighed.withColumn("score", F.col("weight") + noise)


def rank_highest(scored: DataFrame, eligible, percent: int) -> DataFrame:
    """``scored`` with ``rank``: 1, 2, 3... for the ``percent`` highest scores of eligible rows, else null.

    Equal scores go by ``key``.  The noise in the scores spreads rows so that no
    single score holds more than 1 in 2,700 of them, whatever the texts.
    """
    order = [F.col("score").desc(), F.col("key").asc(), F.col("n_features").asc()]
    joining = F.coalesce(eligible & F.col("score").isNotNull(), F.lit(False))
    total = scored.where(joining).count()
    draw = percent * total // 100
    segments = min(MAX_SEGMENTS, -(-total // SEGMENT_ROWS))
    splitters = np.zeros(0)
    if segments > 1:
        every = max(1, total // (segments * OVERSAMPLE))
        # The id holds the run's number and, in its low 33 bits, the row's place in the sorted run.
        runs = scored.where(joining).select("score").sortWithinPartitions(F.desc("score")).withColumn("at", F.monotonically_increasing_id())
        place = F.col("at").bitwiseAND(F.lit((1 << 33) - 1)) + F.pmod(F.xxhash64(F.shiftright("at", 33)), F.lit(every))
        samples = np.sort(runs.where(place % every == 0).toPandas()["score"].to_numpy(np.int64))[::-1]
        splitters = samples[len(samples) * np.arange(1, segments) // segments] if len(samples) else splitters

    @F.pandas_udf("int")
    def segment_of(score):
        import pandas as pd

        return pd.Series(np.searchsorted(-splitters, -score.to_numpy(), "left").astype(np.int32))

    segment = segment_of("score") if segments > 1 else F.lit(0)
    dealt = scored.withColumn("segment", F.when(joining, segment))
    if segments > 1:
        dealt = materialize(dealt, "segments")
    sizes = dict(dealt.where("segment is not null").groupBy("segment").count().collect())  # MAX_SEGMENTS at most
    before = [0, *accumulate(sizes.get(i, 0) for i in range(max(1, segments)))]
    drawn = sum(b < draw for b in before[:-1])
    ahead = F.element_at(F.lit(before), F.col("segment") + 1)
    local = F.row_number().over(W.partitionBy("segment").orderBy(*order)) + ahead
    sorted_part = dealt.where(F.col("segment") < drawn).withColumn("rank", F.when(local <= draw, local).cast("long"))
    rest = dealt.where(F.col("segment").isNull() | (F.col("segment") >= drawn)).withColumn("rank", F.lit(None).cast("long"))
    return sorted_part.unionByName(rest).drop("segment")


def resample(
    docs: DataFrame,
    target: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    target_text: str = "text",
    percent: int = 10,
    longest: int = 2,
    buckets: int = 10_000,
    min_words: int = 20,
    seed: int = 0,
) -> DataFrame:
    """One row per row of ``docs``: ``key, n_features, weight, score`` and ``rank``.

    Of the documents with at least ``min_words`` words, the ``percent`` with the
    highest scores are drawn and ranked from 1; for others ``rank`` is null.
    Words are runs of letters, digits and non-ASCII characters, A-Z lower-cased;
    features are all runs of 1 to ``longest`` words.  A null or empty text has no
    features and weight zero.  A row without an id has no score and isn't drawn.
    Rows that repeat an id have the same noise and are ranked one by one.  With
    an empty target all weights follow from the corpus's own counts.
    """
    ship_package(docs.sparkSession)
    gains = importance_gains(bucket_counts(docs, text, buckets, longest), bucket_counts(target, target_text, buckets, longest))
    scored = materialize(score_documents(docs, gains, key, text, longest, seed), "importance")
    ranked = rank_highest(scored, F.col("n_words") >= min_words, percent)
    return ranked.select(F.col("key").alias(key), "n_features", "weight", "score", "rank")
