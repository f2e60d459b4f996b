"""Quality rules: fixed text statistics and a hashed n-gram likelihood ratio.

Each word and word pair is hashed to one of many cells; their number grows with
the corpus.  A cell's count in trusted documents is compared with what the whole
corpus would give; a document's score is the mean log ratio of its n-grams.
"""

from __future__ import annotations

from math import log2, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiercast.llm.common import SPACE_CHARS, bind, words
from hiercast.sources.store import materialize

WINDOW = 8
#: Cells per root of the number of n-grams, as vocabularies grow about like that root.
CELLS = 128
#: Up to so many trusted ids, and so many cells, are sent to every task; beyond that texts and n-grams are shuffled to them.
MOST_SENT = 1 << 23
#: Bytes of text whose n-grams a task counts, at least, so that most counts of a cell are added up before the shuffle.
COUNTED_AT_ONCE = 100_000_000


def _covered_by_repeats(order: Column) -> Column:
    """Words inside windows whose key occurs again; ``order`` is sorted (key, position)."""
    same = lambda a, b: F.coalesce(a["key"] == b["key"], F.lit(False))
    again = F.filter(order, lambda x, i: same(x, F.get(order, i - 1)) | same(x, F.get(order, i + 1)))
    starts = F.sort_array(F.transform(again, lambda x: x["at"]))
    step = lambda s: F.transform(s, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(s, i + 1) - x, F.lit(WINDOW))))
    return bind(starts, lambda s: F.aggregate(step(s), F.lit(0), lambda a, x: a + x))


def _repeat_words(hashes: Column) -> Column:
    """Words in windows of eight words that are found twice or more in the text.

    A repeated window repeats at least six runs of three words, which most
    texts don't; only the others have their windows compared.
    """
    last = F.size(hashes) - (WINDOW - 1)
    threes = F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)))
    windows = F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice(hashes, i, WINDOW)))
    repeated = lambda keys: F.size(keys) - F.size(F.array_distinct(keys))
    pairs = lambda keys: F.sort_array(F.transform(keys, lambda k, i: F.struct(k.alias("key"), i.alias("at"))))
    found = lambda keys: F.when(repeated(keys) == 0, F.lit(0)).otherwise(bind(pairs(keys), _covered_by_repeats))
    return F.when((last < 2) | (bind(threes, repeated) < WINDOW - 2), F.lit(0)).otherwise(bind(windows, found))


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` (``key, text``) with the fixed statistics and the word ``hashes`` instead of the text (null: no words)."""
    lines = F.filter(F.split("text", "\n"), lambda x: F.trim(x, F.lit(SPACE_CHARS)) != "")
    split = docs.select("key", F.coalesce(F.col("text"), F.lit("")).alias("text")).select("*", words(F.col("text")).alias("words"))
    return split.select(
        "key",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size(F.split("text", r"[#*$%&|<>]")) - 1).cast("long").alias("n_symbols"),
        bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    ).withColumn("n_repeat_words", bind(F.col("hashes"), _repeat_words).cast("long"))


def ngram_cells(rows: DataFrame, keep: list[str], cells: int) -> DataFrame:
    """``keep`` and the ``cell`` of every word and pair of neighbouring words in ``hashes``; null for a text without words."""
    placed = rows.select(*keep, "hashes", F.posexplode_outer("hashes").alias("at", "word"))
    after = F.get("hashes", F.col("at") + 1)
    both = F.array(F.col("word"), F.when(after.isNotNull(), F.xxhash64("word", after)))
    grams = placed.select(*keep, "at", F.explode(both).alias("gram")).where(F.col("gram").isNotNull() | F.col("at").isNull())
    return grams.select(*keep, F.col("gram").bitwiseAND(F.lit(cells - 1)).alias("cell"))


def cell_number(size: int) -> int:
    """A power of two that grows with the root of the number of n-grams in ``size`` bytes, about two for six bytes."""
    return 1 << max(16, round(log2(CELLS * sqrt(size / 3 + 1))))


def likelihood_ratios(docs: DataFrame, trusted: DataFrame, cells: int, prior: float = 5.0) -> DataFrame:
    """``cell, ratio`` for every cell in use: log of its trusted count over the expectation.

    ``prior`` pseudo-counts keep rare cells near zero.
    """
    hashed = docs.join(trusted, "key", "left").select("good", F.transform(words(F.col("text")), lambda w: F.xxhash64(w)).alias("hashes"))
    counts = ngram_cells(hashed, ["good"], cells).where("cell is not null").groupBy("cell")
    counts = materialize(counts.agg(F.count("*").alias("n"), F.count("good").alias("good")), "ngram-counts")
    total, good = counts.agg(F.sum("n"), F.sum("good")).first()
    share = (good or 0) / (total or 1)
    return counts.select("cell", F.log((F.col("good") + prior) / (F.col("n") * share + prior)).alias("ratio"))


def judge_quality(
    docs: DataFrame,
    trusted: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    min_score: float = -0.12,
    cells: int | None = None,
) -> DataFrame:
    """One row per document: ids, fixed statistics, ``base_failed``, ``score`` and ``kept``.

    ``trusted`` holds the ids of trusted documents.  A null or empty text has no
    words and fails the fixed rules.  Rows that repeat an id are judged one by
    one.  Without trusted documents every ratio is zero, and the fixed
    rules alone decide.  ``cells`` is the number of cells for n-grams, a power of
    two; by default it follows from the corpus.
    """
    ids = materialize(trusted.select(F.col(trusted.columns[0]).alias("key")).distinct(), "trusted")
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    cells = cells or cell_number(size)
    counted = texts.coalesce(max(docs.sparkSession.sparkContext.defaultParallelism, size // COUNTED_AT_ONCE))
    sent = lambda table, size: F.broadcast(table) if size <= MOST_SENT else table.hint("merge")
    ratios = sent(likelihood_ratios(counted, sent(ids.withColumn("good", F.lit(1)), ids.count()), cells), cells)
    numbers = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    rows = measure(texts).withColumn("row", F.monotonically_increasing_id())
    placed = ngram_cells(rows, ["row", "key", *numbers], cells).join(ratios, "cell", "left")
    scored = placed.groupBy("row", "key").agg(*[F.max(n).alias(n) for n in numbers], F.avg("ratio").alias("score"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return scored.select(
        F.col("key").alias(key), *numbers, failed.alias("base_failed"), F.coalesce("score", F.lit(0.0)).alias("score")
    ).withColumn("kept", ~F.col("base_failed") & (F.col("score") >= min_score))
