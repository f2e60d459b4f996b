"""Line de-duplication across documents.

Lines are normalised and hashed; a hash found in enough documents keeps its
lines only in the document with the smallest id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiercast.llm.common import SPACE_CHARS, ascii_lower, bind
from hiercast.sources.store import materialize


def lines_of(text: Column) -> Column:
    """The lines of a text; null and empty have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_key(line: Column) -> Column:
    """A line as it is compared: without spaces at its ends, A-Z lower-cased."""
    return ascii_lower(F.trim(line, F.lit(SPACE_CHARS)))


def repeated_lines(docs: DataFrame, key: str, text: str, min_chars: int, min_documents: int) -> DataFrame:
    """``key, dropped``: the positions each document loses, in order.

    Lines travel as 128-bit hashes.  A document names each line once, so the
    count per hash is one of documents, and it is combined before the shuffle.
    """
    keys = F.transform(lines_of(F.col(text)), line_key)
    rows = docs.select(F.col(key).alias("key"), keys.alias("lines"))
    two = lambda c: [F.xxhash64(c).alias("h1"), F.xxhash64(F.lit(1), c).alias("h2")]
    once = rows.select("key", F.explode(F.array_distinct("lines")).alias("line")).where(F.char_length("line") >= min_chars)
    owners = materialize(  # a table of its own, so that the join can split a frequent line over tasks
        once.select("key", *two(F.col("line"))).groupBy("h1", "h2")
        .agg(F.count("*").alias("documents"), F.min("key").alias("owner"))
        .where(F.col("documents") >= min_documents).drop("documents"),
        "repeated-lines",
    )
    every = rows.select("key", F.posexplode("lines").alias("at", "line")).where(F.char_length("line") >= min_chars)
    return (
        every.select("key", "at", *two(F.col("line"))).join(owners, ["h1", "h2"])
        .where(~F.col("key").eqNullSafe(F.col("owner")))
        .groupBy("key").agg(F.sort_array(F.collect_set("at")).alias("dropped"))
    )


def drop_repeated_lines(
    docs: DataFrame, key: str = "doc_id", text: str = "text", min_chars: int = 10, min_documents: int = 2
) -> DataFrame:
    """``docs`` with repeated lines removed from ``text``, plus ``n_lines`` and ``n_dropped``.

    Keys of at least ``min_chars`` characters found in ``min_documents`` or more
    documents stay only in the smallest id holding them.  All other lines keep
    their order.  A text that loses nothing is returned as it was, null too.
    Ids are expected to be unique; rows without an id lose every such line that
    a row with an id holds.  Columns of ``docs`` named like the two new ones are
    replaced.
    """
    rows = docs.select(F.col(key).alias("key"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    drops = repeated_lines(docs, key, text, min_chars, min_documents).withColumnRenamed("key", "of")
    joined = rows.join(drops, F.col("key").eqNullSafe(F.col("of")), "left")
    body = F.col("doc")[text]
    count = lambda lines: F.sequence(F.lit(0), F.size(lines) - 1)
    rest = bind(
        lines_of(body),
        lambda lines: F.array_join(F.transform(F.array_except(count(lines), F.col("dropped")), lambda i: F.get(lines, i)), "\n"),
    )
    changed = F.when(F.col("dropped").isNull(), body).otherwise(rest)
    others = [F.col("doc")[c].alias(c) if c != text else changed.alias(c) for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return joined.select(
        *others,
        F.size(lines_of(body)).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )
