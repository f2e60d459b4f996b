"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A document's 64 bits are the majority of its three-word shingles' hashes.  All
pairs of fingerprints that differ in a few bits are found with trees that
divide them by their Hamming distance from a vantage point.  By the triangle
inequality two close fingerprints have nearly the same distance, so the two
sides of a division only need to share a thin shell around the boundary, and
every close pair meets on one of them.

Fingerprints of different texts are all about 32 bits apart, and a shell of
three bits would hold a third of them.  But of two fingerprints that differ in
three bits, one half differs in one bit at most.  So each half has a tree of its
own, with a shell of one bit: shards overlap by a few per cent only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiercast.llm.arrow_text import in_parts, split_words
from hiercast.llm.near_duplicates import components
from hiercast.session import ship_package
from hiercast.sources.store import materialize

SHINGLE = 3
SEED = 42
HALVES = (0xFFFFFFFF, 0xFFFFFFFF << 32)
ALL_BITS = 2**64 - 1

#: Fingerprints that one task searches, about; their tree is fitted on a sample of at most SAMPLE.
SHARD = 50_000
SAMPLE = 200_000
#: Fingerprints in a leaf, compared pair by pair.
LEAF = 512
#: A division is taken at once if its larger side has no more than this share, and not at all beyond the other.
EVEN, UNEVEN = 0.65, 0.9


@dataclass
class Division:
    """Fingerprints up to ``radius`` from ``vantage`` go to ``near``, those from ``radius - shell + 1`` on to ``far``."""

    mask: int
    shell: int
    vantage: int
    radius: int
    near: "Division | int | None" = None
    far: "Division | int | None" = None

    def sides(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        distance = np.bitwise_count((prints ^ np.uint64(self.vantage)) & np.uint64(self.mask)).astype(np.int64)
        return distance <= self.radius, distance > self.radius - self.shell


def divide(prints: np.ndarray, views: list[tuple[int, int]], tries: int = 8) -> Division | None:
    """A fairly even division at the median distance; None where all leave most on one side.

    A view is a mask of the bits to compare and the shell that close pairs need there.
    """
    some = prints[:: max(1, len(prints) // 1024)]
    best, least = None, UNEVEN
    for mask, shell in views:
        for vantage in some[:: max(1, len(some) // tries)].tolist():
            distance = np.bitwise_count((some ^ np.uint64(vantage)) & np.uint64(mask))
            division = Division(mask, shell, vantage, int(np.partition(distance, len(some) // 2)[len(some) // 2]))
            larger = max(side.mean() for side in division.sides(some))
            if larger < least:
                best, least = division, larger
            if larger <= EVEN:
                return division
    return best


def fit_tree(sample: np.ndarray, mask: int, shell: int, leaf: int, first: int = 0) -> tuple["Division | int", int]:
    """A tree whose leaves are shard numbers from ``first`` on, with up to ``leaf`` of the sample each; and the next number."""
    division = divide(sample, [(mask, shell)]) if len(sample) > leaf else None
    if division is None:
        return first, first + 1
    near, far = division.sides(sample)
    division.near, first = fit_tree(sample[near], mask, shell, leaf, first)
    division.far, first = fit_tree(sample[far], mask, shell, leaf, first)
    return division, first


def shards_of(tree: "Division | int", prints: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each shard's number and the rows that belong to it; rows near a boundary are in several."""
    if isinstance(tree, int):
        yield tree, rows
    elif len(rows):
        near, far = tree.sides(prints[rows])
        yield from shards_of(tree.near, prints, rows[near])
        yield from shards_of(tree.far, prints, rows[far])


def _leaf_links(prints: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of a leaf with the first member of their linked group, others left out."""
    group, size = np.arange(len(prints)), max(1, 4_000_000 // len(prints))
    while True:
        lower = group.copy()
        for a in range(0, len(prints), size):  # in blocks, as a leaf that can't be divided may be large
            close = np.bitwise_count(prints[a : a + size, None] ^ prints[None, :]) <= bits
            if np.count_nonzero(close) > len(close):  # not only with themselves
                lower[a : a + size] = np.where(close, group[None, :], len(prints)).min(1)
        lower = lower[lower]
        if (lower == group).all():
            linked = np.flatnonzero(group != np.arange(len(prints)))
            return prints[linked], prints[group[linked]]
        group = lower


def close_prints(prints: np.ndarray, bits: int, half: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints with ``bits`` or fewer differing bits, at most half of them in ``half``.

    Within a leaf a group of close fingerprints is linked with its first member only, not in all pairs.
    """
    views = [(half, bits // 2), (ALL_BITS, bits)]
    links, waiting = [], [prints]
    while waiting:
        part = waiting.pop()
        division = divide(part, views) if len(part) > LEAF else None
        if division is None:
            links.append(np.stack(_leaf_links(part, bits)))
        else:
            waiting += [part[side] for side in division.sides(part)]
    return tuple(np.unique(np.concatenate(links, axis=1), axis=1))


def majority_bits(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each group of hashes, the number whose bits are set in over half of them; zero for none."""
    count, out = np.diff(bounds), np.zeros(len(bounds) - 1, np.uint64)
    some = np.flatnonzero(count)
    if len(some):
        for bit in range(64):
            ones = np.add.reduceat(hashes >> np.uint64(bit) & np.uint64(1), bounds[:-1][some])
            out[some] |= (2 * ones > count[some]).astype(np.uint64) << np.uint64(bit)
    return out


def text_fingerprints(texts) -> np.ndarray:
    """The fingerprints of an Arrow string array."""
    import pyarrow as pa
    import pyarrow.compute as pc
    from xxhash import xxh64_intdigest

    words, bounds = split_words(pc.ascii_lower(texts))
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words), " ")
    data = joined[0].as_py().encode() if len(words) else b""
    ends = np.cumsum(pc.binary_length(words).to_numpy(zero_copy_only=False).astype(np.int64) + 1) - 1
    starts = np.r_[0, ends + 1][: len(words)]
    count = np.diff(bounds)
    shingles = np.where(count > 0, np.maximum(count - SHINGLE + 1, 1), 0)
    per_text = np.r_[0, np.cumsum(shingles)]
    owner = np.repeat(np.arange(len(count)), shingles)
    first = bounds[owner] + np.arange(len(owner)) - per_text[owner]
    last = np.minimum(first + SHINGLE, bounds[owner + 1]) - 1
    hashes = (xxh64_intdigest(data[a:b], SEED) for a, b in zip(starts[first].tolist(), ends[last].tolist()))
    return majority_bits(np.fromiter(hashes, np.uint64, len(owner)), per_text)


def fingerprint(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, fingerprint`` for every row; the fingerprint's 64 bits are stored in a signed long.

    A-Z are lower-cased.  Shingles count as often as they occur; texts of one or
    two words are one shingle, and null, empty and blank texts have zero.
    """
    ship_package(docs.sparkSession)

    def measure(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in in_parts(batches, 1):
            prints = pa.array(text_fingerprints(batch.column(1)).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), prints], ["key", "fingerprint"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(docs[key].alias("key"), docs[text].alias("text")).mapInArrow(measure, f"key {kind}, fingerprint long")


def link_fingerprints(prints: DataFrame, bits: int = 3) -> DataFrame:
    """``key, centre``: links that connect all different fingerprints with ``bits`` or fewer differing bits.

    ``prints`` has one column of distinct longs.  Trees fitted on a bounded
    sample deal them to shards, where the search goes on with trees of its own.
    """
    total = prints.count()
    every = max(1, -(-total // SAMPLE))
    sample = prints.toDF("p").where(F.pmod(F.xxhash64("p"), F.lit(every)) == 0).toPandas()["p"].to_numpy(np.int64).view(np.uint64)
    leaf = max(16, SHARD // every)
    lower, first_of_upper = fit_tree(np.sort(sample), HALVES[0], bits // 2, leaf)
    upper, _ = fit_tree(np.sort(sample), HALVES[1], bits // 2, leaf, first_of_upper)

    def deal(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            own = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for tree in (lower, upper):
                for shard, rows in shards_of(tree, own, np.arange(len(own))):
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(rows), shard)), pa.array(own[rows].view(np.int64))], ["shard", "p"])

    def search(table):
        import pyarrow as pa

        half = HALVES[int(table.column("shard")[0].as_py() >= first_of_upper)]
        x, y = close_prints(np.sort(table.column("p").to_numpy().view(np.uint64)), bits, half)
        return pa.table({"key": x.view(np.int64), "centre": y.view(np.int64)})

    dealt = prints.mapInArrow(deal, "shard long, p long")
    return dealt.groupBy("shard").applyInArrow(search, "key long, centre long").distinct()


def group_by_fingerprint(docs: DataFrame, key: str = "doc_id", text: str = "text", bits: int = 3) -> DataFrame:
    """One row per row of ``docs``: ``key``, ``fingerprint`` and ``component_id``.

    Documents are linked when their fingerprints differ in ``bits`` or fewer
    bits; ``component_id`` is the smallest id that links lead to.  Texts without
    words have the fingerprint zero and are linked like any other.  Rows that
    repeat an id keep a row each; rows without an id get the component of the
    others, or null if all its ids are null.
    """
    prints = materialize(fingerprint(docs, key, text), "fingerprints")
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("key").alias("first")), "distinct-fingerprints")
    groups = components(link_fingerprints(distinct.select("fingerprint"), bits)).toDF("fingerprint", "group")
    placed = distinct.join(groups, "fingerprint", "left").withColumn("group", F.coalesce("group", "fingerprint"))
    placed = materialize(placed, "fingerprint-groups")
    firsts = placed.groupBy("group").agg(F.min("first").alias("component_id"))
    named = placed.join(firsts, "group").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")
