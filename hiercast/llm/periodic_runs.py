"""Passages that repeat one phrase over and over, found in grammar-compressed text.

The word ids of many documents are compressed together by pairing neighbours,
the most frequent pairs first (Re-Pair), until each document is one symbol.  A
passage that repeats a phrase lies within some symbol and crosses the boundary
between its two parts.  So each symbol's boundary is searched once, however
often the symbol occurs, and what is found is carried to all its places.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from hiercast.llm.arrow_text import in_parts, split_words
from hiercast.session import ship_package

#: Two primes below 2**31 and a base for each: blocks with equal hashes are taken as equal.
HASHES = ((2147483647, 1103515245), (2147483629, 1664525299))


class Blocks:
    """Compares blocks of a sequence of ids, any number at a time."""

    def __init__(self, ids: np.ndarray):
        self.tables = []
        for prime, base in HASHES:
            power, step = np.ones(1, np.int64), base
            while len(power) <= len(ids):
                power, step = np.r_[power, power * step % prime], step * step % prime
            sums = np.r_[0, np.cumsum((ids + 1) % prime * power[: len(ids)] % prime)]
            self.tables.append((prime, power, sums))

    def same(self, at: np.ndarray, ahead: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the block at ``at`` equals the one ``ahead`` places later."""
        equal = np.ones(len(at), bool)
        for prime, power, sums in self.tables:
            here = (sums[at + length] - sums[at]) % prime * power[ahead] % prime
            equal &= here == (sums[at + ahead + length] - sums[at + ahead]) % prime
        return equal

    def reach(self, at: np.ndarray, ahead: np.ndarray, limit: np.ndarray, step: int) -> np.ndarray:
        """Up to ``limit``, how far the text agrees with itself ``ahead`` places later: from ``at`` on, or before it."""
        low, high = np.zeros(len(at), np.int64), limit.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            good = self.same(at if step > 0 else at - middle, ahead, middle)
            low, high = np.where(good, middle, low), np.where(good, high, middle - 1)
        return low


def _each(count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every entry ``i``, ``count[i]`` rows of ``i`` and the numbers from 0."""
    owner = np.repeat(np.arange(len(count)), count)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)


def boundary_runs(ids, blocks: Blocks, start, middle, end, shortest: int, exponent: int) -> tuple:
    """Runs within ``start..end`` that touch ``middle``: symbol number, place, length and period.

    A run of at least four periods has two whole ones on one side of the
    boundary, so only periods whose next (or last) two blocks agree are measured.
    """
    whole, found = (end - start) // exponent, []
    for room, back in ((end - middle, 0), (middle - start, 1)):
        rule, period = _each(np.minimum(room * 2 // exponent, whole))
        period += 1
        at = middle[rule] - exponent // 2 * back * period
        good = ids[at] == ids[at + period]
        rule, period, at = rule[good], period[good], at[good]
        good = blocks.same(at, period, (exponent // 2 - 1) * period)
        found.append((rule[good], period[good], at[good]))
    rule, period, at = (np.concatenate(x) for x in zip(*found))
    before = blocks.reach(at, period, at - start[rule], -1)
    length = before + period + blocks.reach(at, period, end[rule] - at - period, 1)
    good = length >= np.maximum(shortest, exponent * period)
    return rule[good], (at - before)[good], length[good], period[good]


def _chosen(rank: np.ndarray) -> np.ndarray:
    """Places of the pairs to join: those that outrank both neighbours, every second one of equal pairs in a row."""
    padded = np.r_[-1, rank, -1]
    place = np.arange(len(rank))
    first = padded[:-2] != rank
    since = place - np.maximum.accumulate(np.where(first, place, 0))
    return np.flatnonzero((rank >= 0) & (since % 2 == 0) & (padded[:-2] <= rank) & (padded[2:] <= rank))


def periodic_runs(ids: np.ndarray, bounds: np.ndarray, shortest: int = 6, exponent: int = 4) -> tuple:
    """Start, length and period of all runs in documents of word ids, by start and then period.

    ``bounds`` are the documents' ends, from 0; no run crosses one.
    """
    blocks, found = Blocks(ids), []
    symbol, start = ids.astype(np.int64), np.arange(len(ids))
    end, document = start + 1, np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    while True:
        inside = document[1:] == document[:-1]
        if not inside.any():
            break
        pair = symbol[:-1] * (symbol.max() + 1) + symbol[1:]
        _, kind, uses = np.unique(pair[inside], return_inverse=True, return_counts=True)
        order = np.empty(len(uses), np.int64)
        order[np.argsort(uses, kind="stable")] = np.arange(len(uses))
        rank = np.full(len(pair), -1)
        rank[inside] = order[kind]
        left = _chosen(rank)
        _, shown, rule = np.unique(pair[left], return_index=True, return_inverse=True)
        one = left[shown]  # each new symbol is searched at its first place
        of, at, length, period = boundary_runs(ids, blocks, start[one], end[one], end[one + 1], shortest, exponent)
        by_rule = np.argsort(of, kind="stable")
        count = np.bincount(of, minlength=len(one))
        place, number = _each(count[rule])
        run = by_rule[(np.cumsum(count) - count)[rule[place]] + number]
        moved = start[left[place]] - start[one[of[run]]]
        found.append((at[run] + moved, length[run], period[run]))
        symbol[left], end[left] = symbol.max() + 1 + rule, end[left + 1]
        keep = np.ones(len(symbol), bool)
        keep[left + 1] = False
        symbol, start, end, document = symbol[keep], start[keep], end[keep], document[keep]
    return _longest(*(np.concatenate([f[i] for f in found] or [np.zeros(0, np.int64)]) for i in range(3)))


def _longest(start: np.ndarray, length: np.ndarray, period: np.ndarray) -> tuple:
    """One row per run: its smallest period, and no parts of a longer run with the same period."""
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    start, length, period = start[new], length[new], period[new]
    order = np.lexsort((-length, start, period))
    start, length, period = start[order], length[order], period[order]
    end = period * ((start + length).max(initial=0) + 1) + start + length
    new = np.ones(len(start), bool)
    new[1:] = end[1:] > np.maximum.accumulate(end)[:-1]
    start, length, period = start[new], length[new], period[new]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def find_periodic_runs(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shortest: int = 6, exponent: int = 4
) -> DataFrame:
    """One row per row of ``docs``: ``key``, ``runs`` and ``collapsed``.

    ``runs`` lists every longest stretch of at least ``shortest`` words that
    repeats a phrase ``exponent`` times or more (an even number), with its first word's number,
    its length and the phrase's length (``start, length, period``), by start and
    then period.  ``collapsed`` is the text with each phrase kept once per run,
    its words joined by one space.  A null, empty or blank text has no runs and
    collapses to an empty one.  Rows that repeat an id are searched one by one.
    """
    if exponent < 4 or exponent % 2:
        raise ValueError("exponent must be an even number of at least 4")
    ship_package(docs.sparkSession)

    def search(batches: Iterator) -> Iterator:
        import pyarrow as pa
        import pyarrow.compute as pc

        for batch in in_parts(batches, 1):
            words, bounds = split_words(batch.column(1))
            ids = words.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
            start, length, period = periodic_runs(ids, bounds, shortest, exponent)
            covered = np.zeros(len(ids) + 1, np.int64)
            np.add.at(covered, start + period, 1)
            np.add.at(covered, start + length, -1)
            keep = np.cumsum(covered)[:-1] == 0
            kept_ends = np.r_[0, np.cumsum(keep)][bounds]
            left = pa.ListArray.from_arrays(pa.array(kept_ends.astype(np.int32)), words.filter(pa.array(keep)))
            owner = np.searchsorted(bounds, start, "right") - 1
            runs = pa.StructArray.from_arrays(
                [pa.array(start - bounds[owner]), pa.array(length), pa.array(period)], ["start", "length", "period"]
            )
            of = np.searchsorted(start, bounds).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(of), runs), pc.binary_join(left, " ")],
                ["key", "runs", "collapsed"],
            )

    kind = docs.schema[key].dataType.simpleString()
    schema = f"key {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.select(docs[key].alias("key"), docs[text].alias("text")).mapInArrow(search, schema).withColumnRenamed("key", key)
