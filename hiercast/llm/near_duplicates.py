"""Near-duplicate documents by ProbMinHash signatures, banding and verification.

A document's five-word shingles are weighted by how often they occur.  Each
shingle sends arrivals of a Poisson process, its weight being the rate, to
random registers; a register keeps the shingle that arrives first.  Two
documents agree in a register with their probability Jaccard similarity.
Documents that repeat a shingle are sketched with equal weights too, as a
passage repeated in one text only would hide that their sets are alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiercast.llm.common import words
from hiercast.session import ship_package
from hiercast.sources.store import materialize

SHINGLE = 5
BANDS = 20
ROWS = 5
REGISTERS = BANDS * ROWS

#: Words that a task sketches at a time; a longer text is sketched alone.
WORDS_AT_ONCE = 400_000

#: Cells in which shingles are counted to tell rare from frequent ones.
CELLS = 1 << 18

#: Keys that are sent to all tasks rather than shuffled with what they select.
MOST_SENT = 1 << 22

_U = np.uint64


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers (the SplitMix64 finaliser)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def weighted_shingles(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document number, 32-bit shingle and its count, sorted, from all documents' word hashes."""
    lengths = np.diff(bounds)
    owner = np.repeat(np.arange(len(lengths), dtype=np.uint64), lengths)
    n = len(hashes) - SHINGLE + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    value = hashes[:n].copy()
    for i in range(1, SHINGLE):
        value = value * _U(0x9E3779B97F4A7C15) + hashes[i : i + n]
    whole = owner[:n] == owner[SHINGLE - 1 :]
    keyed = np.sort((owner[:n][whole] << _U(32)) | (_mix(value[whole]) >> _U(32)))
    first = np.flatnonzero(np.r_[True, keyed[1:] != keyed[:-1]]) if len(keyed) else np.zeros(0, np.int64)
    keyed, counts = keyed[first], np.diff(np.r_[first, len(keyed)])
    return (keyed >> _U(32)).astype(np.int64), keyed & _U(0xFFFFFFFF), counts


def signatures(owner: np.ndarray, shingle: np.ndarray, weight: np.ndarray, documents: int) -> np.ndarray:
    """A (documents, REGISTERS) array of the first shingle to arrive; zeros without shingles.

    A shingle stops sending once its next arrival is later than the latest one
    kept in its document, since later ones can't win any register.
    """
    kept = np.full(documents * REGISTERS, np.iinfo(np.uint64).max, np.uint64)
    element, rate, base = shingle, weight.astype(np.float64), owner * REGISTERS
    time, number = np.zeros(len(element)), 0
    while len(element):
        draw = _mix(_mix(element + _U(1)) + _U(number * 0x9E3779B97F4A7C15 % 2**64))
        time = time - np.log(((draw >> _U(11)).astype(np.float64) + 0.5) / 2**53) / rate
        register = ((draw & _U(0x7FF)) * _U(REGISTERS) >> _U(11)).astype(np.int64)
        stamp = time.astype(np.float32).view(np.uint32).astype(np.uint64)  # positive floats sort like their bits
        np.minimum.at(kept, base + register, (stamp << _U(32)) | element)
        latest = kept.reshape(documents, REGISTERS).max(1) >> _U(32)
        going = np.flatnonzero(stamp <= latest[base // REGISTERS])
        element, rate, base, time, number = element[going], rate[going], base[going], time[going], number + 1
    kept = kept.reshape(documents, REGISTERS)
    return np.where(kept == np.iinfo(np.uint64).max, _U(0), kept & _U(0xFFFFFFFF))


def _band_hashes(owner: np.ndarray, shingle: np.ndarray, weight: np.ndarray, documents: int) -> np.ndarray:
    """A (documents, BANDS) array: a hash of each band's number and registers."""
    rows = signatures(owner, shingle, weight, documents).reshape(documents, BANDS, ROWS)
    band = np.tile(_mix(np.arange(1, BANDS + 1, dtype=np.uint64)), (documents, 1))
    for i in range(ROWS):
        band = _mix(band + rows[:, :, i] + _U(1))
    return band


def bands(owner: np.ndarray, shingle: np.ndarray, counts: np.ndarray, documents: int) -> tuple[np.ndarray, np.ndarray]:
    """All documents' different bands in a row, and how many each has; none without shingles.

    Where no shingle repeats, the weighted bands are those of the plain set.
    Other documents get the latter as well, so that all share one kind.
    """
    weighted = _band_hashes(owner, shingle, 1 + np.log(counts), documents)
    plain, repeats = weighted.copy(), np.bincount(owner[counts > 1], minlength=documents) > 0
    own = repeats[owner]
    plain[repeats] = _band_hashes((np.cumsum(repeats) - 1)[owner[own]], shingle[own], np.ones(own.sum()), repeats.sum())
    filled = np.bincount(owner, minlength=documents) > 0
    keep = np.hstack([np.repeat(filled[:, None], BANDS, 1), plain != weighted])
    return np.hstack([weighted, plain])[keep], keep.sum(1)


def _in_parts(batches: Iterator, column: int) -> Iterator:
    """The rows of Arrow batches in parts of about ``WORDS_AT_ONCE`` list elements, which bounds a task's memory."""
    for batch in batches:
        if batch.num_rows:
            ends = np.asarray(batch.column(column).offsets, np.int64)[1:]
            cuts = np.flatnonzero(np.diff((ends - ends[0]) // WORDS_AT_ONCE)) + 1
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
                yield batch.slice(a, b - a)


def sketch(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``key, h1, h2, bands, shingles`` per document; short texts have neither bands nor shingles.

    ``h1`` and ``h2`` are equal for texts with the same words.
    """
    ship_package(docs.sparkSession)

    def measure(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in _in_parts(batches, 3):
            lists, n = batch.column(3), batch.num_rows
            bounds = np.asarray(lists.offsets, np.int64)
            hashes = np.asarray(lists.values, np.int64)[bounds[0] : bounds[-1]].view(np.uint64)
            owner, shingle, counts = weighted_shingles(hashes, bounds - bounds[0])
            band, some = bands(owner, shingle, counts, n)
            ends = np.r_[0, np.cumsum(np.bincount(owner, minlength=n))].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(i) for i in range(3)),
                    pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(some)].astype(np.int32)), pa.array(band.view(np.int64))),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(shingle.astype(np.uint32).view(np.int32))),
                ],
                ["key", "h1", "h2", "bands", "shingles"],
            )

    hashed = docs.select(F.col(key).alias("key"), F.transform(words(F.lower(F.col(text))), lambda w: F.xxhash64(w)).alias("w"))
    rows = hashed.select("key", F.xxhash64("w").alias("h1"), F.xxhash64(F.lit(1), "w").alias("h2"), "w")
    kind = docs.schema[key].dataType.simpleString()
    return rows.mapInArrow(measure, f"key {kind}, h1 long, h2 long, bands array<long>, shingles array<int>")


def _of_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows with one of the keys; long rows only move if the keys are too many to be sent to them."""
    keys = materialize(keys.distinct(), "near-keys")
    return rows.join(F.broadcast(keys) if keys.count() <= MOST_SENT else keys, "key")


def _with_centres(slots: DataFrame) -> DataFrame:
    """Every slot with the centre of its bucket: the document that shares buckets with most others."""
    reach = slots.groupBy("key").agg(F.sum("size").alias("reach"))
    centres = slots.join(reach, "key").groupBy("band").agg(F.max(F.struct("reach", "key", "n")).alias("top"))
    return slots.join(centres.select("band", F.col("top.key").alias("centre"), F.col("top.n").alias("centre_n")), "band")


def _near_size(n: str, other: str, similarity: float) -> Column:
    """Whether sets of these sizes can be alike at all."""
    return F.least(n, other) >= similarity * F.greatest(n, other)


def _verified(pairs: DataFrame, shingles: DataFrame, similarity: float) -> DataFrame:
    """The pairs of ``key`` and ``centre`` whose sets of shingles are alike."""
    other = shingles.select(F.col("key").alias("centre"), F.col("shingles").alias("others"))
    both = F.size(F.array_intersect("shingles", "others"))
    alike = both >= similarity * (F.size("shingles") + F.size("others") - both)
    return pairs.join(shingles, "key").join(other, "centre").where(alike).select(pairs.columns)


def _cell_uses(shingles: DataFrame) -> np.ndarray:
    """How often the shingles of each of ``CELLS`` cells occur; a frequent shingle makes its cell frequent."""

    def count(batches: Iterator) -> Iterator:
        import pyarrow as pa

        total = np.zeros(CELLS, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(zero_copy_only=False) & (CELLS - 1), minlength=CELLS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])], ["cell", "n"])

    found = shingles.select("shingles").mapInArrow(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    uses = np.zeros(CELLS, np.int64)
    uses[found["cell"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return uses


def _rare_shingles(shingles: DataFrame, uses: np.ndarray, similarity: float) -> DataFrame:
    """``key, place, shingle``: the rarest shingles of each document, one of which every text like it has too.

    Two sets that are alike share so much that they can't differ in all of
    these.  ``place`` counts from 1, the rarest, in one order for all documents.
    Any such order loses no link; this one goes by the ``uses`` of a shingle's cell,
    which needs no join and leaves only about a fifth of all shingles to shuffle.
    """

    def choose(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in _in_parts(batches, 1):
            lists = batch.column(1)
            bounds = np.asarray(lists.offsets, np.int64)
            value, n = lists.flatten().to_numpy(zero_copy_only=False), np.diff(bounds)
            owner = np.repeat(np.arange(len(n)), n)
            order = np.lexsort((value, uses[value & (CELLS - 1)], owner))
            place = np.arange(len(value)) - np.repeat(bounds[:-1] - bounds[0], n) + 1
            keep = place <= (n - np.ceil(similarity * n - 1e-9) + 1)[owner]
            columns = [batch.column(0).take(pa.array(owner[keep])), pa.array(place[keep].astype(np.int32)), pa.array(value[order][keep])]
            yield pa.RecordBatch.from_arrays(columns, ["key", "place", "shingle"])

    kind = shingles.schema["key"].dataType.simpleString()
    return shingles.select("key", "shingles").mapInArrow(choose, f"key {kind}, place int, shingle int")


def _links_across(placed: DataFrame, members: DataFrame, shingles: DataFrame, similarity: float) -> DataFrame:
    """``key, centre``: pairs of groups that a link between documents of one bucket connects.

    Of two documents in different groups, one at least is not in the group of
    their bucket's centre.  Such documents meet all others of these buckets with
    which they share a rare shingle, which no link escapes.  A passage that many
    documents share fills buckets with texts that are not alike, but its
    shingles are frequent and seldom count among the rarest ones.
    """
    group = members.select("key", "group")
    centre_group = group.toDF("centre", "centre_group")
    apart = materialize(
        placed.join(group, "key").join(centre_group, "centre")
        .where("size > 2 and group != centre_group").select("band", "key"),  # of two documents, one is the centre
        "near-apart",
    )
    near = placed.where("key != centre").join(apart.select("band").distinct(), "band").select("key")
    rare = materialize(
        _rare_shingles(_of_keys(shingles, near), _cell_uses(shingles), similarity).join(members, "key")
        .join(apart.select("key", F.lit(True).alias("apart")).distinct(), "key", "left"),
        "near-rare",
    )
    other = rare.select("shingle", "key", "n", "place", "group", "apart").toDF(
        "shingle", "centre", "centre_n", "centre_place", "centre_group", "centre_apart"
    )
    # From the first shingle that both have on, enough must follow in both.
    follow = 1 + F.least(F.col("n") - F.col("place"), F.col("centre_n") - F.col("centre_place"))
    enough = follow >= similarity / (1 + similarity) * (F.col("n") + F.col("centre_n")) - 1e-9
    once = F.col("centre_apart").isNull() | (F.col("key") > F.col("centre"))
    pairs = (
        rare.where("apart").join(other, "shingle")
        .where((F.col("group") != F.col("centre_group")) & once & _near_size("n", "centre_n", similarity) & enough)
        .select("key", "centre", "group", "centre_group").distinct()
    )
    return _verified(pairs, shingles, similarity).select(F.col("group").alias("key"), F.col("centre_group").alias("centre"))


def components(links: DataFrame) -> DataFrame:
    """``key, group``: the smallest key that each linked key is connected with.

    Every round takes the smallest group among a key's neighbours and then the
    group's own group, so that long chains shorten quickly.
    """
    both = materialize(links.union(links.select("centre", "key")).toDF("key", "other").distinct(), "near-links")
    groups = materialize(both.groupBy("key").agg(F.least(F.col("key"), F.min("other")).alias("group")), "near-groups")
    while True:
        near = both.join(groups.withColumnRenamed("key", "other"), "other").groupBy("key").agg(F.min("group").alias("near"))
        lower = groups.join(near, "key").select("key", F.col("group").alias("was"), F.least("group", "near").alias("group"))
        top = groups.select(F.col("key").alias("group"), F.col("group").alias("top"))
        nxt = materialize(lower.join(top, "group", "left").select("key", "was", F.least("group", "top").alias("group")), "near-groups")
        if nxt.where("was != group").isEmpty():
            return nxt.select("key", "group")
        groups = nxt.select("key", "group")


def group_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = 0.8) -> DataFrame:
    """One row per document with an id: id, ``class_id`` and ``n_copies`` with the same words.

    Documents are in one class when links between texts whose sets of five-word
    shingles are at least ``similarity`` alike connect them; ``class_id`` is the
    smallest id in the class.  Texts with the same words, in any case and with
    any spaces, are copies; so are null and empty texts.  Texts under five words
    have no shingles and only match copies.  Rows without an id are left out.

    Two texts that are alike share a band with probability 0.9997 or more.  In a
    bucket, all documents are first compared with one centre, which joins large
    groups of copies; then those of different groups are compared exactly.
    """
    sketches = materialize(sketch(docs.where(F.col(key).isNotNull()), key, text), "near-sketches")
    copies = sketches.groupBy("h1", "h2").agg(F.min("key").alias("first"), F.count("*").alias("n_copies"))
    first = copies.select(F.col("first").alias("key"))
    slots = (
        sketches.select("key", F.size("shingles").alias("n"), "bands").join(first, "key")
        .select(F.explode("bands").alias("band"), "key", "n")
    )
    sizes = slots.groupBy("band").agg(F.count("*").alias("size")).where(F.col("size") > 1)
    shared = materialize(slots.join(sizes, "band"), "near-slots")
    shingles = materialize(  # of the few documents that share a band with another
        _of_keys(sketches.select("key", "shingles"), shared.select("key")), "near-shingles"
    )
    placed = materialize(_with_centres(shared), "near-placed")
    pairs = placed.where((F.col("key") != F.col("centre")) & _near_size("n", "centre_n", similarity)).select("key", "centre").distinct()
    with_centre = components(_verified(pairs, shingles, similarity))
    members = materialize(
        shingles.select("key", F.size("shingles").alias("n")).join(with_centre, "key", "left").select("key", "n", F.coalesce("group", "key").alias("group")),
        "near-members",
    )
    across = components(_links_across(placed, members, shingles, similarity)).toDF("group", "top")
    groups = members.join(across, "group", "left").select(F.col("key").alias("first"), F.coalesce("top", "group").alias("group"))
    grouped = copies.select("h1", "h2", "first", "n_copies").join(groups, "first", "left")
    return sketches.select("key", "h1", "h2").join(grouped, ["h1", "h2"]).select(
        F.col("key").alias(key), F.coalesce("group", "first").alias("class_id"), "n_copies"
    )
