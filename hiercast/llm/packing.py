"""Best-fit packing of documents into training sequences of a fixed length.

Open sequences are kept in order of the room they have left.  A document goes
to the fullest one that still has room and holds neither its source nor a copy
of it; the search moves on to the next roomier one until it finds that.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiercast.session import ship_package

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Bytes of text that one task packs at a time.
BLOCK_BYTES = 8_000_000


def pack(sizes: list[int], sources: list[int], clusters: list[int], capacity: int) -> list[list[int]]:
    """Assign pieces to bins; returns the piece numbers of each bin.

    ``sources`` and ``clusters`` are bitmaps with the bit of each piece's source
    and cluster, or 0 where nothing conflicts.  Large pieces go first.
    """
    bins: list[list[int]] = []
    held: list[tuple[int, int]] = []
    room: list[tuple[int, int]] = []  # (words left, bin), sorted
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        at = bisect_left(room, (sizes[i], -1))
        while at < len(room) and (held[room[at][1]][0] & sources[i] or held[room[at][1]][1] & clusters[i]):
            at += 1
        if at < len(room):
            left, b = room.pop(at)
        else:
            left, b = capacity, len(bins)
            bins.append([])
            held.append((0, 0))
        bins[b].append(i)
        held[b] = held[b][0] | sources[i], held[b][1] | clusters[i]
        if left > sizes[i]:
            insort(room, (left - sizes[i], b))
    return bins


def split_text(text: str, capacity: int) -> list[tuple[int, int, int]]:
    """(start, end, words) of pieces of at most ``capacity`` words; together they are the text."""
    starts = [m.start() for m in _WORD.finditer(text)]
    cuts = [0, *starts[capacity::capacity], len(text)]
    return [(a, b, min(capacity, len(starts) - k * capacity)) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]


def _bits(values: list) -> list[int]:
    """A bit for each value that occurs more than once, 0 for others and null."""
    seen, twice = set(), {}
    for v in values:
        if v is not None and v == v:
            if v in seen:
                twice.setdefault(v, 1 << len(twice))
            seen.add(v)
    return [twice.get(v, 0) for v in values]


def pack_documents(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    cluster: Column | None = None,
    capacity: int = 2048,
) -> DataFrame:
    """One row per sequence: ``sequence_id, n_words, doc_ids, starts, ends, text``.

    Piece number i of a sequence is characters ``starts[i]`` to ``ends[i]`` of
    document ``doc_ids[i]``; every character of every text is in one sequence.
    Texts over ``capacity`` words are cut before a word; pieces are joined by a
    blank line.  ``cluster`` names groups of copies; by default, texts that are
    equal but for case.  A sequence holds one document of a source and of a
    cluster at most; null never conflicts.  Null and empty texts are left out;
    texts of spaces take no room.  Documents are packed in blocks of about
    ``BLOCK_BYTES`` dealt by a hash, so that no source or cluster gathers in one.
    """
    ship_package(docs.sparkSession)
    alike = F.xxhash64(F.lower(F.col(text))) if cluster is None else cluster
    rows = docs.where(F.length(text) > 0).select(
        F.col(key).alias("key"), F.col(text).alias("text"), F.col(source).alias("source"), alike.alias("cluster")
    )
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = max(1, round(total / BLOCK_BYTES))
    block = F.pmod(F.xxhash64("key", F.length("text")), F.lit(blocks)).alias("block")

    def fill(part):
        import pandas as pd

        part = part.sort_values(["key", "text"], kind="stable")
        texts, sources, clusters = part["text"].tolist(), _bits(part["source"].tolist()), _bits(part["cluster"].tolist())
        pieces = [(i, a, b, n) for i, t in enumerate(texts) for a, b, n in split_text(t, capacity)]
        bins = pack([p[3] for p in pieces], [sources[p[0]] for p in pieces], [clusters[p[0]] for p in pieces], capacity)
        first, keys = int(part["block"].iloc[0]) << 32, part["key"].tolist()
        out = []
        for number, members in enumerate(bins):
            own = [pieces[i] for i in members]
            out.append((
                first + number, sum(p[3] for p in own), [keys[p[0]] for p in own], [p[1] for p in own], [p[2] for p in own],
                "\n\n".join(texts[i][a:b] for i, a, b, _ in own),
            ))
        return pd.DataFrame(out, columns=["sequence_id", "n_words", "doc_ids", "starts", "ends", "text"])

    kind = docs.schema[key].dataType.simpleString()
    return rows.select("*", block).groupBy("block").applyInPandas(
        fill, f"sequence_id long, n_words long, doc_ids array<{kind}>, starts array<int>, ends array<int>, text string"
    )

