"""Fingerprints and their links against plain versions, on made-up texts and bits."""

import re

import numpy as np
import xxhash

from hiercast.llm import fingerprints


def plain_fingerprint(text):
    low = (text or "").translate({i: i + 32 for i in range(65, 91)})
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, bits=3):
    """Smallest reachable id per id, by comparing every pair."""
    ids = list(prints)
    best = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for i in ids:
            low = min(best[j] for j in ids if (prints[i] ^ prints[j]).bit_count() <= bits)
            if low < best[i]:
                best[i], changed = low, True
    return best


def test_fingerprints_and_components_equal_a_plain_version(spark, odd_docs, no_docs):
    docs = odd_docs.unionByName(odd_docs.withColumn("doc_id", odd_docs.doc_id + 100))
    texts = {r.doc_id: r.text for r in docs.collect()}
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    got = {r.doc_id: r for r in fingerprints.group_by_fingerprint(docs).collect()}
    assert {i: r.fingerprint % 2**64 for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == plain_components(prints)
    assert fingerprints.group_by_fingerprint(no_docs).count() == 0


def flipped(rng, prints, most):
    out = prints.copy()
    for _ in range(most):
        out ^= np.uint64(1) << rng.integers(0, 64, len(out), dtype=np.uint64)
    return out


def all_links(prints, bits):
    close = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= bits
    return {(int(prints[i]), int(prints[j])) for i, j in zip(*np.nonzero(close)) if i != j}


def connected(links):
    group = {}
    find = lambda x: x if group.setdefault(x, x) == x else find(group[x])
    for a, b in links:
        group[find(int(a))] = find(int(b))
    return find


def test_trees_lose_no_link(spark, monkeypatch):
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2**64, 1500, dtype=np.uint64)
    hot = flipped(rng, np.full(800, base[0]), 4)  # one large group of near copies
    half = (base[:400] & np.uint64(0xFFFFFFFF)) | np.uint64(7 << 40)  # equal upper halves
    prints = np.unique(np.r_[base, flipped(rng, base, 3), flipped(rng, base[:500], 1), hot, half])
    truth = all_links(prints, 3)
    whole = connected(truth)
    monkeypatch.setattr(fingerprints, "SHARD", 400)
    monkeypatch.setattr(fingerprints, "LEAF", 32)
    frame = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "fingerprint long")
    for links in (
        [link for half in fingerprints.HALVES for link in zip(*fingerprints.close_prints(prints, 3, half))],
        [(r.key % 2**64, r.centre % 2**64) for r in fingerprints.link_fingerprints(frame).collect()],
    ):
        find = connected(links)
        assert all(find(a) == find(b) for a, b in truth)
        assert all(whole(int(a)) == whole(int(b)) for a, b in links)


def test_a_dense_group_does_not_give_all_its_pairs():
    prints = np.arange(4096, dtype=np.uint64) * np.uint64(1 << 26)  # all values of twelve bits across both halves
    links = [link for half in fingerprints.HALVES for link in zip(*fingerprints.close_prints(prints, 3, half))]
    find = connected(links)
    assert len({find(int(p)) for p in prints}) == 1
    assert len(links) < 10 * len(prints)  # of 612,352 pairs
