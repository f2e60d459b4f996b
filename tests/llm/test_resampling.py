"""Importance resampling against a plain version, on made-up texts."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from hiercast.llm import resampling

LOWER = {i: i + 32 for i in range(65, 91)}


def features(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    return len(words), [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def plain_resample(texts, target, longest, percent=10, buckets=10_000, seed=2024):
    bucket = lambda f: zlib.crc32(f.encode()) % buckets
    s = Counter(bucket(f) for t in texts.values() for f in features(t, longest)[1])
    t = Counter(bucket(f) for x in target for f in features(x, longest)[1])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
    out, order = {}, []
    for i, text in texts.items():
        n_words, own = features(text, longest)
        weight = sum(gain(bucket(f)) for f in own)
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[i] = [len(own), weight, score, None]
        if n_words >= 20:
            order.append((-score, i))
    for rank, (_, i) in enumerate(sorted(order)[: len(order) * percent // 100], 1):
        out[i][3] = rank
    return {i: tuple(v) for i, v in out.items()}


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(3)
    made = {i: " ".join(f"{'Maths' if i % 3 else 'gossip'}-{x}é" for x in rng.zipf(1.4, rng.integers(1, 90))) for i in range(3000)}
    return made | {3001: None, 3002: "", 3003: "...", 3004: made[1], 3005: "w " * 50_000}


@pytest.mark.parametrize("longest, segment_rows", [(1, 100), (2, 10_000)])
def test_scores_and_ranks_equal_a_plain_version(spark, texts, monkeypatch, longest, segment_rows):
    monkeypatch.setattr(resampling, "SEGMENT_ROWS", segment_rows)
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in texts.items()], "doc_id long, text string, key int, segment int")
    target = ["maths 1 maths 2 maths 7é", None, ""]
    got = resampling.resample(docs.repartition(7), spark.createDataFrame([(t,) for t in target], "text string"), longest=longest, seed=2024)
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == plain_resample(texts, target, longest)


def test_ties_odd_rows_and_empty_tables(spark, odd_docs, no_docs):
    target = odd_docs.select("text").limit(0)
    assert resampling.resample(no_docs, target).count() == 0
    text = "word " * 30
    same = spark.createDataFrame([(i, text) for i in [1, 1, 2, None]] + [(i, "few words") for i in range(3, 9)], "doc_id long, text string")
    rows = resampling.resample(same, same, percent=100).collect()
    assert len(rows) == 10
    assert sorted(r.rank for r in rows if r.rank) == [1, 2, 3]
    assert all(r.rank is None and r.score is None for r in rows if r.doc_id is None)


def test_segments_are_even(spark):
    rng = np.random.default_rng(1)
    rows = [(i, 1, 30, 0, int(x)) for i, x in enumerate(rng.gumbel(size=20_000) * 1000)]
    scored = spark.createDataFrame(rows, "key long, n_features long, n_words long, weight long, score long").repartition(9)
    ranked = resampling.rank_highest(scored, scored.n_words >= 20, 100).collect()
    want = sorted(range(len(rows)), key=lambda i: (-rows[i][4], i))
    assert [r.key for r in sorted(ranked, key=lambda r: r.rank)] == want
