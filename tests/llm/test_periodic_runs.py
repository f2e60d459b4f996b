"""Periodic runs against a plain search over all periods, on made-up word sequences."""

import re

import numpy as np
import pytest

from hiercast.llm.periodic_runs import find_periodic_runs, periodic_runs


def plain_runs(words, shortest=6, exponent=4):
    n, best = len(words), {}
    for q in range(1, n // exponent + 1):
        i = 0
        while i < n - q:
            j = i
            while j < n - q and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            if j > i and length >= max(shortest, exponent * q):
                best.setdefault((i, length), q)  # smaller periods come first
            i = max(j, i) + 1
    return sorted((i, length, q) for (i, length), q in best.items())


def plain_collapse(words, runs):
    gone = {i for s, length, q in runs for i in range(s + q, s + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


@pytest.mark.parametrize("seed", range(4))
def test_runs_equal_a_plain_search(seed):
    rng, docs = np.random.default_rng(seed), []
    for size in rng.integers(0, 120, 150):
        words = rng.integers(0, rng.integers(1, 4) + 1, size)
        if size > 20:  # nested repetition: a phrase that itself repeats words
            a, q = rng.integers(0, size // 2), rng.integers(1, 12)
            words[a:] = words[a + np.arange(size - a) % q]
            words[rng.integers(0, size)] += 1
        docs.append(words)
    docs += docs[:30]  # copies share their grammar
    bounds = np.r_[0, np.cumsum([len(d) for d in docs])]
    for exponent in (4, 6):
        start, length, period = periodic_runs(np.concatenate(docs), bounds, 6, exponent)
        got = list(zip(start.tolist(), length.tolist(), period.tolist()))
        want = [(s + b, n, q) for b, d in zip(bounds.tolist(), docs) for s, n, q in plain_runs(d.tolist(), 6, exponent)]
        assert got == want


def test_runs_of_documents_and_what_is_left(odd_docs, no_docs):
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    got = find_periodic_runs(odd_docs).collect()
    assert sorted(r.doc_id for r in got) == sorted(texts)
    for r in got:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or "")
        runs = plain_runs(words) if len(words) < 1000 else [tuple(x) for x in r.runs]
        assert [tuple(x) for x in r.runs] == runs
        assert r.collapsed == plain_collapse(words, runs)
    assert find_periodic_runs(no_docs).count() == 0


def test_a_long_repetition_is_one_run(spark):
    text = "start " + "one two three " * 40_000 + "end"
    (row,) = find_periodic_runs(spark.createDataFrame([("a", text)], "name string, body string"), "name", "body").collect()
    assert [tuple(r) for r in row.runs] == [(1, 120_000, 3)]
    assert row.collapsed == "start one two three end"
