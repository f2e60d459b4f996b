"""Personal data: fixed patterns, and further spans found by weak supervision.

Four kinds (email, ip, card, phone) follow fixed patterns and are always
reported.  Further candidates get votes from independent labelers: a format
check, a gazetteer and the words before the span.  Expectation-maximisation
estimates from the agreement of votes over the whole corpus how reliable each
labeler is, and the resulting probabilities train the final span classifier.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiercast.session import ship_package

KINDS = ("email", "ip", "card", "phone")
_LOCAL = set("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Digits are taken possessively and only from the start of a run, which finds the
# same spans as the plain patterns but stays linear on long runs.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

Span = tuple[int, int, str]


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def base_spans(text: str) -> list[Span]:
    """Spans of the four fixed kinds, by start and then kind."""
    found = [(a, b, "email") for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in m[0].split("."))):
            found.append((m.start(), m.end(), "ip"))
    for m in _CARD.finditer(text):
        digits = re.sub("[^0-9]", "", m[0])
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append((m.start(), m.end(), "card"))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
                found.append((m.start(), m.end(), "phone"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


# Further kinds: what a candidate looks like, the strict format the first labeler
# asks for, and the words that the context labeler looks for just before it.
FURTHER = {
    "secret": (r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{20,}+", r"[0-9a-f]{32,64}|[A-Z0-9]{20}|(?:sk|pk|gh[opsu]|xox[abp])[_-][A-Za-z0-9_-]{16,}",
               r"(?:token|secret|passw(?:or)?d|api[_ -]?key|key|auth|bearer)\W{0,6}$"),
    "ssn": (r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}", r"(?:ssn|social security|tax id)[^.\n]{0,12}$"),
    "iban": (r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])", r"[A-Z]{2}[0-9]{2}[A-Z0-9 ]{11,38}", r"(?:iban|account|konto|compte|cuenta)[^.\n]{0,12}$"),
    "local_phone": (r"(?<![0-9+() .-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9-])", r"\([0-9]{3}\) [0-9]{3}-[0-9]{4}|[0-9]{3}-[0-9]{3}-[0-9]{4}", r"(?:phone|tel|mobile|call|fax|cell|telefon|téléphone|teléfono)[^\n]{0,8}$"),
    "name": (r"(?<!\w)[A-Z][a-z]{2,15} [A-Z][a-z]{2,20}(?!\w)", r"[A-Z][a-z]+ [A-Z][a-z]+", r"(?:mrs?\.?|ms\.?|dr\.?|name is|named|contact|herr|frau|madame|monsieur|señora?)\W{0,3}$"),
}
#: Given names that are frequent in several countries.
GIVEN_NAMES = frozenset(
    "Alexander Andrea Anna Antonio Carlos Carmen Claire Daniel David Elena Elizabeth Emma Eva Francisco Hans "
    "Isabel James Jean Jennifer John Jose Juan Julia Karl Laura Linda Lucas Luis Marie Maria Martin Mary Michael "
    "Miguel Patricia Paul Peter Pierre Robert Sarah Sofia Stefan Susan Thomas William".split()
)
_LOOK = {k: re.compile(v[0]) for k, v in FURTHER.items()}
_FORMAT = {k: re.compile(v[1]) for k, v in FURTHER.items()}
_BEFORE = {k: re.compile(v[2], re.IGNORECASE) for k, v in FURTHER.items()}
_KNOWN_CODES = re.compile(r"(?:sha|commit|isbn|version|build|order|http|www)", re.IGNORECASE)
LABELERS = 3

Pattern = tuple[str, int, int, int, int]


def candidates(text: str, taken: list[Span]) -> Iterator[tuple[Span, Pattern]]:
    """Further spans that none of the ``taken`` ones (sorted by start) overlaps, with the votes (1 for, 0 against) of each labeler.

    A pattern is the kind, the votes of format, gazetteer and context, and the
    length class; it is all that the final classifier sees.
    """
    digits = re.search("[0-9]", text) is not None
    starts = [s for s, _, _ in taken]
    reach = list(accumulate((e for _, e, _ in taken), max))  # the farthest end of all spans up to each one
    for kind, look in _LOOK.items():
        if kind != "name" and not digits:
            continue
        for m in look.finditer(text):
            a, b = m.span()
            before_end = bisect_left(starts, b)
            if before_end and reach[before_end - 1] > a:
                continue
            before, value = text[max(0, a - 30) : a], m[0]
            listed = value.split()[0] in GIVEN_NAMES if kind == "name" else not _KNOWN_CODES.search(before[-12:] + value)
            votes = (int(_FORMAT[kind].fullmatch(value) is not None), int(listed), int(_BEFORE[kind].search(before) is not None))
            yield (a, b, kind), (kind, *votes, min(7, len(value) // 8))


def estimate_votes(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each vote pattern is personal data, and each labeler's reliability.

    Expectation-maximisation over two classes; labelers err independently.
    Returns ``len(votes)`` probabilities and a (2, labelers) array of the chance
    to vote 1 in class 0 and 1.  Starts from the majority of votes.
    """
    p = np.clip(votes.mean(1), 0.1, 0.9)
    reliability = np.tile([[0.3], [0.7]], (1, votes.shape[1]))
    for _ in range(rounds):
        for c, w in enumerate((counts * (1 - p), counts * p)):
            reliability[c] = (w @ votes + (1 + c)) / (w.sum() + 3)  # a prior of three votes keeps the classes apart
        share = ((counts * p).sum() + 1) / (counts.sum() + 2)
        log = votes @ np.log(reliability.T) + (1 - votes) @ np.log(1 - reliability.T) + np.log([1 - share, share])
        p = 1 / (1 + np.exp(np.clip(log[:, 0] - log[:, 1], -50, 50)))
    return p, reliability


def _inputs(patterns: list[Pattern]) -> np.ndarray:
    kinds = list(FURTHER)
    return np.array([[1.0, *(p[0] == k for k in kinds), *p[1:4], p[1] * p[3], p[2] * p[3], p[4] / 7] for p in patterns], float)


def fit_span_classifier(counted: dict[Pattern, int], rounds: int = 300) -> np.ndarray | None:
    """Logistic regression on the estimated probabilities; None without candidates."""
    if not counted:
        return None
    patterns = sorted(counted)
    counts = np.array([counted[p] for p in patterns], float)
    target = np.zeros(len(patterns))
    for kind in FURTHER:  # labelers differ in reliability from kind to kind
        own = np.array([p[0] == kind for p in patterns])
        if own.any():
            target[own], _ = estimate_votes(np.array([p[1:4] for p in patterns], float)[own], counts[own])
    x, weight = _inputs(patterns), np.sqrt(counts)
    beta = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hess = (x * (weight * p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(len(beta))
        step = np.linalg.solve(hess, x.T @ (weight * (target - p)) - 0.05 * beta)
        beta += step
        if np.abs(step).max() < 1e-8:
            break
    return beta


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text", min_probability: float = 0.5) -> DataFrame:
    """One row per document: id and ``found``, an array of (start, end, kind).

    Positions count code points, the end exclusive.  Spans are ordered by start
    and kind, the fixed kinds first.  A further span counts when at least two
    labelers vote for it and the classifier agrees.  Null and empty texts have no
    spans.  Votes are counted over the whole corpus; only the counts of the
    distinct vote patterns, a few hundred at most, reach the driver.
    """
    ship_package(docs.sparkSession)

    def count(batches: Iterator) -> Iterator:
        import pandas as pd

        seen: Counter = Counter()
        for batch in batches:
            for value in batch["text"]:
                if value:
                    seen.update(pattern for _, pattern in candidates(value, base_spans(value)))
        yield pd.DataFrame([(*p, n) for p, n in seen.items()], columns=["kind", "v1", "v2", "v3", "size", "n"])

    votes = docs.select(F.col(text).alias("text")).mapInPandas(count, "kind string, v1 int, v2 int, v3 int, size int, n long")
    totals = votes.groupBy("kind", "v1", "v2", "v3", "size").agg(F.sum("n").alias("n")).collect()
    patterns = {tuple(r)[:5]: r.n for r in totals}
    beta = fit_span_classifier(patterns)
    accepted = set()
    if beta is not None:
        known = sorted(patterns)
        sure = 1 / (1 + np.exp(-_inputs(known) @ beta)) >= min_probability
        accepted = {p for p, ok in zip(known, sure) if ok and sum(p[1:4]) >= 2}

    def find(batches: Iterator) -> Iterator:
        order = {k: i for i, k in enumerate([*KINDS, *FURTHER])}
        for batch in batches:
            found = []
            for value in batch["text"]:
                spans = base_spans(value) if value else []
                more = [span for span, pattern in candidates(value, spans) if pattern in accepted] if value else []
                found.append([{"start": a, "end": b, "kind": k} for a, b, k in sorted(spans + more, key=lambda s: (s[0], order[s[2]]))])
            yield batch[["key"]].assign(found=found)

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInPandas(find, f"key {kind}, found array<struct<start: int, end: int, kind: string>>").withColumnRenamed("key", key)
