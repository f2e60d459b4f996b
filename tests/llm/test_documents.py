"""Text operators against plain Python versions, on odd rows and on real tables."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from hiercast.llm import boosted_trees, decontamination, language_id, line_dedup, near_duplicates, packing, personal_data, quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def real_docs(spark, sf_small):
    return spark.read.parquet(f"{sf_small}/documents.parquet")


def texts_of(docs):
    return {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}


def expected_statistics(text):
    text = text or ""
    w = WORD.findall(text)
    windows = Counter(tuple(w[i : i + 8]) for i in range(len(w) - 7))
    covered = {j for i in range(len(w) - 7) if windows[tuple(w[i : i + 8])] > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_quality_statistics_equal_a_plain_count(odd_docs, real_docs):
    for docs in (odd_docs, real_docs):
        texts = texts_of(docs)
        got = quality_rules.judge_quality(docs, docs.select("doc_id").limit(3)).collect()
        assert len(got) == len(texts)
        for r in got:
            want = expected_statistics(texts[r.doc_id])
            assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
            assert r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
            assert not (r.base_failed and r.kept)


def test_quality_score_rejects_what_trusted_texts_lack(spark):
    good = [(i, " ".join(f"word{(i * j) % 60}" for j in range(1, 50))) for i in range(1, 41)]
    junk = [(100 + i, " ".join(f"junk{(i * j) % 60}" for j in range(1, 50))) for i in range(1, 41)]
    docs = spark.createDataFrame(good + junk, "doc_id long, text string")
    kept = {r.doc_id for r in quality_rules.judge_quality(docs, docs.where("doc_id < 30").select("doc_id")).where("kept").collect()}
    failed = {r.doc_id for r in quality_rules.judge_quality(docs, docs.limit(0).select("doc_id")).where("base_failed").collect()}
    assert kept == {i for i, _ in good} - failed


def test_quality_score_keeps_many_ngrams_apart(spark):
    rng, rows = np.random.default_rng(4), []
    for i in range(600):  # two vocabularies of 60,000 words each, every word in about five texts
        rows.append((i, " ".join(f"{'good' if i % 2 else 'junk'}{x}" for x in rng.integers(0, 60_000, 1000))))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scores = {r.doc_id: r.score for r in quality_rules.judge_quality(docs, docs.where("doc_id % 2 = 1").select("doc_id"), cells=1 << 40).collect()}
    grams, good = Counter(), Counter()
    own = {i: (w := t.split()) + list(zip(w, w[1:])) for i, t in rows}
    for i, g in own.items():
        grams.update(g)
        good.update(g if i % 2 else ())
    share = good.total() / grams.total()
    for i in range(0, 600, 50):
        assert scores[i] == pytest.approx(np.mean([np.log((good[g] + 5) / (grams[g] * share + 5)) for g in own[i]]), abs=1e-9)
    shared = quality_rules.judge_quality(docs, docs.where("doc_id % 2 = 1").select("doc_id")).collect()
    assert min(r.score for r in shared if r.doc_id % 2) > 0 > max(r.score for r in shared if not r.doc_id % 2)


def line_key(line):
    return line.strip(" \t\n\x0b\x0c\r").translate({i: i + 32 for i in range(65, 91)})


def test_line_dedup_equals_a_plain_version(odd_docs, real_docs):
    for docs in (odd_docs, real_docs):
        texts, holders = texts_of(docs), defaultdict(set)
        for i, t in texts.items():
            for x in (t or "").split("\n"):
                holders[line_key(x)].add(i)
        result = line_dedup.drop_repeated_lines(docs)
        assert result.columns == docs.columns + ["n_lines", "n_dropped"]
        for r in result.collect():
            lines = (texts[r.doc_id] or "").split("\n")
            keep = [x for x in lines if len(line_key(x)) < 10 or min(holders[line_key(x)]) == r.doc_id]
            assert (r.text or "") == "\n".join(keep)
            assert (r.n_lines, r.n_dropped) == (len(lines), len(lines) - len(keep))


def test_packing_keeps_every_character_and_respects_conflicts(odd_docs, real_docs):
    for docs in (odd_docs, real_docs):
        texts, sources = texts_of(docs), {r.doc_id: r.source for r in docs.collect()}
        pieces = defaultdict(list)
        for r in packing.pack_documents(docs, capacity=500).collect():
            assert r.n_words <= 500
            assert r.text == "\n\n".join(texts[d][a:b] for d, a, b in zip(r.doc_ids, r.starts, r.ends))
            assert r.n_words == len(WORD.findall(r.text))
            named = [sources[d] for d in r.doc_ids if sources[d] is not None]
            assert len(named) == len(set(named))
            for d, a, b in zip(r.doc_ids, r.starts, r.ends):
                pieces[d].append((a, b))
        for d, t in texts.items():
            assert "".join(t[a:b] for a, b in sorted(pieces[d])) == (t or "")


def test_best_fit_takes_the_tightest_compatible_bin():
    # rooms after the large pieces: 4 and 3; the tightest for 3 holds its source, the next one does not
    assert packing.pack([6, 7, 3], [0, 1, 1], [0, 0, 0], 10) == [[1], [0, 2]]
    assert packing.pack([6, 7, 3], [0, 0, 0], [0, 0, 0], 10) == [[1, 2], [0]]
    assert packing.pack([5, 5], [0, 0], [1, 1], 10) == [[0], [1]]


def test_trees_learn_and_score_held_out_documents(spark, sf_mid):
    docs, labels = (spark.read.parquet(f"{sf_mid}/{t}.parquet") for t in ("documents", "labels"))
    scored = boosted_trees.classify_quality(docs, labels)
    assert scored.count() == docs.count()
    right = scored.where("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.93


def test_trees_with_odd_rows_and_without_labels(spark, odd_docs, no_docs):
    none = spark.createDataFrame([], "doc_id long, quality int")
    rows = boosted_trees.classify_quality(odd_docs, none).collect()
    assert len(rows) == odd_docs.count() and {r.score for r in rows} == {0.5}
    assert boosted_trees.classify_quality(no_docs, none).count() == 0


def test_language_is_right_on_held_out_documents(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    got = language_id.identify_language(docs)
    assert got.count() == docs.count()
    right = got.where("held_out").join(docs, "doc_id").agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0]
    assert right > 0.93


def test_language_of_texts_without_letters(odd_docs, no_docs):
    got = {r.doc_id: r for r in language_id.identify_language(odd_docs).collect()}
    assert len(got) == odd_docs.count()
    assert [got[i].lang_pred for i in (0, 1, 2)] == ["und"] * 3
    assert all(0 <= r.score <= 1 and r.lang_pred in ("en", "fr", "und") for r in got.values())
    assert language_id.identify_language(no_docs).count() == 0


# The patterns that fixed kinds are defined by.
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    out = []
    for order, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in m[0] if c in "0123456789"]
            doubled = [d if i % 2 == 0 else sum(map(int, str(2 * d))) for i, d in enumerate(reversed(digits))]
            fits = {
                "email": True, "ip": kind == "ip" and max(map(int, m[0].split("."))) <= 255,
                "card": 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0, "phone": 9 <= len(digits) <= 15,
            }
            if fits[kind]:
                out.append((m.start(), order, m.end(), kind))
    return [(a, b, k) for a, _, b, k in sorted(out)]


def test_fixed_kinds_equal_their_plain_patterns():
    # made-up contact data; random strings from the characters that matter
    rng = np.random.default_rng(3)
    samples = ["a@b.c@d.e", "x..y@host.example.com.", "1.2.3.4.5.6.7.8", "0001.2.3.255", "+1 (555) 010-2345 - 4", "4111 1111 1111 1111", "@@a@b", "é12@mail.example.org"]
    samples += ["".join(rng.choice(list("1234567890 .-+@ab()\n"), 60)) for _ in range(3000)]
    for text in samples:
        assert personal_data.base_spans(text) == plain_spans(text), text


def test_further_personal_data_needs_agreeing_labelers(spark):
    # made-up credentials
    rows = [(i, f'text before token = "{hashlib.sha1(str(i).encode()).hexdigest()}" and after') for i in range(30)]
    rows += [(100 + i, f"build {hashlib.sha1(str(i).encode()).hexdigest()[:24]}zz of the day") for i in range(30)] + [(200, None), (201, "")]
    found = {r.doc_id: [s.kind for s in r.found] for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(found[i] == ["secret"] for i in range(30))
    assert all(found[i] == [] for i in found if i >= 100)


def test_long_secrets_are_found_whole():
    # made-up credentials
    for value in ("k3Y_" * 60, "a" * 100 + "-" + "b7" * 50):
        text = f'api_key = "{value}"'
        assert [text[a:b] for (a, b, _), _ in personal_data.candidates(text, [])] == [value]


def test_names_need_no_listed_given_name():
    # made-up people
    votes = lambda text: {text[a:b]: pattern[1:4] for (a, b, _), pattern in personal_data.candidates(text, [])}
    assert votes("Please write to Mrs. Ingrid Svensson today")["Ingrid Svensson"] == (1, 0, 1)
    assert votes('signed "John Smith" (Maria Lopez)') == {"John Smith": (1, 1, 0), "Maria Lopez": (1, 1, 0)}


def test_leaks_are_found_exact_and_edited(spark):
    item = "the quick brown fox jumps over a lazy dog while seven small birds sing loudly near the old river bank today"
    words, filler = item.split(), " ".join(f"filler{i}" for i in range(300))
    edited = [*words[:8], "changed", *words[9:15], "extra", *words[15:]]
    rows = [
        (1, f"{filler} {item} {filler}"), (2, f"{filler} {' '.join(edited)}"), (3, filler), (4, " ".join(words[:7]) + " " + filler),
        (5, None), (6, ""), (7, item.upper()), (None, item),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("item", F.lit("x"))
    bench = spark.createDataFrame([(1, item), (2, "too short"), (3, None), (None, item)], "item_id long, text string")
    got = {r.doc_id: r for r in decontamination.find_leaks(docs, bench).collect()}
    assert set(got) == {1, 2, 7}
    assert (got[1].score, got[1].first_word, got[1].end_word) == (1.0, 300, 300 + len(words))
    assert decontamination.find_leaks(docs.limit(0), bench).count() == 0
    assert decontamination.find_leaks(docs, bench.limit(0)).count() == 0


def test_leaks_of_an_edited_version_more_frequent_than_the_item(spark):
    words = [f"w{i}" for i in range(38)]
    edited = " ".join("changed" if i in (6, 12, 18, 24) else w for i, w in enumerate(words))
    rows = [(0, " ".join(words))] + [(i, f"start{i} {edited} end{i}") for i in range(1, 31)]
    rows.append((31, f"{' '.join(words[4:9])} {' '.join(f'filler{i}' for i in range(200))} {edited}"))  # a rare seed elsewhere
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    got = {r.doc_id: r.score for r in decontamination.find_leaks(docs, bench).collect()}
    assert got == {0: 1.0} | {i: 64 / 76 for i in range(1, 32)}


def plain_alignment(a, b):
    best, row = 0, [0] * (len(a) + 1)
    for y in b:
        new = [0]
        for i, x in enumerate(a):
            new.append(max(0, row[i] + (2 if x == y else -1), row[i + 1] - 1, new[i] - 1))
        row, best = new, max(best, *new)
    return best


def test_alignment_equals_the_plain_recurrence():
    rng = np.random.default_rng(5)
    a = [rng.integers(0, 4, rng.integers(1, 20)) for _ in range(200)]
    b = [rng.integers(0, 4, rng.integers(1, 12)) for _ in range(200)]
    assert decontamination.align(a, b)[0].tolist() == [plain_alignment(x, y) for x, y in zip(a, b)]


def shingles(text):
    w = (text or "").lower().split()
    return {tuple(w[i : i + 5]) for i in range(len(w) - 4)}


def test_near_duplicates_equal_comparing_all_pairs(spark, odd_docs):
    rng = np.random.default_rng(11)
    rows, number = [], 0
    for _ in range(12):  # groups of copies with more and more changed words
        words = [f"v{x}" for x in rng.integers(0, 5000, 200)]
        for changes in (0, 0, 1, 2, 3, 30):
            copy = list(words)
            for at in rng.integers(0, 200, changes):
                copy[at] = f"new{rng.integers(1_000_000)}"
            rows.append((number, " ".join(copy)))
            number += 1
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    passage = " ".join(f"p{x}" for x in range(100))  # shared by all, which makes some of them alike
    sharing = spark.createDataFrame(
        [(i, f"{passage} " + " ".join(f"own{i // 2}x{x}" for x in range(5 + i % 40)) + f" end{i}") for i in range(100)], docs.schema
    )
    for table in (docs, sharing, odd_docs):
        texts = texts_of(table)
        sets = {i: shingles(t) for i, t in texts.items()}
        group = {i: i for i in texts}
        for a in sorted(texts):
            for b in sorted(texts):
                both = len(sets[a] & sets[b])
                if a < b and ((texts[a] or "").lower().split() == (texts[b] or "").lower().split() or both and both / len(sets[a] | sets[b]) >= 0.8):
                    old, new = max(group[a], group[b]), min(group[a], group[b])
                    group = {k: new if v == old else v for k, v in group.items()}
        assert {r.doc_id: r.class_id for r in near_duplicates.group_near_duplicates(table).collect()} == group
    assert near_duplicates.group_near_duplicates(docs.limit(0)).count() == 0


def test_near_duplicates_with_a_passage_repeated_in_one_of_them(spark):
    footer = " ".join(f"f{x}" for x in range(80))
    rows = []
    for i in range(30):
        body = " ".join(f"t{i}x{x}" for x in range(400))
        rows += [(2 * i, body), (2 * i + 1, f"{body} " + " ".join([footer.replace("f", f"f{i}x")] * 30))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_duplicates.group_near_duplicates(docs).collect()} == {i: i - i % 2 for i in range(60)}


def test_registers_estimate_probability_jaccard():
    rng = np.random.default_rng(2)
    a = {int(x): float(w) for x, w in zip(rng.integers(0, 2**32, 300), rng.integers(1, 5, 300))}
    b = {k: w * (1 + (i % 3 == 0)) for i, (k, w) in enumerate(a.items()) if i % 7}
    shared = sum(1 / sum(max(a.get(e, 0) / a[d], b.get(e, 0) / b[d]) for e in {*a, *b}) for d in b)
    copies = 60  # other names for the same weights give independent estimates
    agree = []
    for c in range(copies):
        rows = [(d, k ^ (c * 7919), w) for d, s in enumerate((a, b)) for k, w in s.items()]
        owner, name, weight = (np.array(x) for x in zip(*rows))
        sig = near_duplicates.signatures(owner.astype(np.int64), name.astype(np.uint64), weight, 2)
        agree.append((sig[0] == sig[1]).mean())
    assert abs(np.mean(agree) - shared) < 0.03


def test_components_follow_long_chains(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(0, 40)] + [(101, 100)], "key long, centre long")
    assert {r.key: r.group for r in near_duplicates.components(links).collect()} == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_personal_data_in_texts_with_many_spans():
    zeros = "0" * 5000
    assert personal_data.base_spans(f"{zeros}1.2.3.4 {zeros}.0.0.0 {zeros}256.1.1.1") == [(0, 5007, "ip"), (5008, 10014, "ip")]
    # made-up spans: further ones between, inside and across the fixed ones
    text = "a@b.org 123-45-6789 x@123-45-6789.com 987-65-4321 " * 2000
    taken = personal_data.base_spans(text)
    plain = [m.span() for m in re.finditer(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", text)]
    inside = {i for a, b, _ in taken for i in range(a, b)}
    want = [s for s in plain if not inside & set(range(*s))]
    assert [(a, b) for (a, b, kind), _ in personal_data.candidates(text, taken) if kind == "ssn"] == want


def test_empty_tables(no_docs):
    assert quality_rules.judge_quality(no_docs, no_docs.select("doc_id")).count() == 0
    assert line_dedup.drop_repeated_lines(no_docs).count() == 0
    assert packing.pack_documents(no_docs).count() == 0
    assert personal_data.find_personal_data(no_docs).count() == 0
