"""URL rules and templates, tool calls, and the whole corpus pipeline."""

import json
import random

from pyspark.sql import functions as F

from hiercast.llm import tool_calls, url_filter

RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block")]


def test_rules_take_the_longest_fit(spark):
    urls = {
        "HTTP://WWW.Example.com/en/1?x=/y": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "https://a.example.com/en/#z": ("a.example.com", "/en/", "example.com/en/", "block"),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://x.net/es/q": ("x.net", "/es/q", "net/es/", "block"),
        "http://x.com?a=b": ("x.com", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, RULES).collect()}
    assert got == dict(enumerate(urls.values()))
    assert url_filter.judge_urls(pages.limit(0), RULES).count() == 0


def test_templates_with_bad_labels_are_blocked(spark):
    rows = [(f"http://h.org/{part}/{i}", part == "casino" if i % 2 else None) for part in ("news", "casino", "blog") for i in range(100)]
    rows += [(f"http://h.org/shop/item-{chr(97 + i % 26)}{chr(97 + i // 26)}x/view", False) for i in range(200)]
    pages = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "page_id long, url string, bad boolean")
    got = url_filter.judge_urls(pages, [], bad=F.col("bad"))
    blocked = got.where("verdict = 'block'")
    assert blocked.count() == 100 and blocked.where("path not like '/casino/%'").count() == 0
    assert got.where("path like '/shop/%'").select("template").distinct().count() == 1


def test_calls_are_linked_ordered_and_checked(spark):
    # made-up tool calls
    schema = {"f": {"type": "object", "required": ["q"], "properties": {"q": {"type": "string"}}}}
    good, c = '{"q": "é", "a": [2, 1]}', "conv_id long, turn long, call_id string, name string, arguments string, needs array<string>"
    calls = spark.createDataFrame(
        [(1, 9, "a", "f", good, None), (1, 1, "b", "f", good, ["a"]), (1, 2, "c", "f", '{"q": 3}', ["b"]), (1, 3, "d", "g", good, None),
         (1, 4, "e", "f", good, ["f"]), (1, 5, "f", "f", good, ["e"]), (1, 6, "g", "f", "{", None), (1, 7, "h", "f", None, ["gone"]),
         (2, 1, "a", "f", good, None), (2, 3, "a", "f", "{", None), (2, 2, None, "f", good, None), (None, 1, "a", "f", good, None)], c)
    results = spark.createDataFrame([(1, 10, "a", "r1"), (1, 2, "b", None), (1, 5, "e", "x"), (3, 1, "z", "lost")], "conv_id long, turn long, call_id string, content string")
    got = {(r.conv_id, r.call_id): r for r in tool_calls.link_tool_calls(calls, results, schema).collect()}
    one = {k[1]: (r.depth, r.status) for k, r in got.items() if k[0] == 1}
    assert one == {"a": (0, "ok"), "b": (1, "ok"), "c": (2, "invalid"), "d": (0, "invalid"), "e": (-1, "cycle"), "f": (-1, "cycle"), "g": (0, "invalid"), "h": (0, "invalid")}
    assert got[1, "a"].message == '{"arguments":{"a":[2,1],"q":"é"},"id":"a","name":"f","result":"r1"}'
    assert got[2, "a"].status == "unanswered" and got[2, "a"].turn == 1 and len(got) == 10
    assert all(json.loads(r.message) for r in got.values())


def test_depths_equal_a_plain_search(spark):
    rng = random.Random(5)
    needs = {}
    for conv in range(12):  # made-up calls; the last conversations hold cycles
        for call in range(40):
            reach = range(call) if conv < 9 else range(40)
            needs[conv, str(call)] = [str(rng.choice(reach)) for _ in range(rng.choice([0, 1, 1, 1, 2, 3])) if reach]
    needs |= {(99, str(i)): [str(i - 1)] for i in range(300)}  # one long chain, its first need unknown

    want = {k: 0 for k, n in needs.items() if not any((k[0], x) in needs for x in n)}
    while ready := {k: 1 + max(want[k[0], x] for x in n if (k[0], x) in needs)
                    for k, n in needs.items() if k not in want and all((k[0], x) in want for x in n if (k[0], x) in needs)}:
        want |= ready
    calls = spark.createDataFrame([(*k, n) for k, n in needs.items()], "conv long, call string, needs array<string>")
    got = {(r.conv, r.call): r.depth for r in tool_calls.call_depths(calls).collect()}
    assert got == {k: want.get(k, -1) for k in needs} and -1 in got.values()


def test_arguments_that_are_no_json_objects_do_not_end_the_job(spark):
    nested = '{"q":' * 100_000 + "1" + "}" * 100_000  # made-up arguments
    broken = [nested, '{"a": NaN}', '{"a": 1e999}', '{"a": "\\ud800"}', "[1]", "", None]
    assert [tool_calls.parse_arguments(x) for x in broken] == [None] * len(broken)
    assert tool_calls.parse_arguments('{"a": [1.5, "é"]}') == {"a": [1.5, "é"]}
    calls = spark.createDataFrame(
        [(1, i, str(i), "f", x, None) for i, x in enumerate(broken)], "conv_id long, turn long, call_id string, name string, arguments string, needs array<string>"
    )
    results = spark.createDataFrame([], "conv_id long, turn long, call_id string, content string")
    got = tool_calls.link_tool_calls(calls, results, {"f": {}}).collect()
    assert [r.status for r in got] == ["invalid"] * len(broken)
    assert tool_calls.link_tool_calls(calls.limit(0), results, {"f": {}}).count() == 0


def test_schema_problems():
    schema = {"type": "object", "properties": {"n": {"type": "integer", "minimum": 1}, "k": {"enum": ["a"]}, "l": {"items": {"type": "string"}}}, "additionalProperties": False}
    assert tool_calls.problem({"n": 2, "k": "a", "l": ["x"]}, schema) is None
    for wrong in ({"n": 0}, {"n": True}, {"k": "b"}, {"l": ["x", 1]}, {"z": 1}, []):
        assert tool_calls.problem(wrong, schema)


def test_pipeline_keeps_clean_documents_and_their_columns(spark, sf_small):
    import corpus_pipeline

    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, sf_small)
        assert out.schema.names == docs.schema.names, name
        docs = spark.createDataFrame(out.collect(), out.schema)
    kept = {r.doc_id for r in docs.collect()}
    assert 0.5 * before < len(kept) < before
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf_small)
    assert {d for r in packed.collect() for d in r.doc_ids} == kept
