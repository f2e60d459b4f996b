"""Tool calls in chats: link calls with results, order them, validate, serialise.

Calls and results meet in a hash join on their identifier.  A call may name the
calls whose results it uses; its depth in that graph gives an order in which
everything a call needs comes before it.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiercast.session import ship_package
from hiercast.sources.store import materialize

_TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict, "null": type(None)}


def problem(value, schema: dict, path: str = "$") -> str | None:
    """The first breach of a JSON schema (type, enum, required, properties, items,
    additionalProperties, minimum, maximum), or None."""
    kinds = schema.get("type")
    if kinds:
        allowed = [kinds] if isinstance(kinds, str) else kinds
        fits = [isinstance(value, _TYPES[k]) and not (isinstance(value, bool) and k in ("integer", "number")) for k in allowed]
        if not any(fits):
            return f"{path}: not of type {'/'.join(allowed)}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{path}: not an allowed value"
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        if value < schema.get("minimum", value) or value > schema.get("maximum", value):
            return f"{path}: out of range"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        for name in schema.get("required", ()):
            if name not in value:
                return f"{path}.{name}: missing"
        for name in sorted(value):
            if name in known:
                if found := problem(value[name], known[name], f"{path}.{name}"):
                    return found
            elif schema.get("additionalProperties") is False:
                return f"{path}.{name}: unknown"
    if isinstance(value, list) and "items" in schema:
        for i, x in enumerate(value):
            if found := problem(x, schema["items"], f"{path}[{i}]"):
                return found
    return None


def canonical(value) -> str:
    """JSON with sorted keys, no spaces and characters as they are."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def parse_arguments(text: str | None) -> dict | None:
    """The JSON object in ``text``; None for anything that isn't one or can't be written again as valid JSON.

    That rules out NaN, infinite numbers, half surrogate pairs and nesting beyond what the parser follows.
    """
    try:
        value = json.loads(text) if text is not None else None
        canonical(value).encode()
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def _chains(edges: DataFrame, calls: DataFrame) -> DataFrame:
    """``conv, call, at, depth, more``: the end of each call's chain of single needs, and the steps to it.

    A chain ends at a call with no need or several.  Each round doubles how far
    every call looks, so a chain of a million calls takes twenty joins and no
    conversation gathers in one task.  ``more`` stays above 0 on the way to a cycle.
    """
    single = edges.groupBy("conv", "call").agg(F.count("*").alias("n"), F.min("needs").alias("at")).where("n = 1")
    step = F.col("n").isNotNull().cast("long")
    hops = materialize(
        calls.join(single, ["conv", "call"], "left").select("conv", "call", F.coalesce("at", "call").alias("at"), step.alias("depth"), step.alias("more")),
        "call-chains",
    )
    limit, reach = hops.count(), 1
    while reach <= 2 * limit and not hops.where("more > 0").isEmpty():
        ahead = hops.select("conv", F.col("call").alias("at"), F.col("at").alias("next"), F.col("depth").alias("further"))
        hops = materialize(
            hops.join(ahead, ["conv", "at"])
            .select("conv", "call", F.col("next").alias("at"), (F.col("depth") + F.col("further")).alias("depth"), F.col("further").alias("more")),
            "call-chains",
        )
        reach *= 2
    return hops


def call_depths(calls: DataFrame) -> DataFrame:
    """``conv, call, depth``: the longest way to a call that needs no other; -1 within or behind a cycle.

    ``needs`` is an array; ids that name no call don't count, and calls
    outside any conversation are left out.  Chains are shortened first.  Then each round settles the calls with several needs that are all
    settled, so the rounds follow how deeply such calls are nested.
    """
    named = calls.where(F.col("conv").isNotNull())
    keys = named.select("conv", "call")
    wanted = named.select("conv", "call", F.explode(F.array_distinct("needs")).alias("needs"))
    edges = materialize(wanted.join(keys.withColumnRenamed("call", "needs"), ["conv", "needs"], "left_semi"), "call-needs")
    chains = _chains(edges, keys)
    ends = chains.where("more = 0").select("conv", F.col("call").alias("needs"), "at", "depth")
    joint = edges.groupBy("conv", "call").agg(F.count("*").alias("n")).where("n > 1").select("conv", "call")
    waiting = materialize(
        edges.join(joint, ["conv", "call"], "left_semi").join(ends, ["conv", "needs"], "left").select("conv", "call", "at", "depth"), "call-waiting"
    )
    settled = materialize(
        chains.where("at = call and more = 0").join(joint, ["conv", "call"], "left_anti").select("conv", F.col("call").alias("at"), F.lit(0).cast("long").alias("base")),
        "call-settled",
    )
    while not waiting.isEmpty():
        ready = materialize(
            waiting.join(settled, ["conv", "at"], "left").groupBy("conv", "call")
            .agg(F.max(F.col("depth") + F.col("base") + 1).alias("base"), F.every(F.col("base").isNotNull()).alias("all")).where("all")
            .select("conv", F.col("call").alias("at"), "base"),
            "call-ready",
        )
        if ready.isEmpty():  # what is left waits for a cycle
            break
        settled = materialize(settled.union(ready), "call-settled")
        waiting = materialize(waiting.join(ready.select("conv", F.col("at").alias("call")), ["conv", "call"], "left_anti"), "call-waiting")
    depth = F.when(F.col("more") == 0, F.col("depth") + F.col("base"))
    return chains.join(settled, ["conv", "at"], "left").select("conv", "call", F.coalesce(depth, F.lit(-1)).alias("depth"))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row per call: ``conv_id, call_id, turn, depth, status, problem, message``.

    ``calls``: conv_id, turn, call_id, name, arguments (JSON text), needs (array
    of the ids of the calls whose results it uses, or null).  ``results``: conv_id, turn, call_id,
    content.  Sorting a conversation by ``depth, turn, call_id`` puts every call
    behind those it needs.  ``message`` is canonical JSON of call and result.

    ``status``: ``ok``; ``invalid`` when the arguments break the tool's schema or
    are no JSON object, or the tool is unknown; ``cycle``; ``unanswered``.  Of
    repeated calls or results with one id the first turn counts; results
    without a call and calls without an id are left out.
    """
    ship_package(calls.sparkSession)
    first = lambda df, *names: df.where(F.col("call_id").isNotNull()).groupBy("conv_id", "call_id").agg(
        F.min(F.struct("turn", *names)).alias("m")
    )
    own = materialize(
        first(calls, "name", "arguments", "needs").select(F.col("conv_id").alias("conv"), F.col("call_id").alias("call"), "m.*"), "tool-calls"
    )
    answers = first(results, "content").select(F.col("conv_id").alias("conv"), F.col("call_id").alias("call"), F.lit(True).alias("answered"), F.col("m.content").alias("content"))
    linked = own.join(answers, ["conv", "call"], "left").join(call_depths(own), ["conv", "call"], "left")

    def check(batches: Iterator) -> Iterator:
        for batch in batches:
            found = []
            for r in batch.itertuples(index=False):
                arguments = parse_arguments(r.arguments)
                schema = schemas.get(r.name)
                if schema is None:
                    wrong = "unknown tool"
                elif arguments is None:
                    wrong = "arguments are not a JSON object"
                else:
                    wrong = problem(arguments, schema)
                status = "invalid" if wrong else "cycle" if r.depth < 0 else "ok" if r.answered else "unanswered"
                message = {"id": r.call, "name": r.name, "arguments": r.arguments if arguments is None else arguments, "result": r.content if r.answered else None}
                found.append((status, wrong, canonical(message)))
            yield batch[["conv", "call", "turn", "depth"]].assign(**{n: [f[i] for f in found] for i, n in enumerate(("status", "problem", "message"))})

    kinds = {c: calls.schema[c].dataType.simpleString() for c in ("conv_id", "call_id", "turn")}
    rows = linked.select("conv", "call", "turn", F.coalesce("depth", F.lit(0)).alias("depth"), F.coalesce("answered", F.lit(False)).alias("answered"), "name", "arguments", "content")
    checked = rows.mapInPandas(
        check, f"conv {kinds['conv_id']}, call {kinds['call_id']}, turn {kinds['turn']}, depth long, status string, problem string, message string"
    )
    return checked.withColumnsRenamed({"conv": "conv_id", "call": "call_id"})
