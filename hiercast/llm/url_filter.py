"""URL filter: rules by host and path, and a tree of path templates per host.

Paths become templates.  Digits turn into ``{n}``; below that, a place in the
tree with many different segments keeps its frequent ones and turns the rest
into ``*``.  Sibling branches whose share of bad labels does not differ
significantly are merged, bottom up.  What remains is judged by its share of
good labels, smoothed towards the share in the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from hiercast.llm.common import ascii_lower
from hiercast.sources.store import materialize

_AUTHORITY = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """Lower-cased host; empty for null or a url without ``://``."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), _AUTHORITY, 1))


def path_of(url: Column) -> Column:
    """Path without query and fragment; empty for null or a url without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _AUTHORITY, 2)


def longest_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict, null where none fits.

    ``rules`` is a short configured list of (``host/path``, verdict).  A rule
    holds for its host and all subdomains.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for pattern, what in sorted(rules, key=lambda r: len(r[0])):
        rule_host, _, rest = pattern.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith("/" + rest)
        rule, verdict = F.when(fits, F.lit(pattern)).otherwise(rule), F.when(fits, F.lit(what)).otherwise(verdict)
    return rule, verdict


def _raw_template(path: Column, depth: int) -> Column:
    """The first ``depth`` segments with digits replaced; deeper ones become one ``**``."""
    parts = F.array_remove(F.split(F.regexp_replace(path, "[0-9]+", "{n}"), "/"), "")
    return F.when(F.size(parts) > depth, F.concat(F.slice(parts, 1, depth), F.array(F.lit("**")))).otherwise(parts)


def _generalise(leaves: DataFrame, level: int, max_children: int) -> DataFrame:
    """Turn the rare segments of crowded places at ``level`` into ``*``.

    A place is crowded when over ``max_children`` different segments follow it;
    then at most ``max_children`` of them hold a large enough share to stay.
    """
    parent, segment = F.slice("template", 1, level - 1), F.get("template", F.lit(level - 1))
    here = leaves.where(F.size("template") >= level)
    segments = here.groupBy("host", parent.alias("parent"), segment.alias("segment")).agg(F.sum("n").alias("n"))
    crowded = (
        segments.groupBy("host", "parent").agg(F.count("*").alias("kinds"), F.sum("n").alias("total"))
        .where(F.col("kinds") > max_children)
    )
    rare = (
        segments.join(crowded, ["host", "parent"])
        .where(F.col("n") * max_children < F.col("total"))
        .select("host", "parent", "segment", F.lit(True).alias("rare"))
    )
    tail = F.slice("template", level + 1, 1_000_000)
    return (
        leaves.withColumns({"parent": parent, "segment": segment})
        .join(rare, ["host", "parent", "segment"], "left")
        .withColumn("template", F.when(F.col("rare"), F.concat("parent", F.array(F.lit("*")), tail)).otherwise(F.col("template")))
        .drop("parent", "segment", "rare")
    )


def _merge(nodes: DataFrame, level: int, critical: float) -> DataFrame:
    """Merge similar siblings at ``level``; a branch left with one child folds into it.

    ``nodes`` has one row per template with its counts and current ``branch``.
    Crowded places were generalised before, so each window holds few rows.
    """
    at = F.size("branch") == level
    parent = F.slice("branch", 1, level - 1)
    own, all_ = W.partitionBy("host", "branch"), W.partitionBy("host", "parent", "at")
    labelled, bad = F.sum("labelled").over(own), F.sum("bad").over(own)
    rest_labelled, rest_bad = F.sum("labelled").over(all_) - labelled, F.sum("bad").over(all_) - bad
    pooled = (bad + rest_bad) / F.greatest(labelled + rest_labelled, F.lit(1))
    spread = F.sqrt(pooled * (1 - pooled) * (1 / F.greatest(labelled, F.lit(1)) + 1 / F.greatest(rest_labelled, F.lit(1))))
    gap = F.abs(bad / F.greatest(labelled, F.lit(1)) - rest_bad / F.greatest(rest_labelled, F.lit(1)))
    differs = (labelled > 0) & (rest_labelled > 0) & (gap > critical * spread)
    merged = (
        nodes.withColumns({"at": at, "parent": parent})
        .withColumn("differs", F.col("at") & differs)
        .withColumn("apart", F.max("differs").over(all_))
    )
    branch = (
        F.when(~F.col("at") | F.col("differs"), F.col("branch"))
        .when(F.col("apart"), F.concat("parent", F.array(F.lit("(others)"))))
        .otherwise(F.col("parent"))
    )
    return merged.withColumn("branch", branch).drop("at", "parent", "differs", "apart")


def judge_urls(
    pages: DataFrame,
    rules: list[tuple[str, str]],
    key: str = "page_id",
    url: str = "url",
    bad: Column | None = None,
    depth: int = 3,
    max_children: int = 50,
    critical: float = 2.58,
    smoothing: float = 10.0,
    min_purity: float = 0.5,
) -> DataFrame:
    """One row per page: ``key, host, path, rule, verdict, template, purity``.

    ``bad`` is a boolean column of ``pages``, null where a page has no label.
    A rule decides where one fits; else a page is blocked when its template
    branch's smoothed share of good labels is below ``min_purity``.  Null urls
    and urls without a host have an empty host and path and share one template;
    without any label everything that no rule names is allowed.
    """
    flag = F.lit(None).cast("boolean") if bad is None else bad
    parsed = pages.select(
        F.col(key).alias("key"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"), flag.alias("flag")
    ).withColumn("raw", _raw_template(F.col("path"), depth))
    leaves = materialize(
        parsed.groupBy("host", "raw").agg(
            F.count("*").alias("n"), F.count("flag").alias("labelled"), F.count_if("flag").alias("bad")
        ).withColumn("template", F.col("raw")),
        "url-templates",
    )
    for level in range(1, depth + 1):
        leaves = materialize(_generalise(leaves, level, max_children), "url-templates")
    nodes = leaves.groupBy("host", "template").agg(
        F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad")
    ).withColumn("branch", F.col("template"))
    for level in range(depth + 1, 0, -1):
        nodes = _merge(nodes, level, critical)
    prior = leaves.agg(F.coalesce(1 - F.try_divide(F.sum("bad"), F.sum("labelled")), F.lit(1.0)).alias("prior"))
    branch = W.partitionBy("host", "branch")
    good = F.sum(F.col("labelled") - F.col("bad")).over(branch)
    purity = (good + smoothing * prior.scalar()) / (F.sum("labelled").over(branch) + smoothing)
    judged = leaves.select("host", "raw", "template").join(
        nodes.select("host", "template", F.concat(F.lit("/"), F.array_join("branch", "/")).alias("branch"), purity.alias("purity")),
        ["host", "template"],
    ).select("host", "raw", "branch", "purity")
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    own = F.when(F.col("purity") < min_purity, F.lit("block")).otherwise(F.lit("allow"))
    return parsed.join(judged, ["host", "raw"], "left").select(
        F.col("key").alias(key), "host", "path", rule.alias("rule"), F.coalesce(verdict, own).alias("verdict"),
        F.col("branch").alias("template"), "purity",
    )
