"""Column-level helpers.  All of them are built-in Spark expressions, so they
stay inside whole-stage code generation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label written in a node id for a hierarchy column the level does not group by.
ROLLED_UP = "<...>"

INF = float("inf")


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ieee_div(num, den) -> Column:
    """``num / den`` in IEEE arithmetic: x/0 is +-infinity and 0/0 is NaN.

    Spark's ANSI mode raises on a zero divisor and legacy mode returns null;
    forecast metrics need the IEEE result so that NaN and infinity carry
    through means and summaries.
    """
    num, den = col(num), col(den)
    return F.when(den == 0, num * F.lit(INF)).otherwise(num / den)


def remove_first(c, token: str) -> Column:
    """Remove the first occurrence of ``token`` (later occurrences stay)."""
    return F.regexp_replace(col(c), r"(?s)^(.*?)\Q" + token + r"\E", "$1")


def series_unique_id(id_col="id") -> Column:
    """Bottom-series id: the extract id with its first ``_evaluation`` removed."""
    return remove_first(id_col, "_evaluation")


def node_id(label_columns: Iterable[str]) -> Column:
    """Node id: every label joined with ``_``, ``<...>`` where rolled up."""
    return F.concat_ws("_", *[F.coalesce(F.col(c), F.lit(ROLLED_UP)) for c in label_columns])


def null_safe_greatest(a, b) -> Column:
    """``max(a, b)`` for a floor: ``greatest`` skips nulls, which is wanted."""
    return F.greatest(col(a), col(b))


def nan_to_null(c) -> Column:
    c = col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)
