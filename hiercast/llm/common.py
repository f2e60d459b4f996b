"""Column expressions and small helpers shared by the text operators."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE_CHARS = " \t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` evaluated once per row.

    A column that a higher-order function reads from its outer row may be
    inlined and so evaluated again for every element; a bound one is not.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words(text: Column) -> Column:
    """The words of a text (runs of non-space characters); none for null.

    Other white space becomes a blank first: splitting at a plain character is
    much faster than at a pattern.
    """
    plain = F.coalesce(text, F.lit(""))
    for c in SPACE_CHARS[1:]:
        plain = F.replace(plain, F.lit(c), F.lit(" "))
    return F.array_remove(F.split(plain, " "), "")


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character kept."""
    plain = F.char_length(text) == F.octet_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def fold_of(doc_id: Column, folds: int) -> Column:
    """A stable fold number from the CRC-32 of the id written as text."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds))


def utf8_slices(array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of an Arrow string array and its ``n + 1`` offsets (a null is empty)."""
    import pyarrow as pa

    wide = np.int64 if pa.types.is_large_string(array.type) else np.int32
    _, offsets, data = array.buffers()
    if len(array) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(array) + 1, np.int64)
    bounds = np.frombuffer(offsets, wide)[array.offset : array.offset + len(array) + 1].astype(np.int64)
    return (np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)), bounds
