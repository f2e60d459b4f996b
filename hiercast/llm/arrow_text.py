"""Texts of Arrow batches as words, for operators that work on whole batches with NumPy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Bytes of text that a task works on at a time; a longer text is handled alone.
BYTES_AT_ONCE = 4_000_000


def in_parts(batches: Iterator, column: int, at_once: int = BYTES_AT_ONCE) -> Iterator:
    """The rows of Arrow batches in parts of about ``at_once`` bytes of text, which bounds a task's memory."""
    import pyarrow.compute as pc

    for batch in batches:
        if batch.num_rows:
            ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
            cuts = np.flatnonzero(np.diff(ends // at_once)) + 1
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
                yield batch.slice(a, b - a)


def split_words(texts) -> tuple:
    """All words of an Arrow string array in a row, and the ``n + 1`` bounds of each text's words.

    Words are runs of characters other than ASCII white space; null has none.
    """
    import pyarrow.compute as pc

    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    pieces, ends = lists.flatten(), np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False), dtype=np.int64)
    full = pc.greater(pc.binary_length(pieces), 0)
    before = np.r_[0, np.cumsum(full.to_numpy(zero_copy_only=False), dtype=np.int64)]
    return pieces.filter(full), before[np.r_[0, ends]]
