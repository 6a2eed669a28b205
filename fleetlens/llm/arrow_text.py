"""Text columns of Arrow batches as numpy arrays, and long texts in pieces."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetlens.llm.worker_tables import release_memory


def plain_text(column: pa.Array) -> pa.Array:
    """The column as ``large_string`` with null as the empty text.

    Its data starts with the first text: some Arrow functions misread slices of
    larger columns.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return pa.array([], pa.large_string())
    _, borders, data = column.buffers()
    starts = np.frombuffer(borders, np.int64)[column.offset: column.offset + len(column) + 1]
    if not starts[0] or data is None:
        return column
    return pa.LargeStringArray.from_buffers(len(column), pa.py_buffer(starts - starts[0]), data.slice(int(starts[0])))


def utf8_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a whole text column and the ``n + 1`` borders of its texts."""
    column = plain_text(column)
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, borders, data = column.buffers()
    starts = np.frombuffer(borders, np.int64)[column.offset: column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[: starts[-1]] if data is not None else np.zeros(0, np.uint8), starts


def bounded(batches: Iterator[pa.RecordBatch], columns: str | list[str], max_bytes: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``max_bytes`` in the text or binary ``columns``, or a single longer row."""
    columns = [columns] if isinstance(columns, str) else columns
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(sum(pc.fill_null(pc.binary_length(batch.column(c)), 0).to_numpy(zero_copy_only=False).astype(np.int64) for c in columns))
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + max_bytes, "right")))
            yield batch.slice(start, stop - start)
            start = stop
    # The worker may wait for its next task for long.
    release_memory()


_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def word_pieces(text: bytes, before: int, size: int = 1 << 20) -> Iterator[tuple[list[bytes], int]]:
    """The words of a text in pieces of about ``size`` bytes, so that a long text's words are never all in memory.

    Each piece starts with up to ``before`` words of the piece before, so that runs of
    words can be followed across the border. Yields the words and how many of them
    were seen already.
    """
    start, held = 0, []
    while True:
        space = _SPACE.search(text, start + size)
        stop = space.start() if space else len(text)
        words = held + text[start:stop].split()
        yield words, len(held)
        if not space:
            return
        start, held = stop, words[-before:] if before else []
