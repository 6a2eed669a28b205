"""Rearrange documents so that a model learns to fill in a missing middle.

A text is cut into prefix, middle and suffix between words, and the middle moves to
the end, behind marks. ``psm`` puts the prefix first, ``spm`` the suffix; some texts stay
``plain``. All texts of a batch are moved at once: each part shifts its bytes by the
same distance, the distances are written down as differences where a part begins, and
their running sum gives the new place of every byte. Restoring reads the bytes back
from these places.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructField, StructType

from fleetlens.llm.arrow_text import bounded, utf8_bytes

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
_MARK = len(PREFIX)
PLAIN, PSM, SPM = 0, 1, 2
FORMS = np.array(["plain", "psm", "spm"])
ADDED = StructType([StructField("n_units", LongType()), StructField("form", StringType()), StructField("prefix_chars", LongType()),
                    StructField("middle_chars", LongType()), StructField("output", StringType())])


def unit_ends(data: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """Where the units of all texts end: a word with the white space before it, or white space at the end of a text."""
    space = (data == 32) | (data >= 9) & (data <= 13)
    last = np.zeros(len(data), bool)
    last[borders[1:][np.diff(borders) > 0] - 1] = True
    return np.flatnonzero(last | ~space & np.append(space[1:], True)) + 1


def _places(starts: np.ndarray, shifts: np.ndarray, n: int) -> np.ndarray:
    """The shifted place of each of ``n`` bytes; parts begin at ``starts``, in order, and may be empty."""
    steps = np.zeros(n + 1, np.int64)
    np.add.at(steps, starts, np.diff(shifts, prepend=0))
    return np.arange(n) + np.cumsum(steps[:n])


def _offsets(form: np.ndarray, prefix: np.ndarray, middle: np.ndarray, suffix: np.ndarray) -> np.ndarray:
    """Where prefix, middle and suffix begin in each output."""
    psm, spm = form == PSM, form == SPM
    return np.stack([np.where(spm, suffix + 2 * _MARK, np.where(psm, _MARK, 0)),
                     np.where(form == PLAIN, prefix, prefix + suffix + 3 * _MARK),
                     np.where(psm, prefix + 2 * _MARK, np.where(spm, _MARK, prefix + middle))], axis=1)


def rearrange(data: np.ndarray, borders: np.ndarray, cuts: np.ndarray, form: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and borders of the outputs; ``cuts`` holds where middle and suffix begin in ``data``."""
    parts = np.column_stack([borders[:-1], cuts])
    sizes = np.diff(np.column_stack([parts, borders[1:]]), axis=1)
    ends = np.concatenate([[0], np.cumsum(np.diff(borders) + np.where(form == PLAIN, 0, 3 * _MARK))])
    begin = _offsets(form, *sizes.T) + ends[:-1, None]
    out = np.empty(ends[-1], np.uint8)
    out[_places(parts.reshape(-1), (begin - parts).reshape(-1), len(data))] = data
    moved = form != PLAIN
    for at, mark in zip(begin[moved].T, (PREFIX, MIDDLE, SUFFIX)):
        out[at[:, None] + np.arange(-_MARK, 0)] = np.frombuffer(mark, np.uint8)
    return out, ends


def put_back(data: np.ndarray, borders: np.ndarray, form: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and borders of the texts that ``rearrange`` turned into these outputs, found by their marks and form."""
    moved = np.flatnonzero(form != PLAIN)
    parts = np.repeat(borders[:-1, None], 3, axis=1)
    # Each mark stands once in each text that has any.
    opens = np.flatnonzero((data[:-2] == PREFIX[0]) & (data[2:] == PREFIX[2]))
    for k, mark in enumerate((PREFIX, MIDDLE, SUFFIX)):
        found = opens[data[opens + 1] == mark[1]]
        parts[moved, k] = found[np.searchsorted(found, borders[moved])] + _MARK
    prefix, middle, suffix = parts.T
    end = borders[1:]
    sizes = np.stack([np.where(form == PSM, suffix - prefix, np.where(form == SPM, middle - prefix, end - prefix + _MARK)) - _MARK,
                      np.where(form == PLAIN, 0, end - middle),
                      np.where(form == PSM, middle - suffix, np.where(form == SPM, prefix - suffix, _MARK)) - _MARK], axis=1)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    places = _places(starts[:-1], parts.reshape(-1) - starts[:-1], int(starts[-1]))
    return data[places], starts[::3]


def _strings(data: np.ndarray, borders: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(len(borders) - 1, pa.py_buffer(borders.astype(np.int64)), pa.py_buffer(data)).cast(pa.string())


def fill_in_middle(docs: DataFrame, percent: int = 50, suffix_first: int = 80, seed: int = 42) -> DataFrame:
    """Add ``n_units``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` to every row.

    ``percent`` of the texts are rearranged, ``suffix_first`` per cent of these as ``spm``.
    Empty texts, null ones among them, and texts that hold a mark stay plain; their
    ``prefix_chars`` and ``middle_chars`` are null. All choices follow from ``seed`` and
    ``doc_id``, so rows with the same id are cut alike; a null id counts as an empty one.
    Other columns are kept, except those with the new names, which are replaced.
    """
    kept = docs.drop(*ADDED.names)
    names = kept.columns

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text", 1 << 20):
            data, borders = utf8_bytes(batch.column("text"))
            ends = unit_ends(data, borders)
            first = np.searchsorted(ends, borders, "right")
            n = np.diff(first)
            digests = b"".join(hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).digest()[:16] for i in batch.column("doc_id").to_pylist())
            chance = np.frombuffer(digests, ">u4").reshape(-1, 4).astype(np.int64)
            units = np.sort(chance[:, :2] % (n + 1)[:, None], axis=1)
            cuts = np.append(0, ends)[np.where(units > 0, first[:-1, None] + units, 0)]
            cuts = np.where(units > 0, cuts, borders[:-1, None])
            marked = np.zeros(len(n), bool)
            for mark in (PREFIX, SUFFIX, MIDDLE):
                marked |= pc.fill_null(pc.match_substring(batch.column("text"), mark.decode()), False).to_numpy(zero_copy_only=False)
            plain = marked | (n == 0) | (chance[:, 2] % 100 >= percent)
            form = np.where(plain, PLAIN, np.where(chance[:, 3] % 100 < suffix_first, SPM, PSM))
            chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            sizes = np.diff(chars[np.column_stack([borders[:-1], cuts])], axis=1)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names), pa.array(n), pa.array(FORMS[form], pa.string()), pa.array(sizes[:, 0], mask=plain),
                 pa.array(sizes[:, 1], mask=plain), _strings(*rearrange(data, borders, cuts, form))], [*names, *ADDED.names])

    return kept.mapInArrow(add, StructType([*kept.schema, *ADDED]))


def restore(outputs: DataFrame) -> DataFrame:
    """Add ``restored``, the text before it was rearranged, from ``output`` and ``form`` alone; a column of that name is replaced."""
    kept = outputs.drop("restored")
    names = kept.columns

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "output", 1 << 20):
            form = pc.index_in(batch.column("form"), pa.array(FORMS)).to_numpy()
            texts = _strings(*put_back(*utf8_bytes(batch.column("output")), form))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), texts], [*names, "restored"])

    return kept.mapInArrow(add, StructType([*kept.schema, StructField("restored", StringType())]))
