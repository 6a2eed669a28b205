"""Chat turns as one training text per conversation, with a loss mask.

A turn becomes ``<|role|>``, a line break, its text, ``</s>`` and a line break.
Strings that steer a chat model (``CONTROLS``) are escaped inside texts by a
backslash after their first character, which can be undone. ``format_chats`` writes
whole columns at once: it computes the length and place of every piece in numpy and
copies headers and texts into one buffer. ``read_chats`` takes the texts apart again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.arrow_text import plain_text, utf8_bytes

#: <|...|>, <s>, </s>, [INST] and [/INST], cut after the first character.
CONTROLS = r"(<)(\\*(?:\||/?s>))|(\[)(\\*/?INST\])"
ESCAPED = r"(<)\\(\\*(?:\||/?s>))|(\[)\\(\\*/?INST\])"
END = "</s>\n"
FORMATTED = "conv_id long, formatted string, mask_from array<long>, mask_to array<long>"


def escape(texts: pa.Array) -> pa.Array:
    """Put a backslash after the first character of each control string."""
    return pc.replace_substring_regex(texts, CONTROLS, r"\1\3\\\2\4")


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return re.sub(ESCAPED, r"\1\3\2\4", text)


def escape_role(roles: pa.Array) -> pa.Array:
    """Roles without the characters that end a header."""
    return pc.replace_substring(pc.replace_substring(roles, "\\", "\\\\"), "|", "\\p")


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "|" if m[1] == "p" else m[1], role)


def assemble(columns: list[pa.Array]) -> tuple[np.ndarray, np.ndarray]:
    """Join text columns row by row in one buffer: its bytes, and the border after each piece."""
    parts = [utf8_bytes(c) for c in columns]
    lengths = np.stack([np.diff(borders) for _, borders in parts], axis=1)
    ends = np.cumsum(lengths.reshape(-1)).reshape(lengths.shape)
    buffer = np.empty(int(ends[-1, -1]) if len(ends) else 0, np.uint8)
    for k, (data, borders) in enumerate(parts):
        shift = ends[:, k] - lengths[:, k] - borders[:-1]
        buffer[np.arange(len(data)) + np.repeat(shift, lengths[:, k])] = data
    return buffer, ends


def _format(table: pa.Table, trained_role: str) -> pa.RecordBatch:
    """The conversations of a table whose rows are in order."""
    ids = table["conv_id"].to_numpy()
    roles = plain_text(table["role"].combine_chunks())
    texts = escape(plain_text(table["text"].combine_chunks()))
    n = table.num_rows
    constant = [pa.array([s] * n, pa.large_string()) for s in ("<|", "|>\n", END)]
    buffer, ends = assemble([constant[0], escape_role(roles), constant[1], texts, constant[2]])
    chars = np.concatenate([[0], np.cumsum((buffer & 0xC0) != 0x80)])
    first = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]]))
    borders = np.concatenate([np.concatenate([[0], ends[:, -1]])[first], [len(buffer)]])
    trained = np.flatnonzero(pc.equal(roles, trained_role).to_numpy(zero_copy_only=False))
    owner = np.searchsorted(first, trained, "right") - 1
    lists = pa.array(np.searchsorted(owner, np.arange(len(first) + 1)), pa.int32())
    mask = [pa.ListArray.from_arrays(lists, pa.array(chars[ends[trained, k]] - chars[borders[owner]])) for k in (2, 3)]
    formatted = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(borders.astype(np.int64)), pa.py_buffer(buffer))
    return pa.RecordBatch.from_arrays([pa.array(ids[first]), formatted.cast(pa.string()), *mask],
                                      ["conv_id", "formatted", "mask_from", "mask_to"])


def format_chats(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted``, and the loss mask.

    ``mask_from`` and ``mask_to`` are the character ranges of the texts of
    ``trained_role``. Turns stand in order of ``turn``, null first, then role and
    text; repeated rows are all kept. Null texts and roles are empty. Rows without
    a ``conv_id`` belong to no conversation and are left out, as are other columns.
    """
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), "turn", "role", "text")

    def form(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = batch.column("conv_id").to_numpy()
            last = int(np.searchsorted(ids, ids[-1]))
            if last or held and held[-1].column("conv_id")[-1].as_py() != ids[0]:
                yield _format(pa.Table.from_batches([*held, batch.slice(0, last)]), trained_role)
                held = []
            held.append(batch.slice(last))
        if held:
            yield _format(pa.Table.from_batches(held), trained_role)

    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(form, FORMATTED)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a formatted conversation."""
    turns = []
    for turn in formatted.split(END)[:-1]:
        role, _, text = turn.removeprefix("<|").partition("|>\n")
        turns.append((unescape_role(role), unescape(text)))
    return turns
