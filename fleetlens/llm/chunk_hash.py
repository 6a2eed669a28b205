"""Document fingerprints by context-triggered piecewise hashing.

A rolling hash of the last seven bytes decides where a text is cut, so an edit
moves only the cuts near it. Each piece gives one of 64 characters. The block size
is a power of two, chosen so that a text has 32 pieces or more if it is long enough. Of
more than 64, neighbours are merged all over the text. A fingerprint is ``exponent:pieces:pieces at twice the block size``; two fingerprints
are compared by edit distance where their block sizes meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from fleetlens.llm.arrow_text import bounded, utf8_bytes

ROLLING = 7
LEAST_EXPONENT = 2
MOST_PIECES = 64
ALPHABET = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)
_BASE = 0x9E3779B97F4A7C15
_MIX = np.random.default_rng(20).integers(0, 1 << 32, (ROLLING, 256), np.uint32)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _strongest(owner: np.ndarray, strength: np.ndarray, n: int) -> np.ndarray:
    """Which cuts to keep so that no text has more than ``MOST_PIECES`` pieces.

    The strength of a cut depends on the bytes before it, so an edit leaves the choice
    elsewhere as it is. Equal cuts, as in a text that repeats a line, are taken evenly.
    """
    first = np.searchsorted(owner, np.arange(n))
    nth = np.arange(len(owner)) - first[owner]
    order = np.lexsort((nth.astype(np.uint64) * np.uint64(_BASE), strength, owner))
    keep = np.zeros(len(owner), bool)
    keep[order[nth < MOST_PIECES - 1]] = True
    return keep


def _signatures(cuts: np.ndarray, owner: np.ndarray, strength: np.ndarray, borders: np.ndarray, sums: np.ndarray, back: np.ndarray) -> list[str]:
    """One character for each piece between ``cuts``, which are sorted; ``owner`` is the text of each."""
    n = len(borders) - 1
    inner = np.flatnonzero(cuts < borders[owner + 1])
    inner = inner[_strongest(owner[inner], strength[inner], n)]
    ends = np.concatenate([cuts[inner], borders[1:]])
    texts = np.concatenate([owner[inner], np.arange(n)])
    order = np.lexsort((ends, texts))
    ends, texts = ends[order], texts[order]
    starts = np.concatenate([[0], ends[:-1]])
    full = ends > starts
    starts, ends, texts = starts[full], ends[full], texts[full]
    piece = (sums[ends] - sums[starts]) * back[starts]
    letters = ALPHABET[((piece ^ piece >> np.uint64(29)) * np.uint64(_BASE) >> np.uint64(58)).astype(np.int64)].tobytes().decode()
    at = np.searchsorted(texts, np.arange(n + 1)).tolist()
    return [letters[a:b] for a, b in zip(at, at[1:])]


def fingerprints(texts: pa.Array) -> list[str]:
    """The fingerprint of each text; null is the empty text, and equal texts have equal ones."""
    data, borders = utf8_bytes(texts)
    n = len(borders) - 1
    row = np.repeat(np.arange(n), np.diff(borders))
    rolled = _MIX[0][data]
    for k in range(1, ROLLING):
        same = row[k:] == row[:-k]
        rolled[k:] ^= np.where(same, _MIX[k][data[:-k]], np.uint32(0))
    # A cut at exponent k needs k ones at the end of the hash.
    place = np.flatnonzero((rolled & 3) == 3)
    value = rolled[place].astype(np.int64)
    ones = np.frexp((~value & (value + 1)).astype(np.float64))[1] - 1
    owner = row[place]
    found = np.bincount(owner * 34 + ones, minlength=n * 34).reshape(n, 34)
    at_least = np.cumsum(found[:, ::-1], axis=1)[:, ::-1]
    exponent = np.maximum((at_least >= MOST_PIECES // 2).sum(axis=1) - 1, LEAST_EXPONENT)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(data)), out=sums[1:])
    back = _powers(pow(_BASE, -1, 1 << 64), len(data) + 1)
    strength = value.astype(np.uint64) * np.uint64(_BASE) >> np.uint64(32)
    both = []
    for more in (0, 1):
        cut = ones >= exponent[owner] + more
        both.append(_signatures(place[cut] + 1, owner[cut], strength[cut], borders, sums, back))
    return [f"{k}:{a}:{b}" for k, a, b in zip(exponent.tolist(), *both)]


def _letters(signatures: list[str]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.fromiter(map(len, signatures), np.int64, len(signatures))
    padded = "".join(s.ljust(MOST_PIECES, "\0") for s in signatures).encode()
    return np.frombuffer(padded, np.uint8).reshape(-1, MOST_PIECES), sizes


def _alike(first: list[str], second: list[str]) -> np.ndarray:
    """1 - edits / letters, by a bit-parallel count of the longest common subsequence; a change costs two edits."""
    (a, a_size), (b, b_size) = _letters(first), _letters(second)
    n, rows = len(first), np.arange(len(first))
    masks = np.zeros((n, 128), np.uint64)
    for k in range(MOST_PIECES):
        masks[rows, a[:, k]] |= np.uint64(1 << k)
    masks[:, 0] = 0
    free = np.full(n, ~np.uint64(0))
    for k in range(MOST_PIECES):
        hit = free & masks[rows, b[:, k]]
        free = free + hit | free - hit
    common = MOST_PIECES - np.bitwise_count(free).astype(np.int64)
    # Without three letters in a row in common, long signatures share letters by chance only.
    triple = [x[:, :-2].astype(np.int32) << 16 | x[:, 1:-1].astype(np.int32) << 8 | x[:, 2:] for x in (a, b)]
    run = np.zeros(n, bool)
    for k in range(MOST_PIECES - 2):
        run |= ((triple[0] == triple[1][:, k: k + 1]) & (b[:, k + 2: k + 3] > 0)).any(axis=1)
    short = np.minimum(a_size, b_size) < 8
    score = 2 * common / np.maximum(a_size + b_size, 1)
    return np.where((a_size + b_size) == 0, 1.0, np.where(run | short, score, 0.0))


def likeness(first: list[str], second: list[str]) -> np.ndarray:
    """Likeness of pairs of fingerprints from 0 to 1; 1 if they are equal, 0 if no block size is in common."""
    out = np.zeros(len(first))
    left, right = [f.split(":") for f in first], [f.split(":") for f in second]
    step = np.array([int(y[0]) - int(x[0]) for x, y in zip(left, right)], np.int64)
    for apart, i, j in ((0, 1, 1), (0, 2, 2), (1, 2, 1), (-1, 1, 2)):
        rows = np.flatnonzero(step == apart)
        if len(rows):
            out[rows] = np.maximum(out[rows], _alike([left[r][i] for r in rows], [right[r][j] for r in rows]))
    return np.where(np.array([x == y for x, y in zip(first, second)], bool), 1.0, out)


def add_fingerprints(docs: DataFrame, columns: dict[str, str], alike: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Replace text columns by their fingerprints.

    ``columns`` maps text columns to the names of their fingerprints. Null texts
    count as empty. All rows and other columns are kept; other columns with the new
    names are replaced. ``alike`` adds the likeness of two of the fingerprints under each
    of its names, as ``add_likeness`` does, in the same pass over the rows.
    """
    alike = alike or {}
    new = [*columns.values(), *alike]
    kept = docs.drop(*(name for name in new if name not in columns))
    others = [f for f in kept.schema if f.name not in columns]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, list(columns), 1 << 20):
            found = {name: fingerprints(batch.column(c)) for c, name in columns.items()}
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in others), *(pa.array(x, pa.string()) for x in found.values()),
                                              *(pa.array(likeness(found[a], found[b])) for a, b in alike.values())], [*(f.name for f in others), *new])

    added = [StructField(name, StringType()) for name in columns.values()] + [StructField(name, DoubleType()) for name in alike]
    return kept.mapInArrow(add, StructType([*others, *added]))


def add_likeness(docs: DataFrame, pairs: dict[str, tuple[str, str]]) -> DataFrame:
    """Add the likeness of two fingerprint columns under each name of ``pairs``; columns of these names are replaced."""
    kept = docs.drop(*pairs)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(likeness(batch.column(a).to_pylist(), batch.column(b).to_pylist())) for a, b in pairs.values())],
                                             [*batch.schema.names, *pairs])

    return kept.mapInArrow(add, StructType([*kept.schema, *(StructField(name, DoubleType()) for name in pairs)]))
