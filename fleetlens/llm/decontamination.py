"""Benchmark passages in training documents, found with an FM-index per shard.

Words are runs of ASCII letters and digits and of any characters beyond ASCII,
with A-Z lower-cased. A benchmark item gives windows of ``WINDOW`` consecutive
words; an item of fewer words is one window. A word of a document inside any
occurrence of a window is hit.

Each task turns its documents, a few megabytes at a time, into a shard: the words
as numbers of the benchmark's vocabulary. A run of such words that is shorter than
the shortest window cannot hold one, so only longer runs are indexed. The index is
the runs' Burrows-Wheeler transform in a wavelet tree, with every eighth suffix
position stored. All windows are searched backwards at once, their occurrences are
located and the spans of hit words merged. The work grows with the documents, and
nothing is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.arrow_text import bounded, utf8_bytes
from fleetlens.llm.worker_tables import release_tables

WINDOW = 13
SAMPLE = 8
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.array([b >= 128 or 48 <= b < 58 or 97 <= b < 123 for b in range(256)])
_BASE = 0x9E3779B97F4A7C15


def words_of(text: str) -> list[str]:
    """The words of a text."""
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def word_table(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and a 64-bit hash of its bytes; words end at ``borders``."""
    lower = _LOWER[data]
    inside = _IN_WORD[lower]
    edge = np.zeros(len(data) + 1, bool)
    edge[borders] = True
    before = np.concatenate([[False], inside[:-1]])
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~np.concatenate([inside[1:], [False]]) | edge[1:])) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((lower.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(data)), out=sums[1:])
    back = _powers(pow(_BASE, -1, 1 << 64), len(data) + 1)
    return starts, ends, (sums[ends] - sums[starts]) * back[starts]


class WaveletTree:
    """Symbols in one bit vector for each binary digit, with running counts of ones."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for bit in range(bits - 1, -1, -1):
            ones = symbols >> bit & 1
            counts = np.concatenate([[0], np.cumsum(ones)])
            self.levels.append((bit, counts, len(symbols) - counts[-1]))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])

    def rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each place."""
        start, place = np.zeros_like(place), place.copy()
        for bit, counts, zeros in self.levels:
            one = (symbol >> bit & 1).astype(bool)
            start = np.where(one, zeros + counts[start], start - counts[start])
            place = np.where(one, zeros + counts[place], place - counts[place])
        return place - start

    def symbol(self, place: np.ndarray) -> np.ndarray:
        """The symbol at each place."""
        found, place = np.zeros_like(place), place.copy()
        for _, counts, zeros in self.levels:
            one = counts[place + 1] - counts[place]
            found = found << 1 | one
            place = np.where(one == 1, zeros + counts[place], place - counts[place])
        return found


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Suffix array by doubling; each 0 is an end mark of its own, in order of position."""
    n, marks = len(symbols), symbols == 0
    rank = np.where(marks, np.cumsum(marks) - 1, symbols + marks.sum())
    step = 1
    while True:
        follow = np.zeros(n, np.int64)
        follow[:-step] = rank[step:] + 1
        key = rank * (int(rank.max()) + 2) + follow
        order = np.argsort(key)
        changed = np.concatenate([[0], np.diff(key[order]) != 0])
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(changed)
        if rank[order[-1]] == n - 1:
            return order
        step *= 2


class FMIndex:
    """Index of runs of symbols from 1 on; every run starts after a 0, and a 0 ends the last."""

    def __init__(self, symbols: np.ndarray, size: int):
        order = suffix_order(symbols)
        self.before = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=size + 1))])
        self.tree = WaveletTree(symbols[order - 1], max(1, size.bit_length()))
        # Positions after an end mark are stored too, so that no walk crosses one.
        stored = (order % SAMPLE == 0) | (symbols[order - 1] == 0)
        self.stored, self.n_stored, self.positions = stored, np.cumsum(stored) - 1, order[stored]

    def search(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Range of suffixes that start with each pattern (rows filled up with 0 on the right)."""
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), self.before[-1])
        for k in range(patterns.shape[1] - 1, -1, -1):
            active = np.flatnonzero((k < lengths) & (low < high))
            symbol = patterns[active, k]
            low[active] = self.before[symbol] + self.tree.rank(symbol, low[active])
            high[active] = self.before[symbol] + self.tree.rank(symbol, high[active])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text position of each suffix: walk left to the next stored one."""
        found, walked = np.zeros(len(rows), np.int64), 0
        at, todo = rows.copy(), np.arange(len(rows))
        while len(todo):
            known = self.stored[at]
            found[todo[known]] = self.positions[self.n_stored[at[known]]] + walked
            at, todo = at[~known], todo[~known]
            symbol = self.tree.symbol(at)
            at = self.before[symbol] + self.tree.rank(symbol, at)
            walked += 1
        return found


class Phrases:
    """Windows of benchmark items as rows of word numbers from 1 on."""

    def __init__(self, items: list[tuple[str, str]]):
        owners: dict[tuple[str, ...], set[str]] = {}
        for item, text in items:
            words = words_of(text or "")
            for k in range(max(1, len(words) - WINDOW + 1) if words else 0):
                owners.setdefault(tuple(words[k: k + WINDOW]), set()).add(item)
        self.vocabulary = np.zeros(0, np.uint64)
        if not owners:
            return
        encoded = [w.encode() for w in sorted({w for window in owners for w in window})]
        borders = np.concatenate([[0], np.cumsum([len(w) for w in encoded])])
        hashes = word_table(np.frombuffer(b"".join(encoded), np.uint8), borders)[2]
        self.vocabulary = np.sort(hashes)
        number = dict(zip(encoded, (np.searchsorted(self.vocabulary, hashes) + 1).tolist()))
        self.lengths = np.array([len(w) for w in owners])
        self.patterns = np.zeros((len(owners), WINDOW), np.int64)
        for row, window in zip(self.patterns, owners):
            row[: len(window)] = [number[w.encode()] for w in window]
        self.items = [sorted(x) for x in owners.values()]

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word, 0 for words in no item."""
        place = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[place] == hashes, place + 1, 0)

    def occurrences(self, numbers: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word positions and window numbers of all occurrences; ``first`` has the documents' first words."""
        none = np.zeros(0, np.int64), np.zeros(0, np.int64)
        cut = np.zeros(len(numbers) + 1, bool)
        cut[first] = True
        known = numbers > 0
        starts = np.flatnonzero(known & (cut[:-1] | ~np.concatenate([[False], known[:-1]])))
        ends = np.flatnonzero(known & (cut[1:] | ~np.concatenate([known[1:], [False]]))) + 1
        long = ends - starts >= self.lengths.min()
        starts, sizes = starts[long], (ends - starts)[long]
        if not len(starts):
            return none
        # Each run after a 0, and a 0 at the end.
        place = np.repeat(np.cumsum(sizes + 1) - sizes, sizes) + np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        source = np.repeat(starts, sizes) + np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        symbols, origin = np.zeros(sizes.sum() + len(sizes) + 1, np.int64), np.zeros(sizes.sum() + len(sizes) + 1, np.int64)
        symbols[place], origin[place] = numbers[source], source
        index = FMIndex(symbols, len(self.vocabulary))
        low, high = index.search(self.patterns, self.lengths)
        count = high - low
        window = np.repeat(np.arange(len(count)), count)
        rows = np.repeat(low, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        return origin[index.locate(rows)], window


def _search(docs: DataFrame, phrases: Phrases, keep_text: bool) -> DataFrame:
    """Merge the occurrences of ``phrases`` into the columns ``hit_from``, ``hit_to`` and ``items``."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_tables()
        for batch in bounded(batches, "text", 2 << 20):
            data, borders = utf8_bytes(batch.column("text"))
            starts, _, hashes = word_table(data, borders)
            first = np.searchsorted(starts, borders)
            place, window = np.zeros(0, np.int64), np.zeros(0, np.int64)
            if len(starts) and len(phrases.vocabulary):
                place, window = phrases.occurrences(phrases.numbers(hashes), first)
            row = np.searchsorted(first, place, "right") - 1
            old_from, old_to, old_items = (batch.column(c) for c in ("hit_from", "hit_to", "items"))
            covers = np.zeros(len(starts) + 1, np.int64)
            np.add.at(covers, place, 1)
            if len(place):
                np.add.at(covers, place + phrases.lengths[window], -1)
            for old, sign in ((old_from, 1), (old_to, -1)):
                owner = np.repeat(np.arange(batch.num_rows), np.diff(old.offsets.to_numpy()))
                np.add.at(covers, first[owner] + old.flatten().to_numpy(), sign)
            hit = np.cumsum(covers[:-1]) > 0
            # Spans end at the last word of a document.
            cut = np.zeros(len(starts) + 1, bool)
            cut[first] = True
            begin = np.flatnonzero(hit & (cut[:-1] | ~np.concatenate([[False], hit[:-1]])))
            end = np.flatnonzero(hit & (cut[1:] | ~np.concatenate([hit[1:], [False]]))) + 1
            owner = np.searchsorted(first, begin, "right") - 1
            borders_out = pa.array(np.searchsorted(owner, np.arange(batch.num_rows + 1)), pa.int32())
            items = old_items.to_pylist()
            for r, w in np.unique(np.stack([row, window], axis=1), axis=0).tolist() if len(row) else ():
                items[r] = items[r] + phrases.items[w]
            out = {"n_words": pa.array(np.diff(first)), "hit_from": pa.ListArray.from_arrays(borders_out, pa.array(begin - first[owner])),
                   "hit_to": pa.ListArray.from_arrays(borders_out, pa.array(end - first[owner])),
                   "items": pa.array([sorted(set(x)) for x in items], pa.list_(pa.string()))}
            yield pa.RecordBatch.from_arrays([out[c] if c in out else batch.column(c) for c in names], names)

    kept = docs if keep_text else docs.drop("text")
    names = kept.columns
    return docs.mapInArrow(search, kept.schema)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, keep_text: bool = True, slice_bytes: int = 32 << 20) -> DataFrame:
    """``docs`` with the words that benchmark items cover.

    Adds ``n_words``; ``hit_from`` and ``hit_to``, the merged spans of hit words (word
    numbers from 0, end excluded); and ``items``, the ids of the items with an
    occurring window, as sorted strings. Columns of these names are replaced, all
    others and all rows are kept, ``text`` unless ``keep_text`` is false. Null texts have no words; items without words
    occur nowhere; an item without an id is listed as the empty string.

    Tasks get the benchmark's phrases. It is taken in slices of about
    ``slice_bytes`` of text, which pass over the documents one after another
    within the same tasks, so that a large benchmark is never held at once.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text").where("text is not null")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    slices = -(-size // slice_bytes) or 1
    none = F.array().cast("array<long>")
    found = docs.withColumns({"n_words": F.lit(0).cast("long"), "hit_from": none, "hit_to": none, "items": F.array().cast("array<string>")})
    for k in range(slices):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(slices)) == k).distinct().collect()
        found = _search(found, Phrases([(r["item"], r["text"]) for r in part]), keep_text or k + 1 < slices)
    return found


def contamination(docs: DataFrame, benchmark: DataFrame, keep_text: bool = True, least_share: float = 0.05) -> DataFrame:
    """``benchmark_hits`` with ``n_hit`` and ``contaminated``.

    A document is contaminated if at least ``least_share`` of its words, and at
    least one, are hit.
    """
    n_hit = F.aggregate(F.zip_with("hit_to", "hit_from", lambda to, start: to - start), F.lit(0).cast("long"), lambda a, b: a + b)
    found = benchmark_hits(docs, benchmark, keep_text).withColumn("n_hit", n_hit)
    return found.withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") >= F.lit(least_share) * F.col("n_words")))
