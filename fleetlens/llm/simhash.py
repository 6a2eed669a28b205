"""Near-duplicate documents by SimHash fingerprints, compared at the anchors of a covering code.

Bit k of a 64-bit fingerprint is set if it is set in over half of the hashes of a
document's runs of four words. Documents are linked if ``DISTANCE`` or fewer bits differ.

The anchors are the words of a covering code: every fingerprint has an anchor within the
code's covering radius. Half-way between two linked fingerprints lies a word that differs
from either in half the threshold at most, so both are within the covering radius plus half
the threshold of its anchor. Each fingerprint is thus sent to all anchors in that reach,
and only fingerprints that share an anchor are compared. No link is lost.

The code joins perfect codes of shorter blocks, for which the anchors in reach are
listed in a table; reach beyond each block's own radius adds up over the blocks. More
fingerprints call for more blocks and so for more anchors, which keeps the work in
step with the number of documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fleetlens.llm.arrow_text import plain_text, word_pieces
from fleetlens.llm.components import components, stored

SHINGLE = 4
DISTANCE = 4
REACH = DISTANCE // 2
SEED = 42
#: Rows of one anchor that are compared in one task; more are dealt out in parts.
MOST_ROWS = 1 << 16


class Code:
    """A perfect cyclic code: every block of ``length`` bits is within ``radius`` of exactly one code word."""

    def __init__(self, length: int, radius: int, generator: int):
        self.length, self.generator, self.degree = length, generator, generator.bit_length() - 1
        errors, excess = [], []
        for weight in range(radius + REACH + 1):
            for bits in combinations(range(length), weight):
                errors.append(sum(1 << b for b in bits))
                excess.append(max(0, weight - radius))
        errors, excess = np.array(errors, np.uint64), np.array(excess)
        kind = self.remainder(errors)
        # The errors that lead to a code word, by how far they go beyond the radius and by remainder.
        self.errors, self.first = [], []
        for beyond in range(REACH + 1):
            chosen = np.flatnonzero(excess == beyond)
            chosen = chosen[np.argsort(kind[chosen], kind="stable")]
            self.errors.append(errors[chosen])
            self.first.append(np.searchsorted(kind[chosen], np.arange((1 << self.degree) + 1)))

    def remainder(self, block: np.ndarray) -> np.ndarray:
        """What is left of blocks after division by the generator; 0 for code words."""
        left = block.copy()
        for k in range(self.length - 1, self.degree - 1, -1):
            left ^= (left >> np.uint64(k) & np.uint64(1)) * np.uint64(self.generator << k - self.degree)
        return left.astype(np.int64)


# Generators of the two Hamming codes and the Golay code.
HAMMING_7, HAMMING_15, GOLAY_23 = Code(7, 1, 0b1011), Code(15, 1, 0b10011), Code(23, 3, 0b110001110101)


def blocks_for(fingerprints: int) -> list[Code]:
    """The blocks of a code with an anchor for each fingerprint, or nearly so; bits after them are not looked at."""
    more = [] if fingerprints <= 1 << 24 else [HAMMING_7] if fingerprints <= 1 << 28 else [HAMMING_15]
    return [GOLAY_23, GOLAY_23, *more]


def anchors(words: np.ndarray, blocks: list[Code]) -> tuple[np.ndarray, np.ndarray]:
    """Every anchor in reach of every word, and the index of that word."""
    parts, kinds, shift = np.zeros(len(words), np.uint64), [], 0
    for code in blocks:
        block = words >> np.uint64(shift) & np.uint64((1 << code.length) - 1)
        parts |= block << np.uint64(shift)
        kinds.append(code.remainder(block))
        shift += code.length
    found, owners = [], []
    for beyond in product(range(REACH + 1), repeat=len(blocks)):
        if sum(beyond) > REACH:
            continue
        anchor, owner, shift = parts, np.arange(len(words)), 0
        for code, kind, more in zip(blocks, kinds, beyond):
            first = code.first[more]
            start = first[kind[owner]]
            size = first[kind[owner] + 1] - start
            place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(start, size)
            anchor = np.repeat(anchor, size) ^ code.errors[more][place] << np.uint64(shift)
            owner = np.repeat(owner, size)
            shift += code.length
        found.append(anchor)
        owners.append(owner)
    return np.concatenate(found), np.concatenate(owners)


def fingerprint(text: bytes) -> int:
    """The SimHash of a text's runs of ``SHINGLE`` words, or of all its words if they are fewer; 0 without words."""
    ones, n, words = np.zeros(64, np.int64), 0, []
    for words, _ in word_pieces(text.lower(), SHINGLE - 1):
        if not words or len(words) < SHINGLE:
            continue
        line = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        starts = [0, *(ends[:-SHINGLE] + 1).tolist()]
        hashes = np.array([xxh64_intdigest(line[a:b], SEED) for a, b in zip(starts, ends[SHINGLE - 1:].tolist())], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        n += len(hashes)
    if not n:
        return xxh64_intdigest(b" ".join(words), SEED) if words else 0
    return int.from_bytes(np.packbits(2 * ones > n, bitorder="little").tobytes(), "little")


def add_fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``print``, the fingerprint's bits as a signed number, of every row; null texts have no words."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = plain_text(batch.column("text")).cast(pa.large_binary())
            found = np.array([fingerprint(t.as_py()) for t in texts], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "print"])

    return docs.select("doc_id", "text").mapInArrow(add, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, print long")


def _linking(words: np.ndarray) -> list[np.ndarray]:
    """Links ``(a, b)`` that join each connected group of these fingerprints, but not all pairs within it."""
    links = []
    while len(words) > 1:
        reached, words = words[:1], words[1:]
        while len(reached) and len(words):
            near = np.bitwise_count(words ^ reached[-1]) <= DISTANCE
            found = words[near]
            links.append(np.column_stack([np.full(len(found), reached[-1]), found]))
            reached, words = np.concatenate([reached[:-1], found]), words[~near]
    return links


def _links(anchor: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Links within each anchor; the rows are sorted by anchor."""
    first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    size = np.diff(np.append(first, len(anchor)))
    links = [np.zeros((0, 2), np.uint64)]
    # Most anchors have few rows, which are compared all at once: each with the next, the one after it, and so on.
    left = np.repeat(np.where(size <= 8, first + size, 0), size) - np.arange(len(anchor))
    for k in range(1, 8):
        at = np.flatnonzero(left > k)
        at = at[np.bitwise_count(words[at] ^ words[at + k]) <= DISTANCE]
        links.append(np.column_stack([words[at], words[at + k]]))
    for k in np.flatnonzero(size > 8):
        links += _linking(words[first[k]: first[k] + size[k]])
    return np.concatenate(links)


def _compare(most: int | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turn sorted rows ``(anchor, print)`` into links ``(a, b)``; anchors of more than ``most`` rows come back as ``(anchor, print)``."""

    def batch_of(anchor: np.ndarray | None, a: np.ndarray, b: np.ndarray | None) -> pa.RecordBatch:
        nothing = pa.nulls(len(a), pa.int64())
        return pa.RecordBatch.from_arrays([nothing if anchor is None else pa.array(anchor), pa.array(a.view(np.int64)), nothing if b is None else pa.array(b.view(np.int64))], ["anchor", "a", "b"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, waiting, crowded = [], 0, None
        for batch in batches:
            if not batch.num_rows:
                continue
            anchor, words = batch.column("anchor").to_numpy(), batch.column("print").to_numpy().view(np.uint64)
            rest = int(np.searchsorted(anchor, crowded, "right")) if crowded is not None else 0
            if rest:
                yield batch_of(anchor[:rest], words[:rest], None)
                anchor, words = anchor[rest:], words[rest:]
                if not len(anchor):
                    continue
            last = int(np.searchsorted(anchor, anchor[-1]))
            if last or held and held[-1][0][-1] != anchor[0]:
                held.append((anchor[:last], words[:last]))
                links = _links(*map(np.concatenate, zip(*held)))
                yield batch_of(None, np.ascontiguousarray(links[:, 0]), np.ascontiguousarray(links[:, 1]))
                held, waiting = [], 0
            held.append((anchor[last:], words[last:]))
            waiting += len(anchor) - last
            if most and waiting > most:
                crowded = held[0][0][0]
                yield batch_of(*map(np.concatenate, zip(*held)), None)
                held, waiting = [], 0
        if held:
            links = _links(*map(np.concatenate, zip(*held)))
            yield batch_of(None, np.ascontiguousarray(links[:, 0]), np.ascontiguousarray(links[:, 1]))

    return compare


def linked(prints: DataFrame, most_rows: int = MOST_ROWS) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct ``print`` values of which few enough bits differ, directly or through others."""
    blocks = blocks_for(prints.count())

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                words = batch.column("print")[start: start + 2000].to_numpy().view(np.uint64)
                anchor, owner = anchors(words, blocks)
                yield pa.RecordBatch.from_arrays([pa.array(anchor.view(np.int64)), pa.array(words[owner].view(np.int64))], ["anchor", "print"])

    columns = "anchor long, a long, b long"
    sent = prints.select("print").mapInArrow(send, "anchor long, print long")
    found = stored(sent.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_compare(most_rows), columns), "anchored")
    links = found.where("anchor is null").select("a", "b")
    crowded = found.where("anchor is not null").select("anchor", F.col("a").alias("print"))
    sizes = crowded.groupBy("anchor").count()
    if sizes.isEmpty():
        return links.distinct()
    # Every two parts of a crowded anchor meet in one group of about ``most_rows``.
    parts = crowded.join(sizes, "anchor").withColumn("parts", F.ceil(2 * F.col("count") / most_rows))
    part = F.pmod(F.xxhash64("print"), "parts")
    parts = parts.select("anchor", "print", part.alias("part"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    pairs = parts.select(F.xxhash64("anchor", F.least("part", "other"), F.greatest("part", "other")).alias("anchor"), "print")
    more = pairs.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_compare(None), columns)
    return links.union(more.select("a", "b")).distinct()


def simhash_components(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row of ``docs``.

    The component is named by the least ``doc_id`` that can be reached by links, the own
    one included. Rows without a ``doc_id`` link others but name no component. Texts
    without words, null ones among them, have fingerprint 0 and are linked like others.
    Other columns are ignored.
    """
    rows = stored(add_fingerprints(docs), "fingerprints")
    prints = stored(rows.groupBy("print").agg(F.min("doc_id").alias("least"), F.count("*").alias("n")), "distinct-fingerprints")
    groups = components(linked(prints)).withColumnRenamed("node", "print")
    roots = stored(prints.join(groups, "print", "left").withColumn("root", F.coalesce("root", "print")), "roots")
    names = roots.groupBy("root").agg(F.min("least").alias("component_id"))
    named = roots.join(names, "root").select("print", "component_id", "n")
    # Fewer than a thousand fingerprints can each hold over a thousandth of the rows. They are sent to all tasks.
    hot = named.where(F.col("n") * 1000 > rows.count())
    out = rows.join(F.broadcast(hot.withColumnRenamed("component_id", "hot_id")), "print", "left")
    rest = out.where("n is null").select("doc_id", "print").join(named.select("print", "component_id"), "print")
    both = rest.union(out.where("n is not null").select("print", "doc_id", "hot_id"))
    return both.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
