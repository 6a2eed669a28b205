"""Choose documents that resemble a target set, by hashed runs of words.

Every run of one to three words is a feature; its CRC-32 puts it in one of
``BUCKETS`` buckets. A bucket gains weight by how much more frequent it is in the
target than in all documents, and a document's weight is the sum over its features.
Random noise of a Gumbel distribution on top turns the highest scores into a draw
without replacement in proportion to the weights.

A CRC can be continued: the value of "new" and that of " york" give the value of
"new york". The values of the most frequent words, and of all pairs of the very most
frequent ones, are broadcast, so most features are found by table lookups over whole
batches. Words outside this head are hashed from their bytes. Both ways give the same
buckets; the tables only save time.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.arrow_text import plain_text, word_pieces
from fleetlens.llm.components import stored

BUCKETS = 10_000
HEAD_WORDS = 1 << 14
PAIR_WORDS = 1 << 10
LONGEST_HEAD_WORD = 31
#: Bytes of words; A-Z become lower case and all others separate words.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
_WORDS_AT_ONCE = 1 << 17


def _zero_steps() -> np.ndarray:
    """What each byte of a CRC value becomes when 0, 1, 2, ... zero bytes follow."""
    byte = np.array([crc32(bytes([b ^ 255])) ^ 0xFF000000 for b in range(256)], np.uint32)
    steps = [np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]]
    for _ in range(LONGEST_HEAD_WORD + 1):
        steps.append(byte[steps[-1] & 255] ^ steps[-1] >> 8)
    return np.stack(steps)


_STEPS = _zero_steps()


def _append(value: np.ndarray, after: np.ndarray, size: np.ndarray) -> np.ndarray:
    """CRC values of texts with more text appended, of which ``after`` is the value and ``size`` the length."""
    out = after.copy()
    for k in range(4):
        out ^= _STEPS[size, k, value >> (8 * k) & 255]
    return out


class Head:
    """CRC values of frequent words, alone and after a space, and of pairs of the most frequent ones."""

    def __init__(self, words: list[bytes]):
        self.ids = {w: k for k, w in enumerate(words)}
        # The last entry stands for all other words.
        self.alone = np.array([crc32(w) for w in words] + [0], np.uint32)
        self.after = np.array([crc32(b" " + w) for w in words] + [0], np.uint32)
        self.size = np.array([len(w) + 1 for w in words] + [0], np.int64)
        top = slice(0, min(PAIR_WORDS, len(words)))
        n = top.stop
        self.pairs = _append(np.repeat(self.alone[top], n), np.tile(self.after[top], n), np.tile(self.size[top], n)).reshape(n, n)

    def buckets(self, words: list[bytes], depth: np.ndarray) -> np.ndarray:
        """Buckets of the runs of one, two and three words that end at each word; ``BUCKETS`` where there is none.

        ``depth`` counts the words before each one in its text.
        """
        ids = np.fromiter(map(self.ids.get, words, repeat(-1)), np.int64, len(words))
        rare = np.flatnonzero(ids < 0).tolist()
        one, after, size = self.alone[ids], self.after[ids], self.size[ids]
        one[rare] = [crc32(words[k]) for k in rare]
        two, three = np.zeros_like(one), np.zeros_like(one)
        two[1:] = _append(one[:-1], after[1:], size[1:])
        known = np.flatnonzero((ids[1:] >= 0) & (ids[:-1] >= 0) & (np.maximum(ids[1:], ids[:-1]) < len(self.pairs)))
        two[known + 1] = self.pairs[ids[known], ids[known + 1]]
        # A run that ends with a rare word continues from the value before that word.
        two[rare] = [crc32(b" " + words[k], int(one[k - 1])) for k in rare]
        three[2:] = _append(two[1:-1], after[2:], size[2:])
        three[rare] = [crc32(b" " + words[k], int(two[k - 1])) for k in rare]
        return np.stack([one % BUCKETS, np.where(depth > 0, two % BUCKETS, BUCKETS), np.where(depth > 1, three % BUCKETS, BUCKETS)])


def _runs(texts: pa.Array) -> Iterator[tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]]:
    """Words of a text column in groups of bounded size, with the row of each, its depth, and whether it is new."""
    words, spans, total = [], [], 0

    def group():
        row, size, seen, depth = np.array(spans, np.int64).T
        starts = np.cumsum(size) - size
        place = np.arange(len(words)) - np.repeat(starts, size)
        return words, np.repeat(row, size), place + np.repeat(depth, size), place >= np.repeat(seen, size)

    for row, text in enumerate(plain_text(texts).cast(pa.large_binary()).to_pylist()):
        done = 0
        for piece, seen in word_pieces(text.translate(_FOLD), 2):
            if piece:
                words += piece
                spans.append((row, len(piece), seen, done - seen))
                done += len(piece) - seen
            if len(words) >= _WORDS_AT_ONCE:
                yield group()
                words, spans = [], []
    if words:
        yield group()


def frequent_words(*tables: DataFrame) -> Head:
    """The ``HEAD_WORDS`` most frequent words in the column ``text`` of all rows, with their CRC values."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            for text in plain_text(batch.column("text")).cast(pa.large_binary()).to_pylist():
                for words, _ in word_pieces(text.translate(_FOLD), 0):
                    found.update(words)
                    if len(found) > 1 << 18:
                        yield pa.RecordBatch.from_pydict({"word": [*found], "n": [*found.values()]})
                        found.clear()
        if found:
            yield pa.RecordBatch.from_pydict({"word": [*found], "n": [*found.values()]})

    counts = [t.select("text").mapInArrow(count, "word binary, n long") for t in tables]
    all_counts = counts[0]
    for more in counts[1:]:
        all_counts = all_counts.union(more)
    short = stored(all_counts.where(F.length("word") <= LONGEST_HEAD_WORD).groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    # Fewer than 8 * HEAD_WORDS words can each make up so much of the text, whatever its size.
    common = short.where(F.col("n") * (8 * HEAD_WORDS) > (short.agg(F.sum("n")).first()[0] or 0))
    return Head([bytes(r["word"]) for r in common.orderBy(F.desc("n"), "word").limit(HEAD_WORDS).collect()])


def bucket_totals(texts: DataFrame, head) -> np.ndarray:
    """How many features of all rows' ``text`` fall into each bucket; ``head`` is a broadcast ``Head``."""

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            for words, _, depth, new in _runs(batch.column("text")):
                sums += np.bincount(head.value.buckets(words, depth)[:, new].reshape(-1), minlength=BUCKETS + 1)
        yield pa.RecordBatch.from_pydict({"bucket": np.arange(BUCKETS), "n": sums[:BUCKETS]})

    out = np.zeros(BUCKETS, np.int64)
    for r in texts.select("text").mapInArrow(total, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[r["bucket"]] = r["n"]
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much more frequent each bucket is in the target, smoothed by one."""
    s, t = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((b + 1.0) * s / ((a + 1.0) * t))) for a, b in zip(source.tolist(), target.tolist())], np.int64)


def score_documents(docs: DataFrame, target: DataFrame, seed: int = 42) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight`` and ``score`` of every row.

    ``docs`` has ``doc_id`` and ``text``, ``target`` has ``text``; other columns are
    ignored. A null text has no words, and a text without words weighs 0. The noise
    depends on ``seed`` and ``doc_id`` only, so rows with the same id share it; a null
    id counts as an empty one.
    """
    docs, target = docs.select("doc_id", "text"), target.select("text")
    head = docs.sparkSession.sparkContext.broadcast(frequent_words(docs, target))
    gains = np.append(bucket_gains(bucket_totals(docs, head), bucket_totals(target, head)), 0)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_features, weight = np.zeros((3, batch.num_rows), np.int64)
            for words, row, depth, new in _runs(batch.column("text")):
                found = head.value.buckets(words, depth)[:, new]
                n_words += np.bincount(row[new], minlength=batch.num_rows)
                n_features += np.bincount(row[new], (found < BUCKETS).sum(axis=0), batch.num_rows).astype(np.int64)
                weight += np.bincount(row[new], gains[found].sum(axis=0), batch.num_rows).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, (n_words, n_features, weight))], ["doc_id", "n_words", "n_features", "weight"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    weighed = docs.mapInArrow(weigh, f"doc_id {id_type}, n_words long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance))))


def ranked(scored: DataFrame, percent: int = 5, least_words: int = 20) -> DataFrame:
    """Add ``rank``: 1, 2, 3, ... for the highest scores among documents of ``least_words`` or more, else null.

    ``percent`` of these documents are drawn, rounded down; of equal scores, the smaller
    ``doc_id`` goes first. The rows are sorted in ranges, so no task holds them all.
    """
    able = F.col("n_words") >= least_words
    order = [F.desc("able"), F.desc("score"), F.asc_nulls_last("doc_id")]
    # Range borders come from a first look at the rows, which shouldn't weigh all texts again.
    rows = stored(scored.withColumn("able", able), "weights").repartitionByRange(*order).sortWithinPartitions(*order)
    # Partition and place in it, written once so that both uses see the same.
    rows = stored(rows.withColumn("at", F.monotonically_increasing_id()), "scores")
    part, place = F.shiftright("at", 33), F.col("at").bitwiseAND((1 << 33) - 1)
    sizes = rows.where("able").groupBy(part.alias("part")).count().orderBy("part").collect()
    before, starts = 0, {}
    for r in sizes:
        starts[r["part"]] = before
        before += r["count"]
    start = F.create_map(*[F.lit(x) for pair in starts.items() for x in pair])[part] if starts else F.lit(None)
    rank = (start + place + 1).cast("long")
    return rows.withColumn("rank", F.when(F.col("able") & (rank <= percent * before // 100), rank)).drop("able", "at")


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """The drawn rows of ``docs`` with all their columns; ids should be unique."""
    drawn = ranked(score_documents(docs, target, seed), percent, least_words).where("rank is not null")
    return docs.join(drawn.select("doc_id"), "doc_id", "left_semi").select(docs.columns)
