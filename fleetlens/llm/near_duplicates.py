"""Near-duplicate documents by order MinHash.

Documents are compared as sequences of words. Runs of ``SHINGLE`` words are labelled
with their occurrence number; each of ``SKETCHES`` hash functions picks the two
least of them, and their text order is part of the sketch, so documents meet if
they share passages in the same order. Documents that share a sketch are aligned:
common runs are matched within the band that the threshold allows, and the longest
chain of them in order is the alignment. Texts are similar if it has at least
``SIMILARITY`` of all runs, or if at least ``SAME_WORDS`` of the longer text's words keep
their place in it: words changed here and there break many runs, but few words.

Equal texts are one text from the start. In a bucket of up to ``ALL_PAIRS``
texts, all are compared. A larger one, such as a page with thousands of edited
copies, is cut by a second sketch, and all texts of a small part are compared. Each text
is also compared with the bucket's most typical one and, in a large part, with the next
in the order of its other sketches, so work grows with the number of texts. Texts of
large buckets that are still in different classes are then joined on their rarest runs,
of which any two texts with ``SIMILARITY`` of their runs in common share one.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.arrow_text import bounded, utf8_bytes
from fleetlens.llm.components import components, stored
from fleetlens.llm.decontamination import word_table
from fleetlens.llm.worker_tables import release_tables

SHINGLE = 5
SIMILARITY = 0.8
SAME_WORDS = 0.85
SKETCHES = 16
ALL_PAIRS = 8
PART_TEXTS = 1000
_ODD = np.uint64(0x9E3779B97F4A7C15)
_SEEDS = np.random.default_rng(9).integers(1, 1 << 63, SKETCHES + 2, np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


def _short(words: np.ndarray) -> np.ndarray:
    """32 bits of each word's hash; mixed first, as words that differ in their first letter only agree in the upper half."""
    return _mix(words) >> np.uint64(32)


def shingles(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``SHINGLE`` words, and the first run of each document.

    ``first`` holds the documents' first words. A document of fewer words, but not
    none, is one run.
    """
    sizes = np.diff(first)
    runs = np.where(sizes > 0, np.maximum(sizes - SHINGLE + 1, 1), 0)
    begin = np.concatenate([[0], np.cumsum(runs)])
    at = np.repeat(first[:-1] - begin[:-1], runs) + np.arange(begin[-1])
    end = np.repeat(first[1:], runs)
    out = np.zeros(len(at), np.uint64)
    for k in range(SHINGLE):
        inside = at + k < end
        out = _mix(out * _ODD + np.where(inside, words[np.where(inside, at + k, 0)], np.uint64(k)))
    return out, begin


def labelled(runs: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """Runs with their occurrence number within the document mixed in, so that repeats differ."""
    owner = np.repeat(np.arange(len(begin) - 1, dtype=np.uint64), np.diff(begin))
    key = runs ^ _mix(owner + np.uint64(1))
    order = np.argsort(key, kind="stable")
    same = np.concatenate([[False], key[order][1:] == key[order][:-1]])
    if not same.any():
        return runs
    place = np.arange(len(order))
    nth = place - np.maximum.accumulate(np.where(same, 0, place))
    out = runs.copy()
    out[order] = np.where(nth > 0, _mix(runs[order] + nth.astype(np.uint64)), runs[order])
    return out


def order_sketches(runs: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """``SKETCHES`` hashes per document, each of its two least labelled runs in text order."""
    full = np.flatnonzero(np.diff(begin))
    out = np.zeros((len(begin) - 1, SKETCHES), np.uint64)
    if not len(full):
        return out
    label, starts = labelled(runs, begin), begin[full]
    owner = np.repeat(np.arange(len(full)), np.diff(begin)[full])
    for k in range(SKETCHES):
        value, picked = _mix(label ^ _SEEDS[k]), []
        for _ in range(2):
            least = np.minimum.reduceat(value, starts)
            place = np.flatnonzero(value == least[owner])
            place = place[np.searchsorted(owner[place], np.arange(len(full)))]
            picked.append(place)
            value[place] = ~np.uint64(0)
        low, high = np.minimum(*picked), np.maximum(*picked)
        out[full, k] = _mix(_mix(runs[low] + _SEEDS[k]) * _ODD + runs[high])
    return out


def _sketch(docs: DataFrame) -> DataFrame:
    """Id, 128-bit key of the text and sketches of each document."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_tables()
        for batch in bounded(batches, "text", 1 << 20):
            data, borders = utf8_bytes(batch.column("text"))
            starts, _, words = word_table(data, borders)
            first = np.searchsorted(starts, borders)
            runs, begin = shingles(words, first)
            keys = []
            for seed in _SEEDS[SKETCHES:]:
                place = np.arange(len(words), dtype=np.uint64) - np.repeat(first[:-1], np.diff(first)).astype(np.uint64)
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_mix(words ^ _mix(place + seed)), dtype=np.uint64)])
                keys.append(sums[first[1:]] - sums[first[:-1]])
            made = order_sketches(runs, begin).view(np.int64)
            sizes = np.where(np.diff(first) > 0, SKETCHES, 0)
            sketches = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(made[sizes > 0].reshape(-1)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(k.view(np.int64)) for k in keys), sketches], ["doc_id", "key1", "key2", "sketches"])

    return docs.mapInArrow(sketch, "doc_id long, key1 long, key2 long, sketches array<long>")


def _in_parts(many: DataFrame) -> DataFrame:
    """Add ``part``, by which buckets of more than ``PART_TEXTS`` texts are dealt out if the further sketch ``cut`` doesn't split them."""
    return many.withColumn("part", F.pmod(F.xxhash64("doc"), F.ceil(F.col("size") / PART_TEXTS)))


def _with_further_sketches(many: DataFrame, texts: DataFrame) -> DataFrame:
    """Add the sketches that cut and sort a large bucket; most texts are in none, so these don't go along with all sketches."""
    further = [F.element_at("sketches", (F.col("nth") + k) % SKETCHES + 1).alias(name) for k, name in enumerate(("cut", "second", "third"), 1)]
    # Texts with the same id are told apart by the sketch itself.
    own = F.element_at("sketches", F.col("nth") + 1) == F.col("sketch")
    return many.distinct().join(texts.select("doc", "sketches"), "doc").where(own).select("doc", "nth", "sketch", "size", *further)


def _candidates(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs ``a < b`` of texts that share a sketch, a number of them that grows with the texts, and the texts of large buckets."""
    members = texts.select("doc", F.posexplode("sketches").alias("nth", "sketch"))
    sizes = stored(members.groupBy("nth", "sketch").agg(F.count("*").alias("size")).where("size > 1"), "buckets")
    shared = stored(members.join(sizes, ["nth", "sketch"]), "shared-sketches")
    few = shared.where(F.col("size") <= ALL_PAIRS).select("nth", "sketch", "doc")
    pairs = few.join(few.withColumnRenamed("doc", "b"), ["nth", "sketch"]).select(F.col("doc").alias("a"), "b")
    many = shared.where(F.col("size") > ALL_PAIRS)
    typical = many.groupBy("doc").agg(F.sum("size").alias("typical"))
    leaders = many.join(typical, "doc").groupBy("nth", "sketch").agg(F.max_by("doc", F.struct("typical", -F.col("doc"))).alias("b"))
    stars = many.join(leaders, ["nth", "sketch"]).select(F.col("doc").alias("a"), "b")
    # Buckets are cut by further sketches, so that no order spans a whole bucket.
    cut = Window.partitionBy("nth", "sketch", "cut", "part")
    near = cut.orderBy("second", "third", "doc").rowsBetween(1, ALL_PAIRS - 1)
    after = _in_parts(_with_further_sketches(many, texts)).select("doc", F.collect_list("doc").over(near).alias("after"), F.count("*").over(cut).alias("size"))
    after = after.withColumn("after", F.when(F.col("size") <= ALL_PAIRS, F.col("after")).otherwise(F.slice("after", 1, 1)))
    sides = after.select(F.col("doc").alias("a"), F.explode("after").alias("b"))
    pairs = pairs.union(stars).union(sides).where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    return pairs, typical.select(F.col("doc").alias("doc_id"))


def _runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n`` and the labelled runs of each document."""

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_tables()
        for batch in bounded(batches, "text", 1 << 20):
            data, borders = utf8_bytes(batch.column("text"))
            starts, _, words = word_table(data, borders)
            runs, begin = shingles(_short(words), np.searchsorted(starts, borders))
            lists = pa.ListArray.from_arrays(pa.array(begin, pa.int32()), pa.array(labelled(runs, begin).view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(begin), pa.int64()), lists], ["doc_id", "n", "runs"])

    return docs.mapInArrow(label, "doc_id long, n long, runs array<long>")


def _rare_pairs(docs: DataFrame, crowded: DataFrame) -> DataFrame:
    """All pairs ``a < b`` of ``crowded`` texts of different classes that can be similar.

    ``crowded`` has ``doc_id`` and ``root``. Of two similar texts, the smaller has at least
    2s / (1 + s) of its runs in common with the other, and the larger at least s. In any
    order of all runs, the first common one is thus among so many of the first of either,
    leaves enough runs after it in both, and doesn't follow another common one. Rare runs
    stand first, so few texts meet.
    """
    runs = stored(_runs(docs.join(crowded, "doc_id", "left_semi")).select("doc_id", "n", F.explode("runs").alias("run")), "runs")
    # A run of one text can't be shared, but takes a place in the order.
    common = stored(runs.groupBy("run").agg(F.count("*").alias("texts")).where("texts > 1"), "common-runs")
    met = runs.join(common, "run").groupBy("doc_id", "n").agg(F.array_sort(F.collect_set(F.struct("texts", "run"))).alias("runs"))
    met = met.select("doc_id", "n", (F.col("n") - F.size("runs")).alias("alone"), F.posexplode(F.transform("runs", lambda x, at: F.struct(x["run"].alias("run"), F.get("runs", at - 1)["run"].alias("before")))).alias("place", "run"))
    met = met.withColumn("place", F.col("place") + F.col("alone")).where(F.col("place") <= F.col("n") * (1 - SIMILARITY) + 1e-6)
    met = met.select("doc_id", "n", "place", "run.before", F.col("run.run").alias("run")).join(crowded, "doc_id")
    apart = met.groupBy("run").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least < most").select("run")
    met = stored(met.join(apart, "run"), "rare-runs")
    small = met.where(F.col("place") <= F.col("n") * ((1 - SIMILARITY) / (1 + SIMILARITY)) + 1e-6)
    small = small.select("run", F.col("doc_id").alias("a"), F.col("n").alias("m"), F.col("root").alias("other"), F.col("place").alias("at"), F.col("before").alias("last"))
    left = F.least(F.col("m") - F.col("at"), F.col("n") - F.col("place"))
    enough = left >= (F.col("m") + F.col("n")) * (SIMILARITY / (1 + SIMILARITY)) - 1e-6
    first = F.coalesce(F.col("before") != F.col("last"), F.lit(True))
    pairs = small.join(met, "run").where((F.col("root") != F.col("other")) & (F.col("m") <= F.col("n")) & enough & first)
    return pairs.select(F.least("a", "doc_id").alias("a"), F.greatest("a", "doc_id").alias("b")).distinct()


def _in_order(values: np.ndarray) -> np.ndarray:
    """Places of a longest increasing part of ``values``."""
    if (np.diff(values) > 0).all():
        return np.arange(len(values))
    ends, places, before = [], [], []
    for place, value in enumerate(values.tolist()):
        k = bisect_left(ends, value)
        ends[k: k + 1], places[k: k + 1] = [value], [place]
        before.append(places[k - 1] if k else -1)
    out = [places[-1]]
    while before[out[-1]] >= 0:
        out.append(before[out[-1]])
    return np.array(out[::-1])


def _aligned_runs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Places in ``a`` and ``b`` of the longest chain of common runs in the same order, and the number of runs of both."""
    runs = [labelled(*shingles(w, np.array([0, len(w)]))) for w in (a, b)]
    n = len(runs[0]) + len(runs[1])
    if min(map(len, runs)) < SIMILARITY * max(map(len, runs)):
        return np.zeros(0, int), np.zeros(0, int), n
    _, at, to = np.intersect1d(*runs, return_indices=True)
    # At most this many runs may differ, so matches further off their place can't be in a good alignment.
    close = np.abs(at - to) <= n * (1 - SIMILARITY) / (1 + SIMILARITY) + 1
    at, to = at[close], to[close]
    order = np.argsort(at)
    at, to = at[order], to[order]
    chain = _in_order(to)
    return at[chain], to[chain], n


def aligned_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Common runs of words in the same order / all runs; 0 if the lengths alone rule out ``SIMILARITY``."""
    at, _, n = _aligned_runs(a, b)
    return len(at) / (n - len(at)) if n else 0.0


def _kept_words(a: np.ndarray, b: np.ndarray, at: np.ndarray, to: np.ndarray) -> float:
    """Words of ``a`` that stand in the same order in ``b`` / words of the longer text.

    The common runs at ``at`` and ``to`` are fixed, and so are the ends of the texts. Between two fixed
    places, words are compared at the distance of the first one up to the best switch, and at the second's after it.
    """
    if not len(at):
        return 0.0
    place = np.arange(len(a))
    gap = np.searchsorted(at, place, "right")
    left, right = np.append(0, to - at), np.append(to - at, len(b) - len(a))
    begin, end = np.append(0, at), np.append(at, len(a))

    def equal(distance: np.ndarray) -> np.ndarray:
        other = place + distance[gap]
        inside = (other >= 0) & (other < len(b))
        return np.append(0, np.cumsum(inside & (a == b[np.where(inside, other, 0)])))

    first, second = equal(left), equal(right)
    # A way that is shorter in b leaves so many words of a without a partner.
    lost = np.maximum(left - right, 0)
    best = second[end] - second[np.minimum(begin + lost, end)]
    after = place + 1 + lost[gap]
    fits = after <= end[gap]
    gap, after = gap[fits], after[fits]
    np.maximum.at(best, gap, first[place[fits] + 1] - first[begin[gap]] + second[end[gap]] - second[after])
    return float(best.sum()) / max(len(a), len(b))


def near(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two texts share ``SIMILARITY`` of their runs, or ``SAME_WORDS`` of their words, in the same order."""
    at, to, n = _aligned_runs(a, b)
    return len(at) >= SIMILARITY * (n - len(at)) or _kept_words(a, b, at, to) >= SAME_WORDS


def _verified(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs whose texts are similar."""
    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "paired")

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_tables()
        for batch in bounded(batches, "text", 1 << 20):
            data, borders = utf8_bytes(batch.column("text"))
            starts, _, hashes = word_table(data, borders)
            first = np.searchsorted(starts, borders)
            packed = _short(hashes).astype("<u4").tobytes()
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([packed[4 * i: 4 * j] for i, j in zip(first, first[1:])], pa.binary())], ["doc_id", "words"])

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_tables()
        for batch in bounded(batches, ["wa", "wb"], 1 << 20):
            rows = zip(batch.column("wa").to_pylist(), batch.column("wb").to_pylist())
            good = [near(*(np.frombuffer(x, "<u4").astype(np.uint64) for x in row)) for row in rows]
            yield pa.RecordBatch.from_arrays([batch.column(c).filter(pa.array(good, pa.bool_())) for c in ("a", "b")], ["a", "b"])

    # Written, so that no task runs both Python steps at once and the words are made once for both sides.
    texts = stored(docs.join(wanted, "doc_id", "left_semi").mapInArrow(words, "doc_id long, words binary"), "paired-words")
    both = pairs.join(texts.toDF("a", "wa"), "a").join(texts.toDF("b", "wb"), "b")
    return both.select("a", "b", "wa", "wb").mapInArrow(similar, "a long, b long")


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``class_id`` of every row of ``docs``: the least id of the documents it is linked to.

    Texts with the same words in the same order are equal; so are all texts without
    a word, null and empty ones among them. Ids should be unique: rows with the same
    id share a class. Rows without an id are left out, other columns are ignored.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    sketched = stored(_sketch(docs), "sketches")
    texts = stored(sketched.groupBy("key1", "key2").agg(F.min("doc_id").alias("doc"), F.first("sketches").alias("sketches")), "texts")
    pairs, crowded = _candidates(texts)
    links = stored(_verified(docs, stored(pairs, "pairs")), "links")
    groups = components(links)
    if not crowded.isEmpty():
        crowded = crowded.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("root", F.coalesce("root", "doc_id"))
        more = stored(_rare_pairs(docs, stored(crowded, "crowded")), "rare-pairs")
        groups = components(links.union(_verified(docs, more)))
    roots = texts.select("key1", "key2", "doc").join(groups.withColumnRenamed("node", "doc"), "doc", "left")
    roots = roots.select("key1", "key2", F.coalesce("root", "doc").alias("class_id"))
    return sketched.select("doc_id", "key1", "key2").join(roots, ["key1", "key2"]).select("doc_id", "class_id")
