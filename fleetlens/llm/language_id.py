"""Language identification with a small convolutional network over bytes.

``train`` fits the network in numpy on a bounded sample of labelled texts;
``predict_language`` applies it to every whole text. A text is cut into windows
of ``WINDOW`` bytes. Filters of several widths run over each window, each filter
keeps its maximum, and a softmax over these maxima gives the window's languages.
A text's probabilities are the mean over its windows, weighted by their length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from fleetlens.llm.arrow_text import bounded, plain_text, utf8_bytes
from fleetlens.llm.worker_tables import release_tables

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
UNKNOWN = "und"


@dataclass
class Network:
    """Weights: per width one ``(width, 256, FILTERS)`` array of filters, then the softmax layer."""

    languages: list[str]
    filters: list[np.ndarray]
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    def maxima(self, windows: np.ndarray, places: bool = False) -> tuple[np.ndarray, list[np.ndarray]]:
        """Each filter's maximum per window and, if asked for, where it was."""
        index, best, where = windows.astype(np.intp), [], []
        for weights in self.filters:
            n = WINDOW - len(weights) + 1
            sums = weights[0][index[:, :n]]
            for k in range(1, len(weights)):
                sums += weights[k][index[:, k: k + n]]
            if places:
                where.append(sums.argmax(axis=1))
            best.append(sums.max(axis=1))
        return np.concatenate(best, axis=1), where

    def softmax(self, maxima: np.ndarray) -> np.ndarray:
        logits = np.maximum(maxima + self.bias, 0) @ self.out + self.out_bias
        shares = np.exp(logits - logits.max(axis=1, keepdims=True))
        return shares / shares.sum(axis=1, keepdims=True)


def _windows(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Windows of ``WINDOW`` bytes, filled up with zeros after ``lengths`` bytes."""
    place = np.arange(WINDOW)
    inside = place < lengths[:, None]
    return np.where(inside, data[np.where(inside, starts[:, None] + place, 0)], 0)


def labelled_windows(docs: DataFrame, texts_per_language: int = 600, windows_per_text: int = 8) -> list[tuple[str, bytes]]:
    """A sample of ``(lang, window)`` rows for ``train``.

    About ``texts_per_language`` texts of each language are drawn by a hash of
    their id, and at most ``windows_per_text`` windows, spread over the whole text,
    are taken from each; nothing else reaches the Spark driver. Rows without a
    text or a language are left out.
    """
    labelled = docs.where("lang is not null and text is not null and text != ''").select("doc_id", "lang", "text")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return []
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, texts_per_language / n))])
    drawn = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text", 1 << 20):
            data, borders = utf8_bytes(batch.column("text"))
            lengths = np.diff(borders)
            count = np.minimum(windows_per_text, -(-lengths // WINDOW))
            row = np.repeat(np.arange(len(count)), count)
            nth = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            at = nth * np.maximum(lengths - WINDOW, 0)[row] // np.maximum(count - 1, 1)[row]
            windows = _windows(data, borders[row] + at, (lengths[row] - at))
            yield pa.RecordBatch.from_arrays([batch.column("lang").take(pa.array(row)), pa.array([w.tobytes() for w in windows], pa.binary())],
                                             ["lang", "window"])

    return sorted((r["lang"], bytes(r["window"])) for r in drawn.mapInArrow(cut, "lang string, window binary").collect())


def train(sample: list[tuple[str, bytes]], epochs: int = 6, batch: int = 64, rate: float = 0.01, seed: int = 7) -> Network:
    """Fit the network with Adam; a third of the windows are shortened so that short texts are learnt too."""
    random = np.random.default_rng(seed)
    languages = sorted({lang for lang, _ in sample})
    units = FILTERS * len(WIDTHS)
    net = Network(languages, [random.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS], np.zeros(units, np.float32),
                  random.normal(0, 0.2, (units, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32))
    if len(languages) < 2:
        return net
    windows = np.frombuffer(b"".join(w for _, w in sample), np.uint8).reshape(-1, WINDOW)
    wanted = np.searchsorted(languages, [lang for lang, _ in sample])
    weight = (len(wanted) / len(languages) / np.bincount(wanted)).astype(np.float32)
    weights = [*net.filters, net.bias, net.out, net.out_bias]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    steps = epochs * -(-len(windows) // batch)
    order = np.concatenate([random.permutation(len(windows)) for _ in range(epochs)])
    for step in range(steps):
        chosen = order[step * batch: (step + 1) * batch]
        if not len(chosen):
            break
        short = np.where(random.random(len(chosen)) < 0.33, random.integers(12, WINDOW, len(chosen)), WINDOW)
        x = np.where(np.arange(WINDOW) < short[:, None], windows[chosen], 0)
        maxima, places = net.maxima(x, places=True)
        error = net.softmax(maxima)
        error[np.arange(len(x)), wanted[chosen]] -= 1
        error *= weight[wanted[chosen]][:, None] / len(x)
        active = np.maximum(maxima + net.bias, 0)
        back = (error @ net.out.T) * (active > 0)
        slopes = []
        for k, (filters, place) in enumerate(zip(net.filters, places)):
            slope = np.zeros_like(filters)
            for j in range(len(filters)):
                byte = np.take_along_axis(x, place + j, axis=1)
                np.add.at(slope[j], (byte, np.arange(FILTERS)), back[:, k * FILTERS: (k + 1) * FILTERS])
            slopes.append(slope)
        slopes += [back.sum(axis=0), active.T @ error, error.sum(axis=0)]
        now = rate * (1 - step / steps)
        for w, slope, (mean, square) in zip(weights, slopes, moments):
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope * slope - square)
            w -= now * (mean / (1 - 0.9 ** (step + 1))) / (np.sqrt(square / (1 - 0.999 ** (step + 1))) + 1e-8)
    return net


def text_languages(net: Network, texts: pa.Array, together: int = 128) -> np.ndarray:
    """Probability of each language for each text, from all of its windows."""
    data, borders = utf8_bytes(texts)
    lengths = np.diff(borders)
    count = -(-lengths // WINDOW)
    row = np.repeat(np.arange(len(count)), count)
    at = (np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)) * WINDOW
    size = np.minimum(lengths[row] - at, WINDOW)
    total = np.zeros((len(count), len(net.languages)))
    for k in range(0, len(row), together):
        part = slice(k, k + together)
        shares = net.softmax(net.maxima(_windows(data, borders[row[part]] + at[part], size[part]))[0])
        np.add.at(total, row[part], shares * size[part][:, None])
    return total / np.maximum(lengths, 1)[:, None]


def predict_language(docs: DataFrame, net: Network) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to ``docs``, from ``text`` alone.

    A text that is null or has no letter gets ``und`` and score 0, and so does every
    text if the network was trained on nothing. Columns of these names are replaced;
    all others and all rows are kept.
    """
    kept = docs.drop("lang_pred", "score")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_tables()
        for batch in bounded(batches, "text", 1 << 20):
            texts = plain_text(batch.column("text"))
            known = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False) & bool(net.languages)
            shares = text_languages(net, texts) if net.languages else np.ones((len(texts), 1))
            names = np.array([*net.languages, UNKNOWN], object)
            picked = np.where(known, shares.argmax(axis=1), len(net.languages))
            score = np.where(known, np.clip(shares.max(axis=1), 0, 1), 0.0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names[picked], pa.string()), pa.array(score)],
                                             [*batch.schema.names, "lang_pred", "score"])

    return kept.mapInArrow(predict, StructType([*kept.schema, StructField("lang_pred", StringType()), StructField("score", DoubleType())]))
