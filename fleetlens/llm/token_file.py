"""Binary token files: patched frame-of-reference blocks of token ids.

``write_token_file`` encodes texts and writes their ids in ascending order of
document id; ``read_token_file`` reads them back. A file is a Parquet folder of
segments, so any store that Spark writes to will do. A segment's ``payload``
holds whole documents, about 260,000 ids at a time:

* the ids are cut into blocks of 256 (the last one is filled up with its last id);
* each block keeps its minimum and subtracts it from its ids;
* what is left is packed at the least width that holds ``PERCENTILE`` percent of
  the block; the few wider values keep their low bits there, and their high bits
  go to an exception list;
* an index of block starts lets a reader decode any block alone.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.arrow_text import bounded, plain_text
from fleetlens.llm.worker_tables import table_for

BLOCK = 256
PERCENTILE = 95
SEGMENT_IDS = 1 << 18
MAGIC = b"PFR1"
SEGMENTS = "part int, first_id long, n_ids long, doc_ids array<long>, lengths array<long>, payload binary"
DOCUMENTS = "doc_id long, start long, n_tokens long, ids_crc32 long"


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """Pack rows of 256 values of ``width`` bits into rows of ``8 * width`` 32-bit words."""
    lanes = values.reshape(-1, 32).astype(np.uint64)
    words = np.zeros((len(lanes), width + 1), np.uint64)
    for lane in range(32 if width else 0):
        word, shift = divmod(lane * width, 32)
        moved = lanes[:, lane] << np.uint64(shift)
        words[:, word] |= moved & np.uint64(0xFFFFFFFF)
        words[:, word + 1] |= moved >> np.uint64(32)
    return words[:, :width].astype("<u4").reshape(len(values), -1)


def _unpack(words: np.ndarray, width: int) -> np.ndarray:
    groups = np.zeros((len(words) * 8, width + 1), np.uint64)
    groups[:, :width] = words.reshape(-1, width) if width else 0
    values = np.zeros((len(groups), 32), np.uint64)
    for lane in range(32 if width else 0):
        word, shift = divmod(lane * width, 32)
        both = groups[:, word] | groups[:, word + 1] << np.uint64(32)
        values[:, lane] = both >> np.uint64(shift) & np.uint64((1 << width) - 1)
    return values.reshape(-1, BLOCK)


def _bits(values: np.ndarray) -> np.ndarray:
    """Number of bits that each value needs."""
    return np.frexp(values.astype(np.float64))[1].astype(np.int64)


def pack_ids(ids: np.ndarray) -> bytes:
    """Encode 32-bit unsigned ids as patched frame-of-reference blocks."""
    n = len(ids)
    n_blocks = -(-n // BLOCK)
    filled = np.concatenate([ids, np.repeat(ids[-1:], n_blocks * BLOCK - n)]).astype(np.int64).reshape(n_blocks, BLOCK)
    least = filled.min(axis=1) if n else np.zeros(0, np.int64)
    rest = filled - least[:, None]
    rank = -(-BLOCK * PERCENTILE // 100) - 1
    widths = _bits(np.partition(rest, rank, axis=1)[:, rank]) if n else np.zeros(0, np.int64)
    starts = np.concatenate([[0], np.cumsum(widths * 8)]).astype(np.int64)
    body = np.zeros(starts[-1], "<u4")
    for width in np.unique(widths):
        rows = np.flatnonzero(widths == width)
        at = starts[rows][:, None] + np.arange(8 * width)
        body[at] = _pack(rest[rows] & ((1 << int(width)) - 1), int(width))
    high = rest >> widths[:, None]
    block, place = np.nonzero(high)
    exceptions = np.searchsorted(block, np.arange(n_blocks + 1))
    return b"".join([MAGIC, struct.pack("<QQ", n, len(block)), least.astype("<u4").tobytes(), widths.astype("u1").tobytes(),
                     starts.astype("<u8").tobytes(), exceptions.astype("<u8").tobytes(), body.tobytes(),
                     place.astype("u1").tobytes(), high[block, place].astype("<u4").tobytes()])


def unpack_ids(payload: bytes) -> np.ndarray:
    """Decode what ``pack_ids`` made."""
    if payload[:4] != MAGIC:
        raise ValueError("not a block of packed token ids")
    n, n_exceptions = struct.unpack_from("<QQ", payload, 4)
    n_blocks, at = -(-n // BLOCK), 20

    def take(kind: str, count: int) -> np.ndarray:
        nonlocal at
        out = np.frombuffer(payload, kind, count, at)
        at += out.nbytes
        return out

    least, widths = take("<u4", n_blocks), take("u1", n_blocks)
    starts, exceptions = take("<u8", n_blocks + 1).astype(np.int64), take("<u8", n_blocks + 1).astype(np.int64)
    body = take("<u4", int(starts[-1]))
    place, high = take("u1", n_exceptions), take("<u4", n_exceptions)
    values = np.zeros((n_blocks, BLOCK), np.uint64)
    for width in np.unique(widths):
        rows = np.flatnonzero(widths == width)
        values[rows] = _unpack(body[starts[rows][:, None] + np.arange(8 * int(width))], int(width))
    block = np.repeat(np.arange(n_blocks), np.diff(exceptions))
    values[block, place] |= high.astype(np.uint64) << widths[block].astype(np.uint64)
    return (values + least[:, None].astype(np.uint64)).reshape(-1)[:n].astype("<u4")


class WordEncoder:
    """Token ids of whole texts, asking the tokenizer once for each distinct word.

    That equals encoding the text at once if the tokenizer drops white space and
    never joins what stands on either side of it, which is tried out first. Words of
    Latin small letters then go straight to the tokenizer's model if that gives the
    same ids. Any other tokenizer, and a text with one of the tokenizer's special
    strings, gets the text whole.

    Words are kept for later texts. Once there are ``MOST_WORDS``, those that came up
    in one batch only, most of them by far, make room.
    """

    MOST_WORDS = 500_000

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        ids = self._encode(["The end, 12.\nA 's 5", "The", "end,", "12.", "A", "'s", "5", " "])
        self.by_word = ids[0] == sum(ids[1:], [])
        self.no_case = self._encode(["THE END"]) == self._encode(["the end"])
        self.special = [t.content.lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        # Byte-level models write bytes beyond ASCII as characters of their own.
        self.letters = {}
        spare = 256
        for byte in range(256):
            shown = 33 <= byte <= 126 or 161 <= byte <= 172 or byte >= 174
            self.letters[byte] = chr(byte if shown else spare)
            spare += not shown
        trial = ["end", "straße", "éaux", "ætherisch", "internationalisierung"]
        self.direct = self.by_word and self._encode(trial) == [self._from_model(w) for w in trial]
        self.known: dict[str, int] = {}
        self.ends = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.uint32)
        self.again = np.zeros(0, bool)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _from_model(self, word: str) -> list[int]:
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(self.letters)
        return [t.id for t in self.model.tokenize(word)]

    def _words(self, words: list[str]) -> list[list[int]]:
        """Ids of new words; a comma or full stop after a word of letters is a token of its own."""
        if not self.direct:
            return self._encode(words)
        marks = dict(zip((",", "."), self._encode([",", "."])))
        out: list[list[int] | None] = []
        tokenize = self.model.tokenize
        for word in words:
            mark = marks.get(word[-1:])
            letters = word[:-1] if mark else word
            if not letters.isalpha() or not letters.islower():
                out.append(None)
            elif letters.isascii():
                ids = [t.id for t in tokenize(letters)]
                out.append(ids + mark if mark else ids)
            else:
                out.append(self._from_model(letters) + (mark or []) if max(letters) < "\u0250" else None)
        rest = iter(self._encode([w for w, ids in zip(words, out) if ids is None]))
        return [next(rest) if ids is None else ids for ids in out]

    def _make_room(self) -> None:
        """Forget the words that no later batch used, or all if too many would stay."""
        kept = self.again if 2 * self.again.sum() <= self.MOST_WORDS else np.zeros(len(self.again), bool)
        lengths = np.diff(self.ends)
        self.ids = self.ids[np.repeat(kept, lengths)]
        self.ends = np.concatenate([[0], np.cumsum(lengths[kept])])
        # Words stand in the order of their places.
        self.known = {w: place for place, w in enumerate(compress(self.known, kept.tolist()))}
        self.again = np.zeros(len(self.known), bool)

    def _numbers(self, words: list[str]) -> np.ndarray:
        """The place of each distinct word in the store of known words."""
        if len(self.known) > self.MOST_WORDS:
            self._make_room()
        before = len(self.known)
        new = [w for w in words if w not in self.known]
        if new:
            found = self._words(new)
            self.known.update(zip(new, range(before, before + len(new))))
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(lengths)])
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32, lengths.sum())])
        places = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        self.again = np.concatenate([self.again, np.zeros(len(new), bool)])
        self.again[places[places < before]] = True
        return places

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and how many each text has."""
        lower = pc.utf8_lower(texts)
        whole = not self.by_word or any(pc.any(pc.match_substring(lower, s)).as_py() for s in self.special)
        if whole or not len(texts):
            found = self._encode(texts.to_pylist())
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            return np.fromiter(chain.from_iterable(found), np.uint32, lengths.sum()), lengths
        split = pc.split_pattern(pc.replace_substring(pc.ascii_lower(texts) if self.no_case else texts, "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        place, word = self._numbers(words.dictionary.to_pylist()), words.indices.to_numpy()
        first, count = self.ends[place][word], (self.ends[place + 1] - self.ends[place])[word]
        after = np.cumsum(count)
        ids = self.ids[np.repeat(first - after + count, count) + np.arange(after[-1])]
        borders = split.offsets.to_numpy() - split.offsets[0].as_py()
        return ids, np.diff(np.concatenate([[0], after])[borders])


def write_token_file(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1) -> None:
    """Encode ``text`` of ``docs`` and write the ids to the new folder ``path``.

    ``tokenizer`` is the path of a ``tokenizers`` JSON file that every executor can
    read. ``end_id`` is appended to each document. Null is an empty text. Documents
    are written in ascending order of ``doc_id``, null first; rows with the same id
    are all kept, in order of their text. Other columns are ignored.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, first = table_for(("encoder", tokenizer), lambda: WordEncoder(tokenizer)), TaskContext.get().partitionId(), 0
        held: list[tuple[list, np.ndarray, np.ndarray]] = []
        schema = pa.schema([("part", pa.int32()), ("first_id", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                            ("lengths", pa.list_(pa.int64())), ("payload", pa.binary())])

        def segment() -> pa.RecordBatch:
            nonlocal first
            ids, lengths = np.concatenate([x[1] for x in held]), np.concatenate([x[2] for x in held])
            row = [[part], [first], [len(ids)], [[i for x in held for i in x[0]]], [lengths], [pack_ids(ids)]]
            first += len(ids)
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(row, schema)], schema=schema)

        for batch in bounded(batches, "text", 2 << 20):
            ids, lengths = encoder.encode(plain_text(batch.column("text")))
            ended = np.full(len(ids) + len(lengths), end_id, np.uint32)
            ended[np.arange(len(ids)) + np.repeat(np.arange(len(lengths)), lengths)] = ids
            held.append((batch.column("doc_id").to_pylist(), ended, lengths + 1))
            if sum(len(x[1]) for x in held) >= SEGMENT_IDS:
                yield segment()
        if held:
            yield segment()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(segments, SEGMENTS).write.parquet(path)


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of a token file, from its decoded ids.

    ``start`` is the number of ids of all documents before it, ``n_tokens`` its own
    with the end id, ``ids_crc32`` the checksum of its ids as little-endian
    unsigned 32-bit integers.
    """
    stored = spark.read.schema(SEGMENTS).parquet(path)
    # One row for each written partition.
    sizes = sorted((r["part"], r["n"]) for r in stored.groupBy("part").agg(F.sum("n_ids").alias("n")).collect())
    starts = dict(zip([p for p, _ in sizes], np.concatenate([[0], np.cumsum([n for _, n in sizes])]).astype(int).tolist()))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                part, first, _, doc_ids, lengths, payload = (c[i] for c in batch.columns)
                ids, lengths = unpack_ids(payload.as_py()), lengths.values.to_numpy()
                ends = np.cumsum(lengths)
                crc = [zlib.crc32(ids[e - n: e]) for e, n in zip(ends.tolist(), lengths.tolist())]
                begin = starts[part.as_py()] + first.as_py() + ends - lengths
                yield pa.RecordBatch.from_arrays([doc_ids.values, pa.array(begin), pa.array(lengths), pa.array(crc, pa.int64())],
                                                 ["doc_id", "start", "n_tokens", "ids_crc32"])

    return stored.select("part", "first_id", "n_ids", "doc_ids", "lengths", "payload").mapInArrow(documents, DOCUMENTS)
