"""Numbers of word pieces by linear longest match, without building the pieces.

A vocabulary of byte strings becomes a trie. From each node a failure link leads to
the node of what is left once the longest pieces are taken off its string, and the
number of pieces taken off is stored beside it. Following these links once for each
byte gives a table of next nodes and of taken pieces; a word then costs one lookup
a byte, however its pieces overlap.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from fleetlens.llm.arrow_text import bounded, plain_text, utf8_bytes
from fleetlens.llm.worker_tables import table_for

LONG_WORD = 512


def read_ranks(path: str) -> list[bytes]:
    """The pieces of a ``.tiktoken`` rank file: one base64 string and its rank a line."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


class PieceCounter:
    """Counts the greedy longest pieces of words.

    A word is matched with a leading space, so pieces that start with a space can
    only start a word, and the others continue one. Every single byte must be a
    piece; those missing are added.
    """

    def __init__(self, pieces: list[bytes]):
        children: list[dict[int, int]] = [{}]
        parents, labels, ends = [0], [0], [False]
        for piece in [*(bytes([b]) for b in range(256)), *pieces]:
            node = 0
            for byte in piece:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    parents.append(node)
                    labels.append(byte)
                    ends.append(False)
                node = children[node][byte]
            ends[node] = node > 0
        # A node without children is a whole piece: reaching it takes that piece and leads back to the root, so it needs no row.
        row = (np.cumsum([bool(c) for c in children]) - 1).tolist()
        rows = row[-1] + 1
        # The tables are large: their numbers take no more bytes than needed. No step takes more pieces than the longest piece has bytes.
        self.next = np.zeros((rows, 256), np.min_scalar_type(rows))
        self.taken = np.zeros((rows, 256), np.min_scalar_type(max(map(len, pieces), default=1)))
        self.left = np.zeros(rows, np.int64)
        link, taken, level = np.zeros(rows, np.int64), np.zeros(rows, np.int64), [0]
        while level:
            for node in level:
                at = row[node]
                if node and ends[node]:
                    taken[at] = 1
                elif node:
                    parent, byte = row[parents[node]], labels[node]
                    taken[at] = taken[parent] + self.taken[link[parent], byte]
                    link[at] = self.next[link[parent], byte]
                if node:
                    self.next[at] = self.next[link[at]]
                    self.taken[at] = taken[at] + self.taken[link[at]]
                    self.left[at] = taken[at] + self.left[link[at]]
                to = list(children[node])
                self.next[at, to] = [row[c] if children[c] else 0 for c in children[node].values()]
                self.taken[at, to] = [not children[c] for c in children[node].values()]
            level = [c for node in level for c in children[node].values() if children[c]]
        space = children[0][32]
        self.start, self.started = (row[space], 0) if children[space] else (0, 1)

    def count(self, words: pa.Array) -> np.ndarray:
        """Pieces of each word; an empty word has none."""
        data, borders = utf8_bytes(words)
        lengths = np.diff(borders)
        order = np.argsort(-lengths, kind="stable")
        starts, sizes = borders[order], lengths[order]
        node, total = np.full(len(order), self.start, np.int64), np.full(len(order), self.started, np.int64)
        most = int(sizes[0]) if len(sizes) else 0
        for k in range(min(most, LONG_WORD)):
            n = np.searchsorted(-sizes, -k)
            byte = data[starts[:n] + k]
            total[:n] += self.taken[node[:n], byte]
            node[:n] = self.next[node[:n], byte]
        for i in range(np.searchsorted(-sizes, -LONG_WORD)):
            at, pieces = int(node[i]), 0
            for byte in data[starts[i] + LONG_WORD: starts[i] + sizes[i]].tobytes():
                pieces += self.taken.item(at, byte)
                at = self.next.item(at, byte)
            node[i], total[i] = at, total[i] + pieces
        out = np.zeros(len(order), np.int64)
        out[order] = np.where(sizes > 0, total + self.left[node], 0)
        return out


def count_pieces(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``n_words`` and ``n_pieces`` of ``text`` to ``docs``.

    ``vocabulary`` is the path of a rank file that every executor can read. Words
    stand between white space. Null and empty texts have none. Columns of these
    names are replaced, all others and all rows are kept; repeated rows count alike.
    """
    kept = docs.drop("n_words", "n_pieces")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = table_for(("pieces", vocabulary), lambda: PieceCounter(read_ranks(vocabulary)))
        for batch in bounded(batches, "text", 2 << 20):
            split = pc.utf8_split_whitespace(plain_text(batch.column("text")))
            words = split.flatten().dictionary_encode()
            place = words.indices.to_numpy()
            borders = split.offsets.to_numpy() - split.offsets[0].as_py()
            sums = [np.concatenate([[0], np.cumsum(x[place])])[borders]
                    for x in (pc.binary_length(words.dictionary).to_numpy() > 0, counter.count(words.dictionary))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(np.diff(x), pa.int64()) for x in sums)],
                                             [*batch.schema.names, "n_words", "n_pieces"])

    return kept.mapInArrow(count, StructType([*kept.schema, StructField("n_words", LongType()), StructField("n_pieces", LongType())]))
