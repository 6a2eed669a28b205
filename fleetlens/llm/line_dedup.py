"""Lines that repeat across documents, exactly or with a few edited characters.

Equal lines are grouped first. Two different lines of up to ``edits`` edits must have
one of ``edits + 1`` segments in common: every line is cut into so many segments,
which are indexed by line length and segment number, and every line looks up those
of its own substrings that can match a segment of a line of its length or a little
less. If more than ``LARGE`` lines meet at a segment, they are told apart by what is
left of them without it, which must match in the same way. Lines that meet are
compared by a bit-parallel edit distance along the diagonals within reach.

All steps are built-in DataFrame functions. Lines are known by a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.components import components, stored

EDITS = 1
LEAST_CHARS = 24
LARGE = 50
SHORT_REST = 8


def document_lines(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``line_no`` (from 0), ``line`` and its hash ``id``; lines of white space are left out."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return lines.where("trim(line) != ''").withColumn("id", F.xxhash64("line"))


def _segments(rest: Column, salt: Column, edits: int) -> list[tuple[Column, Column, Column]]:
    """``(key, start, size)`` of a line's ``edits + 1`` segments, then of substrings that may match another line's."""
    length, own, others = F.length(rest), [], []
    for shorter in range(edits + 1):
        other = length - shorter
        least = F.floor(other / (edits + 1)).cast("int")
        longer = other - least * (edits + 1)
        for k in range(edits + 1):
            start = least * k + F.greatest(F.lit(0), longer - (edits + 1 - k)) + 1
            size = least + (longer > edits - k).cast("int")
            # Edits before the segment move it by at most k; those after it leave at most edits - k.
            for shift in range(max(-k, shorter - (edits - k)), min(k, shorter + (edits - k)) + 1):
                key = F.when(start + shift > 0, F.xxhash64(salt, other, F.lit(k), F.substr(rest, start + shift, size)))
                (others if shorter or shift else own).append((key, start + shift, size))
    return own + others


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _differing_ends(both: Column) -> Column:
    """Two strings without the start that they have in common, both turned round."""
    size = F.least(F.length(both["a"]), F.length(both["b"]))

    def longer(done: Column, more: Column) -> Column:
        same = F.substr(both["a"], done + 1, more) == F.substr(both["b"], done + 1, more)
        return F.when((done + more <= size) & same, done + more).otherwise(done)

    common = F.aggregate(F.array(*[F.lit(1 << k) for k in range(30, -1, -1)]), F.lit(0), longer)
    return _named(common, lambda n: F.struct(*[F.reverse(F.substr(both[x], n + 1)).alias(x) for x in ("a", "b")]))


def within_edits(a: Column, b: Column, edits: int) -> Column:
    """Whether two strings are at most ``edits`` insertions, deletions and changes apart.

    What they have in common at both ends is taken off first. Row ``e`` of the state
    has a bit for each diagonal on which the rest of ``a`` is matched with ``e`` edits
    so far; each character of the rest of ``b`` moves all diagonals at once.
    """
    reach = range(-edits, edits + 1)
    bits = F.array(*[F.lit(1 << (edits + d)) for d in reach])
    begin = F.array(*[F.lit(sum(1 << (edits + d) for d in range(e + 1))) for e in range(edits + 1)])

    def rows(both: Column) -> Column:
        out = []
        for e in range(edits + 1):
            row = F.get(both["rows"], F.lit(e)).bitwiseAND(both["match"])
            if e:
                before = F.get(both["rows"], F.lit(e - 1))
                row = row.bitwiseOR(before).bitwiseOR(F.shiftright(before, 1)).bitwiseOR(F.shiftleft(out[-1], 1).bitwiseAND((2 << 2 * edits) - 1))
            out.append(row)
        return F.array(*out)

    def reached(chars: Column) -> Column:
        def step(state: Column, next_: Column) -> Column:
            match = reduce(Column.bitwiseOR, [F.when(F.get(chars["a"], next_["at"] + d) == next_["char"], F.lit(1 << (edits + d))).otherwise(0) for d in reach])
            return _named(F.struct(state.alias("rows"), match.alias("match")), rows)

        final = F.aggregate(chars["b"], begin, step)
        return F.aggregate(final, F.lit(0), lambda x, y: x.bitwiseOR(y)).bitwiseAND(F.get(bits, F.length(a) - F.length(b) + edits)) != 0

    def rest_within(rest: Column) -> Column:
        # The split of an empty string is one empty string.
        chars = F.transform(F.filter(F.split(rest["b"], ""), lambda char: char != ""), lambda char, at: F.struct(at.alias("at"), char.alias("char")))
        near = _named(F.struct(F.split(rest["a"], "").alias("a"), chars.alias("b")), reached)
        # Both ends of a rest of several characters differ, which takes two edits.
        return near if edits > 1 else F.when(F.greatest(F.length(rest["a"]), F.length(rest["b"])) <= 1, near).otherwise(False)

    rest = _named(_named(F.struct(a.alias("a"), b.alias("b")), _differing_ends), _differing_ends)
    return F.when(F.abs(F.length(a) - F.length(b)) <= edits, _named(rest, rest_within)).otherwise(False)


def _meeting(rows: DataFrame, edits: int) -> tuple[DataFrame, DataFrame]:
    """Pairs of lines that meet at a key, and the rows ``(id, key, place)`` of keys with too many lines."""
    sizes = rows.groupBy("key").agg(F.count("*").alias("size"), F.min("place").alias("least"), F.max("left").alias("left"))
    sizes = sizes.where((F.col("size") > 1) & (F.col("least") <= edits)).select("key", ((F.col("size") > LARGE) & (F.col("left") > SHORT_REST)).alias("large"))
    rows = stored(rows.join(sizes, "key"), "segments")
    few = rows.where("not large")
    pairs = few.where(F.col("place") <= edits).select("key", F.col("id").alias("a")).join(few.select("key", F.col("id").alias("b")), "key")
    return pairs.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")), rows.where("large")


def near_lines(lines: DataFrame, keys: DataFrame, edits: int) -> DataFrame:
    """Links ``(a, b)`` between different lines that are at most ``edits`` apart.

    ``lines`` has ``id`` and ``line`` and may repeat lines; ``keys`` has each ``id``
    once, with its first ``keys`` and its length.
    """
    rows = keys.select("id", F.posexplode("keys").alias("place", "key"), F.col("size").alias("left")).where("key is not null")
    pairs, large = _meeting(rows, edits)
    todo = None
    while not large.isEmpty():
        if todo is None:
            # Written first, so that the join knows how few ids these are and need not shuffle all lines.
            crowded = stored(large.select("id").distinct(), "crowded-lines")
            texts = lines.join(crowded, "id", "left_semi").groupBy("id").agg(F.first("line").alias("rest"))
            todo = texts.withColumn("salt", F.lit(0).cast("long"))
        parts = _segments(F.col("rest"), F.col("salt"), edits)
        cut = F.array(*[F.struct(key.alias("key"), start.alias("start"), size.alias("size")) for key, start, size in parts])
        todo = todo.select("id", "rest", F.inline(cut)).join(large.select("id", "key").distinct(), ["id", "key"])
        # Without what they have in common, two lines are no further apart.
        rest = F.concat(F.substr("rest", F.lit(1), F.col("start") - 1), F.substr("rest", F.col("start") + F.col("size")))
        todo = stored(todo.select("id", F.col("key").alias("salt"), rest.alias("rest")).distinct(), "rests")
        cut = F.array(*[key for key, _, _ in _segments(F.col("rest"), F.col("salt"), edits)])
        more, large = _meeting(todo.select("id", F.posexplode(cut).alias("place", "key"), F.length("rest").alias("left")).where("key is not null"), edits)
        pairs = pairs.union(more)
    pairs = stored(pairs.distinct(), "line-pairs")
    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "paired-lines")
    texts = stored(lines.join(wanted, "id", "left_semi").groupBy("id").agg(F.first("line").alias("line")), "paired-texts")
    both = pairs.join(texts.toDF("a", "line_a"), "a").join(texts.toDF("b", "line_b"), "b")
    return both.where(within_edits(F.col("line_a"), F.col("line_b"), edits)).select("a", "b")


def repeated_lines(docs: DataFrame, edits: int = EDITS, least_chars: int = LEAST_CHARS) -> DataFrame:
    """Where every line of ``docs`` was first seen.

    One row for each line that is not blank: ``doc_id``, ``line_no`` (from 0),
    ``first_doc_id`` and ``first_line_no`` of the first line of its group, and
    ``keep``, whether it is that line. A group is connected by equal lines and, from
    ``least_chars`` characters on, by lines at most ``edits`` apart. Null and empty
    texts have no lines. Rows with the same ``doc_id`` count as one document's;
    rows without one stand first. Other columns are ignored.
    """
    lines = document_lines(docs)
    keys = F.when(F.length("line") >= least_chars, F.array(*[key for key, _, _ in _segments(F.col("line"), F.lit(0).cast("long"), edits)]))
    place = F.struct("doc_id", "line_no")
    known = stored(lines.groupBy("id").agg(F.first(keys).alias("keys"), F.first(F.length("line")).alias("size"), F.min(place).alias("first"), F.count("*").alias("n")), "lines")
    roots = stored(components(near_lines(lines, known.select("id", "keys", "size"), edits)).withColumnRenamed("node", "id"), "line-groups")
    linked = known.select("id", "first").join(roots, "id")
    firsts = linked.select("id", "root").join(linked.groupBy("root").agg(F.min("first").alias("shared")), "root").select("id", "shared")
    seen = known.select("id", "first", "n").join(firsts, "id", "left").where("n > 1 or shared is not null").select("id", F.coalesce("shared", "first").alias("first"))
    found = lines.select("doc_id", "line_no", "id").join(seen, "id", "left").withColumn("first", F.coalesce("first", place))
    return found.select("doc_id", "line_no", F.col("first.doc_id").alias("first_doc_id"), F.col("first.line_no").alias("first_line_no"),
                        (F.col("first") == place).alias("keep"))
