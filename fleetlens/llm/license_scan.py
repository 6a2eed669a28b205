"""Licence notices in documents by the Dice coefficient of word pairs.

Texts and templates are lower-cased and reduced to words. A line, and a text as a
whole, is compared with the templates whose size allows a coefficient of
``LEAST_SCORE``; the others are skipped. Notices that are wrapped, or stand inside a line,
are found as passages of about a template's size, which start and end with a word pair of
it. Only templates of which the text has enough word pairs are looked for in this way.
Everything is a projection of built-in functions: nothing is shuffled.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.license_texts import LICENSE_TEXTS

LEAST_SCORE = 0.8

#: Common one-line notices, full texts and file headers by SPDX identifier.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This work is subject to the terms of the Mozilla Public License, version 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    *LICENSE_TEXTS,
]


def word_pairs(text: str) -> set[str]:
    """Pairs of neighbouring words of a template."""
    words = re.sub(r"[\W_]+", " ", text.lower()).split()
    return {f"{a} {b}" for a, b in zip(words, words[1:])}


def _pairs(words: Column) -> Column:
    n = F.size(words) - 1
    return F.zip_with(F.slice(words, 1, n), F.slice(words, 2, n), lambda a, b: F.concat(a, F.lit(" "), b))


def _dice(a: Column, b: Column) -> Column:
    return 2 * F.size(F.array_intersect(a, b)) / (F.size(a) + F.size(b))


def _passages(said: Column, form: Column, most: float) -> Column:
    """``(at, end, score, name)`` of passages of the word pairs ``said`` that start and end with a pair of a template."""
    hits = F.filter(F.transform(said, lambda pair, at: F.when(F.array_contains(form["pairs"], pair), at)), lambda at: at.isNotNull())

    def from_hits(hits: Column) -> Column:
        def passage(at: Column, nth: Column, reach: float) -> Column:
            # A passage of so many word pairs has no more hits than that, so only the next ones are looked at.
            size = F.size(form["pairs"]) * reach
            end = F.array_max(F.filter(F.slice(hits, nth + 1, F.ceil(size).cast("int")), lambda other: other < at + size)) + 1
            score = _dice(form["pairs"], F.array_distinct(F.slice(said, at + 1, end - at)))
            return F.struct(at.alias("at"), end.alias("end"), score.alias("score"), form["name"].alias("name"))

        # Words can be added to a notice, such as a holder's name.
        return F.flatten(F.transform(hits, lambda at, nth: F.array(*[passage(at, nth, reach) for reach in (1.0, (1 + most) / 2, most)])))

    return F.flatten(F.transform(F.array(hits), from_hits))


def _apart(passages: Column) -> Column:
    """The number of passages that don't overlap, from the first on."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    step = lambda done, p: F.when(p["at"] >= done["end"], F.struct(p["end"].alias("end"), (done["n"] + 1).alias("n"))).otherwise(done)
    return F.aggregate(F.array_sort(passages), start, step)["n"]


def scan_licenses(docs: DataFrame, templates: list[tuple[str, str]] = NOTICES, least_score: float = LEAST_SCORE) -> DataFrame:
    """Add ``license``, ``license_score`` and ``n_notices`` to ``docs``.

    ``license`` is the identifier of the most similar template (of equal ones the last
    in the alphabet), ``n_notices`` the number of lines that match any, or of separate
    passages if there are more. Without a match, and for null and empty texts, the
    first two are null and the last is 0. The text as a whole counts like one more line
    if it has several.
    Templates need two words or more. Columns of these names are replaced, all others
    and all rows are kept.
    """
    known = [(name, sorted(pairs)) for name, text in templates if (pairs := word_pairs(text))]
    docs = docs.drop("license", "license_score", "n_notices")
    if not known:
        return docs.withColumns({"license": F.lit(None).cast("string"), "license_score": F.lit(None).cast("double"), "n_notices": F.lit(0)})
    # 2 * common / (a + b) can reach the least score only if neither is larger than this times the other.
    most = (2 - least_score) / least_score + 1e-9
    sizes = [len(pairs) for _, pairs in known]
    forms = F.array(*[F.struct(F.lit(name).alias("name"), F.array(*map(F.lit, pairs)).alias("pairs")) for name, pairs in known])
    plain = F.regexp_replace(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}\p{N}\n]+", " ")
    lines = F.split(plain, "\n")
    units = F.when(F.size(lines) > 1, F.concat(lines, F.array(F.translate(plain, "\n", " ")))).otherwise(lines)
    words = F.transform(units, lambda u: F.split(F.trim(u), " +"))
    words = F.filter(words, lambda w: F.size(w) > min(sizes) / most)

    def scores(pairs: Column) -> Column:
        near = F.filter(forms, lambda t: (F.size(t["pairs"]) <= F.size(pairs) * most) & (F.size(pairs) <= F.size(t["pairs"]) * most))
        rated = F.transform(near, lambda t: F.struct(_dice(t["pairs"], pairs).alias("score"), t["name"].alias("name")))
        return F.array_max(F.filter(rated, lambda r: r["score"] >= least_score))

    found = docs.withColumn("_pairs", F.transform(words, lambda w: F.array_distinct(_pairs(w))))
    # The last unit is the whole text. A passage can't match if the text has fewer of a template's pairs than this.
    any_pair = F.array(*map(F.lit, sorted({pair for _, pairs in known for pair in pairs})))
    shared = F.array_intersect(F.coalesce(F.try_element_at("_pairs", F.lit(-1)), F.array().cast("array<string>")), any_pair)
    found = found.withColumn("_found", F.filter(F.transform("_pairs", scores), lambda s: s.isNotNull())).withColumn("_shared", shared)
    found = found.withColumn("_forms", F.when(F.size("_shared") >= min(sizes) / most, F.filter(forms, lambda t: F.size(F.array_intersect(t["pairs"], F.col("_shared"))) >= F.size(t["pairs"]) / most)))
    said = F.when(F.size("_forms") > 0, _pairs(F.split(F.trim(F.translate(plain, "\n", " ")), " +")))
    found = found.withColumn("_said", said)
    passages = F.filter(F.flatten(F.transform("_forms", lambda t: _passages(F.col("_said"), t, most))), lambda p: p["score"] >= least_score)
    found = found.withColumn("_passages", F.when(F.size("_forms") > 0, passages))
    best = F.greatest(F.array_max("_found"), F.array_max(F.transform("_passages", lambda p: F.struct(p["score"].alias("score"), p["name"].alias("name")))))
    found = found.withColumns({"license": best["name"], "license_score": best["score"], "n_notices": F.greatest(F.size("_found"), _apart(F.col("_passages")))})
    return found.drop("_pairs", "_found", "_shared", "_forms", "_said", "_passages")
