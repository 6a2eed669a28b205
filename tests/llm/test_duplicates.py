import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fleetlens.llm import line_dedup, near_duplicates
from fleetlens.llm.components import components, stored

# All texts are made up for these tests.
DOCS = "doc_id long, text string, key string, id long, first string"


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        now = [i]
        for j, y in enumerate(b, 1):
            now.append(min(row[j] + 1, now[-1] + 1, row[j - 1] + (x != y)))
        row = now
    return row[-1]


def grouped(links, nodes):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def changed(text: str, times: int, letters: str, rng: random.Random) -> str:
    chars = list(text)
    for _ in range(times):
        at = rng.randrange(len(chars) + 1)
        if rng.random() < 0.4 or at == len(chars):
            chars.insert(at, rng.choice(letters))
        elif rng.random() < 0.5:
            chars[at] = rng.choice(letters)
        else:
            del chars[at]
    return "".join(chars)


def test_components(spark):
    rng = random.Random(1)
    links = [(k, k + 1) for k in range(20)] + [(100, k) for k in range(101, 160)] + [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    nodes = {n for a, b in links if a != b for n in (a, b)}
    assert found == {n: r for n, r in grouped(links, nodes).items()}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("most", [0, 1, 2, 3])
def test_within_edits(spark, most):
    rng = random.Random(2)
    texts = ["".join(rng.choice("abé") for _ in range(rng.randrange(9))) for _ in range(300)]
    pairs = [(t, changed(t, rng.randrange(5), "abé", rng)) for t in texts]
    rows = spark.createDataFrame(pairs, "a string, b string").select("a", "b", line_dedup.within_edits(F.col("a"), F.col("b"), most).alias("near"))
    assert [r for r in rows.collect() if r.near != (edits(r.a, r.b) <= most)] == []


@pytest.mark.parametrize("most,large", [(1, 200), (2, 200), (1, 3), (2, 3)])
def test_repeated_lines_against_all_pairs(spark, monkeypatch, most, large):
    monkeypatch.setattr(line_dedup, "LARGE", large)
    rng = random.Random(3)
    base = ["".join(rng.choice("abcdefgh ") for _ in range(rng.randrange(22, 40))).strip() for _ in range(12)]
    lines = [changed(rng.choice(base), rng.randrange(4), "xyzé", rng) for _ in range(150)] + base + ["short", "shorT", "short", " ", ""]
    docs = [(k, "\n".join(lines[k * 7: k * 7 + 7]), "k", -1, "f") for k in range(24)] + [(98, None, "k", -1, "f"), (99, "", "k", -1, "f")]
    places = {(d[0], n): line for d in docs if d[1] for n, line in enumerate(d[1].split("\n")) if line.strip(" ")}
    links = [(p, q) for p, a in places.items() for q, b in places.items() if p < q and (a == b or min(len(a), len(b)) >= 24 and edits(a, b) <= most)]
    want = {(*p, *root, p == root) for p, root in grouped(links, places).items()}
    assert {tuple(r) for r in line_dedup.repeated_lines(spark.createDataFrame(docs, DOCS), most).collect()} == want


def test_repeated_lines_of_no_documents(spark):
    assert line_dedup.repeated_lines(spark.createDataFrame([], DOCS)).count() == 0


def similarity(a: list[str], b: list[str]) -> float:
    runs = [{tuple(w[k: k + 5]) for k in range(max(1, len(w) - 4))} for w in (a, b)]
    return len(runs[0] & runs[1]) / len(runs[0] | runs[1])


def alike(a: list[str], b: list[str]) -> bool:
    shared = similarity(a, b)
    return shared >= 0.8 or shared > 0 and edits(a, b) <= 0.15 * max(len(a), len(b))


def test_near_duplicates_against_all_pairs(spark):
    rng = random.Random(4)
    words = [f"w{k}" for k in range(5000)]
    texts = []
    for _ in range(25):
        own = rng.sample(words, rng.randrange(60, 300))
        texts.append(own)
        for _ in range(rng.randrange(4)):
            copy = list(own)
            for _ in range(rng.randrange(1, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(copy)
    rng.shuffle(texts)
    docs = [(k, " ".join(t), "k", -1, "f") for k, t in enumerate(texts)]
    docs += [(500, docs[3][1].upper(), "k", -1, "f"), (501, None, "k", -1, "f"), (502, "", "k", -1, "f"), (503, "one two", "k", -1, "f"), (504, "One, two", "k", -1, "f"), (None, "x", "k", 1, "f"), docs[0]]
    links = [(a, b) for a in range(len(texts)) for b in range(a) if alike(texts[a], texts[b])] + [(3, 500), (501, 502), (503, 504)]
    want = grouped(links, [d[0] for d in docs if d[0] is not None])
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(docs, DOCS)).collect()
    assert len(found) == len(docs) - 1 and {r.doc_id: r.class_id for r in found} == want
    assert near_duplicates.near_duplicate_classes(spark.createDataFrame([], DOCS)).count() == 0


def test_a_hundred_edited_copies_are_one_class(spark):
    rng = random.Random(5)
    own = [f"w{rng.randrange(3000)}" for _ in range(400)]
    copies = [[*own[:k], "new", *own[k + 1:]] for k in rng.sample(range(400), 120)]
    docs = spark.createDataFrame([(k, " ".join(t), "", 0, "") for k, t in enumerate([own, *copies])], DOCS)
    assert {r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()} == {0}


def test_similar_pages_of_a_large_template_meet(spark):
    rng = random.Random(6)
    own = [f"w{k}" for k in range(400)]
    texts = []
    for k in range(300):
        # Four fifths are the template, so pages are alike only if their own parts are.
        page = own[:160] + [f"p{k}x{j}" for j in range(100)] + own[160:]
        texts += [page, [*page[:40], *(f"q{k}x{j}" for j in range(30)), *page[70:]]]
    order = rng.sample(range(600), 600)
    docs = spark.createDataFrame([(order[k], " ".join(t), "", 0, "") for k, t in enumerate(texts)], DOCS)
    want = {order[k]: min(order[k], order[k ^ 1]) for k in range(600)}
    assert similarity(texts[0], texts[1]) >= 0.8 > similarity(texts[0], texts[2])
    assert {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()} == want


def test_copies_of_one_page_are_sorted_in_parts(spark):
    many = spark.range(20_000).select(F.col("id").alias("doc"), F.lit(0).alias("nth"), F.lit(5).alias("sketch"), F.lit(7).alias("cut"), F.lit(20_000).alias("size"))
    sizes = [r["count"] for r in near_duplicates._in_parts(many).groupBy("nth", "sketch", "cut", "part").count().collect()]
    assert sum(sizes) == 20_000 and max(sizes) < 1500


def test_one_row_of_each_class_is_kept(spark):
    rows = [(7, "one two three"), (7, "one two three"), (3, "One two three!"), (None, "one two three"), (None, "four five"), (None, "four five"), (None, "six"), (8, "seven"), (8, "eight")]
    docs = spark.createDataFrame([(k, t, "k", -1, "f") for k, t in rows], DOCS)
    kept = corpus_pipeline.first_of_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == [("One two three!", 3), ("eight", 8), ("four five", None), ("seven", 8), ("six", None)]


def test_texts_with_ids_of_their_own_are_not_copied(spark, monkeypatch):
    written = []

    def noted(table, purpose):
        written.append(table.columns)
        return stored(table, purpose)

    for module in (corpus_pipeline, near_duplicates):
        monkeypatch.setattr(module, "stored", noted)
    docs = spark.createDataFrame([(7, "one two three", "k", -1, "f"), (3, "One two three!", "k", -1, "f"), (8, "seven", "k", -1, "f")], DOCS)
    kept = corpus_pipeline.first_of_near_duplicates(spark, docs, "")
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(3, "One two three!"), (8, "seven")]
    assert written and not [columns for columns in written if "text" in columns]


def test_similarity_counts_runs_in_order():
    a = np.arange(200, dtype=np.uint64)
    assert near_duplicates.aligned_similarity(a, a) == 1
    b = a.copy()
    b[50] = 999
    assert near_duplicates.aligned_similarity(a, b) == pytest.approx(191 / 201)
    assert near_duplicates.aligned_similarity(a, np.concatenate([a[100:], a[:100]])) < 0.8


def test_kept_words_against_edit_distance():
    rng = random.Random(7)
    for _ in range(300):
        own = [rng.randrange(rng.choice((30, 5000))) for _ in range(rng.randrange(20, 120))]
        copy = list(own)
        for _ in range(rng.randrange(len(own) // 5)):
            at = rng.randrange(len(copy))
            copy[at: at + rng.randrange(2)] = [rng.randrange(5000)] * rng.randrange(2)
        a, b = (np.array(t, np.uint64) for t in (own, copy))
        found = near_duplicates._kept_words(a, b, *near_duplicates._aligned_runs(a, b)[:2]) * max(len(a), len(b))
        # Never more than the longest common sequence, and hardly less than an edit alignment keeps.
        row = [0] * (len(copy) + 1)
        for x in own:
            now = [0]
            for j, y in enumerate(copy, 1):
                now.append(row[j - 1] + 1 if x == y else max(row[j], now[-1]))
            row = now
        assert found <= row[-1] + 1e-6
        if edits(own, copy) <= 0.05 * len(own):
            assert found >= 0.9 * max(len(a), len(b))


def test_texts_with_a_twentieth_of_their_words_changed_are_one_class(spark):
    rng = random.Random(8)
    texts = []
    for k in range(60):
        own = [f"w{rng.randrange(5000)}" for _ in range(400)]
        copy = list(own)
        for at in rng.sample(range(400), 20):
            copy[at] = "new"
        texts += [own, copy]
    docs = spark.createDataFrame([(k, " ".join(t), "", 0, "") for k, t in enumerate(texts)], DOCS)
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert found == {k: k - k % 2 for k in range(120)}
