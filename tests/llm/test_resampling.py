"""Resampling, fill-in-middle and SimHash groups against plain versions over the same rows."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fleetlens.llm import fill_in_middle, importance_resampling, simhash
from fleetlens.llm.arrow_text import word_pieces

# All texts are made up for these tests.
CLASHING = "doc_id long, text string, output string, form string, weight string, able string, n string, print string, component_id string"
ODD = [None, "", "  ", "One", "two WORDS ", "a\tb c d", "Ünï çá ﬁ Σας, naïve", "x" * 5000, "<P> said <S>", "<P", "S> <M", "tail  \n", "\x1c z\x0b y"]


def table(spark, texts, ids=None):
    return spark.createDataFrame([(i, t, *"abcdefg") for i, t in zip(ids or range(len(texts)), texts)], CLASHING)


def sentences(rng, n, least=0, most=60):
    common, rare = ["new", "york", "Rio", "café", "42"], [f"w{k}" for k in range(3000)]
    return [" ".join(rng.choice(common if rng.random() < 0.6 else rare) + rng.choice(["", ",", ".\n"]) for _ in range(rng.randrange(least, most))) for _ in range(n)]


def noise(seed, doc):
    h = int(hashlib.sha256(f"{seed}:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def plain_ranks(docs, target):
    def features(text):
        folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)
        return len(words), [zlib.crc32(" ".join(words[k: k + n]).encode()) % 10000 for n in (1, 2, 3) for k in range(len(words) - n + 1)]

    found = [(i, *features(t)) for i, t in docs]
    source, wanted = Counter(b for _, _, f in found for b in f), Counter(b for t in target for b in features(t)[1])
    s, t = sum(source.values()), sum(wanted.values())
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s + 10000) / ((source[b] + 1) * (t + 10000)))) for b in range(10000)]
    rows = [(i, len(f), sum(gain[b] for b in f), n) for i, n, f in found]
    rows = [(i, f, w, w + noise(42, i), n) for i, f, w, n in rows]
    able = sorted((r for r in rows if r[4] >= 20), key=lambda r: (-r[3], r[0]))
    drawn = {r[0]: k + 1 for k, r in enumerate(able[: 5 * len(able) // 100])}
    return {(i, f, w, s, drawn.get(i)) for i, f, w, s, _ in rows}


@pytest.mark.parametrize("head,at_once", [(importance_resampling.HEAD_WORDS, importance_resampling._WORDS_AT_ONCE), (3, 50), (0, 1)])
def test_importance_ranks(spark, monkeypatch, head, at_once):
    rng = random.Random(3)
    monkeypatch.setattr(importance_resampling, "HEAD_WORDS", head)
    monkeypatch.setattr(importance_resampling, "PAIR_WORDS", 2)
    texts = sentences(rng, 300) + ODD + ["same text " * 15] * 40
    target = sentences(rng, 20) + [None, "", "same text"]
    found = importance_resampling.ranked(importance_resampling.score_documents(table(spark, texts), table(spark, target)))
    assert {(r.doc_id, r.n_features, r.weight, r.score, r["rank"]) for r in found.collect()} == plain_ranks(enumerate(texts), target)


def test_resampled_rows_keep_their_columns(spark):
    texts = sentences(random.Random(4), 100, 20)
    docs = table(spark, texts + [None], [*range(100), None])
    drawn = importance_resampling.resample(docs, docs, percent=10)
    assert drawn.columns == docs.columns and drawn.count() == 10
    nothing = importance_resampling.score_documents(docs.limit(0), docs.limit(0))
    assert importance_resampling.ranked(nothing).count() == 0 == importance_resampling.resample(docs.limit(0), docs).count()


def test_pieces_of_a_long_text_keep_its_runs_of_words():
    text = b" ".join(b"%d" % k for k in range(1000)) + b" \n"
    for before in (0, 2, 3):
        runs = [w for words, seen in word_pieces(text, before, 17) for w in words[seen:]]
        assert runs == text.split()
        assert all(words[:seen] == text.split()[int(words[0]):][:seen] for words, seen in word_pieces(text, before, 17) if words)
    assert list(word_pieces(b"", 2)) == [([], 0)]


def plain_middle(doc, text):
    text = text or ""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"42:{'' if doc is None else doc}".encode()).hexdigest()
    h = [int(digest[k: k + 8], 16) for k in (0, 8, 16, 24)]
    low, high = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(x) for x in (units[:low], units[low:high], units[high:]))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return doc, len(units), "plain", None, None, text, text
    form, out = ("spm", f"<S>{suffix}<P>{prefix}<M>{middle}") if h[3] % 100 < 80 else ("psm", f"<P>{prefix}<S>{suffix}<M>{middle}")
    return doc, len(units), form, len(prefix), len(middle), out, text


def test_middles_and_their_restored_texts(spark):
    rng = random.Random(5)
    texts = ODD * 12 + sentences(rng, 200) + ["long text, " * 200_000]
    docs = table(spark, texts, [*range(len(texts) - 1), None])
    found = fill_in_middle.restore(fill_in_middle.fill_in_middle(docs))
    assert set(docs.columns) < set(found.columns)
    rows = [(r.doc_id, r.n_units, r.form, r.prefix_chars, r.middle_chars, r.output, r.restored) for r in found.collect()]
    want = [plain_middle(r.doc_id, r.text) for r in docs.collect()]
    assert {r[2] for r in rows} == {"plain", "psm", "spm"} and sorted(rows, key=repr) == sorted(want, key=repr)
    assert fill_in_middle.restore(fill_in_middle.fill_in_middle(docs.limit(0))).count() == 0


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    runs = [" ".join(words[k: k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    """Least id reachable over links of at most four bits, by search over all pairs."""
    ids, out = sorted(prints), {}
    for i in ids:
        if i in out:
            continue
        out[i], open_ = i, [i]
        while open_:
            x = open_.pop()
            for j in ids:
                if j not in out and (prints[x] ^ prints[j]).bit_count() <= 4:
                    out[j] = i
                    open_.append(j)
    return out


def test_fingerprint_components(spark):
    rng = random.Random(6)
    texts = sentences(rng, 60, 40, 300)
    for text in texts[:30]:
        words = text.split(" ")
        for _ in range(4):
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    texts += ODD + ["hello world again"] * 30
    rng.shuffle(texts)
    prints = {k: plain_fingerprint(t) for k, t in enumerate(texts)}
    want = plain_components(prints)
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.simhash_components(table(spark, texts)).collect()}
    assert found == {k: (f"{p:016x}", want[k]) for k, p in prints.items()} and len(set(want.values())) < len(set(prints.values()))
    assert simhash.simhash_components(table(spark, [])).count() == 0
    assert simhash.simhash_components(table(spark, ["a", "a"], [None, 7])).collect()[0].component_id == 7


@pytest.mark.parametrize("most_rows,blocks", [(20, [simhash.GOLAY_23] * 2), (1 << 16, [simhash.GOLAY_23] * 2 + [simhash.HAMMING_15]),
                                              (1 << 16, [simhash.HAMMING_7, simhash.HAMMING_15]), (9, [])])
def test_every_link_is_found_at_an_anchor(spark, monkeypatch, most_rows, blocks):
    rng = random.Random(7)
    prints = {rng.getrandbits(64) for _ in range(60)}
    for center in list(prints)[:10]:
        for _ in range(30):
            center ^= sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 8)))
            prints.add(center)
    monkeypatch.setattr(simhash, "blocks_for", lambda n: blocks)
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    prints = {signed(p): p for p in prints}
    links = simhash.linked(spark.createDataFrame([(p,) for p in prints], "print long"), most_rows).collect()
    assert all((prints[r.a] ^ prints[r.b]).bit_count() <= 4 for r in links)
    found = {r.node: r.root for r in simhash.components(spark.createDataFrame([(r.a, r.b) for r in links], "a long, b long")).collect()}
    assert {p: found.get(p, p) for p in prints} == plain_components(prints)
