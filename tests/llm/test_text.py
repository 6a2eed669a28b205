import os
import random

import numpy as np
import pyarrow as pa
import pytest

from fleetlens.llm import chat_format, chunk_hash, decontamination, language_id, license_scan, mixture, piece_counts, token_file

# All texts, turns and weights are made up for these tests.
DOCS = "doc_id long, text string, n_words long, items string, score string"


def tokenizer(name: str) -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def docs(spark, texts):
    return spark.createDataFrame([(k, t, -1, "i", "s") for k, t in enumerate(texts)], DOCS)


ODD = [None, "", " \n ", "one", "Ünï çá ﬁ Σας", "a" * 3000, "x, y.\nZ's 12  !?", "<|endoftext|> <|ENDOFTEXT|>", "the cat " * 3000, "the cat " * 3000]


@pytest.mark.parametrize("n", [0, 1, 255, 256, 257, 5000])
def test_packed_ids_round_trip(n):
    rng = np.random.default_rng(n)
    for top in (1, 50_000, 1 << 32):
        ids = rng.integers(0, top, n).astype(np.uint32)
        ids[rng.random(n) < 0.02] = (1 << 32) - 1
        assert (token_file.unpack_ids(token_file.pack_ids(ids)) == ids).all()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_file_holds_the_tokenizers_ids(spark, tmp_out, name):
    import zlib

    from tokenizers import Tokenizer

    plain, start, want = Tokenizer.from_file(tokenizer(name)), 0, []
    for k, text in enumerate(ODD):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        want.append((k, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    token_file.write_token_file(docs(spark, ODD).orderBy("text"), f"{tmp_out}/ids", tokenizer(name))
    assert sorted(map(tuple, token_file.read_token_file(spark, f"{tmp_out}/ids").collect())) == want
    token_file.write_token_file(docs(spark, []), f"{tmp_out}/none", tokenizer(name))
    assert token_file.read_token_file(spark, f"{tmp_out}/none").count() == 0


def test_encoder_makes_room_for_new_words_and_keeps_those_in_use(monkeypatch):
    monkeypatch.setattr(token_file.WordEncoder, "MOST_WORDS", 40)
    encoder, fresh, asked = token_file.WordEncoder(tokenizer("word_bpe_49k.json")), token_file.WordEncoder(tokenizer("word_bpe_49k.json")), []
    words = encoder._words
    monkeypatch.setattr(encoder, "_words", lambda new: asked.extend(new) or words(new))
    for k in range(30):
        text = "the cat, " + " ".join("abcdefghij"[int(d)] * (k + 2) for d in "0123456789")
        ids, lengths = encoder.encode(pa.array([text, "the"], pa.large_string()))
        whole = fresh.tokenizer.encode(text + " the", add_special_tokens=False).ids
        assert ids.tolist() == whole and lengths.tolist() == [len(whole) - 1, 1]
        assert len(encoder.known) <= 40 + 12
    assert asked.count("the") == asked.count("cat,") == 1


def test_languages_on_held_out_texts(spark):
    rng = random.Random(1)
    parts = {"xa": ["ka", "lo", "mi", "ra"], "xb": ["sch", "ung", "ein", "ver"], "xc": ["éa", "oux", "ñi", "çon"]}
    rows = [(k, " ".join(rng.choice(parts[lang]) + rng.choice(parts[lang]) for _ in range(rng.randrange(5, 200))), lang) for k, lang in enumerate([*parts] * 60)]
    labelled = spark.createDataFrame(rows[:120] + [(900, "x", None), (901, None, "xa")], "doc_id long, text string, lang string")
    net = language_id.train(language_id.labelled_windows(labelled))
    found = language_id.predict_language(spark.createDataFrame([(*r, "old") for r in rows[120:]], "doc_id long, text string, lang string, score string"), net).collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.95 and all(0 <= r.score <= 1 for r in found)
    odd = {r.doc_id: r for r in language_id.predict_language(docs(spark, ODD + ["12 !?"]), net).collect()}
    assert len(odd) == len(ODD) + 1 and [odd[k].lang_pred for k in (0, 1, 2, 10)] == ["und"] * 4 and odd[3].lang_pred in parts
    nothing = language_id.train(language_id.labelled_windows(labelled.limit(0)))
    assert {r.lang_pred for r in language_id.predict_language(docs(spark, ODD), nothing).collect()} == {"und"}


@pytest.mark.parametrize("slice_bytes", [1 << 20, 300])
def test_benchmark_hits_against_plain_search(spark, slice_bytes):
    rng = random.Random(2)
    words = ["ab", "Ab", "cé", "d1", "e", "f", "g", "h"]
    say = lambda n: " ".join(rng.choice(words) + rng.choice(["", ",", "\n"]) for _ in range(n))
    items = [say(rng.choice([4, 6, 13, 20, 30])) for _ in range(12)] + [None, "", "?!"]
    texts = [say(30) + rng.choice(items[:12]) + " zz " + say(9) for _ in range(60)] + ODD + items
    benchmark = spark.createDataFrame([(str(k), t) for k, t in enumerate(items)] + [("dup", items[0]), (None, items[1])], "item_id string, text string")
    windows = {}
    for item, text in [*((str(k), t) for k, t in enumerate(items)), ("dup", items[0]), ("", items[1])]:
        said = decontamination.words_of(text or "")
        for k in range(max(1, len(said) - 12) if said else 0):
            windows.setdefault(tuple(said[k: k + 13]), set()).add(item)
    for row in decontamination.benchmark_hits(docs(spark, texts), benchmark, slice_bytes=slice_bytes).collect():
        said = decontamination.words_of(texts[row.doc_id] or "")
        hit, found = set(), set()
        for window, names in windows.items():
            for k in range(len(said) - len(window) + 1):
                if tuple(said[k: k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    found |= names
        assert (row.n_words, row["items"]) == (len(said), sorted(found))
        assert [k for a, b in zip(row.hit_from, row.hit_to) for k in range(a, b)] == sorted(hit)


def test_no_benchmark_hits_nothing(spark):
    empty = spark.createDataFrame([], "item_id long, text string")
    assert not any(r.contaminated for r in decontamination.contamination(docs(spark, ODD), empty).collect())
    assert decontamination.contamination(docs(spark, []), empty).count() == 0


def test_piece_tables_are_as_small_as_their_numbers_allow():
    counter = piece_counts.PieceCounter([b"the", b" the", b" cat"])
    assert counter.next.nbytes == counter.taken.nbytes == 256 * len(counter.next)
    # One piece of 300 bytes, after which its first 299 count one by one.
    counter = piece_counts.PieceCounter([b"a" * 300])
    assert counter.count(pa.array(["a" * 299, "a" * 300, "a" * 299 + "b"])).tolist() == [300, 2, 301]


def test_piece_counts_against_greedy_matching(spark):
    path = tokenizer("byte_bpe_50k.tiktoken")
    pieces = {*piece_counts.read_ranks(path), *(bytes([b]) for b in range(256))}

    def greedy(word: str) -> int:
        left, n = b" " + word.encode(), 0
        while left:
            left = left[next(k for k in range(min(len(left), 128), 0, -1) if left[:k] in pieces):]
            n += 1
        return n

    texts = ODD + ["internationalisation unbelievably antidisestablishmentarianism 123456 $$$$"]
    for row in piece_counts.count_pieces(docs(spark, texts), path).collect():
        words = (texts[row.doc_id] or "").split()
        assert (row.n_words, row.n_pieces) == (len(words), sum(map(greedy, words)))


def test_mixture_meets_weights_and_passes_on_shortages(spark):
    rows = [(k, lang, source, 10) for k, (lang, source) in enumerate([("a", "s1")] * 400 + [("a", "s2")] * 10 + [("b", "s1")] * 300 + [("b", None)] * 20 + [("c", "s1")] * 50)]
    table = spark.createDataFrame(rows + [(9999, "a", "s1", None)], "doc_id long, lang string, source string, n_tokens long")
    chosen = mixture.mix(table, ["lang", "source"], {"lang": {"a": 2, "b": 1, "c": 0}}, total=3000, max_epochs=2).collect()
    sums = {}
    for r in chosen:
        sums[r.lang, r.source] = sums.get((r.lang, r.source), 0) + r.copies * (r.n_tokens or 0)
    assert sums == {("a", "s1"): 1800, ("a", "s2"): 200, ("b", "s1"): 600, ("b", None): 400}
    everything = mixture.mix(table, ["lang", "source"], {}, total=1e9, max_epochs=2).where("n_tokens > 0").collect()
    assert len(everything) == len(rows) and {r.copies for r in everything} == {2}
    assert mixture.mix(table.limit(0), ["lang"], {}).count() == 0


def test_mixture_keeps_columns_and_tells_null_from_text(spark):
    rows = [(k, source, 10, 7, "x") for k, source in enumerate([None] * 20 + ["(none)"] * 20)]
    table = spark.createDataFrame(rows, "doc_id long, source string, n_tokens long, epochs long, cut string")
    chosen = mixture.mix(table, ["source"], {"source": {"(none)": 3}}, total=200)
    assert chosen.columns == [*table.columns, "copies"]
    found = chosen.collect()
    assert {(r.epochs, r.cut) for r in found} == {(7, "x")}
    assert [sum(r.copies for r in found if r.source == s) for s in (None, "(none)")] == [5, 15]


def test_fingerprints_follow_edits():
    rng = random.Random(3)
    texts = [" ".join(rng.choice(["alpha", "beta", "gamma", "delta"]) + str(rng.randrange(99)) for _ in range(n)) for n in (100, 400, 3000, 20000) for _ in range(5)]
    edited = [t[: len(t) // 3] + " some new words " + t[len(t) // 3:] for t in texts]
    one, two, rest = (chunk_hash.fingerprints(pa.array(x)) for x in (texts, edited, texts[1:] + texts[:1]))
    assert min(chunk_hash.likeness(one, two)) > 0.6 and max(chunk_hash.likeness(one, rest)) < 0.4
    assert chunk_hash.fingerprints(pa.array(texts[7:8])) == one[7:8]
    odd = chunk_hash.fingerprints(pa.array([None, "", "a", "a"]))
    assert odd[0] == odd[1] != odd[2] == odd[3] and chunk_hash.likeness(odd[:3], odd[1:]).tolist() == [1, 0, 1]


def test_fingerprints_see_the_end_of_repetitive_texts():
    rng = random.Random(5)
    text = "the same line about a cat, a dog and 12 mice\n" * 4000
    edited = text[: len(text) // 2] + "a short end"
    one, two = (chunk_hash.fingerprints(pa.array([x])) for x in (text, edited))
    assert chunk_hash.likeness(one, two)[0] < 0.8
    plain = [" ".join(f"w{rng.randrange(9999)}" for _ in range(rng.randrange(300, 3000))) for _ in range(200)]
    edits = [t[:200] + " some new words " + t[200:] for t in plain]
    assert min(chunk_hash.likeness(chunk_hash.fingerprints(pa.array(plain)), chunk_hash.fingerprints(pa.array(edits)))) > 0.6


def test_fingerprint_columns(spark):
    made = chunk_hash.add_fingerprints(docs(spark, ODD), {"text": "score"})
    rated = chunk_hash.add_likeness(made, {"n_words": ("score", "score")}).collect()
    assert len(rated) == len(ODD) and {r.n_words for r in rated} == {1.0}


def test_chats_round_trip(spark):
    rng = random.Random(4)
    parts = ["<", "|", "/s>", "<s>", "[INST]", "[/INST]", "\\", "</s>", "<|user|>", "\n", "é", "ok"]
    turns = [(c, t, rng.choice(["user", "assistant", "a|b\\", None]), None if rng.random() < 0.1 else "".join(rng.choices(parts, k=rng.randrange(9))), "x")
             for c in range(60) for t in range(rng.randrange(1, 9))]
    table = spark.createDataFrame(turns + [(None, 0, "user", "x", "x")], "conv_id long, turn long, role string, text string, formatted string")
    chats = {r.conv_id: r for r in chat_format.format_chats(table.orderBy("text")).collect()}
    assert len(chats) == 60
    for conv, chat in chats.items():
        own = [(t[2] or "", t[3] or "") for t in turns if t[0] == conv]
        assert chat_format.read_turns(chat.formatted) == own
        assert [chat_format.unescape(chat.formatted[a:b]) for a, b in zip(chat.mask_from, chat.mask_to)] == [text for role, text in own if role == "assistant"]
    assert chat_format.format_chats(table.limit(0)).count() == 0


def test_licenses_against_plain_dice(spark):
    texts = ODD + ["Intro.\nReleased under the MIT license\nmore", "licensed under the apache license version 2 0", "Released under no known terms", "x\nLicensed under CC BY-NC 4.0.\nReleased under the MIT License."]

    def best(line: str):
        pairs = license_scan.word_pairs(line)
        rated = [(2 * len(pairs & p) / (len(pairs) + len(p)), name) for name, t in license_scan.NOTICES if (p := license_scan.word_pairs(t)) and pairs]
        return max((r for r in rated if r[0] >= 0.8), default=None)

    for row in license_scan.scan_licenses(docs(spark, texts)).collect():
        lines = (texts[row.doc_id] or "").split("\n")
        found = [b for x in lines + [" ".join(lines)] * (len(lines) > 1) if (b := best(x))]
        assert (row.license_score, row.license) == max(found, default=(None, None)) and row.n_notices == len(found)
    assert license_scan.scan_licenses(docs(spark, texts), []).where("license is null").count() == len(texts)


def test_licenses_in_wrapped_and_running_text(spark):
    full = dict(license_scan.LICENSE_TEXTS)
    wrap = lambda text, n: "\n".join(" * " + " ".join(text.split()[k: k + n]) for k in range(0, len(text.split()), n))
    texts = ["Notes on cats. This work is licensed under the GNU General\nPublic License, version 3. More notes follow here, and they are long.",
             "Some long story about a cat and a dog, released under the MIT License, which went on for many more words than the notice has.",
             *("Copyright 2020 A. Nobody\n\n" + wrap(full[name], 11) + "\n\nint main() { return 0; } and so on\n" * 30 for name in full), "the terms of the license of the cat " * 50]
    found = license_scan.scan_licenses(docs(spark, texts)).orderBy("doc_id").collect()
    assert [r.license for r in found] == ["GPL-3.0", "MIT", *full, None]
    assert [r.n_notices for r in found][:2] == [1, 1] and found[-1].n_notices == 0
