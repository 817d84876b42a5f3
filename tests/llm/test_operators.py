"""Corpus operators against brute force, exact round trips and held-out accuracy, on small rows with odd ones.

All credentials, insults and messages here are made up for the tests.
"""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ledgerscope.llm import extraction, fertility, mixing, neighbours, pieces, quality, quotes, secrets, simhash, toxicity
from ledgerscope.sources.storage import fresh_path

DOC = "doc_id long, text string, lang string, source string, component_id string"  # the last name clashes on purpose


def plain_fingerprint(text: str) -> int:
    tokens = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(tokens[i : i + 3]), 42) for i in range(max(1, len(tokens) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if tokens else 0


def test_fingerprint_is_the_majority_of_shingle_hashes():
    for text in ("one", "a b", "The quick brown FOX jumps", "x y z " * 300):
        assert simhash.text_fingerprint(text, 3) == plain_fingerprint(text)
    assert simhash.text_fingerprint(None, 3) == simhash.text_fingerprint(" \n", 3) == 0


def test_every_pair_of_bits_is_left_out_by_a_mask():
    masks = simhash.covering_masks(2)
    assert len(masks) == 7
    assert all(any(not m >> a & 1 and not m >> b & 1 for m in masks) for a, b in itertools.combinations(range(64), 2))


def test_links_connect_what_brute_force_connects(spark):
    rng = random.Random(3)
    prints = {rng.getrandbits(63) for _ in range(20)}
    for p in list(prints)[:6]:  # chains and crowded buckets of close fingerprints
        for _ in range(15):
            p ^= 1 << rng.randrange(63) | 1 << rng.randrange(63)
            prints.add(p)
    found = simhash.near_links(spark.createDataFrame([(p,) for p in prints], "print long"), 2).collect()

    def groups(links):
        root = {p: p for p in prints}
        def find(x):
            while root[x] != x:
                x = root[x]
            return x
        for a, b in links:
            root[find(a)] = find(b)
        return {frozenset(p for p in prints if find(p) == r) for r in map(find, prints)}

    assert all((a ^ b).bit_count() <= 2 for a, b in found)
    assert groups(found) == groups((a, b) for a, b in itertools.combinations(prints, 2) if (a ^ b).bit_count() <= 2)


def test_one_document_of_each_group_stays(spark):
    rows = [(4, "a b c d e", None, "s", ""), (2, "a b c d e", "en", None, ""), (2, "a b c d e", "en", None, ""),
            (None, "", None, None, ""), (7, None, None, None, ""), (9, "quite another text", "en", "s", "")]
    docs = spark.createDataFrame(rows, DOC)
    kept = simhash.drop_near_duplicates(docs)
    assert sorted(r.doc_id for r in kept.collect()) == [2, 7, 9] and kept.columns == docs.columns
    assert simhash.near_duplicates(docs.where("false")).count() == 0


def test_preferences_order_held_out_rows():
    rng = random.Random(1)
    good = [" ".join(rng.choices(["plain", "words", "make", "a", "text,", "here."], k=60)) for _ in range(60)]
    poor = [" ".join(w + "###" for w in t.split()) for t in good]
    x, y = np.array([quality.text_features(t) for t in good + poor]), np.array([True] * 60 + [False] * 60)
    learn = np.arange(120) % 3 > 0
    scores = quality.fit_preferences(x[learn], y[learn]).score(x[~learn])
    assert ((scores >= quality.CUT) == y[~learn]).all()
    assert quality.fit_preferences(x[:2], y[:2]).score(x).min() > quality.CUT
    assert quality.text_features(None) == quality.text_features("") == [0.0] * len(quality.FEATURES)


def test_unseen_misspelling_is_toxic():
    rng = random.Random(2)
    words = ["".join(rng.choices("aeinorst", k=6)) for _ in range(80)]
    texts = [" ".join(rng.choices(words, k=80)) for _ in range(300)]
    toxic = np.arange(300) % 2 == 0
    texts = [t.replace(" ", " you blockhead ", 1) if bad else t for t, bad in zip(texts, toxic, strict=True)]
    model = toxicity.fit_texts(texts, toxic)
    clean = " ".join(rng.choices(words, k=400))
    scores = model.score(np.array([model.worst(t) for t in (clean, clean + " you blockheads", "", None)]))
    assert scores[1] >= toxicity.CUT and (scores[[0, 2, 3]] < toxicity.CUT).all()


@pytest.fixture
def tokenizer():
    surfaces = [None, b" a", b"a", b"b", b"ab", b" ab", b"ba", b" ", "é".encode()] + [None] * 256
    return pieces.Tokenizer(pieces.Vocabulary(surfaces, [-1.0 * (1 + i % 5) for i in range(265)], list(range(9, 265))))


def test_pieces_have_the_best_score(tokenizer):
    vocabulary = tokenizer.vocabulary
    known = {s: vocabulary.scores[i] for i, s in enumerate(vocabulary.surfaces) if s}

    def best(raw):
        return max((known[raw[:k]] + best(raw[k:]) for k in range(1, len(raw) + 1) if raw[:k] in known), default=-math.inf) if raw else 0.0

    for text in ("ab", "abab ba", "aab ab", "bbaab"):
        ids = tokenizer.encode([text])[0]
        assert sum(vocabulary.scores[i] for i in ids) == best((" " + text).encode())


def test_decoding_gives_the_text_back(tokenizer, spark):
    texts = ["", " ab  é ", "x▁y\n\n\t😀 a\x00b\r\n", "b" * 5000, None]
    assert [None if i is None else tokenizer.decode(i.tolist()) for i in tokenizer.encode(texts)] == texts
    docs = spark.createDataFrame([(t,) for t in texts], "text string").select("text", pieces.encode(F.col("text"), tokenizer).alias("ids"))
    assert docs.where(~pieces.decode(F.col("ids"), tokenizer).eqNullSafe(F.col("text"))).count() == 0


def test_repetition_counts():
    text = "a b c d\n \na b c d\nx"
    assert fertility.base_counts(text, text.encode().split()) == (9, 9, 0, 1, 8)
    assert fertility.base_counts(None, []) == (0, 0, 0, 0, 0)
    assert fertility.base_counts("é#1 |", "é#1 |".encode().split()) == (2, 4, 2, 0, 0)
    assert [fertility.script_of(t) for t in ("Füße", "Привет", "漢字", "12")] == ["latin", "cyrillic", "cjk", "other"]


def test_rare_languages_have_a_band_like_frequent_ones(spark):
    rng = random.Random(5)
    sizes = {"a": (2.2, 1000), "b": (1.95, 400), "c": (2.0, 101), "d": (2.0, 99), "e": (2.0, 5), "f": (1.3, 1)}
    rows = [(lang, "latin", i, rng.gauss(middle, 0.03)) for lang, (middle, n) in sizes.items() for i in range(n)]
    measured = spark.createDataFrame(rows, "group string, script string, text_key long, chars_per_token double")
    least = {r.group: r.least for r in fertility.least_chars_per_token(measured).collect()}
    assert abs(least["c"] - least["d"]) < 0.03 and 1.75 < least["b"] < 1.9
    assert 1.5 < least["e"] < 1.9 and least["f"] > 1.4  # one poor document doesn't set its own band


def test_conversation_from_nested_quotes(spark):
    rows = [(1, 1, "First thought.\n\nSecond thought."), (2, 2, "I agree.\n\nAnn wrote:\n> second   THOUGHT."),
            (3, 3, "Me too.\n> I agree.\n>> Second thought."), (4, 4, None), (5, 5, "> never written"),
            (6, 6, "Try this:\n>>> print(1)\n>>>\n>>> print(2)\n\nIt works.\nBo wrote:\n\n> Me too.\n>\n> Not quite this.\n>")]
    got = {r.message_id: r for r in quotes.conversations(spark.createDataFrame(rows, "message_id long, sent long, text string")).collect()}
    assert [(got[i].conversation_id, got[i].parent_id, got[i].depth) for i in range(1, 7)] == [
        (1, None, 0), (1, 1, 1), (1, 2, 2), (4, None, 0), (5, None, 0), (1, 3, 3)]
    assert [got[i].text for i in (2, 3, 4, 5)] == ["I agree.", "Me too.", "", "> never written"]
    assert got[6].text == "Try this:\n>>> print(1)\n>>>\n>>> print(2)\n\nIt works.\n\n>\n> Not quite this.\n>"


def test_common_passage_belongs_to_the_last_writer_before(spark, monkeypatch):
    """Made-up threads in which every message but the first says the same."""
    monkeypatch.setattr(quotes, "SLICE_MESSAGES", 7)
    rows = [(10 * c + t, 10 * c + t, "Hello." if not t else "Thanks.\n\n> " + ("Hello." if t == 1 else "Thanks."))
            for c in range(12) for t in range(4 + c % 6)]
    got = quotes.conversations(spark.createDataFrame(rows, "message_id long, sent long, text string")).collect()
    assert len(got) == len(rows)
    for r in got:
        start, turn = r.message_id // 10 * 10, r.message_id % 10
        assert (r.conversation_id, r.depth, r.parent_id) == (start, turn, r.message_id - 1 if turn else None)


def test_main_text_without_its_surroundings():
    trees = extraction.learn(pages=250)
    page = ("<title>x</title><nav><ul><li><a href=1>Home</a></ul></nav><div class='cookie-notice'>We use cookies.</div><article><h1>A &amp; B</h1>"
            "<p>First <b>bold</b>\n text of some length here.<p>Short.</article><section class=comments><p>Nice!</p></section><footer>&copy; us</footer>")
    assert extraction.main_texts([page, None, ""], trees) == ["A & B\n\nFirst bold text of some length here.\n\nShort.", "", ""]
    assert extraction.decode([-1, 0, 1, 0], [1.0, -2.0, 1.0, 3.0]) == [True, False, False, True]


def test_nearest_vectors(spark):
    rng = np.random.default_rng(0)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(400, 16)))] + [(900, [0.0] * 16), (901, None), (902, [None] * 16), (903, [math.nan] * 16)]
    got = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0).collect()
    v = np.array([r[1] for r in rows[:400]])
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    best = {(q, int(i)) for q in range(0, 400, 20) for i in [i for i in np.argsort(-(v @ v[q])) if i != q][:5]}
    assert len(best & {(r.query_id, r.vec_id) for r in got}) >= 0.9 * len(best) and len(got) == len(best)
    few = spark.createDataFrame(rows[:3], "vec_id long, embedding array<double>")
    assert neighbours.nearest(few, F.col("vec_id") == 0).count() == 2
    assert neighbours.nearest(few.where("false"), F.col("vec_id") == 0).count() == 0


def test_ledger_scans_each_text_once(spark):
    rows = [(1, "token = 'abcdefgh1' x"), (2, "token = 'abcdefgh1' x"), (3, None), (None, "AKIA" + "A" * 12), (3, "secret: short")]
    docs, path = spark.createDataFrame(rows, "doc_id long, text string"), fresh_path(spark, "ledger")
    secrets.update_ledger(docs, path)
    secrets.update_ledger(docs, path)
    ledger = secrets.read_ledger(spark, path)
    assert ledger.count() == ledger.select("blob").distinct().count() == 4
    found = secrets.findings(docs, path).collect()
    assert sorted((r.doc_id or 0, [tuple(s) for s in r.spans]) for r in found) == [
        (0, [("access", 0, 16)]), (1, [("assign", 0, 18)]), (2, [("assign", 0, 18)]), (3, []), (3, [])]
    assert {r.text for r in secrets.redact(docs, path).collect()} == {"[assign]' x", "[access]", None, "secret: short"}


def test_mix_meets_its_targets(spark):
    rng = random.Random(4)
    rows = [(i, "w " * rng.randint(0, 60), None, rng.choice(["a", "b", "c", None]), "") for i in range(600)]
    docs = spark.createDataFrame(rows, DOC)
    taken = mixing.mix(docs, block=64).collect()
    total = sum(r["size"] for r in taken)
    assert len(taken) == 600 and max(r.repeats for r in taken) <= 3
    for source, weight in (("a", 5), ("b", 2), ("c", 1), (None, 5)):
        own = [r for r in taken if r.source == source]
        assert own[0].target == pytest.approx(min(3 * own[0].source_size, own[0].target)) and own[0].target <= total * weight
        assert abs(sum(r["size"] * r.repeats for r in own) - own[0].target) < 60
    assert sorted(map(str, taken)) == sorted(map(str, mixing.mix(docs.repartition(5), block=64).collect()))
    assert mixing.take(docs).columns == docs.columns


def test_long_documents_are_made_up_for_at_every_size(spark):
    rng = random.Random(6)
    rows = [(i, "w " * (rng.randint(1, 40) if i % 50 else 3000 + i), None, "a" if i % 10 else "b", "") for i in range(1, 900)]
    rows += [(i, "w " * (rng.randint(1, 40) if i % 50 else 3000 + i), None, "c", "") for i in range(1000, 1300)]
    taken = mixing.mix(spark.createDataFrame(rows, DOC), block=100).collect()
    assert len(taken) == len(rows)
    for source in "abc":
        own = [r for r in taken if r.source == source]
        assert abs(sum(r["size"] * r.repeats for r in own) - own[0].target) < 10


def test_repeated_vectors_take_one_place(spark):
    rows = [(i, v.tolist()) for i, v in enumerate(np.random.default_rng(1).normal(size=(60, 8)))]
    schema = "vec_id long, embedding array<double>"
    once, often = (neighbours.nearest(spark.createDataFrame(r, schema), F.col("vec_id") % 20 == 0, success=1.0).collect()
                   for r in (rows, rows * 6))
    assert len(once) == 15 and {(r.query_id, r.rank, r.vec_id) for r in once} == {(r.query_id, r.rank, r.vec_id) for r in often}


def test_vectors_of_every_length_find_their_own_kind(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=8 if i < 30 else 5 if i < 40 else 9).tolist()) for i in range(41)]
    got = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 10 == 0).collect()
    assert sorted({r.query_id for r in got}) == [0, 10, 20, 30] and len(got) == 20
    assert all((r.query_id < 30) == (r.vec_id < 30) and r.vec_id < 40 for r in got)
