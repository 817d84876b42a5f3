"""Hard negatives, sketches and the filter audit against brute force on small made-up rows, odd ones included."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerscope.llm import filter_audit, jobs, negatives, neighbours, sketches, transducer
from ledgerscope.llm.text import WordCache

VECTORS = "vec_id long, label int, vector array<long>, score string"  # the last name clashes on purpose


def plain_negatives(rows, is_anchor, positives=5, negatives=3, least=50, most=95):
    usable = {}
    for i, label, vector, _ in rows:
        if None not in (i, label, vector) and vector and None not in vector:
            usable[i] = min(usable.get(i, (label, vector)), (label, vector))
    out = set()
    for a, (label, vector) in usable.items():
        if not is_anchor(a):
            continue
        others = sorted((-sum(x * y for x, y in zip(vector, v, strict=True)), i, own) for i, (own, v) in usable.items()
                        if i != a and len(v) == len(vector))
        for score, p, _ in [o for o in others if o[2] == label][:positives]:
            fit = [o for o in others if o[2] != label and least * -score <= 100 * -o[0] <= most * -score]
            out |= {(a, p, rank, i, -score, -s) for rank, (s, i, _) in enumerate(fit[:negatives], 1)}
    return out


@pytest.mark.parametrize("spread", [1, 40])  # vectors of like and of very different lengths
def test_negatives_equal_brute_force(spark, spread):
    rng = np.random.default_rng(spread)
    centres = rng.normal(size=(6, 8))
    rows = []
    for i in range(700):
        v = (centres[i % 6] + rng.normal(size=8)) * 50 * rng.uniform(1, spread)
        rows.append((i, int(rng.integers(4)), [int(x) for x in v], ""))
    rows += [(800 + i, 1, [30] * 8, "") for i in range(40)]  # ties
    rows += [(900, None, [1] * 8, ""), (950, 1, None, ""), (951, 1, [1, None], ""), (952, 2, [], ""), (None, 1, [1] * 8, ""),
             (1000, 2, [0] * 8, ""), (1050, 2, [5, 5], ""), (1051, 2, [6, 5], ""), (1052, 3, [4, 4], ""), (1052, 3, [4, 4], "")]
    found = negatives.mine(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 50 == 0)
    assert {tuple(r) for r in found.collect()} == plain_negatives(rows, lambda i: i % 50 == 0)


def test_no_vectors_have_no_negatives(spark):
    assert negatives.mine(spark.createDataFrame([], VECTORS), F.col("vec_id") % 50 == 0).collect() == []


def test_focus_ranges_prune_but_lose_nothing():
    rng = np.random.default_rng(0)
    vectors = np.round(1000 * rng.normal(size=(3000, 3))).astype(np.int64)
    block = negatives.Block(np.arange(3000), np.zeros(3000, np.int64), vectors)
    for anchor in vectors[:20]:
        exact = vectors @ anchor
        least = float(np.sort(exact)[-10])
        rows = block.candidates(anchor, least)
        assert set(np.flatnonzero(exact >= least)) <= set(rows) and len(rows) < 1000
    assert len(block.candidates(vectors[0], 1e12)) == 0


def test_large_components_are_multiplied_exactly():
    big = np.array([[(1 << 29) + 1, 3], [(1 << 29) - 1, 7]])
    ((rows, scores),) = negatives.Block(np.arange(2), np.zeros(2, np.int64), big).scores(big[:1], [0.0])
    assert [int(s) for s in scores] == [sum(int(a) * int(b) for a, b in zip(big[0], big[r], strict=True)) for r in rows]


TEXTS = [None, "", " \t\n", "one", "Ein Wörterbuch, ein WORT und ein wort", "a#b $ | é&É\x0bx", "日本語 日本語 テキスト", "no break here",
         "word " * 300_000, "long" * 400_000, "end "]


def test_transducer_counts_equal_plain_counts():
    for text in TEXTS:
        found, plain = re.findall(r"[^\x20\x09-\x0D]+", text or ""), text or ""
        assert transducer.count(text) == (len(found), len(set(found)), len(plain), len(re.findall("[A-Z]", plain)),
                                          len(re.findall(r"[#$%&*|]", plain)))


def plain_audit(documents, orders):
    """``documents``: part, failed filters, whether they're good and toxic."""
    rows, removed_by = {}, {}
    for part in {d[0] for d in documents}:
        own = [d for d in documents if d[0] == part]
        for order in orders:
            gone, left = [], own
            for step, name in enumerate(order, 1):
                out, redundant = [d for d in left if name in d[1]], sum(name in d[1] for d in gone)
                gone, left = gone + out, [d for d in left if name not in d[1]]
                removed_by[part, name] = removed_by.get((part, name), 0) + len(out)
                rows[part, order, step] = [len(left), len(out), redundant, sum(d[1] == {name} for d in own),
                                           sum(d[2] for d in out), sum(d[3] for d in out)]
    return {(*key, *row, removed_by[key[0], key[1][key[2] - 1]]) for key, row in rows.items()}


def test_audit_equals_a_plain_replay(spark, tmp_path):
    rng = random.Random(4)
    different = " ".join(f"w{i}" for i in range(220))
    texts = ["", None, "short", different, different + " #", different.upper(), "again " * 250, different + " $ " + "Q" * 90]
    docs = [(i, rng.choice(texts), rng.choice(["a", "b", "", None]), "x") for i in range(300)]
    docs += [(4, different, "b", "x"), (4, different, "b", "x")]  # repeated rows
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 300, 2)]
    spark.createDataFrame(docs, "doc_id long, text string, source string, part string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    first, marks, plain = {}, {i: (q == 1, t == 1) for i, q, t in labels}, []
    for i, text, *_ in docs:
        first[text or ""] = min(i, first.get(text or "", i))
    for i, text, source, _ in docs:
        text = text or ""
        tokens = text.split()
        fails = {"A": len(tokens) < 200, "B": 2 * len(set(tokens)) < len(tokens), "C": 50 * sum("A" <= c <= "Z" for c in text) > len(text),
                 "D": bool(re.search(r"[#$%&*|]", text)), "E": first[text] < i}
        plain.append((source or "", {name for name, failed in fails.items() if failed}, *marks.get(i, (False, False))))
    found = {tuple(r) for r in jobs.filter_interactions(spark, str(tmp_path)).collect()}
    assert found == plain_audit(plain, ["".join(o) for o in itertools.permutations("ABCDE")])


def test_no_documents_have_no_audit(spark):
    rows = spark.createDataFrame([], "doc_id long, text_key struct<a: long, b: long>, part string, fails int")
    assert filter_audit.interactions(filter_audit.count_failures(rows, ["part"], 1), "AB").collect() == []


def plain_containment(a: str, b: str, n: int = 5) -> float:
    a, b = ({tuple(t[i : i + n]) for i in range(max(1, len(t) - n + 1))} for t in (a.split(), b.split()))
    return len(a & b) / min(len(a), len(b))


def test_sketches_estimate_containment_and_merge(spark):
    rng = random.Random(6)
    whole = [f"w{rng.randrange(5000)}" for _ in range(20_000)]
    a, b = " ".join(whole), " ".join(whole[3000:5000] + [f"v{i}" for i in range(1000)])
    rows = [(1, a, b, "own"), (2, b, a, "own"), (3, a, a, "own"), (4, None, "", "own"), (5, "", "x", "own"), (6, "two words", "two words", "own"),
            (7, "two words", "other words", "own"), (8, "é" * 500_000, a, "own")]
    df = spark.createDataFrame(rows, "id long, a string, b string, sketch string").select(
        "id", sketches.sketch(F.col("a")).alias("x"), sketches.sketch(F.col("b")).alias("y"), sketches.sketch(F.concat_ws(" ", "a", "b")).alias("z"))
    found = {r.id: r for r in df.select("*", sketches.containment(F.col("x"), F.col("y")).alias("near"), sketches.as_text(F.col("x")).alias("text"),
                                        F.size(F.array_except("z", sketches.merged(F.col("x"), F.col("y")))).alias("across")).collect()}
    assert abs(found[1].near - plain_containment(a, b)) < 0.05 and found[2].near == found[1].near
    assert [found[i].near for i in (3, 4, 5, 6, 7, 8)] == [1, 1, 0, 1, 0, 0]
    assert found[1].across <= 4  # only shingles that span both texts are new in the whole
    assert found[4].text == "" and len(found[6].text) == 8 and found[1].text == found[3].text
    assert sketches.text_sketches([a], WordCache(sketches._hash_words, limit=10))[0].tolist() == found[1].x


def test_dense_regions_need_few_comparisons(spark, monkeypatch):
    """Made-up vectors in tight groups: nearest ones are found though most buckets are left alone."""
    rng = np.random.default_rng(8)
    groups = rng.normal(size=(60, 32))
    vectors = groups[np.arange(3000) % 60] + 0.3 * rng.normal(size=(3000, 32))
    compared, compare = spark.sparkContext.accumulator(0), neighbours._compare

    def counting(k):
        best = compare(k)

        def count(stored, queries):
            compared.add(len(stored) * len(queries))
            return best(stored, queries)

        return count

    monkeypatch.setattr(neighbours, "_compare", counting)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in neighbours.nearest(table, F.col("vec_id") % 100 == 0, functions=4).collect()}
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    best = {(q, int(i)) for q in range(0, 3000, 100) for i in np.argsort(-(units @ units[q]))[1:6]}
    assert len(found) == 150 and len(found & best) >= 0.9 * 150
    assert compared.value < 0.4 * 30 * 3000
