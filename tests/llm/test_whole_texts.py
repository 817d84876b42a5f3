"""Nothing is lost to omitted tags, long values or large tables. All pages, credentials and insults are made up."""

from __future__ import annotations

import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerscope.llm import extraction, fertility, secrets, toxicity
from ledgerscope.sources.storage import fresh_path

PARAGRAPH = "The river rose overnight and the lower road was closed until noon, when the water fell again."


@pytest.fixture(scope="module")
def trees():
    return extraction.learn(pages=250)


@pytest.mark.parametrize("head", [
    "<head><title>x</title><style>p {}</style></head><body>", "<head><title>x</title><body>", "<title>x</title>", "<head/>",
    "<head><script>if (a < b) {'</head>'}</script><meta charset=utf-8>"])
@pytest.mark.parametrize("inside", ["", "<svg/>", '<svg class="a" />', "<svg><text>no</text></svg>", "<select>", "<math/>", "</svg>"])
def test_articles_survive_omitted_and_self_closed_tags(trees, head, inside):
    page = f"<html>{head}<nav><a href=/>Home</a></nav><article>{inside}<h1>Flood</h1><p>{PARAGRAPH}</p></article><footer>© us</footer>"
    assert extraction.main_texts([page], trees) == [f"Flood\n\n{PARAGRAPH}"]


def test_the_band_of_a_language_does_not_depend_on_the_table_size(spark):
    def least(n):
        documents = spark.range(n).select(
            F.lit("en").alias("group"), F.lit("latin").alias("script"), F.col("id").alias("text_key"),
            (F.round(F.randn(3) * 20 + 400) / 100).alias("chars_per_token"))  # many documents share their measure
        return fertility.least_chars_per_token(documents).first().least

    assert least(1_000_000) == pytest.approx(least(2_000), rel=0.02)


def test_long_passwords_and_keys_with_headers_are_found():
    password = "x9" * 300
    key = "-----BEGIN RSA PRIVATE KEY-----\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00\n\nQUJD\n-----END RSA PRIVATE KEY-----"
    block = "-----BEGIN PGP PRIVATE KEY BLOCK-----\nComment: made-up\n\nQUJD\n=aa\n-----END PGP PRIVATE KEY BLOCK-----"
    for text, kind in ((f"postgres://me:{password}@host", "url_password"), (key, "private_key"), (block, "private_key")):
        assert (kind, 0, len(text)) in secrets.find_spans(text)
    assert secrets.find_spans("-----BEGIN PRIVATE KEY----- " * 20_000) == []


def test_many_secrets_in_one_text_are_cut_in_seconds(spark):
    text = "é password=abcdefgh1 " * 100_000
    docs = spark.createDataFrame([(1, text), (2, "clean"), (3, None)], "doc_id long, text string")
    path = fresh_path(spark, "ledger")
    secrets.update_ledger(docs, path)
    started = time.monotonic()
    found = {r.doc_id: r.text for r in secrets.redact(docs, path).collect()}
    assert found == {1: "é [assign] " * 100_000, 2: "clean", 3: None}
    assert time.monotonic() - started < 60
    spans = [{"kind": "a", "start": 1, "end": 5}, {"kind": "b", "start": 2, "end": 3}, {"kind": "c", "start": 5, "end": 6}]
    assert secrets.cut_spans("0123456789", spans) == "0[a][c]6789"


def test_long_documents_teach_insults_too(spark):
    rng = random.Random(8)
    usual = ["".join(rng.choices("aeinorst", k=6)) for _ in range(200)]
    rows = [(i, " ".join(rng.choices(usual, k=5_000)) + (" such dunderheads" if i % 2 else "")) for i in range(80)]
    docs = spark.createDataFrame([*rows, (81, None), (82, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(83)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    clean = " ".join(rng.choices(usual, k=5_000))
    toxic, spotless = model.score(np.array([model.worst(clean + " such dunderheads"), model.worst(clean)]))
    assert toxic >= toxicity.CUT > spotless
