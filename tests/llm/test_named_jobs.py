"""Every named corpus job and the pipeline over small tables with odd rows, and over empty ones. All text is made up."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from ledgerscope.llm import jobs

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, score string"  # the last name clashes on purpose
TABLES = {
    "documents": DOCUMENTS, "labels": "doc_id long, quality int, toxic int", "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string, html string",
}
OF_DOCUMENTS = [jobs.near_duplicate_components, jobs.quality_scores, jobs.toxicity_scores, jobs.secret_findings, jobs.tokeniser_fertility,
                jobs.encoded_documents, jobs.source_mix]


def odd_rows():
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(2, 9))) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.randint(60, 120))).capitalize() + "." for _ in range(60)]
    texts += [t + " ### $$$ " * 20 for t in texts[:20]]
    texts += [texts[0], texts[0], None, "", " \n", "x" * 100_000, " ".join(rng.choices(words, k=60_000)), "password=hunter2hunter2 " + texts[1]]
    documents = [(i, t, rng.choice(["en", None]), rng.choice(["a", "b", "", None]), None, "own") for i, t in enumerate(texts)]
    documents += documents[:3]  # repeated rows
    vectors = [(i, [rng.gauss(0, 1) for _ in range(8)], i % 3) for i in range(120)] + [(200, None, 1), (201, [0.0] * 8, 1), (202, [None] * 8, None)]
    return {
        "documents": documents, "labels": [(i, int(not 60 <= i < 80), int(i % 9 == 0)) for i in range(82)] + [(81, None, None)],
        "embeddings": vectors, "pages": [(1, "u", f"<article><p>{texts[2]}</p></article>"), (2, None, None), (3, "u", ""), (3, "u", "")],
    }


@pytest.fixture(scope="module", params=["odd", "empty"])
def root(request, spark, tmp_path_factory):
    folder, rows = str(tmp_path_factory.mktemp(request.param)), odd_rows()
    for name, schema in TABLES.items():
        spark.createDataFrame(rows[name] if request.param == "odd" else [], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", OF_DOCUMENTS, ids=lambda job: job.__name__)
def test_every_document_has_a_row(spark, root, job):
    if job in (jobs.tokeniser_fertility, jobs.encoded_documents) and "TOKENIZER_DIR" not in os.environ:
        pytest.skip("no vocabulary")
    want = sorted(r.doc_id for r in spark.read.parquet(f"{root}/documents.parquet").collect())
    found = job(spark, root).collect()
    assert sorted(r.doc_id for r in found) == want
    if job is jobs.encoded_documents:
        assert all(r.lossless for r in found)


def test_pages_and_vectors(spark, root):
    pages = spark.read.parquet(f"{root}/pages.parquet").count()
    assert jobs.main_texts(spark, root).count() == pages
    queries = {r.query_id for r in jobs.nearest_vectors(spark, root).collect()}
    assert queries == ({0, 50, 100} if pages else set())


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no vocabulary")
def test_the_pipeline_keeps_clean_documents_once(spark, root):
    found = [r.doc_id for r in corpus_pipeline.run(spark, root).select("doc_id").collect()]
    if spark.read.parquet(f"{root}/documents.parquet").isEmpty():
        assert found == []
    else:
        assert 0 < len(set(found)) and len({0, 80, 81} & set(found)) <= 1  # copies of one text
