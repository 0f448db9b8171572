"""Pipeline stages and corpus jobs on tables made up of odd rows, on empty ones and with clashing column names."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from logweave.llm import (decontamination, language_id, language_model, mixing, nearest, order_minhash, simhash, token_totals,
                          toxicity, url_rules, vector_codes, warc, whitening)

# Names that the operators use for columns of their own.
CLASHING = ["score", "lang_pred", "lang_score", "toxicity", "passages", "place", "items", "n_hit", "fingerprint",
            "component_id", "row", "order", "part", "chars", "block", "share", "cycle", "slots", "batch", "word", "n"]

JOBS = [mixing.mixed_documents, language_model.document_scores, warc.archived_pages, decontamination.benchmark_contamination,
        token_totals.document_token_totals, nearest.nearest_embeddings, language_id.document_languages,
        url_rules.page_verdicts, simhash.near_duplicates, toxicity.document_toxicity,
        vector_codes.embedding_codes, order_minhash.document_fingerprints, whitening.whitened_embeddings]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Corpus tables with NULLs in every column, repeated rows, an empty and a very long text."""
    root = str(tmp_path_factory.mktemp("odd-corpus"))
    prose = "the quick brown fox jumps over a lazy dog while other animals watch"
    docs = [(i, f"{prose} {i} and number {i * 7} runs home", "en", "web", 60) for i in range(20)]
    docs += [docs[3], docs[3], (30, None, None, None, None), (31, "", "en", "web", 0), (32, "long text " * 60_000, "en", "web", 600_000),
             (None, prose, "en", "web", 60), (None, None, None, None, None), (33, "123 !?", "en", "books", 6)]
    tables = {
        "documents": (docs, "doc_id long, text string, lang string, source string, n_chars long"),
        "benchmark": ([(1, "an item that no document holds anywhere in its whole long text"), (2, None), (None, "x"), (3, "")], "item_id long, text string"),
        "labels": ([(i, 1, int(i == 3)) for i in range(20)] + [(30, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int"),
        "pages": ([(1, "http://a.org/x", "<p>hi</p>"), (1, "http://a.org/x", "<p>hi</p>"), (2, None, None), (None, "u", "")], "page_id long, url string, html string"),
        "embeddings": ([(0, [0.5, 1.0], 3), (1, [0.5, None], 3), (2, None, 3), (3, [float("nan"), 1.0], 3), (50, [0.25, 0.5], None),
                        (None, [1.0, 1.0], None)], "vec_id long, embedding array<float>, label int")}
    for name, (rows, schema) in tables.items():
        table = spark.createDataFrame(rows, schema)
        table.withColumns({c: F.lit("clash") for c in CLASHING}).write.parquet(os.path.join(root, f"odd/{name}.parquet"))
        table.limit(0).write.parquet(os.path.join(root, f"empty/{name}.parquet"))
    return root


def test_stages_keep_columns_and_sound_rows(spark, folder):
    root = f"{folder}/odd"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    gone = {"language identification": {30, 31, 33}, "near-duplicates": {31, 33}}
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, root)
        assert kept.columns[:len(docs.columns)] == docs.columns
        ids = {r.doc_id for r in kept.select("doc_id").collect()}
        if name == "near-duplicates":
            # Texts without words are copies of each other, like the row that is there three times.
            assert ids >= {30, 32, 33} and 31 not in ids and kept.where("doc_id = 3").count() <= 1
        else:
            assert ids == {r.doc_id for r in docs.collect()} - gone.get(name, set()), name
        assert kept.where("score != 'clash' or n != 'clash'").count() == 0


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_jobs_take_odd_and_empty_tables(spark, folder, job):
    odd, empty = job(spark, f"{folder}/odd"), job(spark, f"{folder}/empty")
    assert empty.count() == 0 and empty.dtypes[:5] == odd.dtypes[:5]
    key = odd.columns[0]
    rows = odd.count()
    if key in ("doc_id", "page_id"):
        table = {"doc_id": "documents", "page_id": "pages"}[key]
        assert rows == spark.read.parquet(f"{folder}/odd/{table}.parquet").count()
    elif key == "vec_id":
        assert {r.vec_id for r in odd.collect()} == {0, 50, None}
    elif job is nearest.nearest_embeddings:
        assert sorted(map(tuple, odd.collect())) == [(0, 1, 50, 128 * 64 + 256 * 128), (50, 1, 0, 128 * 64 + 256 * 128)]
    else:
        assert odd.agg(F.sum("documents")).first()[0] > 0


def test_pipeline_of_empty_tables(spark, folder):
    assert corpus_pipeline.run(spark, f"{folder}/empty").count() == 0
