"""The stages of the corpus pipeline on rows made up for the test."""

from __future__ import annotations

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline", exc_type=ModuleNotFoundError)

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint, target int, score double, text_hash string, removed int"


def corpus(spark):
    words = " ".join(f"word{i} and" for i in range(60))
    rows = [(1, words, "en", "a", 0), (2, words + " more", "en", "a", 0), (3, "12345", "en", "b", 0), (4, None, None, None, None),
            (5, "other words altogether. " + " ".join(f"w{i}x" for i in range(40)) + ". The end.", None, None, 0)]
    return spark.createDataFrame([(*r, 7, 0.5, "h", 9) for r in rows], COLUMNS)


def test_filtering_stages_keep_all_columns(spark):
    docs = corpus(spark)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == corpus(spark).columns, name
        assert {tuple(r)[5:] for r in docs.collect()} == {(7, 0.5, "h", 9)}, name
        kept = {r["doc_id"] for r in docs.collect()}
        assert kept == {"identify languages": {1, 2, 5}, "mix sources": kept & {1, 5} or None}.get(name, {1, 5}), name
    assert {r["doc_id"] for r in corpus_pipeline.identify_languages(spark, corpus(spark), "").collect()} == {1, 2, 5}


def test_run_ends_with_tokens(spark, tmp_path):
    corpus(spark).write.parquet(str(tmp_path / "documents.parquet"))
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert got and {r["doc_id"] for r in got} <= {1, 5} and all(r["decodes"] and r["n_tokens"] == len(r["ids"]) > 0 for r in got)
