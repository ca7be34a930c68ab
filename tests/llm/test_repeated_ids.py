"""Different texts under one id, made up for the tests."""

from __future__ import annotations

import corpus_pipeline
from shopcube.llm import minhash_dedup, span_dedup


def words(name, count=40):
    return " ".join(f"{name}{i}" for i in range(count))


def test_passages_are_cut_from_their_own_text_only(spark):
    passage = words("p", 25) + ". "
    texts = [(0, passage), (1, "One. Two. Three. " + passage + "End."), (1, "Short."), (1, words("q") + ". " + words("r") + ". " + words("s") + ". " + words("t") + ".")]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    out = {r["text"] for r in span_dedup.remove_repeats(docs).collect()}
    assert out == {passage, "One. Two. Three. End.", texts[2][1], texts[3][1]}


def test_each_text_of_an_id_finds_its_duplicates(spark):
    texts = [(1, words("a")), (2, words("b")), (5, words("a") + " x"), (5, words("b") + " x"), (5, words("c"))]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    out = minhash_dedup.near_duplicates(docs).select("doc_id", "component_id", "kept").collect()
    assert sorted(map(tuple, out)) == [(1, 1, True), (2, 2, True), (5, 1, False), (5, 2, False), (5, 5, True)]
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, left)) == [texts[0], texts[1], texts[4]]
