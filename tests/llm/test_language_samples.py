"""Samples from which languages are learned, on rows made up for the tests."""

from __future__ import annotations

from shopcube.llm import language_id


def test_rare_languages_and_copied_texts_are_learned(spark):
    texts = [("the cat and the dog went over there", "en")] * 3000 + [("le chat et le chien sont là", "fr"), ("der Hund und die Katze", "de")]
    docs = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "doc_id bigint, text string, lang string")
    assert set(language_id.fit_languages(docs, most_texts=100)) == {"en", "fr", "de"}
