"""Passages pasted into running text, made up for the tests."""

from __future__ import annotations

from shopcube.llm import span_dedup


def words(name, count):
    return " ".join(f"{name}{i}" for i in range(count))


def test_passages_without_stops_are_found_in_running_text(spark):
    passage = words("p", 80)
    texts = [f"{words('a', 30)} {passage} {words('b', 30)}", f"{words('c', 33)} {passage} {words('d', 21)}", "round " * 100, "no " * 10 + words("e", 30)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    out = [r["text"] for r in span_dedup.remove_repeats(docs).orderBy("doc_id").collect()]
    assert out[0] == texts[0] and out[3] == texts[3]
    left = out[1].split()
    assert [w for w in left if w[0] != "p"] == (words("c", 33) + " " + words("d", 21)).split()
    assert sum(w[0] == "p" for w in left) < 40
    assert 20 <= out[2].count("round") < 25
