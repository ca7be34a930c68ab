"""Dialogues of many turns, on turns made up for the tests."""

from __future__ import annotations

from collections import defaultdict

from shopcube.llm import chat_views


def test_long_dialogues_come_in_bounded_parts(spark, monkeypatch):
    monkeypatch.setattr(chat_views, "PART_TURNS", 10)
    # Made-up turns: without a dialogue id (each text twice), without turn numbers, and numbered with gaps.
    turns = [(None, i % 2, "eve", f"x{i // 4:02}") for i in range(84)]
    turns += [(1, None, "eve", f"y{i:02}") for i in range(35)] + [(2, 500 * i, "eve", f"z{i:02}") for i in range(25)]
    df = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string").repartition(5)
    said = defaultdict(list)
    for r in sorted(chat_views.participant_views(df).collect(), key=lambda r: abs(r["part"])):
        said[r["conv_id"]].append([m["content"] for m in r["messages"]])
    for conversation, sizes in ((None, [10] * 8 + [4]), (1, [10] * 3 + [5]), (2, [10, 10, 5])):
        assert [len(part) for part in said[conversation]] == sizes
        expected = sorted((t[1] or 0, t[3]) for t in turns if t[0] == conversation)
        assert sum(said[conversation], []) == [text for _, text in expected]


def test_each_participant_sees_the_whole_dialogue(spark, monkeypatch):
    monkeypatch.setattr(chat_views, "PART_TURNS", 10)
    turns = [(1, i, "ann" if i < 10 else "bob", f"t{i:02}") for i in range(20)]  # made up: one after the other
    views = chat_views.participant_views(spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string"))
    seen = defaultdict(list)
    for r in views.orderBy("part").collect():
        seen[r["participant"]] += [(m["content"], m["learn"]) for m in r["messages"]]
    assert seen == {who: [(t[3], t[2] == who) for t in turns] for who in ("ann", "bob")}
