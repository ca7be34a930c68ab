"""Repair of dialogues, and the tree of their beginnings.  All dialogues are made up for the tests."""

from __future__ import annotations

from itertools import product

import pytest

from shopcube.llm.dialogue_repair import COSTS, FOLLOWS, SOUND_ENDS, START, STRETCH, edits_of, repair, repair_dialogues
from shopcube.llm.prefix_tree import count_min, prefix_tree, _cells

TURNS = "conv_id bigint, turn int, role string, text string, edit string"


def every_repair(turns: str, role: int = START, inserts: int = 2):
    """Cost and edits of every way to repair a short dialogue."""
    if not turns and role in SOUND_ENDS:
        yield 0, ""
    options = [("I", r, turns, inserts - 1) for r in "ua" if inserts]
    if turns:
        options.append(("D", None, turns[1:], inserts))
        if not turns[0].isupper():
            own = dict(zip("1234", "suax")).get(turns[0], turns[0])
            options += [("K", own, turns[1:], inserts), ("R", "u", turns[1:], inserts), ("R", "a", turns[1:], inserts)]
    for edit, initial, rest, left in options:
        after = role if initial is None else FOLLOWS.get((role, initial))
        if after is not None:
            extra = 3 if edit in "KR" and turns[0].isdigit() else 0
            for cost, edits in every_repair(rest, after, left):
                yield cost + COSTS[edit] + extra, edit + edits


def test_repair_is_the_lightest_of_all():
    for n in range(4):
        for turns in map("".join, product("suax23AS", repeat=n)):
            assert repair(turns) == min(every_repair(turns)), turns


def test_long_dialogues_are_parsed_in_stretches():
    turns = "s" + "ua" * STRETCH + "a" + "ua" * STRETCH
    assert repair(turns) == (3, "K" * (2 * STRETCH + 1) + "I" + "K" * (2 * STRETCH + 1))
    assert sum(cost for *_, cost, _ in edits_of(turns)) == 3


def test_odd_rows(spark):
    rows = [(1, 2, "assistant", "Yes.", "x"), (1, None, "user", "Well?", "x"), (1, 3, None, None, "x"),
            (2, 0, "user", "Hi", "x"), (2, 0, "user", "Hi", "x"), (None, 0, "user", "Lost.", "x")]
    got = repair_dialogues(spark.createDataFrame(rows, TURNS)).orderBy("conv_id", "place").collect()
    assert [(r["conv_id"], r["edit"], r["role"], r["text"], r["fault"]) for r in got] == [
        (1, "K", "user", "Well?", None), (1, "K", "assistant", "Yes.", None), (1, "D", "", "", "blank"),
        (2, "D", "user", "Hi", "truncated"), (2, "D", "user", "Hi", "duplicate")]
    assert sum(r["cost"] for r in got) == 12
    assert repair_dialogues(spark.createDataFrame([], TURNS)).count() == 0


def test_tree_of_beginnings(spark):
    rows = [(5, 1, "user", "a b", ""), (5, 2, "assistant", "c", ""), (3, 1, "user", "a b", ""), (3, None, "user", "z", ""),
            (4, 1, "user", "a b", ""), (4, 2, "assistant", "d", ""), (6, 7, "user", "a b", ""), (None, 1, "user", "a b", "")]
    turns = spark.createDataFrame(rows, TURNS)
    ids = spark.createDataFrame([(i,) for i in (3, 4, 5, 6, 9, 9, None)], "conv_id bigint")
    got = {tuple(r)[:7] for r in prefix_tree(turns, ids).collect()}
    assert got == {(3, 0, None, 5, 2, 3, 4), (3, 1, 3, 1, 1, 1, 0), (3, 2, 3, 1, 0, 1, 0),
                   (4, 1, 3, 3, 2, 2, 4), (4, 2, 4, 1, 0, 1, 0), (5, 2, 4, 1, 0, 1, 0)}
    assert prefix_tree(turns.limit(0), ids.limit(0)).count() == 0


@pytest.mark.parametrize("width", [8, 4096])
def test_sketch_never_counts_too_low(spark, width):
    nodes = [bytes([i % 50]) * 15 + bytes([i % 7]) for i in range(60)]
    sketch = count_min(spark.createDataFrame([(n,) for n in nodes], "node binary").repartition(3), width)
    import pyarrow as pa
    estimates = sketch[_cells(pa.array(nodes), width)].min(axis=1)
    assert all(e >= min(nodes.count(n), 2) for e, n in zip(estimates, nodes))
