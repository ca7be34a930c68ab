"""Large tables are dealt out once when their rows are compared."""

from __future__ import annotations

from builders import money
from shopcube.operators.normalize import LINE_COLUMNS, order_item
from shopcube.plans.soundness import compare_rows
from shopcube.schemas import ORDER_LINE_FEED
from test_plans import plan_text


def test_both_sides_of_a_comparison_are_shuffled_once(spark):
    # Rows made up for the test: a repeated one, one with nulls, and one that only one side has.
    given = spark.createDataFrame([(1, "a"), (1, "a"), (None, None), (2, "lost")], "id int, name string")
    held = spark.createDataFrame([("a", 1), (None, None), (None, None), ("new", 3), ("new", 4)], "name string, id int")
    found = compare_rows("things", given, held)
    assert tuple(found.first()) == ("things", 3, 4, 1, 2, False)
    assert tuple(compare_rows("none", given.limit(0), held.limit(0)).first()) == ("none", 0, 0, 0, 0, True)
    assert plan_text(found).count("Arguments: hashpartitioning") == 1


def test_order_lines_are_not_held_in_memory_where_they_are_read(spark):
    # Lines made up for the test.
    line = ("O1-1", "O1", None, 0, "GBP", 1, "Baby", None, 1, money(10))
    items = order_item(spark.createDataFrame([line, line, ("O1-2", *line[1:])], ORDER_LINE_FEED))
    tree = plan_text(items).split("\n\n")[0]
    assert "HashAggregate" in tree and "HashAggregate" not in tree[tree.index("Exchange"):]
    assert items.columns == list(LINE_COLUMNS) and sorted(r[0] for r in items.collect()) == ["O1-1", "O1-2"]


def test_lines_are_not_moved_again_to_meet_their_order(spark):
    # Made up for the test.
    line = ("O1-1", "O1", None, 0, "GBP", 1, "Baby", None, 1, money(10))
    items = order_item(spark.createDataFrame([line, line], ORDER_LINE_FEED))
    per_order = items.groupBy("order_number").count()
    assert plan_text(per_order).count("Arguments: hashpartitioning") == 1
    assert [tuple(r) for r in per_order.collect()] == [("O1", 1)]
