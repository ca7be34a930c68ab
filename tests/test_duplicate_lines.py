"""Order lines that an export repeats exactly."""

from __future__ import annotations

from builders import money, ts
from shopcube.operators.quality import duplicate_order_lines
from shopcube.schemas import ORDER_LINE_FEED
from test_plans import plan_text


def test_repeated_lines_are_found_without_grouping_all_lines_in_full(spark):
    # Lines made up for the test: one three times, one with nulls twice, and two that differ in one value only.
    line = ("O1-1", "O1", ts("2020-01-01"), 0, "GBP", 1, "Baby", "V1", 1, money(10))
    empty = ("O2-1", "O2", None, None, None, None, None, None, None, None)
    lines = spark.createDataFrame([line] * 3 + [empty] * 2 + [("O3-1", "O3", *line[2:]), ("O3-1", "O3", *line[2:9], money(11))], ORDER_LINE_FEED)
    found = duplicate_order_lines(lines)
    assert sorted((r["order_number"], r["copies"]) for r in found.collect()) == [("O1", 3), ("O2", 2)]
    assert "getbit" in plan_text(found)
