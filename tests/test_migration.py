"""The migration publishes all nine tables or none and never touches its inputs."""

from __future__ import annotations

import os

from builders import SMALL_CUSTOMERS, SMALL_LINES, SMALL_PRODUCTS, money, write_exports
from shopcube.plans.migration import migrate, published_tables
from shopcube.schemas import TABLE_ORDER


def test_clean_input_publishes_and_dirty_input_keeps_last_version(spark, tmp_path):
    clean_products = [r for r in SMALL_PRODUCTS]
    clean = write_exports(spark, str(tmp_path / "clean"), product_feed=clean_products,
                          customer_feed=SMALL_CUSTOMERS, order_line_feed=SMALL_LINES)
    store = str(tmp_path / "published")
    before = sorted(os.listdir(clean))
    first = {r["table_name"]: r for r in migrate(spark, clean, store).collect()}
    assert set(first) == set(TABLE_ORDER)
    assert all(r["published"] and r["violations"] == 0 for r in first.values())
    assert sorted(os.listdir(clean)) == before
    tables = published_tables(spark, store)
    assert tables["order_item"].count() == len(SMALL_LINES)
    assert tables["customer"].count() == 2

    again = {r["table_name"]: tuple(r) for r in migrate(spark, clean, store).collect()}
    assert again == {k: tuple(v) for k, v in first.items()}

    # Made-up duplicate customer id with another city: the key audit must fail.
    dirty_customers = SMALL_CUSTOMERS + [(1, "F", "Ann", "Lee", SMALL_CUSTOMERS[0][4],
                                          "Southton", "Southshire", "South", "UK")]
    dirty = write_exports(spark, str(tmp_path / "dirty"), product_feed=clean_products,
                          customer_feed=dirty_customers, order_line_feed=SMALL_LINES)
    result = {r["table_name"]: r for r in migrate(spark, dirty, store).collect()}
    assert not any(r["published"] for r in result.values())
    assert result["customer"]["violations"] >= 1
    still = published_tables(spark, store)
    assert still["customer"].count() == 2


def test_guard_failure_builds_nothing(spark, tmp_path):
    products = SMALL_PRODUCTS + [("Baby", None, "V9", "Ghost", "", "", "", "", money(1), "d", "x")]
    root = write_exports(spark, str(tmp_path / "in"), product_feed=products,
                         customer_feed=SMALL_CUSTOMERS, order_line_feed=SMALL_LINES)
    store = str(tmp_path / "published")
    rows = migrate(spark, root, store).collect()
    assert len(rows) == 9 and not any(r["published"] for r in rows)
    assert not os.path.exists(store)
