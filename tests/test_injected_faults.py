"""Every injected fault is reported by its check, and clean rows pass."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from builders import SMALL_CUSTOMERS, SMALL_LINES, SMALL_PRODUCTS, money, ts, write_exports
from shopcube.plans import audit, catalogue, tables

T = ts("2019-04-02 10:00:00")
# Made-up faulty rows added to the small shop.
BAD_PRODUCTS = SMALL_PRODUCTS + [
    ("Baby", None, "V9", "Ghost", "", "", "", "", money(1), "d", "x"),      # NULL code
    ("Baby", "P1", "V2", "Vest", "B", "2", None, "XL ", money(16), "A vest", "95% cotton|Machine wash"),
]
BAD_CUSTOMERS = SMALL_CUSTOMERS + [
    (3, None, "Cy", "Lo", ts("2017-03-01 00:00:00"), "Northton", "Eastshire", "North", "UK"),
    (4, "F", "Di", "Mo", ts("2017-03-01 00:00:00"), "C" * 33, "Lostshire", "Nowhere", "UK"),
]
BAD_LINES = SMALL_LINES + [
    ("OR\\20190402\\09\\1", "OR\\20190402\\09", T, 0, "GBP", 77, "Baby", "V1", 1, money(10)),
    ("OR\\20190402\\08\\1", "OR\\20190402\\08", T, 0, "GBP", 1, "Toys", "V1", 1, money(10)),
    ("OR\\20190402\\1\\1", "OR\\20190402\\1", T, 0, "GBP", 1, "Baby", "V1", 1, money(10)),
    ("XX\\20190402\\01\\1", "XX\\20190402\\01", T, 0, "GBP", 1, "Baby", "V1", 1, money(10)),
    ("OR\\20190402-01\\1", "OR\\20190402-01", T, 0, "GBP", 1, "Baby", "V1", 1, money(10)),
    ("or\\20190402\\07\\1", "or\\20190402\\07", T, 0, "GBP", 1, "Baby", "V1", 1, money(10)),
    ("xxOR\\abcdef\\zz\\1", "xxOR\\abcdef\\zz", T, 0, "GBP", 1, "Baby", "V1", 1, money(10)),
    ("OR\\20190402\\02\\1", "OR\\20190402\\06", T, 0, "GBP", 1, "Baby", "V1", 1, money(10)),
    SMALL_LINES[0],                                                          # exact repeat
]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    return write_exports(spark, str(tmp_path_factory.mktemp("faults")),
                         product_feed=BAD_PRODUCTS, customer_feed=BAD_CUSTOMERS,
                         order_line_feed=BAD_LINES)


def test_null_product_code_fails_guard(spark, root):
    r = catalogue.feature_row_count_guard(spark, root).collect()[0]
    assert not r["passed"] and r["input_rows"] == r["output_rows"] + 1


def test_conflicts_break_keys_and_dependencies(spark, root):
    pk = {(r["table_name"], tuple(r["key_parts"])) for r in audit.check_primary_keys(spark, root).collect()}
    assert ("location_city", ("Northton",)) in pk
    assert ("product_detail", ("V2",)) in pk
    deps = {(r["dependency"], r["lhs_value"]) for r in audit.check_dependencies(spark, root).collect()}
    assert ("customer_feed.city->county", "Northton") in deps
    assert ("product_feed.variant_code->product_code,price", "V2") in deps


def test_dangling_references(spark, root):
    fk = {(r["reference"], tuple(r["key_parts"])) for r in audit.check_foreign_keys(spark, root).collect()}
    assert ("order_group.customer_city_id", ("77",)) in fk
    assert ("order_item.product_group,variant_code", ("Toys", "V1")) in fk
    assert not any(ref == "order_item.product_group,variant_code" and None in key for ref, key in fk)


def test_column_rules(spark, root):
    rules = {(r["table_name"], r["column_name"], r["rule"]) for r in audit.check_column_rules(spark, root).collect()}
    assert ("customer", "gender", "not_null") in rules
    assert ("location_city", "city", "max_length") in rules


def test_order_number_format(spark, root):
    failing = {r["order_number"] for r in audit.check_order_numbers(spark, root).collect()}
    assert {"OR\\20190402\\1", "XX\\20190402\\01", "OR\\20190402-01"} <= failing
    assert not failing & {"or\\20190402\\07", "xxOR\\abcdef\\zz", "OR\\20180105\\01"}


def test_item_number_contains_order(spark, root):
    failing = {(r["order_item_number"], r["order_number"])
               for r in audit.check_item_numbers(spark, root).collect()}
    assert failing == {("OR\\20190402\\02\\1", "OR\\20190402\\06")}


def test_missing_county_stops_dimension(spark, tmp_path):
    from shopcube.operators.constraints import DimensionKeyError, require_clean_dimension_keys
    from shopcube.operators.normalize import Warehouse
    # Made-up customer whose city has no county.
    customers = SMALL_CUSTOMERS + [
        (5, "F", "Ed", "No", ts("2017-03-01 00:00:00"), "Lonely", None, "North", "UK")]
    root = write_exports(spark, str(tmp_path), product_feed=SMALL_PRODUCTS,
                         customer_feed=customers, order_line_feed=SMALL_LINES)
    found = {(r["dimension"], r["problem"], tuple(r["key_parts"]))
             for r in audit.check_dimension_keys(spark, root).collect()}
    assert ("customer", "missing_parent", (None,)) in found
    with pytest.raises(DimensionKeyError):
        require_clean_dimension_keys(Warehouse.read(spark, root).tables())
    clean = write_exports(spark, str(tmp_path / "clean"), product_feed=SMALL_PRODUCTS,
                          customer_feed=SMALL_CUSTOMERS, order_line_feed=SMALL_LINES)
    assert audit.check_dimension_keys(spark, clean).count() == 0
    require_clean_dimension_keys(Warehouse.read(spark, clean).tables())


def test_repeated_line_stored_once_counted_twice(spark, root):
    items = tables.order_item_table(spark, root).where(
        F.col("order_item_number") == SMALL_LINES[0][0]).count()
    assert items == 1
    header = tables.order_group_table(spark, root).where(
        F.col("order_number") == SMALL_LINES[0][1]).collect()[0]
    assert header["total_line_items"] == 2 + 2 + 1
    dups = audit.duplicate_order_lines(spark, root).collect()
    assert [(r["order_item_number"], r["copies"]) for r in dups] == [(SMALL_LINES[0][0], 2)]


def test_audit_counts_every_check(spark, root):
    rows = {(r["table_name"], r["check_name"]): r["findings"]
            for r in audit.constraint_audit(spark, root).collect()}
    assert rows[("location_city", "primary_key")] == 1
    assert rows[("order_group", "order_number")] == 3
    assert rows[("order_item", "item_number")] == 1
    assert rows[("location_region", "primary_key")] == 0
    assert len(rows) == 9 + 9 + 7 + 2


def test_quarantine_gives_one_reason(spark, root):
    got = {r["order_item_number"]: r["reason"] for r in audit.quarantine_order_lines(spark, root).collect()}
    assert got["OR\\20190402\\09\\1"] == "unknown_customer"
    assert got["OR\\20190402\\08\\1"] == "unknown_group_variant"
    assert got["XX\\20190402\\01\\1"] == "bad_order_number"
    assert got["OR\\20190402\\02\\1"] == "bad_item_number"
    assert got[SMALL_LINES[0][0]] is None
