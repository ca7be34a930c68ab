"""What faults cost, what the stored tables lose, and which rows are loaded."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from builders import O2, O3, SMALL_CUSTOMERS, SMALL_LINES, SMALL_PRODUCTS, money, ts, write_exports
from comparing import assert_same_rows, data_root, duck_rows
from shopcube.operators import references
from shopcube.operators.constraints import check_primary_key
from shopcube.operators.normalize import Warehouse
from shopcube.operators.references import faulty_rows, missing_keys, sort_out
from shopcube.plans import audit, soundness
from shopcube.schemas import TABLE_ORDER
from test_plans import plan_text


@pytest.fixture()
def faulty_shop(spark, tmp_path):
    """Made up for the test: the North's county lies in two regions, so customer 1 and both of its
    orders fall; one line has no value; variant V2 has two prices."""
    customers = [*SMALL_CUSTOMERS, (3, "F", "Cy", "Fox", ts("2017-01-01 00:00:00"), "Easton", "Northshire", "East", "UK")]
    products = [*SMALL_PRODUCTS, (*SMALL_PRODUCTS[2][:8], money(16), *SMALL_PRODUCTS[2][9:])]
    lines = [*SMALL_LINES, (O3 + "\\2", O3, ts("2019-04-02 10:00:00"), 0, "GBP", 2, "Baby", "V1", 1, None)]
    return write_exports(spark, str(tmp_path / "shop"), product_feed=products, customer_feed=customers,
                         order_line_feed=lines)


def test_each_finding_holds_back_all_that_refers_to_it(spark, faulty_shop):
    got = {(r[0], r[1], tuple(r[2])): (r[3], r[4], float(r[5])) for r in soundness.migration_blockers(spark, faulty_shop).collect()}
    assert got == {
        # county -> cities -> customers 1 and 3 -> orders O1 and O2 -> three lines
        ("location_county", "primary_key", ("Northshire",)): (2, 3, 45.0),
        # variant V2 -> its listing under Baby -> one line; the line without a group refers to none
        ("product_detail", "primary_key", ("V2",)): (1, 1, 15.0),
        ("order_item", "column_rules", ("line_item_total", "not_null")): (1, 1, 0.0),
    }


def test_sound_rows_are_loaded_and_the_rest_has_reasons(spark, faulty_shop):
    got = {(r[0], r[1]): r[2] for r in soundness.load_sound_rows(spark, faulty_shop).collect() if r[2]}
    assert {k: n for k, n in got.items() if k[0] in ("location_county", "customer", "order_group", "product_group", "order_item")} == {
        ("location_county", "key"): 2, ("location_county", None): 1,
        ("customer", "parent"): 2, ("customer", None): 1,
        ("order_group", "parent"): 2, ("order_group", None): 1,
        ("product_group", "parent"): 1, ("product_group", None): 2,
        ("order_item", "parent"): 3, ("order_item", "column"): 1, ("order_item", None): 1,
    }


def test_rows_are_counted_while_they_are_written(spark, faulty_shop, tmp_path):
    counts = soundness.load_sound_tables(Warehouse.read(spark, faulty_shop), str(tmp_path / "load"))
    assert "Scan parquet" not in plan_text(counts)
    stored = [(name, None, spark.read.parquet(f"{tmp_path}/load/v=1/{name}").count()) for name in TABLE_ORDER]
    for name in TABLE_ORDER:
        stored += [(name, *r) for r in spark.read.parquet(f"{tmp_path}/load/v=1/quarantine/{name}").groupBy("reason").count().collect()]
    assert_same_rows([tuple(r) for r in counts.collect()], stored)


def test_empty_exports_load_nine_empty_tables(spark, tmp_path):
    shop = write_exports(spark, str(tmp_path / "shop"))
    assert [tuple(r) for r in soundness.load_sound_rows(spark, shop).collect()] == [(name, None, 0) for name in TABLE_ORDER]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_findings_are_those_of_the_audit_and_rows_add_up(spark, folder):
    root = f"{data_root()}/{folder}"
    found = soundness.migration_blockers(spark, root).groupBy("table_name", "check_name").count()
    audited = audit.constraint_audit(spark, root).where("findings > 0")
    assert_same_rows([tuple(r) for r in found.collect()], [tuple(r) for r in audited.collect()])
    tables = Warehouse.read(spark, root).tables()
    rows = soundness.load_sound_rows(spark, root).groupBy("table_name").sum("rows")
    assert {r[0]: r[1] for r in rows.collect()} == {n: tables[n].count() for n in TABLE_ORDER}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_roundtrip_matches_sql(spark, folder):
    root = f"{data_root()}/{folder}"
    got = soundness.migration_roundtrip(spark, root)
    assert_same_rows([tuple(r) for r in got.collect()], duck_rows(root, soundness.ROWS_LOST_AND_INVENTED))


def test_one_lost_and_one_invented_row_are_both_reported(spark, tmp_path):
    shop = write_exports(spark, str(tmp_path / "shop"), product_feed=SMALL_PRODUCTS,
                         customer_feed=SMALL_CUSTOMERS, order_line_feed=SMALL_LINES)
    warehouse = Warehouse.read(spark, shop)
    tables = warehouse.tables()
    assert all(r["lossless"] for r in soundness.check_roundtrip(warehouse, tables).collect())
    line = tables["order_item"].where(F.col("order_item_number") == O2 + "\\1")  # made up: its quantity changes
    tables["order_item"] = tables["order_item"].exceptAll(line).union(
        line.selectExpr("order_item_number", "order_number", "product_group", "variant_code", "99", "line_item_total"))
    got = soundness.check_roundtrip(warehouse, tables).where("NOT lossless").collect()
    assert [tuple(r) for r in got] == [("order_line_feed", 4, 4, 1, 1, False)]


def test_rows_are_not_moved_to_meet_few_faulty_keys(spark, faulty_shop, tmp_path):
    tables = soundness.store_tables(Warehouse.read(spark, faulty_shop), str(tmp_path / "tables"))
    assert "Arguments: hashpartitioning" not in plan_text(faulty_rows(tables, "order_item"))


def test_rows_are_read_once_for_all_checks(spark, faulty_shop, tmp_path):
    tables = soundness.store_tables(Warehouse.read(spark, faulty_shop), str(tmp_path / "tables"))
    tree = plan_text(faulty_rows(tables, "order_item")).split("\n\n")[0]
    assert tree.count("Scan parquet") == 4  # the lines, and the faulty keys of one primary key and two references


def test_missing_and_repeated_numbers_are_each_found(spark, tmp_path):
    # Made up for the test: a line without a number, one without an order, and two that share a number.
    rest = SMALL_LINES[0][2:]
    lines = [(None, O2, *rest), (O2 + "\\1", None, *rest), (O3 + "\\1", O3, *rest), (O3 + "\\1", O3, *SMALL_LINES[1][2:])]
    shop = write_exports(spark, str(tmp_path / "shop"), product_feed=SMALL_PRODUCTS, customer_feed=SMALL_CUSTOMERS, order_line_feed=lines)
    tables = soundness.store_tables(Warehouse.read(spark, shop), str(tmp_path / "tables"))
    found = [(r["check_name"], *r["finding"]) for r in faulty_rows(tables, "order_item").collect()]
    assert sorted(found, key=str) == sorted([
        ("primary_key", None), ("column_rules", "order_item_number", "not_null"), ("item_number", None, O2),
        ("column_rules", "order_number", "not_null"), ("item_number", O2 + "\\1", None),
        ("primary_key", O3 + "\\1"), ("primary_key", O3 + "\\1")], key=str)


def test_references_are_reduced_to_their_keys_before_they_are_moved(spark, monkeypatch):
    # Made up for the test: a common key, one without a parent, incomplete ones, and a parent without children.
    child = spark.createDataFrame([("a", 1)] * 3 + [("b", 1), ("b", 1), ("b", None), (None, None)], "g string, v int")
    parents = spark.createDataFrame([("a", 1), ("a", 1), ("c", 2), ("b", None)], "g string, v int")
    monkeypatch.setattr(references, "saved", lambda df, label: df)
    found = missing_keys(child, parents, ("g", "v"))
    tree = plan_text(found).split("\n\n")[0]
    assert "Join" not in tree and tree.count("Exchange") == 1 and "HashAggregate" in tree[tree.index("Exchange"):]
    assert [tuple(r) for r in found.collect()] == [("b", 1)]


def test_sorting_lines_out_moves_them_once(spark, faulty_shop, tmp_path):
    tables = soundness.store_tables(Warehouse.read(spark, faulty_shop), str(tmp_path / "tables"))
    assert plan_text(sort_out(tables, "order_item", tables)).count("Arguments: hashpartitioning") == 1


def test_keys_are_counted_only_after_they_are_dealt_out(spark):
    # Keys made up for the test.
    found = check_primary_key(spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4)], "k string, v int"), ["k"])
    tree = plan_text(found).split("\n\n")[0]
    assert "HashAggregate" in tree and "HashAggregate" not in tree[tree.index("Exchange"):]
    assert {(r[0][0], r[1]) for r in found.collect()} == {("a", 2), (None, 1)}
