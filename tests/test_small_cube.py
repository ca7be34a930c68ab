"""Cube semantics on a small shop: both grains, Unknown, repeated counts, shares."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from builders import EMPTY_ORDER, SMALL_CUSTOMERS, SMALL_LINES, SMALL_PRODUCTS, write_exports
from shopcube.functions.numeric import format_percent
from shopcube.operators.cube import CubeModel, cube_query
from shopcube.operators.normalize import HEADER_COLUMNS, Warehouse
from shopcube.plans import analysis


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    root = write_exports(spark, str(tmp_path_factory.mktemp("small")),
                         product_feed=SMALL_PRODUCTS, customer_feed=SMALL_CUSTOMERS,
                         order_line_feed=SMALL_LINES)
    wh = Warehouse.read(spark, root)
    extra = spark.createDataFrame([EMPTY_ORDER], wh.order_headers.schema)
    wh.__dict__["order_headers"] = wh.order_headers.unionByName(extra.select(*HEADER_COLUMNS))
    return CubeModel(wh)


def cells(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def test_grand_total_counts_order_without_lines(model):
    r = cube_query(model, ["orders", "units", "sales"], []).collect()[0]
    assert (r["orders"], r["units"], r["sales"]) == (4, 7, 90.0)


def test_status_cell_and_filtered_share(model):
    by_status = cells(cube_query(model, ["orders", "units", "sales", "share"],
                                 ["order_status_code"]), "order_status_code")
    r = by_status[(0,)]
    assert (r["orders"], r["units"], r["sales"], r["share"]) == (3, 6, 80.0, 0.75)
    filtered = cube_query(model, ["orders", "units", "sales", "share"], ["order_status_code"],
                          where={"order_status_code": [1]}).collect()
    assert [(r["orders"], r["units"], r["sales"], r["share"]) for r in filtered] == [(1, 1, 10.0, 0.25)]


def test_region_status_shares_and_dense_cell(model):
    got = cells(cube_query(model, ["orders", "units", "sales", "share"],
                           ["region", "order_status_code"]), "region", "order_status_code")
    north = got[("North", 0)]
    assert (north["orders"], north["units"], north["sales"], north["share"]) == (1, 3, 35.0, 0.5)
    south = got[("South", 0)]
    assert (south["orders"], south["units"], south["sales"], south["share"]) == (2, 3, 45.0, 1.0)
    assert ("South", 1) not in got


def test_month_merges_years(model):
    got = cells(cube_query(model, ["orders", "units", "sales"], ["month"]), "month")
    jan = got[("January",)]
    assert (jan["orders"], jan["units"], jan["sales"]) == (2, 4, 45.0)


def test_order_count_repeats_for_each_product_group(model):
    got = cells(cube_query(model, ["orders", "units", "sales"], ["product_group", "is_unknown"]),
                "product_group", "is_unknown")
    assert (got[("Baby", False)]["orders"], got[("Baby", False)]["units"],
            got[("Baby", False)]["sales"]) == (4, 3, 35.0)
    assert (got[("Sale", False)]["orders"], got[("Sale", False)]["units"]) == (4, 1)
    assert (got[("Unknown", True)]["orders"], got[("Unknown", True)]["units"],
            got[("Unknown", True)]["sales"]) == (4, 3, 45.0)


def test_share_of_status_adds_up_to_one_per_year(model):
    got = cube_query(model, ["orders", "share"], ["year", "order_status_code"])
    sums = got.groupBy("year").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r["s"] - 1.0) < 1e-12 for r in sums)


def test_children_add_up_to_parents(model):
    from shopcube.plans.analysis import _rollup_report
    out = _rollup_report(model, ["year", "quarter", "month", "day"], "dimension")
    levels = {lv: out.where(F.col("level") == lv).agg(F.sum("orders")).collect()[0][0]
              for lv in range(5)}
    assert len(set(levels.values())) == 1 and levels[0] == 4


def test_named_attribute_and_calculated_measure(model):
    half = model.with_attribute("half", F.when(F.month("order_create_date") <= 6, "H1").otherwise("H2"))
    got = cells(cube_query(half, ["orders", "sales"], ["half"],
                           calculated={"avg": F.col("sales") / F.col("orders")}), "half")
    assert got[("H1",)]["orders"] == 4 and got[("H1",)]["avg"] == 90.0 / 4


def test_dense_cells_keep_empty_members(model):
    got = cells(cube_query(model, ["orders", "units", "share"], ["region", "order_status_code"],
                           non_empty=False), "region", "order_status_code")
    empty = got[("South", 1)]
    assert (empty["orders"], empty["units"], empty["share"]) == (None, None, 0.0)
    assert len(got) == 4


def test_dimension_build_checks_keys(model, spark, tmp_path):
    from builders import SMALL_CUSTOMERS, SMALL_LINES, SMALL_PRODUCTS, write_exports
    from shopcube.operators.constraints import DimensionKeyError
    from shopcube.operators.cube import build_dimensions
    customer, product, order = build_dimensions(model)
    assert customer.count() == 2 and product.count() == 3
    # Made-up second listing of customer 2 in another city: a duplicate key.
    root = write_exports(spark, str(tmp_path), product_feed=SMALL_PRODUCTS,
                         customer_feed=SMALL_CUSTOMERS + [
                             (2, "M", "Bob", "Ray", SMALL_CUSTOMERS[1][4], "Northton",
                              "Northshire", "North", "UK")],
                         order_line_feed=SMALL_LINES)
    with pytest.raises(DimensionKeyError):
        build_dimensions(CubeModel(Warehouse.read(spark, root)))


def test_product_filter_leaves_order_counts_alone(model):
    r = cube_query(model, ["orders", "units"], ["order_status_code"], where={"product_group": ["no such group"]})
    assert {(x["order_status_code"], x["orders"], x["units"]) for x in r.collect()} == {(0, 3, None), (1, 1, None)}


def test_expression_filter_on_an_attribute_outside_the_cells(model):
    for where in (F.col("order_status_code") == 1, {"order_status_code": [1]}):
        r = cube_query(model, ["orders", "units", "sales"], [], where=where).collect()[0]
        assert (r["orders"], r["units"], r["sales"]) == (1, 1, 10.0)


def test_expression_filter_limits_the_total_of_the_share(model):
    by = ["month", "order_status_code"]
    named = cube_query(model, ["share"], by, where={"month": ["January"]}).collect()
    assert named and sorted(named) == sorted(cube_query(model, ["share"], by, where=F.col("month") == "January").collect())


def test_dense_cells_stay_inside_the_filter(model):
    r = cube_query(model, ["orders"], ["order_status_code"], where={"order_status_code": [1]}, non_empty=False)
    assert [tuple(x) for x in r.collect()] == [(1, 1)]


def test_named_attribute_with_a_time_attribute(model):
    open_orders = model.with_attribute("is_new", F.col("order_status_code") == 0)
    r = cube_query(open_orders, ["orders"], ["is_new", "year"]).groupBy("is_new").agg(F.sum("orders")).collect()
    assert {tuple(x) for x in r} == {(True, 3), (False, 1)}


def test_totals_of_an_empty_shop(spark, tmp_path):
    root = write_exports(spark, str(tmp_path), product_feed=[], customer_feed=[], order_line_feed=[])
    for report in (analysis.rollup_time, analysis.rollup_location, analysis.cube_cells_country_year_status):
        assert [(r["orders"], r["units"]) for r in report(spark, root).collect()] == [(0, None)]


def test_percent_is_rounded_once(spark):
    r = spark.sql("select 100 / 2000001D as tiny, 0.28285D as half").select(format_percent("tiny"), format_percent("half"))
    assert tuple(r.first()) == ("0.00%", "28.29%")
