"""Retried requests, lookups, filters of cube requests, and the stored cube's version."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from builders import SMALL_CUSTOMERS, SMALL_LINES, SMALL_PRODUCTS, money, ts, write_exports
from shopcube.operators.cube import CubeModel, cube_query
from shopcube.operators.normalize import Warehouse
from shopcube.plans import analysis
from shopcube.plans.retry import retry_rejected

N = "OR\\20190501\\01"
T = ts("2019-05-01 09:00:00")


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    """Made up for the test: a line sent before its order, and a copy of it with another quantity."""
    return write_exports(
        spark, str(tmp_path_factory.mktemp("shop")), product_feed=SMALL_PRODUCTS, customer_feed=SMALL_CUSTOMERS,
        order_line_feed=SMALL_LINES, order_requests=[(3, N, T, "1", T), (4, N, T, "1", T)],
        item_requests=[(1, N, N + "\\1", "Baby", "P1", "V1", 2, money(10), T),
                       (2, N, N + "\\1", "Baby", "P1", "V1", 5, money(10), T),
                       (5, N, N + "\\2", "Baby", "P1", "V2", 1, money(15), T)])


def test_a_line_ahead_of_its_order_is_recovered(spark, shop, tmp_path):
    got = {r["seq"]: (r["first_outcome"], r["outcome"]) for r in retry_rejected(spark, shop, str(tmp_path)).collect()}
    assert got == {1: ("unknown_order", "accepted"), 2: ("unknown_order", "duplicate_key"),
                   4: ("duplicate_key", "duplicate_key")}
    totals = spark.read.parquet(f"{tmp_path}/order_totals").collect()
    assert [(r["order_number"], r["total_line_items"], r["saved_total"]) for r in totals] == [(N, 3, money(35))]
    assert spark.read.parquet(f"{tmp_path}/lines").count() == 2
    assert {r["seq"]: r["reason"] for r in spark.read.parquet(f"{tmp_path}/rejected").collect()} == {
        2: "duplicate_key", 4: "duplicate_key"}


def test_filters_mean_the_same_as_mapping_and_as_conditions(spark, shop):
    model = CubeModel(Warehouse.read(spark, shop))
    measures, by = ["orders", "units", "share"], ["year"]
    mapped = cube_query(model, measures, by, {"region": ["North"], "product_group": ["Baby"]}).collect()
    listed = cube_query(model, measures, by, [F.col("region") == "North", F.col("product_group") == "Baby"]).collect()
    assert sorted(mapped) == sorted(listed) and len(mapped) == 2
    with pytest.raises(ValueError, match="separate conditions"):
        cube_query(model, measures, by, (F.col("region") == "North") & (F.col("product_group") == "Baby"))


def test_a_changed_cell_of_the_stored_summary_is_reported(spark, shop):
    summary = analysis.build_cube_summary(spark, shop)
    model = analysis.model_of(spark, shop)
    assert analysis.reconcile_summary(summary, model).where("NOT matches").count() == 0
    stale = summary.withColumn("units", F.when(F.col("region") == "South", F.col("units") + 1).otherwise(F.col("units")))
    assert analysis.reconcile_summary(stale, model).where("NOT matches").count() == 1
