"""Plan shape: no Python evaluation in report plans, unused exports never scanned,
filters and projections pushed into the scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from shopcube.plans import analysis, tables


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_unused_exports_are_not_scanned(spark, sf_small):
    text = plan_text(analysis.number_of_orders_by_status(spark, sf_small))
    assert "order_line_feed" in text
    assert "customer_feed" not in text and "product_feed" not in text
    text = plan_text(analysis.rollup_time(spark, sf_small))
    assert "customer_feed" not in text and "product_feed" not in text
    text = plan_text(analysis.units_by_region_through_orders(spark, sf_small))
    assert "product_feed" not in text


def test_product_dimension_leaves_features_alone(spark, sf_small):
    text = plan_text(analysis.model_of(spark, sf_small).product_dimension)
    assert "Generate" not in text and "features" not in text


def test_cells_with_lines_need_no_cross_join(spark, sf_small):
    from shopcube.operators.cube import cube_query
    text = plan_text(cube_query(analysis.model_of(spark, sf_small), ["orders", "units"],
                                ["product_code", "city", "month"]))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_projection_reaches_scan(spark, sf_small):
    text = plan_text(analysis.number_of_orders_by_status(spark, sf_small))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("quantity" not in s and "variant_code" not in s for s in schemas)


def test_filter_reaches_scan(spark, sf_small):
    from pyspark.sql import functions as F
    from shopcube.operators.normalize import Warehouse
    wh = Warehouse.read(spark, sf_small)
    text = plan_text(wh.order_item.where(F.col("variant_code") == "NP00000000-03"))
    assert "PushedFilters: [IsNotNull(variant_code), EqualTo(variant_code,NP00000000-03)]" in text


def test_summary_cells_are_added_up_once(spark, sf_small):
    plan = analysis.cube_summary(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    by_cell = [line for line in plan.splitlines() if "Aggregate [order_status_code" in line]
    assert len(by_cell) == 1
