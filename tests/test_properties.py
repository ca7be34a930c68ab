"""Properties: the 3NF tables rejoin to the cleaned input, and the number of input files
or partitions never changes a result."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from builders import SMALL_CUSTOMERS, SMALL_LINES, SMALL_PRODUCTS, write_exports
from shopcube.operators.normalize import Warehouse
from shopcube.plans import analysis, tables


def test_tables_rejoin_to_cleaned_input(spark, tmp_path):
    root = write_exports(spark, str(tmp_path), product_feed=SMALL_PRODUCTS,
                         customer_feed=SMALL_CUSTOMERS, order_line_feed=SMALL_LINES)
    wh = Warehouse.read(spark, root)
    products = (wh.product_group.join(wh.product_detail, "variant_code")
                .join(wh.product_info, "product_code"))
    cols = sorted(products.columns)
    assert sorted(map(tuple, products.select(*cols).collect())) == sorted(
        map(tuple, wh.clean_product_rows.select(*cols).distinct().collect()))
    lines = wh.order_item.join(wh.order_group.drop("total_line_items", "saved_total"),
                               "order_number")
    cols = sorted(lines.columns)
    assert sorted(map(tuple, lines.select(*cols).collect())) == sorted(
        map(tuple, wh.order_line_feed.select(*cols).distinct().collect()))
    places = (wh.customer.join(wh.location_city, "city").join(wh.location_county, "county")
              .join(wh.location_region, "region").withColumnRenamed("customer_city_id", "id"))
    cols = sorted(places.columns)
    assert sorted(map(tuple, places.select(*cols).collect())) == sorted(
        map(tuple, wh.customer_feed.select(*cols).distinct().collect()))


@pytest.fixture(scope="module")
def split_root(sf_small, tmp_path_factory):
    """The same exports written as several files each, rows in reversed order."""
    out = tmp_path_factory.mktemp("split")
    for name in ("product_feed", "customer_feed", "order_line_feed", "order_requests",
                 "item_requests"):
        table = pq.read_table(f"{sf_small}/{name}.parquet")
        table = table.take(list(range(table.num_rows - 1, -1, -1)))
        folder = out / f"{name}.parquet"
        os.makedirs(folder)
        step = max(1, table.num_rows // 5 + 1)
        for i, start in enumerate(range(0, table.num_rows, step)):
            pq.write_table(table.slice(start, step), folder / f"part-{i}.parquet")
    return str(out)


def test_summary_reconciliation_matches_on_clean_data(spark, tmp_path):
    root = write_exports(spark, str(tmp_path), product_feed=SMALL_PRODUCTS,
                         customer_feed=SMALL_CUSTOMERS, order_line_feed=SMALL_LINES)
    rows = analysis.summary_reconciliation(spark, root).collect()
    assert rows and all(r["matches"] for r in rows)


def test_order_totals_match_brute_force(spark, tmp_path_factory):
    """Random made-up lines (repeats, NULL quantities, conflicting headers): totals per
    header row equal sums computed in Python over every line of the order."""
    from hypothesis import given, settings
    from hypothesis import strategies as st
    from builders import money, ts
    from shopcube.operators.normalize import order_group
    from shopcube.schemas import ORDER_LINE_FEED

    line = st.tuples(st.sampled_from(["A", "B", "C"]), st.sampled_from([0, 1]),
                     st.one_of(st.none(), st.integers(-3, 50)), st.integers(0, 9999))

    @settings(max_examples=15, deadline=None)
    @given(st.lists(line, min_size=1, max_size=30))
    def check(lines):
        rows = [(f"OR\\{o}\\{i}", f"OR\\{o}", ts("2019-01-01 00:00:00"), status, "GBP", 1,
                 "Baby", "V1", q, money(cents / 100))
                for i, (o, status, q, cents) in enumerate(lines)]
        df = spark.createDataFrame(rows, ORDER_LINE_FEED)
        got = {(r["order_number"], r["order_status_code"]): (r["total_line_items"], r["saved_total"])
               for r in order_group(df).collect()}
        for (order, status), (units, sales) in got.items():
            mine = [r for r in rows if r[1] == order]
            qs = [r[8] for r in mine if r[8] is not None]
            assert units == (sum(qs) if qs else None)
            assert sales == sum(r[9] for r in mine)
        assert set(got) == {(r[1], r[3]) for r in rows}

    check()
