"""Sketch-based reports stay within their error bounds; member positions are exact."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from shopcube.operators.cube import CubeModel
from shopcube.operators.normalize import Warehouse
from shopcube.plans import approximate, members


@pytest.fixture(scope="module")
def model(spark, sf_mid):
    return CubeModel(Warehouse.read(spark, sf_mid))


def test_distinct_customers_within_five_percent(spark, sf_mid, model):
    exact = {(r["year"], r["month"]): r["n"] for r in model.order_dimension.groupBy("year", "month")
             .agg(F.count_distinct("customer_city_id").alias("n")).collect()}
    got = {(r["year"], r["month"]): r["customers"]
           for r in approximate.approx_distinct_customers_by_month(spark, sf_mid).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


def test_quantiles_within_one_percent_of_rank(spark, sf_mid, model):
    places = model.customer_dimension.select("customer_city_id", "country").distinct()
    values = (model.warehouse.order_group.join(places, "customer_city_id")
              .where(F.col("saved_total").isNotNull())
              .select("country", F.col("saved_total").cast("double").alias("v")))
    by_country = {}
    for r in values.collect():
        by_country.setdefault(r["country"], []).append(r["v"])
    got = {r["country"]: r for r in approximate.approx_order_value_quantiles(spark, sf_mid).collect()}
    assert set(got) == set(by_country)
    for country, vs in by_country.items():
        vs.sort()
        n = len(vs)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            lo = vs[max(0, math.floor(target - 0.01 * n) - 1)]
            hi = vs[min(n - 1, math.ceil(target + 0.01 * n) - 1)]
            assert lo <= got[country][col] <= hi


def test_top_variants(spark, sf_mid, model):
    lines = model.warehouse.order_item.where(
        F.col("variant_code").isNotNull() & F.col("quantity").isNotNull())
    exact = {r["variant_code"]: r["u"] for r in
             lines.groupBy("variant_code").agg(F.sum("quantity").alias("u")).collect()}
    total = sum(exact.values())
    twentieth = sorted(exact.values(), reverse=True)[19]
    got = approximate.approx_top_variants_by_units(spark, sf_mid).collect()
    assert [r["rank"] for r in got] == list(range(1, 21))
    for r in got:
        assert abs(r["units"] - exact[r["variant_code"]]) <= 0.001 * total
        assert exact[r["variant_code"]] >= twentieth - 0.002 * total


def test_member_positions_match_sorting(spark, sf_small):
    rows = members.dimension_members(spark, sf_small).collect()
    by_attr = {}
    for r in rows:
        by_attr.setdefault(r["attribute"], []).append(r)
    assert set(by_attr) == {"order_status_code", "day", "month", "year", "quarter", "city",
                            "region", "country", "product_group", "product_code"}
    for attr, rs in by_attr.items():
        names = sorted(r["member"] for r in rs)
        assert [r["member"] for r in sorted(rs, key=lambda r: r["position"])] == names
    months = [r["member"] for r in sorted(by_attr["month"], key=lambda r: r["calendar_position"])]
    assert months[:2] == ["January", "February"]
    days = [int(r["member"]) for r in sorted(by_attr["day"], key=lambda r: r["calendar_position"])]
    assert days == sorted(days)


def test_distributed_row_number_across_partitions(spark):
    from shopcube.operators.ranking import distributed_row_number
    df = spark.range(0, 5000).select((F.col("id") % 3).alias("g"), (F.col("id") * 7 % 5000).alias("v"))
    out = distributed_row_number(df.repartition(16), ["g"], ["v"], "pos").collect()
    by_g = {}
    for r in out:
        by_g.setdefault(r["g"], []).append((r["v"], r["pos"]))
    for pairs in by_g.values():
        pairs.sort()
        assert [p for _, p in pairs] == list(range(1, len(pairs) + 1))


def test_token_classifier_held_out_accuracy(spark, sf_mid):
    from shopcube.operators import features as feat
    from shopcube.operators import token_classifier as tc
    from shopcube.sources.exports import read_export
    tokens = feat.feature_tokens(read_export(spark, sf_mid, "product_feed"))
    labelled = tc.labelled_tokens(tokens).where(F.col("category").isNotNull())
    train, test = tc.held_out_split(labelled)
    acc = tc.accuracy(tc.train(train), test).collect()[0]
    assert acc["tokens"] > 10 and acc["accuracy"] >= 0.8
