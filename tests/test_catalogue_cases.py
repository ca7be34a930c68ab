"""Feature tagging and cleaning on hand-written catalogue rows."""

from __future__ import annotations

import pytest

from builders import money, write_exports
from shopcube.plans import catalogue, tables

# Made-up feature strings, each exercising one corner of the rules.
CASES = {
    "P1": "95% cotton| Available in red |Machine wash",
    "P2": "From birth|Weighs 2kg|Length 70cm",
    "P3": "Navy.||Ready in 5 mins",
    "P4": "FULLY LINED, one size|Storage pocket",
    "P5": "Available in size 8|Fits 90cm cots|Wipe clean",
    "P6": "Vintage summer print|Hot Pink.|Colour as photo",
    "P7": "",
    "P8": None,
}
EXPECTED = {
    "P1": {"composition_feature": "95% cotton", "colour_feature": "Available in red",
           "description_feature": "Machine wash"},
    "P2": {"age_feature": "From birth", "weight_feature": "Weighs 2kg",
           "length_size_feature": "Length 70cm"},
    "P3": {"colour_feature": "Navy.", "time_feature": "Ready in 5 mins"},
    "P4": {"composition_feature": "FULLY LINED, one size",
           "length_size_feature": "FULLY LINED, one size", "description_feature": "Storage pocket"},
    "P5": {"length_size_feature": "Available in size 8",
           "description_feature": "Fits 90cm cots Wipe clean"},
    "P6": {"colour_feature": "Hot Pink.", "age_feature": "Vintage summer print",
           "length_size_feature": "Vintage summer print", "description_feature": "Colour as photo"},
    "P7": {}, "P8": {},
}
FEATURES = ("composition_feature", "colour_feature", "age_feature", "time_feature",
            "weight_feature", "length_size_feature", "description_feature")


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    rows = [("Baby", code, f"{code}-01", "Name", "", "0", " ", "XL ", money(1), "d", text)
            for code, text in CASES.items()]
    rows.append(("Baby", "P1", "P1-02", "Name", "A", "0 ", "Long", "Red", money(2), "d",
                 CASES["P1"]))
    return write_exports(spark, str(tmp_path_factory.mktemp("cat")), product_feed=rows)


def test_expected_features(spark, root):
    got = {r["product_code"]: r for r in catalogue.product_features(spark, root).collect()}
    for code, expected in EXPECTED.items():
        for col in FEATURES:
            assert got[code][col] == expected.get(col), (code, col)


def test_long_and_several_texts_of_one_product(spark):
    from shopcube.operators.features import product_features
    long = "|".join(["Machine wash", "Weighs 2kg"] * 25_000)  # made up, far longer than real texts
    feed = spark.createDataFrame([("P1", long), ("P1", "Add water| Weighs 3kg"), ("P1", long)],
                                 "product_code string, features string")
    row = product_features(feed).first()
    assert row["weight_feature"] == " ".join(["Weighs 3kg"] + ["Weighs 2kg"] * 25_000)
    assert row["description_feature"] == " ".join(["Add water"] + ["Machine wash"] * 25_000)
    assert row["colour_feature"] is None


def test_tokens_keep_empty_pieces(spark, root):
    toks = [r for r in catalogue.feature_tokens(spark, root).collect() if r["product_code"] == "P3"]
    assert sorted((r["pos"], r["token"]) for r in toks) == [
        (1, "Navy."), (2, ""), (3, "Ready in 5 mins")]


def test_cleaning(spark, root):
    rows = {r["variant_code"]: r for r in tables.product_detail_table(spark, root).collect()}
    v = rows["P1-01"]
    assert (v["cup"], v["size"], v["leg_length"], v["colour"]) == (None, "00", None, "XL ")
    assert rows["P1-02"]["size"] == "00"


def test_guard_passes_without_null_codes(spark, root):
    r = catalogue.feature_row_count_guard(spark, root).collect()[0]
    assert r["passed"] and r["input_rows"] == r["output_rows"] == len(CASES) + 1
