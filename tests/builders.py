"""Builders for small made-up exports written as Parquet folders."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import SparkSession

from shopcube.schemas import EXPORTS


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def money(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.0001"))


def write_exports(spark: SparkSession, folder: str, **rows) -> str:
    """Write each given export (name -> list of tuples in schema order); exports not
    given are written empty, so every job finds all five inputs."""
    os.makedirs(folder, exist_ok=True)
    for name, schema in EXPORTS.items():
        df = spark.createDataFrame(rows.get(name, []), schema)
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


# A small shop (made up for the tests): product P1 has variants V1 (10.00, groups
# Baby and Sale) and V2 (15.00, group Baby); customer 1 lives in the North region,
# customer 2 in the South, both in the UK.
SMALL_PRODUCTS = [
    ("Baby", "P1", "V1", "Vest", "", "0", " ", "Red", money(10), "A vest", "95% cotton|Machine wash"),
    ("Sale", "P1", "V1", "Vest", "", "0", " ", "Red", money(10), "A vest", "95% cotton|Machine wash"),
    ("Baby", "P1", "V2", "Vest", "B", "2", None, "XL ", money(15), "A vest", "95% cotton|Machine wash"),
]
SMALL_CUSTOMERS = [
    (1, "F", "Ann", "Lee", ts("2017-01-01 00:00:00"), "Northton", "Northshire", "North", "UK"),
    (2, "M", "Bob", "Ray", ts("2017-02-01 00:00:00"), "Southton", "Southshire", "South", "UK"),
]
O1, O2, O3 = "OR\\20180105\\01", "OR\\20190110\\01", "OR\\20190402\\01"
SMALL_LINES = [
    (O1 + "\\1", O1, ts("2018-01-05 10:00:00"), 0, "GBP", 1, "Baby", "V1", 2, money(20)),
    (O1 + "\\2", O1, ts("2018-01-05 10:00:00"), 0, "GBP", 1, "Baby", "V2", 1, money(15)),
    (O2 + "\\1", O2, ts("2019-01-10 10:00:00"), 1, "GBP", 1, "Sale", "V1", 1, money(10)),
    (O3 + "\\1", O3, ts("2019-04-02 10:00:00"), 0, "GBP", 2, None, "V2", 3, money(45)),
]
# An order with no lines, as order entry creates it.
EMPTY_ORDER = ("OR\\20190402\\02", ts("2019-04-02 11:00:00"), 0, "GBP", 2)
