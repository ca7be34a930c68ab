"""Streams end equal to the batch jobs whatever the file split, after restarts and
with redelivered messages."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from shopcube.plans import tables
from shopcube.streaming.line_load import run_line_load


def split_file(src: str, folder: str, parts: int, reverse: bool = False) -> list[str]:
    """Write the rows of one Parquet file as several files (a new folder)."""
    os.makedirs(folder, exist_ok=True)
    table = pq.read_table(src)
    n = table.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    order = range(parts - 1, -1, -1) if reverse else range(parts)
    paths = []
    for k, i in enumerate(order):
        path = os.path.join(folder, f"part-{k:03d}.parquet")
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), path)
        os.utime(path, (1_700_000_000 + k, 1_700_000_000 + k))
        paths.append(path)
    return paths


@pytest.fixture(scope="module")
def root(sf_small):
    return sf_small


def outcomes_of(store):
    return sorted(tuple(r) for r in store.read("outcomes")
                  .select("seq", "kind", "order_number", "record_number", "outcome").collect())


def test_line_load_equals_batch_tables(spark, root, tmp_path):
    src = tmp_path / "lines"
    split_file(f"{root}/order_line_feed.parquet", str(src), 3)
    work = str(tmp_path / "work")
    sink = run_line_load(spark, str(src), work, max_files_per_trigger=1)
    again = run_line_load(spark, str(src), work)  # restart: nothing new to read
    expected_orders = sorted(map(str, tables.order_group_table(spark, root).collect()))
    assert sorted(map(str, sink.order_table().collect())) == expected_orders
    assert sorted(map(str, again.order_table().collect())) == expected_orders
    expected_lines = sorted(map(str, tables.order_item_table(spark, root).collect()))
    assert sorted(map(str, sink.line_table().collect())) == expected_lines


def test_line_load_ignores_resent_file(spark, root, tmp_path):
    src = tmp_path / "lines"
    parts = split_file(f"{root}/order_line_feed.parquet", str(tmp_path / "all"), 2)
    os.makedirs(src)
    os.link(parts[0], src / "a.parquet")
    os.link(parts[1], src / "b.parquet")
    sink = run_line_load(spark, str(src), str(tmp_path / "work"))
    os.makedirs(tmp_path / "again")
    os.link(parts[0], tmp_path / "again" / "a.parquet")  # the same export once more
    sink(spark.read.parquet(str(tmp_path / "again" / "a.parquet")), 99)
    expected = sorted(map(str, tables.order_group_table(spark, root).collect()))
    assert sorted(map(str, sink.order_table().collect())) == expected


def test_line_load_counts_equal_lines_of_different_files(spark, root, tmp_path):
    one = spark.read.parquet(f"{root}/order_line_feed.parquet").where("quantity = 1").limit(1)
    one.coalesce(1).write.parquet(str(tmp_path / "one"))
    part = next(p for p in os.listdir(tmp_path / "one") if p.endswith(".parquet"))
    os.makedirs(tmp_path / "src")
    for name in ("monday.parquet", "tuesday.parquet"):
        os.link(tmp_path / "one" / part, tmp_path / "src" / name)
    sink = run_line_load(spark, str(tmp_path / "src"), str(tmp_path / "load"))
    assert [r["total_line_items"] for r in sink.order_table().collect()] == [2]
