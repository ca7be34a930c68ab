"""Near-duplicate vectors by Euclidean p-stable hashing and exact cosines.

Vectors are scaled to length one, where a cosine of 0.95 is a distance of 0.316.  A table projects
them on four random directions and rounds each projection to a step of a random grid; near vectors
mostly fall on equal steps in all four.  With 30 tables, two vectors at that very distance share a
step in some table in over 99.99 of 100 cases, and nearer ones more often.

Vectors at one step of one table are compared inside tasks, in blocks if there are many.  A pair
counts only in the first table that brings it together, so links can be counted without ever
writing pairs down.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopcube.llm.components import component_ids
from shopcube.llm.grouped import block_pairs, groups, lowest_linked, together
from shopcube.llm.storage import saved
from shopcube.llm.token_files import slices

TABLES, DIRECTIONS, STEP = 30, 4, 1.0
#: Vectors that are compared at once, about half of the most.
BLOCK = 1000


def unit_rows(vectors: list[list[float] | None]) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the usable vectors, and these at length one; the others are null, empty or zero, hold
    null or non-finite components."""
    rows, found = [], []
    for i, v in enumerate(vectors):
        if v and None not in v:
            x = np.asarray(v, np.float64)
            largest = np.abs(x).max()
            if 0 < largest < np.inf:
                x = x / largest  # keeps very small and very large components in range
                rows.append(i)
                found.append(x / np.linalg.norm(x))
    return np.array(rows, int), found


@lru_cache(maxsize=4)
def _grid(size: int, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Directions for vectors of this length, shifts of the steps, and factors that mix steps into one number."""
    rng = np.random.default_rng(seed)
    return (rng.standard_normal((size, TABLES * DIRECTIONS)), rng.uniform(0, STEP, TABLES * DIRECTIONS),
            rng.integers(1, 1 << 62, DIRECTIONS) | 1)


def _hashed(vectors: DataFrame, seed: int) -> DataFrame:
    """Unit vectors as bytes of doubles, with their length and their step in each table."""
    def hash_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (x for whole in batches for x in slices(whole, 2000)):
            rows, units = unit_rows(batch.column(1).to_pylist())
            sizes = np.array([len(u) for u in units], np.int32)
            for size in np.unique(sizes).tolist():
                fits = np.flatnonzero(sizes == size)
                same = np.array([units[i] for i in fits])
                directions, shifts, factors = _grid(size, seed)
                steps = np.floor((same @ directions + shifts) / STEP).astype(np.int64).reshape(-1, TABLES, DIRECTIONS)
                keys = ((steps * factors).sum(axis=2) >> 20).astype("<i4")
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows[fits], pa.int64())), pa.array([u.tobytes() for u in same], pa.binary()),
                     pa.array([k.tobytes() for k in keys], pa.binary()), pa.array(sizes[fits])], names=["node", "unit", "steps", "size"])

    return vectors.mapInArrow(hash_steps, "node bigint, unit binary, steps binary, size int")


def _at_steps(hashed: DataFrame) -> DataFrame:
    """Each vector's step at each place; a place is a table for vectors of one length."""
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = np.frombuffer(b"".join(batch.column(1).to_pylist()), "<i4")
            places = batch.column(2).to_numpy().astype(np.int64)[:, None] * TABLES + np.arange(TABLES)
            yield pa.RecordBatch.from_arrays(
                [pa.array(places.ravel()), pa.array(steps),
                 pa.array(np.repeat(batch.column(0).to_numpy(zero_copy_only=False), TABLES))], names=["place", "step", "node"])

    return hashed.select("node", "steps", "size").mapInArrow(spread, "place bigint, step int, node bigint")


def _comparer(least: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each node of a block pair: links found here first, and the smallest node it hangs together with."""
        for rows in groups(batches, 4):
            place, low, high = (rows[c][0].as_py() for c in ("place", "low", "high"))
            side, node = rows["side"].to_numpy(), rows["node"].to_numpy()
            units = np.frombuffer(b"".join(rows["unit"].to_pylist())).reshape(len(node), -1)
            steps = np.frombuffer(b"".join(rows["steps"].to_pylist()), "<i4").reshape(-1, TABLES)
            copies = rows["copies"].to_numpy()
            left, right = np.flatnonzero(side == low), np.flatnonzero(side == high)
            a, b = np.nonzero(units[left] @ units[right].T >= least)
            a, b = left[a], right[b]
            new = (a < b) if low == high else np.ones(len(a), bool)
            a, b = a[new], b[new]
            for earlier in range(place % TABLES):
                new = steps[a, earlier] != steps[b, earlier]
                a, b = a[new], b[new]
            if len(a):
                links = np.bincount(a, copies[b], len(node)) + np.bincount(b, copies[a], len(node))
                linked = np.zeros((len(node), len(node)), bool)
                linked[a, b] = linked[b, a] = True
                some = links > 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(node[some]), pa.array(node[lowest_linked(linked)[some]]), pa.array(links[some].astype(np.int64))], names=["node", "lowest", "links"])

    return compare


def near_vectors(vectors: DataFrame, least_cosine: float = 0.95, *, id_col: str = "vec_id",
                 vector_col: str = "embedding", seed: int = 7) -> DataFrame:
    """``id_col``, ``n_links``, ``component_id`` and ``kept`` for each row.

    ``n_links`` is the number of other rows with a cosine of at least ``least_cosine``,
    ``component_id`` the smallest id that can be reached over such links (the own one included), and
    ``kept`` says whether the row stands for its group.  Cosines are computed in double precision.
    The tables are laid out for cosines of 0.95 and more.  Exact copies are compared as one vector, so
    their number costs little.  Ids are integers; if some are repeated, each row counts as a vector, and
    rows with one id get the largest number of links and the smallest component among them.

    Only vectors of equal length are compared.  Vectors that are null, empty or zero, or hold null or
    non-finite components are linked with nothing, as are rows with a null id.
    """
    rows = vectors.select(F.col(id_col).cast("bigint").alias("node"), F.col(vector_col).alias("v"))
    hashed = saved(_hashed(rows.where("node is not null and size(v) > 0"), seed), "unit-vectors")
    # From here to the links, a node is a distinct vector; the number it gets is fixed once it is saved.
    distinct = saved(hashed.groupBy("unit").agg(
        F.min("node").alias("first"), F.count(F.lit(1)).alias("copies"), F.first("steps").alias("steps"), F.first("size").alias("size"),
    ).withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")
    blocks = block_pairs(_at_steps(distinct), ["place", "step"], "node", BLOCK).join(distinct.drop("size", "first"), "node")
    found = saved(together(blocks, ["place", "step", "low", "high"]).mapInArrow(
        _comparer(least_cosine), "node bigint, lowest bigint, links bigint"), "vector-links")
    links = found.groupBy("node").agg(F.sum("links").alias("n_links"))
    grouped = distinct.select("node", "unit", "first", "copies").join(links, "node", "left").join(
        component_ids(found, "node", "lowest"), "node", "left").withColumn("component", F.coalesce("component", "node"))
    lowest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    grouped = grouped.join(lowest, "component").select(
        "unit", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    linked = hashed.select("node", "unit").join(grouped, "unit").groupBy("node").agg(
        F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    return (rows.select("node").join(linked, "node", "left")
            .select(F.col("node").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "node").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("component_id") == F.col(id_col), F.lit(True))))
