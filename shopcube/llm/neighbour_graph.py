"""Approximate nearest neighbours by cosine: NN-descent builds a graph, greedy search walks it.

First, random hyperplanes cut the vectors into cells, several times over, and every vector takes
its best neighbours within its cells.  Then it looks at the neighbours of its neighbours and keeps
the best (NN-descent).  A search does the same with a longer list: it starts from the query's own node
and looks at the neighbours of everything on its list until nothing new gets on it.

Both are the same Spark job: everything new on a list goes to the partition that holds its
neighbours, is compared there, and only what is good enough comes back.  Vectors travel at half
precision; the final order comes from the original vectors in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopcube.llm.grouped import block_pairs, groups, together
from shopcube.llm.storage import saved
from shopcube.llm.token_files import slices
from shopcube.llm.vector_dedup import unit_rows

#: Neighbours that NN-descent keeps, and links of a node in the graph.
NEIGHBOURS, DEGREE = 20, 32
#: The length of a search's list up to a number of vectors, and the power of the table's size with which it
#: grows from there, as a longer way leads through a larger graph.
LIST, LIST_ROWS, LIST_GROWTH = 250, 50_000, 0.75
#: How often vectors are cut into cells, about how many share a cell, and rounds of NN-descent.
CUTS, CELL, ROUNDS = 8, 1000, 1
#: Vectors that the hyperplanes are fitted to, at most.
SAMPLE = 5000
#: Neighbours found that are compared again in double precision.
RECHECKED = 50

_LISTS = "node bigint, unit binary, ids binary, scores binary, seen binary"


def _binary(rows) -> pa.Array:
    return pa.array([r.tobytes() for r in rows], pa.binary())


def _joined(column: pa.ChunkedArray | pa.Array, kind) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _cells(vectors: DataFrame, size: int, seed: int) -> DataFrame:
    """The cell of each vector in each cut."""
    total = vectors.count()
    bits = max(0, int(np.ceil(np.log2(max(total, 1) / CELL))))
    planes = np.random.default_rng(seed).standard_normal((size, CUTS * bits)).astype(np.float32)
    sample = vectors.orderBy(F.xxhash64("node")).limit(SAMPLE).select("unit").collect() if bits else []
    fitted = np.frombuffer(b"".join(r["unit"] for r in sample), np.float16).reshape(-1, size).astype(np.float32)
    middle = np.median(fitted @ planes, axis=0) if bits else np.empty(0, np.float32)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = _joined(batch.column(1), np.float16).reshape(-1, size).astype(np.float32)
            above = (units @ planes > middle).reshape(len(units), CUTS, bits)
            cell = (above * (1 << np.arange(bits))).sum(axis=2).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.tile(np.arange(CUTS), len(units)), pa.int32()), pa.array(cell.ravel()),
                 pa.array(np.repeat(batch.column(0).to_numpy(), CUTS))], names=["cut", "cell", "node"])

    return vectors.select("node", "unit").mapInArrow(cut, "cut int, cell bigint, node bigint")


def _first_lists(vectors: DataFrame, size: int, seed: int) -> DataFrame:
    """Each vector with its best neighbours in its cells, in one row for each block pair."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in groups(batches, 4):
            low, high = rows["low"][0].as_py(), rows["high"][0].as_py()
            side, node = rows["side"].to_numpy(), rows["node"].to_numpy()
            units = _joined(rows["unit"], np.float16).reshape(len(node), size).astype(np.float32)
            left, right = np.flatnonzero(side == low), np.flatnonzero(side == high)
            scores = units[left] @ units[right].T
            for own, other, table in ((left, right, scores), (right, left, scores.T))[:1 + (low != high)]:
                if not len(own) or not len(other):
                    continue
                if low == high:
                    table = table.copy()
                    np.fill_diagonal(table, -2)
                keep = min(NEIGHBOURS, len(other))
                best = np.argpartition(-table, keep - 1, axis=1)[:, :keep]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(node[own]), _binary(node[other][best]), _binary(np.take_along_axis(table, best, axis=1))],
                    names=["node", "ids", "scores"])

    cells = block_pairs(_cells(vectors, size, seed), ["cut", "cell"], "node", CELL)
    return together(cells.join(vectors.select("node", "unit"), "node"), ["cut", "cell", "low", "high"]).mapInArrow(
        compare, "node bigint, ids binary, scores binary")


def _merged(lists: DataFrame, found: DataFrame, size: int) -> DataFrame:
    """Put what was found on the lists and keep each list's best; what was on a list counts as seen."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = []
        for rows in groups(batches, 1):
            unit = next((u for u in rows["unit"].to_pylist() if u), None)
            if unit is None:
                continue
            ids, scores = _joined(rows["ids"], np.int64), _joined(rows["scores"], np.float32)
            seen = np.repeat([u is not None for u in rows["unit"].to_pylist()], [len(i) // 8 for i in rows["ids"].to_pylist()])
            order = np.lexsort((~seen, ids))
            ids, scores, seen = ids[order], scores[order], seen[order]
            new = np.concatenate([[True], ids[1:] != ids[:-1]])[:len(ids)] & (scores > -2)
            ids, scores, seen = ids[new], scores[new], seen[new]
            best = np.lexsort((ids, -scores))[:size]
            out.append((rows["node"][0].as_py(), unit, ids[best].tobytes(), scores[best].tobytes(), seen[best].tobytes()))
            if len(out) == 1000:
                yield _rows(out)
                out = []
        yield _rows(out)

    old = lists.select("node", "unit", "ids", "scores")
    new = found.select("node", F.lit(None).cast("binary").alias("unit"), "ids", "scores")
    return together(old.unionByName(new), ["node"]).mapInArrow(merge, _LISTS)


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 5
    return pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if i else pa.int64()) for i, c in enumerate(columns)],
                                      names=["node", "unit", "ids", "scores", "seen"])


def _best(owner: np.ndarray, other: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Numbers of the rows that are among the best of their owner."""
    order = np.lexsort((other, -scores, owner))
    start = np.concatenate([[True], owner[order][1:] != owner[order][:-1]])[:len(order)]
    rank = np.arange(len(order)) - np.maximum.accumulate(np.where(start, np.arange(len(order)), 0))
    return order[rank < DEGREE]


def _graph(lists: DataFrame, vectors: DataFrame) -> DataFrame:
    """Each node with its links' ids and vectors; links go both ways, and a node keeps its best ones."""
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(1).to_pylist()
            a = np.repeat(batch.column(0).to_numpy(), [len(i) // 8 for i in ids])
            b, scores = np.frombuffer(b"".join(ids), np.int64), _joined(batch.column(2), np.float32)
            back = _best(b, a, scores)  # a node on very many lists gets a few rows from each batch
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(x)) for x in ((a, b[back]), (b, a[back]), (scores, scores[back]))], names=["node", "link", "score"])

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in groups(batches, 1):
            link, first = np.unique(rows["link"].to_numpy(), return_index=True)
            node = np.full(len(link), rows["node"][0].as_py())
            best = _best(node, link, rows["score"].to_numpy()[first])
            yield pa.RecordBatch.from_arrays([pa.array(node[best]), pa.array(link[best])], names=["node", "link"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in groups(batches, 1):
            yield pa.RecordBatch.from_arrays(
                [rows["node"][:1].combine_chunks(), _binary([rows["link"].to_numpy()]), pa.array([b"".join(rows["unit"].to_pylist())])],
                names=["node", "links", "units"])

    edges = lists.select("node", "ids", "scores").mapInArrow(links, "node bigint, link bigint, score float")
    best = together(edges, ["node"]).mapInArrow(keep, "node bigint, link bigint")
    linked = best.join(vectors.select(F.col("node").alias("link"), "unit"), "link").select("node", "link", "unit")
    return saved(together(linked, ["node"]).mapInArrow(pack, "node bigint, links binary, units binary"), "graph")


def _advance(lists: DataFrame, graph: DataFrame, size: int, dimensions: int) -> DataFrame:
    """Look at the links of everything unseen on the lists."""
    def unseen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, unit, ids, scores, seen in zip(*(c.to_pylist() for c in batch.columns)):
                new = np.frombuffer(ids, np.int64)
                floor = np.frombuffer(scores, np.float32).min() if len(new) >= size else -2.0
                new = new if seen is None else new[~np.frombuffer(seen, bool)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(new), pa.array(np.full(len(new), node)), pa.array([unit] * len(new), pa.binary()),
                     pa.array(np.full(len(new), floor, np.float32))], names=["at", "node", "unit", "floor"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (x for whole in batches for x in slices(whole, 2000)):
            node, floor = batch.column(0).to_numpy(), batch.column(2).to_numpy()
            units = _joined(batch.column(1), np.float16).reshape(-1, dimensions).astype(np.float32)
            links = batch.column(3).to_pylist()
            owner = np.repeat(np.arange(len(node)), [len(x) // 8 for x in links])
            ids = np.frombuffer(b"".join(links), np.int64)
            others = _joined(batch.column(4), np.float16).reshape(-1, dimensions).astype(np.float32)
            scores = np.einsum("ij,ij->i", units[owner], others)
            good = (scores > floor[owner]) & (ids != node[owner])
            owner, ids, scores = owner[good], ids[good], scores[good]
            ends = np.searchsorted(owner, np.arange(len(node) + 1))
            some = np.flatnonzero(np.diff(ends))
            yield pa.RecordBatch.from_arrays(
                [pa.array(node[some]), _binary(ids[ends[i]:ends[i + 1]] for i in some), _binary(scores[ends[i]:ends[i + 1]] for i in some)],
                names=["node", "ids", "scores"])

    found = (lists.mapInArrow(unseen, "at bigint, node bigint, unit binary, floor float")
             .join(graph.withColumnRenamed("node", "at"), "at").select("node", "unit", "floor", "links", "units")
             .mapInArrow(compare, "node bigint, ids binary, scores binary"))
    return saved(_merged(lists, found, size), "neighbour-lists")


def nearest(vectors: DataFrame, queries: str, count: int = 5, *, id_col: str = "vec_id", vector_col: str = "embedding",
            seed: int = 7) -> DataFrame:
    """The ``count`` nearest other rows of each row for which the SQL condition ``queries`` holds.

    Columns: ``query_id``, ``rank`` from 1, the neighbour's id, and ``score``, their cosine in double
    precision.  Equal cosines go to the smaller id.  With fewer candidates, all of them are returned.  All
    rows are in the index.  The result is approximate: now and then a neighbour is missed.

    Ids are integers that tell rows apart.  Vectors of different length are no neighbours; each length
    has an index of its own.  Vectors that are null, empty or zero, or hold null or non-finite components
    take no part, nor do rows with a null id.
    """
    rows = vectors.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("bigint").alias("node"), F.col(vector_col).alias("v"), F.expr(queries).alias("asks"))

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, units = unit_rows(batch.column(1).to_pylist())
            at = pa.array(kept, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(at), batch.column(2).take(at), _binary(u.astype(np.float16) for u in units), _binary(units),
                 pa.array([len(u) for u in units], pa.int32())], names=["node", "asks", "unit", "exact", "size"])

    units = saved(rows.mapInArrow(scale, "node bigint, asks boolean, unit binary, exact binary, size int"), "unit-vectors")
    lengths = units.groupBy("size").agg(F.count(F.lit(1)).alias("n"), F.max("asks").alias("asked")).where("n > 1 and asked").orderBy("size")
    found = [_nearest(units.where(F.col("size") == r["size"]).drop("size"), r["size"], count, seed) for r in lengths.collect()]
    nothing = units.sparkSession.createDataFrame([], "node bigint, rank int, link bigint, score double")
    return reduce(DataFrame.unionByName, found or [nothing]).withColumnsRenamed({"node": "query_id", "link": id_col})


def _nearest(units: DataFrame, size: int, count: int, seed: int) -> DataFrame:
    """The search among unit vectors of one length."""
    nothing = F.lit(b"").cast("binary")
    lists = saved(_merged(units.select("node", "unit", nothing.alias("ids"), nothing.alias("scores")), _first_lists(units, size, seed), NEIGHBOURS), "neighbour-lists")
    for _ in range(ROUNDS):
        lists = _advance(lists, _graph(lists, units), NEIGHBOURS, size)
    graph = _graph(lists, units)
    longest = int(LIST * max(1, units.count() / LIST_ROWS) ** LIST_GROWTH)

    # A search starts with the list that NN-descent has made for its own node.
    lists = lists.join(units.where("asks").select("node"), "node", "left_semi").select(
        "node", "unit", "ids", "scores", F.lit(None).cast("binary").alias("seen"))
    searching = True
    while searching:
        lists = _advance(lists, graph, longest, size)
        searching = bool(lists.where(F.contains("seen", F.lit(b"\0"))).limit(1).count())
    return _rechecked(lists, units, count)


def _rechecked(lists: DataFrame, units: DataFrame, count: int) -> DataFrame:
    """The best of each list by exact cosine."""
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [np.frombuffer(i, np.int64)[:RECHECKED] for i in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(batch.column(0).to_numpy(), [len(i) for i in ids])), pa.array(np.concatenate([np.empty(0, np.int64), *ids]))],
                names=["node", "link"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (_joined(batch.column(i), np.float64).reshape(batch.num_rows, -1) for i in (2, 3))
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(np.einsum("ij,ij->i", a, b))], names=["node", "link", "score"])

    pairs = lists.select("node", "ids").mapInArrow(spread, "node bigint, link bigint")
    scored = (pairs.join(units.select("node", F.col("exact").alias("a")), "node")
              .join(units.select(F.col("node").alias("link"), F.col("exact").alias("b")), "link")
              .select("node", "link", "a", "b").mapInArrow(score, "node bigint, link bigint, score double"))
    rank = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("score"), "link"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= count).select("node", "rank", "link", "score")
