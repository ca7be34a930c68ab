"""The tree of beginnings that dialogues share.

Each beginning of a dialogue is a node, told apart by a digest of its turns.  Most long beginnings
occur once, and a count-min sketch proves it for most of them: it never counts too low, so an
estimate of one is exact.  Their rows are finished where they are; only beginnings that may be
shared are shuffled and counted exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopcube.llm.ordered import digest_in_order
from shopcube.llm.storage import saved

#: Counters of each of the sketch's rows: two for each turn, but no more than this.  A table with more
#: turns than that has fewer beginnings proven single, and the others are counted exactly.
MOST_COUNTERS, SKETCH_ROWS, SLICE = 1 << 22, 4, 1 << 16
ROOT = bytes(16)
WORD = r"[^\x20\x09-\x0D]+"


def beginnings(turns: DataFrame) -> DataFrame:
    """(conv, depth, node, parent, words, ends) for each turn: digests of the dialogue up to it and up to the
    turn before, the words of the turn, and whether it is the last.  One turn is held at a time."""
    rows = turns.repartition("conv").sortWithinPartitions(
        "conv", F.col("turn").asc_nulls_first(), "role", "text").select("conv", "role", "text", "words")

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv", "depth", "node", "parent", "words", "ends"]
        schema = pa.schema(list(zip(names, (pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.int64(), pa.bool_()))))
        last, depth, node = None, 0, ROOT
        held = None  # whether a turn is the last shows with the next one
        for batch in batches:
            out = []
            for conv, role, text, words in zip(*(c.to_pylist() for c in batch.columns)):
                if held:
                    out.append((*held, conv != last))
                if conv != last:
                    last, depth, node = conv, 0, ROOT
                who, said = role.encode("utf-8", "replace"), text.encode("utf-8", "replace")
                parent, depth = node, depth + 1
                node = sha256(parent + len(who).to_bytes(8) + who + said).digest()[:16]
                held = conv, depth, node, parent, words
            if out:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*out), schema.types)), schema=schema)
        if held:
            yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip((*held, True), schema.types)], schema=schema)

    return rows.mapInArrow(chain, "conv bigint, depth int, node binary, parent binary, words bigint, ends boolean")


def _cells(nodes: pa.Array, width: int) -> np.ndarray:
    """The counters of each digest, one in each row of the sketch."""
    parts = np.frombuffer(b"".join(nodes.to_pylist()), "<u4").reshape(-1, SKETCH_ROWS).astype(np.int64)
    return parts % width + np.arange(SKETCH_ROWS) * width


def count_min(rows: DataFrame, width: int) -> np.ndarray:
    """A count-min sketch of the column ``node``; counters stop at two, as only one matters.

    Tasks add up slices of the counters, so what reaches the driver has the sketch's own size."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(width * SKETCH_ROWS, np.uint8)
        for batch in batches:
            if batch.num_rows:
                cells, times = np.unique(_cells(batch.column(0), width), return_counts=True)
                counters[cells] = np.minimum(counters[cells] + np.minimum(times, 2), 2)
        for at in range(0, len(counters), SLICE):
            if (part := counters[at:at + SLICE]).any():
                yield pa.RecordBatch.from_pydict({"at": [at], "counters": [part.tobytes()]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, total = None, None
        for at, part in ((a, c) for b in batches for a, c in zip(*(c.to_pylist() for c in b.columns))):
            part = np.frombuffer(part, np.uint8)
            if at != last and last is not None:
                yield pa.RecordBatch.from_pydict({"at": [last], "counters": [total.tobytes()]})
            total = np.minimum(total + part, 2).astype(np.uint8) if at == last else part
            last = at
        if last is not None:
            yield pa.RecordBatch.from_pydict({"at": [last], "counters": [total.tobytes()]})

    schema = "at bigint, counters binary"
    summed = rows.select("node").mapInArrow(count, schema).repartition("at").sortWithinPartitions("at").mapInArrow(add, schema)
    sketch = np.zeros(width * SKETCH_ROWS, np.uint8)
    for at, part in summed.collect():
        sketch[at:at + len(part)] = np.frombuffer(part, np.uint8)
    return sketch


def screen(rows: DataFrame, width: int) -> DataFrame:
    """Add ``single`` and ``parent_single``: whether the sketch proves that no other dialogue begins so."""
    sketch = rows.sparkSession.sparkContext.broadcast(count_min(rows, width))

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flags = [pa.array(sketch.value[_cells(batch.column(c), width)].min(axis=1) == 1) if batch.num_rows
                     else pa.array([], pa.bool_()) for c in (2, 3)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *flags], names=[*batch.schema.names, "single", "parent_single"])

    found = rows.mapInArrow(look, rows.select("*").schema.add("single", "boolean").add("parent_single", "boolean"))
    return found.withColumn("parent_single", F.col("parent_single") & (F.col("depth") > 1))


def prefix_tree(turns: DataFrame, dialogues: DataFrame, *, conversation: str = "conv_id", turn: str = "turn",
                role: str = "role", text: str = "text") -> DataFrame:
    """One row for each distinct beginning of the dialogues, the empty one (depth 0) included.

    ``conv_id`` is the smallest dialogue that begins so, ``parent_conv_id`` that of the beginning one turn
    shorter, ``n_convs`` the number of such dialogues, ``n_children`` of beginnings one turn longer, and
    ``n_leaves`` of complete dialogues that no other continues, below it or itself.  ``saved_tokens`` is how many words need not be read again if
    each shared turn from here on is read once.  ``ends_sha256`` is a digest of the ids of the dialogues
    that end here, ascending and joined by commas.

    ``dialogues`` lists all ids (integers), also of dialogues without turns.  Turns are taken by number, those
    without one first and equal numbers by role and text; null roles and texts are empty.  Rows without
    an id take no part, repeated ids count once, and without any dialogue there is no row.
    """
    ids = dialogues.select(F.col(conversation).cast("bigint").alias("conv")).where("conv IS NOT NULL").distinct()
    said = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = saved(beginnings(turns.where(F.col(conversation).isNotNull()).select(
        F.col(conversation).cast("bigint").alias("conv"), F.col(turn).cast("bigint").alias("turn"),
        F.coalesce(F.col(role).cast("string"), F.lit("")).alias("role"), said.alias("text"),
        F.regexp_count(said, F.lit(WORD)).cast("bigint").alias("words"))), "beginnings")
    width = min(MOST_COUNTERS, 1 << max(12, (2 * rows.count()).bit_length()))
    rows = saved(screen(rows, width), "screened")
    single, shared = rows.where("single"), rows.where("NOT single").drop("single", "parent_single")

    root = ids.join(shared.unionByName(single, allowMissingColumns=True).select("conv").distinct().withColumn("_t", F.lit(True)),
                    "conv", "left").select(
        "conv", F.lit(0).alias("depth"), F.lit(ROOT).alias("node"), F.lit(None).cast("binary").alias("parent"),
        F.lit(0).cast("bigint").alias("words"), F.col("_t").isNull().alias("ends"))
    shared = saved(shared.unionByName(root), "shared-beginnings")
    nodes = shared.groupBy("node").agg(
        F.min("conv").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.first("depth").alias("depth"),
        F.first("parent").alias("parent"), F.first("words").alias("words"))
    heads = single.where("NOT parent_single")
    children = nodes.select("parent").unionByName(heads.select("parent")).groupBy("parent").agg(
        F.count(F.lit(1)).alias("n_children")).withColumnRenamed("parent", "node")
    nodes = saved(nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))), "nodes")

    # A node's leaf and savings belong to its smallest dialogue.  What a dialogue has from some depth on
    # counts for the node at that depth, so sums along dialogues and then over nodes cover each subtree.
    owned = nodes.select(F.col("conv_id").alias("conv"), "depth", ((F.col("n_convs") - 1) * F.col("words")).alias("saved"),
                         (F.col("n_children") == 0).cast("int").alias("leaf"))
    tails = single.where("ends").select("conv", "depth", F.lit(0).cast("bigint").alias("saved"), F.lit(1).alias("leaf"))
    deeper = Window.partitionBy("conv").orderBy(F.col("depth").desc()).rangeBetween(Window.unboundedPreceding, 0)
    subtrees = (shared.select("conv", "depth", "node").unionByName(owned.unionByName(tails), allowMissingColumns=True)
                .withColumns({c: F.sum(c).over(deeper) for c in ("saved", "leaf")}).where("node IS NOT NULL")
                .groupBy("node").agg(F.sum("saved").alias("saved_tokens"), F.sum("leaf").alias("n_leaves")))
    ends = digest_in_order(shared.where("ends").select("node", "conv", F.col("conv").cast("string").alias("id")),
                           "node", "conv", "id", ",")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nothing = F.sha2(F.lit(""), 256)
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    exact = (nodes.join(subtrees, "node").join(ends, "node", "left").join(parents, "parent", "left")
             .withColumns({"ends_sha256": F.coalesce("sha256", nothing),  # a parent that is missing here is single
                           "parent_conv_id": F.when(F.col("depth") > 0, F.coalesce("parent_conv_id", "conv_id"))}))
    alone = single.select(
        F.col("conv").alias("conv_id"), "depth", "parent", "parent_single", F.lit(1).alias("n_convs"),
        (~F.col("ends")).cast("bigint").alias("n_children"), F.lit(1).alias("n_leaves"), F.lit(0).alias("saved_tokens"),
        F.when(F.col("ends"), F.sha2(F.col("conv").cast("string"), 256)).otherwise(nothing).alias("ends_sha256"))
    tail = alone.where("parent_single").withColumn("parent_conv_id", F.col("conv_id"))
    head = alone.where("NOT parent_single").join(parents, "parent", "left")
    return exact.select(*columns).unionByName(tail.select(*columns)).unionByName(head.select(*columns)).select(
        *[c if c == "ends_sha256" else F.col(c).cast("bigint").alias(c) for c in columns])
