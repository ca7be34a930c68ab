"""Digests of long sequences whose parts are rows."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of a sequence that one row of the second step holds, about.
PIECE = 1 << 20


def digest_in_order(rows: DataFrame, key: str, order: str, part: str, separator: str) -> DataFrame:
    """``key`` and ``sha256`` of its parts (text), in ascending ``order`` and joined by ``separator``.

    First all rows are sorted across the cluster and joined to pieces of about a megabyte, so a key
    with very many rows is spread over many tasks.  Then each key's few pieces are hashed one after
    another, so no task ever holds a whole sequence.  ``order`` must not repeat within a key.
    """
    kind = rows.schema[key].dataType.simpleString()
    glue = separator.encode()

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, last, held, size, first = TaskContext.get().partitionId() << 40, None, [], 0, True

        def piece() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({key: pa.array([last], batch.column(0).type), "at": pa.array([at], pa.int64()),
                                               "piece": pa.array([glue.join(held)], pa.binary())})

        for batch in batches:
            for k, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if not first and (k != last or size > PIECE):
                    yield piece()
                    at, held, size = at + 1, [], 0
                last, first = k, False
                held.append(text.encode("utf-8", "replace"))
                size += len(held[-1]) + 1
        if held:
            yield piece()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = None, None
        for batch in batches:
            keys, digests = [], []
            for k, piece in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if state is None or k != last:
                    if state is not None:
                        keys.append(last)
                        digests.append(state.hexdigest())
                    last, state = k, sha256(piece)
                else:
                    state.update(glue + piece)
            kept = batch.column(0).type
            yield pa.RecordBatch.from_pydict({key: pa.array(keys, kept), "sha256": pa.array(digests, pa.string())})
        if state is not None:
            yield pa.RecordBatch.from_pydict({key: pa.array([last], kept), "sha256": pa.array([state.hexdigest()])})

    pieces = (rows.select(key, order, part).repartitionByRange(key, order).sortWithinPartitions(key, order)
              .select(key, part).mapInArrow(join, f"`{key}` {kind}, at bigint, piece binary"))
    return (pieces.repartition(F.col(key)).sortWithinPartitions(key, "at").select(key, "piece")
            .mapInArrow(digest, f"`{key}` {kind}, sha256 string"))
