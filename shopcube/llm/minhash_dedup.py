"""Near-duplicate texts by MinHash signatures and a multi-index Hamming join.

A text is the set of its runs of five words.  Its signature has 48 places; each place keeps 16 bits
of the smallest of all runs' hashes under its own hash function, so two texts agree in a place about as
often as their sets overlap.  Two signatures that differ in 23 places at most are found for certain:
the places are cut into 12 chunks of four, so some chunk differs in one place at most, and every
chunk is filed four times, each time leaving out another place.

What shares a file is then compared in full.  Each file is named after the smallest text in it, and
texts go to the names of their files; most texts have few, however many files they share.  All
texts at one name are compared inside a task, in blocks if there are many, and only links that join
them leave the task, never all pairs.

Texts with equal sets are one node in all of this.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopcube.llm.components import component_ids
from shopcube.llm.grouped import block_pairs, groups, lowest_linked, together
from shopcube.llm.storage import saved
from shopcube.llm.token_files import slices
from shopcube.llm.workers import forget

RUN_WORDS = 5
PLACES, CHUNK, LEFT_OUT = 48, 4, 1
#: Texts that are compared at once, about half of the most.
BLOCK = 1000
#: Least overlap of linked texts, as shared runs over all runs.
SHARED, ALL = 75, 100

_random = np.random.default_rng(20)
_BYTE = _random.integers(0, 1 << 64, 256, np.uint64)
_WORD = _random.integers(0, 1 << 64, RUN_WORDS, np.uint64) | np.uint64(1)
_PLACE = _random.integers(0, 1 << 64, PLACES, np.uint64) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: The places that each file of a signature keeps.
FILES = np.array([[at + k for k in kept] for at in range(0, PLACES, CHUNK)
                  for kept in combinations(range(CHUNK), CHUNK - LEFT_OUT)])


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit number over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


#: Bytes of text for which powers are kept; longer stretches (of one word) get their own.
KEPT_POWERS = 1 << 16


def _new_powers(size: int) -> list[np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2**64."""
    return [np.cumprod(np.full(size, x, np.uint64)) for x in (_STEP, np.uint64(pow(int(_STEP), -1, 1 << 64)))]


_powers = _new_powers(KEPT_POWERS)


def _word_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each word: the sum of its bytes' numbers, each times a power that grows with the place."""
    powers, inverses = _powers if len(raw) <= KEPT_POWERS else _new_powers(len(raw))
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTE[raw] * powers[:len(raw)], out=sums[1:])
    return _mix((sums[ends] - sums[starts]) * inverses[starts])


def word_runs(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct runs of five words; a text with fewer words is one run.

    Words are what stands between ASCII white space, with A to Z in lower case.
    """
    raw = _LOWER[np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)]
    inside = np.zeros(len(raw) + 2, bool)
    np.logical_not(_SPACE[raw], out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    # Long texts are hashed in stretches of whole words, so that memory doesn't grow with them.
    cuts = [0, *(np.flatnonzero(np.diff(ends // (KEPT_POWERS // 2))) + 1), len(ends)]
    words = np.concatenate([_word_hashes(raw[starts[a]:ends[b - 1]], starts[a:b] - starts[a], ends[a:b] - starts[a])
                            for a, b in zip(cuts, cuts[1:])])
    size = min(RUN_WORDS, len(words))
    runs = np.full(len(words) - size + 1, np.uint64(size))
    for k in range(size):
        runs = runs + words[k:len(words) - size + 1 + k] * _WORD[k]
    return np.unique(_mix(runs))


def signature(runs: np.ndarray) -> np.ndarray:
    """The 48 places of 16 bits for a set that isn't empty."""
    lowest = np.full(PLACES, np.iinfo(np.uint64).max)
    for at in range(0, len(runs), 4096):
        lowest = np.minimum(lowest, (runs[at:at + 4096, None] * _PLACE).min(axis=0))
    return (_mix(lowest) >> np.uint64(48)).astype("<u2")


def _signed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per row: id, size of the set, two sums that tell different sets apart, the signature, and a hash of the text."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget()
        for batch in (x for whole in batches for x in slices(whole)):
            rows = []
            for text in batch.column(1).to_pylist():
                runs = word_runs(text)
                rows.append((len(runs), int(runs.sum(dtype=np.uint64).view(np.int64)), int(_mix(runs + _STEP).sum(dtype=np.uint64).view(np.int64)),
                             signature(runs).tobytes() if len(runs) else b""))
            size, one, two, signed = zip(*rows) if rows else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(size, pa.int64()), pa.array(one, pa.int64()), pa.array(two, pa.int64()), pa.array(signed, pa.binary()),
                 batch.column(2)], names=["id", "n", "sum1", "sum2", "signature", "text_hash"])

    text = F.col(text_col).cast("string")
    return docs.select(F.col(id_col).cast("bigint").alias("id"), text.alias("text"), F.xxhash64(text).alias("text_hash")).mapInArrow(
        sign, "id bigint, n bigint, sum1 bigint, sum2 bigint, signature binary, text_hash bigint")


def _filed(nodes: DataFrame) -> DataFrame:
    """One row for each node and file it belongs to."""
    number = np.arange(len(FILES), dtype=np.int64) << 48

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            places = np.frombuffer(b"".join(batch.column(1).to_pylist()), "<u2").reshape(-1, PLACES).astype(np.int64)
            files = np.broadcast_to(number, (len(places), len(FILES))).copy()
            for k in range(FILES.shape[1]):
                files |= places[:, FILES[:, k]] << (16 * k)
            node = np.repeat(batch.column(0).to_numpy(), len(FILES))
            yield pa.RecordBatch.from_arrays([pa.array(files.ravel()), pa.array(node)], names=["file", "node"])

    return nodes.select("node", "signature").mapInArrow(file, "file bigint, node bigint")


def _sets(docs: DataFrame, text_col: str) -> DataFrame:
    """Each text's set, under the number that ``near_duplicates`` gives it."""
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (x for whole in batches for x in slices(whole)):
            sets = [word_runs(t).view(np.int64) for t in batch.column(0).to_pylist()]
            ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array([int(s.sum()) for s in sets], pa.int64()), pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.empty(0, np.int64), *sets])))], names=["node", "runs"])

    return docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(
        collect, "node bigint, runs array<bigint>")


def _overlaps(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sizes of the intersections of the left sets with the right ones, which are given by number."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, run, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = times[run] > 1
    owner, run = owner[common], (np.cumsum(times > 1) - 1)[run[common]]
    shared = np.zeros((len(left), len(right)), np.float32)
    order = np.argsort(run, kind="stable")
    owner, run = owner[order], run[order]
    for start in range(0, run[-1] + 1 if len(run) else 0, 4096):
        part = slice(*np.searchsorted(run, [start, start + 4096]))
        has = np.zeros((len(sets), min(4096, run[-1] + 1 - start)), np.float32)
        has[owner[part], run[part] - start] = 1
        shared += has[left] @ has[right].T
    return shared


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that join the texts of each block pair."""
    found = [np.empty((0, 2), np.int64)]
    for rows in groups(batches, 3):
        low, high = rows["low"][0].as_py(), rows["high"][0].as_py()
        side, node = rows["side"].to_numpy(), rows["node"].to_numpy()
        runs = rows["runs"].combine_chunks()
        at, flat = runs.offsets.to_numpy(), runs.values.to_numpy()
        sets = [flat[a:b] for a, b in zip(at, at[1:])]
        size = np.diff(at)
        left, right = np.flatnonzero(side == low), np.flatnonzero(side == high)
        shared = _overlaps(sets, left, right)
        near = ALL * shared >= SHARED * (size[left][:, None] + size[right] - shared)
        linked = np.zeros((len(node), len(node)), bool)
        linked[np.ix_(left, right)] = near
        lowest = lowest_linked(linked | linked.T)
        joined = lowest != np.arange(len(node))
        found.append(np.stack([node[joined], node[lowest[joined]]], axis=1))
    pairs = np.concatenate(found)
    yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_shingles`` (size of the set), ``component_id`` (smallest id that can be reached over
    links, the own one included) and ``kept`` (whether the row stands for its group) for each row.

    Two texts are linked if they share at least 75 of 100 of their distinct runs of five words.  Null
    texts and texts without words are linked with nothing.  Ids are integers; a null id is linked with
    nothing and kept, and rows that repeat an id take part each for itself.
    """
    return text_groups(docs, id_col, text_col).drop("text_hash")


def text_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``near_duplicates`` with ``text_hash``, Spark's xxhash64 of the text, to tell rows with equal ids apart."""
    rows = saved(_signed(docs, id_col, text_col), "signatures")
    equal = ["n", "sum1", "sum2"]
    # A set is numbered by its sum, as texts with equal ids may have different sets.
    nodes = saved(rows.where("n > 0 and id is not null").groupBy(*equal).agg(
        F.min("id").alias("id"), F.min("signature").alias("signature")).withColumn("node", F.col("sum1")), "distinct-sets")

    filed = _filed(nodes)
    names = filed.groupBy("file").agg(F.min("node").alias("head"), F.max("node").alias("last")).where("last > head").drop("last")
    members = saved(filed.join(names, "file").select("head", "node").distinct(), "file-members")
    compared = docs.join(nodes.join(members, "node", "left_semi").select(F.col("id").alias(id_col)), id_col, "left_semi")
    sets = saved(_sets(compared, text_col).dropDuplicates(["node"]), "word-runs")
    blocks = together(block_pairs(members, ["head"], "node", BLOCK).join(sets, "node"), ["head", "low", "high"])
    found = component_ids(blocks.mapInArrow(_compare, "a bigint, b bigint"), "a", "b")
    linked = saved(nodes.select("node", "id").join(found, "node"), "linked-sets")
    lowest = saved(linked.groupBy("component").agg(F.min("id").alias("component_id")), "lowest-ids")
    whole = (nodes.join(linked.join(lowest, "component").select("node", "component_id"), "node", "left")
             .select(*equal, F.coalesce("component_id", "id").alias("component_id")))
    return (rows.join(saved(whole, "set-groups"), equal, "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"), "text_hash")
            .withColumn("kept", F.coalesce(F.col("component_id") == F.col(id_col), F.lit(True))))
