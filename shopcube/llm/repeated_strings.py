"""Removing every long string that came earlier, by sorting suffixes block by block.

Only the first bytes of a suffix matter here, as many as a repeated string is long; call them its
window.  All windows are sorted into buckets such that equal ones meet, and one bucket after the other
is searched for windows that came earlier:

1.  **Buckets.**  A window belongs to the smallest digest of the 16-byte strings in it.  Neighbouring
    windows mostly share that string, so a run of them travels as one piece of text, packed and
    compressed for each bucket.  Pieces that occur again in the same block are settled at once.
2.  **Ranks.**  In a bucket, the strings at every position that a difference cover picks are
    ranked.  A difference cover is a set of residues that has every distance between two of its members, so
    for any two windows there is a shift after which both stand at ranked positions.
3.  **Ties.**  Windows that agree in their first and last bytes are told apart by the ranks at that
    shift.  So no window is ever written out in full, and memory stays in proportion to the bucket's text.

Nothing is judged by digests alone: windows are equal only if all their bytes are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopcube.llm.storage import saved, shuffles_removed, unused

#: Residues with every distance modulo 31.
MODULUS, COVER = 31, np.array([0, 1, 3, 8, 12, 18])
RANKED = 2 * MODULUS  # bytes that a rank stands for
SHORTEST = 3 * MODULUS  # windows must be long enough to be covered by their ends and one rank
GRAM = 16
#: Bytes of text that a task buckets at once, that it sorts at once, and for which there is a bucket.
BLOCK, CHUNK, SHARE = 1 << 21, 1 << 20, 1 << 23
PIECE = pa.schema([("key", pa.uint64()), ("doc", pa.int64()), ("hash", pa.int64()), ("start", pa.int64()),
                   ("end", pa.int64()), ("text", pa.binary())])
SPAN = PIECE.names[1:5]


def runs(text: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that share their smallest 16-byte string: its digest, and where the first and the
    last window start.  ``ends`` tells where each document of the joined text ends."""
    count = len(text) - length + 1
    if count < 1:
        return (np.empty(0, np.uint64), *[np.empty(0, np.int64)] * 2)
    words = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))
    gram = words[:-8] * np.uint64(0x9E3779B97F4A7C15)
    gram ^= gram >> np.uint64(32)
    gram += words[8:]
    gram *= np.uint64(0xC2B2AE3D27D4EB4F)
    gram ^= gram >> np.uint64(29)
    low, width, wanted = gram, 1, length - GRAM + 1
    while width < wanted:
        step = min(width, wanted - width)
        low, width = np.minimum(low[:-step], low[step:]), width + step
    inside = np.ones(count, bool)
    for end in ends[:-1]:
        inside[max(end - length + 1, 0):end] = False  # these would reach into the next document
    new = np.ones(count, bool)  # the smallest string changes, or the window before started with it
    new[1:] = (low[1:] != low[:-1]) | (gram[:count - 1] == low[:-1]) | ~inside[:-1]
    first = np.flatnonzero(new & inside)
    stop = np.append(np.flatnonzero(new | ~inside), count)
    return low[first], first, stop[np.searchsorted(stop, first, "right")] - 1


def equal_classes(text: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """A number for each string of ``size`` bytes, the same for equal ones."""
    strings = np.lib.stride_tricks.as_strided(text, (len(text) - size + 1, size), (1, 1))[at]
    array = pa.FixedSizeBinaryArray.from_buffers(pa.binary(size), len(at), [None, pa.py_buffer(strings)])
    return array.dictionary_encode().indices.to_numpy().astype(np.int64)


def came_earlier(text: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """For each window, given by where it starts, whether an equal one stands before it in ``at``."""
    edge = length - RANKED
    tie = (equal_classes(text, at, edge) << 32) | equal_classes(text, at + length - edge, edge)
    _, tie, size = np.unique(tie, return_inverse=True, return_counts=True)
    earlier, open_ = np.zeros(len(at), bool), np.flatnonzero(size[tie] > 1)
    if not len(open_):
        return earlier
    ranked = (np.arange(0, len(text), MODULUS)[:, None] + COVER).ravel()
    ranked = ranked[ranked <= len(text) - MODULUS]
    block = np.zeros(len(text) + MODULUS, np.int64)
    block[ranked] = equal_classes(text, ranked, MODULUS)
    at, tie = at[open_], tie[open_]
    shift = (COVER[None, :] - at[:, None]) % MODULUS  # to each ranked position close behind
    place = at[:, None] + shift
    rank = np.unique((block[place] << 32) | block[place + MODULUS], return_inverse=True)[1].reshape(place.shape)
    # Equal windows share the entry of the shift that takes both to ranked positions.
    entry = ((tie[:, None] * MODULUS + shift) * (int(rank.max()) + 1) + rank).ravel()
    _, first, entry = np.unique(entry, return_index=True, return_inverse=True)
    earliest = (first[entry] // len(COVER)).reshape(place.shape).min(axis=1)
    earlier[open_] = earliest < np.arange(len(at))
    return earlier


def earlier_in_turns(text: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """``came_earlier`` with bounded memory, however many windows share a key.

    Stretches of the text are searched one by one.  What is left holds no window twice in a stretch, so
    digests of whole windows deal it evenly into turns, in which equal windows meet."""
    if len(text) <= 2 * CHUNK:
        return came_earlier(text, at, length)
    earlier, step = np.zeros(len(at), bool), max(CHUNK // 2, 1)
    for a in range(0, len(at), step):
        here = at[a:a + step]
        earlier[a:a + step] = came_earlier(text[here[0]:here[-1] + length], here - here[0], length)
    left = np.flatnonzero(~earlier)
    words, digest = np.ndarray(len(text) - 7, "<u8", text, strides=(1,)), np.zeros(len(left), np.uint64)
    for shift in (*range(0, length - 8, 8), length - 8):
        digest ^= words[at[left] + shift]
        digest *= np.uint64(0x9E3779B97F4A7C15)
        digest ^= digest >> np.uint64(32)
    turn = digest % np.uint64(len(left) * length // (2 * CHUNK) + 1)
    order = np.argsort(turn, kind="stable")
    windows = np.lib.stride_tricks.as_strided(text, (len(text) - length + 1, length), (1, 1))
    for rows in np.split(left[order], np.flatnonzero(np.diff(turn[order])) + 1):
        earlier[rows] = came_earlier(windows[at[rows]].ravel(), np.arange(len(rows)) * length, length)
    return earlier


def bucketed(docs: list[tuple[int, int, int, bytes]], length: int) -> pa.Table:
    """The pieces of a block of documents (id, hash, offset, text); those known to be repeats have no key."""
    docs.sort(key=lambda d: d[:3])
    docs = [d for before, d in zip([None, *docs], docs) if before is None or before[:3] != d[:3]]
    whole = b"".join(d[3] for d in docs)
    ends = np.cumsum([len(d[3]) for d in docs])
    keys, first, last = runs(np.frombuffer(whole, np.uint8), ends, length)
    owner = np.searchsorted(ends, first, "right")
    shift = np.array([d[2] for d in docs], np.int64) - ends + np.array([len(d[3]) for d in docs], np.int64)
    texts, seen = [], set()
    for a, b in zip(first.tolist(), (last + length).tolist()):
        text = whole[a:b]
        texts.append(None if text in seen else text)
        seen.add(text)
    texts = pa.array(texts, pa.binary())
    ids, hashes = (np.array([d[i] for d in docs], np.int64)[owner] for i in (0, 1))
    return pa.Table.from_arrays([pa.array(keys, mask=texts.is_null().to_numpy(zero_copy_only=False)), pa.array(ids), pa.array(hashes),
                                 pa.array(first + shift[owner]), pa.array(last + length + shift[owner]), texts], schema=PIECE)


def repeats_in(bucket: pa.Table, length: int) -> Iterator[pa.Table]:
    """The spans of a bucket's pieces that came earlier."""
    known = bucket.column("key").is_null().to_numpy()
    yield bucket.filter(pa.array(known)).select(SPAN)

    def shared(pieces: pa.Table) -> pa.Table:
        """Pieces whose key others have, too."""
        _, key, count = np.unique(pieces.column("key").to_numpy(), return_inverse=True, return_counts=True)
        return pieces.take(pa.array(np.flatnonzero(count[key] > 1)))

    pieces = shared(bucket.filter(pa.array(~known)))
    doc, hash_, start, key = (pieces.column(c).to_numpy() for c in ("doc", "hash", "start", "key"))
    order = np.lexsort((start, hash_, doc))
    if len(order):  # rows that repeat a document in full are one document
        same = (np.diff(doc[order]) == 0) & (np.diff(hash_[order]) == 0) & (np.diff(start[order]) == 0)
        pieces = pieces.take(pa.array(order[np.append(True, ~same)]))
    text = pieces.column("text").combine_chunks()
    kind = text.dictionary_encode()
    kind = (kind.combine_chunks() if isinstance(kind, pa.ChunkedArray) else kind).indices.to_numpy()
    again = np.ones(len(kind), bool)
    again[np.unique(kind, return_index=True)[1]] = False
    yield pieces.filter(pa.array(again)).select(SPAN)

    pieces = shared(pieces.filter(pa.array(~again)))
    key, size = pieces.column("key").to_numpy(), (pieces.column("end").to_numpy() - pieces.column("start").to_numpy())
    by_key = np.argsort(key, kind="stable")
    chunk = np.cumsum(size[by_key]) // CHUNK
    chunk = chunk[np.searchsorted(key[by_key], key[by_key])]  # pieces with one key stay together
    for rows in np.split(by_key, np.flatnonzero(np.diff(chunk)) + 1):
        if len(rows):
            yield _search(pieces.take(pa.array(np.sort(rows))), length)


def _search(pieces: pa.Table, length: int) -> pa.Table:
    """The spans of some pieces, in order of the documents, that came earlier in one of them."""
    text = np.frombuffer(b"".join(pieces.column("text").to_pylist()), np.uint8)
    start, size = pieces.column("start").to_numpy(), pieces.column("end").to_numpy() - pieces.column("start").to_numpy()
    offset = np.cumsum(size) - size
    windows = size - length + 1
    at = np.repeat(offset - np.cumsum(windows) + windows, windows)
    at += np.arange(len(at))
    at = at[earlier_in_turns(text, at, length)]
    owner = np.searchsorted(offset, at, "right") - 1
    new = np.append(True, (np.diff(at) != 1) | (np.diff(owner) != 0))[:len(at)]
    first, last = np.flatnonzero(new), np.flatnonzero(np.append(new[1:], True))[:new.sum()]
    owner, move = owner[first], (start - offset)[owner[first]]
    return pa.Table.from_arrays([pieces.column("doc").take(pa.array(owner)), pieces.column("hash").take(pa.array(owner)),
                                 pa.array(at[first] + move), pa.array(at[last] + length + move)], names=SPAN)


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """(doc, hash, start, end): the longest spans, in bytes, that are covered by earlier strings.

    The number of buckets grows with the text, so that a bucket always fits a task."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // SHARE))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pack() -> Iterator[pa.RecordBatch]:
            table = bucketed(held, length)
            bucket = (pc.fill_null(table.column("key"), 0).to_numpy() % buckets).astype(np.int32)
            settled = np.flatnonzero(table.column("key").is_null().to_numpy())
            bucket[settled] = settled % buckets  # these need not meet others
            order = np.argsort(bucket, kind="stable")
            table, bucket = table.take(pa.array(order)).combine_chunks(), bucket[order]
            cuts = [0, *(np.flatnonzero(np.diff(bucket)) + 1), len(bucket)] if len(bucket) else [0]
            packed, sizes = [], []
            for a, b in zip(cuts, cuts[1:]):
                part = pa.RecordBatch.from_arrays([c.combine_chunks() for c in table.slice(a, b - a).columns], schema=PIECE).serialize()
                packed.append(codec.compress(part, asbytes=True))
                sizes.append(part.size)
            yield pa.RecordBatch.from_arrays([pa.array(bucket[cuts[:-1]]), pa.array(sizes, pa.int64()), pa.array(packed, pa.binary())],
                                             names=["bucket", "size", "pieces"])

        codec = pa.Codec("zstd", compression_level=3)
        held, size = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                for doc, hash_, text in zip(*(c.to_pylist() for c in batch.slice(at, 64).columns)):
                    for offset in range(0, len(text) - length + 1, BLOCK):
                        held.append((doc, hash_, offset, text[offset:offset + BLOCK + length - 1]))
                        size += len(held[-1][3])
                        if size >= BLOCK:
                            yield from pack()
                            held, size = [], 0
        if held:
            yield from pack()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, parts = pa.Codec("zstd"), []
        for batch in batches:
            for size, pieces in zip(batch.column(1).to_pylist(), batch.column(2)):
                parts.append(pa.ipc.read_record_batch(codec.decompress(pieces.as_buffer(), size), PIECE))
        if parts:
            bucket = pa.Table.from_batches(parts).combine_chunks()
            parts.clear()
            for found in repeats_in(bucket, length):
                yield from found.to_batches()

    found = (docs.mapInArrow(deal, "bucket int, size bigint, pieces binary").repartitionById(buckets, "bucket")
             .mapInArrow(search, "doc bigint, hash bigint, start bigint, end bigint"))
    before = Window.partitionBy("doc", "hash").orderBy("start", "end")
    island = F.sum((F.col("start") > F.coalesce("_reach", F.lit(-1))).cast("int")).over(before)
    return (found.withColumn("_reach", F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1)))
            .withColumn("_island", island).groupBy("doc", "hash", "_island")
            .agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("_island"))


def remove_repeated_strings(docs: DataFrame, length: int = 100, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add ``kept``, the UTF-8 bytes of each text without those covered by a string of ``length`` bytes that
    starts earlier, and ``removed``, the spans (start, end) that are missing.

    Earlier means in a document with a smaller id, or further ahead in the same one.  Strings may
    overlap, are judged on the given texts and never reach from one document into the next.  A cut may fall inside a
    character, so ``kept`` is binary.  A null text is empty; a null id comes first.  Different texts with one id are ordered
    by a hash; rows that repeat both id and text are one document, and each gets its result.  All rows and other
    columns stay; columns that already have the new names are replaced.
    """
    if length < SHORTEST:
        raise ValueError(f"repeated strings must have {SHORTEST} bytes at least")
    docs = docs.drop("kept", "removed")
    doc, hash_ = unused(docs, "_doc"), unused(docs, "_hash")
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    docs = docs.withColumns({doc: F.coalesce(F.col(id_col).cast("bigint"), F.lit(-(1 << 63))), hash_: F.xxhash64(text)})
    with shuffles_removed(docs.sparkSession):
        spans = repeated_spans(docs.where(F.octet_length(text) >= length).select(doc, hash_, text.cast("binary").alias("text")), length)
        spans = saved(spans.groupBy(F.col("doc").alias(doc), F.col("hash").alias(hash_)).agg(
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("removed")), "repeated-strings")
    found = docs.join(spans, [doc, hash_], "left").drop(doc, hash_).withColumns({
        "removed": F.coalesce("removed", F.array().cast(spans.schema["removed"].dataType)), "kept": text.cast("binary")})
    rest = [c for c in found.columns if c not in ("removed", "kept")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, 256) for whole in batches for at in range(0, whole.num_rows, 256)):
            kept = []
            for whole, removed in zip(batch.column(batch.num_columns - 1).to_pylist(), batch.column(batch.num_columns - 2).to_pylist()):
                edges = [0, *(x for span in removed for x in (span["start"], span["end"])), len(whole)]
                kept.append(b"".join(whole[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(kept, pa.binary())], names=batch.schema.names)

    found = found.select(*rest, "removed", "kept")
    return found.mapInArrow(cut, found.schema)
