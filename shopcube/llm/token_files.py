"""Token ids of whole texts, stored as Parquet lists for selective reads.

``write_tokens`` encodes each text with a tokenizer of the ``tokenizers`` library and
writes the ids in ascending id order, one row per document:

* ``ids`` is a list column whose vocabulary fits one dictionary page, so values are stored
  as bit-packed dictionary indexes; the integer columns are delta-encoded;
* row groups and pages have a stated size, and Parquet's page indexes let a filter on the
  document id skip pages;
* ``n_tokens``, ``part`` and ``part_start`` answer questions about lengths and positions
  without reading any ids.

``read_tokens`` returns the stored rows with each document's position in the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopcube.llm.workers import reused

#: Words kept with their ids in one Python worker, those of them kept at first sight, and the longest word that is kept.
KNOWN_WORDS, FIRST_WORDS, KNOWN_LENGTH = 400_000, 100_000, 40
#: Places in which words that were met are marked.
MET_WORDS = 1 << 23
STOPS = ".,;:!?"
#: Separators for Python's split() that the tokenizers' patterns do not take as white space.
ODD_SEPARATORS = "\x1c\x1d\x1e\x1f\x85"


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids.

    ``words_apart`` says that the vocabulary ignores case and white space, and never looks
    across white space or from letters to punctuation.  The ids of a text are then those of its words in a row, and a word met before is
    looked up instead of encoded again.
    """

    def __init__(self, tokenizer_json: str, words_apart: bool):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are plain text
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words_apart = words_apart
        self.known = _Words(self._plain, self.tokenizer.model)

    def _plain(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.asarray(ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        if not self.words_apart or any(c in text for c in ODD_SEPARATORS):
            return self._plain(text)
        return b"".join(map(self.known.__getitem__, text.split()))


class _Words(dict):
    """Ids of words.  Most different words are met only once, so all but the first are kept when they come again."""

    def __init__(self, encode, model):
        super().__init__()
        self.encode, self.model = encode, model
        self.met = bytearray(MET_WORDS)  # by hash, so a few words are kept too early

    def __missing__(self, word: str) -> bytes:
        core = word.rstrip(STOPS)
        if word.isascii() and (small := word.lower()) != word:
            ids = self[small]
        elif core != word and core[-1:].lower().isalpha():  # stops after a letter are encoded apart
            ids = self[core] + self[word[len(core):]]
        elif word.isascii() and word.isalpha():  # nothing to normalise or to split
            ids = np.asarray([token.id for token in self.model.tokenize(word)], "<u4").tobytes()
        else:
            ids = self.encode(word)
        if len(self) < KNOWN_WORDS and len(word) <= KNOWN_LENGTH:
            spot = hash(word) % MET_WORDS
            if self.met[spot] or len(self) < FIRST_WORDS:
                self[word] = ids
            self.met[spot] = 1
        return ids


def id_lists(encoded: list[bytes]) -> pa.ListArray:
    """An Arrow list column from each row's ids in bytes."""
    offsets = np.zeros(len(encoded) + 1, np.int32)
    np.cumsum([len(x) // 4 for x in encoded], out=offsets[1:])
    return pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(encoded), "<i4")))


def slices(batch: pa.RecordBatch, rows: int = 500) -> Iterator[pa.RecordBatch]:
    """Parts of a batch, so that long texts and their ids are in memory only in part."""
    return (batch.slice(at, rows) for at in range(0, batch.num_rows, rows))


def encode_ordered(docs: DataFrame, tokenizer_path: str, *, end_id: int | None = None,
                   words_apart: bool = False, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Token ids per document, in ascending id order over all partitions.

    Columns: the id, ``ids``, ``n_tokens``, ``part`` (partition) and ``part_start`` (ids before
    the document in its partition).  A null or empty text has no ids but the end id, if one is
    given.  Null ids come first; rows that repeat an id are all kept; other columns are ignored.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        rules = docs.sparkSession.sparkContext.broadcast(file.read())  # one vocabulary file
    end = b"" if end_id is None else np.asarray([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = reused(TextEncoder, rules.value, words_apart), TaskContext.get().partitionId(), 0
        for batch in (x for whole in batches for x in slices(whole)):
            encoded = [encoder.encode(t or "") + end for t in batch.column(1).to_pylist()]
            n = np.array([len(x) // 4 for x in encoded], np.int64)
            before = start + np.cumsum(n) - n
            start += int(n.sum())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), id_lists(encoded), pa.array(n),
                 pa.array(np.full(len(n), part, np.int32)), pa.array(before)],
                names=["id", "ids", "n_tokens", "part", "part_start"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.repartitionByRange("id").sortWithinPartitions("id")
            .mapInArrow(encode, f"id {kind}, ids array<int>, n_tokens bigint, part int, part_start bigint")
            .withColumnRenamed("id", id_col))


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, *, row_group_mb: int = 32,
                 page_kb: int = 256, **encoding) -> None:
    """Encode ``docs`` (see ``encode_ordered``) and write the token files to a new folder."""
    (encode_ordered(docs, tokenizer_path, **encoding).write
     .option("parquet.writer.version", "PARQUET_2_0")  # delta encoding where no dictionary is used
     .option("parquet.enable.dictionary", "true")
     .option("parquet.block.size", row_group_mb << 20)
     .option("parquet.page.size", page_kb << 10)
     .parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The stored rows with ``start``, the number of ids of all documents before them.

    Only the columns that a query uses are read: lengths and positions need no ids.
    """
    rows = spark.read.parquet(path)
    # One short row for each written file: few enough for one task to number and for all to hold.
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("_n")).select(
        F.col("part").alias("_part"),
        (F.sum("_n").over(Window.orderBy("part")) - F.col("_n")).alias("_before"))
    return (rows.join(F.broadcast(parts), F.col("part") == F.col("_part"))
            .withColumn("start", F.col("_before") + F.col("part_start"))
            .drop("_part", "_before", "part", "part_start"))
