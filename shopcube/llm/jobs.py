"""Jobs over a folder of tables: each takes (spark, folder) and returns its result."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopcube.llm import (
    byte_bpe, chat_views, language_id, minhash_dedup, mixture, neighbour_graph, repeated_strings, sharding,
    span_dedup, token_files, vector_dedup,
)
from shopcube.llm.storage import read_table
from shopcube.session import fresh_dir

#: What counts as a word: anything between white space of ASCII.
WORD = r"[^\x20\x09-\x0D]+"


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to files, and return from these files each document's
    position, length and checksum, with which a training run can verify what it reads."""
    path = fresh_dir(spark, "tokens")
    token_files.write_tokens(read_table(spark, folder, "documents"), path, tokenizer_file("word_bpe_49k.json"),
                             end_id=2, words_apart=True)

    def checksum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (x for whole in batches for x in token_files.slices(whole)):
            ids = batch.column(3)
            raw, at = ids.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False), ids.offsets.to_numpy()
            sums = [zlib.crc32(raw[a:b].tobytes()) for a, b in zip(at, at[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())],
                                             names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return token_files.read_tokens(spark, path).select("doc_id", "start", "n_tokens", "ids").mapInArrow(
        checksum, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents into 40 shards with equal mixtures of sources and row counts one apart at
    most; sizes and checksums of the texts allow the shards to be verified."""
    sharded = sharding.interleave(read_table(spark, folder, "documents"), 40)
    return sharded.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("bigint").alias("size"),
        F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source")


def byte_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents with byte-level BPE, decode the ids again, and return digests of both."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.encode_texts(read_table(spark, folder, "documents").select("doc_id", "text"), ranks,
                                    decoded_col="decoded")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (x for whole in batches for x in token_files.slices(whole)):
            ids = batch.column(1)
            raw, at = ids.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False), ids.offsets.to_numpy()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(at[1:] - at[:-1], pa.int64()),
                 pa.array([sha256(raw[a:b].tobytes()).hexdigest() for a, b in zip(at, at[1:])]),
                 pa.array([sha256(x).hexdigest() for x in batch.column(2).to_pylist()])],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return encoded.select("doc_id", "ids", "decoded").mapInArrow(
        digest, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language.  One fifth of the documents is held out of learning, so
    that comparing their predictions with ``lang`` measures the accuracy."""
    docs = read_table(spark, folder, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0)
    prototypes = language_id.fit_languages(docs.where("not held_out"))
    return language_id.predict_languages(docs.select("doc_id", "held_out", "text"), prototypes).select(
        "doc_id", "held_out", "lang_pred", "score")


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group all embeddings with a cosine of 0.95 or more, and mark one of each group to be kept."""
    return vector_dedup.near_vectors(read_table(spark, folder, "embeddings"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest neighbours of every fiftieth embedding among all others."""
    return neighbour_graph.nearest(read_table(spark, folder, "embeddings"), "vec_id % 50 = 0")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents that are near-duplicates, and mark one of each group to be kept."""
    return minhash_dedup.near_duplicates(read_table(spark, folder, "documents").select("doc_id", "text"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Cut out of all documents the passages that an earlier document, or the same, already holds."""
    return span_dedup.remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))


def documents_without_long_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from all documents each byte covered by a string of 100 bytes that came earlier; counts and
    a digest of what is left allow the result to be verified."""
    found = repeated_strings.remove_repeated_strings(read_table(spark, folder, "documents").select("doc_id", "text"), 100)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return found.select("doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"),
                        F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def dialogue_views(spark: SparkSession, folder: str) -> DataFrame:
    """Render every conversation once from the view of each participant."""
    return chat_views.participant_views(read_table(spark, folder, "conversations"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents so that sources weigh 1, 2 and 3 in turn, and return how many words the
    mixture takes of each document."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"))
    return mixture.plan_mixture(docs, [1, 2, 3], size_col="size").select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("mix_shards")).alias("taken"),
        "source", "mix_shards")
