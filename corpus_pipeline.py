"""From raw documents to token ids for training, stage by stage.

Each stage takes (spark, docs, folder) and returns the documents that go on, with their columns; the
last one returns token ids.  ``run`` writes each stage's result as Parquet below
``spark.checkpoint.dir`` and reads it back, so a failed run loses one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopcube.llm import byte_bpe, language_id, minhash_dedup, mixture, span_dedup
from shopcube.llm.jobs import WORD, tokenizer_file
from shopcube.llm.storage import read_table, saved


#: Columns that the stages use; a stage sees all others under names that clash with none of its own.
OWN_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filtering(stage: Callable) -> Callable:
    """A stage that returns the columns of its documents, whatever their names."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        aside = {c: f"_extra{i}" for i, c in enumerate(docs.columns) if c not in OWN_COLUMNS}
        kept = stage(spark, docs.withColumnsRenamed(aside), folder)
        return kept.withColumnsRenamed({new: old for old, new in aside.items()}).select(docs.columns)

    return run_stage


@filtering
def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without any letter, and fill in missing languages.

    Null and empty texts have no letter.  If no document is labelled, no language can be learned; all
    get ``und`` and go on.
    """
    found = language_id.predict_languages(docs, language_id.fit_languages(docs))
    lettered = found.where((F.col("lang_pred") != language_id.UNKNOWN) | F.col("text").rlike(r"\p{L}"))
    return lettered.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


@filtering
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: that with the smallest id.  Documents without
    words are no duplicates; rows that repeat both id and text are kept or dropped together."""
    dropped = minhash_dedup.text_groups(docs).where("not kept").select("doc_id", "text_hash")
    return docs.withColumn("text_hash", F.xxhash64("text")).join(
        saved(dropped, "dropped"), ["doc_id", "text_hash"], "left_anti").select(docs.columns)


@filtering
def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut out passages that an earlier document already holds.  A document stays even if nothing is left
    of its text; null texts stay null."""
    return span_dedup.remove_repeats(docs).withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


@filtering
def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents so that sources weigh 1, 2 and 3 in turn, none more than three times.  A null source
    is a source; a document that is taken several times is repeated."""
    sized = docs.withColumn("_words", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)))
    return mixture.mixed(mixture.plan_mixture(sized, [1, 2, 3], size_col="_words")).select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text; a null text is empty."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.encode_texts(docs.select("doc_id", "lang", "source", "text"), ranks, decoded_col="decoded")
    whole = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return encoded.select("doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"), whole.alias("decodes"))


STAGES = [
    ("identify languages", identify_languages),
    ("drop near-duplicates", drop_near_duplicates),
    ("cut repeated passages", cut_repeated_passages),
    ("mix sources", mix_sources),
    ("encode tokens", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
