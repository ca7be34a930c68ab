"""Removing passages that repeat an earlier text.

A text is cut into sentences, and long ones into smaller parts.  From each part on, a span takes
consecutive parts until it holds at least 20 words, and is hashed.  Spans with equal hashes, in whatever texts of the table,
are the same passage; its first place (lowest id, then earliest in the text) stays, and every
part that another place covers is removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopcube.llm.storage import saved, unused
from shopcube.llm.token_files import slices
from shopcube.llm.workers import forget

#: Least number of words in a span.
SPAN_WORDS = 20
#: A sentence with the white space after it: up to its stops or the end of the line.
SENTENCE = regex.compile(r"[^.!?\n]*+(?:[.!?]++(?!\S)|[.!?]++(?=\S)[^.!?\n]*+)*+\s*+")
#: Characters from which a sentence is long, and its clauses.
LONG = 60
CLAUSE = regex.compile(r"[^,;:]++(?:[,;:]++\s*+|$)|[,;:]++\s*+")
#: A word with the white space after it, and how many words come to one after which a long clause is cut.
WORD = regex.compile(r"\s*+\S++\s*+|\s++")
CUT_WORDS = 8
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def pieces(clause: str) -> list[str]:
    """A long clause cut after words that their own hash chooses, so that copies of a passage are cut
    alike whatever stands around them, and after words met just before, for text that goes in circles."""
    if len(clause) <= LONG:
        return [clause]
    found, start = [], 0
    words = WORD.findall(clause)
    bare = [w.strip() for w in words]
    for end, word in enumerate(bare, 1):
        if end == len(words) or xxhash.xxh3_64_intdigest(word) % CUT_WORDS == 0 or word in bare[max(0, end - 5):end - 1]:
            found.append("".join(words[start:end]))
            start = end
    return found


def sentences(text: str) -> list[str]:
    """Parts of the text that add up to it: sentences, the long ones cut after their commas, and what is
    still long cut between words.

    A passage pasted into the middle of a part shares no span that starts in that part, so parts must be
    short against the passages looked for.
    """
    return [p for clause in clauses(text) for p in pieces(clause)]


def clauses(text: str) -> list[str]:
    """Sentences, the long ones cut after their commas."""
    parts = []
    for sentence in SENTENCE.findall(text):
        if len(sentence) > LONG:
            parts += CLAUSE.findall(sentence)
        elif sentence:
            parts.append(sentence)
    return parts


def spans(parts: list[str], least: int = SPAN_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """For each sentence that starts a span: the span's hash, and its number of sentences.

    White space does not count.  The last sentences of a text, with too few words left, start none.
    """
    words = [p.split() for p in parts]
    before = np.cumsum([0, *map(len, words)])
    ends = np.searchsorted(before, before[:-1] + least)
    lengths = (ends - np.arange(len(parts)))[ends <= len(parts)]
    one = np.array([xxhash.xxh3_64_intdigest(" ".join(w)) if w else 0 for w in words], np.uint64)
    hashes = np.zeros(len(lengths), np.uint64)
    for k in range(int(lengths.max(initial=0))):
        longer = np.flatnonzero(lengths > k)
        hashes[longer] = (hashes[longer] ^ one[longer + k]) * _FACTOR
        hashes[longer] ^= hashes[longer] >> np.uint64(29)
    return hashes.view(np.int64), lengths


def _all_spans(docs: DataFrame) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget()
        for batch in (x for whole in batches for x in slices(whole)):
            found = [spans(sentences(t or ""))[0] for t in batch.column(2).to_pylist()]
            sizes = [len(f) for f in found]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([np.empty(0, np.int64), *found])),
                 *(batch.column(c).take(pa.array(np.repeat(np.arange(len(sizes)), sizes))) for c in (0, 1)),
                 pa.array(np.concatenate([np.empty(0, np.int32), *(np.arange(n, dtype=np.int32) for n in sizes)]))],
                names=["span", "id", "version", "place"])

    return docs.mapInArrow(cut, "span bigint, id bigint, version bigint, place int")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the repeated passages cut out of ``text_col``, and ``removed``, the number of sentences cut,
    in whole or in part.

    All rows stay, even if nothing is left of their text, and so do all other columns (an older
    ``removed`` is replaced).  Null texts stay null.  Ids are integers; rows with a null id are not
    changed, but others may repeat them.  Rows with equal ids and texts count as one text: what only
    they share stays in each of them.  Different texts with equal ids are told apart by a hash.  A passage that a text repeats within itself stays once.
    """
    row = [F.col(id_col).cast("bigint"), F.xxhash64(F.col(text_col).cast("string"))]
    texts = docs.select(*row, F.col(text_col).cast("string")).toDF("id", "version", "text")
    found = saved(_all_spans(texts), "spans")
    # Spans are summed up to their first place; a span that fills the table arrives as one row per task.
    place = F.struct("id", "version", "place")
    # Written first, so that the join below can send them to all tasks if they are few, or else split
    # the span that fills the table.
    repeated = saved(found.groupBy("span").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                     .where("last > first").drop("last"), "repeated-spans")
    cuts = saved(found.join(repeated, "span").where(place > F.col("first")).where("id is not null")
                 .groupBy("id", "version").agg(F.collect_set("place").alias("_places")), "repeats")

    kept = [c for c in docs.columns if c != "removed"]
    at = kept.index(text_col)
    names = [*kept, "removed"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget()
        for batch in (x for whole in batches for x in slices(whole)):
            texts, removed = [], []
            for text, places in zip(batch.column(at).to_pylist(), batch.column(len(kept)).to_pylist()):
                gone, places = 0, sorted(places or [])
                if places and text:
                    cut_up = [pieces(c) for c in clauses(text)]
                    parts = [p for c in cut_up for p in c]
                    hashes, lengths = spans(parts)
                    change = np.zeros(len(parts) + 1, int)
                    np.add.at(change, places, 1)
                    np.add.at(change, np.array(places) + lengths[places], -1)
                    stays = np.cumsum(change[:-1]) == 0
                    # Where a text goes in circles, a span's repeats overlap its first place, which stays.
                    repeats = dict(zip(hashes[places[::-1]].tolist(), places[::-1]))
                    for first in np.setdiff1d(np.flatnonzero(np.isin(hashes, hashes[places])), places):
                        if repeats[int(hashes[first])] < first + lengths[first]:
                            stays[first:first + lengths[first]] = True
                    gone = len(np.unique(np.repeat(np.arange(len(cut_up)), [len(c) for c in cut_up])[~stays]))
                    text = "".join(p for p, s in zip(parts, stays) if s)
                texts.append(text)
                removed.append(gone)
            columns = [*batch.columns[:-1], pa.array(removed, pa.int32())]
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names=names)

    key, version, places = (unused(docs, c) for c in ("_id", "_version", "_places"))
    schema = docs.select(*[F.col(c).cast("string").alias(c) if c == text_col else F.col(c) for c in kept]).schema.add("removed", "integer")
    return (docs.select(*kept, row[0].alias(key), row[1].alias(version))
            .join(cuts.toDF(key, version, places), [key, version], "left").select(*kept, places).mapInArrow(cut, schema))
