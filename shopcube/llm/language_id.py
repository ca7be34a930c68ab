"""Language identification with hyperdimensional profiles.

Each letter has a random vector of +1 and -1.  A run of three letters is bound into one
vector: the product of the three letters' vectors, each rotated by its place in the run, so
that "abc" and "cba" differ.  A text's profile is the sum of the vectors of all its runs, and
a language's prototype the sum of its texts' profiles, each scaled to length one.  A text
gets the language whose prototype has the largest cosine with its profile.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopcube.llm.token_files import slices
from shopcube.llm.workers import reused

#: Length of the vectors, and letters told apart (0 stands for what lies between words).
DIMENSIONS, LETTERS = 512, 64
UNKNOWN = "und"


@cache
def letter_codes() -> np.ndarray:
    """A code for each Unicode character: a to z have their own, all other letters share the
    rest, upper case goes with lower case, and everything else is 0."""
    codes = np.zeros(0x110000, np.uint8)
    for i in range(0x110000):
        if (c := chr(i)).isalpha():
            low = ord(c.lower()[0])
            codes[i] = low - 96 if 97 <= low <= 122 else 27 + low % (LETTERS - 27)
    return codes


class Profiler:
    """Turns texts into profiles.  Vectors of letter runs are made when a run first occurs."""

    def __init__(self, seed: int = 7):
        letters = np.random.default_rng(seed).choice(np.array([-1, 1], np.float32), (LETTERS, DIMENSIONS))
        self.places = [np.roll(letters, shift, axis=1) for shift in (2, 1, 0)]
        self.row = np.full(LETTERS ** 3, -1, np.int32)
        self.vectors, self.made = np.empty((1024, DIMENSIONS), np.float32), 0  # room, and rows in use
        self.part = np.empty((256, DIMENSIONS), np.float32)  # vectors that are summed up at once

    def _rows(self, runs: np.ndarray) -> np.ndarray:
        new = runs[self.row[runs] < 0]
        if len(new):
            first, second, third = new // LETTERS ** 2, new // LETTERS % LETTERS, new % LETTERS
            end = self.made + len(new)
            if end > len(self.vectors):
                self.vectors = np.concatenate([self.vectors, np.empty((end, DIMENSIONS), np.float32)])
            self.vectors[self.made:end] = self.places[0][first] * self.places[1][second] * self.places[2][third]
            self.row[new] = np.arange(self.made, end)
            self.made = end
        return self.row[runs]

    def profile(self, text: str | None) -> np.ndarray | None:
        """The text's profile at length one, or None for a text without letters."""
        codes = letter_codes()[np.frombuffer((text or "").encode("utf-32-le", "replace"), np.uint32)]
        if not codes.any():
            return None
        codes = np.concatenate([[0], codes, [0]]).astype(np.int32)
        codes = codes[(codes > 0) | np.concatenate([[True], codes[:-1] > 0])]  # one gap between words
        if codes[-1]:
            codes = np.append(codes, 0)
        runs, times = np.unique((codes[:-2] * LETTERS + codes[1:-1]) * LETTERS + codes[2:], return_counts=True)
        rows, times = self._rows(runs), times.astype(np.float32)
        total = np.zeros(DIMENSIONS, np.float32)
        for at in range(0, len(rows), len(self.part)):
            here = slice(at, at + len(self.part))
            part = np.take(self.vectors, rows[here], axis=0, out=self.part[:len(rows[here])], mode="clip")
            total += np.einsum("i,ij->j", times[here], part)  # unlike @, starts no threads beside Spark's tasks
        return total / max(np.linalg.norm(total), 1e-12)


def fit_languages(labelled: DataFrame, *, most_texts: int = 20_000, id_col: str = "doc_id",
                  text_col: str = "text", lang_col: str = "lang", seed: int = 7) -> dict[str, np.ndarray]:
    """A prototype for each language of the labelled rows.

    ``most_texts`` bounds the sample of each language: about so many of its rows are drawn, at random
    but repeatably, and all if there are fewer.  Rows are told apart by id and text, so copies of a text
    are drawn one by one; ``id_col`` is needed only if some language has more rows than that.  Rows without a language, or with ``und``, teach nothing.  Only one summed vector
    for each language and partition leaves the executors' tasks.
    """
    labelled = labelled.where(F.col(lang_col) != UNKNOWN)
    sizes = labelled.groupBy(F.col(lang_col).alias("lang")).count().where(F.col("count") > most_texts).collect()
    if sizes:
        shares = F.create_map(*(F.lit(x) for r in sizes for x in (r["lang"], int(most_texts / r["count"] * (1 << 30)))))
        drawn = F.pmod(F.xxhash64(id_col, text_col, F.lit(seed)), F.lit(1 << 30))
        labelled = labelled.where(drawn < F.coalesce(F.try_element_at(shares, F.col(lang_col)), F.lit(1 << 30)))
    rows = labelled.select(F.col(text_col).cast("string").alias("text"), F.col(lang_col).alias("lang"))

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        profile, sums = reused(Profiler, seed).profile, {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                if (p := profile(text)) is not None:
                    sums[lang] = sums.get(lang, 0) + p.astype(np.float64)
        if sums:
            yield pd.DataFrame({"lang": list(sums), "place": [list(range(DIMENSIONS))] * len(sums), "total": list(sums.values())})

    sums = (rows.mapInPandas(add_up, "lang string, place array<int>, total array<double>")
            .select("lang", F.explode(F.arrays_zip("place", "total")).alias("x"))
            .groupBy("lang", "x.place").agg(F.sum("x.total").alias("total"))
            .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "total"))).alias("v"))
            .orderBy("lang").select("lang", "v.total"))
    return {lang: np.array(v) / max(np.linalg.norm(v), 1e-12) for lang, v in sums.collect()}


def predict_languages(docs: DataFrame, prototypes: dict[str, np.ndarray], text_col: str = "text",
                      seed: int = 7) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the cosine with the winning prototype (0 if negative).

    Whole texts are read.  A null text, one without letters, or any text when no language was
    learned gets ``und`` and 0.  Equal cosines go to the language that comes first in the alphabet.
    """
    names = sorted(prototypes)
    matrix = np.array([prototypes[n] for n in names]).reshape(len(names), DIMENSIONS)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        profile = reused(Profiler, seed).profile
        for batch in (x for whole in batches for x in slices(whole)):
            langs, scores = [], []
            for text in batch.column(batch.num_columns - 1).to_pylist():
                found = profile(text) if names else None
                cosines = [0.0] if found is None else matrix @ found
                best = int(np.argmax(cosines))
                langs.append(UNKNOWN if found is None else names[best])
                scores.append(min(1.0, max(0.0, float(cosines[best]))))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                names=[*kept, "lang_pred", "score"])

    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    schema = docs.select(*kept).schema.add("lang_pred", "string").add("score", "double")
    return docs.select(*kept, F.col(text_col).cast("string").alias("_text")).mapInArrow(predict, schema)
