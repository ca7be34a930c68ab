"""Split the pipe-separated features text and tag each token with keyword rules.

A product's ``features`` column is a repeating group.  It is split into one row per
token position, each token is tagged by case-insensitive substring rules (a token may
carry several labels), and the labelled tokens are collapsed back into seven
space-joined columns per product.  Tagging is a pure function of the token, so it runs
row by row in generated code with no join back to a label table.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopcube.functions.text import trim_spaces


@dataclass(frozen=True)
class KeywordRule:
    """One alternative of a label: the lower-cased token must contain any of ``any_of``
    (when given), all of ``all_of``, none of ``none_of``, or equal one of ``equals``."""

    any_of: tuple[str, ...] = ()
    all_of: tuple[str, ...] = ()
    none_of: tuple[str, ...] = ()
    equals: tuple[str, ...] = ()

    def predicate(self, lowered: Column) -> Column:
        parts: list[Column] = []
        if self.equals:
            parts.append(lowered.isin(*self.equals))
        if self.any_of:
            parts.append(_any(lowered.contains(k) for k in self.any_of))
        for k in self.all_of:
            parts.append(lowered.contains(k))
        if self.none_of:
            parts.append(~_any(lowered.contains(k) for k in self.none_of))
        out = parts[0]
        for p in parts[1:]:
            out = out & p
        return out


def _any(preds) -> Column:
    preds = list(preds)
    out = preds[0]
    for p in preds[1:]:
        out = out | p
    return out


# The catalogue's tagging rules: label -> alternatives (a label applies if any matches).
FEATURE_RULES: dict[str, tuple[KeywordRule, ...]] = {
    "composition": (KeywordRule(any_of=("lining", "lined", "%")),),
    "colour": (
        KeywordRule(any_of=("available in",), none_of=("size", "online", "also")),
        KeywordRule(any_of=("colour",), none_of=("sale", "photo")),
        KeywordRule(any_of=("choose from burgundy", "choose from either blue or pink",
                            "denim marl.", "hot pink.", "pink.", "pale pink/")),
        KeywordRule(equals=("navy.",)),
    ),
    "age": (KeywordRule(any_of=("age", "months", "mths", "birth", "years", "month"),
                        none_of=("page", "luggage", "colour", "storage", "pregnancy")),),
    "time": (KeywordRule(any_of=("minutes", "mins")),),
    "weight": (KeywordRule(all_of=("kg", "weigh")),),
    "length_size": (KeywordRule(any_of=("cm", "quot", "square", "size", "metres", "mm"),
                                none_of=("fit", "love", "toy", "trimester")),),
}

LABELS = tuple(FEATURE_RULES)


def keyword_tag(df: DataFrame, col: str, rules: dict[str, tuple[KeywordRule, ...]] = FEATURE_RULES,
                description_label: str | None = "is_description") -> DataFrame:
    """Add one boolean column per label; optionally ``is_description`` for a non-empty
    token that no rule tags.  NULL tokens get NULL labels."""
    lowered = F.lower(F.col(col))
    tagged = df.withColumns({label: _any(r.predicate(lowered) for r in alts)
                             for label, alts in rules.items()})
    if description_label:
        tagged = tagged.withColumn(
            description_label,
            ~_any(F.col(label) for label in rules) & (F.col(col) != F.lit("")))
    return tagged


def split_repeating_group(df: DataFrame, col: str, sep: str, pos_col: str = "pos",
                          out_col: str = "token") -> DataFrame:
    """One row per piece of ``col`` split on the literal ``sep``, empty pieces kept,
    with its 1-based position and the piece stripped of surrounding spaces."""
    pieces = F.split(F.col(col), re.escape(sep), -1)
    return (df.select("*", F.posexplode(pieces).alias("_pos", "_piece"))
              .withColumn(pos_col, (F.col("_pos") + 1).cast("int"))
              .withColumn(out_col, trim_spaces("_piece"))
              .drop("_pos", "_piece"))


def feature_tokens(product_feed: DataFrame) -> DataFrame:
    """Distinct (product_code, features) pairs split into (product_code, features, pos, token).

    Distinct before explode: repeated listings of a product carry the same text."""
    pairs = (product_feed
             .select("product_code", F.coalesce(F.col("features"), F.lit("")).alias("features"))
             .distinct())
    return split_repeating_group(pairs, "features", "|").select(
        "product_code", "features", "pos", "token")


def feature_token_labels(tokens: DataFrame) -> DataFrame:
    """Labels of every distinct token."""
    return keyword_tag(tokens.select("token").distinct(), "token")


def product_features(product_feed: DataFrame) -> DataFrame:
    """Seven space-joined feature columns of every non-NULL product code: tokens ordered by source
    text, then position; repeats kept; a column without tokens is NULL.

    Tokens are tagged and joined inside the row of their text, so no token is shuffled and a text's
    memory grows with its length only.  The few different texts of a product are then put together."""
    texts = (product_feed.where(F.col("product_code").isNotNull())
             .select("product_code", F.coalesce("features", F.lit("")).alias("features")).distinct()
             .withColumn("_tokens", F.transform(F.split("features", re.escape("|"), -1), trim_spaces)))

    def tagged(label: str):
        return lambda token: _any(r.predicate(F.lower(token)) for r in FEATURE_RULES[label])

    def untagged(token: Column) -> Column:
        return (token != F.lit("")) & ~_any(tagged(label)(token) for label in LABELS)

    picks = {f"{label}_feature": tagged(label) for label in LABELS} | {"description_feature": untagged}
    # No token that is picked is empty, so an empty text means that there was none.
    per_text = texts.select("product_code", F.struct("features", *[
        F.nullif(F.array_join(F.filter("_tokens", pick), " "), F.lit("")).alias(name)
        for name, pick in picks.items()]).alias("_text"))
    ordered = per_text.groupBy("product_code").agg(F.sort_array(F.collect_list("_text")).alias("_texts"))
    return ordered.select("product_code", *[
        F.nullif(F.array_join(F.col("_texts")[name], " "), F.lit("")).alias(name) for name in picks])
