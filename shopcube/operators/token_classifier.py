"""Learn a token's feature category from its text (MLlib, distributed training).

The keyword rules label part of the distinct tokens.  A multinomial Naive Bayes model
over hashed character trigrams and words of the lower-cased token learns those labels,
then files every token the rules leave untagged under its most likely category.
A token with several labels trains on the first one in rule order.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from shopcube.operators.features import LABELS, feature_token_labels

NUM_FEATURES = 1 << 18

def token_terms(token: Column) -> Column:
    """Character trigrams of the padded lower-cased token, plus its words."""
    t = F.concat(F.lit(" "), F.lower(token), F.lit(" "))
    grams = F.expr("transform(sequence(1, greatest(length(_t) - 2, 1)), i -> substring(_t, i, 3))")
    words = F.split(F.lower(token), r"\s+")
    return F.array_union(grams, words), t

def with_terms(df: DataFrame, col: str = "token") -> DataFrame:
    terms, padded = token_terms(F.col(col))
    return df.withColumn("_t", padded).withColumn("terms", terms).drop("_t")

def labelled_tokens(tokens: DataFrame) -> DataFrame:
    """(token, category) for tokens the rules tag, first label in rule order."""
    labels = feature_token_labels(tokens)
    category = F.coalesce(*[F.when(F.col(lb), F.lit(lb)) for lb in LABELS])
    return labels.select("token", category.alias("category"), "is_description")

def train(labelled: DataFrame, smoothing: float = 0.1) -> PipelineModel:
    stages = [
        StringIndexer(inputCol="category", outputCol="label", handleInvalid="skip"),
        HashingTF(inputCol="terms", outputCol="features", numFeatures=NUM_FEATURES),
        NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing,
                   modelType="multinomial"),
    ]
    model = Pipeline(stages=stages).fit(with_terms(labelled))
    indexer = model.stages[0]
    to_name = IndexToString(inputCol="prediction", outputCol="predicted",
                            labels=indexer.labels)
    # Prediction needs no label column, so the fitted indexer is left out.
    return PipelineModel(stages=[*model.stages[1:], to_name])

def classify(model: PipelineModel, tokens: DataFrame) -> DataFrame:
    """Predicted category and its probability for each token."""
    scored = model.transform(with_terms(tokens))
    from pyspark.ml.functions import vector_to_array
    probs = vector_to_array(F.col("probability"))
    return scored.select("token", "predicted",
                         F.array_max(probs).cast(DoubleType()).alias("confidence"))

def held_out_split(labelled: DataFrame, test_share: float = 0.2) -> tuple[DataFrame, DataFrame]:
    """Deterministic split by a hash of the token text."""
    bucket = F.pmod(F.xxhash64("token"), F.lit(1000)) < int(test_share * 1000)
    return labelled.where(~bucket), labelled.where(bucket)

def accuracy(model: PipelineModel, test: DataFrame) -> DataFrame:
    """One row: held-out accuracy and the number of test tokens."""
    scored = classify(model, test.select("token")).join(test, "token")
    return scored.agg(F.avg((F.col("predicted") == F.col("category")).cast("double"))
                      .alias("accuracy"), F.count(F.lit(1)).alias("tokens"))
