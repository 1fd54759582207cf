"""A Naive Bayes classifier that trains in one pass and predicts without a shuffle."""

from collections.abc import Callable

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

# Features are hashed into this many buckets per class, so the model size does not grow with the data.
NUM_HASHED_FEATURES = 2**15
SMOOTHING = 0.02


def likeliest(labels: Column, chances: Column) -> Column:
    """Return the label with the highest probability."""
    return F.element_at(
        labels, F.array_position(chances, F.array_max(chances)).cast("int")
    )


def classify(
    examples: DataFrame, decision_rule: Callable[[Column, Column], Column] = likeliest
) -> DataFrame:
    """Add ``predicted`` to a materialized DataFrame with ``clues`` (feature tokens), ``split`` and ``label`` columns.

    Naive Bayes is fitted on the 'train' split, whose labels must come from a small, fixed set. Training only
    aggregates counts, so the result is independent of row order and partitioning. ``decision_rule`` derives the
    prediction from the labels and their probabilities. With no training rows, the prediction is null.
    """
    hashed = HashingTF(
        inputCol="clues", outputCol="features", numFeatures=NUM_HASHED_FEATURES
    ).transform(examples)
    training = hashed.filter(F.col("split") == "train")
    classes = sorted(row.label for row in training.select("label").distinct().collect())
    labels = F.lit(classes).cast(ArrayType(examples.schema["label"].dataType))
    if not classes:
        return examples.withColumn(
            "predicted", decision_rule(labels, F.lit(None).cast("array<double>"))
        )
    indexed = training.withColumn("label", F.array_position(labels, F.col("label")) - 1)
    scored = NaiveBayes(smoothing=SMOOTHING).fit(indexed).transform(hashed)
    return scored.withColumn("chances", vector_to_array("probability")).withColumn(
        "predicted", decision_rule(labels, F.col("chances"))
    )
