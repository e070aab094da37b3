"""Predict an item's equipment type and impact from the tokens in its model name.

Purchases are first aggregated by name and type. Only catalogued names are used for training, so the training
set, the vocabulary and the number of classes are all bounded by the catalogue size.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer, IndexToString, StringIndexer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbontally.functions.text import is_blank, is_named_model, lower_case
from carbontally.operators.ranking import first_per_key
from carbontally.sources.scratch import stage

# Clipping log predictions to this bound keeps their exponential a positive, finite double.
_LOG_BOUND = 700.0

# The first token of a name is the product line, which predicts the type far better than sizes and numbers do.
_PRODUCT_LINE_WEIGHT = 5


def count_by_name_and_type(purchases: DataFrame) -> DataFrame:
    """Count ``rows`` per named ``modele`` and ``type_materiel``, treating blank types as null."""
    stated_type = F.when(
        ~is_blank(F.col("type_materiel")), F.col("type_materiel")
    ).alias("type_materiel")
    return (
        purchases.filter(is_named_model(F.col("modele")))
        .groupBy("modele", stated_type)
        .agg(F.count("*").alias("rows"))
    )


def get_most_frequent_types(counts: DataFrame) -> DataFrame:
    """Return the most frequent type for each model, with its count in ``rows``."""
    typed_counts = counts.filter("type_materiel IS NOT NULL").selectExpr(
        "modele", "type_materiel", "rows", "-rows AS rarity"
    )
    return first_per_key(typed_counts, ["modele"], ["rarity", "type_materiel"]).drop(
        "rarity"
    )


def _tokenize_model_name() -> Column:
    return F.split(lower_case(F.trim("modele")), r"[\p{IsWhite_Space}(),]+")


def _type_features() -> Column:
    return F.concat(
        F.array_repeat(_tokenize_model_name()[0], _PRODUCT_LINE_WEIGHT - 1),
        _tokenize_model_name(),
    )


def fit_type_classifier(counts: DataFrame) -> PipelineModel:
    """Fit naive Bayes on each model's most frequent type, which also stops noisy labels from becoming classes."""
    examples = stage(
        get_most_frequent_types(counts).withColumns(
            {"words": _type_features(), "weight": F.log1p("rows")}
        )
    )
    label_indexer = StringIndexer(inputCol="type_materiel", outputCol="label").fit(
        examples
    )
    stages = [
        CountVectorizer(inputCol="words", outputCol="features"),
        NaiveBayes(weightCol="weight", smoothing=0.5),
        IndexToString(
            inputCol="prediction",
            outputCol="predicted_type",
            labels=label_indexer.labels,
        ),
    ]
    return Pipeline(stages=stages).fit(label_indexer.transform(examples))


def predict_types(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``predicted_type`` to rows with a ``modele``."""
    return model.transform(rows.withColumn("words", _type_features())).select(
        *rows.columns, "predicted_type"
    )


def _with_impact_features(items: DataFrame) -> DataFrame:
    type_token = F.expr("concat_ws(' ', 'bought as', type_materiel)")
    return items.withColumn("words", F.array_append(_tokenize_model_name(), type_token))


def fit_impact_regression(items: DataFrame) -> PipelineModel:
    """Fit ridge regression on log ``impact``, so that each token and the type have a multiplicative effect."""
    stages = [
        CountVectorizer(inputCol="words", outputCol="features", binary=True),
        LinearRegression(regParam=0.001, standardization=False),
    ]
    return Pipeline(stages=stages).fit(
        _with_impact_features(items).withColumn("label", F.log("impact"))
    )


def predict_impacts(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``predicted_kg`` to rows with a ``modele`` and a ``type_materiel``."""
    clipped_prediction = F.least(
        F.greatest("prediction", F.lit(-_LOG_BOUND)), F.lit(_LOG_BOUND)
    )
    return model.transform(_with_impact_features(rows)).select(
        *rows.columns, F.exp(clipped_prediction).alias("predicted_kg")
    )
