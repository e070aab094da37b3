"""Predict the most likely transport mode for a route."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbontally.domain import MODES, OFFICE_CITIES

_ROUTE_FEATURES = ["distance_km", "same_city", "from_office", "to_office"]


def _with_route_features(routes: DataFrame) -> DataFrame:
    origin = F.col("ville_depart")
    destination = F.col("ville_destination")
    return routes.withColumns(
        {
            "same_city": origin == destination,
            "from_office": origin.isin(*OFFICE_CITIES),
            "to_office": destination.isin(*OFFICE_CITIES),
        }
    )


def fit_mode_classifier(route_counts: DataFrame) -> PipelineModel:
    """Fit a decision tree on trip counts (``rows``) per route with a known distance and ``transport``.

    Travellers switch modes at distance thresholds, which suits a tree. Weighting each route by its
    row count is equivalent to training on every trip.
    """
    label = F.array_position(F.lit(list(MODES)), F.col("transport")) - 1.0
    tree = DecisionTreeClassifier(
        weightCol="rows",
        probabilityCol="chances",
        maxDepth=5,
        maxBins=128,
        minWeightFractionPerNode=0.005,
        seed=0,
    )
    pipeline = Pipeline(
        stages=[VectorAssembler(inputCols=_ROUTE_FEATURES, outputCol="features"), tree]
    )
    return pipeline.fit(_with_route_features(route_counts).withColumn("label", label))


def predict_modes(model: PipelineModel, routes: DataFrame) -> DataFrame:
    """Add ``predicted_mode`` and its ``probability`` to routes with a known ``distance_km``."""
    return model.transform(_with_route_features(routes)).select(
        *routes.columns,
        F.get(F.lit(list(MODES)), F.col("prediction").cast("int")).alias(
            "predicted_mode"
        ),
        F.array_max(vector_to_array("chances")).alias("probability"),
    )
