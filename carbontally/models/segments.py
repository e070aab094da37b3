"""Traveller segmentation by k-means clustering on each traveller's shares of air, rail and local trips."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbontally.concurrency import map_concurrently
from carbontally.domain import PLANE, TRAIN
from carbontally.operators.joins import create_single_row_df
from carbontally.sources.scratch import stage
from carbontally.sources.table import Table
from carbontally.sources.warehouse import Warehouse

SHARE_COLUMNS = ["air_share", "rail_share", "local_share"]

Centroid = list[float]


def compute_mode_shares(trips: DataFrame) -> DataFrame:
    """Return each traveller's trip count (``trips``) and their air, rail and local shares."""
    return trips.groupBy("id_personnel").agg(
        F.count("*").alias("trips"),
        F.expr(f"count_if(transport = '{PLANE}') / count(*) AS air_share"),
        F.expr(f"count_if(transport = '{TRAIN}') / count(*) AS rail_share"),
        F.expr(
            f"count_if(transport NOT IN ('{PLANE}', '{TRAIN}')) / count(*) AS local_share"
        ),
    )


def fit_centroids(
    travellers: DataFrame, num_segments: int, num_restarts: int = 3
) -> list[Centroid]:
    """Cluster travellers with k-means and return the sorted centroids of the lowest-cost run.

    Many travellers have identical shares, so points are deduplicated and weighted by their count.
    If there are at most ``num_segments`` distinct points, they are returned as the centroids.
    """
    points = stage(
        travellers.groupBy(*SHARE_COLUMNS).count().sortWithinPartitions(*SHARE_COLUMNS)
    )
    if (
        len(first_points := points.select(*SHARE_COLUMNS).take(num_segments + 1))
        <= num_segments
    ):
        return sorted(map(list, first_points))
    features_df = VectorAssembler(
        inputCols=SHARE_COLUMNS, outputCol="features"
    ).transform(points)

    def fit_model(seed: int) -> KMeansModel:
        return KMeans(
            k=num_segments, weightCol="count", initSteps=num_segments, seed=seed
        ).fit(features_df)

    best_model = min(
        map_concurrently(travellers.sparkSession, fit_model, range(num_restarts)),
        key=lambda model: model.summary.trainingCost,
    )
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())


def nearest_segment(centroids: Sequence[Centroid]) -> Column:
    """Return the zero-based index of the centroid closest to a row's mode shares."""
    squared_distances = F.array(
        *(
            sum(
                (F.col(share) - coord) ** 2
                for share, coord in zip(SHARE_COLUMNS, centroid, strict=True)
            )
            for centroid in centroids
        )
    ).cast("array<double>")
    return (
        F.array_position(squared_distances, F.array_min(squared_distances)) - 1
    ).cast("int")


def segment_centres(warehouse: Warehouse) -> Table:
    """Return the table that stores the most recently fitted centroid of each segment."""
    return warehouse.table(
        "segment_centres",
        ", ".join(["segment int", *(f"{share} double" for share in SHARE_COLUMNS)]),
    )


def save_centroids(warehouse: Warehouse, centroids: Sequence[Centroid]) -> None:
    centroids_df = create_single_row_df(
        warehouse.spark,
        {"centres": F.lit(list(centroids)).cast("array<array<double>>")},
    )
    share_exprs = (
        f"centre[{index}] AS {share}" for index, share in enumerate(SHARE_COLUMNS)
    )
    exploded_df = centroids_df.selectExpr("posexplode(centres) AS (segment, centre)")
    segment_centres(warehouse).replace(exploded_df.selectExpr("segment", *share_exprs))
