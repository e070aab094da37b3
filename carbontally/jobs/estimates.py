"""Use the saved ML models to estimate emissions for records that the rule-based calculation leaves null."""

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbontally.concurrency import run_concurrently
from carbontally.domain import KG_PER_TONNE
from carbontally.feeds import PURCHASES, TRIPS, Feed
from carbontally.functions.text import is_named_model
from carbontally.jobs.load import Loader
from carbontally.models import equipment, modes
from carbontally.models.registry import load_model, model_card_table
from carbontally.operators.batch import strict_batch
from carbontally.operators.geography import ROUTE_COLUMNS, compute_route_distances
from carbontally.operators.joins import union_all
from carbontally.operators.pricing import compute_trip_emissions
from carbontally.sources.inbox import Delivery
from carbontally.sources.lookups import Lookups
from carbontally.sources.scratch import scratch_scope, stage
from carbontally.sources.table import Table
from carbontally.sources.warehouse import Warehouse


def estimates_table(warehouse: Warehouse) -> Table:
    """Return the table of estimates for the latest delivery, stored separately from calculated emissions.

    The key columns hold a route's origin and destination cities, or an equipment model name.
    """
    schema = (
        "feed string, key_1 string, key_2 string, unpriced_rows bigint, predicted_label string, "
        "predicted_kg double, estimated_ges double"
    )
    return warehouse.table("delivery_estimates", schema)


def _apply_saved_model(
    df: DataFrame,
    warehouse: Warehouse,
    model_name: str,
    predict: Callable[[PipelineModel, DataFrame], DataFrame],
    fallback_expr: str,
) -> DataFrame:
    """Apply a saved model, or add the ``fallback_expr`` column if none was saved (no training data)."""
    if not model_card_table(warehouse, model_name).exists():
        return df.selectExpr("*", fallback_expr)
    return predict(load_model(warehouse, model_name), df)


def _estimate_route_emissions(
    trips_df: DataFrame, warehouse: Warehouse, lookups: Lookups
) -> DataFrame:
    counts_df = stage(
        trips_df.groupBy(*ROUTE_COLUMNS, "aller_retour").agg(
            F.expr("count_if(ges IS NULL) AS unpriced")
        )
    )
    routes_df = compute_route_distances(counts_df, lookups).filter(
        "distance_km IS NOT NULL"
    )
    predictions_df = _apply_saved_model(
        routes_df,
        warehouse,
        "transport_mode",
        modes.predict_modes,
        "string(NULL) AS predicted_mode",
    )
    imputed_trips_df = stage(
        predictions_df.selectExpr(*counts_df.columns, "predicted_mode AS transport")
    )
    return (
        compute_trip_emissions(imputed_trips_df, lookups)
        .groupBy(*ROUTE_COLUMNS, "transport")
        .agg(F.expr("sum(unpriced) AS unpriced"), F.expr("sum(unpriced * ges) AS ges"))
        .selectExpr(
            f"'{TRIPS.name}'",
            *ROUTE_COLUMNS,
            "unpriced",
            "transport",
            "double(NULL)",
            "if(unpriced = 0, 0, ges)",
        )
    )


def _estimate_equipment_emissions(
    purchases_df: DataFrame, warehouse: Warehouse
) -> DataFrame:
    named_df = purchases_df.filter(is_named_model(F.col("modele")))
    counts_df = named_df.groupBy("modele").agg(
        F.expr("count_if(ges IS NULL) AS unpriced")
    )
    equipment_df = stage(
        counts_df.join(
            equipment.get_most_frequent_types(
                equipment.count_by_name_and_type(named_df)
            ),
            "modele",
            "left",
        )
    )
    with_type_df = _apply_saved_model(
        equipment_df,
        warehouse,
        "equipment_type",
        equipment.predict_types,
        "string(NULL) AS predicted_type",
    )
    with_type_df = with_type_df.withColumn(
        "type_materiel", F.coalesce("type_materiel", "predicted_type")
    )
    with_impact_df = _apply_saved_model(
        with_type_df,
        warehouse,
        "equipment_impact",
        equipment.predict_impacts,
        "double(NULL) AS predicted_kg",
    )
    tonnes_expr = f"if(unpriced = 0, 0, unpriced * predicted_kg / {KG_PER_TONNE})"
    return with_impact_df.selectExpr(
        f"'{PURCHASES.name}'",
        "modele",
        "string(NULL)",
        "unpriced",
        "predicted_type",
        "predicted_kg",
        tonnes_expr,
    )


def estimate_delivery(
    delivery: Delivery, warehouse: Warehouse, lookups: Lookups | None = None
) -> DataFrame:
    """Estimate missing emissions for the accepted files in a delivery.

    Predicts the transport mode of each route with a known distance, and the type and impact of each named
    equipment model. Uses the ML models saved in the warehouse; no training is done. ``estimated_ges`` is the
    total predicted emissions of the ``unpriced_rows``. Overwrites :func:`estimates_table` and returns its contents.
    """
    lookups, table = lookups or warehouse.lookups(), estimates_table(warehouse)

    def compute_feed_emissions(feed: Feed) -> DataFrame:
        batch = strict_batch(delivery.parsed(feed), feed, lookups)
        Loader(warehouse).log_files(batch)
        return batch.priced

    with scratch_scope():
        estimate_dfs = run_concurrently(
            warehouse.spark,
            lambda: _estimate_route_emissions(
                compute_feed_emissions(TRIPS), warehouse, lookups
            ),
            lambda: _estimate_equipment_emissions(
                compute_feed_emissions(PURCHASES), warehouse
            ),
        )
        return table.replace(union_all(df.toDF(*table.columns) for df in estimate_dfs))
