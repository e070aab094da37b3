"""Forecasting, imputation and segmentation queries.

Fitted models and their holdout metrics are saved to ``warehouse_dir``, or to a scratch directory if it is not set.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbontally.domain import REPORT_YEAR
from carbontally.feeds import PURCHASES, TRIPS
from carbontally.functions.labels import known_mode
from carbontally.models import equipment, modes
from carbontally.models.forecast import with_trend_forecast
from carbontally.models.registry import save_model
from carbontally.models.scoring import compute_holdout_accuracy
from carbontally.models.segments import (
    fit_centroids,
    compute_mode_shares,
    nearest_segment,
    save_centroids,
)
from carbontally.operators.geography import ROUTE_COLUMNS, compute_route_distances
from carbontally.operators.joins import broadcast_if_small
from carbontally.operators.pricing import get_model_impacts
from carbontally.plans.analysis.trends import compute_daily_site_totals
from carbontally.sources.raw_tables import RawTables
from carbontally.sources.scratch import stage
from carbontally.sources.warehouse import Warehouse
from carbontally.star import StarSource, open_star


def equipment_type_imputation(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Predict the equipment type for each model name, and count its purchases with a missing type.

    The classifier is trained on equipment models in the catalogue and evaluated on the rest.
    """
    tables = RawTables(spark, tables_dir)
    counts = stage(equipment.count_by_name_and_type(tables.records(PURCHASES)))
    model_names = counts.groupBy("modele").agg(
        F.expr("sum(nvl2(type_materiel, 0, rows)) AS blank_rows")
    )
    labelled = counts.filter("type_materiel IS NOT NULL")
    catalogue_models = broadcast_if_small(tables.lookups.catalogue.select("modele"))
    train_df = labelled.join(catalogue_models, "modele", "left_semi")
    if train_df.isEmpty():
        return model_names.selectExpr("*", "string(NULL) AS predicted_type")

    model = equipment.fit_type_classifier(train_df)
    holdout_predictions = equipment.predict_types(
        model, labelled.join(catalogue_models, "modele", "left_anti")
    )
    metrics = compute_holdout_accuracy(
        train_df, holdout_predictions, "type_materiel", "predicted_type"
    )
    save_model(
        Warehouse.at_or_scratch(spark, warehouse_dir), "equipment_type", model, metrics
    )
    return equipment.predict_types(model, model_names)


def unknown_model_impact(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Predict the impact in kilograms for each equipment model name, including those missing from the catalogue.

    Models on every fifth catalogue row form the 'test' split; those without a positive impact are marked 'unknown'.
    """
    tables = RawTables(spark, tables_dir)
    counts = equipment.count_by_name_and_type(tables.records(PURCHASES))
    equipment_models = stage(
        counts.groupBy("modele")
        .agg(F.sum("rows").alias("purchases"))
        .join(equipment.get_most_frequent_types(counts), "modele", "left")
        .join(
            broadcast_if_small(get_model_impacts(tables.lookups.catalogue)),
            "modele",
            "left",
        )
        .withColumn(
            "split",
            F.expr(
                "if(impact > 0, if(pmod(row_no, 5) = 0, 'test', 'train'), 'unknown')"
            ),
        )
    )
    output_columns = ("modele", "purchases", "split")
    train_df = equipment_models.filter("split = 'train'")
    if train_df.isEmpty():
        return equipment_models.selectExpr(
            *output_columns, "double(NULL) AS predicted_kg"
        )

    model = equipment.fit_impact_regression(train_df)
    predictions = equipment.predict_impacts(model, equipment_models)
    metrics_df = (
        predictions.filter("split = 'test'")
        .withColumn("training_mean", train_df.selectExpr("avg(ln(impact))").scalar())
        .selectExpr(
            "count(*) AS held_out_models",
            "avg(abs(ln(predicted_kg) - ln(impact))) AS log_error",
            "avg(abs(training_mean - ln(impact))) AS baseline_log_error",
        )
    )
    save_model(
        Warehouse.at_or_scratch(spark, warehouse_dir),
        "equipment_impact",
        model,
        metrics_df.first().asDict(),
    )
    return predictions.select(*output_columns, "predicted_kg")


def transport_mode_imputation(
    spark: SparkSession,
    tables_dir: str,
    warehouse_dir: str | None = None,
    hold_out_from: date = date(2024, 11, 1),
) -> DataFrame:
    """Predict the transport mode for each route with a known distance, and count its trips without a known mode."""
    tables = RawTables(spark, tables_dir)
    trip_counts = (
        tables.records(TRIPS)
        .withColumns(
            {
                "transport": known_mode(F.col("transport")),
                "held_out": F.col("file_date") >= hold_out_from,
            }
        )
        .groupBy(*ROUTE_COLUMNS, "transport", "held_out")
        .agg(F.count("*").alias("rows"))
    )
    counts = stage(
        compute_route_distances(trip_counts, tables.lookups).filter(
            "distance_km IS NOT NULL"
        )
    )
    routes = counts.groupBy(*ROUTE_COLUMNS).agg(
        F.expr("min(distance_km) AS distance_km"),
        F.expr("sum(nvl2(transport, 0, rows)) AS unlabelled_rows"),
    )
    train_df = counts.filter("transport IS NOT NULL AND NOT held_out")
    if train_df.isEmpty():
        null_prediction_exprs = (
            "string(NULL) AS predicted_mode",
            "double(NULL) AS probability",
        )
        return routes.selectExpr(
            *ROUTE_COLUMNS, "unlabelled_rows", *null_prediction_exprs
        )

    model = modes.fit_mode_classifier(train_df)
    holdout_predictions = modes.predict_modes(
        model, counts.filter("transport IS NOT NULL AND held_out")
    )
    metrics = compute_holdout_accuracy(
        train_df, holdout_predictions, "transport", "predicted_mode"
    )
    save_model(
        Warehouse.at_or_scratch(spark, warehouse_dir), "transport_mode", model, metrics
    )
    return modes.predict_modes(model, routes).drop("distance_km")


def traveller_segments(
    spark: SparkSession,
    source: StarSource,
    warehouse_dir: str | None = None,
    segments: int = 4,
    min_trips: int = 3,
) -> DataFrame:
    """Cluster frequent travellers by their shares of flights, trains and local transport.

    The cluster centroids are saved to the ``segment_centres`` table.
    """
    star = open_star(spark, source)
    mode_shares = compute_mode_shares(star.trips()).filter(F.col("trips") >= min_trips)
    travellers = stage(star.with_staff(mode_shares).select(*mode_shares.columns))
    centroids = fit_centroids(travellers, segments)
    save_centroids(Warehouse.at_or_scratch(spark, warehouse_dir), centroids)
    return travellers.withColumn("segment", nearest_segment(centroids))


def site_emission_forecast(
    spark: SparkSession,
    source: StarSource,
    year: int = REPORT_YEAR,
    days_ahead: int = 31,
) -> DataFrame:
    """Forecast each site's daily emissions after year end from that year's trend and weekly seasonality."""
    year_end = date(year, 12, 31)
    daily_totals = compute_daily_site_totals(
        open_star(spark, source), date(year, 1, 1), year_end + timedelta(days_ahead)
    )
    forecast = with_trend_forecast(daily_totals, year_end).filter(
        F.col("date_paris") > year_end
    )
    return forecast.selectExpr(
        "ville", "date_paris", "forecast_ges", "ges AS actual_ges"
    )
