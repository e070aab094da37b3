"""Model registry that stores fitted models and their holdout metrics in the warehouse."""

import logging
import uuid
from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from carbontally.operators.joins import create_single_row_df
from carbontally.sources.table import Table
from carbontally.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def model_card_table(warehouse: Warehouse, name: str) -> Table:
    """Return the table that records the path of a model's current version, with one row per evaluation metric."""
    return warehouse.table(
        f"{name}_model", "model_path string, metric string, value double"
    )


def save_model(
    warehouse: Warehouse,
    name: str,
    model: PipelineModel,
    metrics: Mapping[str, float | None],
) -> None:
    """Save a fitted model and register it as the current version. Previous versions are retained."""
    path = f"{warehouse.folder}/fits/{name}-{uuid.uuid4().hex}"
    model.save(path)
    metric_columns = {
        metric: F.lit(value).cast("double") for metric, value in metrics.items()
    }
    model_card = create_single_row_df(
        warehouse.spark, {"model_path": path, **metric_columns}
    )
    model_card_table(warehouse, name).replace(
        model_card.unpivot("model_path", list(metrics), "metric", "value")
    )
    log.info("Saved the %s model to %s: %s", name, path, dict(metrics))


def load_model(warehouse: Warehouse, name: str) -> PipelineModel:
    """Load the current version of a model."""
    model_card = model_card_table(warehouse, name).read().first()
    if model_card is None:
        raise FileNotFoundError(f"{warehouse.folder} holds no {name} model.")
    return PipelineModel.load(model_card.model_path)
