"""Evaluate a classifier against a majority-class baseline."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compute_holdout_accuracy(
    training: DataFrame, holdout: DataFrame, label_col: str, prediction_col: str
) -> dict[str, float | None]:
    """Compute the holdout accuracy of the model and of a majority-class baseline, both weighted by ``rows``."""
    majority_class = (
        training.groupBy(label_col)
        .agg(F.sum("rows").alias("rows"))
        .agg(F.max_by(label_col, F.struct("rows", label_col)))
    )
    metrics = holdout.withColumn("_commonest", majority_class.scalar()).selectExpr(
        "nvl(sum(rows), 0) AS held_out_rows",
        f"try_divide(sum(if({label_col} = {prediction_col}, rows, 0)), sum(rows)) AS accuracy",
        f"try_divide(sum(if({label_col} = _commonest, rows, 0)), sum(rows)) AS baseline_accuracy",
    )
    return metrics.first().asDict()
