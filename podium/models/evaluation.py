"""Exact model evaluation metrics, stored alongside the model."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from podium.operators.windows import running, sliced_window
from podium.sources.stored import StoredTable

# Archive models are trained on events sent before this time and evaluated on the rest.
HOLDOUT_START = "2024-03-11 00:00:00"

_log = logging.getLogger(__name__)


def log_loss(label_col: str, probability_col: str) -> Column:
    """Return an aggregate expression for the binary log loss."""
    return expr(
        f"-avg(ln(greatest(if({label_col} = 1, {probability_col}, 1 - {probability_col}), 1e-15)))"
    )


def root_mean_squared_error(label_col: str, prediction_col: str) -> Column:
    """Return an aggregate expression for the RMSE between labels and predictions."""
    return expr(f"sqrt(avg(pow({label_col} - {prediction_col}, 2)))")


def area_under_roc(df: DataFrame, label_col: str, score_col: str) -> DataFrame:
    """Return one row with `area_under_roc`; ties count half, and it is null without both classes."""
    score_counts = df.groupBy(score_col).agg(
        F.sum(label_col).alias("positives"),
        F.sum(1 - col(label_col)).alias("negatives"),
    )
    cumulative_counts = sliced_window(
        score_counts, [score_col], at_or_below=running(F.sum, col("negatives"))
    )
    concordant_pairs = "sum(positives * (at_or_below - negatives / 2))"
    return cumulative_counts.selectExpr(
        f"try_divide({concordant_pairs}, double(sum(positives)) * sum(negatives)) AS area_under_roc"
    )


def report_metrics(metrics: DataFrame, output_dir: str) -> None:
    """Write a row of metrics as JSON to `<output_dir>/metrics` and log it."""
    stored_metrics = StoredTable(
        metrics.sparkSession, f"{output_dir}/metrics", "json"
    ).replace(metrics)
    if _log.isEnabledFor(logging.INFO):
        _log.info("%s: %s", output_dir, stored_metrics.first().asDict())
