"""Predict the probability that a user passes a problem."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from podium.functions.scoring import is_passed
from podium.functions.times import timestamp_ntz_literal
from podium.models.evaluation import HOLDOUT_START, log_loss, report_metrics
from podium.models.predictor import Predictor
from podium.sources.stored import StoredTable

PASS_MODEL = Predictor(
    target="passed",
    binary=True,
    effects={
        "skill": ["user_id"],
        "ease": ["problem_id"],
        "flair": ["user_id", "category"],
    },
    labels=["category", "difficulty", "language"],
)


def predict_pass(
    practice: DataFrame, output_dir: str, cutoff: str = HOLDOUT_START
) -> DataFrame:
    """Train on submissions sent before `cutoff` and predict a pass `probability` for the rest."""
    examples = practice.withColumn("passed", is_passed().cast("int"))
    columns = ["seq", "passed", "user_id", "problem_id", *PASS_MODEL.labels]
    is_train = col("sent_at") < timestamp_ntz_literal(cutoff)
    PASS_MODEL.train(
        examples.filter(is_train).select(*columns),
        ["user_id", "problem_id"],
        output_dir,
    )

    scored_df = PASS_MODEL.score(
        examples.filter(~is_train).select(*columns), output_dir
    )
    predictions = StoredTable(
        practice.sparkSession, f"{output_dir}/predictions"
    ).replace(
        scored_df.selectExpr("seq", "passed", "prediction AS probability", "baseline")
    )
    metrics = predictions.agg(
        count("*").alias("rows"),
        log_loss("passed", "probability").alias("log_loss"),
        log_loss("passed", "baseline").alias("constant_log_loss"),
    )
    report_metrics(metrics, output_dir)
    return predictions.drop("baseline")
