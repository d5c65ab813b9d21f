"""Predict the probability that each event entry wins a medal."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, stddev_pop, when

from podium.games.awards import RESULT_KEY, get_podium_results
from podium.games.data import Games
from podium.models.evaluation import area_under_roc, report_metrics
from podium.models.predictor import Predictor
from podium.operators.joins import skew_join
from podium.sources.scratch import materialize
from podium.sources.stored import StoredTable

_FEATURES = {
    "lead": "best - field_mean",
    "standard_lead": "try_divide(best - field_mean, field_spread)",
    "log_field_size": "ln(field_size)",
    "podium_share": "least(3 / field_size, 1)",
    "log_followers": "log1p(followers)",
    "log_articles": "log1p(articles)",
}

MEDAL_MODEL = Predictor(
    target="won",
    binary=True,
    effects={"form": ["id"], "coaching": ["coach_id"]},
    numbers=list(_FEATURES),
    labels=["sport"],
)


def _build_examples(games: Games, outlier_threshold: float) -> DataFrame:
    """Build one row per entry, with features relative to the entrants in the same event."""
    event_keys = ["sport", "event", "year"]
    personal_best = col("personal_best")
    entries = materialize(
        games.entries.dropna(subset=list(RESULT_KEY))
        .groupBy(*RESULT_KEY)
        .agg(
            F.max(when(F.abs(personal_best) < outlier_threshold, personal_best)).alias(
                "best"
            ),
            F.max("num_followers").alias("followers"),
            F.max("num_articles").alias("articles"),
            F.min("coach_id").alias("coach_id"),
        )
        .join(get_podium_results(games), list(RESULT_KEY), "left")
    )
    event_stats = entries.groupBy(*event_keys).agg(
        count("*").alias("field_size"),
        avg("best").alias("field_mean"),
        stddev_pop("best").alias("field_spread"),
    )
    feature_exprs = (f"{expr} AS {name}" for name, expr in _FEATURES.items())
    enriched_df = skew_join(entries, event_stats, event_keys)
    return enriched_df.selectExpr(
        *RESULT_KEY, "coach_id", "coalesce(won, 0) AS won", *feature_exprs
    )


def predict_medal(
    games: Games, output_dir: str, outlier_threshold: float = 1e9
) -> DataFrame:
    """Train on earlier Games and predict a medal `probability` for each entry in the latest.

    A personal best with an absolute value of at least `outlier_threshold` is treated as missing.
    """
    examples = _build_examples(games, outlier_threshold)
    is_train = col("year") < games.years[-1]
    MEDAL_MODEL.train(examples.filter(is_train), ["id", "year"], output_dir)

    scored_df = MEDAL_MODEL.score(examples.filter(~is_train), output_dir)
    predictions = StoredTable(
        examples.sparkSession, f"{output_dir}/predictions"
    ).replace(
        scored_df.selectExpr("id", "sport", "event", "won", "prediction AS probability")
    )
    report_metrics(area_under_roc(predictions, "won", "probability"), output_dir)
    return predictions
