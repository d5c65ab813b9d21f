"""Shared supervised model: a linear model over target-encoded IDs.

User, problem and athlete IDs have too high a cardinality to be coefficients of a model that must
fit on one machine. Each ID is instead encoded as an *effect*, its smoothed mean deviation from the
global mean, which is stored as a table and joined. MLlib only fits weights for these few columns.
"""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expr,
    get,
    greatest,
    least,
    lit,
    pmod,
    when,
)

from podium.concurrency import run_concurrently
from podium.operators.joins import skew_join
from podium.sources.scratch import materialize, materialize_and_measure
from podium.sources.stored import StoredTable

NUM_FOLDS = 5

_SHRINKAGE = 5
_NUM_HASH_FEATURES = 1024
_MIN_PROBABILITY = 1e-6


@dataclass(frozen=True)
class Predictor:
    """A linear model defined by its target and feature columns.

    `effects` maps each target-encoded feature to its key columns. `numbers` are numeric features,
    used as is, except that nulls and outliers (absolute value of at least `absurd_from`, which
    would dominate the fit) become 0. `labels` are low-cardinality categorical features. A `binary`
    target is 0 or 1, and its prediction is a probability.
    """

    target: str
    binary: bool
    effects: Mapping[str, Sequence[str]]
    numbers: Sequence[str] = ()
    labels: Sequence[str] = ()
    absurd_from: float = 1e12

    def train(self, df: DataFrame, fold_keys: Sequence[str], output_dir: str) -> None:
        """Train a model and save it as the current model in `output_dir`.

        Training rows use out-of-fold effects to prevent target leakage.
        Rows with the same `fold_keys` values are assigned to the same fold.
        """
        spark = df.sparkSession
        df, global_mean = materialize_and_measure(
            df.withColumn("fold", pmod(F.hash(*fold_keys), lit(NUM_FOLDS))),
            coalesce(avg(self.target), lit(0.5)),
        )
        model_id = uuid.uuid4().hex
        model_dir = f"{output_dir}/models/{model_id}"

        def write_effect(name: str) -> None:
            self._effect(df, name, global_mean).write.parquet(
                f"{model_dir}/effects/{name}"
            )

        run_concurrently(spark, write_effect, self.effects)
        # Add two featureless rows with targets 0 and 1 so fitting still works on degenerate data.
        prior_df = spark.range(0, 2, 1, 1).toDF(self.target)
        examples = self._with_effects(df, model_dir).unionByName(
            prior_df, allowMissingColumns=True
        )
        examples = materialize(
            self._cleaned(examples).select(self.target, *self._inputs)
        )
        self._pipeline().fit(examples).save(f"{model_dir}/weights")

        metadata_df = prior_df.limit(1).select(
            lit(model_id).alias("model"), lit(global_mean).alias("training_mean")
        )
        StoredTable(spark, f"{output_dir}/current_model").replace(metadata_df)

    def score(self, df: DataFrame, output_dir: str) -> DataFrame:
        """Add the current model's `prediction` and the training mean as `baseline`."""
        metadata = (
            StoredTable(df.sparkSession, f"{output_dir}/current_model").read().first()
        )
        model_dir = f"{output_dir}/models/{metadata.model}"
        examples = self._cleaned(
            self._with_effects(df.withColumn("fold", lit(NUM_FOLDS)), model_dir)
        )
        prediction = col("prediction")
        if self.binary:
            probability = greatest(
                vector_to_array("probability")[1], lit(_MIN_PROBABILITY)
            )
            prediction = least(probability, lit(1 - _MIN_PROBABILITY))
        scored_df = PipelineModel.load(f"{model_dir}/weights").transform(examples)
        baseline = lit(metadata.training_mean).alias("baseline")
        return scored_df.select(*df.columns, prediction.alias("prediction"), baseline)

    @property
    def _inputs(self) -> list[str]:
        return [*self.effects, *self.numbers, *self.labels]

    def _effect(self, df: DataFrame, name: str, global_mean: float) -> DataFrame:
        """Compute an array per key: each out-of-fold effect, then the effect over all folds."""

        def build_out_of_fold_expr(fold: int) -> str:
            deviation_sum = (
                f"sum({self.target} - {global_mean}D) FILTER (WHERE fold != {fold})"
            )
            return f"{deviation_sum} / (count_if(fold != {fold}) + {_SHRINKAGE})"

        fold_effects = expr(
            f"array({', '.join(map(build_out_of_fold_expr, range(NUM_FOLDS + 1)))})"
        )
        return df.groupBy(*self.effects[name]).agg(fold_effects.alias(name))

    def _with_effects(self, df: DataFrame, model_dir: str) -> DataFrame:
        joined_df = df
        for name, keys in self.effects.items():
            effect_df = df.sparkSession.read.parquet(f"{model_dir}/effects/{name}")
            joined_df = skew_join(joined_df, effect_df, keys, "left", like=df)
            joined_df = joined_df.withColumn(name, get(name, "fold"))
        return joined_df

    def _cleaned(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                name: when(F.abs(name) < self.absurd_from, col(name)).otherwise(0.0)
                for name in (*self.effects, *self.numbers)
            }
        )

    def _pipeline(self) -> Pipeline:
        hasher = FeatureHasher(
            inputCols=list(self.labels),
            outputCol="hashed",
            numFeatures=_NUM_HASH_FEATURES,
        )
        assembler = VectorAssembler(
            inputCols=[*self.effects, *self.numbers, "hashed"], outputCol="features"
        )
        estimator_cls = LogisticRegression if self.binary else LinearRegression
        estimator = estimator_cls(
            labelCol=self.target, regParam=0.005, maxIter=50, tol=1e-4
        )
        return Pipeline(stages=[hasher, assembler, estimator])
