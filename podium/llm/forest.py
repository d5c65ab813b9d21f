"""A random forest trained with MLlib and evaluated as a plain SQL expression."""

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


def _tree_to_sql(nodes: Iterator[re.Match]) -> str:
    """Convert the next tree in a preorder node iterator to SQL over the feature array `x`."""
    feature, threshold, prediction = next(nodes).groups()
    if prediction:
        return str(int(float(prediction)))
    return f"if(x[{feature}] <= {threshold}D, {_tree_to_sql(nodes)}, {_tree_to_sql(nodes)})"


@dataclass(frozen=True)
class Forest:
    """Decision trees that each vote 0 or 1, stored as SQL to score array elements without exploding."""

    trees: tuple[str, ...]

    @classmethod
    def fit(
        cls, train_df: DataFrame, n_trees: int, max_depth: int, seed: int = 0
    ) -> "Forest":
        """Train on rows with a `features` array and a boolean `label`."""
        classifier = RandomForestClassifier(
            numTrees=n_trees, maxDepth=max_depth, featureSubsetStrategy="0.5", seed=seed
        )
        casts = {
            "features": array_to_vector("features"),
            "label": col("label").cast("double"),
        }
        nodes = _NODE_PATTERN.finditer(
            classifier.fit(train_df.withColumns(casts)).toDebugString
        )
        return cls(tuple(_tree_to_sql(nodes) for _ in range(n_trees)))

    def votes(self, features_col: str) -> Column:
        """Return the fraction of trees voting 1 for each feature array in an array-of-arrays column."""
        return expr(
            f"transform({features_col}, x -> ({' + '.join(self.trees)}) / {len(self.trees)})"
        )
