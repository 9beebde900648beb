"""Tree ensembles that can be scored as SQL in a query plan or on NumPy arrays in a task."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from truthlag.session import cached, work_folder


@dataclass(frozen=True)
class Split:
    """An internal tree node. Rows whose ``feature`` is at most ``threshold`` take the ``low`` branch."""

    feature: int
    threshold: float
    low: "Split | float"
    high: "Split | float"


@dataclass(frozen=True)
class Ensemble:
    """Trees whose leaf values sum to a score: a probability for a forest, a margin for boosting."""

    trees: tuple[Split | float, ...]

    def sql(self, features: str) -> str:
        """Build a SQL expression that scores the SQL array ``features``."""

        def node_to_sql(node: Split | float) -> str:
            if not isinstance(node, Split):
                return f"{node!r}d"
            condition = f"{features}[{node.feature}] <= {node.threshold!r}d"
            return f"if({condition}, {node_to_sql(node.low)}, {node_to_sql(node.high)})"

        return " + ".join(map(node_to_sql, self.trees))

    def scores(self, features: Sequence[np.ndarray]) -> np.ndarray:
        """Score a batch of rows, given one array per feature."""
        scores = np.zeros(len(features[0]))
        all_indexes = np.arange(len(scores))
        stack = [(tree, all_indexes) for tree in self.trees]
        while stack:
            node, row_indexes = stack.pop()
            if not isinstance(node, Split):
                scores[row_indexes] += node
            elif row_indexes.size:
                low_mask = features[node.feature][row_indexes] <= node.threshold
                stack += [
                    (node.low, row_indexes[low_mask]),
                    (node.high, row_indexes[~low_mask]),
                ]
        return scores


def sample_training_rows(examples: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` training rows, ordered by hash so the result is deterministic."""
    return examples.orderBy(F.xxhash64(*examples.columns)).limit(max_rows)


def fit_forest(classifier: RandomForestClassifier, examples: DataFrame) -> Ensemble:
    """Fit on a ``features`` array and boolean ``label``, then load the trees from the saved model."""
    spark = examples.sparkSession
    vectorized = examples.select(
        array_to_vector(F.col("features")), F.col("label").cast("double")
    )
    with cached(vectorized.toDF("features", "label")) as training_data:
        if training_data.select(F.min("label") < F.max("label")).first()[0] is not True:
            raise ValueError("training needs examples of both labels")
        model = classifier.fit(training_data)
    model_dir = work_folder(spark, "trees")
    model.save(model_dir)
    node_rows = spark.read.parquet(f"{model_dir}/data").collect()
    nodes = {(tree_id, node.id): node for tree_id, node in node_rows}
    n_trees = classifier.getNumTrees()

    def build_subtree(tree_id: int, node_id: int) -> Split | float:
        node = nodes[tree_id, node_id]
        if node.leftChild < 0:
            return node.impurityStats[1] / sum(node.impurityStats) / n_trees
        feature, (threshold,), _ = node.split
        return Split(
            feature,
            threshold,
            build_subtree(tree_id, node.leftChild),
            build_subtree(tree_id, node.rightChild),
        )

    return Ensemble(tuple(build_subtree(tree_id, 0) for tree_id in range(n_trees)))
