"""Class-weighted tree ensembles, fitted by MLlib."""

from abc import ABC, abstractmethod
from collections import defaultdict
from dataclasses import dataclass, replace
from functools import partial
from typing import Any, ClassVar, Self

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import array_contains, coalesce, col, lit, transform, when

from bounceback.models.classifier import LOG_ODDS, PROBABILITY
from bounceback.models.encoding import Encoding, TrainingSet
from bounceback.models.tree_shap import Node, extract_leaves, shap_column
from bounceback.operators.skew import spread
from bounceback.storage.scratch import create_scratch_folder, scratch_scope

SEED = 30

_VECTOR_COLUMN = "_inputs"


def _with_vector(encoded: DataFrame, encoding: Encoding) -> DataFrame:
    """Add the inputs as an MLlib sparse vector. Sizes are declared in metadata, so no job is needed to infer them."""

    def with_size_metadata(vector: Column, name: str, size: int) -> Column:
        return vector.alias(name, metadata={"ml_attr": {"num_attrs": size}})

    index_cols, offset = {}, encoding.n_numbers
    for i, size in enumerate(encoding.n_categories.values()):
        if size:
            # Unseen categories map to the last index, which OneHotEncoder encodes as all zeros.
            index, name = (
                coalesce(col("categories")[i] - offset, lit(size)),
                f"_index{i}",
            )
            index_cols[name] = index.alias(
                name, metadata={"ml_attr": {"type": "nominal", "num_vals": size + 1}}
            )
            offset += size
    numeric_vector = with_size_metadata(
        array_to_vector(col("numbers")), "_numbers", encoding.n_numbers
    )
    prepared = encoded.select("*", numeric_vector, *index_cols.values())
    one_hot_cols = [f"{name}_set" for name in index_cols]
    if index_cols:
        prepared = (
            OneHotEncoder(inputCols=list(index_cols), outputCols=one_hot_cols)
            .fit(prepared)
            .transform(prepared)
        )
    assembled = VectorAssembler(
        inputCols=["_numbers", *one_hot_cols], outputCol=_VECTOR_COLUMN
    ).transform(prepared)
    return assembled.select(
        *encoded.columns,
        with_size_metadata(col(_VECTOR_COLUMN), _VECTOR_COLUMN, len(encoding.owners)),
    )


def _select_inputs(indices: list[int], encoding: Encoding) -> Column:
    """Return an array column of the encoded inputs at the given indices."""

    def get_input_value(index: Column) -> Column:
        is_set = array_contains("categories", index).eqNullSafe(True).cast("double")
        return when(index < encoding.n_numbers, col("numbers")[index]).otherwise(is_set)

    return transform(lit(indices), get_input_value)


@dataclass(frozen=True)
class TreeModel(ABC):
    """An MLlib ensemble with the encoding and hyperparameters used to train it."""

    estimator: ClassVar[type[Estimator]]
    model_class: ClassVar[type[Model]]
    default_settings: ClassVar[dict[str, Any]]

    encoding: Encoding
    settings: dict[str, Any]
    ensemble: Model

    @classmethod
    def fit(cls, training: TrainingSet, **settings: Any) -> Self:
        """Fit with `default_settings`, overridden by `settings`, which use MLlib's parameter names."""
        settings = cls.default_settings | settings
        # MLlib samples by row position. Fixed partitioning and order keep the fit reproducible, even on task retries.
        rows = training.rows.repartition(
            training.n_tasks, "hadm_id"
        ).sortWithinPartitions("hadm_id")
        rows = _with_vector(rows, training.encoding).select(
            _VECTOR_COLUMN, "target", "weight"
        )
        rows = rows.withMetadata(
            "target", {"ml_attr": {"type": "nominal", "num_vals": 2}}
        )
        estimator = cls.estimator(
            featuresCol=_VECTOR_COLUMN,
            labelCol="target",
            weightCol="weight",
            **settings,
        )
        return cls(training.encoding, settings, estimator.fit(rows))

    @classmethod
    def load_parts(
        cls, spark: SparkSession, folder: str, encoding: Encoding, metadata: dict
    ) -> Self:
        """Load a model saved by `save_parts`."""
        return cls(
            encoding,
            metadata["settings"],
            cls.model_class.read().session(spark).load(folder),
        )

    def save_parts(self, spark: SparkSession, folder: str) -> dict:
        self.ensemble.write().session(spark).save(folder)
        return {"settings": self.settings}

    def score(self, features: DataFrame) -> DataFrame:
        scored = self.ensemble.transform(
            _with_vector(self.encoding.with_inputs(features), self.encoding)
        )
        return scored.select(
            *features.columns, vector_to_array(col("probability"))[1].alias("risk")
        )

    def explain(self, features: DataFrame) -> DataFrame:
        """Add SHAP `contributions` and `base_value`. Only inputs used in a split are passed to the SHAP UDF."""
        trees = self.trees(features.sparkSession)
        used_inputs = sorted(
            {max(node.input, 0) for tree in trees for node in tree.values()}
        )
        index_map = {old: new for new, old in enumerate(used_inputs)}
        input_to_feature = self.encoding.owners[used_inputs].tolist()
        trees = [
            {
                n: replace(node, input=index_map.get(node.input, -1))
                for n, node in tree.items()
            }
            for tree in trees
        ]
        leaves = [
            leaf for tree in trees for leaf in extract_leaves(tree, input_to_feature)
        ]
        contributions = shap_column(
            leaves,
            _select_inputs(used_inputs, self.encoding),
            len(self.encoding.features),
        )
        return spread(self.encoding.with_inputs(features), "hadm_id").select(
            *features.columns,
            contributions.alias("contributions"),
            lit(sum(leaf.expected_value for leaf in leaves)).alias("base_value"),
        )

    def trees(self, spark: SparkSession) -> list[dict[int, Node]]:
        """Collect each tree's nodes, which MLlib exposes only in a saved model. The settings bound the node count."""
        with scratch_scope(spark):
            folder = create_scratch_folder(
                spark, "trees", partial(self.save_parts, spark)
            )
            nodes = spark.read.parquet(f"{folder}/data").collect()
        weights = self.ensemble.treeWeights
        trees = defaultdict(dict)
        for tree_id, node in nodes:
            split = ()
            if node.leftChild >= 0:
                (threshold,) = node.split.leftCategoriesOrThreshold
                split = (
                    node.split.featureIndex,
                    threshold,
                    (node.leftChild, node.rightChild),
                )
            trees[tree_id][node.id] = Node(
                self._node_value(node, weights, tree_id), node.rawCount, *split
            )
        return list(trees.values())

    @staticmethod
    @abstractmethod
    def _node_value(node: Row, tree_weights: list[float], tree_id: int) -> float:
        """Return a leaf's contribution to the ensemble's output on the `explanation_scale`."""


class ForestModel(TreeModel):
    """A random forest. Risk is the mean of the trees' leaf probabilities, so explanations use the probability scale."""

    name = "random_forest"
    explanation_scale = PROBABILITY
    estimator, model_class = RandomForestClassifier, RandomForestClassificationModel
    default_settings = {
        "numTrees": 60,
        "maxDepth": 5,
        "minInstancesPerNode": 10,
        "seed": SEED,
    }

    @staticmethod
    def _node_value(node: Row, tree_weights: list[float], tree_id: int) -> float:
        return node.impurityStats[1] / sum(node.impurityStats) / len(tree_weights)


class BoostedModel(TreeModel):
    """Gradient-boosted trees. Their weighted sum is half the log-odds."""

    name = "gradient_boosting"
    explanation_scale = LOG_ODDS
    estimator, model_class = GBTClassifier, GBTClassificationModel
    default_settings = {
        "maxIter": 20,
        "maxDepth": 2,
        "stepSize": 0.2,
        "minInstancesPerNode": 10,
        "seed": SEED,
    }

    @staticmethod
    def _node_value(node: Row, tree_weights: list[float], tree_id: int) -> float:
        return 2 * tree_weights[tree_id] * node.prediction
