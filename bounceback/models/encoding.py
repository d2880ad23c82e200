"""Encode features as numeric model inputs, using parameters fitted on training stays only."""

import math
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    greatest,
    least,
    lit,
    map_from_arrays,
    posexplode,
    when,
)

from bounceback.concepts import LABEL
from bounceback.functions.logic import explode_rows, alias_columns
from bounceback.functions.numeric import finite_values, is_finite
from bounceback.operators.ordered import count_over, ordered_groups
from bounceback.operators.quantiles import compute_exact_quantiles
from bounceback.operators.skew import join_code_list
from bounceback.plans.comorbidities import get_flag_category
from bounceback.plans.features import (
    NUMERIC_FEATURES,
    CATEGORICAL_FEATURES,
    get_comorbidity_columns,
    get_flag_columns,
)
from bounceback.plans.splits import compute_class_weight, label_counts
from bounceback.session import run_concurrently
from bounceback.storage import files
from bounceback.storage.scratch import materialize
from bounceback.storage.tables import create_literal_df, save_table

# Clip scaled values to this many interquartile ranges so that outliers cannot dominate a fit.
SCALED_LIMIT = 5.0

_INPUT_SCHEMA = "position int, input_name string"
_LEAST_ROWS_PER_TASK = 2_000
_MOST_ROWS_PER_TASK = 250_000


@dataclass(frozen=True)
class RobustScale:
    """The median and interquartile range of a numeric feature's finite training values."""

    median: float
    spread: float


def _fit_scales(
    train_df: DataFrame, numeric_cols: Sequence[str]
) -> dict[str, RobustScale | None]:
    values = train_df.select(
        posexplode(finite_values(numeric_cols)).alias("feature", "value")
    )
    quartiles = compute_exact_quantiles(
        values.dropna(), ["feature"], "value", {"q1": 0.25, "q2": 0.5, "q3": 0.75}
    )
    scales = {
        row.feature: RobustScale(row.q2, (row.q3 - row.q1) or 1.0)
        for row in quartiles.collect()
    }
    return {name: scales.get(position) for position, name in enumerate(numeric_cols)}


def _category_name(feature: Column, category: Column) -> Column:
    return concat(feature, lit("="), category)


def _fit_categories(
    train_df: DataFrame, cols: Sequence[str], start: int
) -> tuple[dict[str, int], DataFrame]:
    """Return each feature's cardinality and the one-hot inputs, indexed from `start` by feature, then category."""
    categories = materialize(
        train_df.unpivot([], list(cols), "feature", "text").dropna().distinct(), "texts"
    )
    n_categories = dict.fromkeys(cols, 0) | dict(
        categories.groupBy("feature").count().collect()
    )
    offsets = np.cumsum([start - 1, *n_categories.values()])[:-1].tolist()
    position = map_from_arrays(lit(list(n_categories)), lit(offsets))[
        col("feature")
    ] + col("rank")
    ranked = (
        ordered_groups(categories, ["feature"], ["text"]).fold(rank=count_over()).rows()
    )
    inputs = alias_columns(
        position=position.cast("int"),
        input_name=_category_name(col("feature"), col("text")),
    )
    return n_categories, materialize(ranked.select(*inputs), "categories")


@dataclass(frozen=True, eq=False)
class Encoding:
    """A fitted mapping from features to model inputs. Only the feature columns are read.

    A flag is encoded as 1 or 0, and a numeric feature as its scaled value and a `<name>_missing` indicator; these
    form the dense `numbers` array. They are followed by a one-hot input `<name>=<category>` per category seen in
    training, with at most one active per feature. `categories` lists them all; a stay stores only its active ones.
    """

    flags: list[str]
    comorbidities: list[str]
    scales: dict[str, RobustScale | None]
    n_categories: dict[str, int]
    categories: DataFrame

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        numeric_cols: Sequence[str] = NUMERIC_FEATURES,
        categorical_cols: Sequence[str] = CATEGORICAL_FEATURES,
        extra_flag_cols: Sequence[str] = (),
    ) -> Self:
        """Learn exact quartiles and the categories from the training stays.

        Comorbidity and drug class flags are always encoded; `extra_flag_cols` lists any additional flags.
        """
        flags = [*get_flag_columns(train_df), *extra_flag_cols]
        scales, (n_categories, categories) = run_concurrently(
            train_df.sparkSession,
            [
                lambda: _fit_scales(train_df, numeric_cols),
                lambda: _fit_categories(
                    train_df, categorical_cols, len(flags) + 2 * len(numeric_cols)
                ),
            ],
        )
        comorbidities = [
            get_flag_category(train_df.schema[name])
            for name in get_comorbidity_columns(train_df)
        ]
        return cls(flags, comorbidities, scales, n_categories, categories)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load an encoding written by `save`."""
        metadata = files.read_json(spark, f"{path}/encoding.json")
        scales = {
            name: scale and RobustScale(**scale)
            for name, scale in metadata["scales"].items()
        }
        categories = spark.read.schema(_INPUT_SCHEMA).parquet(f"{path}/categories")
        return cls(**metadata | {"scales": scales, "categories": categories})

    def save(self, path: str) -> None:
        """Write `categories` as a table and the remaining fields to `encoding.json`."""
        save_table(self.categories, f"{path}/categories")
        metadata = {
            name: getattr(self, name)
            for name in ("flags", "comorbidities", "n_categories")
        }
        scales = {name: scale and asdict(scale) for name, scale in self.scales.items()}
        files.write_json(
            self.categories.sparkSession,
            f"{path}/encoding.json",
            metadata | {"scales": scales},
        )

    @property
    def features(self) -> list[str]:
        """The encoded column names, in input order."""
        return [*self.flags, *self.scales, *self.n_categories]

    @cached_property
    def owners(self) -> np.ndarray:
        """The index in `features` of each input's source feature."""
        input_counts = (
            [1] * len(self.flags)
            + [2] * len(self.scales)
            + list(self.n_categories.values())
        )
        return np.repeat(np.arange(len(input_counts)), input_counts)

    @property
    def n_numbers(self) -> int:
        """The number of dense inputs, which precede the one-hot inputs."""
        return len(self._number_names)

    @cached_property
    def _number_names(self) -> list[str]:
        return self.flags + [
            input_name
            for name in self.scales
            for input_name in (name, f"{name}_missing")
        ]

    def inputs(self) -> DataFrame:
        """Return the `position` and `input_name` of every input."""
        dense_inputs = create_literal_df(
            self.categories.sparkSession, enumerate(self._number_names), _INPUT_SCHEMA
        )
        return dense_inputs.union(self.categories)

    def inputs_without(self, excluded_features: Collection[str]) -> np.ndarray:
        """Return a boolean mask of the inputs that remain after dropping `excluded_features`."""
        return np.array(
            [feature not in excluded_features for feature in self.features]
        )[self.owners]

    def _scaled(self, name: str) -> Column:
        """Scale and clip a numeric feature. Assumes the value is finite."""
        scale = self.scales[name]
        if scale is None:
            return lit(0.0)
        scaled = (col(name) - scale.median) / scale.spread
        return least(greatest(scaled, lit(-SCALED_LIMIT)), lit(SCALED_LIMIT))

    @cached_property
    def numbers(self) -> Column:
        """A stay's dense inputs as an array column."""
        inputs = [when(col(name), 1.0).otherwise(0.0) for name in self.flags]
        for name in self.scales:
            is_valid = is_finite(name)
            inputs += [
                when(is_valid, self._scaled(name)).otherwise(0.0),
                when(is_valid, 0.0).otherwise(1.0),
            ]
        return array(*inputs)

    def weighted_numbers(self, weights: np.ndarray) -> list[Column]:
        """Return the weighted sum of inputs for each flag and numeric feature.

        The inputs themselves are never built, which keeps the generated code short enough for the JVM to compile.
        """
        weight_map = dict(
            zip(self._number_names, weights[: self.n_numbers].tolist(), strict=True)
        )
        return [
            when(col(name), weight_map[name]).otherwise(0.0) for name in self.flags
        ] + [
            when(is_finite(name), self._scaled(name) * weight_map[name]).otherwise(
                weight_map[f"{name}_missing"]
            )
            for name in self.scales
        ]

    def look_up(
        self, features: DataFrame, lookup_df: DataFrame, value_col: str
    ) -> tuple[DataFrame, list[Column]]:
        """Left join a lookup table with one row per category on each categorical feature.

        Returns the joined stays and each categorical feature's `value_col`, which is null for unseen categories.
        """
        for name in self.n_categories:
            values = lookup_df.select(
                col("input_name").alias("_input_name"), col(value_col).alias(f"_{name}")
            )
            keyed_df = features.withColumn(
                "_input_name", _category_name(lit(name), col(name))
            )
            features = join_code_list(keyed_df, values, ["_input_name"], "left")
        return features, [col(f"_{name}") for name in self.n_categories]

    def with_inputs(self, features: DataFrame) -> DataFrame:
        """Add the arrays `numbers` (dense inputs) and `categories` (one-hot positions, null if unseen or missing)."""
        stays, positions = self.look_up(features, self.categories, "position")
        return stays.select(
            *features.columns,
            *alias_columns(numbers=self.numbers, categories=array(*positions)),
        )

    def long_inputs(self, features: DataFrame) -> DataFrame:
        """Return the inputs in long format, one row per stay and input, omitting one-hot inputs that are 0."""
        dense_df = features.select(
            "hadm_id", posexplode(self.numbers).alias("position", "value")
        )
        dense_df = dense_df.select(
            "hadm_id",
            lit(self._number_names)[col("position")].alias("input_name"),
            "value",
        )
        one_hot = explode_rows(
            {"input_name": _category_name(lit(name), col(name)), "value": lit(1.0)}
            for name in self.n_categories
        )
        one_hot_df = join_code_list(
            features.select("hadm_id", one_hot),
            self.categories,
            ["input_name"],
            "left_semi",
        )
        return dense_df.unionByName(one_hot_df)


@dataclass(frozen=True)
class TrainingSet:
    """Encoded, class-weighted training stays, materialized so that all models and passes read the same rows."""

    encoding: Encoding
    label_counts: dict[int, int]
    rows: DataFrame

    @classmethod
    def prepare(
        cls,
        train_df: DataFrame,
        numeric_cols: Sequence[str] = NUMERIC_FEATURES,
        categorical_cols: Sequence[str] = CATEGORICAL_FEATURES,
        extra_flag_cols: Sequence[str] = (),
    ) -> Self:
        """Fit the encoding and class weights on `train_df`, a subset of the modelling table, and apply them."""
        encoding, counts = run_concurrently(
            train_df.sparkSession,
            [
                lambda: Encoding.fit(
                    train_df, numeric_cols, categorical_cols, extra_flag_cols
                ),
                lambda: label_counts(train_df),
            ],
        )
        encoded_df = encoding.with_inputs(train_df).select(
            "hadm_id",
            "numbers",
            "categories",
            col(LABEL).cast("double").alias("target"),
            compute_class_weight(counts),
        )
        return cls(encoding, counts, materialize(encoded_df, "training-set"))

    def input_means(self) -> np.ndarray:
        """Compute the unweighted mean of each input."""
        dense_df = self.rows.select(posexplode("numbers").alias("position", "value"))
        inputs = dense_df.union(
            self.rows.select(explode("categories"), lit(1.0))
        ).dropna()
        positions, totals = inputs.groupBy("position").sum("value").toArrow().columns
        return (
            np.bincount(
                positions.to_numpy(), totals.to_numpy(), len(self.encoding.owners)
            )
            / self.n_stays
        )

    @property
    def n_stays(self) -> int:
        """The number of rows."""
        return sum(self.label_counts.values())

    @property
    def has_both_labels(self) -> bool:
        """Whether both classes are present, which is required to fit a classifier."""
        return len(self.label_counts) == 2

    @property
    def n_tasks(self) -> int:
        """A partition count that uses the available cores while bounding the rows per task."""
        cores = self.rows.sparkSession.sparkContext.defaultParallelism
        parallelism = min(cores, self.n_stays // _LEAST_ROWS_PER_TASK + 1)
        return max(parallelism, math.ceil(self.n_stays / _MOST_ROWS_PER_TASK))
