"""Exploratory profiling of the modelling table: null rates, differences by outcome and feature correlations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    col,
    count,
    count_if,
    covar_pop,
    isnan,
    lit,
    posexplode,
    posexplode_outer,
    sort_array,
    sqrt,
    stddev_pop,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from bounceback.concepts import LABEL
from bounceback.functions.logic import alias_columns
from bounceback.functions.numeric import finite_values
from bounceback.plans.features import NUMERIC_FEATURES, get_flag_columns


def null_rates(df: DataFrame) -> DataFrame:
    """Return one row per column with its null or NaN count, rate and rank, plus the table's shape."""

    def is_missing(name: str, data_type: str) -> Column:
        is_null = df[name].isNull()
        return (
            is_null | isnan(df[name]) if data_type in ("float", "double") else is_null
        )

    # Negate the counts so that one ascending sort puts the highest first and breaks ties by name.
    counts = [
        struct(
            *alias_columns(
                negated=-count_if(is_missing(name, data_type)), name=lit(name)
            )
        )
        for name, data_type in df.dtypes
    ]
    totals = df.agg(
        *alias_columns(n_rows=count("*"), counts=sort_array(array(*counts)))
    )
    n_missing = -col("col.negated")
    return totals.select("n_rows", posexplode("counts")).select(
        *alias_columns(
            column_name=col("col.name"),
            rank=col("pos") + 1,
            n_missing=n_missing,
            null_rate=try_divide(n_missing, col("n_rows")),
            n_rows=col("n_rows"),
            n_columns=lit(len(df.columns)),
        )
    )


def top_null_rates(df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return `null_rates` for the `top_n` columns with the most missing values."""
    return null_rates(df).where(col("rank") <= top_n)


def _to_value_arrays(
    features: DataFrame, columns: Sequence[str], *passthrough_cols: str
) -> DataFrame:
    """Pack the columns into a `values` array, adding an all-null row so empty input still reports every column."""
    value_arrays = features.select(
        finite_values(columns).alias("values"), *passthrough_cols
    )
    null_row = features.sparkSession.range(1, numPartitions=1).select(
        array_repeat(lit(None).cast("double"), len(columns)).alias("values")
    )
    return value_arrays.unionByName(null_row, allowMissingColumns=True)


def _is_non_constant(value: Column) -> Column:
    """Check for variation using min and max, since rounding error can give a constant a non-zero variance."""
    return F.min(value) < F.max(value)


def compare_features_by_outcome(features: DataFrame) -> DataFrame:
    """Compute each feature's mean and standard deviation by outcome, and the standardised mean difference."""
    columns = [*get_flag_columns(features), *NUMERIC_FEATURES]
    statistics = {}
    for label in (1, 0):
        value = when(col(LABEL) == label, col("value"))
        statistics |= {
            f"n_{label}": count(value),
            f"mean_{label}": avg(value),
            f"sd_{label}": when(_is_non_constant(value), stddev_samp(value)).when(
                count(value) > 1, 0.0
            ),
        }
    pooled_sd = sqrt((col("sd_1") ** 2 + col("sd_0") ** 2) / 2)
    return (
        _to_value_arrays(features, columns, LABEL)
        .select(LABEL, posexplode_outer("values").alias("index", "value"))
        .groupBy("index")
        .agg(*alias_columns(**statistics))
        .select(
            lit(list(columns))[col("index")].alias("feature"),
            *statistics,
            try_divide(col("mean_1") - col("mean_0"), pooled_sd).alias(
                "standardised_difference"
            ),
        )
    )


def correlations(features: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations of flags, numeric features and the label, over stays with both values.

    Each row's column pairs exist only inside the scan's generated code, so a task shuffles just one partial
    aggregate per pair.
    """
    columns = sorted([*get_flag_columns(features), *NUMERIC_FEATURES, LABEL])
    a, b = col("a"), col("b")
    pearson = try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))
    both_non_null = a.isNotNull() & b.isNotNull()
    return (
        _to_value_arrays(features, columns)
        .select("values", posexplode_outer("values").alias("index_b", "b"))
        .select(
            "index_b",
            "b",
            posexplode(F.slice("values", 1, col("index_b"))).alias("index_a", "a"),
        )
        .withColumns({"a": when(both_non_null, a), "b": when(both_non_null, b)})
        .groupBy("index_a", "index_b")
        .agg(
            *alias_columns(
                n_stays=count(a),
                correlation=when(_is_non_constant(a) & _is_non_constant(b), pearson),
            )
        )
        .select(
            *alias_columns(
                feature_a=lit(columns)[col("index_a")],
                feature_b=lit(columns)[col("index_b")],
            ),
            "n_stays",
            "correlation",
        )
    )
