"""Audits of the cohort's diagnosis codes and of the loss or bias introduced by ICD-9 to ICD-10 mapping."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    first,
    lit,
    row_number,
    struct,
    when,
)

from bounceback.concepts import COMORBIDITIES, LABEL
from bounceback.functions.clinical import normalised_code
from bounceback.functions.logic import alias_columns
from bounceback.functions.numeric import zero_if_null
from bounceback.operators.skew import join_code_list, join_skewed
from bounceback.plans.comorbidities import flag_name
from bounceback.plans.diagnoses import (
    build_crosswalk,
    get_crosswalk_candidates,
    is_icd10,
)
from bounceback.storage.scratch import materialize
from bounceback.storage.tables import create_literal_df


def untranslated_codes(stays: DataFrame, translated: DataFrame) -> DataFrame:
    """For each code with no ICD-10 mapping, count its rows, its stays, and those stays with no mapped code."""
    # A stay's mapped rows aggregate into a single row where `unmapped` is null.
    unmapped = when(
        col("icd10_code").isNull(), struct("icd_version", "normalised_code")
    )
    stay_code_counts = materialize(
        translated.groupBy("hadm_id", unmapped.alias("unmapped")).count(), "stay-codes"
    )
    stay_coverage = (
        stay_code_counts.groupBy("hadm_id")
        .agg(bool_or(col("unmapped").isNull()).alias("has_codes"))
        .join(stays, "hadm_id", "left_semi")
    )
    return (
        join_skewed(
            stay_code_counts.where(col("unmapped").isNotNull()),
            stay_coverage,
            ["hadm_id"],
        )
        .groupBy("unmapped.icd_version", "unmapped.normalised_code")
        .agg(
            *alias_columns(
                n_rows=F.sum("count"),
                n_stays=count("*"),
                n_stays_without_codes=count_if(~col("has_codes")),
            )
        )
    )


def _candidate_categories(gem: DataFrame, code_map: DataFrame) -> DataFrame:
    """Return every category a billed code could map to, flagging those covered by the chosen mapping."""

    def select_mappings(
        df: DataFrame, source_col: str, target_col: str, native: bool, chosen: bool
    ) -> DataFrame:
        return df.select(
            *alias_columns(
                native=lit(native),
                code=col(source_col),
                icd10_code=col(target_col),
                chosen=lit(chosen),
            )
        )

    return (
        select_mappings(code_map, "icd10_code", "icd10_code", native=True, chosen=True)
        .union(
            select_mappings(
                build_crosswalk(gem), "icd9cm", "icd10cm", native=False, chosen=True
            )
        )
        .union(
            select_mappings(
                get_crosswalk_candidates(gem),
                "icd9cm",
                "icd10cm",
                native=False,
                chosen=False,
            )
        )
        .join(code_map, "icd10_code")
        .groupBy("native", "code", "category")
        .agg(bool_or("chosen").alias("chosen"))
    )


def crosswalk_losses(
    stays: DataFrame,
    diagnoses: DataFrame,
    gem: DataFrame,
    code_map: DataFrame,
    categories: Sequence[str] = COMORBIDITIES,
) -> DataFrame:
    """Compare each category's stay count under the chosen mappings with its count under all candidate mappings."""
    billed_codes = diagnoses.select(
        "hadm_id", *alias_columns(native=is_icd10(), code=normalised_code("icd_code"))
    )
    # After `distinct`, each window partition is bounded by the number of codes listed for the category.
    category_window = Window.partitionBy("hadm_id", "category").orderBy(desc("chosen"))
    is_first = col("position") == 1
    is_present = col("present")
    metrics = {
        "n_present": count_if(is_first & is_present),
        "n_possible": count_if(is_first),
        "n_lost": count_if(is_first & ~is_present),
        "n_source_codes": count_distinct(when(~is_present, col("code"))),
    }
    counts = (
        join_code_list(
            billed_codes, _candidate_categories(gem, code_map), ["native", "code"]
        )
        .distinct()
        .join(stays, "hadm_id", "left_semi")
        .withColumns(
            {
                "position": row_number().over(category_window),
                "present": first("chosen").over(category_window),
            }
        )
        .groupBy("category")
        .agg(*alias_columns(**metrics))
    )
    categories_df = create_literal_df(
        diagnoses.sparkSession, [(name,) for name in categories], "category string"
    )
    return categories_df.join(counts, "category", "left").withColumns(
        {name: zero_if_null(name) for name in metrics}
    )


def prevalence_by_era(
    flags: DataFrame, diagnoses: DataFrame, categories: Sequence[str] = COMORBIDITIES
) -> DataFrame:
    """Compute category prevalence in ICD-9, ICD-10 and mixed stays. Differences suggest a crosswalk problem."""
    all_icd9, all_icd10 = (
        bool_and(col("icd_version").eqNullSafe(version)) for version in (9, 10)
    )
    eras = diagnoses.groupBy("hadm_id").agg(
        when(all_icd9, "icd9").when(all_icd10, "icd10").otherwise("mixed").alias("era")
    )
    return (
        flags.join(eras, "hadm_id")
        .groupBy("era")
        .agg(
            count("*").alias("n_stays"),
            *[count_if(flag_name(name)).alias(name) for name in categories]
        )
        .unpivot(["era", "n_stays"], list(categories), "category", "n_flagged")
        .select("era", "category", "n_stays", "n_flagged")
        .withColumn("prevalence", col("n_flagged") / col("n_stays"))
    )


def frequent_diagnoses(
    cohort: DataFrame, diagnoses: DataFrame, dictionary: DataFrame, top_n: int = 25
) -> DataFrame:
    """Return the `top_n` codes per ICD version by stay count, with their titles and readmission rates."""
    billed_codes = diagnoses.where(
        col("icd_version").isin(9, 10) & col("icd_code").isNotNull()
    ).select("hadm_id", "icd_version", "icd_code")
    # Spark applies the rank limit before the shuffle, so no single task receives all of a version's codes.
    rank_window = Window.partitionBy("icd_version").orderBy(desc("n_stays"), "icd_code")
    return (
        join_skewed(billed_codes, cohort.select("hadm_id", LABEL), ["hadm_id"])
        .withColumn("icd_code", normalised_code("icd_code"))
        .distinct()
        .groupBy("icd_version", "icd_code")
        .agg(*alias_columns(n_stays=count("*"), readmission_rate=avg(LABEL)))
        .withColumn("rank", row_number().over(rank_window))
        .where(col("rank") <= top_n)
        .join(dictionary, ["icd_version", "icd_code"], "left")
        .select(
            "icd_version",
            "icd_code",
            "rank",
            "long_title",
            "n_stays",
            "readmission_rate",
        )
    )
