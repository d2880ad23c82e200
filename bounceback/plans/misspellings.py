"""Fuzzy matching for drug names that the class patterns miss because of a misspelled keyword."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    exists,
    explode,
    levenshtein,
    lit,
    lower,
    regexp_extract_all,
    rtrim,
    sort_array,
    struct,
    when,
)

from bounceback.concepts import DRUG_CLASSES, DRUG_KEYWORDS, MAX_DRUG_EDITS, DrugClass
from bounceback.functions.clinical import in_drug_class
from bounceback.functions.logic import any_of, alias_columns
from bounceback.operators.bloom import join_selective
from bounceback.operators.edit_distance import join_by_edit_distance
from bounceback.operators.skew import join_skewed
from bounceback.plans.medications import build_drug_class_flags
from bounceback.storage.scratch import materialize_if_large
from bounceback.storage.tables import create_literal_df


def _extract_distinct_words(drug_name: Column) -> Column:
    return array_distinct(regexp_extract_all(drug_name, lit(r"\p{L}+"), 0))


def count_orders_by_stay_and_drug(
    stays: DataFrame, prescriptions: DataFrame
) -> DataFrame:
    """Count orders (`n_orders`) per stay and raw `drug` name, including null names."""
    orders = join_selective(
        prescriptions.select("hadm_id", "drug"),
        stays.select("hadm_id"),
        ["hadm_id"],
        "left_semi",
    )
    return orders.groupBy("hadm_id", "drug").agg(count("*").alias("n_orders"))


def summarize_drug_usage(order_counts: DataFrame) -> DataFrame:
    """Aggregate the output of `count_orders_by_stay_and_drug` into stay and order counts per `drug`."""
    return order_counts.groupBy("drug").agg(
        *alias_columns(n_stays=count("*"), n_orders=F.sum("n_orders"))
    )


def find_misspellings(
    drugs: DataFrame,
    keywords: Collection[str] = DRUG_KEYWORDS,
    max_edits: int = MAX_DRUG_EDITS,
    real_words: Collection[str] = (),
) -> DataFrame:
    """Match distinct `drug` names to each `keyword` they misspell, with the matching `word` and edit `distance`.

    A lowercased name misspells a keyword if it doesn't contain it but has a word (a run of letters) within
    `max_edits` of it. The closest word is returned, with ties broken lexicographically. `real_words` excludes
    correctly spelled words that resemble a keyword, such as `inulin` and `hypokalemia`.
    """
    drug_name = lower("drug")
    words = materialize_if_large(drugs, "drug-names").withColumn(
        "word", explode(_extract_distinct_words(drug_name))
    )
    candidate_words = words.where(
        ~col("word").isin([word.lower() for word in real_words])
    )
    keywords_df = create_literal_df(
        drugs.sparkSession, [(word.lower(),) for word in keywords], "keyword string"
    )
    return (
        join_by_edit_distance(
            candidate_words, keywords_df, "word", "keyword", max_edits
        )
        .where(~drug_name.contains(col("keyword")))
        .groupBy(*drugs.columns, "keyword")
        .agg(F.min(struct("distance", "word")).alias("nearest"))
        .select(*drugs.columns, "keyword", "nearest.word", "nearest.distance")
    )


def annotate_misspellings(orders: DataFrame, misspellings: DataFrame) -> DataFrame:
    """Append matched keywords to each misspelled `drug`, keeping the original name in `as_written`.

    A name such as `Metfromin [metformin]` then matches the class patterns, and distinct names stay distinct.
    """
    corrections = misspellings.groupBy("drug").agg(
        array_join(sort_array(collect_set("keyword")), "][").alias("meant")
    )
    annotated_drug = coalesce(concat("drug", lit(" ["), "meant", lit("]")), "drug")
    joined = join_skewed(orders, corrections, ["drug"], "left")
    return joined.withColumns(
        {"drug": annotated_drug, "as_written": col("drug")}
    ).select(*orders.columns, "as_written")


def build_annotated_drug_column(
    keywords: Collection[str] = DRUG_KEYWORDS,
    max_edits: int = MAX_DRUG_EDITS,
    real_words: Collection[str] = (),
) -> Column:
    """Build the same `drug` column as `annotate_misspellings` for streams, where names are not known in advance.

    Each word is compared with each keyword, so this suits the few drug class keywords but not a full formulary.
    """
    drug_name = lower("drug")
    candidate_words = array_except(
        _extract_distinct_words(drug_name),
        lit([word.lower() for word in real_words]).cast("array<string>"),
    )

    def build_annotation(keyword: str) -> Column:
        has_fuzzy_match = exists(
            candidate_words,
            lambda word: levenshtein(word, lit(keyword), max_edits) >= 0,
        )
        return when(~drug_name.contains(keyword) & has_fuzzy_match, f"[{keyword}]")

    annotations = concat_ws(
        "", *map(build_annotation, sorted({word.lower() for word in keywords}))
    )
    return concat("drug", rtrim(concat(lit(" "), annotations)))


def compute_corrected_flags(
    order_counts: DataFrame,
    misspellings: DataFrame,
    classes: Mapping[str, DrugClass] = DRUG_CLASSES,
) -> DataFrame:
    """Compute each stay's spelling-corrected class flags, misspelled name count and whether any flag `changed`.

    `order_counts` is the output of `count_orders_by_stay_and_drug`.
    """
    flag_changes = (
        ~bool_or(in_drug_class("drug", rule)).eqNullSafe(
            bool_or(in_drug_class("as_written", rule))
        )
        for rule in classes.values()
    )
    agg_exprs = alias_columns(
        n_misspelt=count_if(col("drug") != col("as_written")),
        changed=any_of(flag_changes),
    )
    return (
        annotate_misspellings(order_counts, misspellings)
        .groupBy("hadm_id")
        .agg(*build_drug_class_flags(classes), *agg_exprs)
    )
