"""Recover medication flags that exact matching silently misses because of misspelt drug names."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame

from bounceback.concepts import DRUG_CLASSES, DRUG_KEYWORDS, MAX_DRUG_EDITS, DrugClass
from bounceback.plans.misspellings import (
    find_misspellings,
    summarize_drug_usage,
    count_orders_by_stay_and_drug,
    compute_corrected_flags,
)
from bounceback.storage.scratch import materialize
from bounceback.storage.tables import save_table


def recover_misspelt_drugs(
    stays: DataFrame,
    prescriptions: DataFrame,
    review_path: str,
    keywords: Collection[str] = DRUG_KEYWORDS,
    max_edits: int = MAX_DRUG_EDITS,
    allowlist: Collection[str] = (),
    drug_classes: Mapping[str, DrugClass] = DRUG_CLASSES,
) -> DataFrame:
    """Save misspelt drug names for review and return the corrected medication flags for each stay.

    The review table has one row per drug name and keyword, with the matched word, its edit distance, and the stay and
    order counts for that name. Pass false positives in `allowlist` on later runs. Prescriptions are scanned once.
    """
    order_counts = materialize(
        count_orders_by_stay_and_drug(stays, prescriptions), "ordered-names"
    )
    misspellings = save_table(
        find_misspellings(
            summarize_drug_usage(order_counts), keywords, max_edits, allowlist
        ),
        review_path,
    )
    return compute_corrected_flags(order_counts, misspellings, drug_classes)
