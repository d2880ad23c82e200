"""The end-to-end study: select a model, then build its model card tables."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, concat_ws, count, count_distinct, lit

from bounceback.concepts import LABEL, SUBGROUP_DIMENSIONS
from bounceback.evaluation.bootstrap import confidence_intervals
from bounceback.evaluation.fairness import performance_by_subgroup
from bounceback.evaluation.metrics import reliability
from bounceback.functions.logic import explode_rows, alias_columns
from bounceback.models.attributions import compute_attributions, rank_features
from bounceback.models.risk_model import RiskModel
from bounceback.models.selection import compare_candidates
from bounceback.operators.stacking import union_by_name
from bounceback.plans.demographics import map_demographic_subgroups
from bounceback.plans.matching import Matching
from bounceback.plans.splits import TEST, filter_by_split, with_split
from bounceback.session import run_concurrently
from bounceback.storage.scratch import materialize
from bounceback.storage.tables import save_table

# The model card's sections and the key columns that identify their rows.
MODEL_CARD_SECTIONS = {
    "data": ["split"],
    "candidates": ["model_name", "method"],
    "performance": ["metric"],
    "reliability": ["bin"],
    "features": ["feature"],
    "subgroups": ["dimension", "subgroup"],
}


def _summarize_splits(stays: DataFrame) -> DataFrame:
    return stays.groupBy("split").agg(
        *alias_columns(
            n_stays=count("*"),
            n_patients=count_distinct("subject_id"),
            readmission_rate=avg(LABEL),
        )
    )


def _build_audit_sections(
    model: RiskModel, test_stays: DataFrame
) -> dict[str, Callable[[], DataFrame]]:
    """Return builders for the sections that evaluate the selected model on the test patients."""
    scores = map_demographic_subgroups(model.score(test_stays)).select(
        lit(model.classifier.name).alias("model_name"),
        *["hadm_id", "subject_id", "risk", LABEL, *SUBGROUP_DIMENSIONS],
    )
    scores = materialize(scores, "scores")
    return {
        "performance": lambda: confidence_intervals(scores),
        "reliability": lambda: reliability(scores),
        "features": lambda: rank_features(
            compute_attributions(model.classifier, test_stays)
        ),
        "subgroups": lambda: performance_by_subgroup(scores),
    }


def _to_model_card_rows(section: str, section_df: DataFrame) -> DataFrame:
    key_cols = MODEL_CARD_SECTIONS[section]
    metric_cols = [
        name
        for name, data_type in section_df.dtypes
        if name not in key_cols and data_type != "string"
    ]
    return section_df.select(
        *alias_columns(section=lit(section), subject=concat_ws(" / ", *key_cols)),
        explode_rows(
            {"figure": lit(name), "value": col(name).cast("double")}
            for name in metric_cols
        ),
    )


def run_study(
    features: DataFrame, output_dir: str, matching: Matching = Matching()
) -> DataFrame:
    """Compare the candidates, then save and audit the best one. Returns the model card, one metric per row.

    Each of `MODEL_CARD_SECTIONS` is also saved as a separate table under `card`. If no candidate could be
    evaluated, the card has only the first two. The best model is selected on the test patients, so its metrics
    are slightly optimistic.
    """
    stays = with_split(features)
    comparison = compare_candidates(features, output_dir, matching)
    builders = {
        "data": lambda: _summarize_splits(stays),
        "candidates": lambda: comparison.table,
    }
    if comparison.best:
        builders |= _build_audit_sections(comparison.best, filter_by_split(stays, TEST))

    def save_section(section: str) -> DataFrame:
        return _to_model_card_rows(
            section, save_table(builders[section](), f"{output_dir}/card/{section}")
        )

    return union_by_name(
        run_concurrently(
            features.sparkSession, [partial(save_section, name) for name in builders]
        )
    )
