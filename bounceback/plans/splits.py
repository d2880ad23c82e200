"""Patient-level train, calibration and test splits."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, conv, count_if, floor, when

from bounceback.concepts import LABEL
from bounceback.functions.clinical import patient_digest

TRAIN = "train"
CALIBRATION = "calibration"
TEST = "test"
TRAIN_PERCENT, CALIBRATION_PERCENT = 60, 20
N_FOLDS = 5


def with_split(stays: DataFrame) -> DataFrame:
    """Add a `split` column, and a `fold` for training stays.

    Both depend only on a hash of the patient ID, so patients never leak across splits, every model gets the
    same splits, and new data doesn't change existing assignments.
    """
    patient_hash = conv(patient_digest().substr(1, 8), 16, 10).cast("long")
    bucket = patient_hash % 100
    is_train = bucket < TRAIN_PERCENT
    split = when(is_train, TRAIN).when(
        bucket < TRAIN_PERCENT + CALIBRATION_PERCENT, CALIBRATION
    )
    fold = when(is_train, (floor(patient_hash / 100) % N_FOLDS).cast("int"))
    return stays.withColumns({"split": split.otherwise(TEST), "fold": fold})


def filter_by_split(stays: DataFrame, split: str) -> DataFrame:
    """Return the rows in the given split."""
    return stays.where(col("split") == split)


def label_counts(stays: DataFrame) -> dict[int, int]:
    """Count stays per binary label, omitting labels that don't occur."""
    counts = stays.agg(*[count_if(col(LABEL) == label) for label in (0, 1)]).first()
    return {label: count for label, count in enumerate(counts) if count}


def compute_class_weight(counts: Mapping[int, int]) -> Column:
    """Build a weight column that balances the classes without oversampling. The weights sum to the row count."""
    total = sum(counts.values())
    weights = [
        total / (len(counts) * counts[label]) if label in counts else 0.0
        for label in (0, 1)
    ]
    return when(col(LABEL) == 1, weights[1]).otherwise(weights[0]).alias("weight")
