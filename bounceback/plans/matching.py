"""Configuration for matching drug names and diagnosis codes to features.

To avoid training-serving skew, the configuration is saved with the modelling table, copied from there into the
saved model, and reapplied wherever that model builds features.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from bounceback.concepts import DRUG_KEYWORDS
from bounceback.plans.features import get_translated_diagnoses
from bounceback.plans.misspellings import find_misspellings, annotate_misspellings
from bounceback.plans.prefix_rules import build_code_map_from_rules
from bounceback.sources.records import SourceTables
from bounceback.storage import files
from bounceback.storage.scratch import materialize
from bounceback.storage.tables import save_table

# Parquet readers ignore paths that start with an underscore.
_SETTINGS = "_matching/settings.json"
_RULES = "_matching/prefix_rules"


@dataclass(frozen=True)
class Matching:
    """Options for prefix and fuzzy matching. Defaults to exact matching of keywords and codes.

    `prefix_rules` (columns `prefix` and `category`) replaces the code map. A word within edit distance `drug_edits`
    of a drug class keyword matches that keyword, unless it is listed in `real_words`.
    """

    prefix_rules: DataFrame | None = None
    drug_edits: int = 0
    real_words: tuple[str, ...] = ()

    def apply(self, tables: SourceTables) -> SourceTables:
        """Return the tables with a prefix-based code map and annotated drug misspellings, where configured."""
        if self.prefix_rules is not None:
            code_map = build_code_map_from_rules(
                get_translated_diagnoses(tables), self.prefix_rules
            )
            tables = tables.replacing(code_map=code_map.drop("prefix"))
        if self.drug_edits:
            drugs = tables.prescriptions.select("drug").distinct()
            misspellings = find_misspellings(
                drugs, DRUG_KEYWORDS, self.drug_edits, self.real_words
            )
            orders = annotate_misspellings(
                tables.prescriptions, materialize(misspellings, "misspellings")
            )
            tables = tables.replacing(prescriptions=orders.drop("as_written"))
        return tables

    def save(self, spark: SparkSession, directory: str) -> None:
        """Save the config to a table or model directory. The rules are copied, so later edits don't affect it."""
        if by_prefix := self.prefix_rules is not None:
            save_table(
                self.prefix_rules.select("prefix", "category"), f"{directory}/{_RULES}"
            )
        settings = {
            "by_prefix": by_prefix,
            "drug_edits": self.drug_edits,
            "real_words": self.real_words,
        }
        files.write_json(spark, f"{directory}/{_SETTINGS}", settings)

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> Self:
        """Load the config written by `save`, falling back to exact matching if there is none."""
        if not files.exists(spark, f"{directory}/{_SETTINGS}"):
            return cls()
        settings = files.read_json(spark, f"{directory}/{_SETTINGS}")
        rules = (
            spark.read.parquet(f"{directory}/{_RULES}")
            if settings["by_prefix"]
            else None
        )
        return cls(rules, settings["drug_edits"], tuple(settings["real_words"]))
