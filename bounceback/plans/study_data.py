"""Source tables and the derived tables shared by most analyses."""

from functools import cached_property

from pyspark.sql import DataFrame

from bounceback.operators.skew import HotKeys, find_hot_keys
from bounceback.plans.cohort import build_cohort, get_eligible_stays
from bounceback.plans.features import with_features
from bounceback.sources.records import SourceTables
from bounceback.storage.scratch import materialize, materialize_if_large


class StudyData(SourceTables):
    """`SourceTables` extended with the default cohort and its features, computed lazily and cached per instance."""

    @cached_property
    def hot_patients(self) -> HotKeys:
        """Patient keys with too many stays for one task, shared by every step that groups stays by patient."""
        return find_hot_keys(self.admissions, ["subject_id"])

    @cached_property
    def stays(self) -> DataFrame:
        """The unlabelled cohort, which avoids sorting every patient's timeline."""
        return materialize_if_large(
            get_eligible_stays(self.admissions, self.diagnoses_icd), "stays"
        )

    @cached_property
    def cohort(self) -> DataFrame:
        """The labelled cohort."""
        return materialize_if_large(self._build_cohort(), "cohort")

    @cached_property
    def features(self) -> DataFrame:
        """The modelling table, materialized for callers that make multiple passes."""
        return materialize(self.build_features(), "features")

    def build_features(self) -> DataFrame:
        """Build the modelling table for a single pass, materializing only the cohort, which every block reads."""
        return with_features(
            materialize(self._build_cohort(), "cohort"),
            self,
            hot_patients=self.hot_patients,
        )

    def _build_cohort(self) -> DataFrame:
        return build_cohort(
            self.admissions, self.diagnoses_icd, hot_patients=self.hot_patients
        )
