"""Clinical definitions shared across jobs, used as defaults for function parameters."""

from dataclasses import dataclass

LABEL = "readmitted_30d"


@dataclass(frozen=True)
class CohortRules:
    """Cohort inclusion and exclusion criteria, and the readmission window.

    The defaults select diabetes in both ICD-9 and ICD-10 and exclude stays that ended in death or hospice.
    """

    icd9_prefixes: tuple[str, ...] = ("250",)
    icd10_stem_ranges: tuple[tuple[str, str], ...] = (("E08", "E13"),)
    excluded_locations: tuple[str, ...] = ("HOSPICE", "DIED")
    keep_unknown_location: bool = True
    horizon_days: int = 30

    @property
    def label(self) -> str:
        """Name of the label column. The models and audits expect the 30-day label, `LABEL`."""
        return f"readmitted_{self.horizon_days}d"


DIABETES = CohortRules()
DIABETES_STRICT = CohortRules(keep_unknown_location=False)


@dataclass(frozen=True)
class DrugClass:
    """Rule matching drug names that contain any of `names` and none of `unless`. Keywords must be lowercase."""

    names: tuple[str, ...]
    unless: tuple[str, ...] = ()


# Diabetes drug classes. Insulin ordered for hyperkalemia is excluded because it does not indicate diabetes care.
DRUG_CLASSES = {
    "insulin": DrugClass(("insulin",), unless=("hyperkalemia",)),
    "metformin": DrugClass(("metformin",)),
    "sulfonylurea": DrugClass(("glipizide", "glyburide", "glimepiride")),
}

# Drug classification keywords, and the maximum edit distance for fuzzy matching their misspellings.
DRUG_KEYWORDS = tuple(
    word for rule in DRUG_CLASSES.values() for word in rule.names + rule.unless
)
MAX_DRUG_EDITS = 2

# Lab item IDs of the key analytes. Item 50854 also measures HbA1c, but in a different unit.
KEY_LAB_ITEMS = {
    "hba1c": (50852,),
    "glucose": (50931, 52569),
    "creatinine": (50912, 52546),
}


@dataclass(frozen=True)
class UnitConversion:
    """Rule converting results for `items` from `source` to `target` (lowercase units) by multiplying by `factor`."""

    items: tuple[int, ...]
    source: str
    target: str
    factor: float


UNIT_CONVERSIONS = (UnitConversion(KEY_LAB_ITEMS["glucose"], "mmol/l", "mg/dl", 18.0),)

# A result above or below its test's median by more than this factor is treated as a data error.
IMPLAUSIBLE_RATIO = 100.0

# Keywords in a dictionary label that suggest an item measures a key analyte.
KEY_LAB_WORDS = {"hba1c": "a1c", "glucose": "glucose", "creatinine": "creatinine"}

# Dictionary labels of the additional blood analytes included in stay summaries.
BLOOD_LAB_LABELS = {
    "bun": "urea nitrogen",
    "hemoglobin": "hemoglobin",
    "sodium": "sodium",
    "potassium": "potassium",
}

# Analytes whose worst value is the minimum; for all others it is the maximum.
WORST_WHEN_LOW = ("hemoglobin", "sodium")

# Elixhauser categories included as feature columns. Their codes come from the `code_map` table.
COMORBIDITIES = (
    "AIDS",
    "CHF",
    "CHRNLUNG",
    "DM",
    "DMCX",
    "HTN_C",
    "METS",
    "RENLFAIL",
    "TUMOR",
)

# Optional comorbidity category for liver disease, defined by ICD-10 prefixes.
LIVER_DISEASE = {"LIVER": ("K70", "K71", "K72", "K73", "K74", "K75", "K76", "K77")}

# Inclusive ranges of three-character stems that make up each diagnosis group, by ICD version.
DIAGNOSIS_GROUPS = {
    "circulatory": {9: ("390", "459"), 10: ("I00", "I99")},
    "respiratory": {9: ("460", "519"), 10: ("J00", "J99")},
    "digestive": {9: ("520", "579"), 10: ("K00", "K95")},
    "diabetes": {9: ("250", "250"), 10: ("E08", "E13")},
    "injury": {9: ("800", "999"), 10: ("S00", "T88")},
    "musculoskeletal": {9: ("710", "739"), 10: ("M00", "M99")},
    "genitourinary": {9: ("580", "629"), 10: ("N00", "N99")},
    "neoplasms": {9: ("140", "239"), 10: ("C00", "D49")},
}
OTHER_DIAGNOSES = "other"

# Ages above this value are masked in the export.
OLDEST_REPORTED_AGE = 89

# Fairness audit dimensions, the missing-value placeholder, and the group size below which metrics are unreliable.
SUBGROUP_DIMENSIONS = ("race", "gender", "age_band")
MISSING_SUBGROUP = "(missing)"
SMALL_GROUP_STAYS = 30

# Classification threshold for the error audits: stays at or above this risk are flagged.
FLAG_THRESHOLD = 0.2
