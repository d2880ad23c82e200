"""Explicit schemas for the source tables and the cohort. Types are never inferred, so codes remain strings."""

from bounceback.storage.clustering import Clustering
from bounceback.storage.tables import TableSchema

TABLE_SCHEMAS: dict[str, TableSchema] = {
    "patients": {
        "subject_id": "bigint",
        "gender": "string",
        "anchor_age": "int",
        "anchor_year": "int",
    },
    "admissions": {
        "hadm_id": "bigint",
        "subject_id": "bigint",
        "admittime": "timestamp_ntz",
        "dischtime": "timestamp_ntz",
        "deathtime": "timestamp_ntz",
        "admission_type": "string",
        "admission_location": "string",
        "discharge_location": "string",
        "insurance": "string",
        "race": "string",
        "hospital_expire_flag": "int",
    },
    "diagnoses_icd": {
        "subject_id": "bigint",
        "hadm_id": "bigint",
        "seq_num": "int",
        "icd_code": "string",
        "icd_version": "int",
    },
    "labevents": {
        "labevent_id": "bigint",
        "subject_id": "bigint",
        "hadm_id": "bigint",
        "specimen_id": "bigint",
        "itemid": "bigint",
        "charttime": "timestamp_ntz",
        "storetime": "timestamp_ntz",
        "value": "string",
        "valuenum": "double",
        "valueuom": "string",
        "ref_range_lower": "double",
        "ref_range_upper": "double",
        "flag": "string",
        "comments": "string",
    },
    "prescriptions": {
        "subject_id": "bigint",
        "hadm_id": "bigint",
        "pharmacy_id": "bigint",
        "starttime": "timestamp_ntz",
        "stoptime": "timestamp_ntz",
        "drug_type": "string",
        "drug": "string",
        "dose_val_rx": "string",
        "dose_unit_rx": "string",
        "route": "string",
    },
    "admission_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "received_at": "timestamp_ntz",
        "line_text": "string",
    },
    "risk_scores": {
        "score_id": "bigint",
        "hadm_id": "bigint",
        "model_name": "string",
        "scored_at": "timestamp_ntz",
        "risk": "double",
    },
    "gem": {
        "icd9cm": "string",
        "icd10cm": "string",
        "approximate": "string",
        "combination": "string",
    },
    "code_map": {"icd10_code": "string", "category": "string"},
    "prefix_rules": {"prefix": "string", "category": "string"},
    "comorbidity_rules": {
        "category": "string",
        "readmit_weight": "int",
        "suppressed_by": "string",
    },
    "d_icd_diagnoses": {
        "icd_code": "string",
        "icd_version": "int",
        "long_title": "string",
    },
    "d_labitems": {
        "itemid": "bigint",
        "label": "string",
        "fluid": "string",
        "category": "string",
    },
}

# Tables included in a hospital export; the others are lookup tables and logs.
HOSPITAL_TABLES = (
    "patients",
    "admissions",
    "diagnoses_icd",
    "labevents",
    "prescriptions",
)

# Columns that a CSV file may omit, unless the job that reads it requires them.
OPTIONAL_COLUMNS = {"gem": ("combination",)}

# Clustering for the staged tables that most jobs filter: lab results by test, and diagnoses by ICD code.
CLUSTERINGS = {
    "labevents": Clustering(
        ("itemid", "hadm_id", "charttime"), ("hadm_id", "subject_id", "labevent_id")
    ),
    "diagnoses_icd": Clustering(("icd_code", "hadm_id"), ("hadm_id", "subject_id")),
}

COHORT_SCHEMA: TableSchema = {
    "subject_id": "bigint",
    "hadm_id": "bigint",
    "admittime": "timestamp_ntz",
    "dischtime": "timestamp_ntz",
    "admission_type": "string",
    "race": "string",
    "insurance": "string",
    "next_admittime": "timestamp_ntz",
    "days_to_next_admission": "bigint",
    "readmitted_30d": "int",
}
