"""Generate a small synthetic hospital dataset with frequent edge cases and data quality issues.

All records, names and codes are synthetic, and many are deliberately corrupted. Timestamps are coarse-grained so
that ties and exact boundaries are common. The data is skewed: one patient and one stay hold a third of the rows.
"""

import csv
import gzip
import io
import itertools
import random
from collections.abc import Mapping
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from bounceback.sources.schemas import TABLE_SCHEMAS
from tests.support import day

NAN, INF = float("nan"), float("inf")
NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
HOT_PATIENT, HOT_STAY = 7, 1000

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

_CODE_LISTS = {
    "gem": [
        ("25000", "E119", "1", "1"),
        ("25040", "E1129", "1", "1"),
        ("25040", "E1121", "1", "1"),
        ("4280", "I5020", "1", "1"),
        ("4280", "I509", "0", "1"),
        ("4280", "I509", "0", "1"),
        (f"\t5859{NO_BREAK_SPACE}", " N189 ", "0", "1"),
        ("5859", "I10", "1", "1"),
        ("5859", "I509", "1", "1"),
        ("1629", "C7800", "1", "1"),
        ("0389", "A419", None, "0"),
        ("0389", "B20", None, None),
        ("1629", None, "0", "1"),
        ("1629", "C3490", "1", "1"),
        ("1970", "C7800", " 1", " 1"),
        ("1970", "C3490", "0", "1"),
        ("V5867", "NoDx", "1", "0"),
    ],
    "code_map": [
        ("E119", "DM"),
        ("E1121", "DMCX"),
        ("E1121", "RENLFAIL"),
        ("I509", "CHF"),
        ("N189", "RENLFAIL"),
        ("C3490", "TUMOR"),
        ("C7800", "METS"),
        ("B20", "AIDS"),
        ("I10", "HTN_C"),
        ("K219", "UNREPORTED"),
    ],
    "comorbidity_rules": [
        ("DM", 5, "DMCX"),
        ("DMCX", 8, "METS"),
        ("TUMOR", 10, "METS"),
        ("METS", 20, None),
        ("HTN_C", -1, "UNREPORTED"),
        ("CHF", 11, "NOWHERE"),
    ],
    "d_icd_diagnoses": [
        ("25000", 9, 'Made-up, "one"'),
        ("25000", 10, "Made-up two"),
        ("E119", 10, None),
    ],
    "d_labitems": [
        (50852, "A1c", "Blood", None),
        (50854, "A1C by mass", "Blood", None),
        (50931, "Sodium", "Blood", None),
        (50912, None, None, None),
        (1, f"{WIDE_SPACE}SODIUM", "blood\t", None),
        (2, "Sodium", "Urine", None),
        (3, "Glucose/creatinine ratio", "Urine", None),
        (4, "Glucose, unused", "Blood", None),
        (5, "Urea Nitrogen", "Blood", None),
    ],
}

_CODES = [
    *[
        (9, code)
        for code in (
            "25000",
            "25040",
            " 428.0",
            "5859",
            "0389",
            "1629",
            "1970",
            "v58.67",
            "40",
            "4A0",
        )
    ],
    *[
        (10, code)
        for code in (
            "E119",
            "E1121",
            "E1",
            "e11.9",
            "E14",
            "I10",
            "C3490",
            "K219",
            "T89",
            "S0",
            "",
        )
    ],
    (10, f"i50.9{WIDE_SPACE}"),
    (10, "25000"),
    (10, None),
    (None, "4280"),
    (11, "E119"),
]
_DRUGS = [
    *[
        "Insulin",
        "Insulin",
        "INSULIN",
        " insulin\t",
        "Insulin for Hyperkalemia",
        "MetFORMIN",
        "Glimepiride",
    ],
    *["glyburide-metformin", "Heparin", "", " ", None],
]
_MISSPELT_DRUGS = ["Metfromin", "Insulin (hyperkalaemia)", "ÍNSULÍN/glipzide"]
_UNLISTED_CODES = ["K7030", "I5099", "C78001", "E11219"]
_COMMENTS = [
    None,
    "",
    " ",
    'say "hi", twice',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf\r",
    "\N{SNOWMAN}\U0001f9ea",
]


def _generate_admissions(rng: random.Random) -> list[dict]:
    stays = []
    for index in range(360):
        admit_time = day(
            rng.choice([0, 30, 31, 60, 365, 400, 800]) + rng.randrange(24) / 2
        )
        length_of_stay = rng.choice([None, -2, -0.5, 0, 0.5, 0.5, 1, 1, 2, 3, 5, 40])
        stay = {
            "hadm_id": HOT_STAY + index,
            "subject_id": HOT_PATIENT if index % 3 == 0 else rng.randrange(-5, 70),
            "admittime": admit_time,
            "dischtime": (
                None
                if length_of_stay is None
                else admit_time + timedelta(days=length_of_stay)
            ),
            "deathtime": admit_time if rng.random() < 0.04 else None,
            "admission_type": rng.choice(
                ["EMERGENCY", "Transfer emer.", "ELECTIVE", None]
            ),
            "admission_location": rng.choice(
                ["DOOR", 'WING "B", EAST', "back\\", None]
            ),
            "discharge_location": rng.choice(
                [*["HOME"] * 12, "Home ", "", None, None, "Home Hospice", "died"]
            ),
            "insurance": rng.choice(["Public", "Private", "", None]),
            "race": rng.choice(["A", "A", "a", "B, C", "(missing)", None]),
            "hospital_expire_flag": rng.choice([*[0] * 24, 1, 2, None]),
        }
        stays.append(stay)
    stays[0] |= {"admittime": day(0), "dischtime": day(500), "deathtime": None}
    stays[0] |= {"hospital_expire_flag": 0, "discharge_location": "HOME"}
    return stays


def _sample_stay_keys(rng: random.Random, stays: list[dict]) -> dict:
    """Sample a stay to reference, skewed toward the hot stay and sometimes with an unknown ID or the wrong patient."""
    stay = stays[0] if rng.random() < 1 / 3 else rng.choice(stays)
    return stay | rng.choice(
        [*[{}] * 30, {"hadm_id": 5}, {"subject_id": rng.randrange(80)}]
    )


def _sample_event_time(rng: random.Random, stay: dict):
    return (
        None
        if rng.random() < 0.05
        else stay["admittime"] + timedelta(days=rng.randrange(-1, 7) / 2)
    )


def _generate_diagnoses(rng: random.Random, stays: list[dict]) -> list[dict]:
    stay_codes = [
        (stay, rng.choice([(9, "25099"), (10, "E0800")])) for stay in stays[:240]
    ]
    stay_codes += [
        (_sample_stay_keys(rng, stays), rng.choice(_CODES)) for _ in range(1500)
    ]
    return [
        stay
        | {"seq_num": rng.randrange(1, 4), "icd_version": version, "icd_code": code}
        for stay, (version, code) in stay_codes
    ]


def _generate_lab_result(rng: random.Random, stays: list[dict], index: int) -> dict:
    stay = _sample_stay_keys(rng, stays)
    return stay | {
        "labevent_id": index,
        "specimen_id": index // 3,
        "hadm_id": None if rng.random() < 0.25 else stay["hadm_id"],
        "itemid": rng.choice(
            [50852, 50852, 50854, 50931, 52569, 50912, 50912, 52546, 1, 2, 3, 5]
        ),
        "charttime": _sample_event_time(rng, stay),
        "storetime": _sample_event_time(rng, stay),
        "value": rng.choice(["007", " 1", None]),
        "valuenum": rng.choice(
            [None, NAN, INF, -INF, 0.0, -1.0, 999999.0, *[n / 10 for n in range(1, 14)]]
        ),
        "valueuom": rng.choice(["mg/dL", "MG/DL", "", None]),
        "comments": rng.choice(_COMMENTS),
    }


def _order(rng: random.Random, stays: list[dict], index: int) -> dict:
    stay = _sample_stay_keys(rng, stays)
    return stay | {
        "pharmacy_id": index // 2,
        "starttime": _sample_event_time(rng, stay),
        "stoptime": _sample_event_time(rng, stay),
        "drug": rng.choice(_DRUGS),
        "dose_val_rx": rng.choice(
            [
                "10",
                "10",
                " 4 ",
                "0.5",
                "0",
                "2-10",
                "1,000",
                ".5",
                "5.",
                "7\n",
                "\t3",
                None,
            ]
        ),
        "dose_unit_rx": rng.choice(["UNIT", "UNIT", " unit ", "mL", None]),
    }


def _generate_risk_score(rng: random.Random, stays: list[dict], index: int) -> dict:
    model = rng.choice(["fine", "fine", "Fine ", "coarse", "constant"])
    risk = {"coarse": rng.choice([0.0, 0.1, 0.2, 0.3, 0.7, 1.0]), "constant": 0.2}.get(
        model, rng.random()
    )
    return {
        "score_id": index,
        "hadm_id": _sample_stay_keys(rng, stays)["hadm_id"],
        "model_name": model if index > 3 else f"rare {index}",
        "scored_at": day(rng.randrange(3)),
        "risk": risk if rng.random() < 0.85 else rng.choice([None, NAN, -1.0, 35.0]),
    }


def format_csv_line(fields: list, quoting: int = csv.QUOTE_MINIMAL) -> str:
    """Format fields as one CSV record without a line terminator."""
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
    return buffer.getvalue()


def _generate_deliveries(rng: random.Random, stays: list[dict]) -> list[dict]:
    rows = []
    for index in range(6):
        header = rng.sample([*TABLE_SCHEMAS["admissions"], "note"], 12)
        header = [name for name in header if (name, index) != ("race", 1)] + [
            "hadm_id"
        ] * (index == 2)
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv_lines = [format_csv_line(header, quoting)]
        for _ in range(90 if index == 0 else 30):
            stay = rng.choice(stays[:60]) | {"note": 'a "note", \\'}
            stay |= rng.choice(
                [
                    *[{}] * 6,
                    {"subject_id": HOT_PATIENT},
                    {"admittime": day(rng.randrange(90))},
                    {"discharge_location": rng.choice(["HOSPICE", "HOME", None])},
                    {rng.choice(["hadm_id", "subject_id", "admittime"]): None},
                    {"hadm_id": rng.choice(["+1", " 1", "1.0", "9" * 20, "-007"])},
                    {"hospital_expire_flag": "3000000000"},
                    {
                        "dischtime": rng.choice(
                            ["2150-02-30 00:00:00", "2150-01-01", "2150-01-01 24:00:00"]
                        )
                    },
                ]
            )
            fields = [stay[name] for name in header]
            csv_lines.append(
                format_csv_line(
                    rng.choice([*[fields] * 20, fields[:-1], [*fields, None], []]),
                    quoting,
                )
            )
        delivery = {
            "file_name": f"delivery_{index}.csv",
            "received_at": day(rng.randrange(3)),
        }
        rows += [delivery | {"line_text": line} for line in csv_lines]
    return [row | {"line_id": index} for index, row in enumerate(rows)]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for every source table. Callers should ignore fields that are not in a table's schema."""
    rng = random.Random(seed)
    stays = _generate_admissions(rng)
    tables = {
        name: [dict(zip(TABLE_SCHEMAS[name], row, strict=True)) for row in rows]
        for name, rows in _CODE_LISTS.items()
    }
    event_tables = {
        "diagnoses_icd": _generate_diagnoses(rng, stays),
        "labevents": [_generate_lab_result(rng, stays, index) for index in range(4000)],
        "prescriptions": [_order(rng, stays, index) for index in range(2000)],
        "risk_scores": [
            _generate_risk_score(rng, stays, index) for index in range(2500)
        ],
    }
    tables |= {
        name: rows + rng.choices(rows, k=len(rows) // 8)
        for name, rows in event_tables.items()
    }
    for stay, drug, code in zip(
        stays[::9], itertools.cycle(_MISSPELT_DRUGS), itertools.cycle(_UNLISTED_CODES)
    ):
        tables["prescriptions"].append(
            stay | {"pharmacy_id": -stay["hadm_id"], "drug": drug}
        )
        tables["diagnoses_icd"].append(
            stay | {"seq_num": 4, "icd_version": 10, "icd_code": code}
        )
    tables["admission_lines"] = _generate_deliveries(rng, stays)
    tables["admissions"] = stays[:50] + stays[60:]
    tables["patients"] = [
        {
            "subject_id": subject_id,
            "gender": rng.choice(["F", "M", None]),
            "anchor_age": rng.choice([None, 18, 49, 50, 64, 65, 79, 80, 89, 91]),
            "anchor_year": rng.choice([None, 2149, 2155]),
        }
        for subject_id in range(-3, 65)
    ]
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Convert rows to an Arrow table with the source table's schema."""
    return pa.Table.from_pylist(
        rows,
        pa.schema(
            {name: _ARROW_TYPES[t] for name, t in TABLE_SCHEMAS[table_name].items()}
        ),
    )


def write_parquet(tables: Mapping[str, list[dict]], output_dir: Path) -> str:
    """Write every source table as Parquet. Tables missing from `tables` are written empty."""
    for table_name in TABLE_SCHEMAS:
        pq.write_table(
            to_arrow_table(table_name, tables.get(table_name, [])),
            output_dir / f"{table_name}.parquet",
        )
    return str(output_dir)


def write_export(tables: Mapping[str, list[dict]], output_dir: Path) -> str:
    """Simulate an external export by writing one gzip CSV per table, with reordered columns and an extra column."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        header = ["extra", *sorted(TABLE_SCHEMAS[table_name])]
        lines = [header, *[[row.get(name) for name in header] for row in rows]]
        with gzip.open(
            output_dir / f"{table_name}.csv.gz", "wt", encoding="utf-8", newline=""
        ) as file:
            for line in lines:
                fields = [
                    "" if value is None else format_csv_line([value], csv.QUOTE_ALL)
                    for value in line
                ]
                file.write(",".join(fields) + "\n")
    return str(output_dir)
