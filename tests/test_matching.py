"""Tests that the feature job and streams apply the same matching config, using synthetic rules and misspellings."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from bounceback import cli
from bounceback.concepts import DRUG_KEYWORDS
from bounceback.models.risk_model import RiskModel
from bounceback.plans.matching import Matching
from bounceback.plans.misspellings import build_annotated_drug_column
from bounceback.sources.export import get_export_path
from bounceback.sources.records import SourceTables
from bounceback.storage.keyed_table import KeyedTable
from tests import hospital
from tests.support import assert_same_rows, collect_by_key, make_source_df
from tests.worked import CODE_LISTS, make_diagnoses, make_prescriptions, make_rows, stay

FUZZY_MATCH_ARGS = ["--drug-edits", "2", "--real-words", "inulin"]


def feed(feed_dir: Path, table_name: str, rows: list[dict]) -> str:
    feed_dir.mkdir()
    pq.write_table(hospital.to_arrow_table(table_name, rows), feed_dir / "0.parquet")
    return str(feed_dir)


def test_missing_config_defaults_to_exact_matching(spark, tmp_path):
    assert Matching.load(spark, str(tmp_path)) == Matching()


def test_streaming_expression_matches_batch_join(spark):
    rng = random.Random(0)

    def generate_noisy_word() -> str:
        word = rng.choice([*DRUG_KEYWORDS, "inulin", "heparin"])
        return "".join(
            rng.choice([*letter * 20, letter.upper(), "", "é", f"{letter}-"])
            for letter in word
        )

    drug_names = [
        None,
        "",
        " ",
        *(
            " ".join(generate_noisy_word() for _ in range(rng.randint(1, 3)))
            for _ in range(500)
        ),
    ]
    prescriptions = make_source_df(
        spark, "prescriptions", make_prescriptions(1, *drug_names)
    ).select("drug")
    joined = (
        Matching(None, 2, ("Inulin",))
        .apply(SourceTables.from_frames(prescriptions=prescriptions))
        .prescriptions.toArrow()
    )
    assert sum("][" in (name or "") for name in joined["drug"].to_pylist()) > 10
    assert_same_rows(
        prescriptions.withColumn(
            "drug", build_annotated_drug_column(real_words=["Inulin"])
        ),
        joined,
    )


def test_medication_stream_matches_misspelled_drugs(spark, tmp_path):
    stays = [stay(1), stay(2), stay(3)]
    output_dir = f"{tmp_path}/out"
    prescriptions = [
        *make_prescriptions(1, "Metfromin", "Inulin"),
        *make_prescriptions(2, "Insuln", "Insuln", "Insulin"),
        *make_prescriptions(3, None),
    ]
    data_dir = hospital.write_parquet(
        {"admissions": stays, "diagnoses_icd": stays}, tmp_path
    )
    path_args = [
        "--data-dir",
        data_dir,
        "--feed",
        feed(tmp_path / "feed", "prescriptions", prescriptions),
        "--out",
        output_dir,
    ]
    cli.main(
        ["stream", "medications", *path_args, *FUZZY_MATCH_ARGS, "--partitions", "2"]
    )
    columns = "n_distinct_medications", "on_insulin", "on_metformin"
    actual = collect_by_key(
        KeyedTable.open(spark, output_dir).read(), "hadm_id", *columns
    )
    assert actual == {1: (2, False, True), 2: (2, True, False), 3: (0, None, None)}
    with pytest.raises(SystemExit):
        cli.main(
            ["stream", "scoring", *path_args, *FUZZY_MATCH_ARGS, "--model", output_dir]
        )


def test_serving_features_match_training_features(spark, tmp_path, capsys):
    # The only predictors of readmission are a misspelled drug and a diagnosis code absent from the code lists.
    readmitted_ids = range(3, 121, 3)
    stays = [
        *map(stay, range(1, 121)),
        *(
            stay(1000 + subject_id, 5, 6, patient=subject_id)
            for subject_id in readmitted_ids
        ),
    ]
    tables = {
        "admissions": stays,
        "diagnoses_icd": [
            *stays,
            *(make_diagnoses(hadm_id, "K7031")[0] for hadm_id in readmitted_ids[::2]),
        ],
        "prescriptions": [
            make_prescriptions(n, "Insuln" if n in readmitted_ids[1::2] else "Inulin")[
                0
            ]
            for n in range(1, 121)
        ],
        "patients": [],
        "labevents": [],
        **CODE_LISTS,
    }
    export_dir = hospital.write_export(tables, tmp_path / "export")
    work_dir = f"{tmp_path}/work"
    rules_path = tmp_path / "rules.csv"
    chain_args = [
        "chain",
        "--export-dir",
        export_dir,
        "--gem",
        get_export_path(export_dir, "gem"),
        "--out",
        work_dir,
        "--all-categories",
    ]

    def run_chain_and_get_actions() -> list[str]:
        cli.main([*chain_args, "--prefix-rules", str(rules_path), *FUZZY_MATCH_ARGS])
        return [
            line.split("\t")[1].strip('"')
            for line in capsys.readouterr().out.splitlines()[1:]
        ]

    rules_path.write_text("prefix,category\nK9,LIVER\n")
    assert run_chain_and_get_actions() == ["built", "built"]
    rules_path.write_text("prefix,category\nK70,LIVER\n")
    assert run_chain_and_get_actions() == ["reused", "built"]
    assert run_chain_and_get_actions() == ["reused", "reused"]

    rules_path.write_text("prefix,category\n")
    cli.main(
        ["train", "--features", f"{work_dir}/features", "--model", f"{work_dir}/model"]
    )
    data_dir = hospital.write_parquet(tables, tmp_path)
    feed_dir = feed(tmp_path / "feed", "admissions", stays)
    path_args = [
        "--data-dir",
        data_dir,
        "--feed",
        feed_dir,
        "--out",
        f"{work_dir}/risks",
        "--model",
        f"{work_dir}/model",
    ]
    cli.main(["stream", "scoring", *path_args])
    scored = RiskModel.load(spark, f"{work_dir}/model").score(
        spark.read.parquet(f"{work_dir}/features")
    )
    batch_risks = collect_by_key(scored, "hadm_id", "risk")
    assert min(batch_risks[3], batch_risks[6]) > batch_risks[1] + 0.2
    assert collect_by_key(
        KeyedTable.open(spark, f"{work_dir}/risks").read(), "hadm_id", "risk"
    ) == pytest.approx(batch_risks)
