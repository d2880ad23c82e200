"""Tests that an incremental feature refresh matches a full rebuild and reports exactly what changed."""

from bounceback.jobs import queries
from bounceback.jobs.refresh import FeatureStore
from bounceback.plans.study_data import StudyData
from bounceback.specs import load_spec_sql
from tests import hospital
from tests.support import assert_same_rows, collect_by_key, run_sql, make_source_df
from tests.worked import stay


def diff_snapshots(before, after):
    old, new = (
        {row["hadm_id"]: row for row in table.to_pylist()} for table in (before, after)
    )
    changes = dict.fromkeys(old.keys() - new.keys(), ("deleted", None))
    changes |= dict.fromkeys(new.keys() - old.keys(), ("inserted", None))
    for key in old.keys() & new.keys():
        if changed_columns := [
            name
            for name in before.column_names
            if repr(old[key][name]) != repr(new[key][name])
        ]:
            changes[key] = ("updated", ",".join(changed_columns))
    return changes, [(old | new)[key] for key in changes]


def test_incremental_refresh_matches_full_rebuild(
    spark, awkward_dir, tmp_path, as_if_large
):
    merged = run_sql(awkward_dir, load_spec_sql("upsert_admissions")).to_pylist()
    merged_dir = hospital.write_parquet(
        hospital.generate_edge_case_tables() | {"admissions": merged}, tmp_path
    )
    before, after = (
        run_sql(data_dir, load_spec_sql("feature_table"))
        for data_dir in (awkward_dir, merged_dir)
    )

    report = queries.refresh_features(spark, awkward_dir, f"{tmp_path}/store")

    changes, changed_rows = diff_snapshots(before, after)
    assert {change for change, _ in changes.values()} == {
        "inserted",
        "updated",
        "deleted",
    }
    assert collect_by_key(report, "hadm_id", "change", "changed_columns") == changes
    assert_same_rows(
        report.select(after.column_names), after.from_pylist(changed_rows, after.schema)
    )
    assert_same_rows(FeatureStore(spark, f"{tmp_path}/store/features").read(), after)


def test_reassigning_non_cohort_stay_updates_history_of_both_patients(spark, tmp_path):
    cohort = [stay(subject_id, 10, 11) for subject_id in (1, 2, 3)]
    tables = {"admissions": [*cohort, stay(9, patient=1)], "diagnoses_icd": cohort}
    data = StudyData.from_parquet(spark, hospital.write_parquet(tables, tmp_path))
    store = FeatureStore(spark, f"{tmp_path}/store")
    store.initialize(data.build_features(), data.admissions)

    def reassign_stay(subject_id):
        reassigned = stay(9, patient=subject_id)
        updated_data = data.replacing(
            admissions=make_source_df(spark, "admissions", [*cohort, reassigned])
        )
        report = store.refresh(
            make_source_df(spark, "admissions", [reassigned]), updated_data
        )
        return collect_by_key(
            report, "hadm_id", "changed_columns", "days_since_last_discharge"
        )

    history_columns = "prior_admission_count,days_since_last_discharge"
    assert reassign_stay(2) == {1: (history_columns, None), 2: (history_columns, 9)}
    assert reassign_stay(3) == {2: (history_columns, None), 3: (history_columns, 9)}
    assert reassign_stay(3) == {}
