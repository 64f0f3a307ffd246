"""Tests for comparing stored runs with edge-case rows. All patients, predictions and interviews are synthetic."""

from prodrome.plans.run_comparison import compare_stored_runs
from tests import clinic
from tests.support import read_csv_report, read_json_report

HEADER = "model_name,patient_id,label,diagnosis,is_matched"


def test_duplicate_unknown_and_null_ids_are_included_in_comparison_and_reports(
    spark, tmp_path, output_dir
):
    initial_evidences = [(1, "E_1"), (2, "E_2"), (2, None), (3, "E_3"), (None, "E_4")]
    patients = [
        {"patient_id": patient_id, "data_split": "validate", "initial_evidence": code}
        for patient_id, code in initial_evidences
    ]
    degraded_keys = ["a,1", "b,1", "a,2", "a,2", "a,3", "a,9", "a,"]
    csv_files = {
        "full_csv": [
            HEADER,
            *(f"{key},Gout,Gout,true" for key in [*degraded_keys, "c,1"]),
        ],
        "questionnaire_csv": [
            HEADER,
            *(f"{key},Gout,NA,false" for key in [*degraded_keys, "d,1"]),
        ],
        "log_csv": [
            "patient_id,missed_evidences",
            "1,['E_7']",
            "2,['E_8']",
            "9,['E_9']",
            ",['E_9']",
        ],
    }
    for name, lines in csv_files.items():
        (tmp_path / name).write_text("\n".join(lines))
    data_dir = clinic.write_data_dir(tmp_path / "data", patients=patients)
    comparison_df = compare_stored_runs(
        spark,
        data_dir,
        output_dir,
        **{name: str(tmp_path / name) for name in csv_files},
    )

    columns = ["model_name", "patient_id", "initial_evidence", "missed", "shift"]
    assert comparison_df.select(columns).orderBy(columns).collect() == [
        ("a", None, None, None, "degraded"),
        ("a", 1, "E_1", ["E_7"], "degraded"),
        ("a", 2, None, ["E_8"], "degraded"),
        ("a", 2, "E_2", ["E_8"], "degraded"),
        ("a", 3, "E_3", None, "degraded"),
        ("a", 9, None, None, "degraded"),
        ("b", 1, "E_1", ["E_7"], "degraded"),
        ("c", 1, "E_1", ["E_7"], "unpaired"),
    ]
    evidence_counts = {
        report["model_name"]: {
            entry["evidence"]: entry["n_patients"]
            for entries in report["conditions"]["Gout"].values()
            for entry in entries
        }
        for report in read_json_report(output_dir, "error_shift_report")
    }
    # Duplicate IDs fan out in the join: each row matches every interview with the same ID.
    assert evidence_counts == {
        "a": {"E_1": 1, "E_2": 2, "E_7": 1, "E_8": 4},
        "b": {"E_1": 1, "E_7": 1},
        "c": {},
    }
    edges = read_csv_report(output_dir, "questionnaire/confusion_edges")
    assert {edge["model_name"]: edge["n_misses"] for edge in edges} == {
        "a": "6",
        "b": "1",
        "d": "1",
    }
