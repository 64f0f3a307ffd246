"""Tests for the physical plan properties that determine whether a job scales to very large tables."""

import contextlib
import io

import pytest

from prodrome.jobs import discover_jobs
from tests.support import logged_events, with_settings

JOBS = discover_jobs()


def get_query_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


@pytest.fixture
def plan(spark, clinic_dir):
    with with_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield lambda name, **settings: get_query_plan(
            JOBS[name](spark, clinic_dir, **settings)
        )


@pytest.mark.parametrize(
    "name",
    [
        "evidence_tokens",
        "differential_entries",
        "binary_feature_vectors",
        "balanced_undersample",
        "disease_probabilities",
        "top_three_diagnoses",
        "diagnoses_over_threshold",
        "threshold_differentials",
        "next_questions",
        "question_chains",
    ],
)
def test_row_level_jobs_have_no_shuffle_and_at_most_one_python_eval(plan, name):
    plan_text = plan(name)
    assert (
        " Exchange " not in plan_text
        and "NestedLoop" not in plan_text
        and "Cartesian" not in plan_text
    )
    assert (
        "BatchEvalPython" not in plan_text and plan_text.count("ArrowEvalPython") <= 1
    )
    assert (
        plan_text.count("regexp_replace(") <= 2
        and plan_text.count("regexp_extract_all(") <= 1
    )


@pytest.mark.parametrize("name", ["rank_patients_by_recall", "assemble_prototype_set"])
def test_row_numbering_avoids_single_partition_exchange(plan, name):
    assert "SinglePartition" not in plan(name)


def test_evaluation_shuffles_each_side_once_when_broadcast_is_disabled(spark, plan):
    with with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan_text = plan("differential_metrics")
    assert (
        plan_text.count(" Exchange ") == 2
        and plan_text.count("regexp_extract_all(") == 1
        and "Python" not in plan_text
    )


def test_scans_use_predicate_pushdown_and_column_pruning(plan):
    plan_text = plan("disease_probabilities")
    assert (
        "EqualTo(data_split,validate)" in plan_text
        and "differential_diagnosis" not in plan_text
    )
    assert (
        plan("compare_differentials", patient_id=17).count("EqualTo(patient_id,17)")
        == 2
    )


@pytest.mark.parametrize(
    ("name", "table", "most"),
    [
        ("approx_frequent_tokens", "patients", 1),
        ("differential_threshold_sweep", "patients", 1),
        ("degraded_cases", "saved_scores", 1),
        ("error_shift_report", "saved_scores", 1),
        ("ingest_patient_files", "patient_lines", 2),
        ("compare_prediction_runs", "patients", 4),
        ("compare_prediction_runs", "model_trees", 1),
    ],
)
def test_large_tables_have_no_redundant_scans(spark, clinic_dir, name, table, most):
    def find_scan_ids(node):
        """Yield the row-count accumulator ID of each scan of the table; all uses of a cached scan share one ID."""
        if (
            node["nodeName"].startswith("Scan parquet")
            and f"/{table}.parquet" in node["metadata"]["Location"]
        ):
            yield min(metric["accumulatorId"] for metric in node["metrics"])
        for child in node["children"]:
            yield from find_scan_ids(child)

    with with_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        with logged_events(spark, "SQLExecutionStart") as events:
            JOBS[name](spark, clinic_dir).collect()
    assert (
        0
        < len(
            {
                scan_id
                for event in events
                for scan_id in find_scan_ids(event["sparkPlanInfo"])
            }
        )
        <= most
    )
