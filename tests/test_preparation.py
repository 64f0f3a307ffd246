"""Tests for the outputs of the preparation jobs and the accuracy of the sketch-based profiles."""

from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from prodrome.jobs import load_job_sql, prepend_ctes
from prodrome.operators import reshape
from prodrome.plans import preparation
from prodrome.plans.differential_analysis import approx_score_quantiles
from prodrome.plans.profiling import approx_distinct_presentations
from prodrome.sources.dataset import InputConfig
from prodrome.sources.store import VersionedStore
from tests import clinic
from tests.support import (
    assert_same_rows,
    list_committed_versions,
    to_rows,
    run_sql,
    read_table_rows,
)


def test_wide_table_has_all_patients_and_columns(spark, clinic_dir, output_dir):
    preparation.unnest_evidences_wide(spark, clinic_dir, output_dir)
    store = VersionedStore(spark, output_dir)
    patients = read_table_rows(clinic_dir, "patients")
    wide_df = store.read("evidences_wide")
    frequent_tokens = {row.token for row in store.read("frequent_values").collect()}
    assert len(frequent_tokens) == 10
    assert set(wide_df.columns) == {
        *patients[0].keys() - {"evidences"},
        *clinic.EVIDENCE_CODES,
        *frequent_tokens,
        *(
            "E_55_@_Others",
            "E_550_@_V_1",
            "E_550_@_V_2",
            "E_550_@_V_3",
            "E_56",
            "E_130",
            "E_131",
        ),
    }
    rows_by_id = {row["patient_id"]: row for row in to_rows(wide_df)}
    assert len(rows_by_id) == len(patients)
    empty_row = rows_by_id[
        next(row["patient_id"] for row in patients if row["evidences"] is None)
    ]
    assert (
        empty_row["E_1"],
        empty_row["E_56"],
        empty_row["E_55_@_Others"],
        empty_row["E_130"],
    ) == (0, 0, 0, "NA")


def test_differentials_are_written_in_batches_and_rerun_adds_no_rows(
    spark, clinic_dir, output_dir
):
    preparation.unnest_differential_wide(spark, clinic_dir, output_dir)
    preparation.unnest_differential_wide(spark, clinic_dir, output_dir, batch_size=100)
    ids_by_split = defaultdict(list)
    for row in sorted(
        read_table_rows(clinic_dir, "patients"), key=lambda row: row["patient_id"]
    ):
        ids_by_split[row["data_split"]].append(row["patient_id"])
    wide_df = VersionedStore(spark, output_dir).read("differential_wide")
    assert sorted(
        map(tuple, wide_df.select("patient_id", "batch_no").collect())
    ) == sorted(
        (patient_id, index // 100 + 1)
        for ids in ids_by_split.values()
        for index, patient_id in enumerate(ids)
    )
    assert "initial_evidence" not in wide_df.columns and {
        "age",
        "sex",
        "pathology",
        "diag_Gout",
    } < set(wide_df.columns)
    assert (
        list_committed_versions(output_dir, "differential_wide")[-1]
        / "data_split=train"
        / "batch_no=4"
    ).is_dir()


def test_pivoting_long_format_entries_matches_packed_lists(
    spark, clinic_dir, output_dir
):
    long_df = preparation.differential_entries(spark, clinic_dir)
    long_df.union(long_df).write.parquet(output_dir)
    input_config = InputConfig(clinic_dir, tables={"differential_entries": output_dir})
    pivoted_df = preparation.pivot_differential_entries(spark, input_config)
    expected = run_sql(clinic_dir, load_job_sql(preparation.unnest_differential_wide))
    assert_same_rows(
        pivoted_df, expected.select(["patient_id", "column_name", "score"])
    )


def test_pivot_partition_size_stays_bounded_as_input_grows(
    spark, clinic_data, monkeypatch
):
    monkeypatch.setattr(reshape, "_ENTRIES_PER_TASK", 500, raising=False)
    for size in (
        1000 * spark.sparkContext.defaultParallelism,
        4000 * spark.sparkContext.defaultParallelism,
    ):
        entries_df = spark.range(size).selectExpr(
            "id AS patient_id", "'Gout' AS diagnosis", "double(id) AS score"
        )
        wide_df = reshape.pivot_entries(entries_df, clinic_data.conditions).withColumn(
            "task", F.spark_partition_id()
        )
        partition_sizes = dict(
            wide_df.groupBy("task")
            .agg(F.count_if(F.col("diag_Gout") == F.col("patient_id")))
            .collect()
        )
        assert (
            sum(partition_sizes.values()) == size
            and max(partition_sizes.values()) < 750
        )


def test_predictors_and_outcome_are_stored_with_metadata_tables(
    spark, clinic_dir, output_dir
):
    used_predictors = {
        row.predictor
        for row in preparation.engineer_predictors(
            spark, clinic_dir, output_dir
        ).collect()
    }
    preparation.close_differential_outcome(spark, clinic_dir, output_dir)
    store = VersionedStore(spark, output_dir)
    all_predictors = {row.predictor for row in store.read("predictor_list").collect()}
    assert (
        all_predictors - used_predictors == {"E_29", "E_30", "E_130_@_V_13"}
        and used_predictors < all_predictors
    )
    assert [
        row.diagnosis for row in sorted(store.read("outcome_conditions").collect())
    ] == sorted(clinic.CONDITIONS)
    assert (
        store.read("predictors").count()
        == store.read("outcome").count()
        == len(read_table_rows(clinic_dir, "patients"))
    )


def test_approx_distinct_presentations_are_close_to_exact_counts(spark, large_dir):
    exact_counts = run_sql(
        large_dir,
        prepend_ctes(
            "-- uses: patient_cases\n"
            "SELECT if(grouping(pathology) = 1, '(all)', pathology) AS name, count(*), count(DISTINCT found_binary) "
            "FROM patient_cases GROUP BY ROLLUP (pathology) "
            "HAVING name IN (SELECT condition_name FROM condition_catalog) OR name = '(all)'"
        ),
    )
    estimates = {
        row.pathology: row
        for row in approx_distinct_presentations(spark, large_dir).collect()
    }
    assert len(estimates) == exact_counts.num_rows
    for name, n_patients, n_distinct in zip(*exact_counts.to_pydict().values()):
        assert estimates[name].n_patients == n_patients
        assert abs(estimates[name].n_presentations - n_distinct) <= max(
            0.05 * n_distinct, 2
        )


def test_approx_quantiles_are_within_rank_error_tolerance(spark, large_dir, clinic_dir):
    query = "-- uses: saved_shares\nSELECT run_name, diagnosis, list(predicted_share) FROM saved_shares GROUP BY ALL"
    for data_dir in (large_dir, clinic_dir):
        groups = zip(*run_sql(data_dir, prepend_ctes(query)).to_pydict().values())
        scores_by_group = {
            (run_name, disease): np.array(shares)
            for run_name, disease, shares in groups
        }
        estimates = approx_score_quantiles(spark, data_dir).collect()
        assert len(estimates) == len(scores_by_group)
        for row in estimates:
            scores = scores_by_group[row.run_name, row.disease]
            assert row.n_scores == len(scores)
            for quantile, estimate in zip(
                (0.1, 0.5, 0.9, 0.99), (row.p10, row.p50, row.p90, row.p99)
            ):
                assert estimate in scores
                assert (scores < estimate).mean() <= quantile + 0.005 and (
                    scores <= estimate
                ).mean() >= quantile - 0.005
