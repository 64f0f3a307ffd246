"""Tests for row numbering, lookup joins and sampling, checked against simple reference implementations."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from prodrome.operators import sampling
from prodrome.operators.numbering import number_rows
from prodrome.operators.relational import lookup_join, salted_join, unnest
from prodrome.plans.sampling import (
    balanced_undersample,
    sample_patient_records,
    sample_patients_exact,
    sample_patients_fraction,
)
from prodrome.runtime import create_local_dataframe
from prodrome.sources.dataset import Dataset, InputConfig
from tests import clinic
from tests.support import assert_same_rows, read_table_rows


def ids(df):
    return sorted(row.patient_id for row in df.collect())


@pytest.fixture(scope="module")
def people(spark):
    """Return 20,000 patients with a skewed pathology column: 70% "common", 1% "rare" and the rest null."""
    pathology = F.when(F.col("id") % 10 < 7, "common").when(
        F.col("id") % 100 == 9, "rare"
    )
    return spark.range(20_000).select(
        F.col("id").alias("patient_id"), pathology.alias("pathology")
    )


@pytest.mark.parametrize("size", [0, 1, 17, 5000])
def test_row_numbers_match_local_sort(spark, size):
    rng = random.Random(size)
    groups = ["hot"] * 6 + [None, "", "é", "z"]
    rows = [
        (rng.choice(groups), rng.choice([None, 0.0, 0.5, 0.5]), key)
        for key in rng.sample(range(10**12), size)
    ]
    df = create_local_dataframe(
        spark, rows, "part string, score double, id bigint"
    ).repartition(5)
    group_counts, expected = Counter(), []
    for part, score, key in sorted(
        rows, key=lambda row: (-1 if row[1] is None else row[1], row[2])
    ):
        group_counts[part] += 1
        expected.append(
            {
                "part": part,
                "score": score,
                "id": key,
                "n": group_counts[part],
                "overall": len(expected) + 1,
            }
        )
    numbered_df = number_rows(
        number_rows(df, "n", ["score", "id"], within=["part"]),
        "overall",
        ["score", "id"],
    )
    assert_same_rows(numbered_df, expected)


def test_salted_lookup_join_matches_broadcast_join(spark, people):
    lookup_df = create_local_dataframe(
        spark,
        [("common", "seen often"), ("absent", "never seen")],
        "pathology string, note string",
    )
    salted_df = lookup_join(
        people, lookup_df, "pathology", spread_by="patient_id", max_broadcast_rows=1
    )
    assert_same_rows(
        salted_df, lookup_join(people, lookup_df, "pathology", spread_by="patient_id")
    )


def test_salted_join_on_skewed_key_matches_left_join(spark):
    left_df = spark.range(9000).withColumn(
        "group", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    )
    right_df = spark.range(0, 9000, 2).select(
        F.col("id").alias("group"), (-F.col("id")).alias("value")
    )
    joined_df = salted_join(left_df, right_df, "group", "id", "left")
    assert (
        sorted(joined_df.collect(), key=lambda row: row.id)
        == left_df.join(right_df, "group", "left").orderBy("id").collect()
    )


@pytest.mark.parametrize("size", [0, 1, 100, 7777, 19_999, 20_000, 30_000])
def test_exact_sample_selects_lowest_random_draws(people, size):
    assert ids(sampling.sample_exact(people, size, seed=3)) == ids(
        people.orderBy(sampling.draw(3)).limit(size)
    )


def test_samples_depend_on_seed_but_not_on_partitioning(people):
    shuffled_df = people.repartition(3).sortWithinPartitions(F.desc("patient_id"))
    for sample_fn, size_or_fraction in (
        (sampling.sample_exact, 2000),
        (sampling.sample_fraction, 0.1),
    ):
        sampled_ids = ids(sample_fn(people, size_or_fraction, seed=1))
        assert (
            sampled_ids
            == ids(sample_fn(shuffled_df, size_or_fraction, seed=1))
            != ids(sample_fn(people, size_or_fraction, seed=2))
        )
        assert (
            abs(len(sampled_ids) - 2000) < 200
            and abs(sum(key < 10_000 for key in sampled_ids) - 1000) < 150
        )


def test_balancing_undersamples_majority_class(people):
    class_counts = sampling.count_classes(people, ["common", "rare", "absent"])
    balanced_rows = unnest(
        people,
        sampling.assign_balanced_sets(people, class_counts, seed=0),
        "patient_id",
    ).collect()
    class_sizes = Counter((row.disease, row.label) for row in balanced_rows)
    assert class_sizes == {
        ("common", 0): 6000,
        ("common", 1): 6000,
        ("rare", 0): 200,
        ("rare", 1): 200,
    }
    assert len(set(balanced_rows)) == len(balanced_rows)


def test_balanced_sets_include_all_training_positives(spark, clinic_dir):
    train_labels = {
        p["patient_id"]: p["pathology"]
        for p in read_table_rows(clinic_dir, "patients")
        if p["data_split"] == "train"
    }
    balanced_rows = balanced_undersample(spark, clinic_dir).collect()
    assert all(
        row.label == (train_labels[row.patient_id] == row.disease)
        for row in balanced_rows
    )
    assert Counter((row.disease, row.label) for row in balanced_rows) == {
        (disease, label): Counter(train_labels.values())[disease]
        for disease in clinic.IN_SCOPE_CONDITIONS
        for label in (0, 1)
    }


def test_exact_samples_include_saved_prediction_counts(spark, clinic_dir):
    validation_ids = {
        p["patient_id"]
        for p in read_table_rows(clinic_dir, "patients")
        if p["data_split"] == "validate"
    }
    saved_counts = Counter(
        row["patient_id"] for row in read_table_rows(clinic_dir, "saved_scores")
    )
    sampled_rows = sample_patients_exact(
        spark, clinic_dir, explanation_size=20
    ).collect()
    assert Counter(row.sample_name for row in sampled_rows) == {
        "evaluation": len(validation_ids),
        "explanation": 20,
    }
    assert all(
        row.patient_id in validation_ids
        and row.n_saved_rows == saved_counts[row.patient_id]
        for row in sampled_rows
    )


def test_stored_sample_replaces_only_its_own_split(spark, clinic_dir, output_dir):
    sampled_ids = ids(
        sample_patients_exact(spark, clinic_dir, explanation_size=20).filter(
            "sample_name = 'explanation'"
        )
    )
    patients = read_table_rows(clinic_dir, "patients")
    expected = [
        row
        for row in patients
        if row["data_split"] != "validate" or row["patient_id"] in sampled_ids
    ]
    assert (
        ids(sample_patient_records(spark, clinic_dir, output_dir, size=20))
        == sampled_ids
    )
    input_config = InputConfig(
        clinic_dir, tables={"sampled_patients": f"{output_dir}/sampled_patients"}
    )
    assert_same_rows(Dataset(spark, input_config).patients(), expected)


def test_fraction_sample_keeps_validation_records_unchanged(spark, clinic_dir):
    patients_by_id = {
        row["patient_id"]: row for row in read_table_rows(clinic_dir, "patients")
    }
    sampled_rows = (
        sample_patients_fraction(spark, clinic_dir, fraction=0.5).toArrow().to_pylist()
    )
    assert 25 < len(sampled_rows) < 65
    assert all(
        ({**row, "data_split": "validate"}).items()
        <= patients_by_id[row["patient_id"]].items()
        for row in sampled_rows
    )
