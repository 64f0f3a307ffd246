"""Tests for exchanging Arrow files with external tools. All records and corrupt files are synthetic."""

import random

import pyarrow as pa
import pytest
from pyarrow import feather
from pyspark.sql import functions as F

from prodrome.operators import numbering
from prodrome.plans.exchange import (
    ARROW_CACHE,
    exchange_arrow_caches,
    import_arrow_patients,
    open_arrow_patients,
)
from prodrome.plans.profiling import pathology_frequency
from prodrome.sources.dataset import InputConfig
from prodrome.sources.store import VersionedStore
from prodrome.sources.tables import RECORD_FIELDS, TEXT_FIELDS
from tests import clinic
from tests.support import assert_same_rows, list_committed_versions, logged_events


def rank_patients(patients, patients_per_file):
    for split in {row["data_split"] for row in patients}:
        split_rows = sorted(
            (row for row in patients if row["data_split"] == split),
            key=lambda row: row["patient_id"],
        )
        for i, row in enumerate(split_rows):
            position = {
                "data_split": split,
                "patient_no": i + 1,
                "batch_no": i // patients_per_file + 1,
            }
            yield position | {name: row.get(name) for name in RECORD_FIELDS}


def records(ages):
    texts = pa.array([[None, "", " é "][age % 3] for age in ages], pa.string())
    return pa.table(
        {"AGE": pa.array(ages, pa.int32())}
        | {field.upper(): texts for field in TEXT_FIELDS}
    )


def test_cache_round_trips_and_is_reused_until_refreshed(
    spark, clinic_dir, tmp_path, output_dir
):
    patients = clinic.tables()["patients"]
    expected = list(rank_patients(patients, 7))
    assert_same_rows(
        exchange_arrow_caches(spark, clinic_dir, output_dir, patients_per_file=7),
        expected,
    )
    first_batch = feather.read_table(
        min(list_committed_versions(output_dir, ARROW_CACHE)[0].glob("*train/*.arrow"))
    )
    assert len(first_batch) == 7 and first_batch.schema == pa.schema(
        {"AGE": "double"} | {f.upper(): "utf8" for f in TEXT_FIELDS}
    )

    renamed = [
        row | {"data_split": split}
        for row, split in zip(patients, ["", "", "_a/b c%2F+é", ".."])
    ]
    other_dir = clinic.write_data_dir(tmp_path / "other", patients=renamed)
    assert_same_rows(exchange_arrow_caches(spark, other_dir, output_dir), expected)
    assert_same_rows(
        exchange_arrow_caches(spark, other_dir, output_dir, refresh=True),
        list(rank_patients(renamed, 100_000)),
    )


def test_cache_shuffles_records_only_once(spark, tmp_path):
    rng = random.Random(0)
    # Random text doesn't compress, so shuffle write bytes show how many times the data is shuffled.
    patients = [
        {"patient_id": -i, "data_split": "train", "evidences": rng.randbytes(500).hex()}
        for i in range(1000)
    ]
    data_dir = clinic.write_data_dir(tmp_path, patients=patients)
    with logged_events(spark, "TaskEnd") as tasks:
        assert_same_rows(
            exchange_arrow_caches(spark, data_dir, patients_per_file=333),
            list(rank_patients(patients, 333)),
        )
    shuffle_bytes = sum(
        task["Task Metrics"]["Shuffle Write Metrics"]["Shuffle Bytes Written"]
        for task in tasks
    )
    assert 0 < shuffle_bytes < 1.5 * sum(len(row["evidences"]) for row in patients)


@pytest.mark.parametrize(
    ("per_file", "max_ranges"),
    [(3, 100), (2, 100), (3, 1)],
    ids=["inside", "across", "many"],
)
def test_cache_preserves_sort_order_with_null_and_duplicate_ids(
    spark, tmp_path, monkeypatch, per_file, max_ranges
):
    monkeypatch.setattr(numbering, "_MAX_RANGES", max_ranges)
    ids = [None, -5, -5, 0, 2**62]
    splits = ["train", None]
    patients = [
        {"patient_id": patient_id, "data_split": split, "sex": str(patient_id)}
        for patient_id in ids
        for split in splits
    ]
    data_dir = clinic.write_data_dir(tmp_path, patients=patients[::-1])
    ordered_patients = [
        row | {"patient_id": i, "data_split": row["data_split"] or "null"}
        for i, row in enumerate(patients)
    ]
    cached_df = exchange_arrow_caches(spark, data_dir, patients_per_file=per_file)
    assert_same_rows(cached_df, list(rank_patients(ordered_patients, per_file)))


def test_large_file_is_split_across_tasks(spark, tmp_path):
    feather.write_feather(
        records(range(30_000)),
        tmp_path / "all",
        chunksize=9000,
        compression="uncompressed",
    )
    patients_df = open_arrow_patients(spark, str(tmp_path / "all"), bytes_per_task=1000)
    pdf = (
        patients_df.withColumn("task", F.spark_partition_id())
        .toPandas()
        .sort_values("patient_no")
    )
    assert (
        list(pdf.patient_no) == list(pdf.age + 1) == list(range(1, 30_001))
        and pdf.task.nunique() == 4
    )


def test_reads_external_files_in_numeric_order_regardless_of_layout(spark, tmp_path):
    for file_index in range(11):
        table = records(range(30)[3 * file_index : 3 * file_index + 3])
        table = table.append_column("extra", table["AGE"])
        if file_index % 2:
            table = table.set_column(1, "sex", table["SEX"].dictionary_encode()).select(
                [6, 5, 4, 3, 2, 1, 0]
            )
        feather.write_feather(
            table,
            tmp_path / f"batch {file_index + 1}.feather",
            ["zstd", "lz4"][file_index % 2],
            chunksize=2,
        )
    (tmp_path / "notes.txt").write_text("no data")
    patients = [
        dict(zip(RECORD_FIELDS, row.values())) for row in records(range(30)).to_pylist()
    ]
    expected = rank_patients(
        [row | {"data_split": "", "patient_id": row["age"]} for row in patients], 3
    )
    patients_df = open_arrow_patients(spark, str(tmp_path))
    assert_same_rows(
        patients_df.withColumnRenamed("folder", "data_split"), list(expected)
    )


@pytest.mark.parametrize("damage", ["cut off", "lacks the columns"])
def test_corrupt_file_raises_error_with_file_name(spark, tmp_path, damage):
    path = tmp_path / "bad.arrow"
    feather.write_feather(
        records(range(5)).drop_columns([] if damage == "cut off" else ["SEX"]), path
    )
    path.write_bytes(path.read_bytes()[: -9 if damage == "cut off" else None])
    with pytest.raises(Exception, match="bad.arrow can't be read"):
        open_arrow_patients(spark, str(tmp_path))


def test_imported_splits_can_replace_patients_table(
    spark, clinic_dir, tmp_path, output_dir
):
    expected, paths = [], {}
    for split, text_type in {
        "train": pa.string(),
        "validate": pa.large_string(),
        "test": pa.string_view(),
    }.items():
        split_rows = [
            row
            for row in rank_patients(clinic.tables()["patients"], 1)
            if row["data_split"] == split
        ]
        schema = pa.schema(
            {"age": pa.float64()} | dict.fromkeys(TEXT_FIELDS, text_type)
        )
        paths[f"{split}_arrow"] = str(tmp_path / f"{split}.arrow")
        feather.write_feather(
            pa.Table.from_pylist(split_rows, schema),
            paths[f"{split}_arrow"],
            chunksize=5,
        )
        expected += [
            {name: row[name] for name in ("data_split", "patient_no", *RECORD_FIELDS)}
            for row in split_rows
        ]
    imported_df = import_arrow_patients(spark, output_dir, **paths)
    assert_same_rows(
        imported_df,
        [
            {"patient_id": patient_id} | row
            for patient_id, row in enumerate(expected, 1)
        ],
    )

    override_config = InputConfig(
        clinic_dir, tables={"patients": f"{output_dir}/patients"}
    )
    original_df = pathology_frequency(spark, clinic_dir).where(
        F.col("data_split").isin("train", "validate", "test")
    )
    assert_same_rows(pathology_frequency(spark, override_config), original_df)


def test_invalid_age_is_quarantined_without_shifting_ids(spark, tmp_path, output_dir):
    ages = pa.array([40.0, 40.5, float("nan"), float("inf"), None, 1e12, -1.0])
    feather.write_feather(
        records(range(7)).set_column(0, "AGE", ages), tmp_path / "few.arrow"
    )
    imported_df = import_arrow_patients(
        spark, output_dir, validate_arrow=str(tmp_path / "few.arrow")
    )
    assert dict(imported_df.select("patient_id", "age").collect()) == {
        1: 40,
        3: None,
        5: None,
        7: -1,
    }
    quarantine_df = VersionedStore(spark, output_dir).read("quarantine")
    assert dict(quarantine_df.select("patient_id", "age").collect()) == {
        2: 40.5,
        4: float("inf"),
        6: 1e12,
    }


def test_import_rejects_missing_splits_and_ambiguous_file_order(
    spark, tmp_path, output_dir
):
    with pytest.raises(ValueError, match="at least one split"):
        import_arrow_patients(spark, output_dir)
    for name in ("one", "other"):
        (tmp_path / "files" / name).mkdir(parents=True)
        feather.write_feather(records(range(2)), tmp_path / "files" / name / "1.arrow")
    with pytest.raises(ValueError, match="several folders"):
        import_arrow_patients(spark, output_dir, train_arrow=str(tmp_path / "files"))
    assert list_committed_versions(output_dir, "patients") == []


def test_empty_patients_table_produces_empty_cache(spark, tmp_path):
    assert (
        exchange_arrow_caches(
            spark, clinic.write_data_dir(tmp_path, patients=[])
        ).collect()
        == []
    )
