"""Tests for the versioned output store, resumable stages, CSV I/O and scratch tables."""

from itertools import cycle
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from prodrome.runtime import (
    collect_bounded,
    materialize,
    scratch_tables,
    get_shared_folder,
    create_local_dataframe,
)
from prodrome.sources.csv_files import read_csv
from prodrome.sources.store import VersionedStore, as_csv, as_json, as_table
from tests.support import assert_same_rows, rows_read, with_settings


def make_failing_df(spark):
    return spark.range(8, numPartitions=4).filter(
        F.assert_true(F.col("id") < 7, "stopped").isNull()
    )


def test_rewrite_creates_new_version_and_keeps_old_version_readable(spark, output_dir):
    store = VersionedStore(spark, output_dir)
    first_df = store.publish("numbers", spark.range(3), source="first")
    store.write("numbers", spark.range(5))
    assert (
        first_df.count(),
        store.read("numbers").count(),
        store.read("numbers", 1).count(),
    ) == (3, 5, 3)
    assert store.find("numbers", 1).metadata == {"source": "first"}


def test_interrupted_write_is_not_visible_to_readers(spark, output_dir):
    store = VersionedStore(spark, output_dir)
    store.write("numbers", spark.range(3))

    def write_then_interrupt(path):
        spark.range(9).write.parquet(path)
        raise KeyboardInterrupt

    with pytest.raises(Exception, match="stopped"):
        store.write("numbers", make_failing_df(spark))
    with pytest.raises(KeyboardInterrupt):
        store.add("numbers", write_then_interrupt, {})
    assert store.read("numbers").count() == 3
    assert store.publish("numbers", spark.range(4)).count() == 4


def test_reading_missing_table_raises(spark, output_dir):
    with pytest.raises(FileNotFoundError, match="numbers"):
        VersionedStore(spark, output_dir).read("numbers")


@pytest.mark.parametrize("form", [as_table, as_json, as_csv])
@pytest.mark.parametrize("rows", [[], [("", 1), ("007", 2), ("a/b", 3)]])
def test_partitioned_output_round_trips(spark, output_dir, form, rows):
    df = create_local_dataframe(spark, rows, "part string, `odd.name` int")
    stored_df = VersionedStore(spark, output_dir).publish("table", form(df, "part"))
    assert stored_df.dtypes == df.dtypes
    assert_same_rows(stored_df, df)


def test_csv_round_trip_preserves_special_characters(spark, output_dir):
    schema = "id bigint, age double, text string"
    df = create_local_dataframe(
        spark,
        [
            (1, 0.5, ' say "a, b"\\ '),
            (2, float("nan"), "two\nlines é"),
            (3, None, None),
        ],
        schema,
    )
    VersionedStore(spark, output_dir).write(
        "sheet", as_csv(df.select(F.lit(0).alias("index"), "*"))
    )
    assert_same_rows(read_csv(spark, f"{output_dir}/sheet", schema), df)


@pytest.mark.parametrize(
    "ends", [["\n"], ["\r\n"], ["\r\n", "\n"], ["\n", "\r\n", "\n\n", "\r\n  \r\n"]]
)
@pytest.mark.parametrize("size", [5, 1000])
def test_read_csv_handles_line_endings_and_blank_lines_at_any_file_size(
    spark, tmp_path, ends, size
):
    raw_to_parsed = {'"say ""a, b"""': 'say "a, b"', " plain ": " plain ", "": None}
    lines = [
        "id,text",
        *(
            f"{row_id},{field}"
            for row_id, field in zip(range(size), cycle(raw_to_parsed))
        ),
    ]
    (tmp_path / "notes.csv").write_bytes(
        "".join(map(str.__add__, lines, cycle(ends))).encode()
    )
    with with_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        df = read_csv(spark, str(tmp_path), "id int, text string")
        rows = df.withColumn("task", F.spark_partition_id()).collect()
    assert sorted(row[:2] for row in rows) == list(
        zip(range(size), cycle(raw_to_parsed.values()))
    )
    assert (len({row.task for row in rows}) > 1) == (size > 5)


def test_read_csv_handles_multiline_fields_empty_fields_and_unescaped_quotes(
    spark, tmp_path
):
    (tmp_path / "notes.csv").write_bytes(
        b'id,text\n1,"two\r\nlines"\n,\n\n2,5\'10"\n3,last'
    )
    rows = read_csv(spark, str(tmp_path), "id int, text string").orderBy("id").collect()
    assert rows == [(None, None), (1, "two\r\nlines"), (2, "5'10\""), (3, "last")]


def test_csv_without_multiline_fields_is_scanned_at_most_four_times(spark, tmp_path):
    (tmp_path / "notes.csv").write_text("id,text\n" + '1,"a, b"\n' * 1000)
    with rows_read(spark) as read_counts:
        assert (
            read_csv(spark, str(tmp_path), "id int, text string").collect()
            == [(1, "a, b")] * 1000
        )
    assert 1000 < sum(read_counts) < 4100


@pytest.mark.parametrize("other", ["note", '"long\n\nnote"'])
def test_read_csv_handles_leading_blank_lines_and_multiline_header(
    spark, tmp_path, other
):
    (tmp_path / "late.csv").write_text(
        " \n" * 43 + f"id,{other},text\n" + "1,,a\n\n" * 20 + ",,\n"
    )
    (tmp_path / "blank.csv").write_text("\n \n")
    (tmp_path / "header.csv").write_text("text,id")
    with with_settings(spark, {"spark.sql.files.maxPartitionBytes": "30"}):
        rows = (
            read_csv(spark, str(tmp_path), "id int, text string")
            .orderBy("id")
            .collect()
        )
    assert rows == [(None, None), *[(1, "a")] * 20]


@pytest.mark.parametrize(
    ("text", "message"),
    [("id\n1\n", "lacks the columns"), ("id,age\n1\n", "line 2: wrong")],
)
def test_malformed_header_or_record_raises_with_file_name(
    spark, tmp_path, text, message
):
    (tmp_path / "people.csv").write_text(text)
    with pytest.raises(Exception, match=f"people.csv,? {message}"):
        read_csv(spark, str(tmp_path), "id bigint, age double").collect()


def test_read_csv_raises_on_type_mismatch(spark, tmp_path):
    (tmp_path / "people.csv").write_text("id,age\n1,forty\n")
    with pytest.raises(Exception, match="forty"):
        read_csv(spark, str(tmp_path), "id bigint, age double").collect()


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_tables_are_deleted_on_context_exit_after_failure(spark):
    with pytest.raises(KeyError), scratch_tables(spark) as checkpoint:
        scratch_df = checkpoint(spark.range(3))
        materialized_df = materialize(scratch_df)
        table_dir = Path(scratch_df.inputFiles()[0].removeprefix("file:")).parent
        assert table_dir.exists()
        raise KeyError
    assert not table_dir.parent.exists() and materialized_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    yarn_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=yarn_context, conf={}))


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert collect_bounded(spark.range(3), 3, "the table").num_rows == 3
    with pytest.raises(ValueError, match="more than 3 rows"):
        collect_bounded(spark.range(4), 3, "the table")
