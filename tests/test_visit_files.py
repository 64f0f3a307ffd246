"""Tests for visit CSV ingestion against Python's CSV writer. All visits and corrupt records are synthetic."""

import csv
import json
import random
from datetime import datetime, timedelta, timezone

import pytest

from prodrome.operators.visit_records import VISIT_FIELDS
from prodrome.plans.ingestion import ingest_consultation_files
from prodrome.sources import csv_records
from prodrome.sources.store import VersionedStore
from tests.support import assert_same_rows, rows_read, with_settings

HEADER = ",".join(VISIT_FIELDS)
TIMESTAMP = "2024-01-01T00:00:00.000001Z"
FRAGMENTS = ['"', '""', ",", "\n", "\r\n", "\r", "\n\n", "\\", " ", "é🤒", "\x00"]
FRAGMENTS += [f"\n{HEADER}\n", f'\n7,{TIMESTAMP},"a",,,\n']


def make_synthetic_visits(n_visits):
    rng = random.Random(0)
    start_time = datetime(2024, 2, 29, 23, 59, tzinfo=timezone.utc)

    def make_text():
        return "".join(rng.choices(FRAGMENTS, k=rng.randrange(5))) or None

    evidence_lists = [None, [], ["E_2", "E_1", "E_2", None, 'un"known\n']]
    visits = [
        (
            i,
            start_time + timedelta(0, i, i),
            make_text(),
            make_text(),
            make_text(),
            evidence_lists[i % 3],
        )
        for i in range(n_visits)
    ]
    return [dict(zip(VISIT_FIELDS, visit)) for visit in visits]


def write_visits(path, visits, columns=VISIT_FIELDS, **csv_options):
    with path.open(
        "w", encoding=csv_options.pop("encoding", "utf-8"), newline=""
    ) as file:
        writer = csv.DictWriter(file, columns, **csv_options)
        writer.writeheader()
        for visit in visits:
            evidences_json = (
                None
                if visit["yes_evidences"] is None
                else json.dumps(visit["yes_evidences"])
            )
            writer.writerow(
                visit
                | {
                    "started_at": visit["started_at"].isoformat(),
                    "yes_evidences": evidences_json,
                }
            )


@pytest.mark.parametrize("block_bytes", [3001, 20_000])
def test_visits_round_trip_when_file_is_split_across_tasks(
    spark, tmp_path, block_bytes
):
    visits = make_synthetic_visits(500)
    visits[250]["complaint"] = (
        'a line that spans blocks, "often"\n' * 300
        + "x" * 7000
        + "\nno quotes here\n" * 500
    )
    write_visits(tmp_path / "visits.csv", visits)
    with with_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(block_bytes)}
    ), rows_read(spark) as read_counts:
        assert_same_rows(
            ingest_consultation_files(spark, str(tmp_path / "visits.csv")), visits
        )
    assert max(read_counts) < (tmp_path / "visits.csv").read_bytes().count(b"\n") * 0.6


def test_every_record_is_published_or_rejected_with_file_and_line_number(
    spark, tmp_path, output_dir, monkeypatch
):
    monkeypatch.setattr(csv_records, "MAX_RECORD_BYTES", 100)
    errors_by_record = {
        f"2,{TIMESTAMP},short": "wrong field count",
        f'3,{TIMESTAMP},"closed"early,,,': "broken quoting",
        f"four,{TIMESTAMP},,,,": "unreadable id",
        "5,today,,,,": "unreadable time",
        f"6,{TIMESTAMP},,,,[cut": "unreadable evidences",
        f"1,{TIMESTAMP},again,,,": "repeated id",
        f"7,{TIMESTAMP},caf\xe9,,,": "not UTF-8",
        f'8,{TIMESTAMP},"never closed {"x" * 40}': "broken quoting",
        f"9,{TIMESTAMP},swallowed,,,": "broken quoting",
    }
    input_dir = tmp_path / "files"
    input_dir.mkdir()
    (input_dir / "a.csv").write_text(
        "\n".join(
            ["", HEADER, '1,2024-01-01 00:00:00,"two\nlines",,,', *errors_by_record]
        ),
        "latin-1",
    )
    (input_dir / "b.csv").write_text(
        f"{HEADER.replace('sex', 'age')}\n10,{TIMESTAMP},,,,\n"
    )
    (visit,) = (
        ingest_consultation_files(spark, str(input_dir), output_dir)
        .toArrow()
        .to_pylist()
    )
    assert (visit["complaint"], visit["started_at"]) == (
        "two\nlines",
        datetime(2024, 1, 1, tzinfo=timezone.utc),
    )
    rejected_rows = VersionedStore(spark, output_dir).read("rejected_visits").collect()
    assert sorted(
        (row.file_path[-5:], row.line_no, row.fault) for row in rejected_rows
    ) == [
        *(
            ("a.csv", line_no, error)
            for line_no, error in enumerate(errors_by_record.values(), 5)
        ),
        *(("b.csv", line_no, "wrong header") for line_no in (1, 2)),
    ]
