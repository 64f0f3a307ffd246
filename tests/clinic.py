"""Synthetic test dataset with many edge cases.

All conditions and patients are fictional, and some lists and CSV lines are deliberately malformed.
Weights and node values are binary fractions, so that floating-point sums and ties are exact.
"""

from __future__ import annotations

import csv
import io
import json
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from prodrome.defaults import MODEL_FAMILIES
from prodrome.sources.tables import RECORD_FIELDS, SCHEMAS

NAN = float("nan")
START_TIME = datetime(2024, 1, 1, 22, tzinfo=timezone.utc)

EVIDENCE_CODES = [f"E_{number}" for number in range(1, 31)]
SITE_CODES = [f"V_{number}" for number in range(1, 15)]
SYMPTOM_WORDS = ["pain", "itching", "swelling", "numbness", "heat"]
SITE_WORDS = ["arm", "leg", "jaw", "hip", "ear", "toe"]
# Names that differ only by case, that share a slug, and that need quoting in SQL, CSV or paths.
SEVERITIES = {
    "Gout": 1,
    "gout": 2,
    "Miller's lung": 3,
    "Millers lung": None,
    "Flu, type 2.5": 5,
    "Éc`zé/ma": 2,
}
CONDITIONS = list(SEVERITIES)
IN_SCOPE_CONDITIONS = ["Gout", "Miller's lung", "Éc`zé/ma"]

EDGE_CASE_EVIDENCES = [
    None,
    "",
    "[]",
    "['E_1', 'E_1', 'e_2', 'E_999', 'E_3_@_1']",
    "['E_56_@_99', 'E_56_@_4', 'E_56_@_2', 'E_56_@_4', 'E_56']",
    "['E_130_@_V_11', 'E_130_@_V_12', 'E_56_@_0']",
    '["E_2","E_4" ,, \'E_5',
    "['E_55_@_', 'E_55_@_V_1_@_2', '_@_', 'E_550_@_V_1', 'E_55_@_V_é']",
    "['E_1',\n'E_2', 'E_7']",
    str(EVIDENCE_CODES[:28] + [f"E_55_@_{site}" for site in SITE_CODES]),
]
EDGE_CASE_DIFFERENTIALS = [
    None,
    "[]",
    "no list at all",
    "[['Gout', 0.5], ['Gout', 0.25], ['gout', 0.5], ['Unheard of', 0.5]]",
    "[[\"Miller's lung\",1.2e-05], ['Flu, type 2.5',   3], ['Gout', -1], ['gout', 0.4",
    "[['Gout', 0], ['gout', 0.0]]",
    "[['Gout', 2E-7], ['', 1]]",
    str([[name, 0] for name in CONDITIONS]),
    str([[name, 0.125] for name in CONDITIONS]),
]


def vector(rng: random.Random) -> list[float]:
    return [round(rng.gauss(0, 1), 3) for _ in range(32)]


def make_edge_case_vectors() -> list:
    return [
        None,
        [0.0] * 32,
        [1.0] * 31,
        [1.0] * 31 + [NAN],
        [1.0] * 31 + [None],
        [1.0] * 31 + [float("inf")],
    ]


def evidence_catalog(rng: random.Random) -> list[dict]:
    def make_row(
        code: str, data_type: str, values: list, **extra_fields: object
    ) -> dict:
        return {
            "evidence": code,
            "data_type": data_type,
            "possible_values": json.dumps(values),
            **extra_fields,
        }

    questions = [
        f"Is there {symptom} in your {site}?"
        for symptom in SYMPTOM_WORDS
        for site in SITE_WORDS
    ]
    questions[3], questions[4] = questions[2], None
    vectors = [vector(rng) for _ in EVIDENCE_CODES[:-6]] + make_edge_case_vectors()
    vectors[3] = vectors[2]
    meanings = json.dumps(
        {site: {"xx": "?", "en": f'site "{site}"'} for site in SITE_CODES[1:]}
        | {"V_1": {}}
    )
    return [
        *(
            make_row(code, "B", [], question_en=q, question_vector=v)
            for code, q, v in zip(EVIDENCE_CODES, questions, vectors)
        ),
        make_row("E_56", "C", [0, 2, 4, 6], default_value="0"),
        make_row(
            "E_130",
            "C",
            ["V_11", "V_12", "V_13"],
            default_value="V_11",
            value_meaning="{broken",
        ),
        make_row("E_55", "M", SITE_CODES, value_meaning=meanings),
        make_row("E_550", "M", SITE_CODES[:3]),
        {"evidence": "E_131", "data_type": "C", "possible_values": "not JSON"},
    ]


def get_typical_codes(condition: str) -> list[str]:
    start = 4 * CONDITIONS.index(condition)
    return EVIDENCE_CODES[start : start + 6]


def condition_catalog() -> list[dict]:
    antecedent_values = [
        '{"E_1": {}, "E_777": {}}',
        None,
        "{oops",
        "{}",
        '{"E_56": {}}',
        "",
    ]
    return [
        {
            "condition_name": name,
            "symptoms": json.dumps(dict.fromkeys(get_typical_codes(name), {})),
            "antecedents": antecedents,
            "severity": SEVERITIES[name],
            "in_scope": name in IN_SCOPE_CONDITIONS,
        }
        for name, antecedents in zip(CONDITIONS, antecedent_values)
    ]


def record(rng: random.Random) -> dict:
    def maybe_edge_case(value: object, *edge_cases: object) -> object:
        return rng.choice(edge_cases) if rng.random() < 0.15 else value

    pathology = rng.choice([*CONDITIONS, "Gout", "Gout"])
    codes = [
        *rng.sample(get_typical_codes(pathology), 4),
        rng.choice(EVIDENCE_CODES[:28]),
    ]
    value_codes = [f"E_55_@_{site}" for site in rng.sample(SITE_CODES, 3)]
    value_codes += [
        f"E_56_@_{rng.choice([0, 2, 4])}",
        f"E_130_@_V_{rng.randint(11, 12)}",
        f"E_550_@_V_{rng.randint(1, 3)}",
    ]
    differential = [
        [name, rng.randint(1, 9) / 16]
        for name in dict.fromkeys([pathology, *rng.sample(CONDITIONS, 3)])
    ]
    return {
        "age": maybe_edge_case(rng.randint(0, 90), None, -1, 199),
        "sex": maybe_edge_case(rng.choice("FM"), None, "m", " M"),
        "pathology": maybe_edge_case(pathology, None, "GOUT", "Gout "),
        "evidences": maybe_edge_case(str(codes + value_codes), *EDGE_CASE_EVIDENCES),
        "initial_evidence": maybe_edge_case(codes[0], None, "E_56_@_2", "E_30", "E_28"),
        "differential_diagnosis": maybe_edge_case(
            str(differential), *EDGE_CASE_DIFFERENTIALS
        ),
    }


def patients(rng: random.Random) -> list[dict]:
    splits = ["train"] * 300 + ["validate"] * 70 + ["test"] * 40 + ["spare"]
    rows = [{"data_split": split, **record(rng)} for split in splits]
    for split in ("train", "validate"):
        rows += [
            {"data_split": split, **record(rng), "evidences": value}
            for value in EDGE_CASE_EVIDENCES
        ]
        rows += [
            {"data_split": split, **record(rng), "differential_diagnosis": value}
            for value in EDGE_CASE_DIFFERENTIALS
        ]
    ids = [-5, 2**62, *rng.sample(range(1, 5000), len(rows) - 2)]
    return [{"patient_id": patient_id, **row} for patient_id, row in zip(ids, rows)]


def format_csv_line(values: list) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(values)
    return buffer.getvalue().replace("\n", " ")


def make_patient_files(rng: random.Random) -> dict[str, list[str]]:
    def make_lines(fields: list[str], count: int) -> list[str]:
        records = [record(rng) for _ in range(count)]
        return [
            ",".join(fields).upper(),
            *(format_csv_line([row[field] for field in fields]) for row in records),
        ]

    fields = list(RECORD_FIELDS)
    malformed_lines = [
        "",
        ",,,,,",
        ",".join(fields).upper(),
        '"7"," F","say ""Gout""","",E_1,',
        "40,F,Gout,\"['E_1',E_1,[]",
        '40,F,Go"ut,[],E_1,[]',
        '40,F,"Gout" ,[],E_1,[]',
        "40,F,Gout,[],E_1,[],extra",
        "forty,F,Gout,[],E_1,[]",
        "1000,F,Gout,[],E_1,[]",
        "٤٠,F,Gout,[],E_1,[]",
    ]
    return {
        "train_patients_1": make_lines(fields, 40) + malformed_lines,
        "train_patients_2": make_lines(fields[::-1], 15),
        "training_notes": make_lines(fields, 2),
        "validate_patients_3": make_lines(sorted(fields), 10),
        "train_patients_4": [
            "AGE,SEX,LABEL,EVIDENCES,INITIAL_EVIDENCE,DIFFERENTIAL_DIAGNOSIS",
            *make_lines(fields, 3)[1:],
        ],
        "test_patients_5": make_lines(fields, 0),
    }


def patient_lines(rng: random.Random) -> list[dict]:
    rows = [
        {
            "file_name": name,
            "line_no": line_no,
            "line_text": line,
            "delivered_at": START_TIME,
        }
        for name, lines in make_patient_files(rng).items()
        for line_no, line in enumerate(lines, start=1)
    ]
    headerless_rows = [{**row, "file_name": "train_patients_6"} for row in rows[1:4]]
    empty_split_rows = [{**row, "file_name": "_7"} for row in rows[:3]]
    return rows + headerless_rows + empty_split_rows + rows[::7]


def prototype_edits(rng: random.Random, patient_ids: list[int]) -> list[dict]:
    rows = [
        {
            "edit_id": edit_id,
            "patient_id": rng.choice([*patient_ids[:6], 9001, 9002, 9003]),
            **record(rng),
            "age": rng.choice([None, NAN, 0.5, 33.0, 61.5]),
            "edited_at": START_TIME + timedelta(hours=rng.randint(0, 3)),
        }
        for edit_id in range(1, 41)
    ]
    return rows + rows[::5]


def model_weights(rng: random.Random) -> list[dict]:
    def make_weight_rows(
        name: str, disease: str, features: list[str], scale: float
    ) -> list[dict]:
        weights = [
            rng.randint(-4000, 4096) / 4096 * (scale / 64 if f == "AGE" else scale)
            for f in features
        ]
        return [
            {"model_name": name, "disease": disease, "feature": f, "weight": w}
            for f, w in zip(features, weights)
        ]

    shared_features = ["(Intercept)", "AGE", "SEX", *EVIDENCE_CODES]
    rows = []
    for disease in CONDITIONS[:-1]:
        # Each disease uses different sites, so the Others category differs between diseases.
        sites = [f"E_55_@_{site}" for site in [*rng.sample(SITE_CODES, 5), "Others"]]
        value_features = ["E_56", "E_56_@_4", "E_130_@_V_12", "E_550_@_V_1", *sites]
        rows += make_weight_rows(
            "composition", disease, shared_features + value_features, 1 / 32
        )
        rows += make_weight_rows("logistic_regression", disease, shared_features, 1.0)
    # The last disease reuses the weights of the first, so their scores tie for every patient.
    return rows + [
        {**row, "disease": CONDITIONS[-1]}
        for row in rows
        if row["disease"] == CONDITIONS[0]
    ]


def model_trees(rng: random.Random) -> list[dict]:
    rows = []
    for family, n_trees in (
        ("decision_tree", 1),
        ("random_forest", 4),
        ("gradient_boost", 3),
    ):
        for disease in [*IN_SCOPE_CONDITIONS, "gout"]:
            for tree_no in range(1, n_trees + 1):
                # Node 13 is missing, which makes node 6 a leaf. Nodes with a null feature are also leaves.
                rows += [
                    {
                        "model_name": family,
                        "disease": disease,
                        "tree_no": tree_no,
                        "node_no": node_no,
                        "feature": (
                            feature := rng.choice(
                                ["AGE", "SEX", None, *get_typical_codes(disease)]
                            )
                        ),
                        "threshold": (
                            40.0 if feature == "AGE" else rng.choice([0.0, 0.5])
                        ),
                        "node_value": rng.randint(0, 8) / 8
                        - (0.5 if family == "gradient_boost" else 0),
                        "n_samples": 1024 >> node_no.bit_length(),
                        "impurity": rng.uniform(0.5, 1) / node_no.bit_length(),
                    }
                    for node_no in range(1, 16)
                    if node_no != 13
                ]
    return rows


def make_score_list(
    rng: random.Random, diseases: list[str], probabilities: list[float]
) -> list | None:
    scores = [
        {"disease": name, "probability": rng.choice([*probabilities, None, NAN])}
        for name in diseases
    ]
    rng.shuffle(scores)
    return rng.choice(
        [
            None,
            [],
            [*scores, None, {"disease": None, "probability": 1.0}],
            *[scores] * 12,
        ]
    )


def consultations(rng: random.Random) -> list[dict]:
    rows = []
    for consultation_id, complaint_vector in enumerate(
        make_edge_case_vectors() + [vector(rng) for _ in range(34)], start=1
    ):
        complaint = f"I have {rng.choice(SYMPTOM_WORDS)} in my {rng.choice(SITE_WORDS)}"
        codes = rng.sample(get_typical_codes(rng.choice(CONDITIONS)), 4)
        rows.append(
            {
                "consultation_id": consultation_id,
                "started_at": START_TIME,
                "complaint": rng.choice(
                    [None, " \t", "🤔", complaint.upper(), *[complaint] * 6]
                ),
                "age": rng.choice(
                    [None, "", "41 years", "4.5", " 40 ", "007", "40", "63", "18", "85"]
                ),
                "sex": rng.choice(["m", "m", "f", "M", None]),
                "complaint_vector": complaint_vector,
                "yes_evidences": rng.choice(
                    [None, [], [*codes, codes[0], None, "e_9"], *[codes] * 6]
                ),
            }
        )
    return rows


def consultation_answers(rng: random.Random) -> list[dict]:
    rows = []
    for answer_id in range(1, 501):
        answered_at = START_TIME + timedelta(hours=rng.randint(0, 4))
        rows.append(
            {
                "answer_id": answer_id,
                "consultation_id": rng.choice(
                    [7, rng.randint(1, 30), rng.randint(25, 45)]
                ),
                "evidence": rng.choice([*EVIDENCE_CODES, "E_56", "e_1"]),
                "answer": rng.choice(["y", "y", "n", "n", "n", "Y", "y ", None]),
                "answered_at": answered_at,
                "received_at": answered_at
                + timedelta(seconds=rng.choice([1, 3600, 3600.001, 200_000])),
            }
        )
    return rows + rows[::9]


def tables() -> dict[str, list[dict]]:
    """Generate the rows of every table deterministically, keyed by table name."""
    rng = random.Random(7)
    patient_rows = patients(rng)
    validation_rows = [
        row for row in patient_rows if row["data_split"] == "validate"
    ] + [{"patient_id": 8888, **record(rng)}]
    patient_runs = [
        (row, run)
        for row in validation_rows
        for run in ("full", "questionnaire", "pilot")
    ]
    return {
        "evidence_catalog": evidence_catalog(rng),
        "condition_catalog": condition_catalog(),
        "patients": patient_rows,
        "patient_lines": patient_lines(rng),
        "prototype_edits": prototype_edits(
            rng, [row["patient_id"] for row in patient_rows]
        ),
        "model_weights": model_weights(rng),
        "model_trees": model_trees(rng),
        "saved_scores": [
            {
                "patient_id": row["patient_id"],
                "model_name": family,
                "run_name": run,
                "pathology": (
                    row["pathology"] if rng.random() < 0.9 else rng.choice(CONDITIONS)
                ),
                "scores": make_score_list(
                    rng,
                    [*IN_SCOPE_CONDITIONS, "gout"],
                    [0.0, 0.15, 0.15, 0.49, 0.49, 0.5, 0.55, 1.0],
                ),
            }
            for row, run in patient_runs
            for family in MODEL_FAMILIES
            if rng.random() < 0.95
        ],
        "saved_differentials": [
            {
                "patient_id": row["patient_id"],
                "run_name": run,
                "scores": make_score_list(
                    rng,
                    [*CONDITIONS, "Unheard of"],
                    [-0.1, 0.0009, 0.001, 0.005, 0.01, 0.2, 0.6],
                ),
            }
            for row, run in patient_runs
            if rng.random() < 0.95
        ],
        "questionnaire_log": [
            {
                "patient_id": row["patient_id"],
                "initial_evidence": row["initial_evidence"],
                "binary_evidences": rng.choice(
                    [row["evidences"], str(rng.sample(EVIDENCE_CODES, 3))]
                ),
            }
            for row in [patient_rows[0], *validation_rows[3:]]
        ],
        "consultations": consultations(rng),
        "consultation_answers": consultation_answers(rng),
    }


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))),
        path,
    )


def write_data_dir(data_dir: Path, **overrides: list[dict]) -> str:
    """Write every table to ``data_dir`` as Parquet, replacing the rows of the tables named in ``overrides``."""
    for name, rows in (tables() | overrides).items():
        write_table(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)
