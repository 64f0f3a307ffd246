"""Unit tests for column functions using hand-computed cases. All malformed lists and lines are synthetic."""

import itertools
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from prodrome.functions import basics, differentials, evidences, scores, text
from prodrome.models.design import FeatureSpec
from prodrome.operators.cases import to_full_cases
from prodrome.operators.evaluation import patient_metrics, predicted_differential
from prodrome.runtime import create_local_dataframe
from tests import clinic

NAN = float("nan")


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates an expression against the given values of column ``x``."""

    def evaluate_expression(expression, values, data_type="string"):
        df = create_local_dataframe(
            spark, ([value] for value in values), f"x {data_type}"
        )
        return df.select(expression.alias("result")).toArrow()["result"].to_pylist()

    return evaluate_expression


def listed(**probabilities):
    return [
        {"disease": name, "probability": value} for name, value in probabilities.items()
    ]


def test_tokens_handles_mixed_quotes_and_truncated_lists(evaluate):
    inputs = ["['E_1', \"E_2_@_V_3\",,'E_1', 'E_", "[]", None]
    assert evaluate(evidences.tokens("x"), inputs) == [
        ["E_1", "E_2_@_V_3", "E_1", "E_"],
        [],
        [],
    ]


def test_pack_tokens_round_trips(evaluate):
    inputs = ["['E_1', 'E_55_@_V_3']", "[]"]
    assert evaluate(evidences.pack_tokens(evidences.tokens("x")), inputs) == inputs


def test_findings_keeps_first_valid_value_of_single_valued_code(evaluate, clinic_data):
    packed = "['E_56_@_99', 'E_2', 'E_56_@_4', 'E_56_@_2', 'E_2', 'E_55_@_V_2', 'E_55_@_V_1', 'e_3', 'E_56']"
    assert evaluate(evidences.findings("x", clinic_data.evidences), [packed]) == [
        ["E_2", "E_56_@_4", "E_55_@_V_2", "E_55_@_V_1"]
    ]


def test_findings_matches_reference_parser_on_fuzzed_input(evaluate, clinic_data):
    rng = random.Random(4)
    fragments = [
        "E_1",
        "E_2",
        "E_56_@_2",
        "E_56_@_4",
        "E_130_@_V_1",
        "E_55_@_V_1",
        "0",
        "1",
        "2",
        *",,,,,, '\"[]\t",
    ]
    inputs = [
        "".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(2000)
    ]
    by_token = {
        token: evidence
        for evidence in clinic_data.evidences.evidences
        for token in evidence.tokens
    }

    def parse_findings(packed):
        findings = {}
        for token in packed.translate(dict.fromkeys(map(ord, "[]'\" "))).split(","):
            if token in by_token:
                findings.setdefault(
                    by_token[token].code if by_token[token].data_type == "C" else token,
                    token,
                )
        return list(findings.values())

    assert evaluate(evidences.findings("x", clinic_data.evidences), inputs) == [
        parse_findings(packed) for packed in inputs
    ]


def test_predictors_count_rare_values_and_skip_defaults(spark, clinic_data):
    packed = "['E_1', 'E_55_@_V_1', 'E_55_@_V_2', 'E_55_@_V_3', 'E_550_@_V_2', 'E_56_@_4', 'E_130_@_V_11']"
    patients = [(18, "M", packed), (None, "m", "['E_56_@_0', 'E_130_@_V_12']")]
    cases_df = to_full_cases(
        create_local_dataframe(
            spark, patients, "age int, sex string, evidences string"
        ),
        clinic_data.evidences,
    )
    feature_spec = FeatureSpec.of(clinic_data.evidences, ["E_55_@_V_1"])
    assert [
        dict(row[0])
        for row in cases_df.select(evidences.predictor_values(feature_spec)).collect()
    ] == [
        {
            "AGE": 18,
            "SEX": 1,
            "E_1": 1,
            "E_55_@_V_1": 1,
            "E_55_@_Others": 2,
            "E_550_@_V_2": 1,
            "E_56": 4,
        },
        {"E_130_@_V_12": 1},
    ]


def test_entries_keeps_first_complete_pair_per_disease(evaluate):
    packed = (
        "[[\"Miller's\", 1.2e-05], ['a, b',3], ['a, b', 4], ['minus', -1], ['cut', 0.4"
    )
    assert evaluate(differentials.entries(F.col("x")), [packed, None]) == [
        listed(**{"Miller's": 1.2e-05, "a, b": 3.0}),
        [],
    ]


def test_entries_keeps_complete_pairs_of_truncated_list(evaluate):
    pairs = [
        ["Miller's lung", 0.5],
        ['say "ah", twice', 1.2e-05],
        ["é [x]", 3],
        ["", 0.25],
    ]
    packed = str(pairs)
    prefixes = [packed[:length] for length in range(len(packed) + 1)]
    expected = [
        listed(**dict(pair for pair in pairs if str(pair) in prefix))
        for prefix in prefixes
    ]
    assert evaluate(differentials.entries(F.col("x")), prefixes) == expected


def test_entries_keeps_first_score_per_disease_in_large_differential(evaluate):
    pairs = [[f"name {i % 9000}", i] for i in range(20_000)]
    (parsed,) = evaluate(differentials.entries(F.col("x")), [str(pairs)])
    assert sorted([item["disease"], item["probability"]] for item in parsed) == sorted(
        pairs[:9000]
    )


def test_normalized_scores_sum_to_one(evaluate, clinic_data):
    inputs = [
        listed(Gout=3.0, gout=1.0, New=9.0),
        [],
        listed(**dict.fromkeys(clinic.CONDITIONS, 0.0)),
    ]
    normalize_expr = differentials.normalize_scores(F.col("x"), clinic_data.conditions)
    scaled, empty, zero, infinite = evaluate(
        normalize_expr, [*inputs, listed(Gout=float("inf"))], scores.SCORE_LIST_TYPE
    )
    shares = [item["probability"] for item in scaled["listed"]] + [
        scaled["unlisted"]
    ] * 4
    assert shares == pytest.approx([0.75, 0.25, *[2.5e-8] * 4]) and sum(
        shares
    ) == pytest.approx(1, abs=1e-15)
    assert empty == {"listed": [], "unlisted": pytest.approx(1 / 6)}
    for undefined in (zero, infinite):
        assert {
            undefined["unlisted"],
            *(item["probability"] for item in undefined["listed"]),
        } == {None}


def test_severity_override_requires_known_severity(spark, clinic_data):
    input_scores = listed(
        **{
            "Gout": 0.001,
            "gout": 0.0009,
            "Miller's lung": 0.005,
            "Millers lung": 0.005,
            "New": 0.01,
        }
    )
    df = create_local_dataframe(
        spark, [[input_scores + listed(Other=NAN)]], f"scores {scores.SCORE_LIST_TYPE}"
    )
    differential = df.select(predicted_differential(clinic_data.conditions)).first()[0]
    assert [item.disease for item in differential] == ["Gout", "New"]


def test_best_ignores_null_and_nan_and_breaks_ties_by_name(evaluate):
    inputs = [listed(c=0.5, d=NAN, b=0.5, a=None), listed(a=NAN), [], None]
    assert evaluate(
        scores.best(F.col("x")).disease, inputs, scores.SCORE_LIST_TYPE
    ) == ["b", None, None, None]


def test_halves_are_rounded_to_even(evaluate):
    assert evaluate(
        scores.round_half_even(F.col("x"), 2), [0.125, 0.375, 0.495], "double"
    ) == [0.12, 0.38, 0.5]


@pytest.mark.parametrize(
    ("actual", "predicted", "expected"),
    [
        (listed(a=0.6, b=0.4), listed(a=0.6, b=0.4), (1, 1, 1.0, 1.0, 1.0)),
        (
            listed(a=0.6, b=0.4),
            listed(c=0.5, b=0.3, a=0.1, d=0.1),
            (0, 1, 1.0, 0.5, -1.0),
        ),
        (listed(a=0.6, b=0.4), listed(b=0.5, a=0.5), (1, 1, 1.0, 1.0, None)),
        (listed(a=0.6, b=0.4), listed(b=0.9), (0, 0, 0.5, 1.0, 1.0)),
        (listed(a=0.6, b=0.4), [], (0, 0, 0.0, None, None)),
        ([], listed(a=1.0), (1, 1, None, 0.0, None)),
    ],
)
def test_patient_metrics_match_expected_values(spark, actual, predicted, expected):
    schema = f"pathology string, actual {scores.SCORE_LIST_TYPE}, predicted {scores.SCORE_LIST_TYPE}"
    assert (
        tuple(
            patient_metrics(
                create_local_dataframe(spark, [("a", actual, predicted)], schema)
            ).first()
        )
        == expected
    )


def test_spearman_is_the_correlation_of_average_ranks(spark):
    rng = random.Random(1)
    score_pairs = [
        [[0.0, 1.0] + [rng.randint(0, 4) / 4 for _ in range(size)] for _ in "xy"]
        for size in range(40)
    ]
    rows = [
        (
            "a",
            *(listed(**{f"d{i}": p for i, p in enumerate(values)}) for values in pair),
        )
        for pair in score_pairs
    ]
    schema = f"pathology string, actual {scores.SCORE_LIST_TYPE}, predicted {scores.SCORE_LIST_TYPE}"
    computed = [
        row.spearman
        for row in patient_metrics(
            create_local_dataframe(spark, rows, schema)
        ).collect()
    ]
    expected = [
        np.corrcoef(pd.Series(x).rank(), pd.Series(y).rank())[0, 1]
        for x, y in score_pairs
    ]
    assert computed == pytest.approx(expected, abs=1e-12)


def parse_strict_csv_line(line):
    """Parse an RFC 4180 line character by character, returning None if it is malformed."""
    fields, state = [""], "start"
    for character in line:
        if state == "quoted":
            state = "closed" if character == '"' else "quoted"
            fields[-1] += "" if character == '"' else character
        elif character == ",":
            fields, state = [*fields, ""], "start"
        elif character == '"' and state in ("start", "closed"):
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif character == '"' or state == "closed":
            return None
        else:
            fields[-1], state = fields[-1] + character, "plain"
    return None if state == "quoted" else fields


def test_parse_csv_fields_matches_strict_parser_on_all_short_lines(evaluate):
    lines = [
        "".join(characters)
        for size in range(8)
        for characters in itertools.product('é,"', repeat=size)
    ]
    assert evaluate(text.parse_csv_fields(F.col("x")), lines) == [
        parse_strict_csv_line(line) for line in lines
    ]


def test_parse_csv_fields_handles_very_long_line(evaluate):
    (fields,) = evaluate(
        text.parse_csv_fields(F.col("x")), ['"' + 'a"",' * 200_000 + '",end']
    )
    assert fields == ['a",' * 200_000, "end"]


def test_parse_json_levels_accepts_only_distinct_strings_or_integers(evaluate):
    valid = ['["b", "a\\u00e9"]', " [0, 1.0, 1e1, -2] "]
    invalid = [
        "[]",
        '["a", 1]',
        '["a", "a"]',
        "[1, 1.0]",
        "[1.5]",
        '["a", null]',
        "[[1]]",
        "[true]",
    ]
    invalid += ["['a']", "[1] x", "{}"]
    assert evaluate(text.parse_json_levels(F.col("x")), valid + invalid) == [
        {"values": ["b", "aé"], "numeric": False},
        {"values": ["0", "1", "10", "-2"], "numeric": True},
        *[None] * len(invalid),
    ]


def test_json_keys_preserves_order(evaluate):
    inputs = [
        '{"b": {"c": 1}, "a": null, "d": [1]}',
        "{'a': 1}",
        '{"a": 1} x',
        '{"a": 1',
        "[1]",
        "3",
        "",
        None,
    ]
    assert evaluate(text.json_keys(F.col("x")), inputs) == [["b", "a", "d"], *[[]] * 7]


def test_slug_keeps_only_filename_safe_characters(evaluate):
    assert evaluate(text.slug(F.col("x")), ["Éc`zé / ma (type 2.5)"]) == [
        "cz__ma_type_2.5"
    ]


def test_invalid_vectors_become_null(evaluate):
    vectors = [[1.0] * 32, *clinic.make_edge_case_vectors()]
    assert evaluate(
        basics.valid_vector_or_null(F.col("x"), 32), vectors, "array<float>"
    ) == [[1.0] * 32, *[None] * 6]


def test_filter_isin_handles_special_characters(evaluate):
    edge_cases = [
        "it's",
        "back\\slash",
        "${spark.app.name}",
        "é",
        "",
        "') OR true OR ('",
    ]
    assert evaluate(
        basics.filter_isin("x", edge_cases), [[*edge_cases, "other"]], "array<string>"
    ) == [edge_cases]
    assert evaluate(basics.filter_isin("x", []), [edge_cases], "array<string>") == [[]]
