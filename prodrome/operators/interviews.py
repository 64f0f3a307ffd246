"""Batch execution of adaptive interviews over tables of patients.

Each interview is sequential, but interviews are independent of each other. Each task therefore runs all
turns for its own rows, one batch at a time, which avoids a Spark join and shuffle per question.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prodrome.defaults import TOP_N
from prodrome.functions.basics import (
    make_arrow_udf,
    let,
    typed_literal,
    string_array,
    symmetric_difference,
)
from prodrome.functions.evidences import binary_findings, pack_tokens
from prodrome.models import Model
from prodrome.models.batches import apply_in_batches, to_matrix
from prodrome.models.catalogs import EvidenceCatalog
from prodrome.models.questions import ROW_BATCH_SIZE, QuestionIndex
from prodrome.operators.relational import unnest
from prodrome.operators.scoring import score_families, with_verdict
from prodrome.operators.search import MATCHES

_INTERVIEW_TYPE = "struct<asked: array<string>, yes_turns: array<int>>"


def suggest_questions(
    questionnaire: QuestionIndex, confirmed: Column, asked: Column, count: int
) -> Column:
    """Return the ``count`` unasked questions nearest to the centroid of the confirmed ones, as (evidence, distance)."""

    def suggest_batch(confirmed: pa.Array, asked: pa.Array) -> pa.Array:
        centroids = questionnaire.mask(confirmed) @ questionnaire.vectors
        return questionnaire.nearest(
            centroids, count, excluded=questionnaire.mask(asked)
        )

    def suggest_udf(confirmed: pa.Array, asked: pa.Array) -> pa.Array:
        return apply_in_batches(suggest_batch, ROW_BATCH_SIZE, confirmed, asked)

    return make_arrow_udf(suggest_udf, MATCHES)(confirmed, asked)


def interview(
    questionnaire: QuestionIndex,
    known_codes: Column,
    positive_codes: Column,
    budget: int,
) -> Column:
    """Continue an interview from ``known_codes`` up to ``budget`` questions, returning ``asked`` and ``yes_turns``.

    ``positive_codes`` lists the codes that the patient would confirm; null means all codes.
    """

    def interview_batch(known_codes: pa.Array, positive_codes: pa.Array) -> pa.Array:
        positive_mask = (
            questionnaire.mask(positive_codes)
            | np.asarray(positive_codes.is_null())[:, None]
        )
        return questionnaire.interview(
            questionnaire.mask(known_codes), positive_mask, budget
        )

    def interview_udf(known_codes: pa.Array, positive_codes: pa.Array) -> pa.Array:
        return apply_in_batches(
            interview_batch, ROW_BATCH_SIZE, known_codes, positive_codes
        )

    return make_arrow_udf(interview_udf, _INTERVIEW_TYPE)(known_codes, positive_codes)


def run_consultation(
    questionnaire: QuestionIndex,
    text_index: QuestionIndex,
    complaint: Column,
    positive_codes: Column,
    budget: int,
) -> Column:
    """Run an ``interview`` that asks the questions nearest to the complaint vector until the first yes."""
    if text_index.codes != questionnaire.codes:
        raise ValueError(
            "the question index and the questionnaire cover different codes"
        )

    def consult_batch(complaint: pa.Array, positive_codes: pa.Array) -> pa.Array:
        positive_mask = questionnaire.mask(positive_codes)
        complaint_distances = text_index.distances(
            to_matrix(complaint, text_index.width)
        )
        return questionnaire.interview(
            np.zeros_like(positive_mask), positive_mask, budget, complaint_distances
        )

    def consult_udf(complaint: pa.Array, positive_codes: pa.Array) -> pa.Array:
        return apply_in_batches(
            consult_batch, ROW_BATCH_SIZE, complaint, positive_codes
        )

    return make_arrow_udf(consult_udf, _INTERVIEW_TYPE)(complaint, positive_codes)


def get_confirmed_codes(interview_result: Column) -> Column:
    """Return the codes confirmed in an ``interview``, in the order they were asked."""
    return F.transform(
        interview_result.yes_turns,
        lambda turn: F.element_at(interview_result.asked, turn),
    )


def is_replayable(codes: Sequence[str]) -> Column:
    """Check whether a record's initial evidence is one of the binary ``codes`` that an interview can start from."""
    return F.coalesce(
        F.array_contains(string_array(codes), F.col("initial_evidence")), F.lit(False)
    )


def with_coverage(df: DataFrame) -> DataFrame:
    """Add ``missed``, the symmetric difference of ``confirmed`` and ``findings``, and ``hit_rate``."""
    return df.withColumns(
        {
            "missed": symmetric_difference(F.col("findings"), F.col("confirmed")),
            "hit_rate": F.try_divide(F.size("confirmed"), F.size("findings")),
        }
    )


def replay_interviews(
    cases: DataFrame, questionnaire: QuestionIndex, budget: int
) -> DataFrame:
    """Simulate an interview for each case that passes ``is_replayable``, using its findings as the answers.

    The initial evidence is the first question and counts as confirmed. Adds ``asked`` and ``confirmed`` in
    question order, ``confirmed_at`` with the question number of each confirmation, ``missed`` and ``hit_rate``.
    """
    initial_codes = F.array("initial_evidence")
    interview_result = F.col("_interview")
    replayable = cases.filter(is_replayable(questionnaire.codes))
    replayed = replayable.withColumn(
        "_interview", interview(questionnaire, initial_codes, F.col("findings"), budget)
    )
    with_answers = replayed.withColumns(
        {
            "asked": F.concat(initial_codes, interview_result.asked),
            "confirmed": F.concat(initial_codes, get_confirmed_codes(interview_result)),
            "confirmed_at": F.array_prepend(
                F.transform(interview_result.yes_turns, lambda turn: turn + 1), 1
            ),
        }
    )
    return with_coverage(with_answers.drop("_interview"))


def join_logged_interviews(
    interview_log: DataFrame, patients: DataFrame, catalog: EvidenceCatalog
) -> DataFrame:
    """Inner-join logged interviews to patients, deriving ``findings``, ``confirmed``, ``missed`` and ``hit_rate``."""
    joined = interview_log.join(
        patients.select("patient_id", "evidences"), "patient_id"
    )
    return with_coverage(
        joined.select(
            "patient_id",
            "initial_evidence",
            binary_findings("evidences", catalog).alias("findings"),
            binary_findings("binary_evidences", catalog).alias("confirmed"),
        )
    )


def flatten_interview_log(interviews: DataFrame) -> DataFrame:
    """Flatten interviews for CSV export, with the ``questionnaire_log`` columns first."""
    return interviews.select(
        "patient_id",
        "initial_evidence",
        pack_tokens(F.col("confirmed")).alias("binary_evidences"),
        pack_tokens(F.col("findings")).alias("binary_evidences_all"),
        pack_tokens(F.col("missed")).alias("missed_evidences"),
    )


def most_missed(interviews: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Return the ``top_n`` most often missed codes, with the number of false negatives (unconfirmed findings) for each."""
    errors = F.transform(
        "missed",
        lambda code: F.struct(
            code.alias("evidence"), F.array_contains("findings", code).alias("is_true")
        ),
    )
    by_evidence = unnest(interviews, errors).groupBy("evidence")
    totals = by_evidence.agg(
        F.count("*").alias("n_patients"), F.count_if("is_true").alias("n_unconfirmed")
    )
    top_codes = totals.orderBy(F.desc("n_patients"), "evidence").limit(top_n)
    entry = F.struct((-F.col("n_patients")).alias("key"), *totals.columns)
    return unnest(
        top_codes.agg(F.sort_array(F.collect_list(entry)).alias("top")),
        "top",
        number="place",
    ).drop("key")


def sweep_budgets(
    interviews: DataFrame,
    classifiers: Mapping[str, Model],
    scope: Sequence[str],
    budgets: Sequence[int],
    threshold: float,
) -> DataFrame:
    """Compute error and hit rates per model family and budget, from interviews replayed with the largest budget.

    A shorter interview is a prefix of a longer one, and a diagnosis only changes when another code is confirmed.
    Each patient is therefore scored once per distinct number of confirmed codes across the budgets, and each
    range of budgets that share a result is only exploded after aggregation.
    """
    budget_grid = typed_literal(sorted(set(budgets)), "array<int>")
    # Indexed by question number: the number of budgets exhausted before that question.
    n_exhausted = typed_literal(
        [sum(b < turn for b in set(budgets)) for turn in range(max(budgets) + 1)],
        "array<int>",
    )

    def build_budget_spans(starts: Column) -> Column:
        spans = F.transform(
            starts,
            lambda start, index: F.struct(
                (index + 1).alias("n_confirmed"),
                start.alias("start"),
                (
                    F.coalesce(F.get(starts, index + 1), F.size(budget_grid)) - start
                ).alias("length"),
            ),
        )
        return F.filter(spans, lambda span: span["length"] > 0)

    spans = let(
        F.transform("confirmed_at", lambda turn: F.get(n_exhausted, turn)),
        build_budget_spans,
    )
    cases = unnest(
        interviews,
        spans,
        "pathology",
        "age",
        "sex",
        "confirmed",
        F.size("findings").alias("n_true"),
    )
    truncated_cases = cases.withColumn(
        "findings", F.slice("confirmed", 1, F.col("n_confirmed"))
    )
    verdicts = with_verdict(
        score_families(truncated_cases, classifiers), scope, threshold
    )
    counts = verdicts.groupBy(
        "model_name", "start", "length", "is_matched", "n_confirmed", "n_true"
    ).count()

    n_patients = F.col("count")
    is_unmatched = ~F.col("is_matched")
    hit_rate = F.try_divide("n_confirmed", "n_true")

    def count_patients(predicate: Column) -> Column:
        return F.sum(F.when(predicate, n_patients).otherwise(0))

    def mean_hit_rate(predicate: Column) -> Column:
        # Decimal sums don't depend on how patients are grouped, so all model families get the same mean.
        weighted = hit_rate.cast("decimal(22, 17)") * n_patients.cast("decimal(15, 0)")
        return F.try_divide(
            F.sum(F.when(predicate, weighted)).cast("double"),
            count_patients(predicate & hit_rate.isNotNull()),
        )

    exploded = counts.withColumn(
        "budget", F.explode(F.slice(budget_grid, F.col("start") + 1, F.col("length")))
    )
    return exploded.groupBy("model_name", "budget").agg(
        count_patients(~is_unmatched).alias("n_matched"),
        count_patients(is_unmatched).alias("n_unmatched"),
        (count_patients(is_unmatched) / F.sum(n_patients)).alias("error_rate"),
        mean_hit_rate(F.lit(True)).alias("mean_hit_rate"),
        mean_hit_rate(is_unmatched).alias("mean_hit_rate_misdiagnosed"),
    )


def get_latest_answers(answers: DataFrame, catalog: EvidenceCatalog) -> DataFrame:
    """Return the latest answer, as ``is_yes``, for each consultation and binary code.

    Including the code in the grouping key lets partial aggregation reduce even an unbounded visit to one row per code.
    """
    binary_answers = answers.filter(F.col("evidence").isin(catalog.binary_codes))
    latest_answer = F.max(
        F.struct(
            "answered_at", "answer_id", F.col("answer").eqNullSafe("y").alias("is_yes")
        )
    )
    deduplicated = binary_answers.groupBy("consultation_id", "evidence").agg(
        latest_answer.alias("last")
    )
    return deduplicated.select("consultation_id", "evidence", "last.is_yes")


def aggregate_answers(latest_answers: DataFrame) -> DataFrame:
    """Aggregate ``get_latest_answers`` output to one row per consultation, with sorted ``asked`` and ``confirmed``."""
    return latest_answers.groupBy("consultation_id").agg(
        F.sort_array(F.collect_list("evidence")).alias("asked"),
        F.sort_array(F.collect_list(F.when(F.col("is_yes"), F.col("evidence")))).alias(
            "confirmed"
        ),
    )
