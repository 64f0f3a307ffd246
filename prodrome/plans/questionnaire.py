"""Jobs that train the adaptive questionnaire, replay it on known patients and evaluate its logs.

Each binary evidence is represented by a vector of its rates per condition. The next question is always the
unasked one with the smallest cosine distance to the mean vector of the evidences confirmed so far.

Interview jobs scan the training patients to compute those rates, unless they are given the ``evidence_rates``
table maintained by ``build_evidence_rates``, ``refresh_evidence_rates`` or ``stream_evidence_rates``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodrome.defaults import (
    POSITIVE_THRESHOLD,
    QUESTION_BUDGET,
    SWEEP_BUDGETS,
    TOP_N,
    TRAIN,
    VALIDATE,
)
from prodrome.functions.basics import evaluate_once
from prodrome.functions.evidences import binary_findings
from prodrome.models.questions import QuestionIndex
from prodrome.operators import ingest, interviews, rates
from prodrome.operators.relational import unnest, with_question
from prodrome.plans.steps import (
    load_classifier_cases,
    load_known_interviews,
    fit_questionnaire,
    compute_training_rates,
)
from prodrome.runtime import scratch_tables, spread
from prodrome.sources.dataset import Dataset, Source
from prodrome.sources.stages import Stages
from prodrome.sources.store import OutputSpec, VersionedStore, as_csv, as_json
from prodrome.sources.tables import RATES

_MERGED_LINES = "merged_lines"


def replay_validation_patients(
    data: Dataset, questionnaire: QuestionIndex, budget: int
) -> DataFrame:
    """Replay the questionnaire on the validation patients and return their interviews."""
    return interviews.replay_interviews(
        load_classifier_cases(data, keep=["initial_evidence"]), questionnaire, budget
    )


def build_interview_reports(
    data: Dataset, replayed_df: DataFrame
) -> dict[str, OutputSpec]:
    """Build the output specs for the interview log, the most missed evidences and the skipped patients."""
    skipped_df = data.patients(VALIDATE).filter(
        ~interviews.is_replayable(data.evidences.binary_codes)
    )
    return {
        "interview_log": as_csv(interviews.flatten_interview_log(replayed_df)),
        "most_missed": as_json(
            with_question(
                interviews.most_missed(replayed_df), data.evidences, "evidence"
            )
        ),
        "set_aside_patients": as_csv(
            skipped_df.select("patient_id", "initial_evidence")
        ),
    }


def build_evidence_rates(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Train the questionnaire by computing and storing the rate of each binary evidence per condition."""
    vectors_df = rates.rate_vectors(compute_training_rates(Dataset(spark, source)))
    return rates.explode_rate_vectors(
        VersionedStore(spark, output_dir).publish(RATES, vectors_df)
    )


def refresh_evidence_rates(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Incrementally merge new training files into the stored rates, and return each rate before and after.

    "Before" is the last full build, which is created if ``output_dir`` has none. Each refresh writes a manifest
    of the lines it merges. The new rates reference all manifests and are written last, so each line is counted
    exactly once, even if a run is interrupted or a file arrives in several parts.
    """
    data = Dataset(spark, source)
    store = VersionedStore(spark, output_dir)
    line_keys = ["file_name", "line_no"]
    current = store.find(RATES) or store.write(
        RATES, rates.rate_vectors(compute_training_rates(data))
    )
    base_version = current.metadata.get("built", current.number)
    manifest_versions = current.metadata.get(_MERGED_LINES, [])

    with scratch_tables(spark) as materialize_temp:
        lines_df = ingest.filter_by_split(data.table("patient_lines"), TRAIN)
        unmerged_df = lines_df.select(*ingest.LINE_COLUMNS).distinct()
        if manifest_versions:
            unmerged_df = unmerged_df.join(
                store.read_parts(_MERGED_LINES, manifest_versions),
                line_keys,
                "left_anti",
            )
        validated_df = ingest.validate_lines(
            unmerged_df, materialize_temp(ingest.parse_file_headers(lines_df))
        )
        records_df = materialize_temp(
            ingest.accepted(validated_df).select(*line_keys, "pathology", "evidences")
        )
        manifest = store.write(_MERGED_LINES, records_df.select(line_keys))
        counts_df = rates.merge_counts(
            rates.rates_to_counts(rates.explode_rate_vectors(store.load(current))),
            rates.count_evidences(records_df, data.evidences, data.conditions),
        )
        vectors_df = rates.rate_vectors(rates.evidence_rates(counts_df, data.evidences))
        after_df = rates.explode_rate_vectors(
            store.publish(
                RATES,
                vectors_df,
                built=base_version,
                merged_lines=[*manifest_versions, manifest.number],
            )
        )

    join_keys = ["evidence", "pathology"]
    before_df = rates.explode_rate_vectors(store.read(RATES, base_version)).select(
        *join_keys,
        F.col("n_patients").alias("n_before"),
        F.col("rate").alias("rate_before"),
    )
    n_new = (F.col("n_patients") - F.coalesce("n_before", F.lit(0))).alias("n_new")
    return after_df.join(before_df, join_keys, "left").select(
        *join_keys, "n_patients", n_new, "n_with", "rate_before", "rate"
    )


def evidence_neighbours(spark: SparkSession, source: Source) -> DataFrame:
    """For each binary evidence, rank all others by the cosine distance between their rate vectors."""
    data = Dataset(spark, source)
    questionnaire = fit_questionnaire(data)
    query_codes = F.array("code")
    neighbours = interviews.suggest_questions(
        questionnaire, query_codes, query_codes, len(questionnaire.codes)
    )
    ranked_df = unnest(
        data.questions().select(F.col("evidence").alias("code")),
        neighbours,
        "code",
        number="place",
    )
    return ranked_df.select(
        F.col("code").alias("evidence"),
        F.col("evidence").alias("neighbour"),
        "place",
        "distance",
    )


def replay_questionnaire(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    budget: int = QUESTION_BUDGET,
) -> DataFrame:
    """Replay the interview of every validation patient, and log the confirmed and missed evidences.

    An interview starts from the patient's initial evidence. Patients whose initial evidence is not a binary code
    are skipped.
    """
    data = Dataset(spark, source)
    store = VersionedStore(spark, output_dir)
    replayed_df = store.publish(
        "interviews", replay_validation_patients(data, fit_questionnaire(data), budget)
    )
    store.write_all(build_interview_reports(data, replayed_df))
    return replayed_df.select("patient_id", "asked", "confirmed", "missed", "hit_rate")


def question_budget_sweep(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    budgets: Sequence[int] = SWEEP_BUDGETS,
    threshold: float = POSITIVE_THRESHOLD,
    refresh: bool = False,
) -> DataFrame:
    """Compute misdiagnosis and hit rates per question budget and model family, to help choose a budget.

    Interviews are replayed once, with the largest budget, and stored. A rerun (for example with different
    models) reuses them unless ``refresh`` is set.
    """
    data = Dataset(spark, source)
    store = VersionedStore(spark, output_dir)
    max_budget = max(budgets)
    replayed_df = Stages(
        store, refresh, source=data.origin("patients"), budget=max_budget
    ).table(
        "sweep_interviews",
        lambda: replay_validation_patients(
            data, fit_questionnaire(data), max_budget
        ).drop("asked", "missed", "hit_rate"),
    )
    sweep_df = interviews.sweep_budgets(
        spread(replayed_df, "patient_id"),
        data.classifiers(),
        data.scope,
        budgets,
        threshold,
    )
    metrics_df = store.publish("budget_sweep", sweep_df)
    store.write(
        "budget_metrics",
        as_json(metrics_df.sortWithinPartitions("model_name", "budget"), "model_name"),
    )
    return metrics_df


def questionnaire_hit_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Return the hit rate and missed evidences of each logged interview, based on the patient's full record."""
    count_cols = F.size("findings").alias("n_true"), F.size("confirmed").alias(
        "n_confirmed"
    )
    return load_known_interviews(Dataset(spark, source)).select(
        "patient_id", *count_cols, "hit_rate", "missed"
    )


def top_missed_evidences(
    spark: SparkSession, source: Source, *, top: int = TOP_N
) -> DataFrame:
    """Find the evidences that logged interviews most often miss or incorrectly confirm."""
    data = Dataset(spark, source)
    top_missed_df = with_question(
        interviews.most_missed(load_known_interviews(data), top),
        data.evidences,
        "evidence",
    )
    return top_missed_df.select(
        "place", "evidence", "question", "n_patients", "n_unconfirmed"
    )


def _load_confirmed_evidences(data: Dataset) -> DataFrame:
    """Load the confirmed evidence codes of each logged interview, dropping interviews that have none."""
    confirmed = evaluate_once(
        binary_findings("binary_evidences", data.evidences)
    ).alias("confirmed")
    return (
        data.spread("questionnaire_log")
        .select("patient_id", confirmed)
        .filter(F.size("confirmed") > 0)
    )


def next_questions(spark: SparkSession, source: Source) -> DataFrame:
    """Recommend the next question for every logged interview from the evidences confirmed so far."""
    data = Dataset(spark, source)
    confirmed = F.col("confirmed")
    suggestions = interviews.suggest_questions(
        fit_questionnaire(data), confirmed, confirmed, count=1
    )
    suggestions_df = with_question(
        unnest(_load_confirmed_evidences(data), suggestions, "patient_id"),
        data.evidences,
        "evidence",
    )
    return suggestions_df.select(
        "patient_id", F.col("evidence").alias("next_evidence"), "question", "distance"
    )


def question_chains(
    spark: SparkSession, source: Source, *, budget: int = QUESTION_BUDGET
) -> DataFrame:
    """Simulate the follow-up questions for each logged interview, assuming every further answer is yes."""
    data = Dataset(spark, source)
    always_yes = F.lit(None).cast("array<string>")
    chain = interviews.interview(
        fit_questionnaire(data), F.col("confirmed"), always_yes, budget
    )
    offset = F.size("confirmed").alias("start")
    follow_ups = F.arrays_zip(chain.asked.alias("evidence"))
    turns_df = unnest(
        _load_confirmed_evidences(data), follow_ups, "patient_id", offset, number="turn"
    )
    return turns_df.select(
        "patient_id", (F.col("start") + F.col("turn")).alias("question_no"), "evidence"
    )
