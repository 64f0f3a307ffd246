"""Streaming jobs over answers and predictions: consultation state, daily counts and error shifts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prodrome.defaults import (
    FULL_RUN,
    POSITIVE_THRESHOLD,
    QUESTION_BUDGET,
    QUESTIONNAIRE_RUN,
)
from prodrome.functions.basics import null_safe_isin, utc_date
from prodrome.operators import interviews
from prodrome.operators.errors import shift
from prodrome.operators.scoring import with_verdict
from prodrome.plans.steps import fit_questionnaire
from prodrome.sources.dataset import Dataset, Source
from prodrome.sources.store import VersionedStore
from prodrome.streaming.answers import track_updated_visits
from prodrome.streaming.batch_log import BatchLog, sum_by_key, upsert
from prodrome.streaming.runner import FILES_PER_BATCH, StreamRunner


def _with_batch_time(stream_df: DataFrame) -> DataFrame:
    """Add a ``batch_time`` column. Spark records it in the offset log, so a replayed micro-batch gets the same value.

    Stored in aggregation state, it distinguishes a key's existing values from those added by the current batch.
    """
    return stream_df.withColumn("batch_time", F.current_timestamp())


def stream_consultation_state(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    budget: int = QUESTION_BUDGET,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Track each active consultation from its answers and precompute its next adaptive question.

    The state holds the latest answer per consultation and evidence code, so it stays small for long-running visits.
    Each batch upserts the rows of its updated visits from that state, without looking them up in the stored table.
    """
    dataset = Dataset(spark, source)
    store = VersionedStore(spark, output_dir)
    key = "consultation_id"
    questionnaire = fit_questionnaire(dataset)
    schema = f"{key} bigint, asked array<string>, confirmed array<string>, next_evidence string"
    table = BatchLog(store, "consultation_state", schema, upsert(key))
    asked = F.col("asked")
    confirmed = F.col("confirmed")

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        top_suggestion = F.get(
            interviews.suggest_questions(questionnaire, confirmed, asked, count=1), 0
        )
        next_evidence = F.when(
            (F.size(confirmed) > 0) & (F.size(asked) < budget), top_suggestion.evidence
        )
        table.write(
            interviews.aggregate_answers(batch_df).withColumn(
                "next_evidence", next_evidence
            ),
            batch_id,
        )

    latest_answers_df = track_updated_visits(
        dataset.stream("consultation_answers", files_per_batch), dataset.evidences
    )
    StreamRunner(store, "consultation_state", poll_seconds).for_each_batch(
        latest_answers_df, "update", upsert_batch
    )
    return table.read().select(
        key, F.size(asked).alias("n_asked"), confirmed, "next_evidence"
    )


def stream_daily_answer_counts(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    late_after_seconds: int = 3600,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Count total, positive, malformed and late answers per question and UTC day.

    Each answer is counted once, in the first batch that contains it, under its event date (``answered_at``).
    """
    dataset = Dataset(spark, source)
    store = VersionedStore(spark, output_dir)
    keys = ["answer_date", "evidence"]
    schema = "answer_date date, evidence string, n_answers bigint, n_yes bigint, n_malformed bigint, n_late bigint"
    table = BatchLog(store, "daily_answer_counts", schema, sum_by_key(*keys))
    delay_micros = F.unix_micros("received_at") - F.unix_micros("answered_at")
    flags = {
        "n_yes": F.col("answer").eqNullSafe("y"),
        "n_malformed": ~null_safe_isin(F.col("answer"), ["y", "n"]),
        "n_late": delay_micros > late_after_seconds * 1_000_000,
    }

    def increment_counts(batch_df: DataFrame, batch_id: int) -> None:
        grouped = batch_df.filter("is_new").groupBy(*keys)
        table.write(
            grouped.agg(
                F.count("*").alias("n_answers"),
                *(F.count_if(c).alias(c) for c in flags),
            ),
            batch_id,
        )

    answers_df = dataset.stream("consultation_answers", files_per_batch)
    flagged_df = _with_batch_time(answers_df).withColumns(
        {"answer_date": utc_date(F.col("answered_at")), **flags}
    )
    # Unlike dropDuplicates, an aggregation combines duplicate answers map-side, before the shuffle.
    is_new = (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    deduped_df = flagged_df.groupBy("answer_id", *keys, *flags).agg(is_new)
    StreamRunner(store, "daily_answer_counts", poll_seconds).for_each_batch(
        deduped_df, "update", increment_counts
    )
    return table.read()


def _aggregate_run_result(run_name: str) -> Column:
    """Aggregate a run's result into a struct of ``is_right`` and ``arrived``, both null until its row arrives."""
    fields = {"is_right": F.col("is_matched"), "arrived": F.col("batch_time")}
    matches_run = F.col("run_name") == run_name
    return F.struct(
        *(
            F.min(F.when(matches_run, value)).alias(name)
            for name, value in fields.items()
        )
    )


def stream_error_shift(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    threshold: float = POSITIVE_THRESHOLD,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Pair full and questionnaire predictions as they arrive, and count the diagnoses that improve or degrade.

    An updated pair decrements the count of its previous category and increments that of its new one, so a batch
    never has to read other patients.
    """
    dataset = Dataset(spark, source)
    store = VersionedStore(spark, output_dir)
    schema = "model_name string, shift string, n_patients bigint"
    table = BatchLog(
        store, "error_shift_counts", schema, sum_by_key("model_name", "shift")
    )
    runs = (FULL_RUN, QUESTIONNAIRE_RUN)

    def write_deltas(batch_df: DataFrame, batch_id: int) -> None:
        results = [F.col(run) for run in runs]
        old_shift = shift(
            *(
                F.when(result.arrived != F.col("batch_time"), result.is_right)
                for result in results
            )
        )
        new_shift = shift(*(result.is_right for result in results))
        deltas = F.stack(F.lit(2), old_shift, F.lit(-1), new_shift, F.lit(1)).alias(
            "shift", "step"
        )
        grouped = (
            batch_df.select("model_name", deltas)
            .dropna()
            .groupBy("model_name", "shift")
        )
        table.write(grouped.agg(F.sum("step").alias("n_patients")), batch_id)

    scores_df = dataset.stream("saved_scores", files_per_batch).filter(
        F.col("run_name").isin(*runs)
    )
    verdicts_df = with_verdict(_with_batch_time(scores_df), dataset.scope, threshold)
    pairs_df = verdicts_df.groupBy("patient_id", "model_name").agg(
        *(_aggregate_run_result(run).alias(run) for run in runs)
    )
    StreamRunner(store, "error_shift_counts", poll_seconds).for_each_batch(
        _with_batch_time(pairs_df), "update", write_deltas
    )
    return table.read().filter(F.col("n_patients") > 0)
