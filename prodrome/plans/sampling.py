"""Deterministic sampling jobs. A given seed selects the same patients regardless of row order or file layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodrome.defaults import (
    EVALUATION_SEED,
    EVALUATION_SIZE,
    EXPLANATION_SEED,
    EXPLANATION_SIZE,
    TRAIN,
    TRAINING_SEED,
    VALIDATE,
)
from prodrome.operators import sampling
from prodrome.operators.relational import unnest
from prodrome.sources.dataset import Dataset, Source
from prodrome.sources.store import VersionedStore
from prodrome.sources.tables import SAMPLE


def balanced_undersample(
    spark: SparkSession, source: Source, *, seed: int = TRAINING_SEED
) -> DataFrame:
    """Build a balanced training set for each in-scope disease by undersampling the majority class."""
    data = Dataset(spark, source)
    train_df = data.patients(TRAIN)
    memberships = sampling.assign_balanced_sets(
        train_df, sampling.count_classes(train_df, data.scope), seed
    )
    return unnest(train_df, memberships, "patient_id").select(
        "disease", "patient_id", "label"
    )


def sample_patients_exact(
    spark: SparkSession,
    source: Source,
    *,
    evaluation_size: int = EVALUATION_SIZE,
    evaluation_seed: int = EVALUATION_SEED,
    explanation_size: int = EXPLANATION_SIZE,
    explanation_seed: int = EXPLANATION_SEED,
) -> DataFrame:
    """Sample validation patients for evaluation and for explanation, and count each patient's saved predictions."""
    data = Dataset(spark, source)
    validation_df = data.patients(VALIDATE).select("patient_id", "pathology")

    def draw_sample(name: str, size: int, seed: int) -> DataFrame:
        return sampling.sample_exact(validation_df, size, seed).withColumn(
            "sample_name", F.lit(name)
        )

    samples_df = draw_sample(
        "evaluation", evaluation_size, evaluation_seed
    ).unionByName(draw_sample("explanation", explanation_size, explanation_seed))
    score_counts_df = (
        data.table("saved_scores")
        .groupBy("patient_id")
        .agg(F.count("*").alias("n_saved_rows"))
    )
    joined_df = samples_df.join(score_counts_df, "patient_id", "left").fillna(
        0, "n_saved_rows"
    )
    return joined_df.select("sample_name", "patient_id", "pathology", "n_saved_rows")


def sample_patient_records(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    split: str = VALIDATE,
    size: int = EXPLANATION_SIZE,
    seed: int = EXPLANATION_SEED,
) -> DataFrame:
    """Draw an exact-size sample from one split and store only those records.

    Pass the result to another job as its ``sampled_patients`` table to evaluate or explain only the sample
    while still training on all training patients.
    """
    sample_df = sampling.sample_exact(
        Dataset(spark, source).patients(split), size, seed
    )
    return VersionedStore(spark, output_dir).publish(SAMPLE, sample_df)


def sample_patients_fraction(
    spark: SparkSession, source: Source, *, fraction: float = 0.01, seed: int = 1
) -> DataFrame:
    """Sample each validation patient with probability ``fraction``, for quick evaluations."""
    sample_df = sampling.sample_fraction(
        Dataset(spark, source).patients(VALIDATE), fraction, seed
    )
    return sample_df.select("patient_id", "age", "sex", "pathology", "evidences")
