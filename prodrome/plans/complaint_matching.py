"""Match complaints to questions, learning visitors' vocabulary and synonyms from the evidences they confirmed.

``cutoff`` is an ISO 8601 timestamp, in UTC unless it specifies a time zone. Visits that started before it are used
for training, and the rest for matching. Visits without a complaint are excluded from both.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prodrome.defaults import MATCHER_CUTOFF_DATE, QUESTION_BUDGET
from prodrome.functions.basics import filter_isin
from prodrome.operators import matcher
from prodrome.plans.search import nonblank_texts, plain_text
from prodrome.runtime import scratch_tables
from prodrome.sources.dataset import Dataset, Source
from prodrome.sources.store import VersionedStore, as_json

MATCHER_NAME = "complaint_matcher"


def _is_before(cutoff: str) -> Column:
    cutoff_time = datetime.fromisoformat(cutoff)
    return F.col("started_at") < F.lit(
        cutoff_time.replace(tzinfo=cutoff_time.tzinfo or timezone.utc)
    )


def fit_complaint_matcher(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    cutoff: str = MATCHER_CUTOFF_DATE,
    min_visits: int = matcher.MIN_VISITS,
) -> DataFrame:
    """Learn weights linking words and word pairs to questions, and publish them as a new version."""
    dataset = Dataset(spark, source)
    train_df = nonblank_texts(
        dataset.visits().filter(_is_before(cutoff)), "yes_evidences", "complaint"
    )
    confirmed = F.coalesce(
        F.array_distinct(filter_isin("yes_evidences", dataset.evidences.binary_codes)),
        F.array(),
    )
    questions_df = dataset.questions().select("evidence", plain_text("question_en"))
    with scratch_tables(spark) as materialize:
        postings_df = matcher.learn_postings(
            train_df.withColumn("confirmed", confirmed),
            questions_df,
            materialize,
            min_visits,
        )
        return VersionedStore(spark, output_dir).publish(
            MATCHER_NAME, postings_df, cutoff=cutoff, min_visits=min_visits
        )


def match_complaints(
    spark: SparkSession,
    source: Source,
    *,
    matcher_dir: str,
    cutoff: str | None = None,
    top: int = QUESTION_BUDGET,
) -> DataFrame:
    """Rank questions for each full complaint with a stored matcher, skipping visits before ``cutoff`` if given.

    Reads only the ``consultations`` input, and does not train or write anything.
    """
    visits_df = Dataset(spark, source).visits()
    complaints_df = nonblank_texts(
        visits_df.filter(~_is_before(cutoff)) if cutoff else visits_df,
        "consultation_id",
        "complaint",
    )
    return matcher.rank_questions(
        complaints_df,
        VersionedStore(spark, matcher_dir).read(MATCHER_NAME),
        "consultation_id",
        top,
    )


def train_complaint_matcher(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    cutoff: str = MATCHER_CUTOFF_DATE,
    min_visits: int = matcher.MIN_VISITS,
    top: int = QUESTION_BUDGET,
) -> DataFrame:
    """Train and store a matcher on visits before ``cutoff``, then load it to rank questions for the held-out visits.

    ``first_question_hits`` reports the top-1 hit rate (how often the visitor would confirm the first question), both
    over all held-out visits and over those with at least one confirmed evidence.
    """
    store = VersionedStore(spark, output_dir)
    fit_complaint_matcher(
        spark, source, store.root, cutoff=cutoff, min_visits=min_visits
    )
    ranked_df = store.publish(
        "matches",
        match_complaints(spark, source, matcher_dir=store.root, cutoff=cutoff, top=top),
    )

    top_matches_df = ranked_df.filter(F.col("place") == 1).join(
        Dataset(spark, source).table("consultations"), "consultation_id"
    )
    hits_df = top_matches_df.agg(
        F.count("*").alias("n_consultations"),
        F.count_if(F.size("yes_evidences") > 0).alias("n_with_evidences"),
        F.count_if(F.array_contains("yes_evidences", F.col("evidence"))).alias(
            "n_confirmed"
        ),
    )
    denominators = {
        "share_confirmed": "n_consultations",
        "share_of_those_with_evidences": "n_with_evidences",
    }
    report_df = hits_df.withColumns(
        {
            name: F.try_divide("n_confirmed", total_col)
            for name, total_col in denominators.items()
        }
    )
    store.write("first_question_hits", as_json(report_df))
    return ranked_df
