"""Match complaint text to questions using word associations learned from visits.

A complaint word is *associated* with a question word to the extent that patients who use it confirm questions containing
that word more often than the baseline. For example, "locked" becomes associated with "stiffness" in every question about
stiffness, even those never confirmed, while a filler word like "around" soon loses all associations, even with itself.

A clause scores a question by the question words it matches, weighted by inverse document frequency (IDF). A complaint
takes the maximum score over its clauses, so that a symptom in one clause isn't paired with a body part in another.

The matcher is a table of weighted postings. It grows with the vocabulary, so it is trained and queried with joins and is
never collected to the driver. Weights are fixed-point integers (millionths), so their sums are order-independent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prodrome.functions.basics import typed_literal
from prodrome.operators.encoders import tokenize_text
from prodrome.operators.relational import (
    count_elements,
    lookup_join,
    union_by_name,
    rank_within_groups,
)
from prodrome.operators.search import MAX_QUESTIONS
from prodrome.runtime import Materializer, collect_bounded

MIN_VISITS = 2

# Sentinel word added to every complaint. Its postings are a prior, scaled by this weight, favouring often-confirmed questions.
_ALWAYS, _PRIOR_WEIGHT = "", 0.5
_FIXED_POINT_SCALE = 1_000_000
# Number of standard errors subtracted from an observed rate (the z-score of its lower confidence bound).
_UNCERTAINTY_PENALTY = 3.0
_CLAUSE_END_PATTERN = r"[,.;:!?]"


def learn_postings(
    visits: DataFrame,
    questions: DataFrame,
    materializer: Materializer,
    min_visits: int = MIN_VISITS,
) -> DataFrame:
    """Learn the postings table: a complaint ``word``, its associated ``question_word``, an ``evidence`` and a ``weight``.

    ``visits`` has a ``text`` and the distinct ``confirmed`` codes; ``questions`` has the evidence and text of every
    code. Two different words must co-occur in at least ``min_visits`` visits to be associated. A word is associated
    with itself by default, unless the visits contradict it.
    """
    tokenized = questions.select(
        "evidence", _extract_distinct_words("text").alias("words")
    )
    words_by_code = dict(
        map(
            dict.values,
            collect_bounded(
                tokenized, MAX_QUESTIONS, "the list of questions"
            ).to_pylist(),
        )
    )
    idf = F.log(
        (len(words_by_code) + 1)
        / F.count("*").over(Window.partitionBy("question_word"))
    )
    question_words = tokenized.select(
        "evidence", F.explode("words").alias("question_word")
    ).withColumn("rarity", idf)

    strengths = _compute_association_strengths(
        materializer(_count_cooccurrences(visits, words_by_code)),
        question_words,
        min_visits,
    )
    associations = strengths.join(F.broadcast(question_words), "question_word")
    confirmation_counts = (
        visits.select(F.explode("confirmed").alias("evidence"))
        .groupBy("evidence")
        .count()
    )
    priors = (
        tokenized.join(confirmation_counts, "evidence", "left")
        .fillna(0)
        .withColumn("word", F.lit(_ALWAYS))
    )
    weighted_sources = [
        (associations, F.col("strength") * F.col("rarity")),
        (priors, _PRIOR_WEIGHT * F.log1p("count")),
    ]
    postings = union_by_name(
        df.withColumn("weight", F.round(_FIXED_POINT_SCALE * weight).cast("bigint"))
        for df, weight in weighted_sources
    )
    return postings.select("word", "question_word", "evidence", "weight")


def rank_questions(
    complaints: DataFrame, postings: DataFrame, key_col: str, top_n: int
) -> DataFrame:
    """Return the ``top_n`` questions for each ``text`` as ``key_col``, place, evidence and score.

    Only questions that match a word are scored, plus the ``top_n`` with the highest priors, which pad short result
    lists. Ties are broken by ascending code.
    """
    priors = postings.filter(F.col("word") == _ALWAYS)
    fallbacks = (
        priors.orderBy(F.desc("weight"), "evidence")
        .limit(top_n)
        .withColumn("weight", F.lit(0))
    )
    distinct_clauses = F.array_distinct(F.split("text", _CLAUSE_END_PATTERN))
    clauses = complaints.select(
        key_col, F.posexplode(distinct_clauses).alias("clause", "text")
    )
    words = clauses.select(
        key_col,
        "clause",
        F.explode(F.array_append(_extract_distinct_words("text"), _ALWAYS)).alias(
            "word"
        ),
    )
    # Common words like "my" and "the" skew the join key, so use a size-checked broadcast or a salted join.
    matches = lookup_join(
        words,
        postings.filter(F.col("word") != _ALWAYS).union(fallbacks),
        "word",
        key_col,
        "inner",
    )

    scored = matches.repartition(key_col)
    for extra_keys, agg_func in (
        (["clause", "question_word"], F.max),
        (["clause"], F.sum),
        ([], F.max),
    ):
        scored = scored.groupBy(key_col, "evidence", *extra_keys).agg(
            agg_func("weight").alias("weight")
        )
    scored = scored.join(
        F.broadcast(priors.select("evidence", F.col("weight").alias("usual"))),
        "evidence",
    )
    scored = scored.withColumn(
        "score", (F.col("weight") + F.col("usual")) / _FIXED_POINT_SCALE
    )
    return rank_within_groups(
        scored, [key_col], [F.desc("score"), "evidence"], top_n
    ).select(key_col, "place", "evidence", "score")


def _extract_distinct_words(text_col: str) -> Column:
    return F.array_distinct(tokenize_text(text_col))


def _count_cooccurrences(
    visits: DataFrame, words_by_code: dict[str, list[str]]
) -> DataFrame:
    """Count the visits containing each word, and how many of those confirmed a question with each ``question_word``."""
    words_lookup = typed_literal(words_by_code, "map<string, array<string>>")
    confirmed_words = F.array_distinct(
        F.flatten(F.transform("confirmed", lambda code: words_lookup[code]))
    )
    visit_words = visits.select("text", confirmed_words.alias("confirmed"))
    visit_words = visit_words.select(
        F.explode(F.array_append(_extract_distinct_words("text"), _ALWAYS)).alias(
            "word"
        ),
        "confirmed",
    )
    counts = count_elements(visit_words, "word", F.col("confirmed"), "question_word")
    return counts.withColumn(
        "n_visits", F.max("n_with").over(Window.partitionBy("word"))
    )


def _compute_association_strengths(
    counts: DataFrame, question_words: DataFrame, min_visits: int
) -> DataFrame:
    """Compute how much each word raises a question word's confirmation rate, from 0 (baseline) to 1 (certainty)."""
    successes = F.col("n_with")
    trials = F.col("n_visits")
    # Pairs of different words use the Wilson lower bound; a word paired with itself is smoothed optimistically.
    margin = _UNCERTAINTY_PENALTY * F.sqrt(
        successes * (1 - successes / trials) + _UNCERTAINTY_PENALTY**2 / 4
    )
    cross_pairs = counts.filter(
        (F.col("word") != _ALWAYS)
        & (F.col("word") != F.col("question_word"))
        & (successes >= min_visits)
    )
    word_totals = counts.filter(F.col("question_word").isNull()).select(
        "word", "n_visits"
    )
    self_pairs = question_words.select(
        F.col("question_word").alias("word"), "question_word"
    ).distinct()
    self_pairs = (
        self_pairs.join(word_totals, "word", "left")
        .join(counts.drop("n_visits"), ["word", "question_word"], "left")
        .fillna(0)
    )
    adjustments = [
        (cross_pairs, _UNCERTAINTY_PENALTY**2 / 2 - margin),
        (self_pairs, _UNCERTAINTY_PENALTY**2),
    ]
    rates = union_by_name(
        df.withColumn(
            "rate", (successes + adjustment) / (trials + _UNCERTAINTY_PENALTY**2)
        )
        for df, adjustment in adjustments
    )

    baselines = counts.filter(F.col("word") == _ALWAYS).select(
        "question_word", (successes / (trials + 1)).alias("usual")
    )
    with_baseline = rates.join(F.broadcast(baselines), "question_word", "left").fillna(
        0
    )
    return with_baseline.filter("rate > usual").selectExpr(
        "word", "question_word", "(rate - usual) / (1 - usual) AS strength"
    )
