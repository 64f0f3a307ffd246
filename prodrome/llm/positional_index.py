"""A distributed positional inverted index with phrase and proximity search, using only DataFrame operations.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Joins on terms are always
broadcast or salted, and other joins are keyed on document positions, so neither a frequent word nor a long document
is concentrated in a single task.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prodrome.llm.corpus import (
    select_keyed_texts,
    prefilter_rows,
    text_or_empty,
    with_prefilter_flag,
)
from prodrome.operators.relational import lookup_join
from prodrome.runtime import Materializer

_WORD_PATTERN = r"[a-z0-9\x{80}-\x{10FFFF}]++"


def split_words(text: Column | str) -> Column:
    """Split a text into words, returning an empty array for null."""
    lowered = F.translate(
        text_or_empty(text), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowered, F.lit(_WORD_PATTERN), 0)


def build_index(docs: DataFrame, terms: DataFrame | None = None) -> DataFrame:
    """Build the postings table, with columns ``id``, ``version``, ``n_words``, ``position`` and ``term``.

    If ``terms`` lists every ``term`` that will be queried, most other postings are filtered out. Every row of ``docs``
    keeps its posting at position 0 (with a null term if it has no words), so the index also lists all documents.
    """
    tokenized = (
        select_keyed_texts(docs)
        .select("key.*", split_words("text").alias("words"))
        .withColumn("n_words", F.size("words"))
    )
    exploded = tokenized.select(
        "id",
        "version",
        "n_words",
        F.posexplode_outer("words").alias("position", "term"),
    )
    postings = exploded.fillna(0, ["position"])
    if terms is None:
        return postings
    return (
        with_prefilter_flag(postings, terms, "term")
        .filter(F.col("may_match") | (F.col("position") == 0))
        .drop("may_match")
    )


def indexed_documents(index: DataFrame) -> DataFrame:
    """Return ``id``, ``version`` and ``n_words`` for each row of the indexed corpus."""
    return index.filter(F.col("position") == 0).select("id", "version", "n_words")


def find_phrases(
    index: DataFrame, phrases: DataFrame, persist: Materializer, slop: int = 0
) -> DataFrame:
    """Find all occurrences of each phrase's ``words``, as ``phrase_id``, ``id``, ``version``, ``start`` and ``size``.

    Each posting of a phrase's rarest term, minus the term's offset in the phrase, gives a candidate start. Candidates are
    intersected with the offset-adjusted postings of the second-rarest term, and the few that remain are verified against
    all terms. With ``slop``, any term but the rarest may be up to that many positions from its expected position.
    ``persist`` materializes intermediate tables, which the result depends on.
    """
    terms = persist(_rank_terms_by_rarity(index, phrases, persist))
    match_cols = ["phrase_id", "id", "version", "start", "size"]
    two_rarest = terms.filter(F.col("rarity") <= 2)
    postings = lookup_join(
        prefilter_rows(index, two_rarest, "term"),
        two_rarest,
        "term",
        F.struct("id", "position"),
        "inner",
    )
    starts = _expand_slop_offsets(postings, slop).withColumn(
        "start", F.col("position") - F.col("offset") - F.col("shift")
    )
    in_both = (F.min("rarity") == 1) & (F.max("rarity") == F.least("size", F.lit(2)))
    candidates = persist(
        starts.groupBy(match_cols)
        .agg(in_both.alias("in_both"))
        .filter("in_both")
        .select(match_cols[:-1])
    )

    expected = _expand_slop_offsets(
        lookup_join(candidates, terms, "phrase_id", F.struct("id", "start"), "inner"),
        slop,
    )
    expected = expected.withColumn(
        "position", F.col("start") + F.col("offset") + F.col("shift")
    )
    candidate_postings = prefilter_rows(index, candidates, "id", "version")
    matched = expected.join(
        candidate_postings, ["id", "version", "position", "term"], "left_semi"
    )
    n_matched = F.count_distinct("offset") if slop else F.count("*")
    return (
        matched.groupBy(match_cols)
        .agg(n_matched.alias("n_met"))
        .filter(F.col("n_met") == F.col("size"))
        .select(match_cols)
    )


def _rank_terms_by_rarity(
    index: DataFrame, phrases: DataFrame, persist: Materializer
) -> DataFrame:
    """Return each phrase's terms with ``offset`` and ``rarity`` rank (1 is rarest), dropping phrases with unindexed terms."""
    terms = phrases.select(
        "phrase_id",
        F.size("words").alias("size"),
        F.posexplode("words").alias("offset", "term"),
    )
    counts = persist(prefilter_rows(index, terms, "term").groupBy("term").count())
    rarest_first = Window.partitionBy("phrase_id").orderBy(
        F.asc_nulls_first("count"), "offset"
    )
    rank_cols = {
        "rarity": F.row_number().over(rarest_first),
        "least": F.first("count").over(rarest_first),
    }
    ranked = lookup_join(terms, counts, "term", spread_by="phrase_id").withColumns(
        rank_cols
    )
    return ranked.filter(F.col("least").isNotNull()).drop("count", "least")


def _expand_slop_offsets(terms: DataFrame, slop: int) -> DataFrame:
    """Explode each term into one row per allowed ``shift`` from its expected position."""
    max_shift = F.when(F.col("rarity") > 1, slop).otherwise(0)
    return terms.withColumn(
        "shift", F.explode(F.sequence(-max_shift, max_shift)) if slop else F.lit(0)
    )
