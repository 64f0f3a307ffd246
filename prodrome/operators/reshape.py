"""Reshape packed patient records into long and wide tables, features and outcomes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prodrome.defaults import MAX_CATEGORIES, NA_LABEL, OTHERS_LABEL
from prodrome.functions.basics import (
    filter_isin,
    deduplicate_column_names,
    let,
    sql_string,
    string_array,
)
from prodrome.functions.differentials import entries, lookup_severity
from prodrome.functions.evidences import (
    findings,
    token_code,
    token_value,
    tokens,
    filter_tokens,
)
from prodrome.functions.scores import average_rank
from prodrome.models.catalogs import (
    ConditionCatalog,
    EvidenceCatalog,
    list_allowed_tokens,
)
from prodrome.models.design import FeatureSpec, get_high_cardinality_evidences
from prodrome.operators.relational import unnest, rank_within_groups

SCORE_PREFIX = "diag_"

_ENTRIES_PER_TASK = 500_000


def explode_evidences(patients: DataFrame, catalog: EvidenceCatalog) -> DataFrame:
    """Return one row per evidence token, numbered from 1. A patient with no tokens gets one row with ``token_no`` 0."""

    def with_finding_positions(token_array: Column) -> Column:
        positions = F.transform(
            findings("evidences", catalog),
            lambda finding: F.array_position(token_array, finding),
        )
        return F.struct(token_array.alias("tokens"), positions.alias("places"))

    tokens_df = patients.select(
        "patient_id", let(tokens("evidences"), with_finding_positions).alias("list")
    )
    exploded_df = tokens_df.select(
        "patient_id",
        "list.places",
        F.posexplode_outer("list.tokens").alias("index", "token"),
    )
    token_no = F.coalesce(F.col("index") + 1, F.lit(0))
    return exploded_df.select(
        "patient_id",
        token_no.alias("token_no"),
        "token",
        token_code(F.col("token")).alias("evidence"),
        token_value(F.col("token")).alias("evidence_value"),
        F.array_contains("places", token_no.cast("bigint")).alias("is_finding"),
    )


def explode_differential(
    patients: DataFrame, conditions: ConditionCatalog
) -> DataFrame:
    """Return one row per differential entry, with its severity and rank. Ties get their average rank."""
    entries_df = patients.select(
        "patient_id", entries(F.col("differential_diagnosis")).alias("entries")
    )
    scores = F.col("entries.probability")
    sorted_scores = F.sort_array(scores, asc=False).alias("falling"), F.sort_array(
        scores
    ).alias("rising")
    exploded_df = unnest(entries_df, "entries", "patient_id", *sorted_scores)
    return exploded_df.select(
        "patient_id",
        F.col("disease").alias("diagnosis"),
        F.col("probability").alias("score"),
        lookup_severity(F.col("disease"), conditions).alias("severity"),
        average_rank(F.col("probability"), F.col("falling"), F.col("rising")).alias(
            "avg_rank"
        ),
    )


def frequent_values(
    train: DataFrame, catalog: EvidenceCatalog, top: int = MAX_CATEGORIES
) -> DataFrame:
    """Return the ``top`` tokens by patient count for each high-cardinality evidence.

    The output columns are evidence, place, token and n_patients.
    """
    tokens_df = train.select(
        filter_tokens(
            "evidences", list_allowed_tokens(get_high_cardinality_evidences(catalog))
        ).alias("tokens")
    )
    counts_df = (
        tokens_df.select(F.explode_outer("tokens").alias("token"))
        .dropna()
        .groupBy("token")
        .count()
    )
    evidence_counts_df = counts_df.select(
        token_code(F.col("token")).alias("evidence"),
        "token",
        counts_df["count"].alias("n_patients"),
    )
    ranked_df = rank_within_groups(
        evidence_counts_df, ["evidence"], [F.desc("n_patients"), "token"], top
    )
    return ranked_df.select("evidence", "place", "token", "n_patients")


def build_feature_spec(
    top_values_df: DataFrame, catalog: EvidenceCatalog
) -> FeatureSpec:
    """Build a feature spec from ``frequent_values``, collecting only a few tokens per high-cardinality evidence."""
    return FeatureSpec.of(
        catalog, top_values_df.select("token").toArrow()["token"].to_pylist()
    )


def _numeric_columns(spec: FeatureSpec) -> list[str]:
    others_cols = [evidence.token(OTHERS_LABEL) for evidence in spec.folded]
    return [*spec.flags, *(scale.code for scale in spec.scales), *others_cols]


def _evidence_columns(spec: FeatureSpec) -> list[str]:
    return [*_numeric_columns(spec), *(choice.code for choice in spec.choices)]


def pivot_evidences(patients: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Replace ``evidences`` with one column per flag, scale, Others count and choice in the feature spec.

    Missing evidence becomes 0, or "NA" for a choice. Unlike ``groupBy().pivot()``, this needs no shuffle.
    """
    keep_cols = [name for name in patients.columns if name != "evidences"]
    catalog = spec.catalog
    findings_df = patients.select(
        *keep_cols, findings("evidences", catalog).alias("_found")
    )
    # Hundreds of column expressions search the findings, which is much faster on 64-bit hashes than on strings.
    # Only the catalog's small set of tokens is ever hashed, so the collision risk is negligible.
    prepared_df = findings_df.select(
        *keep_cols,
        F.transform("_found", lambda token: F.xxhash64(token)).alias("_hashes"),
        F.map_from_entries(
            F.transform(
                filter_isin("_found", catalog.single_value_tokens),
                lambda token: F.struct(token_code(token), token_value(token)),
            )
        ).alias("_values"),
        F.transform(filter_isin("_found", spec.folded_tokens), token_code).alias(
            "_rare"
        ),
    )
    feature_exprs = [
        *(
            f"int(array_contains(_hashes, xxhash64({sql_string(token)})))"
            for token in spec.flags
        ),
        *(
            f"nvl(bigint(_values[{sql_string(scale.code)}]), 0)"
            for scale in spec.scales
        ),
        *(
            f"size(_rare) - size(array_remove(_rare, {sql_string(evidence.code)}))"
            for evidence in spec.folded
        ),
        *(
            f"nvl(_values[{sql_string(choice.code)}], '{NA_LABEL}')"
            for choice in spec.choices
        ),
    ]
    return prepared_df.selectExpr(*keep_cols, *feature_exprs).toDF(
        *deduplicate_column_names([*keep_cols, *_evidence_columns(spec)])
    )


def _alias_last_columns(wide_df: DataFrame, count: int) -> tuple[DataFrame, list[str]]:
    """Give the last ``count`` columns SQL-safe aliases, since their names may contain special characters."""
    aliases = [f"_cell{index}" for index in range(count)]
    return (
        wide_df.toDF(*wide_df.columns[: len(wide_df.columns) - count], *aliases),
        aliases,
    )


def unpivot_evidences(wide_df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Unpivot ``pivot_evidences`` output to patient_id, column_name and cell (a string), dropping 0 and "NA" values."""
    names = _evidence_columns(spec)
    aliased_df, aliases = _alias_last_columns(wide_df, len(names))
    n_numeric = len(_numeric_columns(spec))
    value_exprs = [
        f"if({alias} = 0, NULL, string({alias}))" for alias in aliases[:n_numeric]
    ]
    value_exprs += [f"nullif({alias}, '{NA_LABEL}')" for alias in aliases[n_numeric:]]
    return _unpivot_filled_cells(
        aliased_df, value_exprs, "string", names, ["patient_id"]
    )


def _unpivot_filled_cells(
    wide_df: DataFrame,
    value_exprs: list[str],
    value_type: str,
    names: list[str],
    keep: list[str],
) -> DataFrame:
    array_df = wide_df.select(
        *keep,
        F.expr(f"array({', '.join(value_exprs)})")
        .cast(f"array<{value_type}>")
        .alias("cells"),
    )
    exploded_df = array_df.select(
        *keep, F.posexplode_outer("cells").alias("index", "cell")
    )
    non_null_df = exploded_df.filter(F.col("cell").isNotNull())
    return non_null_df.select(
        *keep, F.get(string_array(names), "index").alias("column_name"), "cell"
    )


def _score_columns(conditions: ConditionCatalog) -> list[str]:
    return [SCORE_PREFIX + name for name in conditions.names]


def pivot_differential(
    patients: DataFrame, conditions: ConditionCatalog, *keep: str
) -> DataFrame:
    """Return the ``keep`` columns and one ``diag_`` score column per condition, null if not in the differential."""
    score_map = F.map_from_entries(entries(F.col("differential_diagnosis")))
    ordered_scores = let(
        score_map,
        lambda scores: F.transform(
            string_array(conditions.names), lambda name: scores[name]
        ),
    )
    score_exprs = [f"_scores[{index}]" for index in range(len(conditions.names))]
    wide_df = patients.select(*keep, ordered_scores.alias("_scores")).selectExpr(
        *keep, *score_exprs
    )
    return wide_df.toDF(*deduplicate_column_names([*keep, *_score_columns(conditions)]))


def pivot_entries(entries_df: DataFrame, conditions: ConditionCatalog) -> DataFrame:
    """Pivot (patient_id, diagnosis, score) rows like ``pivot_differential``, keeping the highest score of duplicates.

    Each task holds all its entries in memory, so the rows are counted first to size the number of partitions.
    """
    parallelism = entries_df.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(parallelism, -(-entries_df.count() // _ENTRIES_PER_TASK))
    # A pivot aggregates twice. Partitioning by patient first avoids a shuffle for the second aggregation.
    by_patient = entries_df.repartition(n_partitions, "patient_id").groupBy(
        "patient_id"
    )
    wide_df = by_patient.pivot("diagnosis", list(conditions.names)).max("score")
    return wide_df.toDF(
        *deduplicate_column_names(["patient_id", *_score_columns(conditions)])
    )


def unpivot_differential(
    wide_df: DataFrame, conditions: ConditionCatalog, *keep: str
) -> DataFrame:
    """Unpivot ``pivot_differential`` output to the ``keep`` columns, column_name and score, dropping null scores."""
    aliased_df, aliases = _alias_last_columns(wide_df, len(conditions.names))
    long_df = _unpivot_filled_cells(
        aliased_df, aliases, "double", _score_columns(conditions), list(keep)
    )
    return long_df.withColumnRenamed("cell", "score")


def explode_outcome(outcomes_df: DataFrame, conditions: ConditionCatalog) -> DataFrame:
    """Explode the ``outcome`` compositions into one row per patient and condition, with is_listed and actual_share."""
    flattened_df = outcomes_df.select(
        "patient_id",
        "outcome.listed.disease",
        "outcome.listed.probability",
        "outcome.unlisted",
    )
    exploded_df = flattened_df.withColumn(
        "diagnosis", F.explode(string_array(conditions.names))
    )
    indexed_df = exploded_df.withColumn(
        "place", F.array_position("disease", F.col("diagnosis")).cast("int")
    )
    is_listed = F.col("place") > 0
    share = F.when(is_listed, F.get("probability", F.col("place") - 1)).otherwise(
        F.col("unlisted")
    )
    return indexed_df.select(
        "patient_id",
        "diagnosis",
        is_listed.alias("is_listed"),
        share.alias("actual_share"),
    )
