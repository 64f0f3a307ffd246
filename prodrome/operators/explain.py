"""Model explainability: global feature importance and per-case feature contributions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prodrome.defaults import AGE, GRADIENT_BOOST, INTERCEPT, SEX, TOP_N
from prodrome.functions.basics import make_arrow_udf, let, typed_literal, string_array
from prodrome.functions.scores import round_half_even
from prodrome.models.trees import TreeModel
from prodrome.operators.cases import CASE_COLUMNS
from prodrome.operators.relational import unnest, rank_within_groups

_CONTRIBUTIONS_TYPE = "array<struct<feature: string, contribution: double>>"

# Sums over many nodes are rounded to these precisions before ranking, so floating-point error cannot break ties.
_IMPORTANCE_DECIMALS = 9
_CONTRIBUTION_DECIMALS = 12


def compute_tree_importance(nodes: DataFrame, top: int = TOP_N) -> DataFrame:
    """Return the ``top`` features of each tree model, ranked by their share of the impurity decrease.

    Trees in a forest are weighted equally; boosted trees are weighted by their gain.
    """
    model_keys = ["model_name", "disease"]
    tree_keys = [*model_keys, "tree_no"]
    weighted_impurity = F.col("n_samples") * F.col("impurity")
    children_df = nodes.groupBy(
        *tree_keys, F.shiftright("node_no", 1).alias("node_no")
    ).agg(F.when(F.count("*") == 2, F.sum(weighted_impurity)).alias("children_mass"))
    root_size = F.max(F.when(F.col("node_no") == 1, F.col("n_samples"))).over(
        Window.partitionBy(*tree_keys)
    )
    gain = F.try_divide(
        weighted_impurity - F.col("children_mass"), F.col("root_size")
    ).alias("gain")
    splits_df = nodes.withColumn("root_size", root_size).join(
        children_df, [*tree_keys, "node_no"]
    )
    gains_df = splits_df.select(*tree_keys, "feature", gain).dropna()

    tree_total = F.sum("gain").over(Window.partitionBy(*tree_keys))
    weighted_gain = F.when(F.col("model_name") == GRADIENT_BOOST, F.col("gain")).when(
        tree_total > 0, F.try_divide("gain", tree_total)
    )
    sums_df = (
        gains_df.withColumn("gain", weighted_gain)
        .groupBy(*model_keys, "feature")
        .agg(F.sum("gain").alias("gain"))
    )
    shares_df = sums_df.withColumn(
        "importance",
        F.try_divide("gain", F.sum("gain").over(Window.partitionBy(*model_keys))),
    )
    order_by = [F.round("importance", _IMPORTANCE_DECIMALS).desc(), "feature"]
    return rank_within_groups(
        shares_df.filter(F.col("importance") > 0).drop("gain"),
        model_keys,
        order_by,
        top,
    )


def _present_features() -> Column:
    """Return a case's age, sex and findings as ``array<struct<feature, feature_value>>``."""

    def make_feature(name: Column, value: Column) -> Column:
        return F.struct(name.alias("feature"), value.alias("feature_value"))

    demographics = F.array(
        make_feature(F.lit(AGE), F.col("age")), make_feature(F.lit(SEX), F.col("sex"))
    )
    return F.concat(
        demographics,
        F.transform("findings", lambda code: make_feature(code, F.lit(1.0))),
    )


def compute_feature_sums(cases: DataFrame, conditions: Sequence[str]) -> DataFrame:
    """Aggregate case count (``n_with``), sum (``total``) and sum of squares (``squares``) per pathology and feature.

    Pathologies not in ``conditions`` become null. Every case has an age, so the age row gives the total case count.
    """
    pathology = F.when(
        F.col("pathology").isin(list(conditions)), F.col("pathology")
    ).alias("pathology")
    df = cases.select(
        pathology,
        "age",
        "sex",
        F.concat(string_array([AGE, SEX]), "findings").alias("features"),
    )
    exploded_df = df.select(
        "*", F.posexplode_outer("features").alias("place", "feature")
    )
    value = (
        F.when(F.col("place") == 0, F.col("age"))
        .when(F.col("place") == 1, F.col("sex"))
        .otherwise(1.0)
    )
    return exploded_df.groupBy("pathology", "feature").agg(
        F.count("*").alias("n_with"),
        F.sum(value).alias("total"),
        F.sum(value * value).alias("squares"),
    )


def standardized_weights(
    weights: DataFrame, sums: pa.Table, top: int = TOP_N
) -> DataFrame:
    """Standardize logistic regression weights as ``importance = weight * label_sd / feature_sd``.

    ``sums`` comes from ``compute_feature_sums`` on the unbalanced training cases. ``feature_sd`` is a sample standard
    deviation and ``label_sd`` a population one. ``is_top`` flags the positive importances among each disease's ``top``.
    """
    class_counts = {
        row["pathology"]: row["n_with"]
        for row in sums.filter(pc.field("feature") == AGE).to_pylist()
    }
    n_cases = sum(class_counts.values())
    label_squares = {
        name: count - count / n_cases * count
        for name, count in class_counts.items()
        if name is not None
    }
    feature_squares = {
        row["feature"]: max(
            row["squares_sum"] - row["total_sum"] / n_cases * row["total_sum"], 0.0
        )
        for row in sums.group_by("feature")
        .aggregate([("total", "sum"), ("squares", "sum")])
        .to_pylist()
    }

    def compute_stddev(
        squares_by_key: dict[str, float], key_col: str, divisor: int
    ) -> Column:
        sum_of_squares = F.try_element_at(
            typed_literal(squares_by_key, "map<string, double>"), F.col(key_col)
        )
        return F.sqrt(
            F.try_divide(F.coalesce(sum_of_squares, F.lit(0.0)), F.lit(max(divisor, 0)))
        )

    stddev_df = weights.filter(F.col("feature") != INTERCEPT).withColumns(
        {
            "feature_sd": compute_stddev(feature_squares, "feature", n_cases - 1),
            "label_sd": compute_stddev(label_squares, "disease", n_cases),
        }
    )
    importance = F.try_divide(F.col("weight") * F.col("label_sd"), "feature_sd").alias(
        "importance"
    )
    importance_df = stddev_df.select(
        "disease", "feature", "feature_sd", "label_sd", importance
    )
    ranked_df = rank_within_groups(
        importance_df, ["disease"], [F.desc_nulls_last("importance"), "feature"]
    )
    is_top = (F.col("place") <= top) & (F.col("importance") > 0)
    return ranked_df.withColumn("is_top", F.coalesce(is_top, F.lit(False)))


def _rank_positive_contributions(
    df: DataFrame,
    candidates: Column,
    keep_cols: Sequence[str],
    top: int | None,
    decimals: int | None = None,
) -> DataFrame:
    """Sort the candidates within each row, largest contribution first, and explode the positive ones with a rank."""

    def add_sort_key(item: Column) -> Column:
        contribution = (
            item.contribution
            if decimals is None
            else round_half_even(item.contribution, decimals)
        )
        return F.struct((-contribution).alias("key"), item.alias("item"))

    ranked = F.sort_array(
        F.filter(F.transform(candidates, add_sort_key), lambda entry: entry.key < 0)
    )["item"]
    return unnest(
        df,
        ranked if top is None else F.slice(ranked, 1, top),
        *keep_cols,
        number="place",
    )


def with_feature_indices(cases: DataFrame, codes: Sequence[str]) -> DataFrame:
    """Add ``present``: age, sex and the findings in ``codes``, each with its feature index as ``slot``.

    Computed once per case so that ``explain_linear_predictions`` can index weights directly for any number of diseases.
    """
    features = string_array([AGE, SEX, *codes])
    indexed_features = F.transform(
        _present_features(),
        lambda item: item.withField(
            "slot", F.array_position(features, item.feature).cast("int") - 1
        ),
    )
    return cases.withColumn(
        "present", F.filter(indexed_features, lambda item: item.slot >= 0)
    )


def explain_linear_predictions(
    df: DataFrame,
    weights: DataFrame,
    codes: Sequence[str],
    keep_cols: Sequence[str],
    top: int | None = TOP_N,
) -> DataFrame:
    """Rank the features with a positive contribution (weight times value) to each row's ``disease``.

    ``df`` must come from ``with_feature_indices`` with the same ``codes``; ``weights`` has disease, feature and
    weight. Returns ``keep_cols``, place, feature, feature_value and contribution.
    """
    weight_map = F.map_from_entries(F.collect_list(F.struct("feature", "weight")))
    weight_array = let(
        weight_map,
        lambda m: F.transform(
            string_array([AGE, SEX, *codes]), lambda feature: m[feature]
        ),
    )
    # Safe to broadcast: one row per disease, and the model's size was checked when it was loaded for scoring.
    joined_df = df.join(
        F.broadcast(weights.groupBy("disease").agg(weight_array.alias("weights"))),
        "disease",
    )
    candidates = F.transform(
        "present",
        lambda item: F.struct(
            item.feature.alias("feature"),
            item.feature_value.alias("feature_value"),
            (F.get("weights", item.slot) * item.feature_value).alias("contribution"),
        ),
    )
    return _rank_positive_contributions(joined_df, candidates, keep_cols, top)


def path_contributions(model: TreeModel, disease: Column) -> Column:
    """Return the bias and non-zero feature contributions that sum to a case's probability of ``disease``."""

    def explain(
        disease: pa.Array, age: pa.Array, sex: pa.Array, findings: pa.Array
    ) -> pa.Array:
        return model.contributions(disease, age, sex, findings)

    return make_arrow_udf(explain, _CONTRIBUTIONS_TYPE)(disease, *CASE_COLUMNS)


def explain_tree_predictions(
    cases: DataFrame,
    models: Mapping[str, TreeModel],
    keep_cols: Sequence[str],
    top: int = TOP_N,
) -> DataFrame:
    """Rank the age, sex and findings that increased the probability of each row's ``disease`` under its ``model_name``.

    Returns ``keep_cols``, place, feature, feature_value and contribution.
    """
    family_contributions = [
        path_contributions(
            model, F.when(F.col("model_name") == family, F.col("disease"))
        )
        for family, model in models.items()
    ]
    explained_df = cases.withColumn(
        "credits",
        F.concat(typed_literal([], _CONTRIBUTIONS_TYPE), *family_contributions),
    )

    def add_feature_value(item: Column) -> Column:
        value = (
            F.when(item.feature == AGE, F.col("age"))
            .when(item.feature == SEX, F.col("sex"))
            .when(F.array_contains("findings", item.feature), 1.0)
        )
        return F.struct(
            item.feature.alias("feature"),
            value.alias("feature_value"),
            item.contribution.alias("contribution"),
        )

    candidates = F.filter(
        F.transform("credits", add_feature_value),
        lambda item: item.feature_value.isNotNull(),
    )
    return _rank_positive_contributions(
        explained_df, candidates, keep_cols, top, _CONTRIBUTION_DECIMALS
    )
