"""Predict a product's category from its weight and dimensions.

The model is linear discriminant analysis (LDA) on the four log-transformed measurements. Its sufficient statistics
(counts, sums and cross-product sums per category) are additive, so a single pass over the products is enough to
fit an out-of-fold model for every fold.
"""

from collections.abc import Iterator
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array, array_max, col, count, expr, xxhash64

from marketmart.gold.dimensions import MEASUREMENTS, UNKNOWN_CATEGORY
from marketmart.operators.joins import lookup_join
from marketmart.operators.ordering import add_row_numbers
from marketmart.sources.tables import create_small_df

NUM_FOLDS = 10

# Means and covariance are regularised with this pseudo-count of average-sized products with this variance.
PRIOR_PRODUCT_COUNT = 0.05
PRIOR_VARIANCE = 1.0

_FEATURE_INDICES = range(len(MEASUREMENTS))
_RULES_SCHEMA = "fold int, measured int, rules array<struct<category: string, bias: double, weights: array<double>>>"


def suggest_categories(products: DataFrame) -> DataFrame:
    """Predict a ``suggested_category`` and its ``confidence`` for every row of the product dimension.

    Predictions are out-of-fold, so a product's own label never leaks into its suggestion. Missing or non-positive
    measurements are excluded from scoring.
    """
    # Assign folds round-robin, labelled products first, so that they can't all land in one fold.
    sort_keys = [
        col("product_category") == UNKNOWN_CATEGORY,
        xxhash64("product_id"),
        "product_id",
    ]
    numbered = add_row_numbers(
        products.select("product_id", "product_category", *MEASUREMENTS),
        sort_keys,
        "turn",
    )
    features = numbered.selectExpr(
        "product_id",
        "product_category",
        f"int(turn % {NUM_FOLDS}) AS fold",
        *(f"ln({name}) AS x{i}" for i, name in enumerate(MEASUREMENTS)),
        " + ".join(
            f"if({name} > 0, {1 << i}, 0)" for i, name in enumerate(MEASUREMENTS)
        )
        + " AS measured",
    )
    moments = _compute_moments(
        features.filter(col("product_category") != UNKNOWN_CATEGORY)
    )
    rules = create_small_df(
        products.sparkSession, list(_build_fold_rules(moments)), _RULES_SCHEMA
    )

    score_sql = " + ".join(
        [
            "rule.bias",
            *(f"rule.weights[{i}] * zeroifnull(x{i})" for i in _FEATURE_INDICES),
        ]
    )
    return (
        lookup_join(features, rules, ["fold", "measured"], "left")
        .withColumn("scores", expr(f"transform(rules, rule -> {score_sql})"))
        .withColumn("best", array_max("scores"))
        .selectExpr(
            "product_id",
            "product_category",
            "get(rules, int(array_position(scores, best)) - 1).category AS suggested_category",
            "1 / aggregate(scores, 0D, (total, score) -> total + exp(score - best)) AS confidence",
        )
    )


def _compute_moments(labelled: DataFrame) -> list[Row]:
    """Collect the product count and the summed outer product of (1, x0, ..., x3) with itself, per fold and category.

    Only products with all measurements contribute to the sum. The driver receives at most ``NUM_FOLDS`` rows per
    category in the translation table.
    """
    terms = ["1D", *(f"x{i}" for i in _FEATURE_INDICES)]
    is_complete = f"measured = {(1 << len(_FEATURE_INDICES)) - 1}"
    sums = array(
        *(expr(f"sum(if({is_complete}, {a} * {b}, 0))") for a in terms for b in terms)
    )
    grouped = labelled.groupBy("fold", col("product_category").alias("category"))
    return grouped.agg(count("*").alias("products"), sums.alias("sums")).collect()


def _build_fold_rules(moments: list[Row]) -> Iterator[dict[str, Any]]:
    """Yield the per-category discriminant coefficients for every fold and every subset of available features."""
    for fold in range(NUM_FOLDS):
        training_moments = sorted(row for row in moments if row.fold != fold)
        if not training_moments:
            continue
        categories, log_priors, means, covariance = _fit_lda(training_moments)
        for feature_mask in range(1 << len(_FEATURE_INDICES)):
            observed = [i for i in _FEATURE_INDICES if feature_mask >> i & 1]
            weights = np.zeros_like(means)
            weights[:, observed] = means[:, observed] @ np.linalg.inv(
                covariance[np.ix_(observed, observed)]
            )
            biases = log_priors - (weights * means).sum(axis=1) / 2
            rules = list(
                zip(categories, biases.tolist(), weights.tolist(), strict=True)
            )
            yield {"fold": fold, "measured": feature_mask, "rules": rules}


def _fit_lda(
    moments: list[Row],
) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """Fit LDA and return the categories, log priors, class means and pooled covariance."""
    categories, category_indices = np.unique(
        [row.category for row in moments], return_inverse=True
    )
    matrix_size = len(_FEATURE_INDICES) + 1
    sums = np.zeros((len(categories), matrix_size, matrix_size))
    np.add.at(
        sums,
        category_indices,
        np.reshape([row.sums for row in moments], (-1, matrix_size, matrix_size)),
    )
    counts = sums[:, 0, :1]
    feature_sums = sums[:, 0, 1:]
    cross_products = sums[:, 1:, 1:]

    global_mean = feature_sums.sum(axis=0) / max(counts.sum(), 1)
    means = (feature_sums + PRIOR_PRODUCT_COUNT * global_mean) / (
        counts + PRIOR_PRODUCT_COUNT
    )
    scatter = (
        cross_products.sum(axis=0)
        - (feature_sums / np.maximum(counts, 1)).T @ feature_sums
    )
    dof = np.maximum(counts - 1, 0).sum()
    covariance = (
        scatter + PRIOR_PRODUCT_COUNT * PRIOR_VARIANCE * np.eye(len(_FEATURE_INDICES))
    ) / (dof + PRIOR_PRODUCT_COUNT)
    log_priors = np.log(
        np.bincount(category_indices, [row.products for row in moments])
    )
    return categories.tolist(), log_priors, means, covariance
