"""Detect complaints from review text, so that reviews without a valid score can also be classified.

The model is naive Bayes on token presence. It is language-agnostic, and the vocabulary is joined as a DataFrame,
so its size is not limited.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    concat_ws,
    exp,
    explode,
    explode_outer,
    expr,
    isnotnull,
    lit,
    log,
    regexp_extract_all,
    upper,
    zeroifnull,
)

from marketmart.operators.joins import lookup_join
from marketmart.sources.tables import Tables

# A run of letters or digits, or a single symbol such as an emoji.
TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+|\p{So}"

# Pseudo-count of reviews used to smooth each token's complaint rate towards the overall rate.
PRIOR_REVIEW_COUNT = 10


def get_commented_reviews(silver: Tables) -> DataFrame:
    """Return reviews with a message, labelled with ``is_low_score``: 1 for scores 1-2, 0 for 3-5, otherwise null."""
    label = expr("if(review_score BETWEEN 1 AND 5, int(review_score <= 2), NULL)")
    return (
        silver.read("reviews")
        .filter("trim(review_comment_message) != ''")
        .withColumn("is_low_score", label)
    )


@dataclass(frozen=True)
class ComplaintModel:
    """A complaint classifier holding the prior log-odds and each token's log-likelihood ratio (``evidence``)."""

    base_log_odds: float
    vocabulary: DataFrame

    @classmethod
    def fit(cls, reviews: DataFrame) -> "ComplaintModel":
        """Fit the model on the commented reviews that have a label."""
        labelled = reviews.filter(isnotnull("is_low_score"))
        (base_rate,) = labelled.selectExpr(
            "(count_if(is_low_score = 1) + 1) / (count(*) + 2)"
        ).first()
        base_log_odds = math.log(base_rate / (1 - base_rate))
        complaint_count = (
            expr("count_if(is_low_score = 1)") + PRIOR_REVIEW_COUNT * base_rate
        )
        non_complaint_count = expr(
            "count_if(is_low_score = 0)"
        ) + PRIOR_REVIEW_COUNT * (1 - base_rate)
        # Decimal sums are order-independent, so identical texts get identical probabilities.
        log_likelihood_ratio = (
            log(complaint_count / non_complaint_count) - base_log_odds
        ).cast("decimal(8,5)")
        tokens = labelled.select("is_low_score", explode(_words()).alias("word"))
        return cls(
            base_log_odds,
            tokens.groupBy("word").agg(log_likelihood_ratio.alias("evidence")),
        )

    def predict(self, reviews: DataFrame) -> DataFrame:
        """Return each review's key, label and ``complaint_probability``. Out-of-vocabulary tokens are ignored."""
        group_keys = ["review_id", "order_id", "is_low_score"]
        tokens = reviews.select(*group_keys, explode_outer(_words()).alias("word"))
        log_odds = zeroifnull(F.sum("evidence")) + self.base_log_odds
        probability = (1 / (1 + exp(-log_odds))).alias("complaint_probability")
        return (
            lookup_join(tokens, self.vocabulary, "word", "left")
            .groupBy(*group_keys)
            .agg(probability)
        )


def _words() -> Column:
    """Extract distinct tokens from the title and message, uppercased because some letters have two lowercase forms."""
    text = upper(concat_ws(" ", "review_comment_title", "review_comment_message"))
    return array_distinct(regexp_extract_all(text, lit(TOKEN_PATTERN), 0))
