"""Separate seller effects from destination effects on delivery time.

A simple mean is biased against sellers with remote customers. Delivery days are instead modelled as the global
mean plus a seller effect plus a state effect, and all effects are fitted jointly by ridge regression.

Given the state effects, each seller effect has a closed form over that seller's rows. Substituting it leaves one
linear equation per state, solved by the conjugate gradient method. The solver is matrix-free: each matrix-vector
product is two joins over the observed (seller, state) pairs. It therefore scales to any number of sellers and
states, and only scalar sums are collected to the driver.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from marketmart.gold.star import Star
from marketmart.operators.joins import lookup_join
from marketmart.sources.scratch import materialize, release

# Convergence threshold for the residual norm, relative to its initial value.
TOLERANCE = 1e-12


def estimate_delay_effects(star: Star, penalty: float = 10.0) -> DataFrame:
    """Return ``items`` and ``adjusted_days`` (global mean plus fitted effect) for each seller and customer state."""
    if penalty <= 0:
        raise ValueError("Without a positive penalty the effects aren't unique")
    pair_stats = materialize(
        star.items("seller_id", "customer_state", "delivery_days")
        .toDF("seller", "state", "days")
        .filter("days >= 0 AND state IS NOT NULL")
        .groupBy("seller", "state")
        .agg(count("*").alias("items"), F.sum("days").alias("days"))
    )
    (global_mean,) = pair_stats.selectExpr("zeroifnull(sum(days) / sum(items))").first()
    pair_stats = pair_stats.withColumn(
        "excess", col("days") - col("items") * global_mean
    )
    states = _solve_state_effects(pair_stats, penalty)

    residual_days = F.sum(expr("excess - items * effect"))
    sellers = (
        lookup_join(pair_stats, states.select("state", "effect"), "state")
        .groupBy(lit("seller"), "seller")
        .agg(F.sum("items"), residual_days / (F.sum("items") + penalty) + global_mean)
    )
    return sellers.union(
        states.select(lit("state"), "state", "items", col("effect") + global_mean)
    ).toDF("kind", "member", "items", "adjusted_days")


def _solve_state_effects(pair_stats: DataFrame, penalty: float) -> DataFrame:
    """Return each state's ``items`` and ``effect``, using conjugate gradient preconditioned by state item counts."""
    diagonal = col("items") + penalty
    effect, residual, direction, matvec = map(
        col, ("effect", "residual", "direction", "image")
    )

    state_totals = pair_stats.groupBy("state").agg(
        F.sum("items").alias("items"), F.sum("excess").alias("excess")
    )
    rhs_terms = state_totals.join(
        _compute_absorbed_days(pair_stats, col("excess"), penalty), "state"
    )
    materialized = materialize(
        rhs_terms.selectExpr(
            "state", "items", "0D AS effect", "excess - absorbed AS residual"
        )
    )
    states = materialized.withColumn("direction", residual / diagonal)
    error = initial_error = _collect_sum(states, residual * residual / diagonal)

    while error > TOLERANCE**2 * initial_error:
        with_direction = lookup_join(
            pair_stats, states.select("state", "direction"), "state"
        )
        with_absorbed = states.join(
            _compute_absorbed_days(with_direction, col("items") * direction, penalty),
            "state",
        )
        prev_materialized = materialized
        materialized = materialize(
            with_absorbed.withColumn(
                "image", diagonal * direction - col("absorbed")
            ).drop("absorbed")
        )
        release(prev_materialized)
        step = error / _collect_sum(materialized, direction * matvec)
        states = materialized.withColumns(
            {"effect": effect + step * direction, "residual": residual - step * matvec}
        )
        error, prev_error = _collect_sum(states, residual * residual / diagonal), error
        states = states.withColumn(
            "direction", residual / diagonal + error / prev_error * direction
        )
    return states


def _compute_absorbed_days(
    pair_stats: DataFrame, days: Column, penalty: float
) -> DataFrame:
    """Compute, per state, the portion of ``days`` that seller effects would explain."""
    seller_effects = pair_stats.groupBy("seller").agg(
        (F.sum(days) / (F.sum("items") + penalty)).alias("per_item")
    )
    with_effects = lookup_join(
        pair_stats.select("seller", "state", "items"), seller_effects, "seller"
    )
    return with_effects.groupBy("state").agg(expr("sum(items * per_item) AS absorbed"))


def _collect_sum(rows: DataFrame, value: Column) -> float:
    return rows.agg(F.sum(value)).first()[0] or 0.0
