"""Predict delivery time and late delivery risk at the time of purchase.

Both are generalised linear models over the same order features: distance, shipment size, promised lead time, and
the historical delivery speed (target-encoded as "pace") of the seller and the destination state.
"""

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    expr,
    isnotnull,
    lit,
    rint,
    zeroifnull,
)

from marketmart.functions.geo import ROUTE_COLUMNS, route_distance_km
from marketmart.functions.times import days_between
from marketmart.gold.star import LiveStar
from marketmart.operators.joins import lookup_join
from marketmart.session import map_concurrently
from marketmart.sources import files
from marketmart.sources.schemas import PROMISED
from marketmart.sources.scratch import materialize
from marketmart.sources.tables import TableFolder

PACE_KEYS = ("seller_id", "customer_state")
NUMERIC_FEATURES = ("distance_km", "promised_days", "weight_g", "freight_per_item")

# Missing or negative values are imputed as 0 and flagged by a missing indicator, so every order can be scored.
FEATURES = {
    **{f"{key}_pace": f"zeroifnull({key}_pace)" for key in PACE_KEYS},
    **{
        f"log_{name}": f"if({name} >= 0, log1p({name}), 0)" for name in NUMERIC_FEATURES
    },
    **{f"lacks_{name}": f"if({name} >= 0, 0, 1)" for name in NUMERIC_FEATURES},
    "root_distance_km": "sqrt(zeroifnull(distance_km))",
}

# Pseudo-count of orders used to smooth each seller's or state's pace towards the global mean.
PRIOR_ORDER_COUNT = 5
RIDGE_PENALTY = 1e-4

# Fitted parameters are rounded to remove floating-point noise from summation order, making refits reproducible.
DECIMALS = 6


@dataclass(frozen=True)
class Target:
    """A model target, with SQL for its ``label`` (null if unknown) and its ``prediction`` from a linear ``score``."""

    family: str
    label: str
    prediction: str


# The log transform fits typical delivery times and keeps the long tail of slow deliveries from dominating.
_LOG_DAYS = "if(delivery_days >= 0, log1p(delivery_days), NULL)"
_EXCESS_TYPE = f"decimal(8,{DECIMALS})"

TARGETS = {
    "delivery_days": Target(
        "gaussian", _LOG_DAYS, "expm1(greatest(least(score, 10), 0))"
    ),
    "late_risk": Target("binomial", "was_late", "1 / (1 + exp(-score))"),
}


def build_order_features(star: LiveStar) -> DataFrame:
    """Build one row per order with its purchase-time features and the outcomes ``delivery_days`` and ``was_late``.

    An order with multiple sellers is attributed to the most distant one.
    """
    order_columns = ["order_id", "date", "customer_state", "delivery_days"]
    outcome_columns = ["is_delivered", "is_late_delivery"]
    items = star.items(
        *order_columns,
        *outcome_columns,
        PROMISED,
        *ROUTE_COLUMNS,
        "seller_id",
        "product_weight_g",
        "freight_value",
    )
    return (
        items.withColumn("distance_km", rint(route_distance_km()))
        .groupBy(
            *order_columns,
            expr("if(is_delivered = 1, is_late_delivery, NULL) AS was_late"),
            days_between("date", PROMISED).alias("promised_days"),
        )
        .agg(
            expr("max(struct(distance_km, seller_id)).seller_id AS seller_id"),
            expr("avg(distance_km) AS distance_km"),
            expr("sum(product_weight_g) AS weight_g"),
            expr(
                "try_divide(double(sum(freight_value)), count(freight_value)) AS freight_per_item"
            ),
        )
    )


class DeliveryModel:
    """A model persisted in ``folder``. Once it is fitted, later jobs need only that folder to make predictions."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._histories = TableFolder(spark, folder)
        self._record_path = f"{folder}/model.json"

    def fit(self, orders: DataFrame, target: str) -> None:
        """Fit one of the ``TARGETS`` on the feature rows in ``orders`` that have a known outcome.

        ``orders`` is read several times, so it should be materialized. The folder must not already contain a model.
        """
        if files.exists(self._spark, self._record_path):
            raise FileExistsError(f"{self._record_path} already holds a model")
        labelled = orders.withColumn("label", expr(TARGETS[target].label)).filter(
            isnotnull("label")
        )
        row_count, mean_log_days = labelled.agg(
            count("*"), zeroifnull(avg(expr(_LOG_DAYS)))
        ).first()
        training = labelled.withColumn(
            "excess",
            (expr(_LOG_DAYS) - round(mean_log_days, DECIMALS)).cast(_EXCESS_TYPE),
        )

        def write_history(key: str) -> None:
            history = training.groupBy(key).agg(
                F.sum("excess").alias("total"), count("excess").alias("orders")
            )
            self._histories.overwrite(key, history)

        map_concurrently(self._spark, write_history, PACE_KEYS)
        intercept, weights = (
            self._regress(training, TARGETS[target].family) if row_count else (0.0, {})
        )
        record = {"target": target, "intercept": intercept, "weights": weights}
        files.write_record(self._spark, self._record_path, record)

    def predict(self, orders: DataFrame) -> DataFrame:
        """Add a ``prediction`` column to the feature rows in ``orders``, without using their outcomes."""
        record = files.read_json_record(self._spark, self._record_path)
        if record is None:
            raise FileNotFoundError(f"{self._record_path} holds no fitted model")
        terms = (
            expr(FEATURES[name]) * weight for name, weight in record["weights"].items()
        )
        return (
            self._with_paces(orders.withColumn("excess", lit(None).cast(_EXCESS_TYPE)))
            .withColumn("score", sum(terms, lit(record["intercept"])))
            .select(
                *orders.columns,
                expr(TARGETS[record["target"]].prediction).alias("prediction"),
            )
        )

    def _regress(
        self, training: DataFrame, family: str
    ) -> tuple[float, dict[str, float]]:
        features = array(*map(expr, FEATURES.values()))
        examples = materialize(
            self._with_paces(training).select("label", features.alias("features"))
        )
        estimator = GeneralizedLinearRegression(
            family=family, regParam=RIDGE_PENALTY, tol=1e-4
        )
        model = estimator.fit(
            examples.withColumn("features", array_to_vector("features"))
        )
        weights = model.coefficients.toArray().round(DECIMALS).tolist()
        return round(model.intercept, DECIMALS), dict(
            zip(FEATURES, weights, strict=True)
        )

    def _with_paces(self, orders: DataFrame) -> DataFrame:
        """Add seller and state target encodings: the smoothed mean excess log delivery time of their other orders.

        The encoding is leave-one-out: a training order's own ``excess`` is excluded to prevent target leakage.
        """
        pace = expr(
            f"double(total - zeroifnull(excess)) / (orders - int(excess IS NOT NULL) + {PRIOR_ORDER_COUNT})"
        )
        for key in PACE_KEYS:
            with_history = lookup_join(orders, self._histories.read(key), key, "left")
            orders = with_history.withColumn(f"{key}_pace", pace).drop(
                "total", "orders"
            )
        return orders
