"""Queries that fit and apply models on a directory of raw tables.

Predictive models are trained on historical data only, and return their predictions alongside the actuals.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, to_date

from marketmart.gold.dimensions import members
from marketmart.gold.star import LiveStar
from marketmart.models import regions
from marketmart.models.categories import suggest_categories
from marketmart.models.complaints import ComplaintModel, get_commented_reviews
from marketmart.models.delay_effects import estimate_delay_effects
from marketmart.models.delivery import DeliveryModel, build_order_features
from marketmart.models.forecast import forecast_weekly_revenue
from marketmart.silver.clean import Silver
from marketmart.sources.scratch import materialize, create_scratch_folder

# Orders and reviews on or after this date are held out of training.
HOLDOUT_START_DATE = date(2018, 7, 1)
FORECAST_START_DATE = date(2018, 10, 1)


def delivery_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into eight compact regions whose centroids are candidate hub locations."""
    return regions.assign_delivery_regions(Silver.from_raw(spark, data_dir))


def seller_delay_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate delivery days per seller and per destination state, each adjusted for the other."""
    return estimate_delay_effects(LiveStar.from_raw(spark, data_dir))


def delivery_days_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict delivery days at purchase time for each held-out order."""
    predictions = _predict_held_out_orders(spark, data_dir, "delivery_days")
    return predictions.selectExpr(
        "order_id", "delivery_days AS actual_days", "prediction AS predicted_days"
    )


def late_delivery_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each held-out order's probability of arriving after its promised date."""
    predictions = _predict_held_out_orders(spark, data_dir, "late_risk")
    return predictions.selectExpr("order_id", "was_late", "prediction AS late_risk")


def review_comment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the complaint probability of review comments that are held out, undated or unlabelled."""
    reviews = materialize(get_commented_reviews(Silver.from_raw(spark, data_dir)))
    is_training = isnotnull("is_low_score") & (
        to_date("review_creation_date") < HOLDOUT_START_DATE
    ).eqNullSafe(True)
    return ComplaintModel.fit(reviews.filter(is_training)).predict(
        reviews.filter(~is_training)
    )


def product_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest categories from weight and dimensions, to label uncategorised products and cross-check the rest."""
    return suggest_categories(members(Silver.from_raw(spark, data_dir), "product"))


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's forecast and actual revenue for the 13 weeks of the calendar's last quarter."""
    return forecast_weekly_revenue(
        LiveStar.from_raw(spark, data_dir), FORECAST_START_DATE
    )


def _predict_held_out_orders(
    spark: SparkSession, data_dir: str, target: str
) -> DataFrame:
    orders = materialize(build_order_features(LiveStar.from_raw(spark, data_dir)))
    model = DeliveryModel(spark, create_scratch_folder(spark, "model"))
    model.fit(orders.filter(col("date") < HOLDOUT_START_DATE), target)
    return model.predict(orders.filter(col("date") >= HOLDOUT_START_DATE))
