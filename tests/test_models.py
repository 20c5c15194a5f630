"""Model tests using held-out data, brute-force reference results and insufficient training data."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from marketmart.gold.dimensions import MEASUREMENTS, members
from marketmart.gold.fact import FACT_TABLE
from marketmart.gold.star import LiveStar, StoredStar
from marketmart.models import queries
from marketmart.models.categories import suggest_categories
from marketmart.models.complaints import ComplaintModel, get_commented_reviews
from marketmart.models.delay_effects import estimate_delay_effects
from marketmart.models.delivery import TARGETS, DeliveryModel, build_order_features
from marketmart.models.forecast import forecast_weekly_revenue
from marketmart.models.regions import find_centroids
from marketmart.silver.clean import Silver
from marketmart.sources.schemas import APPROVED, DELIVERED, DISPATCHED
from marketmart.sources.scratch import materialize
from marketmart.sources.tables import DataFrameTables
from tests.marketplace import item, order, review, make_silver, make_star
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_same_table,
    make_df,
    open_raw_tables,
    compute_roc_auc,
    collect_sorted,
    settings,
    run_reference_sql,
)


@pytest.fixture(scope="module")
def sold(sample_db):
    return run_reference_sql(sample_db, "sold_items").to_pandas()


def test_delivery_regions_converge_to_compact_clusters(spark, data_dir):
    customers = run_reference_sql(
        open_raw_tables(data_dir), "gold_dim_customer"
    ).to_pandas()
    customers = customers[
        customers.customer_latitude.between(-35, 6)
        & customers.customer_longitude.between(-75, -30)
    ]
    result = queries.delivery_regions(spark, data_dir).toPandas()
    assert sorted(result.customer_id) == sorted(customers.customer_id)

    result = result.merge(customers)
    points = result[["customer_latitude", "customer_longitude"]]
    centroids = result.groupby("region")[
        ["centre_latitude", "centre_longitude"]
    ].first()
    assert list(centroids.index) == list(
        range(1, min(8, len(points.drop_duplicates())) + 1)
    )
    sq_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[np.arange(len(result)), result.region - 1]
    assert (assigned_sq_distances == sq_distances.min(axis=1)).all()
    assert (
        np.linalg.norm(
            points.groupby(result.region).mean().to_numpy() - centroids.to_numpy(),
            axis=1,
        ).max()
        <= 0.1
    )
    assert (
        assigned_sq_distances.sum()
        <= ((points - points.mean()) ** 2).to_numpy().sum() / 5
    )


def test_points_in_one_grid_cell_yield_distinct_centroids(spark):
    rows = [(-20 + i / 1000, -45.0, 1 + i) for i in range(6)]
    points = make_df(spark, "lat double, lng double, weight bigint", rows)
    assert find_centroids(points, 8) == [row[:2] for row in rows]
    centroids = find_centroids(points, 4)
    assert len(set(centroids)) == 4
    assert find_centroids(points.repartition(5), 4) == centroids
    assert find_centroids(points.limit(0), 4) == []


def test_delay_effects_support_high_cardinality_states(spark):
    rng = np.random.default_rng(1)
    sellers = rng.integers(0, 50, 9000)
    states = np.arange(9000) % 3000
    days = rng.integers(0, 30, 9000) + sellers % 7
    rows = [
        (f"{seller:04}", f"{state:04}", int(n))
        for seller, state, n in zip(sellers, states, days, strict=True)
    ]
    items = make_df(
        spark, "seller_id string, customer_state string, delivery_days int", rows
    )
    result = collect_sorted(
        estimate_delay_effects(StoredStar(DataFrameTables({FACT_TABLE: items})))
    )

    normal_matrix = 10 * np.eye(3050)
    rhs = np.zeros(3050)
    for row_indices in sellers, 50 + states:
        np.add.at(rhs, row_indices, days - days.mean())
        for col_indices in sellers, 50 + states:
            np.add.at(normal_matrix, (row_indices, col_indices), 1)
    np.testing.assert_allclose(
        [row[-1] for row in result],
        days.mean() + np.linalg.solve(normal_matrix, rhs),
        0,
        1e-9,
    )


def test_late_orders_have_higher_predicted_risk(spark, sample_dir):
    predictions = queries.late_delivery_risk(spark, sample_dir).toPandas()
    assert predictions.late_risk.between(0, 1).all()
    assert compute_roc_auc(predictions.was_late, predictions.late_risk) >= 0.62


@pytest.mark.parametrize(
    "query", [queries.late_delivery_risk, queries.delivery_regions]
)
def test_refitting_is_deterministic_across_partitionings(spark, sample_dir, query):
    expected = collect_sorted(query(spark, sample_dir))
    with settings(spark, {**LARGE_DATA_SETTINGS, "spark.sql.shuffle.partitions": "5"}):
        assert collect_sorted(query(spark, sample_dir)) == expected


def test_saved_model_predicts_without_target_leakage(spark, awkward_dir, tmp_path):
    silver = Silver.from_raw(spark, awkward_dir)
    features = materialize(build_order_features(LiveStar(spark, silver)))
    DeliveryModel(spark, str(tmp_path)).fit(features, "delivery_days")

    null_timestamps = dict.fromkeys(
        [APPROVED, DISPATCHED, DELIVERED], lit(None).cast("timestamp_ntz")
    )
    new_orders = silver.read("orders").withColumns(
        {"order_status": lit("created"), **null_timestamps}
    )
    new_features = build_order_features(
        LiveStar(spark, DataFrameTables({"orders": new_orders}, silver))
    )
    model = DeliveryModel(spark, str(tmp_path))
    with_outcome, without_outcome = (
        model.predict(df).select("order_id", "prediction")
        for df in (features, new_features)
    )
    assert_same_table(with_outcome, without_outcome)
    assert with_outcome.toPandas().prediction.between(0, 1e5).all()
    with pytest.raises(FileExistsError):
        model.fit(features, "late_risk")


@pytest.mark.parametrize("target", TARGETS)
@pytest.mark.parametrize(
    "deliveries", [[None], ["2017-03-09"], ["2017-03-09", "2017-03-29"]]
)
def test_model_predicts_with_insufficient_training_data(
    spark, tmp_path, target, deliveries
):
    star = make_star(
        spark,
        orders=[order(f"o{i}", delivered=day) for i, day in enumerate(deliveries)],
        order_items=[item(f"o{i}") for i in range(len(deliveries))],
    )
    features = materialize(build_order_features(star))
    model = DeliveryModel(spark, str(tmp_path))
    model.fit(features, target)
    assert model.predict(features).toPandas().prediction.between(0, 28).all()


def test_low_score_reviews_have_higher_complaint_probability(
    spark, sample_dir, sample_db
):
    reviews = run_reference_sql(sample_db, "silver_reviews").to_pandas()
    is_training = reviews.review_score.between(1, 5) & (
        reviews.review_creation_date < "2018-07-01"
    )
    expected = reviews[
        (reviews.review_comment_message.fillna("").str.strip(" ") != "") & ~is_training
    ]
    predictions = queries.review_comment_model(spark, sample_dir).toPandas()
    assert sorted(predictions.review_id + predictions.order_id) == sorted(
        expected.review_id + expected.order_id
    )
    assert predictions.complaint_probability.between(0, 1).all()
    assert (
        compute_roc_auc(predictions.is_low_score, predictions.complaint_probability)
        >= 0.8
    )


def test_complaint_probabilities_ignore_case_and_unknown_words(spark):
    # Synthetic review comments.
    comments = [
        (1, "straße ruim"),
        (5, "bom"),
        (None, "Straße, RUIM"),
        (None, "STRASSE ruim novo"),
        (None, "\t?"),
    ]
    rows = [
        review("o1", score, f"r{i}", message=text)
        for i, (score, text) in enumerate(comments)
    ]
    reviews = get_commented_reviews(make_silver(spark, reviews=rows))
    predictions = dict(
        collect_sorted(
            ComplaintModel.fit(reviews).predict(reviews),
            "review_id",
            "complaint_probability",
        )
    )
    assert (
        predictions["r0"]
        == predictions["r2"]
        == predictions["r3"]
        > predictions["r4"]
        == 0.5
        > predictions["r1"]
    )


def test_category_model_beats_majority_class_baseline(spark, sample_dir):
    predictions = queries.product_category_model(spark, sample_dir).toPandas()
    labelled = predictions[predictions.product_category != "unknown"]
    assert set(predictions.suggested_category) <= set(labelled.product_category)
    assert predictions.confidence.between(0, 1).all()
    baseline_accuracy = labelled.product_category.value_counts(normalize=True).max()
    assert (
        labelled.suggested_category == labelled.product_category
    ).mean() >= 2 * baseline_accuracy


def test_category_model_has_no_target_leakage(spark, awkward_dir):
    products = members(Silver.from_raw(spark, awkward_dir), "product")
    predictions = suggest_categories(
        products.withColumn("product_category", col("product_id"))
    ).toPandas()
    assert predictions.suggested_category.isin(predictions.product_id).all()
    assert (predictions.suggested_category != predictions.product_id).all()


def test_small_labelled_set_is_split_across_folds(spark):
    measurement_exprs = (f"id + 1 AS {name}" for name in MEASUREMENTS)
    category_expr = (
        "if(pmod(xxhash64(string(id)), 10) = 0, 'lamps', 'unknown') AS product_category"
    )
    products = spark.range(200).selectExpr(
        "string(id) AS product_id", category_expr, *measurement_exprs
    )
    assert (
        collect_sorted(suggest_categories(products), "suggested_category")
        == [("lamps",)] * 200
    )


def test_forecast_extrapolates_linear_trend_and_ignores_data_after_cutoff(spark):
    days = [date(2016, 1, 1) + timedelta(offset) for offset in range(32)]
    star = make_star(
        spark,
        orders=[order(str(day), bought=str(day)) for day in days],
        order_items=[
            item(str(day), price=day.day if day.month == 1 else 9999) for day in days
        ],
    )
    assert collect_sorted(
        forecast_weekly_revenue(star, date(2016, 2, 1), weeks=2),
        "actual_revenue",
        "forecast_revenue",
    ) == [
        (0, pytest.approx(sum(range(39, 46)))),
        (9999, pytest.approx(sum(range(32, 39)))),
    ]
