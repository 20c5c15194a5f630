"""Tests for error-prone Silver and Gold modelling rules, each using a minimal input."""

from datetime import date, datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit

from marketmart.gold.dimensions import (
    derive_calendar,
    build_entity_dimension,
    build_key_lookups,
)
from marketmart.gold.fact import fact_order_items, get_item_rejection_reasons
from marketmart.gold.orders import (
    DELIVERY_COLUMNS,
    get_latest_reviews,
    summarize_payments,
    with_delivery_features,
)
from marketmart.gold.stable_keys import SurrogateKeyStore
from marketmart.rules import Calendar
from marketmart.silver.clean import Silver
from marketmart.sources.tables import DataFrameTables
from tests.marketplace import (
    item,
    order,
    payment,
    geo_point,
    make_raw_tables,
    review,
    row,
    make_silver,
)
from tests.support import assert_same_table, make_df, collect_sorted


def test_deduplication_compares_values_after_casting(spark):
    silver = make_silver(
        spark, orders=[order("o1", bought=""), order("o1", bought="2017-03-02")]
    )
    assert collect_sorted(silver.read("orders", "order_purchase_timestamp")) == [
        (datetime(2017, 3, 2),)
    ]


@pytest.mark.parametrize("table", ["orders", "reviews"])
def test_column_pruning_does_not_affect_deduplication(spark, awkward_dir, table):
    silver = Silver.from_raw(spark, awkward_dir)
    full_table = silver.read(table).toArrow()
    for column in full_table.column_names:
        assert_same_table(silver.read(table, column), full_table.select([column]))


def test_extra_columns_pass_through_silver(spark):
    raw = make_raw_tables(spark)
    silver = Silver(
        DataFrameTables(
            {
                name: raw.read(name).withColumn("x.y", lit(1))
                for name in ("orders", "customers")
            }
        )
    )
    assert (
        silver.read("orders").first()["x.y"]
        == silver.read("customers").first()["x.y"]
        == 1
    )


def test_strict_silver_raises_on_unparseable_timestamp(spark):
    with pytest.raises(SparkRuntimeException, match="Unreadable time"):
        Silver(
            make_raw_tables(spark, orders=[order("o1", delivered="soon")]),
            strict_times=True,
        ).read("orders").collect()


def test_geolocation_uses_most_frequent_spelling_and_its_mean_coordinates(spark):
    points = [
        geo_point(1, "São-Tomé", "sp", -10.0),
        geo_point(1, " sao tome ", lat=-20.0),
        geo_point(1, "sao tone", lat=5.0),
    ]
    tied_points = [geo_point(2, None), geo_point(2, "b", "zz", None), geo_point(2, "c")]
    assert collect_sorted(
        make_silver(spark, geolocation=points + tied_points).read("geolocation")
    ) == [
        (1, "sao tome", "SP", -15.0, -45.0, "Sao Paulo"),
        (2, "b", "ZZ", None, -45.0, None),
    ]


def test_missing_and_untranslated_categories_are_unknown(spark):
    products = [
        row("products", f"p{i}", category, 1, 1, 1, 1)
        for i, category in enumerate(["lampadas", "LAMPADAS", None])
    ]
    dim_df = build_entity_dimension(make_silver(spark, products=products), "product")
    assert collect_sorted(dim_df, "product_key", "product_category") == [
        (1, "lamps"),
        (2, "unknown"),
        (3, "unknown"),
    ]


def test_payment_type_comes_from_largest_single_payment(spark):
    payments = [
        payment("o1", 1, "voucher", 30),
        payment("o1", 2, "voucher", 30),
        payment("o1", 3, "card", 40),
        payment("o2", 1, "card", None),
        payment("o2", 2, None, -5),
        payment("o2", 3, "voucher", -5),
    ]
    summary_df = summarize_payments(
        make_silver(spark, payments=payments).read("payments")
    )
    assert collect_sorted(summary_df) == [
        ("o1", "card", 100, 3, 1),
        ("o2", None, -10, 3, 1),
    ]


def test_latest_review_is_selected_even_with_null_score(spark):
    reviews = [
        review("o1", 1, "z", None),
        review("o1", 2, "a", "2017-03-12"),
        review("o1", None, "b", "2017-03-12"),
    ]
    latest_df = get_latest_reviews(make_silver(spark, reviews=reviews).read("reviews"))
    assert collect_sorted(latest_df, "review_id", "review_score", "review_count") == [
        ("b", None, 3)
    ]


def test_estimate_accuracy_bucket_boundaries(spark):
    orders = [
        order(f"o{day}", delivered=f"2017-03-{day}")
        for day in (14, 15, 19, 20, 21, 25, 26)
    ]
    features_df = with_delivery_features(
        make_silver(spark, orders=orders).read("orders")
    )
    buckets = dict(
        collect_sorted(features_df, "estimate_accuracy_days", "bucket_sort_order")
    )
    assert buckets == {6: 1, 5: 2, 1: 2, 0: 3, -1: 4, -5: 4, -6: 5}


def test_delivery_features_handle_edge_cases(spark):
    orders = [
        order("during the promised day", delivered="2017-03-20 10:00:00"),
        order("without a delivery time", delivered=None),
        order("without an estimate", status="canceled", promised=None),
    ]
    features_df = with_delivery_features(
        make_silver(spark, orders=orders).read("orders")
    )
    assert collect_sorted(features_df, "order_id", *DELIVERY_COLUMNS) == [
        ("during the promised day", 1, 0, 19, 1, 0, "Exactly on estimate", 3),
        ("without a delivery time", 0, 1, None, 0, None, None, None),
        ("without an estimate", 1, 0, 8, 0, None, "Much later", 5),
    ]


def test_review_and_payment_joins_do_not_fan_out_items(spark):
    silver = make_silver(
        spark,
        order_items=[item("o1", item_id) for item_id in (1, 2, 3, 3)],
        reviews=[
            review("o1", 1, "a", "2017-03-10"),
            review("o1", 4, "b", "2017-03-11"),
        ],
        payments=[payment("o1", 1), payment("o1", 2)],
    )
    fact_df = fact_order_items(silver, build_key_lookups(spark, silver), Calendar())
    assert collect_sorted(
        fact_df, "order_item_id", "review_score", "total_payment_value"
    ) == [(item_id, 4, 20) for item_id in "123"]


def test_rejected_item_gets_first_matching_reason(spark):
    orders = [
        order("o1"),
        order("o2", customer=None, bought=None),
        order("o3", bought="2019-01-01"),
    ]
    items = [
        item("o1", 1),
        item("o9", 2, seller=None),
        item("o2", 3, seller=None),
        item("o3", 4, seller="s9", product=None),
        item("o3", 5, product="p9"),
        item("o3", 6),
    ]
    silver = make_silver(spark, orders=orders, order_items=items)
    reasons = [
        None,
        "missing_order",
        "missing_customer",
        "missing_seller",
        "missing_product",
        "outside_calendar",
    ]
    assert collect_sorted(
        get_item_rejection_reasons(silver, Calendar()), "order_item_id", "reason"
    ) == list(enumerate(reasons, start=1))
    assert derive_calendar(silver) == Calendar(date(2017, 1, 1), date(2019, 12, 31))


def test_surrogate_keys_are_stable_across_loads(spark, tmp_path):
    for load_id, seller_ids in [(1, "mz"), (2, "aamn"), (2, "aamn"), (3, "b")]:
        key_store = SurrogateKeyStore(spark, str(tmp_path), "seller")
        key_store.add(
            make_df(
                spark, "seller_id string", [(seller_id,) for seller_id in seller_ids]
            ),
            load_id,
        )
    assert collect_sorted(key_store.read()) == [
        ("a", 3, 2),
        ("b", 5, 3),
        ("m", 1, 1),
        ("n", 4, 2),
        ("z", 2, 1),
    ]
