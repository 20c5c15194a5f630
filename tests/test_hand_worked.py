"""Tests with hand-calculated expected results, to catch logic errors shared by a query and its reference SQL."""

from datetime import date

import pytest

from marketmart.catalog import all_queries
from tests.marketplace import (
    item,
    make_marketplace,
    order,
    payment,
    geo_point,
    review,
    row,
    write_raw_tables,
)
from tests.support import collect_sorted


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: all_queries()[name](
        spark, write_raw_tables(tmp_path, make_marketplace(**tables))
    )


def test_fanout_breakdown_separates_extra_reviews_from_item_multiplication(run):
    items = [item("o1", 1), item("o1", 2), item("o1", 3), item("unreviewed")]
    reviews = [
        review(order_id, review_id=review_id)
        for order_id in ("o1", "without items")
        for review_id in ("r1", "r2")
    ]
    assert collect_sorted(
        run("fanout_breakdown", order_items=items, reviews=reviews)
    ) == [(4, 7, 3, 1, 2, 1)]


def test_join_fanout_audit_reports_row_count_change_per_join(run):
    orphan_items = [
        item("no order"),
        item("o1", 3, seller="nobody"),
        item("o1", 4, product=None),
    ]
    audit = run(
        "join_fanout_audit",
        orders=[
            order("o1"),
            order("stranger's", customer="nobody"),
            order("early", bought="2015-12-31 23:59:59"),
        ],
        order_items=[
            item("o1", 1),
            item("o1", 2),
            item("stranger's"),
            item("early"),
            *orphan_items,
        ],
        reviews=[review("o1", review_id="r1"), review("o1", review_id="r2")],
        payments=[payment("o1", number) for number in (1, 2, 3)],
    )
    assert [step[2] for step in collect_sorted(audit)] == [7, 6, 5, 4, 3, 2, 4, 12, 2]
    assert [step[3] for step in collect_sorted(audit)] == [
        None,
        -1,
        -1,
        -1,
        -1,
        -1,
        2,
        8,
        -10,
    ]


def test_order_is_open_until_delivery_date_and_overdue_after_estimated_date(run):
    orders = [
        order(
            "slow",
            bought="2017-03-01 23:00:00",
            promised="2017-03-02",
            delivered="2017-03-04 01:00:00",
        ),
        order(
            "unpromised",
            status=None,
            bought="2017-03-03",
            promised=None,
            delivered="2017-03-04",
        ),
        order("same day", bought="2017-03-01", delivered="2017-03-01 18:00:00"),
        order("canceled", status="canceled", delivered=None),
        order(
            "from before",
            bought="2015-12-01",
            promised="2015-12-09",
            delivered="2016-01-02",
        ),
    ]
    assert collect_sorted(run("open_order_backlog", orders=orders)) == [
        (date(2016, 1, 1), "SP", 1, 1),
        (date(2017, 3, 1), "SP", 1, 0),
        (date(2017, 3, 2), "SP", 1, 0),
        (date(2017, 3, 3), "SP", 2, 1),
    ]


def test_stage_duration_percentiles_are_not_interpolated(run):
    approval_times = ["09:59:59", "10:00:10", "10:00:20", "10:00:30", "10:01:40"]
    orders = [
        row(
            "orders",
            t,
            "c1",
            None,
            "2017-03-05 10:00:00",
            f"2017-03-05 {t}",
            *[None] * 3,
        )
        for t in approval_times
    ]
    assert collect_sorted(run("order_stage_durations", orders=orders)) == [
        (date(2017, 3, 1), "approval", 4, 1, 40, 20, 100)
    ]


def test_cohort_retention_uses_calendar_months(run):
    purchases = [
        ("c1", "2016-12-31"),
        ("c1", "2017-01-01"),
        ("c1", "2017-01-30"),
        ("c2", "2016-12-01"),
    ]
    cohorts = run(
        "customer_cohort_retention",
        customers=[
            row("customers", customer_id, 1000, "vila", "SP")
            for customer_id in ("c1", "c2")
        ],
        orders=[order(day, customer_id, bought=day) for customer_id, day in purchases],
        order_items=[item(day) for _, day in purchases],
    )
    assert collect_sorted(cohorts) == [
        (date(2016, 12, 1), 0, 2, 2, 1, 20),
        (date(2016, 12, 1), 1, 1, 2, 0.5, 20),
    ]


def make_daily_sales(prices_by_day):
    return {
        "orders": [order(day, bought=day) for day in prices_by_day],
        "order_items": [item(day, price=price) for day, price in prices_by_day.items()],
    }


def test_revenue_spike_is_at_least_twice_the_trailing_four_week_mean(run):
    daily_revenue = run(
        "revenue_spike_days",
        **make_daily_sales({"2016-01-28": 280, "2016-01-29": 20, "2016-01-30": 21}),
    )
    assert daily_revenue.count() == 1096
    assert collect_sorted(daily_revenue.filter("revenue > 0")) == [
        (date(2016, 1, 28), 280, None, False),
        (date(2016, 1, 29), 20, 10, True),
        (date(2016, 1, 30), 21, pytest.approx(300 / 28), False),
    ]


def test_seasonality_averages_over_all_calendar_days(run):
    """March had five Wednesdays in 2016 and 2017, and four in 2018."""
    seasonality = run("revenue_seasonality", **make_daily_sales({"2017-03-01": 28}))
    assert seasonality.count() == 84
    assert collect_sorted(seasonality.filter("revenue > 0")) == [
        ("March", "Wednesday", 14, 28, 2, pytest.approx(1096 / 14))
    ]


def test_coordinate_outlier_trace_identifies_sign_errors(run):
    coordinates = [
        (-20.0, -45.0),
        (-20.0, 45.0),
        (20.0, -45.0),
        (20.0, 45.0),
        (80.0, -45.0),
    ]
    trace = run(
        "coordinate_outlier_trace",
        geolocation=[geo_point(1000, lat=lat, lng=lng) for lat, lng in coordinates],
    )
    fixes = [None, "longitude", "latitude", "both", "none"]
    assert collect_sorted(trace) == [
        (1000, *point, 1, 1, fix is not None, fix)
        for point, fix in zip(coordinates, fixes)
    ]


def test_city_spellings_cluster_transitively_only_through_shared_zip_prefixes(run):
    points = [
        *[geo_point(1, "Vila")] * 3,
        geo_point(1, "vil"),
        geo_point(2, "vil"),
        geo_point(2, "vi📦"),
        geo_point(3, "vilas"),
    ]
    points += [
        geo_point(1, "ivla"),
        geo_point(1, "vilo", "RJ"),
        geo_point(4, ""),
        geo_point(4, "$"),
    ]
    assert collect_sorted(run("city_spelling_clusters", geolocation=points)) == [
        ("RJ", "vilo", 1, "vilo", 1),
        ("SP", "", 1, "", 2),
        ("SP", "$", 1, "", 2),
        ("SP", "ivla", 1, "ivla", 1),
        ("SP", "vil", 2, "vila", 3),
        ("SP", "vila", 3, "vila", 3),
        ("SP", "vilas", 1, "vilas", 1),
        ("SP", "vi📦", 1, "vila", 3),
    ]


def test_long_city_names_are_compared_without_truncation(run):
    long_name = "ab" * 50_000
    points = [
        geo_point(1, name)
        for name in (
            long_name,
            long_name[:70_000] + "x" + long_name[70_000:],
            long_name[:-2] + "yy",
        )
    ]
    assert collect_sorted(
        run("city_spelling_clusters", geolocation=points), "cluster_spellings"
    ) == [(1,), (2,), (2,)]


def test_date_dimension_covers_full_order_years(run):
    dates = collect_sorted(
        run(
            "gold_dim_date_from_orders",
            **make_daily_sales({"2019-12-31": 1, "2020-01-01": 1}),
        ),
        "date",
    )
    assert (dates[0], dates[-1], len(dates)) == (
        (date(2019, 1, 1),),
        (date(2020, 12, 31),),
        365 + 366,
    )


def test_missing_zip_prefixes_counts_distinct_customers_and_sellers(run):
    customer_prefixes = [("c1", 7), ("c1", 7), ("c2", 7), ("c3", None), ("c4", 1000)]
    customers = [
        row("customers", customer_id, prefix, "vila", "SP")
        for customer_id, prefix in customer_prefixes
    ]
    sellers = [row("sellers", "s1", 8, "vila", "SP")]
    assert collect_sorted(
        run("missing_zip_prefixes", customers=customers, sellers=sellers)
    ) == [(7, 2, 0), (8, 0, 1)]


def test_surcharge_is_payment_in_excess_of_item_total(run):
    payments_by_order = {"o1": (1, "10.01"), "o2": (6, 10), "o3": (6, 13)}
    surcharges = run(
        "payment_surcharge_by_installments",
        orders=list(map(order, payments_by_order)),
        order_items=list(map(item, payments_by_order)),
        payments=[
            payment(order_id, value=value, installments=count)
            for order_id, (count, value) in payments_by_order.items()
        ],
    )
    assert collect_sorted(surcharges) == [
        (1, 1, 0, pytest.approx(0.001)),
        (6, 2, 1, pytest.approx(3 / 20)),
    ]
