from collections import Counter
from statistics import mean

import pytest

from marketmart.gold.build import build_gold
from marketmart.gold.dimensions import ATTRIBUTES
from marketmart.gold.fact import FACT_TYPES
from marketmart.gold.star import DATE_COLUMNS, LiveStar, StoredStar
from marketmart.measures.catalog import MEASURES
from marketmart.measures.cube import GROUPING_ID_BITS, sales_cube
from marketmart.measures.evaluation import evaluate
from marketmart.measures.model import ratio
from marketmart.silver.clean import Silver
from marketmart.sources.tables import TableFolder
from tests.marketplace import item, order, review, row, make_star
from tests.support import assert_same_table, collect_sorted

MEMBER_COLUMNS = [
    name for entity in ATTRIBUTES for name in (f"{entity}_id", *ATTRIBUTES[entity])
]
STAR_COLUMNS = [*FACT_TYPES, *DATE_COLUMNS, *MEMBER_COLUMNS]


@pytest.fixture(scope="module")
def star(spark, awkward_dir, tmp_path_factory):
    gold = TableFolder(spark, str(tmp_path_factory.mktemp("gold")))
    build_gold(Silver.from_raw(spark, awkward_dir), gold)
    return StoredStar(gold)


def compute_expected_measures(
    fact_rows: list[dict], conditions: list[tuple[str, list]]
) -> dict:
    """Compute all 19 measures in plain Python over the rows matching the (column, allowed values) conditions."""

    def get_values(column, ignore_filter=None):
        rows = [
            r
            for r in fact_rows
            if all(
                r[name] in allowed
                for name, allowed in conditions
                if name != ignore_filter
            )
        ]
        return (
            rows
            if column is None
            else [r[column] for r in rows if r[column] is not None]
        )

    def total(column):
        return sum(get_values(column)) if get_values(column) else None

    def average(column):
        return float(mean(get_values(column))) if get_values(column) else None

    def safe_divide(a, b):
        return float(a / b) if a is not None and b else None

    revenue_by_city = Counter()
    for fact_row in get_values(None, ignore_filter="seller_city"):
        if fact_row["price"] is not None:
            revenue_by_city[fact_row["seller_city"]] += fact_row["price"]
    top_cities = [
        city
        for city in revenue_by_city
        if revenue_by_city[city] == max(revenue_by_city.values())
    ]
    order_count = len(set(get_values("order_id"))) or None
    delivered_count = (
        sum(get_values("is_delivered", ignore_filter="is_delivered")) or None
    )
    late_rate = safe_divide(
        sum(get_values("is_late_delivery", ignore_filter="is_late_delivery")) or None,
        delivered_count,
    )
    reviewed_count = len(get_values("review_score")) or None
    reviewed_and_delivered = [
        r
        for r in get_values(None)
        if None not in (r["review_score"], r["delivery_days"])
    ]
    return {
        "total_revenue": total("price"),
        "total_orders": order_count,
        "average_order_value": safe_divide(total("price"), order_count),
        "total_items_sold": len(get_values(None)) or None,
        "average_item_price": average("price"),
        "top_seller_city": (
            (top_cities[0] or "").capitalize() if len(top_cities) == 1 else ""
        ),
        "top_seller_city_revenue": (
            sum(revenue_by_city[city] for city in top_cities) if top_cities else None
        ),
        "average_delivery_days": average("delivery_days"),
        "avg_estimate_accuracy_days": average("estimate_accuracy_days"),
        "delivered_items": len(get_values("delivery_days")) or None,
        "total_delivered": delivered_count,
        "late_delivery_rate": late_rate,
        "on_time_delivery_rate": 1 - (late_rate or 0.0),
        "freight_ratio": safe_divide(
            total("freight_value"),
            (total("price") or 0) + (total("freight_value") or 0),
        ),
        "total_customers": len(set(get_values("customer_key"))) or None,
        "average_review_score": average("review_score"),
        "reviewed_items": reviewed_count,
        "reviewed_and_delivered_items": len(reviewed_and_delivered) or None,
        "review_score_percentage": safe_divide(
            reviewed_count,
            sum(map(bool, get_values("review_score", ignore_filter="review_score"))),
        ),
    }


@pytest.mark.parametrize(
    ("by", "filters"),
    [
        ([], {}),
        ([], {"is_delivered": [7]}),
        ([], {"year": [1999]}),
        (["customer_state", "quarter"], {"product_category": ["lamps", "unknown"]}),
        (["seller_city"], {"is_late_delivery": [0]}),
        (
            ["review_score", "is_delivered"],
            {"review_score": [0, 1, 5], "seller_city": ["sao ton", "Vila Branda", ""]},
        ),
    ],
)
def test_all_measures_match_reference_implementation(star, by, filters):
    assert_measures_match_expected(star, list(MEASURES), by, filters)


@pytest.mark.parametrize(
    "by", [["review_score"], ["customer_state", "is_delivered", "is_late_delivery"]]
)
def test_overriding_flag_and_score_filters_does_not_materialize(star, by, monkeypatch):
    monkeypatch.delattr("marketmart.measures.evaluation.materialize")
    measures = [
        "total_orders",
        "total_delivered",
        "late_delivery_rate",
        "review_score_percentage",
    ]
    assert_measures_match_expected(star, measures, by, {"review_score": [0, 1, 5]})


def assert_measures_match_expected(star, measures, by, filters):
    fact_rows = star.items(*STAR_COLUMNS).toArrow().to_pylist()
    filtered_rows = [
        r
        for r in fact_rows
        if all(r[name] in allowed for name, allowed in filters.items())
    ]
    groups = {tuple(r[name] for name in by) for r in filtered_rows} if by else {()}
    predicates = {
        name: lambda column, allowed=allowed: column.isin(allowed)
        for name, allowed in filters.items()
    }

    result = evaluate(star, measures, by, predicates).collect()
    assert groups
    assert Counter(actual[: len(by)] for actual in result) == Counter(groups)
    for actual in result:
        expected = compute_expected_measures(
            fact_rows, [*filters.items(), *((name, [actual[name]]) for name in by)]
        )
        assert {name: actual[name] for name in measures} == pytest.approx(
            {name: expected[name] for name in measures}
        )


def test_stored_star_matches_live_star(spark, awkward_dir, star):
    columns = [
        name
        for name in STAR_COLUMNS
        if name not in ("customer_key", "seller_key", "product_key")
    ]
    live_star = LiveStar.from_raw(spark, awkward_dir)
    assert_same_table(star.items(*columns), live_star.items(*columns))
    assert_same_table(star.dates(), live_star.dates())


def test_sales_cube_matches_directly_evaluated_subtotals(star):
    cube = sales_cube(star)
    by = list(GROUPING_ID_BITS)
    subtotals = [
        [name for name in by if not grouping_id & GROUPING_ID_BITS[name]]
        for grouping_id in range(8)
    ]
    assert_same_table(cube, evaluate(star, cube.columns[4:], by, subtotals=subtotals))


def test_averages_are_computed_at_item_grain(spark):
    star = make_star(
        spark,
        orders=[order("o1"), order("o2")],
        order_items=[item("o1", 1), item("o1", 2), item("o1", 3), item("o2")],
        reviews=[review("o1", 5), review("o2", 1)],
    )
    measures = ["average_review_score", "late_delivery_rate", "on_time_delivery_rate"]
    assert collect_sorted(evaluate(star, measures)) == [(4.0, None, 1.0)]


def test_top_seller_city_tie_returns_blank_name_and_summed_revenue(spark):
    star = make_star(
        spark,
        sellers=[
            row("sellers", f"s{n}", None, city, "SP")
            for n, city in enumerate(["a", "b", "c"])
        ],
        order_items=[
            item("o1", n, seller=f"s{n}", price=price)
            for n, price in enumerate([100, 100, 99])
        ],
    )
    top_city = evaluate(
        star,
        ["top_seller_city", "top_seller_city_revenue"],
        ["seller_id"],
        subtotals=[()],
    )
    assert collect_sorted(top_city) == [
        (0, "s0", "A", 100),
        (0, "s1", "B", 100),
        (0, "s2", "C", 99),
        (1, None, "", 200),
    ]


def test_evaluates_custom_measures(spark):
    star = make_star(
        spark,
        orders=[order("o1"), order("o2", delivered=None)],
        order_items=[
            item("o1", 1, price=10),
            item("o1", 2, price=50),
            item("o2", price=40),
        ],
    )
    revenue = MEASURES["total_revenue"]
    measures = {
        "premium": revenue.keep_filter("price", lambda price: price >= 50),
        "share": ratio(revenue, revenue.remove_filter("is_delivered")),
        "pending": revenue.replace_filter("is_delivered", lambda flag: flag == 0),
        # The inner measure replaces the filter on this column, so the outer filter has no effect.
        "overruled": MEASURES["total_delivered"].keep_filter(
            "is_delivered", lambda flag: flag == 0
        ),
    }
    assert collect_sorted(evaluate(star, measures, ["is_delivered"])) == [
        (0, None, 0.4, 40, 2),
        (1, 50, 0.6, 40, 2),
    ]


def test_invalid_measure_or_subtotal_raises_descriptive_error(star):
    with pytest.raises(ValueError, match="Unknown measures .'profit'."):
        evaluate(star, ["profit"])
    with pytest.raises(ValueError, match="not .'month'."):
        evaluate(star, ["total_revenue"], ["year"], subtotals=[["month"]])
