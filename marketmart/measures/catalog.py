"""The 19 sales, logistics and customer measures. Counts and averages are per item, not per order, unless stated."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, isnotnull, lit, zeroifnull

from marketmart.functions.numbers import MONEY_TOTAL, safe_divide
from marketmart.functions.text import sentence_case
from marketmart.measures.model import (
    Measure,
    combine_measures,
    count_of,
    distinct_count_of,
    top_member_of,
    mean_of,
    ratio,
    sum_of,
)


def _is_set(flag: Column) -> Column:
    return flag == 1


def _is_rating(score: Column) -> Column:
    """Check whether a score is an actual rating; 0 means unrated."""
    return score != 0


def _complement(rate: Column) -> Column:
    return 1 - zeroifnull(rate)


def _freight_share(price: Column, freight: Column) -> Column:
    return safe_divide(freight, zeroifnull(price) + freight)


def _city_label(leader: Column) -> Column:
    return coalesce(sentence_case(leader["member"]), lit(""))


def _city_revenue(leader: Column) -> Column:
    return leader["total"].cast(MONEY_TOTAL)


_item_count = count_of()
_revenue = sum_of("price")
_orders = distinct_count_of("order_id")
_top_city = top_member_of("seller_city", "price")

# Revenue excludes freight and includes orders of every status. top_seller_city is an empty string on a tie.
SALES_MEASURES = {
    "total_revenue": _revenue,
    "total_orders": _orders,
    "average_order_value": ratio(_revenue, _orders),
    "total_items_sold": _item_count,
    "average_item_price": mean_of("price"),
    "top_seller_city": combine_measures(_city_label, _top_city),
    "top_seller_city_revenue": combine_measures(_city_revenue, _top_city),
}

_delivered_count = _item_count.replace_filter("is_delivered", _is_set)
_late_rate = ratio(
    _item_count.replace_filter("is_late_delivery", _is_set), _delivered_count
)

# On a slice of undelivered items, delivered_items is null, while total_delivered overrides the is_delivered filter.
# The late rate is null when there are no late items, and the on-time rate is then 1.
LOGISTICS_MEASURES = {
    "average_delivery_days": mean_of("delivery_days"),
    "avg_estimate_accuracy_days": mean_of("estimate_accuracy_days"),
    "delivered_items": count_of("delivery_days"),
    "total_delivered": _delivered_count,
    "late_delivery_rate": _late_rate,
    "on_time_delivery_rate": combine_measures(_complement, _late_rate),
    "freight_ratio": combine_measures(
        _freight_share, _revenue, sum_of("freight_value")
    ),
}

_review_count = count_of("review_score")

# review_score_percentage is the slice's share, from 0 to 1, of the rated items across all scores.
CUSTOMER_MEASURES = {
    "total_customers": distinct_count_of("customer_key"),
    "average_review_score": mean_of("review_score"),
    "reviewed_items": _review_count,
    "reviewed_and_delivered_items": _review_count.keep_filter(
        "delivery_days", isnotnull
    ),
    "review_score_percentage": ratio(
        _review_count, _item_count.replace_filter("review_score", _is_rating)
    ),
}

MEASURES: dict[str, Measure] = {
    **SALES_MEASURES,
    **LOGISTICS_MEASURES,
    **CUSTOMER_MEASURES,
}
