"""The fact table: one row per order item with a matching order, customer, seller, product and purchase date.

Order-level values are repeated on each item, so averages over the fact table weight orders by item count.
``total_payment_value`` must be counted once per order, never summed across items.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, isnull, lit, when

from marketmart.functions.ids import pack_id, unpack_id
from marketmart.functions.numbers import MONEY_TOTAL
from marketmart.functions.times import date_key
from marketmart.gold.dimensions import ENTITY_TYPES, members
from marketmart.gold.orders import (
    get_latest_reviews,
    summarize_payments,
    with_delivery_features,
)
from marketmart.operators.joins import lookup_join
from marketmart.rules import Calendar
from marketmart.sources.schemas import MONEY_TYPE, PURCHASED
from marketmart.sources.tables import Tables

FACT_TABLE = "fact_order_items"
FACT_TYPES = {
    "customer_key": "bigint",
    "seller_key": "bigint",
    "product_key": "bigint",
    "order_date_key": "int",
    "order_id": "string",
    "order_item_id": "string",
    "price": MONEY_TYPE,
    "freight_value": MONEY_TYPE,
    "review_score": "int",
    "payment_type": "string",
    "total_payment_value": MONEY_TOTAL,
    "payment_count": "bigint",
    "max_installments": "int",
    "is_delivered": "int",
    "status_date_mismatch": "int",
    "delivery_days": "int",
    "is_late_delivery": "int",
    "estimate_accuracy_days": "int",
    "estimate_accuracy_bucket": "string",
    "bucket_sort_order": "int",
}

ITEM_COLUMNS = (
    "order_id",
    "order_item_id",
    "product_id",
    "seller_id",
    "price",
    "freight_value",
)

# Join keys that are packed to reduce shuffle size. There are few sellers, so seller ids are rarely shuffled.
_PACKED_ID_COLUMNS = ("order_id", "customer_id", "product_id")

# Partition columns of the published fact table. Rows are sorted by date within each partition.
FACT_PARTITIONS = {
    "year": "int(order_date_key DIV 10000)",
    "month": "int(order_date_key DIV 100 % 100)",
}

# Reasons for excluding an item from the fact table, in order of precedence.
REJECTION_REASONS = (
    "missing_order",
    "missing_customer",
    "missing_seller",
    "missing_product",
    "outside_calendar",
)


def fact_order_items(
    silver: Tables, dimensions: Tables, calendar: Calendar
) -> DataFrame:
    """Build the fact table with surrogate keys from ``dim_customer``, ``dim_seller`` and ``dim_product``."""
    orders = _orders(silver).filter(calendar.contains(PURCHASED))
    return _select_fact_columns(
        join_items(
            _read_items(silver),
            orders,
            _read_dimension_keys(dimensions),
            details=_build_order_details(silver),
        )
    )


def validate_items(silver: Tables, dimensions: Tables, calendar: Calendar) -> DataFrame:
    """Return every Silver item with the fact columns (null where unmatched) and its rejection ``reason``."""
    validated = _join_and_validate_items(
        _read_items(silver),
        _orders(silver),
        _read_dimension_keys(dimensions),
        calendar,
        _build_order_details(silver),
    )
    return _select_fact_columns(validated, "reason")


def get_item_rejection_reasons(silver: Tables, calendar: Calendar) -> DataFrame:
    """Return every Silver item with its rejection ``reason``, which is null for items included in the fact table."""
    items = silver.read(
        "order_items", "order_id", "order_item_id", "product_id", "seller_id", "price"
    )
    orders = silver.read("orders", "order_id", "customer_id", PURCHASED)
    lookups = {
        entity_type: members(silver, entity_type, ()) for entity_type in ENTITY_TYPES
    }
    return _join_and_validate_items(items, orders, lookups, calendar).select(
        "order_id", "order_item_id", "price", "reason"
    )


def join_items(
    items: DataFrame,
    orders: DataFrame,
    lookups: Mapping[str, DataFrame],
    how: str = "inner",
    details: Sequence[DataFrame] = (),
) -> DataFrame:
    """Join items to their orders and to the customer, seller and product ``lookups``.

    Customers are joined to orders because there are fewer orders than items. The wide order rows are joined last,
    so they are shuffled once instead of with every item join. For the same reason, ``details`` (tables with at
    most one row per order) are joined to orders only after the customer join.
    """
    for entity_type in ("seller", "product"):
        items = lookup_join(items, lookups[entity_type], f"{entity_type}_id", how)
    orders = lookup_join(orders, lookups["customer"], "customer_id", how)
    for detail in details:
        # Neither side is skewed, so a plain join can reuse the shuffle from the preceding aggregation.
        orders = orders.join(detail, "order_id", "left")
    return lookup_join(items, orders, "order_id", how)


def _join_and_validate_items(
    items: DataFrame,
    orders: DataFrame,
    lookups: Mapping[str, DataFrame],
    calendar: Calendar,
    details: Sequence[DataFrame] = (),
) -> DataFrame:
    flagged = {
        entity_type: rows.withColumn(f"_has_{entity_type}", lit(True))
        for entity_type, rows in {"order": orders, **lookups}.items()
    }
    joined = join_items(items, flagged["order"], flagged, "left", details)
    return joined.withColumn("reason", _rejection_reason(calendar))


def _rejection_reason(calendar: Calendar) -> Column:
    missing_reasons = [
        when(isnull(f"_has_{entity_type}"), f"missing_{entity_type}")
        for entity_type in ("order", *ENTITY_TYPES)
    ]
    return coalesce(
        *missing_reasons,
        when(calendar.contains(PURCHASED), None).otherwise("outside_calendar"),
    )


def _read_items(silver: Tables) -> DataFrame:
    return _pack_id_columns(silver.read("order_items", *ITEM_COLUMNS))


def _orders(silver: Tables) -> DataFrame:
    return with_delivery_features(_pack_id_columns(silver.read("orders"))).withColumn(
        "order_date_key", date_key(PURCHASED)
    )


def _build_order_details(silver: Tables) -> list[DataFrame]:
    reviews, payments = (
        _pack_id_columns(silver.read(name)) for name in ("reviews", "payments")
    )
    return [
        get_latest_reviews(reviews).select("order_id", "review_score"),
        summarize_payments(payments),
    ]


def _read_dimension_keys(dimensions: Tables) -> dict[str, DataFrame]:
    return {
        entity_type: _pack_id_columns(
            dimensions.read(
                f"dim_{entity_type}", f"{entity_type}_id", f"{entity_type}_key"
            )
        )
        for entity_type in ENTITY_TYPES
    }


def _pack_id_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {name: pack_id(name) for name in _PACKED_ID_COLUMNS if name in rows.columns}
    )


def _select_fact_columns(rows: DataFrame, *extra_columns: str) -> DataFrame:
    rows = rows.withColumn("order_id", unpack_id("order_id"))
    return rows.selectExpr(
        *(f"CAST({name} AS {type_name})" for name, type_name in FACT_TYPES.items()),
        *extra_columns,
    )
