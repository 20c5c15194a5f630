"""Schemas of the marketplace exports: nine tables and two incremental feeds. Source timestamps arrive as strings."""

from dataclasses import dataclass


@dataclass(frozen=True)
class ExportSpec:
    """The schema and key of an exported table.

    ``types`` maps column names to types, in column order. ``key`` is the business key, which may be duplicated
    across overlapping exports. ``times`` lists the string columns that hold timestamps.
    """

    types: dict[str, str]
    key: tuple[str, ...]
    times: tuple[str, ...] = ()

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return to_ddl(self.types)


def to_ddl(column_types: dict[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string for Spark readers."""
    return ", ".join(
        f"{quoted(name)} {type_name}" for name, type_name in column_types.items()
    )


def quoted(name: str) -> str:
    """Quote a column name with backticks so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


MONEY_TYPE = "decimal(18,2)"

PURCHASED = "order_purchase_timestamp"
APPROVED = "order_approved_at"
DISPATCHED = "order_delivered_carrier_date"
DELIVERED = "order_delivered_customer_date"
PROMISED = "order_estimated_delivery_date"
ORDER_TIMES = (PURCHASED, APPROVED, DISPATCHED, DELIVERED, PROMISED)

SOURCES = {
    "orders": ExportSpec(
        {
            "order_id": "string",
            "customer_id": "string",
            "order_status": "string",
            **dict.fromkeys(ORDER_TIMES, "string"),
        },
        key=("order_id",),
        times=ORDER_TIMES,
    ),
    "order_items": ExportSpec(
        {
            "order_id": "string",
            "order_item_id": "bigint",
            "product_id": "string",
            "seller_id": "string",
            "shipping_limit_date": "string",
            "price": MONEY_TYPE,
            "freight_value": MONEY_TYPE,
        },
        key=("order_id", "order_item_id"),
        times=("shipping_limit_date",),
    ),
    "payments": ExportSpec(
        {
            "order_id": "string",
            "payment_sequential": "bigint",
            "payment_type": "string",
            "payment_installments": "int",
            "payment_value": MONEY_TYPE,
        },
        key=("order_id", "payment_sequential"),
    ),
    "reviews": ExportSpec(
        {
            "review_id": "string",
            "order_id": "string",
            "review_score": "int",
            "review_comment_title": "string",
            "review_comment_message": "string",
            "review_creation_date": "string",
            "review_answer_timestamp": "string",
        },
        key=("review_id", "order_id"),
        times=("review_creation_date", "review_answer_timestamp"),
    ),
    "customers": ExportSpec(
        {
            "customer_id": "string",
            "customer_zip_code_prefix": "bigint",
            "customer_city": "string",
            "customer_state": "string",
        },
        key=("customer_id",),
    ),
    "sellers": ExportSpec(
        {
            "seller_id": "string",
            "seller_zip_code_prefix": "bigint",
            "seller_city": "string",
            "seller_state": "string",
        },
        key=("seller_id",),
    ),
    "products": ExportSpec(
        {
            "product_id": "string",
            "product_category_name": "string",
            "product_weight_g": "int",
            "product_length_cm": "int",
            "product_height_cm": "int",
            "product_width_cm": "int",
        },
        key=("product_id",),
    ),
    "category_translation": ExportSpec(
        {"product_category_name": "string", "product_category_name_english": "string"},
        key=("product_category_name",),
    ),
    "geolocation": ExportSpec(
        {
            "geolocation_zip_code_prefix": "bigint",
            "geolocation_lat": "double",
            "geolocation_lng": "double",
            "geolocation_city": "string",
            "geolocation_state": "string",
        },
        key=("geolocation_zip_code_prefix",),
    ),
}

FEEDS = {
    "order_updates": ExportSpec(
        {
            "update_id": "bigint",
            "updated_at": "timestamp_ntz",
            **SOURCES["orders"].types,
        },
        key=("update_id",),
        times=ORDER_TIMES,
    ),
    "review_files": ExportSpec(
        {"file_name": "string", "landed_at": "timestamp_ntz", "csv_text": "string"},
        key=("file_name",),
    ),
}

EXPORTS = {**SOURCES, **FEEDS}
