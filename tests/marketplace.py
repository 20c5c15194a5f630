"""Small marketplace test datasets. All values are synthetic, and the invalid ones are intentional."""

import csv
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from marketmart.gold.star import LiveStar
from marketmart.silver.clean import Silver
from marketmart.sources.schemas import EXPORTS, SOURCES
from marketmart.sources.tables import DataFrameTables, create_small_df

Rows = list[dict[str, Any]]

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "decimal(18,2)": pa.decimal128(18, 2),
    "timestamp_ntz": pa.timestamp("us"),
}
REVIEW_HEADER = ",".join(EXPORTS["reviews"].types)


def row(table: str, *values: Any) -> dict[str, Any]:
    return dict(zip(EXPORTS[table].types, values, strict=True))


def money(amount: str | int | None) -> Decimal | None:
    return None if amount is None else Decimal(amount)


def order(
    order_id,
    customer="c1",
    status="delivered",
    bought="2017-03-01",
    delivered="2017-03-09",
    promised="2017-03-20",
):
    return row(
        "orders",
        order_id,
        customer,
        status,
        bought,
        bought,
        bought,
        delivered,
        promised,
    )


def item(order_id, number=1, product="p1", seller="s1", price=10, freight=0):
    return row(
        "order_items",
        order_id,
        number,
        product,
        seller,
        "2017-03-03",
        money(price),
        money(freight),
    )


def payment(order_id, number=1, payment_type="credit_card", value=10, installments=1):
    return row("payments", order_id, number, payment_type, installments, money(value))


def review(order_id, score=5, review_id="r1", creation_date="2017-03-10", message=None):
    return row(
        "reviews", review_id, order_id, score, None, message, creation_date, None
    )


def update(update_id, day, updated_order):
    return {
        "update_id": update_id,
        "updated_at": datetime(2017, 3, day),
        **updated_order,
    }


def geo_point(zip_prefix, city="vila", state="SP", lat=-20.0, lng=-45.0):
    return row("geolocation", zip_prefix, lat, lng, city, state)


def make_marketplace(**tables: Rows) -> dict[str, Rows]:
    """Build a valid dataset with a single order item, overriding the defaults with the given tables."""
    return {
        "orders": [order("o1")],
        "order_items": [item("o1")],
        "payments": [payment("o1")],
        "reviews": [review("o1")],
        "customers": [row("customers", "c1", 1000, "vila", "SP")],
        "sellers": [row("sellers", "s1", 1000, "vila", "SP")],
        "products": [row("products", "p1", "lampadas", 500, 10, 10, 10)],
        "category_translation": [row("category_translation", "lampadas", "lamps")],
        "geolocation": [geo_point(1000)],
        "order_updates": [],
        "review_files": [],
        **tables,
    }


def make_raw_tables(spark: SparkSession, **tables: Rows) -> DataFrameTables:
    tables = make_marketplace(**tables)
    return DataFrameTables(
        {
            name: create_small_df(spark, rows, EXPORTS[name].schema)
            for name, rows in tables.items()
        }
    )


def make_silver(spark: SparkSession, **tables: Rows) -> Silver:
    return Silver(make_raw_tables(spark, **tables))


def make_star(spark: SparkSession, **tables: Rows) -> LiveStar:
    return LiveStar(spark, make_silver(spark, **tables))


def write_export(path: Path, name: str, rows: Rows) -> None:
    schema = pa.schema(
        [
            (column, ARROW_TYPES[type_name])
            for column, type_name in EXPORTS[name].types.items()
        ]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_raw_tables(output_dir: Path, tables: dict[str, Rows]) -> str:
    for name, rows in tables.items():
        write_export(output_dir / f"raw_{name}.parquet", name, rows)
    return str(output_dir)


def write_csv_exports(output_dir: Path, tables: dict[str, Rows]) -> str:
    """Write the nine source tables as CSV, each with an extra leading column that is not in its schema."""
    for name, export in SOURCES.items():
        with open(
            output_dir / f"{name}.csv", "w", newline="", encoding="utf-8"
        ) as file:
            writer = csv.DictWriter(file, ["not_modelled", *export.types])
            writer.writeheader()
            writer.writerows(tables[name])
    return str(output_dir)


# Calendar boundaries, a daylight saving time gap in São Paulo, and invalid timestamp strings.
TIMES = [
    "2015-12-31 23:59:59",
    "2016-01-01",
    "2016-01-01 00:00:01",
    "2016-02-29 12:00:00",
    "2017-10-09",
    "2017-10-10",
    "2017-10-14 23:59:00",
    "2017-10-15",
    "2017-10-15 00:30:00",
    "2017-10-16 10:00:00",
    "2017-10-20",
    "2017-10-21",
    "2018-06-30 23:00:00",
    "2018-07-01",
    "2018-10-01 08:00:00",
    "2018-12-31 23:59:59",
    "2019-01-01",
]
INVALID_TIMES = [
    None,
    "",
    "n/a",
    "2017-02-30 10:15:00",
    "2017-3-1",
    " 2017-03-01",
    "2017-03-01T10:00:00",
]
CITIES = [
    None,
    "",
    "São-Tomé",
    " sao tome ",
    "SAO TOME",
    "sao tone",
    "sao ton",
    "sao  tome",
    "sa\u0303o tome",
    "vila\t",
    "Vila Branda",
    "vila branda",
    "😀 ville",
    "ｚille",
    "x" * 49 + "😀😀",
    "x" * 49 + "😀y",
]
STATES = [None, "SP", "SP", "sp", " RJ ", "RJ", "MG", "MGX", "ZZ"]
AMOUNTS = [None, "0", "-5", "10", "10", "10", "10.01", "10.02", "20", "20", "999.99"]
COMMENTS = [
    None,
    "",
    " ",
    "bom",
    'a, "b"\nc',
    "x\r\ny\r",
    "\\",
    '"',
    "#não 📦",
    " \tfim ",
]
STATUSES = [
    None,
    "delivered",
    "delivered",
    "delivered",
    "DELIVERED",
    "shipped",
    "canceled",
    "unavailable",
    "unknown",
]


def make_edge_case_marketplace(seed: int) -> dict[str, Rows]:
    """Generate rows from small pools of edge-case values so nulls, ties and boundary values often occur together."""
    rng = random.Random(seed)
    choice = rng.choice
    ids = {
        entity: [f"{entity[0]}{n}" for n in range(count)]
        for entity, count in dict(order=90, seller=8, product=14).items()
    }
    # The last two IDs sort in opposite order by UTF-16 code unit and by code point.
    ids["customer"] = [*(f"c{n}" for n in range(20)), "C1", "cｚ", "c😀"]

    def random_foreign_key(entity: str) -> str | None:
        return choice(ids[entity]) if rng.random() < 0.93 else choice([None, "nobody"])

    def random_order_id() -> str:
        return "o0" if rng.random() < 0.1 else random_foreign_key("order") or "late"

    def random_timestamp() -> str | None:
        return choice(TIMES if rng.random() < 0.85 else INVALID_TIMES)

    def make_order_row(order_id: str) -> dict[str, Any]:
        return row(
            "orders",
            order_id,
            random_foreign_key("customer"),
            choice(STATUSES),
            *(random_timestamp() for _ in range(5)),
        )

    def make_address_row(table: str, entity_id: str) -> dict[str, Any]:
        return row(
            table,
            entity_id,
            choice([None, 5, 15, 25, *range(0, 100, 10)]),
            choice(CITIES),
            choice(STATES),
        )

    def random_size() -> int | None:
        return choice([None, -1, 0, 499, 500, 2000, 10_000])

    def random_amount() -> Decimal | None:
        return money(choice(AMOUNTS))

    def make_item_row(number: int) -> dict[str, Any]:
        keys = [
            random_order_id(),
            number,
            random_foreign_key("product"),
            random_foreign_key("seller"),
        ]
        return row(
            "order_items", *keys, random_timestamp(), random_amount(), random_amount()
        )

    def make_review_row() -> dict[str, Any]:
        score = choice([None, -1, 0, 1, 1, 2, 3, 4, 5, 5, 6])
        return row(
            "reviews",
            choice("ab"),
            random_order_id(),
            score,
            choice(COMMENTS),
            choice(COMMENTS),
            random_timestamp(),
            random_timestamp(),
        )

    def make_payment_row(number: int) -> dict[str, Any]:
        payment_type = choice(
            [None, "credit_card", "credit_card", "debit_card", "voucher", "unknown"]
        )
        return row(
            "payments",
            random_order_id(),
            number,
            payment_type,
            choice([None, 0, 1, 1, 1, 3]),
            random_amount(),
        )

    def make_geolocation_row() -> dict[str, Any]:
        latitude = choice([None, -35.0, -20.5, -8.0, 6.0, 20.5])
        longitude = choice([None, -75.0, -45.25, -30.0, 45.25])
        return row(
            "geolocation",
            choice(range(0, 100, 10)),
            latitude,
            longitude,
            choice(CITIES),
            choice(STATES),
        )

    def make_update_row(number: int) -> dict[str, Any]:
        updated_at = datetime(2017, 10, 14) + timedelta(
            minutes=30 * choice([0, 1, 47, 48, 49, 50, 400])
        )
        return {
            "update_id": number,
            "updated_at": updated_at,
            **make_order_row(random_order_id()),
        }

    translations = {
        "a": "lamps",
        "b": "lamps",
        "c": None,
        "d": "y" * 51,
        "e": "rugs",
        "unused": "vases",
    }
    tables = {
        "orders": [
            make_order_row(order_id)
            for order_id in ids["order"] + rng.choices(ids["order"], k=30)
        ],
        "order_items": [make_item_row(number) for number in range(300)],
        "payments": [make_payment_row(number) for number in range(150)],
        "reviews": [make_review_row() for _ in range(200)],
        "customers": [
            make_address_row("customers", customer_id)
            for customer_id in ids["customer"]
        ],
        "sellers": [
            make_address_row("sellers", seller_id) for seller_id in ids["seller"]
        ],
        "products": [
            row(
                "products",
                product_id,
                choice([None, "A", *"aabcdee"]),
                random_size(),
                random_size(),
                random_size(),
                random_size(),
            )
            for product_id in ids["product"]
        ],
        "category_translation": [
            row("category_translation", *pair) for pair in translations.items()
        ],
        "geolocation": [make_geolocation_row() for _ in range(250)],
        "order_updates": [make_update_row(number) for number in range(120)],
    }
    for rows in tables.values():
        rows += rng.choices(rows, k=len(rows) // 4)
        rng.shuffle(rows)
    return make_marketplace(**tables)
