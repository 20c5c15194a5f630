"""Builders for the five dimension tables.

Surrogate keys run 1..N in natural key order. They can change when members are added, so the dimensions
and the fact table are always rebuilt together. See ``stable_keys`` for keys that persist across loads.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, year

from marketmart.functions.text import truncate_string
from marketmart.functions.times import date_parts
from marketmart.operators.joins import lookup_join
from marketmart.operators.ordering import add_row_numbers
from marketmart.rules import Calendar
from marketmart.session import map_concurrently
from marketmart.silver.geolocation import CITY_COLUMN, PREFIX_COLUMN, STATE_COLUMN
from marketmart.sources.schemas import PURCHASED
from marketmart.sources.tables import DataFrameTables, Tables

NAME_LENGTH = 50
STATE_LENGTH = 2

# Default for products without an English category, so they still appear in reports.
UNKNOWN_CATEGORY = "unknown"

MEASUREMENTS = (
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)
_ADDRESS_FIELDS = (
    "city",
    "state",
    "state_name",
    "zip_code_prefix",
    "latitude",
    "longitude",
)

# Attribute columns of each entity dimension, excluding the surrogate and natural keys.
ATTRIBUTES = {
    "customer": tuple(f"customer_{field}" for field in _ADDRESS_FIELDS),
    "seller": tuple(f"seller_{field}" for field in _ADDRESS_FIELDS),
    "product": ("product_category", *MEASUREMENTS),
}
ENTITY_TYPES = tuple(ATTRIBUTES)
GEOCODED_ENTITY_TYPES = ("customer", "seller")
DIMENSIONS = ("dim_date", "dim_location", "dim_customer", "dim_seller", "dim_product")


def build_dimension(
    spark: SparkSession, silver: Tables, name: str, calendar: Calendar
) -> DataFrame:
    """Build the named dimension, which must be one of ``DIMENSIONS``."""
    if name == "dim_date":
        return dim_date(spark, calendar)
    if name == "dim_location":
        return dim_location(silver)
    return build_entity_dimension(silver, name.removeprefix("dim_"))


def dim_date(spark: SparkSession, calendar: Calendar) -> DataFrame:
    """Build the date dimension, with one row per calendar day."""
    return calendar.days(spark).withColumns(date_parts("date"))


def derive_calendar(silver: Tables) -> Calendar:
    """Return a calendar spanning all purchase years in full, or the default if no order has a purchase timestamp."""
    min_year, max_year = (
        silver.read("orders", PURCHASED)
        .agg(F.min(year(PURCHASED)), F.max(year(PURCHASED)))
        .first()
    )
    return (
        Calendar()
        if min_year is None
        else Calendar(date(min_year, 1, 1), date(max_year, 12, 31))
    )


def build_locations(silver: Tables) -> DataFrame:
    """Build the location dimension without its surrogate key."""
    return silver.read("geolocation").select(
        expr(f"{PREFIX_COLUMN} AS zip_code_prefix"),
        truncate_string(CITY_COLUMN, NAME_LENGTH).alias("city"),
        truncate_string(STATE_COLUMN, STATE_LENGTH).alias("state"),
        expr("geolocation_state_name AS state_name"),
        expr("avg_lat AS avg_latitude"),
        expr("avg_lng AS avg_longitude"),
    )


def dim_location(silver: Tables) -> DataFrame:
    """Build the location dimension, with one row and surrogate key per zip prefix."""
    return add_row_numbers(build_locations(silver), ["zip_code_prefix"], "location_key")


def build_entity_dimension(
    silver: Tables, entity_type: str, attributes: Collection[str] | None = None
) -> DataFrame:
    """Build the customer, seller or product dimension, optionally limited to the given attributes."""
    return add_row_numbers(
        members(silver, entity_type, attributes),
        [f"{entity_type}_id"],
        f"{entity_type}_key",
    )


def build_key_lookups(spark: SparkSession, silver: Tables) -> Tables:
    """Build the entity dimensions with only their surrogate and natural keys, which is all the fact table needs."""
    lookups = map_concurrently(
        spark,
        lambda entity_type: build_entity_dimension(silver, entity_type, ()),
        ENTITY_TYPES,
    )
    return DataFrameTables(
        {f"dim_{entity_type}": df for entity_type, df in lookups.items()}
    )


def members(
    silver: Tables, entity_type: str, attributes: Collection[str] | None = None
) -> DataFrame:
    """Return an entity dimension without its surrogate key, reading only the tables the attributes require."""
    columns = [
        name
        for name in ATTRIBUTES[entity_type]
        if attributes is None or name in attributes
    ]
    if not columns:
        return silver.read(f"{entity_type}s", f"{entity_type}_id")
    df = (
        _build_product_attributes(silver, columns)
        if entity_type == "product"
        else _build_address_attributes(silver, entity_type, columns)
    )
    return df.select(f"{entity_type}_id", *columns)


def _build_address_attributes(
    silver: Tables, entity_type: str, columns: Collection[str]
) -> DataFrame:
    """Take city and state from the entity's own record, and look up state name and coordinates by zip prefix."""
    city, state, state_name, prefix, latitude, longitude = ATTRIBUTES[entity_type]
    df = silver.read(f"{entity_type}s").withColumns(
        {
            city: truncate_string(city, NAME_LENGTH),
            state: truncate_string(state, STATE_LENGTH),
        }
    )
    if {state_name, latitude, longitude}.isdisjoint(columns):
        return df
    locations = silver.read(
        "geolocation", PREFIX_COLUMN, "geolocation_state_name", "avg_lat", "avg_lng"
    )
    return lookup_join(
        df, locations.toDF(prefix, state_name, latitude, longitude), prefix, "left"
    )


def _build_product_attributes(silver: Tables, columns: Collection[str]) -> DataFrame:
    products = silver.read("products")
    if "product_category" not in columns:
        return products
    translated = lookup_join(
        products, silver.read("category_translation"), "product_category_name", "left"
    )
    english_category = truncate_string("product_category_name_english", NAME_LENGTH)
    return translated.withColumn(
        "product_category", coalesce(english_category, lit(UNKNOWN_CATEGORY))
    )
