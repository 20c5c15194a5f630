"""Auditing and imputation of missing or out-of-bounds customer and seller coordinates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    try_divide,
    when,
)

from marketmart.functions.aggregates import sum_counts
from marketmart.gold.dimensions import GEOCODED_ENTITY_TYPES
from marketmart.operators.joins import lookup_join, union_all
from marketmart.operators.ordering import find_nearest_rows
from marketmart.rules import BoundingBox
from marketmart.silver.geolocation import PREFIX_COLUMN
from marketmart.sources.scratch import materialize
from marketmart.sources.tables import Tables

COORDINATE_COLUMNS = ("zip_code_prefix", "latitude", "longitude")


def compute_geocoding_coverage(silver: Tables) -> DataFrame:
    """Count the customers and sellers that can't be geocoded, by entity type and cause."""
    geocoding_status = _read_coordinates(silver).selectExpr(
        "zip_code_prefix", "isnotnull(latitude + longitude) AS is_mapped"
    )
    is_unknown_prefix = expr("zip_code_prefix IS NOT NULL AND is_mapped IS NULL")
    unmapped_count = sum_counts("count", expr("is_mapped IS NOT TRUE"))
    metrics = [
        sum_counts("count").alias("members"),
        unmapped_count.alias("unmapped"),
        try_divide(unmapped_count, F.sum("count")).alias("unmapped_share"),
        sum_counts("count", isnull("zip_code_prefix")).alias("no_prefix"),
        sum_counts("count", is_unknown_prefix).alias("unknown_prefix"),
        sum_counts("count", expr("NOT is_mapped")).alias("no_coordinates"),
        count_if(is_unknown_prefix).alias("missing_prefixes"),
    ]

    def summarize(entity_type: str) -> DataFrame:
        prefix_counts = (
            _read_members(silver, entity_type).groupBy("zip_code_prefix").count()
        )
        return prefix_counts.join(geocoding_status, "zip_code_prefix", "left").agg(
            lit(entity_type).alias("kind"), *metrics
        )

    return union_all(map(summarize, GEOCODED_ENTITY_TYPES))


def missing_prefixes(silver: Tables) -> DataFrame:
    """Return the zip prefixes missing from the geolocation table, with their customer and seller counts."""
    prefix_counts = _count_members_per_prefix(silver).filter(
        isnotnull("zip_code_prefix")
    )
    return prefix_counts.join(_read_coordinates(silver), "zip_code_prefix", "anti")


def trace_outliers(
    silver: Tables, raw: Tables, bounds: BoundingBox = BoundingBox()
) -> DataFrame:
    """Return all raw points for the zip prefixes that geocode a customer or seller outside ``bounds``.

    For each out-of-bounds point, ``sign_fix`` names the coordinate to negate to bring it within bounds.
    """
    latitude = col("latitude")
    longitude = col("longitude")
    is_outside = bounds.excludes(latitude, longitude)
    outlier_prefixes = _count_members_per_prefix(silver).join(
        _read_coordinates(silver).filter(is_outside), "zip_code_prefix", "semi"
    )
    sign_fix = (
        when(bounds.contains(-latitude, longitude), "latitude")
        .when(bounds.contains(latitude, -longitude), "longitude")
        .when(bounds.contains(-latitude, -longitude), "both")
        .otherwise("none")
    )
    points = raw.read(
        "geolocation", PREFIX_COLUMN, "geolocation_lat", "geolocation_lng"
    ).toDF(*COORDINATE_COLUMNS)
    matched_points = lookup_join(points, outlier_prefixes, "zip_code_prefix")
    return matched_points.withColumns(
        {"is_outside": is_outside, "sign_fix": when(is_outside, sign_fix)}
    )


def impute_missing_coordinates(
    silver: Tables, bounds: BoundingBox = BoundingBox()
) -> DataFrame:
    """Impute missing or out-of-bounds coordinates from the numerically nearest zip prefix with valid ones.

    Zip prefixes are assigned by region, so numerically close prefixes tend to be geographically close.
    """
    valid_coords = materialize(
        _read_coordinates(silver).filter(
            bounds.contains(col("latitude"), col("longitude"))
        )
    )
    unmatched = lookup_join(
        _read_all_members(silver), valid_coords, "zip_code_prefix", "anti"
    )
    imputed = lookup_join(
        unmatched,
        find_nearest_rows(unmatched, valid_coords, "zip_code_prefix"),
        "zip_code_prefix",
        "left",
    )
    return imputed.selectExpr(
        *unmatched.columns,
        "nearest.zip_code_prefix AS source_prefix",
        "nearest.latitude",
        "nearest.longitude",
    )


def _read_coordinates(silver: Tables) -> DataFrame:
    return silver.read("geolocation", PREFIX_COLUMN, "avg_lat", "avg_lng").toDF(
        *COORDINATE_COLUMNS
    )


def _read_members(silver: Tables, entity_type: str) -> DataFrame:
    members = silver.read(
        f"{entity_type}s", f"{entity_type}_id", f"{entity_type}_zip_code_prefix"
    ).toDF("member_id", "zip_code_prefix")
    return members.select(lit(entity_type).alias("kind"), "*")


def _read_all_members(silver: Tables) -> DataFrame:
    return union_all(
        _read_members(silver, entity_type) for entity_type in GEOCODED_ENTITY_TYPES
    )


def _count_members_per_prefix(silver: Tables) -> DataFrame:
    counts = [
        expr(f"count_if(kind = '{entity_type}') AS {entity_type}s")
        for entity_type in GEOCODED_ENTITY_TYPES
    ]
    return _read_all_members(silver).groupBy("zip_code_prefix").agg(*counts)
