"""Address audits and repairs that run on a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from marketmart.geo import positions, spellings
from marketmart.silver.clean import Silver
from marketmart.sources.tables import RawTables


def geo_cleanup_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the zip prefixes that remain ambiguous after each stage of the location cleanup."""
    return spellings.build_cleanup_funnel(RawTables(spark, data_dir))


def ambiguous_city_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find city names that occur in more than one state."""
    return spellings.find_ambiguous_city_names(Silver.from_raw(spark, data_dir))


def city_spelling_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map misspelled city names to their likely canonical spelling."""
    return spellings.cluster_city_spellings(RawTables(spark, data_dir))


def geo_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers and sellers that can't be geocoded, by cause."""
    return positions.compute_geocoding_coverage(Silver.from_raw(spark, data_dir))


def missing_zip_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zip prefixes missing from the geolocation table, with their customer and seller counts."""
    return positions.missing_prefixes(Silver.from_raw(spark, data_dir))


def coordinate_outlier_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace out-of-bounds coordinates to their raw points and check whether a sign flip would fix them."""
    raw = RawTables(spark, data_dir)
    return positions.trace_outliers(Silver(raw), raw)


def geo_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing or out-of-bounds customer and seller coordinates from the nearest valid zip prefix."""
    return positions.impute_missing_coordinates(Silver.from_raw(spark, data_dir))
