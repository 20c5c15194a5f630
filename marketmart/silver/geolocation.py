"""Resolve inconsistently spelled address points to one city, state and coordinate pair per zip prefix."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc, expr

from marketmart.functions.text import map_lookup, normalize_code, normalize_name
from marketmart.operators.dedupe import first_per_key

PREFIX_COLUMN = "geolocation_zip_code_prefix"
CITY_COLUMN = "geolocation_city"
STATE_COLUMN = "geolocation_state"

# Unaccented names of Brazil's 27 federative units, keyed by code.
STATE_NAMES = {
    "AC": "Acre",
    "AL": "Alagoas",
    "AP": "Amapa",
    "AM": "Amazonas",
    "BA": "Bahia",
    "CE": "Ceara",
    "DF": "Distrito Federal",
    "ES": "Espirito Santo",
    "GO": "Goias",
    "MA": "Maranhao",
    "MT": "Mato Grosso",
    "MS": "Mato Grosso do Sul",
    "MG": "Minas Gerais",
    "PA": "Para",
    "PB": "Paraiba",
    "PR": "Parana",
    "PE": "Pernambuco",
    "PI": "Piaui",
    "RJ": "Rio de Janeiro",
    "RN": "Rio Grande do Norte",
    "RS": "Rio Grande do Sul",
    "RO": "Rondonia",
    "RR": "Roraima",
    "SC": "Santa Catarina",
    "SP": "Sao Paulo",
    "SE": "Sergipe",
    "TO": "Tocantins",
}


def clean_geolocation(points: DataFrame) -> DataFrame:
    """Return the most frequent city and state per zip prefix, with the average coordinates of the matching points."""
    return vote(normalize_spellings(aggregate_by_spelling(points)))


def aggregate_by_spelling(points: DataFrame) -> DataFrame:
    """Count ``points`` and sum their coordinates per zip prefix and raw city and state spelling.

    There are far more points than spellings, so aggregating first lets normalization run once per spelling.
    """
    return points.groupBy(PREFIX_COLUMN, CITY_COLUMN, STATE_COLUMN).agg(
        expr("count(*) AS points"),
        expr("sum(geolocation_lat) AS lat_sum"),
        expr("count(geolocation_lat) AS lat_count"),
        expr("sum(geolocation_lng) AS lng_sum"),
        expr("count(geolocation_lng) AS lng_count"),
    )


def normalize_spellings(spellings: DataFrame) -> DataFrame:
    """Normalize city names and state codes for comparison."""
    return spellings.withColumns(
        {
            CITY_COLUMN: normalize_name(CITY_COLUMN),
            STATE_COLUMN: normalize_code(STATE_COLUMN),
        }
    )


def vote(spellings: DataFrame) -> DataFrame:
    """Resolve typos and shared prefixes to the most frequent location. Break ties by city, then state, ascending."""
    locations = spellings.groupBy(PREFIX_COLUMN, CITY_COLUMN, STATE_COLUMN).agg(
        expr("try_divide(sum(lat_sum), sum(lat_count)) AS avg_lat"),
        expr("try_divide(sum(lng_sum), sum(lng_count)) AS avg_lng"),
        expr("sum(points) AS votes"),
    )
    top_locations = first_per_key(
        locations,
        [PREFIX_COLUMN],
        [desc("votes"), asc_nulls_last(CITY_COLUMN), asc_nulls_last(STATE_COLUMN)],
    )
    return top_locations.drop("votes").withColumn(
        "geolocation_state_name", map_lookup(STATE_COLUMN, STATE_NAMES)
    )
