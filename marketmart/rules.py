"""Marketplace-specific business rules."""

from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, date_add, lit, to_date


@dataclass(frozen=True)
class Calendar:
    """The warehouse's reporting date range, with inclusive bounds."""

    first_day: date = date(2016, 1, 1)
    last_day: date = date(2018, 12, 31)

    def __post_init__(self) -> None:
        if self.first_day > self.last_day:
            raise ValueError(
                f"The calendar ends on {self.last_day}, before it starts on {self.first_day}"
            )

    def contains(self, column: Column | str) -> Column:
        """Return whether a date or timestamp is within the range, or null for null input."""
        return to_date(column).between(
            self.first_day.isoformat(), self.last_day.isoformat()
        )

    def days(self, spark: SparkSession) -> DataFrame:
        """Generate a date spine with one row per day in a ``date`` column."""
        offsets = spark.range(
            0, (self.last_day - self.first_day).days + 1, numPartitions=1
        )
        return offsets.select(
            date_add(lit(self.first_day), col("id").cast("int")).alias("date")
        )


@dataclass(frozen=True)
class BoundingBox:
    """Inclusive latitude and longitude bounds, in degrees, for plausible addresses."""

    south: float = -35.0
    north: float = 6.0
    west: float = -75.0
    east: float = -30.0

    def contains(self, latitude: Column, longitude: Column) -> Column:
        """Return whether both coordinates are non-null and within bounds."""
        return coalesce(self._within(latitude, longitude), lit(False))

    def excludes(self, latitude: Column, longitude: Column) -> Column:
        """Return whether either coordinate is out of bounds. A null coordinate is neither in nor out of bounds."""
        return coalesce(~self._within(latitude, longitude), lit(False))

    def _within(self, latitude: Column, longitude: Column) -> Column:
        return latitude.between(self.south, self.north) & longitude.between(
            self.west, self.east
        )


@dataclass(frozen=True)
class BusinessRules:
    """Business rule configuration for a load.

    ``payment_tolerance`` is the maximum difference between the amount paid and the order value that counts as a match.
    """

    calendar: Calendar = Calendar()
    territory: BoundingBox = BoundingBox()
    payment_tolerance: Decimal = Decimal("0.01")


DEFAULT_RULES = BusinessRules()
