"""Type conversion and deduplication of the exports. Rows are never dropped for invalid values."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marketmart.functions.times import parse_timestamp
from marketmart.operators.dedupe import keep_least_version, reduce_repeated_keys
from marketmart.silver.geolocation import clean_geolocation
from marketmart.sources.schemas import EXPORTS
from marketmart.sources.tables import RawTables, Tables, project

# Overlapping exports can contain conflicting versions of an order or a review. In the other tables, rows with
# the same key are exact duplicates.
VERSIONED_TABLES = ("orders", "reviews")


def parse_timestamp_columns(
    rows: DataFrame, table: str, *, strict: bool = False
) -> DataFrame:
    """Parse the timestamp columns of ``table`` that are present in ``rows``."""
    names = [name for name in EXPORTS[table].times if name in rows.columns]
    return (
        rows.withColumns(
            {name: parse_timestamp(col(name), strict=strict) for name in names}
        )
        if names
        else rows
    )


@dataclass(frozen=True)
class Silver:
    """The nine Silver tables, cleaned on demand from ``raw``, which may be Bronze or the source exports.

    With ``strict_times``, an unparseable timestamp fails the job instead of becoming null.

    With ``find_repeats_first``, reading a table eagerly scans its keys and shuffles only rows with duplicate keys.
    The result is the same. This speeds up loads, which read most columns, but not reports that read only a few.
    """

    raw: Tables
    strict_times: bool = False
    find_repeats_first: bool = False

    @classmethod
    def from_raw(cls, spark: SparkSession, data_dir: str) -> "Silver":
        """Create a Silver layer backed by a directory of raw tables."""
        return cls(RawTables(spark, data_dir))

    def read(self, name: str, *columns: str) -> DataFrame:
        df = self.raw.read(name)
        if name == "geolocation":
            return project(clean_geolocation(df), columns)
        key = list(EXPORTS[name].key)
        if name in VERSIONED_TABLES:
            raw_versions = project(
                df, _leading_columns(df.columns, [*key, *columns]) if columns else ()
            )
            versions = parse_timestamp_columns(
                raw_versions, name, strict=self.strict_times
            )
            return project(
                self._reduce(versions, key, partial(keep_least_version, key=key)),
                columns,
            )
        projected = project(
            df, list(dict.fromkeys([*key, *columns])) if columns else ()
        )
        deduplicated = self._reduce(
            projected, key, lambda candidates: candidates.distinct()
        )
        return parse_timestamp_columns(
            project(deduplicated, columns), name, strict=self.strict_times
        )

    def _reduce(
        self,
        rows: DataFrame,
        key: Sequence[str],
        deduplicate: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        return (
            reduce_repeated_keys(rows, key, deduplicate)
            if self.find_repeats_first
            else deduplicate(rows)
        )


def _leading_columns(columns: list[str], required_cols: Sequence[str]) -> list[str]:
    """Return the columns up to and including the last required column.

    Versions are compared column by column, so later columns only break ties between rows that match on all of these.
    Pruning them avoids unnecessary reading, parsing and shuffling.
    """
    return columns[: max(columns.index(name) for name in required_cols) + 1]
