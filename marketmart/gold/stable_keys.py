"""Surrogate keys that remain stable as a dimension grows, for consumers that store keys outside the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from marketmart.operators.ordering import add_row_numbers
from marketmart.sources.incremental import AppendTable


class SurrogateKeyStore:
    """Persisted surrogate keys for customers, sellers or products, with the load that assigned each key."""

    def __init__(self, spark: SparkSession, folder: str, kind: str) -> None:
        self._id, self._key = f"{kind}_id", f"{kind}_key"
        self._table = AppendTable(
            spark, folder, f"{self._id} string, {self._key} bigint, first_load int"
        )

    def add(self, members: DataFrame, load_number: int) -> None:
        """Assign the next available keys to new members in natural key order. Rerunning a load is idempotent."""
        existing_keys = self.read()
        new_members = (
            members.select(self._id).distinct().join(existing_keys, self._id, "anti")
        )
        new_keys = add_row_numbers(
            new_members, [self._id], self._key, start=self._table.row_count() + 1
        )
        self._table.append(new_keys.withColumn("first_load", lit(load_number)))

    def read(self) -> DataFrame:
        """Return the key mapping, with one row per member."""
        return self._table.read()
