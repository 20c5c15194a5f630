"""Incrementally updated tables, stored as a sequence of plain Parquet tables.

Each batch writes only its own rows, to a numbered part that readers ignore until it is committed. Small
updates to a large table are therefore cheap, and an interrupted write leaves the previous state readable.
Each table supports only one writer at a time.
"""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lit
from pyspark.sql.types import StructType

from marketmart.operators.joins import lookup_join, union_all
from marketmart.sources import files
from marketmart.sources.tables import TableFolder

# Compaction rewrites a merge table in full only once its delta rows reach this fraction of its snapshot rows.
COMPACTION_THRESHOLD = 0.25


class AppendTable:
    """An append-only table."""

    def __init__(self, spark: SparkSession, folder: str, schema: str) -> None:
        self.spark = spark
        self.schema = StructType.fromDDL(schema)
        self._parts = TableFolder(spark, folder)
        self._last_written: int | None = None

    def append(
        self, rows: DataFrame, part: int | None = None, **notes: Any
    ) -> DataFrame:
        """Write ``rows`` as the next part and return them, read back from storage.

        Streams pass their batch ID as ``part`` for idempotency: a replayed batch overwrites its own rows.
        """
        part = self.next_part() if part is None else part
        self._last_written = None
        self._parts.overwrite(_part_name(part), rows.to(self.schema), **notes)
        self._last_written = part
        return self.read([part])

    def read(self, parts: Sequence[int] | None = None) -> DataFrame:
        """Read the given parts, or all committed parts by default."""
        parts = self.parts() if parts is None else parts
        return self.spark.read.schema(self.schema).parquet(*map(self.path, parts))

    def parts(self) -> list[int]:
        """Return the committed part numbers. Writes are sequential, so only the latest part can be uncommitted."""
        names = files.list_names(self.spark, self._parts.folder)
        if names and self._parts.record(names[-1]) is None:
            names.pop()
        return [int(name) for name in names]

    def next_part(self) -> int:
        """Return the next part number."""
        last_part = self._last_written
        # Use the cached part number to avoid a folder listing, unless another writer has since taken over.
        if (
            last_part is not None
            and self.has_part(last_part)
            and not self.has_part(last_part + 1)
        ):
            return last_part + 1
        return max(self.parts(), default=-1) + 1

    def has_part(self, part: int) -> bool:
        """Return whether a part exists, committed or not."""
        return files.exists(self.spark, self.path(part))

    def row_count(self, parts: Sequence[int] | None = None) -> int:
        """Sum the row counts in the load records of the given parts, or of all committed parts by default."""
        parts = self.parts() if parts is None else parts
        return sum(self._parts.record(_part_name(part)).row_count for part in parts)

    def notes(self) -> dict[str, Any]:
        """Return the writer metadata of the latest committed part."""
        latest_part = self.next_part() - 1
        return (
            self._parts.record(_part_name(latest_part)).notes
            if latest_part >= 0
            else {}
        )

    def path(self, part: int) -> str:
        """Return the path of a part's folder."""
        return self._parts.path(_part_name(part))


class MergeTable:
    """A merge-on-read table in which each batch replaces all rows for the keys it contains. Keys must not be null.

    The table consists of a snapshot and subsequent deltas, and reads return the latest version of each key. To keep
    reads cheap, ``max_changes`` deltas are compacted into one part: a new snapshot if they are large enough, or a
    single delta otherwise.

    Superseded parts are retained for active readers until the next compaction, which deletes those this instance wrote.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: Sequence[str],
        max_changes: int = 16,
    ):
        self.key = list(key)
        self.max_changes = max_changes
        self._log = AppendTable(spark, folder, f"{schema}, _is_removal boolean")
        self._own_parts: set[int] = set()

    def overwrite(self, rows: DataFrame, *, batch_id: int | None = None) -> None:
        """Replace the whole table."""
        self._remove_own_superseded()
        self._write(rows, [], batch_id)

    def upsert(
        self,
        rows: DataFrame,
        *,
        remove: DataFrame | None = None,
        batch_id: int | None = None,
    ) -> DataFrame:
        """Replace the existing rows for every key in ``rows`` and return the new rows, read back from storage.

        Existing rows for the keys in ``remove`` are deleted, even if ``rows`` has no replacement for them.
        """
        if remove is not None:
            tombstones = remove.select(*self.key, lit(True).alias("_is_removal"))
            rows = rows.unionByName(tombstones, allowMissingColumns=True)
        live_parts = self._live_parts()
        written_df = self._write(rows, live_parts, batch_id)
        if len(live_parts) >= self.max_changes:
            self._fold_changes()
        return _drop_tombstones(written_df)

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to ``keys``, which must be distinct."""
        return _drop_tombstones(self._resolve(self._live_parts(), keys))

    def last_batch_id(self) -> int | None:
        """Return the ID of the last merged micro-batch, so that callers can skip a replay of it."""
        return self._log.notes().get("batch_id")

    def superseded_paths(self) -> list[str]:
        """Return the paths of remaining superseded parts. A retention job may delete those left by earlier runs."""
        live_parts = self._live_parts()
        return [
            self._log.path(part)
            for part in self._log.parts()
            if part not in live_parts and part < max(live_parts)
        ]

    def _live_parts(self) -> list[int]:
        return self._log.notes().get("live_parts", [])

    def _write(
        self, rows: DataFrame, base_parts: list[int], batch_id: int | None
    ) -> DataFrame:
        part = self._log.next_part()
        written_df = self._log.append(
            rows, part, live_parts=[*base_parts, part], batch_id=batch_id
        )
        self._own_parts.add(part)
        return written_df

    def _remove_own_superseded(self) -> None:
        for part in self._own_parts - set(self._live_parts()):
            files.remove_own_folder(self._log.spark, self._log.path(part))
            self._own_parts.remove(part)

    def _fold_changes(self) -> None:
        self._remove_own_superseded()
        snapshot, *deltas = self._live_parts()
        if self._log.row_count(deltas) >= COMPACTION_THRESHOLD * self._log.row_count(
            [snapshot]
        ):
            self._write(self.read(), [], self.last_batch_id())
        else:
            self._write(self._resolve(deltas), [snapshot], self.last_batch_id())

    def _resolve(self, parts: list[int], keys: DataFrame | None = None) -> DataFrame:
        """Return each key's rows from the last part containing it. The first part may be far larger than the rest."""

        def scan(part_numbers: list[int]) -> DataFrame:
            df = self._log.read(part_numbers)
            return (
                df
                if keys is None
                else lookup_join(df, keys.select(*self.key), self.key, "semi")
            )

        base_df, delta_parts = scan(parts[:1]), parts[1:]
        if not delta_parts:
            return base_df
        delta_df = union_all(
            scan([part]).withColumn("_part", lit(part)) for part in delta_parts
        )
        latest_versions = delta_df.groupBy(*self.key).agg(F.max("_part").alias("_part"))
        if len(delta_parts) > 1:
            delta_df = lookup_join(
                delta_df, latest_versions, [*self.key, "_part"], "semi"
            )
        return lookup_join(base_df, latest_versions, self.key, "anti").unionByName(
            delta_df.drop("_part")
        )


def _drop_tombstones(rows: DataFrame) -> DataFrame:
    return rows.filter(isnull("_is_removal")).drop("_is_removal")


def _part_name(part: int) -> str:
    return f"{part:010d}"
