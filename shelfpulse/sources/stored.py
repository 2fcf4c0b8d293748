"""Parquet tables written incrementally in numbered batches.

Each batch writes only to its own partition directory, and readers skip it until the write completes.
An interrupted write therefore leaves the table unchanged, and rerunning a batch is idempotent.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpulse import schemas
from shelfpulse.operators.ranking import first_per_group
from shelfpulse.runtime import filesystem
from shelfpulse.sources import sinks

BATCHES_PER_SNAPSHOT = 16


class BatchFolders:
    """A fixed-schema table with one ``batch=<id>`` partition directory per batch."""

    def __init__(
        self, spark: SparkSession, root: str, columns: Mapping[str, str]
    ) -> None:
        self._spark = spark
        self._root = root
        self._columns = columns

    def folder(self, batch_id: int) -> str:
        """Return the path of the batch's partition directory."""
        return f"{self._root}/batch={batch_id}"

    def is_finished(self, batch_id: int) -> bool:
        """Return whether the batch was fully written."""
        return sinks.is_finished(self._spark, self.folder(batch_id))

    def finished(
        self, after: int | None = None, before: int | None = None
    ) -> list[int]:
        """Return the completed batch IDs strictly between ``after`` and ``before``, in ascending order."""
        names = filesystem.child_names(self._spark, self._root)
        batch_ids = sorted(
            int(name.removeprefix("batch="))
            for name in names
            if name.startswith("batch=")
        )
        ids_in_range = (
            b
            for b in batch_ids
            if (after is None or b > after) and (before is None or b < before)
        )
        return [batch_id for batch_id in ids_in_range if self.is_finished(batch_id)]

    def write(self, df: DataFrame, batch_id: int, **options: object) -> None:
        """Write a batch, overwriting any previous attempt. ``options`` are passed to the Parquet writer."""
        writer = df.select(*self._columns).write.options(
            **sinks.SUCCESS_MARKER_OPTIONS, **options
        )
        writer.mode("overwrite").parquet(self.folder(batch_id))

    def read(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, with each row's batch ID in the ``batch`` column."""
        columns = {**self._columns, "batch": "bigint"}
        if not batch_ids:
            null_columns = (
                F.lit(None).cast(data_type).alias(name)
                for name, data_type in columns.items()
            )
            return self._spark.range(1).select(*null_columns).limit(0)
        reader = self._spark.read.schema(schemas.to_ddl(columns)).option(
            "basePath", self._root
        )
        return reader.parquet(*map(self.folder, batch_ids))


class UpsertTable:
    """A merge-on-read table: each batch writes only changed rows, and reads return the latest row per key.

    A row that fails the ``keep`` predicate is a tombstone for its key. Periodic full snapshots limit
    the number of batches a read has to merge. The writer lists the directories once, then tracks
    the live batches in memory.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        columns: Mapping[str, str],
        keys: Sequence[str],
        keep: Column | None = None,
        batches_per_snapshot: int = BATCHES_PER_SNAPSHOT,
    ) -> None:
        self._changes = BatchFolders(spark, f"{root}/changes", columns)
        self._snapshots = BatchFolders(spark, f"{root}/snapshots", columns)
        self._keys = keys
        self._keep = keep
        self._batches_per_snapshot = batches_per_snapshot
        self._as_last_written: tuple[list[int], list[int]] | None = None

    def _live_batches(self, before: int | None = None) -> tuple[list[int], list[int]]:
        """Return the IDs of the latest snapshot, if any, and of the change batches after it."""
        if (
            self._as_last_written
            and before is not None
            and before > max(chain(*self._as_last_written))
        ):
            return self._as_last_written
        snapshot_ids = self._snapshots.finished(before=before)[-1:]
        return snapshot_ids, self._changes.finished(
            after=max(snapshot_ids, default=None), before=before
        )

    def last_batch(self) -> int | None:
        """Return the ID of the latest completed batch, or ``None`` for a new table."""
        snapshot_ids, change_ids = self._live_batches()
        return max(snapshot_ids + change_ids, default=None)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state before the given batch."""
        snapshot_ids, change_ids = self._live_batches(before)
        df = self._snapshots.read(snapshot_ids).unionByName(
            self._changes.read(change_ids)
        )
        if len(snapshot_ids + change_ids) > 1:
            df = first_per_group(df, self._keys, [F.desc("batch")])
        return (df if self._keep is None else df.filter(self._keep)).drop("batch")

    def upsert(self, updates: DataFrame, batch_id: int) -> None:
        """Insert or replace rows. Requires at most one row per key and non-decreasing batch IDs."""
        snapshot_ids, change_ids = self._live_batches(before=batch_id)
        self._changes.write(updates, batch_id)
        self._as_last_written = snapshot_ids, [*change_ids, batch_id]
        if len(change_ids) + 1 >= self._batches_per_snapshot:
            self._snapshots.write(self.read(before=batch_id + 1), batch_id)
            self._as_last_written = [batch_id], []
