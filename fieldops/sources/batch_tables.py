"""Parquet tables written in numbered batches, for streaming and incremental loads.

Each batch is one folder and is committed only once Spark writes its ``_SUCCESS`` marker. Writes are
idempotent: rewriting a batch overwrites it, so an interrupted job can safely retry its last batch.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructType

from fieldops.files import Location, ManagedFolder
from fieldops.sources.tables import empty_table

DELETED_COLUMN = "_deleted"
BATCHES_PER_SNAPSHOT = 24


class AppendTable:
    """A table read as the union of its batches, with optional partitioning within each batch."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = list(partition_by)
        self._created: dict[int, ManagedFolder] = {}

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"

    def batches(self, before: int | None = None) -> list[int]:
        """Return committed batch IDs in order. Writes are sequential, so only the last can be incomplete."""
        names = Location(self.spark, self.path).names()
        batch_ids = sorted(
            int(name.removeprefix("batch="))
            for name in names
            if name.startswith("batch=")
        )
        batch_ids = [
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        ]
        if (
            batch_ids
            and not Location(
                self.spark, f"{self._folder(batch_ids[-1])}/_SUCCESS"
            ).exists()
        ):
            batch_ids.pop()
        return batch_ids

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch and read it back from storage."""
        if not Location(self.spark, self._folder(batch_id)).exists():
            self._created[batch_id] = ManagedFolder(self.spark, self._folder(batch_id))
        batch_df = df.select(*self.schema.names)
        batch_df = (
            batch_df.hint("rebalance", *self.partition_by)
            if self.partition_by
            else batch_df
        )
        writer = batch_df.write.mode("overwrite").partitionBy(self.partition_by)
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            self._folder(batch_id)
        )
        return self.read_batches([batch_id])

    def retire(self, before: int) -> None:
        """Delete batches older than ``before`` that this instance created. Batches from other runs are kept."""
        for batch_id in [batch_id for batch_id in self._created if batch_id < before]:
            self._created.pop(batch_id).remove()

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        if not batch_ids:
            return empty_table(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*map(self._folder, batch_ids)).select(*self.schema.names)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to batch ``before``."""
        return self.read_batches(self.batches(before))


class KeyedTable:
    """A merge-on-read table with one row per non-null key and last-write-wins semantics.

    An upsert writes only the changed rows. The table is periodically compacted into a snapshot to
    bound the number of batches a reader must merge. Compaction also deletes the batches superseded
    by the previous snapshot, but only those written by this run.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        batches_per_snapshot: int = BATCHES_PER_SNAPSHOT,
        partition_by: Sequence[str] = (),
    ):
        self.schema = schema
        self.key = list(key)
        self.batches_per_snapshot = batches_per_snapshot
        change_schema = (
            StructType(list(schema))
            .add("_batch", LongType())
            .add(DELETED_COLUMN, BooleanType())
        )
        self._snapshots = AppendTable(spark, f"{path}/snapshots", schema, partition_by)
        self._changes = AppendTable(
            spark, f"{path}/changes", change_schema, partition_by
        )

    def last_batch(self) -> int | None:
        return max([*self._snapshots.batches(), *self._changes.batches()], default=None)

    def _live_batches(self, before: int | None) -> tuple[list[int], list[int]]:
        """Return the batch IDs of the latest snapshot, if any, and of the changes after it."""
        snapshot_ids = self._snapshots.batches(before)[-1:]
        return snapshot_ids, [
            batch_id
            for batch_id in self._changes.batches(before)
            if [batch_id] > snapshot_ids
        ]

    def _apply(self, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        unchanged = snapshot.join(changes.select(*self.key), self.key, "left_anti")
        return (
            changes.where(~F.col(DELETED_COLUMN))
            .select(*self.schema.names)
            .unionByName(unchanged)
        )

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert ``df``, which must have one row per key. Rows where ``_deleted`` is true delete their key."""
        changes = (
            df
            if DELETED_COLUMN in df.columns
            else df.withColumn(DELETED_COLUMN, F.lit(False))
        )
        snapshot_ids, change_ids = self._live_batches(before=batch_id)
        if not snapshot_ids:
            self._snapshots.append(changes.where(~F.col(DELETED_COLUMN)), batch_id)
            return
        if len(change_ids) >= self.batches_per_snapshot:
            self._snapshots.append(self.read(before=batch_id), change_ids[-1])
            self._snapshots.retire(before=snapshot_ids[0])
            self._changes.retire(before=snapshot_ids[0] + 1)
        self._changes.append(
            changes.withColumn("_batch", F.lit(batch_id).cast("bigint")), batch_id
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to batch ``before``."""
        snapshot_ids, change_ids = self._live_batches(before)
        snapshot = self._snapshots.read_batches(snapshot_ids)
        if not change_ids:
            return snapshot
        changes = self._changes.read_batches(change_ids)
        if len(change_ids) > 1:
            recency_rank = F.row_number().over(
                Window.partitionBy(*self.key).orderBy(F.desc("_batch"))
            )
            changes = changes.withColumn("_age", recency_rank).where("_age = 1")
        return self._apply(snapshot, changes)
