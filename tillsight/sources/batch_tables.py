"""Incremental Parquet tables with idempotent batch writes.

Each batch is written to its own ``batch=N`` directory and is committed by its ``_SUCCESS`` marker.
A retry overwrites the same directory, so readers never see duplicate or partial batches.
"""

import re
from collections.abc import Collection, Sequence
from itertools import chain
from posixpath import basename
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillsight.runtime import create_empty_df, read_in_small_splits
from tillsight.sources import folders
from tillsight.sources.workspace import Workspace


class BatchTable:
    """An append-only table. Reads include each row's batch ID in a ``batch`` column.

    ``partition_by`` partitions each batch by that column. ``small_splits`` caps the input split
    size so that each task's invoice lines fit in memory, regardless of the session config.
    """

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        schema: str,
        partition_by: str | None = None,
        small_splits: bool = False,
    ):
        self.spark = workspace.spark
        self.path = workspace.path(name)
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self.partition_by = partition_by
        self.small_splits = small_splits

    def batches(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        markers = folders.glob(self.spark, f"{self.path}/batch=*/_SUCCESS")
        batch_ids = (
            int(re.search(r"(\d+)/_SUCCESS$", marker)[1]) for marker in markers
        )
        return sorted(
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        )

    def next_batch(self) -> int:
        """Return the ID following the last committed batch."""
        return max(self.batches(), default=-1) + 1

    def write(self, batch_id: int, df: DataFrame) -> None:
        """Write one batch, overwriting any previous attempt."""
        writer = df.select(*self.columns).write
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        writer.parquet(
            self._folder(batch_id), mode="overwrite", partitionBy=self.partition_by
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed batches, or only those before a given batch ID."""
        return self.read_batches(self.batches(before))

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches."""
        return self._read_folders([self._folder(batch_id) for batch_id in batch_ids])

    def read_partitions(
        self, batch_ids: Sequence[int], values: Collection
    ) -> DataFrame:
        """Read the matching partitions of the given batches without listing any other files."""
        dir_names = {f"{self.partition_by}={value}" for value in values}
        paths = (folders.glob(self.spark, f"{self._folder(b)}/*=*") for b in batch_ids)
        return self._read_folders(
            [path for path in chain(*paths) if basename(path) in dir_names]
        )

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"

    def _read_folders(self, paths: Sequence[str]) -> DataFrame:
        schema = f"{self.schema}, batch bigint"
        if not paths:
            return create_empty_df(self.spark, schema)

        def read(session: SparkSession) -> DataFrame:
            return (
                session.read.schema(schema)
                .option("basePath", self.path)
                .parquet(*paths)
            )

        return (
            read_in_small_splits(self.spark, read)
            if self.small_splits
            else read(self.spark)
        )


class KeyedTable:
    """A merge-on-read table with one row per key, upserted in batches numbered 0, 1, 2 and so on.

    An upsert writes only changed rows, and a read returns the latest row per key. Every
    ``full_every``-th batch is a full snapshot, which bounds the number of batches a read must scan;
    earlier batch directories can be expired.
    """

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        schema: str,
        keys: Sequence[str],
        full_every: int = 16,
    ):
        self._changes = BatchTable(workspace, name, schema)
        self._keys = list(keys)
        self._full_every = full_every

    def next_batch(self) -> int:
        """Return the batch ID for the next upsert."""
        return self._changes.next_batch()

    def upsert(self, batch_id: int, df: DataFrame) -> None:
        """Update or insert rows. Keys must be unique within ``df``."""
        if batch_id > 0 and batch_id % self._full_every == 0:
            updates = df.select(*self._changes.columns, F.lit(batch_id).alias("batch"))
            existing = self._changes.read_batches(self._live_batches(batch_id))
            df = self._newest_per_key(existing.unionByName(updates))
        self._changes.write(batch_id, df)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current state of the table, or its state before a given batch."""
        batch_ids = self._live_batches(before)
        changes = self._changes.read_batches(batch_ids)
        return (
            self._newest_per_key(changes)
            if len(batch_ids) > 1
            else changes.drop("batch")
        )

    def highest(self, column: str, before: int | None = None) -> Any:
        """Return the maximum of a non-decreasing column without shuffling the table."""
        return (
            self._changes.read_batches(self._live_batches(before))
            .agg(F.max(column))
            .first()[0]
        )

    def _live_batches(self, before: int | None) -> list[int]:
        batch_ids = self._changes.batches(before)
        last_snapshot_id = max(
            (b for b in batch_ids if b % self._full_every == 0), default=0
        )
        return [b for b in batch_ids if b >= last_snapshot_id]

    def _newest_per_key(self, changes: DataFrame) -> DataFrame:
        value_columns = [
            name for name in self._changes.columns if name not in self._keys
        ]
        latest_values = (F.max_by(name, "batch").alias(name) for name in value_columns)
        return (
            changes.groupBy(*self._keys)
            .agg(*latest_values)
            .select(*self._changes.columns)
        )
