"""Base classes for streaming jobs: file source, checkpointing and backfill from a table."""

from abc import ABC, abstractmethod
from functools import cached_property
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillsight.functions.dates import utc_date
from tillsight.operators.increments import find_added_rows
from tillsight.runtime import (
    materialize,
    session_settings,
    shuffle_conf_for_rows,
    small_file_conf,
    small_splits,
)
from tillsight.settings import DEFAULTS, Settings
from tillsight.sources import folders
from tillsight.sources.batch_tables import KeyedTable
from tillsight.sources.schemas import TABLE_SCHEMAS
from tillsight.sources.tables import read_table, table_path
from tillsight.sources.workspace import Workspace

BACKFILL_BATCHES = 3
MIN_STATE_PARTITIONS = 8
STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# A query snapshots the session config at startup, so queries must start one at a time.
_START_LOCK = Lock()


class StreamJob(ABC):
    """A streaming job that writes incoming rows to tables with exactly-once semantics.

    Spark's checkpoint records which files belong to each micro-batch. Every output is written
    under that batch's id and uses state only from earlier batches, so replays are idempotent.

    Attributes:
        name: The job's subdirectory within the output directory.
        table: The input table that defines the schema of incoming rows.
        arrival_time: The timestamp column that orders rows during a backfill.
        ignored_columns: Columns that the job never reads, which a backfill can drop.
    """

    name: str
    table = "transactions_raw"
    arrival_time = "loaded_at"
    ignored_columns: tuple[str, ...] = ()

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str | None = None,
        settings: Settings = DEFAULTS,
    ):
        self.spark = spark
        self.workspace = Workspace(spark, out_dir).child(self.name)
        self.settings = settings

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Return the stream to write in update mode. Defaults to the unchanged input stream."""
        return stream_df

    def query_settings(self) -> dict[str, str]:
        """Return the session config overrides for this job's query."""
        return {}

    @abstractmethod
    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last completed batch."""

    def start(self, input_dir: str, **trigger: str | bool) -> StreamingQuery:
        """Start streaming Parquet files from ``input_dir``, resuming from the checkpoint.

        ``trigger`` is passed to Spark, for example ``processingTime="1 minute"``.
        """
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[self.table])
        writer = (
            self.transform(reader.parquet(input_dir, recursiveFileLookup=True))
            .writeStream.outputMode("update")
            .option("checkpointLocation", self.workspace.path("checkpoint"))
            .foreachBatch(self.store_batch)
        )
        with _START_LOCK, session_settings(self.spark, self.query_settings()):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, input_dir: str) -> None:
        """Process all files that have arrived since the last run, then stop."""
        # File splits are sized by the session config, not by the query's snapshot of it.
        with session_settings(self.spark, small_splits(self.spark)):
            query = self.start(input_dir, availableNow=True)
            try:
                query.awaitTermination()
            finally:
                query.stop()

    def backfill(self, data_dir: str, batches: int = BACKFILL_BATCHES) -> DataFrame:
        """Replay the input table through the job in arrival order, and return the result.

        A single pass partitions the rows into slices of similar size. Each slice is moved in turn
        to the job's ``inbox`` directory, and the job resumes from its checkpoint. Later calls
        deliver exactly the rows missing from ``inbox``, regardless of timestamp, including new
        duplicates of rows already delivered.
        """
        input_dir = self.workspace.path("inbox")
        arrival_micros = F.unix_micros(self.arrival_time)
        df = read_table(self.spark, data_dir, self.table).drop(*self.ignored_columns)
        if existing_slices := folders.glob(self.spark, f"{input_dir}/slice=*"):
            self.catch_up(input_dir)
            delivered_df = self.spark.read.schema(df.schema).parquet(
                input_dir, recursiveFileLookup=True
            )
            # The diff aggregates every row of the changed dates, which may be the whole table.
            diff_conf = small_splits(self.spark) | shuffle_conf_for_rows(
                self.spark, df.count()
            )
            with session_settings(self.spark, diff_conf):
                df = materialize(
                    find_added_rows(df, delivered_df, utc_date(self.arrival_time))
                )

        if bounds := dict(
            enumerate(
                _compute_slice_boundaries(df, arrival_micros, batches),
                start=len(existing_slices),
            )
        ):
            slice_expr = F.coalesce(
                *(
                    F.when(arrival_micros <= upper, slice_id)
                    for slice_id, upper in bounds.items()
                )
            )
            sliced_df = df.withColumn("slice", slice_expr)
            with session_settings(self.spark, _slicing_conf(self.spark, len(bounds))):
                self.workspace.write("backlog", sliced_df, partition_by="slice")
            backlog_dir = table_path(self.workspace.root, "backlog")
            for slice_id in bounds:
                folders.move(
                    self.spark,
                    f"{backlog_dir}/slice={slice_id}",
                    f"{input_dir}/slice={slice_id}",
                )
                self.catch_up(input_dir)
        return self.result()


class AggregationJob(StreamJob):
    """A job that maintains one streaming aggregation in the state store and upserts its changes.

    Attributes:
        schema: The output schema of the aggregation.
        keys: The grouping columns.
    """

    schema: str
    keys: tuple[str, ...]

    @cached_property
    def stored(self) -> KeyedTable:
        return KeyedTable(self.workspace, "result", self.schema, self.keys)

    def query_settings(self) -> dict[str, str]:
        """Use RocksDB unless a state store is configured, with about one partition per core.

        AQE cannot coalesce state partitions, and each one costs a commit in every batch.
        """
        num_partitions = max(
            self.spark.sparkContext.defaultParallelism, MIN_STATE_PARTITIONS
        )
        return {
            STATE_STORE_SETTING: self.spark.conf.get(
                STATE_STORE_SETTING, ROCKSDB_PROVIDER
            ),
            "spark.sql.shuffle.partitions": str(num_partitions),
        }

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.stored.upsert(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self.stored.read()


def _slicing_conf(spark: SparkSession, num_slices: int) -> dict[str, str]:
    """Return the config for writing slices without a sort, however many rows a task reads.

    Small splits alone do not bound task size, as they cannot divide a large Parquet row group.
    Slices are written as small files so that micro-batches do not inherit large row groups.
    """
    return {
        **small_splits(spark),
        **small_file_conf(),
        # A task that reaches the writer limit falls back to sorting by slice, so allow one extra.
        "spark.sql.maxConcurrentOutputFileWriters": str(num_slices + 1),
    }


def _compute_slice_boundaries(
    df: DataFrame, arrival_micros: Column, num_slices: int
) -> list[int]:
    """Return inclusive upper bounds on arrival time for non-empty slices of similar size."""
    fractions = [i / num_slices for i in range(1, num_slices + 1)]
    quantiles, max_arrival = df.agg(
        F.percentile_approx(arrival_micros, fractions, 100), F.max(arrival_micros)
    ).first()
    return sorted({*quantiles[:-1], max_arrival}) if quantiles else []
