"""Record model runs in the tables that the run reports read."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime, timezone
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillsight.runtime import create_empty_df, map_concurrently, create_literal_df
from tillsight.sources import folders
from tillsight.sources.schemas import TABLE_SCHEMAS
from tillsight.sources.tables import table_path
from tillsight.sources.workspace import Workspace

FOLDER = "run_store"
EXPERIMENT_ID = "0"
EXPERIMENT_NAME = "Default"
# Key columns of each table, used to make appends idempotent.
TABLE_KEYS = {
    "experiments": ["experiment_id"],
    "tracked_runs": ["run_id"],
    "run_metrics": ["run_id", "metric", "step", "logged_at"],
    "run_params": ["run_id", "param"],
    "run_tags": ["run_id", "tag"],
}


def now() -> datetime:
    """Return the current time in UTC."""
    return datetime.now(timezone.utc)


class MetricPoint(NamedTuple):
    """A metric value at one step. Points whose value is None are not recorded."""

    metric: str
    value: float | None
    step: int = 0


@dataclass
class Run:
    """Tracking data for one model run. ``artifacts`` maps artifact names to paths."""

    name: str
    started_at: datetime
    points: list[MetricPoint] = field(default_factory=list)
    params: dict[str, object] = field(default_factory=dict)
    artifacts: dict[str, str] = field(default_factory=dict)
    ended_at: datetime | None = field(default_factory=now)
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    status: str = "FINISHED"


class RunStore:
    """The experiment, run, metric, parameter and tag tables in a workspace's ``run_store``."""

    def __init__(self, workspace: Workspace):
        self.spark = workspace.spark
        self.folder = workspace.child(FOLDER)

    def read(self, table: str) -> DataFrame:
        """Read a table, or return an empty DataFrame if it has not been written yet."""
        if not self.folder.has(table):
            return create_empty_df(self.spark, TABLE_SCHEMAS[table])
        return self.folder.read(table, TABLE_SCHEMAS[table])

    def seed(self, table: str, df: DataFrame) -> None:
        """Initialize a table from ``df``, unless it already has a ``_SUCCESS`` marker."""
        if not folders.exists(
            self.spark, f"{table_path(self.folder.root, table)}/_SUCCESS"
        ):
            self.folder.write(table, df)

    def add(
        self, table_dfs: Mapping[str, DataFrame], run_ids: list[str] | None = None
    ) -> None:
        """Append to each table the rows whose keys it does not already contain.

        ``tracked_runs`` is written last, so a listed run always has all its details, and a retry
        completes an interrupted call. ``run_ids`` limits the existing-key lookup to those runs.
        """

        def append_new_rows(table: str) -> None:
            new_df = table_dfs[table]
            if self.folder.has(table):
                existing_df = self.read(table)
                if run_ids is not None and "run_id" in existing_df.columns:
                    existing_df = existing_df.filter(F.col("run_id").isin(run_ids))
                new_df = new_df.join(
                    existing_df, TABLE_KEYS[table], "left_anti"
                ).select(*new_df.columns)
            self.folder.append(table, new_df)

        map_concurrently(
            self.spark, append_new_rows, table_dfs.keys() - {"tracked_runs"}
        )
        if "tracked_runs" in table_dfs:
            append_new_rows("tracked_runs")

    def record(self, *runs: Run) -> None:
        """Write completed runs to the store. Recording a run is idempotent."""
        rows = self._rows_of(*runs)
        table_dfs = {
            table: create_literal_df(self.spark, rows[table], TABLE_SCHEMAS[table])
            for table in rows
        }
        self.add(table_dfs, [run.run_id for run in runs])

    @contextmanager
    def tracking(self, name: str, **params: object) -> Iterator[Run]:
        """Record a new run as RUNNING on entry, and as FINISHED or FAILED on exit.

        Anything added to the run inside the block is saved, even if the block raises. Each run has
        its own small file in each table, so finalizing it does not affect other runs.
        """
        run = Run(name, now(), params=params, ended_at=None, status="RUNNING")
        self._list_experiment()
        self._put_files(run)
        try:
            yield run
            run.status = "FINISHED"
        except BaseException:
            run.status = "FAILED"
            raise
        finally:
            run.ended_at = now()
            self._put_files(run)

    def _list_experiment(self) -> None:
        name = f"experiment-{EXPERIMENT_ID}"
        table = "experiments"
        if not folders.exists(self.spark, self._file(table, name)):
            if (
                self.read(table)
                .filter(F.col("experiment_id") == EXPERIMENT_ID)
                .isEmpty()
            ):
                self._put_file(table, name, self._rows_of()[table], is_own=False)

    def _put_files(self, run: Run) -> None:
        rows = self._rows_of(run)
        for table in ("run_metrics", "run_params", "run_tags", "tracked_runs"):
            self._put_file(table, f"run-{run.run_id}", rows[table], is_own=True)

    def _put_file(self, table: str, name: str, rows: list[tuple], is_own: bool) -> None:
        schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table]))
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        buffer = pa.BufferOutputStream()
        pq.write_table(pa.Table.from_pylist(records, schema), buffer)
        folders.write_file_atomically(
            self.spark, self._file(table, name), bytes(buffer.getvalue()), is_own
        )

    def _file(self, table: str, name: str) -> str:
        return f"{table_path(self.folder.root, table)}/{name}.parquet"

    def _rows_of(self, *runs: Run) -> dict[str, list[tuple]]:
        user = self.spark.sparkContext.sparkUser()
        rows = {table: [] for table in TABLE_KEYS}
        rows["experiments"].append((EXPERIMENT_ID, EXPERIMENT_NAME, "active"))
        for run in runs:
            timestamps = (run.started_at, run.ended_at)
            rows["tracked_runs"].append(
                (
                    run.run_id,
                    EXPERIMENT_ID,
                    run.name,
                    run.status,
                    "active",
                    user,
                    *timestamps,
                )
            )
            non_null_points = (point for point in run.points if point.value is not None)
            rows["run_metrics"] += [
                (run.run_id, *point, run.ended_at) for point in non_null_points
            ]
            rows["run_params"] += [
                (run.run_id, name, str(value)) for name, value in run.params.items()
            ]
            rows["run_tags"] += [
                (run.run_id, f"artifact.{name}", path)
                for name, path in run.artifacts.items()
            ]
        return rows
