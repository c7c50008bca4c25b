"""Run batch stages in order, persisting a stage log so that an interrupted batch can resume."""

import logging
import time
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.runtime import create_literal_df
from tillsight.sources.run_store import now
from tillsight.sources.workspace import Workspace

log = logging.getLogger(__name__)

STAGE_LOG = "stage_log"
STAGE_LOG_SCHEMA = "attempt int, event string, stage string, position int, row_count bigint, logged_at timestamp"


class Stage(NamedTuple):
    """A pipeline step that overwrites its own outputs and returns its main output table.

    ``tables`` and ``folders`` declare the outputs it may write within the workspace.
    """

    name: str
    run: Callable[[], DataFrame]
    tables: Sequence[str] = ()
    folders: Sequence[str] = ()

    @property
    def outputs(self) -> list[str]:
        """All output paths, relative to the workspace."""
        return [*(f"{table}.parquet" for table in self.tables), *self.folders]


class StageFailedError(RuntimeError):
    """Raised when a stage fails, chained to the original error. No later stage has run."""


def run_stages(
    workspace: Workspace, stages: Sequence[Stage], resume: bool
) -> DataFrame:
    """Run stages in order, failing fast; return each stage's successful attempt and row count.

    Completion is determined by ``stage_log``, never by the presence of output files. With
    ``resume``, finished stages are skipped. Otherwise the log is reset and all stage outputs are
    retired first, so no stale output remains if a stage fails or has nothing to write.
    """
    attempt, finished_stages = 1, []
    if resume and workspace.has(STAGE_LOG):
        attempt, finished_stages = (
            workspace.read(STAGE_LOG, STAGE_LOG_SCHEMA)
            .agg(
                F.zeroifnull(F.max("attempt")) + 1,
                F.collect_set(F.when(F.col("event") == "finished", F.col("stage"))),
            )
            .first()
        )

    def build_log_entry(
        event: str, position: int | None = None, row_count: int | None = None
    ) -> DataFrame:
        stage_name = stages[position - 1].name if position else None
        row = (attempt, event, stage_name, position, row_count, now())
        return create_literal_df(workspace.spark, [row], STAGE_LOG_SCHEMA)

    write_log = workspace.append if resume else workspace.write
    write_log(STAGE_LOG, build_log_entry("attempt_started"))
    if not finished_stages:
        workspace.retire(output for stage in stages for output in stage.outputs)
    for position, stage in enumerate(stages, start=1):
        if stage.name in finished_stages:
            log.info(
                "Stage %s is skipped: it finished in an earlier attempt.", stage.name
            )
            continue
        log.info("Stage %s starts.", stage.name)
        start_time = time.monotonic()
        try:
            row_count = stage.run().count()
        except Exception as error:
            log.error("Stage %s failed: %s", stage.name, error)
            workspace.append(STAGE_LOG, build_log_entry("failed", position))
            raise StageFailedError(
                f"Stage {stage.name} failed in attempt {attempt}."
            ) from error
        workspace.append(STAGE_LOG, build_log_entry("finished", position, row_count))
        elapsed_seconds = time.monotonic() - start_time
        log.info(
            "Stage %s ended with %d rows after %.1f s.",
            stage.name,
            row_count,
            elapsed_seconds,
        )

    return (
        workspace.read(STAGE_LOG, STAGE_LOG_SCHEMA)
        .filter(F.col("event") == "finished")
        .select(
            "stage",
            "position",
            F.col("attempt").alias("finished_in_attempt"),
            "row_count",
        )
    )


def attempt_number_at(workspace: Workspace, timestamp: Column) -> Column:
    """Return the attempt number as of ``timestamp``, or 0 before the first attempt."""
    start_events = workspace.read(STAGE_LOG, STAGE_LOG_SCHEMA).filter(
        F.col("event") == "attempt_started"
    )
    start_times = start_events.agg(F.collect_list(F.unix_micros("logged_at"))).first()[
        0
    ]
    return F.size(
        F.filter(F.lit(start_times), lambda start: start <= F.unix_micros(timestamp))
    )
