"""Lay out training rows so that a seeded fit gives the same model on any cluster."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Semaphore

from pyspark.sql import DataFrame

from tillsight.runtime import materialize

MIN_PARTITION_ROWS = 4000
MAX_PARTITION_ROWS = 2_000_000
CACHED_ROWS_PER_CORE = 1_000_000


def repartition_deterministically(
    rows: DataFrame, key: str = "customer_id"
) -> DataFrame:
    """Materialize rows in a layout that depends only on their keys.

    MLlib draws its random numbers per partition and in row order, so its seed alone does not make
    a fit repeatable. The rows are counted first, so they should be cheap to read.
    """
    partitions = _choose_num_partitions(rows.count())
    return materialize(rows.repartition(partitions, key).sortWithinPartitions(key))


def _choose_num_partitions(rows: int) -> int:
    """Partitions grow in size as well as number, as a fit runs a task on each many times over."""
    return math.ceil(
        max(2, math.sqrt(rows / MIN_PARTITION_ROWS), rows / MAX_PARTITION_ROWS)
    )


def create_fit_semaphore(rows: DataFrame) -> Semaphore:
    """Admits as many fits on these rows at once as the cluster has memory for, and at least one.

    Each running MLlib fit caches a copy of the rows as objects, and crawls once that goes to disk.
    """
    room = CACHED_ROWS_PER_CORE * rows.sparkSession.sparkContext.defaultParallelism
    return Semaphore(max(1, room // max(1, rows.count())))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Keep rows in memory while many iterations read them."""
    rows = rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
