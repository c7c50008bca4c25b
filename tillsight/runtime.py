"""Spark session utilities for all jobs: shared storage, checkpoints and concurrent actions."""

import json
import math
import re
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import Any, TypeVar
from urllib.parse import urlparse

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 12
# An invoice line takes about 10 bytes in Parquet, but about 200 during aggregation or sorting.
SPLIT_BYTES = 16 * 1024 * 1024
ROWS_PER_TASK = 500_000


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="tillsight-")
    if urlparse(shared_dir).path.rstrip("/") not in (sc.getCheckpointDir() or ""):
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_shared_path(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/tillsight-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def repartition_without_coalescing(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but compute-heavy data into partitions that AQE will not coalesce."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, *keys)


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame, raising instead of truncating if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit} {description}, found more.")
    return rows


def literal_rows(rows: Iterable[tuple], schema: str) -> Column:
    """Encode a few rows as a literal array of structs, to be expanded with ``inline``."""
    struct = StructType.fromDDL(schema)
    text = json.dumps(
        [dict(zip(struct.names, row, strict=True)) for row in rows], default=str
    )
    return F.from_json(F.lit(text), ArrayType(struct), {"mode": "FAILFAST"})


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame without the Python workers that ``createDataFrame`` requires."""
    return spark.range(1, numPartitions=1).select(F.inline(literal_rows(rows, schema)))


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    return create_literal_df(spark, [], schema).limit(0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def map_concurrently(
    spark: SparkSession, action: Callable[..., Result], *arguments: Iterable
) -> list[Result]:
    """Map a Spark action over the arguments concurrently and return the results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), *args)
            for args in zip(*arguments)
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session config, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def small_splits(spark: SparkSession) -> dict[str, str]:
    """Return any config overrides needed to cap input splits at ``SPLIT_BYTES``."""
    key = "spark.sql.files.maxPartitionBytes"
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", spark.conf.get(key).lower()).groups()
    current_bytes = int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)
    return {key: str(SPLIT_BYTES)} if current_bytes > SPLIT_BYTES else {}


def small_file_conf() -> dict[str, str]:
    """Return the config that caps each output file at ``ROWS_PER_TASK`` rows."""
    return {"spark.sql.files.maxRecordsPerFile": str(ROWS_PER_TASK)}


def read_in_small_splits(
    spark: SparkSession, read: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Call ``read`` and return a DataFrame that uses ``small_splits`` on every evaluation.

    Split size depends on the session that opened the files, so a separate session opens them.
    """
    if not (split_conf := small_splits(spark)):
        return read(spark)
    read_session = spark.newSession()
    for key, value in (
        spark.conf.getAll | split_conf
    ).items() - read_session.conf.getAll.items():
        # Copy SQL and file system config; cluster config cannot be changed at runtime.
        if read_session.conf.isModifiable(key) or not key.startswith("spark."):
            read_session.conf.set(key, value)
    df = read(read_session)
    # Rebind to the caller's session: a union inherits the session of its first DataFrame.
    return create_empty_df(spark, df.schema.toDDL()).union(df)


def num_partitions_for_rows(rows: int) -> int:
    """Return the number of partitions needed for each task's rows to fit in memory."""
    return math.ceil(rows / ROWS_PER_TASK)


def shuffle_conf_for_rows(spark: SparkSession, rows: int) -> dict[str, str]:
    """Return any config overrides needed to get enough shuffle partitions for a row count."""
    key = "spark.sql.shuffle.partitions"
    num_partitions = num_partitions_for_rows(rows)
    return (
        {key: str(num_partitions)} if num_partitions > int(spark.conf.get(key)) else {}
    )


def register_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so its code ships with the tasks that use it.

    Executors then do not need this package installed. The module must not import from the package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
