"""Helpers for running Python functions over size-limited Arrow batches."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 1024 * 1024


def make_vectorized_udf(
    spark: SparkSession, func: Callable, return_type: str
) -> Callable[..., Column]:
    """Wrap a function that operates on Arrow arrays as a vectorized UDF.

    Each batch of texts is copied several times outside the JVM heap. To limit memory use, this sets
    the session's Arrow batch size well below Spark's default unless it is already configured.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)

    def apply_to_batch(*columns: pa.Array) -> pa.Array:
        return func(*columns)

    return F.arrow_udf(apply_to_batch, DataType.fromDDL(return_type))


def make_batched_udf(
    spark: SparkSession, func: Callable, return_type: str
) -> Callable[..., Column]:
    """Wrap a row-at-a-time function as a UDF that receives its input in Arrow batches."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply_to_rows(*columns: pa.Array) -> pa.Array:
        rows = zip(*(column.to_pylist() for column in columns))
        return pa.array([func(*row) for row in rows], arrow_type)

    return make_vectorized_udf(spark, apply_to_rows, return_type)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch],
    group_col: str,
    target_size: int,
    weight_col: str | None = None,
) -> Iterator[pa.Table]:
    """Rebatch rows into tables of about ``target_size`` rows without splitting groups.

    The input must be sorted by the integer column ``group_col``. If ``weight_col`` is given, size
    is the sum of that column instead of the row count. A table exceeds the target size only to
    complete its last group. Rows with a null group key may be split anywhere.
    """
    buffer, buffered_size = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_size += _get_row_weights(batch, weight_col).sum()
        while buffered_size > target_size:
            table = pa.Table.from_batches(buffer)
            cumulative_sizes = np.cumsum(_get_row_weights(table, weight_col))
            group_keys = table[group_col].fill_null(0).to_numpy()
            is_boundary = (group_keys[1:] != group_keys[:-1]) | table[
                group_col
            ].is_null().to_numpy()[1:]
            split_points = np.flatnonzero(
                is_boundary & (cumulative_sizes[:-1] >= target_size)
            )
            if not len(split_points):
                break
            yield table.slice(0, split_points[0] + 1)
            buffer = table.slice(split_points[0] + 1).to_batches()
            buffered_size = buffered_size - cumulative_sizes[split_points[0]]
    if buffered_size:
        yield pa.Table.from_batches(buffer)


def _get_row_weights(
    data: pa.Table | pa.RecordBatch, weight_col: str | None
) -> np.ndarray:
    return (
        data[weight_col].to_numpy() if weight_col else np.ones(data.num_rows, np.int64)
    )
