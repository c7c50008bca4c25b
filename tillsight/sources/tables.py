"""Read the input tables, stored in one directory as ``NAME.parquet``."""

import logging
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillsight.runtime import create_empty_df, map_concurrently
from tillsight.sources import folders
from tillsight.sources.schemas import TABLE_SCHEMAS

log = logging.getLogger(__name__)


class SchemaError(ValueError):
    """Raised when a declared column is missing from a table or has the wrong type."""


def table_path(base_dir: str, name: str) -> str:
    """Return the path of the named table under ``base_dir``."""
    return f"{str(base_dir).rstrip('/')}/{name}.parquet"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the named table exists and has data files."""
    return folders.has_data(spark, table_path(data_dir, name))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Validate a table's schema and read its declared columns.

    Integers of any width are accepted. Timestamps without a time zone are read as UTC.
    """
    path = table_path(data_dir, name)
    actual_types = {
        column: dtype.replace("timestamp_ntz", "timestamp")
        for column, dtype in spark.read.parquet(path).dtypes
    }
    schema = StructType.fromDDL(TABLE_SCHEMAS[name])
    expected_types = {field.name: field.dataType.simpleString() for field in schema}
    mismatches = [
        f"{column} should be {dtype} but is {actual_types.get(column, 'missing')}"
        for column, dtype in expected_types.items()
        if _normalize_int_types(actual_types.get(column, ""))
        != _normalize_int_types(dtype)
    ]
    if mismatches:
        raise SchemaError(f"{path}: {'; '.join(mismatches)}")
    read_schema = ", ".join(
        f"{column} {actual_types[column]}" for column in expected_types
    )
    cast_exprs = (
        f"CAST({column} AS {dtype}) AS {column}"
        for column, dtype in expected_types.items()
    )
    return spark.read.schema(read_schema).parquet(path).selectExpr(*cast_exprs)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables concurrently and return them in the order given."""
    return map_concurrently(
        spark, lambda name: read_table(spark, data_dir, name), names
    )


def read_table_or_empty(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like ``read_table``, but warn and return an empty DataFrame if the table is missing."""
    if has_table(spark, data_dir, name):
        return read_table(spark, data_dir, name)
    log.warning("There is no %s in %s; going on without it.", name, data_dir)
    return create_empty_df(spark, TABLE_SCHEMAS[name])


def _normalize_int_types(dtype: str) -> str:
    return re.sub(r"(tiny|small|big)int", "int", dtype)
