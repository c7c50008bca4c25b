"""Helpers for building small input tables and comparing results."""

import io
import math
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tillsight.plain_sql import build_sql_query
from tillsight.sources.schemas import TABLE_SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us"),
}
EXPORT_HEADER = (
    "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
)


def parse_timestamp(text):
    return datetime.fromisoformat(text)


def make_sale(customer="1.0", when="2024-03-04 10:00:00", loaded=None, **overrides):
    """Build a ``transactions_raw`` row. The load time defaults to one hour after the sale."""
    row = {
        "invoice_no": "100",
        "stock_code": "MUG",
        "description": "BLUE MUG",
        "quantity": 1,
        "invoice_date": when,
        "unit_price": 2.5,
        "customer_id": customer,
        "country": "Arland",
        "loaded_at": (
            parse_timestamp(loaded)
            if loaded
            else parse_timestamp(when) + timedelta(hours=1)
        ),
    }
    assert overrides.keys() <= row.keys()
    return tuple((row | overrides).values())


def _to_arrow_type(ddl_type):
    if ddl_type.startswith("array<"):
        return pa.list_(
            _to_arrow_type(ddl_type.removeprefix("array<").removesuffix(">"))
        )
    return ARROW_TYPES[ddl_type]


def write_rows(path, table_name, rows):
    """Write tuples to a single Parquet file using the table's declared schema."""
    columns = (column.split() for column in TABLE_SCHEMAS[table_name].split(", "))
    schema = pa.schema((name, _to_arrow_type(ddl_type)) for name, ddl_type in columns)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(data_dir, **tables):
    """Write input tables to a directory and return its path."""
    for table_name, rows in tables.items():
        write_rows(Path(data_dir, f"{table_name}.parquet"), table_name, rows)
    return str(data_dir)


def run_sql(data_dir, sql):
    """Run a DuckDB query against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(sql))


def run_reference_sql(data_dir, job_name, outer_query="SELECT * FROM result"):
    """Run a job's reference SQL, exposing it to ``outer_query`` as the ``result`` CTE."""
    return run_sql(
        data_dir, f"WITH result AS ({build_sql_query(job_name)}) {outer_query}"
    )


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.replace(tzinfo=None) - (value.utcoffset() or timedelta())
    if isinstance(value, Decimal):
        return float(value)
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def _row_sort_key(row):
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        f"{value + 0.0:.7g}" for value in row if isinstance(value, float)
    ]


def to_sorted_rows(result):
    """Convert a DataFrame, Arrow table or tuple list to sorted tuples with naive UTC timestamps."""
    if hasattr(result, "toArrow"):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted(map(_normalize_value, result), key=_row_sort_key)


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-11)
    return left == right


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, comparing doubles with a tolerance of 1e-11."""
    if hasattr(expected, "schema"):
        assert actual.schema.names == expected.schema.names
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def stored(spark, out_dir, table_name):
    """Read a Parquet table written by a job."""
    return spark.read.parquet(f"{out_dir}/{table_name}.parquet")


def get_physical_plan(df):
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_largest_task_share(df):
    """Measure skew as the fraction of rows in the DataFrame's largest output partition."""
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def simulate_executor_loss(spark):
    """Simulate executor loss by discarding all shuffle output and cached blocks."""
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
