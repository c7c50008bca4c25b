"""Read and parse the CSV exports of invoice lines delivered by branches.

Exports are read from the ``export_files`` input directory if it exists, and otherwise from the
table of that name, which holds one file per row. A newline always ends a record, even inside
quotes, so a truncated record cannot consume the ones after it.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.parsing import (
    is_full_match,
    evaluate_once,
    parse_decimal,
    parse_integer,
)
from tillsight.runtime import read_in_small_splits
from tillsight.sources import folders
from tillsight.sources.schemas import LINE_COLUMNS, RAW_LINE_SCHEMA
from tillsight.sources.tables import read_table_or_empty

LANDED_LINE_SCHEMA = f"file_name string, {RAW_LINE_SCHEMA}"
REJECTED_LINE_SCHEMA = (
    "file_name string, line_no bigint, line_text string, reason string"
)

FILE_SUFFIX = ".csv"
# Any line containing the first two column names is treated as a header.
HEADER_MARKER = "InvoiceNo,StockCode"
# A quoted field with doubled inner quotes, or an unquoted field. Possessive quantifiers avoid
# backtracking on long fields.
FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'
WELL_FORMED_LINE_PATTERN = ",".join([FIELD_PATTERN] * len(LINE_COLUMNS))
# Lines with numbers this short are always valid, so the reject check can skip parsing them.
FAST_PATH_LINE_PATTERN = ",".join(
    {"quantity": r"-?\d{1,9}", "unit_price": r"-?\d{1,15}(?:\.\d++)?"}.get(
        name, FIELD_PATTERN
    )
    for name in LINE_COLUMNS
)


def list_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``file_name`` and ``landed_at`` for each export file, including empty files."""
    if folder := _find_export_folder(spark, data_dir):
        return _list_landed_files(spark, folder).drop("size_bytes")
    return _read_export_table(spark, data_dir).drop("content")


def describe_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``list_export_files`` columns plus ``size_bytes`` and a content ``digest``."""
    if folder := _find_export_folder(spark, data_dir):
        digests = folders.compute_file_digests(spark, folder, FILE_SUFFIX)
        files = _list_landed_files(spark, folder).join(digests, "file_name", "left")
        return files.withColumn("digest", F.concat_ws(":", "size_bytes", "digest"))
    metadata = {
        "size_bytes": F.octet_length("content").cast("bigint"),
        "digest": content_digest(),
    }
    return _read_export_table(spark, data_dir).withColumns(metadata).drop("content")


def read_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the export files as one row per line, with ``file_name`` and ``line_text``."""
    if folder := _find_export_folder(spark, data_dir):
        return folders.read_lines(spark, folder, FILE_SUFFIX).drop("block")
    return explode_file_lines(_read_export_table(spark, data_dir)).drop("line_no")


def read_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected export lines, parsing only those that fail the fast-path check."""
    needs_parsing = ~is_full_match(F.col("line_text"), FAST_PATH_LINE_PATTERN)
    if folder := _find_export_folder(spark, data_dir):
        df = folders.add_line_numbers(
            folders.read_lines(spark, folder, FILE_SUFFIX), needs_parsing
        )
    else:
        df = explode_file_lines(_read_export_table(spark, data_dir)).filter(
            needs_parsing
        )
    return select_rejected_lines(parse_export_lines(df))


def content_digest() -> Column:
    """Hash ``content`` so that files can be compared without shuffling their contents."""
    return F.sha2("content", 256)


def explode_file_lines(files: DataFrame) -> DataFrame:
    """Explode a DataFrame with one row per file into one row per line."""
    return folders.split_lines(files.select("file_name", "content"), "file_name")


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into eight typed columns, skipping headers and empty lines.

    A malformed line gets a ``reason`` and keeps its ``line_text``; both are null for a valid line.
    """
    text = F.col("line_text")
    # Prepend an empty field to stop the CSV parser from stripping a leading byte order mark.
    string_schema = ", ".join(f"{name} string" for name in ("padding", *LINE_COLUMNS))
    fields = F.from_csv(F.concat(F.lit(","), text), string_schema, {"escape": '"'})
    tokenized_lines = lines.filter(
        (text != "") & ~text.contains(HEADER_MARKER)
    ).withColumn(
        "fields",
        evaluate_once(F.when(is_full_match(text, WELL_FORMED_LINE_PATTERN), fields)),
    )

    raw_columns = {name: F.col("fields")[name] for name in LINE_COLUMNS}
    typed_columns = raw_columns | {
        "quantity": parse_integer(raw_columns["quantity"]),
        "unit_price": parse_decimal(raw_columns["unit_price"]),
    }

    def is_unparseable(name: str) -> Column:
        return raw_columns[name].isNotNull() & F.col(name).isNull()

    reason = (
        F.when(F.col("fields").isNull(), "bad_shape")
        .when(is_unparseable("quantity"), "bad_quantity")
        .when(is_unparseable("unit_price"), "bad_price")
    )
    return (
        tokenized_lines.withColumns(typed_columns)
        .withColumn("reason", reason)
        .withColumn("line_text", F.when(F.col("reason").isNotNull(), text))
        .drop("fields")
    )


def select_landed_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the valid lines with their source file name."""
    return parsed_lines.filter(F.col("reason").isNull()).select(
        "file_name", *LINE_COLUMNS
    )


def select_rejected_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the raw malformed lines with their file name, line number and rejection reason."""
    return parsed_lines.filter(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "line_text", "reason"
    )


def _find_export_folder(spark: SparkSession, data_dir: str) -> str | None:
    folder = f"{data_dir}/export_files"
    return folder if folders.exists(spark, folder) else None


def _read_export_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_in_small_splits(
        spark, lambda session: read_table_or_empty(session, data_dir, "export_files")
    )


def _list_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    files = folders.list_files(spark, folder, FILE_SUFFIX)
    return files.withColumnRenamed("modified_at", "landed_at")
