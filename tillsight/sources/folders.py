"""Directory and text file utilities for any file system that Spark is configured for."""

import hashlib
import re
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillsight.runtime import materialize, create_literal_df

LINE_END_PATTERN = r"\r?\n"
LINES_PER_CHUNK = 1024

_SCHEME_PATTERN = "^[^/]*/+"


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def has_data(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file, or a directory with entries visible to Spark readers."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return False
    entries = fs.listStatusIterator(hadoop_path)
    while entries.hasNext():
        if not entries.next().getPath().getName().startswith(("_", ".")):
            return True
    return False


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a directory so that all its files appear at the destination at once."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    _, new_hadoop_path = _get_fs_and_path(spark, new_path)
    fs.mkdirs(new_hadoop_path.getParent())
    if not fs.rename(hadoop_path, new_hadoop_path):
        raise OSError(f"Could not move {path} to {new_path}.")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file, such as a config file, on the driver."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_file_atomically(
    spark: SparkSession, path: str, content: bytes, overwrite: bool = False
) -> None:
    """Write a small file atomically, keeping any existing file unless ``overwrite`` is set.

    Use ``overwrite`` only for files created by the current run.
    """
    fs, hadoop_path = _get_fs_and_path(spark, path)
    _, temp_path = _get_fs_and_path(
        spark, f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path)
    try:
        stream.write(content)
    finally:
        stream.close()
    if overwrite:
        fs.delete(hadoop_path, False)
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        fs.delete(temp_path, False)
        if not fs.exists(hadoop_path):
            raise OSError(f"Could not write {path}.")


def source_file_name() -> Column:
    """Return the decoded name of each row's source file."""
    return _decode_uri(F.col("_metadata.file_name"))


def _decode_uri(uri: Column) -> Column:
    # The URI is percent-encoded. Escape plus signs, which url_decode would turn into spaces.
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def read_files(
    spark: SparkSession, folder: str, recursive: bool
) -> tuple[DataFrame, DataFrame]:
    """Return a directory's ``binaryFile`` rows and, separately, the empty files that source omits.

    Both DataFrames have a ``file_path`` relative to ``folder``. Empty files are found by
    anti-joining Spark's file listing against the rows, without opening any file.
    """
    files = spark.read.load(folder, format="binaryFile", recursiveFileLookup=recursive)
    jvm = spark._jvm
    uris = spark._jsparkSession.createDataset(
        jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
            files._jdf.inputFiles()
        ),
        jvm.org.apache.spark.sql.Encoders.STRING(),
    )

    def to_relative_path(path: Column) -> Column:
        root = re.sub(_SCHEME_PATTERN, "", qualify_path(spark, folder))
        path_without_scheme = F.regexp_replace(path, _SCHEME_PATTERN, "")
        return F.substr(path_without_scheme, F.lit(len(root) + 2)).alias("file_path")

    files = files.select("*", "_metadata", to_relative_path(F.col("path")))
    listing = DataFrame(uris.toDF(), spark).select(
        to_relative_path(_decode_uri(F.col("value")))
    )
    return files, listing.join(files, "file_path", "left_anti")


def list_files(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """Return ``file_name``, ``modified_at`` and ``size_bytes`` for files ending in ``suffix``.

    The case of the file name is ignored.
    """
    has_suffix = F.lower("file_path").endswith(suffix)
    files, empty_df = (
        df.filter(has_suffix) for df in read_files(spark, folder, recursive=False)
    )

    def get_mtime(path: str) -> int:
        fs, hadoop_path = _get_fs_and_path(spark, f"{folder}/{path}")
        return fs.getFileStatus(hadoop_path).getModificationTime()

    # Safe to collect: these names come from the file listing, which is already on the driver.
    mtimes = [(row.file_path, get_mtime(row.file_path)) for row in empty_df.collect()]
    empty_df = create_literal_df(spark, mtimes, "file_path string, millis bigint")
    name = F.substring_index("file_path", "/", -1)
    return (
        files.select(name, "modificationTime", "length")
        .union(empty_df.select(name, F.timestamp_millis("millis"), F.lit(0)))
        .toDF("file_name", "modified_at", "size_bytes")
    )


def split_lines(files: DataFrame, file_key: str) -> DataFrame:
    """Explode each file's ``content`` into one row per line, with ``line_no`` and ``line_text``.

    Lines are repartitioned in chunks so that a single large file is parsed in parallel.
    """
    metadata_cols = [name for name in files.columns if name != "content"]
    lines = F.posexplode(F.split("content", LINE_END_PATTERN)).alias(
        "position", "line_text"
    )
    return (
        files.select(*metadata_cols, lines)
        .select(
            *metadata_cols,
            (F.col("position") + 1).cast("bigint").alias("line_no"),
            "line_text",
        )
        .repartition(F.col(file_key), F.floor(F.col("line_no") / LINES_PER_CHUNK))
    )


def read_lines(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """Read each line of the files ending in ``suffix`` as ``file_name``, ``block``, ``line_text``.

    Large files are split into blocks and read in parallel, without a shuffle.
    """
    lines = _read_raw_lines(spark, folder, suffix)
    return lines.withColumn("line_text", F.regexp_replace("line_text", r"\r\z", ""))


def add_line_numbers(lines: DataFrame, predicate: Column) -> DataFrame:
    """Filter ``read_lines`` output by a selective predicate and replace ``block`` with ``line_no``.

    A line's number is its position in its block plus the line counts of the file's preceding
    blocks. Non-matching lines are only counted, map-side.
    """
    line = F.when(predicate, F.struct("read_order", "line_text")).alias("line")
    line_counts = materialize(
        lines.withColumn("read_order", F.monotonically_increasing_id())
        .groupBy("file_name", "block", line)
        .agg(F.count("*").alias("lines"), F.min("read_order").alias("first"))
    )
    preceding_blocks = (
        Window.partitionBy("file_name")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = F.zeroifnull(F.sum("lines").over(preceding_blocks)) - F.col("first") + 1
    offsets = (
        line_counts.groupBy("file_name", "block")
        .agg(F.sum("lines").alias("lines"), F.min("first").alias("first"))
        .select("file_name", "block", offset.alias("offset"))
    )
    line_no = (F.col("offset") + F.col("line.read_order")).alias("line_no")
    return (
        line_counts.filter(F.isnotnull("line"))
        .join(offsets, ["file_name", "block"])
        .select("file_name", line_no, "line.line_text")
    )


def compute_file_digests(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """Compute a content ``digest`` per ``file_name`` for comparing files of the same size.

    Files of equal size have the same block boundaries. Each block is hashed by the task reading it.
    """

    def hash_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashers = defaultdict(hashlib.sha256)
        for batch in batches:
            for name, block, line in zip(
                *(column.to_pylist() for column in batch.columns)
            ):
                hashers[name, block].update(line + b"\n")
        if rows := [
            (*block_key, hasher.hexdigest()) for block_key, hasher in hashers.items()
        ]:
            yield pa.record_batch(
                list(map(list, zip(*rows))), ["file_name", "block", "digest"]
            )

    ordered_digests = F.sort_array(F.collect_list(F.struct("block", "digest")))[
        "digest"
    ]
    return (
        _read_raw_lines(spark, folder, suffix)
        .withColumn("line_text", F.col("line_text").cast("binary"))
        .mapInArrow(hash_blocks, "file_name string, block bigint, digest string")
        .groupBy("file_name")
        .agg(F.sha2(F.array_join(ordered_digests, ""), 256).alias("digest"))
    )


def _read_raw_lines(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    suffix_glob = "".join(f"[{char}{char.upper()}]" for char in suffix)
    return spark.read.text(
        folder, lineSep="\n", pathGlobFilter=f"*{suffix_glob}"
    ).select(
        source_file_name().alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line_text"),
    )
