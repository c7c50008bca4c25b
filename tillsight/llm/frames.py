"""Shared helpers for materializing intermediate DataFrames and building column expressions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.operators.joins import fits_broadcast
from tillsight.runtime import new_shared_path, session_settings

# Avoid ranges: Java regex classes use a lookup table for single characters but test ranges in turn.
WORD_PATTERN = r"[^ \t\n\x0B\f\r]+"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def store(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet in shared storage, where it survives executor loss.

    Unlike a checkpoint, the table has a known size, which Spark uses to plan broadcast joins and
    skew joins. Upstream shuffle files are cleaned up immediately, and the table is deleted when the
    application exits.
    """
    spark = df.sparkSession
    output_dir = new_shared_path(spark)
    with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(output_dir, compression="zstd")
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(output_dir)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(
        hadoop_path
    )
    return spark.read.schema(df.schema).parquet(output_dir)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast a materialized DataFrame if it is small enough, to avoid shuffling documents."""
    return F.broadcast(df) if fits_broadcast(df) else df


def document_key(docs_df: DataFrame) -> Column:
    """Return the key for joining results back to documents. It is never null, even if ``doc_id`` is.

    A text checksum distinguishes rows with the same ID; duplicate rows get the same key.
    """
    return F.struct(
        docs_df["doc_id"].alias("doc_id"), F.hash(docs_df["text"]).alias("checksum")
    )


def encode_utf8(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as empty.

    Calling ``bytes.split`` on the result yields exactly the ``WORD_PATTERN`` matches.
    """
    return F.coalesce(text, F.lit("")).cast("binary")


def extract_words(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Return all matches of ``pattern``, or an empty array for null text."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` uses it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def sequence_from_one(stop: Column) -> Column:
    """Return the integers from 1 to ``stop`` inclusive, or an empty array if ``stop < 1``."""
    return F.when(stop >= 1, F.sequence(F.lit(1), stop)).otherwise(
        F.array().cast("array<int>")
    )


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in sorted order.

    Starts and ends are sorted separately; a gap occurs wherever a start exceeds the previous end.
    """

    def merge_sorted_bounds(bounds: Column) -> Column:
        starts, ends = bounds[0], bounds[1]
        merged_starts = F.filter(
            starts, lambda start, i: start > F.ifnull(F.get(ends, i - 1), F.lit(-1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.ifnull(F.get(starts, i + 1) > end, F.lit(True))
        )
        return F.zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    return let(
        F.array(F.sort_array(spans["start"]), F.sort_array(spans["end"])),
        merge_sorted_bounds,
    )
