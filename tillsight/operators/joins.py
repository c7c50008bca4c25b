"""Join helpers that handle skewed keys by broadcasting or salting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.runtime import materialize

BROADCAST_THRESHOLD_BYTES = 16 * 1024 * 1024
MIN_ROW_BYTES = 16
ROWS_PER_SALT_BUCKET = 1_000_000
# Only the most frequent keys are salted. Any other key has at most 1/MAX_SALTED_KEYS of the rows.
MAX_SALTED_KEYS = 10_000


def fits_broadcast(df: DataFrame, limit_bytes: int = BROADCAST_THRESHOLD_BYTES) -> bool:
    """Measure whether a DataFrame, ideally a materialized one, is small enough to broadcast."""
    if df.count() * MIN_ROW_BYTES > limit_bytes:
        return False
    row_bytes = F.octet_length(F.to_json(F.struct("*")))
    return df.agg(F.zeroifnull(F.sum(row_bytes))).first()[0] <= limit_bytes


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Left semi join ``df`` to ``keys_df`` on all columns of ``keys_df``.

    If ``keys_df`` is small enough, it is broadcast so that ``df`` is filtered without a shuffle.
    """
    if fits_broadcast(keys_df):
        keys_df = F.broadcast(keys_df)
    return df.join(keys_df, keys_df.columns, "left_semi")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on columns of the same name using null-safe equality."""
    right_keys = {key: f"_other_{key}" for key in keys}
    condition = [F.equal_null(key, right_key) for key, right_key in right_keys.items()]
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
    rows_per_part: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Inner-join ``df`` to a lookup table with one row per key, such as per-group aggregates.

    The lookup is broadcast if its measured size is small enough. Otherwise each hot key is salted
    across several tasks, and its lookup row is replicated for every salt bucket.
    """
    lookup = materialize(lookup)
    if fits_broadcast(lookup, broadcast_bytes):
        return join_null_safe(df, F.broadcast(lookup), keys)

    hot_keys = materialize(
        df.groupBy(*keys)
        .agg(F.ceil(F.count("*") / rows_per_part).alias("_parts"))
        .filter(F.col("_parts") > 1)
        .orderBy(F.desc("_parts"))
        .limit(MAX_SALTED_KEYS)
    )
    num_buckets = F.coalesce("_parts", F.lit(1))
    salted_df = join_null_safe(df, F.broadcast(hot_keys), keys, "left").withColumn(
        "_part", F.pmod(F.xxhash64(*df.columns), num_buckets)
    )
    salted_lookup = join_null_safe(
        lookup, F.broadcast(hot_keys), keys, "left"
    ).withColumn("_part", F.explode(F.sequence(F.lit(0), num_buckets - 1)))
    return join_null_safe(
        salted_df, salted_lookup.drop("_parts"), [*keys, "_part"]
    ).drop("_parts", "_part")
