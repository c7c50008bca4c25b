"""Select the number of clusters from cost curves using the elbow method."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.operators.joins import join_lookup


def find_elbow_points(curves_df: DataFrame, curve_key: str) -> DataFrame:
    """Find the point on each ``k``/``cost`` curve farthest from the line through its endpoints.

    The axes are not scaled, costs need not decrease, and ties resolve to the smallest k.
    """
    endpoints_df = curves_df.groupBy(curve_key).agg(
        F.min("k").alias("first_k"),
        F.min_by("cost", "k").alias("first_cost"),
        F.max("k").alias("last_k"),
        F.max_by("cost", "k").alias("last_cost"),
    )
    first_k = F.col("first_k").cast("double")
    first_cost = F.col("first_cost")
    dx = F.col("last_k") - first_k
    dy = F.col("last_cost") - first_cost
    abs_cross_product = F.abs(
        dx * (F.col("cost") - first_cost) - dy * (F.col("k") - first_k)
    )
    distance = F.zeroifnull(F.try_divide(abs_cross_product, F.hypot(dx, dy)))
    return (
        join_lookup(curves_df, endpoints_df, [curve_key])
        .withColumn("distance", distance)
        .groupBy(curve_key)
        .agg(
            F.count("*").alias("point_count"),
            F.min(F.struct(-F.col("distance"), "k"))["k"].alias("elbow_k"),
            F.max("distance").alias("elbow_distance"),
        )
    )
