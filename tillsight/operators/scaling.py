"""Scale the RFM features by dividing each by its standard deviation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.operators.features import RFM

SCALED_COLUMNS = tuple(f"{name}_scaled" for name in RFM)


def stddev_agg() -> Column:
    """Aggregate RFM sample standard deviations as ``divisors``; exactly 0 for constant features."""
    stddevs = (
        F.when(F.min(name) < F.max(name), F.stddev_samp(name)).otherwise(0.0)
        for name in RFM
    )
    return F.array(*stddevs).alias("divisors")


def scaled_features() -> dict[str, Column]:
    """Return the features divided by the row's ``divisors``, or 0 where the divisor is 0."""
    return {
        scaled_name: F.expr(f"if(divisors[{i}] > 0, {name} / divisors[{i}], 0d)")
        for i, (name, scaled_name) in enumerate(zip(RFM, SCALED_COLUMNS))
    }


def fit_divisors(customers: DataFrame) -> list[float]:
    """Compute the standard deviation of each RFM feature across the given customers."""
    return customers.agg(stddev_agg()).first().divisors


def scale(customers: DataFrame, divisors: Sequence[float]) -> DataFrame:
    """Add the three scaled feature columns."""
    with_divisors = customers.withColumn("divisors", F.lit(list(divisors)))
    return with_divisors.withColumns(scaled_features()).drop("divisors")
