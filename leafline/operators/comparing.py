"""DataFrame comparison that tolerates floating-point differences caused by summation order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOLERANCE = 1e-8


def dataframes_approx_equal(left: DataFrame, right: DataFrame) -> bool:
    """Check that both DataFrames hold the same multiset of rows, with a tolerance for doubles.

    Rows that differ only in their finite doubles are grouped and compared by the sums of those.
    """
    double_cols = [name for name, dtype in left.dtypes if dtype == "double"]
    finite_checks = {name: f"abs({name}) < double('inf')" for name in double_cols}
    keys = [
        (
            F.expr(f"if({finite_checks[name]}, 0, {name})")
            if name in finite_checks
            else name
        )
        for name in left.columns
    ]
    mismatches = [
        f"abs(sum(_side * {name}) filter (where {finite_checks[name]}))"
        f" > {_TOLERANCE} * sum(1 + abs({name}))"
        for name in double_cols
    ]
    combined = left.withColumn("_side", F.lit(1)).unionByName(
        right.withColumn("_side", F.lit(-1))
    )
    has_mismatch = F.expr(" or ".join(["sum(_side) != 0", *mismatches]))
    return (
        combined.groupBy(*keys)
        .agg(has_mismatch.alias("_differs"))
        .filter("_differs")
        .isEmpty()
    )
