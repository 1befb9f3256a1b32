"""Join helpers for nullable or skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leafline.functions.files import mirror_path


def null_safe_join_condition(
    left_alias: str, right_alias: str, keys: Sequence[str]
) -> Column:
    """Build a null-safe equality condition on ``keys`` between two aliased DataFrames."""
    return F.expr(
        " and ".join(f"{left_alias}.{key} <=> {right_alias}.{key}" for key in keys)
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, left_semi or left_anti equi-join in which null keys match.

    Adaptive query execution can always split a skewed key of ``left`` in this join. It cannot in a
    plain equi-join that shares its partitioning with an upstream or downstream aggregation, which
    is typical when joining rows to their group's aggregates.
    """
    joined = left.alias("lhs").join(
        right.alias("rhs"), null_safe_join_condition("lhs", "rhs", keys), how
    )
    if how in ("left_semi", "left_anti"):
        return joined
    right_cols = (f"rhs.{name}" for name in right.columns if name not in keys)
    return joined.selectExpr("lhs.*", *right_cols)


def join_files(observations: DataFrame, files: DataFrame, how: str) -> DataFrame:
    """Join each observation to the single row of ``files`` whose ``file_path`` is its mirror path.

    Uses a shuffle hash join with ``files`` as the build side. The far more numerous observations
    are streamed, so they are not sorted and do not carry their path through the shuffle.
    """
    join_condition = mirror_path("collection", "file_name").eqNullSafe(
        F.col("file_path")
    )
    return observations.join(files.hint("shuffle_hash"), join_condition, how).drop(
        "file_path"
    )
