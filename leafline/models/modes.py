"""Leading spatial modes of forest anomalies across regions, computed by truncated SVD."""

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leafline.domain import FOREST
from leafline.operators.timeline import filter_by_collection
from leafline.sources.scratch import materialize

_SCHEMA = "mode int, region bigint, explained_share double, loading double"
_ZERO_TOLERANCE = 1e-12


def compute_leading_modes(weekly: DataFrame, n_modes: int = 2) -> DataFrame:
    """Compute each region's ``loading`` in the top singular vectors of the region-by-week matrix.

    Each entry is a weekly mean minus the region's average for that week of year, or 0 if missing
    or non-finite. The matrix stays distributed by region. Only the week-by-week Gram matrix, whose
    size depends on the date range alone, is collected to the driver.
    """
    week_of_year_window = Window.partitionBy("region", F.weekofyear("week_start"))
    sparse_rows = materialize(
        filter_by_collection(weekly, FOREST)
        .repartition("region")
        .withColumn("vhi", F.when(F.abs("vhi") < np.inf, F.col("vhi")))
        .withColumn(
            "anomaly",
            F.coalesce(
                F.col("vhi") - F.avg("vhi").over(week_of_year_window), F.lit(0.0)
            ),
        )
        .groupBy("region")
        .agg(
            F.expr(
                "map_from_entries(collect_list((unix_date(week_start), anomaly))) as cells"
            ),
            F.expr("sum(anomaly * anomaly) as squares"),
        )
    )
    sum_of_squares = sparse_rows.agg(F.sum("squares")).first()[0]
    if sum_of_squares is None or not sum_of_squares > _ZERO_TOLERANCE:
        return weekly.sparkSession.createDataFrame([], _SCHEMA)

    week_starts = (
        sparse_rows.select(F.explode(F.map_keys("cells"))).distinct().collect()
    )
    zeros = ", ".join(f"{week_start}, 0d" for (week_start,) in sorted(week_starts))
    dense = f"map_zip_with(map({zeros}), cells, (monday, zero, anomaly) -> nvl(anomaly, zero))"
    matrix = sparse_rows.selectExpr("region", f"map_values({dense}) as anomalies")
    components = _truncated_svd(matrix, min(n_modes, len(week_starts)))

    modes = [
        F.struct(
            F.lit(mode_number).alias("mode"),
            F.lit(float(singular_value**2 / sum_of_squares)).alias("explained_share"),
            _dot("anomalies", right_vector / singular_value).alias("loading"),
        )
        for mode_number, (singular_value, right_vector) in enumerate(
            components, start=1
        )
        if singular_value**2 > _ZERO_TOLERANCE * sum_of_squares
    ]
    loadings = matrix.select("region", F.inline(F.array(*modes)))
    # The sign of a singular vector is arbitrary, so make its largest-magnitude entry positive.
    dominant_loading = "max_by(loading, struct(round(abs(loading), 12), ~region))"
    signs = loadings.groupBy("mode").agg(F.expr(f"sign({dominant_loading}) as sign"))
    return loadings.join(F.broadcast(signs), "mode").selectExpr(
        "mode", "region", "explained_share", "loading * sign as loading"
    )


def _truncated_svd(matrix: DataFrame, k: int) -> list[tuple[float, np.ndarray]]:
    """Compute the top ``k`` singular values and right singular vectors in a single pass."""
    vectors = matrix.select(array_to_vector("anomalies").alias("anomalies"))
    row_matrix = RowMatrix(MLUtils.convertVectorColumnsFromML(vectors))
    eigenvalues, eigenvectors = np.linalg.eigh(
        row_matrix.computeGramianMatrix().toArray()
    )
    return list(zip(np.sqrt(eigenvalues.clip(0))[::-1][:k], eigenvectors.T[::-1]))


def _dot(array_col: str, weights: np.ndarray) -> Column:
    weights_sql = ", ".join(f"{weight!r}d" for weight in weights.tolist())
    products = (
        f"zip_with({array_col}, array({weights_sql}), (cell, weight) -> cell * weight)"
    )
    return F.expr(f"aggregate({products}, 0d, (total, product) -> total + product)")
