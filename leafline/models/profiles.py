"""Similarity search and clustering of regions by their monthly forest VHI profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafline.domain import FOREST
from leafline.functions.dates import before_year, in_year
from leafline.functions.health import replace_infinities, settled
from leafline.operators.nearest import find_nearest_neighbours
from leafline.operators.timeline import filter_by_collection, filter_valid_values
from leafline.sources.scratch import materialize

PROFILE_MONTHS = range(4, 11)


def build_monthly_profiles(timeline: DataFrame) -> DataFrame:
    """Build a ``profile`` of monthly forest means for each region with data in all profile months.

    Infinite values are replaced with the nearest bound of the VHI range.
    """
    means = (
        F.expr(f"avg(vhi) filter (where month = {month})") for month in PROFILE_MONTHS
    )
    return (
        filter_valid_values(filter_by_collection(timeline, FOREST))
        .withColumns(
            {"month": F.month("date"), "vhi": replace_infinities(F.col("vhi"))}
        )
        .filter(F.col("month").between(PROFILE_MONTHS[0], PROFILE_MONTHS[-1]))
        .groupBy("region")
        .agg(F.array(*map(settled, means)).alias("profile"))
        .filter("forall(profile, mean -> mean is not null)")
    )


def find_similar_regions(timeline: DataFrame, year: int, top_k: int = 5) -> DataFrame:
    """Return each region's exact ``top_k`` nearest neighbours by their profiles for ``year``."""
    profiles = materialize(build_monthly_profiles(timeline.filter(in_year(year))))
    matches = find_nearest_neighbours(profiles.toDF("id", "vector"), top_k)
    return matches.toDF("region", "match_rank", "similar_region", "distance")


def cluster_profiles(
    timeline: DataFrame, year: int, k: int = 4, restarts: int = 2
) -> DataFrame:
    """Cluster regions with k-means on their mean profile before ``year``, centred on its ``level``.

    Clusters are numbered in order of their smallest region id. ``distance`` is to the centroid.
    """
    months = range(len(PROFILE_MONTHS))
    # Sort the rows so that the seeded centroid initialization is reproducible.
    centred_profiles = materialize(
        build_monthly_profiles(timeline.filter(before_year(year)))
        .withColumn(
            "level", F.expr("aggregate(profile, 0d, (a, b) -> a + b) / size(profile)")
        )
        .selectExpr(
            "region", "level", "transform(profile, mean -> mean - level) as shape"
        )
        .sortWithinPartitions("region")
    ).withColumn("features", array_to_vector("shape"))

    if centred_profiles.isEmpty():
        assignments = centred_profiles.withColumn("prediction", F.lit(0))
    else:
        # The block solver fails when there are fewer than k distinct points.
        kmeans = KMeans(k=k, initSteps=k, maxIter=100, solver="row")
        models = (
            kmeans.fit(centred_profiles, {kmeans.seed: seed})
            for seed in range(restarts)
        )
        assignments = min(
            models, key=lambda model: model.summary.trainingCost
        ).transform(centred_profiles)

    clusters = (
        assignments.groupBy("prediction")
        .agg(
            F.min("region").alias("first_region"),
            F.array(*(F.expr(f"avg(shape[{month}])") for month in months)).alias(
                "centre"
            ),
        )
        .agg(
            F.expr(
                "sort_array(collect_list((first_region, prediction, centre))) as ordered"
            )
        )
        .selectExpr("posexplode(ordered) as (cluster, found)")
        .select("cluster", "found.*")
    )
    squared_distance = " + ".join(
        f"pow(shape[{month}] - centre[{month}], 2)" for month in months
    )
    return assignments.join(F.broadcast(clusters), "prediction").selectExpr(
        "region", "level", "cluster", f"sqrt({squared_distance}) as distance"
    )
