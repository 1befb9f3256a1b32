"""Row lineage: where published observations are filtered out between the catalog and the report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafline.domain import FOREST, SERIES_KEY
from leafline.functions.dates import before_year
from leafline.functions.health import (
    is_present,
    is_monitored_collection,
    has_sufficient_availability,
)
from leafline.operators.joins import join_files, null_safe_join
from leafline.sources.scratch import frees_its_steps, materialize


@frees_its_steps
def count_fates(
    observations: DataFrame,
    manifest: DataFrame,
    mirror_listing: DataFrame,
    tiles: DataFrame,
    year: int,
) -> DataFrame:
    """Count the rows and files of each series by ``fate``, the first check that a row fails.

    Rows that pass all checks are labelled 'spoiled' if another reading makes their pass mean NaN,
    and 'history' or 'report_year' otherwise. Every observation is counted exactly once.
    """
    paths = (
        manifest.selectExpr("target_path as file_path", "false as is_mirrored")
        .union(mirror_listing.selectExpr("file_path", "true"))
        .groupBy("file_path")
        .agg(F.bool_or("is_mirrored").alias("is_mirrored"))
    )
    df = observations.withColumnRenamed("region_nr", "region").withColumn(
        "usable", has_sufficient_availability()
    )
    df = join_files(df, paths, "left")
    df = null_safe_join(
        df, tiles.selectExpr("region", "true as has_tile"), ["region"], "left"
    )
    checks = {
        "unrouted": is_monitored_collection(),
        "not_listed": F.isnotnull("is_mirrored"),
        "not_fetched": F.col("is_mirrored"),
        "not_read": F.col("file_name").endswith(".parquet"),
        "low_availability": F.col("usable"),
        "export_only": F.col("collection") == FOREST,
        "no_tile": F.col("has_tile"),
        "out_of_period": before_year(year + 1, "obs_time"),
    }
    first_failure = F.coalesce(
        *(F.when(~check.eqNullSafe(True), reason) for reason, check in checks.items())
    )
    df = materialize(
        df.select(
            *SERIES_KEY,
            "file_name",
            "obs_time",
            "vhi_mean",
            first_failure.alias("failed")
        )
    )

    pass_keys = ["region", "obs_time"]
    accepted = df.filter("failed is null")
    rejected = df.filter("failed is not null")
    pass_means = accepted.groupBy(*pass_keys).agg(F.avg("vhi_mean").alias("vhi"))
    outcome = (
        F.when(F.isnotnull("failed"), F.col("failed"))
        .when(~is_present("vhi_mean"), "no_value")
        .when(F.isnotnull("vhi"), "spoiled")
        .when(before_year(year, "obs_time"), "history")
        .otherwise("report_year")
    )
    return (
        null_safe_join(accepted, pass_means.filter(F.isnan("vhi")), pass_keys, "left")
        .unionByName(rejected, allowMissingColumns=True)
        .groupBy(*SERIES_KEY, outcome.alias("fate"))
        .agg(
            F.count("*").alias("n_rows"), F.count_distinct("file_name").alias("n_files")
        )
    )
