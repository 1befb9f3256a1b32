"""Data quality checks on raw observations: row rules, duplicate files, lag and filter impact."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leafline.domain import PASS_KEY, SERIES_KEY
from leafline.functions.dates import MICROS_PER_HOUR, before_year, micros_between
from leafline.functions.files import original_name
from leafline.functions.health import (
    class_rank,
    is_present,
    is_monitored_collection,
    has_sufficient_availability,
    nan_to_null,
    settled,
)
from leafline.functions.parsing import read_integer, read_number, read_plain_time
from leafline.operators.joins import null_safe_join
from leafline.operators.percentiles import exact_percentiles
from leafline.operators.spreading import explode_range
from leafline.operators.timeline import (
    filter_monitored_readings,
    filter_usable_readings,
)
from leafline.sources.inputs import READING_COLUMNS
from leafline.sources.scratch import enable_exchange_reuse, materialize

_TEXT_PARSERS = {
    "region_nr": read_integer,
    "obs_time": read_plain_time,
    "vhi_mean": read_number,
    "availability_percentage": read_number,
}


def _matching_condition_names(conditions: dict[str, Column]) -> Column:
    return F.array_compact(
        F.array(*(F.when(cond, name) for name, cond in conditions.items()))
    )


def parse_text_fields(text_observations: DataFrame) -> DataFrame:
    """Add the ``typed`` struct and the ``unreadable_fields`` array. Blank fields parse as null."""
    fields = {name: F.trim(name) for name in _TEXT_PARSERS}
    typed = F.struct(
        *(parse(fields[name]).alias(name) for name, parse in _TEXT_PARSERS.items())
    )
    parse_failures = {
        name: (text != "") & F.col(f"typed.{name}").isNull()
        for name, text in fields.items()
    }
    # Wrap in explode so that predicate pushdown does not re-evaluate the parsing patterns.
    return text_observations.withColumn("typed", F.explode(F.array(typed))).withColumn(
        "unreadable_fields", _matching_condition_names(parse_failures)
    )


def with_failed_rules(observations: DataFrame, tiles: DataFrame) -> DataFrame:
    """Add a ``failed_rules`` array to every observation, empty for valid rows.

    Identical rows are counted and validated once, then expanded again with 'repeat' added to each
    copy after the first. This avoids shuffling a large group of duplicates to a single task.
    """
    rules = {
        "unrouted": ~F.coalesce(is_monitored_collection(), F.lit(False)),
        "no_region": F.isnull("region_nr"),
        "unknown_region": F.isnotnull("region_nr") & F.isnull("has_tile"),
        "no_time": F.isnull("obs_time"),
        "future_time": F.col("obs_time") > F.col("published_at"),
        "missing_vhi": ~is_present("vhi_mean"),
        "vhi_range": ~nan_to_null("vhi_mean").between(0, 100),
        "missing_availability": ~is_present("availability_percentage"),
        "availability_range": ~nan_to_null("availability_percentage").between(0, 100),
    }
    columns = observations.columns
    deduped = observations.groupBy(*columns).agg(F.count("*").alias("n_copies"))
    known_regions = tiles.selectExpr("region as region_nr", "true as has_tile")
    validated = enable_exchange_reuse(
        null_safe_join(deduped, known_regions, ["region_nr"], "left")
    ).select(
        *columns, "n_copies", _matching_condition_names(rules).alias("failed_rules")
    )
    duplicates = explode_range(
        validated, F.lit(2), F.col("n_copies"), "copy_no"
    ).select(*columns, F.array_append("failed_rules", "repeat").alias("failed_rules"))
    return validated.drop("n_copies").unionByName(duplicates)


def count_failures_by_file(validated: DataFrame) -> DataFrame:
    """Count failing rows per file and rule, and include each file's total row count."""
    # The null rule counts all rows. After aggregation, each file has at most eleven rows.
    counts = (
        validated.selectExpr(
            "file_name", "explode(array_append(failed_rules, null)) as rule_name"
        )
        .groupBy("file_name", "rule_name")
        .agg(F.count("*").alias("n_failed"))
    )
    n_rows = F.expr("max(n_failed) over (partition by file_name)")
    return counts.withColumn("n_rows", n_rows).filter(F.isnotnull("rule_name"))


def find_duplicate_files(observations: DataFrame) -> DataFrame:
    """Find files that contain the same multiset of rows as a previously published file.

    A file's fingerprint is its row count and the exact sums of two independent 64-bit row hashes.
    The sums are order-independent and aggregate map-side, so a file's rows are never collected.
    """
    # xxhash64 skips nulls, so include a null indicator for each field.
    hash_inputs = ", ".join(f"isnull({name}), {name}" for name in READING_COLUMNS)
    hash_sums = [
        F.expr(
            f"sum(cast(xxhash64({seed}, {hash_inputs}) as decimal(28, 0))) as hash_sum_{seed}"
        )
        for seed in (1, 2)
    ]
    files = materialize(
        observations.groupBy("file_name").agg(
            F.min("published_at").alias("published_at"),
            F.count("*").alias("n_rows"),
            *hash_sums,
        )
    )
    fingerprint_cols = ["n_rows", "hash_sum_1", "hash_sum_2"]
    fingerprint_groups = files.groupBy(*fingerprint_cols).agg(
        F.min(F.struct("published_at", "file_name"))["file_name"].alias(
            "original_file"
        ),
        F.count("*").alias("n_copies"),
    )
    return (
        null_safe_join(
            files, fingerprint_groups.filter("n_copies > 1"), fingerprint_cols
        )
        .filter("file_name != original_file")
        .select("file_name", "original_file", "n_rows", "n_copies")
    )


def monthly_publication_lag(
    observations: DataFrame, late_hours: float = 72
) -> DataFrame:
    """Compute exact percentiles of pass-to-publication lag in hours, per collection and month."""
    lags = materialize(
        filter_monitored_readings(observations)
        .filter(F.isnotnull("obs_time"))
        .groupBy(
            "collection",
            F.trunc(F.col("obs_time").cast("date"), "month").alias("month_start"),
            (micros_between("obs_time", "published_at") / MICROS_PER_HOUR).alias(
                "hours"
            ),
        )
        .agg(F.count("*").alias("n"))
    )
    hours = F.col("hours")
    monthly_stats = exact_percentiles(
        lags,
        ["collection", "month_start"],
        F.when(hours >= 0, hours),
        [50, 95, 100],
        weight="n",
        n_rows=F.sum("n"),
        n_negative=F.sum(F.when(hours < 0, F.col("n")).otherwise(0)),
        n_late=F.sum(F.when(hours > late_hours, F.col("n")).otherwise(0)),
    )
    renames = {"p50": "median_hours", "p95": "p95_hours", "p100": "max_hours"}
    return monthly_stats.drop("n_values").withColumnsRenamed(renames)


def sweep_availability(
    observations: DataFrame, thresholds: tuple[int, ...] = tuple(range(0, 100, 10))
) -> DataFrame:
    """Compute the row counts and mean VHI of each series' timeline per availability threshold.

    Each threshold is aggregated in its own columns, so the observations are shuffled only once.
    """
    pass_aggs = (
        F.expr(
            f"{aggregate} filter (where availability_percentage > {t}) as {name}_{t}"
        )
        for t in thresholds
        for aggregate, name in (("count(*)", "n"), ("avg(vhi_mean)", "vhi"))
    )
    series_aggs = ", ".join(
        f"struct({t} as threshold, sum(n_{t}) as n_rows, count_if(n_{t} > 0) as n_timeline_rows,"
        f" avg(nanvl(vhi_{t}, null)) as mean_vhi)"
        for t in thresholds
    )
    return (
        filter_monitored_readings(observations)
        .groupBy(*PASS_KEY)
        .agg(*pass_aggs)
        .groupBy(*SERIES_KEY)
        .agg(F.expr(f"array({series_aggs}) as outcomes"))
        .select(*SERIES_KEY, F.inline("outcomes"))
    )


def find_silent_series(
    observations: DataFrame, longer_than: int = 30, as_of: dt.date | None = None
) -> DataFrame:
    """Find stale series with no usable value for more than ``longer_than`` days up to ``as_of``.

    ``as_of`` defaults to the latest publication date overall, to detect collection-wide outages.
    ``cause`` is 'unusable' if observations still arrived in that period, else 'not_delivered'.
    Passes dated after their own publication do not count as activity.
    """
    if as_of:
        observations = observations.filter(F.col("published_at").cast("date") <= as_of)
    date = F.when(
        F.col("obs_time") <= F.col("published_at"), F.col("obs_time").cast("date")
    )
    series = materialize(
        observations.withColumnRenamed("region_nr", "region")
        .groupBy(*SERIES_KEY)
        .agg(
            F.max(
                F.when(has_sufficient_availability() & is_present("vhi_mean"), date)
            ).alias("last_value_date"),
            F.max(date).alias("last_pass_date"),
            F.max("published_at").cast("date").alias("last_published"),
        )
    )
    as_of = as_of or series.agg(F.max("last_published")).first()[0]
    is_delivered = F.datediff("as_of", "last_pass_date") <= longer_than
    return (
        series.filter(is_monitored_collection() & F.isnotnull("region"))
        .withColumn("as_of", F.lit(as_of).cast("date"))
        .select(
            *SERIES_KEY,
            "last_value_date",
            "last_pass_date",
            F.datediff("as_of", "last_value_date").alias("silent_days"),
            F.when(is_delivered, "unusable").otherwise("not_delivered").alias("cause"),
        )
        .filter(F.isnull("silent_days") | (F.col("silent_days") > longer_than))
    )


def find_republished_passes(observations: DataFrame) -> DataFrame:
    """Find passes whose value differs between the first and latest versions of a file.

    Only versions of the same file are compared (see ``original_name``), since several areas may
    each report part of one region. ``first_vhi`` and ``latest_vhi`` are the pass's means over each
    file's first and latest versions. ``vhi`` is the mean over all versions, and NaN propagates,
    both as in the timeline. ``changes_class`` is true if the latest versions alone give a different
    health class. Rows need a region and a valid time (after 1970, not after publication) to count.
    """
    has_valid_time = ~before_year(1971, "obs_time") & (
        F.col("obs_time") <= F.col("published_at")
    )

    def compute_mean(prefix: str) -> Column:
        return settled(F.try_divide(F.sum(f"{prefix}total"), F.sum(f"{prefix}n")))

    version_aggs = (
        agg_func(name, "published_at").alias(f"{version}_{name}")
        for version, agg_func in (("first", F.min_by), ("latest", F.max_by))
        for name in ("total", "n")
    )
    first_mean, latest_mean = (
        settled(F.try_divide(f"{version}_total", f"{version}_n"))
        for version in ("first", "latest")
    )
    return (
        filter_usable_readings(observations)
        .filter(F.isnotnull("region") & has_valid_time)
        .groupBy(*PASS_KEY, original_name("file_name").alias("file"), "published_at")
        .agg(F.sum("vhi_mean").alias("total"), F.count("vhi_mean").alias("n"))
        .groupBy(*PASS_KEY, "file")
        .agg(
            *map(F.expr, ["count(*) as issues", "sum(total) as total", "sum(n) as n"]),
            *version_aggs,
        )
        .groupBy(*PASS_KEY)
        .agg(
            F.max("issues").alias("n_publications"),
            compute_mean("first_").alias("first_vhi"),
            compute_mean("latest_").alias("latest_vhi"),
            compute_mean("").alias("vhi"),
            F.every(first_mean.eqNullSafe(latest_mean)).alias("is_unchanged"),
        )
        .filter("not is_unchanged")
        .drop("is_unchanged")
        .withColumn(
            "changes_class", class_rank(F.col("latest_vhi")) != class_rank(F.col("vhi"))
        )
    )
