"""Execute a batch of catalog time searches as a single range join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leafline.functions.dates import epoch_micros
from leafline.functions.parsing import explode_json_object, read_instant
from leafline.operators.catalog import latest_crawls, list_features
from leafline.operators.joins import null_safe_join
from leafline.operators.ordering import with_positions
from leafline.operators.spreading import explode_range
from leafline.sources.scratch import materialize

# Times are compared as microseconds. Features without a valid time sort before every open range.
_UNDATED = -(2**63) + 1
_EARLIEST = -(2**63) + 2
_LATEST = 2**63 - 1
_OPEN_END = ".."
_FEATURES_PER_BUCKET = 64
# Timestamp ties sort as range start, feature, range end, which makes both bounds inclusive.
_OPENS, _FEATURE, _CLOSES = range(3)


def parse_search_ranges(searches: DataFrame) -> DataFrame:
    """Parse each search's ``low`` and ``high`` time bounds, dropping invalid or empty ranges.

    A ``datetime`` key in the extra parameters overrides ``datetime_arg``, even if it is null. The
    filter is an instant, ``a/b``, ``a/..`` or ``../b``; without one a search matches everything.
    """
    override = F.try_element_at(
        F.filter(F.map_entries("params"), lambda entry: entry["key"] == "datetime"),
        F.lit(-1),
    )
    text = F.when(override.isNotNull(), override["value"]).otherwise(
        F.col("datetime_arg")
    )
    filters = searches.withColumn(
        "params", explode_json_object("params_json", "map<string, string>")
    ).select(
        "search_id",
        "catalog_name",
        F.split(F.coalesce(text, F.lit("")), "/").alias("ends"),
    )

    start = F.element_at("ends", 1)
    end = F.element_at("ends", -1)
    is_unfiltered = F.col("ends") == F.array(F.lit(""))
    low = F.when(is_unfiltered, _UNDATED).when(start == _OPEN_END, _EARLIEST)
    high = F.when(is_unfiltered | (end == _OPEN_END), _LATEST)
    return (
        filters.filter(
            (F.size("ends") <= 2) & ((start != _OPEN_END) | (end != _OPEN_END))
        )
        .select(
            "search_id",
            "catalog_name",
            low.otherwise(epoch_micros(read_instant(start))).alias("low"),
            high.otherwise(epoch_micros(read_instant(end))).alias("high"),
        )
        .filter("low <= high")
    )


def execute_searches(searches: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the distinct ``item_id`` values matching each search in its catalog's latest crawl.

    Features and range bounds are sorted together per catalog, which maps each time range to a
    range of feature positions. These are equi-joined to the features on equal-depth buckets, so
    a search scans little more than its own matches, even when feature times are skewed.
    """
    features = (
        list_features(
            null_safe_join(pages, latest_crawls(pages), ["crawl_id"], "left_semi")
        )
        .filter(F.isnotnull("item_id"))
        .select(
            "catalog_name",
            "item_id",
            F.coalesce(epoch_micros("item_time"), F.lit(_UNDATED)).alias("moment"),
        )
        .distinct()
        .withColumn("role", F.lit(_FEATURE))
    )
    range_bounds = parse_search_ranges(searches).selectExpr(
        "catalog_name",
        "search_id",
        f"stack(2, low, {_OPENS}, high, {_CLOSES}) as (moment, role)",
    )
    is_feature = F.col("role") == _FEATURE
    events = features.unionByName(range_bounds, allowMissingColumns=True)
    events = events.withColumn("n_features", is_feature.cast("int"))
    sort_cols = ["moment", "role", "item_id", "search_id"]
    ordered = materialize(
        with_positions(events, ["catalog_name"], sort_cols, weight="n_features")
    )

    def get_bucket(position_col: str) -> Column:
        return F.expr(f"{position_col} div {_FEATURES_PER_BUCKET}")

    position_ranges = (
        ordered.filter(~is_feature)
        .groupBy("catalog_name", "search_id")
        .agg(
            F.min("rows_before").alias("first"),
            (F.max("rows_before") - 1).alias("last"),
        )
        .filter("first <= last")
    )
    bucketed_features = ordered.filter(is_feature).select(
        "catalog_name",
        "item_id",
        "rows_before",
        get_bucket("rows_before").alias("bucket"),
    )
    probes = explode_range(
        position_ranges, get_bucket("first"), get_bucket("last"), "bucket"
    )
    # Use a sort-merge join: broadcasting the probes would concentrate a heavily searched
    # catalog's matches in the few tasks that read it.
    return (
        null_safe_join(
            probes, bucketed_features.hint("merge"), ["catalog_name", "bucket"]
        )
        .filter("rows_before between first and last")
        .select("search_id", "item_id")
        .distinct()
    )
