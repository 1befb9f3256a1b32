"""Exact percentiles: linear interpolation at zero-based position p * (n - 1) of sorted values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leafline.functions.health import nan_to_null
from leafline.operators.joins import null_safe_join
from leafline.operators.ordering import with_positions
from leafline.sources.scratch import enable_exchange_reuse

# Maximum number of values per group to sort in a single task.
MAX_VALUES_IN_TASK = 2_000_000
# Distinct values are ranked in log-scale blocks, each spanning about 0.1% of their magnitude.
_BLOCKS_PER_E_FOLD = 1024


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: Column | str,
    percents: Sequence[int],
    size_check_keys: Sequence[str] = (),
    weight: str | None = None,
    **extra_aggs: Column,
) -> DataFrame:
    """Return one row per group with ``extra_aggs``, ``n_values`` and the ``p<percent>`` columns.

    Null and NaN values are ignored; a group with no other values has null percentiles. ``weight``
    names an optional column of frequency weights. ``extra_aggs`` are additional aggregates over
    the same groups.

    By default, a distributed ranking is used, which scales to any group size. Pass a subset of
    the keys as ``size_check_keys`` if each combination of them is expected to have few values.
    Where that holds, each group is sorted in a single task, and only the rest are ranked. The size
    check is part of the same lazy plan, and adaptive execution prunes the ranking if it is unused.
    """
    values = df.withColumn("_value", nan_to_null(value))
    aggregates = [aggregate.alias(name) for name, aggregate in extra_aggs.items()]
    columns = [*keys, *extra_aggs, "n_values", *map(_interpolation_expr, percents)]

    def compute_by_sorting(subset_df: DataFrame) -> DataFrame:
        return _brackets_by_sorting(subset_df, keys, percents, aggregates).selectExpr(
            *columns
        )

    def compute_by_ranking(subset_df: DataFrame) -> DataFrame:
        brackets = _brackets_by_ranking(subset_df, keys, percents, weight)
        if aggregates:
            brackets = null_safe_join(
                brackets, subset_df.groupBy(*keys).agg(*aggregates), keys
            )
        return brackets.selectExpr(*columns)

    if not size_check_keys or weight:
        return compute_by_ranking(values)
    small_groups, large_groups = _split_by_size(values, size_check_keys)
    return compute_by_sorting(small_groups).union(compute_by_ranking(large_groups))


def leave_one_fold_out_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    fold: str,
    value: str,
    percents: Sequence[int],
    size_check_keys: Sequence[str],
) -> DataFrame:
    """Return one row per group and held-out fold (``left_out``), with that fold's mean as
    ``value``, plus ``n_values`` and the exact percentiles of the group's remaining folds.

    Rows with a null or NaN fold or value are ignored. Small groups (see ``exact_percentiles``)
    are shuffled and sorted once for all folds. Values in large groups are replicated for each
    fold and ranked across the cluster.
    """
    values = df.select(*keys, fold, value).dropna(subset=[fold, value])
    small_groups, large_groups = _split_by_size(values, size_check_keys)
    fold_splits = (
        small_groups.repartition(*keys)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(F.struct(value, fold))).alias("_all"))
        .selectExpr("*", f"explode(array_distinct(_all.{fold})) as left_out")
        .selectExpr(
            *keys,
            "left_out",
            f"filter(_all, v -> v.{fold} != left_out).{value} as _sorted",
            f"filter(_all, v -> v.{fold} = left_out).{value} as _own",
        )
    )
    mean_expr = f"aggregate(_own, 0d, (total, v) -> total + v) / size(_own) as {value}"
    small_results = _with_brackets(
        enable_exchange_reuse(fold_splits), percents
    ).selectExpr(
        *keys, "left_out", mean_expr, "n_values", *map(_interpolation_expr, percents)
    )

    folds = large_groups.select(*keys, F.col(fold).alias("left_out")).distinct()
    is_held_out = F.col(fold) == F.col("left_out")
    large_results = exact_percentiles(
        null_safe_join(large_groups, folds, keys),
        [*keys, "left_out"],
        F.when(~is_held_out, F.col(value)),
        percents,
        **{value: F.avg(F.when(is_held_out, F.col(value)))},
    )
    return small_results.unionByName(large_results)


def _split_by_size(
    values: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into (small, large) by whether their ``keys`` group fits in a single task."""
    values = enable_exchange_reuse(values)
    large_keys = (
        values.groupBy(*keys).count().filter(F.col("count") > MAX_VALUES_IN_TASK)
    )
    return null_safe_join(values, large_keys, keys, "left_anti"), null_safe_join(
        values, large_keys, keys, "left_semi"
    )


def _interpolation_expr(p: int) -> str:
    fraction = f"((n_values - 1) * {p} % 100 / 100)"
    return f"if(low{p} = high{p}, low{p}, low{p} * (1 - {fraction}) + high{p} * {fraction}) as p{p}"


def _bracket_positions(count_col: str, percents: Sequence[int]) -> dict[str, str]:
    """Return SQL for the floor and ceiling of each percentile's position, keyed by column name."""
    return {
        f"{bound}{p}": f"(({count_col} - 1) * {p} + {rounding_offset}) div 100"
        for p in percents
        for bound, rounding_offset in (("low", 0), ("high", 99))
    }


def _brackets_by_sorting(
    values: DataFrame,
    keys: Sequence[str],
    percents: Sequence[int],
    extra_aggs: Sequence[Column],
) -> DataFrame:
    # Repartition the raw rows first: a map-side collect_list would not reduce the shuffle size.
    groups = (
        values.repartition(*keys)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list("_value")).alias("_sorted"), *extra_aggs)
    )
    return _with_brackets(groups, percents)


def _with_brackets(groups: DataFrame, percents: Sequence[int]) -> DataFrame:
    groups = groups.withColumn("n_values", F.size("_sorted").cast("bigint"))
    bracket_exprs = (
        f"get(_sorted, int({position})) as {name}"
        for name, position in _bracket_positions("n_values", percents).items()
    )
    return groups.selectExpr("*", *bracket_exprs)


def _brackets_by_ranking(
    values: DataFrame, keys: Sequence[str], percents: Sequence[int], weight: str | None
) -> DataFrame:
    frequency = F.expr(f"sum(if(_value is null, 0, {weight or 1}))")
    value_counts = values.groupBy(*keys, "_value").agg(frequency.alias("_copies"))
    signed_log = F.signum("_value") * F.log1p(F.least(F.abs("_value"), F.lit(1e300)))
    block = F.coalesce(F.floor(signed_log * _BLOCKS_PER_E_FOLD), F.lit(-(2**62)))
    ranked = with_positions(
        value_counts, keys, ["_value"], weight="_copies", block=block
    )
    bracket_exprs = (
        F.expr(f"max(if(rows_before <= {position}, _value, null)) as {name}")
        for name, position in _bracket_positions("group_rows", percents).items()
    )
    return ranked.groupBy(*keys).agg(
        F.max("group_rows").alias("n_values"), *bracket_exprs
    )
