"""Stress metrics over time and across regions, computed from weekly means."""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leafline.domain import (
    COLLECTIONS,
    HEALTH_CLASSES,
    SERIES_KEY,
    STRESSED_BELOW,
    STRESSED_CLASSES,
)
from leafline.functions.dates import before_year
from leafline.functions.health import class_rank
from leafline.functions.windows import series_window, up_to_current, day_range_window
from leafline.operators.tiles import join_tiles

MAP_KEY = ["collection", "week_start"]
_RANKS = [health_class.rank for health_class in HEALTH_CLASSES]


def with_next_week(weekly: DataFrame) -> DataFrame:
    """Add ``next_vhi``: the series' mean exactly seven days later, or null."""
    week_window = series_window("week_start")
    is_consecutive = F.lead("week_start").over(week_window) == F.date_add(
        "week_start", 7
    )
    return weekly.withColumn(
        "next_vhi", F.when(is_consecutive, F.lead("vhi").over(week_window))
    )


def find_spells(weekly: DataFrame) -> DataFrame:
    """Find runs of consecutive stressed weeks, marked ``recovered`` if the next week has a mean."""
    # Gaps and islands: the week and row number advance together, so their difference is a run ID.
    run_id = F.date_sub(
        "week_start", 7 * F.row_number().over(series_window("week_start"))
    )
    return (
        with_next_week(weekly)
        .filter(F.col("vhi") < STRESSED_BELOW)
        .withColumn("run", run_id)
        .groupBy(*SERIES_KEY, "run")
        .agg(
            F.min("week_start").alias("first_week"),
            F.max("week_start").alias("last_week"),
            F.count("*").cast("int").alias("n_weeks"),
            F.min("vhi").alias("min_vhi"),
            F.sum(STRESSED_BELOW - F.col("vhi")).alias("deficit"),
            F.every(F.isnotnull("next_vhi")).alias("recovered"),
        )
        .drop("run")
    )


def spell_survival(spells: DataFrame) -> DataFrame:
    """Estimate the share of spells that last beyond ``n_weeks``, per collection (Kaplan-Meier).

    A spell followed by a cloud-covered week is right-censored (``n_lost``): it stays at risk while
    observed to continue. Counting it as a recovery would underestimate stress duration.
    """
    duration_window = Window.partitionBy("collection").orderBy("n_weeks")
    n_longer = F.sum("n_spells").over(
        duration_window.rowsBetween(1, Window.unboundedFollowing)
    )
    step_survival = 1 - F.zeroifnull(F.try_divide("n_recovered", "n_at_risk"))
    return (
        spells.groupBy("collection", "n_weeks")
        .agg(
            F.count("*").alias("n_spells"), F.count_if("recovered").alias("n_recovered")
        )
        .select(
            "collection",
            "n_weeks",
            (F.coalesce(n_longer, F.lit(0)) + F.col("n_recovered")).alias("n_at_risk"),
            "n_recovered",
            (F.col("n_spells") - F.col("n_recovered")).alias("n_lost"),
        )
        .withColumn(
            "still_stressed_share",
            F.product(step_survival).over(up_to_current(duration_window)),
        )
    )


def _with_transition(weekly: DataFrame) -> DataFrame:
    """Add ``from_rank`` and, where the next week has a mean, ``to_rank``."""
    return with_next_week(weekly).withColumns(
        {
            "from_rank": class_rank(F.col("vhi")),
            "to_rank": F.when(F.isnotnull("next_vhi"), class_rank(F.col("next_vhi"))),
        }
    )


def count_transitions(weekly: DataFrame) -> DataFrame:
    """Build each collection's dense matrix of week-to-week transitions between health classes."""
    transition_key = ["collection", "from_rank", "to_rank"]
    matrix = weekly.sparkSession.range(1, numPartitions=1).drop("id")
    for col_name, values in zip(transition_key, (list(COLLECTIONS), _RANKS, _RANKS)):
        matrix = matrix.withColumn(col_name, F.explode(F.lit(values)))
    transitions = _with_transition(weekly).filter(F.isnotnull("to_rank"))
    counts = (
        transitions.select(*transition_key, F.lit(1).alias("n"))
        .unionByName(matrix.withColumn("n", F.lit(0)))
        .groupBy(*transition_key)
        .agg(F.sum("n").alias("n_transitions"))
    )
    total = F.sum("n_transitions").over(Window.partitionBy("collection", "from_rank"))
    return counts.withColumn("share", F.try_divide("n_transitions", total))


def project_classes(
    weekly: DataFrame, as_of: dt.date, weeks_ahead: int = 8
) -> DataFrame:
    """Forecast each series' weekly class probabilities from its latest mean up to ``as_of``.

    A Markov chain is fitted per series on the calendar years before ``as_of``. A class with no
    observed outgoing transitions is treated as an absorbing state.
    """
    transitions = (
        _with_transition(weekly.filter(F.col("week_start") <= as_of))
        .withColumn("next_week", F.date_add("week_start", 7))
        .withColumn(
            "to_rank", F.when(before_year(as_of.year, "next_week"), F.col("to_rank"))
        )
    )
    transition_probs = (
        F.expr(
            f"coalesce(avg(int(to_rank = {dst})) filter (where from_rank = {src}), {int(src == dst)})"
            f" as share_{src}_{dst}"
        )
        for src in _RANKS
        for dst in _RANKS
    )
    chains = transitions.groupBy(*SERIES_KEY).agg(
        F.max_by("from_rank", "week_start").alias("start"), *transition_probs
    )
    chains = chains.selectExpr(
        "*", *(f"int(start = {rank}) as chance_0_{rank}" for rank in _RANKS)
    )
    steps = range(1, weeks_ahead + 1)
    for step in steps:
        state_probs = (
            " + ".join(f"chance_{step - 1}_{src} * share_{src}_{dst}" for src in _RANKS)
            + f" as chance_{step}_{dst}"
            for dst in _RANKS
        )
        chains = chains.selectExpr("*", *state_probs)
    forecast_structs = ", ".join(
        f"struct({step} as weeks_ahead, {rank} as class_rank, chance_{step}_{rank} as probability)"
        for step in steps
        for rank in _RANKS
    )
    return chains.selectExpr(*SERIES_KEY, f"inline(array({forecast_structs}))")


def find_worst_regions(weekly: DataFrame, tiles: DataFrame, top: int = 10) -> DataFrame:
    """Return the ``top`` mapped regions with the lowest mean per collection and week.

    Spark applies the rank limit before the shuffle, so no task has to sort all regions of a week.
    """
    mapped = join_tiles(weekly, tiles)
    rank_window = Window.partitionBy(*MAP_KEY).orderBy("vhi", "region")
    region_counts = mapped.groupBy(*MAP_KEY).agg(F.count("vhi").alias("n_regions"))
    return (
        mapped.withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top)
        .join(region_counts, MAP_KEY)
        .select(*MAP_KEY, "position", "region", "label", "vhi", "n_regions")
    )


def count_regions_by_class(weekly: DataFrame) -> DataFrame:
    """Count regions per class and week, with the current and previous week's stressed share."""
    class_counts = (
        F.expr(f"count_if(rank = {cls.rank}) n_{cls.slug}") for cls in HEALTH_CLASSES
    )
    n_stressed = sum(F.col(f"n_{cls.slug}") for cls in STRESSED_CLASSES)
    prev_week_window = day_range_window("week_start", -7, -7, keys=["collection"])
    return (
        weekly.withColumn("rank", class_rank(F.col("vhi")))
        .groupBy(*MAP_KEY)
        .agg(F.count("*").alias("n_regions"), *class_counts)
        .withColumn("stressed_share", n_stressed / F.col("n_regions"))
        .withColumn("previous_share", F.max("stressed_share").over(prev_week_window))
    )
