"""Ingestion jobs for parsing text, validating rows and archiving. No rows are discarded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafline.functions.health import nan_to_null
from leafline.operators.quality import (
    count_failures_by_file,
    parse_text_fields,
    with_failed_rules,
)
from leafline.operators.tiles import TILE_COLUMNS, flag_duplicate_regions, parse_layout
from leafline.operators.timeline import build_timeline
from leafline.session import limit_task_size, use_concurrent_writers
from leafline.sources.scratch import materialize
from leafline.sources.tables import replace_table
from leafline.sources.timeline_store import store_timeline


class ArchiveRowCountError(Exception):
    """Raised when the row counts read back from the archive do not match the input."""


def ingest_layout(lines: DataFrame, output: str) -> DataFrame:
    """Write tile lines to ``layout`` and the rest to ``other_lines``, and return ``layout``."""
    parsed = parse_layout(lines)
    replace_table(
        parsed.filter("not is_tile").select(*lines.columns), f"{output}/other_lines"
    )
    tile_lines = parsed.filter("is_tile").select(
        "layout_file", "line_no", "region", *TILE_COLUMNS
    )
    return replace_table(flag_duplicate_regions(tile_lines), f"{output}/layout")


def ingest_text_observations(text_observations: DataFrame, output: str) -> DataFrame:
    """Write unparseable rows unchanged to ``quarantine`` and build ``timeline`` from the rest."""
    parsed = materialize(parse_text_fields(text_observations))
    is_parseable = F.size("unreadable_fields") == 0
    replace_table(parsed.filter(~is_parseable).drop("typed"), f"{output}/quarantine")
    observations = parsed.filter(is_parseable).select("collection", "typed.*")
    timeline = build_timeline(observations, F.count("*").alias("n_rows"))
    return store_timeline(timeline, f"{output}/timeline")


def validate_observations(
    observations: DataFrame, tiles: DataFrame, output: str
) -> DataFrame:
    """Split rows into clean and quarantine partitions; return failure counts per file and rule.

    ``validated/verdict=clean`` and ``validated/verdict=quarantine`` come from a single write, so
    together they always contain exactly the input rows.
    """
    verdict = F.expr("if(size(failed_rules) = 0, 'clean', 'quarantine')")
    checked = with_failed_rules(observations, tiles).withColumn("verdict", verdict)
    with limit_task_size(checked.sparkSession), use_concurrent_writers(
        checked.sparkSession
    ):
        validated = replace_table(
            checked, f"{output}/validated", partition_by=["verdict"]
        )
    return count_failures_by_file(validated)


def compact_observations(observations: DataFrame, output: str) -> DataFrame:
    """Write all rows to ``archive``, reconcile row counts and return ``archive_summary``.

    The archive is partitioned by collection and year. Rebalancing produces one file per small
    partition and splits large ones across tasks. ``collection`` is also stored in the data files,
    because partition paths cannot distinguish '' from null.
    """
    partition_cols = {"folder": F.col("collection"), "year": F.year("obs_time")}
    source = observations.withColumns(partition_cols)
    archive = replace_table(
        source.hint("rebalance", *partition_cols),
        f"{output}/archive",
        list(partition_cols),
    )
    summary = replace_table(
        archive.groupBy("collection", "year").agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("file_name").alias("n_source_files"),
            F.count_distinct("region_nr").alias("n_regions"),
            F.min("obs_time").cast("date").alias("first_date"),
            F.max("obs_time").cast("date").alias("last_date"),
            F.sum(nan_to_null("vhi_mean")).alias("vhi_sum"),
        ),
        f"{output}/archive_summary",
    )
    negated_counts = summary.selectExpr("collection", "year", "-n_rows as lost_rows")
    mismatch = (
        source.selectExpr("collection", "year", "1L as lost_rows")
        .union(negated_counts)
        .groupBy("collection", "year")
        .agg(F.sum("lost_rows").alias("lost_rows"))
        .filter("lost_rows != 0")
        .first()
    )
    if mismatch:
        raise ArchiveRowCountError(
            f"The archive's row counts differ from the input's: {mismatch}"
        )
    return summary
