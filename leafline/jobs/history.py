"""Historical tables: yearly rollover of the daily baseline and backfill of the season chart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leafline.functions.dates import before_year
from leafline.functions.health import is_present
from leafline.operators.baselines import (
    DAY_KEY,
    daily_baseline,
    compare_seasons_to_baseline,
)
from leafline.operators.joins import null_safe_join
from leafline.sources.batched_tables import KeyedTable
from leafline.sources.tables import replace_table


class StoredBaseline:
    """Persisted daily p10-p90 band for each series, with the report year as the batch number."""

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            "collection string, region bigint, day_of_year int,"
            " n_values bigint, p10 double, p90 double"
        )
        self.table = KeyedTable(spark, path, schema, key=DAY_KEY)

    def report_year(self) -> int | None:
        """Return the report year of the latest stored baseline."""
        return self.table.last_batch()

    def create(self, timeline: DataFrame, year: int) -> None:
        """Store the baseline for report year ``year``."""
        self.table.store(self._build(timeline, year), batch=year)

    def roll_over(self, timeline: DataFrame, year: int) -> DataFrame:
        """Advance to report year ``year`` and return the changed groups with old and new values.

        Only groups with a value in the newly completed years are upserted. Percentiles cannot be
        updated incrementally, so these groups are recomputed from the timeline.
        """
        previous_year = self.table.last_batch(before=year)
        if previous_year is None:
            raise ValueError(
                f"No baseline from before {year} is stored at {self.table.path}"
            )
        keys = list(DAY_KEY)
        is_new = ~before_year(previous_year) & before_year(year) & is_present("vhi")
        affected_keys = timeline.filter(is_new).select(*keys).distinct()
        self.table.upsert(
            self._build(
                null_safe_join(timeline, affected_keys, keys, "left_semi"), year
            ),
            year,
        )

        previous = self.table.read(before=year).toDF(
            *keys, "old_n", "old_p10", "old_p90"
        )
        changes = (
            self.table.changes(year).join(previous, keys, "left").fillna({"old_n": 0})
        )
        return changes.select(*previous.columns, "n_values", "p10", "p90")

    @staticmethod
    def _build(timeline: DataFrame, year: int) -> DataFrame:
        return daily_baseline(timeline.filter(F.isnotnull("region")), year).filter(
            "n_values > 0"
        )


def backfill_season_comparison(
    timeline: DataFrame, path: str, only_year: int | None = None
) -> DataFrame:
    """Write the season comparison partitioned by year and return the full stored table.

    If ``only_year`` is set, only that partition is overwritten, even if it no longer has any rows.
    """
    seasons = compare_seasons_to_baseline(timeline, only_year)
    if only_year is None:
        return replace_table(
            seasons.hint("rebalance", "year"), path, partition_by=["year"]
        )
    replace_table(seasons.drop("year"), f"{path}/year={only_year}")
    return (
        timeline.sparkSession.read.schema(seasons.schema)
        .parquet(path)
        .select(*seasons.columns)
    )
