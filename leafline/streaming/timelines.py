"""The live timeline and the weekly views derived from it."""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from leafline.domain import SERIES_KEY
from leafline.functions.dates import in_season_of, in_year, monday_of
from leafline.jobs.timeline_updates import IncrementalTimeline
from leafline.operators.baselines import (
    OUTER_BAND,
    WEEK_KEY,
    weekly_baseline,
    with_week_of_year,
)
from leafline.operators.comparing import dataframes_approx_equal
from leafline.operators.segments import build_season_segments
from leafline.operators.timeline import weekly_means
from leafline.sources.batched_tables import AppendTable, InputChangedError, KeyedTable
from leafline.sources.pruning import build_date_filter
from leafline.sources.tables import replace_table
from leafline.streaming.job import StreamJob

_BAND_TOLERANCE = 1e-6


class LiveTimeline(StreamJob):
    """Maintains ``timeline``, including each pass's row count and latest publication time."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.timeline = IncrementalTimeline(spark, f"{output}/timeline")

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {"timeline": self.each_batch(stream_df, self.merge)}

    def merge(self, observations: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch. Load 0 is reserved for seeding the table via ``timeline.create``."""
        self.timeline.merge_load(observations, load_no=batch_id + 1)

    def tables(self) -> list[AppendTable]:
        return [self.timeline.table]

    def result(self) -> DataFrame:
        return self.timeline.table.read().select(
            *SERIES_KEY,
            "obs_time",
            "date",
            "day_of_year",
            "n_rows",
            "vhi",
            "updated_at",
        )


class _TimelineView(StreamJob):
    """A materialized view of one year's passes. Each batch recomputes only the affected rows."""

    def __init__(
        self, spark: SparkSession, output: str, year: int, date_filter: Column
    ):
        super().__init__(spark, output)
        self.year = year
        self.on_dates = date_filter
        self.passes = IncrementalTimeline(spark, f"{output}/passes")

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        dated_df = stream_df.withColumn("date", F.col("obs_time").cast("date"))
        filtered_df = dated_df.filter(self.on_dates & F.isnotnull("region_nr"))
        return {"passes": self.each_batch(filtered_df, self._apply)}

    def _apply(self, observations: DataFrame, batch_id: int) -> None:
        self.revise(self.passes.merge_load(observations, batch_id), batch_id)

    @abstractmethod
    def revise(self, changed_passes: DataFrame, batch_id: int) -> None:
        """Recompute the rows that depend on ``changed_passes``, which are already stored."""


class LiveWeeks(_TimelineView):
    """Maintains ``weeks``: the year's weekly means, classified against a fixed historical band."""

    def __init__(self, spark: SparkSession, output: str, year: int):
        super().__init__(spark, output, year, in_year(year))
        schema = (
            "collection string, region bigint, week_start date,"
            " vhi double, p10 double, p90 double, side string"
        )
        self.weeks = KeyedTable(
            spark, f"{output}/weeks", schema, key=[*SERIES_KEY, "week_start"]
        )

    def store_baseline(self, timeline: DataFrame) -> None:
        """Store the percentile band of previous years. Must be called before the job starts."""
        baseline = weekly_baseline(
            timeline.filter(F.isnotnull("region")), self.year, OUTER_BAND
        )
        path = f"{self.output}/baseline"
        if self.weeks.last_batch() is None:
            replace_table(baseline, path)
        elif not dataframes_approx_equal(baseline, self.spark.read.parquet(path)):
            raise InputChangedError(
                f"The stored weeks were placed against another baseline: {path}"
            )

    def revise(self, changed_passes: DataFrame, batch_id: int) -> None:
        week_start = monday_of(F.col("obs_time").cast("date")).alias("week_start")
        affected_keys = changed_passes.select(*SERIES_KEY, week_start).distinct()
        week_starts = changed_passes.select(week_start).distinct()
        days = week_starts.selectExpr(
            "explode(transform(sequence(0, 6), n -> week_start + n)) as date"
        )
        weeks = weekly_means(self.passes.table.read(where=build_date_filter(days)))
        weeks = with_week_of_year(
            weeks.join(affected_keys, self.weeks.key, "left_semi"), "week_start"
        )
        side_expr = (
            f"case when p10 - vhi > {_BAND_TOLERANCE} then 'below'"
            f" when vhi - p90 > {_BAND_TOLERANCE} then 'above'"
            " when p10 is not null then 'within' end as side"
        )
        baseline = self.spark.read.parquet(f"{self.output}/baseline")
        classified_weeks = weeks.join(baseline, list(WEEK_KEY), "left").selectExpr(
            "*", side_expr
        )
        # A late NaN can invalidate a week's only value, so delete affected weeks with no new row.
        self.weeks.upsert(classified_weeks, batch_id, deleted=affected_keys)

    def tables(self) -> list[AppendTable]:
        return [self.passes.table, self.weeks]

    def result(self) -> DataFrame:
        return self.weeks.read()


class LiveSeasonLines(_TimelineView):
    """Maintains ``pieces``: each series' classified season segments, fully replaced on change."""

    def __init__(self, spark: SparkSession, output: str, year: int):
        super().__init__(spark, output, year, in_season_of(year))
        schema = (
            "collection string, region bigint, pair_week int, piece_no int, week_of_year double,"
            " week_of_year_end double, vhi double, vhi_end double, class_rank int"
        )
        self.pieces = KeyedTable(
            spark, f"{output}/pieces", schema, SERIES_KEY, cluster_by=["region"]
        )

    def revise(self, changed_passes: DataFrame, batch_id: int) -> None:
        affected_keys = changed_passes.select(*SERIES_KEY).distinct()
        segments = build_season_segments(
            self.passes.table.read(among=affected_keys), self.year
        )
        self.pieces.upsert(segments, batch_id, deleted=affected_keys)

    def tables(self) -> list[AppendTable]:
        return [self.passes.table, self.pieces]

    def result(self) -> DataFrame:
        return self.pieces.read()
