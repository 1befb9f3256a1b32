"""Streaming monitors for data delivery: the share of usable rows and missing counterparts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from leafline.domain import COLLECTIONS
from leafline.functions.dates import MICROS_PER_HOUR, epoch_micros, micros_between
from leafline.functions.health import has_sufficient_availability
from leafline.operators.timeline import filter_monitored_readings
from leafline.sources.batched_tables import AppendTable, KeyedTable
from leafline.sources.pruning import build_date_filter
from leafline.streaming.job import StreamJob


class AvailabilityMonitor(StreamJob):
    """Maintains ``windows``, the usable share of on-time rows per sliding 7-day window.

    A row is on time if it is published between 0 and ``on_time_hours`` hours after its pass; other
    rows are written to ``not_on_time``. Only on-time rows advance the watermark, so a future-dated
    row cannot close the open windows. The watermark uses the same delay, so it never drops an
    on-time row as long as rows arrive in publication order.
    """

    needs_order = True
    has_state = True

    def __init__(self, spark: SparkSession, output: str, on_time_hours: int = 72):
        super().__init__(spark, output)
        self.on_time_hours = on_time_hours
        schema = (
            "collection string, window_start date, n_rows bigint, n_usable bigint,"
            " usable_share double"
        )
        key = ["collection", "window_start"]
        self.windows = KeyedTable(spark, f"{output}/windows", schema, key)

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        lag = micros_between("obs_time", "published_at")
        reason = (
            F.when(lag.isNull(), "no_time")
            .when(lag < 0, "future_time")
            .when(lag > self.on_time_hours * MICROS_PER_HOUR, "late")
        )
        readings = filter_monitored_readings(stream_df).withColumn("reason", reason)
        # Watermarks need timezone-aware timestamps; converting via epoch time keeps days in UTC.
        windows = (
            readings.filter(F.isnull("reason"))
            .withColumn("event_time", F.timestamp_micros(epoch_micros("obs_time")))
            .withWatermark("event_time", f"{self.on_time_hours} hours")
            .groupBy("collection", F.window("event_time", "7 days", "1 day"))
            .agg(
                F.count("*").alias("n_rows"),
                F.count_if(has_sufficient_availability()).alias("n_usable"),
            )
            .selectExpr(
                "*",
                "date_from_unix_date(int(unix_seconds(window.start) div 86400)) as window_start",
                "n_usable / n_rows as usable_share",
            )
        )
        rejected_writer = readings.filter(F.isnotnull("reason")).writeStream.format(
            "parquet"
        )
        return {
            "windows": self.each_batch(windows, self.store).outputMode("update"),
            "not_on_time": rejected_writer.option("path", f"{self.output}/not_on_time"),
        }

    def store(self, windows: DataFrame, batch: int) -> None:
        """Upsert the windows updated by a micro-batch."""
        if self.windows.last_batch() == batch:
            # Already written before a restart, but Spark must recompute the rows to commit state.
            windows.write.format("noop").mode("append").save()
        else:
            self.windows.upsert(windows, batch)

    def tables(self) -> list[AppendTable]:
        return [self.windows]

    def result(self) -> DataFrame:
        return self.windows.read()


class MissingCounterpartMonitor(StreamJob):
    """Maintains ``findings``: passes that one collection delivered late or has not delivered yet.

    Both collections are merged into ``first_arrivals``. Unlike a stream-stream join, this keeps one
    small row per pass regardless of duplicates, and a reported pass can still be matched later.
    """

    def __init__(self, spark: SparkSession, output: str, max_hours_apart: float = 24):
        super().__init__(spark, output)
        self.max_hours_apart = max_hours_apart
        self.key = ["region", "obs_time"]
        schema = (
            "region bigint, obs_time timestamp_ntz, forest_at timestamp_ntz,"
            " vegetation_at timestamp_ntz, status string"
        )
        self.findings = KeyedTable(
            spark, f"{output}/findings", schema, self.key, one_row_per_key=True
        )
        self.first_arrivals = KeyedTable(
            spark,
            f"{output}/first_arrivals",
            f"{schema}, date date",
            self.key,
            cluster_by=["date"],
        )

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        arrival_exprs = (
            f"if(collection = '{name}', published_at, null) {name}_at"
            for name in COLLECTIONS
        )
        df = filter_monitored_readings(stream_df).dropna(subset=self.key)
        df = df.selectExpr(
            *self.key, "date(obs_time) as date", *arrival_exprs, "true as is_new"
        )
        return {"findings": self.each_batch(df, self.match)}

    def match(self, batch_df: DataFrame, batch: int) -> None:
        """Match a micro-batch against earlier arrivals, and insert, update or delete findings."""
        lag_hours = micros_between("forest_at", "vegetation_at") / MICROS_PER_HOUR
        status = (
            F.when(F.isnull("forest_at"), "forest_missing")
            .when(F.isnull("vegetation_at"), "vegetation_missing")
            .when(lag_hours < -self.max_hours_apart, "forest_late")
            .when(lag_hours > self.max_hours_apart, "vegetation_late")
        )
        stored = self.first_arrivals.read(
            before=batch, where=build_date_filter(batch_df)
        )
        passes = (
            batch_df.unionByName(
                stored.withColumn("is_new", F.lit(False)), allowMissingColumns=True
            )
            .groupBy(*self.key, "date")
            .agg(
                *(F.min(f"{name}_at").alias(f"{name}_at") for name in COLLECTIONS),
                F.bool_or("is_new").alias("is_touched"),
                F.expr("if(every(is_new), 'insert', 'update') as change"),
            )
        )
        self.first_arrivals.apply(
            passes.filter("is_touched").withColumn("status", status), batch
        )

        findings = (
            self.first_arrivals.changes(batch)
            .filter("status is not null or change = 'update'")
            .withColumn("change", F.expr("if(status is null, 'delete', change)"))
        )
        self.findings.apply(findings, batch)

    def tables(self) -> list[AppendTable]:
        return [self.first_arrivals, self.findings]

    def result(self) -> DataFrame:
        return self.findings.read()
