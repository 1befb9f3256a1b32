"""Alerts that open at severe stress and close only once a region is back to normal."""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from leafline.domain import PASS_KEY, SERIES_KEY, SEVERE_BELOW, STRESSED_BELOW
from leafline.functions.health import is_present, settled
from leafline.functions.windows import before_current, up_to_current
from leafline.operators.timeline import filter_usable_readings
from leafline.sources.batched_tables import AppendTable, KeyedTable
from leafline.streaming.job import StreamJob

_READING_COLUMNS = [*PASS_KEY, "published_at", "vhi_sum", "n_values"]


class StressAlerts(StreamJob):
    """Maintains ``alerts``. Files must arrive in publication order, with any batch boundaries.

    The state of a series is its tail in ``readings``: the readings since it was last confirmed to
    have no open alert. Each batch reprocesses the tail together with the new readings, so a reading
    whose rows span two batches is corrected, along with any alert that it opened or closed.
    """

    needs_order = True

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.alerts = KeyedTable(
            spark,
            f"{output}/alerts",
            "collection string, region bigint, opened_at timestamp_ntz, closed_at timestamp_ntz,"
            " n_readings bigint, min_vhi double",
            key=[*SERIES_KEY, "opened_at"],
        )
        self.readings = KeyedTable(
            spark,
            f"{output}/readings",
            "collection string, region bigint, obs_time timestamp_ntz, published_at timestamp_ntz,"
            " vhi_sum double, n_values bigint, vhi double, is_normal boolean,"
            " opened_at timestamp_ntz, in_tail boolean",
            key=SERIES_KEY,
            cluster_by=["region"],
        )

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        readings = (
            filter_usable_readings(stream_df)
            .filter(is_present("vhi_mean"))
            .filter("region is not null and obs_time <= published_at")
            .selectExpr(
                *PASS_KEY, "published_at", "vhi_mean as vhi_sum", "1L as n_values"
            )
        )
        return {"alerts": self.each_batch(readings, self.advance)}

    def advance(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the state and alerts of every series in a micro-batch."""
        affected_keys = batch_df.select(*SERIES_KEY).distinct()
        tails = self.readings.read(
            before=batch_id, where=F.col("in_tail"), among=affected_keys
        )
        readings = _drop_stale_readings(
            tails.select(*_READING_COLUMNS).unionByName(batch_df)
        )
        readings = _with_tail(_with_alert(readings))
        self.readings.upsert(
            readings.filter("in_tail or opened_at is not null"), batch_id
        )

        alerts = (
            self.readings.changes(batch_id)
            .filter(F.isnotnull("opened_at"))
            .groupBy(*self.alerts.key)
            .agg(
                F.expr("max(if(is_normal, obs_time, null)) as closed_at"),
                F.expr("count_if(not is_normal) as n_readings"),
                F.min("vhi").alias("min_vhi"),
            )
        )
        # Delete alerts that opened within the previous tail unless this batch reproduced them.
        self.alerts.upsert(
            alerts, batch_id, deleted=tails.filter("opened_at = obs_time")
        )

    def tables(self) -> list[AppendTable]:
        return [self.readings, self.alerts]

    def result(self) -> DataFrame:
        return self.alerts.read()


def _arrival_order_window() -> WindowSpec:
    return Window.partitionBy(*SERIES_KEY).orderBy("published_at", "obs_time")


def _drop_stale_readings(df: DataFrame) -> DataFrame:
    """Keep the readings that were the latest pass of their series at publication time.

    Only a pass's first publication can qualify, so the window sees at most one row per pass.
    """
    return (
        df.groupBy(*PASS_KEY, "published_at")
        .agg(F.sum("vhi_sum").alias("vhi_sum"), F.sum("n_values").alias("n_values"))
        .groupBy(*PASS_KEY)
        .agg(
            F.min("published_at").alias("published_at"),
            *(
                F.min_by(name, "published_at").alias(name)
                for name in ("vhi_sum", "n_values")
            ),
        )
        .withColumn(
            "newest_before",
            F.max("obs_time").over(before_current(_arrival_order_window())),
        )
        .filter("newest_before is null or obs_time > newest_before")
        .select(
            *_READING_COLUMNS,
            settled(F.col("vhi_sum") / F.col("n_values")).alias("vhi"),
        )
    )


def _with_alert(readings: DataFrame) -> DataFrame:
    """Add ``opened_at`` to the readings of an alert, including the closing reading.

    An alert is open if the last reading that was either severe or normal was severe.
    """
    is_severe = F.col("vhi") < SEVERE_BELOW
    is_normal = F.col("vhi") >= STRESSED_BELOW
    alert_state = F.when(is_severe | is_normal, is_severe)
    was_open = F.last(alert_state, ignorenulls=True).over(
        before_current(_arrival_order_window())
    )
    opens_at = F.when(is_severe & ~F.col("was_open"), F.col("obs_time"))
    last_opened_at = F.max(opens_at).over(up_to_current(_arrival_order_window()))
    return readings.withColumns(
        {"is_normal": is_normal, "was_open": F.coalesce(was_open, F.lit(False))}
    ).withColumn("opened_at", F.when(is_severe | F.col("was_open"), last_opened_at))


def _with_tail(readings: DataFrame) -> DataFrame:
    """Add ``in_tail``, true starting at a series' last complete reading that leaves no alert open.

    The latest publication may still receive rows, so its readings are not complete.
    """
    series_window = Window.partitionBy(*SERIES_KEY)
    is_resolved = F.expr(
        "published_at < last_published and (is_normal or opened_at is null)"
    )
    return (
        readings.withColumn("last_published", F.max("published_at").over(series_window))
        .withColumn(
            "tail_start",
            F.max(F.when(is_resolved, F.col("obs_time"))).over(series_window),
        )
        .withColumn("in_tail", F.expr("tail_start is null or obs_time >= tail_start"))
    )
