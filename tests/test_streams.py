"""Tests that streaming jobs are independent of micro-batch boundaries and resume on restart."""

import datetime as dt
import random

import pyarrow.parquet as pq
import pytest

from leafline import session
from leafline.functions.dates import iso_monday
from leafline.plans.common import load_timeline
from leafline.plans.streams import stream_timeline
from leafline.sources import batched_tables
from leafline.sources.inputs import read_input
from leafline.streaming.alerts import StressAlerts
from leafline.streaming.files import CurrentFiles, ReadingDeduplicator, FetchQueue
from leafline.streaming.monitors import AvailabilityMonitor, MissingCounterpartMonitor
from leafline.streaming.timelines import LiveSeasonLines, LiveTimeline, LiveWeeks
from tests.support import (
    NAN,
    parse_timestamp,
    make_input_df,
    make_input_table,
    make_reading,
    collect_rows,
    make_timeline,
)


def live_weeks(spark, output, data_dir):
    job = LiveWeeks(spark, output, 2024)
    job.store_baseline(load_timeline(spark, data_dir))
    return job


def fetch_queue(spark, output, data_dir):
    return FetchQueue(spark, output, read_input(spark, data_dir, "stored_files"))


# Job factory and required input sort columns per query; an empty list allows any order.
JOBS = {
    "stream_timeline": (lambda spark, output, _: LiveTimeline(spark, output), []),
    "stream_weekly_vs_history": (live_weeks, []),
    "stream_classified_segments": (
        lambda spark, out, _: LiveSeasonLines(spark, out, 2024),
        [],
    ),
    "stream_current_files": (lambda spark, output, _: CurrentFiles(spark, output), []),
    "stream_observation_dedup": (
        lambda spark, output, _: ReadingDeduplicator(spark, output),
        [],
    ),
    "stream_missing_counterparts": (
        lambda spark, out, _: MissingCounterpartMonitor(spark, out),
        [],
    ),
    "stream_stress_alerts": (
        lambda spark, out, _: StressAlerts(spark, out),
        ["published_at"],
    ),
    "stream_availability_windows": (
        lambda spark, output, _: AvailabilityMonitor(spark, output),
        ["published_at"],
    ),
    "stream_fetch_queue": (fetch_queue, ["fetched_at", "page_id"]),
}


class LandingDirectory:
    """Landing directory that feeds a streaming job one file at a time."""

    def __init__(self, job, folder):
        self.job, self.folder = job, folder / "landing"
        self.folder.mkdir()

    def deliver(self, rows):
        table = (
            make_input_table(self.job.source, rows) if isinstance(rows, list) else rows
        )
        pq.write_table(
            table, self.folder / f"{len(list(self.folder.iterdir()))}.parquet"
        )
        self.job.catch_up(str(self.folder))
        return self.job.result()


def test_scanned_dir_count_stays_bounded_across_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batched_tables, "MAX_OPEN_FOLDERS", 3)
    landing = LandingDirectory(LiveTimeline(spark, str(tmp_path)), tmp_path)
    for vhi in range(9):
        timeline_df = landing.deliver([make_reading("2024-01-01", vhi)])
        assert len({file.rpartition("/")[0] for file in timeline_df.inputFiles()}) < 3
    assert collect_rows(timeline_df, "n_rows", "vhi") == [(9, 4)]


def test_live_timeline_bootstraps_from_batch_build(spark, tmp_path):
    job = LiveTimeline(spark, str(tmp_path))
    job.timeline.create(
        make_input_df(spark, "observations", [make_reading("2020-01-01", 10)])
    )
    timeline_df = LandingDirectory(job, tmp_path).deliver(
        [make_reading("2020-01-01", 30), make_reading("2024-01-01", 5)]
    )
    assert collect_rows(timeline_df, "n_rows", "vhi") == [(1, 5), (2, 20)]


def test_late_data_retracts_segments(spark, tmp_path):
    landing = LandingDirectory(LiveSeasonLines(spark, str(tmp_path), 2024), tmp_path)
    weeks = [iso_monday(2024, week) for week in (20, 21, 22)]
    assert (
        landing.deliver(
            [make_reading(weeks[0], 10), make_reading(weeks[2], 90)]
        ).count()
        == 5
    )
    assert landing.deliver([make_reading(weeks[0], 130)]).count() == 2
    assert landing.deliver([make_reading(weeks[1], None)]).isEmpty()


def test_late_nan_retracts_weekly_row(spark, tmp_path):
    job = LiveWeeks(spark, str(tmp_path), 2024)
    job.store_baseline(make_timeline(spark, [make_reading(iso_monday(2023, 20), 50)]))
    landing = LandingDirectory(job, tmp_path)
    monday = iso_monday(2024, 20)
    assert collect_rows(landing.deliver([make_reading(monday, 30)]), "p10", "side") == [
        (50, "below")
    ]
    assert collect_rows(landing.deliver([make_reading(monday, 70)]), "vhi", "side") == [
        (50, "within")
    ]
    assert landing.deliver([make_reading(monday, NAN)]).isEmpty()


def test_alerts_update_when_readings_span_batches(spark, tmp_path):
    landing = LandingDirectory(StressAlerts(spark, str(tmp_path)), tmp_path)
    days = [parse_timestamp("2024-07-01") + dt.timedelta(n) for n in range(6)]

    def ingest_and_get_alerts(*readings):
        alerts_df = landing.deliver([make_reading(days[n], vhi) for n, vhi in readings])
        return collect_rows(
            alerts_df, "opened_at", "closed_at", "n_readings", "min_vhi"
        )

    assert ingest_and_get_alerts((0, 10)) == [(days[0], None, 1, 10)]
    assert ingest_and_get_alerts((0, 50), (1, 5), (2, 45)) == [(days[1], days[2], 1, 5)]
    assert ingest_and_get_alerts((2, 25)) == [(days[1], None, 2, 5)]
    assert ingest_and_get_alerts((3, 40), (4, 30)) == [(days[1], days[3], 2, 5)]
    assert ingest_and_get_alerts((5, 19)) == [
        (days[1], days[3], 2, 5),
        (days[5], None, 1, 19),
    ]
    tail_df = landing.job.readings.read().filter("in_tail")
    assert collect_rows(tail_df, "obs_time") == [(days[4],), (days[5],)]


def test_counterpart_arrival_deletes_or_updates_finding(spark, tmp_path):
    landing = LandingDirectory(
        MissingCounterpartMonitor(spark, str(tmp_path)), tmp_path
    )
    forest_rows = [
        make_reading("2024-01-01", 1, region, published="2024-01-02")
        for region in (1, 2)
    ]
    assert collect_rows(landing.deliver(forest_rows), "status") == 2 * [
        ("vegetation_missing",)
    ]
    vegetation_rows = [
        make_reading(
            "2024-01-01", 1, region, collection="vegetation", published=published
        )
        for region, published in ((1, "2024-01-03"), (2, "2026-01-03"))
    ]
    assert collect_rows(landing.deliver(vegetation_rows), "region", "status") == [
        (2, "vegetation_late")
    ]


def test_future_dated_row_is_quarantined_without_closing_windows(spark, tmp_path):
    landing = LandingDirectory(AvailabilityMonitor(spark, str(tmp_path)), tmp_path)
    obs_times = ["2099-01-01", None, "2023-01-01", "2024-01-10"]
    landing.deliver(
        [make_reading(obs_time, 1, published="2024-01-10") for obs_time in obs_times]
    )
    windows_df = landing.deliver(
        [make_reading("2024-01-07", 1, availability=0, published="2024-01-10")]
    )
    usable_shares = [
        share for _, share in collect_rows(windows_df, "window_start", "usable_share")
    ]
    assert usable_shares == [0, 0, 0, 0.5, 0.5, 0.5, 0.5, 1, 1, 1]
    quarantine_df = spark.read.parquet(f"{tmp_path}/not_on_time")
    assert collect_rows(quarantine_df, "reason") == [
        ("future_time",),
        ("late",),
        ("no_time",),
    ]


def test_partition_count_scales_with_batch_size(
    spark, tmp_path, monkeypatch, configure
):
    configure({"spark.sql.files.openCostInBytes": "4m"})
    landing = LandingDirectory(ReadingDeduplicator(spark, str(tmp_path)), tmp_path)
    partition_counts = []
    parallelism = spark.sparkContext.defaultParallelism
    rows = [make_reading("2024-01-01", 1)]
    for i in range(8 * parallelism):
        pq.write_table(
            make_input_table("observations", rows), landing.folder / f"{i}.parquet"
        )
    monkeypatch.setattr(
        landing.job,
        "append_new",
        lambda batch_df, _: partition_counts.append(batch_df.rdd.getNumPartitions()),
    )
    landing.deliver(rows)
    assert partition_counts[0] >= 2 * parallelism


@pytest.mark.parametrize("make_job", [LiveTimeline, MissingCounterpartMonitor])
def test_merge_task_size_stays_bounded_as_input_grows(
    spark, tmp_path, monkeypatch, configure, make_job
):
    configure(
        {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        }
    )
    monkeypatch.setattr(session, "PARQUET_BYTES_PER_PARTITION", 2048, raising=False)
    original_conf = spark.conf.getAll

    def measure_max_rows_per_task(n_passes):
        (output_dir := tmp_path / str(n_passes)).mkdir()
        job = make_job(spark, str(output_dir))
        LandingDirectory(job, output_dir).deliver(
            [make_reading("2024-01-01", 1, n) for n in range(n_passes)]
        )
        files = job.tables()[0].read().inputFiles()
        row_counts = [pq.read_metadata(file).num_rows for file in files]
        assert sum(row_counts) == n_passes
        return max(row_counts)

    assert measure_max_rows_per_task(10_000) < 1.5 * measure_max_rows_per_task(2500)
    assert spark.conf.getAll == original_conf
