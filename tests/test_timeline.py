"""Tests for the timeline's business rules, source mirror and exports."""

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from leafline.operators.timeline import build_timeline, classify_passes, weekly_means
from leafline.sources.inputs import read_input
from tests.support import (
    NAN,
    parse_timestamp,
    parse_date,
    make_reading,
    collect_rows,
    make_timeline,
    write_inputs,
)


def test_availability_must_be_above_threshold_or_nan(spark):
    availabilities = [40, 40.0001, None, NAN]
    rows = [
        make_reading("2024-01-01", 50, region, pct)
        for region, pct in enumerate(availabilities)
    ]
    assert collect_rows(make_timeline(spark, rows), "region") == [(1,), (3,)]


def test_nan_availability_is_not_pruned_by_parquet_statistics(spark, tmp_path):
    rows = [
        make_reading("2024-01-01", 50, 1, availability=10),
        make_reading("2024-01-01", 50, 2, NAN),
    ]
    observations_df = read_input(
        spark, write_inputs(tmp_path, observations=rows), "observations"
    )
    assert collect_rows(build_timeline(observations_df), "region") == [(2,)]


def test_means_ignore_nulls_propagate_nan_and_include_duplicates(spark):
    values = {1: [None], 2: [10, NAN], 3: [10, 10, 40, None], 4: [255, -1]}
    rows = [
        make_reading("2024-01-01", vhi, region)
        for region in values
        for vhi in values[region]
    ]
    expected = [(1, None), (2, "NaN"), (3, 20), (4, 127)]
    assert collect_rows(make_timeline(spark, rows), "region", "vhi") == expected


def test_same_day_passes_are_not_merged_and_day_of_year_is_not_leap_adjusted(spark):
    obs_times = ["2024-03-01 06:00", "2024-03-01 18:00", "2023-03-01 23:59", None]
    timeline_df = make_timeline(
        spark, [make_reading(obs_time, 10) for obs_time in obs_times]
    )
    assert collect_rows(timeline_df, "day_of_year") == [(None,), (60,), (61,), (61,)]


def test_weekly_means_weight_passes_equally_within_iso_week(spark):
    rows = 3 * [make_reading("2024-12-30", 10)]
    rows += [make_reading("2025-01-05 23:00", 30), make_reading("2025-01-06", 9)]
    weekly_df = weekly_means(make_timeline(spark, rows))
    assert collect_rows(weekly_df, "week_start", "vhi") == [
        (parse_date("2024-12-30"), 20),
        (parse_date("2025-01-06"), 9),
    ]


def test_boundary_and_missing_values_are_assigned_to_higher_class(spark):
    values = [19.99, 20 - 1e-12, 40, 60, 80, None, NAN]
    rows = [
        make_reading("2024-01-01", vhi, region) for region, vhi in enumerate(values)
    ]
    classified_df = classify_passes(make_timeline(spark, rows))
    classes = collect_rows(classified_df, "region", "class_rank", "is_missing")
    assert [rank for _, rank, _ in classes] == [1, 2, 3, 4, 5, 5, 5]
    assert [region for region, _, is_missing in classes if is_missing] == [5, 6]


def write_mirror(root, **columns):
    for collection in ("forest", "vegetation"):
        (root / collection).mkdir()
        pq.write_table(pa.table(columns), root / collection / "pass.parquet")
        (root / collection / "pass.parquet.tmp").write_text("half a download")
