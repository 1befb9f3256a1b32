"""Tests for baselines, classified line segments, tile maps and the report."""

import datetime as dt
import math
import random
from itertools import groupby, pairwise

from leafline.domain import CLASS_THRESHOLDS
from leafline.functions.dates import iso_monday
from leafline.operators.baselines import compare_weeks_to_baseline
from leafline.operators.segments import build_season_segments
from leafline.operators.tiles import tiles_from_layout
from leafline.sources.layouts import SWISS_TILES, read_layout_files
from tests.support import NAN, make_reading, collect_rows, make_timeline

PERCENTILES = [f"p{percent}" for percent in (10, 20, 30, 40, 60, 70, 80, 90)]
SEGMENT_COLUMNS = ["week_of_year", "week_of_year_end", "vhi", "vhi_end", "class_rank"]


def collect_segments(spark, values_by_week):
    rows = [
        make_reading(iso_monday(2024, week), vhi)
        for week, vhi in values_by_week.items()
    ]
    return collect_rows(
        build_season_segments(make_timeline(spark, rows), 2024), *SEGMENT_COLUMNS
    )


def test_percentiles_interpolate_and_skip_missing_values_and_later_years(spark):
    history = zip(range(2017, 2026), [1, 2.5, 7, 9.25, 100, NAN, None, 50, 999])
    rows = [
        make_reading(iso_monday(year, 20), vhi, region=None) for year, vhi in history
    ]
    comparison_df = compare_weeks_to_baseline(make_timeline(spark, rows), 2024)
    assert collect_rows(comparison_df, "region", "vhi", *PERCENTILES) == [
        (None, 50, 1.6, 2.2, 3.4, 5.2, 7.9, 8.8, 27.4, 63.7)
    ]


def test_baseline_groups_late_december_into_week_one_and_keeps_rows_without_history(
    spark,
):
    rows = [
        make_reading("2024-01-02", 10),
        make_reading("2024-12-30", 30),
        make_reading("2024-06-03", NAN),
    ]
    comparison_df = compare_weeks_to_baseline(make_timeline(spark, rows), 2024)
    assert collect_rows(comparison_df, "week_of_year", "vhi", "p10") == [
        (1, 20, None),
        (23, None, None),
    ]


def test_rising_and_falling_segments_are_split_at_thresholds_in_week_order(spark):
    assert collect_segments(spark, {20: 10, 21: 50, 22: 10}) == [
        (20, 20.25, 10, 20, 1),
        (20.25, 20.75, 20, 40, 2),
        (20.75, 21, 40, 50, 3),
        (21, 21.25, 50, 40, 3),
        (21.25, 21.75, 40, 20, 2),
        (21.75, 22, 20, 10, 1),
    ]


def test_endpoint_on_threshold_does_not_split_segment(spark):
    assert collect_segments(spark, {20: 20, 21: 20, 22: 40}) == [
        (20, 21, 20, 20, 2),
        (21, 22, 20, 40, 2),
    ]


def test_segment_week_bounds_are_finite_for_infinite_vhi(spark):
    week_bounds = [
        segment[:2]
        for segment in collect_segments(spark, {20: 70, 21: math.inf, 22: 70})
    ]
    assert week_bounds == [(20, 20), (20, 21), (21, 22), (22, 22)]


def test_segments_span_gaps_but_not_season_boundaries_or_missing_values(spark):
    values_by_week = {19: 50, 20: 50, 23: 50, 24: NAN, 29: 50, 30: 50, 31: 50}
    assert collect_segments(spark, values_by_week) == [
        (20, 23, 50, 50, 3),
        (29, 30, 50, 50, 3),
    ]


def test_segments_are_contiguous_and_do_not_cross_thresholds(spark):
    rng = random.Random(1)
    rows = [
        make_reading(iso_monday(2024, week), rng.randrange(-2, 23) * 5, region)
        for region in range(40)
        for week in {20, 30, *rng.sample(range(21, 30), 5)}
    ]
    segments = collect_rows(
        build_season_segments(make_timeline(spark, rows), 2024),
        "region",
        *SEGMENT_COLUMNS,
    )
    for _, region_segments in groupby(segments, key=lambda segment: segment[0]):
        region_segments = list(region_segments)
        assert (region_segments[0][1], region_segments[-1][2]) == (20, 30)
        assert all((a[2], a[4]) == (b[1], b[3]) for a, b in pairwise(region_segments))
        assert not any(
            min(s[3:5]) < t < max(s[3:5])
            for s in region_segments
            for t in CLASS_THRESHOLDS
        )


def test_swiss_map_has_one_unique_tile_per_region():
    assert sorted(code for code, *_ in SWISS_TILES) == list(range(31, 69))
    assert len({tile[2:] for tile in SWISS_TILES}) == len(SWISS_TILES)


def test_layout_parsing_ignores_embedded_script(spark, tmp_path):
    text = 'ID,row,col\r\n36|Gruyère,3,3\r\n36|Again,9,9\n07|a|b,1,2\n\ngrid <- c("1|x", 2, 3)\n'
    (tmp_path / "map.txt").write_bytes(text.encode())
    lines_df = read_layout_files(spark, str(tmp_path))
    assert lines_df.count() == 6
    assert collect_rows(tiles_from_layout(lines_df)) == [
        (7, "a|b", 1, 2),
        (36, "Gruyère", 3, 3),
    ]
