"""Tests for named queries using small synthetic inputs and hand-calculated results."""

import datetime as dt
import json

import pytest

from leafline.plans import catalog, charts, drought, history, models, quality, timeline
from tests.catalogs import NOON, make_page_body, page
from tests.support import NAN, parse_date, make_reading, collect_rows, write_inputs

TILES = [(1, "One", 1, 2), (2, None, 3, 4)]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, observations=(), query_kwargs=(), **tables):
        tables = {"observations": list(observations), "region_tiles": TILES, **tables}
        return query(spark, write_inputs(tmp_path, **tables), **dict(query_kwargs))

    return run_query


def make_weekly_readings(start_date, values, **fields):
    """Build one reading per week from start_date, skipping weeks whose value is None."""
    mondays = (
        parse_date(start_date) + dt.timedelta(weeks=n) for n in range(len(values))
    )
    return [
        make_reading(monday, vhi, **fields)
        for monday, vhi in zip(mondays, values)
        if vhi is not None
    ]


def test_daily_chart(run):
    # 29 February 2024 is day 60, which is 1 March in non-leap years.
    historical = [
        make_reading(f"{year}-03-01", vhi)
        for year, vhi in ((2019, 10), (2021, 20), (2022, 60))
    ]
    excluded = [
        make_reading("2023-03-01", NAN),
        make_reading("2025-03-01", 0),
        make_reading("2024-02-29", 5, 9),
    ]
    current = [make_reading("2024-02-29", 33), make_reading("2024-02-29 12:00", NAN)]
    chart_df = run(
        charts.daily_chart,
        [*historical, *excluded, *current, make_reading("2024-03-01", None, 2)],
    )
    assert collect_rows(chart_df) == [
        (1, parse_date("2024-02-29"), 60, 33, 12, 52, "One", 1, 2),
        (1, parse_date("2024-02-29"), 60, "NaN", 12, 52, "One", 1, 2),
        (2, parse_date("2024-03-01"), 61, None, None, None, "", 3, 4),
    ]


def test_percentile_bands(run):
    rows = [
        make_reading("2023-01-02", 0),
        make_reading("2023-01-03", 100),
        make_reading("2023-01-04", NAN),
    ]
    assert [row[2:] for row in collect_rows(run(history.percentile_bands, rows))] == [
        ("day", 2, "10-90", 1, 0, 0),
        ("day", 3, "10-90", 1, 100, 100),
        ("day", 4, "10-90", 0, None, None),
        *(
            ("week", 1, f"{low}-{100 - low}", 2, low, 100 - low)
            for low in (10, 20, 30, 40)
        ),
    ]


def test_band_cross_validation(run):
    rows = [
        make_reading("2021-01-04", 10),
        make_reading("2022-01-03", 35),
        make_reading("2023-01-02", 110),
    ]
    excluded = [
        make_reading("2023-01-03", "inf"),
        make_reading("2023-06-01", 5),
        make_reading("2024-01-01", 5),
    ]
    # Holding out each year leaves ranges of 75, 100 and 25; 35 is at its range's 25th percentile.
    assert [
        row[2:]
        for row in collect_rows(run(history.band_cross_validation, rows + excluded))
    ] == [
        ("10-90", 3, 1, 1, 0.333333, 53.333333),
        ("20-80", 3, 1, 1, 0.333333, 40),
        ("30-70", 3, 2, 1, 0, 26.666667),
        ("40-60", 3, 2, 1, 0, 13.333333),
    ]


def test_class_counts_complete(run):
    counts_df = run(
        charts.class_counts_complete, make_weekly_readings("2024-05-13", [10, 50, 30])
    )
    segment_counts = [
        n for *_, n in collect_rows(counts_df, "region", "class_rank", "n_pieces")
    ]
    assert segment_counts == [1, 2, 2, 0, 0] + [0] * 5
    assert collect_rows(counts_df)[0] == (1, 1, "Severe stress", "#7f0000", 1)


def test_region_labels(run):
    rows = [
        make_reading(None, None),
        *[make_reading("2024-01-01", 5, region) for region in (1, 1, 7, None)],
    ]
    assert collect_rows(run(charts.region_labels, rows)) == [
        (None, "", None, None, 1, "no_tile"),
        (1, "One", 1, 2, 2, "placed"),
        (2, "", 3, 4, 0, "no_data"),
        (7, "", None, None, 1, "no_tile"),
    ]


def test_threshold_crossings(run):
    crossings_df = run(
        drought.threshold_crossings,
        make_weekly_readings("2023-12-25", [70, None, 20, 30]),
    )
    actual = collect_rows(
        crossings_df, "threshold", "next_week_start", "direction", "days_after"
    )
    assert actual == [
        (40, parse_date("2024-01-08"), "down", 8.4),
        (60, parse_date("2024-01-08"), "down", 2.8),
    ]


def test_stress_duration_curve(run):
    # Stress episodes of 1, 2 and 3 weeks that recover, and a 2-week one censored by cloud cover.
    values = [30, 50, 30, 30, 50, 30, 30, None, 30, 30, 30, 50]
    curve_df = run(
        drought.stress_duration_curve, make_weekly_readings("2024-01-01", values)
    )
    actual = collect_rows(
        curve_df,
        "n_weeks",
        "n_at_risk",
        "n_recovered",
        "n_lost",
        "still_stressed_share",
    )
    assert actual == [(1, 4, 1, 0, 0.75), (2, 2, 1, 1, 0.375), (3, 1, 1, 0, 0)]


def test_weekly_anomalies(run):
    historical = [
        make_reading("2021-01-04", 10),
        make_reading("2022-01-03", 20),
        make_reading("2023-01-08", 30),
    ]
    scores_df = run(
        history.weekly_anomalies,
        historical + make_weekly_readings("2024-01-01", [30, 5]),
    )
    expected = [(30, 3, 20, 1, 83.333333), (5, 0, None, None, None)]
    assert [row[3:] for row in collect_rows(scores_df)] == expected


def test_seasonal_trend(run):
    # The pairwise slopes are 10, 5 and 0 for week 1, and -2 for week 2.
    rows = make_weekly_readings("2021-01-04", [10, 9]) + make_weekly_readings(
        "2022-01-03", [20]
    )
    rows += make_weekly_readings("2023-01-02", [20, 5])
    assert collect_rows(run(history.seasonal_trend, rows)) == [("forest", 1, 4, 1, 2.5)]


def test_class_outlook(run):
    # Class 1 transitions to itself or class 3 with equal probability; class 3 is absorbing.
    outlook_df = run(
        models.class_outlook,
        [
            *make_weekly_readings("2023-01-02", [5, 5, 50]),
            make_reading("2024-07-22", 5),
        ],
    )
    assert collect_rows(outlook_df, "weeks_ahead", "class_rank", "probability") == [
        (horizon, rank, round({1: 0.5**horizon, 3: 1 - 0.5**horizon}.get(rank, 0), 6))
        for horizon in range(1, 9)
        for rank in range(1, 6)
    ]


def test_region_status_as_of(run):
    rows = [
        make_reading("2024-01-02", 10),
        make_reading("2024-01-02", 30, published="2024-01-15"),
    ]
    status_df = run(timeline.region_status_as_of, rows).filter(
        "region = 1 and collection = 'forest'"
    )
    first_snapshots = [
        row[1:] for row in collect_rows(status_df, "as_of", "vhi", "age_days")[:4]
    ]
    assert first_snapshots == [(None, None), (10, 6), (10, 13), (20, 20)]


def test_current_revision_history(run):
    days = [NOON + dt.timedelta(n) for n in range(5)]
    fetches = [
        (9 - n, "f", "forest", 1, NOON, vhi, 100.0, days[n])
        for n, vhi in enumerate([10.0, NAN, 10.0, 20.0, 10.0])
    ]
    versions_df = run(timeline.current_revision_history, current_fetches=fetches)
    assert [row[3:] for row in collect_rows(versions_df)] == [
        (1, 10, 2, days[0], days[3]),
        (2, 20, 1, days[3], days[4]),
        (3, 10, 1, days[4], None),
    ]


def test_versions_span_midnight_and_capture_intraday_changes(run):
    vhi_by_hour = {0: 10.0, 6: 20.0, 13: 20.0, 37: 20.0, 38: 30.0, 39: 20.0, 61: 40.0}
    fetch_times = {hour: NOON + dt.timedelta(hours=hour) for hour in vhi_by_hour}
    fetches = [
        (hour, "f", "forest", 1, NOON, vhi, 100.0, fetch_times[hour])
        for hour, vhi in vhi_by_hour.items()
    ]
    versions_df = run(timeline.current_revision_history, current_fetches=fetches)
    assert [row[3:] for row in collect_rows(versions_df)] == [
        (1, 10, 1, fetch_times[0], fetch_times[6]),
        (2, 20, 3, fetch_times[6], fetch_times[38]),
        (3, 30, 1, fetch_times[38], fetch_times[39]),
        (4, 20, 1, fetch_times[39], fetch_times[61]),
        (5, 40, 1, fetch_times[61], None),
    ]


def test_duplicate_files(run):
    contents = {"b": [1, NAN], "a": [NAN, 1], "twice": [1, 1, NAN], "null": [1, None]}
    rows = [
        make_reading("2024-01-01", vhi, file=name)
        for name in contents
        for vhi in contents[name]
    ]
    assert collect_rows(run(quality.duplicate_files, rows)) == [("b", "a", 2, 2)]


def test_stuck_readings(run):
    runs_df = run(
        quality.stuck_readings,
        make_weekly_readings("2024-01-01", [7] * 5 + [8] * 4 + [7] * 6),
    )
    actual = collect_rows(runs_df, "first_date", "n_days", "vhi", "is_ongoing")
    assert actual == [
        (parse_date("2024-01-01"), 5, 7, False),
        (parse_date("2024-03-04"), 6, 7, True),
    ]


@pytest.mark.parametrize(
    "as_of, expected",
    [
        (None, [("forest", 1, 60, "not_delivered"), ("vegetation", 2, 60, "unusable")]),
        (parse_date("2024-01-31"), []),
    ],
)
def test_silent_series_includes_inactive_collection(run, as_of, expected):
    rows = [
        make_reading("2024-01-01", 5),
        make_reading("2024-03-01", 5, collection="vegetation"),
        make_reading("2024-01-01", 5, 2, collection="vegetation"),
        make_reading("2024-03-01", 5, 2, availability=10, collection="vegetation"),
    ]
    stale_df = run(quality.silent_series, rows, {"as_of": as_of})
    assert (
        collect_rows(stale_df, "collection", "region", "silent_days", "cause")
        == expected
    )


def test_republished_passes(run):
    def make_publications(region, obs_time, **vhi_by_file):
        return [
            make_reading(
                obs_time, vhi, region, file=f"{name}.parquet", published=f"2024-02-0{n}"
            )
            for n, (name, vhi) in enumerate(vhi_by_file.items(), start=1)
        ]

    rows = [
        *make_publications(1, "2024-01-01", north=10, south=70),
        *make_publications(2, "2024-01-01", north=10, north_r2=10),
        *make_publications(3, "1970-01-01", north=10, north_r2=70),
        *make_publications(4, "2024-01-01", north=10, north_r2=70),
        *make_publications(5, "2024-01-01", north=10, north_r2=NAN),
        *make_publications(6, "2024-01-01", north=20, south=30, north_r2=40),
    ]
    assert [
        (row[1], *row[3:])
        for row in collect_rows(run(quality.republished_passes, rows))
    ] == [
        (4, 2, 10, 70, 40, True),
        (5, 2, 10, "NaN", "NaN", False),
        (6, 2, 25, 35, 30, False),
    ]


def test_observation_lineage(run):
    def make_row(obs_time="2024-01-01", vhi=5, file="forest.parquet", **fields):
        return make_reading(obs_time, vhi, file=file, **fields)

    row_by_outcome = {
        "unrouted": make_row(collection=None),
        "not_listed": make_row(file="stray.parquet"),
        "not_fetched": make_row(file="forest_failing.parquet"),
        "not_read": make_row(file="forest.PARQUET"),
        "low_availability": make_row(vhi=NAN, availability=40),
        "export_only": make_row(file="v.parquet", collection="vegetation"),
        "no_tile": make_row(region=9),
        "out_of_period": make_row("2025-01-01"),
        "no_value": make_row("2024-01-02", NAN),
        "spoiled": make_row("2024-01-02"),
        "history": make_row("2023-12-31"),
        "report_year": make_row(),
    }
    lineage_df = run(
        quality.observation_lineage,
        2 * list(row_by_outcome.values()),
        catalog_pages=[
            page(
                1,
                make_page_body(
                    "forest.parquet", "forest.PARQUET", "forest_failing.parquet"
                ),
            )
        ],
        stored_files=[("vegetation/v.parquet", 1, NOON)],
        download_errors=[("forest_failing.parquet", NOON, 500)],
    )
    assert collect_rows(lineage_df, "fate", "n_rows", "n_files") == [
        (name, 2, 1) for name in sorted(row_by_outcome)
    ]


def test_crawl_health(run):
    pages = [
        page(1, make_page_body("a", "b", next_href="p2")),
        page(2, make_page_body("c")),
    ]
    pages += [
        page(3, make_page_body("a"), 2),
        page(4, "<html>", 2),
        page(5, None, 2, status=None),
    ]
    health_df = run(catalog.crawl_health, catalog_pages=pages)
    assert [row[4:] for row in collect_rows(health_df)] == [
        (2, 0, 0, 3, True),
        (3, 1, 1, 1, False),
    ]


def test_catalog_asset_index(run):
    assets = {"z": {"type": "image/png", "href": "x/é.png?v=1"}, "a": {}}
    feature = {
        "id": "i",
        "properties": {"datetime": "2024-01-01T00:30:00+01:00"},
        "assets": assets,
    }
    pages = [page(1, json.dumps({"features": [{}, feature]}))]
    assert collect_rows(run(catalog.catalog_asset_index, catalog_pages=pages)) == [
        (
            1,
            2,
            1,
            "i",
            parse_date("2023-12-31"),
            "z",
            "image/png",
            "x/é.png?v=1",
            "é.png?v=1",
        ),
        (1, 2, 2, "i", parse_date("2023-12-31"), "a", None, None, None),
    ]


def test_catalog_changes(run):
    pages = [
        page(1, make_page_body("x/same", "x/gone", "x/moved"), crawl_id=1),
        page(2, make_page_body("x/unfinished", next_href="more"), crawl_id=2),
        page(3, make_page_body("x/same", "y/moved", "x/new"), crawl_id=3),
    ]
    assert [
        row[1:]
        for row in collect_rows(run(catalog.catalog_changes, catalog_pages=pages))
    ] == [
        (3, "gone", 1, "removed", "x/gone", None),
        (3, "moved", 1, "moved", "x/moved", "y/moved"),
        (3, "new", 1, "added", None, "x/new"),
    ]


def test_catalog_target_conflicts(run):
    pages = [
        page(
            1, make_page_body("x/a", "y/a", "y/a", "x/a", "x/_current_", "y/_current_")
        )
    ]
    assert collect_rows(run(catalog.catalog_target_conflicts, catalog_pages=pages)) == [
        (1, "_current_", "x/_current_", "y/_current_", 1),
        (1, "a", "y/a", "x/a", 2),
    ]


def test_mirror_reconcile(run):
    pages = [
        page(1, make_page_body("old"), crawl_id=1),
        page(2, make_page_body("ok", "void", "new"), crawl_id=2),
    ]
    stored_files = [("ok", 5, NOON), ("void", 0, NOON), ("old", 7, NOON)]
    findings_df = run(
        catalog.mirror_reconcile, catalog_pages=pages, stored_files=stored_files
    )
    assert collect_rows(findings_df) == [
        ("new", "missing", None),
        ("old", "orphan", 7),
        ("void", "empty", 0),
    ]


def test_catalog_search_overrides_and_open_ranges(run):
    a, b, c = (f"2024-01-0{n}T00:00:00Z" for n in (1, 2, 3))
    features = [
        {"id": i, "properties": {"datetime": t}}
        for i, t in zip("abcx", (a, b, c, "soon"))
    ]
    cases = [
        (f"../{b}", None, "ab"),
        (f"{b}/..", '{"limit": 1}', "bc"),
        (a, json.dumps({"datetime": c}), "c"),
        (a, '{"datetime": null}', "abcx"),
        (a, '{"datetime": null', "a"),
        (f"{c}/{a}", None, ""),
        ("../..", None, ""),
    ]
    result_df = run(
        catalog.catalog_search,
        catalog_pages=[page(1, json.dumps({"features": features}))],
        catalog_searches=[(n, "catalog", *case[:2]) for n, case in enumerate(cases)],
    )
    assert collect_rows(result_df) == [
        (n, item) for n, case in enumerate(cases) for item in case[2]
    ]
