"""Test estimates and models against brute force, held-out data and injected signals."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from leafline.functions.dates import iso_monday
from leafline.models import forecast
from leafline.models.disturbances import detect_change_points
from leafline.models.imputation import impute_forest_vhi
from leafline.models.least_squares import fit_least_squares
from leafline.models.modes import compute_leading_modes
from leafline.models.outlook import forecast_outlook_bands
from leafline.models.profiles import cluster_profiles, find_similar_regions
from leafline.operators.sketches import merge_summaries, summarise_years
from leafline.operators.timeline import weekly_means
from leafline.plans import history, models, quality
from leafline.plans.common import load_daily, load_tiles, load_weekly
from leafline.plans.equivalent_sql import equivalent_sql
from leafline.sources.scratch import materialize
from tests.support import (
    parse_date,
    make_reading,
    collect_rows,
    run_sql,
    sample_dir,
    make_timeline,
)

SERIES_COLUMNS = ["collection", "region"]
WEEKLY_SCHEMA = "collection string, region bigint, week_start date, vhi double"


@pytest.fixture(scope="module")
def sample():
    return sample_dir("sf0.01")


@pytest.fixture(scope="module", params=["sample", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def load_valid_values(data_dir):
    values = run_sql(data_dir, equivalent_sql("timeline_build")).to_pandas().dropna()
    return values.assign(
        date=pd.to_datetime(values["date"]), region=values["region"].astype(int)
    )


def load_weekly_means(data_dir):
    values = load_valid_values(data_dir)
    values["week_start"] = values["date"] - pd.to_timedelta(
        values["date"].dt.weekday, "D"
    )
    return (
        values.groupby([*SERIES_COLUMNS, "week_start"], as_index=False)["vhi"]
        .mean()
        .round({"vhi": 9})
    )


def to_sorted_pandas(df, *sort_columns):
    pdf = df.toArrow().to_pandas(date_as_object=False, coerce_temporal_nanoseconds=True)
    return pdf.sort_values(list(sort_columns), ignore_index=True)


def assert_rank_error(estimate, values, quantile, tolerance):
    sorted_values = np.sort(values)
    last_index = len(values) - 1
    low = np.floor((quantile - tolerance) * last_index)
    high = np.ceil((quantile + tolerance) * last_index)
    assert sorted_values[int(low)] - 1e-9 <= estimate <= sorted_values[int(high)] + 1e-9


def test_pooled_percentiles_are_within_rank_error_bound(spark, data_dir):
    historical = load_valid_values(data_dir).query("date < '2024-01-01'")
    groups = historical.groupby(
        ["collection", historical["date"].dt.isocalendar().week]
    )["vhi"]
    rows = history.approx_pooled_percentiles(spark, data_dir).collect()
    assert len(rows) == groups.ngroups
    for row in rows:
        values = groups.get_group((row.collection, row.week_of_year))
        assert row.n_values == len(values)
        for percent in (10, 20, 30, 40, 60, 70, 80, 90):
            assert_rank_error(row[f"p{percent}"], values, percent / 100, 0.01)


def test_merged_summaries_match_five_year_window_statistics(spark, data_dir):
    values = load_valid_values(data_dir).eval("year = date.dt.year")
    groups = values.groupby(SERIES_COLUMNS)
    rows = history.yearly_summary_merge(spark, data_dir).collect()
    assert len(rows) == values.groupby([*SERIES_COLUMNS, "year"]).ngroups
    for row in rows:
        group = groups.get_group((row.collection, row.region))
        window_values = group["vhi"][
            group["year"].between(row.last_year - 4, row.last_year)
        ]
        assert row[3:6] == pytest.approx(
            (len(window_values), window_values.min(), window_values.max())
        )
        for percent in (10, 50, 90):
            assert_rank_error(row[f"p{percent}"], window_values, percent / 100, 0.02)


def test_sketches_of_large_series_are_compact_and_accurate(spark):
    timeline_df = spark.range(300_000, numPartitions=6).selectExpr(
        "'forest' collection",
        "1L region",
        "make_date(2020 + id % 3, 1, 1) date",
        "id / 1 vhi",
    )
    summaries_df = summarise_years(timeline_df)
    assert summaries_df.agg(F.max(F.length("sketch"))).first()[0] < 25_000
    row = merge_summaries(summaries_df).where("last_year = 2022").first()
    assert (row.p10, row.p50, row.p90) == pytest.approx(
        (30_000, 150_000, 270_000), abs=6000
    )


def test_approx_coverage_counts_are_within_tolerance(spark, data_dir):
    exact_counts = run_sql(
        data_dir,
        """
        SELECT collection, grain, period_start::DATE, count(*), count(DISTINCT file_name),
               count(DISTINCT region_nr), count(DISTINCT (region_nr, obs_time::DATE))
        FROM (SELECT *, unnest(['month', 'year', 'all']) AS grain,
                     unnest([date_trunc('month', obs_time), date_trunc('year', obs_time), NULL])
                         AS period_start
              FROM observations)
        WHERE collection IN ('forest', 'vegetation') AND availability_percentage > 40
          AND region_nr IS NOT NULL AND obs_time IS NOT NULL
        GROUP BY ALL
        """,
    )
    expected = {row[:3]: row[3:] for row in zip(*exact_counts.to_pydict().values())}
    rows = quality.approx_coverage_counts(spark, data_dir).collect()
    assert len(rows) == len(expected)
    for row in rows:
        assert row.n_rows == expected[row[:3]][0]
        assert row[4:] == pytest.approx(expected[row[:3]][1:], rel=0.05, abs=3)


def test_least_squares_ignores_collinear_and_constant_features(spark):
    df = spark.range(10).selectExpr("1 k", "id a", "2 * id b", "5 c", "3 + 4 * id y")
    fit_df = fit_least_squares(df, ["k"], ["a", "b", "c"], "y")
    assert collect_rows(
        fit_df, "intercept", "slope_a", "slope_b", "slope_c", "rmse"
    ) == [(3, 4, 0, 0, 0)]


def test_seasonal_curve_fit_matches_numpy_least_squares(spark, data_dir):
    expected = {}
    for key, group in (
        load_valid_values(data_dir).query("date < '2024-01-01'").groupby(SERIES_COLUMNS)
    ):
        if group["date"].dt.month.nunique() >= 6:
            angle = 2 * np.pi * group["day_of_year"].to_numpy(float) / 365.25
            design_matrix = np.column_stack(
                [
                    angle * 0 + 1,
                    np.cos(angle),
                    np.sin(angle),
                    np.cos(2 * angle),
                    np.sin(2 * angle),
                ]
            )
            coefficients, (rss,), *_ = np.linalg.lstsq(design_matrix, group["vhi"])
            expected[key] = (len(group), *coefficients, np.sqrt(rss / len(group)))
    rows = models.seasonal_curve_fit(spark, data_dir).collect()
    assert len(rows) == len(expected) > 0
    for row in rows:
        assert row[2:] == pytest.approx(expected[row[:2]], abs=1e-7)


def test_smoothed_curves_match_penalised_least_squares(spark, data_dir):
    weekly, expected = load_weekly_means(data_dir), []
    for _, group in weekly.groupby([*SERIES_COLUMNS, weekly["week_start"].dt.year]):
        if len(group) >= 3:
            vhi = group.set_index("week_start")["vhi"].asfreq("7D")
            identity = np.eye(len(vhi))
            design_matrix = np.vstack(
                [identity[vhi.notna()], np.sqrt(10) * np.diff(identity, 2, axis=0)]
            )
            targets = np.concatenate([vhi.dropna(), np.zeros(len(vhi) - 2)])
            expected.append(
                vhi.reset_index().assign(
                    smooth_vhi=np.linalg.lstsq(design_matrix, targets)[0]
                )
            )
    curves = to_sorted_pandas(
        models.weekly_curve_smoothing(spark, data_dir), *SERIES_COLUMNS, "week_start"
    )
    pd.testing.assert_frame_equal(
        curves.drop(columns=SERIES_COLUMNS),
        pd.concat(expected, ignore_index=True),
        rtol=0,
        atol=1e-6,
    )


def test_modes_match_leading_singular_vectors(spark, data_dir):
    weekly = load_weekly_means(data_dir).query("collection == 'forest'")
    seasonal_groups = weekly.groupby(
        ["region", weekly["week_start"].dt.isocalendar().week]
    )["vhi"]
    anomalies = weekly.assign(vhi=weekly["vhi"] - seasonal_groups.transform("mean"))
    matrix = anomalies.pivot(index="region", columns="week_start", values="vhi").fillna(
        0
    )
    left_vectors, singular_values, _ = np.linalg.svd(matrix, full_matrices=False)

    weekly_df = load_weekly(spark, data_dir)
    modes = to_sorted_pandas(compute_leading_modes(weekly_df), "mode", "region")
    assert list(modes["region"]) == 2 * list(matrix.index)
    for mode_number, mode in modes.groupby("mode"):
        vector = left_vectors[:, mode_number - 1]
        assert np.allclose(
            mode["loading"], vector * np.sign(max(vector, key=abs)), atol=1e-6
        )
        assert np.allclose(
            mode["explained_share"],
            singular_values[mode_number - 1] ** 2 / sum(singular_values**2),
        )


def test_infinite_values_do_not_drop_regions(spark):
    rows = [
        make_reading(iso_monday(year, week), (year * week * (region + 3)) % 97, region)
        for region in range(4)
        for year in (2022, 2023, 2024)
        for week in range(14, 44, 3)
    ]
    clean_df = make_timeline(spark, rows)
    infinite_rows = [
        make_reading("2023-05-31", "inf", 0),
        make_reading("2024-05-31", "-inf", 0),
    ]
    with_inf_df = make_timeline(spark, rows + infinite_rows)
    modes = [
        collect_rows(compute_leading_modes(weekly_means(df)))
        for df in (clean_df, with_inf_df)
    ]
    assert modes[0] == modes[1] and len(modes[1]) == 2 * 4
    assert (
        find_similar_regions(with_inf_df, 2024).where("distance < 1000").count()
        == 4 * 3
    )
    assert cluster_profiles(with_inf_df, 2024).where("distance < 1000").count() == 4


def test_clusters_are_compact_and_numbered_by_lowest_region_id(spark, sample):
    historical = load_valid_values(sample).query(
        "collection == 'forest' and date < '2024-01-01'"
    )
    profiles = (
        historical.pivot_table("vhi", "region", historical["date"].dt.month)
        .loc[:, 4:10]
        .dropna()
    )
    centred_profiles = profiles.sub(profiles.mean(axis=1), axis=0).to_numpy()
    clusters = to_sorted_pandas(models.region_profile_clusters(spark, sample), "region")
    assert list(clusters["region"]) == list(profiles.index)
    assert list(clusters["cluster"].unique()) == [0, 1, 2, 3]
    assert np.allclose(clusters["level"], profiles.mean(axis=1))

    centroids = np.array(
        [centred_profiles[clusters["cluster"] == n].mean(axis=0) for n in range(4)]
    )
    distances = np.linalg.norm(centred_profiles[:, None] - centroids, axis=2)
    assert list(distances.argmin(axis=1)) == list(clusters["cluster"])
    assert np.allclose(distances.min(axis=1), clusters["distance"])
    assert (clusters["distance"] ** 2).sum() <= (
        (centred_profiles - centred_profiles.mean(axis=0)) ** 2
    ).sum() / 2


@pytest.mark.parametrize("peaks", [[0], [0, 0, 9], [*[0] * 60, 0.001, 1, 1000]])
def test_up_to_four_distinct_profiles_get_separate_clusters(spark, peaks):
    rows = [
        make_reading(f"2023-{month:02d}-01", 50 + peak * (month == 7), region)
        for region, peak in enumerate(peaks)
        for month in range(4, 11)
    ]
    clusters_df = cluster_profiles(make_timeline(spark, rows), 2024)
    assert collect_rows(clusters_df, "region", "cluster", "distance") == [
        (region, sorted(set(peaks)).index(peak), 0) for region, peak in enumerate(peaks)
    ]


def with_future_mean(weekly, horizon_days):
    shifted = weekly.assign(
        week_start=weekly["week_start"] - dt.timedelta(horizon_days)
    )
    joined = weekly.merge(
        shifted, "left", [*SERIES_COLUMNS, "week_start"], suffixes=("", "_later")
    )
    return joined.query("week_start.dt.year == 2024")


def test_forecast_outperforms_persistence_baseline(spark, sample):
    forecasts = to_sorted_pandas(
        models.four_week_forecast(spark, sample), *SERIES_COLUMNS, "week_start"
    )
    expected = with_future_mean(load_weekly_means(sample), 28)[["vhi", "vhi_later"]]
    assert np.allclose(forecasts[["vhi", "actual_vhi"]], expected, equal_nan=True)
    assert forecasts["forecast_vhi"].between(0, 100).all()
    mae = (
        forecasts[["forecast_vhi", "vhi"]]
        .sub(forecasts["actual_vhi"], axis=0)
        .abs()
        .mean()
    )
    assert mae["forecast_vhi"] <= 0.9 * mae["vhi"]


def test_onset_risk_meets_auc_and_brier_score_thresholds(spark, sample):
    risks = to_sorted_pandas(
        models.stress_onset_risk(spark, sample), *SERIES_COLUMNS, "week_start"
    )
    next_week_vhi = with_future_mean(load_weekly_means(sample), 7).query("vhi >= 40")[
        "vhi_later"
    ]
    assert list(risks["became_stressed"]) == [
        None if np.isnan(v) else v < 40 for v in next_week_vhi
    ]
    assert risks["risk"].between(0, 1).all()

    labelled = risks.dropna()
    onset = labelled["became_stressed"].to_numpy(bool)
    risk = labelled["risk"].to_numpy()
    assert (risk[onset, None] > risk[~onset]).mean() >= 0.75
    assert ((risk - onset) ** 2).mean() < onset.var()


@pytest.mark.parametrize(
    "predict, outcome",
    [
        (lambda weekly_df: forecast.forecast_weeks(weekly_df, 2024), "actual_vhi"),
        (
            lambda weekly_df: forecast.predict_stress_onset(weekly_df, 2024),
            "became_stressed",
        ),
    ],
    ids=["forecast", "risk"],
)
def test_predictions_do_not_leak_future_weeks_or_train_on_target_year(
    spark, sample, predict, outcome
):
    weekly_df = load_weekly(spark, sample)
    subset_filter = (
        "week_start < '2024-01-01' or (week_start <= '2024-03-04' and region % 2 = 0)"
    )
    full_predictions, subset_predictions = (
        to_sorted_pandas(
            predict(df).where(subset_filter).drop(outcome),
            *SERIES_COLUMNS,
            "week_start",
        )
        for df in (weekly_df, weekly_df.where(subset_filter))
    )
    assert len(full_predictions) > 50
    pd.testing.assert_frame_equal(
        full_predictions, subset_predictions, rtol=0, atol=1e-6
    )


def test_predictions_fall_back_to_defaults_without_history(spark):
    rows = [
        ("forest", 1, parse_date("2024-01-01"), 255.0),
        ("forest", 1, parse_date("2024-01-08"), 45.0),
    ]
    weekly_df = spark.createDataFrame(rows, WEEKLY_SCHEMA)
    assert collect_rows(forecast.forecast_weeks(weekly_df, 2024), "forecast_vhi") == [
        (45,),
        (100,),
    ]
    assert collect_rows(forecast.predict_stress_onset(weekly_df, 2024), "risk") == [
        (0.5,),
        (0.5,),
    ]


def test_outlook_bands_are_nested_and_match_nominal_coverage_on_held_out_seasons(
    spark, sample
):
    outlooks = [
        to_sorted_pandas(
            models.season_outlook_bands(spark, sample, year),
            *SERIES_COLUMNS,
            "week_of_year",
            "band",
        )
        for year in (2022, 2023, 2024)
    ]
    bands = pd.concat(outlooks)
    assert set(bands["week_of_year"]) == set(range(25, 31))
    assert (np.diff(bands["band_low"].to_numpy().reshape(-1, 4)) >= 0).all()
    assert (np.diff(bands["band_high"].to_numpy().reshape(-1, 4)) <= 0).all()
    labelled = bands.dropna()
    is_covered = labelled["actual_vhi"].between(
        labelled["band_low"], labelled["band_high"]
    )
    coverage = is_covered.groupby(labelled["band"]).mean()
    assert list(coverage) == pytest.approx([0.8, 0.6, 0.4, 0.2], abs=0.08)


@pytest.mark.parametrize("year", [2022, 2023])
def test_outlook_bands_match_nominal_coverage_per_year_and_lead_time(spark, year):
    outlook_df = models.season_outlook_bands(spark, sample_dir("sf0.1"), year)
    labelled = to_sorted_pandas(outlook_df, *SERIES_COLUMNS).dropna()
    is_covered = labelled["actual_vhi"].between(
        labelled["band_low"], labelled["band_high"]
    )
    coverage_by_lead = (
        is_covered.groupby([labelled["week_of_year"], labelled["band"]])
        .mean()
        .unstack()
    )
    assert list(coverage_by_lead.mean()) == pytest.approx(
        [0.8, 0.6, 0.4, 0.2], abs=0.06
    )
    assert list(coverage_by_lead["10-90"]) == pytest.approx([0.8] * 6, abs=0.12)


def test_outlook_bands_widen_after_six_week_data_gap(spark, sample):
    weekly_df = load_weekly(spark, sample).where("collection = 'forest'")
    region = (
        weekly_df.where("week_start = '2024-06-10'").agg(F.min("region")).first()[0]
    )
    with_gap_df = weekly_df.where(f"region != {region} or week_start < '2024-05-06'")
    baseline_widths, widths_with_gap = (
        to_sorted_pandas(
            forecast_outlook_bands(df, 2024, 24).where(f"region = {region}"),
            "week_of_year",
            "band",
        ).eval("band_high - band_low")
        for df in (weekly_df, with_gap_df)
    )
    assert len(widths_with_gap.dropna()) == len(baseline_widths) == 6 * 4
    assert (widths_with_gap[:8] > baseline_widths[:8]).all()


def test_detects_most_injected_drops_with_few_false_positives_on_inverted_series(
    spark, sample
):
    weekly_df = materialize(load_weekly(spark, sample))
    tiles_df = load_tiles(spark, sample)
    week_counts_df = weekly_df.where("collection = 'forest'").groupBy("region").count()
    regions = [
        region for region, n_weeks in collect_rows(week_counts_df) if n_weeks > 300
    ]
    n_detected = 0
    for fold in range(8):
        start = parse_date("2019-03-04") + dt.timedelta(weeks=25 * fold)
        is_affected = F.col("region").isin(regions[fold::8])
        shifted_vhi = F.col("vhi") - F.when(
            is_affected & (F.col("week_start") >= start), 20
        ).otherwise(0)
        change_points_df = detect_change_points(
            weekly_df.withColumn("vhi", shifted_vhi), tiles_df
        ).where(is_affected)
        n_detected += change_points_df.where(
            F.abs(F.datediff("break_week", F.lit(start))) <= 56
        ).count()
    assert n_detected >= 0.8 * len(regions) > 15
    false_positives_df = detect_change_points(
        weekly_df.withColumn("vhi", 100 - F.col("vhi")), tiles_df
    )
    assert false_positives_df.count() <= 0.1 * len(regions)


def test_forest_imputation_outperforms_vegetation_baseline_without_target_leakage(
    spark, sample
):
    estimates = to_sorted_pandas(
        models.forest_gap_imputation(spark, sample), "region", "date"
    )
    daily = (
        load_valid_values(sample)
        .pivot_table("vhi", ["region", "date"], "collection")
        .reset_index()
    )
    paired_day_counts = (
        daily.dropna().query("date < '2024-01-01'")["region"].value_counts()
    )
    expected = daily[daily["region"].map(paired_day_counts) >= 30].dropna(
        subset="vegetation"
    )
    expected = expected.query("date.dt.year == 2024")[["vegetation", "forest"]]
    assert np.allclose(
        estimates[["vegetation_vhi", "forest_vhi"]], expected, equal_nan=True
    )
    assert estimates["estimated_vhi"].between(0, 100).all()
    mae = (
        estimates.filter(like="_vhi").sub(estimates["forest_vhi"], axis=0).abs().mean()
    )
    assert mae["estimated_vhi"] <= 0.9 * mae["vegetation_vhi"]

    masked_df = load_daily(spark, sample).where(
        "collection = 'vegetation' or date < '2024-01-01'"
    )
    masked_estimates = to_sorted_pandas(
        impute_forest_vhi(masked_df, 2024), "region", "date"
    )
    assert np.allclose(masked_estimates["estimated_vhi"], estimates["estimated_vhi"])


def test_only_local_persistent_drops_are_detected_as_disturbances(spark):
    rng = np.random.default_rng(8)
    weeks = np.arange(364)
    week_starts = [
        parse_date("2017-01-02") + dt.timedelta(weeks=int(week)) for week in weeks
    ]
    shared_signal = (
        60
        + 12 * np.sin(weeks / 52.18 * 2 * np.pi)
        - 25 * ((weeks >= 80) & (weeks < 150))
    )
    local_signals = {
        7: -20 * (weeks >= 200),
        99: -25 * (weeks >= 120) * np.exp((120 - weeks) / 100),
        12: -22 * (weeks >= 345),
        3: -0.08 * weeks,
        15: -40 * ((weeks >= 230) & (weeks < 242)),
    }
    weekly_rows = [
        ("forest", region, week_start, float(vhi))
        for region in [*range(25), 99]
        for week_start, vhi in zip(
            week_starts,
            shared_signal + local_signals.get(region, 0) + rng.normal(0, 4, 364),
        )
    ]
    tile_rows = [
        (region, f"R{region}", region // 5, region % 5) for region in range(25)
    ]
    change_points_df = detect_change_points(
        spark.createDataFrame(weekly_rows, WEEKLY_SCHEMA),
        spark.createDataFrame(
            tile_rows, "region long, label string, tile_row long, tile_col long"
        ),
    )
    actual = collect_rows(change_points_df, "region", "label", "status", "break_week")
    assert [row[:3] for row in actual] == [
        (7, "R7", "confirmed"),
        (12, "R12", "provisional"),
        (99, "", "confirmed"),
    ]
    assert [week_starts.index(row[3]) for row in actual] == pytest.approx(
        [200, 345, 120], abs=2
    )
