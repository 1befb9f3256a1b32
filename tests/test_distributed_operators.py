"""Test operators that partition large groups against brute force, using tiny block sizes."""

import datetime as dt
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from leafline.operators import percentiles
from leafline.operators.components import connected_components
from leafline.operators.nearest import find_nearest_neighbours
from leafline.operators.ordering import with_positions
from leafline.operators.spatial import fill_weekly_maps, label_patches
from leafline.operators.spreading import explode_range
from leafline.plans.equivalent_sql import equivalent_sql
from leafline.plans.history import season_chart_backfill, weekly_vs_history
from tests.support import NAN, assert_same_table, parse_date, collect_rows, run_sql

pytestmark = pytest.mark.usefixtures("many_partitions")

WEEKLY_SCHEMA = "collection string, region bigint, week_start date, vhi double"
TILES_SCHEMA = "region bigint, label string, tile_row bigint, tile_col bigint"
MONDAY = parse_date("2024-01-01")


def test_positions_accumulate_across_blocks(spark):
    rows = [(None if n % 5 else "small", n, n % 3) for n in range(400)]
    df = spark.createDataFrame(rows, "k string, n int, w int")
    expected = [
        (
            n,
            sum(w for other_key, m, w in rows if other_key == key and m < n),
            sum(w for other_key, _, w in rows if other_key == key),
        )
        for key, n, _ in rows
    ]
    positions_df = with_positions(df, ["k"], ["n"], weight="w")
    assert collect_rows(positions_df, "n", "rows_before", "group_rows") == expected


@pytest.mark.parametrize(
    "in_task", [None, 1000, 100], ids=["ranked", "sorted", "mixed"]
)
def test_percentiles_match_numpy(spark, monkeypatch, in_task):
    monkeypatch.setattr(percentiles, "MAX_VALUES_IN_TASK", in_task)
    rng = random.Random(2)
    percents = [0, 10, 33, 50, 95, 100]
    groups = {
        1: [7.0],
        2: [1.0, 2.0],
        3: [rng.randrange(-20, 40) / 4 for _ in range(500)],
    }
    rows = [(k, v) for k in (1, 2, 3, 4) for v in [*groups.get(k, []), None, NAN]]
    df = spark.createDataFrame(rows, "k int, v double")
    expected = [
        (k, len(v), *np.percentile(v, percents).round(6)) for k, v in groups.items()
    ]
    result_df = percentiles.exact_percentiles(
        df, ["k"], "v", percents, ["k"] if in_task else []
    )
    assert collect_rows(result_df) == [*expected, (4, 0, *[None] * len(percents))]


@pytest.mark.parametrize("query", [weekly_vs_history, season_chart_backfill])
def test_baselines_match_sql_when_groups_exceed_task_limit(
    spark, odd_dir, monkeypatch, query
):
    monkeypatch.setattr(percentiles, "MAX_VALUES_IN_TASK", 5)
    expected = run_sql(odd_dir, equivalent_sql(query.__name__))
    assert_same_table(query(spark, odd_dir).toArrow(), expected)


def test_explode_range_distributes_long_range_across_partitions(spark):
    ranges_df = spark.createDataFrame(
        [(1, 1000), (5, 5), (9, 8)], "low long, high long"
    )
    exploded_df = explode_range(
        ranges_df, F.col("low"), F.col("high"), "n", chunk_rows=30
    )
    assert collect_rows(exploded_df, "low", "n") == [
        *((1, n) for n in range(1, 1001)),
        (5, 5),
    ]
    assert exploded_df.select(F.spark_partition_id()).distinct().count() > 3


def reference_components(nodes, get_neighbours):
    component_by_node = {}
    for start in sorted(nodes):
        stack = [start]
        while stack:
            node = stack.pop()
            if node in nodes and node not in component_by_node:
                component_by_node[node] = start
                stack.extend(get_neighbours(node))
    return component_by_node


def test_connected_components_handle_long_path_star_and_cycles(spark):
    path = random.Random(4).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((500, n) for n in range(300, 380)),
        (900, 900),
        (7, path[0]),
    ]
    adjacency = defaultdict(list)
    for a, b in edges:
        adjacency[a].append(b)
        adjacency[b].append(a)
    expected = reference_components(set(adjacency), adjacency.get)
    components_df = connected_components(spark.createDataFrame(edges, "a int, b int"))
    assert collect_rows(components_df) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def make_random_map(rng, size, share):
    positions = [
        (r, c) for r in range(1, size) for c in range(1, size) if rng.random() < share
    ]
    return dict(zip(rng.sample(range(1000), len(positions)), positions))


def edge_neighbours(positions):
    region_by_position = {position: region for region, position in positions.items()}
    offsets = ((-1, 0), (1, 0), (0, -1), (0, 1))
    return {
        region: [
            region_by_position[r + dr, c + dc]
            for dr, dc in offsets
            if (r + dr, c + dc) in region_by_position
        ]
        for region, (r, c) in positions.items()
    }


def make_weekly_and_tiles_dfs(spark, means, positions):
    weekly_rows = [
        ("forest", region, week, vhi) for (week, region), vhi in means.items()
    ]
    tile_rows = [(region, "", *position) for region, position in positions.items()]
    return spark.createDataFrame(weekly_rows, WEEKLY_SCHEMA), spark.createDataFrame(
        tile_rows, TILES_SCHEMA
    )


@pytest.mark.parametrize("through_time, stressed_share", [(False, 0.7), (True, 0.35)])
def test_patches_are_merged_across_blocks(spark, through_time, stressed_share):
    rng = random.Random(5)
    positions = make_random_map(rng, size=14, share=0.9)
    weeks = [MONDAY + dt.timedelta(weeks=n) for n in range(-3, 4)]
    means = {
        (week, region): 39.0 if rng.random() < stressed_share else 40.0
        for week in weeks
        for region in positions
    }
    adjacency = edge_neighbours(positions)

    def get_neighbours(cell):
        week, region = cell
        temporal_neighbours = [
            (week + dt.timedelta(days), region) for days in (-7, 7) if through_time
        ]
        return [
            (week, neighbour) for neighbour in adjacency[region]
        ] + temporal_neighbours

    expected = reference_components(
        {cell for cell in means if means[cell] < 40}, get_neighbours
    )
    weekly_df, tiles_df = make_weekly_and_tiles_dfs(spark, means, positions)
    patches_df = label_patches(
        weekly_df, tiles_df, through_time, block_tiles=4, block_weeks=3
    )
    actual = collect_rows(
        patches_df, "week_start", "region", "patch.first_week", "patch.first_region"
    )
    assert actual == sorted((*cell, *patch_id) for cell, patch_id in expected.items())


def test_map_fill_propagates_values_across_blocks_and_passes(spark):
    rng = random.Random(6)
    positions = make_random_map(rng, size=13, share=0.75)
    seed_values = {
        region: rng.uniform(0, 100) for region in rng.sample(sorted(positions), 3)
    }
    adjacency, filled = edge_neighbours(positions), {
        region: (vhi, 0) for region, vhi in seed_values.items()
    }
    for fill_round in range(1, len(positions)):
        unfilled = positions.keys() - filled
        neighbour_values = {
            r: [filled[n][0] for n in adjacency[r] if n in filled] for r in unfilled
        }
        filled |= {
            r: (np.mean(values), fill_round)
            for r, values in neighbour_values.items()
            if values
        }
    assert max(fill_round for _, fill_round in filled.values()) > 6 and len(
        filled
    ) < len(positions)

    means = {(MONDAY, region): vhi for region, vhi in seed_values.items()}
    maps_df = fill_weekly_maps(
        *make_weekly_and_tiles_dfs(spark, means, positions),
        2024,
        block_tiles=7,
        margin=3
    )
    assert maps_df.count() == 2 * 53 * len(positions)
    assert collect_rows(maps_df.dropna(), "region", "vhi", "fill_round") == sorted(
        (region, round(vhi, 6), fill_round)
        for region, (vhi, fill_round) in filled.items()
    )


@pytest.mark.parametrize("n_points", [1, 4, 900])
def test_nearest_neighbours_are_exact_with_duplicates_ties_and_outliers(
    spark, n_points
):
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(n_points, 4))
    vectors[::3] = 0.5
    vectors[1::6] = rng.integers(0, 3, size=vectors[1::6].shape)
    vectors[-1] = 1e4
    expected = []
    for point_id, vector in enumerate(vectors):
        distances = np.sqrt(((vectors - vector) ** 2).sum(axis=1))
        neighbour_ids = [
            i for i in np.argsort(distances, kind="stable") if i != point_id
        ]
        expected += [
            (point_id, rank, i, round(distances[i], 6))
            for rank, i in enumerate(neighbour_ids[:5], 1)
        ]

    rows = list(enumerate(vectors.tolist()))
    points_df = spark.createDataFrame(rows, "id long, vector array<double>")
    assert (
        collect_rows(find_nearest_neighbours(points_df, 5, cell_points=12)) == expected
    )
