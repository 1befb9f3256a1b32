"""Tests for the physical plan properties that the jobs need in order to scale."""

import re
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from leafline import session
from leafline.operators import percentiles
from leafline.operators.charts import build_classified_table
from leafline.operators.joins import join_files, null_safe_join
from leafline.plans import catalog, charts, drought, history, quality, streams, timeline
from leafline.plans.common import load_observations
from leafline.session import TASK_BYTES, limit_task_size
from leafline.sources import batched_tables
from leafline.sources.batched_tables import KeyedTable
from leafline.sources.inputs import read_input
from leafline.streaming.files import FetchQueue
from leafline.streaming.job import StreamJob
from leafline.streaming.monitors import MissingCounterpartMonitor
from leafline.streaming.replay import replay
from leafline.streaming.timelines import LiveTimeline
from tests.support import make_input_df, make_reading, collect_rows


@contextmanager
def executed_nodes(spark):
    """Collect the description and recorded metric names of each executed plan node."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    nodes = []
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_next_execution_id():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return 0 if executions.isEmpty() else executions.last().executionId() + 1

    first_execution_id = get_next_execution_id()
    yield nodes
    for execution_id in range(first_execution_id, get_next_execution_id()):
        recorded_ids = (
            status_store.executionMetrics(execution_id).keys().mkString(" ").split()
        )
        for node in as_java(status_store.planGraph(execution_id).allNodes()):
            metrics = as_java(node.metrics())
            names = {
                metric.name()
                for metric in metrics
                if str(metric.accumulatorId()) in recorded_ids
            }
            nodes.append((node.desc(), names))


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        catalog.catalog_changes,
        catalog.catalog_search,
        charts.class_counts_complete,
        charts.daily_chart,
        drought.class_transitions,
        drought.neighbour_contrast,
        history.forest_vegetation_lag,
        history.weekly_anomalies,
        quality.coverage_gaps,
        timeline.region_status_as_of,
    ],
)
def test_plan_has_no_cross_join_broadcast_udf_or_single_partition(
    spark, odd_dir, many_partitions, plan_of, query
):
    plan = plan_of(query(spark, odd_dir))
    assert not re.search("Cartesian|Broadcast|Python|Pandas|SinglePartition", plan)


def test_chart_filters_are_pushed_down_to_observations_scan(spark, odd_dir, plan_of):
    plan = plan_of(charts.weekly_chart(spark, odd_dir))
    scans = [line for line in plan.splitlines() if "observations.parquet" in line]
    assert scans
    for scan in scans:
        assert (
            "EqualNullSafe(collection,forest)" in scan and "LessThan(obs_time," in scan
        )
        assert "file_name" not in scan and "published_at" not in scan


def test_key_lookup_pushes_down_range_filters_on_clustered_table(
    spark, tmp_path, plan_of
):
    table = KeyedTable(
        spark, str(tmp_path), "name string", ["name"], cluster_by=["name"]
    )
    names_df = spark.createDataFrame(
        [(name,) for name in (None, "a", "it's", "m", "é")], table.schema
    )
    table.store(names_df, 0)
    result_df = table.read(
        among=names_df.where("name is null or name > 'h' and name != 'm'")
    )
    assert re.search(
        r"PushedFilters: \[[^]]*GreaterThanOrEqual\(name,it's\)", plan_of(result_df)
    )
    assert {row.name for row in result_df.collect()} == {None, "it's", "é"}


@pytest.mark.parametrize(
    "query",
    [
        charts.daily_chart,
        charts.weekly_chart,
        charts.season_chart,
        history.weekly_vs_history,
        history.percentile_bands,
        history.daily_band_breaches,
        history.baseline_rollover,
        history.band_cross_validation,
        quality.observation_validation,
        timeline.timeline_build,
        timeline.timeline_current_upsert,
    ],
)
def test_observations_are_scanned_once(spark, odd_dir, configure, query):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    with executed_nodes(spark) as nodes:
        query(spark, odd_dir).collect()
    scan_metrics = [
        metrics for desc, metrics in nodes if "/observations.parquet" in desc
    ]
    assert sum("number of output rows" in metrics for metrics in scan_metrics) == 1


def test_page_body_is_parsed_once(spark, odd_dir, plan_of):
    links_df = catalog.catalog_next_links(spark, odd_dir).where(
        "is_readable and n_features > 0"
    )
    assert plan_of(links_df).count("from_json") == 1


def test_worst_regions_limit_is_applied_before_shuffle(spark, odd_dir, plan_of):
    plan = plan_of(drought.worst_regions_weekly(spark, odd_dir))
    assert re.search(r"WindowGroupLimit .*10, Partial", plan)


def test_join_with_group_aggregates_splits_skewed_partition(spark, configure, plan_of):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) k", "id"
    )
    agg_df = df.groupBy("k").agg(F.min("id").alias("first"))
    totals_df = (
        null_safe_join(df, agg_df, ["k"]).groupBy("k").agg(F.sum(F.expr("id - first")))
    )
    assert len(totals_df.collect()) == 1000
    assert "skew=true" in plan_of(totals_df)


def test_stuck_readings_avoids_aggregating_all_runs(spark, odd_dir, plan_of):
    assert not re.search(
        "Aggregate.*first_date", plan_of(quality.stuck_readings(spark, odd_dir))
    )


def test_cross_validation_does_not_shuffle_rows_replicated_per_fold(spark, odd_dir):
    with executed_nodes(spark) as nodes:
        assert history.band_cross_validation(spark, odd_dir).collect()
    shuffles = [desc for desc, metrics in nodes if "shuffle records written" in metrics]
    assert shuffles and not any("left_out" in desc for desc in shuffles)


def test_leave_one_fold_out_handles_small_and_large_groups(spark, monkeypatch):
    monkeypatch.setattr(percentiles, "MAX_VALUES_IN_TASK", 3)
    rows = [
        (key, *pair) for key in (1, 2) for pair in ((1, 10.0), (1, 20.0), (2, 40.0))
    ]
    df = spark.createDataFrame(
        [*rows, (2, 3, 0.0), (3, 1, 5.0)], "k int, f int, x double"
    )
    result_df = percentiles.leave_one_fold_out_percentiles(
        df, ["k"], "f", "x", [50], ["k"]
    )
    assert collect_rows(result_df) == [
        (1, 1, 15, 1, 40),
        (1, 2, 40, 2, 15),
        (2, 1, 15, 2, 20),
        (2, 2, 40, 3, 10),
        (2, 3, 0, 3, 20),
        (3, 1, 5, 0, None),
    ]


def test_join_files_avoids_sort_and_broadcast(spark, plan_of):
    rows = [("forest", "a"), ("forest", "a"), (None, "b"), ("forest", "b")]
    observations_df = spark.createDataFrame(rows, "collection string, file_name string")
    files_df = spark.createDataFrame(
        [("forest/a",), ("b",), (None,)], "file_path string"
    )
    joined_df = join_files(observations_df, files_df, "left_semi")
    assert not re.search("Sort|Broadcast", plan_of(joined_df))
    assert collect_rows(joined_df) == [(None, "b"), ("forest", "a"), ("forest", "a")]


def test_limit_task_size_respects_overrides_and_restores_session_config(
    spark, configure
):
    overridden_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    unset_key = "spark.sql.files.maxPartitionBytes"
    configure({overridden_key: "1m"})
    with pytest.raises(RuntimeError), limit_task_size(spark):
        assert (spark.conf.get(overridden_key), spark.conf.get(unset_key)) == (
            "1m",
            str(TASK_BYTES),
        )
        raise RuntimeError("stopped")
    assert (spark.conf.get(overridden_key), spark.conf.get(unset_key, None)) == (
        "1m",
        None,
    )


def get_path_join_types(nodes):
    """Return the join strategies used to join observations on file path."""
    return {
        desc.split()[0]
        for desc, _ in nodes
        if re.search("Join .*concat_ws.*file_path#", desc)
    }


def test_lineage_uses_shuffled_hash_join_on_file_path(spark, odd_dir):
    with executed_nodes(spark) as nodes:
        quality.observation_lineage(spark, odd_dir)
    assert get_path_join_types(nodes) == {"ShuffledHashJoin"}


def find_sort_nodes(nodes):
    return [desc for desc, _ in nodes if desc.startswith("Sort ")]


@pytest.mark.parametrize(
    "query",
    [
        streams.stream_availability_windows,
        streams.stream_missing_counterparts,
        streams.stream_timeline,
    ],
)
def test_landing_files_are_written_without_sort(
    spark, odd_dir, tmp_path, monkeypatch, query
):
    monkeypatch.setattr(StreamJob, "catch_up", lambda *_: None)
    with executed_nodes(spark) as nodes:
        query(spark, odd_dir, str(tmp_path))
    assert nodes and not find_sort_nodes(nodes)
    landing_df = spark.read.parquet(f"{tmp_path}/landing", recursiveFileLookup=True)
    assert landing_df.count() == load_observations(spark, odd_dir).count()


def test_validated_rows_are_written_without_sort(spark, odd_dir):
    with executed_nodes(spark) as nodes:
        quality.observation_validation(spark, odd_dir)
    assert nodes and not any("verdict" in desc for desc in find_sort_nodes(nodes))


def test_refresh_uses_shuffled_hash_join_on_file_path(spark, odd_dir):
    with executed_nodes(spark) as nodes:
        timeline.refresh_run(spark, odd_dir)
    assert get_path_join_types(nodes) == {"ShuffledHashJoin"}


def test_fetch_queue_does_not_read_parsed_pages_from_cache(spark, odd_dir, tmp_path):
    job = FetchQueue(spark, str(tmp_path), read_input(spark, odd_dir, "stored_files"))
    with executed_nodes(spark) as nodes:
        job.enqueue(read_input(spark, odd_dir, "catalog_pages"), 0)
    assert not job.result().isEmpty()
    assert not any("InMemoryTableScan" in desc for desc, _ in nodes)


@pytest.mark.parametrize(
    ("make_job", "n_rows"), [(LiveTimeline, 12), (MissingCounterpartMonitor, 2)]
)
def test_large_result_is_repartitioned_without_sort(
    spark, tmp_path, monkeypatch, many_partitions, plan_of, make_job, n_rows
):
    arrivals = [
        ("forest", "2024-01-02", (None, 1, 2, 3)),
        ("vegetation", "2024-01-03", (1,)),
        ("vegetation", "2024-01-04", (2,)),
        ("forest", "2024-01-03", (None,)),
        ("forest", "2024-01-04", (None, 3)),
    ]
    readings = [
        make_reading(obs_time, vhi, region, collection=collection, published=published)
        for vhi, (collection, published, regions) in enumerate(arrivals)
        for region in regions
        for obs_time in (None, "2024-01-01")
    ]
    job = make_job(spark, str(tmp_path))
    expected = collect_rows(replay(job, make_input_df(spark, "observations", readings)))
    assert len(expected) == n_rows

    partition_bytes = job.tables()[-1].size() // 20
    monkeypatch.setattr(
        session, "PARQUET_BYTES_PER_PARTITION", partition_bytes, raising=False
    )
    assert "REPARTITION" not in plan_of(job.result())
    monkeypatch.setattr(batched_tables, "TASK_BYTES", partition_bytes, raising=False)
    plan = plan_of(job.result())
    assert "Sort" not in plan and plan.count("Exchange") == 2
    assert job.result().rdd.getNumPartitions() >= 20
    assert collect_rows(job.result()) == expected


def test_join_with_earlier_arrivals_avoids_local_shuffle_read(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
        }
    )
    readings = [
        make_reading(
            "2024-01-01", 1, collection=collection, published=f"2024-01-0{day}"
        )
        for day, collection in ((2, "forest"), (3, "forest"), (4, "vegetation"))
    ]
    job = MissingCounterpartMonitor(spark, str(tmp_path))
    with executed_nodes(spark) as nodes:
        findings_df = replay(job, make_input_df(spark, "observations", readings))
    assert collect_rows(findings_df, "status") == [("vegetation_late",)]
    assert any(desc.startswith("BroadcastHashJoin") for desc, _ in nodes)
    assert not any(desc.startswith("AQEShuffleRead local") for desc, _ in nodes)
