"""Tests for in-place table updates and for jobs that must be lossless and idempotent."""

import pytest
from pyspark.sql import functions as F
from leafline.functions.dates import before_year, in_year
from leafline.jobs import intake
from leafline.jobs.history import StoredBaseline, backfill_season_comparison
from leafline.operators.quality import parse_text_fields
from leafline.plans.common import load_observations, load_tiles, load_timeline
from leafline.sources import batched_tables
from leafline.sources.batched_tables import InputChangedError, KeyedTable
from leafline.sources.filesystem import exists
from leafline.sources.inputs import read_input
from leafline.sources.pruning import build_date_filter
from leafline.sources.scratch import frees_its_steps, materialize
from leafline.sources.tables import replace_table
from tests.support import assert_same_frame, collect_rows

SCHEMA = "k int, v string"


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), SCHEMA, key=["k"])


def make_df(spark, *rows):
    return spark.createDataFrame(list(rows), SCHEMA)


def test_upsert_replaces_and_deletes_all_rows_for_key(spark, table):
    assert collect_rows(table.read()) == []
    table.upsert(make_df(spark, (None, "a"), (1, "b"), (1, "c"), (2, "d"), (3, "e")), 0)
    table.upsert(
        make_df(spark, (None, "f"), (1, "g")),
        1,
        deleted=make_df(spark, (1, ""), (2, "")),
    )
    assert collect_rows(table.read()) == [(None, "f"), (1, "g"), (3, "e")]
    assert table.read(before=1).count() == 5

    table.compact()
    assert all("/full/" in file for file in table.read().inputFiles())
    table.upsert(make_df(spark, (2, "h")), 2)
    assert collect_rows(table.read()) == [(None, "f"), (1, "g"), (2, "h"), (3, "e")]


def test_uncommitted_batch_is_invisible_and_committed_batch_is_immutable(spark, table):
    table.upsert(make_df(spark, (1, "a")), 0)
    no_success_marker = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    make_df(spark, (1, "half"), (9, "half")).write.options(**no_success_marker).parquet(
        f"{table.path}/changes/batch=5"
    )
    assert collect_rows(table.read()) == [(1, "a")]

    table.upsert(make_df(spark, (1, "b")), 5)
    table.upsert(make_df(spark, (1, "a")), 0)
    assert collect_rows(table.read()) == [(1, "b")]
    with pytest.raises(ValueError, match="higher number"):
        table.upsert(make_df(spark, (1, "c")), 3)


def test_date_filter_keeps_requested_dates_and_prunes_largest_gaps(spark):
    def make_dates_df(epoch_days):
        days_df = spark.createDataFrame([(n,) for n in epoch_days], "n int")
        return days_df.withColumn("date", F.date_from_unix_date("n"))

    requested = [None, -9000, *range(0, 200, 2), 5000, 5001]
    matched = make_dates_df([None, *range(-9001, 5003)]).filter(
        build_date_filter(make_dates_df(requested))
    )
    matched = {n for (n,) in collect_rows(matched, "n")}
    assert set(requested) <= matched <= {*requested, *range(200)}
    assert (
        make_dates_df(requested).filter(build_date_filter(make_dates_df([]))).isEmpty()
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_cleanup_deletes_intermediate_files_and_preserves_result(spark):
    input_df = materialize(spark.range(3))
    intermediate_dfs = []

    @frees_its_steps
    def duplicate_rows(df):
        intermediate_dfs.append(materialize(df.union(df)))
        return intermediate_dfs[0]

    assert duplicate_rows(input_df).count() == 2 * input_df.count()
    assert not any(exists(spark, file) for file in intermediate_dfs[0].inputFiles())


def test_compaction_limits_scanned_dirs_without_rewriting_base_snapshot(
    spark, table, monkeypatch
):
    monkeypatch.setattr(batched_tables, "MAX_OPEN_FOLDERS", 4)
    table.store(
        spark.range(100, 50_000).selectExpr("int(id) k", "md5(string(id)) v"), 0
    )
    expected = {}
    for batch_id in range(1, 8):
        deletes_df = make_df(spark, ((batch_id + 1) % 3, ""), (100 + batch_id, ""))
        table.upsert(
            make_df(spark, (batch_id % 3, str(batch_id))), batch_id, deleted=deletes_df
        )
        table.tidy()
        expected.pop((batch_id + 1) % 3, None)
        expected[batch_id % 3] = str(batch_id)
        scanned_dirs = {file.rpartition("/")[0] for file in table.read().inputFiles()}
        assert len(scanned_dirs) < 4 and any(
            path.endswith("full/batch=0") for path in scanned_dirs
        )
    assert collect_rows(table.read().filter("k < 100")) == sorted(expected.items())
    assert collect_rows(table.read().filter("k between 100 and 108"), "k") == [
        (100,),
        (108,),
    ]


def test_committed_batch_rejects_changed_input(spark, table):
    table.upsert(make_df(spark, (1, "a")), 0)
    for rows in ([(1, "b")], [(1, "a"), (1, "a")], []):
        with pytest.raises(InputChangedError):
            table.upsert(make_df(spark, *rows), 0)


def test_failed_write_preserves_existing_table(spark, tmp_path):
    path = str(tmp_path / "table")
    replace_table(spark.range(3), path)
    with pytest.raises(Exception, match="lost power"):
        replace_table(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('lost power')) id"),
            path,
        )
    assert spark.read.parquet(path).count() == 3
    assert replace_table(spark.range(5), path).count() == 5


def test_baseline_rollover_matches_full_rebuild(spark, odd_dir, tmp_path):
    timeline_df = load_timeline(spark, odd_dir)
    incremental, rebuilt = (
        StoredBaseline(spark, f"{tmp_path}/{name}") for name in ("rolled", "fresh")
    )
    with pytest.raises(ValueError, match="No baseline"):
        incremental.roll_over(timeline_df, 2022)
    incremental.create(timeline_df, 2022)
    for year in (2024, 2025, 2025):
        incremental.roll_over(timeline_df, year)
    rebuilt.create(timeline_df, 2025)
    assert incremental.report_year() == 2025
    assert_same_frame(incremental.table.read(), rebuilt.table.read())


def test_single_year_backfill_rewrites_one_partition_without_later_data(
    spark, odd_dir, tmp_path
):
    timeline_df = load_timeline(spark, odd_dir)
    path = str(tmp_path / "seasons")
    full_df = backfill_season_comparison(timeline_df, path)
    rows = collect_rows(full_df)
    files = set(full_df.inputFiles())

    rerun_df = backfill_season_comparison(
        timeline_df.filter(before_year(2024)), path, only_year=2023
    )
    assert collect_rows(rerun_df) == rows
    assert {file.split("/")[-2] for file in files ^ set(rerun_df.inputFiles())} == {
        "year=2023"
    }

    without_2023_df = backfill_season_comparison(
        timeline_df.filter(~in_year(2023)), path, only_year=2023
    )
    assert collect_rows(without_2023_df) == [row for row in rows if row[2] != 2023]


def test_union_of_clean_and_quarantined_rows_equals_input(spark, odd_dir, tmp_path):
    observations_df = load_observations(spark, odd_dir)
    intake.validate_observations(
        observations_df, load_tiles(spark, odd_dir), str(tmp_path)
    )
    clean_df, quarantine_df = (
        spark.read.parquet(f"{tmp_path}/validated/verdict={verdict}")
        for verdict in ("clean", "quarantine")
    )
    assert (
        clean_df.count() == clean_df.distinct().filter("size(failed_rules) = 0").count()
    )
    assert quarantine_df.filter("size(failed_rules) = 0").isEmpty()
    assert_same_frame(
        clean_df.union(quarantine_df).drop("failed_rules"), observations_df
    )


def test_archive_matches_input_after_rerun(spark, odd_dir, tmp_path):
    observations_df = load_observations(spark, odd_dir)
    for _ in range(2):
        intake.compact_observations(observations_df.repartition(6), str(tmp_path))
    archive_df = spark.read.parquet(f"{tmp_path}/archive")
    assert_same_frame(archive_df.drop("folder", "year"), observations_df)
    partition_dirs = [file.rpartition("/")[0] for file in archive_df.inputFiles()]
    assert len(partition_dirs) == len(set(partition_dirs))


def test_malformed_text_rows_are_quarantined_unchanged(spark, odd_dir, tmp_path):
    raw_df = read_input(spark, odd_dir, "text_observations")
    intake.ingest_text_observations(raw_df, str(tmp_path))
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine")
    valid_df = (
        parse_text_fields(raw_df).filter("size(unreadable_fields) = 0").drop("typed")
    )
    assert_same_frame(quarantine_df.union(valid_df).drop("unreadable_fields"), raw_df)

    invalid_vhi_df = quarantine_df.filter(
        "array_contains(unreadable_fields, 'vhi_mean')"
    ).select("vhi_mean")
    assert collect_rows(invalid_vhi_df.distinct()) == [
        ("1d",),
        ("4,5",),
        ("50%",),
        ("Infinity",),
        ("nan",),
    ]


def test_every_layout_line_is_written_to_exactly_one_table(spark, odd_dir, tmp_path):
    lines_df = read_input(spark, odd_dir, "layout_lines")
    key_cols = ["layout_file", "line_no"]
    layout_df = intake.ingest_layout(lines_df, str(tmp_path))
    other_df = spark.read.parquet(f"{tmp_path}/other_lines")
    assert collect_rows(
        layout_df.select(key_cols).union(other_df.select(key_cols))
    ) == collect_rows(lines_df, *key_cols)
