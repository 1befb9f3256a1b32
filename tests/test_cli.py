"""End-to-end tests for the CLI commands, from published files to chart tables."""

import json
import sys

import pyarrow.parquet as pq

from leafline.cli import main
from leafline.plans.common import load_observations
from leafline.plans.equivalent_sql import equivalent_sql
from leafline.plans.registry import get_named_queries
from tests.support import assert_same_table, run_sql

# Stub downloader that treats each href as a local path.
DOWNLOADER_SCRIPT = """
import pathlib, shutil, sys
import pyarrow.parquet as pq

for download in pq.read_table(sys.argv[1]).to_pylist():
    target = pathlib.Path(sys.argv[2], download["target_path"])
    target.parent.mkdir(exist_ok=True)
    shutil.copy(download["href"], target)
"""


def assert_output_matches_sql(spark, path, data_dir, query_name):
    assert_same_table(
        spark.read.parquet(path).toArrow(),
        run_sql(data_dir, equivalent_sql(query_name)),
    )


def run_report(timeline_path, data_dir, output_dir):
    tiles_path = f"{data_dir}/region_tiles.parquet"
    main(
        [
            "report",
            "--timeline",
            timeline_path,
            "--tiles",
            tiles_path,
            "--year",
            "2024",
            "--output",
            output_dir,
        ]
    )


def test_list_describes_every_query(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(get_named_queries())


def test_follow_then_report_matches_sql(spark, odd_dir, tmp_path):
    landing_dir = f"{tmp_path}/landing"
    output_dir = f"{tmp_path}/live"
    load_observations(spark, odd_dir).repartition(3).write.parquet(landing_dir)
    main(
        [
            "follow",
            "timeline",
            "--landing",
            landing_dir,
            "--max-files",
            "2",
            "--output",
            output_dir,
        ]
    )
    run_report(f"{output_dir}/timeline", odd_dir, f"{tmp_path}/report")
    assert_output_matches_sql(
        spark, f"{tmp_path}/report/classified_chart", odd_dir, "classified_chart"
    )


def test_query_writes_its_result(spark, odd_dir, tmp_path):
    main(["query", "stress_spells", "--data", odd_dir, "--output", str(tmp_path)])
    assert_output_matches_sql(spark, f"{tmp_path}/result", odd_dir, "stress_spells")
