"""Tests for rerunning stateful queries into one output directory with the same or changed input."""

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

import pytest

from leafline.plans.registry import get_named_queries
from leafline.sources.batched_tables import InputChangedError
from tests.catalogs import NOON, make_page_body
from tests.support import make_reading, collect_rows, write_inputs

QUERIES = get_named_queries()
STREAM_QUERIES = [name for name in QUERIES if name.startswith("stream_")]
UPSERT_QUERIES = [
    "timeline_incremental_merge",
    "timeline_current_upsert",
    "baseline_rollover",
]
NIGHTS_BY_SCENARIO = {
    "first": [1, 2],
    "same": [1, 2],
    "grown": [1, 2, 3],
    "shrunk": [3],
    "late": [0, 1, 2, 3],
}


def make_archive_tables(*nights):
    """Build synthetic input tables with rows for the given nightly loads."""
    tables = {"observations": [], "current_fetches": [], "catalog_pages": []}
    for night in nights:
        load_time, obs_date = NOON + dt.timedelta(night), dt.date(
            2024, 6, 3
        ) + dt.timedelta(weeks=night)
        tables["observations"] += 2 * [
            make_reading(time, 10 + night / 3, published=str(load_time))
            for time in (obs_date, load_time)
        ]
        tables["current_fetches"].append(
            (night, "f", "forest", 1, NOON, 1.0 * night, 90.0, load_time)
        )
        tables["catalog_pages"].append(
            (night, night, "c", "u", load_time, 200, make_page_body(f"f{night}"))
        )
    return tables


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    """Yield a future per query holding its rows or "refused" for each scenario, run in order.

    The extra "fresh" entry holds the result of a from-scratch run on the "grown" input.
    """
    input_dirs = {
        scenario: write_inputs(
            tmp_path_factory.mktemp(scenario), **make_archive_tables(*nights)
        )
        for scenario, nights in NIGHTS_BY_SCENARIO.items()
    }
    output_root = tmp_path_factory.mktemp("output")

    def try_run_query(name, input_dir, output_dir):
        try:
            return collect_rows(QUERIES[name](spark, input_dir, output_dir))
        except InputChangedError:
            return "refused"

    def run_scenarios(name):
        results = {
            scenario: try_run_query(name, path, f"{output_root}/{name}")
            for scenario, path in input_dirs.items()
        }
        return results | {"fresh": try_run_query(name, input_dirs["grown"], None)}

    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_scenarios, name)
            for name in STREAM_QUERIES + UPSERT_QUERIES
        }


@pytest.mark.parametrize("name", STREAM_QUERIES + UPSERT_QUERIES)
def test_rerun_with_same_input_is_idempotent(outcomes, name):
    outcome = outcomes[name].result()
    assert outcome["first"] == outcome["same"] not in ([], "refused")


@pytest.mark.parametrize("name", STREAM_QUERIES)
def test_stream_accepts_appended_input_and_rejects_truncated_input(outcomes, name):
    outcome = outcomes[name].result()
    assert outcome["grown"] == outcome["fresh"] != outcome["first"]
    assert outcome["shrunk"] == "refused"


def test_only_order_dependent_streams_reject_late_rows(outcomes):
    rejecting_queries = {
        name for name in STREAM_QUERIES if outcomes[name].result()["late"] == "refused"
    }
    assert rejecting_queries == {
        "stream_fetch_queue",
        "stream_stress_alerts",
        "stream_availability_windows",
    }


@pytest.mark.parametrize("name", UPSERT_QUERIES)
def test_upsert_rerun_rejects_changed_input(outcomes, name):
    assert outcomes[name].result()["grown"] == "refused"
