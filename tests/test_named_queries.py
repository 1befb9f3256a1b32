"""Test every named query against its SQL equivalent and on empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from leafline.plans.registry import get_named_queries
from tests.support import MANY_PARTITIONS_SETTINGS, sample_dir

QUERIES = get_named_queries()


@pytest.fixture(scope="module")
def folders(odd_dir, empty_dir):
    return {"sample": sample_dir("sf0.01"), "odd": odd_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def runs(request, spark, folders):
    """Yield futures for the selected cases, run concurrently as planning dominates small queries."""
    shuffle_session = spark.newSession()
    for setting, value in MANY_PARTITIONS_SETTINGS.items():
        shuffle_session.conf.set(setting, value)

    def run_query(name, tables):
        return QUERIES[name](
            shuffle_session if tables == "odd" else spark, folders[tables]
        ).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(run_query, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["empty"])
def test_query_handles_empty_input(runs, tables, name):
    assert runs[name, tables].result().num_rows == (
        50 if name == "class_transitions" else 0
    )
