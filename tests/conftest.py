"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import cloudpickle

import tests
from filedrop import STORE, Trees
from filedrop.scratch import new_working_tree
from filedrop.session import build_session, create_literal_df
from tests.awkward_tables import write_edge_case_tables

# Plans on small tables mostly wait on Spark's scheduler, so several can run concurrently.
CONCURRENT_PLANS = 4

# Executors cannot import the tests package, so pickle the test doubles it defines by value.
cloudpickle.register_pickle_by_value(tests)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            # Retry a failed task once, since tasks are also retried on a cluster.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Results must not depend on the session time zone. This one has a DST gap on 2025-03-09.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dirs(spark, tmp_path_factory) -> dict[str, str]:
    return {
        "sample": os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"),
        "awkward": write_edge_case_tables(tmp_path_factory.mktemp("awkward")),
    }


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, data_dirs) -> str:
    return data_dirs[request.param]


@pytest.fixture(scope="module")
def plan_runs(request, spark, data_dirs):
    """Submit the plan of every selected test in the module, each in its own Spark session."""

    def run_plan(test):
        plan = test.get_closest_marker("plan").kwargs["run"]
        return plan(
            spark.newSession(), data_dirs[test.callspec.params["data_dir"]]
        ).toArrow()

    plan_tests = [
        test
        for test in request.session.items
        if test.module is request.module and test.get_closest_marker("plan")
    ]
    pool = ThreadPoolExecutor(CONCURRENT_PLANS)
    yield {test.nodeid: pool.submit(run_plan, test) for test in plan_tests}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, plan_runs, data_dir):
    """Return the result of running the plan from the test's ``plan`` marker on ``data_dir``."""
    return plan_runs[request.node.nodeid].result()


@pytest.fixture
def table(spark):
    """Return a factory that creates a DataFrame from a DDL schema string and rows."""
    return lambda ddl, *rows: create_literal_df(spark, rows, ddl)


@pytest.fixture
def trees(spark) -> Trees:
    """Return empty working trees for the store, the landing area and endpoints 1 and 2."""
    root = new_working_tree(spark, "test")
    return Trees({name: root.subtree(name) for name in (STORE, "landing", "1", "2")})
