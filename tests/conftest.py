import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from picturemill.plans.registry import QUERIES
from picturemill.session import build_session
from tests.support.awkward import make_edge_case_tables
from tests.support.tables import collect_rows, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "3",
        "spark.default.parallelism": "2",
        # A time zone with DST exposes any dependence on local time; implicit cross joins raise an error.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.crossJoin.enabled": "false",
    }
    session = build_session("tests", "local[4,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to a realistic sample dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    """Return the path to a dataset ten times the sample size, large enough to exercise search pruning."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return the path to a small edge-case dataset with many ties, collisions, nulls and corrupt records."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def query_results(spark, request):
    """Yield ``(columns, rows)`` futures keyed by the ``data`` and ``name`` parameters of the module's selected tests.

    Queries run concurrently because a single query on a small dataset leaves most cores idle.
    """

    def run_query(name, data_dir):
        result = QUERIES[name](spark, data_dir)
        return result.columns, collect_rows(result)

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["data"], case["name"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["data"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)
