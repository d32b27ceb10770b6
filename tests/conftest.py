"""Shared test fixtures."""

import os
from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import pytest

from axleyard.session import build_session
from axleyard.sinks.warehouse import Warehouse
from tests.awkward_tables import write_edge_case_tables
from tests.helpers import read_rows, settings, write_tables

# Disable automatic broadcast joins and partition coalescing to exercise large-data code paths.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(
    scope="module", params=["sample", "awkward", "awkward_as_if_large", "empty"]
)
def folder(request, spark, data_root, awkward_folder, tmp_path_factory):
    """Yield the input directory for each scenario that every plan must handle."""
    if request.param == "sample":
        yield f"{data_root}/sf0.01"
    elif request.param == "empty":
        yield write_tables(tmp_path_factory.mktemp("empty"))
    else:
        with settings(
            spark, LARGE_DATA_CONF if request.param == "awkward_as_if_large" else {}
        ):
            yield awkward_folder


@pytest.fixture(scope="module")
def run(request, spark, folder):
    """Run the module's ``PLANS`` concurrently and yield a getter for a plan's rows and columns."""

    def execute(plan):
        result_df = plan(spark, folder)
        rows = result_df.collect()
        assert rows or not read_rows(
            folder, "vehicles"
        ), "this input doesn't exercise the plan"
        return SimpleNamespace(columns=result_df.columns, rows=rows)

    with ThreadPoolExecutor(6) as pool:
        futures = {plan: pool.submit(execute, plan) for plan in request.module.PLANS}
        yield lambda plan: futures[plan].result()
        pool.shutdown(cancel_futures=True)
