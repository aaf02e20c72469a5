import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from citeloom.queries.index import QUERIES
from tests.support.awkward import generate_edge_case_tables
from tests.support.builders import write_tables
from tests.support.sessions import create_local_session, create_no_broadcast_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    return create_local_session(tmp_path_factory.mktemp("shared"))


@pytest.fixture(scope="session")
def spread_spark(spark) -> SparkSession:
    return create_no_broadcast_session(spark)


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def table_folders(data_root, tmp_path_factory) -> dict[str, Path]:
    edge_case_folder = write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )
    empty_folder = write_tables(tmp_path_factory.mktemp("empty"), {})
    return {
        "sample": data_root / "sf0.01",
        "awkward": edge_case_folder,
        "sliced": edge_case_folder,
        "empty": empty_folder,
    }


@pytest.fixture(scope="session", autouse=True)
def query_results(request, spark):
    """Run the selected `test_queries` cases in background threads, since each mostly waits on small Spark jobs."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == "test_query"
    ]
    folders = request.getfixturevalue("table_folders") if cases else {}

    def run_query(tables, name):
        session = (
            create_no_broadcast_session(spark)
            if tables == "sliced"
            else spark.newSession()
        )
        result = QUERIES[name](session, str(folders[tables]))
        return result.columns, result.collect()

    pool = ThreadPoolExecutor(4)
    yield {
        (case["tables"], case["name"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


def pytest_collection_modifyitems(items):
    """Order the query tests last so that other tests run while the query results are being computed."""
    items.sort(key=lambda item: item.originalname == "test_query")
