import os
from pathlib import Path

import pytest

from macrolake.registry import available_queries
from macrolake.session import build_session
from macrolake.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.support import as_text, collect_sorted_tuples, write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "macrolake-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "8g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with daylight saving time to expose session time zone dependencies.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


class DataDirs(dict):
    """Mapping of dataset names to directories that resolves the realistic dataset lazily."""

    def __missing__(self, name: str) -> str:
        if "TEST_DATA_DIR" not in os.environ:
            pytest.skip("TEST_DATA_DIR is not set")
        return str(Path(os.environ["TEST_DATA_DIR"]) / {"realistic": "sf0.01"}[name])


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory) -> dict[str, str]:
    """Return the realistic, edge-case and empty dataset directories, each with all tables."""
    return DataDirs(
        awkward=write_tables(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
        ),
        empty=write_tables(tmp_path_factory.mktemp("empty"), {}),
    )


@pytest.fixture(params=["realistic", "awkward", "empty"])
def data_dir(request, data_dirs) -> str:
    return data_dirs[request.param]


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def example(spark, tmp_path):
    """Provide a function that writes input tables and returns a query assertion helper.

    Expected rows use the `as_text` format and are separated by ";".
    """

    def assert_query_result(
        name: str, expected: str, *columns: str, **query_kwargs
    ) -> None:
        result = available_queries()[name](spark, str(tmp_path), **query_kwargs)
        rows = sorted(map(as_text, collect_sorted_tuples(result, *columns)))
        assert rows == sorted(row.strip() for row in expected.split(";")), name

    def write_inputs(tables):
        write_tables(tmp_path, tables)
        return assert_query_result

    return write_inputs
