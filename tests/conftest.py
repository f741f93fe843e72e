import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from flagfall.session import session_builder

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession in a time zone with DST, to expose any dependence on the session time zone."""
    session = (
        session_builder("flagfall tests")
        .master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_tables() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="module")
def ahead(request):
    """Run the jobs for all selected cases of a parametrized test concurrently in a thread pool.

    A single job on small tables leaves most cores idle. ``ahead(run_case)`` submits every case and returns a function
    that takes the same keyword arguments as ``run_case`` and blocks until that case's result is ready.
    """
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(3)

    def submit_cases(run_case):
        futures = {
            frozenset(case.items()): pool.submit(run_case, **case) for case in cases
        }
        return lambda **case: futures[frozenset(case.items())].result()

    yield submit_cases
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")
