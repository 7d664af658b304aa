"""Shared fixtures for the Spark session and test export directories."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.support.awkward import add_edge_case_rows
from tests.support.rows import read_exports, write_exports
from tillhouse.session import build_session, get_local_settings

MAX_CONCURRENT_JOBS = 4


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "8g",
        # Limit heap usage: by default Spark retains the plans of the last 1,000 queries.
        "spark.sql.ui.retainedExecutions": "50",
        # The JVM's optimising JIT compiler is not worth its overhead for thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
        # A half-hour offset and daylight saving time expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session(get_local_settings(8) | settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, data_root) -> str:
    """Return a directory of the smallest exports, extended with rows covering every job's edge cases."""
    tables = add_edge_case_rows(read_exports(data_root / "sf0.001"))
    return write_exports(tmp_path_factory.mktemp("awkward"), **tables)


@pytest.fixture(scope="session")
def awkward_tables(awkward_dir) -> dict[str, list[dict]]:
    return read_exports(Path(awkward_dir))


@pytest.fixture(scope="module")
def exports_dir(awkward_dir) -> str:
    """Return the input directory for ``job_rows``. Test modules may override this fixture."""
    return awkward_dir


@pytest.fixture(scope="module")
def job_rows(request, spark, exports_dir):
    """Yield a function that returns a job's output rows.

    A single job on small tables leaves most cores idle, so every job in the ``job`` parameter of
    the module's selected tests is submitted up front to run concurrently.
    """
    tests = [item for item in request.session.items if item.module is request.module]
    jobs = dict.fromkeys(
        test.callspec.params["job"] for test in tests if "job" in test.fixturenames
    )
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    futures = {
        job: pool.submit(lambda job=job: job(spark, exports_dir).toArrow())
        for job in jobs
    }
    yield lambda job: futures[job].result().to_pylist()
    pool.shutdown(cancel_futures=True)
