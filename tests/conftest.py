"""Shared fixtures: a Spark session configured to expose bugs, and the test tables."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from gatehouse.catalog import discover_jobs
from gatehouse.scratch import SHARED_FOLDER_SETTING
from gatehouse.session import build_session
from tests import made_up
from tests.comparing import rows_of


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        # Retry failed tasks, as a cluster would.
        "spark.master": "local[*,2]",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the time zone. This one has a DST transition on 2025-03-09.
        "spark.sql.session.timeZone": "America/St_Johns",
        # Spread small groups across several partitions, as large ones would be on a cluster.
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    session = build_session("tests", settings)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(SHARED_FOLDER_SETTING, None):
        session.conf.set(SHARED_FOLDER_SETTING, str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def samples():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(samples):
    return os.path.join(samples, "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(samples):
    return os.path.join(samples, "sf0.01")


@pytest.fixture(scope="session")
def large_dir(samples):
    return os.path.join(samples, "sf0.1")


@pytest.fixture(scope="session")
def odd_tables():
    return made_up.generate_edge_case_tables(seed=7)


@pytest.fixture(scope="session")
def odd_dir(odd_tables, tmp_path_factory):
    return made_up.write_tables(tmp_path_factory.mktemp("odd"), **odd_tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def job_rows(request, spark):
    """Yield a result lookup for tests parametrized by job ``name`` and data fixture ``tables``.

    A single job on tiny tables leaves most cores idle, so a module's jobs run concurrently.
    """
    catalog = discover_jobs()
    pool = ThreadPoolExecutor(4)
    futures = {}

    def run_job(name: str, data_dir: str) -> list[dict]:
        return rows_of(catalog[name](spark, data_dir))

    for test in request.session.items:
        if test.module is request.module and "job_rows" in test.fixturenames:
            name, tables = (test.callspec.params[key] for key in ("name", "tables"))
            futures[name, tables] = pool.submit(
                run_job, name, request.getfixturevalue(tables)
            )
    yield lambda name, tables: futures[name, tables].result()
    pool.shutdown(cancel_futures=True)
