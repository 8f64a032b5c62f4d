import os
from concurrent.futures import Future, ThreadPoolExecutor
from inspect import signature
from pathlib import Path

import pytest

from tests import awkward
from tests.rows import write_data_folder
from tramline.session import build_local_session
from tramline.sources.dataset import TABLES

_OUTCOME_KEY = pytest.StashKey[Future]()


def pytest_pyfunc_call(pyfuncitem):
    """Run the selected cases of a ``concurrent`` test in parallel, since one small Spark job leaves most cores idle."""
    if not pyfuncitem.get_closest_marker("concurrent"):
        return None
    if _OUTCOME_KEY not in pyfuncitem.stash:
        test_func = pyfuncitem.function
        shared_kwargs = {
            name: pyfuncitem.funcargs[name] for name in signature(test_func).parameters
        }
        with ThreadPoolExecutor(6) as pool:
            for item in pyfuncitem.session.items:
                if item.function is test_func:
                    item.stash[_OUTCOME_KEY] = pool.submit(
                        test_func, **(shared_kwargs | item.callspec.params)
                    )
    pyfuncitem.stash[_OUTCOME_KEY].result()
    return True


@pytest.fixture(scope="session")
def spark():
    settings = {
        # Results must not depend on the session time zone, so run the tests in UTC+05:45.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        # On small data the JVM's optimizing compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_local_session(settings=settings)
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


@pytest.fixture
def set_conf(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def override_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds sf0.01")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_data_folder(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLES, ())
    )


@pytest.fixture(scope="session")
def data_dirs(sample_dir, awkward_dir, empty_dir) -> dict[str, str]:
    return {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}
