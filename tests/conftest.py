import inspect
import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from gridloom.session import build_session
from tests import awkward
from tests.support import write_folder

_OUTCOME = pytest.StashKey[Future]()


@pytest.fixture
def side_by_side(request, tmp_path_factory) -> None:
    """Run all of a module's tests that use this fixture concurrently, since each uses only one core on tiny data.

    Each test gets its own `tmp_path`. All other fixtures are shared, and tests must not modify the Spark session.
    """
    with ThreadPoolExecutor(4) as pool:
        for test in request.session.items:
            if (
                test.module is request.module
                and "side_by_side" in test.fixturenames
                and _OUTCOME not in test.stash
            ):
                kwargs = {
                    name: request.getfixturevalue(name)
                    for name in inspect.signature(test.function).parameters
                }
                if "tmp_path" in kwargs:
                    kwargs["tmp_path"] = tmp_path_factory.mktemp("own")
                test.stash[_OUTCOME] = pool.submit(test.function, **kwargs)


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    """Report the stored result of a test already run by `side_by_side` instead of running it again."""
    if _OUTCOME not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[_OUTCOME].result()
    return True


@pytest.fixture(scope="session", autouse=True)
def spark():
    """Create a Spark session in a time zone that observes DST, to expose any time zone dependence."""
    settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.session.timeZone": "Europe/Copenhagen",
        "spark.sql.ui.retainedExecutions": "3000",
        "spark.driver.memory": "4g",
        # For thousands of tiny queries, the optimizing JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseSerialGC",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables() -> dict[str, list[dict]]:
    return awkward.generate_tables(seed=2)


@pytest.fixture(scope="session")
def awkward_dir(spark, awkward_tables, tmp_path_factory) -> str:
    return write_folder(tmp_path_factory.mktemp("awkward"), **awkward_tables)
