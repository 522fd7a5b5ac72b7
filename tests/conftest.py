import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from swapshelf import build_session
from tests.crowded import generate_crowded_tables
from tests.support import write_export


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms2g -XX:MetaspaceSize=512m",
        # A zone with daylight saving time exposes timestamps converted via the session time zone.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def exports(tmp_path_factory) -> dict[str, str]:
    """Return the directory of each shared test export, keyed by name."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    data_dir = Path(os.environ["TEST_DATA_DIR"])
    return {
        "small": str(data_dir / "sf0.001"),
        "medium": str(data_dir / "sf0.01"),
        "large": str(data_dir / "sf0.1"),
        "crowded": write_export(
            tmp_path_factory.mktemp("crowded"), **generate_crowded_tables(seed=1)
        ),
        "empty": write_export(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def run_case(request, spark, exports):
    """Run the module's `check_case` concurrently for all selected cases.

    Yields a function that waits for the result of a given case.

    Query planning dominates on small data, so concurrency makes the suite several times faster.
    Each case uses its own session to isolate temporary views.
    """
    cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module and "run_case" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    check = request.module.check_case
    futures = {
        case: pool.submit(check, spark.newSession(), exports, *case) for case in cases
    }
    yield lambda case: futures[case].result()
    pool.shutdown(cancel_futures=True)
