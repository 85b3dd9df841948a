import os

import pytest

from rosterwire.session import build_session
from tests import samples

# The tests run many short queries on small data, so keep the heap small and enlarge the cache for generated code.
_JVM_OPTIONS = "-XX:+UseParallelGC -Xmn400m -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": _JVM_OPTIONS,
        "spark.buffer.pageSize": "1m",
        "spark.sql.shuffle.partitions": "4",
        # Use a large UTC offset with daylight saving to verify that results do not depend on the time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def given_dir():
    """Return a function that maps a scale factor to its directory of pregenerated tables."""
    return lambda scale: os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def dirty_dir(tmp_path_factory):
    return samples.write_tables(
        tmp_path_factory.mktemp("dirty"), **samples.generate_dirty_tables(seed=7)
    )


@pytest.fixture(params=["sf0.01", "dirty"])
def data_dir(request, given_dir, dirty_dir):
    """Parametrize a test over the pregenerated tables and a small dataset made up mostly of edge cases."""
    return dirty_dir if request.param == "dirty" else given_dir(request.param)


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def configure(spark):
    """Yield a function that overrides SQL settings for the duration of a test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)
