from __future__ import annotations

import os

import pytest

from liftwatch.session import create_local_session
from liftwatch.settings import IntSetting
from tests.building import collect_rows
from tests.odd_fleet import write_edge_case_fleet
from tests.plain_fleet import write_simple_fleet

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark():
    """Create a session whose time zone has a DST gap on 30 March 2025, which must not affect wall-clock timestamps."""
    settings = {
        "spark.sql.session.timeZone": "Europe/Berlin",
        "spark.log.level": "OFF",
        "spark.driver.memory": "6g",
        "spark.sql.maxMetadataStringLength": "1000",
        # Test jobs are too short to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = create_local_session(4, **settings)
    # The tests write thousands of tiny files, and checksum files would double the count.
    session._jvm.org.apache.hadoop.fs.FileSystem.getLocal(
        session._jsc.hadoopConfiguration()
    ).setWriteChecksum(False)
    return session


@pytest.fixture
def configure(spark):
    """Override a size threshold for one test, so that small inputs exercise the code path for large ones."""
    overridden_keys = []

    def override_setting(setting: IntSetting, value: int) -> None:
        overridden_keys.append(setting.key)
        spark.conf.set(setting.key, value)

    yield override_setting
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on the given tables and the simple fleet data, and collect the given columns (all by default)."""

    def run_job(job, *columns, **tables):
        return collect_rows(
            job(spark, write_simple_fleet(tmp_path, **tables)), *columns
        )

    return run_job


@pytest.fixture(scope="session")
def small_fleet() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_fleet() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_fleet(tmp_path_factory) -> str:
    return write_edge_case_fleet(tmp_path_factory.mktemp("odd_fleet"))
