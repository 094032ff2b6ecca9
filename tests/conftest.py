import os
from contextlib import contextmanager

import pytest

from ledgerfold.plans.groups import MAX_GROUP_ROWS
from ledgerfold.session import build_session
from tests.odd_ledger import write_edge_case_ledger

pytest.register_assert_rewrite("tests.support", "tests.laws")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.ledgerfold.stateBuckets": "4",
        # Use a zone far from UTC to expose date or hour logic that depends on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.ui.showConsoleProgress": "false",
        "spark.python.unix.domain.socket.enabled": "true",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms2g -Xmn600m -XX:MetaspaceSize=512m",
    }
    session = build_session("local[8]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_ledger():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_ledger():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_ledger(tmp_path_factory):
    return write_edge_case_ledger(tmp_path_factory.mktemp("odd-ledger"))


@pytest.fixture(scope="session")
def empty_ledger(tmp_path_factory):
    return write_edge_case_ledger(tmp_path_factory.mktemp("empty-ledger"), empty=True)


@pytest.fixture(params=["sample_ledger", "odd_ledger"])
def ledger(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def configured(spark):
    """Return a context manager that temporarily overrides Spark session settings."""

    @contextmanager
    def override_conf(settings):
        original_settings = {name: spark.conf.get(name, None) for name in settings}
        for name, value in settings.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in original_settings.items():
                spark.conf.unset(name) if value is None else spark.conf.set(name, value)

    return override_conf


@pytest.fixture
def group_limit(configured):
    """Return a context manager that makes small books exceed the per-task row limit and span multiple partitions."""
    return lambda limit: configured(
        {
            MAX_GROUP_ROWS: limit,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
