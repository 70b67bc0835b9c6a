import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from swipewatch.operators.hot_keys import SEGMENT_ROWS_SETTING
from tests.support import made_up
from tests.support.data import Tables
from tests.support.inbox import Inbox


def pytest_addoption(parser):
    parser.addoption(
        "--sample",
        default="sf0.01",
        help="the folder below TEST_DATA_DIR that serves as sample",
    )


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with daylight saving and a half-hour offset, since no result may depend on the session zone.
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def setting(spark):
    """Yield a function that sets Spark config options for the duration of one test."""
    config_keys = []

    def set_config(key, value):
        config_keys.append(key)
        spark.conf.set(key, value)

    yield set_config
    for key in config_keys:
        spark.conf.unset(key)


@pytest.fixture
def tiny_segments(setting):
    """Make every key with more than a few rows a hot key."""
    setting(SEGMENT_ROWS_SETTING, 5)


@pytest.fixture(scope="session")
def sample(request):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Tables(
        Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("sample")
    )


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory):
    return Tables.write(tmp_path_factory.mktemp("odd"), **made_up.tables())


@pytest.fixture
def skewed(odd, tiny_segments):
    """Return the edge-case tables, with their frequent keys treated as hot keys."""
    return odd


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    return Tables.write(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "skewed", "empty"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def messages(spark, tmp_path):
    return Inbox(spark, tmp_path / "inbox", "raw_messages")


@pytest.fixture
def payments(spark, tmp_path):
    return Inbox(spark, tmp_path / "inbox", "card_payments")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")
