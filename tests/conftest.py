import os

import pytest

from ledgerflow.session import build_session
from ledgerflow.sources.books import open_books
from tests import shop
from tests.awkward import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "ledgerflow tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with daylight saving time to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


def sample_data_path(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_tables():
    return sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    return sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_tables():
    return sample_data_path("sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=7)
    )


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark configuration, and restore the original values after the test."""
    original_conf = {}

    def set_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def shop_books(spark, tmp_path):
    """Return a factory that opens books on the shop's master data, adding or overriding the given tables."""

    def make_books(**tables):
        source = write_tables(
            tmp_path / "source", {**shop.make_master_tables(), **tables}
        )
        return open_books(spark, source, str(tmp_path / "books"))

    return make_books
