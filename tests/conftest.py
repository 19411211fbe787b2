from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from caseload.session import build_session
from tests.awkward import make_edge_case_tables
from tests.golden.files import FILES
from tests.support import LARGE_DATA_CONFIG, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.buffer.pageSize": "1m",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def override_conf(overrides: dict) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_huge(settings) -> None:
    settings(
        {**LARGE_DATA_CONFIG, "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def paths(tmp_path_factory) -> dict[str, str]:
    """Write one small delimited file per dataset and return the paths by dataset name."""
    raw_dir = tmp_path_factory.mktemp("raw")
    for name, text in FILES.items():
        (raw_dir / name).write_text(text)
    return {name: str(raw_dir / name) for name in FILES}
