import os
from collections.abc import Callable, Iterator
from functools import cache

import pytest
from pyspark.sql import SparkSession

from tests.support import awkward
from tests.support.brute_force import InMemoryDataset
from tests.support.builders import write_dataset
from touchline import settings
from touchline.sources.store import Store

# Test inputs are too small to benefit from the optimising JIT compiler.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


def pytest_addoption(parser):
    parser.addoption(
        "--folders",
        default="sf0.01,awkward",
        help="Data to compare queries on: folders in TEST_DATA_DIR, or the built ones 'awkward' and 'empty'.",
    )


def pytest_generate_tests(metafunc):
    if "folder" in metafunc.fixturenames:
        metafunc.parametrize(
            "folder", metafunc.config.getoption("folders").split(","), indirect=True
        )


@pytest.fixture(scope="session")
def shared_dir(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("shared"))


@pytest.fixture(scope="session")
def spark(shared_dir) -> SparkSession:
    session = settings.build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.buffer.pageSize": "1m",
            "spark.default.parallelism": "4",
            "spark.sql.ui.explainMode": "simple",
            "spark.checkpoint.dir": shared_dir,
            "spark.sql.warehouse.dir": f"{shared_dir}/warehouse",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def store(spark, tmp_path) -> Store:
    """Return a store at a temporary path that does not exist yet."""
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides Spark config values, and restore the originals after the test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def open_folder(tmp_path_factory) -> Callable[[str], InMemoryDataset]:
    @cache
    def load_dataset(name: str) -> InMemoryDataset:
        if name in ("awkward", "empty"):
            tables = awkward.tables() if name == "awkward" else {}
            return InMemoryDataset(
                write_dataset(tmp_path_factory.mktemp(name), **tables)
            )
        return InMemoryDataset(os.path.join(os.environ["TEST_DATA_DIR"], name))

    return load_dataset


@pytest.fixture
def folder(request, open_folder, configure) -> InMemoryDataset:
    """Return each dataset in ``--folders``. Low limits make the ``awkward`` dataset count as large and skewed."""
    if request.param == "awkward":
        configure(settings.MAX_GROUP_ROWS_CONF, 7)
        configure(settings.KEY_FILTER_WORDS_CONF, 1)
    return open_folder(request.param)
