import os
from pathlib import Path

import pytest

from tests.hostile import write_adversarial_warehouse
from tests.tables import make_arrow_table, write_warehouse
from tillstock.schemas import to_ddl
from tillstock.session import session_builder
from tillstock.sources.warehouse import Warehouse

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("tillstock tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        # Disable the C2 JIT compiler: it isn't worth the overhead for thousands of tiny jobs.
        .config("spark.driver.extraJavaOptions", "-XX:TieredStopAtLevel=1")
        .config("spark.driver.defaultJavaOptions", "-XX:ReservedCodeCacheSize=512m")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.ui.showConsoleProgress", "false")
        # Shuffles are counted by stage, and a long session would evict skipped stages immediately.
        .config("spark.ui.retainedStages", "1000000")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(settings):
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from row dicts and a column-to-type mapping."""
    return lambda rows, columns: spark.createDataFrame(
        make_arrow_table(rows, columns), to_ddl(columns)
    )


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the ``sf0.001``, ``sf0.01`` and ``sf0.1`` warehouses."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "This test needs the sample warehouses; name their folder in TEST_DATA_DIR."
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory):
    return write_adversarial_warehouse(tmp_path_factory.mktemp("hostile"))


@pytest.fixture(scope="session")
def hostile(spark, hostile_dir):
    return Warehouse(spark, hostile_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_warehouse(tmp_path_factory.mktemp("empty"))
