import os

import pytest
from pyspark.cloudpickle import cloudpickle

from terralap import Workspace, get_session
from terralap.session import SMALL_INPUT_SETTING
from tests.support import small_map


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "500",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # The tests' few rows are to be treated like many.
            SMALL_INPUT_SETTING: "-1",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session", autouse=True)
def tasks_carry_their_own_code():
    """Fail any task that would need terralap to be installed on the executors."""
    by_reference = cloudpickle._should_pickle_by_reference

    def checked(thing, *arguments, **options):
        is_imported = by_reference(thing, *arguments, **options)
        home = getattr(thing, "__module__", None) or thing.__name__
        assert not (
            is_imported and home.startswith("terralap")
        ), f"Tasks would import {thing}"
        return is_imported

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(cloudpickle, "_should_pickle_by_reference", checked)
        yield


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "TEST_DATA_DIR must name the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(tmp_path_factory):
    return small_map.write(tmp_path_factory.mktemp("small_map"), small_map.build())


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, tmp_path / "workspace")


@pytest.fixture
def settings(spark):
    """Change session settings for one test."""
    before = {}

    def change(key, value):
        before.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield change
    for key, value in before.items():
        spark.conf.set(key, value)
