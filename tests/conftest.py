import pytest

from spinledger import build_session
from tests.stores import make_edge_case_tables, make_small_store_tables
from tests.support import write_store


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "spinledger-tests",
        master="local[*]",
        settings={
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def corner_shop(tmp_path_factory) -> str:
    return write_store(
        tmp_path_factory.mktemp("corner_shop"), **make_small_store_tables()
    )


@pytest.fixture(scope="session")
def awkward_store(tmp_path_factory) -> str:
    return write_store(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_store(tmp_path_factory) -> str:
    return write_store(tmp_path_factory.mktemp("empty"))
