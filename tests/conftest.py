import os

import pytest

from tidemark.session import build_session
from tidemark.sources.store import TableStore


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base = tmp_path_factory.mktemp("spark")
    settings = {"spark.sql.warehouse.dir": str(base / "warehouse")}
    session = build_session("tidemark-tests", "local[*]", shuffle_partitions=8, extra=settings)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.stop()
        settings["spark.checkpoint.dir"] = str(base / "checkpoints")
        session = build_session("tidemark-tests", "local[*]", shuffle_partitions=8, extra=settings)
    yield session


@pytest.fixture()
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"), "t")


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]
