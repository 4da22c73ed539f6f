import os
from pathlib import Path

import pytest

from tickstar.session import build_session


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    ckpt = tmp_path_factory.mktemp("ckpt")
    session = build_session(
        master="local[4]",
        app_name="tickstar-tests",
        shuffle_partitions=8,
        extra_conf={
            "spark.checkpoint.dir": str(ckpt),
            "spark.driver.memory": "4g",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    root = data_root()
    odd = root / "odd"
    return str(odd if odd.exists() else root / "sf0.001")
