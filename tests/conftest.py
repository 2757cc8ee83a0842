import os
import tempfile

import pytest

from riskframes.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir() -> str:
    """The sf0.01 tables: small, but with gaps, repeats and invalid rows."""
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="riskframes-tests-")
    session = build_session(
        master="local[4]",
        shuffle_partitions=8,
        **{
            "spark.riskframes.lake.dir": os.path.join(scratch, "lake"),
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
