import os
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


def data_dir(sf: str) -> str:
    """A sample-table folder (``sf0.001``, ``sf0.01``, ``odd`` ...) under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    from tidemark.session import build_session

    session = build_session(
        "local[8]",
        **{"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def tmp_store(spark, tmp_path):
    from tidemark.sources.store import TableStore

    return TableStore(spark, str(tmp_path / "warehouse"))
