import os
from pathlib import Path

import pytest

from tallyhouse.session import start_session
from tests import awkward_tables
from tests.rows import write_tables


@pytest.fixture(scope="session")
def spark():
    session = start_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            # Jobs must not depend on the session time zone, so use one other than UTC or Madrid.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_folders(tmp_path_factory) -> dict[str, str]:
    """Map dataset names to input folders: the provided scale factors and two generated datasets."""
    data_root = Path(os.environ["TEST_DATA_DIR"])
    return {
        **{scale: str(data_root / scale) for scale in ("sf0.001", "sf0.01", "sf0.1")},
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), **awkward_tables.build_tables()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def many_partitions(spark):
    """Disable AQE coalescing so that small shuffles keep multiple partitions, as large ones do."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
