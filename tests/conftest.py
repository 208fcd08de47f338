import os
from pathlib import Path
from uuid import uuid4

import pytest

from dimledger import Table, build_session
from dimledger.sources.catalog import create_database


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("dimledger-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def database(spark, tmp_path) -> str:
    """Create an empty database in `tmp_path / "tables"` and return its name."""
    name = f"test_{uuid4().hex}"
    create_database(spark, name, str(tmp_path / "tables"))
    return name


@pytest.fixture
def opened_folders(monkeypatch) -> set[str]:
    """Record the folders of published tables that are scanned after this fixture is set up."""
    scanned, original_scan = set(), Table._scan
    monkeypatch.setattr(
        Table,
        "_scan",
        lambda table, snapshot: scanned.update(snapshot.folders)
        or original_scan(table, snapshot),
    )
    return scanned
