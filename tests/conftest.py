import os
import uuid
from pathlib import Path

import pytest

from almoner.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(scratch_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        # DST transitions here skip midnight, exposing any reliance on the session time zone.
        "spark.sql.session.timeZone": "America/Santiago",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder of the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def new_database(spark):
    """Return a factory of JDBC URLs for empty in-memory Derby databases."""
    java_system = spark.sparkContext._jvm.java.lang.System
    java_system.setProperty("derby.stream.error.method", "java.io.Writer.nullWriter")
    return lambda: f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session settings for one test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.fixture
def as_if_large(settings, monkeypatch):
    """Force large-table code paths on small inputs: shuffle joins, salting and multiple ranges."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    monkeypatch.setattr("almoner.operators.skew.SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr("almoner.operators.skew.HOT_ROWS", 10)
    monkeypatch.setattr("almoner.sources.folder.SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr("almoner.sources.folder.LEAST_FILE_BYTES", 1)
    monkeypatch.setattr("almoner.sources.folder.FILES_PER_RANGE", 1)
