import os
from pathlib import Path

import pytest

from caretally.session import build_session
from caretally.settings import Settings
from caretally.sinks.store import Store
from tests.support.tables import (
    generate_edge_case_downloads,
    generate_edge_case_rows,
    write_tables,
)


@pytest.fixture(scope="session")
def spark():
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Queries on small inputs finish too quickly to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with daylight saving and a large UTC offset to expose any time zone dependence.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory containing the sample tables at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def settings(tmp_path):
    """Return the default settings with a per-test output directory."""
    return Settings(output_dir=str(tmp_path / "output"))


@pytest.fixture
def store(spark, settings):
    return Store(spark, settings.output_dir)


@pytest.fixture
def configure(spark):
    """Set session options for one test and restore them afterwards."""
    original_conf = {}

    def set_options(options):
        for key, value in options.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_options
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})

    def get_physical_plan(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.fixture(scope="session")
def sample_dir(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write tables with missing, duplicate and malformed values to a directory whose name is a glob pattern."""
    folder = tmp_path_factory.mktemp("awkward") / "tables [1]"
    return write_tables(
        folder, report_files=generate_edge_case_downloads(), **generate_edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
