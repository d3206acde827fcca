import pytest

from casetally.operators.timeline import SLICE_ROWS_SETTING
from casetally.session import build_session
from casetally.sources.schemas import TABLES
from tests.awkward import generate_edge_case_tables
from tests.support import scale_dir, settings, write_tables


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    """Provide a session whose time zone has midnight DST transitions, to expose time zone bugs."""
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "3g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Asuncion",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def tiny_slices(spark):
    """Lower the slice size so that even cases with few rows are split into multiple slices."""
    with settings(spark, {SLICE_ROWS_SETTING: 3}):
        yield


@pytest.fixture(scope="session")
def sample_dir():
    return scale_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), dict.fromkeys(TABLES, []))
