import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from playledger.operators.skew import HOT_KEY_ROWS_SETTING
from playledger.registry import get_all_queries
from playledger.session import build_session, overridden
from tests.awkward import write_edge_case_tables
from tests.building import write_tables
from tests.comparing import assert_same_rows, collect_rows

# Force the large-scale code paths on small data: lower the hot key threshold, disable broadcasts.
LARGE_SCALE_SETTINGS = {
    HOT_KEY_ROWS_SETTING: "5",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a zone with DST to verify that no result depends on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


def get_test_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of the sample tables with 30,000 plays."""
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Directory of the sample tables with 300,000 plays."""
    return get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Directory of small tables with many nulls, ties, duplicates and boundary values."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Directory in which all five input tables are empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def spark_at_scale(spark):
    """A separate session configured with ``LARGE_SCALE_SETTINGS``."""
    session = spark.newSession()
    for name, value in LARGE_SCALE_SETTINGS.items():
        session.conf.set(name, value)
    return session


@pytest.fixture
def at_scale(spark):
    """Apply ``LARGE_SCALE_SETTINGS`` to the main session for one test."""
    with overridden(spark, LARGE_SCALE_SETTINGS):
        yield


@pytest.fixture
def write_plans(spark, monkeypatch):
    """Capture, per output path, the plan Spark would use for a partitioned insert at write time."""
    plans = {}

    def with_plan_capture(write_method):
        def wrapper(writer, path, *args, **kwargs):
            explain_sql = (
                "EXPLAIN INSERT INTO write_probe SELECT id, id % 3 FROM range(9)"
            )
            plans[path] = spark.sql(explain_sql).first()[0]
            return write_method(writer, path, *args, **kwargs)

        return wrapper

    spark.sql(
        "CREATE TABLE write_probe (id long, part long) USING parquet PARTITIONED BY (part)"
    )
    for name in ("save", "parquet"):
        monkeypatch.setattr(
            DataFrameWriter, name, with_plan_capture(getattr(DataFrameWriter, name))
        )
    yield plans
    spark.sql("DROP TABLE write_probe")


@pytest.fixture
def result_of(spark, tmp_path_factory):
    """Return a function that runs a registered query on the given tables and collects its rows."""

    def run_query(query: str, plays: list, **tables: list) -> list[tuple]:
        data_dir = write_tables(tmp_path_factory.mktemp(query), plays=plays, **tables)
        return collect_rows(get_all_queries()[query](spark, data_dir))

    return run_query


@pytest.fixture
def expect(result_of):
    """Return a function that asserts that a registered query produces the expected rows."""

    def assert_query_result(
        query: str, expected: list, plays: list, ordered: bool = False, **tables: list
    ) -> None:
        assert_same_rows(result_of(query, plays, **tables), expected, ordered)

    return assert_query_result
