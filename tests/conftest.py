from __future__ import annotations

import os
import uuid

import pytest

from propensa.queries.inputs import register_external_tables
from propensa.session import build_session
from propensa.sources.warehouse import DEFAULT_TABLE_NAMES
from tests.odd_tables import write_edge_case_tables
from tests.running import nothing_broadcast


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "propensa-tests",
        "local[*]",
        {
            "spark.driver.memory": "8g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.codegen.fallback": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(params=["data_dir", "odd_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def database(spark, tmp_path):
    # Drop temporary views left by earlier tests, since Spark lists them in every database.
    for view in spark.sql("SHOW VIEWS").where("isTemporary").collect():
        spark.catalog.dropTempView(view.viewName)
    db_name = f"test_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {db_name} LOCATION '{tmp_path / db_name}'")
    return db_name


@pytest.fixture(scope="session")
def source(spark, tiny_dir):
    """Create a database with the smallest sample tables and return its name."""
    spark.sql("CREATE DATABASE tiny")
    register_external_tables(
        spark, "tiny", tiny_dir, [*DEFAULT_TABLE_NAMES, "score_history"]
    )
    return "tiny"


@pytest.fixture
def no_broadcast(spark):
    with nothing_broadcast(spark):
        yield
