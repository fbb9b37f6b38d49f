import os
import tempfile

import duckdb
import pytest

from starling.session import build_session
from starling.sources.tables import RAW_TABLES


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="starling-tests-")
    session = build_session(
        "starling-tests", master="local[4]", shuffle_partitions=8,
        extra={"spark.checkpoint.dir": f"{scratch}/checkpoints",
               "starling.output.dir": f"{scratch}/output",
               "spark.ui.showConsoleProgress": "false",
               "spark.sql.streaming.schemaInference": "false"})
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="starling-case-")


def duck_over(tables_dir):
    """A DuckDB connection with one view per raw table of ``tables_dir``."""
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con
