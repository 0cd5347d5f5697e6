import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from sluice.session import build_session
    work = tempfile.mkdtemp(prefix="run-tests-", dir="/tmp")
    s = build_session("local[4]", "sluice-tests", shuffle_partitions=8,
                      extra={"spark.checkpoint.dir": f"{work}/checkpoints",
                             "spark.sql.warehouse.dir": f"{work}/warehouse"})
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd(data_root):
    return f"{data_root}/odd"


def read_rows(path, table, columns="*"):
    import duckdb
    return duckdb.connect().execute(f"select {columns} from '{path}/{table}.parquet'").fetchall()
