import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


def data_root(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tessera-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def sf001():
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return data_root("sf0.001")


@pytest.fixture(scope="session")
def odd():
    return data_root("odd")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``root`` registered as a view under its name."""
    con = duckdb.connect()
    for name in os.listdir(root):
        if name.endswith(".parquet"):
            table = name[: -len(".parquet")]
            con.execute(f"CREATE VIEW \"{table}\" AS SELECT * FROM read_parquet('{os.path.join(root, name)}')")
    return con


def rounded(rows, digits=6):
    out = []
    for r in rows:
        out.append(tuple(round(v, digits) if isinstance(v, float) else v for v in r))
    return out


def assert_same_rows(spark_df, sql: str, root: str, digits: int = 6):
    """Compare a Spark result with a DuckDB query order-insensitively, floats rounded."""
    cols = spark_df.columns
    got = sorted(rounded([tuple(r) for r in spark_df.collect()], digits), key=repr)
    con = duck(root)
    want_rel = con.execute(sql)
    names = [d[0] for d in want_rel.description]
    assert names == cols, (names, cols)
    want = sorted(rounded([tuple(r) for r in want_rel.fetchall()], digits), key=repr)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
