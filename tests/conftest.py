import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

DATA = os.environ["TEST_DATA_DIR"]
SMALL = os.path.join(DATA, "sf0.001")
ODD = os.path.join(DATA, "odd")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    shared = tmp_path_factory.mktemp("shared")
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", str(shared))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


def rows_of(folder, table):
    """A table as a list of dicts, for the Python model."""
    return pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist()


def utc(*args):
    return dt.datetime(*args, tzinfo=dt.timezone.utc)
