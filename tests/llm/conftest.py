import os

import duckdb
import pytest


@pytest.fixture(scope="session")
def documents(testdata):
    return os.path.join(testdata, "sf0.01")


@pytest.fixture(scope="session")
def duck(documents):
    con = duckdb.connect()
    con.sql(f"CREATE VIEW documents AS SELECT * FROM '{documents}/documents.parquet'")
    return con
