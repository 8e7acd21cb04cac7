"""Shared fixtures: one local Spark session and the test data folders.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
import pytest

from frostline.session import build_session, shared_dir

RAW_TABLES = ["country_lines", "station_lines", "inventory_lines", "dly_lines",
              "hourly_station_lines", "hourly_obs_lines", "adsb_lines", "track_lines",
              "corpus_files", "lexicon_lines", "number_bags"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", 8, app_name="frostline-tests")
    shared_dir(session)
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


def duck_views(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(v):
    """Comparable form of a value: floats rounded, nested values as tuples."""
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def bag_of_rows(rows) -> Counter:
    return Counter(norm(tuple(r)) for r in rows)


def close_rows(a: Counter, b: Counter) -> bool:
    """Whether two bags hold the same rows, allowing floats to round apart in
    the last place. Rows are paired by their other values and float order."""
    def key(row):
        exact = repr([None if isinstance(v, float) else v for v in row])
        return exact, [v for v in row if isinstance(v, float)]

    def near(x, y):
        if isinstance(x, float) and isinstance(y, float):
            return math.isclose(x, y, rel_tol=1e-9, abs_tol=2e-6)
        return x == y

    left, right = sorted((a - b).elements(), key=key), sorted((b - a).elements(), key=key)
    return len(left) == len(right) and all(
        len(x) == len(y) and all(map(near, x, y)) for x, y in zip(left, right))
