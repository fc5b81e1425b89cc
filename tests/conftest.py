"""Shared fixtures: one local Spark session, the test-data folder and result comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pytest

from leaguehouse.session import ensure_checkpoint_dir, local_session


def data_dir() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (environment variable TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores="*", shuffle_partitions=8, app="leaguehouse-tests")
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def normalise(value):
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float) and math.isnan(value):
        return None
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return value.item()
    return value


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is not None else "", v if v is not None else 0)
                 for v in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9) -> None:
    """Order-insensitive comparison; floats compare with a relative tolerance."""
    a = sorted((tuple(normalise(v) for v in r) for r in actual), key=_key)
    e = sorted((tuple(normalise(v) for v in r) for r in expected), key=_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for ra, re in zip(a, e):
        assert len(ra) == len(re), (ra, re)
        for va, ve in zip(ra, re):
            if isinstance(va, float) or isinstance(ve, float):
                if va is None or ve is None:
                    assert va is None and ve is None, (ra, re)
                else:
                    assert math.isclose(float(va), float(ve), rel_tol=rel, abs_tol=1e-12), (ra, re)
            else:
                assert va == ve, (ra, re)


def duck(sql: str, folder: str, tables=("fact_matches", "dim_teams", "standings_snapshot", "dim_scorers",
                                        "dim_dates", "feed_responses")) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()
