"""Shared fixtures: one local Spark session and the sample extract folders.

TEST_DATA_DIR names the folder holding the sf0.001, sf0.01 and sf0.1 extract
folders (and the small "odd" folder with NULLs and repeated keys).
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile
from pathlib import Path

import pytest

from workstar.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sample_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="workstar-tests-")
    session = build_session(
        "workstar-tests", master="local[4]", shuffle_partitions=4,
        conf={"spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
              "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
              "spark.driver.memory": "4g"})
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


def duck_rows(sql: str, folder: str):
    import duckdb
    con = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v + 0.0
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((_norm(k), _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(v):
    if isinstance(v, float):
        return (False, f"{round(v, 4):.4f}")
    return (v is None, str(v))


def normalized(rows):
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple(_sort_key(x) for x in r))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(got, want, label=""):
    g, w = normalized(got), normalized(want)
    assert len(g) == len(w), f"{label}: {len(g)} rows vs {len(w)} expected"
    bad = [(a, b) for a, b in zip(g, w) if not _close(a, b)]
    assert not bad, f"{label}: {len(bad)} differing rows, first {bad[:3]}"
