import math
import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from tablelearn.session import local_session

TABLES = [
    "observations", "scoring_batch", "points", "probes", "start_centroids",
    "label_levels", "forest_models",
]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    s = local_session("tablelearn-tests", partitions=8)
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf_small():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_mid():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(folder: str, sql: str) -> pd.DataFrame:
    return duck(folder).execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return [_norm(x) for x in v]
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def _close(a, b, rel, abs_):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list):
        return isinstance(b, list) and len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_) or (
            math.isinf(float(a)) and a == b
        )
    return a == b


def assert_frames_match(got, expected: pd.DataFrame, key, rel=1e-9, abs_=1e-9):
    """Compare a Spark DataFrame with an expected pandas frame by key."""
    key = [key] if isinstance(key, str) else list(key)
    rows = [r.asDict(recursive=True) for r in got.collect()]
    exp = expected.to_dict("records")
    cols = list(expected.columns)
    assert sorted(got.columns) == sorted(cols), (got.columns, cols)
    assert len(rows) == len(exp), (len(rows), len(exp))

    def k(r):
        return tuple((_norm(r[c]) is None, _norm(r[c])) for c in key)

    rows.sort(key=k)
    exp.sort(key=k)
    for a, b in zip(rows, exp):
        for c in cols:
            va, vb = _norm(a[c]), _norm(b[c])
            assert _close(va, vb, rel, abs_), (c, {kk: a[kk] for kk in key}, va, vb)
