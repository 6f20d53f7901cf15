"""Helpers shared by the tests: result normalisation and DuckDB comparison."""

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("vacancies", "profession", "areas", "currency_rates", "employers", "vacancy_employers", "documents")


def data_dir(sf: str) -> str:
    """Folder of one scale of the test tables, under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def _norm(value, digits):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.{digits}g}")
    if isinstance(value, Decimal):
        return float(f"{float(value):.{digits}g}")
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if hasattr(value, "tolist"):
        return tuple(_norm(v, digits) for v in value.tolist())
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def normalise(rows, digits=10):
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duckdb_rows(sql: str, root: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall(), [d[0] for d in con.description]


def assert_same_rows(got, want, digits=10, show=5):
    a, b = normalise(got, digits), normalise(want, digits)
    if a != b:
        extra = list((a - b).elements())[:show]
        missing = list((b - a).elements())[:show]
        raise AssertionError(
            f"rows differ: {sum(a.values())} got vs {sum(b.values())} expected\n"
            f"unexpected: {extra}\nmissing: {missing}"
        )


def assert_columns(df, expected):
    """Same column names, order and types (nullability aside)."""
    got = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    want = [(f.name, f.dataType.simpleString()) for f in expected.fields]
    assert got == want, f"{got} != {want}"


def assert_close_rows(got, want, key_len, abs_tol):
    """Rows equal on their first key_len columns; other float columns within abs_tol."""
    def key(r):
        return tuple((v is None, v) for v in r[:key_len])

    g, w = sorted(got, key=key), sorted(want, key=key)
    assert len(g) == len(w), (len(g), len(w))
    for a, b in zip(g, w):
        assert tuple(a[:key_len]) == tuple(b[:key_len]), (a, b)
        for x, y in zip(a[key_len:], b[key_len:]):
            if isinstance(x, float) and isinstance(y, float):
                assert abs(x - y) <= abs_tol, (a, b)
            else:
                assert x == y, (a, b)
