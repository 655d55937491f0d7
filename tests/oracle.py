"""Compare a Spark DataFrame with DuckDB reference SQL over the same extracts."""

from __future__ import annotations

import datetime as dt
import decimal
import functools
import math
import os

import duckdb

from claimlake.plans.layers import DerivedLayers
from claimlake.session import get_session
from claimlake.specs import GOLD_TABLES, TABLES


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@functools.cache
def gold_tables(source_dir: str) -> dict:
    """The gold tables as the library builds them, for SQL that states measures over them."""
    layers = DerivedLayers(get_session(), source_dir)
    return {name: layers.gold(name).toArrow() for name in GOLD_TABLES}


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name, rows in gold_tables(source_dir).items():
        con.register(name, rows)
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime):
        return v
    return v


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, decimal.Decimal) or isinstance(b, decimal.Decimal):
        return decimal.Decimal(a) == decimal.Decimal(b)
    return a == b


def _key(row):
    return tuple((v is None, str(v) if not isinstance(v, float) else f"{v:.6g}") for v in row)


def compare(spark_rows: list[tuple], duck_rows: list[tuple]) -> list[str]:
    """Differences between two row multisets (empty when they match)."""
    problems = []
    if len(spark_rows) != len(duck_rows):
        problems.append(f"row count {len(spark_rows)} != {len(duck_rows)}")
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_close(p, q) for p, q in zip(x, y)):
            problems.append(f"spark {x} != duckdb {y}")
            if len(problems) > 5:
                break
    return problems


def run_both(spark, query_fn, sql: str, source_dir: str, exclude: tuple[str, ...] = ()):
    df = query_fn(spark, source_dir)
    cols = [c for c in df.columns if c not in exclude]
    spark_rows = [tuple(r) for r in df.select(*cols).collect()]
    con = duck(source_dir)
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    duck_rows = rel.fetchall()
    keep = [i for i, n in enumerate(names) if n not in exclude]
    return cols, [names[i] for i in keep], spark_rows, [tuple(r[i] for i in keep) for r in duck_rows]
