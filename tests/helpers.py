"""Comparison helpers shared by the tests."""

from __future__ import annotations

import math
import os
from collections import Counter
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parent.parent / "roadtally" / "plans" / "sql"
ACCIDENT_TABLES = ("caract", "vehicules", "usagers", "lieux", "communes", "summary_files")


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, from TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per accident table."""
    con = duckdb.connect()
    for t in ACCIDENT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def sql_text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _norm(v, places):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def rows_of_spark(df, places=6):
    return Counter(tuple(_norm(v, places) for v in r) for r in df.collect())


def rows_of_duck(con, sql, places=6):
    return Counter(tuple(_norm(v, places) for v in r) for r in con.execute(sql).fetchall())


def assert_same_rows(spark_df, con, sql, places=6):
    """Multiset equality of a Spark result and a DuckDB query, floats rounded."""
    got = rows_of_spark(spark_df, places)
    want = rows_of_duck(con, sql, places)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}")
