"""Helpers to compare a Spark DataFrame with the rows of SQL that states its result, run in DuckDB."""

from __future__ import annotations

import datetime
import math
import os
from collections import Counter

import duckdb

TABLES = ("train_messages", "upload_lines", "stream_lines", "word_tallies",
          "prediction_files", "model_scores")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, int) and not isinstance(v, bool):
        return v
    return v


def rows_of_spark(df, digits=6):
    return Counter(tuple(_norm(x, digits) for x in r) for r in df.collect())


def rows_of_sql(con, sql, digits=6):
    return Counter(tuple(_norm(x, digits) for x in r) for r in con.execute(sql).fetchall())


def assert_same_rows(df, con, sql, digits=6):
    got = rows_of_spark(df, digits)
    want = rows_of_sql(con, sql, digits)
    if got != want:
        missing = list((want - got).items())[:5]
        extra = list((got - want).items())[:5]
        raise AssertionError(
            f"rows differ: {sum(got.values())} vs {sum(want.values())} expected; "
            f"missing {missing}; unexpected {extra}")
