"""Helpers to compare Spark results with DuckDB results as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import numpy as np
from pyspark.sql import Row

TABLES = ("games", "alarm_rules", "spam_patterns", "dict_words", "review_feed", "behaviour_feed", "comment_feed",
          "contact_feed", "app_logs", "review_pages", "user_history", "word_cells")


def norm(v):
    if v is None:
        return None
    if isinstance(v, Row):
        v = v.asDict(recursive=True)
    if isinstance(v, dict):
        return tuple((k, norm(x)) for k, x in v.items())
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (float, np.floating)):
        if math.isnan(v):
            return None
        return round(float(v), 9)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, bool):
        return v
    return v


def sort_key(row):
    return tuple((x is None, repr(x)) for x in row)


def spark_rows(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=sort_key)


def duck_connect(table_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='Asia/Shanghai'")  # the SQL must not depend on the session zone
    for t in TABLES:
        path = os.path.join(table_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(con, sql: str):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, sorted((tuple(norm(x) for x in r) for r in cur.fetchall()), key=sort_key)


def sql_files(folder: str) -> dict[str, str]:
    return {os.path.splitext(os.path.basename(p))[0]: open(p, encoding="utf-8").read()
            for p in sorted(glob.glob(os.path.join(folder, "*.sql")))}


def diff(a, b, limit=5):
    sa, sb = {}, {}
    for r in a:
        sa[r] = sa.get(r, 0) + 1
    for r in b:
        sb[r] = sb.get(r, 0) + 1
    only_a = [r for r in sa if sa[r] != sb.get(r, 0)][:limit]
    only_b = [r for r in sb if sb[r] != sa.get(r, 0)][:limit]
    return only_a, only_b
