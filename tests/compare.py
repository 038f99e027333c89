"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import pandas as pd

TABLES = ("shop_events", "ad_clicks", "login_events", "order_events", "pay_receipts",
          "market_events", "feed_lines", "shop_event_batches")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None).isoformat()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat() + "T00:00:00"
    if hasattr(v, "item"):
        return _canon(v.item())
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v)
    return v


def rows(pdf: pd.DataFrame, columns: list[str]) -> Counter:
    pdf = pdf[columns].astype(object).where(pdf[columns].notna(), None)
    return Counter(tuple(_canon(v) for v in r) for r in pdf.itertuples(index=False, name=None))


def spark_rows(df) -> tuple[list[str], Counter]:
    cols = df.columns
    return cols, rows(df.toPandas(), cols)


def sql_rows(con, sql: str, columns: list[str]) -> Counter:
    return rows(con.execute(sql).df(), columns)


def diff(a: Counter, b: Counter, n: int = 5) -> str:
    only_a = list((a - b).elements())[:n]
    only_b = list((b - a).elements())[:n]
    return f"spark-only {sum((a - b).values())}: {only_a}\nsql-only {sum((b - a).values())}: {only_b}"
