"""DuckDB over the same Parquet tables, for reference SQL in tests."""

from __future__ import annotations

import os

import duckdb

TABLES = ["stored_orders", "stored_customers", "stored_items", "ingest_runs", "list_pages",
          "detail_pages", "order_feed"]


def connect(base_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def rows(con, sql: str):
    return con.execute(sql).fetchall()
