"""Creating the stored tables and the three report views.

Tables live as Parquet under a base folder (``<base>/<name>.parquet``).  A
missing table is created empty with its schema; an existing one is read as
is, so every row survives.  The report views are (re)registered as temporary
SQL views over the tables on every call, so SQL users and BI tools that share
the session can query ``orders_enriched``, ``daily_summary`` and
``product_sales`` by name.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.operators import reports
from orderlake.sources import storage, tables

STORED_TABLES = ("stored_orders", "stored_customers", "stored_items")


def ensure_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``name`` under ``base_dir``; create it empty with its schema when absent."""
    path = tables.table_path(base_dir, name)
    schema = schemas.TABLE_SCHEMAS[name]
    if not storage.exists(spark, path):
        spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)
    return spark.read.schema(schema).parquet(path)


def create_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Make sure the three tables and three views exist; list them with sizes.

    One row per object: name, kind ('table' or 'view'), column count and
    current row count (for a view, the rows it returns).  Idempotent.
    """
    objs = {name: ensure_table(spark, base_dir, name) for name in STORED_TABLES}
    views = {
        "orders_enriched": reports.orders_enriched(objs["stored_orders"],
                                                   objs["stored_customers"]),
        "daily_summary": reports.daily_summary(objs["stored_orders"]),
        "product_sales": reports.product_sales(objs["stored_items"], objs["stored_orders"]),
    }
    for name, df in {**objs, **views}.items():
        df.createOrReplaceTempView(name)
    rows = []
    for kind, group in (("table", objs), ("view", views)):
        for name, df in group.items():
            rows.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("name"), F.lit(kind).alias("kind"),
                F.lit(len(df.columns)).cast("int").alias("column_count"), "row_count"))
    return reduce(DataFrame.unionByName, rows)
