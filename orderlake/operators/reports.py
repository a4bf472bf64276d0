"""The three reporting views over the orders, customers and items tables.

Each function takes the tables as DataFrames and returns the report, sorted
the way the views are defined: descending sorts put NULLs first and ascending
sorts put them last (the order a SQL database uses), which is not Spark's
default, so the null placement is explicit.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.functions.text import utc_date
from orderlake.operators.feed import ARRIVAL_ORDER

# Reference SQL (DuckDB dialect) stating what each report returns, over tables
# registered under their names; tests compare the DataFrame results with these.
ORDERS_ENRICHED_SQL = """
SELECT o.*, c.email, c.phone
FROM stored_orders o LEFT JOIN stored_customers c ON o.customer_id = c.customer_id
ORDER BY o.order_date DESC NULLS FIRST
"""

DAILY_SUMMARY_SQL = """
SELECT order_date, store_name,
       COUNT(*) AS total_orders,
       SUM(gross_sales) AS gross_revenue,
       SUM(order_items_total) AS items_revenue,
       SUM(excise_tax + sales_tax) AS total_tax,
       SUM(discount_total) AS total_discounts,
       CAST(SUM(gross_sales) AS DOUBLE) / NULLIF(COUNT(gross_sales), 0) AS avg_order_value
FROM stored_orders
WHERE status = 'Complete'
GROUP BY order_date, store_name
ORDER BY order_date DESC NULLS FIRST, store_name ASC NULLS LAST
"""

PRODUCT_SALES_SQL = """
SELECT i.product_name, i.brand, i.category, i.weight,
       COUNT(DISTINCT i.order_id) AS order_count,
       SUM(i.qty) AS units_sold,
       SUM(i.item_total) AS total_revenue,
       CAST(SUM(i.unit_price) AS DOUBLE) / NULLIF(COUNT(i.unit_price), 0) AS avg_unit_price,
       MIN(o.order_date) AS first_sold,
       MAX(o.order_date) AS last_sold
FROM stored_items i LEFT JOIN stored_orders o ON i.order_id = o.order_id
GROUP BY i.product_name, i.brand, i.category, i.weight
ORDER BY total_revenue DESC NULLS FIRST
"""


# What the daily report adds up, by the name of each sum.
DAILY_AMOUNTS = {"gross_revenue": "gross_sales", "items_revenue": "order_items_total",
                 "total_tax": "excise_tax + sales_tax", "total_discounts": "discount_total"}


def complete_orders(orders: DataFrame) -> DataFrame:
    """Orders whose status is exactly 'Complete' (case and spaces matter)."""
    return orders.filter(F.col("status") == "Complete")


def exact_mean(c: str):
    """Mean of the non-null values as DOUBLE, computed from the exact decimal sum."""
    return F.sum(c).cast("double") / F.count(c)


def orders_enriched(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Every order with its customer's email and phone; newest order date first.

    A left join keeps orders without a customer row.  At scale the customers
    table is far smaller than orders but still grows with the data, so no
    broadcast is forced; AQE turns the join into a broadcast when it fits and
    splits a hot customer id (such as a walk-in account) otherwise.
    """
    contacts = customers.select("customer_id", "email", "phone")
    return (orders.join(contacts, "customer_id", "left")
            .select(*schemas.ORDER_COLUMNS, "synced_at", "email", "phone")
            .orderBy(F.col("order_date").desc_nulls_first(), "order_id"))


def daily_summary(orders: DataFrame) -> DataFrame:
    """Revenue, tax and discount measures of completed orders per day and store."""
    return (complete_orders(orders)
            .groupBy("order_date", "store_name")
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 F.sum("gross_sales").alias("gross_revenue"),
                 F.sum("order_items_total").alias("items_revenue"),
                 F.sum(F.col("excise_tax") + F.col("sales_tax")).alias("total_tax"),
                 F.sum("discount_total").alias("total_discounts"),
                 exact_mean("gross_sales").alias("avg_order_value"))
            .orderBy(F.col("order_date").desc_nulls_first(),
                     F.col("store_name").asc_nulls_last()))


def daily_parts(orders: DataFrame, sign: int = 1) -> DataFrame:
    """The daily report of ``orders`` in parts that can be added up: order counts, sums, and how many values each sum has.

    With ``sign`` -1 they take the orders out of a report again.
    """
    sums = [F.struct(F.coalesce(F.sum(F.expr(amount)) * sign, F.lit(0)).cast("decimal(38,2)").alias("sum"),
                     (F.count(F.expr(amount)) * sign).alias("values")).alias(name) for name, amount in DAILY_AMOUNTS.items()]
    return complete_orders(orders).groupBy("order_date", "store_name").agg((F.count(F.lit(1)) * sign).alias("total_orders"), *sums)


def combine_daily_parts(*parts: DataFrame) -> DataFrame:
    """The parts of all orders behind ``parts``; days that are left without orders go."""
    sums = [F.struct(F.sum(f"{name}.sum").cast("decimal(38,2)").alias("sum"), F.sum(f"{name}.values").alias("values")).alias(name) for name in DAILY_AMOUNTS]
    return (reduce(DataFrame.unionByName, parts).groupBy("order_date", "store_name")
            .agg(F.sum("total_orders").alias("total_orders"), *sums).filter(F.col("total_orders") > 0))


def daily_summary_of_parts(parts: DataFrame) -> DataFrame:
    """What :func:`daily_summary` returns for the orders behind ``parts``."""
    total = lambda name: F.when(F.col(f"{name}.values") > 0, F.col(f"{name}.sum"))
    amounts = [total(name).cast("decimal(21,2)" if name == "total_tax" else "decimal(20,2)").alias(name) for name in DAILY_AMOUNTS]
    mean = total("gross_revenue").cast("double") / F.nullif(F.col("gross_revenue.values"), F.lit(0))
    return (parts.select("order_date", "store_name", "total_orders", *amounts, mean.alias("avg_order_value"))
            .orderBy(F.col("order_date").desc_nulls_first(), F.col("store_name").asc_nulls_last()))


def product_sales(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Units, revenue, price and first/last sale date per product variant.

    Items of any order status count; the item's order date comes from a left
    join on order_id, so orphan items stay with NULL dates.  Only distinct
    (order_id, order_date) pairs are joined, keeping the join input small.
    """
    dates = orders.select("order_id", "order_date").filter(F.col("order_id").isNotNull())
    return (items.join(dates, "order_id", "left")
            .groupBy("product_name", "brand", "category", "weight")
            .agg(F.count_distinct("order_id").alias("order_count"),
                 F.sum("qty").alias("units_sold"),
                 F.sum("item_total").alias("total_revenue"),
                 exact_mean("unit_price").alias("avg_unit_price"),
                 F.min("order_date").alias("first_sold"),
                 F.max("order_date").alias("last_sold"))
            .orderBy(F.col("total_revenue").desc_nulls_first()))


def revenue_restatements(stored: DataFrame, exports: DataFrame) -> DataFrame:
    """How the daily revenue of each store changed from one day of received exports to the next.

    ``exports`` are typed export rows.  An order's date and store are fixed when it is first known;
    its status and amount are those of its last row.  So each order has one state per day it was
    delivered on, and only the differences between its states are added up, instead of
    the whole report for every day.
    """
    arrival = F.struct(*ARRIVAL_ORDER)
    fixed, moving = ("order_date", "store_name"), ("status", "gross_sales")
    daily = (exports.groupBy("order_id", utc_date(F.col("received_at")).alias("known_on"))
             .agg(F.min(F.struct(arrival, *fixed)).alias("first"), F.max(F.struct(arrival, *moving)).alias("last"))
             .select("order_id", "known_on", *[f"first.{c}" for c in fixed], *[f"last.{c}" for c in moving]))
    states = stored.select("order_id", F.lit(None).cast("date").alias("known_on"), *fixed, *moving).unionByName(daily)

    of_order = Window.partitionBy("order_id").orderBy("known_on")  # stored orders first: their day is NULL
    complete = F.col("status").eqNullSafe("Complete")
    priced = complete & F.col("gross_sales").isNotNull()
    counted = F.struct(complete.cast("int").alias("orders"), priced.cast("int").alias("priced"),
                       F.when(priced, F.col("gross_sales")).otherwise(0).cast("decimal(20,2)").alias("gross"))
    home = F.first(F.struct(*fixed)).over(of_order)
    changes = states.select("order_id", "known_on", home.alias("home"), counted.alias("now")).withColumn("was", F.lag("now").over(of_order))
    parts = ("orders", "priced", "gross")
    moved = changes.groupBy("home.order_date", "home.store_name", "known_on").agg(
        *[F.sum(F.col(f"now.{p}") - F.coalesce(f"was.{p}", F.lit(0))).alias(p) for p in parts])

    of_group = Window.partitionBy("order_date", "store_name").orderBy("known_on")
    totals = moved.select("order_date", "store_name", "known_on", *[F.sum(p).over(of_group).alias(p) for p in parts])
    gross = F.when(F.col("priced") > 0, F.col("gross")).cast("decimal(20,2)")
    figures = totals.select("known_on", "order_date", "store_name", F.col("orders").cast("long").alias("orders_after"), gross.alias("gross_after"))
    before = figures.select("*", F.coalesce(F.lag("orders_after").over(of_group), F.lit(0)).cast("long").alias("orders_before"),
                            F.lag("gross_after").over(of_group).alias("gross_before"))
    return (before.filter(F.col("known_on").isNotNull() & ((F.col("orders_before") != F.col("orders_after")) | ~F.col("gross_before").eqNullSafe(F.col("gross_after"))))
            .select("known_on", "order_date", "store_name", "orders_before", "orders_after", "gross_before", "gross_after"))
