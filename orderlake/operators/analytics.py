"""Sales analytics over the orders, customers and items tables.

Every function is DataFrame in, DataFrame out.  Hot keys (a walk-in customer
account, a best-selling store) are handled by aggregating before any join or
window on them: joins see one row per (group, key), not one per order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.text import utc_date, utc_hour
from orderlake.operators.reports import complete_orders, exact_mean
from orderlake.plans.staging import stage

DEC20 = "decimal(20,2)"

# Reference SQL (DuckDB dialect) of the product dimension.
PRODUCT_DIMENSION_SQL = """
WITH r AS (SELECT * FROM stored_items WHERE product_name IS NOT NULL),
     v AS (
       SELECT product_name, 'brand' AS k, brand AS val FROM r WHERE brand IS NOT NULL
       UNION ALL SELECT product_name, 'category', category FROM r WHERE category IS NOT NULL
       UNION ALL SELECT product_name, 'weight', weight FROM r WHERE weight IS NOT NULL),
     c AS (SELECT product_name, k, val, COUNT(*) AS n FROM v GROUP BY ALL),
     best AS (
       SELECT product_name, k, val,
              ROW_NUMBER() OVER (PARTITION BY product_name, k ORDER BY n DESC, val) AS rn
       FROM c)
SELECT b.product_name,
       MAX(CASE WHEN x.k = 'brand' THEN x.val END) AS brand,
       MAX(CASE WHEN x.k = 'category' THEN x.val END) AS category,
       MAX(CASE WHEN x.k = 'weight' THEN x.val END) AS weight,
       b.item_rows, b.first_synced, b.last_synced
FROM (SELECT product_name, COUNT(*) AS item_rows, MIN(synced_at) AS first_synced,
             MAX(synced_at) AS last_synced FROM r GROUP BY product_name) b
LEFT JOIN (SELECT * FROM best WHERE rn = 1) x USING (product_name)
GROUP BY b.product_name, b.item_rows, b.first_synced, b.last_synced
"""


def null_safe_eq(left: DataFrame, right: DataFrame, pairs):
    """Join condition where NULL keys match each other (a NULL store is one store)."""
    cond = None
    for lc, rc in pairs:
        c = left[lc].eqNullSafe(right[rc])
        cond = c if cond is None else cond & c
    return cond


def _zero_sum(c: str):
    return F.coalesce(F.sum(c), F.lit(0)).cast(DEC20)


def completed_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Items matched on order_id to completed orders, with the order's store."""
    done = complete_orders(orders).select("order_id", "store_name") \
        .filter(F.col("order_id").isNotNull())
    return items.filter(F.col("order_id").isNotNull()).join(done, "order_id")


def weekly_store_revenue(orders: DataFrame) -> DataFrame:
    rows = complete_orders(orders).filter(F.col("order_date").isNotNull())
    return (rows.groupBy("store_name", F.trunc("order_date", "week").alias("week_start"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("gross_sales").alias("gross_revenue"),
                 exact_mean("gross_sales").alias("avg_order_value")))


def monthly_revenue_rollup(orders: DataFrame) -> DataFrame:
    """Store x month totals with store, month and grand totals, in one cube pass."""
    rows = complete_orders(orders).select(
        "store_name", F.trunc("order_date", "month").alias("order_month"), "gross_sales")
    level = (F.when(F.grouping_id() == 0, "store_month").when(F.grouping_id() == 1, "store")
             .when(F.grouping_id() == 2, "month").otherwise("all"))
    return (rows.cube("store_name", "order_month")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("gross_sales").alias("gross_revenue"),
                 level.alias("rollup_level"))
            .select("rollup_level", "store_name", "order_month", "orders", "gross_revenue"))


def daily_store_gross(orders: DataFrame) -> DataFrame:
    rows = complete_orders(orders).filter(F.col("order_date").isNotNull())
    return rows.groupBy("store_name", "order_date").agg(_zero_sum("gross_sales").alias("day_gross"))


def store_running_revenue(orders: DataFrame) -> DataFrame:
    w = Window.partitionBy("store_name").orderBy("order_date") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily_store_gross(orders).withColumn(
        "running_gross", F.sum("day_gross").over(w).cast("decimal(30,2)"))


def store_revenue_moving_average(orders: DataFrame) -> DataFrame:
    """Seven-day moving average over every calendar day of each store's active span."""
    daily = daily_store_gross(orders)
    spans = daily.groupBy("store_name").agg(F.min("order_date").alias("lo"),
                                            F.max("order_date").alias("hi"))
    days = spans.select("store_name",
                        F.explode(F.sequence("lo", "hi")).alias("calendar_day"))
    d = daily.select(F.col("store_name").alias("_s"), F.col("order_date").alias("_d"), "day_gross")
    filled = (days.join(d, null_safe_eq(days, d, [("store_name", "_s"), ("calendar_day", "_d")]),
                        "left")
              .select("store_name", "calendar_day",
                      F.coalesce("day_gross", F.lit(0).cast(DEC20)).alias("day_gross"),
                      F.col("day_gross").isNotNull().cast("int").alias("active")))
    w = Window.partitionBy("store_name").orderBy("calendar_day").rowsBetween(-6, 0)
    return filled.select(
        "store_name", "calendar_day", "day_gross",
        (F.sum("day_gross").over(w).cast("double") / 7).alias("avg_7d"),
        F.sum("active").over(w).cast("int").alias("active_days_7d"))


def store_daily_anomalies(orders: DataFrame, k: float = 3.0) -> DataFrame:
    """Store-days whose gross lies more than ``k`` standard deviations from the store's usual one for that weekday.

    Every calendar day between a store's first and last counts, days without orders as
    0.  The usual day includes the judged one.  Weekdays on which all days are equal give no rows.
    """
    days = store_revenue_moving_average(orders).select("store_name", "calendar_day", "day_gross", F.col("day_gross").cast("double").alias("gross"))
    profile = Window.partitionBy("store_name", F.weekday("calendar_day"))
    judged = days.withColumns({"expected": F.avg("gross").over(profile), "deviation": F.stddev_pop("gross").over(profile)})
    off = F.col("gross") - F.col("expected")
    return (judged.filter((F.col("deviation") > 0) & (F.abs(off) > k * F.col("deviation")))
            .select("store_name", "calendar_day", "day_gross", "expected", (off / F.col("deviation")).alias("deviations")))


def brand_sales(items: DataFrame) -> DataFrame:
    return items.groupBy("brand").agg(
        F.sum("qty").alias("units"), F.sum("item_total").alias("revenue"),
        F.count_distinct("order_uuid").alias("orders"),
        F.count_distinct("product_name").alias("products"))


def category_revenue_share(items: DataFrame, orders: DataFrame) -> DataFrame:
    rev = (completed_items(items, orders).groupBy("store_name", "category")
           .agg(_zero_sum("item_total").alias("revenue")))
    total = F.sum("revenue").over(Window.partitionBy("store_name"))
    return rev.withColumn("share", F.when(total != 0, F.col("revenue").cast("double")
                                          / total.cast("double")))


def top_products_per_store(items: DataFrame, orders: DataFrame, k: int = 10) -> DataFrame:
    rev = (completed_items(items, orders).filter(F.col("product_name").isNotNull())
           .groupBy("store_name", "product_name").agg(_zero_sum("item_total").alias("revenue")))
    w = Window.partitionBy("store_name").orderBy(F.col("revenue").desc(),
                                                 F.col("product_name").asc())
    return (rev.withColumn("store_rank", F.row_number().over(w).cast("int"))
            .filter(F.col("store_rank") <= k)
            .select("store_name", "store_rank", "product_name", "revenue"))


def top_customers_per_store(orders: DataFrame, k: int = 10) -> DataFrame:
    rows = complete_orders(orders).filter(F.length("customer_id") > 0)
    agg = rows.groupBy("store_name", "customer_id").agg(
        _zero_sum("gross_sales").alias("gross"), F.count(F.lit(1)).alias("orders"))
    w = Window.partitionBy("store_name").orderBy(F.col("gross").desc(),
                                                 F.col("customer_id").asc())
    return (agg.withColumn("store_rank", F.row_number().over(w).cast("int"))
            .filter(F.col("store_rank") <= k)
            .select("store_name", "store_rank", "customer_id", "gross", "orders"))


def customer_order_history(orders: DataFrame) -> DataFrame:
    rows = orders.filter(F.length("customer_id") > 0)
    done = F.col("status") == "Complete"
    return rows.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(done).alias("completed"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.sum(F.when(done, F.col("gross_sales"))).alias("completed_gross"),
        F.count_distinct("store_name").alias("stores"))


def _buying(orders: DataFrame) -> DataFrame:
    return (complete_orders(orders)
            .filter((F.length("customer_id") > 0) & F.col("order_date").isNotNull()))


def new_vs_returning_daily(orders: DataFrame) -> DataFrame:
    visits = _buying(orders).select("order_date", "store_name", "customer_id").distinct()
    first = visits.groupBy("customer_id").agg(F.min("order_date").alias("first_date"))
    return (visits.join(first, "customer_id")
            .groupBy("order_date", "store_name")
            .agg(F.count_if(F.col("first_date") == F.col("order_date")).alias("new_customers"),
                 F.count_if(F.col("first_date") != F.col("order_date"))
                 .alias("returning_customers")))


def first_order_cohorts(orders: DataFrame) -> DataFrame:
    months = _buying(orders).select("customer_id",
                                    F.trunc("order_date", "month").alias("m")).distinct()
    cohort = months.groupBy("customer_id").agg(F.min("m").alias("cohort_month"))
    counts = (months.join(cohort, "customer_id")
              .select("cohort_month",
                      F.months_between("m", "cohort_month").cast("int").alias("months_since"))
              .groupBy("cohort_month", "months_since")
              .agg(F.count(F.lit(1)).alias("customers")))
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))) \
        .over(Window.partitionBy("cohort_month"))
    return (counts.withColumn("cohort_size", size)
            .withColumn("retention", F.col("customers") / F.col("cohort_size")))


def payment_type_mix(orders: DataFrame) -> DataFrame:
    agg = complete_orders(orders).groupBy("store_name", "payment_type").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("gross_sales").alias("gross_revenue"))
    total = F.sum("orders").over(Window.partitionBy("store_name"))
    return agg.withColumn("order_share", F.col("orders") / total)


def fulfillment_status_summary(orders: DataFrame) -> DataFrame:
    return orders.groupBy("store_name", "status", "fulfillment_status", "dispatch_status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("fulfillment_status_reason").alias("with_reason"))


def discount_code_usage(orders: DataFrame) -> DataFrame:
    return (orders.filter(F.col("discount_code").isNotNull()).groupBy("discount_code")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("discount_total").alias("total_discount"),
                 F.count_distinct("store_name").alias("stores"),
                 F.min("order_date").alias("first_used"),
                 F.max("order_date").alias("last_used")))


def hourly_order_profile(orders: DataFrame) -> DataFrame:
    rows = orders.filter(F.col("order_datetime").isNotNull())
    weekday = (F.weekday(utc_date(F.col("order_datetime"))) + 1).cast("int")
    return (rows.groupBy("store_name", weekday.alias("weekday"),
                         utc_hour(F.col("order_datetime")).alias("order_hour"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count_if(F.col("status") == "Complete").alias("completed")))


def contact_fill_rates(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per store, orders that reach their customer through the customers table.

    Orders are first counted per (store, customer_id) so the join sees one row
    per pair; a hot walk-in id adds one row per store, not one per order.
    """
    per = orders.groupBy("store_name", "customer_id").agg(F.count(F.lit(1)).alias("n"))
    c = customers.select("customer_id", F.lit(True).alias("_m"),
                         (F.length("email") > 0).alias("_e"),
                         (F.length("phone") > 0).alias("_p"))
    j = per.join(c, "customer_id", "left")

    def n_if(flag):
        return F.coalesce(F.sum(F.when(F.col(flag), F.col("n"))), F.lit(0)).cast("long")

    return j.groupBy("store_name").agg(
        F.sum("n").cast("long").alias("orders"), n_if("_m").alias("matched"),
        n_if("_e").alias("with_email"), n_if("_p").alias("with_phone"))


def product_dimension(items: DataFrame) -> DataFrame:
    """Per product name: most frequent brand, category and weight (ties: smallest)."""
    rows = items.filter(F.col("product_name").isNotNull())

    def usual(c):
        counts = rows.filter(F.col(c).isNotNull()).groupBy("product_name", c) \
            .agg(F.count(F.lit(1)).alias("n"))
        return counts.groupBy("product_name").agg(
            F.min_by(F.col(c), F.struct((-F.col("n")).alias("n"), F.col(c))).alias(c))

    base = rows.groupBy("product_name").agg(
        F.count(F.lit(1)).alias("item_rows"), F.min("synced_at").alias("first_synced"),
        F.max("synced_at").alias("last_synced"))
    out = base
    for c in ("brand", "category", "weight"):
        out = out.join(usual(c), "product_name", "left")
    return out.select("product_name", "brand", "category", "weight", "item_rows",
                      "first_synced", "last_synced")


def product_pairs(items: DataFrame, min_orders: int = 20) -> DataFrame:
    """Unordered product pairs bought together in at least ``min_orders`` orders.

    A pair can only reach the threshold if each product alone does, so items
    are first reduced to distinct (order, product) rows of products that appear
    in at least ``min_orders`` orders; only those are paired within an order.
    """
    op = stage(items.sparkSession,
               items.filter(F.col("order_uuid").isNotNull() & F.col("product_name").isNotNull())
               .select("order_uuid", "product_name").distinct())
    frequent = (op.groupBy("product_name").agg(F.count(F.lit(1)).alias("n"))
                .filter(F.col("n") >= min_orders).select("product_name"))
    kept = op.join(frequent, "product_name", "left_semi")
    a = kept.select("order_uuid", F.col("product_name").alias("product_a"))
    b = kept.select("order_uuid", F.col("product_name").alias("product_b"))
    pairs = a.join(b, "order_uuid").filter(F.col("product_a") < F.col("product_b"))
    return (pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
            .filter(F.col("orders") >= min_orders))


def approx_distinct_customers(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    rows = complete_orders(orders).filter(F.length("customer_id") > 0)
    return rows.groupBy("store_name", F.trunc("order_date", "month").alias("order_month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("customer_id", rsd).alias("approx_customers"))


def order_value_quantiles(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    rows = complete_orders(orders).filter(F.col("gross_sales").isNotNull())
    q = F.percentile_approx("gross_sales", [0.5, 0.9, 0.99], accuracy)
    return (rows.groupBy("store_name")
            .agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
            .select("store_name", "orders", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def top_products_by_units(items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` products with the most units: partial sums per product, then a top-k.

    Per-product partial aggregation happens map-side and the final top-k is a
    bounded ``TakeOrderedAndProject``; the counts are exact.
    """
    rows = items.filter(F.col("product_name").isNotNull() & F.col("qty").isNotNull())
    return (rows.groupBy("product_name").agg(F.sum("qty").cast("long").alias("est_units"))
            .orderBy(F.col("est_units").desc(), F.col("product_name").asc()).limit(k))


def filter_date_window(orders: DataFrame, windows: DataFrame, *also: str) -> DataFrame:
    """Orders whose date lies in each run's window (both ends included), with the columns ``also``.

    Windows are expanded to one row per (run, day) -- a few dozen days per run --
    so the range condition becomes an equi-join on the date.  Orders stay where they are: many share
    a date, and the runs' days are few beside them.
    """
    days = windows.filter(F.col("window_end") >= F.col("window_start")).select(
        "run_id", F.explode(F.sequence("window_start", "window_end")).alias("order_date"))
    return (orders.filter(F.col("order_date").isNotNull())
            .select("order_id", "order_date", "store_name", *also)
            .join(days.hint("broadcast"), "order_date")
            .select("run_id", "order_id", "order_date", "store_name", *also))
