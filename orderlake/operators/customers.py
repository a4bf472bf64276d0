"""Customer-centric analyses: contact change logs and identity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions.text import strip_ws
from orderlake.operators.components import merge_components
from orderlake.operators.reports import complete_orders
from orderlake.plans.staging import stage


def contact_changes(parsed_pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Change log of each customer's email and phone over successive captured pages.

    A customer such as a walk-in account can appear on a large share of all
    pages, so no window spans all of a customer's pages.  The scan is split in
    two bounded steps: changes inside one run (a window per customer, field and
    run, at most the run's capped pages), and changes across run boundaries,
    found from one (first value, last value) row per customer, field and run.
    """
    rows = (parsed_pages.filter(F.length("customer_id") > 0)
            .join(runs.select("run_id", "started_at"), "run_id"))
    fields = F.explode(F.array(
        F.struct(F.lit("email").alias("contact_field"), F.col("email").alias("value")),
        F.struct(F.lit("phone").alias("contact_field"), F.col("phone").alias("value"))))
    long = (rows.select("customer_id", "run_id", "order_uuid", "started_at", "discovery_rank",
                        fields.alias("f"))
            .select("customer_id", "run_id", "order_uuid", "started_at", "discovery_rank",
                    "f.contact_field", "f.value")
            .filter(F.col("value").isNotNull()))
    in_run = Window.partitionBy("customer_id", "contact_field", "run_id").orderBy("discovery_rank")
    within = (long.withColumn("old_value", F.lag("value").over(in_run))
              .filter(F.col("old_value").isNotNull() & (F.col("old_value") != F.col("value")))
              .select("customer_id", "contact_field", "run_id", "order_uuid", "old_value",
                      F.col("value").alias("new_value")))
    ends = (long.groupBy("customer_id", "contact_field", "run_id", "started_at")
            .agg(F.min_by(F.struct("order_uuid", "value"), F.col("discovery_rank")).alias("first"),
                 F.max_by("value", F.col("discovery_rank")).alias("last")))
    across_runs = Window.partitionBy("customer_id", "contact_field").orderBy("started_at", "run_id")
    across = (ends.withColumn("old_value", F.lag("last").over(across_runs))
              .filter(F.col("old_value").isNotNull() & (F.col("old_value") != F.col("first.value")))
              .select("customer_id", "contact_field", "run_id",
                      F.col("first.order_uuid").alias("order_uuid"), "old_value",
                      F.col("first.value").alias("new_value")))
    return within.unionByName(across)


def customer_master(groups: DataFrame, customers: DataFrame, orders: DataFrame) -> DataFrame:
    """One record per group of customer ids, with its most recent contacts and its completed purchases.

    ``groups`` is :func:`identity_groups`.  Name, email and phone are chosen one by one: the
    value of the customer synced last among those that have one (ties: the smallest id).
    Orders are added up per customer id first, so a walk-in id is one row in the join.
    """
    recent = F.struct(-F.unix_micros("synced_at"), F.col("customer_id"))
    newest = [F.min_by(F.col(c), F.when(F.length(strip_ws(F.col(c))) > 0, recent)).alias(c) for c in ("customer_name", "email", "phone")]
    bought = complete_orders(orders).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("gross_sales").alias("gross"),
        F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date"))
    # Each side has a row per customer; merge joins keep them all off the driver.
    members = groups.select("customer_id", "group_id").join(customers.hint("merge"), "customer_id").join(bought.hint("merge"), "customer_id", "left")
    return members.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("customer_ids"), *newest, F.coalesce(F.sum("orders"), F.lit(0)).cast("long").alias("orders"),
        F.sum("gross").cast("decimal(20,2)").alias("gross"), F.min("first_order_date").alias("first_order_date"),
        F.max("last_order_date").alias("last_order_date"))


def overdue_customers(master: DataFrame, groups: DataFrame, orders: DataFrame, k: float = 3.0) -> DataFrame:
    """Customers who have stayed away for more than ``k`` times their usual gap between purchases.

    ``master`` is :func:`customer_master` of ``groups``.  Several orders on one day are one purchase, and a usual
    gap takes three of them.  Days are reduced per customer id before ids are grouped, so a
    customer never has more rows than the calendar has days.
    """
    complete = complete_orders(orders).filter(F.col("order_date").isNotNull())
    latest = complete.agg(F.max("order_date")).first()[0]
    days = (complete.select("customer_id", "order_date").distinct().join(groups.select("customer_id", "group_id").hint("merge"), "customer_id")
            .select("group_id", "order_date").distinct())
    gap = F.date_diff("order_date", F.lag("order_date").over(Window.partitionBy("group_id").orderBy("order_date")))
    rhythm = (days.withColumn("gap", gap).groupBy("group_id")
              .agg(F.max("order_date").alias("last_purchase"), F.median("gap").alias("usual_gap"), F.count(F.lit(1)).alias("days")).filter("days >= 3"))
    away = rhythm.withColumn("days_away", F.date_diff(F.lit(latest).cast("date"), "last_purchase"))
    return (away.filter(F.col("days_away") > F.lit(k) * F.col("usual_gap")).join(master.hint("merge"), "group_id")
            .select("group_id", "customer_name", "email", "phone", "last_purchase", "usual_gap", "days_away", "gross"))


def contact_keys(customers: DataFrame) -> DataFrame:
    """(customer_id, key) edges: normalised email and last-10-digit phone."""
    email = F.lower(strip_ws(F.col("email")))
    digits = F.regexp_replace(F.col("phone"), "[^0-9]", "")
    phone = F.when(F.length(digits) >= 10, F.substring(digits, -10, 10))
    keys = F.array(
        F.when(F.length(email) > 0, F.concat(F.lit("e:"), email)),
        F.when(phone.isNotNull(), F.concat(F.lit("p:"), phone)))
    return (customers.select("customer_id", F.explode(keys).alias("key"))
            .filter(F.col("key").isNotNull()).distinct())


def identity_groups(spark: SparkSession, customers: DataFrame) -> DataFrame:
    """Connected components of customer ids linked by a shared email or phone.

    Every id is linked with one id of each of its contacts, so a contact shared by very many ids
    costs a link for each of them, not a pairwise product.  Customers carry a number while their
    groups are merged (see :func:`merge_components`); a group is named after its smallest id.
    """
    ids = stage(spark, customers.where("customer_id is not null").select("customer_id").distinct().withColumn("node", F.monotonically_increasing_id()))
    edges = stage(spark, contact_keys(customers).join(ids, "customer_id").select("key", "node"))
    hubs = edges.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub < last")
    links = edges.join(hubs, "key").select(F.col("node").alias("a"), F.col("hub").alias("b"))
    labels = merge_components(ids.select(F.col("node").alias("id"), F.col("node").alias("comp")), links)
    members = stage(spark, ids.join(labels.withColumnRenamed("id", "node"), "node").select("customer_id", "comp"))
    groups = members.groupBy("comp").agg(F.min("customer_id").alias("group_id"), F.count(F.lit(1)).alias("group_size"))
    return members.join(groups.hint("merge"), "comp").select("customer_id", "group_id", "group_size")
