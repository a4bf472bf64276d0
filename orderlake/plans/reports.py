"""Report and analytics jobs: ``(spark, base_dir) -> DataFrame``.

"Stored" reports read the tables as given.  "Current" reports read the tables
brought up to date -- orders with every valid export row merged, customers and
items with every capture run applied.  Those merged tables are derived tables:
written once per set of input files to the application's work folder and read
by every report, as a data team would schedule one load and many reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import analytics, customers as customer_ops, modeling, quality, reports
from orderlake.operators import discovery
from orderlake.plans import feed as feed_plans
from orderlake.plans import ingest as ingest_plans
from orderlake.plans.capture import capture_views
from orderlake.plans.page_store import default_store, parsed_page_store
from orderlake.plans.staging import stage
from orderlake.sources import tables

# ------------------------------------------------------------ stored tables


def orders_enriched(spark, base_dir):
    return reports.orders_enriched(tables.stored_orders(spark, base_dir),
                                   tables.stored_customers(spark, base_dir))


def daily_summary(spark, base_dir):
    return reports.daily_summary(tables.stored_orders(spark, base_dir))


def product_sales(spark, base_dir):
    return reports.product_sales(tables.stored_items(spark, base_dir),
                                 tables.stored_orders(spark, base_dir))


def orphan_items(spark, base_dir):
    return quality.orphan_items(tables.stored_items(spark, base_dir),
                                tables.stored_orders(spark, base_dir))


def product_dimension(spark, base_dir):
    return analytics.product_dimension(tables.stored_items(spark, base_dir))


# ------------------------------------------------------ current-table inputs


def current_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders with every valid export row merged (a derived table)."""
    return feed_plans.current_orders_table(spark, base_dir)


def current_items(spark, base_dir):
    """Items with every capture run merged (a derived table)."""
    return ingest_plans.current_items_table(spark, base_dir)


def current_customers(spark, base_dir):
    """Customers with every captured contact merged (a derived table)."""
    return ingest_plans.current_customers_table(spark, base_dir)


# --------------------------------------------------------- current reports


def daily_summary_current(spark, base_dir):
    return reports.daily_summary(current_orders(spark, base_dir))


def orders_enriched_current(spark, base_dir):
    return reports.orders_enriched(current_orders(spark, base_dir),
                                   current_customers(spark, base_dir))


def product_sales_current(spark, base_dir):
    return reports.product_sales(current_items(spark, base_dir), current_orders(spark, base_dir))


def filter_date_window(spark, base_dir):
    windows = discovery.resolve_date_window(tables.ingest_runs(spark, base_dir))
    return analytics.filter_date_window(current_orders(spark, base_dir), windows)


def weekly_store_revenue(spark, base_dir):
    return analytics.weekly_store_revenue(current_orders(spark, base_dir))


def monthly_revenue_rollup(spark, base_dir):
    return analytics.monthly_revenue_rollup(current_orders(spark, base_dir))


def store_running_revenue(spark, base_dir):
    return analytics.store_running_revenue(current_orders(spark, base_dir))


def store_revenue_moving_average(spark, base_dir):
    return analytics.store_revenue_moving_average(current_orders(spark, base_dir))


def brand_sales(spark, base_dir):
    return analytics.brand_sales(current_items(spark, base_dir))


def category_revenue_share(spark, base_dir):
    return analytics.category_revenue_share(current_items(spark, base_dir),
                                            current_orders(spark, base_dir))


def top_products_per_store(spark, base_dir):
    return analytics.top_products_per_store(current_items(spark, base_dir),
                                            current_orders(spark, base_dir))


def top_customers_per_store(spark, base_dir):
    return analytics.top_customers_per_store(current_orders(spark, base_dir))


def customer_order_history(spark, base_dir):
    return analytics.customer_order_history(current_orders(spark, base_dir))


def new_vs_returning_daily(spark, base_dir):
    return analytics.new_vs_returning_daily(current_orders(spark, base_dir))


def first_order_cohorts(spark, base_dir):
    return analytics.first_order_cohorts(current_orders(spark, base_dir))


def payment_type_mix(spark, base_dir):
    return analytics.payment_type_mix(current_orders(spark, base_dir))


def fulfillment_status_summary(spark, base_dir):
    return analytics.fulfillment_status_summary(current_orders(spark, base_dir))


def discount_code_usage(spark, base_dir):
    return analytics.discount_code_usage(current_orders(spark, base_dir))


def hourly_order_profile(spark, base_dir):
    return analytics.hourly_order_profile(current_orders(spark, base_dir))


def contact_fill_rates(spark, base_dir):
    return analytics.contact_fill_rates(current_orders(spark, base_dir),
                                        current_customers(spark, base_dir))


def product_pairs(spark, base_dir, min_orders: int = 20):
    return analytics.product_pairs(current_items(spark, base_dir), min_orders)


def approx_distinct_customers(spark, base_dir):
    return analytics.approx_distinct_customers(current_orders(spark, base_dir))


def order_value_quantiles(spark, base_dir):
    return analytics.order_value_quantiles(current_orders(spark, base_dir))


def approx_top_products(spark, base_dir):
    return analytics.top_products_by_units(current_items(spark, base_dir))


def store_revenue_forecast(spark, base_dir):
    return modeling.store_revenue_forecast(current_orders(spark, base_dir))


def customer_segments(spark, base_dir):
    return modeling.customer_segments(current_orders(spark, base_dir),
                                      current_items(spark, base_dir))


def customer_master(spark, base_dir):
    customers = current_customers(spark, base_dir)
    return customer_ops.customer_master(customer_ops.identity_groups(spark, customers), customers, current_orders(spark, base_dir))


def store_daily_anomalies(spark, base_dir, k: float = 3.0):
    return analytics.store_daily_anomalies(current_orders(spark, base_dir), k)


def frozen_column_drift(spark, base_dir):
    return quality.frozen_column_drift(tables.stored_orders(spark, base_dir), feed_plans.scan_order_feed(spark, base_dir))


def run_window_orders_missing_pages(spark, base_dir, store_dir: str | None = None):
    """Per run of either delivery, loaded orders in its window that its pages did not reach."""
    pages = parsed_page_store(spark, base_dir, store_dir)
    capped = default_store(spark, base_dir, store_dir).read("matched")
    windows = discovery.resolve_date_window(tables.both_deliveries(spark, base_dir, "runs"))
    orders = discovery.with_reaching_runs(current_orders(spark, base_dir), pages, capped)
    return discovery.orders_missing_pages(analytics.filter_date_window(orders, windows, "reached_by"), capped, windows)


def run_window_leakage(spark, base_dir, store_dir: str | None = None):
    """Per run of either delivery, capped pages whose order lies outside the run's date window."""
    pages = parsed_page_store(spark, base_dir, store_dir)
    capped = default_store(spark, base_dir, store_dir).read("matched")
    return discovery.window_leakage(current_orders(spark, base_dir), pages, capped,
                                    discovery.resolve_date_window(tables.both_deliveries(spark, base_dir, "runs")))


def revenue_restatements(spark, base_dir):
    return reports.revenue_restatements(tables.stored_orders(spark, base_dir), feed_plans.scan_order_feed(spark, base_dir))


def overdue_customers(spark, base_dir, k: float = 3.0):
    """Regular customers who have stayed away far longer than usual, to win back."""
    customers, orders = current_customers(spark, base_dir), current_orders(spark, base_dir)
    groups = stage(spark, customer_ops.identity_groups(spark, customers))
    return customer_ops.overdue_customers(customer_ops.customer_master(groups, customers, orders), groups, orders, k)


def customer_identity_resolution(spark, base_dir):
    return customer_ops.identity_groups(spark, current_customers(spark, base_dir))


def reconcile_item_totals(spark, base_dir):
    return quality.reconcile_item_totals(current_orders(spark, base_dir),
                                         current_items(spark, base_dir))


def order_page_coverage(spark, base_dir):
    v = capture_views(spark, base_dir)
    return quality.order_page_coverage(current_orders(spark, base_dir), v.pages)


def stub_orders(spark, base_dir):
    return feed_plans.stub_orders(spark, base_dir)


