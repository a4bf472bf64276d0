"""Queries against reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from orderlake.operators import analytics, discovery, feed, ingest, quality, reports
from orderlake.plans import capture, feed as feed_plans, ingest as ingest_plans
from orderlake.plans import reports as report_plans
from tests.conftest import assert_same_rows, norm
from tests.duck import connect, rows

CASES = [
    (report_plans.orders_enriched, reports.ORDERS_ENRICHED_SQL),
    (report_plans.daily_summary, reports.DAILY_SUMMARY_SQL),
    (report_plans.product_sales, reports.PRODUCT_SALES_SQL),
    (report_plans.orphan_items, quality.ORPHAN_ITEMS_SQL),
    (report_plans.product_dimension, analytics.PRODUCT_DIMENSION_SQL),
    (feed_plans.feed_duplicate_rows, feed.FEED_DUPLICATE_ROWS_SQL),
    (feed_plans.late_feed_rows, feed.LATE_FEED_ROWS_SQL),
    (capture.recapture_counts, discovery.RECAPTURE_COUNTS_SQL),
    (ingest_plans.known_customers, ingest.KNOWN_CUSTOMERS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, which, query, sql):
    base = request.getfixturevalue(which)
    got = query(spark, base)
    expected = rows(connect(base), sql)
    assert_same_rows([tuple(r) for r in got.collect()], expected)


def test_report_order_puts_null_dates_first(spark, sf001):
    got = [r["order_date"] for r in report_plans.daily_summary(spark, sf001).collect()]
    nulls = [d is None for d in got]
    assert nulls == sorted(nulls, reverse=True)
    dates = [d for d in got if d is not None]
    assert dates == sorted(dates, reverse=True)


def test_product_sales_sorted_by_revenue(spark, sf001):
    got = [norm(r["total_revenue"]) for r in report_plans.product_sales(spark, sf001).collect()]
    nn = [g for g in got if g is not None]
    assert got[: len(got) - len(nn)] == [None] * (len(got) - len(nn))
    assert nn == sorted(nn, reverse=True)
