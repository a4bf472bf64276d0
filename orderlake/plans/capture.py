"""Jobs over the capture tables: discovery, page matching and page parsing.

Each public function takes ``(spark, base_dir)``, reads the tables it needs
from ``base_dir`` with explicit schemas and returns a DataFrame.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import discovery, extraction
from orderlake.plans.staging import stage
from orderlake.sources import storage, tables


@dataclass
class CaptureViews:
    """The shared intermediate results of discovery and parsing for one base_dir."""

    runs: DataFrame
    list_pages: DataFrame
    detail_pages: DataFrame
    windows: DataFrame
    links: DataFrame
    uuids: DataFrame
    capped: DataFrame
    matched: DataFrame
    parsed: DataFrame
    pages: DataFrame


def capture_views(spark: SparkSession, base_dir: str, parse: bool = True,
                  light: DataFrame | None = None,
                  parsed: DataFrame | None = None) -> CaptureViews:
    """Build discovery, matching and (optionally) parsing for every run.

    ``light`` and ``parsed`` may be supplied when the detail pages were already
    reduced (as the streaming job does batch by batch); otherwise both come
    from the detail_pages table, parsed once into a derived table that every
    consumer (merges, counters, reports) reads, so the expensive Python parse
    is never repeated and its lineage is cut at that table.
    """
    runs = tables.ingest_runs(spark, base_dir)
    lp = tables.list_pages(spark, base_dir)
    dp = tables.detail_pages(spark, base_dir)
    if light is None:
        light = storage.derived_table(
            spark, "light_pages", [tables.table_path(base_dir, "detail_pages")],
            lambda: discovery.light_pages(dp))
    windows = discovery.resolve_date_window(runs)
    links = discovery.extract_order_links(lp)
    uuids = order_uuids_table(spark, base_dir)
    capped = discovery.cap_orders(uuids, windows)
    matched = discovery.match_detail_pages(capped, light)
    pages = None
    if parse:
        if parsed is None:
            parsed = parsed_pages_table(spark, base_dir)
        pages = extraction.parse_order_pages(matched, parsed)
    return CaptureViews(runs, lp, dp, windows, links, uuids, capped, matched, parsed, pages)


def parsed_pages_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed captures of the detail pages under ``base_dir``, parsed once per input.

    Parsing is the one expensive Python step, so its compact result is kept
    as a derived table that every report in the application reads.
    """
    return storage.derived_table(
        spark, "parsed_captures", [tables.table_path(base_dir, "detail_pages")],
        lambda: extraction.parsed_captures(tables.detail_pages(spark, base_dir)))


def extract_order_links(spark, base_dir):
    return discovery.extract_order_links(tables.list_pages(spark, base_dir))


def distinct_order_uuids(spark, base_dir):
    return discovery.distinct_order_uuids(extract_order_links(spark, base_dir))


def resolve_date_window(spark, base_dir):
    return discovery.resolve_date_window(tables.ingest_runs(spark, base_dir))


def order_uuids_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each run's distinct order UUIDs, read from the list pages once per input."""
    return storage.derived_table(
        spark, "order_uuids", [tables.table_path(base_dir, "list_pages")],
        lambda: discovery.distinct_order_uuids(extract_order_links(spark, base_dir)))


def cap_orders(spark, base_dir):
    return discovery.cap_orders(order_uuids_table(spark, base_dir), resolve_date_window(spark, base_dir))


def page_link_counts(spark, base_dir):
    return discovery.page_link_counts(tables.list_pages(spark, base_dir), order_uuids_table(spark, base_dir),
                                      resolve_date_window(spark, base_dir))


def match_detail_pages(spark, base_dir):
    v = capture_views(spark, base_dir, parse=False)
    return v.matched.drop("captured_at")


def quarantine_failed_pages(spark, base_dir):
    v = capture_views(spark, base_dir, parse=False)
    return discovery.quarantine_failed_pages(v.matched)


def capture_coverage(spark, base_dir):
    v = capture_views(spark, base_dir, parse=False)
    return discovery.capture_coverage(v.runs, v.list_pages, v.uuids, v.capped, v.matched,
                                      v.detail_pages)


def recapture_counts(spark, base_dir):
    return discovery.recapture_counts(tables.detail_pages(spark, base_dir))


def recapture_worklist(spark, base_dir):
    """Listed pages that no run of either delivery read: the work list of the next capture."""
    runs, lists, details = (tables.both_deliveries(spark, base_dir, name) for name in ("runs", "list_pages", "detail_pages"))
    uuids = stage(spark, discovery.distinct_order_uuids(discovery.extract_order_links(lists)))
    capped = discovery.cap_orders(uuids, discovery.resolve_date_window(runs))
    return discovery.recapture_worklist(runs, uuids, discovery.match_detail_pages(capped, discovery.light_pages(details)))


def window_coverage_gaps(spark, base_dir):
    return discovery.window_coverage_gaps(resolve_date_window(spark, base_dir))


def _parsed(spark, base_dir):
    return parsed_pages_table(spark, base_dir)


def extract_order_id(spark, base_dir):
    return _parsed(spark, base_dir).select("capture_id", "order_uuid", "order_id")


def extract_customer_fields(spark, base_dir):
    return _parsed(spark, base_dir).select("capture_id", "order_uuid", "customer_id",
                                           "customer_name", "phone", "email")


def extract_line_items(spark, base_dir):
    facts = extraction.page_facts(tables.detail_pages(spark, base_dir)) \
        .drop("body_text").dropDuplicates(["capture_id"])
    return extraction.raw_items(facts)


def clean_line_items(spark, base_dir):
    return extraction.clean_line_items(_parsed(spark, base_dir))


def rejected_line_items(spark, base_dir):
    """Items set aside because an amount does not fit DECIMAL(10,2)."""
    return extraction.rejected_line_items(_parsed(spark, base_dir))


def parse_order_pages(spark, base_dir):
    return capture_views(spark, base_dir).pages.drop("items")


def extraction_completeness(spark, base_dir):
    return extraction.extraction_completeness(capture_views(spark, base_dir).pages)


def uuid_order_conflicts(spark, base_dir):
    from orderlake.operators import quality
    return quality.uuid_order_conflicts(capture_views(spark, base_dir).pages)


def customer_contact_changes(spark, base_dir):
    from orderlake.operators import customers
    v = capture_views(spark, base_dir)
    return customers.contact_changes(v.pages, v.runs)
