"""Reading orders, customers and line items from captured order pages.

One Python pass per page table (:func:`page_facts`, Arrow-batched
``mapInArrow``) yields raw text facts.  Everything else is Spark
column work: stripping, the order-number and contact patterns, the fallbacks
of the capture job, and the brand, money and quantity rules of line items.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions import html_facts
from orderlake.functions.shipping import ensure_on_executors
from orderlake.functions.spreading import spread_pages
from orderlake.functions.text import (
    EMAIL_PATTERN, ORDER_NUMBER_PATTERN, PHONE_PATTERN, blank_to_null, clean_brand,
    clean_text, parse_money, parse_quantity, strip_ws,
)

DEFAULT_ID_LABEL = "Customer ID"
DEFAULT_ID_VALUE = "customer-id-value"

PAGE_KEYS = ["capture_id", "run_id", "order_uuid", "captured_at"]

_KEY_DDL = "capture_id long, run_id long, order_uuid string, captured_at timestamp"


def page_facts(detail_pages: DataFrame, label: str = DEFAULT_ID_LABEL,
               value_id: str = DEFAULT_ID_VALUE) -> DataFrame:
    """Raw facts of every loaded page (identical re-delivered rows kept; dedupe later)."""
    ensure_on_executors(detail_pages.sparkSession)
    pages = spread_pages(detail_pages.select(*PAGE_KEYS, "html"), "capture_id").filter(F.col("html").isNotNull())
    schema = _KEY_DDL + ", " + html_facts.FACTS_DDL
    return pages.mapInArrow(
        lambda it: html_facts.detail_facts_batches(it, PAGE_KEYS, label, value_id), schema)


def _regex_first(text: Column, pattern: str, group: int = 0) -> Column:
    return blank_to_null(F.regexp_extract(text, pattern, group))


def order_id_col() -> Column:
    """Digits after the first '#<digits>' of the first h1, leading zeros kept."""
    return _regex_first(F.col("heading"), ORDER_NUMBER_PATTERN, 1)


def _link_value(href: Column, scheme: str) -> Column:
    return blank_to_null(strip_ws(F.replace(href, F.lit(scheme), F.lit(""))))


def customer_cols(label: str = DEFAULT_ID_LABEL) -> list[Column]:
    """customer_id, customer_name, phone, email with the capture job's fallbacks."""
    body = F.col("body_text")
    phone = F.coalesce(_link_value(F.col("tel_href"), "tel:"),
                       _regex_first(body, PHONE_PATTERN))
    # The address pattern is costly on long tokens; pages without '@' skip it.
    email = F.coalesce(_link_value(F.col("mailto_href"), "mailto:"),
                       F.when(body.contains("@"), _regex_first(body, EMAIL_PATTERN)))
    id_pattern = "(?U)" + _quote(label) + "\\D{0,10}(\\d{7,12})"
    cid = F.when(F.col("label_found"), F.coalesce(
        blank_to_null(strip_ws(F.col("id_value_text"))),
        blank_to_null(strip_ws(F.col("label_sibling_text"))),
        _regex_first(body, id_pattern, 1)))
    return [cid.alias("customer_id"), clean_text(F.col("name_text")).alias("customer_name"),
            phone.alias("phone"), email.alias("email")]


def _quote(text: str) -> str:
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def raw_items(facts: DataFrame) -> DataFrame:
    """One row per item row with a product name: stripped raw field texts."""
    exploded = facts.select("capture_id", "order_uuid", F.explode("items").alias("it"))
    fields = ["product_name", "brand_text", "category", "weight_text", "price_text",
              "qty_text", "total_text"]
    return (exploded.select("capture_id", "order_uuid", F.col("it.item_pos").alias("item_pos"),
                            *[clean_text(F.col(f"it.{f}")).alias(f) for f in fields])
            .filter(F.col("product_name") != ""))


def _clean_item_struct(it: Column, order_id: Column) -> Column:
    """Typed line item from a raw item struct (inside an array ``transform``)."""
    unit_price, over_p = parse_money(it["price_text"])
    item_total, over_t = parse_money(it["total_text"])
    return F.struct(
        it["item_pos"].alias("item_pos"),
        order_id.alias("order_id"),
        clean_text(it["product_name"]).alias("product_name"),
        clean_brand(clean_text(it["brand_text"])).alias("brand"),
        clean_text(it["category"]).alias("category"),
        blank_to_null(clean_text(it["weight_text"])).alias("weight"),
        unit_price.alias("unit_price"),
        parse_quantity(it["qty_text"]).alias("qty"),
        item_total.alias("item_total"),
        (over_p | over_t).alias("rejected"),
    )


def parsed_captures(detail_pages: DataFrame, label: str = DEFAULT_ID_LABEL,
                    value_id: str = DEFAULT_ID_VALUE) -> DataFrame:
    """One compact parsed record per loaded capture: ids, contacts and typed items.

    The page body is dropped here, so everything downstream (deduplication,
    matching to work lists, merges) shuffles small rows.  ``items`` holds only
    accepted items; ``rejected_items`` the ones with overflowing amounts.
    """
    facts = page_facts(detail_pages, label, value_id)
    oid = order_id_col()
    items = F.transform(
        F.filter(F.col("items"), lambda it: clean_text(it["product_name"]) != ""),
        lambda it: _clean_item_struct(it, oid))
    rec = facts.select(*PAGE_KEYS, oid.alias("order_id"), *customer_cols(label),
                       items.alias("all_items"), "parse_error")
    return (rec.select(*PAGE_KEYS, "order_id", "customer_id", "customer_name", "phone", "email",
                       F.filter("all_items", lambda i: ~i["rejected"]).alias("items"),
                       F.filter("all_items", lambda i: i["rejected"]).alias("rejected_items"),
                       "parse_error")
            .dropDuplicates(["capture_id"]))


def clean_line_items(parsed: DataFrame) -> DataFrame:
    """Accepted typed line items, one row per item, keyed by (capture_id, item_pos)."""
    return parsed.select("capture_id", "order_uuid", F.explode("items").alias("i")).select(
        "capture_id", F.col("i.item_pos").alias("item_pos"), "order_uuid",
        *[F.col(f"i.{c}").alias(c) for c in
          ("order_id", "product_name", "brand", "category", "weight", "unit_price", "qty",
           "item_total")])


def rejected_line_items(parsed: DataFrame) -> DataFrame:
    """Items set aside because an amount does not fit DECIMAL(10,2)."""
    return parsed.select("capture_id", "order_uuid", F.explode("rejected_items").alias("i")) \
        .select("capture_id", "order_uuid", F.col("i.item_pos").alias("item_pos"),
                F.col("i.product_name").alias("product_name"),
                F.lit("amount out of range").alias("reason"))


def parse_order_pages(matched: DataFrame, parsed: DataFrame) -> DataFrame:
    """One parsed record per capped UUID whose chosen page loaded and could be parsed.

    ``items`` (typed, accepted) is kept for the merges; ``item_count`` counts it.
    """
    ok = matched.filter(F.col("status") == "ok").select(
        "run_id", "order_uuid", "discovery_rank", "capture_id")
    p = parsed.filter(F.col("parse_error").isNull()).select("capture_id", "order_id", "customer_id", "customer_name", "phone",
                      "email", "items")
    return ok.join(p, "capture_id").select(
        "run_id", "order_uuid", "discovery_rank", "capture_id", "order_id", "customer_id",
        "customer_name", "phone", "email", F.size("items").cast("int").alias("item_count"),
        "items")


def extraction_completeness(parsed_pages: DataFrame) -> DataFrame:
    """Per run: pages parsed and how many yielded each field and items."""
    return parsed_pages.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count("order_id").alias("with_order_id"),
        F.count("customer_id").alias("with_customer_id"),
        F.count("email").alias("with_email"),
        F.count("phone").alias("with_phone"),
        F.count_if(F.col("item_count") > 0).alias("with_items"),
        F.sum("item_count").cast("long").alias("items"))
